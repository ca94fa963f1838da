"""Columnar sinks: overwrite a table, never over its own input."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import local_path

CODEC = "spark.sql.parquet.compression.codec"


def _norm(path: str) -> str:
    p = local_path(path) or path
    return p.rstrip("/") + "/"


def input_roots(df: DataFrame) -> set[str]:
    """The paths that the file scans of ``df`` were given, not their files."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    roots = set()
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() != "LogicalRelation":
            continue
        relation = leaf.relation()
        if relation.getClass().getSimpleName() == "HadoopFsRelation":
            paths = relation.location().rootPaths()
            roots |= {paths.apply(j).toString() for j in range(paths.size())}
    return roots


def check_not_overlapping(df: DataFrame, path: str) -> None:
    """Refuse to overwrite a folder that holds (or sits inside) an input of
    ``df``: an overwrite deletes the input before it is read."""
    target = _norm(path)
    for src in sorted(input_roots(df)):
        s = _norm(src)
        if s.startswith(target) or target.startswith(s):
            raise ValueError(f"destination {path!r} overlaps input {src!r}")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Overwrite a columnar table.  Parquet keeps column names with spaces,
    dots and punctuation, and is compressed with Zstandard unless the session
    sets another codec.  ``fmt='delta'`` works where Delta Lake is installed
    (and then keeps names through column mapping by name)."""
    check_not_overlapping(df, path)
    writer = df.write.mode(mode).format(fmt)
    if fmt == "parquet":
        writer = writer.option("compression", df.sparkSession.conf.get(CODEC, None) or "zstd")
    if fmt == "delta":
        writer = writer.option("delta.columnMapping.mode", "name")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
