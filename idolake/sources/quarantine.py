"""Quarantine of ragged CSV records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.nulls import q
from .csv import COMMA, CORRUPT, Dialect, field_count, read_csv_checked
from .sinks import write_table


def quarantine_ragged(spark: SparkSession, path: str, columns: list[str], target: str,
                      quarantine: str, types: dict[str, str] | None = None,
                      dialect: Dialect = COMMA, staging: str | None = None) -> DataFrame:
    """Write well-formed records (cast to ``types``) to ``target`` and every
    record whose field count differs from the header's, with its raw text, to
    ``quarantine``.  Each record lands in exactly one of the two.

    The CSV is parsed once into ``staging`` (default: ``quarantine`` +
    '_parsed'), then split.  Returns the stored quarantine with ``line_no``
    (from the record's first field), ``field_count`` and ``raw``."""
    staging = staging or quarantine.rstrip("/") + "_parsed"
    write_table(read_csv_checked(spark, path, columns, dialect), staging)
    parsed = spark.read.parquet(staging)
    good = parsed.where(F.col(CORRUPT).isNull()).select(*[
        (F.col(q(c)).cast(types[c]) if types and c in types else F.col(q(c))).alias(c)
        for c in columns])
    write_table(good, target)
    raw = F.col(CORRUPT)
    first = F.regexp_replace(F.substring_index(raw, dialect.sep, 1), dialect.quote, "")
    bad = parsed.where(raw.isNotNull()).select(
        first.try_cast("bigint").alias("line_no"),
        field_count(raw, dialect.sep, dialect.quote).cast("bigint").alias("field_count"),
        raw.alias("raw"))
    write_table(bad, quarantine)
    return spark.read.parquet(quarantine)
