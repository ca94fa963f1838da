"""Cleaning raw listings: null-token cells, copies and first-copy dedup.

Two rows are copies when they are equal in every column except the line
number (NULL equal to NULL, text compared exactly).  The kept copy is the one
with the smallest line number.  Grouping on the full row uses partial
aggregation, so even a group of copies holding a third of the table is
collapsed on the map side before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.nulls import NULL_TOKENS, q, string_columns

LINE = "line_no"


def content_columns(df: DataFrame, key: str = LINE) -> list[str]:
    """Every column except the line number: the columns copies are compared on."""
    return [c for c in df.columns if c != key]


def null_token_cells(df: DataFrame, table_name: str, key: str = LINE,
                     tokens=NULL_TOKENS) -> DataFrame:
    """One row per (line, column) whose text is a null token, with the token.

    Only text columns are examined and already-NULL cells are not listed.
    """
    cols = [c for c in string_columns(df) if c != key]
    if not cols:
        spark = df.sparkSession
        return spark.createDataFrame(
            [], "table_name string, line_no bigint, column_name string, token string")
    hit = reduce(lambda a, b: a | b, [F.col(q(c)).isin(list(tokens)) for c in cols])
    long = (df.where(hit)
            .select(F.col(q(key)).cast("bigint").alias("line_no"),
                    F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                 F.col(q(c)).alias("token"))
                                        for c in cols])).alias("cell")))
    return (long.where(F.col("cell.token").isin(list(tokens)))
            .select(F.lit(table_name).alias("table_name"), "line_no",
                    "cell.column_name", "cell.token"))


def copy_groups(df: DataFrame, key: str = LINE) -> DataFrame:
    """One row per distinct content with ``__kept`` (smallest key) and
    ``__copies`` (row count)."""
    cols = content_columns(df, key)
    return (df.groupBy(*[F.col(q(c)) for c in cols])
            .agg(F.min(q(key)).alias("__kept"), F.count(F.lit(1)).alias("__copies")))


def dedup_keep_first(df: DataFrame, key: str = LINE, groups: DataFrame | None = None) -> DataFrame:
    """silver(T): one row per distinct content, keeping the smallest key.

    Idempotent; column order is preserved.  ``groups`` are the stored
    :func:`copy_groups` of ``df``, if there are any.
    """
    groups = copy_groups(df, key) if groups is None else groups
    return groups.select(*[F.col("__kept").alias(key) if c == key else F.col(q(c)).alias(c)
                           for c in df.columns])


def duplicate_count(df: DataFrame, key: str = LINE) -> DataFrame:
    """A one-row DataFrame: rows that repeat a row with a smaller key."""
    return copy_groups(df, key).agg(
        F.coalesce(F.sum(F.col("__copies") - 1), F.lit(0)).cast("bigint").alias("duplicates"))


def surplus_copies(df: DataFrame, key: str = LINE, groups: DataFrame | None = None) -> DataFrame:
    """Every surplus copy: (key, kept key of its group); for ``groups`` see :func:`dedup_keep_first`.

    Only groups with copies are joined back (a small share of the table), on
    a NULL-safe equality over all content columns.
    """
    cols = content_columns(df, key)
    dup = (copy_groups(df, key) if groups is None else groups).where(F.col("__copies") > 1)
    cond = reduce(lambda a, b: a & b,
                  [df[q(c)].eqNullSafe(dup[q(c)]) for c in cols])
    joined = df.join(dup, cond, "inner")
    return (joined.where(df[q(key)] > dup["__kept"])
            .select(df[q(key)].alias(key), dup["__kept"].alias("kept_" + key)))
