"""Null tokens: texts in raw listings that stand for a missing value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The texts a listing may carry for "no value".  Matching is exact and
# case-sensitive, with no trimming: 'na' or ' NA' are real values.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def is_null_token(col: Column, tokens=NULL_TOKENS) -> Column:
    """True where ``col`` is exactly one of ``tokens``."""
    return col.isin(list(tokens))


def null_if_token(col: Column, tokens=NULL_TOKENS) -> Column:
    """``col`` with every null token replaced by SQL NULL."""
    return F.when(is_null_token(col, tokens), F.lit(None).cast("string")).otherwise(col)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def sql_literal(text: str) -> str:
    """A SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def token_list_sql(tokens=NULL_TOKENS) -> str:
    return "(" + ", ".join(sql_literal(t) for t in tokens) + ")"


def map_null_tokens(df: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Turn every null token of every string column into NULL.

    A narrow projection: no shuffle, stays inside whole-stage codegen.  The
    projection is written as SQL text so it costs one call into the JVM
    however many columns the table has.
    """
    targets = set(string_columns(df))
    in_list = token_list_sql(tokens)
    exprs = [f"CASE WHEN {q(f.name)} IN {in_list} THEN NULL ELSE {q(f.name)} END AS {q(f.name)}"
             if f.name in targets else q(f.name) for f in df.schema.fields]
    return df.selectExpr(*exprs)


def q(name: str) -> str:
    """Backtick-quote a column name so spaces, dots and punctuation are safe."""
    return "`" + name.replace("`", "``") + "`"
