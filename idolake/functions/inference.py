"""Type inference for text columns, as a typed CSV reader does it.

A text column is 'bigint' when every non-null value is an optional sign and
decimal digits that fit 64 bits; else 'double' when every value is a decimal
number with an optional exponent; else 'boolean' when every value is one of
True/False/true/false/TRUE/FALSE; else 'string'.  Surrounding white space
makes a value a string, dates are never inferred, and a column holding only
NULL is 'double'.  Non-text columns keep their type.

All checks for all columns of a table run as ONE aggregate job (partial
aggregation per partition, one tiny row to the driver).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .nulls import q

_INT = r"^[+-]?[0-9]+\z"
_DEC = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The spellings a boolean column may use.
BOOLEAN_TEXTS = ("True", "False", "true", "false", "TRUE", "FALSE")


def is_integer_text(c: Column) -> Column:
    """An optional sign and digits that fit 64 bits."""
    return c.rlike(_INT) & c.try_cast("bigint").isNotNull()


def is_decimal_text(c: Column) -> Column:
    """A decimal number with an optional exponent."""
    return c.rlike(_DEC)


def is_boolean_text(c: Column) -> Column:
    """One of the accepted boolean spellings."""
    return c.isin(list(BOOLEAN_TEXTS))


def spark_type_name(dt: T.DataType) -> str:
    """The type name used in profiles: bigint, double, boolean or string."""
    if isinstance(dt, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return "bigint"
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return "double"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    if isinstance(dt, T.StringType):
        return "string"
    return dt.simpleString()


def inference_checks(df: DataFrame) -> list[Column]:
    """Aggregate expressions that count, per text column, the non-null values
    failing each type test."""
    exprs = []
    for i, f in enumerate(df.schema.fields):
        if not isinstance(f.dataType, T.StringType):
            continue
        c = F.col(q(f.name))
        exprs += [
            F.count(c).alias(f"n{i}"),
            F.count_if(c.isNotNull() & ~is_integer_text(c)).alias(f"i{i}"),
            F.count_if(c.isNotNull() & ~is_decimal_text(c)).alias(f"d{i}"),
            F.count_if(c.isNotNull() & ~is_boolean_text(c)).alias(f"b{i}"),
        ]
    return exprs


def deduced_type(values: int, not_integer: int, not_decimal: int, not_boolean: int) -> str:
    """The type of a text column from its number of values and of those failing each test."""
    if values and not not_integer:
        return "bigint"
    if not not_decimal:
        return "double"
    return "boolean" if not not_boolean else "string"


def infer_types(df: DataFrame) -> list[tuple[str, str]]:
    """[(column, inferred type name)] for every column of ``df`` (after null
    tokens are mapped).  Runs one aggregate job when text columns exist."""
    checks = inference_checks(df)
    row = df.agg(*checks).first().asDict() if checks else {}
    out = []
    for i, f in enumerate(df.schema.fields):
        if not isinstance(f.dataType, T.StringType):
            out.append((f.name, spark_type_name(f.dataType)))
            continue
        kind = deduced_type(*(row[f"{test}{i}"] for test in "nidb"))
        out.append((f.name, kind))
    return out


def cast_to(df: DataFrame, types: list[tuple[str, str]]) -> DataFrame:
    """Cast each column to its inferred type (values were checked to fit)."""
    wanted = dict(types)
    cols = []
    for f in df.schema.fields:
        target = wanted.get(f.name)
        c = F.col(q(f.name))
        if target and target != spark_type_name(f.dataType):
            c = c.cast(target)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def union_type(a: str | None, b: str | None) -> str:
    """The type a column takes when two tables are stacked by name."""
    if a is None or b is None:
        return a or b
    if a == b:
        return a
    if {a, b} == {"bigint", "double"}:
        return "double"
    return "string"
