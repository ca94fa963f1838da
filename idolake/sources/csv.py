"""CSV dialects: reading and writing text tables without losing values.

Spark's CSV defaults break round trips: a quoted line break splits a record,
a doubled quote is not an escape, and the writer trims padding.  The helpers
here fix the dialect once:

* read with ``multiLine`` (quoted line breaks stay in values) and ``"`` as
  both quote and escape (a doubled quote is one quote);
* write with the same quote and escape, keep leading and trailing white
  space, write NULL as an empty unquoted field.

An empty string reads back as NULL (as with every CSV reader that treats
an empty field as missing); the empty text is a null token of the lake, so
cleaned tables never hold one.

Spark's own reader gives a multi-line CSV file to one task.  The typed and the
checked readers let many tasks share one: they read it by lines where no record
has more than one, and else cut it at record borders first.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.inference import cast_to, infer_types
from ..functions.nulls import NULL_TOKENS, map_null_tokens, q
from ..session import stored
from .records import csv_records, files_to_cut, unquoted_text
from .sinks import check_not_overlapping


@dataclass(frozen=True)
class Dialect:
    sep: str = ","
    quote: str = '"'
    escape: str = '"'
    multiline: bool = True
    encoding: str = "UTF-8"

    def read_options(self) -> dict[str, str]:
        return {"header": "true", "sep": self.sep, "quote": self.quote,
                "escape": self.escape, "multiLine": str(self.multiline).lower(),
                "encoding": self.encoding, "mode": "PERMISSIVE",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

    def write_options(self) -> dict[str, str]:
        return {"header": "true", "sep": self.sep, "quote": self.quote,
                "escape": self.escape, "encoding": self.encoding,
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "nullValue": "", "emptyValue": '""', "lineSep": "\n"}


COMMA = Dialect(",")
SEMICOLON = Dialect(";")


def write_csv(df: DataFrame, path: str, dialect: Dialect = COMMA,
              mode: str = "overwrite", single_file: bool = False) -> None:
    """Write ``df`` as a folder of CSV part files with one header line each and
    no index column.  Overwrites the destination by default, but refuses to
    overwrite an input of ``df``.  ``single_file`` writes exactly one part, for
    results small enough for one task, such as reports."""
    check_not_overlapping(df, path)
    if single_file:
        df = df.coalesce(1)
    (df.write.mode(mode).options(**dialect.write_options()).csv(path))


def read_csv_raw(spark: SparkSession, path: str, dialect: Dialect = COMMA) -> DataFrame:
    """Every column as text, header names kept exactly; only an empty field
    reads as NULL, so tokens such as 'NA' stay text."""
    return spark.read.options(**dialect.read_options()).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str,
             dialect: Dialect = COMMA) -> DataFrame:
    """Read with a known schema (no inference); header names are skipped."""
    return spark.read.options(**dialect.read_options()).schema(schema).csv(path)


def read_csv_typed(spark: SparkSession, path: str, dialect: Dialect = COMMA,
                   tokens=NULL_TOKENS, types: list[tuple[str, str]] | None = None,
                   strict: bool = False) -> DataFrame:
    """Read text columns, map null tokens to NULL, then cast each column to
    the type inferred over the whole file, unless ``types`` gives them.

    Over-long records keep the fields that the header names.  A warning tells
    their number, or an error if ``strict``; :func:`read_csv_reporting` returns
    what else they hold."""
    found = read_csv_reporting(spark, path, dialect, tokens, types)
    overlong = found.where("overlong").count()
    if overlong:
        message = f"{overlong} records of {path} have more fields than the header"
        if strict:
            raise ValueError(message)
        warnings.warn(message, stacklevel=2)
    return found.drop("overlong", CORRUPT)


def field_count(text, sep: str = ",", quote: str = '"'):
    """Number of fields in one raw CSV record (separators outside quotes + 1)."""
    unquoted = unquoted_text(text, sep, quote)
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(sep), F.lit(""))) + 1


CORRUPT = "_corrupt_record"


def read_csv_checked(spark: SparkSession, path: str, columns: list[str],
                     dialect: Dialect = COMMA) -> DataFrame:
    """Parse CSV files against their header's columns, keeping the raw text of
    every record whose field count differs in ``_corrupt_record``.

    Many tasks share a file.  Spark's own reader takes the files whose records are
    single lines; the others are cut at record borders first."""
    schema = ", ".join(f"{q(c)} string" for c in [*columns, CORRUPT])
    options = dialect.read_options() | {"columnNameOfCorruptRecord": CORRUPT}
    # Without a header there is no column for Spark's reader to fill.
    special = files_to_cut(spark, path, dialect.sep, dialect.quote) if columns else None
    if special != []:
        records = csv_records(spark, path, dialect.sep, dialect.quote, special).select(
            F.from_csv("value", schema, {k: v for k, v in options.items() if k not in ("header", "encoding")}).alias("r"))
        records = records.select("r.*")
        if special is None:
            return records
    by_line = spark.read.schema(schema).options(
        **options | {"multiLine": "false", "lineSep": "\n", "columnPruning": "false"}).csv(path)
    # Spark refuses queries of the raw text alone, so its column refers to another one.
    text = F.when(F.coalesce(q(columns[0]), CORRUPT).isNotNull(), F.col(CORRUPT))
    if not special:
        return by_line.withColumn(CORRUPT, text)
    return by_line.where(~F.col("_metadata.file_path").isin(special)).withColumn(CORRUPT, text).unionByName(records)


def is_overlong(columns: list[str], dialect: Dialect):
    """Whether a record of :func:`read_csv_checked` has more fields than ``columns``."""
    return F.coalesce(field_count(F.col(CORRUPT), dialect.sep, dialect.quote) > len(columns), F.lit(False))


def read_csv_reporting(spark: SparkSession, path: str, dialect: Dialect = COMMA,
                       tokens=NULL_TOKENS, types: list[tuple[str, str]] | None = None) -> DataFrame:
    """Read like :func:`read_csv_typed`, returning over-long records with the rest.

    Such a record keeps its first fields in their columns, has ``overlong``
    true and its whole raw text in ``_corrupt_record``; a short one has NULL
    in the columns it lacks.  The files are parsed once."""
    columns = read_csv_raw(spark, path, dialect).columns
    parsed = map_null_tokens(stored(read_csv_checked(spark, path, columns, dialect), "csv"), tokens)
    if types is None:
        types = infer_types(parsed.drop(CORRUPT))
    return (cast_to(parsed, [*types, (CORRUPT, "string")]).withColumn("overlong", is_overlong(columns, dialect))
            .withColumn(CORRUPT, F.when(F.col("overlong"), F.col(CORRUPT))))


def header_fields(text, columns: list[str], dialect: Dialect = COMMA):
    """The fields of the raw record ``text`` under ``columns``, each as text."""
    schema = ", ".join(f"{q(c)} string" for c in columns)
    return F.from_csv(text, schema, {k: v for k, v in dialect.read_options().items() if k not in ("header", "encoding")})


def extra_field(columns: list[str], dialect: Dialect = COMMA):
    """The first field beyond ``columns`` of the record in ``_corrupt_record``, without its quoting."""
    names = [f"f{i}" for i in range(len(columns) + 1)]
    return header_fields(F.col(CORRUPT), names, dialect)[names[-1]]
