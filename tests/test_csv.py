"""CSV dialects: round trips keep awkward values; ragged records are set aside."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from idolake.sources.csv import (COMMA, SEMICOLON, read_csv, read_csv_raw, read_csv_reporting,
                                 read_csv_typed, write_csv)
from idolake.sources.quarantine import quarantine_ragged

# Awkward values, made up for the test.
AWKWARD = [
    (1, 'say "hi"', "a,b", "line1\nline2", 1.5),
    (2, "  padded  ", "\ttab\t", "한국어 텍스트", None),
    (3, None, "semi;colon", "ends with \\", 0.1),
    (4, "NA", "x", "crlf\r\nin value", 1e-7),
]
SCHEMA = "line_no bigint, a string, b string, c string, x double"


def _dir():
    return tempfile.mkdtemp(prefix="idolake-csv-")


def test_comma_round_trip(spark):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    path = _dir() + "/t.csv"
    write_csv(df, path, COMMA)
    write_csv(df, path, COMMA)
    back = read_csv(spark, path, df.schema, COMMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_semicolon_round_trip(spark):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    path = _dir() + "/t.csv"
    write_csv(df, path, SEMICOLON)
    back = read_csv(spark, path, df.schema, SEMICOLON)
    assert sorted(back.collect()) == sorted(df.collect())
    text = "".join(r.value for r in spark.read.text(path).collect())
    assert '"semi;colon"' in text


def test_empty_string_reads_back_as_null(spark):
    df = spark.createDataFrame([(1, "")], "line_no bigint, a string")
    path = _dir() + "/t.csv"
    write_csv(df, path, COMMA)
    assert read_csv(spark, path, df.schema, COMMA).first().a is None


def test_raw_read_keeps_tokens_and_typed_read_maps_them(spark):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    path = _dir() + "/t.csv"
    write_csv(df, path, COMMA)
    raw = {r.line_no: r for r in read_csv_raw(spark, path).collect()}
    assert raw["4"].a == "NA" and raw["1"].line_no == "1"
    typed = read_csv_typed(spark, path)
    assert dict(typed.dtypes)["line_no"] == "bigint" and dict(typed.dtypes)["x"] == "double"
    rows = {r.line_no: r for r in typed.collect()}
    assert rows[4].a is None and rows[4].b == "x"
    assert rows[2].a == "  padded  "


def test_quarantine_sets_aside_ragged_records(spark):
    base = _dir()
    lines = ["k,a,b", "1,x,y", "2,x", "3,x,y,z", '4,"q,uoted",y', '5,"multi\nline",y', "6,,"]
    src = base + "/in.csv"
    with open(src, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    q = quarantine_ragged(spark, src, ["k", "a", "b"], base + "/good", base + "/bad",
                          types={"k": "bigint"})
    assert sorted((r.line_no, r.field_count) for r in q.collect()) == [(2, 2), (3, 4)]
    good = spark.read.parquet(base + "/good")
    assert sorted(r.k for r in good.collect()) == [1, 4, 5, 6]
    assert good.where(F.col("k") == 5).first().a == "multi\nline"


def test_over_long_records_are_reported_and_keep_their_first_fields(spark):
    src = _dir() + "/in.csv"
    with open(src, "w", encoding="utf-8") as fh:
        fh.write('k,a,b\n1,x,y\n2,x\n3,x,NA,z\n4,"q,uo\nted",y\n')
    rows = {tuple(r) for r in read_csv_reporting(spark, src).select(
        "k", "a", "b", "overlong", "_corrupt_record").collect()}
    assert rows == {(1, "x", "y", False, None), (2, "x", None, False, None),
                    (3, "x", None, True, "3,x,NA,z"), (4, "q,uo\nted", "y", False, None)}
