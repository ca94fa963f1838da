"""Files cut into many small blocks give the records that one reader finds."""

import csv
import io
import random
import tempfile

import pyarrow as pa
import pytest

from idolake.sources.csv import COMMA, extra_field, field_count, read_csv_checked, read_csv_reporting, read_csv_typed


@pytest.fixture
def tiny_blocks(spark):
    """Splits of 37 bytes, so that most records cross a border and some span several blocks."""
    names = {"spark.sql.files.maxPartitionBytes": "37", "spark.sql.files.openCostInBytes": "0"}
    before = {n: spark.conf.get(n) for n in names}
    for n, v in names.items():
        spark.conf.set(n, v)
    yield
    for n, v in before.items():
        spark.conf.set(n, v)


def folder(*texts):
    path = tempfile.mkdtemp(prefix="idolake-records-")
    for i, text in enumerate(texts):
        with open(f"{path}/part-{i}.csv", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    return path


def odd_file(rng, n):
    """Made-up records with line breaks, doubled and stray quotes, separators and long fields."""
    field = lambda: rng.choice(["", "a", '5" vinyl', 'x"y"z', '"q,1"', '"two\nlines"', '"a ""b""\n\n,c"', "한국어",
                                '"' + "long\n" * rng.randint(5, 40) + '"', '""'])
    return "k,a,b\n" + "".join(f"{i},{field()},{field()}\n" for i in range(n))


def test_windows_line_ends_and_blank_lines(spark):
    rows = read_csv_checked(spark, folder('k,a\r\n1,x\r\n\r\n2,"y\r\nz"\r\n'), ["k", "a"]).collect()
    assert sorted((r.k, r.a) for r in rows) == [("1", "x"), ("2", "y\r\nz")]


def test_over_long_records_do_not_pass_in_silence(spark):
    path = folder('k,a\n1,x\n2,"y,1","z ""2""",3\n3,w\n')
    with pytest.warns(UserWarning, match="1 records of"):
        assert sorted(map(tuple, read_csv_typed(spark, path).collect())) == [(1, "x"), (2, "y,1"), (3, "w")]
    with pytest.raises(ValueError, match="more fields than the header"):
        read_csv_typed(spark, path, strict=True)
    report = read_csv_reporting(spark, path).where("overlong").select("k", extra_field(["k", "a"], COMMA)).collect()
    assert [tuple(r) for r in report] == [(2, 'z "2"')]


def test_empty_file_has_no_columns_and_no_rows(spark):
    read = read_csv_typed(spark, folder(""))
    assert (read.columns, read.collect()) == ([], [])
