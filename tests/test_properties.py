"""Properties on random small tables: dedup against a plain-Python version,
and CSV round trips of arbitrary text."""

from __future__ import annotations

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from idolake.operators.cleaning import dedup_keep_first, duplicate_count
from idolake.sources.csv import COMMA, SEMICOLON, read_csv, write_csv

CELL = st.one_of(st.none(), st.sampled_from(["a", "A", " a", "b", "ß", "한"]))
ROWS = st.lists(st.tuples(CELL, CELL), min_size=0, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=ROWS)
def test_dedup_keeps_first_copy(spark, rows):
    data = [(i + 1, a, b) for i, (a, b) in enumerate(rows)]
    df = spark.createDataFrame(data, "line_no bigint, a string, b string")
    first = {}
    for line, a, b in data:
        first.setdefault((a, b), line)
    got = sorted(tuple(r) for r in dedup_keep_first(df).collect())
    assert got == sorted((line, a, b) for (a, b), line in first.items())
    again = sorted(tuple(r) for r in dedup_keep_first(dedup_keep_first(df)).collect())
    assert again == got
    assert duplicate_count(df).first().duplicates + len(got) == len(data)


TEXT = st.text(alphabet=st.sampled_from(list('ab ,;"\n\r\t\\é한') + [" "]), min_size=1,
               max_size=12)


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=15),
       semicolon=st.booleans())
def test_csv_round_trip_of_arbitrary_text(spark, values, semicolon):
    dialect = SEMICOLON if semicolon else COMMA
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k bigint, v string")
    path = tempfile.mkdtemp(prefix="idolake-prop-") + "/t.csv"
    write_csv(df, path, dialect)
    back = sorted(tuple(r) for r in read_csv(spark, path, df.schema, dialect).collect())
    assert back == sorted((i, v) for i, v in enumerate(values))
