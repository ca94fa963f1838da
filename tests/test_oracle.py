"""Each query with a SQL statement of its result must return the same rows
(order aside, floats to 9 significant digits) as DuckDB running that SQL
over the same landing tables: a small sample and a table set full of
nulls, repeated rows and repeated keys."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from idolake.plans import queries as batch_queries
from idolake.plans import tracing
from idolake.plans.sql import oracle_queries
from idolake.streaming import jobs as stream_queries

from .compare import diff

TABLES = ("boy_groups", "girl_groups", "idols", "music_videos", "video_responses",
          "blob_inventory")


def _query(name):
    for module in (batch_queries, tracing, stream_queries):
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    return None


CASES = sorted(n for n in oracle_queries() if _query(n) is not None)


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{Path(root) / (t + '.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["odd", "small"])
def test_query_matches_sql(spark, small_root, odd_root, name, which):
    root = small_root if which == "small" else odd_root
    expected = duck(root, oracle_queries()[name])
    got = [tuple(r) for r in _query(name)(spark, root).collect()]
    missing, extra = diff(expected, got)
    assert not missing and not extra, f"{name}: missing {missing} extra {extra}"
