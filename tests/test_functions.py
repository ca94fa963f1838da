"""Column functions against hand-made edge cases and plain-Python versions."""

from __future__ import annotations

import json
import re

from pyspark.sql import functions as F

from idolake.functions import (link_problem, normalise_key, null_if_token,
                               release_date, video_id, with_statistics, year_of)
from idolake.functions.inference import infer_types, union_type
from idolake.functions.nulls import NULL_TOKENS


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def test_null_tokens_exact_and_case_sensitive(spark):
    values = list(NULL_TOKENS) + ["na", " NA", "NA ", "Nan", "none", "x", None]
    got = [r[0] for r in one_col(spark, values).select(null_if_token(F.col("x"))).collect()]
    assert got[:len(NULL_TOKENS)] == [None] * len(NULL_TOKENS)
    assert got[len(NULL_TOKENS):] == ["na", " NA", "NA ", "Nan", "none", "x", None]


def test_normalise_key_matches_python_lower_strip(spark):
    values = ["  ALPHA\t", " Nova　", "A B", "ΟΔΟΣ", "\x1cX\x1f", "   ", None, "Ünïcode  "]
    got = [r[0] for r in one_col(spark, values).select(normalise_key(F.col("x"))).collect()]
    assert got == [None if v is None else v.lower().strip() for v in values]
    again = one_col(spark, got).select(normalise_key(F.col("x"))).collect()
    assert [r[0] for r in again] == got


def _py_video_id(url):
    if url is None:
        return None
    if "vidstream.example" in url:
        out = url.split("v=")[-1]
    elif "vids.example" in url:
        out = url.split("/")[-1]
    else:
        return None
    return out or None


def test_video_id_rules(spark):
    urls = ["https://vidstream.example/watch?v=abc", "https://vidstream.example/watch?v=abc&t=5",
            "https://vidstream.example/embed/xyz", "https://vids.example/x?si=1",
            "https://vids.example/x/", "https://clips.example/a", None,
            "https://m.vidstream.example/watch?v=a\t", "  https://vids.example/q  "]
    df = one_col(spark, urls).select("x", video_id(F.col("x")).alias("id"),
                                     link_problem(F.col("x")).alias("why"))
    rows = df.collect()
    assert [r.id for r in rows] == [_py_video_id(u) for u in urls]
    assert [r.why for r in rows] == [None, None, "no_v_param", None, "empty_id", "unknown_host",
                                    "missing", None, None]


def _py_stats(status, body):
    """Plain-Python reading of one response, for comparison."""
    if status != 200 or body is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    items = doc.get("items")
    if not isinstance(items, list) or not items or not isinstance(items[0], dict):
        return None
    stats = items[0].get("statistics")
    if not isinstance(stats, dict):
        return None
    out = []
    for key in ("viewCount", "likeCount", "commentCount"):
        if key not in stats:
            out.append(0)
            continue
        v = stats[key]
        if isinstance(v, bool):
            return None
        if isinstance(v, int):
            n = v
        elif isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
            n = int(v)
        else:
            return None
        if not -2**63 <= n < 2**63:
            return None
        out.append(n)
    return tuple(out)


# Response bodies below are made up for the test.
BODIES = [
    (200, '{"items":[{"statistics":{"viewCount":"1000","likeCount":"50","commentCount":"5"}}]}'),
    (200, '{"items":[{"statistics":{"viewCount":"200","likeCount":50}}]}'),
    (200, '{"items":[{"statistics":{}}]}'),
    (200, '{"items":[{"statistics":{"viewCount":"12.0"}}]}'),
    (200, '{"items":[{"statistics":{"viewCount":12.0}}]}'),
    (200, '{"items":[{"statistics":{"likeCount":"many"}}]}'),
    (200, '{"items":[]}'),
    (200, '{"items":"x"}'),
    (200, '{"items":[{"snippet":{}}]}'),
    (200, '[1,2]'),
    (200, '{"items":[{"statistics":{"viewCount":"1'),
    (200, '{"items":[{"statistics":{}}]}]'),
    (200, '{"items":[{"statistics":{}}]}] x'),
    (200, '{"items":[{"statistics":{}}]},0] x'),
    (200, '{"items":[{"statistics":{}}]}, 1'),
    (200, None),
    (404, '{"error":{"code":404}}'),
    (200, '{"items":[{"statistics":{"viewCount":"-3","commentCount":"+7"}}]}'),
    (200, '{"items":[{"statistics":{"viewCount":99999999999999999999}}]}'),
    (200, '{"items":[{"statistics":{"viewCount":" 12"}}]}'),
]


def test_statistics_match_plain_python(spark):
    df = spark.createDataFrame(BODIES, "s int, b string")
    rows = with_statistics(df, "s", "b", "r").select("r").collect()
    for (status, body), row in zip(BODIES, rows):
        want = _py_stats(status, body)
        r = row.r
        got = (r.views, r.likes, r.comments) if r.usable else None
        assert got == want, (body, got, want)
        assert (r.reason is None) == r.usable


def test_statistics_on_stored_responses_match_plain_python(spark, small_root):
    df = spark.read.parquet(f"{small_root}/video_responses.parquet")
    rows = with_statistics(df, out="r").select("http_status", "body", "r").collect()
    for row in rows:
        want = _py_stats(row.http_status, row.body)
        got = (row.r.views, row.r.likes, row.r.comments) if row.r.usable else None
        assert got == want, row.body


def test_year_of(spark):
    values = ["2013", " 2013-06-13 ", "2013/06/13", "2013.06.13", "2013-06/13", "2021-02-30",
              "2020-02-29", "TBA", "13", None, "2013-6-13", "\t1999 "]
    got = [r[0] for r in one_col(spark, values).select(year_of(F.col("x"))).collect()]
    assert got == [2013, 2013, 2013, 2013, None, None, 2020, None, None, None, None, 1999]
    dates = [r[0] for r in one_col(spark, values).select(release_date(F.col("x"))).collect()]
    assert [d.isoformat() if d else None for d in dates] == [
        None, "2013-06-13", "2013-06-13", None, None, None, "2020-02-29", None, None, None,
        None, None]


def test_type_inference(spark):
    df = spark.createDataFrame(
        [("1", "1.5", "True", "2013-06-13", None, " 1", "9223372036854775808"),
         ("-2", "1e3", "false", "x", None, "2", "1"),
         (None, ".5", None, None, None, None, None)],
        "a string, b string, c string, d string, e string, f string, g string")
    assert infer_types(df) == [("a", "bigint"), ("b", "double"), ("c", "boolean"),
                               ("d", "string"), ("e", "double"), ("f", "string"),
                               ("g", "double")]
    assert union_type("bigint", "double") == "double"
    assert union_type("bigint", "string") == "string"
    assert union_type(None, "boolean") == "boolean"


def test_clean_video_id(spark):
    from idolake.functions import clean_video_id
    urls = ["https://vidstream.example/watch?v=abc&t=5", "https://vids.example/x?si=1",
            "https://vids.example/x/", " https://m.vidstream.example/watch?v=q\t",
            "https://vidstream.example/embed/z", "https://clips.example/a", None, "not a url"]
    got = [r[0] for r in one_col(spark, urls).select(clean_video_id(F.col("x"))).collect()]
    assert got == ["abc", "x", "x", "q", None, None, None, None]
