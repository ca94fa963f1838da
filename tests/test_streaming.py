"""Streaming jobs: any arrival order, late rows, and restarts give the batch
result without losing or double-counting rows."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from idolake.operators.metrics import latest_metrics, parse_responses
from idolake.streaming import changelog
from idolake.streaming import jobs as S
from idolake.sources.tables import read_table

from .compare import diff


def _arrivals(spark, root, name, pieces=4):
    """The table split into files that arrive out of order (newest first)."""
    base = tempfile.mkdtemp(prefix="idolake-arrive-")
    df = read_table(spark, root, name)
    order = F.col("landed_at") if "landed_at" in df.columns else F.col("line_no")
    ranked = df.withColumn("__piece", F.ntile(pieces).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order.desc())))
    for i in range(1, pieces + 1):
        ranked.where(F.col("__piece") == i).drop("__piece").coalesce(1) \
            .write.mode("overwrite").parquet(f"{base}/src/{i:02d}")
    return base, df.schema


def _latest_batch(spark, root):
    return latest_metrics(parse_responses(read_table(spark, root, "video_responses")))


def test_latest_metrics_stream_in_any_order_and_restart(spark, small_root):
    base, schema = _arrivals(spark, small_root, "video_responses")
    ckpt, log = base + "/ckpt", base + "/log"
    first = S.read_stream(spark, base + "/src/0[1-2]", schema, files_per_trigger=1)
    S.latest_metrics_stream(first, log, ckpt)
    rest = S.read_stream(spark, base + "/src/0[1-4]", schema, files_per_trigger=1)
    S.latest_metrics_stream(rest, log, ckpt)
    S.latest_metrics_stream(rest, log, ckpt)
    got = [tuple(r) for r in S.current_latest_metrics(spark, log).collect()]
    want = [tuple(r) for r in _latest_batch(spark, small_root).collect()]
    assert diff(want, got) == ([], [])


def test_dedup_responses_stream(spark, small_root):
    base, schema = _arrivals(spark, small_root, "video_responses", pieces=3)
    s = S.read_stream(spark, base + "/src/*", schema, files_per_trigger=1)
    S.dedup_responses(s, base + "/out", base + "/ckpt")
    S.dedup_responses(s, base + "/out", base + "/ckpt")
    got = [tuple(r) for r in spark.read.parquet(base + "/out").collect()]
    want = [tuple(r) for r in read_table(spark, small_root, "video_responses").distinct().collect()]
    assert diff(want, got) == ([], [])


def test_silver_stream_when_later_copy_arrives_first(spark, odd_root):
    base, schema = _arrivals(spark, odd_root, "music_videos", pieces=3)
    s = S.read_stream(spark, base + "/src/*", schema, files_per_trigger=1)
    S.silver_stream(s, base + "/log", base + "/ckpt")
    got = [tuple(r) for r in S.current_silver(spark, base + "/log", schema.fieldNames()).collect()]
    from idolake.plans.layers import silver
    want = [tuple(r) for r in silver(spark, odd_root, "music_videos").collect()]
    assert diff(want, got) == ([], [])


def test_hourly_outcomes_count_every_row(spark, small_root):
    base, schema = _arrivals(spark, small_root, "video_responses", pieces=3)
    s = S.read_stream(spark, base + "/src/*", schema, files_per_trigger=1)
    S.hourly_outcomes(s, base + "/out", base + "/ckpt")
    out = spark.read.parquet(base + "/out")
    total = out.agg(F.sum("responses"), F.sum("usable") + F.sum("failed")).first()
    n = read_table(spark, small_root, "video_responses").count()
    assert total[0] == n and total[1] == n


def test_continuous_mode_returns_running_query(spark, small_root):
    base, schema = _arrivals(spark, small_root, "video_responses", pieces=2)
    s = S.read_stream(spark, base + "/src/*", schema, files_per_trigger=1)
    running = S.latest_metrics_stream(s, base + "/log", base + "/ckpt", available_now=False)
    try:
        running.processAllAvailable()
    finally:
        running.stop()
    got = [tuple(r) for r in S.current_latest_metrics(spark, base + "/log").collect()]
    want = [tuple(r) for r in _latest_batch(spark, small_root).collect()]
    assert diff(want, got) == ([], [])


def test_silver_stream_restart_keeps_first_copies(spark, odd_root):
    base, schema = _arrivals(spark, odd_root, "music_videos", pieces=4)
    ckpt, log = base + "/ckpt", base + "/log"
    S.silver_stream(S.read_stream(spark, base + "/src/0[1-2]", schema, files_per_trigger=1),
                    log, ckpt)
    rest = S.read_stream(spark, base + "/src/0[1-4]", schema, files_per_trigger=1)
    S.silver_stream(rest, log, ckpt)
    S.silver_stream(rest, log, ckpt)
    got = [tuple(r) for r in S.current_silver(spark, log, schema.fieldNames()).collect()]
    from idolake.plans.layers import silver
    want = [tuple(r) for r in silver(spark, odd_root, "music_videos").collect()]
    assert diff(want, got) == ([], [])


def test_compaction_keeps_the_latest_metrics(spark, small_root):
    base, schema = _arrivals(spark, small_root, "video_responses")
    ckpt, log = base + "/ckpt", base + "/log"
    S.latest_metrics_stream(S.read_stream(spark, base + "/src/0[1-2]", schema, files_per_trigger=1), log, ckpt)
    last = S.compact_latest_metrics(spark, log)
    assert last is not None and S.compact_latest_metrics(spark, log) is None
    compacted = changelog.read_log(spark, log)
    assert compacted.count() == compacted.select("video_id").distinct().count()
    S.latest_metrics_stream(S.read_stream(spark, base + "/src/0[1-4]", schema, files_per_trigger=1), log, ckpt)
    want = [tuple(r) for r in _latest_batch(spark, small_root).collect()]
    for _ in range(2):
        got = [tuple(r) for r in S.current_latest_metrics(spark, log).collect()]
        assert diff(want, got) == ([], [])
        S.compact_latest_metrics(spark, log)


def _enriched_batch(spark, root):
    from idolake.operators.metrics import attach_metrics
    from idolake.plans.layers import silver
    return [tuple(r) for r in attach_metrics(silver(spark, root, "music_videos"), _latest_batch(spark, root)).collect()]


@pytest.mark.parametrize("first", ["listings", "responses"])
def test_enriched_table_whichever_stream_comes_first(spark, odd_root, first):
    base, listed = _arrivals(spark, odd_root, "music_videos", pieces=2)
    answers, answered = _arrivals(spark, odd_root, "video_responses", pieces=2)

    def run(listings, responses):
        S.enrich_stream(S.read_stream(spark, f"{base}/src/{listings}", listed, files_per_trigger=1),
                        S.read_stream(spark, f"{answers}/src/{responses}", answered, files_per_trigger=1),
                        base + "/out")

    run(*(("0[1-2]", "01") if first == "listings" else ("01", "0[1-2]")))
    S.compact_enriched(spark, base + "/out")
    run("0[1-2]", "0[1-2]")
    got = [tuple(r) for r in S.current_enriched(spark, base + "/out", listed).collect()]
    assert diff(_enriched_batch(spark, odd_root), got) == ([], [])
