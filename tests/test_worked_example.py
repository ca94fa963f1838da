"""A few listings followed by hand from raw rows to the dashboard.

All names, links and counts are made up for the test."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from idolake.operators.numbering import dense_number
from idolake.plans import lake as lake_jobs
from idolake.plans import queries, reports
from idolake.plans.layers import group_dim, silver, video_dim
from idolake.session import work_dir
from idolake.sources.csv import read_csv_raw, write_csv
from idolake.streaming import jobs as stream

LONG, SHORT = "https://vidstream.example/watch?v=", "https://vids.example/"
COUNTS = {"a1": '"viewCount":"1000","likeCount":"50","commentCount":"5"',
          "b2": '"viewCount":"200","likeCount":"50"', "c3": '"viewCount":"3000000000"',
          "d4": '"viewCount":"0","likeCount":"0"'}
RESPONSE = ("video_id string, fetched_at timestamp, landed_at timestamp, http_status int, "
            "body string, error string")


def responses(spark, counts, at="2026-11-10 01:00:00"):
    rows = [(v, at, '{"items":[{"statistics":{%s}}]}' % c if c else '{"items":[]}')
            for v, c in counts.items()]
    return spark.createDataFrame(rows, "video_id string, at string, body string").selectExpr(
        "video_id", "cast(at as timestamp) fetched_at", "cast(at as timestamp) landed_at",
        "200 http_status", "body", "cast(null as string) error")


@pytest.fixture(scope="module")
def root(spark):
    folder = tempfile.mkdtemp(prefix="idolake-example-")

    def table(name, schema, *rows):
        numbered = [(i, *row) for i, row in enumerate(rows, 1)]
        spark.createDataFrame(numbered, "line_no bigint, " + schema).write.parquet(f"{folder}/{name}.parquet")

    groups = "name string, debut string, active string, company string"
    table("boy_groups", groups, ("Alpha", "2013", "Yes", "X"), ("Echo", "2013", "No", "X"),
          ("Alpha", "2013", "Yes", "X"), ("", "2015", "No", "Y"))
    table("girl_groups", groups, (" Nova ", "2016", "Yes", "Y"), ("ECHO", "2016", "Yes", None))
    table("idols", "stage_name string, group_name string, country string", ("Ari", None, "South Korea"),
          ("Ari", None, "South Korea"), ("Ari", None, "Japan"), ("Bo", None, "NA"), ("Bo", None, None))
    table("music_videos", "published string, artist string, video_url string, video_type string, release string",
          *[(*row, "Major", None) for row in (
              ("2020-01-05", "ALPHA ", SHORT + "a1"), ("2020-01-05", "ALPHA ", SHORT + "a1"),
              ("2020-06-01", "echo", LONG + "b2"), ("2021-01-01", "Nova", SHORT + "c3"),
              ("2021-02-01", "Nova", SHORT + "d4"), ("2021-03-01", "Alpha", LONG + "a1&t=5"),
              ("2021-04-01", "Alpha", "https://clips.example/x"), ("2021-05-01", "Solo", SHORT + "a1"),
              ("2021-06-01", None, SHORT + "b2"), ("2021-07-01", "Alpha", SHORT + "gone"))])
    responses(spark, {**COUNTS, "gone": None}).write.parquet(f"{folder}/video_responses.parquet")
    return folder


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_star_schema(spark, root):
    videos = video_dim(spark, root).select("id_video", "artist", "vues", "likes", "comments", "ratio_engagement")
    assert rows(videos) == {
        (1, "alpha", 1000, 50, 5, 0.05), (2, "echo", 200, 50, 0, 0.25), (3, "nova", 3000000000, 0, 0, 0.0),
        (4, "nova", 0, 0, 0, None), (5, "alpha", None, None, None, None), (6, "alpha", None, None, None, None),
        (7, "solo", 1000, 50, 5, 0.05), (8, None, 200, 50, 0, 0.25), (9, "alpha", None, None, None, None)}
    assert rows(group_dim(spark, root).select("genre", "id_group", "nom_du_groupe")) == {
        ("Boy Group", 1, "alpha"), ("Boy Group", 2, "echo"), ("Boy Group", 3, None),
        ("Girl Group", 1, "nova"), ("Girl Group", 2, "echo")}
    facts = queries.star_facts(spark, root).select("id_video", "nom_du_groupe").collect()
    assert sorted(facts, key=str) == sorted(
        [(1, "alpha"), (2, "echo"), (2, "echo"), (3, "nova"), (8, None)], key=str)


def test_dashboard_is_published_and_replaced(spark, root):
    got = rows(queries.publish_dashboard(spark, root))
    assert {r for r in got if r[0] == "yearly_engagement" and r[2] in ("total_views", "mean_ratio")} == {
        ("yearly_engagement", "2020", "total_views", 1200.0), ("yearly_engagement", "2020", "mean_ratio", 0.15),
        ("yearly_engagement", "2021", "total_views", 3000001200.0), ("yearly_engagement", "2021", "mean_ratio", 0.1)}
    assert {r[1:] for r in got if r[0] == "videos_per_year"} == {("2020", "videos", 2.0), ("2021", "videos", 7.0)}
    assert {r[1:] for r in got if r[0] == "genre_performance"} == {
        ("Boy Group", "rows", 3.0), ("Boy Group", "views", 1400.0), ("Boy Group", "likes", 150.0),
        ("Girl Group", "rows", 2.0), ("Girl Group", "views", 3000000200.0), ("Girl Group", "likes", 50.0)}
    assert {r[1:] for r in got if r[0] == "top_groups" and r[2] == "total_views"} == {
        ("1", "total_views", 3000000000.0), ("2", "total_views", 1000.0), ("3", "total_views", 200.0),
        ("4", "total_views", 200.0), ("5", "total_views", 200.0)}
    assert {r[1:] for r in got if r[0] == "idols_by_country" and r[2] == "idols"} == {
        ("South Korea", "idols", 1.0), ("Japan", "idols", 1.0), (None, "idols", 1.0)}
    assert {r[1:] for r in got if r[0] == "group_survival" and r[2] == "survival"} == {
        ("2013", "survival", 0.5), ("2015", "survival", 0.0), ("2016", "survival", 1.0)}

    lake = lake_jobs.Lake(work_dir(spark, "dashboard-test"))
    for ratio in (0.5, 0.25):
        report = spark.createDataFrame([("x;y", ratio), (None, None)], "name string, ratio double")
        back = lake_jobs.publish_dashboard(spark, lake, {"shares": ("name", report.repartition(4))})
        assert rows(back) == {("shares", "x;y", "ratio", ratio), ("shares", None, "ratio", None)}
        files = [f for f in os.listdir(lake.csv("gold", "shares").removeprefix("file:")) if f.endswith(".csv")]
        assert len(files) == 1


def test_misspelled_artists_are_one_character_off(spark):
    groups = spark.createDataFrame([("nova",), ("nova",), ("écho",), ("a",), (None,)], "nom_du_groupe string")
    names = ["nva", "nova", "novas", "nvoa", "xova", "echo", "cho", "", "ab", "bc", None, "nva"]
    artists = spark.createDataFrame([(n,) for n in names], "artist string")
    assert rows(reports.misspelled_artists(artists, groups)) == {
        ("nva", "nova", 2), ("novas", "nova", 1), ("xova", "nova", 1), ("echo", "écho", 1), ("cho", "écho", 1),
        ("", "a", 1), ("ab", "a", 1)}


def test_held_out_videos_are_predicted_by_level(spark):
    videos = spark.createDataFrame(
        [(1, "a", 10, "v1"), (2, "b", 1000, "v2"), (5, "a", 100, "v5"), (6, "b", 100, "v5"), (7, "a", None, "v7")],
        "id_video bigint, artist string, vues bigint, id string").selectExpr(
        "*", "vues likes", "cast(vues as double) ratio_engagement", f"concat('{SHORT}', id) lien_video",
        "'Major' video_type", "cast(null as string) release")
    groups = spark.createDataFrame([("Boy Group", "a", "X", "2013"), ("Girl Group", "b", "X", None)],
                                   "genre string, nom_du_groupe string, company string, debut string")
    # Training: 1 for a and 3 for b, 2 on average; both listings of v5 are 2.
    got = {r["factor"]: r for r in reports.holdout_accuracy(videos, groups).collect()}
    assert {f: (r["rows"], round(r["rmse"], 9), r["rank"]) for f, r in got.items()} == {
        "genre": (2, 1.0, 4), "debut_year": (2, 1.0, 4), "company": (2, 0.0, 1), "video_type": (2, 0.0, 1),
        "release": (2, 0.0, 1)}
    assert all(math.isclose(r["baseline_rmse"], 0, abs_tol=1e-9) for r in got.values())


def test_upsert_rewrites_only_buckets_with_newer_metrics(spark, root):
    path = work_dir(spark, "upsert-test") + "/videos"
    lake_jobs.write_bucketed(lake_jobs.enriched_with_version(
        silver(spark, root, "music_videos"), responses(spark, COUNTS)), path)

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(path.removeprefix("file:"))
                for f in names if f.endswith(".parquet")}

    def views():
        return {r["line_no"]: r["views"] for r in spark.read.parquet(path).collect()}

    before, first = files(), views()
    lake_jobs.upsert_metrics(spark, path, responses(spark, {"a1": '"viewCount":"1"'}, "2026-11-01 00:00:00"))
    assert files() == before
    newer = responses(spark, {"a1": '"viewCount":"1500"'}, "2026-12-01 00:00:00")
    lake_jobs.upsert_metrics(spark, path, newer)
    after = files()
    assert views() == {**first, 1: 1500, 8: 1500}
    changed = {os.path.dirname(f) for f in before ^ after}
    assert len(changed) == 1 and before & after
    lake_jobs.upsert_metrics(spark, path, newer)
    assert files() == after


def test_buckets_follow_the_join_that_fills_them(spark, root):
    path = work_dir(spark, "bucket-test") + "/videos"
    lake_jobs.write_bucketed(lake_jobs.enriched_with_version(
        silver(spark, root, "music_videos"), responses(spark, COUNTS)), path)
    dealt = spark.read.parquet(path).repartition(lake_jobs.BUCKETS, "video_id")
    assert dealt.where(F.spark_partition_id() != F.col(lake_jobs.BUCKET)).count() == 0


def test_outcomes_by_upload_age_survive_a_restart(spark):
    base = tempfile.mkdtemp(prefix="idolake-upload-age-")
    uploads = spark.createDataFrame([("a1", date(2026, 11, 1)), ("b2", date(2020, 1, 1))],
                                    "video_id string, uploaded date")
    for day in ("2026-12-01", "2026-12-02"):
        responses(spark, {**COUNTS, "a1": None}, f"{day} 10:00:00").coalesce(1).write.mode("append").parquet(
            base + "/in")
        arriving = stream.read_stream(spark, base + "/in", RESPONSE, files_per_trigger=1)
        for _ in range(2):
            stream.outcomes_by_upload_age(arriving, uploads, base + "/log", base + "/checkpoint")
    assert rows(stream.current_outcomes_by_upload_age(spark, base + "/log")) == {
        (date(2026, 12, 1), "new", 1, 0, 1), (date(2026, 12, 1), "old", 1, 1, 0),
        (date(2026, 12, 1), "unknown", 2, 2, 0), (date(2026, 12, 2), "old", 2, 1, 1),
        (date(2026, 12, 2), "unknown", 2, 2, 0)}


def test_numbers_follow_the_order_despite_outliers(spark):
    keys = spark.range(1, 5001).union(spark.createDataFrame([(-10**15,), (10**15,)], "id bigint"))
    numbered = dense_number(keys, "id", "n").orderBy("id").collect()
    assert [r["n"] for r in numbered] == list(range(1, 5003))


def test_an_input_is_never_overwritten(spark):
    path = work_dir(spark, "csv-test") + "/x.csv"
    write_csv(spark.range(3).repartition(3), path, single_file=True)
    back = read_csv_raw(spark, path)
    with pytest.raises(ValueError, match="overlaps"):
        write_csv(back.where(F.col("id") > 0), path)
    assert back.count() == 3
