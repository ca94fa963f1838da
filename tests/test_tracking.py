"""Checks, histories and change lists against values worked out by hand."""

from __future__ import annotations

import tempfile
from datetime import date

import pytest

from idolake.plans import tracking

LINK = "https://vidstream.example/watch?v="
A, B = "aaaaaaaaaaa", "bbbbbbbbbbb"


@pytest.fixture(scope="module")
def root(spark):
    """Landing tables of a few rows, made up for the test."""
    folder = tempfile.mkdtemp(prefix="idolake-tracking-")

    def table(name, schema, *rows):
        spark.createDataFrame(list(rows), schema).write.parquet(f"{folder}/{name}.parquet")

    def response(video, at, views):
        body = f'{{"items":[{{"statistics":{{"viewCount":"{views}","likeCount":"1","commentCount":"0"}}}}]}}'
        return video, at, at, 200, body, None

    groups = "line_no bigint, name string, debut string"
    table("boy_groups", groups, (1, "Alpha", "2020-01-01"), (2, "Beta", "TBA"))
    table("girl_groups", groups, (1, " ALPHA", "2021-05-05"), (2, "NA", "2019-01-01"))
    table("idols", "line_no bigint, stage_name string, group_name string, country string",
          (1, "x", "alpha ", "Korea"), (2, "y", "Beta", None), (3, "z", "Nobody", "Korea"), (4, "w", None, "USA"))
    table("music_videos", "line_no bigint, published string, artist string, video_url string",
          (1, "2024-01-01", "Alpha", LINK + A), (2, "2024-02-01", "alpha x Beta", LINK + B),
          (3, "soon", "Nobody", None), (4, "2024-03-01", "beta", LINK + A))
    raw = spark.createDataFrame(
        [response(A, "2026-11-10T01:00:00Z", 100), response(A, "2026-11-10T23:30:00Z", 150),
         response(A, "2026-12-20T00:10:00Z", 300), response(B, "2026-12-20T00:10:00Z", 7)],
        "video_id string, fetched_at string, landed_at string, http_status int, body string, error string")
    raw.selectExpr("video_id", "cast(fetched_at as timestamp) fetched_at",
                   "cast(landed_at as timestamp) landed_at", "http_status", "body", "error"
                   ).write.parquet(f"{folder}/video_responses.parquet")
    return folder


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_every_rule_is_counted(spark, root):
    assert rows(tracking.validate_star_inputs(spark, root)) == {
        ("group_name_missing", 4, 1), ("group_name_shared", 4, 2), ("debut_unreadable", 4, 1),
        ("idol_group_unknown", 4, 1), ("artist_missing", 4, 0), ("artist_unknown", 4, 2),
        ("date_unreadable", 4, 1), ("link_unusable", 4, 1), ("metrics_missing", 4, 1)}


def test_history_has_the_last_metrics_of_each_day(spark, root):
    first, last = date(2026, 11, 10), date(2026, 12, 20)
    assert rows(tracking.video_metric_history(spark, root)) == {
        (A, first, 150, 1, 0, None, None), (A, last, 300, 1, 0, first, 150), (B, last, 7, 1, 0, None, None)}


def test_change_feed_lists_each_listing_of_a_changed_video(spark, root):
    assert rows(tracking.gold_change_feed(spark, root)) == {
        (1, "updated", 150, 300, 1, 1, 0, 0), (4, "updated", 150, 300, 1, 1, 0, 0),
        (2, "first_metrics", None, 7, None, 1, None, 0)}
    assert rows(tracking.gold_change_feed(spark, root, "2027-01-01T00:00:00Z")) == set()


def test_growth_and_credits_per_group(spark, root):
    groups = [("Boy Group", 1, "alpha"), ("Girl Group", 1, "alpha"), ("Boy Group", 2, "beta")]
    assert rows(tracking.group_view_growth(spark, root)) == {(*g, 1, 150, 300, 1.0) for g in groups}
    assert rows(tracking.collaboration_credits(spark, root)) == {(*g, 1, 1, 300, 7) for g in groups}


def test_country_shares_count_an_idol_once_per_genre(spark, root):
    assert rows(tracking.idol_country_share_by_genre(spark, root)) == {
        ("Boy Group", "Korea", 1, 0.5), ("Boy Group", None, 1, 0.5), ("Girl Group", "Korea", 1, 1.0)}
