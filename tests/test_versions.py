"""Published versions and ids that outlast deliveries, on made-up rows."""

import hashlib
import tempfile

import pytest

from idolake.plans import versions
from idolake.plans.lake import Lake
from idolake.plans.versions import describe_versions, load_delivery, publish_version, published_versions, read_version


def test_readers_see_finished_versions_only(spark):
    lake = Lake(tempfile.mkdtemp(prefix="idolake-versions-"))
    tables = lambda n: {"a": spark.range(n).selectExpr("id AS vues"), "b": spark.range(n)}
    with pytest.raises(ValueError, match="no version yet"):
        read_version(spark, lake, "a")
    assert publish_version(spark, lake, tables(2)) == 1
    stopped = tables(9) | {"b": spark.range(9).selectExpr("raise_error('stopped') AS id")}
    with pytest.raises(Exception, match="stopped"):
        publish_version(spark, lake, stopped)
    assert list(published_versions(spark, lake)) == [1] and read_version(spark, lake, "a").count() == 2
    assert publish_version(spark, lake, tables(3)) == 2
    assert read_version(spark, lake, "b").count() == 3 and read_version(spark, lake, "b", 1).count() == 2
    assert sorted(describe_versions(spark, lake, ("a", "b")).collect()) == [
        (1, "a", False, 2, 1), (1, "b", False, 2, None), (2, "a", True, 3, 3), (2, "b", True, 3, None)]


def test_known_videos_keep_their_ids(spark):
    lake = Lake(tempfile.mkdtemp(prefix="idolake-ids-"))
    schema = "line_no long, artist string, video_url string"
    link = "https://vidstream.example/watch?v="
    first = [(5, "A", link + "a"), (7, "B", None), (8, "A", link + "a"), (9, "C", "NA")]
    later = [(1, "new", None), (2, "C", "NA"), (6, "A", link + "a"), (8, "newer", None)]
    body = '{"items":[{"statistics":{"viewCount":"10","likeCount":"5"}}]}'
    responses = spark.createDataFrame([("a", "2026-01-01", 200, body)], "video_id string, t string, http_status int, body string")
    responses = responses.selectExpr("video_id", "cast(t AS timestamp) fetched_at", "cast(t AS timestamp) landed_at",
                                     "http_status", "body", "cast(null AS string) error")
    groups = spark.createDataFrame([("Boy Group", 1, "a")], "genre string, id_group long, nom_du_groupe string")

    def load(rows, number):
        changes = load_delivery(spark, lake, spark.createDataFrame(rows, schema), number, responses, groups)
        return sorted(map(tuple, changes.collect()))

    assert load(first, 1) == [(1, "new", 5), (2, "new", 7), (3, "new", 9)]
    second = [(1, "kept", 6), (2, "withdrawn", 7), (3, "kept", 2), (4, "new", 1), (5, "new", 8)]
    assert load(later, 2) == second and load(later, 2) == second
    assert sorted(r.id_video for r in lake.read(spark, "gold", "dimension_videos").collect()) == [1, 3, 4, 5]
    assert [(r.id_video, r.vues) for r in lake.read(spark, "gold", "table_faits").collect()] == [(1, 10)]
    assert load(later, 3) == [(i, "withdrawn" if c == "withdrawn" else "kept", n) for i, c, n in second]
    assert load(first[1:2], 4)[1] == (2, "kept", 7)
    with pytest.raises(Exception, match="_video_ids/8"):
        load(later, 9)


def test_a_delivery_matches_videos_by_digest_alone(spark, monkeypatch):
    lake = Lake(tempfile.mkdtemp(prefix="idolake-ids-"))
    # An earlier load that stored its digests as hex digits.
    known = hashlib.sha256(b'{"artist":"A","song_name":"S"}').hexdigest()
    spark.createDataFrame([(known, 7, 5, "new")], "content string, id_video long, line_no long, change string").write.parquet(
        f"{lake.root}/gold/_video_ids/1")
    responses = spark.createDataFrame([], "video_id string, fetched_at timestamp, landed_at timestamp, http_status int, "
                                          "body string, error string")
    groups = spark.createDataFrame([], "genre string, id_group long, nom_du_groupe string")
    videos = spark.createDataFrame([(2, "A", "S", None), (3, "B", "S", None)],
                                   "line_no long, artist string, song_name string, video_url string")
    columns, stored = set(), versions.stored
    monkeypatch.setattr(versions, "stored", lambda df, name: columns.update(df.columns) or stored(df, name))
    changes = load_delivery(spark, lake, videos, 2, responses, groups)
    assert sorted(map(tuple, changes.collect())) == [(7, "kept", 2), (8, "new", 3)]
    assert columns and not columns & {"artist", "song_name"}
