"""Shuffles are cut by the rows that a job reads, not by the session's fixed number."""

import pytest

from idolake import session
from idolake.plans import lake as L
from idolake.plans import queries
from idolake.sources.tables import LISTING_TABLES, read_table


@pytest.fixture()
def small_partitions(spark, monkeypatch):
    """Tables of a few hundred rows stand for large ones."""
    large = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 150)
    for key, value in large.items():
        spark.conf.set(key, value)
    yield int(spark.conf.get("spark.sql.shuffle.partitions"))
    for key in large:
        spark.conf.unset(key)
    assert spark.conf.get(session.FIRST_PARTITIONS, None) is None


def _lake(spark, root):
    lake = L.Lake(session.work_dir(spark, "lake"))
    L.bronze_to_silver(spark, {t: (lambda t=t: read_table(spark, root, t)) for t in LISTING_TABLES}, lake,
                       profile=False, raise_errors=True)
    return lake


def _files(spark, lake, layer, name):
    return len(lake.read(spark, layer, name).inputFiles())


def test_star_tables_are_cut_by_their_rows(spark, small_root, small_partitions):
    lake = _lake(spark, small_root)
    L.enrich_videos(spark, read_table(spark, small_root, "video_responses"), lake)
    L.build_star(spark, lake)
    assert _files(spark, lake, "gold", "dimension_videos") > small_partitions


def test_enriched_videos_are_cut_by_their_rows(spark, small_root, small_partitions):
    lake = _lake(spark, small_root)
    L.enrich_videos(spark, read_table(spark, small_root, "video_responses"), lake)
    assert _files(spark, lake, "silver", L.ENRICHED) > small_partitions


def test_copies_are_found_by_as_many_tasks_as_the_rows_need(spark, small_root, small_partitions, monkeypatch):
    files = []

    def stored(df, name):
        found = session.stored(df, name)
        files.append(len(found.inputFiles()))
        return found

    monkeypatch.setattr(L, "stored", stored)
    _lake(spark, small_root)
    assert max(files) > small_partitions


def test_the_video_dimension_is_cut_by_its_rows(spark, small_root, small_partitions):
    assert len(queries.video_dimension(spark, small_root).inputFiles()) > small_partitions
