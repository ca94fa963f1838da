"""Lake jobs: status rows, reruns, export formatting, collisions, merges."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from idolake.plans import lake as L
from idolake.plans.layers import enriched_videos
from idolake.sources.csv import COMMA, read_csv_raw, write_csv
from idolake.sources.tables import read_table


def _lake():
    return L.Lake(tempfile.mkdtemp(prefix="idolake-lake-"))


def test_bronze_to_silver_carries_on_past_a_failing_table(spark, small_root):
    lake = _lake()
    sources = {"idols": lambda: read_table(spark, small_root, "idols"),
               "missing_table": lambda: read_table(spark, small_root, "no_such_table")}
    rows = {r.table_name: r for r in L.bronze_to_silver(spark, sources, lake).collect()}
    assert rows["idols"].status == "ok" and rows["missing_table"].status == "failed"
    assert rows["missing_table"].error and rows["missing_table"].rows_in is None
    assert rows["idols"].rows_in - rows["idols"].duplicates == rows["idols"].rows_out
    first = sorted(tuple(r) for r in lake.read(spark, "silver", "idols").collect())
    L.bronze_to_silver(spark, {"idols": sources["idols"]}, lake).collect()
    assert sorted(tuple(r) for r in lake.read(spark, "silver", "idols").collect()) == first
    csv = read_csv_raw(spark, lake.csv("silver", "idols"))
    assert csv.count() == rows["idols"].rows_out


def test_gold_export_formats_a_copy(spark, small_root):
    lake = _lake()
    sources = {t: (lambda t=t: read_table(spark, small_root, t))
               for t in ("boy_groups", "girl_groups", "idols", "music_videos")}
    L.bronze_to_silver(spark, sources, lake, profile=False).collect()
    L.enrich_videos(spark, read_table(spark, small_root, "video_responses"), lake)
    facts = L.build_star(spark, lake)
    text = L.publish_gold(spark, lake)
    assert facts.count() == text.count()
    assert dict(lake.read(spark, "gold", "table_faits").dtypes)["vues"] == "bigint"
    ratios = [r.ratio_engagement for r in text.collect()]
    assert all("," in r and len(r.split(",")[1]) == 12 and "." not in r for r in ratios)
    videos = read_csv_raw(spark, lake.csv("gold", "dimension_videos"), L.SEMICOLON)
    assert videos.where(F.col("ratio_engagement").contains("nan")).count() == 0


def test_convert_layer_reports_collisions(spark):
    lake = _lake()
    df = spark.createDataFrame([("1", "a;b")], "x string, y string")
    write_csv(df, f"{lake.root}/bronze/a.v1.csv", COMMA)
    write_csv(df, f"{lake.root}/bronze/a.v2.csv", COMMA)
    write_csv(df, f"{lake.root}/bronze/b.csv", COMMA)
    rows = {r.object_name: r for r in L.convert_layer(spark, lake, layers=("bronze",)).collect()}
    assert rows["a.v1.csv"].status == rows["a.v2.csv"].status == "collision"
    assert rows["b.csv"].status == "ok" and rows["b.csv"].columns == 2 and rows["b.csv"].rows == 1
    assert spark.read.parquet(lake.converted("bronze", "b")).count() == 1


def test_merge_metrics_is_idempotent_and_ignores_older_fetches(spark, small_root):
    responses = read_table(spark, small_root, "video_responses")
    videos = L.dedup_keep_first(L.map_null_tokens(read_table(spark, small_root, "music_videos")))
    cut = F.to_timestamp(F.lit("2026-12-15 00:00:00"))
    base = L.enriched_with_version(videos, responses.where(F.col("landed_at") < cut))
    late = responses.where(F.col("landed_at") >= cut)
    once = L.merge_metrics(spark, base, late)
    twice = L.merge_metrics(spark, once, late)
    full = enriched_videos(spark, small_root)
    cols = ["line_no", "views", "likes", "comments"]
    want = sorted(tuple(r) for r in full.select(*cols).collect())
    assert sorted(tuple(r) for r in once.select(*cols).collect()) == want
    assert sorted(tuple(r) for r in twice.select(*cols).collect()) == want


def test_convert_layer_skips_missing_layers(spark):
    lake = _lake()
    assert L.convert_layer(spark, lake).count() == 0


def test_convert_layer_carries_on_past_bad_objects(spark):
    lake = _lake()
    df = spark.createDataFrame([("1", 'say "hi"\nagain')], "x string, y string")
    L.write_table(df.selectExpr("cast(x as bigint) x"), lake.table("silver", "idols"))
    for name in ("idols_delta", "sub/b", "cut"):
        write_csv(df, lake.csv("silver", name), COMMA)
    with open(lake.csv("silver", "cut") + "/part-cut.csv", "w", encoding="utf-8") as file:
        file.write('x,y\n2,"never closed')
    open(lake.csv("silver", "empty"), "w").close()
    rows = {r.object_name: r for r in L.convert_layer(spark, lake, layers=("silver",)).collect()}
    assert {name: r.status for name, r in rows.items()} == {
        "idols_delta.csv": "collision", "sub/b.csv": "ok", "cut.csv": "failed", "empty.csv": "failed"}
    assert rows["sub/b.csv"].rows == 1 and rows["sub/b.csv"].error is None
    assert "quoted" in rows["cut.csv"].error and "header" in rows["empty.csv"].error
    assert lake.read(spark, "silver", "idols").dtypes == [("x", "bigint")]
    with pytest.raises(ValueError):
        L.convert_layer(spark, lake, layers=("silver",), raise_errors=True)


def test_convert_layer_keeps_fields_beyond_the_header(spark):
    lake = _lake()
    write_csv(spark.createDataFrame([("1", "a")], "x string, y string"), lake.csv("bronze", "long"), COMMA)
    # A made-up record with one field too many.
    with open(lake.csv("bronze", "long") + "/part-long.csv", "w", encoding="utf-8") as file:
        file.write("x,y\n2,b,extra\n")
    row = L.convert_layer(spark, lake, layers=("bronze",)).first()
    assert (row.status, row.rows) == ("overlong", 2) and row.error.startswith("1 records")
    kept = {r.x: r._corrupt_record for r in spark.read.parquet(lake.converted("bronze", "long")).collect()}
    assert kept["1"] is None and kept["2"].strip() == "2,b,extra"


def test_quotes_inside_plain_fields_convert(spark):
    lake = _lake()
    write_csv(spark.createDataFrame([("1", "a")], "x string, y string"), lake.csv("bronze", "vinyl"), COMMA)
    with open(lake.csv("bronze", "vinyl") + "/part-more.csv", "w", encoding="utf-8") as file:
        file.write('x,y\n2,5" vinyl\n3,"7"" vinyl, ""blue""\n"\n')
    row = L.convert_layer(spark, lake, layers=("bronze",)).first()
    assert (row.status, row.rows, row.columns) == ("ok", 3, 2)
    found = {r.x: r.y for r in spark.read.parquet(lake.converted("bronze", "vinyl")).collect()}
    assert found == {"1": "a", "2": '5" vinyl', "3": '7" vinyl, "blue"\n'}


def test_refresh_reports_over_long_bronze_records_every_time(spark, small_root):
    """The first part of a group listing ends with made-up records of one field too many."""
    lake = _lake()
    for name in ("boy_groups", "girl_groups", "idols", "music_videos"):
        write_csv(read_table(spark, small_root, name), lake.csv("bronze", name), COMMA)
    names = read_csv_raw(spark, lake.csv("bronze", "boy_groups")).columns
    record = lambda line: ",".join([str(line), "Made Up", *[""] * (len(names) - 2)])
    with open(lake.csv("bronze", "boy_groups") + "/part-long.csv", "w", encoding="utf-8") as file:
        file.write(",".join(names) + "\n" + "".join(record(900_000 + i) + f',"x, {i}"\n' for i in range(3)))
    responses = read_table(spark, small_root, "video_responses")
    found = []
    for _ in range(2):
        L.lake_refresh(spark, lake, responses)
        gold = [sorted(map(str, lake.read(spark, "gold", name).collect())) for name in L.GOLD_TABLES]
        found.append((sorted(L.overlong_records(spark, lake).collect()), gold))
    assert found[0] == found[1]
    groups = lake.read(spark, "gold", "dimension_groupes").where("nom_du_groupe = 'made up'").collect()
    assert [r.line_no for r in groups] == [900_000]
    assert found[0][0] == [("boy_groups", 900_000 + i, f"x, {i}", groups[0].id_group) for i in range(3)]
    with pytest.raises(ValueError, match="3 records of boy_groups"):
        L.read_bronze(spark, lake, "boy_groups", strict=True)


def test_cleaning_reads_a_raw_table_three_times_at_most(spark, small_root):
    raw = read_table(spark, small_root, "girl_groups")
    total, read = raw.count(), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    lake = _lake()
    L.bronze_to_silver(spark, {"girl_groups": lambda: raw.mapInArrow(counted, raw.schema)}, lake, raise_errors=True)
    assert 0 < read.value <= 3 * total
