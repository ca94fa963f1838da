"""Where videos get lost on their way to the gold layer, what can be recovered,
and which groups last.

Each function takes ``(spark, root)``, where ``root`` is the folder of landing
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.links import spoilt_link_id, video_id
from ..functions.text import normalise_key
from ..operators.cleaning import LINE, surplus_copies
from ..operators.metrics import latest_metrics
from ..session import stored, work_dir
from ..sources.sinks import write_table
from ..sources.tables import RESPONSES, read_table
from . import reports
from .layers import cleaned, group_rows, parsed_responses, silver, silver_video_ids, video_dim


def trace_videos_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """For every raw video row its gold id, whether the fact table has it, and if
    not, the first step that drops it.

    Outcomes: 'duplicate', 'no_video_id', 'not_fetched', 'no_metrics',
    'no_views', 'no_group' and 'published'.  ``fact_rows`` counts the fact rows
    of published videos, one for each group of the artist's name."""
    videos = video_dim(spark, root).select(
        "id_video", LINE, "artist", "vues", "likes", video_id(F.col("lien_video")).alias("video_id"))
    asked = read_table(spark, root, RESPONSES).select("video_id").distinct().withColumn("asked", F.lit(True))
    groups = group_rows(spark, root).groupBy("nom_du_groupe").agg(F.count("*").alias("groups"))
    known = (videos.join(asked, "video_id", "left")
             .join(groups, F.col("artist").eqNullSafe(F.col("nom_du_groupe")), "left"))
    outcome = (F.when(F.col("video_id").isNull(), "no_video_id").when(F.col("asked").isNull(), "not_fetched")
               .when(F.col("likes").isNull(), "no_metrics").when(~(F.col("vues") > 0), "no_views")
               .when(F.col("groups").isNull(), "no_group").otherwise("published"))
    kept = stored(known.select(LINE, "id_video", outcome.alias("outcome"), "groups"), "traced-videos").select(
        LINE, "id_video", "outcome", F.when(F.col("outcome") == "published", F.col("groups")).otherwise(0).alias("fact_rows"))
    copies = surplus_copies(cleaned(spark, root, "music_videos")).join(
        kept.select(F.col(LINE).alias(f"kept_{LINE}"), "id_video"), f"kept_{LINE}")
    return kept.unionByName(copies.select(
        LINE, "id_video", F.lit("duplicate").alias("outcome"), F.lit(0).cast("bigint").alias("fact_rows")))


def recover_link_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of videos that lack them only because extra text in their link
    spoils the extracted id.

    Writes the enriched videos with these metrics filled in, and returns the rows
    that gained some, with both ids."""
    videos = silver(spark, root, "music_videos").withColumns({
        "video_id": video_id(F.col("video_url")), "clean_id": spoilt_link_id(F.col("video_url"))})
    latest = stored(latest_metrics(parsed_responses(spark, root)).select("video_id", F.struct(
        "views", "likes", "comments").alias("metrics")), "latest-metrics")
    own = latest.withColumnRenamed("metrics", "own")
    clean = latest.select(F.col("video_id").alias("clean_id"), F.col("metrics").alias("recovered"))
    enriched = videos.join(own, "video_id", "left").join(clean, "clean_id", "left")
    path = work_dir(spark, "lake") + "/silver/music_videos_recovered_delta"
    write_table(enriched.select(
        *(c for c in videos.columns), F.expr("inline(array(coalesce(own, recovered)))"),
        (F.col("own").isNull() & F.col("recovered").isNotNull()).alias("recovered")), path)
    return spark.read.parquet(path).where("recovered").select(
        LINE, "video_id", "clean_id", "views", "likes", "comments")


def removed_videos(spark: SparkSession, root: str) -> DataFrame:
    """Listed videos that the platform no longer serves: those whose last telling
    response says so, since when, with their last known views.

    A status 404 or an empty list of items says 'gone', usable statistics say
    'there', and other responses say nothing.  Where both came at the same
    time, the video is there."""
    parsed = parsed_responses(spark, root)
    no_item = F.expr("size(try_variant_get(try_parse_json(body), '$.items', 'array<variant>')) = 0")
    gone = F.when(F.col("reason") == "no_items", F.coalesce(no_item, F.lit(False))).otherwise(F.col("http_status") == 404)
    told = stored(parsed.select("video_id", "fetched_at", "landed_at", "views", "likes", "comments", "usable",
                                F.coalesce(gone, F.lit(False)).alias("gone")).where("usable or gone"), "telling-responses")
    there = latest_metrics(told, keep_version=True).select(
        "video_id", F.struct("fetched_at", "landed_at").alias("last_there"), F.col("views").alias("last_views"))
    # A video polled again and again is one row per moment, and counted before the join.
    missing = told.where("gone").select("video_id", F.struct("fetched_at", "landed_at").alias("at")).distinct()
    since = (missing.join(there, "video_id", "left").where("last_there is null or at > last_there")
             .groupBy("video_id").agg(F.min("at").alias("first"), F.max("last_views").alias("last_views")))
    listed = silver_video_ids(spark, root).where("video_id is not null").groupBy("video_id").agg(
        F.count("*").alias("listings"))
    return since.join(listed, "video_id").select(
        "video_id", F.col("first.fetched_at").alias("gone_since"), "last_views", "listings")


def longevity_factors(spark: SparkSession, root: str) -> DataFrame:
    """Which traits go with groups that are still active, against what their debut
    years make likely.

    A group's chance is the share of its debut year's groups that are active.
    Per factor and level: groups, active ones, the sum of chances, its variance
    if chance alone decided, and active over expected."""
    groups = group_rows(spark, root)
    artists = cleaned(spark, root, "music_videos").select(
        normalise_key(F.col("artist")).alias("artist")).where("artist is not null").distinct()
    chances = reports.group_survival(groups).select(F.col("debut_year").alias("year"), F.col("survival").alias("chance"))
    traits = {"genre": F.col("genre"), "company": F.col("company"), "orig_members": F.col("orig_members").cast("string"),
              "has_videos": F.when(F.col("artist").isNotNull(), "yes").otherwise("no")}
    rows = groups.join(artists, F.col("nom_du_groupe") == F.col("artist"), "left").select(
        reports.debut_year().alias("debut_year"), reports.is_active().alias("is_active"),
        F.explode(F.array(*(F.struct(F.lit(f).alias("factor"), level.alias("level")) for f, level in traits.items())))
        .alias("trait"))
    # Equal rows are counted before they meet their year's chance, one row for each year.
    counted = rows.groupBy("trait", "debut_year").agg(F.count("*").alias("n"), F.count_if("is_active").alias("alive"))
    chance = F.col("chance")
    return (counted.join(chances, F.col("debut_year").eqNullSafe(F.col("year"))).groupBy("trait.factor", "trait.level").agg(
        F.sum("n").alias("groups"), F.sum("alive").alias("active_groups"),
        F.sum(F.col("n") * chance).alias("expected_active"), F.sum(F.col("n") * chance * (1 - chance)).alias("variance"))
        .withColumn("ratio", F.try_divide("active_groups", "expected_active")))
