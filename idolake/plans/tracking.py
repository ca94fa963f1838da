"""Checks, histories and change lists beside the dashboard's reports.

Each function takes ``(spark, root)``, where ``root`` is the folder of landing
tables.  Rows are summed per name or id before any join, so a hot artist or a
hot video is one row there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_day, year_of
from ..functions.links import link_problem
from ..functions.text import normalise_key, strip_space
from ..operators.numbering import dense_number
from ..session import stored
from ..sources.tables import read_table
from .layers import (group_dim, group_rows, idol_rows, parsed_responses,
                     silver_video_ids, video_facts)

METRICS = "struct(fetched_at, landed_at, views, likes, comments)"


def _whole(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast("bigint")


def _names(groups: DataFrame) -> DataFrame:
    return groups.select(F.col("nom_du_groupe").alias("name")).where("name is not null").distinct()


def _violations(counts: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row per rule from rows that stand for ``n`` checked rows each."""
    totals = counts.agg(_whole(F.sum("n")).alias("checked"),
                        *[_whole(F.sum(broken)).alias(rule) for rule, broken in rules.items()])
    return totals.select("checked", F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("violations")) for rule in rules]))
        .alias("r")).select("r.rule", "checked", "r.violations")


def validate_star_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Rows that break each rule the star schema relies on, to look at before
    gold is published; every rule has a row, with 0 where nothing breaks it."""
    groups = group_rows(spark, root)
    names = _names(groups).withColumn("known", F.lit(True))
    per_group = groups.groupBy(F.col("nom_du_groupe").alias("name")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(year_of(F.col("debut")).isNull()).alias("undated"))
    per_idol = idol_rows(spark, root).groupBy(normalise_key(F.col("group_name")).alias("name")).agg(
        F.count("group_name").alias("named"), F.count(F.lit(1)).alias("n")).join(names, "name", "left")
    per_artist = video_facts(spark, root).groupBy(F.col("artist").alias("name")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(year_of(F.col("published")).isNull()).alias("undated"),
        F.count_if(link_problem(F.col("lien_video")).isNotNull()).alias("unlinked"),
        F.count_if(F.col("vues").isNull()).alias("unmeasured")).join(names, "name", "left")
    missing, n = F.col("name").isNull(), F.col("n")
    return _violations(per_group, {
        "group_name_missing": F.when(missing, n),
        "group_name_shared": F.when(~missing & (n > 1), n),
        "debut_unreadable": F.col("undated"),
    }).unionByName(_violations(per_idol, {
        "idol_group_unknown": F.when(F.col("known").isNull(), F.col("named")),
    })).unionByName(_violations(per_artist, {
        "artist_missing": F.when(missing, n),
        "artist_unknown": F.when(~missing & F.col("known").isNull(), n),
        "date_unreadable": F.col("undated"),
        "link_unusable": F.col("unlinked"),
        "metrics_missing": F.col("unmeasured"),
    }))


def video_metric_history(spark: SparkSession, root: str) -> DataFrame:
    """A video's last usable metrics of each day, and the views gained since the
    day observed before; stored as a table."""
    daily = parsed_responses(spark, root).where("usable").groupBy(
        "video_id", utc_day(F.col("fetched_at")).alias("day")).agg(F.max(F.expr(METRICS)).alias("m"))
    # A video has at most one row a day here, however often it was polled.
    earlier = Window.partitionBy("video_id").orderBy("day")
    return stored(daily.select(
        "video_id", "day", "m.views", "m.likes", "m.comments",
        F.lag("day").over(earlier).alias("previous_day"),
        (F.col("m.views") - F.lag("m.views").over(earlier)).alias("views_gained")), "metric-history")


def gold_change_feed(spark: SparkSession, root: str,
                     since: str = "2026-12-15T00:00:00Z") -> DataFrame:
    """Gold videos whose metrics changed through responses that landed from
    ``since`` on, with the counters before and after; stored as a table."""
    usable, early = F.col("usable"), F.col("landed_at") < F.lit(since).cast("timestamp")
    runs = parsed_responses(spark, root).groupBy("video_id").agg(
        F.max(F.when(usable & early, F.expr(METRICS))).alias("before"),
        F.max(F.when(usable, F.expr(METRICS))).alias("after"))
    pairs = {f"{name}_{run}": F.col(f"{run}.{source}") for name, source in
             (("vues", "views"), ("likes", "likes"), ("comments", "comments"))
             for run in ("before", "after")}
    same = F.lit(True)
    for name in ("vues", "likes", "comments"):
        same &= pairs[f"{name}_before"].eqNullSafe(pairs[f"{name}_after"])
    changed = runs.where(~same).select("video_id", *[c.alias(name) for name, c in pairs.items()])
    videos = dense_number(silver_video_ids(spark, root).select("line_no", "video_id"), "line_no",
                          "id_video", bounds_from=read_table(spark, root, "music_videos"))
    change = F.when(F.col("vues_before").isNull(), "first_metrics").otherwise("updated")
    return stored(videos.join(changed, "video_id").select("id_video", change.alias("change"), *pairs),
                  "gold-changes")


def group_view_growth(spark: SparkSession, root: str, before: str = "2026-11-01",
                      after: str = "2026-12-01") -> DataFrame:
    """Growth of each group's views between two months, named by their first
    days, over the videos measured in both."""
    month = F.trunc(utc_day(F.col("fetched_at")), "month")
    last = [F.max(F.when(month == F.lit(day).cast("date"), F.expr(METRICS))).alias(name)
            for name, day in (("before", before), ("after", after))]
    measured = parsed_responses(spark, root).where("usable").groupBy("video_id").agg(*last).where(
        "before is not null and after is not null")
    listed = silver_video_ids(spark, root).select(
        normalise_key(F.col("artist")).alias("nom_du_groupe"), "video_id").where(
        "nom_du_groupe is not null").distinct()
    per_name = listed.join(measured, "video_id").groupBy("nom_du_groupe").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("before.views").cast("bigint").alias("views_before"),
        F.sum("after.views").cast("bigint").alias("views_after"))
    growth = F.try_divide((F.col("views_after") - F.col("views_before")).cast("double"),
                          F.col("views_before").cast("double"))
    return group_dim(spark, root).select("genre", "id_group", "nom_du_groupe").join(
        per_name, "nom_du_groupe").select("genre", "id_group", "nom_du_groupe", "videos",
                                          "views_before", "views_after", growth.alias("growth"))


def collaboration_credits(spark: SparkSession, root: str) -> DataFrame:
    """Groups credited with videos listed under several artists (``a x b``),
    which match no single group, beside the videos under their own name."""
    groups = group_dim(spark, root).select("genre", "id_group", "nom_du_groupe")
    names = _names(group_rows(spark, root))
    per_artist = video_facts(spark, root).where("artist is not null").groupBy(
        F.col("artist").alias("name")).agg(F.count(F.lit(1)).alias("n"), _whole(F.sum("vues")).alias("v"))
    parts = F.array_distinct(F.transform(F.split("name", " x "), strip_space))
    shared = per_artist.where(F.contains("name", F.lit(" x "))).join(names, "name", "left_anti").select(
        F.explode(parts).alias("nom_du_groupe"), "n", "v").groupBy("nom_du_groupe").agg(
        F.sum("n").alias("collab_videos"), F.sum("v").alias("collab_views"))
    own = per_artist.select(F.col("name").alias("nom_du_groupe"), "n", "v")
    return groups.join(shared, "nom_du_groupe").join(own, "nom_du_groupe", "left").select(
        "genre", "id_group", "nom_du_groupe", _whole(F.col("n")).alias("own_videos"), "collab_videos",
        _whole(F.col("v")).alias("own_views"), "collab_views")


def idol_country_share_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Idols per country among members of boy groups and of girl groups, and
    each country's share of its genre."""
    genres = group_rows(spark, root).select("genre", F.col("nom_du_groupe").alias("name")).where(
        "name is not null").distinct()
    per_name = idol_rows(spark, root).groupBy(
        normalise_key(F.col("group_name")).alias("name"), "country").agg(F.count(F.lit(1)).alias("n"))
    per = per_name.join(genres, "name").groupBy("genre", "country").agg(F.sum("n").alias("idols"))
    return per.withColumn("share", F.col("idols") / F.sum("idols").over(Window.partitionBy("genre")))
