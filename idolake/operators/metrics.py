"""Video metrics: parse stored responses, pick the latest usable one per
video id, and attach the metrics to listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.links import LONG_MARKER, SHORT_MARKER, video_id
from ..functions.stats import with_statistics


def parse_responses(responses: DataFrame) -> DataFrame:
    """Every stored response with ``views, likes, comments, usable, reason``.

    Repeated rows stay; one JSON parse per row, all on the JVM.
    """
    parsed = with_statistics(responses, out="__s")
    return parsed.select(*responses.columns, "__s.views", "__s.likes", "__s.comments",
                         "__s.usable", "__s.reason")


def latest_metrics(parsed: DataFrame, keep_version: bool = False) -> DataFrame:
    """One row per video id with a usable response: the metrics of the usable
    response with the greatest fetched_at (then landed_at, then views), and
    ``responses``, the count of all stored rows for the id.

    A single aggregation keyed by video id: ``max`` over a struct ordered
    (fetched_at, landed_at, views, ...) is algebraic, so a hot id polled
    millions of times is reduced per partition before the shuffle and
    arrival order never matters.
    """
    best = F.max(F.when(F.col("usable"), F.struct(
        "fetched_at", "landed_at", "views", "likes", "comments")))
    agg = parsed.groupBy("video_id").agg(
        best.alias("__best"), F.count(F.lit(1)).alias("responses"))
    cols = ["video_id", "__best.fetched_at", "__best.views", "__best.likes",
            "__best.comments", "responses"]
    if keep_version:
        cols.append(F.col("__best.landed_at").alias("landed_at"))
    return agg.where(F.col("__best").isNotNull()).select(*cols)


def attach_metrics(videos: DataFrame, latest: DataFrame, url_col: str = "video_url",
                   long_marker: str = LONG_MARKER, short_marker: str = SHORT_MARKER,
                   keep_id: bool = False) -> DataFrame:
    """Left-join ``views, likes, comments`` onto every listing row by the id
    its link carries.  Row count is unchanged; a link without an id, or an id
    without a usable response, gets NULL metrics.

    The metrics side has one row per id, so the join never multiplies rows.
    AQE broadcasts it when its measured size is small and otherwise splits a
    skewed listing partition.
    """
    keyed = videos.withColumn("__vid", video_id(F.col(url_col), long_marker, short_marker))
    m = latest.select(F.col("video_id").alias("__vid"), "views", "likes", "comments")
    out = keyed.join(m, "__vid", "left")
    cols = [F.col("`" + c + "`") for c in videos.columns] + ["views", "likes", "comments"]
    if keep_id:
        cols.append(F.col("__vid").alias("video_id"))
    return out.select(*cols)
