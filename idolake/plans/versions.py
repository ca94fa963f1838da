"""Gold tables published as versions, and video ids that outlast deliveries."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.nulls import map_null_tokens, q
from ..operators import star
from ..operators.cleaning import LINE, content_columns
from ..operators.metrics import attach_metrics, latest_metrics, parse_responses
from ..operators.numbering import dense_number
from ..session import shuffles_for, stored
from ..sources.marks import read_marks, set_mark
from ..sources.sinks import write_table
from .lake import Lake


# ---------------------------------------------------------------- versions

def _versions(lake: Lake) -> str:
    return f"{lake.root.rstrip('/')}/gold/_versions"


def published_versions(spark: SparkSession, lake: Lake) -> dict[int, str]:
    """The folder of each finished version, by its number."""
    marks = read_marks(spark, f"{_versions(lake)}/published")
    return {number: f"{_versions(lake)}/{folder}" for number, folder in marks.items()}


def publish_version(spark: SparkSession, lake: Lake, tables: dict[str, DataFrame]) -> int:
    """Write ``tables`` into a folder of their own and then, in one step, declare
    it the next version.

    Readers see all tables of a finished version or none.  A publication that
    stops early leaves an unlisted folder, and the version before stays current.
    Publications must not overlap."""
    folder = uuid.uuid4().hex
    for name, table in tables.items():
        write_table(table, f"{_versions(lake)}/{folder}/{name}", lake.fmt)
    number = max(published_versions(spark, lake), default=0) + 1
    set_mark(spark, f"{_versions(lake)}/published", number, folder)
    return number


def read_version(spark: SparkSession, lake: Lake, name: str, version: int | None = None) -> DataFrame:
    """A published table, of the newest version unless ``version`` is given."""
    found = published_versions(spark, lake)
    if not found or version is not None and version not in found:
        raise ValueError(f"no version {version or 'yet'} of {lake.root}")
    return spark.read.format(lake.fmt).load(f"{found[version or max(found)]}/{name}")


def describe_versions(spark: SparkSession, lake: Lake, names: tuple[str, ...]) -> DataFrame:
    """Per version and table: whether it is current, its rows and the sum of its views."""
    rows, newest = [], max(published_versions(spark, lake), default=0)
    for version in published_versions(spark, lake):
        for name in names:
            table = read_version(spark, lake, name, version)
            views = F.sum("vues") if "vues" in table.columns else F.lit(None).cast("bigint")
            rows.append((version, name, version == newest, *table.agg(F.count("*"), views).first()))
    return spark.createDataFrame(rows, "version bigint, dataset string, current boolean, rows bigint, views bigint")


# ---------------------------------------------------------------- stable ids

def _numbers(lake: Lake, delivery: int) -> str:
    return f"{lake.root.rstrip('/')}/gold/_video_ids/{delivery}"


def load_delivery(spark: SparkSession, lake: Lake, videos: DataFrame, delivery: int, responses: DataFrame,
                  groups: DataFrame) -> DataFrame:
    """Load delivery number ``delivery`` (from 1) of the video listing into the
    gold video dimension and facts, keeping the ids of known videos.

    A video is known by all its cleaned columns but the line number.  New ones get
    the next numbers in line order; ids of withdrawn videos stay reserved.  The
    ids only depend on the delivery and on those before it, so a stopped load can
    be repeated.  Returns a row per id: ``id_video``, ``change`` ('kept', 'new' or
    'withdrawn') and ``line_no``.

    Ids and metrics are worked out on a digest and the link of each video, so whole
    rows are shuffled once, to take them up."""
    cleaned = map_null_tokens(videos)
    digest = F.unhex(F.sha2(F.to_json(F.struct(*(F.col(q(c)) for c in content_columns(cleaned)))), 256))
    try:
        before = spark.read.parquet(_numbers(lake, delivery - 1)).select("content", "id_video", F.col(LINE).alias("last_line"))
        if dict(before.dtypes)["content"] == "string":  # digests were once stored as hex digits
            before = before.withColumn("content", F.unhex("content"))
    except AnalysisException:
        if delivery > 1:
            raise
        before = spark.createDataFrame([], "content binary, id_video bigint, last_line bigint")
    highest = before.agg(F.coalesce(F.max("id_video"), F.lit(0))).first()[0]
    with shuffles_for(videos, responses):
        listed = cleaned.select(digest.alias("content"), LINE, "video_url").groupBy("content").agg(
            F.min(LINE).alias(LINE), F.max("video_url").alias("video_url"), F.lit(True).alias("listed"))
        rows = stored(listed.join(before, "content", "full"), "delivery")
        new = dense_number(rows.where("id_video is null").drop("id_video"), LINE, "place").withColumn(
            "id_video", F.col("place") + highest)
        numbered = [rows.where("listed and id_video is not null").withColumn("change", F.lit("kept")),
                    new.withColumn("change", F.lit("new")),
                    rows.where("listed is null").withColumn(LINE, F.col("last_line")).withColumn("change", F.lit("withdrawn"))]
        write_table(reduce(DataFrame.unionByName, (part.select("content", "id_video", LINE, "change", "video_url")
                                                   for part in numbered)), _numbers(lake, delivery))

        # The line and a short hash of the digest find a video's row; copies may share both.
        place = lambda content: (F.coalesce(LINE, F.lit(-1)).alias("__line"), F.xxhash64(content).alias("__hash"))
        ids = spark.read.parquet(_numbers(lake, delivery)).where("change != 'withdrawn'").select(
            "id_video", "video_url", *place("content"))
        measured = attach_metrics(ids, latest_metrics(parse_responses(responses))).drop("video_url")
        found = cleaned.select("*", *place(digest)).join(measured, ["__line", "__hash"]).dropDuplicates(["__line", "__hash"])
        dimension = star.video_measures(found.select("id_video", *map(q, cleaned.columns), "views", "likes", "comments"))
        write_table(dimension, lake.table("gold", "dimension_videos"), lake.fmt)
        write_table(star.facts(lake.read(spark, "gold", "dimension_videos"), groups), lake.table("gold", "table_faits"), lake.fmt)
    return spark.read.parquet(_numbers(lake, delivery)).select("id_video", "change", LINE)
