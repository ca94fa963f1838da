"""The lake's layers as lazy DataFrames over the landing tables.

``root`` is the folder of landing tables (one Parquet dataset per table).
Every function here only builds a plan; nothing runs until an action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.links import video_id
from ..functions.nulls import map_null_tokens
from ..operators import star
from ..operators.cleaning import dedup_keep_first
from ..operators.metrics import attach_metrics, latest_metrics, parse_responses
from ..operators.numbering import dense_number
from ..sources.tables import RESPONSES, read_table


def cleaned(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A raw listing table with null tokens mapped to NULL."""
    return map_null_tokens(read_table(spark, root, table))


def silver(spark: SparkSession, root: str, table: str) -> DataFrame:
    """silver(T): null tokens mapped, copies reduced to the first one."""
    return dedup_keep_first(cleaned(spark, root, table))


def parsed_responses(spark: SparkSession, root: str) -> DataFrame:
    return parse_responses(read_table(spark, root, RESPONSES))


def latest(spark: SparkSession, root: str) -> DataFrame:
    return latest_metrics(parsed_responses(spark, root))


def enriched_videos(spark: SparkSession, root: str) -> DataFrame:
    return attach_metrics(silver(spark, root, "music_videos"), latest(spark, root))


def silver_video_ids(spark: SparkSession, root: str) -> DataFrame:
    v = silver(spark, root, "music_videos")
    return v.withColumn("video_id", video_id(F.col("video_url")))


def video_dim(spark: SparkSession, root: str) -> DataFrame:
    """The video dimension.  Rows are numbered before the metrics join, so the
    responses are read and parsed once."""
    numbered = dense_number(silver(spark, root, "music_videos"), "line_no", "id_video",
                            bounds_from=read_table(spark, root, "music_videos"))
    return star.video_measures(attach_metrics(numbered, latest(spark, root)))


def video_facts(spark: SparkSession, root: str) -> DataFrame:
    """The video dimension without ``id_video`` (no numbering shuffle)."""
    return star.video_measures(enriched_videos(spark, root))


def group_dim(spark: SparkSession, root: str) -> DataFrame:
    return star.group_dimension(silver(spark, root, "boy_groups"),
                                silver(spark, root, "girl_groups"),
                                bounds_from=(read_table(spark, root, "boy_groups"),
                                             read_table(spark, root, "girl_groups")))


def idol_dim(spark: SparkSession, root: str) -> DataFrame:
    return star.idol_dimension(silver(spark, root, "idols"),
                               bounds_from=read_table(spark, root, "idols"))


def group_rows(spark: SparkSession, root: str) -> DataFrame:
    """The group dimension without ``id_group`` (no numbering shuffle)."""
    return star.group_dimension(silver(spark, root, "boy_groups"),
                                silver(spark, root, "girl_groups"), number=False)


def idol_rows(spark: SparkSession, root: str) -> DataFrame:
    """The idol dimension without ``id_idol`` (no numbering shuffle)."""
    return star.rename_columns(silver(spark, root, "idols"), {"stage_name": "nom_idol"})
