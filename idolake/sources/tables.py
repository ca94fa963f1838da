"""Reading the lake's landing tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw listing tables of the lake, in processing order.
LISTING_TABLES = ("boy_groups", "girl_groups", "idols", "music_videos")
RESPONSES = "video_responses"
INVENTORY = "blob_inventory"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landing table as a lazy DataFrame (columns are pruned and filters
    pushed into the Parquet scan by the optimizer)."""
    return spark.read.parquet(table_path(root, name))
