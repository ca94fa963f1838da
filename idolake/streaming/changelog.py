"""A keyed result table kept by a stream: an append-only changelog.

Without a transactional table format, a stream cannot update rows of a
Parquet table in place.  Each micro-batch's changed rows are instead written
to their own ``batch_id=<n>`` partition (overwritten if the batch is
replayed after a restart, so each batch lands exactly once), and readers
fold the log: the row of the latest batch per key.  The fold is one
aggregation keyed like the result, so it scales with the table.

:func:`compact` stores the folded log, so that readers need not fold every batch
ever written.  It may run beside the stream and its readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ..sources.marks import make_folder, read_marks, set_mark

BATCH = "batch_id"


def append_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of ``path``."""
    (batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def read_log(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The log's rows with their ``batch_id``: those of the newest compaction and
    of the batches after it.  With the ``schema`` of a batch, a log that no batch
    has reached yet reads as empty."""
    finished = read_marks(spark, f"{path}/_compacted/finished")
    if schema is not None:
        make_folder(spark, path)
        schema = StructType([*schema.fields]).add(BATCH, LongType())
    if not finished:
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    last = max(finished)
    folded = spark.read.parquet(f"{path}/_compacted/{finished[last]}")
    later = spark.read.schema(folded.schema).parquet(path).where(F.col(BATCH) > last)
    return folded.unionByName(later)


def latest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest batch per key, with its ``batch_id``."""
    value = F.struct(*[F.col(c) for c in log.columns if c not in keys])
    return (log.groupBy(*keys).agg(F.max_by(value, F.col(BATCH)).alias("__row"))
            .select(*keys, "__row.*").select(*log.columns))


def compact(spark: SparkSession, path: str, fold: Callable[[DataFrame], DataFrame]) -> int | None:
    """Fold the batches written so far into one table that later reads start from.

    ``fold`` maps rows of the log to fewer rows of the same columns without changing
    what readers make of them, such as :func:`latest_rows`.  Returns the last batch
    folded, or None if there was nothing new.  Nothing is deleted: the folded batches
    are no longer read, and a retention rule of the storage may expire them.  A run
    that stops early leaves an unlisted folder and the log as it was."""
    log = read_log(spark, path)
    last = log.agg(F.max(BATCH)).first()[0]
    if last is None or last in read_marks(spark, f"{path}/_compacted/finished"):
        return None
    name = uuid.uuid4().hex
    fold(log).write.parquet(f"{path}/_compacted/{name}")
    set_mark(spark, f"{path}/_compacted/finished", last, name)
    return last


def current(spark: SparkSession, path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The latest row per key across all batches of the log."""
    return latest_rows(read_log(spark, path), keys).select(*columns)
