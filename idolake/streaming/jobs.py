"""Streaming jobs over arriving landing files.

Each job reads a folder (or glob) of Parquet files as a stream, keeps its
state in Spark's state store, spread over the shuffle partitions (sessions
from ``idolake.session.build_session`` select the RocksDB provider, which
keeps large state on local disk), and its progress in a checkpoint, so a
stop and restart neither loses nor double-counts a row.  No watermark
drops late rows: these jobs must count every row however late it lands,
so state is kept per key (video id, content, or hour) and grows with
distinct keys, not with rows.

The ``(spark, root)`` functions at the end run a job once over a landing
table (``trigger(availableNow=True)``) and return the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.dates import release_date, utc_day
from ..functions.links import video_id
from ..functions.nulls import map_null_tokens, q
from ..functions.stats import with_statistics
from ..operators.cleaning import LINE, content_columns
from ..session import stored, work_dir
from ..sources.tables import RESPONSES, table_path
from . import changelog

RESPONSE_COLUMNS = ["video_id", "fetched_at", "landed_at", "http_status", "body", "error"]
BEST = (StructType().add("fetched_at", "timestamp").add("landed_at", "timestamp")
        .add("views", "long").add("likes", "long").add("comments", "long"))


def read_stream(spark: SparkSession, source: str, schema, files_per_trigger: int | None = None
                ) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _start(query_builder, checkpoint: str, available_now: bool):
    writer = query_builder.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _run(query_builder, checkpoint: str, available_now: bool = True):
    """Start a query.  With ``available_now`` it processes what has arrived
    and returns when done; otherwise it keeps running and the caller holds
    the returned ``StreamingQuery``."""
    running = _start(query_builder, checkpoint, available_now)
    if available_now:
        running.awaitTermination()
    return running


# ---------------------------------------------------------------- responses

def dedup_responses(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Append each distinct response row once.  The state key is the row
    with the body replaced by its SHA-256, keeping state small."""
    keyed = stream.withColumn("__body", F.sha2(F.col("body"), 256))
    out = keyed.dropDuplicates(["video_id", "fetched_at", "landed_at", "http_status",
                                "error", "__body"]).select(*RESPONSE_COLUMNS)
    return _run(out.writeStream.format("parquet").option("path", sink).outputMode("append"),
         checkpoint, available_now)


def latest_metrics_stream(stream: DataFrame, log: str, checkpoint: str,
                          available_now: bool = True):
    """Keep the latest usable metrics per video id: a streaming aggregation
    (update mode) whose changed ids are appended to a changelog."""
    return _run(_best_metrics(stream).writeStream.outputMode("update").foreachBatch(
        lambda df, i: changelog.append_batch(df, i, log)), checkpoint, available_now)


def _best_metrics(responses: DataFrame) -> DataFrame:
    """Per video id the latest usable metrics, as a struct that sorts by time, and
    the number of responses."""
    parsed = with_statistics(responses, out="__s")
    best = F.max(F.when(F.col("__s.usable"), F.struct(
        "fetched_at", "landed_at", F.col("__s.views").alias("views"),
        F.col("__s.likes").alias("likes"), F.col("__s.comments").alias("comments"))))
    return parsed.groupBy("video_id").agg(best.alias("best"), F.count(F.lit(1)).alias("responses"))


def compact_latest_metrics(spark: SparkSession, log: str) -> int | None:
    """Fold the batches of :func:`latest_metrics_stream` into one row per video id,
    beside the running stream; see :func:`.changelog.compact`."""
    return changelog.compact(spark, log, lambda rows: changelog.latest_rows(rows, ["video_id"]))


def current_latest_metrics(spark: SparkSession, log: str) -> DataFrame:
    cur = changelog.current(spark, log, ["video_id"], ["video_id", "best", "responses"])
    return cur.where(F.col("best").isNotNull()).select(
        "video_id", "best.fetched_at", "best.views", "best.likes", "best.comments", "responses")


def hourly_outcomes(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Hourly counts by outcome.  The result has one row per hour of the
    fetch span (bounded by time, not by rows), so complete mode rewrites it
    each batch; late rows update their hour."""
    parsed = with_statistics(stream, out="__s")
    agg = parsed.groupBy(F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("__s.usable")).alias("usable"),
        F.count_if(~F.col("__s.usable")).alias("failed"),
        F.count_if(F.col("http_status") == 429).alias("rate_limited"))
    out = agg.select(F.col("w.start").alias("window_start"), "responses", "usable", "failed",
                     "rate_limited")
    return _run(out.writeStream.outputMode("complete").foreachBatch(
        lambda df, i: df.write.mode("overwrite").parquet(sink)), checkpoint, available_now)


def outcomes_by_upload_age(stream: DataFrame, uploads: DataFrame, log: str, checkpoint: str,
                           new_days: int = 30, available_now: bool = True):
    """Daily counts by outcome, apart for new uploads, old ones and unknown
    videos.  ``uploads`` has one row per video: video_id, uploaded.

    Counts only add up, so each batch stores its own, overwritten when the
    batch is repeated after a restart, and no state is kept.  Responses are
    summed per video and day before the join, so a hot video is one row."""
    def count_batch(batch: DataFrame, batch_id: int) -> None:
        per_video = with_statistics(batch, out="__s").groupBy(
            "video_id", utc_day(F.col("fetched_at")).alias("day")).agg(
            F.count(F.lit(1)).alias("responses"), F.count_if(F.col("__s.usable")).alias("usable"),
            F.count_if(~F.col("__s.usable")).alias("failed"))
        upload = F.when(F.col("uploaded").isNull(), "unknown").when(
            F.datediff("day", "uploaded") <= new_days, "new").otherwise("old")
        changelog.append_batch(_summed(per_video.join(uploads, "video_id", "left")
                                       .withColumn("upload", upload)), batch_id, log)

    return _run(stream.writeStream.foreachBatch(count_batch), checkpoint, available_now)


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("day", "upload").agg(
        *[F.sum(c).alias(c) for c in ("responses", "usable", "failed")])


def current_outcomes_by_upload_age(spark: SparkSession, log: str) -> DataFrame:
    return _summed(spark.read.parquet(log))


# ---------------------------------------------------------------- listings

def silver_stream(stream: DataFrame, log: str, checkpoint: str, available_now: bool = True):
    """Keep, per distinct content, the smallest line number seen so far.

    A copy arriving after a later-numbered copy moves the kept line, so the
    result is a changelog folded by content rather than a plain append."""
    return _run(_first_lines(map_null_tokens(stream)).writeStream.outputMode("update").foreachBatch(
        lambda df, i: changelog.append_batch(df, i, log)), checkpoint, available_now)


def _first_lines(rows: DataFrame, *more) -> DataFrame:
    """The smallest line per content, and ``more`` aggregates."""
    cols = [c for c in content_columns(rows) if c not in ("best", changelog.BATCH)]
    return rows.groupBy(*[F.col(q(c)) for c in cols]).agg(F.min(LINE).alias(LINE), *more)


def current_silver(spark: SparkSession, log: str, columns: list[str]) -> DataFrame:
    """Fold the silver changelog: the smallest line per content (the kept
    line only ever decreases, so the minimum is the latest state)."""
    return _first_lines(changelog.read_log(spark, log)).select(*[F.col(q(c)) for c in columns])


def enrich_stream(listings: DataFrame, responses: DataFrame, base: str, available_now: bool = True) -> list:
    """Keep an enriched listing table under ``base`` while listings and responses
    arrive as two streams; :func:`current_enriched` reads it.

    New listings are upserted with the metrics known so far, and new metrics with
    the listings known so far.  Either stream stores its own news before it reads
    the other's, so of two batches that run at once at least one sees the other,
    and no pair is missed.  Both may be stopped and started again.  Returns the
    two streaming queries."""
    spark = listings.sparkSession
    lines, metrics = _first_lines(map_null_tokens(listings)), _best_metrics(responses)
    line_log, metric_log = f"{base}/listings", f"{base}/metrics"
    key, best = F.col("__vid"), F.max("best").alias("best")

    def keyed(rows: DataFrame) -> DataFrame:
        return rows.drop(changelog.BATCH).withColumn("__vid", video_id(F.col("video_url")))

    def add_listings(batch: DataFrame, batch_id: int) -> None:
        changelog.append_batch(batch, batch_id, line_log)
        # Read back what was stored instead of running the stateful plan again.
        new = keyed(changelog.read_log(batch.sparkSession, line_log, lines.schema)
                    .where(F.col(changelog.BATCH) == batch_id))
        known = changelog.read_log(batch.sparkSession, metric_log, metrics.schema).where(
            "best is not null").select(F.col("video_id").alias("__vid"), "best")
        known = known.join(new.select(key).distinct(), "__vid", "left_semi").groupBy(key).agg(best)
        changelog.append_batch(new.join(known, "__vid", "left").drop("__vid"), batch_id, f"{base}/enriched/listings")

    def add_metrics(batch: DataFrame, batch_id: int) -> None:
        changelog.append_batch(batch, batch_id, metric_log)
        new = (changelog.read_log(batch.sparkSession, metric_log, metrics.schema)
               .where((F.col(changelog.BATCH) == batch_id) & F.col("best").isNotNull())
               .select(F.col("video_id").alias("__vid"), "best"))
        known = keyed(changelog.read_log(batch.sparkSession, line_log, lines.schema))
        changelog.append_batch(known.join(new, "__vid").drop("__vid"), batch_id, f"{base}/enriched/metrics")

    running = [_start(rows.writeStream.outputMode("update").foreachBatch(add), f"{base}/_checkpoint/{name}",
                      available_now)
               for rows, add, name in ((lines, add_listings, "listings"), (metrics, add_metrics, "metrics"))]
    if available_now:
        for query in running:
            query.awaitTermination()
    return running


def current_enriched(spark: SparkSession, base: str, schema: StructType) -> DataFrame:
    """The table kept by :func:`enrich_stream` for listings of ``schema``: one row
    per distinct listing, at its first line, with the latest metrics."""
    stored_schema = StructType([*schema.fields]).add("best", BEST)
    rows = [changelog.read_log(spark, f"{base}/enriched/{name}", stored_schema) for name in ("listings", "metrics")]
    return _first_lines(rows[0].unionByName(rows[1]), F.max("best").alias("best")).select(
        *[F.col(q(c)) for c in schema.fieldNames()], "best.views", "best.likes", "best.comments")


def compact_enriched(spark: SparkSession, base: str) -> None:
    """Fold the upserts of :func:`enrich_stream` into one row per listing."""
    for name in ("listings", "metrics"):
        changelog.compact(spark, f"{base}/enriched/{name}", lambda rows: _first_lines(
            rows, F.max("best").alias("best"), F.max(changelog.BATCH).alias(changelog.BATCH)))


# ---------------------------------------------------------------- (spark, root) runs

def _source(root: str, name: str) -> str:
    """A glob that names exactly one landing table (file or folder)."""
    path = table_path(root, name)
    return path[:-1] + "[" + path[-1] + "]"


def _schema(spark, root, name):
    return spark.read.parquet(table_path(root, name)).schema


def stream_dedup_responses(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "stream-dedup")
    s = read_stream(spark, _source(root, RESPONSES), _schema(spark, root, RESPONSES))
    dedup_responses(s, base + "/responses", base + "/_checkpoint")
    return spark.read.parquet(base + "/responses")


def stream_latest_metrics(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "stream-latest")
    s = read_stream(spark, _source(root, RESPONSES), _schema(spark, root, RESPONSES))
    latest_metrics_stream(s, base + "/log", base + "/_checkpoint")
    return current_latest_metrics(spark, base + "/log")


def stream_fetch_outcomes_hourly(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "stream-hourly")
    s = read_stream(spark, _source(root, RESPONSES), _schema(spark, root, RESPONSES))
    hourly_outcomes(s, base + "/hourly", base + "/_checkpoint")
    return spark.read.parquet(base + "/hourly")


def stream_fetch_outcomes_by_upload_age(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "stream-upload-age")
    listed = map_null_tokens(spark.read.parquet(table_path(root, "music_videos"))).select(
        video_id(F.col("video_url")).alias("video_id"), release_date(F.col("published")).alias("day"))
    uploads = stored(listed.where("video_id is not null and day is not null").groupBy("video_id").agg(
        F.min("day").alias("uploaded")), "upload-dates")
    s = read_stream(spark, _source(root, RESPONSES), _schema(spark, root, RESPONSES))
    outcomes_by_upload_age(s, uploads, base + "/log", base + "/_checkpoint")
    return current_outcomes_by_upload_age(spark, base + "/log")


def stream_silver_videos(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "stream-silver")
    schema = _schema(spark, root, "music_videos")
    s = read_stream(spark, _source(root, "music_videos"), schema)
    silver_stream(s, base + "/log", base + "/_checkpoint")
    return current_silver(spark, base + "/log", schema.fieldNames())


def stream_enrich_videos(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "stream-enrich")
    vschema = _schema(spark, root, "music_videos")
    listings = read_stream(spark, _source(root, "music_videos"), vschema)
    responses = read_stream(spark, _source(root, RESPONSES), _schema(spark, root, RESPONSES))
    enrich_stream(listings, responses, base)
    return current_enriched(spark, base, vschema)
