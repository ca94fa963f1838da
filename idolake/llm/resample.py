"""Drawing the documents that are most like a target collection.

Hashed word counts of all documents and of the target give each hash bucket a
gain; a document's weight is the sum of its words' gains.  Weights plus Gumbel
noise, fixed by seed and key, draw without replacement in proportion to the
weights' exponentials.  Exact ranks come from parallel sorting by regular
sampling: sorted runs give evenly spaced splitters, rows travel to the segment
between two splitters, segments are merged there, and running totals of the
segments' sizes turn places within a segment into ranks.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import stored
from .words import LOWER, slices, utf8

BUCKETS = 10_000
SEGMENTS = 256
LONGEST = 64

#: Letters a-z, digits and every byte beyond ASCII belong to words.
_INSIDE = np.zeros(256, bool)
_INSIDE[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


@lru_cache(maxsize=1)
def _crc_parts() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds to the CRC-32 of a word by its distance from the end, and
    the CRC-32 of as many zero bytes: a word's is the exclusive or of all."""
    zeros = np.array([zlib.crc32(bytes(n)) for n in range(LONGEST + 1)], np.uint32)
    parts = np.array([[zlib.crc32(bytes([b]) + bytes(n)) for b in range(256)] for n in range(LONGEST)], np.uint32)
    return parts ^ parts[:, :1], zeros


def word_buckets(column: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word (its CRC-32 modulo ``buckets``), and each text's number of words."""
    data, offsets = utf8(column)
    data = LOWER[data]
    inside = np.concatenate([_INSIDE[data], [False]])
    # A text's first byte never continues a word of the text before.
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside & (edge | ~np.concatenate([[False], inside[:-1]])))
    end = np.flatnonzero(inside[:-1] & (edge[1:] | ~inside[1:])) + 1
    counts = np.diff(np.searchsorted(start, offsets))
    if not len(start):
        return np.zeros(0, np.int64), counts
    parts, zeros = _crc_parts()
    length = end - start
    at = np.flatnonzero(inside)
    distance = np.repeat(end, length) - 1 - at
    crc = np.bitwise_xor.reduceat(parts[np.minimum(distance, LONGEST - 1), data[at]], np.cumsum(length) - length)
    crc ^= zeros[np.minimum(length, LONGEST)]
    for i in np.flatnonzero(length > LONGEST):
        crc[i] = zlib.crc32(data[start[i]:end[i]])
    return (crc % np.uint32(buckets)).astype(np.int64), counts


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many words of all texts fall into each bucket, counted in tasks first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            total += np.bincount(word_buckets(batch.column("text"), buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    rows = texts.select(texts[text].alias("text")).mapInArrow(count, "bucket long, n long")
    for r in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's share in the target to its share in the source."""
    every = [(int(t), int(s)) for t, s in zip(target, source)]
    all_target, all_source = int(target.sum()) + len(every), int(source.sum()) + len(every)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for t, s in every],
                    np.int64)


def ranked(rows: DataFrame, order: list[str], take: int, segments: int = SEGMENTS) -> DataFrame:
    """``rows`` with ``rank`` 1 .. ``take`` by ascending ``order`` columns, null beyond.

    Equal rows get different ranks.  ``rows`` are read several times, so they
    should come from a stored table, and ``order`` must tell most of them apart.
    """
    spark = rows.sparkSession
    names = rows.columns
    place = F.struct(*order)
    total = rows.count()
    if not total or take <= 0:
        return rows.withColumn("rank", F.lit(None).cast("long"))
    # Runs are sorted where they lie; every step-th row of each is a sample.
    step = max(1, total // (4 * max(segments, rows.rdd.getNumPartitions())))

    def regular(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            yield batch.take(pa.array(np.arange(-(seen + 1) % step, len(batch), step)))
            seen += len(batch)

    keys = rows.select(*order)
    samples = sorted(tuple(r) for r in keys.sortWithinPartitions(*order).mapInArrow(regular, keys.schema).collect())
    splitters = sorted({samples[len(samples) * i // segments] for i in range(1, segments)}) if samples else []
    kinds = [keys.schema[c].dataType for c in order]
    limits = F.array(*(F.struct(*(F.lit(v).cast(t).alias(c) for v, t, c in zip(s, kinds, order))) for s in splitters))
    segment = F.size(F.filter(limits, lambda limit: limit <= place)) if splitters else F.lit(0)
    placed = rows.withColumn("segment", segment)
    sizes = {r.segment: r.n for r in placed.groupBy("segment").agg(F.count("*").alias("n")).collect()}
    before, reached = 0, []
    for number in sorted(sizes):
        if before < take:
            reached.append((number, before))
        before += sizes[number]
    offsets = F.broadcast(spark.createDataFrame(reached, "segment int, before long"))
    rank = F.col("before") + F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    # Only segments that the draw reaches are exchanged and merged.
    last = reached[-1][0]
    drawn = (placed.where(F.col("segment") <= last).join(offsets, "segment")
             .withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= take, F.col("rank"))))
    beyond = placed.where(F.col("segment") > last).withColumn("rank", F.lit(None).cast("long"))
    return drawn.select(*names, "rank").unionByName(beyond.select(*names, "rank"))


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, fewest: int = 20, seed: int = 2024,
             key: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` % of the documents with at least ``fewest`` words, favouring those like ``target``.

    Returns for every document its ``key``, ``n_features`` (words), ``weight``,
    ``score`` and ``rank``, which is null for documents not drawn.  Whole texts
    are read, A-Z as a-z; words are runs of letters, digits and characters
    beyond ASCII.  A null or empty text has no words and weight 0.  Ties go to
    the smaller key.  Rows without a key have no score and are never drawn nor
    counted; a repeated row counts each time.  Extra columns are ignored.
    """
    gains = documents.sparkSession.sparkContext.broadcast(
        bucket_gains(bucket_counts(documents, text), bucket_counts(target, text)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            buckets, counts = word_buckets(batch.column("text"))
            total = np.concatenate([[0], np.cumsum(gains.value[buckets])])
            ends = np.cumsum(counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(counts.astype(np.int64)), pa.array(total[ends] - total[ends - counts])],
                ["key", "n_features", "weight"])

    rows = documents.select(documents[key].cast("long").alias("key"), documents[text].alias("text"))
    lot = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")).cast("binary"), 256), 1, 8),
                 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((lot + 0.5) / 4294967296.0))).cast("long")
    scored = stored(rows.mapInArrow(weigh, "key long, n_features long, weight long")
                    .withColumn("score", F.col("weight") + noise), "resample-scores")
    takes_part = F.col("key").isNotNull() & (F.col("n_features") >= fewest)
    candidates = scored.where(takes_part).withColumn("behind", -F.col("score"))
    drawn = ranked(candidates, ["behind", "key"], candidates.count() * percent // 100)
    return drawn.drop("behind").unionByName(
        scored.where(~takes_part).withColumn("rank", F.lit(None).cast("long"))).withColumnRenamed("key", key)
