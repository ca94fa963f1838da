"""Mixing sources to target weights.

The words of each source are laid end to end, in an order that a hash of the
document decides, and cut into blocks of fixed length.  A mix is a row of
slots, dealt over output shards: for each shard, a multinomial draw says how
many slots every source gets, given what the source still has to deliver.  The
slots of a source visit its blocks in a pseudorandom order, a permutation of
the block numbers for each full pass, and an equi-join on the block number
fetches them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .words import WORD, carried, renamed, slices, words

WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Number of words in a text (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def target_sizes(sizes: list[int], weights: tuple[float, ...] = WEIGHTS,
                 repeats: int = MAX_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by weight (the weights repeat along the
    list); a target above ``repeats`` times its source's size stops there and
    the excess is shared again among the others."""
    weight = np.resize(np.array(weights, float), len(sizes))
    target, limit = np.zeros(len(sizes)), repeats * np.array(sizes, float)
    open_ = np.ones(len(sizes), bool)
    while open_.any():
        left = float(sum(sizes)) - target[~open_].sum()
        target[open_] = left * weight[open_] / weight[open_].sum()
        over = open_ & (target > limit)
        if not over.any():
            break
        target[over] = limit[over]
        open_ &= ~over
    return target.tolist()


def draw_slots(quota: list[int], per_shard: int, seed: int) -> list[tuple[int, int, int, int]]:
    """``(shard, source, first, count)``: multinomial source counts for each
    shard of ``per_shard`` slots, weighted by what each source still owes, so
    that the draws add up to ``quota``."""
    rng, owed = np.random.RandomState(seed), np.array(quota, np.int64)
    given, out, shard = np.zeros_like(owed), [], 0
    while owed.sum() > 0:
        left = min(per_shard, int(owed.sum()))
        while left:
            counts = np.minimum(rng.multinomial(left, owed / owed.sum()), owed)
            for s in np.flatnonzero(counts):
                out.append((shard, int(s), int(given[s]), int(counts[s])))
            given, owed, left = given + counts, owed - counts, left - int(counts.sum())
        shard += 1
    return out


def permutation(size: int, rng: np.random.RandomState) -> tuple[int, int]:
    """``(step, shift)`` of a pseudorandom permutation of 0 .. ``size`` - 1:
    ``i -> (i * step + shift) % size``, with ``step`` coprime to ``size``."""
    step = next(x for x in iter(lambda: int(rng.randint(1, 2**20)), None) if gcd(x, size) == 1)
    return step, int(rng.randint(0, 2**62) % size)


def mix(documents: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[float, ...] = WEIGHTS, repeats: int = MAX_REPEATS, block: int = 1024,
        shard_blocks: int = 65536, seed: int = 7) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Mix ``documents`` and return three tables.

    * ``pieces(key, id, shard, slot, block, start, length)``: which words of
      which document stand in each slot of source ``id``, repeats as rows of
      their own;
    * ``sizes(key, source, size)``: words per document;
    * ``targets(id, source, source_size, target)``.

    Sources count in code point order, null last as a source of its own, with
    ``weights`` repeating along them.  Each source's pieces add up to its
    target, rounded to whole words, and no word is taken more than ``repeats``
    times.  Null and empty texts have no words and no pieces; repeated rows are
    documents of their own with the same key.  Extra columns are ignored.  The
    same input gives the same mix.
    """
    spark = documents.sparkSession
    sizes = stored(documents.select(documents[key].alias("key"), documents[source].alias("source"),
                                    word_count(documents[text]).alias("size")), "mix-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals = sorted(totals, key=lambda r: (r.source is None, r.source or ""))
    target = target_sizes([r.size for r in totals], weights, repeats)
    targets = spark.createDataFrame(
        [(i, r.source, r.size, t) for i, (r, t) in enumerate(zip(totals, target))],
        "id int, source string, source_size long, target double")

    passes, quota = [], []
    rng = np.random.RandomState(seed)
    for i, (r, t) in enumerate(zip(totals, target)):
        blocks, left, owed = -(-r.size // block), int(round(t)), 0
        for n in range(repeats + 1 if blocks else 0):
            rest = min(left, r.size)
            left -= rest
            if rest:
                step, shift = permutation(blocks, rng)
                short_at = pow(step, -1, blocks) * (blocks - 1 - shift) % blocks
                short = blocks * block - r.size
                # Slots until the pass has ``rest`` words; the source's short last block
                # counts for less if it comes among them.
                slots = -(-rest // block)
                slots = -(-(rest + short) // block) if short_at < slots else slots
                passes.append((i, n, blocks, step, shift, rest, short, short_at))
                owed += slots
        quota.append(owed)
    passes = spark.createDataFrame(passes, "id int, pass long, blocks long, step long, shift long, "
                                           "rest long, short long, short_at long")
    draws = spark.createDataFrame(draw_slots(quota, shard_blocks, seed),
                                  "shard int, id int, first long, count long")

    # Full passes come first, so a source's slots number its passes in turn.
    length = passes.where("pass = 0").select("id", "blocks")
    slots = (draws.join(F.broadcast(length), "id")
             .select("id", "shard", "blocks", F.explode(
                 F.sequence("first", F.col("first") + F.col("count") - 1)).alias("slot"))
             .select("id", "shard", "slot", F.floor(F.col("slot") / F.col("blocks")).alias("pass"),
                     (F.col("slot") % F.col("blocks")).alias("nth"))
             .join(F.broadcast(passes), ["id", "pass"]))
    earlier = F.col("nth") * block - F.when(F.col("short_at") < F.col("nth"), F.col("short")).otherwise(0)
    slots = slots.select("id", "shard", "slot",
                         ((F.col("nth") * F.col("step") + F.col("shift")) % F.col("blocks")).alias("block"),
                         F.least(F.lit(block), F.col("rest") - earlier).alias("most"))

    # Documents of one source are dealt to runs, so that no source, however
    # large, is laid out by a single task.
    named = (sizes.where("size > 0")
             .join(F.broadcast(targets.select("id", F.col("source").alias("name"))),
                   F.col("source").eqNullSafe(F.col("name")))
             .select("id", "key", "size", F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(4096)).alias("run")))
    before = Window.partitionBy("id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = (named.groupBy("id", "run").agg(F.sum("size").alias("n"))
            .select("id", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("run_from")))
    along = Window.partitionBy("id", "run").orderBy("key", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = (named.withColumn("at", F.coalesce(F.sum("size").over(along), F.lit(0)))
              .join(runs, ["id", "run"])
              .select("id", "key", "size", (F.col("at") + F.col("run_from")).alias("at")))
    cut = placed.select("id", "key", "size", "at", F.explode(F.sequence(
        F.floor(F.col("at") / block), F.floor((F.col("at") + F.col("size") - 1) / block))).alias("block"))
    begin = F.greatest(F.col("at"), F.col("block") * block)
    end = F.least(F.col("at") + F.col("size"), F.col("block") * block + F.col("most"))
    pieces = (cut.join(slots, ["id", "block"])
              .select("key", "id", "shard", "slot", "block", (begin - F.col("at")).alias("start"),
                      (end - begin).alias("length")).where("length > 0"))
    return (pieces.withColumnRenamed("key", key), sizes.withColumnRenamed("key", key), targets)


def _taken_ranges(spans: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Word ranges that together hold every word as often as ``spans``
    (``start``, ``length``) take it, as long as possible."""
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, spans[:, 0], 1)
    np.add.at(edge, spans[:, 0] + spans[:, 1], -1)
    times, out = np.cumsum(edge)[:size], []
    for n in range(1, int(times.max(initial=0)) + 1):
        turn = np.flatnonzero(np.diff(np.concatenate([[0], times >= n, [0]])))
        out += zip(turn[::2].tolist(), turn[1::2].tolist())
    return out


def mixed_documents(documents: DataFrame, pieces: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The mix as documents: a row for each stretch of text that ``pieces`` of
    :func:`mix` take, with all columns of its document.  A document taken
    whole, once or several times, comes as its whole text each time."""
    rest = [c for c in documents.columns if c not in (key, text)]
    more, schema = carried(documents, rest)
    taken = pieces.groupBy(F.col(key).alias("key")).agg(
        F.flatten(F.collect_list(F.array("start", F.col("length").cast("long")))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, spans = words(batch.column("text")), batch.column("spans")
            row, out = [], []
            for i, (a, b) in enumerate(zip(found.first, found.first[1:])):
                for x, y in _taken_ranges(spans[i].values.to_numpy().reshape(-1, 2), int(b - a)):
                    row.append(i)
                    out.append(batch.column("text")[i].as_py() if y - x == b - a else
                               found.data[found.start[a + x]:found.end[a + y - 1]].tobytes().decode())
            part = batch.take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(out, pa.string()), *part.columns[3:]],
                                             ["key", "text", *part.schema.names[3:]])

    return (documents.select(documents[key].alias("key"), documents[text].alias("text"), *more)
            .join(taken, "key").select("key", "text", "spans", *(f"_{i}" for i in range(len(rest))))
            .mapInArrow(cut, f"key long, text string{schema}")
            .select(F.col("key").alias(key), F.col("text").alias(text), *renamed(rest))
            .select(*documents.columns))
