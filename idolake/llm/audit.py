"""How filters interact: what each removes at every place of every order.

A document's failed filters form a mask.  Every mask maps to one wide integer
with a 64-bit field for each outcome of each step of each order: kept, removed
here, removed earlier, and failed by this filter only.  Adding up a part's
integers, once per document, counts all outcomes at once; no field overflows
below 2**64 documents.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored

FIELD = 64
OUTCOMES = ("kept", "removed", "redundant", "unique_fails")
SPACE = " \t\n\x0b\f\r"


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text fails each of four quality rules (null: empty text)."""
    text = F.coalesce(text, F.lit(""))
    bare = F.btrim(text, F.lit(SPACE))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))
    n = F.size(words).cast("long")
    return {"A": n < 50,
            "B": 100 * F.size(F.array_distinct(words)).cast("long") < 65 * n,
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 5 * F.length(text).cast("long"),
            "D": text.rlike(r"[#$%&*|]")}


@lru_cache(maxsize=4)
def packed_outcomes(filters: str) -> list[int]:
    """For every mask, where bit i stands for a failed ``filters[i]``, the wide integer of its outcomes."""
    steps = [(order, at) for order in permutations(range(len(filters))) for at in range(len(filters))]
    packed = []
    for mask in range(1 << len(filters)):
        fields = np.zeros((len(steps), len(OUTCOMES)), np.uint64)
        for row, (order, at) in zip(fields, steps):
            fails = [mask >> f & 1 for f in order[:at + 1]]
            row[:] = (not any(fails), fails[-1] and not any(fails[:-1]), fails[-1] and any(fails[:-1]),
                      mask == 1 << order[at])
        packed.append(int.from_bytes(fields.tobytes(), "little"))
    return packed


def unpack(total: int, filters: str) -> np.ndarray:
    """Counts per step (rows) and outcome (columns)."""
    steps = factorial(len(filters)) * len(filters)
    size = steps * len(OUTCOMES) * FIELD // 8
    return np.frombuffer(total.to_bytes(size, "little"), "<u8").astype(np.int64).reshape(steps, len(OUTCOMES))


def audit_filters(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  part: str = "source") -> DataFrame:
    """What filters A to E do to the documents of every part, in each of their 120 orders.

    A: fewer than 50 words.  B: fewer than 65 % of the words distinct.  C: over
    5 % capitals A-Z.  D: holds one of ``#$%&*|``.  E: equal to the text of a
    smaller key, whether or not that one is removed.

    Returns a row per part, ``filter_order`` and ``step`` (from 1) with counts
    of documents: ``kept`` after this step, ``removed`` by it, ``redundant``
    (failing it, but removed earlier), ``unique_fails`` (failing it alone),
    ``good_lost`` and ``toxic_lost`` (removed by it, with ``quality`` or
    ``toxic`` 1 in ``labels``), and ``shapley``: what its filter removes, added
    up over all orders.

    A null part is the empty string, a null text the empty text.  Of rows that
    repeat both key and text one is the first and the others are copies; rows
    without a key neither are nor have copies.  Extra columns are ignored and
    an empty table gives no rows.
    """
    filters = "ABCDE"
    failed = text_failures(documents[text])
    mask = sum((F.when(failed[f], 1 << i).otherwise(0) for i, f in enumerate("ABCD")), F.lit(0))
    # Texts are read once; what follows works on these few bytes of each.
    rows = stored(documents.select(
        documents[key].alias("key"), F.coalesce(documents[part].cast("string"), F.lit("")).alias("part"),
        F.sha2(F.coalesce(documents[text], F.lit("")).cast("binary"), 256).alias("digest"), mask.alias("mask")), "filter-masks")
    # Rows without a key match no label; a second column spreads them over the join's tasks.
    spread = F.when(F.col("key").isNull(), F.pmod(F.xxhash64("digest"), F.lit(1 << 16))).otherwise(0)
    marks = labels.where(labels[key].isNotNull()).groupBy(labels[key].alias("key")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic")).withColumn("spread", F.lit(0).cast("long"))
    rows = rows.withColumn("spread", spread.cast("long")).join(marks, ["key", "spread"], "left").select(
        "key", "part", "digest", "mask", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")))
    groups = ["part", "mask", "good", "toxic"]
    # The first of equal texts does not fail E, so it counts for the mask without E and is taken from the one with E.
    keyed = F.col("key").isNotNull()
    first = rows.where(keyed).groupBy("digest").agg(F.min(F.struct("key", *groups)).alias("first")).select("first.*")
    e = F.col("mask") + 16
    every = rows.select("part", F.when(keyed, e).otherwise(F.col("mask")).alias("mask"), "good", "toxic")
    counts = (every.groupBy(groups).agg(F.count("*").alias("n"))
              .unionByName(first.groupBy(groups).agg(F.count("*").alias("n")))
              .unionByName(first.withColumn("mask", e).groupBy(groups).agg((-F.count("*")).alias("n")))
              .groupBy(groups).agg(F.sum("n").alias("n")))

    def outcomes(table: pa.Table) -> pa.Table:
        packed = packed_outcomes(filters)
        found = table.to_pylist()
        count = lambda chosen: unpack(sum(r["n"] * packed[r["mask"]] for r in chosen), filters)
        steps = count(found)
        removed = steps[:, OUTCOMES.index("removed")]
        orders = ["".join(o) for o in permutations(filters)]
        letter = np.array([f for order in orders for f in order])
        total = {f: int(removed[letter == f].sum()) for f in filters}
        columns = {"part": pa.array([found[0]["part"]] * len(letter)),
                   "filter_order": pa.array(np.repeat(orders, len(filters)).tolist()),
                   "step": pa.array(np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders)))}
        columns |= {name: pa.array(steps[:, i]) for i, name in enumerate(OUTCOMES)}
        for name, lost in (("good_lost", "good"), ("toxic_lost", "toxic")):
            columns[name] = pa.array(count([r for r in found if r[lost]])[:, OUTCOMES.index("removed")])
        return pa.table(columns | {"shapley": pa.array([total[f] for f in letter], pa.int64())})

    return counts.groupBy("part").applyInArrow(
        outcomes, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                  "unique_fails long, good_lost long, toxic_lost long, shapley long")
