"""Near-duplicate documents by an LSH forest of min-hash signatures.

1. A signature of 64 min-hashes stands for each document's set of word
   shingles; documents with equal sets are one from here on.
2. Every tree of the forest sorts the signatures by its own order of the
   min-hashes.  Neighbours in a sorted order share the longest common prefix,
   which is short in thin regions and long in crowded ones.  Neighbours whose
   signatures agree well enough become candidates.
3. Candidates that hang together form a family.  Inside a family, in blocks of
   bounded size, similarities are computed on the full shingle sets, for
   every pair of members, and links at or above the threshold are kept.
4. Links join documents into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import component_links
from ..session import stored
from .words import Words, mix, powers, slices, words

HASHES = 64
TREES = 10
NEIGHBOURS = 6
#: Signatures of linked texts agree by at most this much less than their sets.
SLACK = 0.2
BLOCK_SHINGLES = 1_000_000
BLOCK_DOCUMENTS = 1024

_STEP = np.uint64(0xD6E8FEB86659FD93)
_MULTIPLIERS = np.random.RandomState(1).randint(1, 2**63, HASHES, dtype=np.uint64) | np.uint64(1)


def shingle_sets(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text end to end, and where each begins.
    A text with fewer than ``size`` words has its whole sequence as one."""
    each, weight = found.hashes(), powers(size, _STEP)
    n = max(0, len(each) - size + 1)
    full = sum((each[i:i + n] * weight[i] for i in range(size)), np.zeros(n, np.uint64))
    sets = []
    for a, b in zip(found.first, found.first[1:]):
        if b - a >= size:
            sets.append(np.unique(full[a:b - size + 1]))
        elif b > a:
            sets.append(np.array([(each[a:b] * weight[:b - a]).sum() + np.uint64(b - a)]))
        else:
            sets.append(np.zeros(0, np.uint64))
    return mix(np.concatenate(sets or [np.zeros(0, np.uint64)])), np.cumsum([0, *map(len, sets)])


def signatures(documents: DataFrame, size: int = 5) -> DataFrame:
    """``(key, n_shingles, same, signature)`` for ``(key, text)``: ``same`` is
    equal for equal shingle sets only, ``signature`` holds 16 bits of each min-hash."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, first = shingle_sets(words(batch.column("text"), lower=True), size)
            count = np.diff(first)
            some = np.flatnonzero(count)
            least = np.zeros((len(count), HASHES), ">u2")
            same = np.zeros((len(count), 2), np.uint64)
            if len(some):
                for i, multiplier in enumerate(_MULTIPLIERS):
                    low = np.minimum.reduceat(shingles * multiplier, first[some])
                    least[some, i] = (mix(low) >> np.uint64(48)).astype(np.uint16)
                same[some, 0] = np.add.reduceat(shingles, first[some])
                same[some, 1] = np.add.reduceat(mix(shingles ^ _STEP), first[some])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(count), pa.array([x.tobytes() for x in same]),
                 pa.array([x.tobytes() for x in least])], ["key", "n_shingles", "same", "signature"])
    return documents.select("key", "text").mapInArrow(
        sign, "key long, n_shingles long, same binary, signature binary")


class _Joined:
    """Union-find over few local links."""

    def __init__(self) -> None:
        self.up: dict[int, int] = {}

    def root(self, x: int) -> int:
        while (y := self.up.get(x, x)) != x:
            self.up[x] = self.up.get(y, y)
            x = y
        return x

    def link(self, a: int, b: int) -> bool:
        a, b = sorted((self.root(a), self.root(b)))
        self.up[b] = a
        return a != b


def forest_candidates(signed: DataFrame, trees: int = TREES, neighbours: int = NEIGHBOURS,
                      agree: float = 0.85 - SLACK) -> DataFrame:
    """``(src, dst)`` for neighbours in some tree whose signatures agree."""
    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = [np.random.RandomState(t).permutation(HASHES) for t in range(trees)]
        for batch in batches:
            key = batch.column("key").to_numpy(zero_copy_only=False)
            rows = np.frombuffer(b"".join(batch.column("signature").to_pylist()), ">u2").reshape(-1, HASHES)
            for t, order in enumerate(orders):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(key), t, np.int32)), pa.array(key),
                     pa.array([x.tobytes() for x in rows[:, order]], pa.binary())], ["tree", "key", "branch"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, key, rows = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros((0, HASHES), ">u2")
        for batch in batches:
            tree = np.concatenate([tree, batch.column("tree").to_numpy(zero_copy_only=False)])
            key = np.concatenate([key, batch.column("key").to_numpy(zero_copy_only=False)])
            rows = np.concatenate([rows, np.frombuffer(
                b"".join(batch.column("branch").to_pylist()), ">u2").reshape(-1, HASHES)])
            joined, out = _Joined(), []
            for gap in range(1, min(neighbours, len(key) - 1) + 1):
                alike = (rows[gap:] == rows[:-gap]).sum(axis=1) >= agree * HASHES
                for i in np.flatnonzero(alike & (tree[gap:] == tree[:-gap])):
                    if joined.link(int(key[i]), int(key[i + gap])):
                        out.append((key[i], key[i + gap]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in out], pa.int64()) for i in (0, 1)], ["src", "dst"])
            tree, key, rows = tree[-neighbours:], key[-neighbours:], rows[-neighbours:]

    planted = signed.select("key", "signature").mapInArrow(plant, "tree int, key long, branch binary")
    return (planted.repartitionByRange("tree", "branch", "key").sortWithinPartitions("tree", "branch", "key")
            .mapInArrow(compare, "src long, dst long"))


def _links(sets: list[np.ndarray], keys: np.ndarray, part: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Enough pairs at or above the threshold to join all that are linked.
    ``part`` is 0 or 1; with both present only pairs across them count."""
    size = np.array([len(s) for s in sets])
    shared, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), size)
    common = np.zeros((len(sets), len(sets)), np.float32)
    # Shingles of one document only count in its size.  The others are multiplied in strips.
    places = np.cumsum(n > 1) - 1
    keep = (n > 1)[column]
    row, column = row[keep], places[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = max(256, 8_000_000 // len(sets))
    for a in range(0, int((n > 1).sum()), width):
        x, y = np.searchsorted(column, (a, a + width))
        strip = np.zeros((len(sets), min(width, int(column[y - 1]) - a + 1)), np.float32)
        strip[row[x:y], column[x:y] - a] = 1
        common += strip @ strip.T
    both = common.astype(np.int64)
    linked = np.triu(100 * both >= percent * (size[:, None] + size - both), 1)
    if part.any() and not part.all():
        linked &= part[:, None] != part
    joined = _Joined()
    return [(int(keys[a]), int(keys[b])) for a, b in zip(*np.nonzero(linked))
            if joined.link(int(a), int(b))]


def family_links(documents: DataFrame, families: DataFrame, size: int = 5, percent: int = 85) -> DataFrame:
    """``(src, dst)``: links, confirmed on full shingle sets, that join all linked members.

    ``families`` is ``(node, component, n_shingles)``.  Members are dealt to
    blocks, and every two blocks of a family meet once, so a task holds two
    blocks at most however large the family.
    """
    extent = families.groupBy("component").agg(F.greatest(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS)).alias("blocks"))
    members = (families.join(extent, "component")
               .select("node", "component", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("own"))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .select("node", "component", F.least("own", "other").alias("a"),
                       F.greatest("own", "other").alias("b"),
                       (F.col("own") > F.col("other")).cast("int").alias("part")))

    def confirm(table: pa.Table) -> pa.Table:
        keys = table.column("key").to_numpy()
        found = words(table.column("text").combine_chunks(), lower=True)
        shingles, first = shingle_sets(found, size)
        sets = [shingles[a:b] for a, b in zip(first, first[1:])]
        out = _links(sets, keys, table.column("part").to_numpy(), percent)
        return pa.table([pa.array([x[i] for x in out], pa.int64()) for i in (0, 1)], ["src", "dst"])

    return (documents.join(members, documents["key"] == members["node"])
            .select("key", "text", "component", "a", "b", "part")
            .groupBy("component", "a", "b").applyInArrow(confirm, "src long, dst long"))


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                    percent: int = 85) -> DataFrame:
    """``(key, n_shingles, component_id, kept)`` for every row of ``documents``.

    Two texts are linked when the sets of their ``size``-word shingles share
    at least ``percent`` hundredths of their union; ``component_id`` is the
    smallest key that links lead to, and the row with that key is kept.
    Capitals A-Z count as small letters.  A null or empty text has an empty
    set, is linked with nothing and kept.  Repeated rows have equal sets, and
    all rows of the kept key stay.  Keys are whole numbers; a null key is its
    own component, kept.  Extra columns are ignored.
    """
    rows = documents.select(documents[key].cast("long").alias("key"), documents[text].alias("text"))
    signed = stored(signatures(rows, size), "signatures")
    some = signed.where("n_shingles > 0 and key is not null")
    # One document, the smallest key, stands for all with the same set.
    first = some.groupBy("same").agg(F.min_by(F.struct("key", "n_shingles", "signature"), "key").alias("s"))
    first = stored(first.select("same", "s.*"), "distinct-sets")
    candidates = forest_candidates(first, agree=percent / 100 - SLACK)
    near = component_links(candidates)
    near = near.unionByName(near.select(F.col("component").alias("node"), "component").distinct())
    families = near.join(first.select(F.col("key").alias("node"), "n_shingles"), "node")
    found = component_links(family_links(rows, families, size, percent))
    named = (first.select("same", "key").join(found.withColumnRenamed("node", "key"), "key", "left")
             .select("same", F.coalesce("component", "key").alias("component")))
    return (signed.select("key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("same")).alias("same"))
            .join(named, "same", "left")
            .select(F.col("key").alias(key), "n_shingles",
                    F.coalesce("component", "key").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))
