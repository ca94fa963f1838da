"""Exact top-k search by integer inner product, as tiled matrix products.

Queries and candidates are dealt to tiles of bounded size.  Each pair of a
query tile and a candidate tile meets once, in a task that multiplies the two
matrices and keeps the best few candidates of each query; Spark then merges
the short lists of each query, cutting them to k before the shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EXACT = 2.0**53


def usable(vector: str):
    """True for a vector without null or non-finite components."""
    return F.col(vector).isNotNull() & F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def _matrix(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By vector length: the ids, and the components as whole numbers."""
    lists = table.column("vector").combine_chunks()
    ids = table.column("id").to_numpy()
    lengths = np.diff(lists.offsets.to_numpy())
    flat = np.floor(256.0 * lists.flatten().to_numpy(zero_copy_only=False))
    first = np.cumsum(lengths) - lengths
    return {int(n): (ids[rows], flat[first[rows][:, None] + np.arange(n)])
            for n in np.unique(lengths) for rows in [np.flatnonzero(lengths == n)]}


def _product(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Inner products as 64-bit integers, exact or refused."""
    most = np.abs(q).max(initial=0.0) * np.abs(c).max(initial=0.0) * max(1, q.shape[1])
    if most < EXACT:
        return (q @ c.T).astype(np.int64)
    exact = [[sum(int(x) * int(y) for x, y in zip(a, b)) for b in c] for a in q]
    if any(abs(x) >= 2**63 for row in exact for x in row):
        raise OverflowError("an inner product does not fit 64 bits")
    return np.array(exact, np.int64).reshape(len(q), len(c))


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Columns of one score row with the ``k`` highest scores, ties to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        found = np.flatnonzero(scores >= least)
    else:
        found = np.arange(len(scores))
    return found[np.lexsort((ids[found], -scores[found]))[:k]]


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5, tile: int = 8192) -> DataFrame:
    """``(query_id, rank, id, score)``: for each query the ``k`` candidates with
    the highest inner product of the components ``floor(256 * x)``.

    Both inputs have ``id`` (bigint) and ``vector`` (array of numbers); other
    columns are ignored.  A candidate with the query's own id does not count;
    ties go to the smaller id, and repeated ids stay separate candidates.  Vectors
    that are null, hold null or non-finite components, or have another length
    than the query take no part.  Fewer than ``k`` candidates give fewer
    rows, an empty table none.
    """
    clean = lambda df: df.where(usable("vector") & F.col("id").isNotNull()).select(
        F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
    q, c = clean(queries), clean(candidates)
    q_tiles, c_tiles = (max(1, -(-df.count() // tile)) for df in (queries, candidates))
    deal = lambda n: F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    q = q.select("id", "vector", deal(q_tiles).alias("q_tile"), every(c_tiles).alias("c_tile"))
    c = c.select("id", "vector", every(q_tiles).alias("q_tile"), deal(c_tiles).alias("c_tile"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        candidates = _matrix(right) if left.num_rows and right.num_rows else {}
        for n, (own_ids, own) in _matrix(left).items() if candidates else ():
            ids, data = candidates.get(n, (np.zeros(0, np.int64), np.zeros((0, n))))
            for a in range(0, len(own_ids), 256):
                for query, scores in zip(own_ids[a:a + 256], _product(own[a:a + 256], data)):
                    others = np.flatnonzero(ids != query)
                    best = others[best_of(scores[others], ids[others], k)]
                    found.append((np.full(len(best), query), ids[best], scores[best]))
        return pa.table([np.concatenate(x) for x in zip(*found)], ["query_id", "id", "score"])

    lists = (q.groupBy("q_tile", "c_tile").cogroup(c.groupBy("q_tile", "c_tile"))
             .applyInArrow(search, "query_id long, id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
