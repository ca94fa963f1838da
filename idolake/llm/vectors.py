"""Near-duplicate embeddings by NN-descent between families.

Vectors are sorted by the signs of random projections and compared with those
near them in the order.  Links join vectors into families, and every vector
keeps a list of the nearest vectors outside its family, so close copies never
crowd out farther links.  Each turn, vectors introduce their neighbours to each
other, and twice as many new orders are compared as in the turn before.

Two audits decide when to stop.  Probes, made at exactly the threshold from a
sample of vectors, must nearly all meet the vector that they were made from: a
table with few links needs as many orders as any other of its size.  Then a
sample of vectors, linked ones first, is compared with all others, and nearly
all links must lie inside families; the links that do not are added.

Inside a family, in blocks of bounded size, all cosines are computed in double
precision, which confirms links and counts them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.graph import component_links
from ..session import stored
from .neardup import _Joined

ORDERS = 6
NEAR = 48
LIST = 8
SAMPLE = 256
RECALL = 0.99
BLOCK = 2048


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``(id, unit, same)`` for ``(id, vector)``: the vector at length one in
    double precision and a digest of it; both null if no cosine exists."""
    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for x in batch.column("vector"):
                x = x.values.to_numpy(zero_copy_only=False).astype(float) if x.is_valid else np.zeros(0)
                most = np.abs(x).max(initial=0.0)
                if most > 0 and np.isfinite(most):  # a null component reads as nan
                    x = x / most
                    units.append((x / np.sqrt(x @ x)).tobytes())
                else:
                    units.append(None)
            same = [u and hashlib.blake2b(u, digest_size=16).digest() for u in units]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(units, pa.binary()), pa.array(same, pa.binary())],
                ["id", "unit", "same"])

    return vectors.mapInArrow(scale, "id long, unit binary, same binary")


def _rows(column, dtype=np.float64) -> np.ndarray:
    """A column of equally long binary vectors as a matrix."""
    parts = column.to_pylist()
    return np.frombuffer(b"".join(parts), dtype).reshape(len(parts), -1)


#: In place of a cosine: both are of one family; a probe was found.
JOINED, PROBED = 2.0, 3.0


def _best(ids: np.ndarray, rows: np.ndarray, family: np.ndarray, worst: np.ndarray, most: int,
          cosine: float) -> Iterator[tuple]:
    """For each row its nearest few of other families that beat its worst
    neighbour, and what joins all rows that links lead to."""
    cosines = rows @ rows.T
    cosines[family[:, None] == family] = -2
    most = min(most, len(ids) - 1)
    if most > 0:
        near = np.argpartition(-cosines, most - 1, axis=1)[:, :most]
        own = np.repeat(np.arange(len(ids)), most)
        near = near.ravel()
        better = cosines[own, near] > worst[own]
        yield ids[own[better]], ids[near[better]], cosines[own[better], near[better]]
    linked = cosines >= cosine
    if linked.any():
        np.fill_diagonal(linked, True)
        first, before = np.arange(len(ids)), None
        while before is None or (first != before).any():
            before, first = first, np.where(linked, first, len(ids)).min(axis=1)
        moved = first != np.arange(len(ids))
        yield ids[moved], ids[first[moved]], np.full(moved.sum(), JOINED, np.float32)


def _found(parts: list[tuple]) -> pa.RecordBatch:
    empty = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))
    columns = [np.concatenate(x) for x in zip(empty, *parts)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "other", "cosine"])


_GRAPH = "id long, other long, cosine float"


def _probe(vector: np.ndarray, seed: int, cosine: float) -> np.ndarray:
    """A vector at the given cosine from another, in a random direction."""
    aside = np.random.RandomState(seed % 2**32).normal(size=len(vector))
    aside -= (aside @ vector) * vector
    return cosine * vector + np.sqrt(max(0.0, 1 - cosine**2)) * aside / max(np.sqrt(aside @ aside), 1e-9)


def compare_in_orders(points: DataFrame, orders: range, most: int, cosine: float, probed: list[int]) -> DataFrame:
    """Neighbours near each other in some order of random projections, what
    joins linked ones, and which probes of the vectors ``probed`` were found."""
    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("id").to_numpy(), _rows(batch.column("point"), np.float32)
            family = batch.column("family").to_numpy()
            chosen = np.flatnonzero(np.isin(ids, probed))
            probes = [_probe(rows[i].astype(float), int(ids[i]), cosine).astype(np.float32) for i in chosen]
            rows = np.concatenate([rows, np.array(probes, np.float32).reshape(len(probes), rows.shape[1])])
            ids, family = np.concatenate([ids, ids[chosen]]), np.concatenate([family, family[chosen]])
            probe = pa.array(np.arange(len(ids)) >= batch.num_rows)
            point = pa.array([x.tobytes() for x in rows], pa.binary())
            for turn in orders:
                planes = np.random.RandomState(turn).normal(size=(rows.shape[1], 32)).astype(np.float32)
                sides = np.packbits(rows @ planes > 0, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), turn, np.int32)), pa.array([x.tobytes() for x in sides]),
                     pa.array(ids), pa.array(family), probe, point],
                    ["turn", "sides", "id", "family", "probe", "point"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("id").to_numpy(), _rows(batch.column("point"), np.float32)
            family, out = batch.column("family").to_numpy(), []
            probe = batch.column("probe").to_numpy(zero_copy_only=False)
            for a in range(0, len(ids), NEAR // 2):
                real = a + np.flatnonzero(~probe[a:a + NEAR])
                for i in a + np.flatnonzero(probe[a:a + NEAR]):
                    if (rows[real[family[real] == family[i]]] @ rows[i] >= cosine - 1e-5).any():
                        out.append((ids[i:i + 1], ids[i:i + 1], np.full(1, PROBED, np.float32)))
                out += _best(ids[real], rows[real], family[real], np.full(len(real), -1.0), most, cosine)
            yield _found(out)

    return (points.mapInArrow(order, "turn int, sides binary, id long, family long, probe boolean, point binary")
            .repartitionByRange("turn", "sides", "id").sortWithinPartitions("turn", "sides", "id")
            .mapInArrow(compare, _GRAPH))


def shortest_lists(graph: DataFrame, points: DataFrame) -> DataFrame:
    """The nearest ``LIST`` known neighbours of each vector outside its family."""
    best = Window.partitionBy("id").orderBy(F.desc("cosine"), "other")
    family = points.select("id", "family")
    return (graph.groupBy("id", "other").agg(F.max("cosine").alias("cosine"))
            .join(family.withColumnsRenamed({"id": "other", "family": "theirs"}), "other")
            .join(family, "id").where("family != theirs").select("id", "other", "cosine")
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= LIST).drop("place"))


def introduce(graph: DataFrame, points: DataFrame, cosine: float, most: int = LIST) -> DataFrame:
    """Pairs among the neighbours of each vector that improve either's list,
    and what joins linked ones."""
    worst = graph.groupBy("id").agg(
        F.when(F.count(F.lit(1)) >= LIST, F.min("cosine")).otherwise(F.lit(-1.0)).cast("float").alias("worst"))
    known = Window.partitionBy("other").orderBy(F.xxhash64("id", "other"))
    back = (graph.withColumn("nth", F.row_number().over(known)).where(F.col("nth") <= 2 * LIST)
            .select(F.col("other").alias("host"), F.col("id").alias("guest")))
    guests = graph.select(F.col("id").alias("host"), F.col("other").alias("guest")).unionByName(back).distinct()
    known_points = points.join(worst, "id", "left").select(
        F.col("id").alias("guest"), "point", "family", F.coalesce("worst", F.lit(-1.0).cast("float")).alias("worst"))
    met = guests.join(known_points, "guest").select("host", "guest", "point", "family", "worst")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables(
                [rest, pa.Table.from_batches([batch])])
            host = table.column("host").to_numpy()
            cuts = np.flatnonzero(np.diff(host)) + 1
            last = int(cuts[-1]) if len(cuts) else 0
            yield gather(table.slice(0, last))
            rest = table.slice(last).combine_chunks()
        if rest is not None:
            yield gather(rest)

    def gather(table: pa.Table) -> pa.RecordBatch:
        if not table.num_rows:
            return _found([])
        host, ids, family = (table.column(c).to_numpy() for c in ("host", "guest", "family"))
        rows, low = _rows(table.column("point"), np.float32), table.column("worst").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(host)) + 1).tolist(), len(host)]
        return _found([x for a, b in zip(cuts, cuts[1:]) for x in _best(
            ids[a:b], rows[a:b], family[a:b], low[a:b], most, cosine)])

    return met.repartition("host").sortWithinPartitions("host").mapInArrow(meet, _GRAPH)


def audit_links(points: DataFrame, cosine: float, turn: int) -> tuple[float, DataFrame]:
    """Compare a new sample of vectors, linked ones first, with all others: the
    mean share of a vector's links inside its family, and links to other families."""
    sample = points.orderBy(F.col("family") == F.col("id"), F.xxhash64(F.lit(turn), "id")).limit(SAMPLE).collect()
    ids, own = (np.array([r[c] for r in sample], np.int64) for c in ("id", "family"))
    rows = np.array([np.frombuffer(r.point, np.float32) for r in sample])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                others, family = batch.column("id").to_numpy(), batch.column("family").to_numpy()
                near = rows @ _rows(batch.column("point"), np.float32).T >= cosine
                i, j = np.nonzero(near & (ids[:, None] != others))
                _, first, n = np.unique(np.stack([i, family[j]]), axis=1, return_index=True, return_counts=True)
                i, j = i[first], j[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (ids[i], others[j], own[i] == family[j], family[j], n)],
                    ["id", "other", "inside", "family", "n"])

    found = stored(points.mapInArrow(count, "id long, other long, inside boolean, family long, n long")
                   .groupBy("id", "family", "inside").agg(F.min("other").alias("other"), F.sum("n").alias("n")), "audit")
    share = found.groupBy("id").agg((F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)) / F.sum("n")).alias("share"))
    mean = share.agg(F.avg("share")).first()[0]
    return 1.0 if mean is None else mean, found.where("not inside").select("id", "other")


def find_families(points: DataFrame, cosine: float) -> DataFrame:
    """``(node, component)`` for vectors that links join to a smaller one,
    refined until both audits find nearly all links."""
    probed = [r.id for r in points.select("id").orderBy(F.xxhash64("id")).limit(SAMPLE).collect()]
    placed, met, turn = points.withColumn("family", F.col("id")), set(), 0
    links = graph = None
    while True:
        orders = range(ORDERS * (2**turn - 1), ORDERS * (2**(turn + 1) - 1))
        found = compare_in_orders(placed, orders, 0 if turn else LIST, cosine, probed)
        if turn:
            found = found.unionByName(introduce(graph, placed, cosine))
        found = stored(found, "neighbours")
        met |= {r.id for r in found.where(F.col("cosine") == PROBED).select("id").distinct().collect()}
        joined = found.where(F.col("cosine") == JOINED).select(F.col("id").alias("src"), F.col("other").alias("dst"))
        families = component_links(joined if links is None else links.unionByName(joined))
        links = families.select(F.col("node").alias("src"), F.col("component").alias("dst"))
        placed = stored(points.join(families.withColumnRenamed("node", "id"), "id", "left")
                        .select("id", "point", F.coalesce("component", "id").alias("family")), "placed")
        # A sample that holds the whole table leaves nothing to search for.
        whole = len(probed) < SAMPLE
        if whole or len(met) >= RECALL * len(probed):
            share, missed = audit_links(placed, cosine, turn)
            links = links.unionByName(missed.toDF("src", "dst"))
            if whole or share >= RECALL:
                return families if missed.isEmpty() else component_links(links)
        near = found.where(F.col("cosine") < JOINED)
        graph = stored(shortest_lists(near if graph is None else graph.unionByName(near), placed), "lists")
        turn += 1


def _confirm(cosine: float):
    def confirm(table: pa.Table) -> pa.Table:
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        part, rows = table.column("part").to_numpy(), _rows(table.column("unit"))
        across = part.any() and not part.all()
        joined, links, out = _Joined(), np.zeros(len(ids), np.int64), []
        for a in range(0, len(ids), 512):
            linked = rows[a:a + 512] @ rows.T >= cosine
            linked[np.arange(len(linked)), np.arange(a, a + len(linked))] = False
            if across:
                linked &= part[a:a + 512, None] != part
            links[a:a + 512] = linked @ copies
            for i, row in enumerate(linked):
                out += [(ids[a + i], ids[j]) for j in np.flatnonzero(row) if joined.link(a + i, int(j))]
        none = [0] * len(out)
        return pa.table([pa.array([*ids, *(x for x, _ in out)], pa.int64()),
                         pa.array([*ids, *(y for _, y in out)], pa.int64()),
                         pa.array([*links, *none], pa.int64())], ["src", "dst", "links"])
    return confirm


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                 cosine: float = 0.9) -> DataFrame:
    """``(key, n_links, component_id, kept)`` for every row of ``vectors``.

    Vectors are linked when their cosine is at least ``cosine``; ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest key
    that links lead to, and the row with that key is kept.  Vectors that are
    null, empty or zero, or hold null or non-finite components, are linked
    with nothing and kept.  Vectors of different lengths are never linked.
    Repeated rows count as linked copies.  Keys are whole numbers and not null;
    extra columns are ignored; an empty table gives an empty result.
    """
    units = stored(unit_vectors(vectors.select(
        vectors[key].cast("long").alias("id"), vectors[vector].cast("array<double>").alias("vector"))), "units")
    first = stored(units.where("same is not null").groupBy("same").agg(
        F.min_by(F.struct("id", "unit"), "id").alias("s"), F.count(F.lit(1)).alias("copies"))
        .select("same", "s.*", "copies"), "distinct-vectors")
    found, counts = None, None
    for length in [r[0] for r in first.select(F.octet_length("unit")).distinct().collect()]:
        own = first.where(F.octet_length("unit") == length)
        links, linked = _linked(own, cosine)
        found = links if found is None else found.unionByName(links)
        counts = linked if counts is None else counts.unionByName(linked)
    named = first.select("same", "id", "copies")
    if found is None:
        named = named.select("same", F.col("id").alias("component"), F.lit(0).alias("n"))
    else:
        named = (named.join(component_links(found).withColumnRenamed("node", "id"), "id", "left")
                 .join(counts, "id", "left")
                 .select("same", F.coalesce("component", "id").alias("component"),
                         (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n")))
    return (units.select("id", "same").join(named, "same", "left")
            .select(F.col("id").alias(key), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))


def _linked(first: DataFrame, cosine: float) -> tuple[DataFrame, DataFrame]:
    """Confirmed links that join all linked vectors, and each one's number of links."""
    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _rows(batch.column("unit")).astype(np.float32) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([x.tobytes() for x in rows], pa.binary())], ["id", "point"])

    points = stored(first.select("id", "unit").mapInArrow(shorten, "id long, point binary"), "points")
    near = cosine - 1e-5  # single precision may fall just short
    families = find_families(points, near)
    families = families.unionByName(families.select(F.col("component").alias("node"), "component").distinct())
    extent = families.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks")
    members = (families.join(extent, "component").withColumn("own", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .select(F.col("node").alias("id"), "component", F.least("own", "other").alias("a"),
                       F.greatest("own", "other").alias("b"),
                       (F.col("own") > F.col("other")).cast("int").alias("part")))
    rows = stored(first.select("id", "unit", "copies").join(members, "id").groupBy("component", "a", "b")
                  .applyInArrow(_confirm(cosine), "src long, dst long, links long"), "confirmed")
    return (rows.where("src != dst").select("src", "dst"),
            rows.where("src = dst").groupBy(F.col("src").alias("id")).agg(F.sum("links").alias("links")))
