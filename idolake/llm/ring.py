"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

The ring has a fixed number of cells.  Every shard owns several virtual nodes
on it, and a key belongs to the first virtual node at or clockwise of its
cell.  No shard takes more rows than its even share; keys beyond that continue
clockwise to the next shard with room.  All decisions are made on per-cell
counts (a table as large as the ring, whatever the data's size) with window
functions; rows only learn their place from a broadcast of those cells, and
overflowing rows from an equi-join with the free places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ring(rows: DataFrame, shards: int, nodes: int, cells: int) -> DataFrame:
    """``(cell, home)``: the shard that owns each cell of the ring."""
    spark = rows.sparkSession
    virtual = (spark.range(shards * nodes)
               .select(F.pmod(F.xxhash64(F.lit("node"), F.col("id")), F.lit(cells)).alias("cell"),
                       (F.col("id") % shards).cast("int").alias("home"))
               .groupBy("cell").agg(F.min("home").alias("home")))
    # From the far end backwards, the owner seen last is the next one clockwise.
    clockwise = Window.orderBy(F.desc("cell")).rowsBetween(Window.unboundedPreceding, 0)
    ring = (spark.range(cells).withColumnRenamed("id", "cell").join(virtual, "cell", "left")
            .select("cell", F.last("home", ignorenulls=True).over(clockwise).alias("home"),
                    F.min_by("home", F.when(F.col("home").isNotNull(), F.col("cell")))
                    .over(Window.partitionBy()).alias("first")))
    return ring.select("cell", F.coalesce("home", "first").alias("home"))


def shard_rows(rows: DataFrame, key: str, shards: int, nodes: int = 128,
               cells: int = 32768) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0 upwards, without
    gaps, in each shard) to every row of ``rows``.

    Row counts of any two shards differ by one at most, and a row leaves its
    home shard only if that shard is full.  Rows are told apart by all their
    columns, so repeated keys (null included) spread over several places;
    wholly equal rows are interchangeable.  Extra columns pass through unless
    they are named ``shard`` or ``slot``, which are replaced.  An empty table
    gives an empty result.
    """
    keep = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    data = rows.select(F.struct(*[rows[c] for c in keep]).alias("row"),
                       F.xxhash64(F.lit("key"), rows[key]).alias("hash"))
    # A key that many rows share would fill one cell: its rows are dealt to
    # sub-cells by a hash of the whole row before they are numbered.
    data = data.select("row", "hash", F.pmod("hash", F.lit(cells)).alias("cell"),
                       F.pmod(F.xxhash64("row"), F.lit(64)).alias("sub"))
    ring = _ring(rows, shards, nodes, cells)
    subs = data.groupBy("cell", "sub").agg(F.count(F.lit(1)).alias("n"))
    cell_first = Window.partitionBy("cell").orderBy("sub").rowsBetween(
        Window.unboundedPreceding, -1)
    subs = subs.select("cell", "sub", "n",
                       F.coalesce(F.sum("n").over(cell_first), F.lit(0)).alias("sub_from"))

    along = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    at_home = Window.partitionBy("home").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    zero = F.lit(0).cast("long")
    counts = (ring.join(subs.groupBy("cell").agg(F.sum("n").alias("n")), "cell", "left")
              .select("cell", "home", F.coalesce("n", zero).alias("n")))
    total = F.sum("n").over(everywhere)
    share = F.floor(total / shards) + (F.col("home") < total % shards).cast("long")
    placed = (counts
              .withColumn("share", share)
              .withColumn("home_from", F.coalesce(F.sum("n").over(at_home), zero))
              .withColumn("stays", F.least("n", F.greatest(F.col("share") - F.col("home_from"), zero)))
              .withColumn("leaves", F.col("n") - F.col("stays"))
              .withColumn("home_total", F.sum("n").over(Window.partitionBy("home")))
              .withColumn("home_cells", F.count(F.lit(1)).over(Window.partitionBy("home")))
              .withColumn("nth", F.row_number().over(Window.partitionBy("home").orderBy("cell"))))
    # A shard's free places lie evenly over its cells, so overflow from any
    # part of the ring finds room nearby.
    free = F.greatest(F.col("share") - F.col("home_total"), zero)
    upto = lambda n: F.floor(free * n / F.col("home_cells"))
    placed = (placed
              .withColumn("room_from", upto(F.col("nth") - 1))
              .withColumn("room", upto(F.col("nth")) - F.col("room_from"))
              .withColumn("leave_from", F.coalesce(F.sum("leaves").over(along), zero))
              .withColumn("free_from", F.coalesce(F.sum("room").over(along), zero)))
    # Clockwise matching: begin where the waiting line is empty, then the n-th
    # row that leaves takes the n-th free place.
    waiting = F.struct((F.col("leave_from") - F.col("free_from")).alias("line"), "cell")
    begin = F.min(F.struct(waiting, "leave_from", "free_from")).over(everywhere)
    moving = F.greatest(F.sum("leaves").over(everywhere), F.lit(1))
    placed = placed.select(
        "cell", "home", "share", "home_from", "stays", "home_total", "room", "room_from", "leaves",
        F.pmod(F.col("leave_from") - begin["leave_from"], moving).alias("leave_at"),
        F.pmod(F.col("free_from") - begin["free_from"], moving).alias("free_at"), moving.alias("moving"))

    order = Window.partitionBy("cell", "sub").orderBy("hash", "row")
    numbered = (data.withColumn("nth", F.row_number().over(order) - 1)
                .join(subs.select("cell", "sub", "sub_from"), ["cell", "sub"])
                .join(F.broadcast(placed), "cell")
                .withColumn("nth", F.col("nth") + F.col("sub_from")))
    stays = F.col("nth") < F.col("stays")
    home = numbered.where(stays).select("row", F.col("home").alias("shard"),
                                        (F.col("home_from") + F.col("nth")).alias("slot"))
    movers = numbered.where(~stays).select(
        "row", F.pmod(F.col("leave_at") + F.col("nth") - F.col("stays"), F.col("moving")).alias("place"))
    places = (placed.where("room > 0")
              .select("home", "home_total", "room_from", "free_at", "moving",
                      F.explode(F.sequence(F.lit(0).cast("long"), F.col("room") - 1)).alias("i"))
              .select(F.pmod(F.col("free_at") + F.col("i"), F.col("moving")).alias("place"),
                      F.col("home").alias("shard"),
                      (F.col("home_total") + F.col("room_from") + F.col("i")).alias("slot")))
    moved = movers.join(places, "place").select("row", "shard", "slot")
    return home.unionByName(moved).select("row.*", "shard", "slot")
