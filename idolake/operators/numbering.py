"""Positions in a global order without a single-partition window.

``Window.orderBy(...)`` with no partition key pulls a whole table into one
task.  Here the order key is cut into cells of a linear grid between two
bounds (one small aggregate finds them: outer quantiles, or each group's
minimum and maximum; quantiles use cells of equal row count), rows are shuffled by cell, and a window *within each cell* gives the running total
inside the cell.  The total weight of each cell -- a table of at most
``cells`` rows per group, so its size is bounded by a parameter -- is
turned into per-cell offsets by a running sum and broadcast back.

Every step is a deterministic function of the data, so a re-run task after
a lost executor computes the same positions.  A cell can only be large when
the key is densely packed in one region; it is then sorted by one task with
spilling, never dropped.  Pre-aggregate repeated keys (with a weight) first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shuffle_partitions, stored


def _default_cells(df: DataFrame) -> int:
    return max(1, 4 * shuffle_partitions(df.sparkSession))


def running_position(df: DataFrame, order_col: str, group_cols: list[str] | None = None,
                     weight_col: str | None = None, tiebreak: list[str] | None = None,
                     out_col: str = "__before", cells: int | None = None,
                     bounds_from: DataFrame | None = None, cell_col: str | None = None) -> DataFrame:
    """Add ``out_col``: the total weight of the rows that come before this row
    in ``(order_col, *tiebreak)`` order within its group (0 for the first).

    ``order_col`` must be numeric.  Weight defaults to 1 per row, which makes
    ``out_col + 1`` a dense row number.  ``bounds_from`` (ungrouped only) is a
    cheaper DataFrame whose ``order_col`` is spread alike -- such as the raw
    table a cleaned one came from -- so the grid's bounds come from a
    one-column scan instead of recomputing ``df``.  ``cell_col`` names a column
    that already numbers cells in this order, which replaces the grid.
    """
    groups = list(group_cols or [])
    n_cells = cells or _default_cells(df)
    key = F.col(order_col).cast("double")
    lo = hi = F.lit(None).cast("double")
    if cell_col:
        framed = df
    elif groups:
        bounds = df.groupBy(*groups).agg(F.min(key).alias("__lo"), F.max(key).alias("__hi"))
        # One row per group (a handful of groups), so broadcasting is bounded.
        framed = df.join(F.broadcast(bounds), groups)
        lo, hi = F.col("__lo"), F.col("__hi")
    else:
        # Nearly all keys lie between these two; the few outside go to the end cells.
        ends = (df if bounds_from is None else bounds_from).agg(
            F.percentile_approx(key, [0.001, 0.999], 10000)).first()[0] or [0.0, 0.0]
        lo, hi = (F.lit(end).cast("double") for end in ends)
        framed = df
    cell = F.when(hi > lo, F.greatest(F.lit(0), F.least(
        F.lit(n_cells - 1), F.floor((key - lo) / (hi - lo) * n_cells)))).otherwise(
        (key > hi).cast("int"))
    celled = framed.withColumn("__cell", (F.col(cell_col) if cell_col else cell).cast("bigint"))
    w = F.col(weight_col) if weight_col else F.lit(1)
    counts = celled.groupBy(*groups, "__cell").agg(F.sum(w).alias("__cw"))
    offsets = counts.select(
        *groups, "__cell",
        F.coalesce(F.sum("__cw").over(Window.partitionBy(*groups).orderBy("__cell")
                                      .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__coff"))
    order = [F.col(order_col)] + [F.col(c) for c in (tiebreak or [])]
    in_cell = Window.partitionBy(*groups, "__cell").orderBy(*order)
    if weight_col:
        inside = F.coalesce(F.sum(w).over(in_cell.rowsBetween(Window.unboundedPreceding, -1)),
                            F.lit(0))
    else:
        inside = F.row_number().over(in_cell) - 1
    ranked = celled.withColumn("__in", inside)
    joined = ranked.join(F.broadcast(offsets), groups + ["__cell"])
    keep = [F.col("`" + c.replace("`", "``") + "`") for c in df.columns]
    return joined.select(*keep, (F.col("__coff") + F.col("__in")).cast("bigint").alias(out_col))


def dense_number(df: DataFrame, order_by: str | list[str], id_col: str,
                 cells: int | None = None, bounds_from: DataFrame | None = None) -> DataFrame:
    """Put ``id_col`` = 1, 2, 3, ... first, following ascending ``order_by``
    (a numeric column, unique for deterministic numbers; extra columns in a
    list break ties)."""
    cols = [order_by] if isinstance(order_by, str) else list(order_by)
    pos = running_position(df, cols[0], tiebreak=cols[1:], out_col="__before", cells=cells,
                           bounds_from=bounds_from)
    return pos.select((F.col("__before") + 1).alias(id_col),
                      *[F.col("`" + c.replace("`", "``") + "`") for c in df.columns])


def exact_quantiles(long: DataFrame, group_cols: list[str], value_col: str,
                    probs: list[float]) -> DataFrame:
    """Exact quantiles with linear interpolation at rank (n - 1) * p.

    Values are first reduced to (value, count) per group, so a value repeated
    across a third of the table is one row.  Distinct values then get their
    cumulative rank through :func:`running_position`, and the few rows whose
    rank range holds a wanted rank are picked by a broadcast join against a
    table of targets (a handful of rows per group).  No group's values are
    ever gathered in one task.

    Returns ``group_cols`` plus ``n`` and one column ``q<i>`` per entry of
    ``probs`` (NULL when a group has no value).
    """
    vals = long.where(F.col(value_col).isNotNull()).select(
        *group_cols, F.col(value_col).cast("double").alias("__v"))
    return counted_quantiles(vals.groupBy(*group_cols, "__v").agg(F.count(F.lit(1)).alias("__c")),
                             group_cols, probs)


def value_cells(counts: DataFrame, group_cols: list[str], cells: int | None = None) -> DataFrame:
    """Distinct values ``__v`` per group, stored in cells ``__cell`` of about
    equal row counts that follow each other in value order.  Spark samples the
    values to choose where to cut, so one far value does not empty the others."""
    ranged = counts.repartitionByRange(cells or _default_cells(counts), *group_cols, "__v")
    return stored(ranged.withColumn("__cell", F.spark_partition_id()), "value-counts")


def counted_quantiles(counts: DataFrame, group_cols: list[str], probs: list[float]) -> DataFrame:
    """:func:`exact_quantiles` from the number ``__c`` of each distinct value ``__v``."""
    # Four branches below read these counts, so they are computed and stored once.
    vc = value_cells(counts, group_cols)
    pos = running_position(vc, "__v", group_cols, weight_col="__c", out_col="__start", cell_col="__cell")
    sizes = vc.groupBy(*group_cols).agg(F.sum("__c").alias("n"))
    targets = []
    for i, p in enumerate(probs):
        h = (F.col("n") - 1) * F.lit(p)
        lo, hi = F.floor(h), F.ceil(h)
        targets.append(F.struct(F.lit(i).alias("i"), lo.alias("r"), F.lit("lo").alias("side"),
                                (h - lo).alias("frac")))
        targets.append(F.struct(F.lit(i).alias("i"), hi.alias("r"), F.lit("hi").alias("side"),
                                (h - lo).alias("frac")))
    alias = {c: f"__g{i}" for i, c in enumerate(group_cols)}
    wanted = sizes.select(*[F.col(c).alias(alias[c]) for c in group_cols], "n",
                          F.explode(F.array(*targets)).alias("t")).select(
        *alias.values(), "n", "t.*")
    cond = [pos[c].eqNullSafe(wanted[alias[c]]) for c in group_cols] + [
        pos["__start"] <= wanted["r"], wanted["r"] < pos["__start"] + pos["__c"]]
    hits = pos.join(F.broadcast(wanted), cond).select(
        *[wanted[alias[c]].alias(c) for c in group_cols], "i", "side", "frac", "__v")
    per = hits.groupBy(*group_cols, "i").agg(
        F.max(F.when(F.col("side") == "lo", F.col("__v"))).alias("lo"),
        F.max(F.when(F.col("side") == "hi", F.col("__v"))).alias("hi"),
        F.max("frac").alias("frac"))
    val = F.col("lo") + F.col("frac") * (F.col("hi") - F.col("lo"))
    wide = per.groupBy(*group_cols).agg(*[
        F.max(F.when(F.col("i") == i, val)).alias(f"q{i}") for i in range(len(probs))])
    wide = wide.select(*[F.col(c).alias(alias[c]) for c in group_cols],
                       *[f"q{i}" for i in range(len(probs))])
    cond = [sizes[c].eqNullSafe(wide[alias[c]]) for c in group_cols]
    return sizes.join(wide, cond, "left").select(
        *[sizes[c] for c in group_cols], "n", *[f"q{i}" for i in range(len(probs))])
