"""Positions, ranks and top-k.

``Window.orderBy`` without a partition moves every row into one task.  The
functions here avoid that: ``global_positions`` range-partitions the rows on
the sort order, numbers rows inside each range, and adds the sizes of all
earlier ranges, which form a table with one row per range.  Top-k uses
``orderBy().limit()``, which Spark runs as a per-task top-k followed by a merge
of at most k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfolio.operators.joins import broadcast_if_small
from sparkfolio.session import materialize


def _sort_col(c) -> Column:
    return F.col(c).asc() if isinstance(c, str) else c


def global_positions(df: DataFrame, order: Sequence, partition_by: Sequence[str] = (),
                     position: str = "position", running_sum: str | None = None,
                     running_name: str = "running_sum",
                     ranges: int | None = None) -> DataFrame:
    """Add the 1-based ``position`` of each row in ``order`` (within each
    ``partition_by`` group), and optionally the running sum of a column up to
    and including the row.

    ``order`` must be a total order (end it with a unique key) for the result
    to be deterministic.  Rows are range-partitioned on
    ``(partition_by, order)``; Spark samples the composite key to choose the
    range bounds, so a value that repeats in a large share of the rows is
    still spread over many ranges by the tie-breaking key.  The ranged rows
    are checkpointed once (one extra write of the input), which also cuts the
    lineage for the two passes that follow.
    """
    spark = df.sparkSession
    n = ranges or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keys = [F.col(k).asc() for k in partition_by] + [_sort_col(c) for c in order]
    # The range bounds come from sampling; the row numbers and the range sizes
    # below must see the same bounds, so the ranged rows are materialised once
    # in the reliable checkpoint folder and both passes read them.
    ranged = materialize(df.repartitionByRange(n, *keys).withColumn("_range", F.spark_partition_id()))

    local = Window.partitionBy("_range", *partition_by).orderBy(*[_sort_col(c) for c in order])
    numbered = ranged.withColumn("_local_pos", F.row_number().over(local))
    size_aggs = [F.count(F.lit(1)).alias("_n")]
    if running_sum:
        upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        numbered = numbered.withColumn("_local_sum", F.sum(running_sum).over(upto))
        size_aggs.append(F.sum(running_sum).alias("_s"))

    sizes = ranged.groupBy("_range", *partition_by).agg(*size_aggs)
    before = Window.partitionBy(*partition_by).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    offset_cols = [F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")]
    if running_sum:
        offset_cols.append(F.sum("_s").over(before).alias("_offset_sum"))
    offsets = sizes.select("_range", *partition_by, *offset_cols)
    # One offset row per range (per range and group when grouped): bounded by
    # the range count without groups, size-checked with them.
    offsets = broadcast_if_small(offsets) if partition_by else F.broadcast(offsets)

    out = numbered.join(offsets, ["_range", *partition_by])
    out = out.withColumn(position, (F.col("_offset") + F.col("_local_pos")).cast("bigint"))
    if running_sum:
        out = out.withColumn(running_name, F.when(F.col("_offset_sum").isNull(), F.col("_local_sum"))
                             .otherwise(F.col("_offset_sum") + F.coalesce(F.col("_local_sum"), F.lit(0))))
        out = out.drop("_local_sum", "_offset_sum")
    return out.drop("_range", "_local_pos", "_offset")


def dense_rank_of(df: DataFrame, value: str, rank_name: str = "rank",
                  descending: bool = False) -> DataFrame:
    """Add the dense rank of ``value`` (1, 2, 2, 3): its position among the
    distinct values, computed on the distinct values and joined back (by
    broadcast when the distinct values are proven few)."""
    distinct = df.select(value).where(F.col(value).isNotNull()).distinct()
    o = F.col(value).desc() if descending else F.col(value).asc()
    ranks = global_positions(distinct, [o], position=rank_name)
    ranks = broadcast_if_small(ranks.withColumn(rank_name, F.col(rank_name).cast("int")))
    return df.join(ranks, value, "left")


def top_k(df: DataFrame, order: Sequence, k: int, position: str | None = "position") -> DataFrame:
    """The first ``k`` rows of ``order`` with their 1-based ``position``.
    ``order`` should end with a unique key so ties are broken the same way on
    every run."""
    cols = [_sort_col(c) for c in order]
    head = df.orderBy(*cols).limit(k)
    if position is None:
        return head
    return head.withColumn(position, F.row_number().over(Window.orderBy(*cols)))


def head_per_group(df: DataFrame, keys: Sequence[str], order: Sequence, n: int,
                   position: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group.  Spark plans the ``row_number``
    filter as a per-task group limit before the shuffle, so no task receives
    more than ``n`` rows per group from each input task."""
    w = Window.partitionBy(*keys).orderBy(*[_sort_col(c) for c in order])
    name = position or "_pos"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return out if position else out.drop(name)


def extreme_rows(df: DataFrame, value: str, which: str = "max",
                 by: Sequence[str] = (), few_groups: bool = False) -> DataFrame:
    """All rows whose ``value`` equals the greatest (or least) value, overall
    or per group of ``by``; ties are all kept.  Say ``few_groups`` where the
    number of groups is bounded: their values are then sent to the rows."""
    agg = F.max if which == "max" else F.min
    if not by:
        return df.where(F.col(value) == df.agg(agg(value)).scalar())
    best = df.groupBy(*by).agg(agg(value).alias("_best"))
    return (df.join(F.broadcast(best) if few_groups else best, list(by))
              .where(F.col(value) == F.col("_best")).drop("_best"))
