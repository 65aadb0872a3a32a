"""Revenue concentration among actors.

Positions in the revenue order come from ``global_positions``, which numbers
rows inside sampled key ranges and adds the sizes of earlier ranges, so the
ranking never runs in a single task.  Totals are scalar subqueries evaluated
once.  Money is summed as decimals and only the final shares are doubles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.operators.ranking import global_positions
from sparkfolio.sources.tables import read_table


def _revenue_order(descending: bool):
    p = F.col("actor_payload")
    return [p.desc_nulls_last() if descending else p.asc_nulls_first(), F.col("actor_id").asc()]


def revenue_segments(actors: DataFrame, fraction: float = 0.2, descending: bool = True) -> DataFrame:
    """Each actor's position by revenue (descending, NULLs last, ties by id;
    ascending with NULLs first when ``descending`` is false) and segment:
    '20%' for the first ``floor(fraction * n)`` positions, '80%' for the rest."""
    n = actors.agg(F.count(F.lit(1))).scalar()
    ranked = global_positions(actors.select("actor_id", "actor_payload"), _revenue_order(descending))
    cut = F.floor(F.lit(Decimal(str(fraction))) * n)
    segment = F.when(F.col("position") <= cut, F.lit("20%")).otherwise(F.lit("80%"))
    return ranked.select("actor_id", "actor_payload", "position", segment.alias("segment"))


def segment_share(actors: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Each actor with the percentage of all revenue earned by their segment;
    the two shares sum to 100."""
    seg = revenue_segments(actors, fraction)
    totals = seg.groupBy("segment").agg(F.sum("actor_payload").alias("_seg_sum"))
    grand = actors.agg(F.sum("actor_payload").cast("double")).scalar()
    share = F.lit(100.0) * F.col("_seg_sum").cast("double") / grand
    # Two segments, so two totals.
    return seg.join(F.broadcast(totals), "segment").select("actor_id", "segment", share.alias("segment_share"))


def revenue_share(actors: DataFrame) -> DataFrame:
    """Each actor's percentage of all revenue, largest first (NULL payload
    gives NULL)."""
    grand = actors.agg(F.sum("actor_payload").cast("double")).scalar()
    share = F.lit(100.0) * F.col("actor_payload").cast("double") / grand
    return (actors.select("actor_id", share.alias("revenue_share"))
                  .orderBy(F.col("revenue_share").desc_nulls_last(), F.col("actor_id").asc()))


def cumulative_revenue_curve(actors: DataFrame) -> DataFrame:
    """Concentration curve: for actors with known revenue, richest first (ties
    by id), the share of actors so far and the cumulative share of revenue."""
    known = actors.where(F.col("actor_payload").isNotNull()).select("actor_id", "actor_payload")
    m = known.agg(F.count(F.lit(1))).scalar()
    grand = known.agg(F.sum("actor_payload").cast("double")).scalar()
    ranked = global_positions(known, _revenue_order(True), running_sum="actor_payload",
                              running_name="_cum")
    return ranked.select("position", "actor_id",
                         (F.col("position").cast("double") / m).alias("actor_fraction"),
                         (F.lit(100.0) * F.col("_cum").cast("double") / grand)
                         .alias("cumulative_share"))


def run_revenue_segments(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_segments(read_table(spark, folder, "actor_analytics"))


def run_segment_share(spark: SparkSession, folder: str) -> DataFrame:
    return segment_share(read_table(spark, folder, "actor_analytics"))


def run_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_share(read_table(spark, folder, "actor_analytics"))


def run_cumulative_revenue_curve(spark: SparkSession, folder: str) -> DataFrame:
    return cumulative_revenue_curve(read_table(spark, folder, "actor_analytics"))
