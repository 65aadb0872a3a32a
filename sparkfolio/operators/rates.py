"""Rates of a 0/1 flag per group.

``rate_by`` is the workhorse of the delay analyses: one ``groupBy`` with a
count and a sum, which Spark aggregates partially on the map side, so a key
holding a large share of the rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfolio.functions.numeric import rate


def rate_by(df: DataFrame, keys: Sequence[str], flag: str = "is_delayed",
            min_count: int | None = None, places: int = 2,
            count_name: str = "flights", flagged_name: str = "delayed",
            rate_name: str = "delay_rate") -> DataFrame:
    """Rows, flagged rows and their ratio per group of ``keys``.

    The ratio is rounded half to even to ``places``.  With ``min_count``, only
    groups with more than that many rows are kept.  With no keys the result
    is one row over the whole input.
    """
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.coalesce(F.sum(F.col(flag).cast("bigint")), F.lit(0)).cast("bigint").alias(flagged_name),
    )
    if min_count is not None:
        agg = agg.where(F.col(count_name) > F.lit(min_count))
    return agg.withColumn(rate_name, rate(flagged_name, count_name, places))


def rate_by_bins(df: DataFrame, bin_col: str, bins: DataFrame, flag: str = "is_delayed",
                 places: int = 2, count_name: str = "flights",
                 flagged_name: str = "delayed", rate_name: str = "delay_rate") -> DataFrame:
    """``rate_by`` over a bin index, with every bin of ``bins`` present.

    ``bins`` has a ``bin`` column of indexes (and any label columns); an empty
    bin gets count 0 and rate 0.  The bin list is bounded by its parameters,
    so it is broadcast.
    """
    agg = rate_by(df.where(F.col(bin_col).isNotNull()), [bin_col], flag,
                  places=places, count_name=count_name, flagged_name=flagged_name,
                  rate_name=rate_name).withColumnRenamed(bin_col, "bin")
    out = F.broadcast(bins).join(agg, "bin", "left")
    return out.select(
        *[c for c in bins.columns],
        F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name),
        F.coalesce(F.col(flagged_name), F.lit(0)).cast("bigint").alias(flagged_name),
        F.coalesce(F.col(rate_name), F.lit(0.0)).alias(rate_name),
    )
