"""Descriptive statistics and percentile cut-offs.

Exact percentiles use Spark's ``percentile`` aggregate, which interpolates
linearly between closest ranks (position ``p * (n - 1)``), like pandas.  Its
partial aggregates hold one counter per distinct value, which is small for
minutes, miles and degrees; for a continuous column use
``approx_percentiles``, whose memory is fixed by its accuracy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfolio.functions.numeric import round_half_even

DEFAULT_PERCENTILES = (0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99)


def _finite(x: str) -> Column:
    c = F.col(x).cast("double")
    return F.when(~F.isnan(c), c)


def describe(df: DataFrame, x: str, percentiles: Sequence[float] = DEFAULT_PERCENTILES,
             places: int | None = 2) -> DataFrame:
    """One row: count, mean, sample std, min, percentiles ``pNN`` and max of
    ``x``, NULL and NaN ignored; all but the count rounded half to even."""
    v = _finite(x)
    names = [f"p{int(round(p * 100))}" for p in percentiles]
    stats = df.select(v.alias("v")).agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.percentile("v", F.array(*[F.lit(float(p)) for p in percentiles])).alias("pct"),
        F.max("v").alias("max"),
    )
    rnd = (lambda c: round_half_even(c, places)) if places is not None else (lambda c: c)
    cols = [F.col("count").cast("bigint").alias("count"),
            rnd(F.col("mean")).alias("mean"), rnd(F.col("std")).alias("std"),
            rnd(F.col("min")).alias("min")]
    cols += [rnd(F.col("pct")[i]).alias(n) for i, n in enumerate(names)]
    cols.append(rnd(F.col("max")).alias("max"))
    return stats.select(*cols)


def percentile_of(df: DataFrame, x: str, p: float) -> Column:
    """The exact ``p`` percentile of ``x`` over ``df`` as a scalar subquery
    column: computed once, then used as a constant by the outer query."""
    return df.select(_finite(x).alias("v")).agg(F.percentile("v", F.lit(float(p)))).scalar()


def trim_to_percentile(df: DataFrame, x: str, p: float = 0.95,
                       cutoff: float | None = None) -> DataFrame:
    """Keep rows with ``x`` at or below its ``p`` percentile (or ``cutoff``)."""
    limit = F.lit(float(cutoff)) if cutoff is not None else percentile_of(df, x, p)
    return df.where(F.col(x) <= limit)


def approx_percentiles(df: DataFrame, x: str, keys: Sequence[str],
                       percentiles: Sequence[float] = (0.5, 0.9, 0.95, 0.99),
                       accuracy: int = 10_000) -> DataFrame:
    """Per group: the exact count of non-NULL ``x`` and approximate
    percentiles ``pNN``.  Each returned value is a value of the group whose rank
    is within ``count / accuracy`` of the exact rank; the sketch size is fixed
    by ``accuracy``, not by the data."""
    v = _finite(x)
    names = [f"p{int(round(p * 100))}" for p in percentiles]
    agg = (df.select(*keys, v.alias("v")).where(F.col("v").isNotNull())
             .groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("count"),
                  F.percentile_approx("v", [float(p) for p in percentiles], accuracy).alias("pct")))
    return agg.select(*keys, F.col("count").cast("bigint").alias("count"),
                      *[F.col("pct")[i].alias(n) for i, n in enumerate(names)])
