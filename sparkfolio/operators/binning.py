"""Fixed-width bins.

Two conventions are used.  ``right_closed_bin`` gives bins ``(lo, hi]`` whose
lowest edge belongs to no bin; ``histogram`` counts ``[lo, hi)`` bins whose
last bin is closed on both sides.  Bin tables are generated from their
parameters with ``spark.range``, so their size never depends on the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _count(start: float, stop: float, width: float) -> int:
    n = int(round((stop - start) / width))
    if n <= 0 or abs(start + n * width - stop) > 1e-9 * max(1.0, abs(stop)):
        raise ValueError(f"{start}..{stop} is not a whole number of {width}-wide bins")
    return n


def right_closed_bin(x, start: float, stop: float, width: float) -> Column:
    """1-based index of the bin ``(lo, lo + width]`` holding ``x``; NULL at or
    below ``start``, above ``stop``, or for NULL ``x``."""
    v = _col(x).cast("double")
    idx = F.ceil((v - F.lit(float(start))) / F.lit(float(width)))
    return F.when((v > F.lit(float(start))) & (v <= F.lit(float(stop))), idx.cast("bigint"))


def left_closed_bin(x, start: float, stop: float, width: float) -> Column:
    """1-based index of the bin ``[lo, lo + width)`` holding ``x``; the last bin
    also holds ``stop``.  NULL outside ``[start, stop]``."""
    n = _count(start, stop, width)
    v = _col(x).cast("double")
    idx = F.floor((v - F.lit(float(start))) / F.lit(float(width))) + F.lit(1)
    idx = F.least(idx, F.lit(n))
    return F.when((v >= F.lit(float(start))) & (v <= F.lit(float(stop))), idx.cast("bigint"))


def _edge(value: float):
    return int(value) if float(value).is_integer() else float(value)


def bin_table(spark: SparkSession, start: float, stop: float, width: float,
              lo_name: str = "bin_lo", hi_name: str = "bin_hi",
              label_name: str | None = None) -> DataFrame:
    """One row per bin: ``bin`` (1-based), its edges and optionally a label
    ``(lo, hi]``.  Integral edges are typed BIGINT."""
    n = _count(start, stop, width)
    integral = all(float(v).is_integer() for v in (start, width))
    t = "bigint" if integral else "double"
    lo = (F.lit(_edge(start)) + (F.col("id") - 1) * F.lit(_edge(width))).cast(t)
    hi = (F.lit(_edge(start)) + F.col("id") * F.lit(_edge(width))).cast(t)
    cols = [F.col("id").alias("bin")]
    if label_name:
        cols.append(F.format_string("(%s, %s]", lo.cast("string"), hi.cast("string")).alias(label_name))
    cols += [lo.alias(lo_name), hi.alias(hi_name)]
    return spark.range(1, n + 1).select(*cols)


def histogram(df: DataFrame, x: str, start: float, stop: float, width: float,
              by: Sequence[str] = (), count_name: str = "count") -> DataFrame:
    """Counts of ``x`` in ``[lo, lo + width)`` bins from ``start`` to ``stop``,
    the last bin closed; values outside are dropped; empty bins count 0.

    With ``by``, one histogram per distinct ``by`` value present in ``df``.
    The grid of groups and bins is built by exploding a bounded bin sequence
    per group rather than by a cross join.
    """
    n = _count(start, stop, width)
    spark = df.sparkSession
    counted = (df.select(*by, left_closed_bin(x, start, stop, width).alias("bin"))
                 .where(F.col("bin").isNotNull())
                 .groupBy(*by, "bin").agg(F.count(F.lit(1)).alias(count_name)))
    bins = bin_table(spark, start, stop, width)
    if by:
        groups = df.select(*by).distinct()
        grid = groups.select(*by, F.explode(F.sequence(F.lit(1), F.lit(n))).alias("_i"))
        grid = grid.join(F.broadcast(bins), F.col("_i").cast("bigint") == F.col("bin")).drop("_i")
    else:
        grid = bins
    out = grid.join(counted, [*by, "bin"], "left")
    return out.select(*by, "bin_lo", "bin_hi",
                      F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name))
