"""Numeric column functions: rounding conventions, percentages and ratios.

Two rounding conventions appear in the analyses.  Notebook results are rounded
half to even on the scaled value (``rint(x * 10**p) / 10**p``); neither
Spark's ``round`` (half up on the decimal expansion) nor ``bround`` reproduces
that on doubles.  Reporting percentages are rounded half away from zero on
exact values, which for counts is integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(x, places: int = 2) -> Column:
    """Scale by 10**places, round half to even, unscale."""
    scale = float(10 ** places)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def percent_half_up(num, den) -> Column:
    """``round(100 * num / den)`` with halves away from zero, for non-negative
    integer counts; NULL when ``den`` is 0 or NULL.  Exact: no floating point."""
    n, d = _col(num).cast("bigint"), _col(den).cast("bigint")
    return F.when(d > 0, F.floor((F.lit(200) * n + d) / (F.lit(2) * d)).cast("bigint"))


def round_half_up_ratio(num, den) -> Column:
    """``round(num / den)`` with halves away from zero, for non-negative integer
    ``num`` and positive ``den``, computed exactly."""
    n, d = _col(num).cast("bigint"), _col(den).cast("bigint")
    return F.when(d > 0, F.floor((F.lit(2) * n + d) / (F.lit(2) * d)).cast("bigint"))


def ratio(num, den, default=None) -> Column:
    """True division that yields ``default`` (NULL unless given) when the
    denominator is 0 or NULL, instead of raising under ANSI mode."""
    q = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return q if default is None else F.coalesce(q, F.lit(default))


def rate(num, den, places: int = 2, default=None) -> Column:
    """``num / den`` rounded half to even to ``places``."""
    return round_half_even(ratio(num, den, default), places)


def midpoint(low, high) -> Column:
    """Mean of two columns as a double."""
    return (_col(low).cast("double") + _col(high).cast("double")) / F.lit(2.0)


def fahrenheit_to_celsius(f, places: int = 1) -> Column:
    """``5 * (f - 32) / 9`` rounded half to even to ``places``."""
    return round_half_even(F.lit(5.0) * (_col(f) - F.lit(32.0)) / F.lit(9.0), places)
