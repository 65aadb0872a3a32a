"""Reproducible sampling without replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, n: int, key: str, seed: int = 0) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, chosen by the order of a seeded
    64-bit hash of the unique ``key``.

    Each row gets a pseudo-random sort key, so every row is equally likely to
    be drawn; the same seed and input give the same rows however the input is
    partitioned.  The keys are spread evenly, so a bound on them first leaves
    little more than ``n`` rows to sort, however many partitions there are.
    """
    rank = F.xxhash64(F.lit(int(seed)), F.col(key))
    share = (n + 10 * n ** 0.5 + 100) / max(df.count(), 1)
    if share < 1:
        bound = int(share * 2 ** 64) - 2 ** 63
        drawn = df.where(rank <= bound)
        df = drawn if drawn.count() >= n else df
    return df.orderBy(rank, F.col(key)).limit(n)
