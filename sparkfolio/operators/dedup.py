"""Duplicates, repeated keys and latest versions.

Everything here aggregates first and joins back, instead of using a window
partitioned by the key: an aggregate combines on the map side, so a key (or a
group of identical rows) that holds a large share of the table is reduced to
one row per task before the shuffle.  Adaptive execution splits the skewed
side of the join back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` tuple (compared
    left to right, NULL lowest).  ``order`` should end with a unique column."""
    others = [c for c in df.columns if c not in keys]
    fields = list(dict.fromkeys([*order, *others]))
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in others]).select(*df.columns)


def repeated_keys(df: DataFrame, keys: Sequence[str], count_name: str = "rows") -> DataFrame:
    """Keys that occur in more than one row, with how many times."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
              .where(F.col(count_name) > 1))


def require_unique(df: DataFrame, keys: Sequence[str], what: str = "table") -> None:
    """Raise when a key repeats.  Runs one small aggregate; meant for
    dimensions before they are joined to facts."""
    dup = repeated_keys(df, keys).limit(1).collect()
    if dup:
        raise ValueError(f"{what}: key {tuple(keys)} is not unique, e.g. {dup[0].asDict()}")


def copies(df: DataFrame, id_col: str = "id", first_name: str = "first_id") -> DataFrame:
    """Rows that repeat an earlier row in every column but ``id_col``.

    Two rows are copies when all other columns are equal, NULL matching NULL
    and NaN matching NaN.  One output row per row with a smaller-id copy:
    its id and the smallest id among its copies.

    Only ids and row digests are shuffled, however many rows are copies and however
    wide they are.
    """
    rows = df.select(F.col(id_col), row_digest(df, [c for c in df.columns if c != id_col]).alias("_row"))
    firsts = (rows.groupBy("_row").agg(F.min(id_col).alias(first_name), F.count(F.lit(1)).alias("_n"))
                  .where(F.col("_n") > 1).drop("_n"))
    return rows.join(firsts, "_row").where(F.col(id_col) > F.col(first_name)).select(id_col, first_name)


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """Sixteen bytes of a SHA-256 that are the same for rows equal in ``columns``, and
    for no others that could be found.  NULL equals NULL, NaN equals NaN and -0.0 equals 0.0."""
    values = []
    for name in columns:
        value, kind = F.col(f"`{name}`"), df.schema[name].dataType
        values.append((value + F.lit(0.0).cast(kind) if isinstance(kind, (T.DoubleType, T.FloatType)) else value).alias(name))
    # JSON names the fields that are not NULL; the hash takes in what it rounds or replaces.
    text = F.concat(F.to_json(F.struct(*values)), F.xxhash64(*values).cast("string"))
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def identical_within(df: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ("id",),
                     count_name: str = "rows", flag_name: str = "identical") -> DataFrame:
    """Keys occurring more than once, with their count and whether all their
    rows agree in every column except ``ignore`` (NULL equal to NULL).
    Compares the least and greatest row as structs, so no row list is built."""
    rest = [c for c in df.columns if c not in keys and c not in ignore]
    row = F.struct(*rest)
    agg = (df.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias(count_name),
                  F.min(row).alias("_lo"), F.max(row).alias("_hi"))
             .where(F.col(count_name) > 1))
    return agg.select(*keys, count_name, F.col("_lo").eqNullSafe(F.col("_hi")).alias(flag_name))
