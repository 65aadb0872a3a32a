"""Join patterns used by the analyses.

No join here forces an algorithm.  Dimensions are small but not provably
bounded, so the choice between broadcast and sort-merge is left to Catalyst's
size estimate and to adaptive execution, which measures the real size of a
shuffled side and broadcasts it when it is small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Largest lookup, in rows, that the joins below will broadcast after checking.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(lookup: DataFrame, bound: DataFrame | None = None,
                       max_rows: int = BROADCAST_MAX_ROWS, rows: int | None = None) -> DataFrame:
    """``lookup`` marked for broadcast when it is proven small, else unchanged.

    The proof is ``rows``, an exact row count the caller already has, or an
    exact count of ``bound`` (a table known to have at least as many rows as
    ``lookup``, such as the list a dimension is built from) or of ``lookup``
    itself.  Beyond ``max_rows`` the join stays a shuffle join, which adaptive
    execution may still convert after measuring.  Broadcasting a small side
    keeps the large side of the join from being shuffled at all.
    """
    if rows is None:
        rows = (bound if bound is not None else lookup).count()
    return F.broadcast(lookup) if rows <= max_rows else lookup


def role_join(fact: DataFrame, dim: DataFrame, dim_key: str,
              roles: Mapping[str, str], columns: Mapping[str, str],
              how: str = "left") -> DataFrame:
    """Join one dimension once per role.

    ``roles`` maps a role prefix to the fact column holding the key, and
    ``columns`` maps a dimension column to an output suffix; role ``origin``
    with column ``origin_city_name -> city_name`` yields ``origin_city_name``.
    """
    out = fact
    for prefix, fact_key in roles.items():
        proj = dim.select(F.col(dim_key).alias(f"_{prefix}_key"),
                          *[F.col(c).alias(f"{prefix}_{suffix}") for c, suffix in columns.items()])
        out = out.join(proj, out[fact_key] == proj[f"_{prefix}_key"], how).drop(f"_{prefix}_key")
    return out


def as_of(history: DataFrame, key: Sequence[str], end_col: str, date) -> DataFrame:
    """Forward as-of selection against one date: per key, the rows whose
    ``end_col`` is the least value after ``date``.  Ties are all kept.
    Aggregates the least end per key, then joins back on (key, end)."""
    after = history.where(F.col(end_col) > date)
    first_end = after.groupBy(*key).agg(F.min(end_col).alias(end_col))
    return after.join(first_end, [*key, end_col], "left_semi").select(*history.columns)


def groups_covering(df: DataFrame, group: Sequence[str], item: str,
                    required: Sequence[str]) -> DataFrame:
    """Relational division: groups holding every value of ``required`` in
    ``item``.  Only the required items are kept, each counted once per group."""
    present = (df.where(F.col(item).isin(list(required)))
                 .select(*group, item).distinct())
    return (present.groupBy(*group).agg(F.count(F.lit(1)).alias("_k"))
                   .where(F.col("_k") == len(set(required))).select(*group))
