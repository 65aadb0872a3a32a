"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfolio.session import materialize


#: Links that one task joins by itself, 16 MB.
_LINKS_PER_TASK = 1_000_000


def connected_components(links: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Map every node that is not the smallest of its component to the smallest.

    ``links`` has integer columns ``a`` and ``b``; direction, repeats and
    self-links do not matter.  The result has ``node`` and ``root``.  To add
    links to components found earlier, pass their ``roots`` and let the new
    links join roots instead of nodes.

    Each pass lets every node point to its smallest neighbour, follows those
    pointers to their ends by repeated doubling, and contracts what they join.
    At least half of the linked nodes vanish in a pass, so the links soon fit one
    task, which joins what is left.  Neighbours are only ever reduced to a minimum,
    so a node with very many links is no burden.
    """
    links = links.select("a", "b").where("a <> b")
    while links.count() > _LINKS_PER_TASK:
        both = links.union(links.select("b", "a"))
        pointers = _follow(materialize(both.groupBy(F.col("a").alias("node"))
                                       .agg(F.min("b").alias("root")).where("root < node")))
        roots = _extend(roots, pointers)
        links = materialize(_relabel(_relabel(links, roots, "a"), roots, "b")
                            .select("a", "b").where("a <> b").distinct())
    return _extend(roots, links.coalesce(1).mapInPandas(_join_links, "node long, root long"))


def _extend(roots: DataFrame | None, pointers: DataFrame) -> DataFrame:
    """Earlier roots after these pointers have joined them, and the pointers."""
    if roots is None:
        return materialize(pointers)
    pointers = materialize(pointers)
    return materialize(pointers.union(_relabel(roots, pointers, "root").select("node", "root")))


def _join_links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The smallest node of each component among the links of one task."""
    leaders: dict[int, int] = {}

    def leader(node: int) -> int:
        top = node
        while top in leaders:
            top = leaders[top]
        while node != top:
            leaders[node], node = top, leaders[node]
        return top

    for frame in frames:
        for a, b in zip(frame["a"].tolist(), frame["b"].tolist()):
            low, high = sorted((leader(a), leader(b)))
            if low < high:
                leaders[high] = low
    yield pd.DataFrame([(node, leader(node)) for node in list(leaders)], columns=["node", "root"], dtype="int64")


def _follow(pointers: DataFrame) -> DataFrame:
    """Replace each pointer by the end of the chain it starts."""
    while True:
        onward = pointers.select(F.col("node").alias("_via"), F.col("root").alias("_next"))
        longer = materialize(pointers.join(onward, pointers["root"] == onward["_via"], "left")
                             .select("node", F.coalesce("_next", "root").alias("root"),
                                     F.col("_next").isNotNull().alias("_moved")))
        pointers = longer.select("node", "root")
        if longer.where("_moved").isEmpty():
            return pointers


def _relabel(df: DataFrame, roots: DataFrame, column: str) -> DataFrame:
    """``df`` with the nodes in ``column`` replaced by their roots."""
    lookup = roots.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
    joined = df.join(lookup, df[column] == lookup["_node"], "left")
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_node", "_root")
