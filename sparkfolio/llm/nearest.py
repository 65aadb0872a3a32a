"""Exact top-k search by inner product, with a pivot table.

Each vector's distances to a fixed number of pivots are computed once.  By the
triangle inequality the distance of a query and a candidate is at least the
greatest difference of their distances to any pivot, which bounds their inner
product from above.  Candidates that lie close together form cells, which keep the
range of their distances and so share one bound.  A query first evaluates the cells
with the greatest bounds; after that only those remain whose bound reaches its k-th
best score so far.  All queries that need a cell are evaluated in one matrix product.

Vectors travel in blocks.  Each pair of a block of queries and a block of candidates
is a key of its own, so the pairs spread over all tasks, and k results per query
leave them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.session import materialize
from sparkfolio.sources.tables import read_table

#: Pivots lie far apart, chosen among so many vectors.
PIVOTS, _PIVOT_SAMPLE = 32, 2000
_BLOCK_ROWS = 8192
#: Candidates in a cell, and the cells that a query evaluates first.
_CELL_ROWS, _FIRST_CELLS = 128, 4


def far_apart(vectors: np.ndarray, count: int) -> np.ndarray:
    """Vectors that each lie as far as can be from those chosen before."""
    chosen, apart = [0] * bool(len(vectors)), np.full(len(vectors), np.inf)
    while 0 < len(chosen) < min(count, len(vectors)):
        apart = np.minimum(apart, pivot_distances(vectors, vectors[chosen[-1:]])[:, 0])
        chosen.append(int(apart.argmax()))
    return vectors[chosen]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of vectors (rows) to pivots (columns)."""
    squares = (vectors ** 2).sum(axis=1)[:, None] + (pivots ** 2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 pivots: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best candidates of one block for each query: the query's place, the
    candidate's id and the score, best first."""
    table = pivot_distances(vectors, pivots)
    order = np.lexsort((table.min(axis=1), table.argmin(axis=1)))
    ids, vectors, table = ids[order], vectors[order], table[order]
    starts = np.arange(0, len(ids), _CELL_ROWS)
    near, far = np.minimum.reduceat(table, starts), np.maximum.reduceat(table, starts)
    to_pivots = pivot_distances(queries, pivots)
    bounds = np.zeros((len(queries), len(starts)))
    for pivot in range(len(pivots)):
        own = to_pivots[:, pivot, None]
        np.maximum(bounds, np.maximum(near[:, pivot] - own, own - far[:, pivot]), out=bounds)
    half_norms, half_query_norms = (vectors ** 2).sum(axis=1) / 2, (queries ** 2).sum(axis=1) / 2
    slack = 1e-9 * (half_norms.max() + half_query_norms.max(initial=0)) + 1e-6
    bounds = np.maximum.reduceat(half_norms, starts) + half_query_norms[:, None] - bounds ** 2 / 2 + slack

    least = np.full(len(queries), -np.inf)  # no candidate below this score is among the best
    found = []

    def evaluate(cell: int, places: np.ndarray) -> np.ndarray:
        inside = slice(starts[cell], starts[cell] + _CELL_ROWS)
        scores = queries[places] @ vectors[inside].T
        scores[query_ids[places, None] == ids[inside]] = -np.inf
        query, candidate = np.nonzero((scores >= least[places, None]) & (scores > -np.inf))
        found.append((places[query], ids[inside][candidate], scores[query, candidate]))
        return scores

    first = np.argpartition(-bounds, min(_FIRST_CELLS, len(starts)) - 1, axis=1)[:, :_FIRST_CELLS]
    seen = np.full((len(queries), first.shape[1] * _CELL_ROWS), -np.inf)
    for cell in range(len(starts)):
        places, turn = np.nonzero(first == cell)
        if len(places):
            scores = evaluate(cell, places)
            seen[places[:, None], turn[:, None] * _CELL_ROWS + np.arange(scores.shape[1])] = scores
    if k <= seen.shape[1]:
        least = -np.partition(-seen, k - 1, axis=1)[:, k - 1]
    np.put_along_axis(bounds, first, -np.inf, axis=1)
    for cell in np.argsort(-bounds.max(axis=0, initial=-np.inf)):
        places = np.flatnonzero((bounds[:, cell] >= least) & (bounds[:, cell] > -np.inf))
        if len(places):
            evaluate(cell, places)

    query, candidate, scores = map(np.concatenate, zip(*found))
    best = np.lexsort((candidate, -scores, query))
    query = query[best]
    top = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[top], candidate[best][top], scores[best][top]


def top_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                         vector_col: str = "embedding", scale: float = 64.0) -> DataFrame:
    """The ``k`` best other rows for each row that ``is_query`` selects.

    Components are taken as ``floor(scale * x)``, so scores are whole numbers and
    exact up to 2 ** 53.  Returns ``query_id``, ``rank`` (from 1), the candidate's
    id and ``score``; ties go to the smaller id, and a query has fewer rows if
    there are fewer candidates.

    Rows with a null id or vector, or with a null or non-finite component, take no
    part.  Shorter vectors count as filled up with zeros.  A row is no candidate
    for a query of its own id.  Rows that repeat an id are candidates with ranks of
    their own, but only the first of them in vector order asks.
    """
    values = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), values.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    width = usable.agg(F.max(F.size("vector"))).first()[0] or 1

    def stack(column: pd.Series) -> np.ndarray:
        out = np.zeros((len(column), width))
        for row, vector in zip(out, column, strict=True):
            row[:len(vector)] = vector
        return out

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first in range(0, len(frame), _BLOCK_ROWS):
                some = frame[first:first + _BLOCK_ROWS]
                yield pd.DataFrame({"ids": [some["id"].to_numpy(np.int64).tobytes()],
                                    "vectors": [stack(some["vector"]).tobytes()]})

    sample = usable.orderBy(F.xxhash64("id"), "id").limit(_PIVOT_SAMPLE).select("vector").toPandas()["vector"]
    pivots = far_apart(stack(sample), PIVOTS)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pair in frame.itertuples():
                query_ids, ids = np.frombuffer(pair.query_ids, np.int64), np.frombuffer(pair.ids, np.int64)
                queries = np.frombuffer(pair.queries).reshape(-1, width)
                query, found, scores = search_block(query_ids, queries, ids, np.frombuffer(pair.vectors).reshape(-1, width),
                                                    pivots, k)
                yield pd.DataFrame({"query_id": query_ids[query], "vec": found, "score": scores.astype(np.int64)})

    def numbered(rows: DataFrame, name: str) -> tuple[DataFrame, Column]:
        """The rows in numbered blocks, and the numbers of all."""
        blocks = materialize(rows.select("id", "vector").mapInPandas(pack, "ids binary, vectors binary")
                             .withColumn("key", F.monotonically_increasing_id()))
        # One row per block is numbered here, not the vectors.
        numbers = blocks.select("key", F.row_number().over(Window.orderBy("key")).alias(name))
        return blocks.join(numbers, "key").drop("key"), F.sequence(F.lit(1), F.lit(blocks.count()))

    asking = usable.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    queries, query_blocks = numbered(asking, "query_block")
    candidates, blocks = numbered(usable, "block")
    queries = queries.withColumnsRenamed({"ids": "query_ids", "vectors": "queries"}).withColumn("block", F.explode(blocks))
    pairs = candidates.withColumn("query_block", F.explode(query_blocks)).join(queries, ["query_block", "block"])
    found = pairs.mapInPandas(search, "query_id long, vec long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("vec").alias(id_col), "score"))


def run_top_by_inner_product(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among ``embeddings`` for every twentieth id."""
    return top_by_inner_product(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
