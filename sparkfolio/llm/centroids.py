"""Clustering vectors around centroids, with zone maps along a space-filling curve.

Vectors are sorted along a Hilbert curve through their most varied components and
cut into blocks, so that those of a block lie close together.  Each block keeps the
least and the greatest value of every component: its box.  A centroid whose least
possible distance from the box exceeds another's greatest is nearest to no vector
of the block, and only the remaining candidates are compared with the vectors.

Components are whole numbers, and so are distances and the means that centroids
move to; the result does not depend on how the rows are partitioned.  Each round
sends only the sums of every cluster to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.session import materialize
from sparkfolio.sources.tables import read_table

_BLOCK_ROWS = 256
#: The curve runs through so many components, in so many bits each.
_CURVE_COMPONENTS, _CURVE_BITS = 9, 7


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place along a Hilbert curve of each cell (row) of a grid with
    ``2 ** bits`` cells a side, by Skilling's transform."""
    axes = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in axes:
            turned = axis >> bit & 1 == 1
            swapped = np.where(turned, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(turned, low, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    places = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes ^ flips:
            places = places << 1 | axis >> bit & 1
    return places


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector of a block (the first of equals) and its
    squared distance.  All are whole numbers, and the distances are exact."""
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    outside = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    across = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    candidates = np.flatnonzero((outside ** 2).sum(axis=1) <= (across ** 2).sum(axis=1).min())
    near = centroids[candidates]
    greatest = int(max(-low.min(), high.max(), np.abs(near).max()))
    if 4 * vectors.shape[1] * greatest ** 2 < 1 << 53:  # floating point is exact, and multiplies faster
        vectors, near = vectors.astype(float), near.astype(float)
    squares = (vectors ** 2).sum(axis=1)[:, None] + (near ** 2).sum(axis=1) - 2 * vectors @ near.T
    chosen = squares.argmin(axis=1)
    return candidates[chosen], squares[np.arange(len(vectors)), chosen].astype(np.int64)


def cluster_vectors(vectors: DataFrame, first: Column, clusters: int = 8, rounds: int = 10, width: int = 64,
                    id_col: str = "vec_id", vector_col: str = "embedding",
                    scale: float = 1024.0) -> tuple[DataFrame, DataFrame]:
    """Assign vectors to the nearest of ``clusters`` moving centroids.

    Components are taken as ``floor(scale * x)``.  The vectors that come first in
    the order of ``first`` are the centroids to begin with.  In each round every
    centroid moves to the mean of its vectors, rounded down; one without vectors
    stays.  Ties go to the centroid with the smaller number.

    Returns two tables: for each vector its id, ``cluster`` and squared
    ``distance``; and for each centroid ``cluster``, ``centroid`` (its components),
    ``cluster_inertia`` and ``inertia``, the distances summed over its vectors and
    over all.

    Only vectors of ``width`` components take part, with an id, without null or
    non-finite components and none so large that squared distances pass 64 bits.
    Rows that repeat an id are vectors of their own.  With fewer vectors than
    ``clusters`` each is a centroid, and without any both tables are empty.
    """
    spark = vectors.sparkSession
    limit = math.isqrt((1 << 61) // width) / scale
    usable = vectors.where(
        F.col(id_col).isNotNull() & (F.size(vector_col) == width)
        & F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < limit, F.lit(False))))
    usable = usable.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), first.alias("first"))

    def whole(column: pd.Series) -> np.ndarray:
        return np.floor(np.stack(column.to_numpy()).astype(float) * scale).astype(np.int64)

    begin = usable.orderBy("first", "id", "vector").limit(clusters).select("vector").toPandas()["vector"]
    ids = f"id {usable.schema['id'].dataType.simpleString()}"
    if begin.empty:
        return (spark.createDataFrame([], f"{ids}, cluster int, distance long").withColumnRenamed("id", id_col),
                spark.createDataFrame([], "cluster int, centroid array<long>, cluster_inertia long, inertia long"))
    centroids = whole(begin)

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                values = whole(frame["vector"]).astype(float)
                yield pd.DataFrame({"component": range(width), "n": len(values), "total": values.sum(axis=0),
                                    "squares": (values ** 2).sum(axis=0), "low": values.min(axis=0),
                                    "high": values.max(axis=0)})

    spread = usable.select("vector").mapInPandas(
        measure, "component int, n long, total double, squares double, low double, high double").groupBy("component").agg(
        F.min("low").alias("low"), F.max("high").alias("high"),
        (F.sum("squares") / F.sum("n") - (F.sum("total") / F.sum("n")) ** 2).alias("variance"))
    varied = spread.orderBy(F.desc("variance"), "component").limit(_CURVE_COMPONENTS).toPandas()
    components, low, high = (varied[name].to_numpy() for name in ("component", "low", "high"))
    steps = (1 << _CURVE_BITS) / (high - low + 1)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                values = whole(frame["vector"])
                cells = ((values[:, components] - low) * steps).astype(np.int64)
                yield pd.DataFrame({"id": frame["id"], "place": hilbert_places(cells, _CURVE_BITS), "vector": list(values)})

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), _BLOCK_ROWS):
                some = frame[start:start + _BLOCK_ROWS]
                yield pd.DataFrame({"ids": [some["id"].to_numpy()], "vectors": [np.concatenate(some["vector"].to_list())]})

    # The id spreads equal vectors over several ranges.
    blocks = materialize(
        usable.select("id", "vector").mapInPandas(place, f"{ids}, place long, vector array<long>")
        .repartitionByRange("place", "id").sortWithinPartitions("place", "id")
        .mapInPandas(pack, f"ids array<{ids.split()[1]}>, vectors array<long>"))

    def totals(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each cluster its size and distances summed, and its vectors' sum."""
        def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = np.zeros((len(centroids), width + 2), np.int64)
            for frame in frames:
                for block in frame["vectors"]:
                    block = block.reshape(-1, width)
                    chosen, distances = nearest_centroids(block, centroids)
                    for cluster in np.unique(chosen):
                        mine = chosen == cluster
                        sums[cluster, :2] += mine.sum(), distances[mine].sum()
                        sums[cluster, 2:] += block[mine].sum(axis=0)
            cluster, column = np.indices(sums.shape)
            yield pd.DataFrame({"cluster": cluster.ravel(), "column": column.ravel(), "total": sums.ravel()})

        out = np.zeros((len(centroids), width + 2), np.int64)
        for row in (blocks.select("vectors").mapInPandas(add_up, "cluster int, column int, total long")
                    .groupBy("cluster", "column").agg(F.sum("total").alias("total")).collect()):
            out[row["cluster"], row["column"]] = row["total"]
        return out[:, :2], out[:, 2:]

    for _ in range(rounds):
        sizes, sums = totals(centroids)
        filled = sizes[:, 0] > 0
        centroids = centroids.copy()
        centroids[filled] = sums[filled] // sizes[filled, :1]
    inertias = totals(centroids)[0][:, 1].tolist()

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block_ids, block in frame.itertuples(index=False):
                chosen, distances = nearest_centroids(block.reshape(-1, width), centroids)
                yield pd.DataFrame({"id": block_ids, "cluster": chosen, "distance": distances})

    assigned = blocks.mapInPandas(assign, f"{ids}, cluster int, distance long").withColumnRenamed("id", id_col)
    return assigned, spark.createDataFrame(
        [(number, centroid.tolist(), inertia, sum(inertias))
         for number, (centroid, inertia) in enumerate(zip(centroids, inertias, strict=True))],
        "cluster int, centroid array<long>, cluster_inertia long, inertia long")


def run_cluster_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of ``embeddings``, from vectors drawn by a seeded hash."""
    drawn = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    assigned, centroids = cluster_vectors(read_table(spark, folder, "embeddings"), drawn)
    centroids = centroids.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256))
    # One row per cluster.
    return assigned.join(F.broadcast(centroids), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
