"""Near-duplicate documents by MinHash.

Two documents are linked when the sets of their word shingles have a Jaccard
similarity of at least the threshold.  Candidates come from one-permutation
hashing: one hash per shingle, the least one in each of a fixed number of bins,
and empty bins filled from a random full one (optimal densification).  Bins are
joined into bands, and documents that agree on a band share a bucket.

Within a bucket candidates form a star around the member that shares most
buckets with others, so a bucket of n documents gives n - 1 pairs, each confirmed
on the full shingle sets.  Most buckets are then of one component.

The others are joined into clusters of components that share buckets.  Whatever
lies outside a cluster's largest component is compared with the rest of the
cluster in blocks: a task counts the shingles that a document shares with all
others of its block at once, and only links that join components leave it.  So no
link that a bucket could show is lost, and no group becomes all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.components import connected_components
from sparkfolio.llm.text import hash_words, scramble, sorted_distinct, split_words, window_hashes
from sparkfolio.session import materialize
from sparkfolio.sources.tables import read_table

#: Bands of so many bins.  A pair of similarity 0.8 shares no band with
#: probability (1 - 0.8 ** 8) ** 64, 8 in a million; one of 0.4 shares one
#: with probability 0.04.
BANDS, BINS_PER_BAND = 64, 8
_BINS = BANDS * BINS_PER_BAND
_BIN_STARTS = np.arange(_BINS, dtype=np.uint64) << np.uint64(64 - (_BINS - 1).bit_length())
#: For each bin, the order in which it looks for a full one.
_PROBES = np.argsort(scramble(np.arange(1, _BINS ** 2 + 1, dtype=np.uint64)).reshape(_BINS, _BINS), axis=1)
#: Shingles on each side of a comparison in one task, about 4 MB.
_BLOCK_SHINGLES = 500_000
_FIRST_PROBES = np.ascontiguousarray(_PROBES[:, :8])


def shingle_set(text: str | None, words_per_shingle: int) -> np.ndarray:
    """Sorted distinct hashes of the word shingles of a text, A-Z lower-cased.
    A text with fewer words has one shingle, its whole word sequence."""
    hashes = hash_words(split_words(text, lower=True))
    size = min(words_per_shingle, len(hashes))
    return sorted_distinct(window_hashes(hashes, size)) if size else hashes


def signature(shingles: np.ndarray) -> np.ndarray:
    """Densified one-permutation MinHash of a set that is not empty."""
    first = np.searchsorted(shingles, _BIN_STARTS)
    full = np.empty(_BINS, bool)
    np.less(first[:-1], first[1:], out=full[:-1])
    full[-1] = first[-1] < len(shingles)
    out = shingles[np.minimum(first, len(shingles) - 1)]
    donors = out.copy()
    empty = np.flatnonzero(~full)
    for probes in (_FIRST_PROBES, _PROBES):
        tried = probes[empty]
        hits = full[tried]
        place = hits.argmax(axis=1)[:, None]
        out[empty] = donors[np.take_along_axis(tried, place, axis=1)[:, 0]]
        empty = empty[~np.take_along_axis(hits, place, axis=1)[:, 0]]
        if not len(empty):
            break
    return out


def band_hashes(signatures: np.ndarray) -> np.ndarray:
    """One hash per band for each row of signatures."""
    bins = signatures.reshape(-1, BANDS, BINS_PER_BAND)
    bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bins.shape[:2])
    for place in range(BINS_PER_BAND):
        bands = scramble(bands + bins[:, :, place])
    return bands


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words_per_shingle: int = 5, threshold_pct: int = 80) -> DataFrame:
    """Group documents into components of linked near-duplicates.

    Returns a row per input row: the id, ``n_shingles``, ``component_id`` (the
    smallest id in the component) and ``kept`` (true for that smallest id).
    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows with a null id take no part, have a null component and are kept.
    Rows that repeat an id count as one document and share its component.
    """
    ids_texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            signatures = np.zeros((len(frame), _BINS), np.uint64)
            rows = []
            for place, text in enumerate(frame["text"]):
                shingles = shingle_set(text, words_per_shingle)
                if len(shingles):
                    signatures[place] = signature(shingles)
                high, low = divmod(xxhash.xxh3_128_intdigest(shingles.tobytes()), 1 << 64)
                rows.append((len(shingles), high - (1 << 63), low - (1 << 63)))
            out = pd.DataFrame(rows, columns=["n", "key_high", "key_low"])
            yield out.assign(id=frame["id"].to_numpy(), bands=list(band_hashes(signatures).view(np.int64)))

    signed = materialize(ids_texts.mapInPandas(
        sign, "id long, n long, key_high long, key_low long, bands array<long>"))

    # Equal sets are one document from here on, the one with the smallest id.
    firsts = materialize(
        signed.where("n > 0 AND id IS NOT NULL").groupBy("key_high", "key_low")
        .agg(F.min(F.struct("id", "n", "bands")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .select("key_high", "key_low", "copies", "first.*"))
    roots = _link(firsts, ids_texts, words_per_shingle, threshold_pct)

    copied = materialize(firsts.where("copies > 1").select("key_high", "key_low", F.col("id").alias("first_id")))
    known = signed.select("id", "n", "key_high", "key_low").join(copied, ["key_high", "key_low"], "left")
    known = known.withColumn("first_id", F.when(F.col("id").isNotNull(), F.coalesce("first_id", "id")))
    component = F.coalesce("root", "first_id")
    return (known.join(roots, known["first_id"] == roots["node"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    component.alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))


def _link(firsts: DataFrame, ids_texts: DataFrame, words_per_shingle: int, threshold_pct: int) -> DataFrame:
    """Roots of the components among documents with different shingle sets."""
    slots = firsts.select(F.explode("bands").alias("bucket"), "id", "n")
    shared = materialize(slots.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1"))
    members = materialize(slots.join(shared, "bucket"))
    weights = members.groupBy("id").agg(F.sum("size").alias("weight"))
    members = materialize(members.drop("size").join(weights, "id"))

    def build_sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"id": frame["id"], "shingles": [
                shingle_set(text, words_per_shingle).view(np.int64) for text in frame["text"]]})

    sets = materialize(ids_texts.join(members.select("id").distinct(), "id", "left_semi")
                       .dropDuplicates(["id"]).mapInPandas(build_sets, "id long, shingles array<long>"))

    hubs = members.groupBy("bucket").agg(F.max(F.struct("weight", "id", "n")).alias("hub"))
    pairs = (members.join(hubs.select("bucket", F.col("hub.id").alias("hub_id"), F.col("hub.n").alias("hub_n")), "bucket")
             .where(F.col("id") != F.col("hub_id"))
             .where(100 * F.least("n", "hub_n") >= threshold_pct * F.greatest("n", "hub_n"))
             .select("id", "hub_id").distinct())
    roots = connected_components(materialize(_confirm(pairs, sets, threshold_pct)))
    rest = materialize(_compare_clusters(_clusters(members, roots), sets, threshold_pct))
    return roots if rest.isEmpty() else connected_components(rest, roots)


def _clusters(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The documents of components that share buckets with other components:
    ``id``, ``n``, ``root`` and ``cluster``, the same for all that hang together."""
    rooted = materialize(members.join(roots.withColumnRenamed("node", "id"), "id", "left")
                         .select("bucket", "id", "n", F.coalesce("root", "id").alias("root")))
    least = (rooted.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most"))
             .where("least < most").drop("most"))
    shared = rooted.join(least, "bucket").select(F.col("root").alias("a"), F.col("least").alias("b")).distinct()
    joined = connected_components(materialize(shared)).toDF("root", "cluster")
    joined = joined.union(joined.select("cluster", "cluster").distinct())
    return materialize(rooted.select("id", "n", "root").distinct().join(joined, "root"))


def _compare_clusters(clusters: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Links between the components of each cluster, as pairs of roots.

    The documents outside the largest component form the rows of a grid and all
    documents its columns; each cell is a task's work.  Small clusters share one."""
    parts = clusters.groupBy("cluster", "root").agg(F.sum("n").alias("size"))
    grids = materialize(parts.groupBy("cluster").agg(
        F.sum("size").alias("size"), F.max(F.struct("size", "root")).alias("largest")))
    total = grids.agg(F.sum("size")).first()[0] or 0
    spread = F.xxhash64("id")
    placed = (clusters.join(grids, "cluster")
              .withColumn("rows", F.floor((F.col("size") - F.col("largest.size")) / _BLOCK_SHINGLES) + 1)
              .withColumn("columns", F.floor(F.col("size") / _BLOCK_SHINGLES) + 1)
              .select("id", "root", (F.col("root") != F.col("largest.root")).alias("outside"), "rows", "columns",
                      F.pmod(F.xxhash64("cluster"), F.lit(total // _BLOCK_SHINGLES + 1)).alias("share"))
              .join(sets, "id"))
    cell = ["share", "row", "column"]
    outside = (placed.where("outside").withColumn("row", F.pmod(spread, "rows"))
               .withColumn("column", F.explode(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1))))
    others = (placed.withColumn("column", F.pmod(spread, "columns"))
              .withColumn("row", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1))))

    def compare(outside: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(joining_links(outside["root"].to_numpy(), list(outside["shingles"]),
                                          others["to_root"].to_numpy(), list(others["to_shingles"]), threshold_pct),
                            columns=["a", "b"], dtype=np.int64)

    # New names, as both sides come from one table.
    others = others.select(*cell, "root", "shingles").toDF("to_share", "to_row", "to_column", "to_root", "to_shingles")
    return (outside.select(*cell, "root", "shingles").groupBy(cell)
            .cogroup(others.groupBy("to_share", "to_row", "to_column"))
            .applyInPandas(compare, "a long, b long"))


def joining_links(roots: np.ndarray, sets: list[np.ndarray], other_roots: np.ndarray, other_sets: list[np.ndarray],
                  threshold_pct: int) -> list[tuple[int, int]]:
    """Pairs of roots that similar sets of the two lists link, without those that
    earlier pairs already join."""
    if not sets or not other_sets:
        return []
    sizes = np.array([len(shingles) for shingles in other_sets])
    shingles = np.concatenate(other_sets)
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], np.repeat(np.arange(len(sizes)), sizes)[order]
    leaders: dict[int, int] = {}

    def leader(root: int) -> int:
        while root in leaders:
            root = leaders[root]
        return root

    links = []
    for root, own in zip(roots.tolist(), sets, strict=True):
        first = np.searchsorted(shingles, own)
        found = np.searchsorted(shingles, own, side="right") - first
        places = np.arange(found.sum()) + np.repeat(first - np.cumsum(found) + found, found)
        common = np.bincount(owners[places], minlength=len(sizes))
        similar = 100 * common >= threshold_pct * (len(own) + sizes - common)
        for other in np.unique(other_roots[similar]).tolist():
            if leader(root) != leader(other):
                leaders[leader(root)] = leader(other)
                links.append((root, other))
    return links


def _confirm(pairs: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Those pairs whose full shingle sets are similar enough, as links."""
    near = sets.toDF("id", "near")
    far = sets.toDF("hub_id", "far")
    common = F.size(F.array_intersect("near", "far"))
    union = F.size("near") + F.size("far") - common
    return (pairs.join(near, "id").join(far, "hub_id")
            .where(100 * common >= threshold_pct * union)
            .select(F.col("id").alias("a"), F.col("hub_id").alias("b")))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among ``documents``, on shingles of two words."""
    return near_duplicates(read_table(spark, folder, "documents"), words_per_shingle=2)
