"""Mining collocations: phrases whose words occur together more than by chance.

The texts form a weighted de Bruijn graph.  Its nodes are word runs, and an edge
joins two runs that overlap in all but one word; an edge is itself a run one word
longer, and its weight is how often that occurs.

* Every place in a text adds one edge of the greatest length, or a shorter one where
  its piece ends before.  Only these are counted in the texts.
* The count of a shorter run is the flow through its node: the weights of the edges
  that lead on from it, and the pieces that end with it.
* A path without branches, where all the flow of a node passes through one edge, is
  compacted into that edge: the shorter phrase says nothing of its own.

Most word pairs are too rare to be part of any phrase.  A first pass counts pairs in
sketches of fixed size, which may only count too much, and pieces are cut between
the words of rare pairs.  That leaves all runs whole that occur often enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.llm.text import hash_words, window_hashes
from sparkfolio.session import materialize
from sparkfolio.sources.tables import read_table

#: The score of a phrase at one cut.  Products of counts pass 64 bits, but not 38 digits.
SCORE_SQL = ("(CAST(1000 * a AS DECIMAL(19, 0)) * CAST(n AS DECIMAL(19, 0)))"
             " DIV (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))")
_PIECE_ENDS = b".,;:!?\v\f\r"
_TO_LINES = bytes.maketrans(_PIECE_ENDS, b"\n" * len(_PIECE_ENDS))
#: Characters of text that a task splits into words at a time.
_CHUNK_CHARS = 4_000_000
#: Cells of a sketch that are merged together.
_MERGED_CELLS = 1 << 14


def split_pieces(texts: list[str]) -> tuple[list[bytes], np.ndarray]:
    """The words of all texts, A-Z lower-cased, and for each whether the next one
    belongs to the same piece."""
    words: list[bytes] = []
    ends = []
    for text in texts:
        for piece in text.encode("utf-8", "surrogatepass").lower().translate(_TO_LINES).split(b"\n"):
            words += piece.split()
            ends.append(len(words) - 1)
    goes_on = np.ones(len(words), bool)
    goes_on[[end for end in ends if end >= 0]] = False
    return words, goes_on


def _chunks(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes], np.ndarray, np.ndarray]]:
    """The texts of one language at a time: language, words, whether each goes on,
    and word hashes that differ between languages."""
    for frame in frames:
        part = frame["text"].str.len().cumsum() // _CHUNK_CHARS
        for (_, lang), texts in frame["text"].groupby([part, frame["lang"]]):
            words, goes_on = split_pieces(texts.tolist())
            yield lang, words, goes_on, hash_words(words) ^ np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))


def frequent_pairs(texts: DataFrame, min_count: int, width: int) -> np.ndarray:
    """A bit for each cell of a count-min sketch with one row: whether it counted at
    least ``min_count`` word pairs.  Counts stop there, so they fit small numbers."""
    kind = np.min_scalar_type(min_count)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(width, kind)
        for _, _, goes_on, hashes in _chunks(frames):
            cells = np.sort(window_hashes(hashes, 2)[goes_on[:-1]] % np.uint64(width))
            starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])[:len(cells)])
            seen = np.minimum(np.diff(starts, append=len(cells)), min_count)
            at = cells[starts]
            counts[at] = np.minimum(counts[at] + seen, min_count)
        for start in range(0, width, _MERGED_CELLS):
            part = counts[start:start + _MERGED_CELLS]
            if part.any():
                yield pd.DataFrame({"part": [start // _MERGED_CELLS], "counts": [part.tobytes()]})

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged: dict[int, np.ndarray] = {}
        for frame in frames:
            for part, counts in frame.itertuples(index=False):
                counts = np.frombuffer(counts, kind).astype(np.int64)
                merged[part] = np.minimum(merged[part] + counts, min_count) if part in merged else counts
        yield pd.DataFrame([(part, np.packbits(counts >= min_count).tobytes()) for part, counts in merged.items()],
                           columns=["part", "frequent"])

    bits = np.zeros(-(-width // 8), np.uint8)
    for part, frequent in (texts.mapInPandas(count, "part int, counts binary").repartition("part")
                           .mapInPandas(merge, "part int, frequent binary").collect()):
        start = part * _MERGED_CELLS // 8
        bits[start:start + len(frequent)] = np.frombuffer(frequent, np.uint8)
    return bits


def phrase_counts(texts: DataFrame, longest: int, min_count: int, sketch_width: int) -> list[DataFrame]:
    """Tables of ``lang``, ``phrase`` and ``n`` for phrases of 1, 2, ... ``longest``
    words, right for every phrase found ``min_count`` times or more.  Only the
    words of the first table add up to all words."""
    frequent = frequent_pairs(texts, min_count, sketch_width)

    def find_edges(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, words, goes_on, hashes in _chunks(frames):
            cells = window_hashes(hashes, 2) % np.uint64(sketch_width)
            joined = goes_on
            joined[:-1] &= (frequent[cells >> np.uint64(3)] << (cells & np.uint64(7)).astype(np.uint8) & 128) > 0
            sizes, alive = np.ones(len(words), np.int64), joined
            for _ in range(longest - 1):
                sizes += alive
                alive = joined & np.append(alive[1:], False)
            for size in range(1, longest + 1):
                places = np.flatnonzero(sizes == size)
                if len(places):
                    _, first, n = np.unique(window_hashes(hashes, size)[places], return_index=True, return_counts=True)
                    phrases = [b" ".join(words[place:place + size]).decode("utf-8", "replace") for place in places[first]]
                    yield pd.DataFrame({"lang": lang, "size": size, "phrase": phrases, "n": n})

    edges = materialize(texts.mapInPandas(find_edges, "lang string, size int, phrase string, n long")
                        .groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")))
    counts: list[DataFrame] = []
    for size in range(longest, 0, -1):
        flow = edges.where(F.col("size") == size).select("lang", "phrase", "n")
        if counts:
            onward = counts[0].select("lang", F.substring_index("phrase", " ", size).alias("phrase"), "n")
            flow = flow.union(onward).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        counts.insert(0, materialize(flow))
    return counts


def _compact_paths(phrases: DataFrame, compact_pct: int) -> DataFrame:
    """The phrases without those whose flow passes through one edge.  A longer phrase
    is never more frequent than the edge on the way to it, so edges are enough."""
    ends = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    edges = (phrases.where("size > 2").select("lang", F.explode(ends).alias("phrase"), "n")
             .groupBy("lang", "phrase").agg(F.max("n").alias("onward")))
    return phrases.join(edges, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("onward") < compact_pct * F.col("n"), F.lit(True))).drop("onward")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 5, min_count: int = 100,
                 compact_pct: int = 100, top: int = 2000, sketch_width: int = 1 << 24) -> DataFrame:
    """The best-scored phrases of two to ``longest`` words in each language.

    A text is A-Z lower-cased and cut into pieces at ``. , ; : ! ?`` and line ends;
    words lie between spaces and tabs, and phrases within a piece.  With ``n`` words
    in the language, a phrase counted ``a`` times and cut in two parts counted ``l``
    and ``r`` times scores ``floor(1000 * a * n / (l * r))``, at the cut where that
    is least (the first of equals).  Phrases counted fewer than ``min_count`` times
    are left out, and those of which at least ``compact_pct`` percent lie within one
    longer phrase.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``
    for the ``top`` phrases of each language; ties go to the greater ``a``, then to
    the phrase first in byte order.  Rows without a language count as ``und``.  Null
    and empty texts have no words, and repeated rows count each time.

    A sketch that is small for the input lets more rare pairs through; the result is
    the same.
    """
    texts = docs.select(F.col(text_col).alias("text"), F.coalesce(lang_col, F.lit("und")).alias("lang")).where(
        "text IS NOT NULL")
    counts = phrase_counts(texts, longest, min_count, sketch_width)
    totals = counts[0].groupBy("lang").agg(F.sum("n").alias("n"))
    known = materialize(reduce(DataFrame.union, [
        table.where(F.col("n") >= min_count).withColumn("size", F.lit(size)) for size, table in enumerate(counts, start=1)]))
    candidates = _compact_paths(known.where("size > 1"), compact_pct)
    known = known.drop("size")

    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1))
    cuts = candidates.withColumnRenamed("n", "a").withColumn("cut", cut).withColumns({
        "left": F.expr("substring_index(phrase, ' ', cut)"), "right": F.expr("substring_index(phrase, ' ', cut - size)")})
    cuts = (cuts.join(known.toDF("lang", "left", "l"), ["lang", "left"])
            .join(known.toDF("lang", "right", "r"), ["lang", "right"]).join(totals, "lang"))
    scored = (cuts.withColumn("score", F.expr(SCORE_SQL)).groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("least")))
    order = Window.partitionBy("lang").orderBy(F.desc("least.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "least.l", "least.r", "n", "least.score"))


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
