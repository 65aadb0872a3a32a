"""Removing passages that an earlier document, or an earlier place, holds too.

A window is a fixed number of consecutive words of one document.  Windows far
outnumber what can be shuffled, so a first pass looks at a sample that misses no
repeat: of the short word runs inside each window, the one with the least hash
is its anchor.  Equal windows have equal anchors, neighbouring windows mostly
share theirs, and one word in eight starts one.

1. Count-min sketch.  Each task counts its anchors in a sketch of fixed size, and
   the sketches are merged.  Cells may only count too much: an anchor with a count
   of one in any row, and every window that it stands for, is unique.
2. Anchors estimated repeated are grouped exactly with the words around them as
   far as any window with that anchor reaches.  All but the first of a group lie
   inside a repeated passage.
3. What remains are the edges of passages: anchors that occur with different
   surroundings.  Their windows are grouped one by one.

Groups are only ever reduced to their first member, so a passage that very many
documents share does not gather in one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.text import hash_words, scramble, split_words, window_hashes
from sparkfolio.session import materialize
from sparkfolio.sources.tables import read_table

#: Words in an anchor; fewer make anchors that repeat by chance, more make more anchors.
ANCHOR_WORDS = 6
#: Cells of a sketch that are merged together.
_MERGED_CELLS = 1 << 20
_PIECE = re.compile(rb"[ \t-\r]*[^ \t-\r]+")


def window_anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all word runs of anchor length, and for each window of a
    text the start of its anchor (the first, if several hash alike)."""
    runs = window_hashes(hashes, ANCHOR_WORDS)
    if len(hashes) < window:
        return runs, np.empty(0, np.int64)
    choices = np.lib.stride_tricks.sliding_window_view(runs, window - ANCHOR_WORDS + 1)
    return runs, choices.argmin(axis=1) + np.arange(len(choices))


def _sketch_cells(anchors: np.ndarray, width: int, depth: int) -> np.ndarray:
    """The cell of each anchor in each row of a sketch, numbered through all rows."""
    return np.stack([(scramble(anchors + np.uint64(row)) % np.uint64(width)).astype(np.int64) + row * width
                     for row in range(depth)])


def sketch_anchors(texts: DataFrame, window: int, width: int, depth: int) -> np.ndarray:
    """A count-min sketch of the anchors in the column ``text``, as one bit per
    cell: whether it counted more than one.  Cells stop counting at two."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(depth * width, np.uint8)
        for frame in _few(frames):
            found = [np.empty(0, np.uint64)]
            for text in frame["text"]:
                runs, chosen = window_anchors(hash_words(split_words(text)), window)
                found.append(runs[_distinct_ordered(chosen)])
            for cells in _sketch_cells(np.concatenate(found), width, depth):
                cells.sort()
                first = np.flatnonzero(np.diff(cells, prepend=-1))
                seen = np.diff(first, append=len(cells))
                counts[cells[first]] = np.minimum(counts[cells[first]] + seen, 2)
        for start in range(0, len(counts), _MERGED_CELLS):
            part = counts[start:start + _MERGED_CELLS]
            if part.any():
                yield pd.DataFrame([(start // _MERGED_CELLS, np.packbits(part > 0).tobytes(), np.packbits(part > 1).tobytes())],
                                   columns=["part", "once", "twice"])

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for frame in frames:
            for number, *planes in frame.itertuples(index=False):
                once, twice = (np.frombuffer(plane, np.uint8) for plane in planes)
                if number in merged:
                    before, repeated = merged[number]
                    once, twice = before | once, repeated | twice | (before & once)
                merged[number] = once, twice
        yield pd.DataFrame([(number, twice.tobytes()) for number, (_, twice) in merged.items()], columns=["part", "twice"])

    bits = np.zeros(-(-depth * width // 8), np.uint8)
    for number, twice in (texts.select("text").mapInPandas(count, "part int, once binary, twice binary")
                          .repartition("part").mapInPandas(merge, "part int, twice binary").collect()):
        start = number * _MERGED_CELLS // 8
        bits[start:start + len(twice)] = np.frombuffer(twice, np.uint8)
    return bits


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20,
                             sketch_width: int = 1 << 25, sketch_depth: int = 2) -> DataFrame:
    """Cut every word covered by a window that also starts earlier: in a document
    with a smaller id, or before in the same one.

    Returns ``docs`` with the texts cut and two more columns, which replace any
    of their names: ``n_words`` (before the cut) and ``n_removed``.  Windows are
    judged on the texts as given.  A text that loses nothing stays as it is;
    null stays null, with no words.  Documents with a null id are neither cut nor
    compared, and rows that repeat an id count as one document.

    The sketch has ``sketch_depth`` rows of ``sketch_width`` cells.  One that is
    small for the input lets more unique anchors through to the exact passes; the
    result is the same.
    """
    if window <= ANCHOR_WORDS:
        raise ValueError(f"A window needs more than {ANCHOR_WORDS} words")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where(
        "id IS NOT NULL AND text IS NOT NULL")
    reach = window - ANCHOR_WORDS

    repeated = sketch_anchors(texts, window, sketch_width, sketch_depth)

    def find_anchors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        padding = np.zeros(reach, np.uint64)
        for frame in _few(frames):
            parts = []
            for text in frame["text"]:
                hashes = hash_words(split_words(text))
                runs, chosen = window_anchors(hashes, window)
                starts = _distinct_ordered(chosen)
                cells = _sketch_cells(runs[starts], sketch_width, sketch_depth)
                starts = starts[(repeated[cells >> 3] << (cells & 7) & 128 > 0).all(axis=0)]
                if not len(starts):
                    parts.append((runs[:0], runs[:0], starts))
                    continue
                around = window_hashes(np.concatenate([padding, hashes, padding]), window + reach)
                parts.append((runs[starts], around[starts], starts))
            yield _columns(frame["id"], parts, ["anchor", "around", "start"])

    anchors = materialize(texts.mapInPandas(find_anchors, "anchor long, around long, id long, start int"))
    firsts = materialize(anchors.groupBy("anchor", "around").agg(F.min(F.struct("id", "start")).alias("first")))
    inside = _later(anchors, firsts, ["anchor", "around"]).select(
        "id", (F.col("start") - reach).alias("start"), (F.col("start") + window).alias("stop"))

    edges = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    places = (firsts.join(edges, "anchor").groupBy(F.col("first.id").alias("id"))
              .agg(F.collect_set("first.start").alias("starts")))

    def edge_windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _few(frames):
            parts = []
            for text, starts in zip(frame["text"], frame["starts"], strict=True):
                hashes = hash_words(split_words(text))
                runs, chosen = window_anchors(hashes, window)
                at = np.flatnonzero(np.isin(chosen, starts))
                parts.append((runs[chosen[at]], window_hashes(hashes, window)[at], at))
            yield _columns(frame["id"], parts, ["anchor", "words", "start"])

    windows = materialize(texts.join(places, "id").mapInPandas(
        edge_windows, "anchor long, words long, id long, start int"))
    first_windows = materialize(windows.groupBy("anchor", "words").agg(
        F.min(F.struct("id", "start")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    edge = _later(windows, first_windows, ["anchor", "words"]).select(
        "id", "start", (F.col("start") + window).alias("stop"))
    spans = (inside.union(edge).groupBy(F.col("id").alias("_span_id"))
             .agg(F.collect_set(F.struct("start", "stop")).alias("_spans")))

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(columns: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for frame in _few(pd.concat(column, axis=1) for column in columns):
            yield pd.DataFrame([cut_spans(*row) for row in frame.itertuples(index=False)],
                               columns=["text", "n_words", "n_removed"])

    joined = docs.join(spans, F.col(id_col).cast("long") == F.col("_span_id"), "left")
    joined = joined.withColumn("_cut", cut(F.col(text_col), F.col("_spans.start"), F.col("_spans.stop")))
    return joined.withColumns({text_col: F.col("_cut.text"), "n_words": F.col("_cut.n_words"),
                               "n_removed": F.col("_cut.n_removed")}).drop("_span_id", "_spans", "_cut")


def _few(frames: Iterable[pd.DataFrame], rows: int = 1000) -> Iterator[pd.DataFrame]:
    """The same rows in smaller frames, so that what a task finds in one stays small."""
    for frame in frames:
        for start in range(0, len(frame), rows):
            yield frame.iloc[start:start + rows]


def _distinct_ordered(values: np.ndarray) -> np.ndarray:
    """The distinct values of an ordered array."""
    return values[np.diff(values, prepend=-1) != 0]


def _columns(ids: pd.Series, parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pd.DataFrame:
    """One frame of the arrays found in each document, beside its id."""
    out = {name: np.concatenate(column).view(np.int64) for name, column in zip(names, zip(*parts))}
    return pd.DataFrame({"id": np.repeat(ids.to_numpy(), [len(part[0]) for part in parts])} | out)


def _later(members: DataFrame, firsts: DataFrame, keys: list[str]) -> DataFrame:
    """The members of each group that are not its first."""
    return members.join(firsts, keys).where(F.struct("id", "start") != F.col("first"))


def cut_spans(text: str | None, starts: np.ndarray | None, stops: np.ndarray | None) -> tuple[str | None, int, int]:
    """A text without the words of the given spans, its words and those removed."""
    if starts is None or text is None:
        return text, len(split_words(text)), 0
    pieces = _PIECE.findall(text.encode("utf-8", "surrogatepass"))
    change = np.zeros(len(pieces) + 1, np.int64)
    np.add.at(change, np.clip(starts, 0, len(pieces)), 1)
    np.add.at(change, np.clip(stops, 0, len(pieces)), -1)
    kept = np.cumsum(change[:-1]) == 0
    left = b"".join(piece for piece, keep in zip(pieces, kept, strict=True) if keep)
    return left.lstrip().decode("utf-8", "surrogatepass"), len(pieces), int((~kept).sum())


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that repeated passages of 20 words cover in ``documents``, and a
    digest of the words that are left."""
    cut = remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
