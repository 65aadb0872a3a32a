"""Removing lines that many documents share, such as menus and licence notices.

Every line becomes the hash of its key with its document and place in it.  These
short rows are range-partitioned and sorted by hash, document and place, so the
lines of one key follow each other and its first occurrence comes first.  Tasks
read them as a stream and keep nothing but the batch at hand.

A key that very many documents share spreads over several ranges.  A batch knows
the whole truth about the keys inside it; of its first and last key it reports
how many documents it saw, and these few reports are added up afterwards.

The outcome is a bitmap of kept lines for each document that loses any.  Texts
are read only to hash their lines and, in the end, to apply the bitmaps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.text import hash_words
from sparkfolio.session import materialize
from sparkfolio.sources.tables import read_table


def line_keys(text: str) -> list[bytes]:
    """The key of each line: stripped of ASCII white space, A-Z lower-cased."""
    return [line.strip() for line in text.encode("utf-8", "surrogatepass").lower().split(b"\n")]


def _text_tag(text_col: str) -> Column:
    """32 bits of a text's hash, to tell apart texts that repeat an id."""
    return F.shiftright(F.xxhash64(text_col), 32)


def repeated_line_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_documents: int = 10,
                          min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Find the lines whose key occurs in at least ``min_documents`` documents.

    Returns a row per text that loses lines: ``id``, ``tag`` (of the text) and
    ``keep``, a compressed bitmap with a bit per line, 1 for lines that stay; those
    past its end stay as well.  Keys shorter than ``min_chars`` characters are
    never repeated.  With ``keep_first`` the first line with each key stays: that
    of the smallest id, and there the one that comes first.

    Rows that repeat an id count as one document.  Null texts and rows with a null
    id are neither counted nor cut.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                        _text_tag(text_col).alias("tag")).where("id IS NOT NULL AND text IS NOT NULL")

    def hash_lines(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keys: list[bytes] = []
            places = []
            for text, tag in zip(frame["text"], frame["tag"], strict=True):
                found = line_keys(text)
                long_enough = [place for place, key in enumerate(found)
                               if len(key) >= min_chars and len(key.decode("utf-8", "replace")) >= min_chars]
                keys += [found[place] for place in long_enough]
                places.append(np.array(long_enough, np.int64) | tag << 32)
            if keys:
                yield pd.DataFrame({"key": hash_words(keys).view(np.int64), "place": np.concatenate(places),
                                    "id": np.repeat(frame["id"].to_numpy(), list(map(len, places)))})

    def find_repeats(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for frame in frames:
            if frame.empty:
                continue
            keys, ids = frame["key"].to_numpy(), frame["id"].to_numpy()
            first = np.append(before != (keys[0], ids[0]), (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1]))
            before = keys[-1], ids[-1]
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            sizes = np.diff(starts, append=len(keys))
            documents = np.add.reduceat(first.astype(np.int64), starts)
            repeated, edge = documents >= min_documents, np.zeros(len(starts), bool)
            edge[[0, -1]] = True
            wanted = np.repeat(repeated | edge, sizes)
            if keep_first:
                wanted[starts[~edge]] = False
            yield frame.assign(documents=-1, repeated=np.repeat(repeated, sizes))[wanted]
            yield frame.iloc[starts[edge]].assign(documents=documents[edge], repeated=False)

    lines = texts.mapInPandas(hash_lines, "key long, id long, place long")
    found = materialize(lines.repartitionByRange("key", "id", "place").sortWithinPartitions("key", "id", "place")
                        .mapInPandas(find_repeats, "key long, id long, place long, documents long, repeated boolean"))
    split_keys = (found.where("documents >= 0").groupBy("key")
                  .agg(F.sum("documents").alias("documents"), F.min(F.struct("id", "place")).alias("first"))
                  .where(F.col("documents") >= min_documents))
    dropped = found.where("documents < 0 AND repeated").union(
        found.where("documents < 0 AND NOT repeated").join(split_keys, "key", "left_semi"))
    if keep_first:
        dropped = dropped.join(split_keys.select("first.*"), ["id", "place"], "left_anti")

    @F.pandas_udf("binary")
    def pack(places: pd.Series) -> pd.Series:
        return places.map(pack_bitmap)

    line = F.col("place").bitwiseAND(0xFFFFFFFF)
    return (dropped.groupBy("id", F.shiftright("place", 32).alias("tag"))
            .agg(pack(F.collect_list(line)).alias("keep")))


def pack_bitmap(dropped: np.ndarray) -> bytes:
    """A compressed bitmap without the lines of these numbers, in whole bytes."""
    keep = np.ones((dropped.max() // 8 + 1) * 8, bool)
    keep[dropped] = False
    return zlib.compress(np.packbits(keep).tobytes())


def keep_lines(text: str | None, bitmap: bytes | None) -> tuple[str | None, int, int]:
    """The text with the lines that a bitmap keeps, its lines and those dropped."""
    if bitmap is None:
        return text, 1 + (text or "").count("\n"), 0
    lines = text.split("\n")
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[:len(lines)]
    kept = [line for line, stays in zip(lines, keep) if stays] + lines[len(keep):]
    return "\n".join(kept), len(lines), len(lines) - len(kept)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_documents: int = 10,
                        min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """``docs`` without the lines that ``repeated_line_bitmaps`` finds.

    The columns ``n_lines`` (before the cut) and ``n_dropped`` are added and replace
    any of their names.  Null stays null and counts as one line, as empty text does.
    """
    bitmaps = repeated_line_bitmaps(docs, id_col, text_col, min_documents, min_chars, keep_first).toDF(
        "_bitmap_id", "_bitmap_tag", "_keep")

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def cut(texts: pd.Series, keeps: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([keep_lines(*row) for row in zip(texts, keeps, strict=True)],
                            columns=["text", "n_lines", "n_dropped"])

    same = (F.col(id_col).cast("long") == F.col("_bitmap_id")) & (_text_tag(text_col) == F.col("_bitmap_tag"))
    joined = docs.join(bitmaps, same, "left").withColumn("_cut", cut(F.col(text_col), F.col("_keep")))
    return joined.withColumns({text_col: F.col("_cut.text"), "n_lines": F.col("_cut.n_lines"),
                               "n_dropped": F.col("_cut.n_dropped")}).drop("_bitmap_id", "_bitmap_tag", "_keep", "_cut")


def run_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of ``documents`` that ten or more share, and a digest of what is left."""
    cut = drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
