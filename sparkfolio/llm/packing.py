"""Packing tokenised documents into sequences of a fixed capacity.

The minimum-bin-slack rule fills one sequence at a time: it takes the longest
piece left and then the combination of others that fills the sequence fullest,
found by subset sums kept as the bits of one integer.  Only lengths matter for
that, so the rule runs on the number of pieces of each length, at most as many
numbers as the capacity, and repeats each combination for as long as its
lengths last.  The pieces themselves never leave the executors: each finds its
sequence from its length and its number among pieces of that length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from sparkfolio.llm.text import WordIds, hash_words, split_words
from sparkfolio.session import materialize
from sparkfolio.sources.tables import read_table


#: Characters of text that a task tokenises at a time.
_CHUNK_CHARS = 750_000
#: Words encoded at a time; what the tokenizer returns for a word takes about a kilobyte.
_WORDS_AT_ONCE = 4000
_MARK_AFTER_LETTER = re.compile(rb"(?<=[a-z])([.,;:!?])")
_SAMPLE = "It ends; here, or Here: what? NO! A.B"


class WordTokenizer:
    """Token ids of a text by a tokenizer that never joins words across white
    space, so that each distinct word is encoded only once.

    If it ignores case and never joins a letter with the mark after it either,
    texts are lower-cased and cut there first, which leaves far fewer words."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._known = WordIds()
        folded = [word.decode() for word in fold(_SAMPLE.encode())]
        self._folds = self._encode([_SAMPLE]) == self._encode([" ".join(folded)])
        # Words of letters a to z need neither normalising nor cutting; that takes half the time.
        self._plain = Tokenizer.from_str(definition)
        self._plain.normalizer, self._plain.pre_tokenizer = normalizers.Sequence([]), pre_tokenizers.Sequence([])
        letters = list(filter(_is_plain, folded))
        if not self._folds or self._encode(letters) != self._encode(letters, self._plain):
            self._plain = self._tokenizer

    def _encode(self, texts: list[str], tokenizer: Tokenizer | None = None) -> list[list[int]]:
        encode = (tokenizer or self._tokenizer).encode_batch_fast
        return [found.ids for start in range(0, len(texts), _WORDS_AT_ONCE)
                for found in encode(texts[start:start + _WORDS_AT_ONCE], add_special_tokens=False)]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for null."""
        words = [fold((text or "").encode("utf-8", "surrogatepass")) if self._folds else split_words(text) for text in texts]
        flat = list(chain.from_iterable(words))
        hashes = hash_words(flat)
        self._known.make_room()
        new = self._known.unknown(hashes)
        spelled = [flat[place].decode("utf-8", "replace") for place in new]
        plain = np.fromiter(map(_is_plain, spelled), bool, len(spelled))
        ids = np.empty(len(spelled), object)
        for some, tokenizer in ((plain, self._plain), (~plain, self._tokenizer)):
            ids[some] = np.fromiter(self._encode(list(compress(spelled, some)), tokenizer), object, some.sum())
        self._known.add(hashes[new], ids)
        return self._known.sequences(hashes, list(map(len, words)))


def _is_plain(word: str) -> bool:
    return word.isascii() and word.isalpha() and word.islower()


def fold(text: bytes) -> list[bytes]:
    """The words of a text in lower case, cut before a mark that follows a letter.
    A text that may name a special token, such as ``<|end|>``, keeps its case."""
    return _MARK_AFTER_LETTER.sub(rb" \1", text if b"<|" in text else text.lower()).split()


def fullest(counts: dict[int, int], capacity: int) -> Counter[int]:
    """The lengths that fill one sequence best: the longest there is, then the
    subset of the others with the greatest sum that still fits."""
    longest = max(counts)
    room = capacity - longest
    within = (1 << (room + 1)) - 1
    reachable, steps = 1, []
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        share = 1
        while left > 0 and not reachable >> room & 1:  # shares of 1, 2, 4, ... give any number
            share = min(share, left)
            steps.append((length, share, reachable))
            reachable |= reachable << length * share & within
            left -= share
            share *= 2
    total, chosen = reachable.bit_length() - 1, Counter({longest: 1})
    for length, share, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += share
            total -= length * share
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go.  A row covers the pieces numbered from
    ``first``: each sequence from ``sequence`` on takes ``each`` of them, placed
    from ``offset``."""
    counts, used = dict(counts), Counter()
    rows, sequence = [], 0
    while counts:
        chosen = fullest(counts, capacity)
        times = min(counts[length] // each for length, each in chosen.items())
        offset = 0
        for length, each in chosen.items():
            rows.append((length, used[length], sequence, each, offset))
            used[length] += each * times
            counts[length] -= each * times
            if not counts[length]:
                del counts[length]
            offset += each * length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "each", "offset"], dtype=np.int64)


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 4096, end_id: int = 1, keep_ids: bool = False) -> DataFrame:
    """Tokenise documents and place them in as few sequences as the rule finds.

    A document is its token ids and then ``end_id``; only one longer than
    ``capacity`` is cut, into pieces of that length and a shorter last one.
    Returns a row per piece: the document's id, ``piece``, ``start``, ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``sequence_id``
    and ``offset``, and with ``keep_ids`` the ``ids`` themselves.  Sequences have
    no gaps.

    Null and empty texts are the end id alone.  Null and repeated ids are
    packed like any other row.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        # A Python worker unpacks this once, and remembers words from task to task.
        shared = docs.sparkSession.sparkContext.broadcast(WordTokenizer(file.read()))

    def tokenise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core, and threads take memory
        tokenizer, numbers, block = shared.value, Counter(), TaskContext.get().partitionId()
        for frame in frames:
            chunk = frame["text"].str.len().fillna(0).cumsum() // _CHUNK_CHARS
            for _, some in frame.groupby(chunk.to_numpy()):
                rows = []
                for doc_id, ids in zip(some["id"], tokenizer.encode(some["text"].tolist()), strict=True):
                    ids = np.append(ids, end_id).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        part = ids[start:start + capacity]
                        rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes()), block,
                                     numbers[len(part)], *([part.astype(np.int32)] if keep_ids else [])))
                        numbers[len(part)] += 1
                yield pd.DataFrame(rows, columns=names)

    names = ["id", "piece", "start", "length", "ids_crc32", "block", "number", *["ids"] * keep_ids]
    id_type = docs.schema[id_col].dataType.simpleString()
    pieces = materialize(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        tokenise, f"id {id_type}, piece int, start long, length long, ids_crc32 long, block int, number long"
                  + ", ids array<int>" * keep_ids))

    # Number the pieces of a length throughout: those of earlier blocks come first.
    by_block = materialize(pieces.groupBy("length", "block").agg(F.count(F.lit(1)).alias("pieces")))
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = by_block.select("length", "block", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    counts = {row[0]: row[1] for row in by_block.groupBy("length").agg(F.sum("pieces")).collect()}
    plan = {length: rows.to_numpy() for length, rows in plan_sequences(counts, capacity).groupby("length")}

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(lengths), 2), np.int64)
        for length, rows in numbers.groupby(lengths.to_numpy()).indices.items():
            _, first, sequence, each, offset = plan[length].T
            number = numbers.to_numpy()[rows]
            row = np.searchsorted(first, number, side="right") - 1
            turn, place = np.divmod(number - first[row], each[row])
            out[rows] = np.column_stack([sequence[row] + turn, offset[row] + place * length])
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    placed = pieces.join(before, ["length", "block"]).withColumn("_at", place("length", F.col("before") + F.col("number")))
    return placed.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
                         "_at.sequence_id", "_at.offset", *["ids"] * keep_ids)


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack ``documents`` with the word tokenizer in the folder TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), tokenizer)
