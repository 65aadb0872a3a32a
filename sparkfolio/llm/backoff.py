"""Document scores from a Katz backoff language model.

The model looks at runs of a fixed number of words, the order.  A word seen
after the words before it gets its Good-Turing discounted share.  Any other word
gets the backoff weight of those words times its probability after one word
less, and so on down to the word alone.  The weights are exact: after any words
the probabilities of all words add up to one.

Documents are dealt into blocks, and the table of all runs into parts.  For each
length of run, a block states its distinct runs once, each to the part that holds
the runs with the same words before the last.  The part adds up the counts of all
blocks and answers in the order of the question, so no task needs the whole model.
Words travel as numbers, the frequent ones small, in compressed columns: as plain
rows the runs would take many times the space of the texts.

A task holds a whole block, so places and codes take 4 bytes each, and what is sent
to a part is put together only when its turn comes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.text import hash_words, scramble, split_words
from sparkfolio.session import materialize
from sparkfolio.sources.tables import read_table

#: The hash of the end of a text, and the number of what stands before its first word.
END, START = np.uint64(2), 0
#: Counts above this are reliable and keep their full share.
_DISCOUNTED = 5
_BLOCK_BYTES = 16_000_000
#: The runs that begin with the same words are dealt to several parts once there are more than this.
_SPLIT = 1_000_000
#: So many runs of a block are dealt out at a time.
_STRETCH = 250_000

_ASKED = "part int, block long, n int, data binary"
_ANSWERED = "level int, part int, block long, n int, data binary, lacking int, sums binary, times array<long>"


class _Level(NamedTuple):
    """What all blocks need to know about the runs of one length."""

    #: What is taken off the counts 0, 1, ... 5 and all higher ones.
    taken: np.ndarray
    #: Hashes of the beginnings whose runs are in several parts, in order, and their sums.
    split: np.ndarray
    sums: np.ndarray

    def kept(self, counts: np.ndarray) -> np.ndarray:
        taken = self.taken[np.minimum(counts, _DISCOUNTED + 1)]
        return np.subtract(counts, taken, out=taken)


class _Runs(NamedTuple):
    """The distinct runs of one length in a block, in order of their words."""

    #: The run that ends at each place.
    codes: np.ndarray
    #: Empty for the longest runs of the model, as no others begin with them.
    hashes: np.ndarray
    #: How often training has each run, its chance, and what its kept count was divided by for that.
    counts: np.ndarray
    chances: np.ndarray
    wholes: np.ndarray


def discounts(times: dict[int, int]) -> list[float]:
    """Good-Turing discounts for counts from 1 to 5 by Katz's formula, where
    ``times[c]`` runs were counted ``c`` times.  Where too few counts make one
    useless (not between 0 and 1), half a count is taken off instead."""
    cut = (_DISCOUNTED + 1) * times.get(_DISCOUNTED + 1, 0) / max(times.get(1, 0), 1)
    out = []
    for count in range(1, _DISCOUNTED + 1):
        share = (count + 1) * times.get(count + 1, 0) / (count * max(times.get(count, 0), 1))
        share = (share - cut) / (1 - cut) if cut < 1 else 0
        out.append(share if 0 < share < 1 else 1 - 0.5 / count)
    return out


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of 8-byte values, compressed with the first bytes of all values of a column
    together, then the second ones, and so on, as far as any value needs them."""
    columns = [column if column.itemsize == 8 else column.astype(np.int64) for column in columns]
    widths = [(int(column.view(np.uint64).max(initial=0)).bit_length() + 7) // 8 for column in columns]
    planes = [np.ascontiguousarray(column).view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
              for column, width in zip(columns, widths, strict=True)]
    return bytes(widths) + pa.compress(b"".join(planes), codec="zstd", asbytes=True)


def _unpack(packed: pd.Series, sizes: pd.Series, columns: int) -> np.ndarray:
    """The columns of all packed parts of so many rows each, one part after the other."""
    out = np.zeros((columns, int(sizes.sum())), np.int64)
    places = out.view(np.uint8).reshape(columns, -1, 8)
    end = 0
    for data, size in zip(packed, sizes, strict=True):
        widths = data[:columns]
        planes = np.frombuffer(pa.decompress(data[columns:], size * sum(widths), codec="zstd"), np.uint8).reshape(sum(widths), size)
        start, end, plane = end, end + size, 0
        for column, width in enumerate(widths):
            places[column, start:end, :width] = planes[plane:plane + width].T
            plane += width
    return out


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct key, in order of the keys, and the number of the key at each place."""
    size = len(keys)
    bits = size.bit_length()
    if int(keys.max(initial=0)) >> (63 - bits):
        ranks = np.argsort(keys)
        keys = keys[ranks]
        ranks = ranks.astype(_places(size))
    else:
        # Sorting keys and places as one number takes a fifth of the time.
        keys = keys.astype(np.int64)
        keys <<= bits
        keys |= np.arange(size, dtype=_places(size))
        keys.sort()
        ranks = np.bitwise_and(keys, (1 << bits) - 1, out=np.empty(size, _places(size)), casting="same_kind")
        keys >>= bits
    fresh = np.ones(size, bool)
    np.not_equal(keys[1:], keys[:-1], out=fresh[1:])
    del keys
    numbers = np.cumsum(fresh, dtype=_places(size))
    numbers -= 1
    codes = np.empty_like(numbers)
    codes[ranks] = numbers
    return ranks[fresh], codes


def _places(size: int) -> type[np.signedinteger]:
    """The type for places among so many."""
    return np.int32 if size < 2**31 else np.int64


def _pairs(codes: np.ndarray, others: np.ndarray, count: int) -> np.ndarray:
    """A key for each pair of codes, where the others are below ``count``."""
    keys = codes.astype(np.int64)
    keys *= count
    keys += others
    return keys


def _by_part(parts: np.ndarray, count: int) -> np.ndarray:
    """The order that sorts by part and leaves the order within a part."""
    return np.argsort(parts.astype(np.min_scalar_type(count)), kind="stable")


def _questions(block: int, parts: np.ndarray, columns: Callable[[slice], list[np.ndarray]]) -> pd.DataFrame:
    """A row for each part that is asked; ``parts`` is in order and ``columns`` gives a stretch of them."""
    asked, first, sizes = np.unique(parts, return_index=True, return_counts=True)
    return pd.DataFrame({"part": asked, "block": block, "n": sizes,
                         "data": [_pack(*columns(slice(start, start + size)))
                                  for start, size in zip(first, sizes, strict=True)]})


def _answers(level: int, frame: pd.DataFrame, columns: list[np.ndarray], counts: np.ndarray,
             lacking: np.ndarray, sums: np.ndarray, split: list[np.ndarray]) -> pd.DataFrame:
    """A row for each block that asked, with the columns for all its runs and the sums for those
    at the places ``lacking``.  One more row, without a block, is for all of them: the sum of
    the counts of the part's runs, how many are above 0, and how many are 1, 2, ... 6."""
    ends = np.cumsum(frame["n"].to_numpy())
    data = [_pack(*(column[end - size:end] for column in columns)) for end, size in zip(ends, frame["n"], strict=True)]
    limits = np.searchsorted(lacking, np.append(0, ends))
    own = [_pack(*sums[:, start:end]) for start, end in zip(limits[:-1], limits[1:], strict=True)]
    times = [counts.sum(), np.count_nonzero(counts), *np.bincount(counts[counts <= _DISCOUNTED + 1], minlength=_DISCOUNTED + 2)[1:]]
    return pd.DataFrame({"level": level, "part": frame["part"].iloc[0], "block": [*frame["block"], -1],
                         "n": [*frame["n"], 0], "data": [*data, b""], "lacking": [*np.diff(limits), len(split[0])],
                         "sums": [*own, _pack(*split)], "times": [None] * len(data) + [times]})


def _sums(codes: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """The sum of the whole numbers of each code."""
    return np.bincount(codes, values, count).astype(np.int64)


def _longer(hashes: np.ndarray | np.uint64, words: np.ndarray) -> np.ndarray:
    """The hashes of runs with one more word."""
    return scramble(hashes * np.uint64(3) + scramble(words.astype(np.uint64)))


def _read(frame: pd.DataFrame, order: int) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """The texts of a block in order, their words as the block numbers them, from 1, each
    text after its starts, and the places of the tokens."""
    frame = frame.sort_values("place")
    sizes = frame["n"].to_numpy()
    total = sizes.sum() + len(frame) * (order - 1)
    places = np.repeat(np.arange(1, len(frame) + 1, dtype=_places(total)) * (order - 1), sizes)
    places += np.arange(len(places), dtype=places.dtype)
    words = np.full(total, START, places.dtype)
    words[places] = _unpack(frame["data"].iloc[:1], pd.Series([len(places)]), 1)[0] + 1
    return frame, words, places


class _Model(NamedTuple):
    """What is known so far; the runs of ``len(levels)`` words have been counted."""

    order: int
    parts: int
    learned_texts: int
    scale: float
    split: int
    levels: list[_Level]

    def runs(self, words: np.ndarray, answers: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, _Runs, _Runs]:
        """The words of a block in the order of their numbers, these numbers, and the shortest
        and the longest runs that have been counted."""
        answers = answers.sort_values(["level", "part"])
        single = answers[answers["level"] == 1]
        numbers, counts = np.append([[START], [self.learned_texts]], _unpack(single["data"], single["n"], 2), axis=1)
        ranks = np.argsort(numbers)
        place = np.empty(len(ranks), words.dtype)
        place[ranks] = np.arange(len(ranks))
        words, numbers, counts = place[words], numbers[ranks], counts[ranks]
        single = longest = _Runs(words, _longer(np.uint64(0), numbers), counts, self.levels[0].kept(counts) / self.scale,
                                 np.full(len(numbers), self.scale))
        for length, level in enumerate(self.levels[1:], 2):
            longest = self._longer_runs(words, numbers, longest, level, answers[answers["level"] == length], length < self.order)
        return words, numbers, single, longest

    def holders(self, words: np.ndarray, numbers: np.ndarray, runs: _Runs) -> tuple[np.ndarray, ...]:
        """Of the distinct runs with one more word: a place of each, the run at each place, the run
        before the last word, the ones that end in a token, by part, and their parts."""
        at, codes = _distinct(_pairs(np.roll(runs.codes, 1), words, len(numbers)))
        before = runs.codes[at - 1]
        holders = np.empty(len(at), np.min_scalar_type(self.parts))
        for start in range(0, len(at), _STRETCH):
            own = slice(start, start + _STRETCH)
            share = numbers[words[at[own]]] % (runs.counts[before[own]] // self.split + 1)
            holders[own] = scramble(runs.hashes[before[own]] + share.astype(np.uint64)) % np.uint64(self.parts)
        asked = np.flatnonzero(words[at] != START).astype(at.dtype)
        asked = asked[_by_part(holders[asked], self.parts)]
        return at, codes, before, asked, holders[asked]

    def _longer_runs(self, words: np.ndarray, numbers: np.ndarray, shorter: _Runs, level: _Level,
                     answers: pd.DataFrame, hashed: bool) -> _Runs:
        at, codes, before, asked, _ = self.holders(words, numbers, shorter)
        counts = np.full(len(at), self.learned_texts)
        counts[asked] = _unpack(answers["data"], answers["n"], 1)[0]
        wholes = shorter.counts[before] + 0.5
        chances = level.kept(counts)
        chances /= wholes
        lacking = asked[counts[asked] == 0]
        del asked
        *times, seen = _unpack(answers["sums"], answers["lacking"], _DISCOUNTED + 1)
        seen = seen.view(np.float64)
        taken = np.zeros(len(lacking))
        for share, column in zip(level.taken[1:-1], times, strict=True):
            taken += share * column
        if len(level.split):
            hashes = shorter.hashes[before[lacking]]
            found = np.minimum(np.searchsorted(level.split, hashes), len(level.split) - 1)
            split = level.split[found] == hashes
            taken[split] = (level.taken[1:-1] @ level.sums[:-1])[found[split]]
            seen[split] = level.sums[-1, found[split]]
        # What is taken off the counts after some words is shared by the words not seen
        # there, and half a count more, as all the counts may keep their full share.
        lower = shorter.codes[at[lacking]]
        chances[lacking] = shorter.chances[lower] * ((0.5 + taken) / wholes[lacking]) / (1 - seen / shorter.wholes[lower])
        hashes = _longer(shorter.hashes[before], numbers[words[at]]) if hashed else shorter.hashes[:0]
        return _Runs(codes, hashes, counts, chances, wholes)


def backoff_scores(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                   order: int = 3) -> DataFrame:
    """Score all documents with a model of those that are not ``held_out``.

    A text is its words, A-Z lower-cased, and one end token; the model sees each
    token after the ``order - 1`` before it.  Returns a row per input row: the id,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens that the training texts have),
    ``train_tokens``, ``base_score`` (log10 probability by single words, each
    count raised by one half) and ``score`` (by the model).

    Null and empty texts are the end token alone.  Rows with a null id are scored
    and repeated rows are each learned from.  Without any training text every
    word has the same probability.
    """
    if order < 1:
        raise ValueError("A model needs an order of at least 1")
    held_out = F.coalesce(held_out, F.lit(False))
    size, learned_texts = docs.agg(F.sum(F.octet_length(text_col)), F.count_if(~held_out)).first()
    parts = (size or 0) // _BLOCK_BYTES + 1
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), held_out.alias("held_out"),
                        F.pmod(F.xxhash64(id_col, text_col), F.lit(parts)).alias("block"))
    id_type = docs.schema[id_col].dataType.simpleString()

    def number_in_block(frame: pd.DataFrame) -> pd.DataFrame:
        hashes = [np.append(hash_words(split_words(text, lower=True)), END) for text in frame["text"]]
        sizes = np.array([len(text) for text in hashes])
        hashes = np.concatenate(hashes)
        at, codes = _distinct(hashes)
        order = _by_part(hashes[at] % np.uint64(parts), parts)
        place = np.empty(len(order), codes.dtype)
        place[order] = np.arange(len(order))
        codes, hashes = place[codes], hashes[at[order]]
        counts = np.bincount(codes[np.repeat(~frame["held_out"].to_numpy(bool), sizes)], minlength=len(hashes))
        rest = [None] * (len(frame) - 1)
        return pd.DataFrame({"id": frame["id"], "held_out": frame["held_out"], "block": frame["block"],
                             "place": np.arange(len(frame)), "n": sizes, "data": [_pack(codes), *rest],
                             "distinct": len(hashes), "words": [_pack(hashes, counts), *rest]})

    def ask_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield from map(ask_block, frame["block"], frame["words"], frame["distinct"])

    def ask_block(block: int, words: bytes, distinct: int) -> pd.DataFrame:
        columns = _unpack(pd.Series([words]), pd.Series([distinct]), 2)
        return _questions(block, (columns[0].view(np.uint64) % np.uint64(parts)).astype(np.int64), lambda own: list(columns[:, own]))

    def number_words(frame: pd.DataFrame) -> pd.DataFrame:
        hashes, counts = _unpack(frame["data"], frame["n"], 2)
        at, codes = _distinct(hashes.view(np.uint64))
        counts = _sums(codes, counts, len(at))
        numbers = np.empty(len(counts), np.int64)
        numbers[np.argsort(-counts, kind="stable")] = np.arange(len(counts)) * parts + frame["part"].iloc[0] + 1
        return _answers(1, frame, [numbers[codes], counts[codes]], counts, counts[:0], np.empty((1, 0), np.int64), [counts[:0]])

    blocks = materialize(texts.groupBy("block").applyInPandas(
        number_in_block, f"id {id_type}, held_out boolean, block long, place int, n int, data binary, distinct int, words binary"))
    answers = materialize(blocks.where("words is not null").select("block", "distinct", "words").mapInPandas(ask_words, _ASKED)
                          .groupBy("part").applyInPandas(number_words, _ANSWERED))
    texts = blocks.drop("distinct", "words")
    total, distinct, *_ = _times(answers)
    scale = total + 0.5 * (distinct + 1)
    # Half a count is added to each word alone.
    levels = [_Level(np.full(_DISCOUNTED + 2, -0.5), np.empty(0, np.uint64), np.empty((_DISCOUNTED + 1, 0)))]
    model = _Model(order, parts, learned_texts, scale, _SPLIT, levels)
    while len(model.levels) < order:
        longer = materialize(_count_runs(texts, answers, model))
        model = model._replace(levels=[*model.levels, _level(longer)])
        answers = answers.union(longer)

    def score(frame: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        frame, words, places = _read(frame, order)
        _, _, single, longest = model.runs(words, answers)
        starts = np.cumsum(frame["n"]) - frame["n"]
        known, base, chance = (np.add.reduceat(values[runs.codes[places]], starts) for runs, values in (
            (single, (single.counts > 0).astype(np.int64)), (single, np.log10(single.chances)), (longest, np.log10(longest.chances))))
        return pd.DataFrame({"id": frame["id"], "held_out": frame["held_out"], "n_tokens": frame["n"], "n_known": known,
                             "train_tokens": total, "base_score": base, "score": chance})

    return (texts.groupBy("block").cogroup(answers.where("block >= 0").groupBy("block")).applyInPandas(
        score, f"id {id_type}, held_out boolean, n_tokens long, n_known long, "
               "train_tokens long, base_score double, score double").withColumnRenamed("id", id_col))


def _times(answers: DataFrame) -> list[int]:
    """The sum of the counts of all runs, how many are above 0, and how many are 1, 2, ... 6."""
    return list(answers.agg(*(F.coalesce(F.sum(F.get("times", F.lit(place))), F.lit(0))
                              for place in range(_DISCOUNTED + 3))).first())


def _level(answers: DataFrame) -> _Level:
    """What the parts say for all blocks about the runs of one length."""
    shares = discounts(dict(enumerate(_times(answers)[2:], 1)))
    taken = [0, *(count * (1 - share) for count, share in enumerate(shares, 1)), 0]
    rows = answers.where("block < 0 and lacking > 0").select("lacking", "sums").collect()
    split, *sums = _unpack(pd.Series([row.sums for row in rows]), pd.Series([row.lacking for row in rows], dtype=int), _DISCOUNTED + 2)
    at, codes = _distinct(split.view(np.uint64))
    return _Level(np.array(taken), split.view(np.uint64)[at],
                  np.stack([np.bincount(codes, column, len(at)) for column in (*sums[:-1], sums[-1].view(np.float64))]))


def _count_runs(texts: DataFrame, answers: DataFrame, model: _Model) -> DataFrame:
    """The answers about runs with one word more than those counted so far."""
    length = len(model.levels) + 1

    def ask(frame: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        frame, words, places = _read(frame, model.order)
        words, numbers, _, shorter = model.runs(words, answers)
        at, codes, before, asked, holders = model.holders(words, numbers, shorter)
        learned = np.repeat(~frame["held_out"].to_numpy(bool), frame["n"])
        counts = np.bincount(codes[places[learned]], minlength=len(at))

        def columns(own: slice) -> list[np.ndarray]:
            runs = asked[own]
            ends = at[runs]
            return [*(numbers[words[ends - place]] for place in reversed(range(length))), counts[runs],
                    shorter.counts[shorter.codes[ends]], shorter.counts[before[runs]] // model.split]

        return _questions(frame["block"].iloc[0], holders, columns)

    def count(frame: pd.DataFrame) -> pd.DataFrame:
        *words, counts, shorter, split = columns = _unpack(frame["data"], frame["n"], length + 3)
        codes = np.zeros(len(counts), np.int32)
        for word in words:
            begins, (at, number) = codes, _distinct(word)
            at, codes = _distinct(_pairs(begins, number, len(at)))
        counts = _sums(codes, counts, len(at))
        begins = begins[at]
        first = np.flatnonzero(np.append(True, begins[1:] != begins[:-1]))
        shared = np.flatnonzero(split[at[first]])
        hashes = np.uint64(0)
        for word in words[:-1]:
            hashes = _longer(hashes, word[at[first[shared]]])
        seen = np.where(counts > 0, model.levels[-1].kept(shorter[at]), 0.0)
        del columns, words, word, shorter, split, number, begins, at
        sums = np.stack([*(np.add.reduceat((counts == n).astype(np.int64), first) for n in range(1, _DISCOUNTED + 1)),
                         np.add.reduceat(seen, first).view(np.int64)])
        # Only runs that training lacks need the sums over the others that begin like them.
        found = counts[codes]
        lacking = np.flatnonzero(found == 0)
        own = sums[:, np.searchsorted(first, codes[lacking], side="right") - 1]
        return _answers(length, frame, [found], counts, lacking, own,
                        [hashes.view(np.int64), *sums[:, shared]])

    return (texts.groupBy("block").cogroup(answers.where("block >= 0").groupBy("block")).applyInPandas(ask, _ASKED)
            .groupBy("part").applyInPandas(count, _ANSWERED))


def run_backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of ``documents``; a fifth of the ids is held out."""
    return backoff_scores(read_table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
