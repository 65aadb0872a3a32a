"""Word splitting and hashing shared by the corpus operators.

A word is a run of bytes other than space and the control characters tab to
carriage return.  ``bytes.split`` and ``bytes.lower`` know only ASCII, which
is exactly that definition: other white space stays inside a word and only
A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import chain

import numpy as np
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """The words of a text as UTF-8; none for null or blank texts."""
    if not text:
        return []
    data = text.encode("utf-8", "surrogatepass")
    return (data.lower() if lower else data).split()


def hash_words(words: Sequence[bytes] | Sequence[str]) -> np.ndarray:
    """One 64-bit hash per word, equal in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def scramble(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every output bit depends on every input bit."""
    mixed = (values ^ (values >> _SHIFT)) * _MULTIPLIER
    mixed = (mixed ^ (mixed >> _SHIFT)) * _MULTIPLIER
    return mixed ^ (mixed >> _SHIFT)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words, by doubling: runs of
    1, 2, 4, ... words are joined until their lengths add up to ``size``."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    run, length, out, done = hashes, 1, None, 0
    while True:
        if size & length:
            part = run[done:done + count]
            out = part if out is None else scramble(out * _MULTIPLIER + part)
            done += length
        if done == size:
            return scramble(out)
        run = scramble(run[:-length] * _MULTIPLIER + run[length:])
        length *= 2


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; on arrays of the length of a text this
    takes a quarter of the time of ``np.unique``."""
    values = np.sort(values)
    fresh = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=fresh[1:])
    return values[fresh]


class WordIds:
    """Token ids of distinct words, in flat arrays that take a few bytes a word.

    Words are known by their hashes, in a long sorted array and a short one that new
    words enter first.  Past ``limit`` words it starts afresh."""

    def __init__(self, limit: int = 1_000_000) -> None:
        self._limit = limit
        self._forget()

    def _forget(self) -> None:
        self._starts, self._ids = np.zeros(1, np.int64), np.empty(0, np.int32)
        self._old = self._new = np.empty(0, np.uint64), np.empty(0, np.int64)

    def make_room(self) -> None:
        """Start afresh if too many words are known."""
        if len(self._starts) > self._limit:
            self._forget()

    def _numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, -1 for unknown ones."""
        out = np.full(len(hashes), -1)
        for known, numbers in (self._old, self._new):
            at = np.searchsorted(known, hashes)
            at[at == len(known)] = 0
            found = np.flatnonzero(known[at] == hashes) if len(known) else at[:0]
            out[found] = numbers[at[found]]
        return out

    def unknown(self, hashes: np.ndarray) -> np.ndarray:
        """The places of the words that are not known yet, each once."""
        distinct, first = np.unique(hashes, return_index=True)
        return first[self._numbers(distinct) < 0]

    def add(self, hashes: np.ndarray, ids: Iterable[Sequence[int]]) -> None:
        """Remember the ids of new distinct words."""
        ids = list(ids)
        numbers = np.arange(len(ids)) + len(self._starts) - 1
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self._starts = np.append(self._starts, self._starts[-1] + np.cumsum(sizes))
        self._ids = np.append(self._ids, np.fromiter(chain.from_iterable(ids), np.int32))
        self._new = _merged(self._new, (hashes, numbers))
        if 8 * len(self._new[0]) > len(self._old[0]):
            self._old, self._new = _merged(self._old, self._new), (hashes[:0], numbers[:0])

    def sequences(self, hashes: np.ndarray, sizes: Sequence[int]) -> list[np.ndarray]:
        """The ids of texts of so many known words each."""
        distinct, place = np.unique(hashes, return_inverse=True)
        number = self._numbers(distinct)[place]
        starts, lengths = self._starts[number], self._starts[number + 1] - self._starts[number]
        ends = np.cumsum(lengths)
        ids = self._ids[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]
        words_before = np.append(0, np.cumsum(sizes, dtype=np.int64))
        return np.split(ids, np.append(0, ends)[words_before[1:-1]])


def _merged(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two tables of hashes and numbers as one, sorted by hash."""
    hashes, numbers = map(np.append, one, other)
    ranks = np.argsort(hashes, kind="stable")
    return hashes[ranks], numbers[ranks]
