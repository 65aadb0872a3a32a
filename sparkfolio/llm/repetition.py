"""Quality rules on a document's own repetition.

A suffix array over the words of a text brings equal passages together.  The
longest common prefix of neighbours in it gives, for each position, the longest
passage starting there that occurs elsewhere in the text too.  The spans of
these maximal repeats are joined, and a document fails when they cover too
large a part of it, or when one repeat alone is too long a part.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.text import hash_words, split_words
from sparkfolio.sources.tables import read_table

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: Words of text whose suffixes are sorted together; a longer text is sorted alone.
_WORDS_AT_ONCE = 200_000


def longest_repeats(texts: Sequence[np.ndarray]) -> list[np.ndarray]:
    """For each word position of each text, the length in words of the longest
    passage starting there that also starts elsewhere in the same text.

    Suffixes are sorted by prefix doubling, all texts at once: in each round
    those still tied on ``length`` words are ordered by the rank of what
    follows.  The ranks of every round then give the common prefixes.
    """
    lengths = np.array([len(text) for text in texts], np.int64)
    total = int(lengths.sum())
    if not total:
        return [np.zeros(0, np.int64) for _ in texts]
    text_of = np.repeat(np.arange(len(texts)), lengths)
    end = np.repeat(np.cumsum(lengths), lengths)
    words = np.concatenate(texts)
    order = np.lexsort((words, text_of))
    fresh = np.ones(total, bool)
    fresh[1:] = (words[order[1:]] != words[order[:-1]]) | (text_of[order[1:]] != text_of[order[:-1]])
    rank = np.empty(total, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(total), 0))
    rounds, length = [], 1
    tied = _tied(order, fresh)
    while len(tied):
        rounds.append(rank)
        follower = tied + length
        inside = follower < end[tied]
        after = np.where(inside, rank[np.minimum(follower, total - 1)], -1)
        place = np.lexsort((after, rank[tied]))
        tied, after, group = tied[place], after[place], rank[tied[place]]
        start = np.ones(len(tied), bool)
        start[1:] = group[1:] != group[:-1]
        fresh = start.copy()
        fresh[1:] |= after[1:] != after[:-1]
        index = np.arange(len(tied))
        first = np.maximum.accumulate(np.where(start, index, 0))
        rank = rank.copy()
        rank[tied] = group + np.maximum.accumulate(np.where(fresh, index, 0)) - first
        tied = _tied(tied, fresh)
        length *= 2
    order = np.empty(total, np.int64)
    order[rank] = np.arange(total)
    common = np.zeros(total + 1, np.int64)
    left, right, places = order[:-1].copy(), order[1:].copy(), np.arange(1, total)
    if rounds:  # only neighbours that share a first word can share more
        some = rounds[0][left] == rounds[0][right]
        left, right, places = left[some], right[some], places[some]
    for level in range(len(rounds) - 1, -1, -1):
        inside = (left < end[order[places]]) & (right < end[order[places]])
        same = inside & (rounds[level][np.minimum(left, total - 1)] == rounds[level][np.minimum(right, total - 1)])
        step = np.where(same, 1 << level, 0)
        left, right = left + step, right + step
        common[places] += step
    longest = np.empty(total, np.int64)
    longest[order] = np.maximum(common[:-1], common[1:])
    return np.split(longest, np.cumsum(lengths)[:-1])


def _tied(order: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    """Those of ``order`` in groups of two or more; ``fresh`` marks group starts."""
    alone = fresh & np.append(fresh[1:], True)
    return order[~alone]


def covered_words(longest: np.ndarray, least: int) -> int:
    """Words inside a repeated passage of at least ``least`` words."""
    starts = np.flatnonzero(longest >= least)
    change = np.bincount(starts, minlength=len(longest) + 1)
    change = change - np.bincount(starts + longest[starts], minlength=len(longest) + 1)
    return int(np.count_nonzero(np.cumsum(change)))


def repetition_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     phrase_words: int = 4, max_covered: float = 0.4,
                     max_longest: float = 0.2, least_words: int = 20) -> DataFrame:
    """Judge each document by length and repetition; one row per input row.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in passages of eight words found twice or more)
    describe the text.  ``base_failed`` marks texts of fewer than
    ``least_words`` words and those with over 30 % of ``n_repeat_words``.
    ``n_covered`` counts words in repeats of at least ``phrase_words`` words and
    ``longest_repeat`` is the longest repeat.  ``kept`` asks that neither base
    rule failed, that repeats cover at most ``max_covered`` of the words, and
    that the longest has at most ``max_longest`` of them.

    Null, empty and blank texts have no words and fail.  A null or repeated id
    is passed through; each row is judged alone.
    """
    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [text or "" for text in frame["text"]]
            rows, waiting, size = [], [], 0

            def settle() -> None:
                for longest in longest_repeats(waiting):
                    rows.append((len(longest), covered_words(longest, 8), covered_words(longest, phrase_words),
                                 int(longest.max(initial=0))))
                waiting.clear()

            for text in texts:
                words = hash_words(split_words(text))
                if size + len(words) > _WORDS_AT_ONCE:
                    settle()
                    size = 0
                waiting.append(words)
                size += len(words)
            settle()
            out = pd.DataFrame(rows, columns=["n_words", "n_repeat_words", "n_covered", "longest_repeat"])
            out["id"] = frame["id"].to_numpy()
            out["word_chars"] = [len(text) - sum(map(text.count, SPACES)) for text in texts]
            out["n_symbols"] = [sum(map(text.count, SYMBOLS)) for text in texts]
            out["n_dup_lines"] = [_repeated_lines(text) for text in texts]
            yield out

    counted = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        measure, f"id {docs.schema[id_col].dataType.simpleString()}, n_words long, word_chars long, n_symbols long, "
                 "n_dup_lines long, n_repeat_words long, n_covered long, longest_repeat long")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    kept = (~failed & (F.col("n_covered") <= max_covered * F.col("n_words"))
            & (F.col("longest_repeat") <= max_longest * F.col("n_words")))
    return counted.withColumns({"base_failed": failed, "kept": kept}).withColumnRenamed("id", id_col)


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def run_repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition rules over ``documents``."""
    return repetition_rules(read_table(spark, folder, "documents"))
