"""SentencePiece encoding and decoding with a BPE model.

White space becomes a mark before the next word, and no piece goes on past the
end of a marked word, so each distinct one is encoded once.  Those of a batch are
sorted and walked like a trie, depth first: a word keeps the forward states of
the prefix that it shares with the word before.

The forward pass is a Viterbi search in which the model's merge order decides
instead of a sum: a prefix ends in the one piece that merging would leave beside
the last piece before it.  The state of a prefix thus does not depend on what
follows, and the path read back from the end is the BPE encoding itself.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.text import WordIds, hash_words
from sparkfolio.sources.tables import read_table

MARK = "\u2581"
#: The number before the first piece of a word, above those of all characters.
_NO_PIECE = 1 << 24
#: Texts split into words at a time, and those whose new words are encoded together.
_TEXTS_AT_ONCE, _TEXTS_TOGETHER = 300, 1500
_WORD = re.compile(f"\n|{MARK}*[^{MARK}\n]+|{MARK}+")


class SubwordModel:
    """The pieces of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.bytes_of: list[bytes] = []
        self.byte_ids = [0] * 256
        for number in range(model.get_piece_size()):
            piece = model.id_to_piece(number)
            if model.is_byte(number):
                self.bytes_of.append(bytes([int(piece[3:5], 16)]))
                self.byte_ids[self.bytes_of[-1][0]] = number
            elif model.is_control(number) or model.is_unknown(number):
                self.bytes_of.append(b"")
            else:
                self.ids[piece], self.scores[piece] = number, model.get_score(number)
                self.bytes_of.append(piece.replace(MARK, " ").encode())
        if any(re.search(f"[^{MARK}]{MARK}|\n", piece) for piece in self.ids):
            raise ValueError("Pieces of this model go on past the end of a word")
        self.longest = max(map(len, self.ids), default=1)
        self._neighbours: dict[int, bool] = {}
        self._known = WordIds()

    def _merge(self, text: str) -> list[str]:
        """Join the best-scored neighbours, the first of equals, until none is a piece."""
        parts = list(text)
        while True:
            scored = [(-self.scores[joined], place) for place in range(len(parts) - 1)
                      if (joined := parts[place] + parts[place + 1]) in self.scores]
            if not scored:
                return parts
            place = min(scored)[1]
            parts[place:place + 2] = [parts[place] + parts[place + 1]]

    def _stay_apart(self, before: str, piece: str, pair: int) -> bool:
        """Whether merging the text of two pieces gives just these two."""
        if len(self._neighbours) > 500_000:
            self._neighbours.clear()
        apart = self._merge(before + piece) == [part for part in (before, piece) if part]
        self._neighbours[pair] = apart
        return apart

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """The ids of each distinct marked word."""
        encoded, previous = {}, ""
        pieces, neighbours, longest = self.ids, self._neighbours, self.longest
        characters = len(self.bytes_of)  # one that is no piece is numbered after all pieces
        last, numbers = [""], [_NO_PIECE]  # the piece in which each prefix of the current word ends
        for word in sorted(set(words)):
            shared = 0
            for one, other in zip(previous, word):
                if one != other:
                    break
                shared += 1
            del last[shared + 1:], numbers[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - 1, end - longest - 1 if end > longest else -1, -1):
                    piece = word[start:end]
                    number = pieces.get(piece)
                    if number is None:
                        if start < end - 1:
                            continue
                        number = characters + ord(piece)
                    pair = numbers[start] << 32 | number
                    apart = neighbours.get(pair)
                    if apart or apart is None and self._stay_apart(last[start], piece, pair):
                        last.append(piece)
                        numbers.append(number)
                        break
            ids, end = [], len(word)
            while end:
                piece = last[end]
                if numbers[end] < characters:
                    ids.append(numbers[end])
                else:
                    ids += [self.byte_ids[byte] for byte in reversed(piece.encode("utf-8", "replace"))]
                end -= len(piece)
            encoded[word], previous = ids[::-1], word
        return encoded

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """The ids of each text; none for null and empty texts."""
        return [ids.tolist() for ids in self.encode_arrays(texts)]

    def encode_arrays(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """``encode`` with the ids as arrays.  The words of all texts are encoded
        together; of each text only their hashes are kept meanwhile."""
        self._known.make_room()
        new: dict[int, str] = {}
        parts = []
        for start in range(0, len(texts), _TEXTS_AT_ONCE):
            words = [_WORD.findall(MARK + text.replace(" ", MARK)) if text else []
                     for text in texts[start:start + _TEXTS_AT_ONCE]]
            flat = list(chain.from_iterable(words))
            hashes = hash_words(flat)
            parts.append((hashes, list(map(len, words))))
            unknown = self._known.unknown(hashes)
            new.update(zip(hashes[unknown].tolist(), map(flat.__getitem__, unknown)))
        encoded = self.encode_words(new.values())
        self._known.add(np.fromiter(new, np.uint64, len(new)), map(encoded.__getitem__, new.values()))
        for hashes, sizes in parts:
            yield from self._known.sequences(hashes, sizes)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a sequence of ids."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def encode_texts(docs: DataFrame, model: SubwordModel, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the piece ids of each text in ``ids_col`` (replaced, if there).
    Null and empty texts have no ids."""
    # A Python worker unpacks the model once, and remembers words from task to task.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<int>")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in texts:
            parts = (column[start:start + _TEXTS_TOGETHER].tolist() for start in range(0, len(column), _TEXTS_TOGETHER))
            yield pd.Series([ids for part in parts for ids in shared.value.encode_arrays(part)], dtype=object)

    return docs.withColumn(ids_col, encode(F.col(text_col)))


def decode_ids(docs: DataFrame, model: SubwordModel, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``docs`` with the text of each sequence of ids in ``text_col`` (replaced, if
    there); empty for null and empty sequences."""
    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        return pd.Series([model.decode(ids.tolist()) if ids is not None else "" for ids in column], dtype=object)

    return docs.withColumn(text_col, decode(F.col(ids_col)))


def round_trip(docs: DataFrame, model: SubwordModel, text_col: str = "text") -> DataFrame:
    """``docs`` with the piece ids of each text in ``ids`` and, in ``restored``, whether
    decoding them gives the text again (both replaced, if there).  One Python worker
    does both, a few texts at a time.  Null counts as an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("ids array<int>, restored boolean")
    def code(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for column in texts:
            for start in range(0, len(column), _TEXTS_TOGETHER):
                part = column[start:start + _TEXTS_TOGETHER].tolist()
                ids = list(shared.value.encode_arrays(part))
                restored = [shared.value.decode(own.tolist()) == (text or "") for own, text in zip(ids, part, strict=True)]
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "restored": restored})

    coded = docs.withColumn("_coded", code(F.col(text_col)))
    return coded.withColumns({"ids": F.col("_coded.ids"), "restored": F.col("_coded.restored")}).drop("_coded")


def run_subword_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode ``documents`` with the model in the folder TOKENIZER_DIR, decode the
    ids again and say whether that restores the text."""
    model = SubwordModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    coded = round_trip(read_table(spark, folder, "documents").select("doc_id", "text"), model)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "restored")
