"""Token ids of whole texts from a sentencepiece vocabulary of the merge type, and texts from ids.

A text starts as single characters.  An agenda holds the adjacent pairs that form a
piece of the vocabulary, the best score first and the leftmost of equal ones.  The
first pair is merged, its neighbours form new pairs, and so on until none is left.
Characters without a piece become one token per byte.

No piece goes on after a space that follows other characters, so a text is encoded
word by word, and words seen before are remembered.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"  # stands for a space inside pieces
VOCABULARY = "piece_bpe_32k.model"
REMEMBERED_WORDS = 500_000
ROWS_AT_ONCE = 500
_NEXT_WORD = re.compile("(?<=[^ ]) ")


def _one_mark_per_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


def merge_by_score(symbols: list[str], costs: dict[str, float]) -> list[str]:
    """Merge adjacent symbols into pieces of ``costs``, the cheapest and then leftmost pair first."""
    symbols, n = list(symbols), len(symbols)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    agenda = [(costs[pair], i, pair) for i, pair in enumerate(map(add, symbols, symbols[1:])) if pair in costs]
    heapify(agenda)
    while agenda:
        _, left, piece = heappop(agenda)
        right = after[left]
        if right == n or not symbols[left] or symbols[left] + symbols[right] != piece:
            continue  # one of the two was merged since
        symbols[left], symbols[right] = piece, ""
        after[left] = following = after[right]
        if following < n:
            before[following] = left
            pair = piece + symbols[following]
            if pair in costs:
                heappush(agenda, (costs[pair], left, pair))
        previous = before[left]
        if previous >= 0:
            pair = symbols[previous] + piece
            if pair in costs:
                heappush(agenda, (costs[pair], previous, pair))
    return [s for s in symbols if s]


class PieceTokenizer(dict):
    """Encoder and decoder; as a dict, the ids of words seen, each with the space before it."""

    def __init__(self, model_file: str):
        super().__init__()
        model = SentencePieceProcessor(model_file=model_file)
        every = range(model.get_piece_size())
        pieces = [model.id_to_piece(i) for i in every]
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {pieces[i]: i for i in plain}
        self.costs = {pieces[i]: -model.get_score(i) for i in plain}
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.byte_ids = {int(pieces[i][1:-1], 16): i for i in every if model.is_byte(i)}
        self.after_space = {i for i in plain if pieces[i][0] == SPACE}
        self.contents = [p.replace(SPACE, " ").encode() for p in pieces]
        for byte, i in self.byte_ids.items():
            self.contents[i] = bytes([byte])
        for i in every:
            if model.is_control(i):
                self.contents[i] = b""
            elif model.is_unknown(i):
                self.contents[i] = " ⁇ ".encode()
        codecs.register_error("one-mark-per-byte", _one_mark_per_byte)

    def word_ids(self, word: str) -> bytes:
        """Ids of a word and the space before it."""
        found: list[int] = []
        for piece in merge_by_score(list(SPACE + word.replace(" ", SPACE)), self.costs):
            if piece in self.ids:
                found.append(self.ids[piece])
            else:
                found += map(self.byte_ids.__getitem__, piece.encode("utf-8", "surrogatepass"))
        return array("i", found).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.word_ids(word)
        if len(word) <= 40:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def words(self, text: str) -> list[str]:
        """Parts of a text that are encoded alone, each without the space before it."""
        text = text.replace(SPACE, " ")
        if not text or not self.by_word:
            return [text] if text else []
        return _NEXT_WORD.split(text) if text[0] == " " or "  " in text else text.split(" ")

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, without marks for its start or end."""
        return np.frombuffer(b"".join(map(self.__getitem__, self.words(text))), dtype=np.int32)

    def decode(self, ids: Sequence[int]) -> str:
        """The text of the ids, without the space that encoding puts in front; marks of start and end may stand around them."""
        text = b"".join(map(self.contents.__getitem__, ids))
        first = next((i for i in ids if self.contents[i]), None)
        return text[first in self.after_space :].decode("utf-8", "one-mark-per-byte")


def vocabulary_file(tokenizer_dir: str | None, name: str = VOCABULARY) -> str:
    """Path of a vocabulary; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def encode_texts(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """(doc_id, ids, decoded) for every row of ``documents``: the ids of its text, and the text that they stand for.

    A null or empty text has no ids and decodes to the empty text.  Other columns play no
    part.  ``model_file`` must be readable on every worker.
    """
    path = model_file or vocabulary_file(None)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = PieceTokenizer(path)
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(first, ROWS_AT_ONCE)
                ids = [tokenizer.encode(text or "") for text in batch["text"].to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                decoded = pa.array([tokenizer.decode(x.tolist()) for x in ids], pa.string())
                yield pa.RecordBatch.from_arrays([batch["doc_id"], lists, decoded], ["doc_id", "ids", "decoded"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def differing_texts(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """(doc_id, text) of the rows whose ids or decoded text are not those of the sentencepiece library; none are expected."""
    path = model_file or vocabulary_file(None)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, library = PieceTokenizer(path), SentencePieceProcessor(model_file=path)
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            expected = library.encode(texts, num_threads=1)
            same = [own.encode(t).tolist() == ids and own.decode(ids) == library.decode(ids) for t, ids in zip(texts, expected)]
            yield batch.filter(pa.array([not s for s in same], pa.bool_()))

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(compare, "doc_id long, text string")
