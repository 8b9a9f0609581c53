"""Token ids of whole texts, as bytes, from a byte-level BPE vocabulary.

Where single spaces separate words, the vocabulary's split pattern never joins
tokens across them, so the ids of a text are those of its space-led words in a
row.  Words repeat, which makes remembering their ids much cheaper than encoding
the text as a whole, and the result is the same.
"""

from __future__ import annotations

import base64
import os
import re
from array import array

import tiktoken

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
_UNEVEN = re.compile(r"\s | \s")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
REMEMBERED_WORDS = 600_000


class TokenIds(dict):
    """Encoder of texts; as a dict, the ids of words seen with a space before them."""

    def __init__(self, folder: str, name: str = "byte_bpe_50k.tiktoken"):
        super().__init__()
        with open(os.path.join(folder, name), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding(
            name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
        )

    def _ids(self, text: str) -> bytes:
        return array("I", self._bpe.encode(text, allowed_special="all")).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self._ids(" " + word)
        if len(word) <= 40:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of the text."""
        words = _SINGLE_SPACE.split(text) if _UNEVEN.search(text) else text.split(" ")
        return self._ids(words[0]) + b"".join(map(self.__getitem__, words[1:]))
