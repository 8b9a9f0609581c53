"""Words of a text as 64-bit hashes, computed over whole byte buffers with NumPy.

A word is a run of ASCII letters, digits and non-ASCII characters, compared
without regard to the case of A-Z.  Hashing works on the UTF-8 bytes of a text
at once: a prefix sum of byte times power gives every word's polynomial hash
with a few array operations, however many words there are.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)

IS_WORD_BYTE = np.zeros(256, dtype=bool)
IS_WORD_BYTE[ord("0") : ord("9") + 1] = True
IS_WORD_BYTE[ord("a") : ord("z") + 1] = True
IS_WORD_BYTE[128:] = True

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for at least n positions."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers), 1 << 16)
        steps = np.full(size, _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = _INVERSE
        _inverses = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverses


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can be used alone."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def runs(member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of each run of True."""
    edges = np.flatnonzero(np.diff(member.view(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes in each span; equal bytes give equal hashes anywhere."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def text_bytes(text: str | None) -> np.ndarray:
    """UTF-8 bytes of a text with A-Z in lower case; a null text has none."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)


def word_hashes(text: str | None) -> np.ndarray:
    """The hash of each word of a text, in order."""
    data = text_bytes(text)
    return hash_spans(data, *runs(IS_WORD_BYTE[data]))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; a shorter text, if not empty, is one shingle."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    h = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        h = h * np.uint64(_BASE) + words[i : i + n]
    return mix(h)
