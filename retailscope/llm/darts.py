"""Signatures of weighted sets by throwing darts.

Darts fall evenly over a board that gives each element a strip as high as any
weight can be; a set's region covers each strip up to the element's weight.  A
dart has a rank and a coordinate of the signature, and each coordinate keeps the
earliest dart that hits the region.  All of a dart's properties come from hashes of
its element and square, so two sets agree on a coordinate with the probability of
their weighted Jaccard similarity.  The work is in proportion to the total weight
plus the signature's length, not to their product.
"""

from __future__ import annotations

import numpy as np

from retailscope.llm.words import mix

#: Cumulative probabilities of 0, 1, 2... darts in a unit square (Poisson, mean 1).
_DARTS = np.exp(-1) * np.cumsum(1 / np.cumprod(np.concatenate([[1], np.arange(1, 12)])))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _unit(h: np.ndarray) -> np.ndarray:
    """Hashes as numbers from 0 to 1."""
    return (h >> np.uint64(11)) * 2.0**-53


def dart_signature(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """Hash of the earliest dart of each of ``size`` coordinates; ``elements`` are distinct hashes."""
    levels = np.ceil(weights).astype(np.int64)
    element = np.repeat(np.arange(len(elements)), levels)
    level = np.arange(len(element)) - np.repeat(np.cumsum(levels) - levels, levels)
    squares = mix(elements[element] + level.astype(np.uint64) * _STEP)
    room = weights[element] - level
    ranks = np.full(size, np.inf)
    signature = np.zeros(size, dtype=np.uint64)
    first = 0
    while np.isinf(ranks).any():
        columns = np.arange(first, first + max(1, int(size * (np.log(size) + 3) / weights.sum()) + 1))
        square = mix(squares[:, None] ^ (columns.astype(np.uint64) * _STEP + np.uint64(1)))
        n = np.searchsorted(_DARTS, _unit(square))
        at = np.repeat(np.arange(square.size), n.ravel())
        number = np.arange(len(at)) - np.repeat(np.cumsum(n.ravel()) - n.ravel(), n.ravel())
        dart = mix(square.ravel()[at] + (number.astype(np.uint64) + np.uint64(1)) * _STEP)
        hit = _unit(mix(dart + np.uint64(1))) < room[at // len(columns)]
        dart, at = dart[hit], at[hit]
        rank = columns[at % len(columns)] + _unit(mix(dart + np.uint64(2)))
        coordinate = (dart % np.uint64(size)).astype(np.intp)
        order = np.argsort(-rank)  # the earliest dart is written last
        best = np.full(size, np.inf)
        best[coordinate[order]] = rank[order]
        names = np.zeros(size, dtype=np.uint64)
        names[coordinate[order]] = dart[order]
        new = best < ranks
        ranks[new], signature[new] = best[new], names[new]
        first = columns[-1] + 1
    return signature


def band_hashes(signature: np.ndarray, bands: int) -> np.ndarray:
    """One hash per band of the signature, different for each band."""
    h = np.arange(bands, dtype=np.uint64)
    for column in signature.reshape(bands, -1).T:
        h = mix(h * _STEP + column)
    return h
