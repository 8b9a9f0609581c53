"""Packing of documents into training sequences of a fixed number of tokens.

A document longer than a sequence is cut into full pieces, its first piece taking
the remainder.  Pieces of more than a third of a sequence are matched first: at
most two of them share a sequence, the longest with the longest that still fits.
The smaller ones then go, longest first, to the tightest gap that holds them.

Pieces are dealt to shards by a hash, each shard is packed by one task, and only a
shard's last sequences can stay part-filled, so the split costs next to nothing.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.llm.store import written
from retailscope.llm.tokens import TokenIds

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all full but the first."""
    first = n_tokens % capacity or min(n_tokens, capacity)
    return [(0, first)] + [(s, capacity) for s in range(first, n_tokens, capacity)]


def token_pieces(documents: DataFrame, tokenizer_dir: str, capacity: int, separator: int) -> DataFrame:
    """One row per piece; a null text counts as empty and is the separator alone."""
    end = separator.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenIds(tokenizer_dir)
        for batch in batches:
            rows, owners = [], []
            for i, text in enumerate(batch["text"].to_pylist()):
                ids = tokens.encode(text or "") + end
                for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    rows.append((piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
                    owners.append(i)
            piece, *longs = zip(*rows) if rows else [()] * 4
            columns = [batch["doc_id"].take(pa.array(owners, pa.int64())), pa.array(piece, pa.int32())]
            yield pa.RecordBatch.from_arrays(
                columns + [pa.array(x, pa.int64()) for x in longs], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, PIECES)


class _Lengths:
    """Items by an integer size, with the nearest size found by bit arithmetic."""

    def __init__(self):
        self.items: dict[int, list[int]] = defaultdict(list)
        self.sizes = 0

    def add(self, size: int, item: int) -> None:
        self.items[size].append(item)
        self.sizes |= 1 << size

    def take(self, size: int) -> int:
        item = self.items[size].pop()
        if not self.items[size]:
            self.sizes ^= 1 << size
        return item

    def largest_up_to(self, size: int) -> int:
        """-1 if there is none."""
        return (self.sizes & ((2 << size) - 1)).bit_length() - 1 if size >= 0 else -1

    def smallest_from(self, size: int) -> int:
        """-1 if there is none."""
        above = self.sizes >> size
        return size + (above & -above).bit_length() - 1 if above else -1


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each item, by matching and then best fit."""
    bins = np.zeros(len(lengths), dtype=np.int64)
    offsets = np.zeros(len(lengths), dtype=np.int64)
    large, gaps, n = _Lengths(), _Lengths(), 0
    order = np.argsort(-lengths, kind="stable")
    n_large = int((lengths * 3 > capacity).sum())
    for i in order[:n_large]:
        large.add(int(lengths[i]), int(i))
    while large.sizes:
        size = large.largest_up_to(capacity)
        bins[large.take(size)] = n
        gap = capacity - size
        partner = large.largest_up_to(gap)
        if partner > 0:
            i = large.take(partner)
            bins[i], offsets[i] = n, size
            gap -= partner
        if gap:
            gaps.add(gap, n)
        n += 1
    for i in order[n_large:]:
        size = int(lengths[i])
        gap = gaps.smallest_from(size)
        if gap < 0:
            gap, n = capacity, n + 1
            bins[i] = n - 1
        else:
            bins[i] = gaps.take(gap)
        offsets[i] = capacity - gap
        if gap > size:
            gaps.add(gap - size, int(bins[i]))
    return bins, offsets


def pack_documents(
    documents: DataFrame,
    tokenizer_dir: str | None = None,
    capacity: int = 2048,
    separator: int = 0,
    shard_pieces: int = 40_000,
) -> DataFrame:
    """Place every token of every document in a sequence of at most ``capacity``.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.  Result:
    one row per piece with its place.  Repeated rows are packed as often as they
    occur, and null ids stay null.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = written(token_pieces(documents, folder, capacity, separator), "packing")
    shards = -(-pieces.count() // shard_pieces) or 1

    def place(key: tuple, shard: pa.Table) -> pa.Table:
        bins, offsets = pack(shard["length"].to_numpy(), capacity)
        sequence = (key[0].as_py() << 40) + bins
        return shard.drop_columns("shard").append_column("sequence_id", [sequence]).append_column("offset", [offsets])

    shard = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shards))
    return (
        pieces.withColumn("shard", shard).groupBy("shard").applyInArrow(place, f"{PIECES}, sequence_id long, offset long")
    )
