"""Which tokens of two vocabularies cover the same bytes of a text.

Both vocabularies' tokens are laid over the bytes of a text.  Where tokens of both end
at the same byte they close a group, and tokens that share a byte are linked.  The
shorter list of ends is looked up in the longer one by galloping: steps of doubling
length from the last place found, then a binary search in the last step.  Ends found in both lists
close the groups, and the differences of the ranks say which tokens overlap.  Many
stretches of the lists gallop side by side, as array operations.

How often two tokens are linked in all texts tells which pairs belong together.  The
most frequent pairs, a bounded number, are sent to every task; the rest meet their
counts in a join.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from retailscope.llm.class_ngrams import frequent_tokens
from retailscope.llm.piece_tokens import SPACE, vocabulary_file
from retailscope.llm.store import written
from retailscope.llm.tokens import TokenIds

#: Texts are aligned together up to about this many characters.
CHARACTERS_AT_ONCE = 1_000_000
#: Pairs of tokens whose counts go to every task; about 5 MB.
FREQUENT_PAIRS = 200_000
_BEYOND = np.iinfo(np.int64).max


def gallop(ends: np.ndarray, wanted: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each value of ``wanted``, the first position from its ``start`` on whose end is at least that value.

    ``ends`` is sorted and closed by a value beyond all others.
    """
    low, high, step = start, start, 1
    while (behind := ends[high] < wanted).any():
        low, high = np.where(behind, high + 1, low), np.where(behind, np.minimum(high + step, len(ends) - 1), high)
        step *= 2
    while (low < high).any():
        middle = (low + high) >> 1
        less = ends[middle] < wanted
        low, high = np.where(less & (low < high), middle + 1, low), np.where(less, high, middle)
    return low


def ranks(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """How many values of ``long`` are less than each of ``short``; both are sorted.

    ``short`` is cut into stretches that gallop side by side, each from its last place.
    """
    steps = max(1, int(len(short) ** 0.5) // 4)
    stretches = -(-len(short) // steps)
    wanted = np.full(steps * stretches, short[-1] if len(short) else 0)
    wanted[: len(short)] = short
    wanted = wanted.reshape(stretches, steps).T
    ends, at = np.append(long, _BEYOND), np.zeros(stretches, dtype=np.int64)
    found = np.empty((steps, stretches), dtype=np.int64)
    for i in range(steps):
        found[i] = at = gallop(ends, wanted[i], at)
    return found.T.ravel()[: len(short)]


def overlaps(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where two lists of ends agree (positions in each), and all pairs of positions whose byte ranges overlap.

    Each range starts at the end before it, and both lists stop at the same end.
    """
    if len(a) > len(b):
        in_b, in_a, pair_b, pair_a = overlaps(b, a)
        return in_a, in_b, pair_a, pair_b
    last = ranks(a, b)
    common = b[last] == a if len(b) else np.zeros(0, dtype=bool)
    first = np.concatenate([[0], (last + common)[:-1]]).astype(np.int64)[: len(a)]
    sizes = last - first + 1
    own = np.repeat(np.arange(len(a)), sizes)
    other = np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes - first, sizes)
    return np.flatnonzero(common), last[common], own, other


class BytePairs(TokenIds):
    """Ids of texts in which the names of special tokens are ordinary text."""

    def ids(self, text: str) -> np.ndarray:
        return self._bpe.encode_to_numpy(text, disallowed_special=()).astype(np.int64)

    def lengths(self) -> np.ndarray:
        return np.array([len(x) for x in self._bpe.decode_tokens_bytes(range(self._bpe.n_vocab))])


def _numbered(n: int, mark: bytes) -> list[bytes]:
    return [b"%d%s" % (i, mark) for i in range(n)]


class Aligner:
    """Lays the tokens of byte pairs (A) and of pieces (B) over texts that are led by a space."""

    def __init__(self, tokenizer_dir: str):
        self.a = BytePairs(tokenizer_dir)
        self.b = SentencePieceProcessor(model_file=vocabulary_file(tokenizer_dir))
        self.a_lengths = self.a.lengths()
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.b_lengths = np.array([1 if self.b.is_byte(i) else len(p.replace(SPACE, " ").encode()) for i, p in enumerate(pieces)])
        n_a, n_b = len(self.a_lengths), len(self.b_lengths)
        self.names = np.array(_numbered(n_a, b",") + _numbered(n_a, b"|") + _numbered(n_b, b",") + _numbered(n_b, b";"))
        self.name_lengths = np.array([len(x) for x in self.names.tolist()])

    def ids(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both vocabularies; none where their bytes differ, as the pieces stand for a changed text."""
        if not text or SPACE in text or self.b.normalize(text) != SPACE + text.replace(" ", SPACE):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        return self.a.ids(" " + text), self.b.encode_as_numpy(text).astype(np.int64)

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, bytes, np.ndarray, np.ndarray]]:
        """Of each text: numbers of A tokens, B tokens, groups and links, the groups as text, and the distinct links with how often each occurs."""
        ids = [self.ids(text) for text in texts]
        (a, a_at), (b, b_at) = ((np.concatenate(x), np.cumsum([0, *map(len, x)])) for x in zip(*ids))
        a_common, b_common, own, other = overlaps(np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b]))
        n_a, n_b = len(self.a_lengths), len(self.b_lengths)
        closes_a, closes_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
        closes_a[a_common] = closes_b[b_common] = 1
        # the names of a group's A tokens come first, then those of its B tokens
        place_a = np.arange(len(a)) + np.append(0, b_common + 1)[np.cumsum(closes_a) - closes_a]
        place_b = np.arange(len(b)) + (a_common + 1)[np.cumsum(closes_b) - closes_b]
        name = np.empty(len(a) + len(b), dtype=np.int64)
        name[place_a], name[place_b] = a + n_a * closes_a, 2 * n_a + b + n_b * closes_b
        listed = self.names[name].view(np.uint8)
        listed = listed[listed != 0].tobytes()
        name_ends = np.append(0, np.cumsum(self.name_lengths[name]))[a_at + b_at]
        group_at, link_at = np.searchsorted(a_common, a_at), np.searchsorted(own, a_at) if len(a) <= len(b) else np.searchsorted(other, b_at)
        links = a[own] << 32 | b[other]
        for i in range(len(texts)):
            some = links[link_at[i] : link_at[i + 1]]
            counts = [int(x[i + 1] - x[i]) for x in (a_at, b_at, group_at)]
            yield *counts, len(some), listed[name_ends[i] : max(name_ends[i], name_ends[i + 1] - 1)], *np.unique(some, return_counts=True)


def stretches_of(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """(start, stop) of rows with about CHARACTERS_AT_ONCE characters together, one row at least."""
    if not len(texts):
        return
    sizes = pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff((np.cumsum(sizes) + np.arange(len(sizes))) // CHARACTERS_AT_ONCE)) + 1
    yield from zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)])


def align_texts(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The alignment of every row's text, led by a space, in two vocabularies: byte pairs (A) and pieces (B).

    Columns: row (a number of its own), doc_id, n_a, n_b, n_groups, n_links, groups (text: ids
    of A and of B in each group, like ``a1,a2|b1;a3|b2,b3``) and links, the distinct pairs of
    linked tokens (A id * 2**32 + B id) and how often each occurs.  Null and empty texts, and
    those that B changes (it reads U+2581 as a space), have no tokens.  Other columns play no
    part.  ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(folder)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for start, stop in stretches_of(batch["text"]):
                found = zip(*aligner.align(batch["text"].slice(start, stop - start).to_pylist()))
                *counts, groups, pairs, times = found
                ends = pa.array(np.cumsum([0, *map(len, pairs)], dtype=np.int32))
                distinct = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate(pairs)), pa.array(np.concatenate(times).astype(np.int32))], ["pair", "times"]
                )
                columns = [pa.array(range(row, row + stop - start), pa.int64()), batch["doc_id"].slice(start, stop - start)]
                columns += [pa.array(x, pa.int64()) for x in counts]
                columns += [pa.array(groups, pa.binary()).cast(pa.string()), pa.ListArray.from_arrays(ends, distinct)]
                row += stop - start
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    counts = "n_a long, n_b long, n_groups long, n_links long"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        align, f"row long, doc_id long, {counts}, groups string, links array<struct<pair: long, times: int>>"
    )


def each_link(aligned: DataFrame) -> DataFrame:
    """(row, pair, times) of the distinct linked pairs of each text."""
    return aligned.select("row", F.inline("links"))


def link_counts(aligned: DataFrame) -> DataFrame:
    """(pair, a, b, n, best): how often two tokens are linked in all texts, and whether b is linked to no other token more often."""
    counts = written(each_link(aligned).groupBy("pair").agg(F.sum("times").alias("n")), "token-links")
    b = F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b")
    highest = counts.groupBy(b).agg(F.max("n").alias("highest"))  # no more rows than the vocabulary has pieces
    return (
        counts.select("pair", F.shiftright("pair", 32).cast("int").alias("a"), b, "n")
        .join(F.broadcast(highest), "b")
        .select("pair", "a", "b", "n", (F.col("n") == F.col("highest")).alias("best"))
    )


def link_scores(aligned: DataFrame, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """(row, n_best, count_sum) of each text with links: its links that are their b's best, and the counts of all its links added up."""
    counts = written(link_counts(aligned).select("pair", "n", "best"), "token-link-counts")
    frequent = written(frequent_tokens(counts, frequent_pairs), "frequent-token-links")
    known = F.broadcast(frequent)
    near = each_link(aligned).join(known, "pair")
    far = each_link(aligned).join(known, "pair", "left_anti").join(counts.hint("merge"), "pair")
    columns = ["row", "times", "n", "best"]
    return (
        near.select(columns)
        .union(far.select(columns))
        .groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    )
