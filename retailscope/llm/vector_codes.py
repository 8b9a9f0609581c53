"""Short codes for vectors: one byte per part, naming the nearest entry of that part's codebook.

Vectors are turned into whole numbers and cut into equal parts.  Each part position has
a codebook, which starts with the parts of the first vectors and then moves each entry
to the mean of the parts nearest to it.

The nearest entry is found through grid cells.  For each cell that holds a part, the
entries that can be nearest to some point of the cell's box are kept: those whose least
distance to the box is not beyond the largest distance of another.  Cells are
remembered, and parts are compared exactly with their cell's entries alone.  All sums are of
whole numbers, so results do not depend on how rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
#: Whole numbers beyond this count as it, so that squared distances stay exact in 64 bits.
LARGEST = 1 << 25
CELL_BITS = 5
REMEMBERED_CELLS = 100_000
ROWS_AT_ONCE = 4096


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """The rows whose vector is not null and has finite components only."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    vector = F.col("embedding").cast("array<double>")
    return embeddings.filter(vector.isNotNull() & F.forall(vector, finite))


def whole_parts(vectors: pa.Array | pa.ChunkedArray, parts: int, width: int) -> np.ndarray:
    """Components times SCALE, rounded down, as (vector, part, position); short vectors end in zeros."""
    rows = np.zeros((len(vectors), parts * width), dtype=np.int64)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST)
    return rows.reshape(len(vectors), parts, width)


class CellSearch:
    """Nearest codebook entries of one part position, with the candidates of each grid cell seen."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.cells: dict[bytes, np.ndarray] = {}

    def candidates(self, cell: np.ndarray) -> np.ndarray:
        """Entries not dominated across the cell's box: none is nearer everywhere in it."""
        low = cell << CELL_BITS
        high = low + (1 << CELL_BITS) - 1
        outside = np.maximum(np.maximum(low - self.entries, self.entries - high), 0)
        across = np.maximum(np.abs(self.entries - low), np.abs(self.entries - high))
        return np.flatnonzero((outside**2).sum(axis=1) <= (across**2).sum(axis=1).min())

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each point's nearest entry, the lowest of equally near ones, and the squared distance."""
        cells = np.ascontiguousarray(points >> CELL_BITS)
        keys = cells.view(np.dtype((np.void, cells.itemsize * cells.shape[1]))).ravel()
        distinct, first, cell_of = np.unique(keys, return_index=True, return_inverse=True)
        found = []
        for key, i in zip(distinct, first):
            key = key.tobytes()
            if key not in self.cells:
                if len(self.cells) >= REMEMBERED_CELLS:
                    self.cells.clear()
                self.cells[key] = self.candidates(cells[i])
            found.append(self.cells[key])
        sizes = np.array([len(x) for x in found])
        starts = np.cumsum(sizes) - sizes
        each = sizes[cell_of]  # candidates of each point, laid out one after another
        begins = np.cumsum(each) - each
        owner = np.repeat(np.arange(len(points)), each)
        candidate = np.concatenate(found)[np.arange(each.sum()) - np.repeat(begins - starts[cell_of], each)]
        distance = ((points[owner] - self.entries[candidate]) ** 2).sum(axis=1)
        least = np.minimum.reduceat(distance, begins)
        hits = np.flatnonzero(distance == least[owner])
        _, lowest = np.unique(owner[hits], return_index=True)
        return candidate[hits[lowest]], least


def assign(searches: list[CellSearch], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each vector's parts, and its squared distances added up."""
    codes, error = np.zeros(rows.shape[:2], dtype=np.uint8), np.zeros(len(rows), dtype=np.int64)
    for part, search in enumerate(searches):
        codes[:, part], distance = search.nearest(rows[:, part])
        error += distance
    return codes, error


def moved_entries(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the mean, rounded down, of the parts nearest to it; entries without any stay."""
    parts, n_entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [CellSearch(entries) for entries in codebooks]
        counts, sums = np.zeros(parts * n_entries, dtype=np.int64), np.zeros((parts * n_entries, width), dtype=np.int64)
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS_AT_ONCE):
                rows = whole_parts(whole["embedding"].slice(first, ROWS_AT_ONCE), parts, width)
                entry = assign(searches, rows)[0] + n_entries * np.arange(parts)
                counts += np.bincount(entry.ravel(), minlength=len(counts))
                np.add.at(sums, entry.ravel(), rows.reshape(-1, width))
        used = np.flatnonzero(counts)
        ends = pa.array(np.arange(len(used) + 1, dtype=np.int32) * width)
        columns = [pa.array(used, pa.int32()), pa.array(counts[used]), pa.ListArray.from_arrays(ends, pa.array(sums[used].ravel()))]
        yield pa.RecordBatch.from_arrays(columns, ["entry", "n", "sums"])

    partial = vectors.select(F.col("embedding").cast("array<double>")).mapInArrow(add, "entry int, n long, sums array<long>")
    totals = (
        partial.select("entry", "n", F.posexplode("sums").alias("position", "total"))
        .groupBy("entry", "position")
        .agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        .collect()
    )
    moved = codebooks.copy()
    for row in totals:  # one per component of the codebooks
        moved[row["entry"] // n_entries, row["entry"] % n_entries, row["position"]] = int(row["total"]) // row["n"]
    return moved


def fit_codebooks(embeddings: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray | None:
    """Codebooks as (part, entry, position), fitted to all usable vectors of ``embeddings(vec_id, embedding)``.

    They start with the vectors of the smallest ids.  Vectors are cut to the width of the longest
    one, which is rounded up to a multiple of ``parts``; shorter ones end in zeros.  Returns None if
    there are no usable vectors.
    """
    vectors = usable_vectors(embeddings)
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0]
    if longest is None:
        return None
    width = max(1, -(-longest // parts))
    order = [F.asc_nulls_last("vec_id"), F.col("embedding").cast("array<double>")]
    start = vectors.orderBy(*order).limit(entries).select(F.col("embedding").cast("array<double>")).toArrow()
    codebooks = np.ascontiguousarray(whole_parts(start["embedding"].combine_chunks(), parts, width).transpose(1, 0, 2))
    for _ in range(rounds):
        codebooks = moved_entries(vectors, codebooks)
    return codebooks


def compress_vectors(embeddings: DataFrame, codebooks: np.ndarray | None) -> DataFrame:
    """(vec_id, label, code, error) of every usable vector: one byte per part, and the squared distance to what it stands for.

    Repeated rows are coded as often as they occur.  Rows whose vector is null or has a null or
    non-finite component are left out.  Columns other than vec_id, embedding and label play no part.
    """
    vectors = usable_vectors(embeddings).select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>"))
    if codebooks is None:
        return vectors.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
    parts, _, width = codebooks.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [CellSearch(entries) for entries in codebooks]
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(first, ROWS_AT_ONCE)
                codes, error = assign(searches, whole_parts(batch["embedding"], parts, width))
                columns = [batch["vec_id"], batch["label"], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(encode, f"vec_id long, label {label}, code binary, error long")


def with_label_error(coded: DataFrame) -> DataFrame:
    """``coded`` with the errors of all rows of its label added up, null labels together."""
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")
