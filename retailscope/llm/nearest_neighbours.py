"""Exact nearest neighbours of a query set by products of 8-bit blocks.

Vectors are scaled to 8-bit integers and laid out in blocks.  Each query block meets
each candidate block once, and one matrix product of the integers gives all their
distances with known bounds on the rounding error.  Only pairs whose lower bound
does not exceed the k-th smallest upper bound can be among the k nearest; these are
computed again from the original vectors.  Heaps keep the k best of each block, and
a window over the blocks' results merges them.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.llm.store import written

QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 16384
QUERIES_AT_ONCE = 128
#: Up to this width, sums of products of 8-bit integers are exact in single precision.
EXACT_WIDTH = 1024
PARTIAL = "query_row long, query_id long, vec_id long, score double"


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers (as floats, for fast products), each row's step, and each row's rounding error as a length."""
    step = np.maximum(np.abs(vectors).max(axis=1), 1e-300) / 127
    whole = np.rint(vectors / step[:, None])
    return whole.astype(np.float32), step, np.linalg.norm(vectors - whole * step[:, None], axis=1)


def distance_bounds(a: tuple, b: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the distances between the rows of two quantised blocks."""
    (qa, sa, ea), (qb, sb, eb) = a, b
    product = np.zeros((len(qa), len(qb)))
    for at in range(0, qa.shape[1], EXACT_WIDTH):
        product += qa[:, at : at + EXACT_WIDTH] @ qb[:, at : at + EXACT_WIDTH].T
    lengths = [(q.astype(np.float64) ** 2).sum(axis=1) * s**2 for q, s in ((qa, sa), (qb, sb))]
    total = lengths[0][:, None] + lengths[1]
    squared = total - 2 * product * sa[:, None] * sb
    error = ea[:, None] + eb
    slack = 1e-12 * total  # of the double-precision sums
    near = np.sqrt(np.maximum(squared - slack, 0)) - error
    return near, np.sqrt(np.maximum(squared + slack, 0)) + error


def block_neighbours(query_rows, queries, rows, ids, vectors, k: int) -> list[list[tuple[float, int]]]:
    """For each query its k nearest of one block as sorted (distance, id), ties to the smaller id.

    Only a query's own row is no neighbour of it; others may share its id or its vector.
    """
    near, far = distance_bounds(quantise(queries), quantise(vectors))
    own = query_rows[:, None] == rows
    near[own] = far[own] = np.inf
    found = []
    limit = np.partition(far, min(k, far.shape[1]) - 1, axis=1)[:, min(k, far.shape[1]) - 1]
    for i in range(len(queries)):
        left = np.flatnonzero((near[i] <= limit[i] * (1 + 1e-12)) & ~own[i])
        exact = np.sqrt(((vectors[left] - queries[i]) ** 2).sum(axis=1))
        found.append(heapq.nsmallest(k, zip(exact.tolist(), ids[left].tolist())))
    return found


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows with finite components that are not all zero."""
    values = F.col("embedding").cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = embeddings.select(F.col("vec_id").cast("long"), values.alias("vector"))
    return rows.filter(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    )


def nearest_neighbours(embeddings: DataFrame, query_every: int = 100, k: int = 10) -> DataFrame:
    """The k nearest rows of every row whose vec_id is divisible by ``query_every``.

    Result: query_id, rank from 1, vec_id and score, the Euclidean distance in double
    precision.  Rows that are null, zero or not finite take no part, and vectors of
    different lengths are no neighbours.  Rows that share a vec_id are rows of their own:
    each is a candidate, also for the others, and each query row has its k result rows.
    """
    vectors = usable_vectors(embeddings).withColumn("width", F.size("vector")).withColumn("row", F.monotonically_increasing_id())
    vectors = written(vectors, "neighbour-vectors")
    blocks = vectors.groupBy("width").agg(
        F.ceil(F.count("*") / CANDIDATE_BLOCK).cast("int").alias("blocks"),
        F.ceil(F.count_if(F.col("vec_id") % query_every == 0) / QUERY_BLOCK).cast("int").alias("query_blocks"),
    )
    placed = vectors.join(F.broadcast(blocks), "width").filter("query_blocks > 0")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("row"), F.col(n)).cast("int")
    columns = ["width", "block", "query_block", "is_query", "row", "vec_id", "vector"]
    candidates = placed.withColumn("block", own("blocks")).withColumn("query_block", every("query_blocks")).withColumn("is_query", F.lit(False))
    queries = (
        placed.filter(F.col("vec_id") % query_every == 0)
        .withColumn("query_block", own("query_blocks"))
        .withColumn("block", every("blocks"))
        .withColumn("is_query", F.lit(True))
    )

    def search(key: tuple, pair: pa.Table) -> pa.Table:
        matrix = pair["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, key[0].as_py())
        numbers, ids, is_query = (pair[c].to_numpy() for c in ("row", "vec_id", "is_query"))
        found = []
        if not is_query.all():
            others = numbers[~is_query], ids[~is_query], matrix[~is_query]
            wanted = np.flatnonzero(is_query)
            for at in range(0, len(wanted), QUERIES_AT_ONCE):
                some = wanted[at : at + QUERIES_AT_ONCE]
                for i, best in zip(some.tolist(), block_neighbours(numbers[some], matrix[some], *others, k)):
                    found += [(numbers[i], ids[i], other, distance) for distance, other in best]
        query_row, query_id, vec_id, score = zip(*found) if found else ([], [], [], [])
        whole = {"query_row": query_row, "query_id": query_id, "vec_id": vec_id}
        return pa.table({**{c: pa.array(v, pa.int64()) for c, v in whole.items()}, "score": pa.array(score, pa.float64())})

    pairs = candidates.select(columns).union(queries.select(columns)).groupBy("width", "block", "query_block")
    order = Window.partitionBy("query_row").orderBy("score", "vec_id")
    best = pairs.applyInArrow(search, PARTIAL).withColumn("rank", F.row_number().over(order))
    return best.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
