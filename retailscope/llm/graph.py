"""Connected components of a large graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.llm.store import written

#: A task joins so many edges at once.
EDGES_AT_ONCE = 1_000_000


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of the edges that is not the least of its component, and that least node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
    below = root != np.arange(len(nodes))
    return nodes[below], nodes[root[below]]


def _joined_locally(edges: DataFrame) -> DataFrame:
    """(a, b, moved) that connect the same nodes as ``edges``, with one edge per node and chunk of a task.

    ``moved`` tells whether it was true for any edge of the chunk.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held = [], 0
        for batch in batches:
            chunk.append(batch)
            held += batch.num_rows
            if held >= EDGES_AT_ONCE:
                yield stars(chunk)
                chunk, held = [], 0
        if held:
            yield stars(chunk)

    def stars(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, moved = (np.concatenate([batch[c].to_numpy(zero_copy_only=False) for batch in chunk]) for c in ("a", "b", "moved"))
        node, root = forest(a, b)
        return pa.RecordBatch.from_arrays([pa.array(node), pa.array(root), pa.array(np.full(len(node), moved.any()))], ["a", "b", "moved"])

    return edges.filter("a != b").select("a", "b", "moved").mapInArrow(join, "a long, b long, moved boolean")


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected ``edges(a, b)`` between different nodes; root is the component's least node.

    Repeated edges go first, and tasks replace the edges they hold by fewer ones.  Then
    each node hands all its neighbours to the least node it knows, until every node knows
    only its root.  The least nodes are stored before they meet the edges, so that a node
    with very many neighbours meets them in a join that Spark can split, and not in one group.
    """
    distinct = edges.filter("a != b").select("a", "b").distinct()
    edges = written(_joined_locally(distinct.withColumn("moved", F.lit(True))), "components")
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = written(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root")), "components")
        handed = both.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"), (F.col("root") != F.least("a", "b")).alias("moved"))
        edges = written(_joined_locally(handed), "components")
        if not edges.agg(F.max("moved")).first()[0]:
            return least.withColumnRenamed("a", "node")
