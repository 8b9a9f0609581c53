"""Classes of near-duplicate documents.

A text is the bag of its five-word runs, each weighing as much as it occurs often.
Two texts are linked if the weighted Jaccard similarity of their bags is 0.8 or more,
and linked texts share a class.  Steps:

1. Texts with equal bags become one node, so exact copies cost nothing further.
2. Dart signatures in bands bring similar nodes into common buckets.  Nodes that
   buckets connect form a group, found without listing pairs.
3. A group is cut into blocks twice, in two ways, and pairs are compared exactly
   inside each block.  Most links of a large group show here, and nodes that are in
   two blocks tie the classes of different blocks together.
4. Only nodes still in different classes of a group can add a link that matters.
   They are compared block by block, and blocks of one class never meet each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.llm.darts import band_hashes, dart_signature
from retailscope.llm.graph import components
from retailscope.llm.store import likely_among, written
from retailscope.llm.words import hash_spans, mix, shingle_hashes, text_bytes, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 60, 8
#: A block holds about so many nodes and elements.
BLOCK, BLOCK_ELEMENTS = 256, 4_000_000
_COLUMNS_AT_ONCE = 20_000


def text_shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes and their counts; a text without words has one, of all its characters."""
    words = word_hashes(text)
    if not len(words):
        data = text_bytes(text)
        return hash_spans(data, np.array([0]), np.array([len(data)])), np.ones(1, dtype=np.int64)
    return np.unique(shingle_hashes(words, SHINGLE_WORDS), return_counts=True)


def as_set(elements: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A set with one member per occurrence: its plain similarity to others is the bags' weighted one."""
    occurrence = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    members = mix(np.repeat(elements, counts) + occurrence.astype(np.uint64))
    return np.unique((members >> np.uint64(32)).astype(np.uint32))


def sign_documents(documents: DataFrame) -> DataFrame:
    """(row, doc_id, text_key, content, bands, shingles) per row; equal bags of shingles have equal content."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            contents, bands, shingles = [], [], []
            for text in batch["text"].to_pylist():
                elements, counts = text_shingles(text)
                signature = dart_signature(elements, counts.astype(np.float64), BANDS * BAND_ROWS)
                contents.append(hashlib.blake2b(elements.tobytes() + counts.tobytes(), digest_size=16).digest())
                bands.append(band_hashes(signature, BANDS).view(np.int64))
                shingles.append(as_set(elements, counts).tobytes())
            rows = pa.array(range(first, first + batch.num_rows), pa.int64())
            first += batch.num_rows
            made = [pa.array(contents, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(shingles, pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [rows, batch["doc_id"], batch["text_key"], *made], ["row", "doc_id", "text_key", "content", "bands", "shingles"]
            )

    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(sign, "row long, doc_id long, text_key long, content binary, bands array<long>, shingles binary")


def candidate_groups(signed: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, root) of the nodes that buckets connect with others.

    A bucket's rows find its least node in a join, which can split a large bucket.
    Nodes and leaders grow with the corpus, so they are never broadcast.
    """
    of_nodes = signed.join(nodes.hint("merge"), signed["row"] == nodes["node"], "left_semi")
    buckets = written(of_nodes.select(F.col("row").alias("node"), F.explode("bands").alias("bucket")), "near-duplicate-buckets")
    leaders = buckets.groupBy("bucket").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
    leaders = written(leaders.filter("leader != last").select("bucket", "leader"), "near-duplicate-leaders")
    shared = likely_among(buckets, "bucket", leaders, "bucket")
    return components(shared.join(leaders.hint("merge"), "bucket").select(F.col("node").alias("a"), F.col("leader").alias("b")))


def linked_pairs(sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Pairs of sorted sets at least so similar, as many as connect all that are linked."""
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    elements, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    column = (np.cumsum(shared) - 1)[inverse]
    keep = shared[inverse]
    column, row = column[keep], np.repeat(np.arange(len(sets)), sizes.astype(np.intp))[keep]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    for first in range(0, int(shared.sum()), _COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [first, first + _COLUMNS_AT_ONCE])
        has = np.zeros((len(sets), min(_COLUMNS_AT_ONCE, int(shared.sum()) - first)), dtype=np.float32)
        has[row[a:b], column[a:b] - first] = 1
        common += has @ has.T
    linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-6
    pairs, seen = [], np.zeros(len(sets), dtype=bool)
    for start in range(len(sets)):
        queue = [] if seen[start] else [start]
        seen[start] = True
        while queue:
            i = queue.pop()
            new = np.flatnonzero(linked[i] & ~seen)
            seen[new] = True
            queue += new.tolist()
            pairs += [(i, int(j)) for j in new]
    return pairs


def compare_blocks(signed: DataFrame, placed: DataFrame) -> DataFrame:
    """(a, b) links inside the blocks of ``placed(node, root, block)``, enough to connect what they link."""

    def compare(block: pa.Table) -> pa.Table:
        nodes = block["node"].to_pylist()
        pairs = linked_pairs([np.frombuffer(s, np.uint32) for s in block["shingles"].to_pylist()], SIMILARITY)
        return pa.table({k: pa.array([nodes[p[i]] for p in pairs], pa.int64()) for i, k in enumerate("ab")})

    sets = likely_among(signed, "row", placed, "node").join(placed.hint("merge"), signed["row"] == placed["node"])
    return sets.select("root", "block", "node", "shingles").groupBy("root", "block").applyInArrow(compare, "a long, b long")


def blocks_needed() -> Column:
    """Into how many blocks nodes go, by their number and their elements."""
    return F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("elements") / BLOCK_ELEMENTS)).cast("int")


def open_blocks(placed: DataFrame, classes: DataFrame) -> DataFrame:
    """(node, root, block) that bring together all nodes of a group which ``classes`` keeps apart.

    A class that fills half a block or more has blocks of its own; smaller ones share
    theirs.  A result block joins two of these, unless both hold the same single class.
    """
    known = classes.select("node", F.col("root").alias("class"))
    nodes = written(placed.join(known, "node", "left").withColumn("class", F.coalesce("class", "node")), "near-duplicate-open")
    sizes = nodes.groupBy("root", "class").agg((F.count("*") / BLOCK).alias("nodes"), (F.sum("elements") / BLOCK_ELEMENTS).alias("share"))
    large = F.greatest("nodes", "share") >= 0.5
    part = written(sizes.select("root", "class", F.when(large, F.col("class")).otherwise(-1).alias("part")), "near-duplicate-parts")
    parted = nodes.join(part, ["root", "class"])
    counts = written(parted.groupBy("root", "part").agg(blocks_needed().alias("parts")), "near-duplicate-parts")
    cells = counts.select("root", "part", "parts").withColumn("number", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cells = cells.select("root", F.struct("part", "number").alias("cell"))
    a, b = cells.withColumnRenamed("cell", "a"), cells.withColumnRenamed("cell", "b")
    apart = (F.col("a") <= F.col("b")) & ((F.col("a.part") != F.col("b.part")) | (F.col("a.part") == -1))
    meetings = a.join(b, "root").filter(apart)
    sides = meetings.select("root", F.xxhash64("a", "b").alias("block"), F.explode(F.array_distinct(F.array("a", "b"))).alias("cell"))
    number = F.pmod(F.xxhash64("node", F.lit("open")), F.col("parts")).cast("int").alias("number")
    located = parted.join(counts, ["root", "part"]).select("root", "node", F.struct("part", number).alias("cell"))
    return located.join(sides, ["root", "cell"]).select("node", "root", "block")


def verified_classes(signed: DataFrame, groups: DataFrame) -> DataFrame:
    """(node, root) of the nodes of ``groups(node, root, elements)`` that links which hold exactly connect with others."""
    blocks = written(groups.groupBy("root").agg(blocks_needed().alias("blocks")), "near-duplicate-blocks")
    placed = written(groups.join(blocks, "root"), "near-duplicate-groups")
    layout = F.explode(F.when(F.col("blocks") > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
    block = F.pmod(F.xxhash64("node", "layout"), F.col("blocks")) * 2 + F.col("layout")
    classes = components(compare_blocks(signed, placed.withColumn("layout", layout).select("node", "root", block.alias("block"))))
    divided = placed.filter("blocks > 1")
    if divided.isEmpty():
        return classes
    apart = written(open_blocks(divided, classes), "near-duplicate-open")
    links = written(compare_blocks(signed, apart), "near-duplicate-links")
    if links.isEmpty():
        return classes
    return components(links.union(classes.filter("node != root").select("node", "root")))


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_key, class_id, class_size and whether it represents its class.

    class_id is the smallest doc_id of the class.  A null text counts as empty; all
    texts without a single character are copies of each other.  Rows that repeat both
    doc_id and text are marked alike.
    """
    signed = written(sign_documents(documents), "near-duplicate-signatures")
    named = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")  # null ids come last
    nodes = written(
        signed.groupBy("content").agg(
            F.min("row").alias("node"), F.min(named).alias("first"), F.count("*").alias("rows"), F.max(F.octet_length("shingles") / 4).alias("elements")
        ),
        "near-duplicate-nodes",
    )
    groups = candidate_groups(signed, nodes).join(nodes.select("node", "elements"), "node")
    classes = verified_classes(signed, groups)
    rooted = written(nodes.join(classes, "node", "left").withColumn("root", F.coalesce("root", "node")), "near-duplicate-nodes")
    of_class = rooted.groupBy("root").agg(F.min("first").alias("first"), F.sum("rows").alias("class_size"))
    of_content = written(rooted.select("content", "root").join(written(of_class, "near-duplicate-classes"), "root"), "near-duplicate-nodes")
    return signed.select("doc_id", "text_key", "content").join(of_content, "content").select(
        "doc_id",
        "text_key",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        named.eqNullSafe(F.col("first")).alias("represents"),
    )


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that represent their class, each once."""
    of_class = near_duplicate_classes(documents).filter("represents")
    kept = of_class.select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")).distinct()
    key = "near_duplicate_text_key"
    keyed = documents.withColumn(key, F.xxhash64("text"))
    same = keyed["doc_id"].eqNullSafe(kept["kept_id"]) & (keyed[key] == kept["kept_key"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", key]).drop(key)
