"""Benchmark texts found in a training corpus through a positional inverted index.

The index lists where each benchmark term stands in each document.  A lookup
starts from the rarest terms of a phrase: subtracting a term's place in the phrase
from its places in a document gives the places where the phrase could start, and
only starts that the rarest terms agree on are compared word by word.  Terms that
agree on a start only nearly point at edited copies.

All steps are joins and aggregates of Spark; no text leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.llm.phrases import words
from retailscope.llm.store import broadcast_if_small, written

DOCUMENT = ["doc_id", "text_key"]
MAX_BROADCAST_ROWS = 200_000
END = ""  # no word is empty, so this term marks where a document ends


def item_terms(benchmark: DataFrame, window: int) -> DataFrame:
    """Each item's terms with their places, and the length of the item's windows."""
    return (
        benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), words("text").alias("words"))
        .filter(F.size("words") > 0)
        .select(
            "item_id",
            F.xxhash64("words").alias("item_key"),
            F.least(F.size("words"), F.lit(window)).alias("window"),
            F.posexplode("words").alias("place", "word"),
        )
        .distinct()
        .withColumn("term", F.xxhash64("word"))
    )


def build_index(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (doc_id, text_key, position, term) of the given words in every document.

    Each document also has a posting of the end mark, whose position is the
    document's number of words.
    """
    vocabulary = terms.select("word").distinct().union(terms.sparkSession.createDataFrame([(END,)], "word string"))
    postings = documents.select(
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        F.posexplode(F.concat(words("text"), F.array(F.lit(END)))).alias("position", "word"),
    ).join(broadcast_if_small(vocabulary, MAX_BROADCAST_ROWS), "word")
    return written(postings.select(*DOCUMENT, "position", F.xxhash64("word").alias("term")), "benchmark-index")


def rarest_terms(items: DataFrame, index: DataFrame, rare: int) -> DataFrame:
    """The ``rare`` terms of each window that the corpus has least often."""
    frequency = index.groupBy("term").count()
    by_item = (
        items.join(frequency, "term", "left")
        .groupBy("item_id", "item_key", "window")
        .agg(F.array_sort(F.collect_list(F.struct("place", F.coalesce("count", F.lit(0)).alias("n"), "term"))).alias("terms"))
    )
    start = F.explode(F.sequence(F.lit(1), F.size("terms") - F.col("window") + 1)).alias("start")
    in_window = F.transform(
        F.slice("terms", F.col("start"), F.col("window")), lambda t: F.struct(t["n"].alias("n"), t["place"].alias("place"), t["term"].alias("term"))
    )
    return (
        by_item.select("*", start)
        .select("item_id", "item_key", "window", F.explode(F.slice(F.array_sort(in_window), 1, rare)).alias("t"))
        .select("item_id", "item_key", "window", "t.place", "t.term")
        .distinct()
    )


def aligned_places(index: DataFrame, rarest: DataFrame) -> DataFrame:
    """For each document and item, the starts its rare terms point at, with the terms' places in the item."""
    return (
        index.join(broadcast_if_small(rarest, MAX_BROADCAST_ROWS), "term")
        .select(*DOCUMENT, "item_id", "item_key", "window", (F.col("position") - F.col("place")).alias("start"), "place")
        .repartition(*DOCUMENT)
        .distinct()
    )


def enough_places(places: DataFrame, at: str, rare: int) -> DataFrame:
    """The documents, items and values of ``at`` on which enough different rare terms agree."""
    counted = places.groupBy(*DOCUMENT, "item_id", "item_key", "window", at).agg(F.count("*").alias("agreeing"))
    return counted.filter(F.col("agreeing") >= F.least("window", F.lit(rare)))


def exact_matches(index: DataFrame, items: DataFrame, places: DataFrame, rare: int) -> DataFrame:
    """(doc_id, text_key, item_id, position) of the words inside an occurring window."""
    likely = written(enough_places(places, "start", rare), "benchmark-starts")
    expected = likely.join(items.select("item_id", "item_key", "place", "term"), ["item_id", "item_key"]).select(
        *DOCUMENT, "item_id", "item_key", "window", "start", "term", (F.col("start") + F.col("place")).alias("position")
    )
    found = _join_documents(index, expected, ["position", "term"]).distinct()
    alignment = [*DOCUMENT, "item_id", "item_key", "start"]
    run = F.col("position") - F.row_number().over(Window.partitionBy(*alignment).orderBy("position"))
    return (
        found.withColumn("run", run)
        .withColumn("length", F.count("*").over(Window.partitionBy(*alignment, "run")))
        .filter("length >= window")
        .select(*DOCUMENT, "item_id", "position")
    )


def _join_documents(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Inner join on the document and ``on``; a null doc_id equals a null one."""
    same = left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_key"] == right["text_key"])
    for c in on:
        same &= left[c] == right[c]
    return left.join(right, same).select(right["*"])


def look_up(documents: DataFrame, benchmark: DataFrame, window: int, rare: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The index of ``documents``, the places that rare terms agree on, and the exact matches."""
    items = written(item_terms(benchmark, window), "benchmark-terms")
    index = build_index(documents, items)
    rarest = written(rarest_terms(items, index, rare), "benchmark-rare-terms")
    places = aligned_places(index, rarest)
    return index, places, exact_matches(index, items, places, rare)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10, rare: int = 3) -> DataFrame:
    """The rows of ``documents`` in which no window of a benchmark item occurs, unchanged."""
    *_, hits = look_up(documents, benchmark, window, rare)
    found = written(hits.select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key")).distinct(), "benchmark-documents")
    same = documents["doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(documents["text"]) == found["found_key"])
    return documents.join(found, same, "left_anti")


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, window: int = 10, rare: int = 3, slop: int = 4) -> DataFrame:
    """How much of each document repeats benchmark items.

    A window is ``window`` consecutive words of an item, or a whole shorter item.
    Result columns: doc_id, n_words, n_hit (words inside any occurring window),
    n_items (items with one), items_sha256 (of their ids, sorted as text and joined
    by commas), contaminated, and n_near_items: items of which ``rare`` rare terms
    stand within ``slop`` words of their places relative to each other.

    There is one row per input row.  A null text has no words, null item ids count
    as empty ones, and items without words match nothing.
    """
    index, places, hits = look_up(documents, benchmark, window, rare)
    stretches = F.explode(F.array(F.floor(F.col("start") / slop), F.floor(F.col("start") / slop) + 1))
    within = places.withColumn("stretch", stretches).drop("start").distinct()
    near = enough_places(within, "stretch", rare).select(*DOCUMENT, F.col("item_id").alias("near_item"))
    ends = index.filter(F.col("term") == F.xxhash64(F.lit(END))).select(*DOCUMENT, F.col("position").alias("n_words"))
    columns = [*DOCUMENT, "n_words", "position", "item_id", "near_item"]
    missing = {"n_words": "int", "position": "int", "item_id": "string", "near_item": "string"}
    parts = [
        df.select(*(F.col(c) if c in df.columns else F.lit(None).cast(missing[c]).alias(c) for c in columns))
        for df in (ends, hits, near)
    ]
    ids = F.array_sort(F.collect_set("item_id"))
    return (
        parts[0].union(parts[1]).union(parts[2])
        .groupBy(*DOCUMENT)
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.count("n_words").cast("int").alias("rows"),
            F.size(F.collect_set("position")).cast("long").alias("n_hit"),
            ids.alias("items"),
            F.size(F.collect_set("near_item")).cast("long").alias("n_near_items"),
        )
        .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("items").cast("long").alias("n_items"),
            F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
            "n_near_items",
        )
    )
