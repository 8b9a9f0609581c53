"""Licence statements in documents, found by diagonal voting.

Every run of a few words of a document is hashed and joined with the same runs of
known statements.  A match says where the statement would have to start: its
diagonal.  Many matches on one diagonal are a copy of the statement, and matches
that go on at a neighbouring diagonal are the same copy with words added or left
out.  A span is reported once enough of the statement is covered.

Short phrases count only as a whole; of longer notices a part may be changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailscope.llm.phrases import words

#: Phrases that name a licence, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening sentences of common licence notices.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
    "public license as published by the free software foundation": "lgpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

PHRASE_RUN, NOTICE_RUN = 2, 4
DOCUMENT = ["doc_id", "text_key"]
_END = "end of text"


def _run_hash(array: Column | str, at: Column, size: int) -> Column:
    return F.xxhash64(F.lit(size), *(F.get(array, at + i) for i in range(size)))


def statement_runs(spark, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Word runs of the statements: one row per place, so bounded by the given texts."""
    rows = [(text, label, True, PHRASE_RUN) for text, label in phrases.items()]
    rows += [(text, label, False, NOTICE_RUN) for text, label in notices.items()]
    statements = spark.createDataFrame(rows, "statement string, label string, exact boolean, size int")
    ends = spark.createDataFrame([(_END, None, True, 0, 0, 1)], "statement string, label string, exact boolean, size int, place int, n_runs int")
    runs = (
        statements.withColumn("words", F.split("statement", " "))
        .withColumn("n_runs", F.size("words") - F.col("size") + 1)
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.col("n_runs") - 1)))
    )
    hashed = F.when(F.col("exact"), _run_hash("words", F.col("place"), PHRASE_RUN)).otherwise(_run_hash("words", F.col("place"), NOTICE_RUN))
    columns = ["statement", "label", "exact", "size", "place", "n_runs"]
    return runs.select(*columns, hashed.alias("run")).union(ends.select(*columns, F.xxhash64(F.lit(_END)).alias("run")))


def document_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, position, run) of every word run, and one row for each text's end."""
    split = documents.select("doc_id", F.xxhash64("text").alias("text_key"), words("text").alias("words"))
    entry = lambda position, run: F.struct(position.cast("int").alias("position"), run.alias("run"))
    runs = F.concat(
        F.transform("words", lambda _, i: entry(i, _run_hash("words", i, PHRASE_RUN))),
        F.transform("words", lambda _, i: entry(i, _run_hash("words", i, NOTICE_RUN))),
        F.array(entry(F.size("words"), F.xxhash64(F.lit(_END)))),
    )
    return split.select(*DOCUMENT, F.explode(runs).alias("r")).select(*DOCUMENT, "r.position", "r.run")


def find_spans(documents: DataFrame, phrases: dict[str, str], notices: dict[str, str], shift: int, coverage: float) -> DataFrame:
    """Verified spans (doc_id, text_key, statement, label, exact, start, end, covered, rows) in words.

    Each text's end is a span too, of the statement that only ends match; its
    ``rows`` is how often this row occurs in ``documents``.
    """
    statements = F.broadcast(statement_runs(documents.sparkSession, phrases, notices))
    diagonals = (
        document_runs(documents)
        .join(statements, "run")
        .withColumn("diagonal", F.col("position") - F.col("place"))
        .repartition(*DOCUMENT)
        .groupBy(*DOCUMENT, "statement", "label", "exact", "size", "n_runs", "diagonal")
        .agg(
            F.collect_set("place").alias("places"),
            F.min("position").alias("start"),
            F.max(F.col("position") + F.col("size")).alias("end"),
            F.count("*").alias("rows"),
        )
    )
    along = Window.partitionBy(*DOCUMENT, "statement").orderBy("diagonal")
    apart = F.col("exact") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > shift, F.lit(True))
    return (
        diagonals.withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy(*DOCUMENT, "statement", "label", "exact", "n_runs", "span")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n_places"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.max("rows").alias("rows"),
        )
        .withColumn("covered", F.col("n_places") / F.col("n_runs"))
        .filter(F.col("covered") >= F.when(F.col("exact"), 1.0).otherwise(coverage))
        .select(*DOCUMENT, "statement", "label", "exact", "start", "end", "covered", "rows")
    )


def scan_licences(
    documents: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    shift: int = 3,
    coverage: float = 0.6,
) -> DataFrame:
    """Licence statements per document: one result row per input row.

    ``n_base`` counts the places of whole phrases, first_word and last_word are the
    smallest and largest word number where one starts.  ``labels`` adds those of
    notices of which at least the share ``coverage`` is present; ``score`` is the
    largest share covered.  A null text has no words.
    """
    spans = find_spans(documents, phrases, notices, shift, coverage)
    is_end = F.col("statement") == _END
    phrase = F.col("exact") & ~is_end
    found = F.array_sort(F.collect_set("label"))
    return (
        spans.groupBy(*DOCUMENT)
        .agg(
            F.max(F.when(is_end, F.col("start"))).cast("long").alias("n_words"),
            F.max(F.when(is_end, F.col("rows"))).cast("int").alias("rows"),
            F.count(F.when(phrase, 1)).alias("n_base"),
            F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(phrase, F.col("start"))).cast("long").alias("last_word"),
            F.array_join(F.array_sort(F.collect_set(F.when(phrase, F.col("label")))), ",").alias("base_labels"),
            F.array_join(found, ",").alias("labels"),
            F.coalesce(F.max(F.when(~is_end, F.col("covered"))), F.lit(0.0)).alias("score"),
        )
        .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
        .drop("row", "rows", "text_key")
    )
