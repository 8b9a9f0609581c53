"""Scores of texts under a class-based bigram model.

Words are put into classes, and a text's probability is the product of class
transitions and of words given their class.  Exchange clustering finds the classes:
each word in turn moves to the class that raises the likelihood of the training
corpus most.  The most frequent words move alone, all others first together with the words
of the same ending.  Then each of those that is seen often enough gets the class that
the classes around it make likeliest, and only rare and unseen words keep their ending's.

Word counts stay in a table of the whole corpus.  Workers hold the counts of the most
frequent words, and the rest of a text's words meet the table in a join, where no
word is frequent enough to overload a task.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.llm.store import written

END = b""  # no token is empty, so this one ends each text
COUNTED_AT_ONCE = 400_000
WORDS_PER_ROW = 50


def tokens(text: str | None) -> list[bytes]:
    """The text's tokens between ASCII white space, A-Z in lower case, and the end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def count_tokens(documents: DataFrame) -> DataFrame:
    """(token, n) over all rows of ``documents``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())], ["token", "n"])
        for batch in batches:
            for text in batch["text"]:
                counts.update(tokens(text.as_py()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield rows()
                    counts.clear()
        yield rows()

    return documents.select("text").mapInArrow(count, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


def frequent_tokens(counts: DataFrame, most: int) -> DataFrame:
    """The tokens above some count, at most ``most`` of them.

    The limit is found from a histogram of counts in steps of 12 percent, whose size
    does not depend on the vocabulary's.
    """
    step = F.floor(F.log2("n") * 6)
    least, taken = None, 0
    for row in sorted(counts.groupBy(step.alias("step")).agg(F.min("n").alias("least"), F.count("*").alias("tokens")).collect(), reverse=True):
        taken += row["tokens"]
        if taken > most:
            break
        least = row["least"]
    return counts.filter(F.col("n") >= F.lit(least))


def ending_of(word: bytes, endings: int) -> int:
    """Group of words with the same last three bytes."""
    return zlib.crc32(word[-3:]) % endings


class Vocabulary(dict):
    """Number of each frequent word; other words get a negative number for their ending.

    ``words`` holds the frequent words with line feeds between them, which no token
    contains: jobs carry one piece of text, and each task makes its own dictionary.
    """

    def __init__(self, words: bytes | None, endings: int):
        super().__init__({} if words is None else {word: i for i, word in enumerate(words.split(b"\n"))})
        self.endings = endings

    def __missing__(self, word: bytes) -> int:
        return -1 - ending_of(word, self.endings)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def units_of(numbers: np.ndarray, units: np.ndarray) -> np.ndarray:
    """Clustering unit of each word number; ``units`` lists those of frequent words, then those of endings."""
    return units[numbers]  # endings are negative and so count from the back


def count_unit_pairs(documents: DataFrame, words: bytes | None, endings: int, units: np.ndarray, n: int) -> np.ndarray:
    """How often each of ``n`` units follows each other one; texts start after an end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(words, endings)
        total = np.zeros(n * n, dtype=np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                some = [END]
                for text in batch["text"][first : first + 1000].to_pylist():
                    some += tokens(text)
                row = units_of(vocabulary.numbers(some), units)
                pairs, times = np.unique(row[:-1] * n + row[1:], return_counts=True)
                total[pairs] += times
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(total[found])], ["pair", "n"])

    counted = documents.select("text").mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(n * n)
    matrix[counted["pair"].to_numpy()] = counted["n"].to_numpy()
    return matrix.reshape(n, n)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, n_classes: int, rounds: int = 8) -> np.ndarray:
    """Class of each unit, from the counts of unit pairs.

    Starts with the units dealt out by frequency and moves one at a time to the class
    with the largest likelihood, until a round moves none.
    """
    totals = pairs.sum(axis=1) + pairs.sum(axis=0)
    order = np.argsort(-totals, kind="stable")
    classes = np.empty(len(pairs), dtype=np.int64)
    classes[order] = np.arange(len(pairs)) % n_classes
    member = np.eye(n_classes)[classes]
    between = member.T @ pairs @ member
    after, before = pairs @ member, pairs.T @ member  # of each unit: following and preceding classes
    every = np.arange(n_classes)
    for _ in range(rounds):
        moved = 0
        for u in order[totals[order] > 0]:
            old, self_pairs = classes[u], pairs[u, u]
            out, into = after[u].copy(), before[u].copy()
            out[old] -= self_pairs
            into[old] -= self_pairs
            between[old] -= out
            between[:, old] -= into
            between[old, old] -= self_pairs
            rows, columns = between.sum(axis=1), between.sum(axis=0)
            gain = (_xlogx(between + out) - _xlogx(between)).sum(axis=1) + (_xlogx(between + into[:, None]) - _xlogx(between)).sum(axis=0)
            own = between[every, every]
            gain += _xlogx(own + out + into + self_pairs) - _xlogx(own + out) - _xlogx(own + into) + _xlogx(own)
            gain -= _xlogx(rows + out.sum() + self_pairs) - _xlogx(rows) + _xlogx(columns + into.sum() + self_pairs) - _xlogx(columns)
            new = int(gain.argmax())
            between[new] += out
            between[:, new] += into
            between[new, new] += self_pairs
            if new != old:
                classes[u] = new
                after[:, old] -= pairs[:, u]
                after[:, new] += pairs[:, u]
                before[:, old] -= pairs[u]
                before[:, new] += pairs[u]
                moved += 1
        if not moved:
            break
    return classes


def likeliest_classes(
    documents: DataFrame, words: bytes, endings: int, class_of: np.ndarray, between: np.ndarray, moved_words: int, least: int
) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the held words after the first ``moved_words`` that occur ``least`` times, and the likeliest class of each.

    ``between`` counts how often each class follows each other one.  Tasks exchange the
    counts of a few words as one row, so that rows stay few and small.
    """
    n_classes, n_words = len(between), len(class_of) - endings
    width = 2 * n_classes  # classes before a word, then those after it
    after = np.log((between + 1) / (between + 1).sum(axis=1, keepdims=True))
    fit = np.vstack([after, after.T])
    size = np.log(between.sum(axis=0) + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(words, endings)
        total = np.zeros(n_words * width, dtype=np.int32)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                some = [END]
                for text in batch["text"][first : first + 1000].to_pylist():
                    some += tokens(text)
                numbers = vocabulary.numbers(some)
                classes = class_of[numbers]
                at = np.flatnonzero(numbers[1:-1] >= moved_words) + 1
                cells = numbers[at] * width
                cells, times = np.unique(np.concatenate([cells + classes[at - 1], cells + n_classes + classes[at + 1]]), return_counts=True)
                total[cells] += times.astype(np.int32)
        found = np.flatnonzero(total)
        group, cell = np.divmod(found, WORDS_PER_ROW * width)
        groups, starts = np.unique(group, return_index=True)
        parts = [[part.astype(np.int32).tobytes() for part in np.split(x, starts[1:])] if len(groups) else [] for x in (cell, total[found])]
        yield pa.RecordBatch.from_arrays([pa.array(groups, pa.int32()), *(pa.array(x, pa.binary()) for x in parts)], ["words", "cells", "times"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for group, cells, times in zip(*(column.to_pylist() for column in batch.columns)):
                total = totals.setdefault(group, np.zeros(WORDS_PER_ROW * width, dtype=np.int64))
                total[np.frombuffer(cells, np.int32)] += np.frombuffer(times, np.int32)
        for group, total in totals.items():
            around = total.reshape(WORDS_PER_ROW, width)
            seen = around[:, :n_classes].sum(axis=1)
            best = (around @ fit - seen[:, None] * size).argmax(axis=1)
            enough = np.flatnonzero(seen >= least)
            yield pa.RecordBatch.from_arrays([pa.array(group * WORDS_PER_ROW + enough, pa.int32()), pa.array(best[enough], pa.int32())], ["word", "class"])

    counted = documents.select("text").mapInArrow(count, "words int, cells binary, times binary")
    chosen = counted.repartition("words").mapInArrow(choose, "word int, class int").toArrow()
    return chosen["word"].to_numpy(), chosen["class"].to_numpy()


def class_sizes(counts: DataFrame, words: bytes | None, endings: int, classes: np.ndarray, n_classes: int) -> np.ndarray:
    """Tokens plus distinct words of each class, over the whole count table."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(words, endings)
        total = np.zeros(n_classes)
        for batch in batches:
            of_word = units_of(vocabulary.numbers(batch["token"].to_pylist()), classes)
            total += np.bincount(of_word, batch["n"].to_numpy() + 1.0, minlength=n_classes)
        yield pa.RecordBatch.from_arrays([pa.array(range(n_classes), pa.int32()), pa.array(total)], ["class", "size"])

    sums = counts.mapInArrow(add, "class int, size double").groupBy("class").agg(F.sum("size").alias("size")).toPandas()
    sizes = np.zeros(n_classes)
    sizes[sums["class"]] = sums["size"]
    return sizes


def score_texts(
    documents: DataFrame,
    training: DataFrame,
    n_classes: int = 48,
    moved_words: int = 1000,
    endings: int = 250,
    held_words: int = 200_000,
    least_seen: int = 10,
) -> DataFrame:
    """log10 probability of every text under the class model and under plain word counts.

    Columns: those of ``documents`` other than text, then n_tokens, n_known (tokens
    seen in ``training``), train_tokens, base_score (word frequencies with one added to
    each count), score and perplexity (of the class model, per token).  One row per
    input row; a null text counts as empty and has the end as its only token.

    ``moved_words`` frequent words and ``endings`` groups of others are clustered into
    ``n_classes``; ``held_words`` counts are held by each worker, and those of them
    that occur ``least_seen`` times have a class of their own choice.
    """
    counts = written(count_tokens(training), "token-counts")
    n_train, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = frequent_tokens(counts, held_words).toArrow().sort_by([("n", "descending"), ("token", "ascending")])
    log_counts = np.append(np.log10(frequent["n"].to_numpy() + 1.0), np.zeros(endings))
    listed = frequent["token"].to_pylist()
    held = b"\n".join(listed) if listed else None
    alone = min(moved_words, len(listed))
    groups = alone + np.arange(endings)
    by_ending = np.array([ending_of(word, endings) for word in listed[alone:]], dtype=np.int64)
    units = np.concatenate([np.arange(alone), groups[by_ending], groups[::-1]])
    del frequent, listed
    pairs = count_unit_pairs(training, held, endings, units, alone + endings)
    classes = exchange_classes(pairs, n_classes)
    class_of = classes[units]
    member = np.eye(n_classes)[classes]
    between = member.T @ pairs @ member
    if alone < len(class_of) - endings:
        placed, best = likeliest_classes(training, held, endings, class_of, between, alone, least_seen)
        class_of[placed] = best
        between = count_unit_pairs(training, held, endings, class_of, n_classes)
    between += 1
    moves = np.log10(between / between.sum(axis=1, keepdims=True))
    in_class = -np.log10(class_sizes(counts, held, endings, class_of, n_classes) + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(held, endings)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            summaries, rare = [], []
            for text in batch["text"].to_pylist():
                words = tokens(text)
                numbers = vocabulary.numbers(words)
                path = class_of[numbers]
                steps = moves[np.append(path[-1], path[:-1]), path].sum() + in_class[path].sum()
                known = int((numbers >= 0).sum())
                summaries.append((row, len(words), known, float(log_counts[numbers].sum()), float(steps)))
                if known < len(words):
                    rare += [(row, word, n) for word, n in Counter(words[i] for i in np.flatnonzero(numbers < 0)).items()]
                row += 1
            a, b = (list(zip(*x)) if x else [[]] * w for x, w in ((summaries, 5), (rare, 3)))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.int64()]
            none = [None] * len(summaries)
            others = [None] * len(rare)
            parts = [[*a, none, none], [b[0], others, others, others, others, b[1], b[2]]]
            columns = [pa.concat_arrays([pa.array(x, t), pa.array(y, t)]) for x, y, t in zip(*parts, types)]
            kept = pa.array([*range(len(summaries)), *others], pa.int64())
            carried = [batch[c].take(kept) for c in names]
            yield pa.RecordBatch.from_arrays(carried + columns, names + ["row", "n_tokens", "known", "logs", "steps", "word", "times"])

    names = [f"carried_{i}" for i in range(len(documents.columns) - 1)]
    others = [c for c in documents.columns if c != "text"]
    renamed = documents.select(*(F.col(f"`{c}`").alias(n) for c, n in zip(others, names)), "text")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in renamed.schema if f.name != "text")
    parts = written(
        renamed.mapInArrow(score, f"{schema}, row long, n_tokens long, known long, logs double, steps double, word binary, times long"),
        "text-scores",
    )
    looked_up = (
        parts.filter("word IS NOT NULL")
        .select("row", F.col("word").alias("token"), "times")
        .join(counts, "token")
        .groupBy("row")
        .agg(F.sum("times").alias("found"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs"))
    )
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    score_column = logs + F.col("steps")
    return (
        parts.filter("n_tokens IS NOT NULL")
        .join(looked_up, "row", "left")
        .select(
            *(F.col(n).alias(c) for n, c in zip(names, others)),
            "n_tokens",
            (F.col("known") + F.coalesce("found", F.lit(0))).alias("n_known"),
            F.lit(int(n_train)).cast("long").alias("train_tokens"),
            (logs - F.col("n_tokens") * float(np.log10(n_train + n_distinct + 1))).alias("base_score"),
            score_column.alias("score"),
            F.pow(F.lit(10.0), -score_column / F.col("n_tokens")).alias("perplexity"),
        )
    )


def score_held_out(documents: DataFrame, folds: int = 7, held: int = 2) -> DataFrame:
    """Score all documents by a model of those outside one fold of doc_id, which ``held_out`` marks."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    marked = documents.select(F.col("doc_id").cast("long"), F.coalesce(fold == held, F.lit(False)).alias("held_out"), "text")
    return score_texts(marked, marked.filter("NOT held_out"))
