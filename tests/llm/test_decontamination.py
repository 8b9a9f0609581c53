import hashlib
import random

import pytest

from retailscope.llm import decontamination
from retailscope.llm.decontamination import drop_contaminated, find_benchmark_text
from tests.llm.brute import words


def expected(text, items, window=10):
    w = words(text)
    hit, found = set(), set()
    for item_id, item in items:
        v = words(item)
        n = min(window, len(v))
        if n:
            windows = {tuple(v[i : i + n]) for i in range(len(v) - n + 1)}
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add("" if item_id is None else str(item_id))
    return len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("broadcast_rows", [200_000, 1])
def test_matches_equal_a_search_of_every_window(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(11)
    vocabulary = ["the", "of", "The", "ÉTÉ", "x1"] + [f"w{i}" for i in range(30)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, text(rng.randint(1, 40))) for i in range(30)]
    items += [(30, None), (31, ""), (None, text(15)), (9, text(20)), (32, "the the the the the the the the the the the the")]
    items.append(items[0])
    documents = [(i, text(rng.randint(0, 80)) + ", " + (rng.choice(items)[1] or "") + "." + text(3)) for i in range(120)]
    documents += [(200, None), (201, ""), (202, "the " * 400), (3, "another text"), documents[5], (None, items[1][1]), (None, None)]
    # edited copies: one word of a long item is replaced
    documents += [(300 + i, " ".join("new" if j == 12 else w for j, w in enumerate(t.split()))) for i, t in items[:9]]
    df = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "'?' AS item_id", "1 AS position", "2 AS term")
    out = find_benchmark_text(df, spark.createDataFrame(items, "item_id long, text string"))
    got = sorted((r.doc_id is None, r.doc_id or 0, *r[1:6]) for r in out.collect())
    assert got == sorted((d is None, d or 0, *expected(t, items)) for d, t in documents)

    kept = drop_contaminated(df, spark.createDataFrame(items, "item_id long, text string"))
    clean = [d for d, t in documents if not expected(t, items)[-1]]
    assert sorted(map(repr, (r.doc_id for r in kept.collect()))) == sorted(map(repr, clean)) and kept.columns == df.columns


def test_edited_copies_are_near_matches(spark):
    item = " ".join(f"w{i}" for i in range(12))
    near = item.replace("w5", "changed").replace("w9", "more words")
    documents = spark.createDataFrame([(1, near), (2, "w1 and later w8"), (3, item), (4, "w5 w9 " * 3)], "doc_id long, text string")
    out = {r.doc_id: r for r in find_benchmark_text(documents, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}
    assert (out[1].contaminated, out[1].n_near_items) == (False, 1)
    assert (out[2].contaminated, out[2].n_near_items) == (False, 0)
    assert (out[3].contaminated, out[3].n_near_items) == (True, 1)


def test_repeated_rows_and_terms_make_no_near_match(spark):
    item = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(12)))], "item_id long, text string")
    documents = spark.createDataFrame([(1, "w1 w2 and later"), (2, "w1 w1 w1 and w2")] * 3, "doc_id long, text string")
    assert [r.n_near_items for r in find_benchmark_text(documents, item).collect()] == [0] * 6


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert [r.n_hit for r in find_benchmark_text(documents, benchmark.limit(0)).collect()] == [0]
    assert find_benchmark_text(documents.limit(0), benchmark).count() == 0
