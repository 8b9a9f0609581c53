import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from retailscope.llm.class_ngrams import exchange_classes, score_held_out


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x20\x09-\x0d]+", lowered) + ["<end>"]


def made_up_texts(n):
    """Two invented languages, each with nouns and verbs that alternate."""
    rng = random.Random(6)
    word = lambda kind: f"{kind}{min(int(rng.expovariate(0.05)), 300)}{kind[0] * 2}x"
    texts = []
    for i in range(n):
        kinds = rng.choice([("aba", "ebe"), ("Ölö", "ulu")])
        texts.append((i, " ".join(word(kinds[j % 2]) for j in range(rng.randint(1, 60)))))
    return texts


def test_base_score_and_held_out_gain(spark, monkeypatch):
    rows = made_up_texts(600) + [(1000, None), (1001, ""), (1002, "\x1c odd space \x00"), (None, "aba1aax"), (5, "repeated id"), (5, "repeated id")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4).selectExpr("*", "'?' AS word", "1 AS row")
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(t for i, text in rows if not held(i) for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    expected = []
    for i, text in rows:
        t = tokens(text)
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in t)
        expected.append((i is None, i or 0, held(i), len(t), sum(w in counts for w in t), total, round(base, 6)))
    out = score_held_out(df).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, *r[1:5], round(r.base_score, 6)) for r in out) == sorted(expected)
    gain = lambda rows: sum(r.score for r in rows) - sum(r.base_score for r in rows)
    assert gain([r for r in out if r.held_out]) > 0.1 * sum(r.n_tokens for r in out if r.held_out)
    assert score_held_out(df.limit(0)).count() == 0


def test_exchange_finds_alternating_classes():
    rng = np.random.default_rng(1)
    pairs = np.zeros((40, 40))
    for _ in range(4000):
        a, b = rng.integers(0, 20), 20 + rng.integers(0, 20)
        pairs[a, b] += 1
        pairs[b, rng.integers(0, 20)] += 1
    classes = exchange_classes(pairs, 4)
    assert not set(classes[:20]) & set(classes[20:])


def test_rare_words_meet_the_table(spark):
    from retailscope.llm.class_ngrams import score_texts

    df = spark.createDataFrame(made_up_texts(100), "doc_id long, text string")
    all_held, few_held = (
        sorted(map(tuple, score_texts(df, df, n_classes=4, moved_words=10, endings=20, held_words=n).select("doc_id", "n_known", "base_score").collect()))
        for n in (10_000, 10)
    )
    assert np.allclose(all_held, few_held)


def test_words_of_one_ending_get_classes_by_context(spark):
    from retailscope.llm.class_ngrams import score_texts

    rng = random.Random(4)
    texts = [(i, " ".join(f"{'nv'[j % 2]}{rng.randrange(200)}x" for j in range(40))) for i in range(500)]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    out = score_texts(df, df, n_classes=4, moved_words=10, endings=1).collect()
    gain = sum(r.score - r.base_score for r in out) / sum(r.n_tokens for r in out)
    assert gain > 0.6 * math.log10(2)  # nouns and verbs alternate, so knowing them halves the choice at each step
