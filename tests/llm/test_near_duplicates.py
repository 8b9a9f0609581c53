import random
from collections import Counter

import numpy as np
import pytest

from retailscope.llm import near_duplicates
from retailscope.llm.darts import dart_signature
from retailscope.llm.graph import components
from retailscope.llm.near_duplicates import keep_one_of_each, linked_pairs, near_duplicate_classes
from retailscope.llm.words import mix
from tests.llm.brute import words


def roots(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_signatures_agree_as_often_as_weighted_sets():
    rng = np.random.default_rng(1)
    elements = mix(np.arange(1, 61, dtype=np.uint64))
    for scale in (0.3, 1, 4):
        a, b = rng.random((2, 60)) * scale * (rng.random((2, 60)) < 0.8) + 1e-9
        signatures = [dart_signature(elements[w > 1e-6], w[w > 1e-6], 4000) for w in (a, b)]
        similarity = np.minimum(a, b).sum() / np.maximum(a, b).sum()
        assert abs((signatures[0] == signatures[1]).mean() - similarity) < 0.035


def test_components_equal_union_find(spark):
    rng = random.Random(4)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)] + [(600, 600)]
    got = {r.node: r.root for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == roots([p for p in pairs if p[0] != p[1]], {n for p in pairs if p[0] != p[1] for n in p})


def test_components_of_paths_and_hubs_spread_over_tasks(spark):
    rng = random.Random(5)
    names = rng.sample(range(10**6), 700)
    pairs = list(zip(names[:300], names[1:301])) + [(names[400], n) for n in names[401:600]] + [(names[650], names[651])] * 40
    rng.shuffle(pairs)
    spread = spark.createDataFrame(pairs, "a long, b long").repartition(40)
    got = [(r.node, r.root) for r in components(spread).collect()]
    assert len(got) == len(dict(got))
    assert dict(got) == roots(pairs, {n for p in pairs for n in p})
    assert components(spread.filter("a < 0")).isEmpty()


def test_linked_pairs_connect_all_links():
    rng = np.random.default_rng(3)
    base = np.arange(50, dtype=np.uint32)
    sets = [np.unique(np.concatenate([base[rng.random(50) < 0.93], rng.integers(100, 10**6, 3).astype(np.uint32)])) for _ in range(60)]
    true = [(i, j) for i in range(60) for j in range(i) if len(np.intersect1d(sets[i], sets[j])) >= 0.8 * len(np.union1d(sets[i], sets[j]))]
    assert roots(linked_pairs(sets, 0.8), range(60)) == roots(true, range(60))


def documents(rng):
    """Made-up texts: groups of copies with random edits, exact copies and unrelated texts."""
    vocabulary = [f"w{i}" for i in range(500)]
    rows = []
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([4, 30, 150, 400]))
        for _ in range(rng.randint(1, 12)):
            copy = [rng.choice(vocabulary) if rng.random() < rng.choice([0, 0.01, 0.02]) else w for w in base]
            rows.append((len(rows), " ".join(copy)))
    line = " ".join(rng.choices(vocabulary, k=12)) + "\n"
    rows += [(len(rows) + i, line * n) for i, n in enumerate([10, 11, 12, 20, 24, 60])]
    return rows + [(900, None), (901, ""), (902, "?!"), (903, "?!"), (904, "..."), (3, rows[3][1]), (None, rows[3][1]), (None, "alone")]


@pytest.mark.parametrize("block", [256, 4])
def test_classes_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rows = documents(random.Random(8))
    sets = {}
    for i, (_, text) in enumerate(rows):
        w = words(text)
        sets[i] = Counter(tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))) if w else Counter([text or ""])
    pairs = [(i, j) for i in sets for j in range(i) if (sets[i] & sets[j]).total() >= 0.8 * (sets[i] | sets[j]).total()]
    root = roots(pairs, sets)
    smallest = {}
    for i, r in root.items():
        if rows[i][0] is not None:
            smallest[r] = min(smallest.get(r, 10**9), rows[i][0])
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'?' AS node", "1 AS root", "2 AS kept_key")
    got = near_duplicate_classes(df).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1] or -1)
    assert sorted(((r.doc_id, r.class_id) for r in got), key=key) == sorted(((rows[i][0], smallest.get(r)) for i, r in root.items()), key=key)
    kept = keep_one_of_each(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == sorted((r not in smallest, smallest.get(r, 0)) for r in set(root.values()))
    assert near_duplicate_classes(df.limit(0)).count() == 0


def test_a_large_group_of_copies_takes_work_in_proportion(spark, monkeypatch):
    """Copies of one text in one class: each node meets at most two blocks, however many there are."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    rng = random.Random(2)
    base = [f"w{i}" for i in range(300)]
    texts = [" ".join("new" if i == at else w for i, w in enumerate(base)) for at in rng.sample(range(300), 200)]
    placed = []
    compare = near_duplicates.compare_blocks
    monkeypatch.setattr(near_duplicates, "compare_blocks", lambda signed, at: placed.append(at.count()) or compare(signed, at))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.class_id, r.class_size) for r in near_duplicate_classes(df).collect()} == {(0, 200)}
    assert placed == [400, 0]


def test_only_candidates_are_shuffled_with_their_shingles(spark, monkeypatch):
    """Of many unrelated texts and one pair, the comparison's join gets little more than the pair."""
    rng = random.Random(6)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(500)], k=40)) for _ in range(300)]
    joined = []
    among = near_duplicates.likely_among

    def counted(df, column, keys, key):
        kept = among(df, column, keys, key)
        joined.append((column, kept.count()))
        return kept

    monkeypatch.setattr(near_duplicates, "likely_among", counted)
    df = spark.createDataFrame(list(enumerate([*texts, texts[0] + " more"])), "doc_id long, text string")
    assert {r.doc_id for r in near_duplicate_classes(df).filter("class_size > 1").collect()} == {0, 300}
    assert [n for column, n in joined if column == "row"] == [2]
