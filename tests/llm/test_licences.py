import random

from retailscope.llm.licences import NOTICES, PHRASES, scan_licences
from tests.llm.brute import words


def expected(text):
    w = words(text)
    places = [(i, label) for p, label in PHRASES.items() for i in range(len(w)) if w[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in places]
    return len(w), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases_equal_a_word_by_word_search(spark):
    rng = random.Random(2)
    parts = "gnu general public license apache license cc by mit license MIT License, CC-BY free the é1".split() + list(PHRASES)
    rows = [(i, rng.choice([" ", "-", "\n"]).join(rng.choices(parts, k=rng.randint(0, 60)))) for i in range(300)]
    rows += [(400, None), (401, ""), (402, "mit license " * 3000), rows[3], (3, "cc by"), (None, "mit license")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'?' AS label", "1 AS start")
    out = scan_licences(df).collect()
    got = sorted((r.doc_id is None, r.doc_id or 0, repr(tuple(r[1:6]))) for r in out)
    assert got == sorted((d is None, d or 0, repr(expected(t))) for d, t in rows)
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) for r in out if r.base_labels)
    assert scan_licences(df.limit(0)).count() == 0


def test_edited_notices_are_found(spark):
    notice = next(n for n, label in NOTICES.items() if label == "bsd").split()
    edited = notice[:6] + ["or", "compiled"] + notice[6:12] + notice[13:]
    rows = [(1, " ".join(notice)), (2, "start " + " ".join(edited)), (3, " ".join(notice[:7])), (4, " ".join(sorted(notice)))]
    out = {r.doc_id: r for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [out[i].labels for i in (1, 2, 3, 4)] == ["bsd", "bsd", "", ""]
    assert out[1].score == 1 and 0.6 <= out[2].score < 1 and out[3].score == 0
    assert out[1].n_base == 0 and out[1].first_word is None
