import numpy as np

from retailscope.llm import nearest_neighbours as nn


def brute(rows, every, k):
    usable = [(i, np.array(v, float)) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    for row, (q, v) in enumerate(usable):
        if q % every == 0:
            near = sorted((float(np.sqrt(((w - v) ** 2).sum())), i) for n, (i, w) in enumerate(usable) if n != row and len(w) == len(v))
            for rank, (d, i) in enumerate(near[:k], 1):
                yield q, rank, i, d


def test_neighbours_equal_a_full_search(spark, monkeypatch):
    rng = np.random.default_rng(2)
    grid = rng.integers(-2, 3, (300, 4)).astype(np.float32)  # many ties
    wide = (rng.normal(size=(300, 70)) * 10.0 ** rng.integers(-3, 4, (300, 1))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate([*grid, *wide])]
    rows += [(1000, None), (1010, []), (1020, [0.0] * 4), (1030, [1.0, None, 2.0, 3.0]), (1040, [float("nan")] * 4), (1050, [float("inf")] * 4), (1060, [5.0])]
    rows += [rows[20], rows[31], (40, [1.5, 0.0, 0.0, 1.0]), (41, [1.0, 0.0, 0.5, 1.0])]  # repeated ids
    for sizes in ((4096, 16384, 128), (7, 50, 3)):
        for name, size in zip(("QUERY_BLOCK", "CANDIDATE_BLOCK", "QUERIES_AT_ONCE"), sizes):
            monkeypatch.setattr(nn, name, size)
        df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS block", "2 AS width")
        got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in nn.nearest_neighbours(df, 10, 10).collect())
        expected = sorted(brute(rows, 10, 10))
        assert [g[:3] for g in got] == [e[:3] for e in expected]
        assert np.allclose([g[3] for g in got], [e[3] for e in expected], rtol=1e-12)
    assert nn.nearest_neighbours(df.limit(0)).count() == 0


def test_bounds_hold():
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=(40, 1500)), rng.normal(size=(50, 1500))
    near, far = nn.distance_bounds(nn.quantise(a), nn.quantise(b))
    exact = np.linalg.norm(a[:, None] - b, axis=2)
    assert (near <= exact).all() and (exact <= far).all() and (far - near < 0.05 * exact).all()
