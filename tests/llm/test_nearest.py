"""Top-k search against brute force."""

import numpy as np
import pytest

from buslake.llm import nearest


@pytest.mark.parametrize("block", [1 << 12, 40])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(nearest, "SHARD", 700)
    monkeypatch.setattr(nearest, "BLOCK", block)
    rng = np.random.default_rng(1)
    v = np.concatenate([rng.normal(size=(1500, 6)), np.repeat(rng.normal(size=(3, 6)), 200, axis=0)]).astype(np.float32)
    rows = [(i, x.tolist(), 1) for i, x in enumerate(v)]
    odd = [(9000, None, 1), (9001, [1.0, None], 1), (9002, [float("nan")] * 6, 1), (9003, [float("inf")] * 6, 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score int")
    ints = nearest.integer_vectors(df, "embedding")
    got = sorted(map(tuple, nearest.nearest(ints, ints.filter("vec_id % 9 = 0"), 5).collect()))
    n = np.floor(v.astype(np.float64) * 256).astype(np.int64)
    expected = []
    for q in range(0, len(n), 9):
        order = sorted((-int(s), i) for i, s in enumerate(n @ n[q]) if i != q)[:5]
        expected += [(q, r + 1, i, -s) for r, (s, i) in enumerate(order)]
    assert got == expected


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0, 3.0]), (2, [])], "vec_id long, embedding array<double>")
    v = nearest.integer_vectors(df, "embedding")
    got = [tuple(r) for r in nearest.nearest(v, v.filter("vec_id = 0"), 5).collect()]
    assert got == [(0, 1, 1, 2 * 256 ** 2), (0, 2, 2, 0)]
    assert nearest.nearest(v.limit(0), v.limit(0), 5).collect() == []


def test_large_components_are_exact(spark):
    rows = [(0, [5e9, 1.0]), (1, [3.0, 2.0]), (2, [-3.0, 4.0]), (3, [float(1 << 12), 1.0]), (4, [3.0, 2.0 + 1 / 256])]
    v = nearest.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "embedding")
    whole = {i: [int(x * 256 // 1) for x in e] for i, e in rows}
    got = {(r.query_id, r.vec_id): r.score for r in nearest.nearest(v, v, 4).collect()}
    assert got == {(a, b): sum(x * y for x, y in zip(whole[a], whole[b])) for a in whole for b in whole if a != b}


def test_scores_beyond_a_long_fail_clearly(spark):
    df = spark.createDataFrame([(0, [1e30]), (1, [1e30])], "vec_id long, embedding array<double>")
    v = nearest.integer_vectors(df, "embedding")
    with pytest.raises(Exception, match="does not fit"):
        nearest.nearest(v, v, 1).collect()
