"""Near-duplicate vectors against comparing all pairs."""

import numpy as np
import pytest

from buslake.llm import similar_vectors as sv


def brute_force(rows, threshold=0.9):
    """vec_id -> (links, smallest reachable id) from all cosines."""
    good = [(i, np.array(v, float)) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    out = {i: (0, i) for i, _ in rows}
    if good:
        x = np.stack([v / np.linalg.norm(v) for _, v in good])
        linked = x @ x.T >= threshold
        np.fill_diagonal(linked, False)
        label = np.array([i for i, _ in good])
        while True:
            low = np.array([label[linked[k]].min(initial=label[k]) for k in range(len(label))])
            if (low == label).all():
                break
            label = low
        out |= {i: (int(n), int(c)) for (i, _), n, c in zip(good, linked.sum(axis=1), label)}
    return out


def found(spark, rows):
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, e array<float>, node string")
    out = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in sv.similar_vectors(df.repartition(3), "e").collect()}
    assert all(kept == (i == c) for i, (_, c, kept) in out.items())
    return {i: (n, c) for i, (n, c, _) in out.items()}


@pytest.mark.parametrize("block", [1024, 40])
def test_equals_all_pairs(spark, monkeypatch, block):
    """Random vectors with pairs, a chain, a large group of near copies and many exact copies."""
    monkeypatch.setattr(sv, "BLOCK", block)
    rng = np.random.default_rng(2)
    base = rng.standard_normal((1500, 32))
    near = lambda v, n, spread: v + spread * np.linalg.norm(v) * rng.standard_normal((n, 32)) / 32 ** 0.5
    chain = [base[0]]
    for _ in range(12):
        chain.append(near(chain[-1], 1, 0.35)[0])
    rows = np.concatenate([base, near(base[1], 300, 0.2), np.repeat(base[2:3], 200, axis=0), *(near(base[i], 1, 0.3) for i in range(3, 80)), chain])
    rows = rng.permutation(rows.astype(np.float32)).tolist()
    rows = [(i, v) for i, v in enumerate(rows)]
    got, want = found(spark, rows), brute_force(rows)
    same = sum(got[i] == want[i] for i in want)
    assert same >= 0.99 * len(want)
    assert sum(n for n, _ in got.values()) >= 0.99 * sum(n for n, _ in want.values())
    assert all(got[i][0] <= want[i][0] for i in want)


def test_odd_vectors(spark):
    rows = [(5, [1.0, 0.0]), (3, [2.0, 0.0]), (1, None), (2, [0.0, 0.0]), (4, [1.0, None]), (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]),
            (8, []), (9, [0.0, 1.0]), (10, [1e-30, 1e-30]), (11, [3e38, 3e38]), (12, [1.0])]
    assert found(spark, rows) == {**{i: (0, i) for i in (1, 2, 4, 6, 7, 8, 9)}, 5: (2, 3), 3: (2, 3), 12: (2, 3), 10: (1, 10), 11: (1, 10)}
    assert found(spark, []) == {}
