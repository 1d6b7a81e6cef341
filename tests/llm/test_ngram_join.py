"""The n-gram join against all pairs of a small corpus."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from buslake.llm.ngram_join import PART, _bundled, _parts, _shared_keys, drop_near_duplicates, near_duplicates, parity, prefix_keys


def brute_force(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").split(" ") if w]
        width = min(size, len(words))
        sets[i] = {tuple(words[k:k + width]) for k in range(len(words) - width + 1)} if words else set()
    label = {i: i for i in sets}
    ids = sorted(sets)
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                x, y = sets[a], sets[b]
                if a < b and x and y and 100 * len(x & y) >= percent * len(x | y) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return {i: (len(sets[i]), label[i]) for i in ids}


def corpus():
    """Made-up texts: copies, near copies of several strengths, and a line many texts share."""
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(400)}"
    shared = " ".join(word() for _ in range(30))
    rows = [(0, None), (1, ""), (2, "   "), (3, "one"), (4, "One"), (5, "one two"), (6, "é É"), (7, "é É"),
            (8, "x " * 5000), (9, "X " * 4990)]
    for family in range(12):
        base = [word() for _ in range(rng.choice([8, 30, 60, 150]))]
        for _ in range(rng.choice([1, 2, 5, 45])):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
                text[rng.randrange(len(text))] = word()
            rows.append((len(rows), " ".join(text)))
    rows += [(len(rows) + k, shared + " " + " ".join(word() for _ in range(rng.choice([2, 5, 40])))) for k in range(80)]
    return rows


def test_equals_all_pairs(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "other") for i, t in rows], "doc_id long, text string, component_id string")
    for size, percent in ((4, 85), (5, 80), (2, 60)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, size, percent).collect()}
        assert got == brute_force(rows, size, percent)


def test_keeps_one_of_each_group_and_all_columns(spark):
    rows = [(1, "a b c d e f", "x"), (2, "a b c d e f", "y"), (3, "", "z"), (4, None, None), (None, "a b c d e f", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == ["1", "3", "4", "None"]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@settings(max_examples=300, deadline=None)
@given(st.sets(st.integers(1, 90), min_size=1), st.sets(st.integers(1, 90)), st.sets(st.integers(1, 90)),
       st.sampled_from([51, 60, 80, 85, 99]))
def test_similar_sets_share_a_key(base, changed, frequent, percent):
    x, y = base, base ^ set(sorted(changed)[:len(base) // 4])
    if x == y or not y or 100 * len(x & y) < percent * len(x | y):
        return
    as_array = lambda s: np.array(sorted(s), dtype=np.uint64)
    (a, least_a), (b, least_b) = (prefix_keys(as_array(s), as_array(frequent), percent) for s in (x, y))
    assert np.intersect1d(a, b).size >= min(least_a, least_b) >= 1


@settings(max_examples=300, deadline=None)
@given(st.sets(st.integers(0, 2**64 - 1)), st.sets(st.integers(0, 2**64 - 1)))
def test_parity_bits_differ_at_most_as_often_as_the_sets(x, y):
    bits = [parity(np.array(sorted(s), dtype=np.uint64)) for s in (x, y)]
    assert sum(int(b).bit_count() for b in bits[0] ^ bits[1]) <= len(x ^ y)


def test_parity_bits_tell_near_misses_apart():
    rng = np.random.default_rng(1)
    for _ in range(20):
        both, x, y = np.split(rng.integers(0, 2**64, 410, dtype=np.uint64, endpoint=False), [290, 350])
        apart = sum(int(b).bit_count() for b in parity(np.concatenate([both, x])) ^ parity(np.concatenate([both, y])))
        assert 180 * apart > 20 * 700  # similarity 0.7, so not 0.8


def test_keys_of_the_same_documents_are_compared_once(spark):
    rows = [(key, rep) for key in range(50) for rep in (1, 2)] + [(60, 1), (60, 3), (61, 3)]
    found = _bundled(spark.createDataFrame(rows, "key long, rep long")).collect()
    assert sorted((r.rep, r.weight) for r in found) == [(1, 1), (1, 50), (2, 50), (3, 1)]


def test_index_keys_are_shuffled_once_and_not_stored(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (3, "g h i j k l"), (3, "g h i j k l"), (4, None)]
    shared = _shared_keys(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80)
    plan = shared._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "parquet" not in plan
    assert shared.columns == ["key", "doc_id", "least"]
    assert {r.doc_id for r in shared.collect()} == {1, 2}


def test_large_batches_are_worked_in_parts():
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(2 * PART + 5))})
    parts = list(_parts(iter([batch])))
    assert [p.num_rows for p in parts] == [PART, PART, 5]
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()
