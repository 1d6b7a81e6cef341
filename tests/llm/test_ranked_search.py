"""Ranked search against scoring every document with plain Python."""

import math
import random
import re
from collections import Counter

import pytest

from buslake.llm import ranked_search
from buslake.llm.ranked_search import benchmark_matches, best_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def brute_force(docs, items, k=20):
    texts = [(i, words(t)) for i, t in docs]
    texts = [(i, w, Counter(w)) for i, w in texts if w]
    n, total = len(texts), sum(len(w) for _, w, _ in texts)
    df = Counter(t for _, _, c in texts for t in c)
    out = set()
    for item, text in items:
        scored = []
        for doc, w, held in texts:
            m = 75 + 25 * len(w) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * held[t] // (1000 * held[t] + 12 * m))
                        for t in words(text) if t in held)
            if score:
                scored.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)}
    return out


def answers(spark, docs, items, k=20):
    docs = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int")
    items = spark.createDataFrame([(i, t, 2) for i, t in items], "item_id long, text string, doc_id int")
    return {tuple(r) for r in best_documents(docs.repartition(3), items, k).collect()}


@pytest.mark.parametrize("postings", [200, 1 << 22])
def test_equals_brute_force(spark, monkeypatch, postings):
    """Made-up texts with frequent and rare words, copies, and texts of very different lengths."""
    monkeypatch.setattr(ranked_search, "POSTINGS", postings)
    rng = random.Random(postings)
    pool = [f"w{i}" for i in range(300)]
    text = lambda n: " ".join(pool[min(299, int(rng.paretovariate(0.7)))] for _ in range(n))
    docs = [(i, text(int(2 + rng.paretovariate(0.8)) % 900)) for i in range(500)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, "?!"), (2003, "Ação, AÇÃO ação"), (2004, "w1\x00w2")]
    items = [(i, text(rng.randrange(1, 60))) for i in range(40)] + [(100, docs[7][1]), (101, None), (102, "unknown"), (103, "ação w1 W1")]
    assert answers(spark, docs, items) == brute_force(docs, items)


def test_pair_bounds_skip_documents_without_changing_results(spark):
    docs = [(i, f"a b{i % 7} c{i}") for i in range(200)]
    assert answers(spark, docs, [(1, "a b1 b2 c150")], k=3) == brute_force(docs, [(1, "a b1 b2 c150")], k=3)


def test_odd_rows(spark):
    assert answers(spark, [], [(1, "a")]) == set()
    assert answers(spark, [(1, "a")], []) == set()
    # A row without a doc_id does not count; repeated rows are ranked one by one, repeated queries once.
    got = answers(spark, [(None, "a"), (5, "a"), (5, "a"), (6, "b b b")], [(1, "a"), (1, "a")])
    assert {(i, r, d) for i, r, d, _ in got} == {(1, 1, 5), (1, 2, 5)}


def test_passes_over_many_queries(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERIES", 4)
    docs, items = [(i, f"x{i} y{i % 3}") for i in range(30)], [(i, f"x{i} y1") for i in range(13)]
    assert answers(spark, docs, items) == brute_force(docs, items)


def test_whole_tables(spark, sf001):
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    want = brute_force([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    found = benchmark_matches(spark, sf001)
    assert {tuple(r) for r in found.collect()} == want
    assert dict(found.dtypes) == {"item_id": "bigint", "rank": "int", "doc_id": "bigint", "score": "bigint"}
