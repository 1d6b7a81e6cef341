"""Toxicity from document labels: held-out accuracy, sentence spans and odd rows."""

import random
import tracemalloc

import numpy as np

from buslake.llm import toxicity
from buslake.llm.tokens import WordHasher


def corpus(n=900):
    """Made-up texts in which one sentence of every third document holds an insult."""
    rng, rows = random.Random(3), []
    for i in range(n):
        parts = [" ".join(f"word{rng.randrange(60)}" for _ in range(8)) for _ in range(rng.randrange(1, 9))]
        if i % 3 == 0:
            parts[rng.randrange(len(parts))] += " " + rng.choice(["zounds", "varlet", "knaveish", "knavery"])
        rows.append((i, "é. " + ". ".join(parts) + ".", int(i % 3 == 0)))
    return rows


def test_learns_words_and_finds_the_sentence(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 600] + [(None, 1), (5, None)], "doc_id long, label int")
    model = toxicity.fit(docs, labels)
    got = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert len(got) == len(rows)
    wrong = [i for i, _, y in rows if i >= 600 and (got[i].score >= 0.7) != bool(y)]
    assert len(wrong) <= 3
    for i, text, y in rows:
        for s in got[i].offending:
            assert any(w in text[s.start:s.end] for w in ("zounds", "varlet", "knave"))
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and abs(kept.count() - 600) <= 6


def test_odd_rows_and_missing_classes(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "!!! ..."), (None, "a"), (4, "a " * 300000), (4, "b")],
                                 "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([(4, 1)], "doc_id long, label int"))
    got = toxicity.score(docs, model).collect()
    assert len(got) == 6 and all(0 <= r.score < 0.01 and not r.offending for r in got)
    assert toxicity.score(docs.limit(0), np.asarray(model)).collect() == []


def peak_mb(run):
    tracemalloc.start()
    run()
    peak = tracemalloc.get_traced_memory()[1] / 1e6
    tracemalloc.stop()
    return peak


def test_sentences_of_a_large_batch_take_bounded_memory():
    texts = [b"some short words of a made-up text. " * 60] * 2000
    assert peak_mb(lambda: [None for _ in toxicity.sentences(texts, WordHasher(toxicity.PUNCTUATION))]) < 30


def test_training_leaves_no_small_arrays_behind():
    """Sentences of 2, 0 and 1 features; only toxic documents have feature 5, and no toxic one has feature 2."""
    sizes = [np.array([2, 0, 1], np.int32) for _ in range(12)]
    features = [np.array([1, 5 if i < 6 else 2, 3], np.int32) for i in range(12)]
    weights = np.zeros(toxicity.WEIGHTS + 1, np.float32)
    weights[-1] = toxicity.BIAS
    got = toxicity.train(sizes, features, np.array([1] * 6 + [0] * 6), weights, 50)
    assert sizes == features == []
    assert got[5] > 1 > got[3] and got[2] == 0
