"""Repeated passages: planted copies are found and cut out, other texts stay as they are."""

import random

from buslake.llm.passages import drop_repeated_passages, repeated_passages


def corpus():
    """Made-up texts; every fifth holds one of three long passages at a random place."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefghijklmnoé") for _ in range(rng.randrange(2, 9)))
    shared = [" ".join(word() for _ in range(55)) for _ in range(3)]
    rows = []
    for i in range(200):
        words = [word() for _ in range(rng.randrange(5, 200))]
        at = rng.randrange(len(words))
        planted = shared[i // 5 % 3] if i % 5 == 0 else ""
        rows.append((i, " ".join(words[:at] + [planted] * bool(planted) + words[at:]), planted))
    return rows


def test_finds_planted_passages_only(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "q") for i, t, _ in rows], "doc_id long, text string, words string")
    got = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert sorted(got) == [i for i, _, p in rows if p and i > 10]
    for i, r in got.items():
        text, planted = rows[i][1:]
        at = text.index(planted)
        assert r.words >= 35 and r.kept_in[0] == i // 5 % 3 * 5
        assert at <= r.start and r.end <= at + len(planted) + 10
    cut = {r.doc_id: r.text for r in drop_repeated_passages(docs).collect()}
    assert all(cut[i] == (t[:got[i].start] + t[got[i].end:] if i in got else t) for i, t, _ in rows)


def test_odd_rows(spark):
    long = "x" * 3_000_000
    rows = [(1, None), (2, ""), (3, long), (4, "y" + long), (None, long), (5, "a b"), (5, "a b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert repeated_passages(docs, least_words=1).count() <= 1
    assert drop_repeated_passages(docs.limit(0)).collect() == []
