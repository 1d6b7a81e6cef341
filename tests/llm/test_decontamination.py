"""Benchmark passages with replaced words are found; other texts are left alone."""

import random

from buslake.llm.decontamination import benchmark_overlaps, drop_contaminated


def test_finds_passages_with_replaced_words(spark):
    # Made-up items and texts.
    rng = random.Random(2)
    word = lambda: f"t{rng.randrange(3000)}"
    items = [(k, " ".join(word() for _ in range(rng.choice([6, 14, 20, 60])))) for k in range(30)]
    rows, expected = [], set()
    for i in range(400):
        words = [word() for _ in range(rng.randrange(0, 120))]
        if i % 4 == 0:
            k = rng.randrange(30)
            passage = items[k][1].upper().split()
            for j in range(5, len(passage) - 5, 9):
                passage[j] = word()
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage
            expected.add((i, k))
        rows.append((i, ", ".join(words), None))
    rows += [(900, None, "x"), (901, "", "x"), (None, items[0][1], "x"), (902, "a " * 500000, "x")]
    expected.add((902, 78))
    docs = spark.createDataFrame(rows, "doc_id long, text string, item string")
    bench = spark.createDataFrame(items + [(77, None), (78, "a a a"), (None, "a " * 20)], "item_id long, text string")
    got = benchmark_overlaps(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected
    kept = drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 101
    assert benchmark_overlaps(docs.limit(0), bench).collect() == benchmark_overlaps(docs, bench.limit(0)).collect() == []


def test_short_items_must_be_there_word_for_word(spark):
    bench = spark.createDataFrame([(1, "Paris"), (2, "four"), (3, "What is two plus two?"), (4, "the sky is"), (5, "?!"), (6, "New York")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(1, "We saw Paris and New York"), (2, "paris."), (3, "Q: what is TWO plus two? A: four"), (4, "what is two plus one two"),
                                  (5, "the sky the sky is the sky is blue"), (6, "new york"), (7, "?!")], "doc_id long, text string")
    got = {tuple(r) for r in benchmark_overlaps(docs, bench).collect()}
    assert got == {(2, 1, 0, 1, 1), (3, 3, 1, 6, 5), (5, 4, 2, 5, 3), (5, 4, 5, 8, 3), (6, 6, 0, 2, 2)}


def test_repetitive_texts_give_each_passage_once(spark):
    """A text of one repeated word fits an item of that word at every place."""
    docs = spark.createDataFrame([(1, "a " * 200000)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a " * 20), (2, "a a a")], "item_id long, text string")
    got = benchmark_overlaps(docs, bench).collect()
    assert sorted((r.item_id, r.start) for r in got) == [(1, i) for i in range(0, 200000, 20)] + [(2, i) for i in range(0, 199998, 3)]
