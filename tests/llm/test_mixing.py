"""Source mixing: exact targets, limits per document, disjoint shards and odd rows."""

from collections import Counter, defaultdict

import numpy as np

from buslake.llm.mixing import document_mix, mix_sources, mixed_documents, shard_quota, target_sizes


def test_targets_reshare_what_a_capped_source_cannot_take():
    assert target_sizes([100, 100], [1, 1], 1.5, 2) == [150, 150]
    # 10 stops at 20; the other two share 295 - 20 words five to one, as 5 and 1 weigh.
    got = target_sizes([10, 1000, 1000], [5, 5, 1], 0.15, 2)
    assert got[0] == 20 and np.allclose(got[1:], [(301.5 - 20) * 5 / 6, (301.5 - 20) / 6])
    assert target_sizes([], [], 1.5, 2) == [] and target_sizes([0, 4], [5, 2], 1.5, 2) == [0, 6]


def test_tree_gives_every_draw_to_one_shard():
    counts = [1000, 0, 7, 321]
    spans = defaultdict(list)
    for shard in range(9):
        first, taken = shard_quota(counts, 9, shard, 4)
        assert abs(taken.sum() - sum(counts) / 9) <= 4
        for s, (a, n) in enumerate(zip(first, taken)):
            spans[s] += range(a, a + n)
    assert [sorted(spans[s]) for s in range(4)] == [list(range(n)) for n in counts]


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 50), f"s{i % 4 if i % 3 else 0}", "x") for i in range(3000)]
    rows += [(5000, "one two three", None, "x"), (5001, None, None, "x"), (5002, "  ", "empty", "x"), (5003, "a " * 40000, "s1", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shard2 string")
    draws, sources, _ = mix_sources(docs)
    taken, by_source, size = Counter(), Counter(), {r[0]: len((r[1] or "").split()) for r in rows}
    first = sorted(map(tuple, draws.collect()), key=str)
    assert first == sorted(map(tuple, mix_sources(docs)[0].collect()), key=str)
    for _, _, doc, source, n, words in first:
        assert n == size[doc]
        taken[doc] += words
        by_source[source] += words
    assert all(words <= 2 * size[doc] for doc, words in taken.items())
    for r in sources.collect():
        assert by_source[r.source] == round(r.target)
    assert mix_sources(docs.limit(0))[0].collect() == []


def test_documents_are_cut_to_what_is_taken(spark):
    rows = [(i, f" a{i} b\n\nc  d ", "s", i) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, position2 long")
    mixed = mixed_documents(docs)
    assert mixed.columns == ["shard", "position", *docs.columns]
    assert sum(len(r.text.split()) for r in mixed.collect()) == 30


def test_report_lists_each_document_with_its_shards(spark, tmp_path):
    rows = [(i, "w " * (i % 9), "ab"[i % 2]) for i in range(400)] + [(900, None, None), (901, "x\u00a0y z", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in document_mix(spark, str(tmp_path)).collect()}
    sizes = {i: i % 9 for i in range(400)} | {900: 0, 901: 2}
    totals = Counter()
    for i, _, source in rows:
        totals[source] += sizes[i]
    # The sources a, b and NULL weigh 5, 2 and 1; a and NULL stop at twice their size.
    share = 1.5 * sum(totals.values())
    targets = {"a": 2 * totals["a"], None: 2 * totals[None]}
    targets["b"] = share - sum(targets.values())
    assert len(got) == len(rows)
    for i, _, source in rows:
        r = got[i]
        assert (r.size, r.source_size) == (sizes[i], totals[source]) and np.isclose(r.target, targets[source])
        assert r.taken == sum(s.words for s in r.shards or []) <= 2 * r.size
        assert len({s.shard for s in r.shards or []}) == len(r.shards or [])
    for source, target in targets.items():
        assert sum(got[i].taken for i, _, s in rows if s == source) == round(target)
