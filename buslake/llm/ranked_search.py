"""Ranked lexical search: the best documents for each query text, found without scoring all of them.

The documents are indexed once for all query terms. Each shard of the index
then answers every query by MaxScore with pair bounds:

* A term's largest contribution in the shard bounds what it can add to any
  document. Two terms seldom peak in the same document, so for pairs of terms
  the largest joint contribution is stored as well. It is taken from the
  intersection of their lists and is tighter than the sum of two maxima.
* Terms that together cannot lift a document to the current k-th score are set
  aside. Documents that hold no other term are never looked at, and the rest
  are dropped as soon as their score so far plus the bound falls short.

The scores themselves are exact integers, so the result does not depend on how
documents are spread over shards.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from buslake.llm.staging import staged
from buslake.llm.tokens import WordHasher, grouped, texts_of

# Words are runs of ASCII letters, digits and anything beyond ASCII.
NO_WORD = bytes(b for b in range(128) if not chr(b).isalnum())
# Queries answered in one pass over the documents; more take further passes.
QUERIES = 4096
# Postings that a task holds at a time (12 bytes each, and as much again while it sorts them).
POSTINGS = 1 << 22


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``k`` highest-scoring documents of each query.

    ``docs`` holds doc_id and text, ``queries`` item_id and text; other columns
    are ignored. Only documents with a score above 0 are returned, equal scores
    by ascending doc_id. A query's repeated words count each time.

    NULL and empty texts hold no terms: as documents they are never found, as
    queries they find nothing. Rows without a doc_id are left out. A document
    listed twice is ranked twice; a query listed twice with the same text is
    answered once, with different texts once for each text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    queries = staged(queries.select("item_id", "text").distinct(), "queries")
    passes = max(1, -(-queries.count() // QUERIES))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    return reduce(DataFrame.unionByName, [_answers(docs, queries.filter(part == i), k) for i in range(passes)])


def _answers(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    rows, hasher = queries.toArrow(), WordHasher(NO_WORD)
    texts = [(t or "").encode() for t in rows.column("text").to_pylist()]
    words = [hasher.scan(np.frombuffer(t, np.uint8))[2] for t in texts]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]))
    # (term number, times it occurs) of each query
    terms = [np.unique(np.searchsorted(vocabulary, w), return_counts=True) for w in words]

    index = staged(docs.mapInArrow(_postings(vocabulary), "doc_id long, n long, terms array<int>, counts array<int>"), "index")
    size = index.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    held = Counter({r["term"]: r["df"] for r in index.select(F.explode("terms").alias("term")).groupBy("term")
                    .agg(F.count(F.lit(1)).alias("df")).toLocalIterator()})
    weights = np.array([math.floor(1000 * math.log((2 * size["docs"] + 2) / (2 * held[t] + 1))) for t in range(len(vocabulary))], np.int64)

    search = _search(terms, weights, size["docs"], size["words"], k)
    found = index.filter("size(terms) > 0").mapInArrow(search, "query int, doc_id long, score long")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    names = spark.createDataFrame(pa.table({"query": pa.array(range(len(texts)), pa.int32()), "item_id": rows.column("item_id")}))
    return ranked.join(names, "query").select("item_id", "rank", "doc_id", "score")


def _postings(vocabulary: np.ndarray):
    """Arrow map: the number of words of every document, and its query terms with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NO_WORD)
        for batch in batches:
            lengths, terms, counts, held = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
            for _, data, bounds in grouped(texts_of(batch.column("text"))):
                starts, _, hashes = hasher.scan(data)
                cuts = np.searchsorted(starts, bounds)
                lengths.append(np.diff(cuts))
                at = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
                known = vocabulary[at] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
                doc = np.repeat(np.arange(len(bounds) - 1), lengths[-1])
                pairs, times = np.unique(doc[known] * len(vocabulary) + at[known], return_counts=True)
                terms.append(pairs % max(len(vocabulary), 1))
                counts.append(times)
                held.append(np.bincount(pairs // max(len(vocabulary), 1), minlength=len(bounds) - 1))
            offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *held]))]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(x).astype(np.int32))) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate([np.zeros(0, np.int64), *lengths])), *lists],
                                             names=["doc_id", "n", "terms", "counts"])
    return run


def _search(queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, n_docs: int, n_words: int, k: int):
    """Arrow map: each query's ``k`` best documents of the shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]  # scores and doc_ids, best first
        for shard in _shards(batches):
            lists = TermLists(*shard, weights, n_docs, n_words)
            for i, (terms, times) in enumerate(queries):
                best[i] = lists.best(terms, times, k, *best[i])
        sizes = [len(ids) for _, ids in best]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(best), dtype=np.int32), sizes)),
                                          pa.array(np.concatenate([np.zeros(0, np.int64), *(ids for _, ids in best)])),
                                          pa.array(np.concatenate([np.zeros(0, np.int64), *(s for s, _ in best)]))],
                                         names=["query", "doc_id", "score"])
    return run


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """(doc_ids, lengths, document number, term and count of each posting), about ``POSTINGS`` at a time."""
    held, size = [], 0

    def joined() -> tuple[np.ndarray, ...]:
        table = pa.Table.from_batches(held).combine_chunks()
        terms, counts = (table.column(c).combine_chunks() for c in ("terms", "counts"))
        sizes = np.diff(terms.offsets.to_numpy())
        return (table.column("doc_id").to_numpy(), table.column("n").to_numpy(), np.repeat(np.arange(len(sizes)), sizes),
                terms.flatten().to_numpy(), counts.flatten().to_numpy())

    for batch in batches:
        held.append(batch)
        size += len(batch.column("terms").flatten())
        if size >= POSTINGS:
            yield joined()
            held, size = [], 0
    if size:
        yield joined()


class TermLists:
    """The documents of one shard by term, with the contribution of each, and the bounds that skip documents."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, doc: np.ndarray, term: np.ndarray, count: np.ndarray,
                 weights: np.ndarray, n_docs: int, n_words: int):
        damping = 75 + 25 * lengths * n_docs // n_words
        order = np.argsort(term, kind="stable")
        count = count[order].astype(np.int64)
        self.ids, self.doc = ids, doc[order]
        self.impact = weights[term[order]] * (1_000_000_000 * count // (1000 * count + 12 * damping[self.doc]))
        self.start = np.searchsorted(term[order], np.arange(len(weights) + 1))
        self.peak = np.zeros(len(weights), np.int64)
        np.maximum.at(self.peak, term[order], self.impact)
        self.joint: dict[tuple[int, int, int, int], int] = {}
        self.scores = np.zeros(len(ids), np.int64)

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.start[term], self.start[term + 1])
        return self.doc[part], self.impact[part]

    def pair_peak(self, a: int, times_a: int, b: int, times_b: int) -> int:
        """The most that two terms add to one document, from the intersection of their lists; kept for later queries."""
        key = (a, times_a, b, times_b)
        if key not in self.joint:
            (docs_a, impact_a), (docs_b, impact_b) = self.postings(a), self.postings(b)
            self.scores[docs_a] = impact_a
            shared = self.scores[docs_b]
            both = shared > 0
            top = (shared[both] * times_a + impact_b[both] * times_b).max(initial=0)
            self.scores[docs_a] = 0
            self.joint[key] = max(int(top), int(self.peak[a]) * times_a, int(self.peak[b]) * times_b)
        return self.joint[key]

    def best(self, terms: np.ndarray, times: np.ndarray, k: int, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of the given results and this shard's documents, scores descending, then ids ascending."""
        bound = self.peak[terms] * times
        order = np.argsort(bound, kind="stable")
        order = order[bound[order] > 0]
        terms, times, bound = terms[order], times[order], bound[order]
        if not len(terms):
            return scores, ids
        # reach[i]: the most that the i weakest terms add to one document.
        reach = np.zeros(len(terms) + 1, np.int64)
        for i in range(len(terms)):
            reach[i + 1] = reach[i] + bound[i] if i % 2 == 0 else \
                reach[i - 1] + self.pair_peak(int(terms[i - 1]), int(times[i - 1]), int(terms[i]), int(times[i]))
        floor = scores[k - 1] if len(scores) >= k else 1

        # Strong terms bring new documents as long as the weaker ones alone could reach the k-th score.
        at = len(terms)
        seen = np.zeros(0, np.int64)
        while at and reach[at] >= floor:
            at -= 1
            docs, impact = self.postings(terms[at])
            self.scores[docs] += impact * times[at]
            seen = np.union1d(seen, docs) if len(seen) else docs
            if len(seen) >= k:
                # What k documents have so far, they keep.
                floor = max(floor, np.partition(self.scores[seen], len(seen) - k)[len(seen) - k])
        # The others only complete documents that can still get there.
        while at:
            seen = seen[self.scores[seen] + reach[at] >= floor] if len(seen) else seen
            at -= 1
            docs, impact = self.postings(terms[at])
            self.scores[docs] += impact * times[at]
        seen = seen[self.scores[seen] >= floor]
        scores, ids = np.concatenate([scores, self.scores[seen]]), np.concatenate([ids, self.ids[seen]])
        for term in terms:
            self.scores[self.postings(term)[0]] = 0
        top = np.lexsort((ids, -scores))[:k]
        return scores[top], ids[top]


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents closest in wording to each benchmark item."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return best_documents(docs, items)
