"""Toxicity by multiple-instance learning.

Only documents carry labels, but what makes a document toxic is usually one
sentence. Every sentence gets a probability from a linear model over its words
and word beginnings. A document is toxic if at least one of its sentences is
(noisy-or), and the model is trained through that combination. The sentence
scores then say where the offence is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buslake.llm.staging import staged
from buslake.llm.tokens import BASE, WordHasher, grouped, mix, texts_of

WEIGHTS = 1 << 20
# Word beginnings, in bytes, that are features beside the whole word.
STEMS = (4, 5)
ENDS = np.isin(np.arange(256), list(b".!?\n"))
# Everything in ASCII that is no letter or digit parts words.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())
# Documents with label 1 and with label 0 that a model is fitted on, at most so many of each.
SAMPLE = 6000
# Log-odds of a sentence without any telling word; low, as texts may have thousands of them.
BIAS = -10.0
# A feature needs the support of toxic documents: at least so many, whose gain outweighs PENALTY documents.
SUPPORT, PENALTY = 3, 0.3


def sentences(texts: list[bytes], hasher: WordHasher) -> Iterator[tuple]:
    """(first text, data, text bounds, feature pairs, feature sentence, sentence ends) of groups of texts."""
    for lo, data, bounds in grouped(texts):
        starts, ends, words = hasher.scan(data)
        found, stem = [words], np.zeros(len(words), dtype=np.uint64)
        letters = np.frombuffer(hasher.fold, dtype=np.uint8).astype(np.uint64)
        for j in range(max(STEMS)):
            at = np.minimum(starts + j, len(data) - 1)
            stem = stem * np.uint64(BASE) + np.where(starts + j < ends, letters[data[at]], np.uint64(0))
            if j + 1 in STEMS:
                found.append(mix(stem))
        features = np.stack(found) & np.uint64(WEIGHTS - 1)
        stops = np.flatnonzero(ENDS[data])
        yield lo, data, bounds, features.astype(np.int32), np.searchsorted(stops, starts), stops


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, rounds: int = 150) -> np.ndarray:
    """Weights of the sentence model, with the bias at the end.

    ``docs`` has doc_id and text, ``labels`` doc_id and label (0 or 1; other
    rows are left out). At most ``sample`` labelled documents of each class,
    chosen by a hash of their ids, are used. Without documents of both classes
    the weights are zero and every score is low.
    """
    order = F.xxhash64(F.col("doc_id").cast("long"), F.lit(3))
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int").alias("label"))
    known = known.filter("doc_id is not null").distinct()
    chosen = (known.filter("label = 1").orderBy(order).limit(sample)
              .unionByName(known.filter("label = 0").orderBy(order).limit(sample)))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(PUNCTUATION)
        for batch in batches:
            sizes, features = [], []
            for _, _, bounds, found, sentence, stops in sentences(texts_of(batch.column("text")), hasher):
                # A sentence's repeated words count once.
                cuts = np.searchsorted(sentence, np.searchsorted(stops, bounds - 1, side="right"))
                cuts[0] = 0
                packed = (sentence << 20) | found
                for a, b in zip(cuts[:-1], cuts[1:]):
                    pairs = np.unique(packed[:, a:b])
                    sizes.append(np.bincount((pairs >> 20) - (pairs[:1] >> 20)).astype(np.int32).tobytes())
                    features.append((pairs & (WEIGHTS - 1)).astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(sizes, pa.binary()),
                                              pa.array(features, pa.binary())], names=["doc_id", "label", "sizes", "features"])

    def model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = lambda value: np.frombuffer(value.as_buffer(), dtype=np.int32)
        rows = [(i.as_py(), y.as_py(), numbers(s), numbers(f)) for batch in batches for i, y, s, f in zip(*batch.columns)]
        rows.sort(key=lambda row: row[:2])  # reruns add up in the same order
        label, sizes, features = np.array([row[1] for row in rows]), [row[2] for row in rows], [row[3] for row in rows]
        del rows
        if len(set(label)) == 2:
            yield pa.RecordBatch.from_arrays([pa.array([train(sizes, features, label, weights, rounds).tobytes()], pa.binary())],
                                             names=["weights"])

    weights = np.zeros(WEIGHTS + 1, dtype=np.float32)
    weights[-1] = BIAS
    # The join sends no more than 2 * sample ids to the executors, and one task trains on that sample.
    rows = texts.join(F.broadcast(chosen), "doc_id").mapInArrow(features, "doc_id long, label int, sizes binary, features binary")
    fitted = rows.repartition(1).mapInArrow(model, "weights binary").collect()
    return np.frombuffer(fitted[0].weights, dtype=np.float32) if fitted else weights


def train(sizes: list[np.ndarray], features: list[np.ndarray], label: np.ndarray, weights: np.ndarray, rounds: int) -> np.ndarray:
    """Minimise the noisy-or log loss with adaptive gradient steps and an L1 penalty.

    ``features`` holds the features of each document, sentence by sentence,
    and ``sizes`` how many each of its sentences has. Both lists are emptied.
    """
    toxic, bias, n = label == 1, float(weights[-1]), len(features)
    parts = [len(s) for s in sizes]
    offset = np.cumsum([0, *parts])
    support = np.zeros(WEIGHTS, dtype=np.int32)
    for f, y in zip(features, toxic):
        if y:
            support[np.unique(f)] += 1
    used = np.flatnonzero(support >= SUPPORT)
    slot = np.full(WEIGHTS, -1, dtype=np.int32)
    slot[used] = np.arange(len(used))
    # Filled in place: thousands of small arrays would stay with the worker after training.
    sentence, feature = np.empty((2, sum(map(len, features))), dtype=np.int32)
    end = 0
    for s, f, o in zip(sizes, features, offset):
        known = slot[f]
        kept = known >= 0
        start, end = end, end + np.count_nonzero(kept)
        sentence[start:end] = np.repeat(np.arange(o, o + len(s)), s)[kept]
        feature[start:end] = known[kept]
    sentence, feature = sentence[:end], feature[:end]
    sizes.clear()
    features.clear()
    steps = [slice(lo, lo + (1 << 20)) for lo in range(0, len(sentence), 1 << 20)]  # bounds what a round holds
    doc = np.repeat(np.arange(n), parts)
    w, seen = np.zeros(len(used)), np.full(len(used), 1e-8)
    for _ in range(rounds):
        z = np.full(offset[-1], bias)
        for s in steps:
            z += np.bincount(sentence[s], w[feature[s]], offset[-1])
        total = np.bincount(doc, np.logaddexp(0, z), n)
        slope = np.where(toxic, -1 / np.expm1(np.clip(total, 1e-9, 50)), 1.0)
        step = slope[doc] / (1 + np.exp(-z)) / n
        gradient = np.zeros(len(used))
        for s in steps:
            gradient += np.bincount(feature[s], step[sentence[s]], len(used))
        seen += gradient ** 2
        rate = 0.5 / np.sqrt(seen)
        w -= rate * gradient
        w = np.sign(w) * np.maximum(np.abs(w) - rate * PENALTY / n, 0)
    weights[used] = w
    return weights


def score(docs: DataFrame, weights: np.ndarray, threshold: float = 0.7) -> DataFrame:
    """(doc_id, score, offending) for every row of ``docs`` (doc_id, text).

    ``score`` is the probability, from 0 to 1, that the document is toxic.
    ``offending`` lists the sentences whose own score reaches ``threshold`` as
    (start, end, score), in code points with the end exclusive. NULL and
    empty texts score 0. Repeated rows are scored each. Other columns are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, w = WordHasher(PUNCTUATION), shared.value
        for batch in batches:
            scores, spans = np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
            for lo, data, bounds, found, sentence, stops in sentences(texts_of(batch.column("text")), hasher):
                pairs = np.unique(((sentence << 20) | found).ravel())
                z = np.bincount(pairs >> 20, w[pairs & (WEIGHTS - 1)], len(stops)) + w[-1]
                z[np.bincount(sentence, minlength=len(stops)) == 0] = -np.inf
                doc = np.searchsorted(bounds, stops, side="right") - 1
                none = np.bincount(doc, np.logaddexp(0, z), len(bounds) - 1)
                scores[lo:lo + len(none)] = -np.expm1(-none)
                for s in np.flatnonzero(z >= np.log(threshold / (1 - threshold))):
                    start = max(stops[s - 1] + 1 if s else 0, bounds[doc[s]])
                    end = min(stops[s] + 1, bounds[doc[s] + 1] - 1)
                    before = np.count_nonzero((data[bounds[doc[s]]:start] & 0xC0) != 0x80)
                    length = np.count_nonzero((data[start:end] & 0xC0) != 0x80)
                    spans[lo + doc[s]].append({"start": before, "end": before + length,
                                               "score": float(1 / (1 + np.exp(-z[s])))})
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array(spans, kind)],
                                             names=["doc_id", "score", "offending"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, score double, offending array<struct<start: long, end: long, score: double>>")


def fold(column: str = "doc_id") -> F.Column:
    """Which third of the documents a doc_id belongs to (0, 1 or 2)."""
    return F.crc32(F.col(column).cast("string")) % 3


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Remove the documents that score ``threshold`` or more, with a model fitted on ``labels`` (doc_id, label)."""
    toxic = staged(score(docs, fit(docs, labels), threshold).filter(F.col("score") >= threshold)
                   .select("doc_id").filter("doc_id is not null").distinct(), "toxic")
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from labelled documents outside the held-out third."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    weights = fit(docs, labels.filter(fold() != 1))
    return (score(docs, weights)
            .select("doc_id", (fold() == 1).alias("held_out"), "score",
                    (F.col("score") >= 0.7).cast("int").alias("predicted"), "offending"))
