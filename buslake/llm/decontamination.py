"""Benchmark passages in training texts, found with spaced seeds.

A spaced seed is a fixed mask over consecutive words. It hashes the words
under its ones and ignores the others, so a replaced word does not hide a
passage. Seeds of benchmark items and training texts are joined; around every
hit the two word sequences are laid side by side and compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buslake.llm import bloom
from buslake.llm.staging import staged
from buslake.llm.tokens import BASE, WordHasher, grouped, hashed_words, mix, texts_of

# Every mask looks at six words; together they bridge any single replaced word of a passage of 12.
MASKS = ("111111", "11011011", "1011001101", "1100110011")
# Items of fewer words have one seed, made of all their words.
SHORT = ("1", "11", "111", "1111", "11111")
# One or two words stand in many texts by chance: they must be the whole text.
TELLING = 3
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())


def _seeds(id_column: str, masks: list[int], members=None):
    """Arrow map: (id, key, at, mask) of every seed; with ``members`` only those that may be in that filter.

    ``masks`` numbers the masks used, among ``MASKS`` followed by ``SHORT``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, table = WordHasher(PUNCTUATION), members and members.value
        for batch in batches:
            ids = batch.column(id_column).to_numpy()
            for lo, data, bounds in grouped(texts_of(batch.column("text"))):
                starts, _, words = hasher.scan(data)
                cuts = np.searchsorted(starts, bounds)
                doc = np.repeat(np.arange(len(bounds) - 1), np.diff(cuts))
                for number in masks:
                    mask = (MASKS + SHORT)[number]
                    n = len(words) - len(mask) + 1
                    if n < 1:
                        continue
                    key = np.full(n, number, dtype=np.uint64)
                    for j in np.flatnonzero(np.array(list(mask)) == "1"):
                        key = key * np.uint64(BASE) + words[j:j + n]
                    key = mix(key)
                    take = doc[:n] == doc[len(mask) - 1:]
                    if mask in SHORT and (members is None or len(mask) < TELLING):
                        take &= np.diff(cuts)[doc[:n]] == len(mask)
                    if table is not None:
                        take &= bloom.might_contain(table, key)
                    at = np.flatnonzero(take)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[lo + doc[at]]), pa.array(key[at].view(np.int64)), pa.array(at - cuts[doc[at]]),
                         pa.array(np.full(len(at), number))], names=[id_column, "key", "at", "mask"])
    return run


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, least_words: int = 12) -> DataFrame:
    """(doc_id, item_id, start, end, same): passages of ``docs`` (doc_id, text) that come from ``benchmark`` (item_id, text).

    ``start`` and ``end`` count words, the end exclusive; passages from one
    item do not overlap. ``same`` is how many
    of them are equal. An overlap has at least ``least_words`` equal words, or
    all words of a shorter item, and more than two equal words for each
    replaced one. Items of fewer than six words must be there word for word,
    those of one or two words as the whole text. Items without words are found
    nowhere. Rows without an id are left out. NULL texts are empty. Words are
    letters and digits; case and punctuation do not matter.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").alias("item")) \
        .filter("item_id is not null")
    known = staged(items.select("item_id", F.col("item").alias("text"))
                   .mapInArrow(_seeds("item_id", list(range(len(MASKS + SHORT)))), "item_id long, key long, at long, mask long"), "seeds")
    masks = [row.mask for row in known.select("mask").distinct().collect()]
    known = known.drop("mask")
    members = spark.sparkContext.broadcast(bloom.build(known, "key"))
    found = docs.mapInArrow(_seeds("doc_id", masks, members), "doc_id long, key long, at long, mask long")
    # A text is joined once to each item that it may hold, however many places are to be compared.
    sides = staged(found.join(known.withColumnRenamed("at", "item_at"), "key")
                   .groupBy("doc_id", "item_id").agg(F.collect_set(F.col("at") - F.col("item_at")).alias("shifts")), "hits")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(PUNCTUATION)
        for batch in batches:
            texts, own = texts_of(batch.column("text")), texts_of(batch.column("item"))
            rows, spans = [], []
            for (i, text), (_, item), shifts in zip(hashed_words(texts, hasher), hashed_words(own, hasher), batch.column("shifts").to_pylist()):
                found = overlaps(text, item, shifts, least_words)
                rows += [i] * len(found)
                spans += found
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(rows, pa.int64())) for c in ("doc_id", "item_id")),
                                              *(pa.array([span[k] for span in spans], pa.int64()) for k in range(3))],
                                             names=["doc_id", "item_id", "start", "end", "same"])

    return (docs.join(sides, "doc_id").join(items, "item_id").select("doc_id", "item_id", "shifts", "text", "item")
            .mapInArrow(compare, "doc_id long, item_id long, start long, end long, same long").distinct())


def overlaps(text: np.ndarray, item: np.ndarray, shifts: list[int], least: int) -> list[tuple[int, int, int]]:
    """The best overlaps of ``text`` with ``item`` moved by each of ``shifts``; of those that share words, the one with most equal words."""
    found, whole_until = [], -len(item)
    for shift in sorted(shifts):
        # Nothing that overlaps a whole copy of the item can be better, so repetitive texts need few comparisons.
        if shift < whole_until:
            continue
        best = best_overlap(text, item, shift, least)
        if best is not None:
            found.append(best)
            if best[2] == len(item):
                whole_until = best[1]
    taken, kept = np.zeros(len(text), bool), []
    for start, end, same in sorted(found, key=lambda x: (-x[2], x[0])):
        if not taken[start:end].any():
            taken[start:end] = True
            kept.append((start, end, same))
    return sorted(kept)


def best_overlap(text: np.ndarray, item: np.ndarray, shift: int, least: int) -> tuple[int, int, int] | None:
    """(start, end, equal words) of the best stretch of ``text`` along ``item`` moved by ``shift``.

    The best stretch has the highest sum of +1 for equal and -2 for replaced words.
    """
    low, high = max(0, shift), min(len(text), shift + len(item))
    equal = text[low:high] == item[low - shift:high - shift]
    total = np.concatenate([[0], np.cumsum(np.where(equal, 1, -2))])
    end = int((total - np.minimum.accumulate(total)).argmax())
    start = int(total[:end + 1].argmin())
    same = int(equal[start:end].sum())
    return (low + start, low + end, same) if same >= min(least, len(item)) else None


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = 12) -> DataFrame:
    """Remove the documents that hold a benchmark passage; all others stay unchanged."""
    held = staged(benchmark_overlaps(docs, benchmark, least_words).select("doc_id").distinct(), "contaminated")
    return docs.join(held, "doc_id", "left_anti").select(*docs.columns)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return benchmark_overlaps(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                              spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
