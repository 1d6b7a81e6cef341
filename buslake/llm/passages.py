"""Passages that repeat across documents, found by content-defined chunking.

A gear rolling hash over the last 16 bytes decides where chunks end, so the
same passage is cut at the same places wherever it stands, and an insertion
only changes the chunks it touches. Chunks are compared by digest. Neighbouring
chunks that are all known from other documents form a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from buslake.llm import bloom
from buslake.llm.staging import rewritten, staged
from buslake.llm.tokens import SPACES, grouped, span_hashes, texts_of

WINDOW = 16
# A chunk ends where the top bits of the rolling hash are zero: once in 16 bytes.
CUT_BITS = 4
SHORTEST, LONGEST = 8, 1024
GEAR = np.random.default_rng(13).integers(0, 1 << 32, 256, dtype=np.uint32)
SPACE = np.isin(np.arange(256), list(SPACES))


def chunk_ends(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Ascending cut positions in a buffer of texts, the bounds of the texts among them.

    The rolling hash h(i) = 2 h(i-1) + gear(byte i) is computed for all
    positions at once by doubling the window. A cut closer than ``SHORTEST``
    bytes to the candidate before it is dropped, and a stretch without cuts is
    cut every ``LONGEST`` bytes; both rules look only at nearby bytes.
    """
    h = GEAR[data]
    for width in (1, 2, 4, 8):
        h[width:] += h[:-width] << np.uint32(width)
    found = np.flatnonzero(h >> np.uint32(32 - CUT_BITS) == 0) + 1
    found = found[np.diff(found, prepend=-SHORTEST) >= SHORTEST]
    start = bounds[np.searchsorted(bounds, found, side="right") - 1]
    cuts = np.union1d(found[found - start >= WINDOW], bounds)
    gaps = np.diff(cuts)
    extra = [np.arange(cuts[i] + LONGEST, cuts[i + 1], LONGEST) for i in np.flatnonzero(gaps > LONGEST)]
    return np.union1d(cuts, np.concatenate(extra)) if extra else cuts


def _chunks(keep: np.ndarray | None):
    """Arrow map: (digest, doc_id, no, start, end, words) of the chunks whose digest may be in the filter ``keep``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = keep.value if keep is not None else None
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for lo, data, bounds in grouped(texts_of(batch.column("text"))):
                cuts = chunk_ends(data, bounds)
                digest = span_hashes(data, cuts).view(np.int64)
                doc = np.searchsorted(bounds, cuts[:-1], side="right") - 1
                first = np.searchsorted(cuts, bounds)
                take = np.ones(len(digest), bool) if table is None else bloom.might_contain(table, digest)
                columns = [digest, ids[lo + doc]]
                if table is not None:
                    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                    space = SPACE[data]
                    begins = np.concatenate([[0], np.cumsum(~space & np.concatenate([[True], space[:-1]]))])
                    base = points[bounds[doc]]
                    columns += [np.arange(len(doc)) - first[doc], points[cuts[:-1]] - base, points[cuts[1:]] - base,
                                begins[cuts[1:]] - begins[cuts[:-1]]]
                names = ["digest", "doc_id", "no", "start", "end", "words"][:len(columns)]
                yield pa.RecordBatch.from_arrays([pa.array(c[take]) for c in columns], names=names)
    return run


def repeated_passages(docs: DataFrame, least_words: int = 20) -> DataFrame:
    """(doc_id, start, end, words, kept_in): passages of ``docs`` (doc_id, text) that an earlier document has too.

    ``start`` and ``end`` are code points, the end exclusive. ``kept_in``
    lists the documents with the smallest ids that hold the passage's chunks;
    these keep it. The edges of a passage are known to about a chunk, so one
    of some ten words more than ``least_words`` is found for certain. NULL and
    empty texts have no passages. Rows without a doc_id are left out; rows
    that repeat a doc_id count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    seen = docs.mapInArrow(_chunks(None), "digest long, doc_id long")
    repeated = staged(seen.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                      .filter("first < last").select("digest", "first"), "repeated")
    table = docs.sparkSession.sparkContext.broadcast(bloom.build(repeated, "digest"))
    chunks = docs.mapInArrow(_chunks(table), "digest long, doc_id long, no long, start long, end long, words long")
    again = chunks.join(repeated, "digest").filter("first != doc_id")
    run = F.col("no") - F.dense_rank().over(Window.partitionBy("doc_id").orderBy("no"))
    return (again.withColumn("run", run).groupBy("doc_id", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"),
                 F.sort_array(F.collect_set("first")).alias("kept_in"))
            .filter(F.col("words") >= least_words).drop("run"))


def drop_repeated_passages(docs: DataFrame, least_words: int = 20) -> DataFrame:
    """Cut repeated passages out of all documents but the first that has them. For unique doc_ids."""
    spans = (repeated_passages(docs, least_words).groupBy("doc_id")
             .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))
    spans = staged(spans, "passages")
    # What stands before each passage, then what follows the last one.
    kept = F.expr("""concat(array_join(transform(spans, (s, i) -> substring(text,
                         cast(if(i = 0, 0, spans[i - 1].end) + 1 as int),
                         cast(s.start - if(i = 0, 0, spans[i - 1].end) as int))), ''),
                     substring(text, cast(spans[size(spans) - 1].end + 1 as int)))""")
    return rewritten(docs, spans, kept)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of all documents that other documents have too."""
    return repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
