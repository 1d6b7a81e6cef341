"""Mixing text sources to target weights.

Each source's documents are dealt into blocks by a hash. The number of blocks
to take from each source (its quota) is exact. A splitting tree shares the
quotas out among the output shards: each node sends half of its draws to the
left, and a multivariate hypergeometric draw decides how many of each source
these are. Every shard ends up with a random but exact number of blocks, and
its blocks follow those of the shard before it in the source's permuted
order, so no two shards take the same draw. A shard's path through the tree
depends only on the seed, so each shard works out its own share.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from buslake.llm.staging import rewritten, staged

WORDS = r"[^\x20\x09-\x0D]+"
BLOCKS = 4096
# Weights of the sources in code point order, over and over; NULL comes last.
WEIGHTS = (5, 2, 1)


def target_sizes(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Split ``share`` times the total size by weight, with no source above ``most`` times its size.

    What a capped source cannot take is shared among the others by weight.
    """
    rest, weight = share * sum(sizes), float(sum(weights))
    targets = [0.0] * len(sizes)
    queue = [(most * s / w, i) for i, (s, w) in enumerate(zip(sizes, weights))]
    heapq.heapify(queue)
    while queue:
        level, i = heapq.heappop(queue)
        targets[i] = min(most * sizes[i], weights[i] * rest / weight)
        rest -= targets[i]
        weight -= weights[i]
    return targets


def mix_sources(docs: DataFrame, share: float = 1.5, most: float = 2.0, shards: int = 64, seed: int = 1,
                ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(draws, sources, sizes): what each output shard takes, and the sizes of sources and documents.

    ``draws`` has shard, position, doc_id, source, size and taken: the words of
    a document that the shard takes, in the order of ``position``. Documents
    drawn again in a later pass have a row for each pass. Per source, the taken
    words add up to its target, rounded; at most one document per pass is cut.
    ``sources`` has one row per source (source, source_size, target), which is
    all that passes through the driver. ``sizes`` has the doc_id, source and size
    of every row. NULL is a source of its own; NULL texts have no words. Rows that repeat a doc_id are drawn each for itself.
    """
    spark = docs.sparkSession
    block = F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.lit(BLOCKS)).cast("int")
    sized = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                               F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"))
                   .withColumn("block", block), "sizes")
    blocks = staged(sized.groupBy("source", "block").agg(F.sum("size").alias("words")), "blocks")
    totals = blocks.groupBy("source").agg(F.sum("words").alias("n")).collect()
    totals.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
    weights = [WEIGHTS[i % len(WEIGHTS)] for i in range(len(totals))]
    targets = target_sizes([r.n for r in totals], weights, share, most)
    sources = spark.createDataFrame([(i, r.source, r.n, t, round(t)) for i, (r, t) in enumerate(zip(totals, targets))],
                                    "source_no int, source string, source_size long, target double, goal long")

    # Blocks in permuted order; those before the goal is reached are taken, over as many passes as it takes.
    order = Window.partitionBy("source_no").orderBy("block")
    placed = (blocks.join(sources, blocks.source.eqNullSafe(sources.source))
              .select("source_no", "block", "words", "source_size", "goal",
                      (F.sum("words").over(order) - F.col("words")).alias("before"),
                      (F.row_number().over(order) - 1).alias("place"), F.count(F.lit(1)).over(
                          Window.partitionBy("source_no")).alias("n_blocks")))
    passes = F.sequence(F.lit(0), F.ceil(F.lit(most)).cast("int") - 1)
    drawn = (placed.withColumn("turn", F.explode(passes))
             .withColumn("room", F.col("goal") - F.col("turn") * F.col("source_size") - F.col("before"))
             .filter("room > 0 and words > 0").withColumn("draw", F.col("turn") * F.col("n_blocks") + F.col("place")))
    drawn = staged(drawn.withColumn("draw", F.row_number().over(Window.partitionBy("source_no").orderBy("draw")) - 1),
                   "drawn")
    quotas = {r.source_no: r.n for r in drawn.groupBy("source_no").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = [quotas.get(i, 0) for i in range(len(totals))]

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column("id").to_pylist():
                first, taken = shard_quota(counts, shards, shard, seed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(counts), shard)), pa.array(np.arange(len(counts), dtype=np.int32)),
                     pa.array(first), pa.array(first + taken)], names=["shard", "source_no", "low", "high"])

    shares_ = spark.range(shards).mapInArrow(shares, "shard long, source_no int, low long, high long")
    share_of = (shares_.filter("low < high").select("shard", "source_no", F.explode(F.expr("sequence(low, high - 1)"))
                                                    .alias("draw")))
    dealt = (drawn.join(share_of, ["source_no", "draw"])
             .join(sources.select("source_no", F.col("source").alias("name")), "source_no")
             .select("name", F.col("block").alias("of_block"), "turn", "room", "words", "shard"))
    rows = sized.join(dealt, sized.source.eqNullSafe(dealt.name) & (sized.block == dealt.of_block))
    # Only a source's last block is cut, so only its documents need an order within the block.
    whole = rows.filter("room >= words").withColumn("taken", F.col("size"))
    within = Window.partitionBy("name", "turn").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    cut = (rows.filter("room < words")
           .withColumn("so_far", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("taken", F.least("size", F.col("room") - F.col("so_far") + F.col("size"))).drop("so_far"))
    position = F.xxhash64("doc_id", "turn", "shard", F.lit(seed + 2))
    draws = (whole.unionByName(cut).filter("taken > 0")
             .select("shard", position.alias("position"), "doc_id", "source", "size", "taken"))
    return draws, sources.select("source", "source_size", "target"), sized.select("doc_id", "source", "size")


def shard_quota(counts: list[int], shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """(first draw, number of draws) of every source that one shard gets from the splitting tree."""
    counts, first = np.array(counts, dtype=np.int64), np.zeros(len(counts), dtype=np.int64)
    low, high = 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        total = int(counts.sum())
        part = total * (middle - low) // (high - low)
        rng = np.random.default_rng([seed, low, high])
        left = rng.multivariate_hypergeometric(counts, part, method="marginals") if total else counts
        if shard < middle:
            counts, high = left, middle
        else:
            counts, first, low = counts - left, first + left, middle
    return first, counts


def mixed_documents(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The mix as rows to train on: shard, position and the columns of ``docs``, the text cut to the words taken.

    Sort each shard by ``position`` to read it in shuffled order. For unique doc_ids.
    """
    draws, _, _ = mix_sources(docs, seed=seed)
    draws = staged(draws.select("shard", "position", "doc_id", F.col("taken").alias("words"),
                                (F.col("taken") < F.col("size")).alias("cut")), "draws")
    start = F.expr(r"regexp_extract(text, concat('^[\\x20\\x09-\\x0D]*+(?:[^\\x20\\x09-\\x0D]++[\\x20\\x09-\\x0D]*+){', words, '}+'), 0)")
    return rewritten(docs, draws, F.when(F.col("cut"), start).otherwise(F.col("text")), "inner", ("shard", "position"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target.

    ``shards`` lists the output shards that take them, each with its words; NULL if none does.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    draws, sources, sized = mix_sources(docs)
    taken = (draws.filter("doc_id is not null").groupBy("doc_id", "shard").agg(F.sum("taken").alias("words"))
             .groupBy("doc_id").agg(F.sum("words").alias("taken"), F.sort_array(F.collect_list(F.struct("shard", "words"))).alias("shards")))
    named = sources.withColumnRenamed("source", "name")
    return (sized.join(taken, "doc_id", "left").join(named, sized.source.eqNullSafe(named.name), "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "shards"))
