"""Near-duplicate documents: an exact Jaccard self-join on word n-grams.

Two documents link when their sets of word shingles have a Jaccard similarity
of at least ``percent`` / 100. The join is exact; candidates come from
token-combination prefixes:

* Shingles are put in one global order, rare ones first. A similar pair always
  shares something within short prefixes of both sets. Somewhat longer
  prefixes make it share several keys, which rules out most documents that
  only have a passage in common.
* A rare shingle is an index key by itself. Frequent shingles are indexed as
  pairs only. A pair asks for two shared shingles, so the prefix is extended
  until as many pairs as needed lie in it. Frequent shingles are first divided
  into small groups, and pairs formed within a group, so a long document gets
  about as many keys as a plain prefix would give it.
* Every candidate is verified on the whole texts.

Large groups of copies never become all pairs. Equal sets are merged first.
Then some rounds compare each document with a few others of its keys, which
joins a group into one component however large it is. Only documents whose
components still differ after that are all compared with each other.

Before texts are compared, two filters drop pairs that are not similar. Every
shingle flips one of 1,024 bits of its document; two documents' bits differ in
at most as many places as their sets do. That says little about long documents,
whose bits are all mixed. For them one random bit is kept of the smallest hash
in each of 256 ranges. Similar documents mostly have the same smallest hashes,
and documents that only share a passage do not. ``MARGIN`` makes it less likely
that this drops a similar pair than that two different shingles hash alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from buslake.llm import bloom
from buslake.llm.staging import staged
from buslake.llm.tokens import BASE, WordHasher, hashed_words, mix, shingles, texts_of
from buslake.operators.network import connected_components

# A shingle in more documents than this is frequent.
FREQUENT = 16
# Size of the frequent-shingle table sent to the executors (8 bytes each). The most frequent
# ones enter it; a shingle left out is treated as rare, which changes cost but no result.
FREQUENT_TABLE = 1 << 20
# Rounds of comparing with few others, how many those are, and how many of the 64 bits of two
# sketches may differ for it. They only decide what is compared early, not what is found.
ROUNDS, PARTNERS, SKETCH_BITS = 1, 12, 16
# The parity bits of a document, 64 to a column, and the bits of its smallest hashes.
PARITY = [f"p{i}" for i in range(16)]
LOWEST = ["m0", "m1", "m2", "m3"]
MARKS = [*PARITY, *LOWEST]
# Documents or pairs that a Python worker holds at a time.
PART = 1024
# Sets from this size on are compared by their smallest hashes too, up to so many standard deviations from the expected difference.
LONG, MARGIN = 512, 8


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    ``size`` is the shingle length in words and ``percent`` the least Jaccard
    similarity, above 50. ``component_id`` is the smallest doc_id reachable by
    links. Shorter texts form one shingle of all their words. NULL, empty or
    blank texts have no shingles and link with nothing. Rows that repeat a
    doc_id count as one document when links are followed; a row without a
    doc_id has no component. Other columns are ignored.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be above 50 and at most 100")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profile = ["doc_id", "n_shingles", "d1", "d2", "sketch", *MARKS]
    sets = staged(docs.mapInArrow(_profiles(size, profile), ", ".join(f"{c} long" for c in profile)), "sets")
    full = sets.filter("n_shingles > 0 and doc_id is not null")
    # Equal sets: every document points to the smallest with the same set.
    same = ["n_shingles", "d1", "d2"]
    first = full.groupBy(*same).agg(F.min("doc_id").alias("rep"))
    reps = staged(full.join(first, same).select("doc_id", "rep", F.col("n_shingles").alias("n"), "sketch", *MARKS).distinct(), "reps")
    nodes = reps.select(F.col("rep").alias("node")).distinct()
    marks = reps.filter("doc_id = rep").select("rep", "n", *MARKS)

    hits = _bundled(staged(_shared_keys(docs, size, percent).join(reps.filter("doc_id = rep"), "doc_id")
                           .select("key", "rep", "n", "sketch", "least").distinct(), "hits"))
    links, parts = None, nodes.withColumn("component", F.col("node"))
    for number in range(ROUNDS):
        main, open_ = _split_keys(hits, parts)
        near = staged(_plausible(_few_partners(main, open_, number, percent), marks, percent), "near")
        found = staged(_verified(docs, near, size, percent), "links")
        links = found if links is None else links.unionByName(found)
        parts = staged(connected_components(nodes, links.select(F.col("a").alias("src"), F.col("b").alias("dst"))), "parts")

    main, open_ = _split_keys(hits, parts)
    open_ = staged(open_.drop("sketch").join(marks, ["rep", "n"]), "open")
    side = lambda x: [F.col(c).alias(f"{c}_{x}") for c in ("rep", "n", "least", "component", *MARKS)]
    across = (open_.join(main, "key").filter("component != main").select("key", "main", "weight", *side("x"))
              .join(open_.select("key", *side("y")), "key").filter("component_x != component_y")
              # Outside the main component a pair would meet twice at a key.
              .filter("component_y = main or rep_x < rep_y")
              .filter(_may_be_similar("x", "y", percent)))
    rest = (across.groupBy(F.least("rep_x", "rep_y").alias("a"), F.greatest("rep_x", "rep_y").alias("b"))
            .agg(F.sum("weight").alias("keys"),
                 F.min(F.least("least_x", "least_y")).alias("needed")).filter("keys >= needed").select("a", "b"))
    more = _verified(docs, staged(rest, "across"), size, percent)
    # What is known so far is one star for each component, which takes few rounds more.
    edges = (reps.join(parts, F.col("rep") == F.col("node")).select(F.col("component").alias("src"), F.col("doc_id").alias("dst"))
             .unionByName(more.select(F.col("a").alias("src"), F.col("b").alias("dst"))))
    found = connected_components(reps.select(F.col("doc_id").alias("node")).distinct(), edges)
    return (sets.join(found, sets.doc_id == found.node, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def _bundled(hits: DataFrame) -> DataFrame:
    """``hits`` with one key for all keys that the same documents have; ``weight`` is how many those are.

    Texts that share a long passage share all its keys, and would meet at each
    of them. Keys of a single document are left out.
    """
    members = hits.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("rep")).alias("m1"),
                                      F.bit_xor(F.xxhash64("rep", F.lit(1))).alias("m2"))
    bundles = (members.filter("size > 1").groupBy("size", "m1", "m2")
               .agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("weight")).select("key", "weight"))
    return staged(hits.join(bundles, "key"), "bundles")


def _split_keys(hits: DataFrame, parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(key, main) of the keys found in several components, with the commonest one, and all rows of such keys."""
    placed = staged(hits.join(parts, F.col("rep") == F.col("node")).drop("node"), "placed")
    split = (placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("key").agg(F.count(F.lit(1)).alias("parts"), F.max_by("component", F.struct("n", -F.col("component"))).alias("main"))
             .filter("parts > 1").select("key", "main"))
    main = staged(split, "split")
    return main, placed.join(main.select("key"), "key", "left_semi")


def _few_partners(main: DataFrame, open_: DataFrame, number: int, percent: int) -> DataFrame:
    """Pairs (a, b): documents outside a key's main component with one inside, at most ``PARTNERS`` for each document."""
    chance = F.xxhash64("rep", "key", F.lit(number))
    pivots = (open_.join(main, "key").filter("component = main").groupBy("key")
              .agg(F.max_by(F.struct("rep", "n", "sketch"), chance).alias("p")))
    pairs = (open_.join(main, "key").filter("component != main").join(pivots, "key")
             .filter(f"100 * least(n, p.n) >= {percent} * greatest(n, p.n) and bit_count(sketch ^ p.sketch) <= {SKETCH_BITS}")
             .select("rep", F.col("p.rep").alias("other"), F.expr("bit_count(sketch ^ p.sketch)").alias("apart")).distinct())
    nearest = Window.partitionBy("rep").orderBy("apart", F.xxhash64("rep", "other"))
    return (pairs.withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= PARTNERS)
            .select(F.least("rep", "other").alias("a"), F.greatest("rep", "other").alias("b")).distinct())


def _may_be_similar(a: str, b: str, percent: int) -> str:
    """False for pairs whose set sizes, parity bits or smallest hashes rule the similarity out."""
    apart = lambda bits: " + ".join(f"bit_count({p}_{a} ^ {p}_{b})" for p in bits)
    # A range's smallest hashes differ with a chance of 1 - percent / 100 at most, and then half of their bits do.
    chance = (100 - percent) / 200
    most = int(256 * chance + MARGIN * (256 * chance * (1 - chance)) ** 0.5) + 1
    return (f"100 * least(n_{a}, n_{b}) >= {percent} * greatest(n_{a}, n_{b})"
            f" and {100 + percent} * ({apart(PARITY)}) <= {100 - percent} * (n_{a} + n_{b})"
            f" and (least(n_{a}, n_{b}) < {LONG} or {apart(LOWEST)} <= {most})")


def _plausible(pairs: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that the bitmap filter leaves."""
    side = lambda x: marks.select(F.col("rep").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("n", *MARKS)))
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(_may_be_similar("a", "b", percent)).select("a", "b").distinct()


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest doc_id of every near-duplicate group, with all its columns.

    Rows without a doc_id stay.
    """
    found = near_duplicates(docs, size, percent)
    others = staged(found.filter("component_id != doc_id").select("doc_id").distinct(), "copies")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def parity(hashes: np.ndarray) -> np.ndarray:
    """The bits of the ``PARITY`` columns; every hash flips one bit."""
    size = 64 * len(PARITY)
    flips = np.bincount((hashes & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.uint64)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of ``PART`` rows, so that the hashes of a whole batch are never held at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, PART):
            yield batch.slice(at, PART)


def _profiles(size: int, names: list[str]):
    """Arrow map: set size, an order-free 128-bit digest, a sketch and the parity bits of every document's shingles.

    Bit i of the sketch is a random bit of the smallest hash in the i-th of 64 ranges.
    """
    edges, bits = np.arange(64, dtype=np.uint64) << np.uint64(58), np.arange(64, dtype=np.uint64)
    ranges = np.arange(256, dtype=np.uint64) << np.uint64(56)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in _parts(batches):
            rows = np.zeros((len(names) - 1, batch.num_rows), dtype=np.uint64)
            for i, words in hashed_words(texts_of(batch.column("text")), hasher):
                found = shingles(words, size)
                again = mix(found ^ np.uint64(BASE))
                rows[:3, i] = len(found), found.sum(), again.sum()
                rows[4:4 + len(PARITY), i] = parity(again)
                if len(found):
                    at = np.searchsorted(found, edges)
                    rows[3, i] = ((again[at % len(found)] & np.uint64(1)) << bits).sum()
                if len(found) >= LONG:
                    lowest = again[np.searchsorted(found, ranges) % len(found)] >> np.uint64(1) & np.uint64(1)
                    rows[4 + len(PARITY):, i] = np.packbits(lowest.astype(np.uint8)).view(np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(r.view(np.int64)) for r in rows)], names=names)
    return run


def _shared_keys(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(key, doc_id, least) of every index key that several documents have.

    Similar documents share at least the smaller ``least`` of the two.
    """
    spark = docs.sparkSession
    docs = docs.filter("doc_id is not null")
    # Prefixes reach to about the lowest (1 - t) of a set's hashes; twice that range is counted.
    reach = np.uint64(min(1.0, 2 * (100 - percent) / 100 + 0.01) * float(1 << 63)) * np.uint64(2)

    def low(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in _parts(batches):
            found = [np.zeros(0, np.uint64)]
            for _, words in hashed_words(texts_of(batch.column("text")), hasher):
                own = shingles(words, size)
                found.append(own[:np.searchsorted(own, reach)])
            values, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], names=["s", "c"])

    counted = docs.select("text").mapInArrow(low, "s long, c long").groupBy("s").agg(F.sum("c").alias("c"))
    top = counted.filter(F.col("c") > FREQUENT).orderBy(F.desc("c"), "s").limit(FREQUENT_TABLE).toArrow()
    frequent = spark.sparkContext.broadcast(np.sort(top.column("s").to_numpy().view(np.uint64)))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, table = WordHasher(), frequent.value
        for batch in _parts(batches):
            ids = batch.column("doc_id").to_numpy()
            found, counts, least = [np.zeros(0, np.uint64)], np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int32)
            for i, words in hashed_words(texts_of(batch.column("text")), hasher):
                own, least[i] = prefix_keys(shingles(words, size), table, percent)
                found.append(own)
                counts[i] = len(found[-1])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)),
                                              pa.array(np.repeat(ids, counts)), pa.array(np.repeat(least, counts))],
                                             names=["key", "doc_id", "least"])

    # Most keys have a single document. A window finds them in one shuffle of the keys, the largest table of the search.
    same = Window.partitionBy("key")
    return (docs.mapInArrow(keys, "key long, doc_id long, least int")
            .withColumn("first", F.min("doc_id").over(same)).withColumn("last", F.max("doc_id").over(same))
            .filter("first < last").select("key", "doc_id", "least"))


def prefix_keys(found: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """(keys, least) of one shingle set; similar sets share at least the smaller ``least`` of their keys.

    ``found`` is sorted and distinct, ``frequent`` sorted. Up to
    n - ceil(t n) shingles of a set may be missing in a similar one, so keys
    are taken until that many missing shingles cannot spoil them all. A
    twentieth of the set goes on top if there are rare shingles left.
    """
    n = len(found)
    if not n:
        return found, 0
    need = n - (percent * n + 99) // 100 + 1
    common = np.zeros(n, dtype=bool)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)
        common = frequent[at] == found
    rare = found[~common]
    if len(rare) >= need:
        keys = rare[:need + n // 20]
        return keys, len(keys) - need + 1
    # Partners may be in the next band of sizes, which has other groups.
    largest = n * 100 // percent
    return np.unique(np.concatenate([rare, *(_pairs(found[common], need - len(rare), band)
                                             for band in range(n.bit_length(), largest.bit_length() + 1))])), 1


def _pairs(common: np.ndarray, need: int, band: int) -> np.ndarray:
    """Pairs of frequent shingles within groups, for sets of up to 2**band shingles.

    Missing shingles have to number all but one of a group to spoil its pairs.
    """
    group = mix(common ^ np.uint64(band)) % np.uint64(max(1, (1 << band) // 8))
    order = np.lexsort((common, group))
    common, group = common[order], group[order]
    _, first, size = np.unique(group, return_index=True, return_counts=True)
    enough = np.searchsorted(np.cumsum(size - 1), need) + 1
    end = first[enough] if enough < len(first) else len(common)
    common, group = common[:end], group[:end]
    out = [np.zeros(0, np.uint64)]
    for step in range(1, int(size[:enough].max(initial=1))):
        together = group[step:] == group[:-step]
        out.append(mix(common[:-step][together] * np.uint64(BASE) + common[step:][together] + np.uint64(band)))
    return np.concatenate(out)


def _verified(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole texts reach the similarity."""
    spark = docs.sparkSession
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    members = spark.sparkContext.broadcast(bloom.build(ids.select(F.xxhash64("doc_id").alias("h")), "h"))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            may = bloom.might_contain(members.value, batch.column("h").to_numpy())
            yield batch.filter(pa.array(may)).select(["doc_id", "text"])

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in _parts(batches):
            sets = []
            for side in ("a", "b"):
                ids, column = batch.column(side).to_numpy(), texts_of(batch.column(f"text_{side}"))
                fresh = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))  # runs of one document are hashed once
                known = [shingles(w, size) for _, w in hashed_words([column[i] for i in fresh], hasher)]
                sets.append([known[k] for k in np.searchsorted(fresh, np.arange(len(ids)), side="right") - 1])
            keep = []
            for x, y in zip(*sets):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    texts = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("h")).filter("doc_id is not null") \
        .mapInArrow(candidates, "doc_id long, text string")
    a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b").mapInArrow(similar, "a long, b long").distinct()


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, similarity 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), size=4, percent=85)
