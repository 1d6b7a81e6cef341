"""Near-duplicate vectors by cosine: a neighbour graph refined by NN-descent.

Each vector keeps a short list of its nearest known neighbours. A neighbour's
neighbour is probably a neighbour too, so in every round the vectors that meet
in someone's list are compared with each other, and the lists improve. The
first lists come from vectors that lie on the same sides of random planes.

From the threshold on, all neighbours are equally good and a list keeps random
ones. A large group of copies thus stays connected, although no list can hold
it. A list that is full of such neighbours is saturated and says nothing about
how many there are: each group is therefore compared within itself, block by
block, and only the counts leave the task.

A sample of vectors is compared with all others. While too few of their links
lie within the groups found, lists are made longer and refined further.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from buslake.llm.staging import staged
from buslake.operators.network import connected_components

log = logging.getLogger(__name__)

# Neighbours in a list at first, and how many each shared list may suggest to a vector in a round.
NEIGHBOURS, SUGGESTED = 8, 4
# Rounds between two audits, audits at most, vectors audited, and the share of their links to be found.
ROUNDS, AUDITS, AUDITED, RECALL = 2, 4, 1024, 0.97
# Vectors compared at once.
BLOCK = 1024
# The lists work with half-precision vectors, whose cosine is off by less than this.
ROUGH = 0.005


def unit_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """(vec_id, v, side0, side1) of every vector that has a direction.

    ``v`` holds the vector at length 1 as doubles. Vectors that are NULL, zero,
    or hold a NULL or non-finite component are left out, as are rows without
    an id. ``side0`` and ``side1`` say on which sides of 63 random planes it lies.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows, sides = [], [], []
            for i, x in zip(batch.column("vec_id").to_pylist(), batch.column("v")):
                x = np.array(x.values.to_numpy(zero_copy_only=False) if x.is_valid else [], dtype=np.float64)
                largest = np.abs(x).max(initial=0)
                if 0 < largest < np.inf:
                    x = x / largest
                    x /= np.linalg.norm(x)
                    planes = np.random.default_rng(7).standard_normal((126, len(x))) if not rows or len(x) != len(rows[-1]) else planes
                    ids.append(i)
                    rows.append(x)
                    sides.append(np.packbits(planes @ x > 0, bitorder="little").tobytes().ljust(16, b"\0"))
            bits = np.frombuffer(b"".join(sides), np.uint64).reshape(-1, 2) >> np.uint64(1)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([x.tobytes() for x in rows], pa.binary()),
                                              *(pa.array(bits[:, k].astype(np.int64)) for k in (0, 1))], names=["vec_id", "v", "side0", "side1"])

    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(column).cast("array<double>").alias("v"))
    return given.filter("vec_id is not null").mapInArrow(run, "vec_id long, v binary, side0 long, side1 long")


def stacked(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    """Binary vectors as rows of a matrix; shorter ones end in zeros."""
    rows = [np.frombuffer(v, kind) for v in column.to_pylist()]
    out = np.zeros((len(rows), max((len(r) for r in rows), default=0)))
    for i, r in enumerate(rows):
        out[i, :len(r)] = r
    return out


def _suggestions(ids: np.ndarray, near: np.ndarray, keep: int, threshold: float, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
    """For each of the vectors, the ``keep`` best others by cosine; beyond the threshold chance decides."""
    keep = min(keep, len(ids) - 1)
    rank = np.minimum(near, threshold) + rng.random(near.shape) * 1e-6
    np.fill_diagonal(rank, -2)
    best = np.argpartition(-rank, keep - 1, axis=1)[:, :keep] if keep else np.zeros((len(ids), 0), int)
    return np.repeat(ids, keep), ids[best].ravel(), np.take_along_axis(near, best, axis=1).ravel()


def _edges(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    a, b, near = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    return pa.RecordBatch.from_arrays([pa.array(a.astype(np.int64)), pa.array(b.astype(np.int64)), pa.array(near.astype(np.float32))], names=["a", "b", "near"])


EDGES = "a long, b long, near float"


def first_lists(nodes: DataFrame, side: str, threshold: float) -> DataFrame:
    """(a, b, near): neighbours among the vectors next to each other in the order of ``side``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(1)
        for batch in batches:
            ids, rows, parts = batch.column("node").to_numpy(), stacked(batch.column("rough"), np.float16), []
            for lo in range(0, len(ids), BLOCK // 2):
                part = rows[lo:lo + BLOCK // 2]
                parts.append(_suggestions(ids[lo:lo + BLOCK // 2], part @ part.T, NEIGHBOURS, threshold, rng))
            yield _edges(parts)
    return nodes.select("node", "rough", side).orderBy(side, "node").drop(side).mapInArrow(run, EDGES)


def refined(nodes: DataFrame, lists: DataFrame, size: int, threshold: float, number: int) -> DataFrame:
    """The lists after everyone who meets in one of them was compared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng, held = np.random.default_rng(number), None
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            hubs = table.column("hub").to_numpy()
            last = int(np.searchsorted(hubs, hubs[-1])) if len(hubs) else 0
            held = pa.RecordBatch.from_arrays([c.combine_chunks() for c in table.slice(last).columns], names=table.column_names)
            if last:
                yield compared(table.slice(0, last), rng)
        if held is not None and held.num_rows:
            yield compared(pa.Table.from_batches([held]), rng)

    def compared(table: pa.Table, rng: np.random.Generator) -> pa.RecordBatch:
        hubs, ids = table.column("hub").to_numpy(), table.column("member").to_numpy()
        rows = stacked(table.column("rough").combine_chunks(), np.float16).astype(np.float32)
        cuts = np.flatnonzero(np.diff(hubs, prepend=hubs[0] - 1, append=hubs[-1] + 1))
        return _edges([_suggestions(ids[lo:hi], rows[lo:hi] @ rows[lo:hi].T, SUGGESTED, threshold, rng) for lo, hi in zip(cuts, cuts[1:])])

    chance = F.xxhash64("a", "b", F.lit(number))
    back = (lists.withColumn("place", F.row_number().over(Window.partitionBy("b").orderBy(chance))).filter(F.col("place") <= size)
            .select(F.col("b").alias("hub"), F.col("a").alias("member")))
    meeting = (lists.select(F.col("a").alias("hub"), F.col("b").alias("member")).unionByName(back).distinct()
               .unionByName(nodes.select(F.col("node").alias("hub"), F.col("node").alias("member"))))
    found = (meeting.join(nodes.select(F.col("node").alias("member"), "rough"), "member")
             .repartition("hub").sortWithinPartitions("hub").select("hub", "member", "rough").mapInArrow(run, EDGES))
    return shortened(lists.unionByName(found), size, threshold, number)


def shortened(edges: DataFrame, size: int, threshold: float, number: int) -> DataFrame:
    """The ``size`` best neighbours of each vector; beyond the threshold chance decides."""
    best = Window.partitionBy("a").orderBy(F.desc(F.least("near", F.lit(threshold).cast("float"))), F.xxhash64("b", F.lit(number)))
    return (edges.repartition("a").groupBy("a", "b").agg(F.max("near").alias("near"))
            .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= size).select("a", "b", "near"))


def linked_pairs(nodes: DataFrame, lists: DataFrame, threshold: float) -> DataFrame:
    """(src, dst): the listed neighbours whose exact cosine reaches the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = stacked(batch.column("v")), stacked(batch.column("w"))
            width = min(x.shape[1], y.shape[1])
            near = np.einsum("ij,ij->i", x[:, :width], y[:, :width])
            yield batch.select(["src", "dst"]).filter(pa.array(near >= threshold))

    close = lists.filter(F.col("near") >= threshold - ROUGH).select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct()
    return (close.join(nodes.select(F.col("node").alias("src"), "v"), "src")
            .join(nodes.select(F.col("node").alias("dst"), F.col("v").alias("w")), "dst")
            .select("src", "dst", "v", "w").mapInArrow(run, "src long, dst long"))


def audit(grouped: DataFrame, threshold: float) -> float:
    """The share of a vector's links that lie within its group, as the mean over a sample compared with all vectors."""
    sample = grouped.orderBy(F.xxhash64("node", F.lit(3))).limit(AUDITED).select("node", "component", "v").toArrow()
    wanted = stacked(sample.column("v").combine_chunks() if sample.num_rows else pa.array([], pa.binary()))
    names, groups = sample.column("node").to_numpy(), sample.column("component").to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, within = np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)
        for batch in batches:
            rows = stacked(batch.column("v"))
            width = min(rows.shape[1], wanted.shape[1])
            near = (rows[:, :width] @ wanted[:, :width].T >= threshold) & (batch.column("node").to_numpy()[:, None] != names)
            links += near.sum(axis=0)
            within += (near & (batch.column("component").to_numpy()[:, None] == groups)).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (names, links, within)], names=["node", "links", "within"])

    found = (grouped.select("node", "component", "v").mapInArrow(run, "node long, links long, within long")
             .groupBy("node").agg((F.sum("within") / F.nullif(F.sum("links"), F.lit(0))).alias("share")))
    share = found.agg(F.avg("share")).first()[0]
    return 1.0 if share is None else share


def links_within(grouped: DataFrame, threshold: float) -> DataFrame:
    """(node, others): how many vectors of its group, copies included, each one links with.

    A group is dealt into blocks. Two blocks whose balls lie so close that all
    their members must link are counted as wholes; the others are compared.
    """
    reach = math.acos(threshold)
    sizes = grouped.groupBy("component").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    # Stored, so that Spark knows how few groups there are and need not gather a large one to join its size.
    sizes = staged(sizes, "sizes")
    dealt = (grouped.join(sizes, "component")
             .withColumn("block", F.pmod(F.xxhash64("node"), F.ceil(F.col("members") / BLOCK)))
             .repartition("component", "block"))
    blocks = staged(dealt.groupBy("component", "block").agg(F.collect_list(F.struct("node", "copies", "v")).alias("items"))
                    .mapInArrow(_with_balls, "component long, block long, items array<struct<node:long,copies:long,v:binary>>, "
                                             "copies long, centre binary, radius double"), "blocks")
    balls = blocks.select("component", "block", "copies", "centre", "radius")

    def side(df: DataFrame, x: str) -> DataFrame:
        return df.withColumnsRenamed({c: f"{c}_{x}" for c in df.columns if c != "component"})

    def sorted_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = stacked(batch.column("centre_x")), stacked(batch.column("centre_y"))
            width = min(x.shape[1], y.shape[1])
            apart = np.arccos(np.clip(np.einsum("ij,ij->i", x[:, :width], y[:, :width]), -1, 1))
            balls = batch.column("radius_x").to_numpy() + batch.column("radius_y").to_numpy() + 1e-6
            kind = np.where(apart + balls < reach, 1, np.where(apart - balls > reach, -1, 0))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("component", "block_x", "block_y", "copies_y")), pa.array(kind)],
                                             names=["component", "block_x", "block_y", "copies_y", "kind"])

    pairs = staged(side(balls, "x").join(side(balls, "y"), "component")
                   .mapInArrow(sorted_out, "component long, block_x long, block_y long, copies_y long, kind long").filter("kind >= 0"), "block-pairs")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in zip(batch.column("items_x"), batch.column("items_y")):
                a, b = stacked(x.values.field("v")), stacked(y.values.field("v"))
                width = min(a.shape[1], b.shape[1])
                linked = a[:, :width] @ b[:, :width].T >= threshold
                ids = x.values.field("node").to_numpy()
                linked |= ids[:, None] == y.values.field("node").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(linked @ y.values.field("copies").to_numpy())], names=["node", "others"])

    items = blocks.select("component", "block", "items")
    single = (pairs.filter("kind = 0").join(side(items, "x"), ["component", "block_x"]).join(side(items, "y"), ["component", "block_y"])
              .select("items_x", "items_y").mapInArrow(compared, "node long, others long"))
    whole = (pairs.filter("kind = 1").groupBy("component", "block_x").agg(F.sum("copies_y").alias("others"))
             .join(side(dealt.select("component", "block", "node"), "x"), ["component", "block_x"]).select(F.col("node_x").alias("node"), "others"))
    return single.unionByName(whole).groupBy("node").agg(F.sum("others").alias("others"))


def _with_balls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each block its copies, and the centre and radius (an angle) of a ball around its vectors."""
    for batch in batches:
        copies, centres, radii = [], [], []
        for items in batch.column("items"):
            rows = stacked(items.values.field("v"))
            centre = rows.mean(axis=0)
            centre /= max(np.linalg.norm(centre), 1e-300)
            copies.append(int(items.values.field("copies").to_numpy().sum()))
            centres.append(centre.tobytes())
            radii.append(float(np.arccos(np.clip((rows @ centre).min(), -1, 1))))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(copies, pa.int64()), pa.array(centres, pa.binary()), pa.array(radii, pa.float64())],
                                         names=["component", "block", "items", "copies", "centre", "radius"])


def similar_vectors(vectors: DataFrame, column: str, threshold: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` that has an id.

    Two vectors link when their cosine is at least ``threshold``. ``n_links``
    counts the others a vector links with, ``component_id`` is the smallest
    vec_id that links lead to, and ``kept`` marks it. Vectors without a
    direction (see ``unit_vectors``) link with nothing. Of vectors with
    different lengths, the shorter counts as ending in zeros. Other columns
    are ignored.
    """
    units = staged(unit_vectors(vectors, column), "units")
    # Equal vectors are one node.
    same = units.select("vec_id", "v", "side0", "side1", F.xxhash64("v").alias("h"), F.xxhash64(F.lit(1), "v").alias("g"))
    nodes = same.groupBy("h", "g").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"),
                                       *[F.first(c).alias(c) for c in ("v", "side0", "side1")])
    nodes = staged(nodes.mapInArrow(_with_rough, "h long, g long, node long, copies long, v binary, side0 long, side1 long, rough binary"), "nodes")
    size = NEIGHBOURS
    lists = staged(shortened(first_lists(nodes, "side0", threshold).unionByName(first_lists(nodes, "side1", threshold)), size, threshold, 0), "lists")
    for number in range(AUDITS):
        for step in range(ROUNDS):
            lists = staged(refined(nodes, lists, size, threshold, 1 + number * ROUNDS + step), "lists")
        links = staged(linked_pairs(nodes, lists, threshold), "links")
        linked = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
        found = connected_components(linked, links)
        grouped = staged(nodes.join(found, "node", "left").select("node", "copies", "v", "h", "g", F.coalesce("component", "node").alias("component")), "groups")
        recall = audit(grouped, threshold)
        if recall >= RECALL:
            break
        log.warning("neighbour lists of %d hold %.3f of the audited links", size, recall)
        size *= 2
    counts = links_within(grouped, threshold)
    known = (grouped.select("node", "copies", "component", "h", "g").join(counts, "node", "left")
             .select("h", "g", "component", (F.coalesce("others", "copies") - 1).alias("n_links")))
    by_id = same.select("vec_id", "h", "g").join(known, ["h", "g"]).select(F.col("vec_id").alias("id"), "n_links", "component")
    ids = vectors.select(F.col("vec_id").cast("long").alias("vec_id")).filter("vec_id is not null")
    return (ids.join(by_id.distinct(), F.col("vec_id") == F.col("id"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _with_rough(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the vectors in half precision."""
    for batch in batches:
        rough = pa.array([np.frombuffer(v, np.float64).astype(np.float16).tobytes() for v in batch.column("v").to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([*batch.columns, rough], names=[*batch.schema.names, "rough"])


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings at a cosine of 0.9."""
    return similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "embedding")
