"""Exact top-k search by inner product, with a ball tree in every shard.

Vectors are dealt into shards of bounded size. A shard's ball tree bounds the
inner product of a query with everything in a node: q.c + |q| r for centre c
and radius r. Nodes are opened in the order of that bound, and dropped once it
is below a query's k-th best score. The k-th scores are shared between shards:
a first pass opens only the best leaf for each query, and its k-th score over
all shards is where every shard starts in the second pass.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from buslake.llm.staging import staged
from buslake.session import cut_lineage

LEAF = 256
SHARD = 1 << 14
# Queries searched in one pass over the vectors; their block is sent to all executors.
BLOCK = 1 << 12
NONE = np.iinfo(np.int64).min


def integer_vectors(vectors: DataFrame, column: str, scale: int = 256) -> DataFrame:
    """(vec_id, v): every component x as floor(scale * x).

    Vectors that are NULL or hold a NULL or non-finite component take no part,
    nor do rows without an id.
    """
    v = F.transform(F.col(column), lambda x: x.cast("double") * scale)
    valid = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v"))
            .filter(F.col("vec_id").isNotNull() & F.col("v").isNotNull()).filter(valid)
            .withColumn("v", F.transform("v", lambda x: F.when(F.abs(x) < float(1 << 53), F.floor(x).cast("double")).otherwise(x))))


def matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """A list column as rows of a matrix; shorter vectors end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))))
    out[np.repeat(np.arange(len(sizes)), sizes), np.concatenate([np.arange(n) for n in sizes] or [[]]).astype(int)] = \
        column.flatten().to_numpy()
    return out


def whole(x: np.ndarray, kind: type) -> np.ndarray:
    """Whole numbers held as doubles, as another type; ``object`` gives integers of any size."""
    return np.vectorize(int, otypes=[object])(x) if kind is object else x.astype(kind)


class BallTree:
    """Nodes of at most ``LEAF`` vectors, split across the widest pair of directions."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.nodes = ids, vectors, []
        if len(ids):
            self._add(np.arange(len(ids)))

    def _add(self, rows: np.ndarray) -> int:
        points = self.vectors[rows]
        centre = points.mean(axis=0)
        away = np.linalg.norm(points - centre, axis=1)
        number = len(self.nodes)
        self.nodes.append([centre, away.max() * (1 + 1e-9) + 1e-6, rows, ()])
        if len(rows) > LEAF:
            a = points[away.argmax()]
            b = points[np.linalg.norm(points - a, axis=1).argmax()]
            order = np.argsort(points @ (b - a), kind="stable")
            half = len(rows) // 2
            self.nodes[number][3] = (self._add(rows[order[:half]]), self._add(rows[order[half:]]))
        return number

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, floor: np.ndarray, first_leaf: bool):
        """(scores, ids), each queries x k: the best of this tree that reach ``floor``; ids of -1 fill up.

        With ``first_leaf`` every query only sees the leaf it reaches first.
        """
        scores = np.full((len(queries), k), NONE)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)
        norms, done = np.linalg.norm(queries, axis=1), np.zeros(len(queries), bool)
        # Rounding grows with both lengths.
        slack = [1e-12 * np.linalg.norm(centre) for centre, *_ in self.nodes]
        bound = lambda node, some: (queries[some] @ self.nodes[node][0]
                                    + norms[some] * (self.nodes[node][1] * (1 + 1e-9) + slack[node]) + 1)
        queue = [(0.0, 0, np.arange(len(queries)))] if self.nodes else []
        while queue:
            _, node, some = heapq.heappop(queue)
            best = bound(node, some)
            some = some[(best >= np.maximum(scores[some, -1], floor[some])) & ~done[some]]
            if not len(some):
                continue
            _, _, rows, children = self.nodes[node]
            if children:
                left, right = (bound(c, some) for c in children)
                if first_leaf:
                    sides = ((children[0], some[left >= right]), (children[1], some[left < right]))
                else:
                    sides = ((children[0], some), (children[1], some))
                for (child, part), value in zip(sides, (left, right)):
                    if len(part):
                        heapq.heappush(queue, (-float(value.max()), child, part))
                continue
            largest = norms[some].max() * np.linalg.norm(self.vectors[rows], axis=1).max()
            exact = np.float64 if largest < 2 ** 52 else np.int64 if largest < 2 ** 62 and max(
                np.abs(queries[some]).max(), np.abs(self.vectors[rows]).max()) < 2 ** 62 else object
            new = whole(queries[some], exact) @ whole(self.vectors[rows], exact).T
            new[query_ids[some][:, None] == self.ids[rows]] = int(NONE)
            if exact is object and not -2 ** 63 <= new.min() <= new.max() < 2 ** 63:
                raise OverflowError("an inner product does not fit a 64-bit integer")
            new = new.astype(np.int64)
            better = (new.max(axis=1) >= np.maximum(scores[some, -1], floor[some].astype(np.int64)))
            done[some] |= first_leaf
            some, new = some[better], new[better]
            every = np.concatenate([scores[some], new], axis=1)
            names = np.concatenate([found[some], np.broadcast_to(self.ids[rows], new.shape)], axis=1)
            order = np.lexsort((names, -every.astype(np.float64) if exact is np.float64 else ~every))[:, :k]
            scores[some], found[some] = (np.take_along_axis(x, order, axis=1) for x in (every, names))
        return scores, np.where(scores == NONE, -1, found)


def _search(queries, floor, k: int, first_leaf: bool):
    """Arrow map over shards, one per partition: (query_id, vec_id, score)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, wanted = queries.value
        parts = [(b.column("vec_id").to_numpy(), b.column("v")) for b in batches if b.num_rows]
        if not parts:
            return
        width = wanted.shape[1]
        blocks = [matrix(v, width)[:, :width] for _, v in parts]
        tree = BallTree(np.concatenate([i for i, _ in parts]), np.concatenate(blocks))
        scores, found = tree.search(query_ids, wanted, k, floor.value, first_leaf)
        hit = found >= 0
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(query_ids, hit.sum(axis=1))), pa.array(found[hit]),
                                          pa.array(scores[hit])], names=["query_id", "vec_id", "score"])
    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the highest inner product for every query.

    Both inputs have vec_id (unique, not negative) and v, as from
    ``integer_vectors``. A query is not compared with the vector of its own
    id. Equal scores go to the smaller vec_id. Vectors of different lengths
    are compared over the components that both have.
    """
    spark = vectors.sparkSession
    shards = max(1, -(-vectors.count() // SHARD))
    dealt = cut_lineage(vectors.select("vec_id", "v").repartition(shards, F.xxhash64("vec_id")))
    blocks = max(1, -(-queries.count() // BLOCK))
    out = None
    for number in range(blocks):
        block = queries.filter(F.pmod(F.xxhash64("vec_id", F.lit(5)), F.lit(blocks)) == number).toArrow()
        ids = block.column("vec_id").to_numpy()
        wanted = spark.sparkContext.broadcast((ids, matrix(block.column("v").combine_chunks())))
        schema = "query_id long, vec_id long, score long"
        start = spark.sparkContext.broadcast(np.full(len(ids), -np.inf).clip(NONE))
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        seen = dealt.mapInArrow(_search(wanted, start, k, True), schema)
        kth = seen.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") == k).toArrow()
        floor = np.full(len(ids), float(NONE))
        at = np.argsort(ids)
        floor[at[np.searchsorted(ids, kth.column("query_id").to_numpy(), sorter=at)]] = np.nextafter(
            kth.column("score").to_numpy().astype(np.float64), -np.inf)
        best = (dealt.mapInArrow(_search(wanted, spark.sparkContext.broadcast(floor), k, False), schema)
                .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))
        best = staged(best, "nearest") if blocks > 1 else best
        out = best if out is None else out.unionByName(best)
    return out


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every 50th one, among all embeddings."""
    vectors = integer_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "embedding")
    return nearest(vectors, vectors.filter("vec_id % 50 = 0"), 5)
