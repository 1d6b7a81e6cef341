"""The stop network of a timetable: edges, connected components and hop distances.

Both graph algorithms iterate DataFrame joins and aggregations and cut the
lineage of each round in the shared checkpoint folder, so a lost executor
only costs the current round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from buslake.functions.clock import sequence_number
from buslake.operators.timetable import by_trip
from buslake.session import cut_lineage


def stop_graph(stop_times: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of consecutive stops of every trip.

    Nodes are all stop_ids. Per trip, rows with a readable integer sequence
    are ordered by sequence then stop_id; each consecutive pair of distinct
    stops is one undirected edge (src < dst). Row order and repeated rows do
    not change the result.
    """
    nodes = stop_times.select(F.col("stop_id").alias("node")).filter(F.col("node").isNotNull()).distinct()
    seq = sequence_number("stop_sequence")
    ordered = by_trip(stop_times.select("trip_id", "stop_id", seq.alias("q"))).filter(F.col("q").isNotNull())
    w = Window.partitionBy("trip_id").orderBy("q", "stop_id")
    pairs = (ordered.select("stop_id", F.lag("stop_id").over(w).alias("prev"))
             .filter(F.col("prev").isNotNull() & (F.col("prev") != F.col("stop_id"))))
    edges = pairs.select(F.least("prev", "stop_id").alias("src"),
                         F.greatest("prev", "stop_id").alias("dst")).distinct()
    return nodes, edges


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) with the component named by its smallest node id.

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    turn every component into a star around its minimum in O(log^2 n)
    rounds, however long the paths in the graph are. Rounds go on until the
    edges no longer change.
    """
    e = edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct()
    e = cut_lineage(e)
    before, now = None, _fingerprint(e)
    while now != before:
        e = cut_lineage(_small_star(_large_star(e)))
        before, now = now, _fingerprint(e)
    # After convergence each edge links a node to its component minimum.
    linked = e.groupBy(F.col("dst").alias("node")).agg(F.min("src").alias("component"))
    return (nodes.join(linked, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select("src", "dst").unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(e: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the minimum of u's closed neighbourhood."""
    adj = _both_ways(e)
    m = adj.groupBy("src").agg(F.min("dst").alias("m"))
    m = m.select("src", F.least("m", "src").alias("m"))
    out = (adj.filter(F.col("dst") > F.col("src")).join(m, "src")
           .select(F.col("dst").alias("a"), F.col("m").alias("b")))
    return out.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")) \
        .filter(F.col("src") != F.col("dst")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the minimum of them."""
    adj = _both_ways(e).filter(F.col("dst") < F.col("src"))
    m = adj.groupBy("src").agg(F.min("dst").alias("m"))
    rest = (adj.join(m, "src").select(F.col("dst").alias("a"), F.col("m").alias("b")))
    own = m.select(F.col("src").alias("a"), F.col("m").alias("b"))
    out = rest.unionByName(own)
    return out.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")) \
        .filter(F.col("src") != F.col("dst")).distinct()


def _fingerprint(e: DataFrame) -> tuple:
    """Count and order-free hashes of a set of edges; equal sets have equal fingerprints."""
    return tuple(e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst")),
                       F.bit_xor(F.xxhash64("dst", "src"))).first())


def component_sizes(components: DataFrame) -> DataFrame:
    """Each node with its component and the component's node count."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("tamanho"))
    return components.join(sizes, "component").select("node", "component", "tamanho")


def hop_distances(nodes: DataFrame, edges: DataFrame, origin: str) -> DataFrame:
    """(node, hops): fewest edges from ``origin`` to every reachable node, by breadth-first rounds.

    Each round joins the newest level to the edges. In an undirected graph
    the neighbours of a level lie in that level, the one before or the next,
    so only those two are removed. It ends when a level is empty.
    """
    adj = cut_lineage(_both_ways(edges))
    level = cut_lineage(nodes.filter(F.col("node") == origin).select("node").distinct())
    levels, previous = [], level
    while not level.isEmpty():
        levels.append(level.select("node", F.lit(len(levels)).cast("bigint").alias("hops")))
        following = (level.join(adj, level["node"] == adj["src"])
                     .select(F.col("dst").alias("node")).distinct()
                     .join(level, "node", "left_anti").join(previous, "node", "left_anti"))
        previous, level = level, cut_lineage(following)
    if not levels:
        return level.select("node", F.lit(0).cast("bigint").alias("hops"))
    return reduce(DataFrame.unionByName, levels)
