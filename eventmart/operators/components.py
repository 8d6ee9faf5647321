"""Connected components of a graph of any size and shape, by alternating star operations.

Each pass points every node's larger neighbours, then its smaller ones, at the least node nearby.
Chains halve with every pass, so that the number of passes grows with the logarithm of the longest
chain. The loop ends when a pass changes nothing. Each pass is one aggregation and one equi-join on
a node, both of which spread a hub's edges over many tasks, and is written to the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.session import materialize


def _to_least(edges: DataFrame) -> DataFrame:
    """Every edge (a, b) with the least of a and all its b."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least.select("a", F.least("a", "least").alias("least")), "a")


def _pass(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = _to_least(both).filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    down = large.filter(F.col("a") != F.col("b")).distinct()
    small = _to_least(down)
    return small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
        small.select("a", F.col("least").alias("b"))
    ).filter(F.col("a") != F.col("b")).distinct()


def linked_nodes(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of a component's but the least.

    ``edges`` has two columns of one type, in any order and repetition. Edges with a null and from
    a node to itself link nothing.
    """
    first, second = edges.columns
    a, b = F.greatest(first, second), F.least(first, second)
    edges = edges.filter(F.col(first).isNotNull() & F.col(second).isNotNull() & (a != b))
    edges = materialize(edges.select(a.alias("a"), b.alias("b")).distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        edges = materialize(_pass(edges), "links")


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``right`` node -> ``component`` (least ``right`` id of its component) for every right node.

    ``edges`` links two kinds of nodes; the right nodes of one left node are linked.
    """
    pairs = edges.select(left, right).filter(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct()
    links = pairs.join(pairs.groupBy(left).agg(F.min(right).alias("_least")), left).select(right, "_least")
    found = linked_nodes(links).withColumnRenamed("node", right)
    return pairs.select(right).distinct().join(found, right, "left").select(
        right, F.coalesce("component", right).alias("component")
    )
