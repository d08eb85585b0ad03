"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.tables import Scratch

MASK = 0x5DEECE66D2F1B3C7


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every end of the edges ``a, b``: the smallest id it is connected to.

    In each round every vertex joins the first vertex within two steps, in an order that changes
    with the round, and the graph of the vertices chosen is next. Stars take one round and chains
    shrink fast. Then the choices are followed back. Edges that repeat, or join an id with itself, change nothing."""
    scratch, rounds = Scratch(edges.sparkSession), []
    edges = scratch.keep(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct(), "edges")
    while not edges.isEmpty():
        mask = F.lit((MASK * (2 * len(rounds) + 1)) & (1 << 62) - 1)
        both = edges.union(edges.select("b", "a"))
        near = F.least(F.col("a").bitwiseXOR(mask), F.min(F.col("b").bitwiseXOR(mask)))
        # Written first, so that the join reads plain shuffles and a vertex with many edges can be split.
        nearest = scratch.keep(both.groupBy("a").agg(near.alias("first")).withColumnRenamed("a", "b"), "nearest")
        far = F.min("first").bitwiseXOR(mask)
        chosen = scratch.keep(both.join(nearest, "b").groupBy("a").agg(far.alias("to")), "components")
        rounds.append(chosen)
        following = (edges.join(chosen.withColumnRenamed("to", "x"), "a")
                     .join(chosen.select(F.col("a").alias("b"), F.col("to").alias("y")), "b")
                     .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        following = scratch.keep(following, "edges")
        scratch.drop(edges, nearest)
        edges = following
    if not rounds:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = rounds.pop()
    while rounds:
        last = found.select(F.col("a").alias("to"), F.col("to").alias("end"))
        found = rounds.pop().join(last, "to", "left").select("a", F.coalesce("end", "to").alias("to"))
    smallest = found.groupBy("to").agg(F.min("a").alias("component"))
    return found.join(smallest, "to").select(F.col("a").alias("id"), "component")
