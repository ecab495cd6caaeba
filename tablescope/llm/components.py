"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.materialize import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of an edge, from columns a and b.

    Each round links every node's neighbours to the smallest of them, first among
    larger and then among smaller nodes; the graph becomes one star for each
    component after about log(size) rounds.  Minima are aggregated before they are
    joined, so a node with very many neighbours is not gathered in one task.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
        edges = both.join(least, F.col("a") == F.col("node")).where("b > a and b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "node")
        linked = edges.join(least, F.col("a") == F.col("node")).select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        edges = materialize(linked.select("e.a", F.col("e.m").alias("b")).where("a <> b").distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
