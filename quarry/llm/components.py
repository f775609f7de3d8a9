"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import stage


def _point_neighbours_to_least(edges: DataFrame) -> DataFrame:
    """Link every node's greater neighbours to the least of the node and its neighbours."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return both.filter("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def _point_to_least(edges: DataFrame) -> DataFrame:
    """Link every node and its lesser neighbours to the least of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    others = edges.join(least, "high").filter("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return others.unionByName(least.withColumnRenamed("least", "low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (the least node in reach) for every node of edges (a, b) of integers.

    Rounds of linking to lesser neighbours end in stars around the least nodes.
    Every round is stored, so a lost executor repeats one round at most.
    """
    ends = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    current = stage(edges.select(*ends).filter("low < high").distinct(), "edges")
    before = None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
        current = stage(_point_to_least(_point_neighbours_to_least(current)), "edges")
    roots = current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
