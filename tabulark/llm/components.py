"""Connected components of a graph whose edges fill a table."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with the smallest v of each u as ``low``; counts of a busy u are combined before the shuffle."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("low")), "u")


def _downward(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct()


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, component) for all nodes of the edges (a, b): the smallest node that edges lead to.

    Every round hangs neighbours on the smallest node around, first those above each node, then those
    below it, until each component is a star around its smallest node. Rounds grow with the logarithm
    of the nodes. Each is written to ``folder``, so none is computed again. Edges that hold a null
    are left out.
    """
    spark = edges.sparkSession
    current, before = _downward(edges.select(F.col("a").alias("u"), F.col("b").alias("v"))), None
    for step in count():
        current.write.parquet(f"{folder}/{step}")
        current = spark.read.parquet(f"{folder}/{step}")
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        above = _lowest(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "low").alias("v"))
        below = _lowest(_downward(above))
        current = _downward(
            below.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(below.select("u", F.col("low").alias("v")))
        )
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
