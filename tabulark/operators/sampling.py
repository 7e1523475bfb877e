"""Seeded sampling and splitting that do not depend on partitioning or row order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.functions.randomness import seeded_uniform


def with_uniform(df: DataFrame, seed: int, key: str = "record_id", name: str = "u") -> DataFrame:
    return df.withColumn(name, seeded_uniform(seed, F.col(key)))


def capped_sample(df: DataFrame, cap: int, seed: int, key: str = "record_id") -> DataFrame:
    """Exactly min(cap, n) rows: those with the smallest seeded uniform, ties by key.

    Planned as a top-k (each partition keeps its best ``cap`` rows, then one merge), so no
    full sort or shuffle of the table happens.
    """
    u = seeded_uniform(seed, F.col(key))
    return df.withColumn("_u", u).orderBy(F.col("_u"), F.col(key)).limit(cap).drop("_u")


def split_flag(seed: int, fraction: float, key: str = "record_id") -> Column:
    """True for the hold-out share: seeded uniform below ``fraction``."""
    return seeded_uniform(seed, F.col(key)) < F.lit(fraction)


def exact_fraction_flag(df: DataFrame, fraction: float, seed: int, key: str = "record_id", buckets: int = 1 << 16) -> DataFrame:
    """Add ``is_test``: exactly ceil(fraction n) rows, those with the smallest seeded uniform (ties by key).

    The uniform's range is cut into ``buckets`` equal slices. Slice counts (at most ``buckets``
    rows, broadcast) locate the slice holding the boundary rank; slices wholly below it are in,
    slices above are out, and only the boundary slice - about n / buckets rows - is ranked.
    No global sort of the table happens, and the choice does not depend on partitioning.
    """
    from pyspark.sql import Window

    d = df.withColumn("_u", seeded_uniform(seed, F.col(key)))
    d = d.withColumn("_bk", F.least(F.floor(F.col("_u") * buckets), F.lit(buckets - 1)).cast("int"))
    counts = d.groupBy("_bk").agg(F.count(F.lit(1)).alias("_c"))
    earlier = Window.orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_c").over(earlier), F.lit(0)))
    counts = counts.withColumn("_k", F.ceil(F.lit(fraction) * F.sum("_c").over(Window.partitionBy())).cast("long"))
    d = d.join(F.broadcast(counts), "_bk")
    whole = F.col("_before") + F.col("_c") <= F.col("_k")
    none = F.col("_before") >= F.col("_k")
    settled = d.where(whole | none).withColumn("is_test", whole)
    edge = d.where(~whole & ~none)
    ranked = edge.withColumn("_r", F.row_number().over(Window.partitionBy("_bk").orderBy("_u", key)))
    edge = ranked.withColumn("is_test", F.col("_before") + F.col("_r") <= F.col("_k")).drop("_r")
    return settled.unionByName(edge).drop("_u", "_bk", "_c", "_before", "_k")
