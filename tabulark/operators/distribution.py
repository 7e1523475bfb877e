"""Tables behind distribution charts: box plots, histograms, density curves, bootstrap intervals.

All of them start from value counts (one row per group and distinct value), so the work after
the first map-side combined shuffle is bounded by the number of distinct values, however many
rows or however skewed the groups are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.functions.randomness import poisson_weights
from tabulark.operators import quantiles as Q

BOX_PROBS = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_SPAN = 1.5


def box_stats(df: DataFrame, group_cols: Sequence[str], value: Column | str, method: str = "linear") -> DataFrame:
    """Per group: rows, q1, median, q3, whiskers and the outlier count.

    The fences are q1 - 1.5 IQR and q3 + 1.5 IQR; a whisker is the most extreme observed value
    inside its fence. Quartiles come from the ranked value counts by one aggregation, are joined
    back (one row per group) and the whiskers and outliers by a second aggregation; all of it
    works on (group, value, count) rows, never on raw rows.
    """
    g = list(group_cols)
    return box_stats_from_counts(Q.value_counts(df, g, value), g, method)


def box_stats_from_counts(vc: DataFrame, group_cols: Sequence[str], method: str = "linear") -> DataFrame:
    """Box statistics from value counts (group..., _value, _count), e.g. counts already summed per saved view."""
    g = list(group_cols)
    ranked = Q.with_ranks(vc, g)
    quartiles = Q.quantiles_by_group(ranked, g, BOX_PROBS, method)
    # One row per group: joined back so the fences can be applied to every value of the group.
    ranked = ranked.join(quartiles, g)
    iqr = F.col("q3") - F.col("q1")
    ranked = ranked.withColumn("_lo", F.col("q1") - WHISKER_SPAN * iqr).withColumn("_hi", F.col("q3") + WHISKER_SPAN * iqr)
    v = F.col(Q.VALUE)
    outside = (v < F.col("_lo")) | (v > F.col("_hi"))
    return ranked.groupBy(*g).agg(
        F.sum(Q.COUNT).alias("rows"),
        F.max("q1").alias("q1"),
        F.max("median").alias("median"),
        F.max("q3").alias("q3"),
        F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_high"),
        F.coalesce(F.sum(F.when(outside, F.col(Q.COUNT))), F.lit(0)).alias("outliers"),
    )


def box_fences(df: DataFrame, group_cols: Sequence[str], value: Column | str, method: str = "linear") -> DataFrame:
    """Per group: lower_fence and upper_fence."""
    g = list(group_cols)
    q = Q.exact_quantiles(df, g, value, {"q1": 0.25, "q3": 0.75}, method)
    iqr = F.col("q3") - F.col("q1")
    return q.select(*g, (F.col("q1") - WHISKER_SPAN * iqr).alias("lower_fence"), (F.col("q3") + WHISKER_SPAN * iqr).alias("upper_fence"))


def histogram(
    df: DataFrame,
    columns: Sequence[str],
    bins: int = 30,
    group_col: str | None = None,
) -> DataFrame:
    """Equal-width histograms between each column's min and max over all rows.

    Returns (column_name, [group_col,] bin, bin_low, bin_high, rows) with every bin present,
    empty ones as 0. A value x goes to bin floor(k (x - lo) / (hi - lo)) + 1 and the maximum to
    bin k. A zero range is widened by 0.5 on each side. With ``group_col`` the bin edges are
    shared by all groups and every group that occurs gets all k bins.
    """
    g = [group_col] if group_col else []
    vc = Q.unpivot_value_counts(df, columns, g)
    # Per-column range: one row per column name, so the join below is against a tiny table.
    rng = vc.groupBy("column_name").agg(F.min(Q.VALUE).alias("_lo0"), F.max(Q.VALUE).alias("_hi0"))
    same = F.col("_lo0") == F.col("_hi0")
    rng = rng.select(
        "column_name",
        F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    )
    k = F.lit(bins)
    raw_bin = F.floor(k * (F.col(Q.VALUE) - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))) + 1
    counts = (
        vc.join(F.broadcast(rng), "column_name")
        .withColumn("bin", F.least(raw_bin, k).cast("int"))
        .groupBy("column_name", *g, "bin")
        .agg(F.sum(Q.COUNT).alias("rows"))
    )
    grid = rng.select("column_name", "_lo", "_hi", F.explode(F.sequence(F.lit(1), k)).alias("bin"))
    if group_col:
        groups = vc.select("column_name", group_col).distinct()
        grid = grid.join(groups, "column_name")
    width = (F.col("_hi") - F.col("_lo")) / k
    return (
        grid.join(counts, ["column_name", *g, "bin"], "left")
        .select(
            "column_name",
            *g,
            F.col("bin").cast("int").alias("bin"),
            (F.col("_lo") + (F.col("bin") - 1) * width).alias("bin_low"),
            (F.col("_lo") + F.col("bin") * width).alias("bin_high"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        )
    )


def histogram_from_counts(vc: DataFrame, group_cols: Sequence[str], bins: int = 30, edges_from: DataFrame | None = None) -> DataFrame:
    """Equal-width histograms from value counts (group..., column_name, _value, _count).

    Edges come from each column's min and max over ``edges_from`` (value counts of the whole
    table; default ``vc`` itself), so histograms of different groups share their bins. Every
    group that occurs gets all ``bins`` bins, empty ones as 0.
    """
    g = list(group_cols)
    source = vc if edges_from is None else edges_from
    rng = source.groupBy("column_name").agg(F.min(Q.VALUE).alias("_lo0"), F.max(Q.VALUE).alias("_hi0"))
    same = F.col("_lo0") == F.col("_hi0")
    rng = rng.select(
        "column_name",
        F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    )
    k = F.lit(bins)
    raw_bin = F.floor(k * (F.col(Q.VALUE) - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))) + 1
    counts = (
        vc.join(F.broadcast(rng), "column_name")
        .withColumn("bin", F.greatest(F.least(raw_bin, k), F.lit(1)).cast("int"))
        .groupBy("column_name", *g, "bin")
        .agg(F.sum(Q.COUNT).alias("rows"))
    )
    groups = vc.select("column_name", *g).distinct()
    grid = rng.select("column_name", "_lo", "_hi", F.explode(F.sequence(F.lit(1), k)).alias("bin")).join(groups, "column_name")
    width = (F.col("_hi") - F.col("_lo")) / k
    return grid.join(counts, ["column_name", *g, "bin"], "left").select(
        "column_name",
        *g,
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("bin_low"),
        (F.col("_lo") + F.col("bin") * width).alias("bin_high"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )


def kde_curves(df: DataFrame, columns: Sequence[str], points: int = 200, bins: int = 30) -> DataFrame:
    """Gaussian kernel density of each column on an even grid, with Scott's bandwidth.

    Bandwidth h = s n^(-1/5) (s the sample standard deviation). density(g) = sum over rows of
    exp(-((g - x) / h)^2 / 2) / (n h sqrt(2 pi)); count_scaled = density n (max - min) / bins,
    the curve on the scale of a ``bins``-bin histogram. Columns with n < 2 or s = 0 get no rows.
    Work is distinct values x grid points, independent of the row count.
    """
    return kde_curves_from_counts(Q.unpivot_value_counts(df, columns), points, bins)


def kde_curves_from_counts(vc: DataFrame, points: int = 200, bins: int = 30) -> DataFrame:
    """The curves of :func:`kde_curves` from value counts (column_name, _value, _count)."""
    c, v = F.col(Q.COUNT), F.col(Q.VALUE)
    stats = Q.group_stats(vc, ["column_name"]).select(
        "column_name", "_n", (F.col("_sum") / F.col(Q.N)).alias("_mean"), F.col("_lo").alias("_min"), F.col("_hi").alias("_max")
    )
    # One row per column: the moments are finished on the value counts joined to it.
    vc = vc.join(F.broadcast(stats), "column_name")
    m2 = vc.groupBy("column_name").agg(F.sum(c * (v - F.col("_mean")) ** 2).alias("_m2"))
    vc = vc.join(F.broadcast(m2), "column_name")
    s = F.sqrt(F.col("_m2") / (F.col("_n") - 1))
    vc = vc.where((F.col("_n") >= 2) & (F.col("_m2") > 0)).withColumn("_h", s * F.pow(F.col("_n").cast("double"), -0.2))
    step = (F.col("_max") - F.col("_min")) / F.lit(points - 1)
    grid = vc.select("*", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    grid = grid.withColumn("x", F.col("_min") + (F.col("point") - 1) * step)
    kernel = c * F.exp(-F.pow((F.col("x") - v) / F.col("_h"), 2) / 2)
    out = grid.groupBy("column_name", "point").agg(
        F.max("x").alias("x"),
        F.sum(kernel).alias("_k"),
        F.max("_n").alias("_n"),
        F.max("_h").alias("_h"),
        F.max("_min").alias("_min"),
        F.max("_max").alias("_max"),
    )
    density = F.col("_k") / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))
    return out.select(
        "column_name",
        F.col("point").cast("int").alias("point"),
        "x",
        density.alias("density"),
        (density * F.col("_n") * (F.col("_max") - F.col("_min")) / F.lit(bins)).alias("count_scaled"),
    )


def bootstrap_mean_ci(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    replicates: int = 1000,
    level: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Per group: rows, exact mean and a percentile-bootstrap interval for the mean.

    Poisson bootstrap: every row gets an independent Poisson(1) weight in each replicate. The
    weights of the c rows sharing one value add up to a single Poisson(c) draw, so each replicate
    needs one draw per (group, value) rather than per row - the work is groups x distinct values
    x replicates, independent of the row count. Each (group, value) has a generator of its own that
    makes all its draws at once, so results do not depend on partitioning.
    """
    return bootstrap_mean_ci_from_counts(Q.value_counts(df, group_cols, value), group_cols, replicates, level, seed)


def bootstrap_mean_ci_from_counts(
    vc: DataFrame, group_cols: Sequence[str], replicates: int = 1000, level: float = 0.95, seed: int = 42
) -> DataFrame:
    """The intervals of :func:`bootstrap_mean_ci` from value counts (group..., _value, _count)."""
    g = list(group_cols)
    exact = vc.groupBy(*g).agg(
        F.sum(Q.COUNT).alias("rows"), (F.sum(F.col(Q.COUNT) * F.col(Q.VALUE)) / F.sum(Q.COUNT)).alias("mean")
    )
    key = F.xxhash64(F.lit(seed), *[F.col(c).cast("string") for c in g], F.col(Q.VALUE))
    # One row for each group and value, whatever the number of records: dealt out so that all cores draw.
    weights = vc.repartition(vc.sparkSession.sparkContext.defaultParallelism).select(
        *g, Q.VALUE, F.posexplode(poisson_weights(F.col(Q.COUNT), key, replicates)).alias("_b", "_w")
    )
    means = (
        weights.groupBy(*g, "_b")
        .agg(F.sum("_w").alias("_sw"), F.sum(F.col("_w") * F.col(Q.VALUE)).alias("_swx"))
        .where(F.col("_sw") > 0)
        .select(*g, (F.col("_swx") / F.col("_sw")).alias("_m"))
    )
    tail = (1.0 - level) / 2
    ci = means.groupBy(*g).agg(F.percentile("_m", F.array(F.lit(tail), F.lit(1 - tail))).alias("_ci"))
    return exact.join(ci, g, "left").select(
        *g, F.col("rows").cast("long").alias("rows"), "mean", F.col("_ci")[0].alias("ci_low"), F.col("_ci")[1].alias("ci_high")
    )
