"""Descriptive statistics, KPIs and grouped means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulark.operators import quantiles as Q

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
DECILES_AND_QUARTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def describe(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
    probs: dict[str, float] | None = None,
    method: str = "linear",
    count_nulls: bool = False,
) -> DataFrame:
    """One row per (group..., column_name): n, mean, std (sample), min, quantiles, max.

    Everything is computed from per-column value counts in a single scan: one shuffle of at most
    (groups x columns x distinct values) rows, so a hot group costs no more than a cold one.
    With ``count_nulls`` a ``nulls`` column is added, read off the same value counts.
    """
    probs = DECILES_AND_QUARTILES if probs is None else probs
    g = [*group_cols, "column_name"]
    counted = Q.unpivot_value_counts(df, columns, group_cols, keep_nulls=count_nulls)
    ranked = Q.with_ranks(counted.where(F.col(Q.VALUE).isNotNull()), g)
    ranked = ranked.withColumn("_mean", F.col("_sum") / F.col(Q.N))
    q_aggs, q_final = Q.quantile_aggregates(probs, method)
    out = ranked.groupBy(*g).agg(
        F.max(Q.N).alias("n"),
        F.max("_mean").alias("mean"),
        F.sum(F.col(Q.COUNT) * (F.col(Q.VALUE) - F.col("_mean")) ** 2).alias("_m2"),
        F.min(Q.VALUE).alias("min"),
        F.max(Q.VALUE).alias("max"),
        *q_aggs,
    )
    std = F.when(F.col("n") >= 2, F.sqrt(F.col("_m2") / (F.col("n") - 1)))
    extra = []
    if count_nulls:
        nulls = counted.where(F.col(Q.VALUE).isNull()).select(*g, F.col(Q.COUNT).alias("nulls"))
        out = out.join(nulls, g, "left")
        extra = [F.coalesce(F.col("nulls"), F.lit(0)).cast("long").alias("nulls")]
    return out.select(
        *g,
        F.col("n").cast("long").alias("n"),
        *extra,
        "mean",
        std.alias("std"),
        "min",
        *[q_final[k].alias(k) for k in probs],
        "max",
    )


def approx_describe(
    df: DataFrame, columns: Sequence[str], probs: dict[str, float], relative_error: float = 0.0005
) -> DataFrame:
    """Exact n, mean, min, max and approximate quantiles with bounded rank error.

    ``percentile_approx`` keeps a fixed-size sketch per column, merged across partitions, so
    memory does not grow with the data. ``relative_error`` bounds the rank error as a share of n.
    """
    accuracy = int(round(1.0 / relative_error))
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns]))
    long = df.select(pairs)
    ps = list(probs.values())
    out = long.groupBy("column_name").agg(
        F.count("v").alias("n"),
        F.avg("v").alias("mean"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        F.percentile_approx("v", ps, accuracy).alias("_q"),
    )
    return out.select(
        "column_name", "n", "mean", "min", "max", *[F.col("_q")[i].alias(k) for i, k in enumerate(probs)]
    )


def kpi_aggregates(age: Column, hours: Column, is_high: Column) -> list[Column]:
    """Row count, mean age, mean hours and percent high income; 0.0 percent when there are no rows."""
    return [
        F.count(F.lit(1)).alias("rows"),
        F.avg(age).alias("mean_age"),
        F.avg(hours).alias("mean_hours"),
        F.coalesce(
            F.try_divide(F.lit(100.0) * F.count_if(is_high), F.count(F.lit(1)).cast("double")), F.lit(0.0)
        ).alias("high_income_pct"),
    ]


def group_mean(df: DataFrame, keys: Sequence[str], measure: str, out_name: str) -> DataFrame:
    """Row count and mean of a measure per key combination; rows with a null key are dropped."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(measure).alias(out_name))
    )


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Attach a 1-based position by the given order over an aggregated (small) result."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def kpis(df: DataFrame, age: str = "age", hours: str = "hours_per_week", income: str = "income") -> DataFrame:
    """The four headline KPIs of any frame of census records; an absent column's KPI is 0.

    ``income`` is the boolean label (true = low income). With no rows: count 0, null means and
    a high-income share of 0.0.
    """
    cols = set(df.columns)
    age_c = F.col(age) if age in cols else None
    hours_c = F.col(hours) if hours in cols else None
    aggs = kpi_aggregates(
        age_c if age_c is not None else F.lit(0.0),
        hours_c if hours_c is not None else F.lit(0.0),
        ~F.col(income) if income in cols else F.lit(False),
    )
    out = df.agg(*aggs)
    if age_c is None:
        out = out.withColumn("mean_age", F.lit(0.0))
    if hours_c is None:
        out = out.withColumn("mean_hours", F.lit(0.0))
    return out
