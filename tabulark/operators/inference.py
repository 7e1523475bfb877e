"""Correlations and Welch t-tests, each as one aggregation pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.functions.stats import (
    pearson,
    sample_variance_from_sums,
    significance_flag,
    student_t_two_sided_p,
    welch_columns,
)
from tabulark.operators.quantiles import as_measure


def corr_pairs(df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = (), upper_only: bool = True) -> DataFrame:
    """Pearson r for every pair of columns: (group..., col_a, col_b, r).

    All pairs are aggregates of one grouping, combined map-side. ``upper_only`` keeps pairs with
    col_a before col_b in list order; otherwise all ordered pairs including the diagonal are
    returned, with r(a, b) = r(b, a) and a diagonal of 1 (null for a constant column).
    """
    measures = {c: as_measure(F.col(c)) for c in columns}
    names = list(columns)
    found = {(a, b): f"r{i}" for i, (a, b) in enumerate((a, b) for at, a in enumerate(names) for b in names[at + upper_only :])}
    r = lambda a, b: F.when(F.var_pop(measures[a]) > 0, F.lit(1.0)) if a == b else pearson(measures[a], measures[b])
    wide = df.groupBy(*group_cols).agg(*[r(a, b).alias(name) for (a, b), name in found.items()])
    if not upper_only:
        found |= {(b, a): name for (a, b), name in found.items()}
    rows = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(name).alias("r")) for (a, b), name in found.items()]
    return wide.select(*group_cols, F.inline(F.array(*rows)))


def cohort_moments(df: DataFrame, measure: Column, in_cohort1: Column, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group: count, mean and sample variance of the measure in each cohort (nulls skipped)."""
    x = as_measure(measure)
    c1 = F.when(in_cohort1, x)
    c2 = F.when(~in_cohort1, x)
    return df.groupBy(*group_cols).agg(
        F.count(c1).alias("n1"),
        F.avg(c1).alias("mean1"),
        F.var_samp(c1).alias("var1"),
        F.count(c2).alias("n2"),
        F.avg(c2).alias("mean2"),
        F.var_samp(c2).alias("var2"),
    )


def welch_from_moments(moments: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add t, df, p and the verdict to a frame of cohort moments."""
    w = welch_columns(F.col("n1"), F.col("mean1"), F.col("var1"), F.col("n2"), F.col("mean2"), F.col("var2"))
    out = moments.select(*keep, "n1", "n2", "mean1", "mean2", w["t"].alias("t"), w["df"].alias("df"))
    return out.withColumn("p", student_t_two_sided_p(F.col("t"), F.col("df"))).withColumn(
        "significant", significance_flag(F.col("p"))
    )


def welch_ttest(df: DataFrame, measure: Column, in_cohort1: Column, group_cols: Sequence[str] = ()) -> DataFrame:
    """Welch's t-test of cohort 1 minus cohort 2 per group."""
    return welch_from_moments(cohort_moments(df, measure, in_cohort1, group_cols), keep=group_cols)


def welch_ttest_columns(df: DataFrame, columns: Sequence[str], in_cohort1: Column, name_col: str = "variable") -> DataFrame:
    """Welch's t-test for several measures: one pass over the rows gives the moments of all of them in each cohort."""
    kinds = {"n": F.count, "mean": F.avg, "var": F.var_samp}
    moments = [of(as_measure(F.col(c))).alias(f"{kind}_{at}") for at, c in enumerate(columns) for kind, of in kinds.items()]
    cells = F.array(*[F.struct(F.lit(c).alias(name_col), *[F.col(f"{kind}_{at}").alias(kind) for kind in kinds]) for at, c in enumerate(columns)])
    # From here on there is a row for each measure and cohort.
    found = df.groupBy(in_cohort1.alias("_c1")).agg(*moments).select("_c1", F.inline(cells)).groupBy(name_col).agg(
        *[F.max(F.when(F.col("_c1") == F.lit(side == 1), F.col(kind))).alias(f"{kind}{side}") for side in (1, 2) for kind in kinds]
    )
    return welch_from_moments(found.na.fill(0, ["n1", "n2"]), [name_col])


def welch_from_sums(sums: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Welch's test from exact integer sums per cohort (n1, s1_1, s2_1, n2, s1_2, s2_2)."""
    moments = sums.select(
        *keep,
        F.col("n1"),
        F.try_divide("s1_1", "n1").alias("mean1"),
        sample_variance_from_sums(F.col("n1"), F.col("s1_1"), F.col("s2_1")).alias("var1"),
        F.col("n2"),
        F.try_divide("s1_2", "n2").alias("mean2"),
        sample_variance_from_sums(F.col("n2"), F.col("s1_2"), F.col("s2_2")).alias("var2"),
    )
    return welch_from_moments(moments, keep)
