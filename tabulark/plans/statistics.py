"""Statistics jobs: descriptive statistics, correlations and Welch t-tests between income classes.

Cohort 1 of every t-test is the high-income class (income false, ``>50K``); cohort 2 is the
low-income class. Correlations are over the six numeric census columns in list order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.operators import facets as FC
from tabulark.operators import inference, summary
from tabulark.operators.distribution import bootstrap_mean_ci
from tabulark.plans.common import clean_labelled
from tabulark.plans.dashboard import SELECTION_PASSING_SQL, FACET_LISTS
from tabulark.schema import NUMERIC_MEASURES, SPLIT_SEED
from tabulark.sources import tables

BOOTSTRAP_REPLICATES = 1000

_LABEL_SQL = "CASE WHEN income THEN '<=50K' ELSE '>50K' END"
_UNPIVOT_SQL = " UNION ALL ".join(
    f"SELECT {{keys}}'{c}' AS column_name, CAST({c} AS DOUBLE) AS x FROM {{table}}" for c in NUMERIC_MEASURES
)


def describe_columns(spark: SparkSession, location: str) -> DataFrame:
    """n, mean, sample std, min, deciles and quartiles, max of each numeric column (exact, linear)."""
    df = tables.census_clean(spark, location)
    return summary.describe(df, NUMERIC_MEASURES, probs=summary.DECILES_AND_QUARTILES)


DESCRIBE_COLUMNS_SQL = f"""
SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.1) AS p10, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.9) AS p90, max(x) AS max
FROM ({_UNPIVOT_SQL.format(keys='', table='census_clean')}) GROUP BY column_name
"""


def describe_by_income(spark: SparkSession, location: str) -> DataFrame:
    """The descriptive statistics of each numeric column within each income class."""
    df = clean_labelled(spark, location)
    return summary.describe(df, NUMERIC_MEASURES, group_cols=["income_label"], probs=summary.QUARTILES)


DESCRIBE_BY_INCOME_SQL = f"""
SELECT income_label, column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM ({_UNPIVOT_SQL.format(keys='income_label, ', table=f'(SELECT *, {_LABEL_SQL} AS income_label FROM census_clean)')})
GROUP BY income_label, column_name
"""


def describe_raw_records(spark: SparkSession, location: str) -> DataFrame:
    """Statistics of the intake feed's numeric columns before cleaning; nulls skipped and counted."""
    df = tables.census_records(spark, location)
    stats = summary.describe(df, NUMERIC_MEASURES, probs=summary.QUARTILES, count_nulls=True)
    return stats.select("column_name", "n", "nulls", "mean", "std", "min", "p25", "p50", "p75", "max")


DESCRIBE_RAW_RECORDS_SQL = f"""
SELECT column_name, count(x) AS n, count(*) - count(x) AS nulls, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM ({_UNPIVOT_SQL.format(keys='', table='census_records')}) GROUP BY column_name
"""


def approx_describe_columns(spark: SparkSession, location: str) -> DataFrame:
    """Exact n, mean, min, max and approximate deciles and quartiles (rank error under 0.1% of n)."""
    df = tables.census_clean(spark, location)
    return summary.approx_describe(df, NUMERIC_MEASURES, summary.DECILES_AND_QUARTILES, relative_error=0.0005)


def approx_median_hours_by_occupation(spark: SparkSession, location: str) -> DataFrame:
    """Exact rows and approximate quartiles of weekly hours per (occupation, income class)."""
    df = clean_labelled(spark, location)
    out = df.groupBy("occupation", "income_label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(F.col("hours_per_week").cast("double"), [0.25, 0.5, 0.75], 2000).alias("_q"),
    )
    return out.select(
        "occupation", "income_label", "rows", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )


def corr_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Pearson r for all 36 ordered pairs of the numeric columns; null for a constant column."""
    df = tables.census_clean(spark, location)
    return inference.corr_pairs(df, NUMERIC_MEASURES, upper_only=False)


def _corr_sql(table: str, keys: str = "", upper: bool = True) -> str:
    cols = NUMERIC_MEASURES
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]] if upper else [(a, b) for a in cols for b in cols]
    parts = []
    for a, b in pairs:
        r = f"CASE WHEN var_pop({a}) = 0 OR var_pop({b}) = 0 THEN NULL ELSE corr({a}, {b}) END"
        if a == b:
            r = f"CASE WHEN var_pop({a}) > 0 THEN 1.0 END"
        parts.append(f"SELECT {keys}'{a}' AS col_a, '{b}' AS col_b, {r} AS r FROM {table}" + (f" GROUP BY {keys.rstrip(', ')}" if keys else ""))
    return " UNION ALL ".join(parts)


CORR_MATRIX_SQL = _corr_sql("census_clean", upper=False)


def corr_pairs_ranked(spark: SparkSession, location: str) -> DataFrame:
    """The 15 distinct pairs ranked by |r| (sign kept); null r last, ties in column list order."""
    df = tables.census_clean(spark, location)
    pairs = inference.corr_pairs(df, NUMERIC_MEASURES, upper_only=True)
    order = {c: i for i, c in enumerate(NUMERIC_MEASURES)}
    idx_a = F.element_at(F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))]), F.col("col_a"))
    idx_b = F.element_at(F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))]), F.col("col_b"))
    pairs = pairs.withColumn("abs_r", F.abs("r"))
    return summary.rank_rows(pairs, [F.col("abs_r").desc_nulls_last(), idx_a, idx_b]).select("col_a", "col_b", "r", "abs_r", "position")


CORR_PAIRS_RANKED_SQL = (
    "WITH p AS (" + _corr_sql("census_clean") + "), o AS (SELECT * FROM (VALUES "
    + ", ".join(f"('{c}', {i})" for i, c in enumerate(NUMERIC_MEASURES))
    + ") t(name, idx)) SELECT p.col_a, p.col_b, p.r, abs(p.r) AS abs_r, "
    + "CAST(row_number() OVER (ORDER BY abs(p.r) DESC NULLS LAST, oa.idx, ob.idx) AS INTEGER) AS position "
    + "FROM p JOIN o oa ON oa.name = p.col_a JOIN o ob ON ob.name = p.col_b"
)


def corr_by_income(spark: SparkSession, location: str) -> DataFrame:
    """Pearson r of the 15 column pairs within each income class."""
    df = clean_labelled(spark, location)
    return inference.corr_pairs(df, NUMERIC_MEASURES, group_cols=["income_label"], upper_only=True)


CORR_BY_INCOME_SQL = _corr_sql(f"(SELECT *, {_LABEL_SQL} AS income_label FROM census_clean)", keys="income_label, ")


def cohort_stats(spark: SparkSession, location: str) -> DataFrame:
    """Size, mean and sample standard deviation of age per income class."""
    df = clean_labelled(spark, location)
    return df.groupBy("income_label").agg(
        F.count(F.lit(1)).alias("n"), F.avg("age").alias("mean_age"), F.stddev_samp("age").alias("std_age")
    )


COHORT_STATS_SQL = f"""
SELECT {_LABEL_SQL} AS income_label, count(*) AS n, avg(age) AS mean_age, stddev_samp(age) AS std_age
FROM census_clean GROUP BY ALL
"""


def welch_ttest_age(spark: SparkSession, location: str) -> DataFrame:
    """Welch's t-test of mean age, high minus low income."""
    df = tables.census_clean(spark, location)
    res = inference.welch_ttest(df, F.col("age"), ~F.col("income"))
    return res.select("n1", "n2", "mean1", "mean2", "t", "df", "p", "significant")


def welch_ttest_all(spark: SparkSession, location: str) -> DataFrame:
    """Welch's t-test of every numeric column between income classes, one scan, no correction."""
    df = tables.census_clean(spark, location)
    res = inference.welch_ttest_columns(df, NUMERIC_MEASURES, ~F.col("income"))
    return res.select("variable", F.col("mean1").alias("mean_high"), F.col("mean2").alias("mean_low"), "t", "p", "significant")


def welch_ttest_by_group(spark: SparkSession, location: str) -> DataFrame:
    """Welch's t-test of weekly hours between income classes within each occupation."""
    df = tables.census_clean(spark, location)
    res = inference.welch_ttest(df, F.col("hours_per_week"), ~F.col("income"), group_cols=["occupation"])
    return res.select("occupation", "n1", "n2", "t", "df", "p", "significant")


def welch_ttest_hours_by_education(spark: SparkSession, location: str) -> DataFrame:
    """Welch's t-test of weekly hours between income classes within each education level."""
    df = tables.census_clean(spark, location)
    res = inference.welch_ttest(df, F.col("hours_per_week"), ~F.col("income"), group_cols=["education"])
    return res.select("education", "n1", "n2", "mean1", "mean2", "t", "df", "p", "significant")


def welch_ttest_by_selection(spark: SparkSession, location: str) -> DataFrame:
    """Welch's t-test of age between income classes within each saved selection.

    Records are reduced to exact integer sums per facet combination and cohort; the selections
    then pick up the combinations they pass, so the records are scanned once for all selections.
    """
    df = clean_labelled(spark, location)
    hi = ~F.col("income")
    age = F.col("age")
    sums = {
        "n1": F.count_if(hi),
        "s1_1": F.coalesce(F.sum(F.when(hi, age)), F.lit(0)),
        "s2_1": F.coalesce(F.sum(F.when(hi, age * age)), F.lit(0)),
        "n2": F.count_if(~hi),
        "s1_2": F.coalesce(F.sum(F.when(~hi, age)), F.lit(0)),
        "s2_2": F.coalesce(F.sum(F.when(~hi, age * age)), F.lit(0)),
    }
    partials = df.groupBy("income_label", "sex", "race").agg(*[c.alias(k) for k, c in sums.items()])
    sels = tables.facet_selections(spark, location)
    matched = FC.match_selections(sels, partials, FACET_LISTS, [], list(sums))
    full = sels.select("selection_id").join(matched, "selection_id", "left").fillna(0, subset=list(sums))
    res = inference.welch_from_sums(full, ["selection_id"])
    return res.select("selection_id", F.col("n1").cast("long"), F.col("n2").cast("long"), "t", "df", "p", "significant")


def age_ci_by_education(spark: SparkSession, location: str) -> DataFrame:
    """Mean age per education with a 95% percentile-bootstrap interval from 1000 resamples."""
    df = tables.census_clean(spark, location)
    out = bootstrap_mean_ci(df, ["education"], "age", replicates=BOOTSTRAP_REPLICATES, level=0.95, seed=SPLIT_SEED)
    return out.select("education", "rows", F.col("mean").alias("mean_age"), "ci_low", "ci_high")


def census_statistics(spark: SparkSession, location: str) -> DataFrame:
    """The statistics job as one long table (section, name_a, name_b, metric, value).

    Sections: ``describe`` (per column: n, mean, std, min, quantiles, max), ``correlation``
    (the 15 ranked pairs: r and position) and ``welch`` (per column: both means, t and p; the
    verdict is metric ``significant`` with value 1 or 0).
    """
    def long(df: DataFrame, section: str, a: str, b: str | None, metrics: list[str]) -> DataFrame:
        entries = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
        return df.select(
            F.lit(section).alias("section"),
            F.col(a).alias("name_a"),
            (F.col(b) if b else F.lit(None).cast("string")).alias("name_b"),
            F.inline(F.array(*entries)),
        )

    desc = describe_columns(spark, location)
    corr = corr_pairs_ranked(spark, location)
    welch = welch_ttest_all(spark, location).withColumn("significant", (F.col("significant") == "Yes").cast("int"))
    return (
        long(desc, "describe", "column_name", None, ["n", "mean", "std", "min", "p10", "p25", "p50", "p75", "p90", "max"])
        .unionByName(long(corr, "correlation", "col_a", "col_b", ["r", "position"]))
        .unionByName(long(welch, "welch", "variable", None, ["mean_high", "mean_low", "t", "p", "significant"]))
    )


def _welch_sql(source: str, keys: list[str], columns: str) -> str:
    """Welch's test in DuckDB SQL over ``source`` (keys..., x, hi), an independent check.

    DuckDB has no incomplete beta function, so the two-sided p-value is
    1 - 2 C * integral of cos(u)^(df-1) over [0, atan(|t| / sqrt(df))], with
    C = Gamma((df+1)/2) / (Gamma(df/2) sqrt(pi)), by Simpson's rule on 2000 intervals.
    """
    k = ", ".join(keys)
    kk = (k + ", ") if keys else ""
    join_on = " AND ".join(f"s.{c} IS NOT DISTINCT FROM q.{c}" for c in keys) or "TRUE"
    return f"""
WITH src AS ({source}),
m AS (SELECT {kk}count(x) FILTER (WHERE hi) AS n1, avg(x) FILTER (WHERE hi) AS mean1, var_samp(x) FILTER (WHERE hi) AS var1,
             count(x) FILTER (WHERE NOT hi) AS n2, avg(x) FILTER (WHERE NOT hi) AS mean2, var_samp(x) FILTER (WHERE NOT hi) AS var2
      FROM src {('GROUP BY ' + k) if keys else ''}),
s AS (SELECT *, CASE WHEN n1 >= 2 AND n2 >= 2 AND var1 / n1 + var2 / n2 > 0 THEN (mean1 - mean2) / sqrt(var1 / n1 + var2 / n2) END AS t,
             CASE WHEN n1 >= 2 AND n2 >= 2 AND var1 / n1 + var2 / n2 > 0 THEN pow(var1 / n1 + var2 / n2, 2)
                  / (pow(var1 / n1, 2) / (n1 - 1) + pow(var2 / n2, 2) / (n2 - 1)) END AS df FROM m),
q AS (SELECT s.*, sum(CASE WHEN g.i IN (0, 2000) THEN 1 WHEN g.i % 2 = 1 THEN 4 ELSE 2 END
                      * pow(cos(g.i * atan(abs(s.t) / sqrt(s.df)) / 2000), s.df - 1) * atan(abs(s.t) / sqrt(s.df)) / 6000) AS integral
      FROM s CROSS JOIN range(0, 2001) g(i) WHERE s.t IS NOT NULL GROUP BY ALL),
r AS (SELECT s.*, CASE WHEN q.integral IS NOT NULL THEN
             greatest(0.0, 1 - 2 * exp(lgamma((q.df + 1) / 2) - lgamma(q.df / 2)) / sqrt(pi()) * q.integral) END AS p
      FROM s LEFT JOIN q ON {join_on})
SELECT {columns}, CASE WHEN p < 0.05 THEN 'Yes' ELSE 'No' END AS significant FROM r
"""


WELCH_TTEST_AGE_SQL = _welch_sql(
    "SELECT CAST(age AS DOUBLE) AS x, NOT income AS hi FROM census_clean", [], "n1, n2, mean1, mean2, t, df, p"
)

WELCH_TTEST_ALL_SQL = _welch_sql(
    " UNION ALL ".join(f"SELECT '{c}' AS variable, CAST({c} AS DOUBLE) AS x, NOT income AS hi FROM census_clean" for c in NUMERIC_MEASURES),
    ["variable"],
    "variable, mean1 AS mean_high, mean2 AS mean_low, t, p",
)

WELCH_TTEST_BY_GROUP_SQL = _welch_sql(
    "SELECT occupation, CAST(hours_per_week AS DOUBLE) AS x, NOT income AS hi FROM census_clean", ["occupation"],
    "occupation, n1, n2, t, df, p",
)

WELCH_TTEST_HOURS_BY_EDUCATION_SQL = _welch_sql(
    "SELECT education, CAST(hours_per_week AS DOUBLE) AS x, NOT income AS hi FROM census_clean", ["education"],
    "education, n1, n2, mean1, mean2, t, df, p",
)

WELCH_TTEST_BY_SELECTION_SQL = _welch_sql(
    "WITH "
    + SELECTION_PASSING_SQL
    + " SELECT s.selection_id, CAST(p.age AS DOUBLE) AS x, NOT p.income AS hi FROM sel s LEFT JOIN passing p USING (selection_id)",
    ["selection_id"],
    "selection_id, n1, n2, t, df, p",
)
