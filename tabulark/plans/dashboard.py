"""Dashboard jobs: KPIs, facet filters and the tables behind the group-comparison charts.

income in census_clean is boolean with true meaning ``<=50K``; the high-income class is false.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulark.functions.labels import decode_label
from tabulark.operators import facets as FC
from tabulark.operators import sampling, summary
from tabulark.operators import quantiles as Q
from tabulark.operators.distribution import (
    bootstrap_mean_ci_from_counts,
    box_stats_from_counts,
    histogram_from_counts,
    kde_curves_from_counts,
)
from tabulark.operators.inference import corr_pairs
from tabulark.plans.common import clean_labelled, default_selection_id
from tabulark.schema import HIGH_INCOME, LOW_INCOME, NUMERIC_MEASURES
from tabulark.session import run_dir
from tabulark.sources import tables

SCATTER_CAP = 3000
FACET_LISTS = {"income_label": "incomes", "sex": "sexes", "race": "races"}


def kpi_summary(spark: SparkSession, location: str) -> DataFrame:
    """Headline KPIs over all processed records: rows, mean age, mean weekly hours, percent >50K."""
    df = tables.census_clean(spark, location)
    return df.agg(*summary.kpi_aggregates(F.col("age"), F.col("hours_per_week"), ~F.col("income")))


KPI_SUMMARY_SQL = """
SELECT count(*) AS rows, avg(age) AS mean_age, avg(hours_per_week) AS mean_hours,
       coalesce(100.0 * count(*) FILTER (WHERE NOT income) / nullif(count(*), 0), 0.0) AS high_income_pct
FROM census_clean
"""


def hours_by_occupation_income(spark: SparkSession, location: str) -> DataFrame:
    """Mean weekly hours per (occupation, income class), ranked from the highest mean."""
    df = clean_labelled(spark, location)
    g = summary.group_mean(df, ["occupation", "income_label"], "hours_per_week", "mean_hours")
    return summary.rank_rows(g, [F.col("mean_hours").desc(), F.col("occupation"), F.col("income_label")])


HOURS_BY_OCCUPATION_INCOME_SQL = """
SELECT occupation, income_label, count(*) AS rows, avg(hours_per_week) AS mean_hours,
       CAST(row_number() OVER (ORDER BY avg(hours_per_week) DESC, occupation, income_label) AS INTEGER) AS position
FROM (SELECT *, CASE WHEN income THEN '<=50K' ELSE '>50K' END AS income_label FROM census_clean)
GROUP BY occupation, income_label
"""


def age_by_education(spark: SparkSession, location: str) -> DataFrame:
    """Mean age per education level, position 1 for the youngest."""
    df = tables.census_clean(spark, location)
    g = summary.group_mean(df, ["education"], "age", "mean_age")
    return summary.rank_rows(g, [F.col("mean_age"), F.col("education")])


AGE_BY_EDUCATION_SQL = """
SELECT education, count(*) AS rows, avg(age) AS mean_age,
       CAST(row_number() OVER (ORDER BY avg(age), education) AS INTEGER) AS position
FROM census_clean GROUP BY education
"""


def sex_income_counts(spark: SparkSession, location: str) -> DataFrame:
    """Record counts per (sex, income class)."""
    df = clean_labelled(spark, location)
    return df.groupBy("sex", "income_label").agg(F.count(F.lit(1)).alias("rows"))


SEX_INCOME_COUNTS_SQL = """
SELECT sex, CASE WHEN income THEN '<=50K' ELSE '>50K' END AS income_label, count(*) AS rows
FROM census_clean GROUP BY ALL
"""


def sex_income_crosstab(spark: SparkSession, location: str) -> DataFrame:
    """Sex against income class, one column per class, zeros where a pair is absent."""
    df = tables.census_clean(spark, location)
    wide = df.groupBy("sex").pivot("income", [True, False]).agg(F.count(F.lit(1)))
    low = F.coalesce(F.col("true"), F.lit(0)).cast("long")
    high = F.coalesce(F.col("false"), F.lit(0)).cast("long")
    return wide.select("sex", low.alias("low"), high.alias("high"), (low + high).alias("total"))


SEX_INCOME_CROSSTAB_SQL = """
SELECT sex, count(*) FILTER (WHERE income) AS low, count(*) FILTER (WHERE NOT income) AS high, count(*) AS total
FROM census_clean GROUP BY sex
"""


def facet_values(spark: SparkSession, location: str) -> DataFrame:
    """Distinct values offered by the income, sex and race filters, over all records."""
    df = clean_labelled(spark, location)
    pairs = F.inline(
        F.array(
            F.struct(F.lit("income").alias("facet"), F.col("income_label").alias("value")),
            F.struct(F.lit("sex").alias("facet"), F.col("sex").alias("value")),
            F.struct(F.lit("race").alias("facet"), F.col("race").alias("value")),
        )
    )
    return df.select(pairs).distinct()


FACET_VALUES_SQL = """
SELECT DISTINCT 'income' AS facet, CASE WHEN income THEN '<=50K' ELSE '>50K' END AS value FROM census_clean
UNION SELECT DISTINCT 'sex', sex FROM census_clean
UNION SELECT DISTINCT 'race', race FROM census_clean
"""


def apply_selection(df: DataFrame, incomes: list | None, sexes: list | None, races: list | None) -> DataFrame:
    """Filter processed records by one selection; empty or missing lists do not filter.

    The income list is in display form and is turned into a predicate on the boolean column,
    so every facet predicate is an IN-list that reaches the Parquet scan.
    """
    cond = F.lit(True)
    if incomes:
        flags = [v for v, text in ((True, LOW_INCOME), (False, HIGH_INCOME)) if text in incomes]
        cond = cond & (F.col("income").isin(flags) if flags else F.lit(False))
    if sexes:
        cond = cond & F.col("sex").isin(list(sexes))
    if races:
        cond = cond & F.col("race").isin(list(races))
    return df.where(cond)


def facet_filter(spark: SparkSession, location: str, selection_id: int | None = None) -> DataFrame:
    """Processed records that pass one saved selection (default: the smallest selection id)."""
    if selection_id is None:
        selection_id = default_selection_id(spark, location)
    sel = tables.facet_selections(spark, location).where(F.col("selection_id") == F.lit(selection_id)).first()
    df = tables.census_clean(spark, location)
    if sel is None:
        return df.where(F.lit(False))
    return apply_selection(df, sel["incomes"], sel["sexes"], sel["races"])


FACET_FILTER_SQL = """
WITH s AS (SELECT * FROM facet_selections ORDER BY selection_id LIMIT 1)
SELECT c.* FROM census_clean c, s WHERE
  (s.incomes IS NULL OR len(s.incomes) = 0 OR list_contains(s.incomes, CASE WHEN c.income THEN '<=50K' ELSE '>50K' END)) AND
  (s.sexes IS NULL OR len(s.sexes) = 0 OR list_contains(s.sexes, c.sex)) AND
  (s.races IS NULL OR len(s.races) = 0 OR list_contains(s.races, c.race))
"""


def _facet_partials(df: DataFrame, keep: list[str], sums: dict) -> DataFrame:
    return df.groupBy("income_label", "sex", "race", *keep).agg(*[c.alias(k) for k, c in sums.items()])


def kpi_by_selection(spark: SparkSession, location: str) -> DataFrame:
    """Dashboard KPIs for every saved selection; a selection passing nothing has 0 rows and null means."""
    df = clean_labelled(spark, location)
    sums = {
        "rows": F.count(F.lit(1)),
        "sum_age": F.sum("age"),
        "sum_hours": F.sum("hours_per_week"),
        "high_rows": F.count_if(~F.col("income")),
    }
    partials = _facet_partials(df, [], sums)
    sels = tables.facet_selections(spark, location)
    matched = FC.match_selections(sels, partials, FACET_LISTS, [], list(sums))
    out = sels.select("selection_id", "name").join(matched, "selection_id", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    return out.select(
        "selection_id",
        "name",
        rows.alias("rows"),
        (F.col("sum_age") / F.col("rows")).alias("mean_age"),
        (F.col("sum_hours") / F.col("rows")).alias("mean_hours"),
        F.coalesce(F.try_divide(100.0 * F.col("high_rows"), F.col("rows").cast("double")), F.lit(0.0)).alias("high_income_pct"),
    )


# Common table expressions for DuckDB: every (selection, record) pair where the record passes.
SELECTION_PASSING_SQL = """
sel AS (SELECT * FROM facet_selections),
lab AS (SELECT *, CASE WHEN income THEN '<=50K' ELSE '>50K' END AS income_label FROM census_clean),
passing AS (
  SELECT s.selection_id, l.* FROM sel s JOIN lab l ON
    (s.incomes IS NULL OR len(s.incomes) = 0 OR list_contains(s.incomes, l.income_label)) AND
    (s.sexes IS NULL OR len(s.sexes) = 0 OR list_contains(s.sexes, l.sex)) AND
    (s.races IS NULL OR len(s.races) = 0 OR list_contains(s.races, l.race))
)
"""

KPI_BY_SELECTION_SQL = (
    "WITH "
    + SELECTION_PASSING_SQL
    + """
SELECT s.selection_id, s.name, count(p.selection_id) AS rows, avg(p.age) AS mean_age, avg(p.hours_per_week) AS mean_hours,
       coalesce(100.0 * count(p.selection_id) FILTER (WHERE NOT p.income) / nullif(count(p.selection_id), 0), 0.0) AS high_income_pct
FROM sel s LEFT JOIN passing p ON s.selection_id = p.selection_id
GROUP BY s.selection_id, s.name
"""
)


def hours_by_occupation_income_by_selection(spark: SparkSession, location: str) -> DataFrame:
    """The ranked occupation-by-income hours table for every saved selection."""
    df = clean_labelled(spark, location).withColumn("_income_label", F.col("income_label"))
    sums = {"rows": F.count(F.lit(1)), "sum_hours": F.sum("hours_per_week")}
    partials = _facet_partials(df, ["occupation", "_income_label"], sums)
    sels = tables.facet_selections(spark, location)
    matched = FC.match_selections(sels, partials, FACET_LISTS, ["occupation", "_income_label"], list(sums))
    out = matched.select(
        "selection_id",
        "occupation",
        F.col("_income_label").alias("income_label"),
        F.col("rows").cast("long").alias("rows"),
        (F.col("sum_hours") / F.col("rows")).alias("mean_hours"),
    )
    w = Window.partitionBy("selection_id").orderBy(F.col("mean_hours").desc(), "occupation", "income_label")
    return out.withColumn("position", F.row_number().over(w).cast("int"))


HOURS_BY_OCCUPATION_INCOME_BY_SELECTION_SQL = (
    "WITH "
    + SELECTION_PASSING_SQL
    + """
SELECT selection_id, occupation, income_label, count(*) AS rows, avg(hours_per_week) AS mean_hours,
       CAST(row_number() OVER (PARTITION BY selection_id ORDER BY avg(hours_per_week) DESC, occupation, income_label) AS INTEGER) AS position
FROM passing GROUP BY selection_id, occupation, income_label
"""
)


def income_share_by_country(spark: SparkSession, location: str) -> DataFrame:
    """Percent high income, mean age and mean hours per native country (a skewed key)."""
    df = tables.census_clean(spark, location)
    return df.groupBy("native_country").agg(
        F.count(F.lit(1)).alias("rows"),
        (100.0 * F.count_if(~F.col("income")) / F.count(F.lit(1))).alias("high_income_pct"),
        F.avg("age").alias("mean_age"),
        F.avg("hours_per_week").alias("mean_hours"),
    )


INCOME_SHARE_BY_COUNTRY_SQL = """
SELECT native_country, count(*) AS rows, 100.0 * count(*) FILTER (WHERE NOT income) / count(*) AS high_income_pct,
       avg(age) AS mean_age, avg(hours_per_week) AS mean_hours
FROM census_clean GROUP BY native_country
"""


def kpi_by_facet_combination(spark: SparkSession, location: str) -> DataFrame:
    """KPIs for every grouping set over (income_label, sex, race); a null facet means any value."""
    df = clean_labelled(spark, location)
    facets = ["income_label", "sex", "race"]
    # Records are reduced to additive totals per facet combination first; the cube then works on
    # that small table, instead of expanding every record into eight grouping-set copies.
    partial = df.groupBy(*facets).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("age").alias("_age"),
        F.sum("hours_per_week").alias("_hours"),
        F.count_if(~F.col("income")).alias("_high"),
    )
    cube = partial.cube(*facets).agg(*[F.sum(c).alias(c) for c in ["_n", "_age", "_hours", "_high"]])
    return cube.select(
        *facets,
        F.col("_n").cast("long").alias("rows"),
        (F.col("_age") / F.col("_n")).alias("mean_age"),
        (F.col("_hours") / F.col("_n")).alias("mean_hours"),
        (100.0 * F.col("_high") / F.col("_n")).alias("high_income_pct"),
    )


KPI_BY_FACET_COMBINATION_SQL = """
SELECT income_label, sex, race, count(*) AS rows, avg(age) AS mean_age, avg(hours_per_week) AS mean_hours,
       100.0 * count(*) FILTER (WHERE NOT income) / count(*) AS high_income_pct
FROM (SELECT *, CASE WHEN income THEN '<=50K' ELSE '>50K' END AS income_label FROM census_clean)
GROUP BY CUBE (income_label, sex, race)
"""


def point_density(spark: SparkSession, location: str) -> DataFrame:
    """Records per (age, weekly hours) point, and how many of them are high income."""
    df = tables.census_clean(spark, location)
    return df.groupBy("age", "hours_per_week").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("income")).alias("high_rows")
    )


POINT_DENSITY_SQL = """
SELECT age, hours_per_week, count(*) AS rows, count(*) FILTER (WHERE NOT income) AS high_rows
FROM census_clean GROUP BY age, hours_per_week
"""


def scatter_sample(spark: SparkSession, location: str) -> DataFrame:
    """A seeded sample of exactly min(3000, n) records with the scatter plot's columns."""
    df = clean_labelled(spark, location)
    picked = sampling.capped_sample(df, SCATTER_CAP, seed=42)
    return picked.select("record_id", "age", "hours_per_week", "income_label", "workclass", "education_num", "occupation")


SCATTER_SAMPLE_SQL = """
SELECT record_id, age, hours_per_week, CASE WHEN income THEN '<=50K' ELSE '>50K' END AS income_label,
       workclass, education_num, occupation
FROM census_clean
ORDER BY ('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8))::UBIGINT, record_id
LIMIT 3000
"""


def decode_income_label(spark: SparkSession, location: str) -> DataFrame:
    """record_id and the display label of its stored boolean income."""
    df = tables.census_clean(spark, location)
    return df.select("record_id", decode_label(F.col("income")).alias("income_label"))


DECODE_INCOME_LABEL_SQL = """
SELECT record_id, CASE WHEN income THEN '<=50K' WHEN NOT income THEN '>50K' END AS income_label FROM census_clean
"""


def dashboard_refresh(spark: SparkSession, location: str, selection_id: int | None = None) -> DataFrame:
    """Everything the dashboard shows for one selection, as one long table.

    Rows are (chart, key_a, key_b, metric, value), all over the records passing the selection: the
    four KPIs, mean hours by occupation and income, counts by sex and income, box statistics of hours
    by income and of age by education and income, mean age by education with its confidence
    interval, 30-bin histograms and density curves of age and hours, the number of records at each
    point of age and hours, the correlation matrix and the sample for the scatter plot.

    Most charts come from one grouping of the records by the few columns that they show, which is
    small however many records there are and is written once for all of them. Only the correlations
    and the sample read the records again.
    """
    passing = facet_filter(spark, location, selection_id).withColumn("income_label", decode_label(F.col("income")))
    columns = ["age", "hours_per_week"]
    grouped = passing.groupBy("education", "occupation", "sex", "income", "income_label", *columns).agg(F.count(F.lit(1)).alias("records"))
    folder = run_dir(spark, "dashboard")
    grouped.write.parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")
    rows = F.sum("records").alias("rows")

    def mean(column: str):
        measure = F.col(column)
        return F.sum(measure * F.col("records")) / F.sum(F.when(measure.isNotNull(), F.col("records")))

    def long(df: DataFrame, chart: str, key_a, key_b, metrics: list[str]) -> DataFrame:
        entries = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
        a = F.col(key_a).cast("string") if key_a else F.lit(None).cast("string")
        b = F.col(key_b).cast("string") if key_b else F.lit(None).cast("string")
        return df.select(F.lit(chart).alias("chart"), a.alias("key_a"), b.alias("key_b"), F.inline(F.array(*entries)))

    high = F.sum(F.when(~F.col("income"), F.col("records")))
    kpis = cells.agg(
        F.coalesce(F.sum("records"), F.lit(0)).alias("rows"),
        mean("age").alias("mean_age"),
        mean("hours_per_week").alias("mean_hours"),
        F.coalesce(100.0 * high / F.sum("records"), F.lit(0.0)).alias("high_income_pct"),
    )
    hours = cells.dropna(subset=["occupation", "income_label"]).groupBy("occupation", "income_label").agg(rows, mean("hours_per_week").alias("mean_hours"))
    counts = cells.groupBy("sex", "income_label").agg(rows)
    ages = cells.dropna(subset=["education"]).groupBy("education").agg(rows, mean("age").alias("mean_age"))
    points = cells.groupBy(*columns).agg(rows, F.coalesce(high, F.lit(0)).alias("high_rows"))
    hours_boxes = box_stats_from_counts(Q.value_counts(cells, ["income_label"], "hours_per_week", "records"), ["income_label"])
    by_education = ["education", "income_label"]
    age_boxes = box_stats_from_counts(Q.value_counts(cells, by_education, "age", "records"), by_education, method="hazen")
    intervals = bootstrap_mean_ci_from_counts(Q.value_counts(cells, ["education"], "age", "records"), ["education"])
    values = Q.unpivot_value_counts(cells, columns, rows="records")
    correlations = corr_pairs(passing, NUMERIC_MEASURES, upper_only=False)
    sample = sampling.capped_sample(passing, SCATTER_CAP, seed=42)

    box = ["rows", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"]
    parts = [
        long(kpis, "kpi", None, None, ["rows", "mean_age", "mean_hours", "high_income_pct"]),
        long(hours, "hours_by_occupation_income", "occupation", "income_label", ["rows", "mean_hours"]),
        long(counts, "sex_income_counts", "sex", "income_label", ["rows"]),
        long(hours_boxes, "box_hours_by_income", "income_label", None, box),
        long(age_boxes, "box_age_by_education_income", "education", "income_label", box),
        long(ages, "age_by_education", "education", None, ["rows", "mean_age"]),
        long(intervals, "age_interval_by_education", "education", None, ["ci_low", "ci_high"]),
        long(histogram_from_counts(values, [], bins=30), "histogram", "column_name", "bin", ["bin_low", "bin_high", "rows"]),
        long(kde_curves_from_counts(values), "density_curve", "column_name", "point", ["x", "density", "count_scaled"]),
        long(points, "point_density", "age", "hours_per_week", ["rows", "high_rows"]),
        long(correlations, "correlation", "col_a", "col_b", ["r"]),
        long(sample, "scatter_sample", "record_id", "income_label", ["age", "hours_per_week", "education_num"]),
    ]
    return functools.reduce(DataFrame.unionByName, parts)


def box_stats_hours_by_income_by_selection(spark: SparkSession, location: str) -> DataFrame:
    """Box statistics of weekly hours per income class within every saved selection.

    Records are reduced to counts per (facet combination, hours value); each selection sums the
    counts of the combinations it passes, giving per-selection value counts from which exact
    quartiles, whiskers and outliers follow. One scan serves all selections, and the work after
    it is bounded by selections x classes x distinct hours.
    """
    df = clean_labelled(spark, location).withColumn("_income_label", F.col("income_label"))
    partials = df.groupBy("income_label", "sex", "race", "_income_label", F.col("hours_per_week").cast("double").alias(Q.VALUE)).agg(
        F.count(F.lit(1)).alias(Q.COUNT)
    )
    sels = tables.facet_selections(spark, location)
    matched = FC.match_selections(sels, partials, FACET_LISTS, ["_income_label", Q.VALUE], [Q.COUNT])
    boxes = box_stats_from_counts(matched, ["selection_id", "_income_label"], method="linear")
    return boxes.withColumnRenamed("_income_label", "income_label").withColumn("rows", F.col("rows").cast("long"))


BOX_STATS_HOURS_BY_INCOME_BY_SELECTION_SQL = (
    "WITH "
    + SELECTION_PASSING_SQL
    + """,
qs AS (SELECT selection_id, income_label, count(*) AS rows, quantile_cont(hours_per_week, 0.25) AS q1,
              quantile_cont(hours_per_week, 0.5) AS median, quantile_cont(hours_per_week, 0.75) AS q3
       FROM passing GROUP BY ALL),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM qs)
SELECT f.selection_id, f.income_label, f.rows, f.q1, f.median, f.q3,
       min(p.hours_per_week) FILTER (WHERE p.hours_per_week >= f.lo) * 1.0 AS whisker_low,
       max(p.hours_per_week) FILTER (WHERE p.hours_per_week <= f.hi) * 1.0 AS whisker_high,
       count(*) FILTER (WHERE p.hours_per_week < f.lo OR p.hours_per_week > f.hi) AS outliers
FROM f JOIN passing p USING (selection_id, income_label)
GROUP BY ALL
"""
)


def histogram_by_selection(spark: SparkSession, location: str) -> DataFrame:
    """30-bin histograms of age and weekly hours for every saved selection, on shared edges.

    Edges come from each column's range over all records, so a selection's bars line up with
    the unfiltered chart. Counts per (facet combination, column, value) are summed per
    selection, so one scan serves every selection; selections passing no rows get no rows.
    """
    df = clean_labelled(spark, location)
    columns = ["age", "hours_per_week"]
    everything = Q.unpivot_value_counts(df, columns)
    per_combo = Q.unpivot_value_counts(df, columns, group_cols=["income_label", "sex", "race"])
    sels = tables.facet_selections(spark, location)
    matched = FC.match_selections(sels, per_combo, FACET_LISTS, ["column_name", Q.VALUE], [Q.COUNT])
    out = histogram_from_counts(matched, ["selection_id"], bins=30, edges_from=everything)
    return out.select("selection_id", "column_name", "bin", "bin_low", "bin_high", "rows")


HISTOGRAM_BY_SELECTION_SQL = (
    "WITH "
    + SELECTION_PASSING_SQL
    + """,
lng AS (SELECT selection_id, unnest(['age', 'hours_per_week']) AS column_name,
               unnest([CAST(age AS DOUBLE), CAST(hours_per_week AS DOUBLE)]) AS x FROM passing),
alll AS (SELECT unnest(['age', 'hours_per_week']) AS column_name, unnest([CAST(age AS DOUBLE), CAST(hours_per_week AS DOUBLE)]) AS x FROM census_clean),
r0 AS (SELECT column_name, min(x) AS lo0, max(x) AS hi0 FROM alll GROUP BY column_name),
r AS (SELECT column_name, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
c AS (SELECT l.selection_id, l.column_name, CAST(least(floor(30 * (l.x - r.lo) / (r.hi - r.lo)) + 1, 30) AS INTEGER) AS bin, count(*) AS rows
      FROM lng l JOIN r USING (column_name) GROUP BY ALL),
g AS (SELECT DISTINCT selection_id, column_name FROM lng),
grid AS (SELECT g.selection_id, r.column_name, r.lo, r.hi, CAST(b.bin AS INTEGER) AS bin FROM g JOIN r USING (column_name) CROSS JOIN range(1, 31) b(bin))
SELECT grid.selection_id, grid.column_name, grid.bin, grid.lo + (grid.bin - 1) * (grid.hi - grid.lo) / 30 AS bin_low,
       grid.lo + grid.bin * (grid.hi - grid.lo) / 30 AS bin_high, coalesce(c.rows, 0) AS rows
FROM grid LEFT JOIN c USING (selection_id, column_name, bin)
"""
)
