"""Distribution jobs: box-plot statistics, outliers, histograms and kernel density curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.operators.distribution import box_fences, box_stats, histogram, kde_curves
from tabulark.plans.common import clean_labelled
from tabulark.sources import tables

HIST_BINS = 30
KDE_POINTS = 200

_LABELLED = "(SELECT *, CASE WHEN income THEN '<=50K' ELSE '>50K' END AS income_label FROM census_clean)"


def _box_sql(keys: str, x: str, q: str) -> str:
    """Box statistics in DuckDB SQL; ``q`` is a quantile template over column ``x``."""
    return f"""
WITH base AS (SELECT {keys}, CAST({x} AS DOUBLE) AS x FROM {_LABELLED}),
qs AS (SELECT {keys}, count(*) AS rows, {q.format(p=0.25)} AS q1, {q.format(p=0.5)} AS median, {q.format(p=0.75)} AS q3
       FROM base GROUP BY {keys}),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM qs)
SELECT {', '.join('f.' + k.strip() for k in keys.split(','))}, f.rows, f.q1, f.median, f.q3,
       min(b.x) FILTER (WHERE b.x >= f.lo) AS whisker_low, max(b.x) FILTER (WHERE b.x <= f.hi) AS whisker_high,
       count(*) FILTER (WHERE b.x < f.lo OR b.x > f.hi) AS outliers
FROM f JOIN base b USING ({keys})
GROUP BY ALL
"""


_LINEAR = "quantile_cont(x, {p})"


def box_stats_hours_by_income(spark: SparkSession, location: str) -> DataFrame:
    """Box statistics of weekly hours per income class (linear quartiles)."""
    df = clean_labelled(spark, location)
    return box_stats(df, ["income_label"], "hours_per_week", method="linear")


BOX_STATS_HOURS_BY_INCOME_SQL = _box_sql("income_label", "hours_per_week", _LINEAR)


def box_stats_hours_by_occupation(spark: SparkSession, location: str) -> DataFrame:
    """Box statistics of weekly hours per occupation, a skewed key, from value counts."""
    df = tables.census_clean(spark, location)
    return box_stats(df, ["occupation"], "hours_per_week", method="linear")


BOX_STATS_HOURS_BY_OCCUPATION_SQL = _box_sql("occupation", "hours_per_week", _LINEAR)


def box_stats_age_by_education_income(spark: SparkSession, location: str) -> DataFrame:
    """Box statistics of age per (education, income class) with midpoint-rule (Hazen) quartiles."""
    df = clean_labelled(spark, location)
    return box_stats(df, ["education", "income_label"], "age", method="hazen")


# Hazen quantile: position h = n p + 0.5 clamped to [1, n], linear between order statistics.
_HAZEN = (
    "(list_sort(list(x))[CAST(floor(least(greatest(count(*) * {p} + 0.5, 1), count(*))) AS BIGINT)]"
    " + (least(greatest(count(*) * {p} + 0.5, 1), count(*)) - floor(least(greatest(count(*) * {p} + 0.5, 1), count(*))))"
    " * (list_sort(list(x))[CAST(least(floor(least(greatest(count(*) * {p} + 0.5, 1), count(*))) + 1, count(*)) AS BIGINT)]"
    " - list_sort(list(x))[CAST(floor(least(greatest(count(*) * {p} + 0.5, 1), count(*))) AS BIGINT)]))"
)

BOX_STATS_AGE_BY_EDUCATION_INCOME_SQL = _box_sql("education, income_label", "age", _HAZEN)


def box_outliers(spark: SparkSession, location: str) -> DataFrame:
    """Records whose weekly hours lie strictly outside their income class's fences.

    The fence table has one row per income class (two rows), so it is broadcast to the scan.
    """
    df = clean_labelled(spark, location)
    fences = box_fences(df, ["income_label"], "hours_per_week", method="linear")
    joined = df.join(F.broadcast(fences), "income_label")
    out = joined.where((F.col("hours_per_week") < F.col("lower_fence")) | (F.col("hours_per_week") > F.col("upper_fence")))
    return out.select("record_id", "income_label", "hours_per_week", "lower_fence", "upper_fence")


BOX_OUTLIERS_SQL = f"""
WITH base AS (SELECT * FROM {_LABELLED}),
f AS (SELECT income_label, quantile_cont(hours_per_week, 0.25) AS q1, quantile_cont(hours_per_week, 0.75) AS q3
      FROM base GROUP BY income_label)
SELECT b.record_id, b.income_label, b.hours_per_week, f.q1 - 1.5 * (f.q3 - f.q1) AS lower_fence,
       f.q3 + 1.5 * (f.q3 - f.q1) AS upper_fence
FROM base b JOIN f USING (income_label)
WHERE b.hours_per_week < f.q1 - 1.5 * (f.q3 - f.q1) OR b.hours_per_week > f.q3 + 1.5 * (f.q3 - f.q1)
"""


def histogram_age_hours(spark: SparkSession, location: str) -> DataFrame:
    """30-bin histograms of age and weekly hours between each column's min and max."""
    df = tables.census_clean(spark, location)
    return histogram(df, ["age", "hours_per_week"], bins=HIST_BINS)


def _hist_sql(col_expr: str, group: str | None) -> str:
    g = f"{group}, " if group else ""
    return f"""
WITH base AS (SELECT {g}{col_expr} FROM {_LABELLED}),
long AS (SELECT {g}column_name, x FROM base),
r0 AS (SELECT column_name, min(x) AS lo0, max(x) AS hi0 FROM long GROUP BY column_name),
r AS (SELECT column_name, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
c AS (SELECT {g}l.column_name, CAST(least(floor(30 * (l.x - r.lo) / (r.hi - r.lo)) + 1, 30) AS INTEGER) AS bin, count(*) AS rows
      FROM long l JOIN r USING (column_name) GROUP BY ALL),
grid AS (SELECT {'gs.' + group + ', ' if group else ''}r.column_name, r.lo, r.hi, CAST(b.bin AS INTEGER) AS bin
         FROM r CROSS JOIN range(1, 31) b(bin) {'JOIN (SELECT DISTINCT column_name, ' + group + ' FROM long) gs USING (column_name)' if group else ''})
SELECT {g}grid.column_name, grid.bin, grid.lo + (grid.bin - 1) * (grid.hi - grid.lo) / 30 AS bin_low,
       grid.lo + grid.bin * (grid.hi - grid.lo) / 30 AS bin_high, coalesce(c.rows, 0) AS rows
FROM grid LEFT JOIN c USING ({g}column_name, bin)
"""


HISTOGRAM_AGE_HOURS_SQL = _hist_sql(
    "unnest(['age', 'hours_per_week']) AS column_name, unnest([CAST(age AS DOUBLE), CAST(hours_per_week AS DOUBLE)]) AS x", None
)


def histogram_by_income(spark: SparkSession, location: str) -> DataFrame:
    """30-bin age histograms per income class on bin edges shared by both classes."""
    df = clean_labelled(spark, location)
    out = histogram(df, ["age"], bins=HIST_BINS, group_col="income_label")
    return out.select("income_label", "bin", "bin_low", "bin_high", "rows")


HISTOGRAM_BY_INCOME_SQL = (
    "SELECT income_label, bin, bin_low, bin_high, rows FROM ("
    + _hist_sql("'age' AS column_name, CAST(age AS DOUBLE) AS x", "income_label")
    + ")"
)


def kde_curve(spark: SparkSession, location: str) -> DataFrame:
    """Gaussian kernel density of age and weekly hours on 200 points, scaled to 30-bin counts."""
    df = tables.census_clean(spark, location)
    return kde_curves(df, ["age", "hours_per_week"], points=KDE_POINTS, bins=HIST_BINS)


KDE_CURVE_SQL = """
WITH long AS (
  SELECT unnest(['age', 'hours_per_week']) AS column_name, unnest([CAST(age AS DOUBLE), CAST(hours_per_week AS DOUBLE)]) AS x
  FROM census_clean),
s AS (SELECT column_name, count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM long GROUP BY column_name
      HAVING count(*) >= 2 AND stddev_samp(x) > 0),
g AS (SELECT s.*, p.point, s.lo + (p.point - 1) * (s.hi - s.lo) / 199 AS gx, s.sd * pow(s.n, -0.2) AS h
      FROM s CROSS JOIN range(1, 201) p(point)),
v AS (SELECT column_name, x, count(*) AS c FROM long GROUP BY ALL)
SELECT g.column_name, CAST(g.point AS INTEGER) AS point, g.gx AS x,
       sum(v.c * exp(-pow((g.gx - v.x) / g.h, 2) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density,
       sum(v.c * exp(-pow((g.gx - v.x) / g.h, 2) / 2)) / (g.n * g.h * sqrt(2 * pi())) * g.n * (g.hi - g.lo) / 30 AS count_scaled
FROM g JOIN v USING (column_name)
GROUP BY g.column_name, g.point, g.gx, g.n, g.h, g.hi, g.lo
"""
