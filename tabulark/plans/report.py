"""KPI report: the four headline KPIs of the processed table written as a Markdown file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.functions.formatting import exact_ratio_one_decimal, thousands
from tabulark.session import run_dir, table_tag
from tabulark.sources import sinks, tables


def kpi_report_lines(df: DataFrame) -> DataFrame:
    """(line_no, line): title, records, mean age, mean weekly hours and high-income share.

    The means and the share are formed from exact integer totals and rounded to one decimal
    (halves up). With no rows the means read ``n/a`` and the share 0.0.
    """
    totals = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("age").alias("s_age"),
        F.sum("hours_per_week").alias("s_hours"),
        F.count_if(~F.col("income")).alias("high"),
    )
    na = F.lit("n/a")
    n = F.col("n")
    age = F.when(n > 0, exact_ratio_one_decimal(F.col("s_age"), n)).otherwise(na)
    hours = F.when(n > 0, exact_ratio_one_decimal(F.col("s_hours"), n)).otherwise(na)
    share = F.when(n > 0, exact_ratio_one_decimal(F.col("high"), n, scale=100)).otherwise(F.lit("0.0"))
    lines = F.array(
        F.lit("# KPI report"),
        F.concat(F.lit("- Records: "), thousands(n)),
        F.concat(F.lit("- Mean age: "), age, F.lit(" years")),
        F.concat(F.lit("- Mean weekly hours: "), hours, F.lit(" hours")),
        F.concat(F.lit("- High income (>50K) share: "), share, F.lit(" %")),
    )
    return totals.select(F.posexplode(lines).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def write_kpi_report(df: DataFrame, path: str) -> DataFrame:
    """Write the report as one UTF-8 Markdown file at ``path``; return its lines."""
    lines = kpi_report_lines(df)
    sinks.write_text_lines(lines, path)
    return lines


def kpi_markdown_report(spark: SparkSession, location: str) -> DataFrame:
    """The KPI report lines of the processed table; the report file is written as well."""
    path = run_dir(spark, "reports", table_tag(location)) + "/kpi_report.md"
    return write_kpi_report(tables.census_clean(spark, location), path)


KPI_MARKDOWN_REPORT_SQL = """
WITH t AS (SELECT count(*) AS n, sum(age) AS s_age, sum(hours_per_week) AS s_hours, count(*) FILTER (WHERE NOT income) AS high FROM census_clean)
SELECT * FROM (
  SELECT 1 AS line_no, '# KPI report' AS line FROM t
  UNION ALL SELECT 2, '- Records: ' || format('{:,}', n) FROM t
  UNION ALL SELECT 3, '- Mean age: ' || CASE WHEN n > 0 THEN printf('%.1f', round(CAST(s_age AS DECIMAL(38,10)) / n, 1)) ELSE 'n/a' END || ' years' FROM t
  UNION ALL SELECT 4, '- Mean weekly hours: ' || CASE WHEN n > 0 THEN printf('%.1f', round(CAST(s_hours AS DECIMAL(38,10)) / n, 1)) ELSE 'n/a' END || ' hours' FROM t
  UNION ALL SELECT 5, '- High income (>50K) share: ' || CASE WHEN n > 0 THEN printf('%.1f', round(CAST(high * 100 AS DECIMAL(38,10)) / n, 1)) ELSE '0.0' END || ' %' FROM t
)
"""
