"""Findings on income that take other differences between people, and the survey's weights, into account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.schema import TEXT_COLUMNS
from tabulark.sources import tables


def adjusted_income_gap(spark: SparkSession, location: str) -> DataFrame:
    """High-income share of each sex, overall and among people alike in education, occupation and age decade.

    Only groups of alike people that have every sex count for the second share, each by its size.
    """
    alike = ["education", "occupation", F.expr("age div 10").alias("decade")]
    counts = tables.census_clean(spark, location).groupBy("sex", *alike).agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("income")).alias("high"))
    sexes = counts.agg(F.count_distinct("sex").alias("sexes"))
    cells = counts.groupBy("education", "occupation", "decade").agg(F.sum("n").alias("size"), F.count(F.lit(1)).alias("present"))
    # ``sexes`` is a single row.
    comparable = cells.join(F.broadcast(sexes), F.col("present") == F.col("sexes")).select("education", "occupation", "decade", "size")
    joined = counts.join(comparable, ["education", "occupation", "decade"], "left")
    return joined.groupBy("sex").agg(
        F.sum("n").alias("rows"),
        (100.0 * F.sum("high") / F.sum("n")).alias("high_income_pct"),
        F.coalesce(F.sum(F.when(F.col("size").isNotNull(), F.col("n"))), F.lit(0)).alias("comparable_rows"),
        (F.sum(100.0 * F.col("high") / F.col("n") * F.col("size")) / F.sum("size")).alias("adjusted_pct"),
    )


ADJUSTED_INCOME_GAP_SQL = """
WITH r AS (SELECT *, age // 10 AS decade FROM census_clean),
c AS (SELECT education, occupation, decade, count(*) AS size FROM r GROUP BY ALL HAVING count(DISTINCT sex) = (SELECT count(DISTINCT sex) FROM r)),
s AS (SELECT sex, size, count(*) AS n, avg(CAST(NOT income AS INTEGER)) AS p FROM r JOIN c USING (education, occupation, decade) GROUP BY sex, education, occupation, decade, size)
SELECT a.sex, a.rows, a.high_income_pct, CAST(coalesce(b.n, 0) AS BIGINT) AS comparable_rows, b.adjusted_pct
FROM (SELECT sex, count(*) AS rows, 100.0 * avg(CAST(NOT income AS INTEGER)) AS high_income_pct FROM r GROUP BY sex) a
LEFT JOIN (SELECT sex, sum(n) AS n, 100.0 * sum(p * size) / sum(size) AS adjusted_pct FROM s GROUP BY sex) b USING (sex)
"""

_GROUPINGS = [c for c in TEXT_COLUMNS if c != "income"]


def population_estimates(spark: SparkSession, location: str) -> DataFrame:
    """People that each group stands for by the survey weights, their high-income share and its margin of error (95 %).

    Sums of weights and of their squares, apart for high incomes, give all of it in one pass.
    """
    weight, high = F.col("fnlwgt"), ~F.col("income")
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in _GROUPINGS]))
    rows = tables.census_clean(spark, location).select(values, high.alias("high"), weight.alias("w"), (weight.cast("double") * weight).alias("w2"))
    total = lambda of, when=None: F.coalesce(F.sum(F.when(when, F.col(of)) if when is not None else F.col(of)), F.lit(0))
    sums = rows.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("records"), total("w").alias("persons"), total("w", F.col("high")).alias("rich"),
        total("w2", F.col("high")).alias("rich2"), total("w2", ~F.col("high")).alias("rest2"),
    )
    p = F.when(F.col("persons") > 0, F.col("rich") / F.col("persons"))
    spread = F.sqrt(F.col("rich2") * (1 - p) * (1 - p) + F.col("rest2") * p * p)
    return sums.select(
        "column_name", "value", "records", "persons", (100 * p).alias("high_income_pct"), F.when(F.col("persons") > 0, 196 * spread / F.col("persons")).alias("margin")
    )


POPULATION_ESTIMATES_SQL = "WITH r AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, CAST(fnlwgt AS DOUBLE) AS w, CAST(NOT income AS INTEGER) AS y FROM census_clean" for c in _GROUPINGS
) + """), g AS (SELECT column_name, value, count(*) AS records, sum(w) AS persons, CASE WHEN sum(w) > 0 THEN sum(w * y) / sum(w) END AS p FROM r GROUP BY ALL)
SELECT column_name, value, records, CAST(persons AS BIGINT) AS persons, 100 * any_value(p) AS high_income_pct,
       CASE WHEN persons > 0 THEN 196 * sqrt(sum((w * (y - p)) ** 2)) / persons END AS margin
FROM r JOIN g USING (column_name, value) GROUP BY column_name, value, records, persons
"""
