"""Raw CSV parsing, quarantine and cleaning on small invented files, including malformed lines."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tabulark.operators import quality as QO
from tabulark.operators import summary
from tabulark.plans.report import kpi_report_lines

# Twelve invented census rows (no real person): row 9 repeats row 2, rows 10 and 11 are
# copies holding missing values, and the file ends with a blank line.
SMALL_CSV = """22, Private, 1000, HS-grad, 9, Single, Sales, Child, A, Female, 0, 0, 20, X, <=50K
27, Private, 1500, HS-grad, 9, Single, Craft, Alone, B, Male, 0, 0, 40, X, <=50K
31, Public, 1200, Bachelors, 13, Married, Sales, Spouse, A, Female, 0, 0, 38, Y, <=50K
36, Private, 900, HS-grad, 9, Married, Craft, Spouse, A, Male, 500, 0, 40, X, <=50K
54, Self, 2000, Bachelors, 13, Single, Sales, Alone, B, Male, 0, 0, 42, X, <=50K
41, Private, 1100, Bachelors, 13, Married, Sales, Spouse, A, Male, 7000, 0, 45, X, >50K
48, Self, 1800, Masters, 14, Married, Exec, Spouse, B, Female, 0, 0, 50, Y, >50K
58, Public, 1300, Masters, 14, Married, Exec, Spouse, A, Male, 15000, 0, 60, X, >50K
27, Private, 1500, HS-grad, 9, Single, Craft, Alone, B, Male, 0, 0, 40, X, <=50K
63, ?, 700, HS-grad, 9, Married, ?, Spouse, A, Male, 0, 0, 10, X, <=50K
63, ?, 700, HS-grad, 9, Married, ?, Spouse, A, Male, 0, 0, 10, X, <=50K
45, Private, 1600, Masters, 14, Single, Exec, Alone, B, Female, 0, 0, 55, ?, >50K

"""


def lines_frame(spark, text: str, name: str = "f1.csv"):
    rows = [(name, i + 1, line) for i, line in enumerate(text.split("\n")[:-1])]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_empty_table_kpis_and_report(spark):
    empty = spark.createDataFrame([], "age long, hours_per_week long, income boolean")
    k = empty.agg(*summary.kpi_aggregates(F.col("age"), F.col("hours_per_week"), ~F.col("income"))).first()
    assert (k["rows"], k["mean_age"], k["mean_hours"], k["high_income_pct"]) == (0, None, None, 0.0)
    lines = [r["line"] for r in kpi_report_lines(empty).orderBy("line_no").collect()]
    assert lines[2:] == ["- Mean age: n/a years", "- Mean weekly hours: n/a hours", "- High income (>50K) share: 0.0 %"]


def test_report_rounds_halves_up_on_exact_value(spark):
    df = spark.createDataFrame([(39, 10, True), (40, 10, True), (39, 10, True), (39, 10, False)], "age long, hours_per_week long, income boolean")
    lines = [r["line"] for r in kpi_report_lines(df).orderBy("line_no").collect()]
    assert lines[2] == "- Mean age: 39.3 years"  # exact mean 39.25
    assert lines[4] == "- High income (>50K) share: 25.0 %"
    big = spark.range(1234567).select(F.lit(30).cast("long").alias("age"), F.lit(40).cast("long").alias("hours_per_week"), F.lit(True).alias("income"))
    assert kpi_report_lines(big).where("line_no = 2").first()["line"] == "- Records: 1,234,567"


def test_cleaning_is_idempotent_and_dedup_keeps_first(spark):
    rows = [
        (3, 30, "a", None), (1, 30, "a", None), (2, 30, "a", "x"), (4, 31, "b", "y"), (5, 31, "b", "y"), (6, None, "c", "z"),
    ]
    df = spark.createDataFrame(rows, "record_id long, age long, w string, v string")
    cols = ["age", "w", "v"]
    first = {r["record_id"] for r in QO.first_occurrences(df, cols, ["record_id"]).collect()}
    assert first == {1, 2, 4, 6}
    once = QO.clean_distinct(df, cols).withColumnRenamed("first_record_id", "record_id")
    twice = QO.clean_distinct(once, cols).withColumnRenamed("first_record_id", "record_id")
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r["record_id"] for r in once.collect()} == {2, 4}


def test_report_is_written_as_one_markdown_file(spark):
    from tabulark.plans.report import write_kpi_report

    df = spark.createDataFrame([(30, 40, False), (50, 45, True)], "age long, hours_per_week long, income boolean")
    with tempfile.TemporaryDirectory() as d:
        path = os.path.join(d, "kpi.md")
        write_kpi_report(df, path)
        with open(path, encoding="utf-8") as fh:
            text = fh.read()
    assert text.splitlines() == [
        "# KPI report", "- Records: 2", "- Mean age: 40.0 years", "- Mean weekly hours: 42.5 hours", "- High income (>50K) share: 50.0 %",
    ]
