"""Cases at the edges of single jobs: folders under a URI, ties in rounding, empty cohorts, failed saves."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tabulark.functions.formatting import exact_ratio_one_decimal
from tabulark.functions.labels import normalize_label
from tabulark.operators import inference
from tabulark.operators.distribution import bootstrap_mean_ci
from tabulark.plans import quality


def test_country_without_labelled_records_has_no_share(spark, tmp_path):
    rows = [("Here", ">50K"), ("Here", "<=50K"), ("There", None), ("There", "50K")]
    spark.createDataFrame(rows, "native_country string, income string").write.parquet(str(tmp_path / "census_records.parquet"))
    found = {r.native_country: (r.records, r.high_income_pct) for r in quality.approx_kpi_by_country(spark, str(tmp_path)).collect()}
    assert found == {"Here": (2, 50.0), "There": (2, None)}


@pytest.mark.parametrize("total,count,text", [(392499999, 10_000_000, "39.2"), (3925, 100, "39.3"), (0, 7, "0.0"), (199, 2, "99.5")])
def test_ratio_is_rounded_once(spark, total, count, text):
    assert spark.range(1).select(exact_ratio_one_decimal(F.lit(total), F.lit(count))).first()[0] == text


def test_welch_from_sums_with_an_empty_cohort(spark):
    sums = spark.createDataFrame([("a", 0, 0, 0, 3, 6, 14)], "k string, n1 long, s1_1 long, s2_1 long, n2 long, s1_2 long, s2_2 long")
    row = inference.welch_from_sums(sums, ["k"]).first()
    assert (row.mean1, row.mean2, row.t, row.p) == (None, 2.0, None, None)


def test_labels_padded_with_any_white_space(spark):
    values = ["\tTrue ", " 0.0\r", "50K ", None]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(normalize_label(F.col("v")))
    assert [r[0] for r in rows.collect()] == ["<=50K", ">50K", "50K", None]


def test_bootstrap_bounds_over_a_fixed_range_of_seeds(spark):
    """All of seeds 0 to 19 count. A bound of 400 draws strays from theory by about 0.13 s/sqrt(n), five times that is allowed."""
    values = [float(20 + (i * i) % 41) for i in range(900)]
    mean = sum(values) / len(values)
    error = math.sqrt(sum((v - mean) ** 2 for v in values) / (len(values) - 1) / len(values))
    rows = spark.createDataFrame([(1, v) for v in values], "g int, x double")
    off = []
    for seed in range(20):
        row = bootstrap_mean_ci(rows, ["g"], "x", replicates=400, seed=seed).first()
        off += [(row.ci_low - mean) / error + 1.96, (row.ci_high - mean) / error - 1.96]
    assert max(map(abs, off)) < 0.65
    assert abs(sum(off) / len(off)) < 0.1


def test_refused_table_leaves_nothing_behind(spark, tmp_path, sf001, caplog):
    report = quality.write_processed_census_job(spark, sf001, f"{tmp_path}/processed")
    assert not report.written and report.row_count is None and not os.listdir(tmp_path)
    assert report.rows.where("income IS NULL").count() > 0
    labels = {r.label: r.rows for r in report.unknown_labels.collect()}
    assert sum(labels.values()) == report.rows.where("income IS NULL").count()
    assert all(f"{label!r}: {rows} rows" in caplog.text for label, rows in labels.items())
