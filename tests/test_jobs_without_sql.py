"""Jobs whose answer no SQL statement states, checked against brute force on the real tables."""

from __future__ import annotations

import math
import unicodedata

import pytest
from pyspark.sql import functions as F

from tabulark.functions.labels import decode_label
from tabulark.operators import distribution, inference, sampling, summary
from tabulark.plans import dashboard, quality, statistics
from tabulark.schema import CENSUS_COLUMNS, NUMERIC_MEASURES
from tabulark.sources import tables
from tests.test_statistics_exact import welch_brute


def test_welch_all_matches_brute_force(spark, sf001):
    got = statistics.welch_ttest_all(spark, sf001).toPandas().set_index("variable")
    pdf = tables.census_clean(spark, sf001).toPandas()
    for c in NUMERIC_MEASURES:
        hi = pdf.loc[~pdf.income, c].astype(float).tolist()
        lo = pdf.loc[pdf.income, c].astype(float).tolist()
        t, _, p = welch_brute(hi, lo)
        assert got.loc[c, "mean_high"] == pytest.approx(sum(hi) / len(hi))
        assert got.loc[c, "t"] == pytest.approx(t, rel=1e-9)
        assert got.loc[c, "p"] == pytest.approx(p, abs=1e-7)
        assert got.loc[c, "significant"] == ("Yes" if p < 0.05 else "No")
    one = statistics.welch_ttest_age(spark, sf001).first()
    assert one["t"] == pytest.approx(got.loc["age", "t"]) and one["n1"] + one["n2"] == len(pdf)


def test_approx_distinct_values_close_to_exact(spark, sf01):
    got = dict(quality.approx_distinct_values(spark, sf01).select("column_name", "distinct_values").collect())
    pdf = tables.census_records(spark, sf01).toPandas()
    assert set(got) == set(pdf.columns)
    for c in pdf.columns:
        exact = pdf[c].dropna().astype(str).nunique() if pdf[c].dtype == object else pdf[c].dropna().nunique()
        if exact < 1000:
            assert got[c] == exact, c
        else:
            assert abs(got[c] - exact) <= 0.05 * exact, c


def test_kpi_by_country_matches_pandas(spark, sf01):
    got = quality.approx_kpi_by_country(spark, sf01).toPandas().set_index("native_country")
    pdf = tables.census_records(spark, sf01).select("native_country", "income").toPandas().dropna(subset=["native_country"])
    assert set(got.index) == set(pdf.native_country)
    for country, g in pdf.groupby("native_country"):
        lab = g.income.isin(["<=50K", ">50K"]).sum()
        assert got.loc[country, "records"] == len(g)
        if lab:
            assert got.loc[country, "high_income_pct"] == pytest.approx(100 * (g.income == ">50K").sum() / lab)


def test_dashboard_refresh_agrees_with_each_chart_over_the_filtered_records(spark, sf001):
    shown = {}
    for row in dashboard.dashboard_refresh(spark, sf001).collect():
        shown.setdefault(row.chart, {})[row.key_a, row.key_b, row.metric] = row.value
    passing = dashboard.facet_filter(spark, sf001).withColumn("income_label", decode_label(F.col("income"))).persist()
    kpis = passing.agg(*summary.kpi_aggregates(F.col("age"), F.col("hours_per_week"), ~F.col("income")))
    columns = ["age", "hours_per_week"]
    expected = {
        "kpi": (kpis, []),
        "hours_by_occupation_income": (
            summary.group_mean(passing, ["occupation", "income_label"], "hours_per_week", "mean_hours"), ["occupation", "income_label"],
        ),
        "sex_income_counts": (passing.groupBy("sex", "income_label").agg(F.count("*").alias("rows")), ["sex", "income_label"]),
        "box_hours_by_income": (distribution.box_stats(passing, ["income_label"], "hours_per_week"), ["income_label"]),
        "box_age_by_education_income": (
            distribution.box_stats(passing, ["education", "income_label"], "age", "hazen"), ["education", "income_label"],
        ),
        "age_by_education": (summary.group_mean(passing, ["education"], "age", "mean_age"), ["education"]),
        "age_interval_by_education": (
            distribution.bootstrap_mean_ci(passing, ["education"], "age").select("education", "ci_low", "ci_high"), ["education"],
        ),
        "histogram": (distribution.histogram(passing, columns), ["column_name", "bin"]),
        "density_curve": (distribution.kde_curves(passing, columns), ["column_name", "point"]),
        "point_density": (
            passing.groupBy(*columns).agg(F.count("*").alias("rows"), F.count_if(~F.col("income")).alias("high_rows")), columns,
        ),
        "correlation": (inference.corr_pairs(passing, NUMERIC_MEASURES, upper_only=False), ["col_a", "col_b"]),
        "scatter_sample": (
            sampling.capped_sample(passing, 3000, seed=42).select("record_id", "income_label", *columns, "education_num"),
            ["record_id", "income_label"],
        ),
    }
    assert shown.keys() == expected.keys()
    for chart, (frame, keys) in expected.items():
        want = {}
        for row in frame.collect():
            key = [None if row[name] is None else str(row[name]) for name in keys] + [None] * (2 - len(keys))
            want |= {(*key, name): row[name] for name in frame.columns if name not in keys}
        assert want and shown[chart] == pytest.approx(want, rel=1e-9), chart
    passing.unpersist()


def test_welch_hours_by_education_matches_brute_force(spark, sf001):
    got = statistics.welch_ttest_hours_by_education(spark, sf001).toPandas().set_index("education")
    pdf = tables.census_clean(spark, sf001).select("education", "hours_per_week", "income").toPandas()
    assert set(got.index) == set(pdf.education)
    for edu, g in pdf.groupby("education"):
        hi = g.loc[~g.income, "hours_per_week"].astype(float).tolist()
        lo = g.loc[g.income, "hours_per_week"].astype(float).tolist()
        row = got.loc[edu]
        assert (row["n1"], row["n2"]) == (len(hi), len(lo))
        if len(hi) >= 2 and len(lo) >= 2:
            t, dof, p = welch_brute(hi, lo)
            assert row["t"] == pytest.approx(t, rel=1e-9) and row["df"] == pytest.approx(dof, rel=1e-9)
            assert row["p"] == pytest.approx(p, abs=1e-6)


def test_cleaning_job_writes_rows_and_matching_audit(spark, sf001):
    import os
    import tempfile

    from tabulark.operators import quality as QO

    with tempfile.TemporaryDirectory() as d:
        rows, audit = quality.clean_census_records_job(spark, sf001, os.path.join(d, "clean"))
        a = audit.first().asDict()
        assert a == QO.cleaning_audit(tables.census_records(spark, sf001), CENSUS_COLUMNS).first().asDict()
        assert rows.count() == a["rows_kept"]
        assert rows.where("first_record_id IS NULL").count() == 0
