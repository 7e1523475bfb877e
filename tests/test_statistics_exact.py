"""Statistics checked against brute-force Python on small rows built here, and laws on real tables."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabulark.operators import inference, summary
from tabulark.operators.distribution import bootstrap_mean_ci, box_stats, histogram, kde_curves
from tabulark.plans import statistics
from tabulark.sources import tables


def t_two_sided_p(t: float, df: float) -> float:
    """Brute force: 1 - 2 * integral of the Student-t density over [0, |t|] (Simpson, 20000 steps)."""
    c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    n = 20000
    h = abs(t) / n
    s = 0.0
    for i in range(n + 1):
        x = i * h
        w = 1 if i in (0, n) else (4 if i % 2 else 2)
        s += w * c * (1 + x * x / df) ** (-(df + 1) / 2)
    return max(0.0, 1 - 2 * s * h / 3)


def welch_brute(a: list[float], b: list[float]):
    n1, n2 = len(a), len(b)
    m1, m2 = sum(a) / n1, sum(b) / n2
    v1 = sum((x - m1) ** 2 for x in a) / (n1 - 1)
    v2 = sum((x - m2) ** 2 for x in b) / (n2 - 1)
    se = v1 / n1 + v2 / n2
    t = (m1 - m2) / math.sqrt(se)
    df = se**2 / ((v1 / n1) ** 2 / (n1 - 1) + (v2 / n2) ** 2 / (n2 - 1))
    return t, df, t_two_sided_p(t, df)


def test_welch_matches_brute_force(spark):
    high = [41.0, 48.0, 58.0]
    low = [22.0, 27.0, 31.0, 36.0, 54.0]
    rows = [(x, False) for x in high] + [(x, True) for x in low]
    df = spark.createDataFrame(rows, "age double, income boolean")
    got = inference.welch_ttest(df, F.col("age"), ~F.col("income")).first()
    t, dof, p = welch_brute(high, low)
    assert got["t"] == pytest.approx(t, rel=1e-9)
    assert got["df"] == pytest.approx(dof, rel=1e-9)
    assert got["p"] == pytest.approx(p, abs=1e-7)
    assert got["significant"] == ("Yes" if p < 0.05 else "No")
    # Worked example: t 2.029375, df 5.679082, p 0.091412.
    assert got["t"] == pytest.approx(2.029375, abs=1e-6)
    assert got["df"] == pytest.approx(5.679082, abs=1e-6)
    assert got["p"] == pytest.approx(0.091412, abs=1e-6)


def test_welch_edge_cases(spark):
    # A cohort of one row, and a column with zero variance in both cohorts.
    df = spark.createDataFrame([(1.0, 5.0, False), (2.0, 5.0, True), (3.0, 5.0, True)], "x double, c double, income boolean")
    one = inference.welch_ttest(df, F.col("x"), ~F.col("income")).first()
    assert one["t"] is None and one["p"] is None and one["significant"] == "No"
    const = inference.welch_ttest(df.union(df), F.col("c"), ~F.col("income")).first()
    assert const["t"] is None and const["significant"] == "No"


def test_swapping_cohorts_negates_t_keeps_p(spark, sf001):
    df = tables.census_clean(spark, sf001)
    a = inference.welch_ttest(df, F.col("age"), ~F.col("income")).first()
    b = inference.welch_ttest(df, F.col("age"), F.col("income")).first()
    assert a["t"] == pytest.approx(-b["t"], rel=1e-12)
    assert a["p"] == pytest.approx(b["p"], rel=1e-9, abs=1e-15)


def test_welch_by_group_matches_pandas(spark, sf001):
    got = statistics.welch_ttest_by_group(spark, sf001).toPandas().set_index("occupation")
    pdf = tables.census_clean(spark, sf001).select("occupation", "hours_per_week", "income").toPandas()
    for occ, g in pdf.groupby("occupation"):
        hi = g.loc[~g.income, "hours_per_week"].astype(float).tolist()
        lo = g.loc[g.income, "hours_per_week"].astype(float).tolist()
        row = got.loc[occ]
        if len(hi) < 2 or len(lo) < 2:
            assert pd.isna(row["t"])
            continue
        t, dof, p = welch_brute(hi, lo)
        assert row["t"] == pytest.approx(t, rel=1e-9)
        assert row["p"] == pytest.approx(p, abs=1e-6)


def test_correlation_pairwise_complete_and_constant(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 3.0), (2.0, 5.0, 3.0), (3.0, 4.0, 3.0), (9.0, None, 3.0), (None, 7.0, 3.0)], "a double, b double, k double"
    )
    out = {(r["col_a"], r["col_b"]): r["r"] for r in inference.corr_pairs(df, ["a", "b", "k"], upper_only=False).collect()}
    assert out[("a", "b")] == pytest.approx(0.654654, abs=1e-6)
    assert out[("b", "a")] == out[("a", "b")]
    assert out[("a", "k")] is None and out[("k", "k")] is None
    assert out[("a", "a")] == 1.0


def test_describe_quantiles_linear_and_hazen(spark):
    ages = [22, 27, 31, 36, 54, 41, 48, 58]
    df = spark.createDataFrame([(float(a),) for a in ages], "age double")
    d = summary.describe(df, ["age"]).first()
    assert d["std"] == pytest.approx(12.949766, abs=1e-6)
    assert (d["p10"], d["p25"], d["p50"], d["p75"], d["p90"]) == pytest.approx((25.5, 30.0, 38.5, 49.5, 55.2))
    hours = [20, 40, 38, 40, 42]
    hz = box_stats(spark.createDataFrame([(1, float(h)) for h in hours], "g int, h double"), ["g"], "h", method="hazen").first()
    assert (hz["q1"], hz["median"], hz["q3"]) == pytest.approx((33.5, 40.0, 40.5))
    lin = box_stats(spark.createDataFrame([(1, float(h)) for h in hours], "g int, h double"), ["g"], "h").first()
    assert (lin["q1"], lin["median"], lin["q3"], lin["whisker_low"], lin["whisker_high"], lin["outliers"]) == (38.0, 40.0, 40.0, 38.0, 42.0, 1)


def test_histogram_edges_and_constant_column(spark):
    ages = [22, 27, 31, 36, 54, 41, 48, 58]
    df = spark.createDataFrame([(float(a), 5.0) for a in ages], "age double, k double")
    h = {(r["column_name"], r["bin"]): r for r in histogram(df, ["age", "k"], bins=4).collect()}
    assert [h[("age", i)]["rows"] for i in range(1, 5)] == [2, 2, 2, 2]
    assert [h[("age", i)]["bin_low"] for i in range(1, 5)] == [22.0, 31.0, 40.0, 49.0]
    assert sum(h[("k", i)]["rows"] for i in range(1, 5)) == 8
    assert sum(1 for i in range(1, 5) if h[("k", i)]["rows"] > 0) == 1


def test_kde_matches_brute_force(spark):
    ages = [22, 27, 31, 36, 54, 41, 48, 58]
    df = spark.createDataFrame([(float(a), 1.0) for a in ages], "age double, k double")
    out = kde_curves(df, ["age", "k"], points=200).toPandas()
    assert set(out["column_name"]) == {"age"}
    n = len(ages)
    m = sum(ages) / n
    s = math.sqrt(sum((x - m) ** 2 for x in ages) / (n - 1))
    h = s * n ** (-0.2)
    assert h == pytest.approx(8.543659, abs=1e-6)
    first = out[out.point == 1].iloc[0]
    dens = sum(math.exp(-(((22 - x) / h) ** 2) / 2) for x in ages) / (n * h * math.sqrt(2 * math.pi))
    assert first["density"] == pytest.approx(dens, rel=1e-9)
    assert first["density"] == pytest.approx(0.016186, abs=1e-6)


def test_bootstrap_interval_within_theory(spark, sf01):
    out = statistics.age_ci_by_education(spark, sf01).toPandas()
    pdf = tables.census_clean(spark, sf01).select("education", "age").toPandas()
    for _, row in out.iterrows():
        g = pdf.loc[pdf.education == row["education"], "age"].astype(float)
        n, s, m = len(g), g.std(ddof=1), g.mean()
        assert row["rows"] == n and row["mean_age"] == pytest.approx(m)
        if n >= 30:
            tol = 0.25 * s / math.sqrt(n)
            assert abs(row["ci_low"] - (m - 1.96 * s / math.sqrt(n))) <= tol
            assert abs(row["ci_high"] - (m + 1.96 * s / math.sqrt(n))) <= tol
        else:
            assert g.min() <= row["ci_low"] <= row["ci_high"] <= g.max()


def test_bootstrap_does_not_depend_on_partitioning(spark):
    rows = [(i % 3, float(20 + (i * 7) % 40)) for i in range(300)]
    df = spark.createDataFrame(rows, "g int, x double")
    a = bootstrap_mean_ci(df, ["g"], "x", replicates=50).orderBy("g").collect()
    b = bootstrap_mean_ci(df.repartition(7), ["g"], "x", replicates=50).orderBy("g").collect()
    assert a == b


def _rank_ok(values: list[float], v: float, p: float, slack: float) -> bool:
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= p * n + slack * n and at_or_below >= p * n - slack * n


def test_approx_quantiles_rank_error(spark, sf01):
    out = statistics.approx_describe_columns(spark, sf01).toPandas().set_index("column_name")
    pdf = tables.census_clean(spark, sf01).toPandas()
    for c in out.index:
        vals = pdf[c].astype(float).tolist()
        assert out.loc[c, "n"] == len(vals)
        for name, p in summary.DECILES_AND_QUARTILES.items():
            assert _rank_ok(vals, out.loc[c, name], p, 0.001), (c, name)


def test_approx_median_by_group_rank_error(spark, sf01):
    out = statistics.approx_median_hours_by_occupation(spark, sf01).toPandas()
    pdf = tables.census_clean(spark, sf01).select("occupation", "income", "hours_per_week").toPandas()
    pdf["income_label"] = pdf.income.map({True: "<=50K", False: ">50K"})
    for _, row in out.iterrows():
        vals = pdf[(pdf.occupation == row["occupation"]) & (pdf.income_label == row["income_label"])].hours_per_week.astype(float).tolist()
        assert row["rows"] == len(vals)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _rank_ok(vals, row[name], p, 0.01)


def test_welch_by_selection_matches_filtered_test(spark, sf001):
    from tabulark.plans.dashboard import apply_selection

    got = statistics.welch_ttest_by_selection(spark, sf001).toPandas().set_index("selection_id")
    sels = tables.facet_selections(spark, sf001).collect()
    clean = tables.census_clean(spark, sf001)
    for sel in sels[:12]:
        passing = apply_selection(clean, sel["incomes"], sel["sexes"], sel["races"])
        ref = inference.welch_ttest(passing, F.col("age"), ~F.col("income")).first()
        row = got.loc[sel["selection_id"]]
        assert row["n1"] == (ref["n1"] if ref else 0) and row["n2"] == (ref["n2"] if ref else 0)
        if ref is not None and ref["t"] is not None:
            assert row["t"] == pytest.approx(ref["t"], rel=1e-9)
            assert row["p"] == pytest.approx(ref["p"], rel=1e-6, abs=1e-12)
        else:
            assert pd.isna(row["t"])


def test_census_statistics_sections(spark, sf001):
    out = statistics.census_statistics(spark, sf001).toPandas()
    assert set(out.section) == {"describe", "correlation", "welch"}
    assert len(out[(out.section == "correlation") & (out.metric == "position")]) == 15


def test_scale_folder_exists(data_root):
    assert os.path.isdir(os.path.join(data_root, "sf0.001"))


def test_nan_is_missing_and_hyphenated_names_work(spark):
    from tabulark.operators import quality as QO

    rows = [(1.0, 2.0, "a"), (2.0, 5.0, "b"), (3.0, 4.0, "a"), (float("nan"), 7.0, "b"), (9.0, None, None)]
    df = spark.createDataFrame(rows, "`capital-gain` double, `hours-per-week` double, `native-country` string")
    d = {r["column_name"]: r for r in summary.describe(df, ["capital-gain", "hours-per-week"]).collect()}
    assert d["capital-gain"]["n"] == 4 and d["capital-gain"]["mean"] == pytest.approx(15 / 4)
    r = {(x["col_a"], x["col_b"]): x["r"] for x in inference.corr_pairs(df, ["capital-gain", "hours-per-week"]).collect()}
    assert r[("capital-gain", "hours-per-week")] == pytest.approx(0.654654, abs=1e-6)
    audit = QO.cleaning_audit(df, df.columns).first()
    assert (audit["source_rows"], audit["null_rows_removed"], audit["rows_kept"]) == (5, 1, 4)
    assert QO.null_cells_per_column(df).where("column_name = '*'").first()["null_cells"] == 2


def test_label_normalisation_spellings(spark):
    from tabulark.functions.labels import decode_label, encode_label, normalize_label

    df = spark.createDataFrame([("True",), ("true",), ("1",), ("1.0",), (" False ",), ("0",), ("other",), (None,)], "v string")
    got = [r[0] for r in df.select(normalize_label(F.col("v"))).collect()]
    assert got == ["<=50K", "<=50K", "<=50K", "<=50K", ">50K", ">50K", "other", None]
    labels = spark.createDataFrame([("<=50K",), (">50K",)], "t string")
    back = labels.select(decode_label(encode_label(F.col("t"))).alias("t"))
    assert sorted(r[0] for r in back.collect()) == ["<=50K", ">50K"]
    flags = spark.createDataFrame([(True,), (False,)], "b boolean")
    assert [r[0] for r in flags.select(normalize_label(F.col("b"))).collect()] == ["<=50K", ">50K"]


def test_kpis_with_absent_columns(spark):
    df = spark.createDataFrame([(40, True), (50, False)], "hours_per_week long, income boolean")
    k = summary.kpis(df).first()
    assert (k["rows"], k["mean_age"], k["mean_hours"], k["high_income_pct"]) == (2, 0.0, 45.0, 50.0)
    empty = summary.kpis(df.where("false")).first()
    assert (empty["rows"], empty["mean_hours"], empty["high_income_pct"]) == (0, None, 0.0)


@pytest.mark.parametrize("buckets", [0, 1, 64])
def test_bucketed_ranks_give_exact_quantiles(spark, buckets):
    import numpy as np

    from tabulark.operators import quantiles as Q

    values = [((i * 7919) % 101) / 4.0 for i in range(997)] + [1e9, -5.0, 3.25, 3.25]
    rows = [(i % 3, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "g int, x double")
    ranked = Q.with_ranks(Q.value_counts(df, ["g"], "x"), ["g"], per_octave=buckets)
    probs = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p90": 0.9}
    got = {r["g"]: r for r in Q.quantiles_by_group(ranked, ["g"], probs).collect()}
    for g in range(3):
        xs = np.array([v for k, v in rows if k == g])
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(float(np.percentile(xs, 100 * p)), rel=1e-12)
