"""Classification metrics, facet selections, sampling and the model features on invented rows."""

from __future__ import annotations

import pytest
from tabulark.operators import sampling
from tabulark.operators import facets as FC
from tabulark.plans import dashboard
from tabulark.sources import tables

SCORED = [(True, 0.9), (True, 0.8), (False, 0.8), (True, 0.6), (True, 0.5), (False, 0.4), (True, 0.3), (False, 0.1)]


def test_selection_matching_equals_direct_filter(spark, sf001):
    got = dashboard.kpi_by_selection(spark, sf001).toPandas().set_index("selection_id")
    clean = tables.census_clean(spark, sf001)
    for sel in tables.facet_selections(spark, sf001).collect():
        passing = dashboard.apply_selection(clean, sel["incomes"], sel["sexes"], sel["races"])
        assert got.loc[sel["selection_id"], "rows"] == passing.count()


def test_wildcard_patterns_count_each_combination_once(spark):
    partials = spark.createDataFrame(
        [("a", "x", 1), ("a", "y", 2), ("b", "x", 4), ("b", None, 8)], "f1 string, f2 string, n long"
    )
    sels = spark.createDataFrame(
        [(1, ["a", "a"], []), (2, [], None), (3, ["b"], ["x", "zz"]), (4, ["q"], [])], "selection_id long, l1 array<string>, l2 array<string>"
    )
    got = {r["selection_id"]: r["n"] for r in FC.match_selections(sels, partials, {"f1": "l1", "f2": "l2"}, [], ["n"]).collect()}
    assert got == {1: 3, 2: 15, 3: 4}


def test_empty_selection_lists_do_not_filter(spark):
    df = spark.createDataFrame([(True, "Male", "r1"), (False, "Female", "r2")], "income boolean, sex string, race string")
    assert dashboard.apply_selection(df, [], None, []).count() == 2
    assert dashboard.apply_selection(df, [">50K"], [], None).count() == 1
    assert dashboard.apply_selection(df, ["True"], [], None).count() == 0
    assert dashboard.apply_selection(df, [], ["female"], None).count() == 0


def test_capped_sample_is_stable_and_whole_when_small(spark):
    df = spark.range(1, 501).withColumnRenamed("id", "record_id")
    a = sorted(r[0] for r in sampling.capped_sample(df, 100, 42).collect())
    b = sorted(r[0] for r in sampling.capped_sample(df.repartition(9), 100, 42).collect())
    assert a == b and len(a) == 100
    assert sampling.capped_sample(df, 3000, 42).count() == 500


def test_projection_helpers(spark):
    from tabulark.operators import projection

    df = spark.createDataFrame([(1, 0.125, "a", True)], "`age-x` long, r double, t string, b boolean")
    assert projection.select_available(df, ["t", "missing", "age-x"]).columns == ["t", "age-x"]
    assert projection.columns_by_type(df) == (["age-x", "r"], ["t", "b"])
    assert projection.round_numeric(df, 2).first()["r"] == 0.12
    parity = projection.shape_parity(df, df.union(df)).first()
    assert (parity["rows_a"], parity["rows_b"], parity["matches"]) == (1, 2, False)
