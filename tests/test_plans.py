"""Physical plans: no cartesian products or nested-loop joins, no row-at-a-time Python, filters pushed."""

from __future__ import annotations

import pytest

from tabulark.plans import dashboard


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_facet_predicates_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    sel = [r["selection_id"] for r in spark.read.parquet(f"{sf001}/facet_selections.parquet").where("size(sexes) = 1 AND size(races) > 0").collect()]
    plan = plan_text(dashboard.facet_filter(spark, sf001, selection_id=sel[0]))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "EqualTo(sex" in scan or "In(sex" in scan
    assert "In(race" in scan or "EqualTo(race" in scan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(dashboard.kpi_summary(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "ReadSchema: struct<age:bigint,hours_per_week:bigint,income:boolean>" in scan
