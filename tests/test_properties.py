"""Property tests on small generated tables: audits add up, bins cover every value, ranks are exact."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabulark.operators import quality as QO
from tabulark.operators import quantiles as Q
from tabulark.operators.distribution import histogram

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

cell = st.one_of(st.none(), st.integers(min_value=0, max_value=3))
rows_strategy = st.lists(st.tuples(cell, cell, st.sampled_from(["a", "b", None])), min_size=0, max_size=40)


@SETTINGS
@given(rows=rows_strategy)
def test_cleaning_audit_adds_up_and_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "x long, y long, z string")
    cols = ["x", "y", "z"]
    audit = QO.cleaning_audit(df, cols).first()
    complete = [r for r in rows if None not in r]
    assert audit["source_rows"] == len(rows)
    assert audit["null_rows_removed"] == len(rows) - len(complete)
    assert audit["rows_kept"] == len(set(complete))
    assert audit["source_rows"] == audit["null_rows_removed"] + audit["duplicates_removed"] + audit["rows_kept"]
    kept = df.dropna().distinct()
    again = QO.cleaning_audit(kept, cols).first()
    assert (again["null_rows_removed"], again["duplicates_removed"]) == (0, 0)


values_strategy = st.lists(
    st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), st.integers(-5, 5).map(float)),
    min_size=1,
    max_size=60,
)


@SETTINGS
@given(values=values_strategy, bins=st.integers(min_value=1, max_value=12))
def test_histogram_covers_every_value_once(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    present = [v for v in values if v is not None]
    out = histogram(df, ["x"], bins=bins).collect()
    if not present:
        assert out == []
        return
    assert len(out) == bins
    assert sum(r["rows"] for r in out) == len(present)
    lo, hi = min(present), max(present)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    expect = [0] * bins
    for v in present:
        expect[min(math.floor(bins * (v - lo) / (hi - lo)) + 1, bins) - 1] += 1
    assert [r["rows"] for r in sorted(out, key=lambda r: r["bin"])] == expect


@SETTINGS
@given(values=st.lists(st.integers(-1000, 1000).map(float), min_size=1, max_size=80), parts=st.integers(1, 5))
def test_exact_quantiles_match_numpy_under_repartitioning(spark, values, parts):
    df = spark.createDataFrame([(i % 2, v) for i, v in enumerate(values)], "g int, x double").repartition(parts)
    probs = {"p10": 0.1, "p50": 0.5, "p75": 0.75}
    got = {r["g"]: r for r in Q.exact_quantiles(df, ["g"], "x", probs).collect()}
    for g in (0, 1):
        xs = np.array([v for i, v in enumerate(values) if i % 2 == g])
        if len(xs) == 0:
            assert g not in got
            continue
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(float(np.percentile(xs, 100 * p)), rel=1e-12, abs=1e-9)
