"""Every job with a SQL statement of its result (a `<JOB>_SQL` constant) matches DuckDB on the same tables."""

from __future__ import annotations

import importlib
import inspect
import os
import pkgutil

import pytest

import tabulark.plans
from tests.helpers import assert_same_rows, duck_frame


def _pairs():
    found = []
    for info in pkgutil.iter_modules(tabulark.plans.__path__):
        mod = importlib.import_module(f"tabulark.plans.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__:
                continue
            sql = getattr(mod, name.upper() + "_SQL", None)
            if isinstance(sql, str):
                found.append(pytest.param(fn, sql, id=name))
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_duckdb_sql(spark, data_root, scale, job, sql):
    location = os.path.join(data_root, scale)
    actual = job(spark, location).toPandas()
    expected = duck_frame(location, sql)
    assert_same_rows(actual, expected, rel=1e-6, abs_tol=1e-6)
