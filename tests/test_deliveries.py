"""Profiles from stored summaries stay within their error over several arrivals; repeated deliveries are traced."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabulark.operators.deliveries import add_file_summaries, profile_by_month, repeated_deliveries
from tabulark.plans.deliveries import PROFILE_QUANTILES
from tabulark.schema import NUMERIC_MEASURES
from tabulark.sources import tables


def test_profiles_grow_with_the_files(spark, sf01, tmp_path):
    records = tables.census_records(spark, sf01)
    names = sorted(r[0] for r in records.select("source_file").distinct().collect())
    folder, half = str(tmp_path / "summaries"), names[: len(names) // 2]
    add_file_summaries(records.where(F.col("source_file").isin(half)), NUMERIC_MEASURES, folder)
    # Known files aren't read again: their rows could be anything by now.
    changed = records.withColumn("age", F.when(F.col("source_file").isin(half), -1).otherwise(F.col("age")))
    for _ in range(2):
        summaries = add_file_summaries(changed, NUMERIC_MEASURES, folder)
    assert summaries.count() == len(names)

    rows = records.toPandas()
    first = rows.groupby("source_file").received_at.min()
    found = profile_by_month(summaries, NUMERIC_MEASURES, PROFILE_QUANTILES).toPandas()
    assert len(found) == 6 * first.dt.strftime("%Y-%m").nunique()
    for row in found.itertuples():
        files = first[first.dt.strftime("%Y-%m") <= row.month.strftime("%Y-%m")].index
        values = rows[rows.source_file.isin(files)][row.column_name].dropna()
        assert (row.files, row.n, row.min, row.max) == (len(files), len(values), values.min(), values.max())
        for name, p in PROFILE_QUANTILES.items():
            value = getattr(row, name)
            assert (values == value).any()
            assert (values < value).mean() <= p + 0.01 and (values <= value).mean() >= p - 0.01


def test_profile_of_a_column_without_values(spark, tmp_path):
    rows = spark.createDataFrame([("f", None)], "source_file string, v long").withColumn("received_at", F.timestamp_seconds(F.lit(0)))
    found = profile_by_month(add_file_summaries(rows, ["v"], str(tmp_path / "s")), ["v"], {"p50": 0.5}).first()
    assert (found.files, found.n, found.min, found.max, found.p50) == (1, 0, None, None, None)


def test_repeated_deliveries_by_hand(spark):
    # Invented files: c repeats two records of a and one of b; b repeats nothing; d arrives with c and repeats b and c alike.
    rows = [("a", 1, 1, "x"), ("a", 1, None, "y"), ("a", 1, 3, None), ("b", 2, 4, "z"), ("b", 2, 4, "z")]
    rows += [("c", 3, 1, "x"), ("c", 3, None, "y"), ("c", 3, 4, "z"), ("d", 3, 4, "z")]
    records = spark.createDataFrame(rows, "source_file string, at long, u long, v string").withColumn("received_at", F.timestamp_seconds("at"))
    found = {r.source_file: tuple(r)[1:] for r in repeated_deliveries(records, ["u", "v"]).collect()}
    assert found == {
        "a": (3, 0, 0.0, None, 0), "b": (1, 0, 0.0, None, 0), "c": (3, 3, 100.0, "a", 2), "d": (1, 1, pytest.approx(100.0), "b", 1),
    }
    assert repeated_deliveries(records.limit(0), ["u", "v"]).count() == 0
