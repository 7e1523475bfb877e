"""Jobs on the intake files as deliveries: running column profiles and repeated content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulark.operators.deliveries import add_file_summaries, profile_by_month, repeated_deliveries
from tabulark.schema import CENSUS_COLUMNS, NUMERIC_MEASURES
from tabulark.session import run_dir, table_tag
from tabulark.sources import tables

PROFILE_QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def update_quantile_profile(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Approximate quantiles of the intake feed's numeric columns as of each month, from a stored summary of each file.

    With the ``folder`` of an earlier run, only files that it doesn't know yet are read and added.
    """
    folder = folder or run_dir(spark, "tables", table_tag(location), "file_summaries")
    summaries = add_file_summaries(tables.census_records(spark, location), NUMERIC_MEASURES, folder)
    return profile_by_month(summaries, NUMERIC_MEASURES, PROFILE_QUANTILES)


def trace_repeated_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """How much of each intake file earlier files had already delivered, and which of them it repeats most."""
    return repeated_deliveries(tables.census_records(spark, location), CENSUS_COLUMNS)


_C15 = ", ".join(CENSUS_COLUMNS)
TRACE_REPEATED_DELIVERIES_SQL = f"""
WITH f AS (SELECT source_file, row_number() OVER (ORDER BY min(received_at), source_file) AS place FROM census_records GROUP BY source_file),
ids AS (SELECT source_file, dense_rank() OVER (ORDER BY {_C15}) AS id FROM census_records),
d AS (SELECT DISTINCT place, id FROM ids JOIN f USING (source_file)),
firsts AS (SELECT id, min(place) AS first FROM d GROUP BY id),
n AS (SELECT place, count(*) AS distinct_records, count(*) FILTER (WHERE first < place) AS repeated_records FROM d JOIN firsts USING (id) GROUP BY place),
pairs AS (SELECT a.place, b.place AS earlier, count(*) AS shared FROM d a JOIN d b ON a.id = b.id AND b.place < a.place GROUP BY ALL),
best AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY place ORDER BY shared DESC, earlier) = 1)
SELECT f.source_file, distinct_records, repeated_records, 100.0 * repeated_records / distinct_records AS repeated_pct,
       e.source_file AS closest_file, coalesce(shared, 0) AS shared_records
FROM n JOIN f USING (place) LEFT JOIN best USING (place) LEFT JOIN f e ON e.place = best.earlier
"""
