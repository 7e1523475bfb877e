"""Streaming jobs run to completion over a table folder, each in a fresh checkpoint folder.

Each job streams the table (new files landing under the same name are picked up on later
runs with the same checkpoint), keeps its state in the checkpoint and returns the final result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tabulark.operators.partitioning import small_tasks
from tabulark.schema import CENSUS_COLUMNS
from tabulark.session import table_tag, work_dir
from tabulark.sources.tables import table_path
from tabulark.streaming import common, intake


def run_folder(spark: SparkSession, location: str, job: str) -> tuple[str, str]:
    """(checkpoint, output) folders for one run of a streaming job."""
    base = work_dir(spark, "streams", table_tag(location), job, uuid.uuid4().hex[:12])
    return os.path.join(base, "checkpoint"), os.path.join(base, "output")


def ingest_census_incremental(spark: SparkSession, location: str) -> DataFrame:
    """Distinct complete census combinations with first_record_id, kept once across batches."""
    ck, out = run_folder(spark, location, "ingest_incremental")
    with small_tasks(spark, table_path(location, "census_records")):
        intake.incremental_clean(spark, common.table_stream(spark, location, "census_records"), ck, out)
    return intake.cleaned_rows(spark, out).select(*CENSUS_COLUMNS, "first_record_id")


def streaming_dedup_records(spark: SparkSession, location: str) -> DataFrame:
    """The intake stream with redelivered copies dropped: one row per record_id."""
    ck, out = run_folder(spark, location, "dedup")
    intake.dedup_records(spark, common.table_stream(spark, location, "census_records"), ck, out)
    return spark.read.parquet(out)


def streaming_kpi_by_day(spark: SparkSession, location: str) -> DataFrame:
    """Running KPIs per interview day, late records included."""
    ck, out = run_folder(spark, location, "kpi_by_day")
    intake.kpi_by_day(spark, common.table_stream(spark, location, "census_records"), ck, out)
    return intake.kpi_by_day_result(spark, out)


def streaming_quality_by_hour(spark: SparkSession, location: str) -> DataFrame:
    """Quality counts per arrival hour."""
    ck, out = run_folder(spark, location, "quality_by_hour")
    intake.quality_by_hour(spark, common.table_stream(spark, location, "census_records"), ck, out)
    return intake.quality_by_hour_result(spark, out)


def late_record_counts(spark: SparkSession, location: str) -> DataFrame:
    """On-time and late arrivals per interview week."""
    ck, out = run_folder(spark, location, "late_counts")
    intake.late_counts(spark, common.table_stream(spark, location, "census_records"), ck, out)
    return intake.late_counts_result(spark, out)


def streaming_model_accuracy(spark: SparkSession, location: str) -> DataFrame:
    """Running confusion counts and accuracy per model as scores arrive."""
    ck, out = run_folder(spark, location, "model_accuracy")
    intake.model_accuracy(spark, common.table_stream(spark, location, "model_scores"), ck, out)
    return intake.model_accuracy_result(spark, out)


_R = "(SELECT DISTINCT * FROM census_records)"

STREAMING_DEDUP_RECORDS_SQL = "SELECT DISTINCT * FROM census_records"

STREAMING_KPI_BY_DAY_SQL = f"""
SELECT CAST(interviewed_at AS DATE) AS day, count(*) AS records, avg(age) AS mean_age, avg(hours_per_week) AS mean_hours,
       count(*) FILTER (WHERE income IN ('<=50K', '>50K')) AS labelled,
       CASE WHEN count(*) FILTER (WHERE income IN ('<=50K', '>50K')) > 0 THEN
         100.0 * count(*) FILTER (WHERE income = '>50K') / count(*) FILTER (WHERE income IN ('<=50K', '>50K')) END AS high_income_pct
FROM {_R} GROUP BY 1
"""

STREAMING_QUALITY_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', received_at) AS hour, count(*) AS records,
       count(*) FILTER (WHERE {' OR '.join(f'{c} IS NULL' for c in CENSUS_COLUMNS)}) AS incomplete,
       count(*) FILTER (WHERE income IS NOT NULL AND income NOT IN ('<=50K', '>50K')) AS unknown_labels,
       CAST(sum({' + '.join(f'CAST({c} IS NULL AS INTEGER)' for c in CENSUS_COLUMNS)}) AS BIGINT) AS null_cells
FROM {_R} GROUP BY 1
"""

LATE_RECORD_COUNTS_SQL = f"""
SELECT CAST(date_trunc('week', interviewed_at) AS DATE) AS week, count(*) AS records,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(interviewed_at) <= CAST(604800000000 AS BIGINT)) AS on_time,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(interviewed_at) > CAST(604800000000 AS BIGINT)) AS late,
       max(epoch_us(received_at) - epoch_us(interviewed_at)) / 86400000000.0 AS max_lag_days
FROM {_R} GROUP BY 1
"""

STREAMING_MODEL_ACCURACY_SQL = """
SELECT model_name, count(*) AS n, count(*) FILTER (WHERE label AND score > 0.5) AS tp,
       count(*) FILTER (WHERE NOT label AND score > 0.5) AS fp, count(*) FILTER (WHERE NOT label AND NOT score > 0.5) AS tn,
       count(*) FILTER (WHERE label AND NOT score > 0.5) AS fn,
       (count(*) FILTER (WHERE label AND score > 0.5) + count(*) FILTER (WHERE NOT label AND NOT score > 0.5)) / count(*) AS accuracy
FROM model_scores WHERE label IS NOT NULL AND score IS NOT NULL GROUP BY model_name
"""

INGEST_CENSUS_INCREMENTAL_SQL = f"""
SELECT {', '.join(CENSUS_COLUMNS)}, min(record_id) AS first_record_id FROM census_records
WHERE NOT ({' OR '.join(f'{c} IS NULL' for c in CENSUS_COLUMNS)}) GROUP BY ALL
"""
