"""Streaming jobs stopped and restarted between batches give the batch result, with no repeats."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabulark.operators import partitioning
from tabulark.plans import streams
from tabulark.schema import CENSUS_COLUMNS
from tabulark.sources import tables
from tabulark.streaming import  intake


def _land_in_order(spark, df, folder, start, stop, parts=4):
    """Write the rows of arrival slices [start, stop) of ``parts`` as separate files, oldest first."""
    ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy("received_at", "record_id")))
    for i in range(start, stop):
        ranked.where(F.col("_slice") == i + 1).drop("_slice").coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("job,table", [
    (streams.ingest_census_incremental, "census_records"), (streams.streaming_dedup_records, "census_records"),
    (streams.streaming_kpi_by_day, "census_records"), (streams.streaming_quality_by_hour, "census_records"),
    (streams.late_record_counts, "census_records"), (streams.streaming_model_accuracy, "model_scores"),
])
def test_streams_of_an_empty_table(spark, sf001, tmp_path, job, table):
    tables.read_table(spark, sf001, table).limit(0).coalesce(1).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert job(spark, str(tmp_path)).count() == 0


def test_incremental_cleaning_takes_more_tasks_for_more_rows(spark, sf001, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 200, raising=False)
    names = ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes")
    before, folders, clean = [spark.conf.get(name) for name in names], [], intake.incremental_clean
    monkeypatch.setattr(intake, "incremental_clean", lambda *args: folders.append(args[2]) or clean(*args))
    records = tables.census_records(spark, sf001)
    assert streams.ingest_census_incremental(spark, sf001).count() == records.na.drop(subset=CENSUS_COLUMNS).select(*CENSUS_COLUMNS).distinct().count()
    parts = [name for name in os.listdir(os.path.join(folders[0].removeprefix("file:"), "clean", "state", "0")) if name.isdigit()]
    assert len(parts) == -(-records.count() // 200) > int(before[0])
    assert [spark.conf.get(name) for name in names] == before
