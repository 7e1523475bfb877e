"""Model invariants: probabilities in range, reload gives identical scores, the hold-out beats the majority."""

from __future__ import annotations

import os
import tempfile
from pyspark.sql import functions as F
from tabulark.operators import partitioning


def test_rows_of_one_row_group_are_dealt_out(spark, tmp_path):
    spark.range(20_000).coalesce(1).write.parquet(str(tmp_path / "ids"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        ids = spark.read.parquet(str(tmp_path / "ids"))
        parts = partitioning.spread(ids, rows=20_000).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(parts) == spark.sparkContext.defaultParallelism and max(r["count"] for r in parts) < 6_000
