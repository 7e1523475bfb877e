"""Parallelism for CPU-heavy row work on inputs that arrive in few partitions."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 250_000


def spread(df: DataFrame, min_partitions: int | None = None, rows: int = 0) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks if it has fewer partitions.

    A small table stored as one row group is read by a single task; per-row parsing or
    resampling on it would then use one core. Large inputs already arrive in many more
    partitions than there are cores, and are returned unchanged, so no shuffle is added there.
    Rows that grow a lot in memory or take long, such as those a model is fitted on or scores, may arrive in too
    few partitions for that, or nearly all in one: a Parquet row group is read by one task, however many parts its
    file is split into. Given their number as ``rows``, they are always dealt out evenly, and no task gets many more
    than ``ROWS_PER_TASK`` of them.
    """
    try:
        target = max(min_partitions or df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (such as Spark Connect) keep the input partitioning.
        return df
    if current >= target and not rows:
        return df
    return df.repartition(target)


@contextmanager
def small_tasks(spark: SparkSession, path: str) -> Iterator[None]:
    """Meanwhile, scans of the Parquet files at ``path`` and shuffles of their rows give a task about ``ROWS_PER_TASK`` rows.

    This is for streams whose first batch is a whole table: a stream's shuffles have a fixed number of partitions,
    and each task sorts all its rows. Settings that already give smaller tasks stay, and all are put back at the end.
    """
    jvm, names = spark.sparkContext._jvm, ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes")
    target = jvm.org.apache.hadoop.fs.Path(path)
    size = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(target).getLength()
    tasks = max(1, -(-spark.read.parquet(path).count() // ROWS_PER_TASK))
    before = [spark.conf.get(name) for name in names]
    split = min(jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before[1]), max(1, size // tasks))
    try:
        for name, value in zip(names, (max(int(before[0]), tasks), split), strict=True):
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in zip(names, before, strict=True):
            spark.conf.set(name, value)
