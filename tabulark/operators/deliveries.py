"""Intake files over time: what each one adds, and column profiles kept up as files arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulark.functions.timefns import utc_month
from tabulark.operators.joins import join_measured
from tabulark.sources.tables import path_exists

#: Size of the quantile sketches. Ranks are off by about 0.4 % of the rows, whatever their number.
SKETCH_SIZE = 800


def add_file_summaries(records: DataFrame, columns: Sequence[str], folder: str) -> DataFrame:
    """Summarize the files among ``records`` that ``folder`` doesn't have yet, and return all summaries.

    A summary has the file's earliest ``received_at`` and, for each of the whole-number ``columns``, the
    count, smallest and largest value and a quantile sketch. It is one row, so it is there as a whole or
    not at all: after a run that was stopped, the next one summarizes just the files that are missing.
    Rows of known files are left out before anything is computed.
    """
    spark = records.sparkSession
    if path_exists(spark, folder):
        records = join_measured(records, spark.read.parquet(folder).select("source_file").distinct(), ["source_file"], "left_anti")
    summary = lambda c: F.struct(
        F.count(c).alias("n"), F.min(c).alias("min"), F.max(c).alias("max"), F.kll_sketch_agg_bigint(c, SKETCH_SIZE).alias("sketch")
    ).alias(c)
    records.groupBy("source_file").agg(F.min("received_at").alias("first_received"), *map(summary, columns)).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def profile_by_month(summaries: DataFrame, columns: Sequence[str], probabilities: dict[str, float]) -> DataFrame:
    """Column profiles as they stood at the end of each month, over the files of that month and all before.

    A file belongs to the month of its earliest record. One row for each month with a file and each column:
    ``files``, ``n`` (values that aren't null), ``min`` and ``max`` are exact; quantiles are values that
    occur, near the wanted rank. Sketches are merged by month first, so the running merge is over months.
    """
    summaries = summaries.dropDuplicates(["source_file"])
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("of")) for c in columns]))
    months = summaries.select(utc_month("first_received").alias("month"), cells).groupBy("month", "column_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("of.n").alias("n"),
        F.min("of.min").alias("min"),
        F.max("of.max").alias("max"),
        F.kll_merge_agg_bigint("of.sketch").alias("sketch"),
    )
    so_far = Window.partitionBy("column_name").orderBy("month")
    running = months.select(
        "month", "column_name",
        F.sum("files").over(so_far).alias("files"),
        F.sum("n").over(so_far).alias("n"),
        F.min("min").over(so_far).cast("double").alias("min"),
        F.max("max").over(so_far).cast("double").alias("max"),
        F.kll_merge_agg_bigint("sketch").over(so_far).alias("sketch"),
    )
    ranks = F.array(*map(F.lit, probabilities.values()))
    found = running.withColumn("found", F.when(F.col("n") > 0, F.kll_sketch_get_quantile_bigint("sketch", ranks)))
    quantiles = [F.get("found", at).cast("double").alias(name) for at, name in enumerate(probabilities)]
    return found.select("month", "column_name", "files", "n", "min", "max", *quantiles)


def repeated_deliveries(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each file: how many of its distinct combinations of ``columns`` earlier files had, and which had most of them.

    Files are in the order of their earliest ``received_at``, then of their names. Nulls equal nulls.
    Combinations that the same files share are counted together first, so what is listed for each pair
    of files follows the number of different groups of files, not of records.
    """
    order = records.groupBy("source_file").agg(F.min("received_at").alias("first"))
    order = order.select("source_file", F.struct("first", "source_file").alias("file"))
    ordered = join_measured(records.select("source_file", *columns), order, ["source_file"])
    groups = ordered.groupBy(*columns).agg(F.array_sort(F.collect_set("file")).alias("files")).groupBy("files").agg(F.count(F.lit(1)).alias("n"))

    each = groups.select("files", "n", F.posexplode("files").alias("before", "file"))
    counts = each.groupBy("file").agg(
        F.sum("n").alias("distinct_records"), F.sum(F.when(F.col("before") > 0, F.col("n")).otherwise(0)).alias("repeated_records")
    )
    pairs = each.where("before > 0").select("file", "n", F.explode(F.expr("slice(files, 1, before)")).alias("earlier"))
    shared = pairs.groupBy("file", "earlier").agg(F.sum("n").alias("shared"))
    closest = shared.groupBy("file").agg(F.min(F.struct((-F.col("shared")).alias("less"), "earlier")).alias("closest"))
    return counts.join(closest, "file", "left").select(
        "file.source_file",
        "distinct_records",
        "repeated_records",
        (100.0 * F.col("repeated_records") / F.col("distinct_records")).alias("repeated_pct"),
        F.col("closest.earlier.source_file").alias("closest_file"),
        F.coalesce(-F.col("closest.less"), F.lit(0)).cast("long").alias("shared_records"),
    )
