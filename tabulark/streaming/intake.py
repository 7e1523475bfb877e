"""Streaming jobs over the typed intake feed and the stored model scores.

Redeliveries are whole-row copies of a record and share its record_id. They are dropped with a
streaming de-duplication on record_id whose state keeps every id seen: no watermark is used,
because a watermark would silently drop any row arriving behind it, and every row must count.
The state grows with the number of distinct ids and lives in the state store (RocksDB when
configured), spread over the shuffle partitions. Groupings by interview day or week use no
watermark either: late rows arrive months after the interview and must still count, and the
number of days is small, so that state is kept in full.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.functions.labels import is_known_label
from tabulark.functions.timefns import utc_date, utc_hour, utc_week_monday
from tabulark.operators import quality as QO
from tabulark.operators.joins import join_measured
from tabulark.schema import CENSUS_COLUMNS, CENSUS_SCHEMA, HIGH_INCOME
from tabulark.streaming import common



def _query(df: DataFrame, checkpoint: str, mode: str, sink, name: str):
    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", os.path.join(checkpoint, name))
        .trigger(availableNow=True)
        .start()
    )


def without_redeliveries(stream: DataFrame) -> DataFrame:
    """Drop repeated deliveries of a record (same record_id), whenever they arrive."""
    return stream.dropDuplicates(["record_id"])


CLEANED_SCHEMA = f"{CENSUS_SCHEMA}, first_record_id long"
AUDIT_SCHEMA = "source_rows long, null_rows_removed long"


def incremental_clean(spark: SparkSession, stream: DataFrame, checkpoint: str, output: str) -> None:
    """Keep each distinct complete census combination once across batches and restarts.

    State per combination holds when it was first seen, and its smallest record_id with the time of the
    batch that brought it. A batch appends a combination to ``output``/rows only when it is new. If a smaller
    id turns up later, that id alone goes to ``output``/earlier_ids. The counts of each batch come out
    of the same state, under its time, and go to ``output``/audit. So rows and audit always stand for the
    same batches; and since a batch that is run again has the same time and id, it writes the same again.
    """
    seen, incomplete = F.current_timestamp(), QO.any_null(CENSUS_COLUMNS)
    empty = [F.lit(None).cast(stream.schema[c].dataType).alias(c) for c in CENSUS_COLUMNS]
    batch = F.struct(*empty, seen.alias("_batch"), F.lit(None).cast("long").alias("record_id"), incomplete.alias("_incomplete"))
    combination = F.struct(*CENSUS_COLUMNS, F.lit(None).cast("timestamp").alias("_batch"), F.col("record_id").cast("long").alias("record_id"), incomplete.alias("_incomplete"))
    parts = stream.select(F.inline(F.when(incomplete, F.array(batch)).otherwise(F.array(batch, combination)))).withColumn("_seen", seen)
    state = parts.groupBy(*CENSUS_COLUMNS, "_batch").agg(
        F.min("_seen").alias("_since"),
        F.min(F.struct("record_id", "_seen")).alias("_first"),
        F.count(F.lit(1)).alias("source_rows"),
        F.count_if("_incomplete").alias("null_rows_removed"),
    )
    now = F.current_timestamp()
    kind = (
        F.when(F.col("_batch") == now, "audit")
        .when(F.col("_batch").isNull() & (F.col("_since") == now), "rows")
        .when(F.col("_batch").isNull() & (F.col("_first._seen") == now), "earlier_ids")
    )
    changes = state.select(*CENSUS_COLUMNS, F.col("_first.record_id").alias("first_record_id"), "source_rows", "null_rows_removed", kind.alias("kind"))

    def sink(changed: DataFrame, batch_id: int) -> None:
        changed = changed.where("kind IS NOT NULL").persist()
        for name, columns in (("rows", [*CENSUS_COLUMNS, "first_record_id"]), ("earlier_ids", [*CENSUS_COLUMNS, "first_record_id"]), ("audit", ["source_rows", "null_rows_removed"])):
            common.append_batch(changed.where(F.col("kind") == name).select(*columns), os.path.join(output, name), batch_id)
        changed.unpersist()

    common.run_available(_query(changes, checkpoint, "update", sink, "clean"))


def cleaned_rows(spark: SparkSession, output: str) -> DataFrame:
    """The combinations kept so far by :func:`incremental_clean`, one row each, with the smallest id seen."""
    rows = common.written_batches(spark, os.path.join(output, "rows"), CLEANED_SCHEMA).drop(common.BATCH_COL)
    earlier = common.written_batches(spark, os.path.join(output, "earlier_ids"), CLEANED_SCHEMA)
    earlier = earlier.groupBy(*CENSUS_COLUMNS).agg(F.min("first_record_id").alias("_earlier"))
    rows = join_measured(rows, earlier, CENSUS_COLUMNS, "left")
    return rows.withColumn("first_record_id", F.coalesce("_earlier", "first_record_id")).drop("_earlier")


def running_audit(spark: SparkSession, output: str) -> DataFrame:
    """source_rows, null_rows_removed, duplicates_removed and rows_kept after the latest batch."""
    batches = common.written_batches(spark, os.path.join(output, "audit"), AUDIT_SCHEMA)
    kept = common.written_batches(spark, os.path.join(output, "rows"), CLEANED_SCHEMA).select(F.lit(1).alias("rows_kept"))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)
    totals = batches.unionByName(kept, allowMissingColumns=True).agg(*map(total, ("source_rows", "null_rows_removed", "rows_kept")))
    removed = F.col("source_rows") - F.col("null_rows_removed") - F.col("rows_kept")
    return totals.select("source_rows", "null_rows_removed", removed.alias("duplicates_removed"), "rows_kept")


def dedup_records(spark: SparkSession, stream: DataFrame, checkpoint: str, output: str) -> None:
    """Emit each record_id once (the first copy), appending to ``output``."""
    ids = without_redeliveries(stream)
    (
        ids.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", os.path.join(checkpoint, "dedup"))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def _snapshot_job(agg: DataFrame, checkpoint: str, output: str, name: str) -> None:
    common.run_available(_query(agg, checkpoint, "complete", common.Snapshots(output).replace, name))


def kpi_by_day(spark: SparkSession, stream: DataFrame, checkpoint: str, output: str) -> None:
    """Daily KPIs by interview day, updated as records arrive; late records update old days."""
    recs = without_redeliveries(stream)
    labelled = is_known_label(F.col("income"))
    agg = recs.groupBy(utc_date("interviewed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("age").alias("mean_age"),
        F.avg("hours_per_week").alias("mean_hours"),
        F.count_if(labelled).alias("labelled"),
        F.count_if(F.col("income") == F.lit(HIGH_INCOME)).alias("_high"),
    )
    _snapshot_job(agg, checkpoint, output, "kpi_by_day")


def kpi_by_day_result(spark: SparkSession, output: str) -> DataFrame:
    df = common.latest_snapshot(spark, output, "day date, records long, mean_age double, mean_hours double, labelled long, _high long")
    pct = F.when(F.col("labelled") > 0, 100.0 * F.col("_high") / F.col("labelled"))
    return df.select("day", "records", "mean_age", "mean_hours", "labelled", pct.alias("high_income_pct"))


def quality_by_hour(spark: SparkSession, stream: DataFrame, checkpoint: str, output: str) -> None:
    """Quality counts per arrival hour: records, incomplete, unknown labels, null cells."""
    recs = without_redeliveries(stream)
    agg = recs.groupBy(utc_hour("received_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(QO.any_null(CENSUS_COLUMNS)).alias("incomplete"),
        F.count_if(F.col("income").isNotNull() & ~is_known_label(F.col("income"))).alias("unknown_labels"),
        F.sum(QO.null_count(CENSUS_COLUMNS)).cast("long").alias("null_cells"),
    )
    _snapshot_job(agg, checkpoint, output, "quality_by_hour")


def quality_by_hour_result(spark: SparkSession, output: str) -> DataFrame:
    return common.latest_snapshot(spark, output, "hour timestamp, records long, incomplete long, unknown_labels long, null_cells long")


def _lag_micros() -> Column:
    return F.unix_micros("received_at") - F.unix_micros("interviewed_at")


def late_counts(spark: SparkSession, stream: DataFrame, checkpoint: str, output: str, on_time_days: int = 7) -> None:
    """Per interview week (Monday, UTC): records, on time (lag <= 7 days), late, and the largest lag."""
    recs = without_redeliveries(stream)
    limit = F.lit(on_time_days * 86_400_000_000)
    agg = recs.groupBy(utc_week_monday("interviewed_at").alias("week")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(_lag_micros() <= limit).alias("on_time"),
        F.count_if(_lag_micros() > limit).alias("late"),
        (F.max(_lag_micros()) / F.lit(86_400_000_000.0)).alias("max_lag_days"),
    )
    _snapshot_job(agg, checkpoint, output, "late_counts")


def late_counts_result(spark: SparkSession, output: str) -> DataFrame:
    return common.latest_snapshot(spark, output, "week date, records long, on_time long, late long, max_lag_days double")


def model_accuracy(spark: SparkSession, stream: DataFrame, checkpoint: str, output: str, threshold: float = 0.5) -> None:
    """Running confusion counts and accuracy per model over rows with a label and a score."""
    rows = stream.where(F.col("label").isNotNull() & F.col("score").isNotNull())
    y, p = F.col("label"), F.col("score") > F.lit(threshold)
    agg = rows.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(~y & ~p).alias("tn"),
        F.count_if(y & ~p).alias("fn"),
    )
    _snapshot_job(agg, checkpoint, output, "model_accuracy")


def model_accuracy_result(spark: SparkSession, output: str) -> DataFrame:
    df = common.latest_snapshot(spark, output, "model_name string, n long, tp long, fp long, tn long, fn long")
    return df.select("model_name", "n", "tp", "fp", "tn", "fn", ((F.col("tp") + F.col("tn")) / F.col("n")).alias("accuracy"))
