"""Data-quality and cleaning jobs over the typed intake feed (census_records).

Only the fifteen census columns decide whether a record is complete or a duplicate; record_id,
the timestamps and source_file never take part. Values compare exactly as stored.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulark.functions.labels import encode_label, is_known_label
from tabulark.functions.text import strip_unicode_space
from tabulark.operators import quality as QO
from tabulark.operators import summary
from tabulark.schema import CENSUS_COLUMNS, HIGH_INCOME, NUMERIC_MEASURES, TEXT_COLUMNS
from tabulark.session import run_dir, table_tag
from tabulark.sources import sinks, tables

log = logging.getLogger(__name__)

_C15 = ", ".join(CENSUS_COLUMNS)
_ANY_NULL_SQL = " OR ".join(f"{c} IS NULL" for c in CENSUS_COLUMNS)
_NULL_COUNT_SQL = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in CENSUS_COLUMNS)
SHAPE_TABLES = ["census_records", "census_clean", "census_lines", "model_scores"]


def table_shape(spark: SparkSession, location: str) -> DataFrame:
    """Rows, top-level columns and emptiness of each census table."""
    parts = [QO.table_shape(tables.read_table(spark, location, t), t) for t in SHAPE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS columns, count(*) = 0 AS is_empty FROM {t}"
    for t in SHAPE_TABLES
)


def null_cells_per_column(spark: SparkSession, location: str) -> DataFrame:
    """Null cells of every column of the intake feed, and the total under column_name ``*``."""
    return QO.null_cells_per_column(tables.census_records(spark, location))


_RECORD_COLUMNS = ["record_id", *CENSUS_COLUMNS, "interviewed_at", "received_at", "source_file"]
NULL_CELLS_PER_COLUMN_SQL = (
    "SELECT * FROM (" + " UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_cells FROM census_records" for c in _RECORD_COLUMNS)
    + " UNION ALL SELECT '*', CAST(" + " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in _RECORD_COLUMNS) + " AS BIGINT) FROM census_records)"
)


def incomplete_rows(spark: SparkSession, location: str) -> DataFrame:
    """Records with a null in any census column, with the number of null census columns."""
    return QO.incomplete_rows(tables.census_records(spark, location), CENSUS_COLUMNS)


INCOMPLETE_ROWS_SQL = f"SELECT *, CAST({_NULL_COUNT_SQL} AS INTEGER) AS null_count FROM census_records WHERE {_ANY_NULL_SQL}"


def drop_incomplete(spark: SparkSession, location: str) -> DataFrame:
    """Records with every census column present, repeats included."""
    return QO.drop_incomplete(tables.census_records(spark, location), CENSUS_COLUMNS)


DROP_INCOMPLETE_SQL = f"SELECT * FROM census_records WHERE NOT ({_ANY_NULL_SQL})"


def drop_blank_records(spark: SparkSession, location: str) -> DataFrame:
    """Records whose age is present; blank trailing lines parse to rows without an age."""
    return QO.drop_blank_records(tables.census_records(spark, location), "age")


DROP_BLANK_RECORDS_SQL = "SELECT * FROM census_records WHERE age IS NOT NULL"


def duplicate_count(spark: SparkSession, location: str) -> DataFrame:
    """Rows, distinct census combinations, surplus copies, and surplus exact copies of whole rows.

    One two-level aggregation: whole rows are grouped first, then folded into census groups.
    """
    df = tables.census_records(spark, location)
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    by_census = whole.groupBy(*CENSUS_COLUMNS).agg(F.sum("_c").alias("_c"), F.count(F.lit(1)).alias("_whole"))
    out = by_census.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum("_whole"), F.lit(0)).cast("long").alias("_distinct_whole"),
    )
    return out.select(
        "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicates"),
        (F.col("rows") - F.col("_distinct_whole")).alias("exact_duplicates"),
    )


DUPLICATE_COUNT_SQL = f"""
SELECT (SELECT count(*) FROM census_records) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT {_C15} FROM census_records)) AS distinct_rows,
       (SELECT count(*) FROM census_records) - (SELECT count(*) FROM (SELECT DISTINCT {_C15} FROM census_records)) AS duplicates,
       (SELECT count(*) FROM census_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM census_records)) AS exact_duplicates
"""


def duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Each census combination occurring more than once, with copies, distinct ids and id/arrival ranges.

    Grouped first by (combination, record_id) so distinct ids are counted without a per-group set.
    """
    df = tables.census_records(spark, location)
    per_id = df.groupBy(*CENSUS_COLUMNS, "record_id").agg(
        F.count(F.lit(1)).alias("_c"), F.min("received_at").alias("_r0"), F.max("received_at").alias("_r1")
    )
    out = per_id.groupBy(*CENSUS_COLUMNS).agg(
        F.sum("_c").alias("copies"),
        F.count("record_id").alias("distinct_ids"),
        F.min("record_id").alias("first_record_id"),
        F.max("record_id").alias("last_record_id"),
        F.min("_r0").alias("first_received_at"),
        F.max("_r1").alias("last_received_at"),
    )
    return out.where(F.col("copies") >= 2).withColumn("copies", F.col("copies").cast("long"))


DUPLICATE_GROUPS_SQL = f"""
SELECT {_C15}, count(*) AS copies, count(DISTINCT record_id) AS distinct_ids, min(record_id) AS first_record_id,
       max(record_id) AS last_record_id, min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM census_records GROUP BY ALL HAVING count(*) >= 2
"""


def deduplicate_records(spark: SparkSession, location: str) -> DataFrame:
    """The first row of each census combination: smallest record_id, then earliest arrival."""
    df = tables.census_records(spark, location)
    return QO.first_occurrences(df, CENSUS_COLUMNS, order=["record_id", "received_at"])


DEDUPLICATE_RECORDS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {_C15} ORDER BY record_id, received_at) AS rn FROM census_records)
WHERE rn = 1
"""


def cleaned_records(spark: SparkSession, location: str) -> DataFrame:
    """Complete, distinct census combinations with the smallest record_id of each."""
    return QO.clean_distinct(tables.census_records(spark, location), CENSUS_COLUMNS)


def clean_census_records_job(spark: SparkSession, location: str, output: str) -> tuple[DataFrame, DataFrame]:
    """Clean the intake feed: write the cleaned table to ``output`` and return it with its audit row.

    One grouping of the feed by the census columns drives both: the audit is observed on the groups
    as the complete ones among them are written.
    """
    groups = QO.combination_groups(tables.census_records(spark, location), CENSUS_COLUMNS, "record_id")
    return QO.write_complete_groups(groups, [F.col(c) for c in (*CENSUS_COLUMNS, "first_record_id")], output)


def clean_census_records(spark: SparkSession, location: str) -> DataFrame:
    """Cleaned census combinations (no nulls, one row each) with first_record_id; written as a table."""
    output = run_dir(spark, "tables", table_tag(location), "census_cleaned")
    rows, _ = clean_census_records_job(spark, location, output)
    return rows


CLEAN_CENSUS_RECORDS_SQL = f"""
SELECT {_C15}, min(record_id) AS first_record_id FROM census_records WHERE NOT ({_ANY_NULL_SQL}) GROUP BY ALL
"""


def cleaning_audit(spark: SparkSession, location: str) -> DataFrame:
    """Rows in, null rows removed, surplus copies removed, rows kept, and what is left (zero)."""
    return QO.cleaning_audit(tables.census_records(spark, location), CENSUS_COLUMNS)


CLEANING_AUDIT_SQL = f"""
WITH g AS (SELECT {_C15}, count(*) AS c, ({_ANY_NULL_SQL}) AS inc FROM census_records GROUP BY ALL)
SELECT CAST(sum(c) AS BIGINT) AS source_rows, CAST(coalesce(sum(c) FILTER (WHERE inc), 0) AS BIGINT) AS null_rows_removed,
       CAST(coalesce(sum(c - 1) FILTER (WHERE NOT inc), 0) AS BIGINT) AS duplicates_removed,
       count(*) FILTER (WHERE NOT inc) AS rows_kept, 0 AS nulls_left, 0 AS duplicates_left
FROM g
"""


def profile_tables(spark: SparkSession, location: str) -> DataFrame:
    """Rows, columns, null cells and duplicate rows of the raw and processed tables, side by side."""
    raw = QO.profile(tables.census_records(spark, location), CENSUS_COLUMNS, "census_records")
    clean = QO.profile(tables.census_clean(spark, location), CENSUS_COLUMNS, "census_clean")
    return raw.unionByName(clean)


PROFILE_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows, 15 AS columns,
       CAST(sum({_NULL_COUNT_SQL}) AS BIGINT) AS null_cells,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_C15} FROM {t})) AS duplicates FROM {t}"""
    for t in ["census_records", "census_clean"]
)


def quality_by_source_file(spark: SparkSession, location: str) -> DataFrame:
    """Per intake file: rows, incomplete rows, unknown labels, repeated rows, late rows, arrival range.

    A repeated row is one that is not first (by record_id) among the rows with equal census values.
    Rows are reduced to (combination, file) counts first; the first row of each combination is
    then found by a window over those counts, which stay small even for a hot combination.
    """
    df = tables.census_records(spark, location)
    per_file = df.groupBy(*CENSUS_COLUMNS, "source_file").agg(
        F.count(F.lit(1)).alias("_c"), F.min("record_id").alias("_first_in_file")
    )
    group_first = F.min("_first_in_file").over(Window.partitionBy(*CENSUS_COLUMNS))
    repeated = per_file.withColumn("_rep", F.col("_c") - (F.col("_first_in_file") == group_first).cast("long"))
    rep_by_file = repeated.groupBy("source_file").agg(F.sum("_rep").alias("repeated_rows"))
    late = (F.unix_micros("received_at") - F.unix_micros("interviewed_at")) > F.lit(7 * 86400 * 1_000_000)
    base = df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(QO.any_null(CENSUS_COLUMNS)).alias("incomplete_rows"),
        F.count_if(F.col("income").isNotNull() & ~is_known_label(F.col("income"))).alias("unknown_labels"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return base.join(rep_by_file, "source_file", "left").select(
        "source_file", "rows", "incomplete_rows", "unknown_labels",
        F.coalesce(F.col("repeated_rows"), F.lit(0)).cast("long").alias("repeated_rows"),
        "late_rows", "first_received_at", "last_received_at",
    )


QUALITY_BY_SOURCE_FILE_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY {_C15} ORDER BY record_id) AS rn FROM census_records)
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE {_ANY_NULL_SQL}) AS incomplete_rows,
       count(*) FILTER (WHERE income IS NOT NULL AND income NOT IN ('<=50K', '>50K')) AS unknown_labels,
       count(*) FILTER (WHERE rn > 1) AS repeated_rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(interviewed_at) > CAST(604800000000 AS BIGINT)) AS late_rows,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM r GROUP BY source_file
"""


def normalize_text_fields(spark: SparkSession, location: str) -> DataFrame:
    """Every text census column stripped of leading and trailing Unicode white space."""
    df = tables.census_records(spark, location)
    return df.withColumns({c: strip_unicode_space(F.col(c)) for c in TEXT_COLUMNS})


# Unicode white space: tab to carriage return, next line, and every space separator.
_UNICODE_SPACE_RE = "[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]"
NORMALIZE_TEXT_FIELDS_SQL = "SELECT " + ", ".join(
    (f"regexp_replace({c}, '^{_UNICODE_SPACE_RE}+|{_UNICODE_SPACE_RE}+$', '', 'g') AS {c}" if c in TEXT_COLUMNS else c)
    for c in ["record_id", *CENSUS_COLUMNS, "interviewed_at", "received_at", "source_file"]
) + " FROM census_records"


def encode_income_label(spark: SparkSession, location: str) -> DataFrame:
    """record_id, the stored income text and its boolean code (true = <=50K, null = unknown)."""
    df = tables.census_records(spark, location)
    return df.select("record_id", F.col("income").alias("income_text"), encode_label(F.col("income")).alias("income"))


ENCODE_INCOME_LABEL_SQL = """
SELECT record_id, income AS income_text, CASE WHEN income = '<=50K' THEN true WHEN income = '>50K' THEN false END AS income
FROM census_records
"""


def unknown_income_labels(spark: SparkSession, location: str) -> DataFrame:
    """Income values of cleaned records that map to no class, with their row counts."""
    return QO.unknown_values(cleaned_records(spark, location), "income", encode_label(F.col("income")))


UNKNOWN_INCOME_LABELS_SQL = f"""
SELECT income AS label, count(*) AS rows FROM (SELECT DISTINCT {_C15} FROM census_records WHERE NOT ({_ANY_NULL_SQL}))
WHERE income NOT IN ('<=50K', '>50K') GROUP BY income
"""


def write_processed_census_job(spark: SparkSession, location: str, output: str) -> sinks.WriteReport:
    """Encode, validate and write the cleaned records to ``output``; nothing is written if a label is unknown.

    Unknown labels are looked for in the complete input rows, before anything is grouped. If there are any,
    the report lists them with their counts among the cleaned records, and the commonest are logged.
    """
    label = encode_label(F.col("income"))
    encoded = cleaned_records(spark, location).select(*CENSUS_COLUMNS[:-1], label.alias("income"))
    complete = QO.drop_incomplete(tables.census_records(spark, location), CENSUS_COLUMNS)
    report = sinks.write_validated(encoded, complete.where(label.isNull()), output)
    report.unknown_labels = unknown_income_labels(spark, location)
    if not report.written:
        sinks.log_refused(log, report.unknown_labels)
    return report


def write_processed_census(spark: SparkSession, location: str) -> DataFrame:
    """Cleaned combinations with the boolean income; the table is written only when every label is known."""
    report = write_processed_census_job(spark, location, run_dir(spark, "tables", table_tag(location), "census_processed"))
    log.info("processed table written: %s, rows: %s", report.written, report.row_count)
    return report.rows


WRITE_PROCESSED_CENSUS_SQL = f"""
SELECT DISTINCT {_C15.replace('income', "CASE WHEN income = '<=50K' THEN true WHEN income = '>50K' THEN false END AS income")}
FROM census_records WHERE NOT ({_ANY_NULL_SQL})
"""


def kpi_from_raw_records(spark: SparkSession, location: str) -> DataFrame:
    """Headline KPIs straight from the intake feed: clean, keep decodable labels, count and average."""
    cleaned = cleaned_records(spark, location)
    known = is_known_label(F.col("income"))
    kept = F.when(known, F.lit(1))
    out = cleaned.agg(
        F.count(kept).alias("rows"),
        F.avg(F.when(known, F.col("age"))).alias("mean_age"),
        F.avg(F.when(known, F.col("hours_per_week"))).alias("mean_hours"),
        F.count_if(F.col("income") == F.lit(HIGH_INCOME)).alias("_high"),
        F.count_if(~known).alias("dropped_labels"),
    )
    pct = F.coalesce(F.try_divide(100.0 * F.col("_high"), F.col("rows").cast("double")), F.lit(0.0))
    return out.select("rows", "mean_age", "mean_hours", pct.alias("high_income_pct"), "dropped_labels")


KPI_FROM_RAW_RECORDS_SQL = f"""
WITH c AS (SELECT DISTINCT {_C15} FROM census_records WHERE NOT ({_ANY_NULL_SQL}))
SELECT count(*) FILTER (WHERE income IN ('<=50K', '>50K')) AS rows,
       avg(age) FILTER (WHERE income IN ('<=50K', '>50K')) AS mean_age,
       avg(hours_per_week) FILTER (WHERE income IN ('<=50K', '>50K')) AS mean_hours,
       coalesce(100.0 * count(*) FILTER (WHERE income = '>50K') / nullif(count(*) FILTER (WHERE income IN ('<=50K', '>50K')), 0), 0.0) AS high_income_pct,
       count(*) FILTER (WHERE income NOT IN ('<=50K', '>50K')) AS dropped_labels
FROM c
"""


def approx_distinct_values(spark: SparkSession, location: str, exact_below: int = 2000) -> DataFrame:
    """Distinct non-null values per column of the intake feed: HyperLogLog++, exact when small.

    The first pass keeps one fixed-size sketch per column. Columns estimated below ``exact_below`` are
    then counted exactly from the sets of their values, whose size is bounded by that estimate; the
    other estimates are kept (1% standard error).
    """
    df = tables.census_records(spark, location)
    estimates = df.agg(*[F.approx_count_distinct(c, 0.01).alias(c) for c in df.columns]).first().asDict()
    small = [c for c in df.columns if estimates[c] < exact_below]
    exact = df.agg(F.lit(0).alias("_"), *[F.size(F.collect_set(c)).alias(c) for c in small])
    counts = [F.struct(F.lit(c).alias("column_name"), (F.col(c) if c in small else F.lit(estimates[c])).cast("long").alias("distinct_values")) for c in df.columns]
    return exact.select(F.inline(F.array(*counts)))


def approx_kpi_by_country(spark: SparkSession, location: str) -> DataFrame:
    """Record counts and percent high income per native country from the raw feed.

    The counts are exact: a map-side combined count per country costs one scan of two columns,
    which is no more than any sampling estimate would read, and it is within every error bound.
    The share is null for a country without labelled records.
    """
    df = tables.census_records(spark, location).where(F.col("native_country").isNotNull())
    labelled = is_known_label(F.col("income"))
    out = df.groupBy("native_country").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("income") == F.lit(HIGH_INCOME)).alias("_high"),
        F.count_if(labelled).alias("_lab"),
    )
    return out.select("native_country", "records", F.try_divide(100.0 * F.col("_high"), F.col("_lab").cast("double")).alias("high_income_pct"))



def describe_by_source_file(spark: SparkSession, location: str) -> DataFrame:
    """Per intake file, descriptive statistics of each numeric column before cleaning.

    One row per (source_file, column_name): n (non-null values), nulls, mean, sample std,
    min, quartiles (linear) and max, so a delivery with shifted or broken values stands out.
    Computed from per-file value counts in one scan; a file holding most rows costs no more.
    """
    df = tables.census_records(spark, location)
    stats = summary.describe(df, NUMERIC_MEASURES, group_cols=["source_file"], probs=summary.QUARTILES, count_nulls=True)
    return stats.select("source_file", "column_name", "n", "nulls", "mean", "std", "min", "p25", "p50", "p75", "max")


DESCRIBE_BY_SOURCE_FILE_SQL = "SELECT source_file, column_name, count(x) AS n, count(*) - count(x) AS nulls, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max FROM (" + " UNION ALL ".join(
    f"SELECT source_file, '{c}' AS column_name, CAST({c} AS DOUBLE) AS x FROM census_records"
    for c in NUMERIC_MEASURES
) + ") GROUP BY source_file, column_name"
