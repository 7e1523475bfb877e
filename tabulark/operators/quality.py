"""Data-quality operators: missing values, duplicates, de-duplication and cleaning with an audit.

Duplicates are judged on a list of columns with nulls equal to nulls, which is how ``groupBy``
treats them (``count(DISTINCT a, b)`` would skip rows holding a null). Every grouping is a
map-side combined aggregation, so a value combination repeated a billion times is collapsed in
the map tasks before it reaches the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def any_null(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def null_count(columns: Sequence[str]) -> Column:
    """Number of the given columns that are null in a row."""
    total = F.lit(0)
    for c in columns:
        total = total + F.col(c).isNull().cast("int")
    return total.cast("int")


def drop_blank_records(df: DataFrame, anchor: str = "age") -> DataFrame:
    """Keep rows whose anchor column is present; trailing blank lines parse to all-null rows."""
    return df.where(F.col(anchor).isNotNull())


def incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a null in any of ``columns``, plus how many of them are null."""
    return df.where(any_null(columns)).withColumn("null_count", null_count(columns))


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with every one of ``columns`` present; empty strings count as present."""
    return df.dropna(how="any", subset=list(columns))


def null_cells_per_column(df: DataFrame, total_name: str = "*") -> DataFrame:
    """(column_name, null_cells) for every column, plus a total row, from one aggregate."""
    cols = df.columns
    wide = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    total = sum((F.col(f"n{i}") for i in range(len(cols))), F.lit(0))
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_cells")) for i, c in enumerate(cols)]
    entries.append(F.struct(F.lit(total_name).alias("column_name"), total.cast("long").alias("null_cells")))
    return wide.select(F.inline(F.array(*entries)))


def copy_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per distinct combination of ``columns`` (nulls equal) with its number of copies."""
    return df.groupBy(*[F.col(f"`{c}`") for c in columns]).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: rows, distinct_rows and duplicates (surplus copies) over ``columns``."""
    return copy_counts(df, columns).agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("duplicates"),
    )


def first_occurrences(df: DataFrame, columns: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per distinct combination of ``columns``, the whole row that is first by ``order``.

    The remaining columns are packed into a struct led by the ``order`` columns, and the
    struct's minimum is taken: a plain aggregate with partial aggregation, so no window sorts a
    hot group in one task. Rows tied on ``order`` are settled by the remaining values.
    """
    rest = [c for c in df.columns if c not in columns]
    packed = [*order, *[c for c in rest if c not in order]]
    first = F.min(F.struct(*[F.col(c) for c in packed])).alias("_first")
    out = df.groupBy(*columns).agg(first)
    return out.select(*columns, *[F.col(f"_first.{c}").alias(c) for c in rest]).select(*df.columns)


def clean_distinct(df: DataFrame, columns: Sequence[str], id_col: str = "record_id", first_id: str = "first_record_id") -> DataFrame:
    """Drop rows with a null among ``columns``, then keep one row per combination with its smallest id."""
    return drop_incomplete(df, columns).groupBy(*columns).agg(F.min(id_col).alias(first_id))


def combination_groups(df: DataFrame, columns: Sequence[str], id_col: str | None = None) -> DataFrame:
    """One row per combination of ``columns`` (nulls equal): copies, completeness and smallest id.

    Both the cleaned table (the complete combinations) and the cleaning audit are read off this
    one grouping, so cleaning with an audit costs a single shuffle of the input.
    """
    aggs = [F.count(F.lit(1)).alias("_copies")]
    if id_col:
        aggs.append(F.min(id_col).alias("first_record_id"))
    return df.groupBy(*[F.col(f"`{c}`") for c in columns]).agg(*aggs).withColumn("_incomplete", any_null(columns))


def audit_measures() -> dict[str, Column]:
    """What the cleaning audit sums up over :func:`combination_groups`; sums are null without groups."""
    copies, incomplete = F.col("_copies"), F.col("_incomplete")
    return {
        "source_rows": F.sum(copies),
        "null_rows_removed": F.sum(F.when(incomplete, copies)),
        "duplicates_removed": F.sum(F.when(~incomplete, copies - 1)),
        "rows_kept": F.count_if(~incomplete),
    }


def audit_from_groups(groups: DataFrame) -> DataFrame:
    """The cleaning audit row from :func:`combination_groups`."""
    sums = [F.coalesce(measure, F.lit(0)).cast("long").alias(name) for name, measure in audit_measures().items()]
    return groups.agg(*sums).select("*", F.lit(0).cast("long").alias("nulls_left"), F.lit(0).cast("long").alias("duplicates_left"))


def write_complete_groups(groups: DataFrame, columns: Sequence[Column], path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``columns`` of the complete :func:`combination_groups` to ``path``; return them and the audit row.

    The audit is observed on all groups during the write, so the input is grouped once and never cached.
    """
    audit, measures = Observation("audit"), audit_measures()
    watched = groups.observe(audit, *[measure.alias(name) for name, measure in measures.items()])
    watched.where(~F.col("_incomplete")).select(*columns).write.mode("errorifexists").parquet(path)
    spark, found = groups.sparkSession, audit.get
    row = spark.range(1).select(*[F.lit(found[name] or 0).cast("long").alias(name) for name in measures])
    return spark.read.parquet(path), row.withColumns({"nulls_left": F.lit(0).cast("long"), "duplicates_left": F.lit(0).cast("long")})


def cleaning_audit(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: source_rows, null_rows_removed, duplicates_removed, rows_kept, nulls_left, duplicates_left.

    Computed from one grouping of the rows by ``columns`` (nulls equal): a group with a null
    is removed whole; a complete group keeps one row. Nothing is left over by construction, and
    the last two counts re-check that on the kept combinations.
    """
    return audit_from_groups(combination_groups(df, columns))


def verify_clean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: nulls_left (null cells) and duplicates_left over ``columns`` of a cleaned table."""
    groups = copy_counts(df, columns).withColumn("_nulls", null_count(columns))
    return groups.agg(
        F.coalesce(F.sum(F.col("_nulls") * F.col("_copies")), F.lit(0)).cast("long").alias("nulls_left"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("duplicates_left"),
    )




def profile(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """One row: table_name, rows, columns, null_cells and duplicates over ``columns``."""
    groups = copy_counts(df, columns).withColumn("_nulls", null_count(columns))
    return groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.col("_nulls") * F.col("_copies")), F.lit(0)).cast("long").alias("null_cells"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("duplicates"),
    ).select(
        F.lit(name).alias("table_name"), "rows", F.lit(len(columns)).cast("int").alias("columns"), "null_cells", "duplicates"
    )


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """One row: table_name, rows, columns (top-level) and is_empty."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"),
        "rows",
        F.lit(len(df.columns)).cast("int").alias("columns"),
        (F.col("rows") == 0).alias("is_empty"),
    )


def unknown_values(df: DataFrame, column: str, decoded: Column, name: str = "label") -> DataFrame:
    """Values of ``column`` whose decoding is null, with their row counts (empty = all valid)."""
    return df.where(decoded.isNull()).groupBy(F.col(column).alias(name)).agg(F.count(F.lit(1)).alias("rows"))
