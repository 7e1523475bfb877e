"""Parquet tables of a dataset folder: one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path or URI of any storage that Spark reads is a folder."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.getFileStatus(target).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at a path or URI of any storage that Spark reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one table. Filters and projections applied later reach the Parquet scan."""
    return spark.read.parquet(table_path(location, name))


def census_records(spark: SparkSession, location: str) -> DataFrame:
    """Typed intake feed: one row per delivered record, dirty."""
    return read_table(spark, location, "census_records")


def census_clean(spark: SparkSession, location: str) -> DataFrame:
    """Processed hand-off table: no nulls, no duplicates, income boolean (true = <=50K)."""
    return read_table(spark, location, "census_clean")


def census_lines(spark: SparkSession, location: str) -> DataFrame:
    """Raw intake files as text, one row per line."""
    return read_table(spark, location, "census_lines")


def model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Stored hold-out scores of income classifiers."""
    return read_table(spark, location, "model_scores")


def facet_selections(spark: SparkSession, location: str) -> DataFrame:
    """Saved dashboard filters over the income, sex and race facets."""
    return read_table(spark, location, "facet_selections")
