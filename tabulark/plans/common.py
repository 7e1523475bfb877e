"""Shared pieces of the jobs: labelled views of the processed table and the selection lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.functions.labels import decode_label
from tabulark.sources import tables


def clean_labelled(spark: SparkSession, location: str) -> DataFrame:
    """census_clean with ``income_label`` in display form (true -> <=50K, false -> >50K)."""
    df = tables.census_clean(spark, location)
    return df.withColumn("income_label", decode_label(F.col("income")))


def default_selection_id(spark: SparkSession, location: str) -> int | None:
    """The smallest saved selection id (a single parameter value, read from the table)."""
    row = tables.facet_selections(spark, location).agg(F.min("selection_id").alias("m")).first()
    return None if row is None else row["m"]
