"""Schema-driven projections: available columns, columns by type, rounding of results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType


def select_available(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Project the listed columns that exist, in list order; absent names are skipped."""
    present = [n for n in names if n in df.columns]
    return df.select(*[F.col(f"`{n}`") for n in present])


def columns_by_type(df: DataFrame, exclude: Sequence[str] = ()) -> tuple[list[str], list[str]]:
    """(numeric, categorical) column names from the schema; other types are left out.

    Numeric means any Spark numeric type; categorical means text or boolean.
    """
    numeric, categorical = [], []
    for field in df.schema.fields:
        if field.name in exclude:
            continue
        if isinstance(field.dataType, NumericType):
            numeric.append(field.name)
        elif isinstance(field.dataType, (StringType, BooleanType)):
            categorical.append(field.name)
    return numeric, categorical


def round_numeric(df: DataFrame, digits: int) -> DataFrame:
    """Round every fractional column to ``digits`` places, halves to even (``bround``)."""
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, NumericType) and field.dataType.typeName() in ("double", "float", "decimal"):
            out.append(F.bround(c, digits).alias(field.name))
        else:
            out.append(c)
    return df.select(*out)


def shape_parity(a: DataFrame, b: DataFrame, name_a: str = "a", name_b: str = "b") -> DataFrame:
    """One row: rows and columns of both tables and whether the shapes match.

    The two row counts come from one union and one aggregate, not a join of two results.
    """
    tagged = a.select(F.lit(name_a).alias("_t")).unionByName(b.select(F.lit(name_b).alias("_t")))
    counts = tagged.agg(F.count_if(F.col("_t") == name_a).alias("rows_a"), F.count_if(F.col("_t") == name_b).alias("rows_b"))
    ca, cb = len(a.columns), len(b.columns)
    return counts.select(
        "rows_a",
        "rows_b",
        F.lit(ca).alias("columns_a"),
        F.lit(cb).alias("columns_b"),
        ((F.col("rows_a") == F.col("rows_b")) & F.lit(ca == cb)).alias("matches"),
    )
