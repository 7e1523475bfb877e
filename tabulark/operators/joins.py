"""Joins against a side whose size is measured before it is broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 1_000_000


def join_measured(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner", max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join, broadcasting ``right`` only after counting it below ``max_rows``.

    Beyond the bound the join is a shuffle join, where adaptive execution splits skewed
    partitions. Use this when ``right`` is a dimension derived from the data (distinct values,
    categories) whose size is usually small but not guaranteed.
    """
    n = right.count()
    side = F.broadcast(right) if n <= max_rows else right
    return left.join(side, list(on), how)
