"""Display formatting of KPI figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousands(n: Column) -> Column:
    """Integer with comma thousands separators: 1234567 -> '1,234,567'."""
    return F.format_number(n.cast("long"), 0)


def exact_ratio_one_decimal(numerator: Column, denominator: Column, scale: int = 1) -> Column:
    """``scale * numerator / denominator`` written with one decimal, rounded to nearest (halves up).

    For totals that are not negative. All steps are whole-number divisions, so the ratio is rounded once.
    """
    whole = lambda a, b: F.call_function("div", a, b)
    n, d = numerator.cast("decimal(30,0)"), denominator.cast("decimal(30,0)")
    tenths = whole(n * F.lit(20 * scale) + d, d * F.lit(2))
    return F.concat(whole(tenths, F.lit(10)).cast("string"), F.lit("."), (tenths % 10).cast("string"))
