"""Exact quantiles from value counts.

Spark's ``percentile`` buffers every value of a group in one task, which breaks when one group
holds a large share of the rows. Here the data is first reduced to one row per (group, value)
with its count - a map-side combined aggregation whose size is bounded by the number of distinct
values, not rows. Ranks come from running sums that never span a whole group: values fall into
buckets on a logarithmic scale, the running sum runs inside (group, bucket), and each bucket's
offset is a running sum over that group's bucket totals (one row per occupied bucket). The
quantile is then read off the value whose cumulative count covers the needed rank, by a plain
aggregation. Both interpolation rules of
Hyndman and Fan are supported: ``linear`` (type 7, position (n-1)p+1) and ``hazen`` (type 5,
position np+0.5 clamped to [1, n]).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALUE = "_value"
COUNT = "_count"
CUM = "_cum"
N = "_n"
# Rank buckets per doubling of |value|: values 1e5-1e6 spread over about 3,400 buckets.
RANK_BUCKETS_PER_OCTAVE = 1024


def as_measure(value: Column) -> Column:
    """The value as a double, with NaN read as missing (NaN would otherwise count as a value)."""
    x = value.cast("double")
    return F.when(~F.isnan(x), x)


def value_counts(df: DataFrame, group_cols: Sequence[str], value: Column | str, rows: str | None = None) -> DataFrame:
    """(group..., _value, _count) over non-null values.

    Where rows of ``df`` already stand for several records each, column ``rows`` says for how many.
    """
    v = F.col(value) if isinstance(value, str) else value
    return (
        df.select(*group_cols, as_measure(v).alias(VALUE), _records(rows))
        .where(F.col(VALUE).isNotNull())
        .groupBy(*group_cols, VALUE)
        .agg(F.sum(COUNT).alias(COUNT))
    )


def _records(rows: str | None) -> Column:
    return (F.col(rows) if rows else F.lit(1)).cast("long").alias(COUNT)


def unpivot_value_counts(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
    name_col: str = "column_name",
    keep_nulls: bool = False,
    rows: str | None = None,
) -> DataFrame:
    """Value counts of several columns at once: (group..., column_name, _value, _count).

    One scan; each row is split into one (column, value) pair per column and combined map-side.
    ``rows`` is as in :func:`value_counts`.
    With ``keep_nulls`` the nulls of each column are counted too, under a null ``_value``.
    """
    pairs = F.inline(
        F.array(*[F.struct(F.lit(c).alias(name_col), as_measure(F.col(c)).alias(VALUE)) for c in columns])
    )
    long = df.select(*group_cols, pairs, _records(rows))
    if not keep_nulls:
        long = long.where(F.col(VALUE).isNotNull())
    return (
        long
        .groupBy(*group_cols, name_col, VALUE)
        .agg(F.sum(COUNT).alias(COUNT))
    )


def group_stats(vc: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """One row per group of value counts: _n, _sum (of values), _lo and _hi."""
    return vc.groupBy(*group_cols).agg(
        F.sum(COUNT).alias(N),
        F.sum(F.col(COUNT) * F.col(VALUE)).alias("_sum"),
        F.min(VALUE).alias("_lo"),
        F.max(VALUE).alias("_hi"),
    )


def value_bucket(value: Column, per_octave: int = RANK_BUCKETS_PER_OCTAVE) -> Column:
    """A bucket number that never decreases as the value grows: ``per_octave`` buckets per
    doubling of |value|, mirrored for negative values. Needs no statistics of the data."""
    a = F.least(F.floor(F.log2(F.abs(value) + 1) * per_octave), F.lit(1 << 20)).cast("int")
    return F.when(value >= 0, a).otherwise(-a - 1)


def with_ranks(vc: DataFrame, group_cols: Sequence[str], per_octave: int = RANK_BUCKETS_PER_OCTAVE) -> DataFrame:
    """Add the running count ``_cum``, the group size ``_n`` and the group's value total ``_sum``.

    Values fall into buckets ordered like the values themselves; the running count is the
    bucket's offset (a running sum over the group's bucket totals, one row per bucket) plus a
    running sum inside the bucket, so no window covers all distinct values of a group.
    """
    # As one struct, group columns that are null still match each other in the join.
    g = ["_group_key"] if group_cols else []
    ranked = vc.withColumn("_bk", value_bucket(F.col(VALUE), per_octave))
    if g:
        ranked = ranked.withColumn("_group_key", F.struct(*group_cols))
    inside = Window.partitionBy(*g, "_bk").orderBy(VALUE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranked.withColumn("_cum_in", F.sum(COUNT).over(inside))
    totals = ranked.groupBy(*g, "_bk").agg(
        F.sum(COUNT).alias("_bsum"), F.sum(F.col(COUNT) * F.col(VALUE)).alias("_bsv")
    )
    earlier = Window.partitionBy(*g).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    offsets = totals.select(
        *g,
        "_bk",
        F.coalesce(F.sum("_bsum").over(earlier), F.lit(0)).alias("_off"),
        F.sum("_bsum").over(whole).alias(N),
        F.sum("_bsv").over(whole).alias("_sum"),
    )
    ranked = ranked.join(offsets, [*g, "_bk"]).withColumn(CUM, F.col("_off") + F.col("_cum_in"))
    return ranked.drop("_bk", "_cum_in", "_off", "_group_key")


def _position(p: float, method: str) -> Column:
    n = F.col(N).cast("double")
    if method == "linear":
        return (n - 1) * F.lit(p) + 1
    if method == "hazen":
        return F.least(F.greatest(n * F.lit(p) + 0.5, F.lit(1.0)), n)
    raise ValueError(f"unknown quantile method {method!r}")


def _value_at(rank: Column) -> Column:
    """Aggregate: the value whose cumulative count first reaches ``rank``."""
    prev = F.col(CUM) - F.col(COUNT)
    return F.max(F.when((prev < rank) & (rank <= F.col(CUM)), F.col(VALUE)))


def quantile_aggregates(probs: dict[str, float], method: str = "linear") -> tuple[list[Column], dict[str, Column]]:
    """Aggregate expressions over ranked value counts, and the final quantile column per name.

    Use as ``ranked.groupBy(g).agg(*aggs)`` followed by ``select(..., finals[name])``.
    """
    aggs: list[Column] = []
    finals: dict[str, Column] = {}
    for name, p in probs.items():
        h = _position(p, method)
        lo = F.floor(h)
        hi = F.least(lo + 1, F.col(N))
        aggs += [
            _value_at(lo).alias(f"_{name}_lo"),
            _value_at(hi).alias(f"_{name}_hi"),
            F.max(h - lo).alias(f"_{name}_frac"),
        ]
        x_lo, x_hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        finals[name] = x_lo + frac * (x_hi - x_lo)
    return aggs, finals


def quantiles_by_group(ranked: DataFrame, group_cols: Sequence[str], probs: dict[str, float], method: str = "linear") -> DataFrame:
    """One row per group of ranked value counts: the requested quantiles (no window over the group)."""
    aggs, finals = quantile_aggregates(probs, method)
    out = ranked.groupBy(*group_cols).agg(*aggs)
    return out.select(*group_cols, *[finals[k].alias(k) for k in probs])


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column | str,
    probs: dict[str, float],
    method: str = "linear",
) -> DataFrame:
    """One row per group: n and the requested quantiles of ``value`` (nulls skipped)."""
    ranked = with_ranks(value_counts(df, group_cols, value), group_cols)
    aggs, finals = quantile_aggregates(probs, method)
    out = ranked.groupBy(*group_cols).agg(F.max(N).alias("n"), *aggs)
    return out.select(*group_cols, "n", *[finals[k].alias(k) for k in probs])
