"""Facet filters: one saved selection, or every saved selection at once.

A selection lists allowed values for each facet; an empty or null list means no filter. Running
all selections against all records naively is a selections x records product. Instead records
are first reduced to partial aggregates per facet combination, each combination is widened to
its 2^f patterns in which any subset of facets reads "any value", and every selection is
exploded into the patterns it accepts. An equi-join on the pattern keys then attaches to each
selection exactly the combinations it passes, once each.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def selection_predicate(selection: dict[str, list | None]) -> Column:
    """AND of one IN-list per facet; an empty or missing list does not filter."""
    cond = F.lit(True)
    for facet, values in selection.items():
        if values:
            cond = cond & F.col(facet).isin(list(values))
    return cond


def _key(facet: str, wildcard: bool) -> Column:
    """Pattern key: (wild, value). Wildcards never equal a real value, null included."""
    return F.struct(F.lit(wildcard).alias("wild"), (F.lit(None).cast("string") if wildcard else F.col(facet).cast("string")).alias("value"))


def facet_patterns(partials: DataFrame, facets: Sequence[str], keep: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """Widen partial aggregates per facet combination to all 2^f wildcard patterns.

    ``partials`` holds one row per (facets..., keep...) with additive columns ``sums``. The
    result holds one row per (pattern keys..., keep...) with the sums added up.
    """
    variants = []
    for mask in product([False, True], repeat=len(facets)):
        fields = [_key(f, w).alias(f"_k_{f}") for f, w in zip(facets, mask)]
        fields += [F.col(c).alias(c) for c in [*keep, *sums]]
        variants.append(F.struct(*fields))
    wide = partials.select(F.inline(F.array(*variants)))
    keys = [f"_k_{f}" for f in facets]
    return wide.groupBy(*keys, *keep).agg(*[F.sum(c).alias(c) for c in sums])


def selection_patterns(selections: DataFrame, facet_lists: dict[str, str], id_col: str = "selection_id") -> DataFrame:
    """Explode each selection into the pattern keys it accepts: (id, _k_<facet>...).

    ``facet_lists`` maps a facet name to the array column of allowed values. Repeated values in a
    list are dropped first, so each accepted combination matches one pattern exactly once.
    """
    out = selections
    for facet, list_col in facet_lists.items():
        values = F.array_distinct(F.col(list_col))
        open_facet = F.col(list_col).isNull() | (F.size(F.col(list_col)) == 0)
        wild = F.array(F.struct(F.lit(True).alias("wild"), F.lit(None).cast("string").alias("value")))
        concrete = F.transform(values, lambda v: F.struct(F.lit(False).alias("wild"), v.cast("string").alias("value")))
        out = out.withColumn(f"_k_{facet}", F.explode(F.when(open_facet, wild).otherwise(concrete)))
    return out.select(id_col, *[f"_k_{f}" for f in facet_lists])


def match_selections(
    selections: DataFrame,
    partials: DataFrame,
    facet_lists: dict[str, str],
    keep: Sequence[str],
    sums: Sequence[str],
    id_col: str = "selection_id",
) -> DataFrame:
    """Per (selection, keep...): the partial sums over the combinations the selection passes."""
    facets = list(facet_lists)
    patterns = facet_patterns(partials, facets, keep, sums)
    accepted = selection_patterns(selections, facet_lists, id_col)
    keys = [f"_k_{f}" for f in facets]
    return accepted.join(patterns, keys).groupBy(id_col, *keep).agg(*[F.sum(c).alias(c) for c in sums])
