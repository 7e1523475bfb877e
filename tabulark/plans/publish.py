"""From the dirty intake feed to the processed table in one job, and forms that were entered twice with an error."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tabulark.functions.labels import encode_label
from tabulark.functions.text import strip_unicode_space
from tabulark.plans.quality import NORMALIZE_TEXT_FIELDS_SQL
from tabulark.schema import CENSUS_COLUMNS, TEXT_COLUMNS
from tabulark.session import run_dir, table_tag
from tabulark.sources import tables

log = logging.getLogger(__name__)

_FEATURES = [c for c in CENSUS_COLUMNS if c != "income"]


@dataclass
class Published:
    """The processed table, the rows set aside, and how many rows went where."""

    rows: DataFrame
    set_aside: DataFrame
    audit: dict[str, int]


def publish_records(records: DataFrame, output: str) -> Published:
    """Write ``output``/processed and ``output``/set_aside from raw census records.

    Text is stripped of white space on both ends; what is then empty or ``?`` is missing, and rows with a
    missing field are dropped. A label may end in one period; complete rows with any label but the two
    known ones are set aside as they came. Of equal rows one stays, with the smallest record_id. The audit
    is observed on the one grouping that the processed table is written from.
    """
    spark = records.sparkSession
    filled = lambda c: (lambda text: F.when(~text.isin("", "?"), text))(strip_unicode_space(F.col(c)))
    text = records.withColumns({f"_{c}": filled(c) for c in TEXT_COLUMNS})
    values = {c: F.col(f"_{c}") if c in TEXT_COLUMNS else F.col(c) for c in _FEATURES}
    label = encode_label(F.regexp_replace("_income", r"\.\z", ""))
    missing = F.col("_income").isNull()
    for value in values.values():
        missing = missing | value.isNull()
    state = F.when(missing, "incomplete").when(label.isNull(), "set_aside").otherwise("kept")
    text.where(state == "set_aside").select(*records.columns).write.parquet(f"{output}/set_aside")

    # Rows that go need only be counted, so they share a group each.
    rows = text.select(state.alias("_state"), *[F.when(state == "kept", v).alias(c) for c, v in (values | {"income": label}).items()], "record_id")
    groups = rows.groupBy("_state", *CENSUS_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"), F.min("record_id").alias("first_record_id"))
    copies, kept = F.col("_copies"), F.col("_state") == "kept"
    found = Observation("audit")
    watched = groups.observe(
        found,
        F.sum(copies).alias("source_rows"),
        F.sum(F.when(F.col("_state") == "incomplete", copies)).alias("null_rows_removed"),
        F.sum(F.when(F.col("_state") == "set_aside", copies)).alias("rows_set_aside"),
        F.sum(F.when(kept, copies - 1)).alias("duplicates_removed"),
        F.count_if(kept).alias("rows_kept"),
    )
    watched.where(kept).select(*CENSUS_COLUMNS, "first_record_id").write.parquet(f"{output}/processed")
    audit = {name: count or 0 for name, count in found.get.items()}
    return Published(spark.read.parquet(f"{output}/processed"), spark.read.parquet(f"{output}/set_aside"), audit)


def publish_census_table(spark: SparkSession, location: str) -> DataFrame:
    """The processed table from the dirty intake feed, with unusable labels set aside and an audit in the log."""
    published = publish_records(tables.census_records(spark, location), run_dir(spark, "tables", table_tag(location), "published"))
    log.info("processed table published: %s", published.audit)
    return published.rows


PUBLISH_CENSUS_TABLE_SQL = f"""
WITH s AS ({NORMALIZE_TEXT_FIELDS_SQL}),
n AS (SELECT record_id, {', '.join(f"nullif(nullif({c}, ''), '?') AS {c}" if c in TEXT_COLUMNS else c for c in CENSUS_COLUMNS)} FROM s),
l AS (SELECT * REPLACE (CASE regexp_replace(income, '[.]$', '') WHEN '<=50K' THEN true WHEN '>50K' THEN false END AS income) FROM n)
SELECT {', '.join(CENSUS_COLUMNS)}, min(record_id) AS first_record_id FROM l
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in CENSUS_COLUMNS)} GROUP BY ALL
"""


def single_differences(records: DataFrame, same: str, columns: list[str], entry_id: str, compared: int = 5000) -> DataFrame:
    """Pairs of distinct rows that agree in ``same`` and in all of ``columns`` but one; nulls equal nulls.

    Rows equal in ``same`` and ``columns`` are one entry, known by its smallest ``entry_id``. Rows are dealt out
    once, by ``same``, and entries that share it are compared with each other there. A value with more than
    ``compared`` rows would take too many comparisons: its entries are listed by what they agree in instead.
    """
    records = records.select(F.struct(same).alias("_same"), *columns, F.col(entry_id).alias("id"))
    large = F.broadcast(records.groupBy("_same").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > compared).select("_same"))
    entries = lambda rows: rows.groupBy("_same", *columns).agg(F.min("id").alias("id"))
    few = entries(records.join(large, "_same", "left_anti").repartition("_same"))
    many = entries(records.join(large, "_same", "left_semi"))
    return _compared_pairs(few, columns, entry_id).unionByName(_listed_pairs(many, columns, entry_id))


def _compared_pairs(entries: DataFrame, columns: list[str], entry_id: str) -> DataFrame:
    """Single differences between all entries with an equal ``_same``.

    One difference leaves either the even or the odd columns equal, so most pairs are told apart by two numbers.
    """
    # A null adds nothing to a hash, so whether there is one is hashed too.
    digest = lambda names: F.xxhash64(*[part for c in names for part in (F.col(c).isNull(), F.col(c))])
    entries = entries.withColumns({"_even": digest(columns[::2]), "_odd": digest(columns[1::2])})
    a, b = entries.alias("a"), entries.alias("b")
    differs = {c: ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in columns}
    close = (F.col("a._even") == F.col("b._even")) | (F.col("a._odd") == F.col("b._odd"))
    single = sum((d.cast("int") for d in differs.values()), F.lit(0)) == 1
    pairs = a.join(b, (F.col("a._same") == F.col("b._same")) & (F.col("a.id") < F.col("b.id")) & close & single)
    text = lambda side, c: F.col(f"{side}.{c}").cast("string")
    found = [F.when(d, F.struct(F.lit(c).alias("column_name"), text("a", c).alias("value_a"), text("b", c).alias("value_b"))) for c, d in differs.items()]
    pairs = pairs.select(F.col("a.id").alias(f"{entry_id}_a"), F.col("b.id").alias(f"{entry_id}_b"), F.coalesce(*found).alias("_found"))
    return pairs.select(f"{entry_id}_a", f"{entry_id}_b", "_found.*")


def _listed_pairs(entries: DataFrame, columns: list[str], entry_id: str) -> DataFrame:
    """The same pairs, from entries listed once for each column under all their other values, so that no two are compared in vain."""
    others = lambda c: F.struct("_same", *[F.col(x).cast("string").alias(f"k{at}") for at, x in enumerate(x for x in columns if x != c)])
    without = lambda c: F.struct(F.lit(c).alias("column_name"), others(c).alias("key"), F.col(c).cast("string").alias("value"))
    listed = entries.select("id", F.inline(F.array(*map(without, columns))))
    left, right = (listed.withColumnsRenamed({"id": f"{entry_id}_{side}", "value": f"value_{side}"}) for side in "ab")
    pairs = left.join(right, ["column_name", "key"]).where(F.col(f"{entry_id}_a") < F.col(f"{entry_id}_b"))
    return pairs.select(f"{entry_id}_a", f"{entry_id}_b", "column_name", "value_a", "value_b")


def find_reentry_errors(spark: SparkSession, location: str) -> DataFrame:
    """Pairs of census entries with one survey weight that differ in a single other field: forms entered again with an error."""
    return single_differences(tables.census_records(spark, location), "fnlwgt", [c for c in CENSUS_COLUMNS if c != "fnlwgt"], "record_id")


_OTHERS = [c for c in CENSUS_COLUMNS if c != "fnlwgt"]
FIND_REENTRY_ERRORS_SQL = f"""
WITH e AS (SELECT {', '.join(CENSUS_COLUMNS)}, min(record_id) AS id FROM census_records GROUP BY ALL),
p AS (SELECT a.id AS record_id_a, b.id AS record_id_b,
             list_filter([{', '.join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN {{'c': '{c}', 'a': CAST(a.{c} AS VARCHAR), 'b': CAST(b.{c} AS VARCHAR)}} END" for c in _OTHERS)}],
                         lambda x: x IS NOT NULL) AS d
      FROM e a JOIN e b ON a.fnlwgt IS NOT DISTINCT FROM b.fnlwgt AND a.id < b.id)
SELECT record_id_a, record_id_b, d[1].c AS column_name, d[1].a AS value_a, d[1].b AS value_b FROM p WHERE len(d) = 1
"""
