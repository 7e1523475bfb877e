"""Publishing accounts for every row of the feed; re-entered forms are found whatever field differs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabulark.plans.publish import publish_records, single_differences
from tabulark.schema import CENSUS_COLUMNS, TEXT_COLUMNS


def invented_record(record_id, **changes):
    """A made-up person, changed in some fields."""
    values = {c: "x" if c in TEXT_COLUMNS else 7 for c in CENSUS_COLUMNS} | {"income": ">50K"} | changes
    return (record_id, *[values[c] for c in CENSUS_COLUMNS])


def test_published_rows_add_up(spark, tmp_path):
    rows = [
        invented_record(5), invented_record(3, income=" >50K.", sex="\tx "), invented_record(9, race="y", income="<=50K"),
        invented_record(1, race=" ?"), invented_record(2, age=None), invented_record(4, income="50K"), invented_record(6, income=">50K.."),
    ]
    schema = "record_id long, " + ", ".join(f"{c} {'string' if c in TEXT_COLUMNS else 'long'}" for c in CENSUS_COLUMNS)
    records = spark.createDataFrame(rows, schema).withColumn("source_file", F.lit("f"))
    published = publish_records(records, str(tmp_path / "out"))
    assert {(r.first_record_id, r.race, r.income) for r in published.rows.collect()} == {(3, "x", False), (9, "y", True)}
    assert {(r.record_id, r.income) for r in published.set_aside.collect()} == {(4, "50K"), (6, ">50K..")}
    assert published.audit == {"source_rows": 7, "null_rows_removed": 2, "rows_set_aside": 2, "duplicates_removed": 1, "rows_kept": 2}
    empty = publish_records(records.limit(0), str(tmp_path / "none"))
    assert empty.rows.count() == 0 and set(empty.audit.values()) == {0}


def test_pairs_that_differ_in_one_field(spark):
    rows = [(1, 7, "a", 1), (2, 7, "a", None), (3, 7, "b", 1), (4, 8, "a", 1), (5, None, None, 1), (6, None, "a", 1), (7, 7, None, None)]
    entries = spark.createDataFrame(rows, "id long, same long, u string, v long")
    found = {tuple(r) for r in single_differences(entries, "same", ["u", "v"], "id").collect()}
    assert found == {(1, 2, "v", "1", None), (1, 3, "u", "a", "b"), (2, 7, "u", "a", None), (5, 6, "u", None, "a")}


def test_pairs_are_the_same_however_many_entries_share_a_value(spark):
    rows = [(at, None if at % 3 else at % 2, at % 4 or None, str(at % 5), at // 40) for at in range(200)]
    entries = spark.createDataFrame([*rows, *[(at + 500, *rest) for at, *rest in rows[:20]]], "id long, same long, u long, v string, w long")
    compared, listed = ({tuple(r) for r in single_differences(entries, "same", ["u", "v", "w"], "id", compared=n).collect()} for n in (10_000, 0))
    first = {row[1:]: row[0] for row in reversed(rows)}
    expected = {
        (a, b) for x, a in first.items() for y, b in first.items()
        if a < b and x[0] == y[0] and sum(p != q for p, q in zip(x[1:], y[1:], strict=True)) == 1
    }
    assert compared == listed and {pair[:2] for pair in compared} == expected and len(compared) == len(expected)


def test_entries_are_dealt_out_once_to_find_pairs(spark, tmp_path):
    spark.range(1000).selectExpr("id", "id % 9 AS same", "id AS u", "id AS v", "id AS w").write.parquet(str(tmp_path / "rows"))
    pairs = single_differences(spark.read.parquet(str(tmp_path / "rows")), "same", ["u", "v", "w"], "id")
    compared = pairs._jdf.queryExecution().optimizedPlan().children().head().toString()
    assert "Generate" not in compared and compared.count("RepartitionByExpression") == 2
