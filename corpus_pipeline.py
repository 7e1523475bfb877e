"""From raw documents to packed training sequences, a table at a time.

Every stage takes what the one before kept, and what it returns is written before the next begins,
so a lost executor never sets a run back further than its stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.llm.mixing import mix_sources, source_weights
from tabulark.llm.near_duplicates import near_duplicates
from tabulark.llm.packing import pack_in_order
from tabulark.llm.quality import judge, language_references
from tabulark.llm.secret_scan import redacted
from tabulark.llm.tokens import vocabulary_path
from tabulark.session import run_dir
from tabulark.sources.tables import read_table

#: Documents that are packed among themselves: enough to fill sequences, and few against the whole mix.
STRETCH_ROWS = 1000
#: How much text of a source the mix may be ahead of its weight or behind it.
BLOCK_CHARS = 1_000_000


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, unchanged."""
    return judge(docs, language_references(docs)).where("verdict.kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; documents without doc_id stay as they are."""
    kept = near_duplicates(docs, run_dir(spark, "near_duplicates")).where("kept").select("doc_id")
    return docs.join(kept, "doc_id").dropDuplicates(["doc_id"]).select(docs.columns).unionByName(docs.where("doc_id IS NULL"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret and their lengths brought up to date."""
    return docs.withColumn("text", redacted("text")).withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in the order of the mix: read from the first file on, sources keep to their weights."""
    return mix_sources(docs, *source_weights(docs), BLOCK_CHARS).orderBy("position", "within").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences with their token ids and the documents these come from.

    They follow the order in which the files of ``docs`` hold the documents, so ``sequence_id`` keeps to the mix.
    """
    part = F.coalesce(F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("long"), F.lit(0))
    row = F.col("_metadata.row_index")
    in_order = docs.select("doc_id", "text", (part * 2**20 + F.floor(row / STRETCH_ROWS)).alias("stretch"), row.alias("place"))
    return pack_in_order(in_order, vocabulary_path())


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("source mixing", mix),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{at}")
        docs = spark.read.parquet(f"{folder}/{at}")
    return docs
