"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A sketch keeps, for each of its buckets, the smallest hash of the shingles that fall into it, as a
tiny floating-point number: the count of leading zeros and the bits that follow. Sketches propose
which documents to compare; whether two are linked is always decided on their whole sets.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.llm.components import connected_components
from tabulark.session import run_dir
from tabulark.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

BUCKETS = 128
MANTISSA_BITS = 10
#: Registers in a band, and bands. Of pairs at similarity 0.8, one in ten million shares no band.
BAND_REGISTERS, BANDS = 3, 24
#: Estimated likeness from which a document shares a cluster with the first one of a bucket. Two linked
#: documents meet in about half of the bands, each time by way of a first one that may be less like them.
RELATED = 0.3
#: Likeness to the first one from which nothing linked to a document can look unrelated to that first one:
#: distances of sets add up at most. All others of a bucket are compared with each other as well.
SETTLED = 0.6
#: The same two limits where members are compared with each other, and how many of them a task's block takes.
ALIKE, COPY, BLOCK_MEMBERS = 0.55, 0.9, 4096

#: For each bucket, the order in which it looks for a filled one when it is empty itself.
_BORROW = np.argsort(np.random.default_rng(1).random((BUCKETS, BUCKETS)), axis=1)
_BORROW = np.take_along_axis(_BORROW, np.argsort(_BORROW != np.arange(BUCKETS)[:, None], axis=1, kind="stable"), axis=1)

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        value = int.from_bytes(hashlib.blake2b(word.encode(), digest_size=8).digest(), "little")
        if len(self) >= 500_000:
            self.clear()
        self[word] = value
        return value


_WORDS = _WordHashes()


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words in a text, case of A-Z aside.

    A text with fewer words has its whole sequence as one shingle; one without words has none.
    """
    found = WORD.findall((text or "").translate(LOWER)) if text else []
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_WORDS.__getitem__, found), np.uint64, len(found))
    width = min(words, len(found))
    runs = np.full(len(found) - width + 1, width, np.uint64)
    for at in range(width):
        runs = _mix(runs * _ODD[0] + hashes[at : at + len(runs)] * _ODD[1] + _ODD[2])
    return np.unique(runs)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The HyperMinHash registers of a non-empty sorted set of hashes, as 16-bit numbers.

    The top bits of a hash choose its bucket. Of the rest, the bucket's smallest value is kept as its
    leading zeros and the ten bits after the first one. An empty bucket borrows from a filled one, in
    an order that all documents share, so that sketches of short documents can be compared too.
    """
    bucket = (shingles >> np.uint64(57)).astype(np.int64)
    filled, first = np.unique(bucket, return_index=True)
    smallest = (shingles[first] << np.uint64(7)) | np.uint64(1 << 6)
    # A double's exponent counts the leading zeros down from 63, and its first bits follow them.
    floating = smallest.astype(np.float64).view(np.int64) >> (52 - MANTISSA_BITS)
    registers = np.zeros(BUCKETS, np.uint16)
    registers[filled] = np.minimum(floating - (1023 << MANTISSA_BITS), 0xFFFF).astype(np.uint16)
    has = np.zeros(BUCKETS, bool)
    has[filled] = True
    return registers[_BORROW[np.arange(BUCKETS), has[_BORROW].argmax(axis=1)]]


def estimate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Jaccard estimates for rows of registers, less the matches expected from unequal values alone.

    Values of one bucket with as many leading zeros agree in their ten further bits by chance once
    in 1024; the chance that the zeros agree as well is a third.
    """
    chance = 1 / 3 / (1 << MANTISSA_BITS)
    return np.clip(((left == right).mean(axis=1) - chance) / (1 - chance), 0, 1)


def set_key(shingles: np.ndarray) -> bytes | None:
    """The same for equal sets only; null for an empty one."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def _sketches(documents: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, sketches = [], [], []
            for text in batch.column("text"):
                shingles = shingle_hashes(text.as_py(), words)
                counts.append(len(shingles))
                keys.append(set_key(shingles))
                sketches.append(sketch(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.binary())],
                names=["doc_id", "n_shingles", "set_key", "sketch"],
            )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_key binary, sketch binary")


def alike_sketches(ids: np.ndarray, sketches: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of ids that connect all whose sketches look alike.

    Each in turn is compared with all that are left. Only its near copies then leave, since whatever is
    linked to one of them looks like it too.
    """
    order = np.argsort(ids, kind="stable")
    ids, sketches = ids[order], sketches[order]
    group, left, found = np.arange(len(ids)), np.arange(len(ids)), []
    while len(left) > 1:
        first, left = left[0], left[1:]
        likeness = estimate(sketches[left], sketches[first])
        for other in left[likeness >= ALIKE]:
            if group[other] != group[first]:
                found.append((int(ids[other]), int(ids[first])))
                group[group == group[other]] = group[first]
        left = left[likeness < COPY]
    return found


def _alike_members(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of alike documents among the ``members`` (band, registers, doc_id) of each bucket.

    Large buckets are dealt into blocks, and each pair of blocks is a task's work.
    """
    key = ["band", "registers"]
    sizes = members.groupBy(key).agg(F.count("*").alias("n")).where("n > 1")
    blocks = sizes.select(*key, F.ceil(F.col("n") / BLOCK_MEMBERS).cast("int").alias("blocks"))
    dealt = (
        members.join(blocks, key)
        .join(sets.select("doc_id", "sketch"), "doc_id")
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select(*key, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id", "sketch")
    )

    def compare(table: pa.Table) -> pa.Table:
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint16).reshape(-1, BUCKETS)
        found = alike_sketches(table.column("doc_id").to_numpy(), sketches)
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return dealt.groupBy(*key, "i", "j").applyInArrow(compare, "a long, b long")


def _clusters(sets: DataFrame, folder: str) -> DataFrame:
    """(doc_id, cluster): which different sets might be linked, directly or through others."""
    width = 2 * BAND_REGISTERS
    bands = sets.select("doc_id", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"), "sketch").select(
        "doc_id", "band", F.expr(f"substring(sketch, band * {width} + 1, {width})").alias("registers")
    )
    leaders = bands.groupBy("band", "registers").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
    leaders = leaders.where("leader < last").drop("last")
    members = bands.join(leaders, ["band", "registers"]).where("leader < doc_id").select("band", "registers", "doc_id", "leader")

    @F.pandas_udf("double")
    def estimated(left: pd.Series, right: pd.Series) -> pd.Series:
        stack = lambda column: np.frombuffer(b"".join(column), np.uint16).reshape(-1, BUCKETS)
        return pd.Series(estimate(stack(left), stack(right)) if len(left) else np.empty(0))

    # Most members are settled by their bucket's first one, at no more pairs than band keys.
    of = lambda name: sets.select(F.col("doc_id").alias(name), F.col("sketch").alias(f"{name}_sketch"))
    members.select("doc_id", "leader").distinct().join(of("doc_id"), "doc_id").join(of("leader"), "leader").select(
        "doc_id", "leader", estimated("doc_id_sketch", "leader_sketch").alias("likeness")
    ).write.parquet(f"{folder}/compared")
    compared = sets.sparkSession.read.parquet(f"{folder}/compared")
    unsettled = members.join(compared.where(F.col("likeness") < SETTLED), ["doc_id", "leader"]).select("band", "registers", "doc_id")
    likely = compared.where(F.col("likeness") >= RELATED).select(F.col("doc_id").alias("a"), F.col("leader").alias("b"))
    likely = likely.unionByName(_alike_members(unsettled, sets))
    return connected_components(likely, f"{folder}/clusters").select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))


def link_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """(id, smallest id reached) for all documents that exact links connect, by a search from each in turn.

    Linked: 100 * size of the intersection >= ``percent`` * size of the union. Documents that have
    been reached need no further comparison with each other, so a group of copies takes few of them.
    """
    order = np.argsort(ids, kind="stable")
    ids, sets = ids[order], [sets[at] for at in order]
    sizes = np.array(list(map(len, sets)))
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    waiting, found = np.ones(len(ids), bool), []

    def index() -> tuple[np.ndarray, np.ndarray]:
        """For each shingle, the documents not reached yet that have it."""
        keep = np.repeat(waiting, sizes)
        owners = np.repeat(np.arange(len(ids)), sizes)[keep]
        by_code = np.argsort(codes[keep], kind="stable")
        return owners[by_code], np.concatenate([[0], np.cumsum(np.bincount(codes[keep], minlength=len(values)))])

    owners, starts = index()
    indexed = len(ids)
    for root in range(len(ids)):
        if not waiting[root]:
            continue
        waiting[root], frontier = False, [root]
        while frontier:
            at = frontier.pop()
            own = codes[bounds[at] : bounds[at + 1]]
            first, length = starts[own], starts[own + 1] - starts[own]
            places = np.repeat(first - np.concatenate([[0], np.cumsum(length)[:-1]]), length) + np.arange(length.sum())
            shared = np.bincount(owners[places], minlength=len(ids))
            linked = np.flatnonzero(waiting & (100 * shared >= percent * (sizes + sizes[at] - shared)))
            waiting[linked] = False
            found.extend((int(ids[other]), int(ids[root])) for other in linked)
            frontier.extend(linked.tolist())
            if (left := int(waiting.sum())) < indexed // 2:
                owners, starts = index()
                indexed = left
            if not left:
                frontier.clear()
    return found


def _links(documents: DataFrame, clusters: DataFrame, sets: DataFrame, words: int, percent: int, block_shingles: int) -> DataFrame:
    """Exact links (a, b) that connect the documents of each cluster as all of its links do.

    A cluster with more than ``block_shingles`` shingles is dealt into blocks, and each pair of blocks
    is a task's work: no task holds more than two blocks, and no pair of documents is left out.
    """
    clusters = clusters.join(sets.select("doc_id", "n_shingles", "set_key"), "doc_id")
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    clusters = clusters.join(blocks, "cluster").drop("n_shingles")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = [shingle_hashes(text.as_py(), words) for text in batch.column("text")]
            # Where rows repeat a doc_id, only the text whose set was chosen goes on.
            chosen = [set_key(own) == key.as_py() for own, key in zip(shingles, batch.column("set_key"), strict=True)]
            columns = [batch.column(name) for name in ("doc_id", "cluster", "blocks")]
            columns.append(pa.array([own.tobytes() for own in shingles], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "cluster", "blocks", "shingles"]).filter(pa.array(chosen, pa.bool_()))

    texts = documents.select("doc_id", "text").join(clusters.hint("shuffle_hash"), "doc_id")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    shared = (
        texts.mapInArrow(shingle, "doc_id long, cluster long, blocks int, shingles binary")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id", "shingles")
    )

    def link(table: pa.Table) -> pa.Table:
        sets_of = [np.frombuffer(value, np.uint64) for value in table.column("shingles").to_pylist()]
        found = link_sets(table.column("doc_id").to_numpy(), sets_of, percent)
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return shared.groupBy("cluster", "i", "j").applyInArrow(link, "a long, b long")


def near_duplicates(documents: DataFrame, folder: str, words: int = 5, percent: int = 80, block_shingles: int = 2_000_000) -> DataFrame:
    """Group documents (doc_id, text) whose sets of ``words``-word shingles are alike.

    Two documents are linked if their sets share at least ``percent`` hundredths of their union. One
    row for each doc_id: ``n_shingles``, ``component_id`` (the smallest doc_id that links lead to, its
    own included) and ``kept`` (true for that smallest one). Texts without words are linked with
    nothing. Rows that repeat a doc_id count once, with the smallest of their sets by count and hash;
    rows without doc_id cannot be told apart and are left out. ``folder``, shared by all executors,
    takes intermediate tables.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    _sketches(documents, words).write.parquet(f"{folder}/sketches")
    found = spark.read.parquet(f"{folder}/sketches").groupBy("doc_id").agg(
        F.min(F.struct("n_shingles", "set_key", "sketch")).alias("set")
    ).select("doc_id", "set.*")
    # Equal sets are one from here on: the smallest doc_id stands for them all.
    equal = found.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    # They are dealt out again for the join, so that it can split the copies of a text that is very common.
    found.join(equal.repartition("set_key", "first"), "set_key", "left").write.parquet(f"{folder}/documents")
    members = spark.read.parquet(f"{folder}/documents")
    sets = members.where("doc_id = first")

    clusters = _clusters(sets, folder)
    _links(documents, clusters, sets, words, percent, block_shingles).write.parquet(f"{folder}/links")
    components = connected_components(spark.read.parquet(f"{folder}/links"), f"{folder}/components")

    component = F.coalesce("component", "first", "doc_id")
    return members.join(components, F.col("first") == F.col("node"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicates(read_table(spark, location, "documents"), run_dir(spark, "near_duplicates"), words=4)
