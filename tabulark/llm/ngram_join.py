"""Exact similarity join of documents on their word n-grams, by partitioning the universe of n-grams.

Two sets that share most of their elements differ in few. So if hashing deals all possible elements
into more segments than that, the sets must agree exactly in one segment at least. Documents meet by
such equal segments, a parity bitmap rules most other pairs out, and whole sets decide about the rest.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.llm.components import connected_components
from tabulark.operators.joins import join_measured
from tabulark.session import run_dir
from tabulark.sources.tables import read_table

#: Sets below this size also index what each segment is without one of its elements: they have too few to fill many segments.
DELETIONS_BELOW = 64
#: Members of a bucket that one block holds, members that one task compares, and rows indexed at once.
BLOCK, TASK, ROWS = 2048, 50_000, 256

PROBE, WHOLE = 1, 2
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)
#: A number for each byte, the same for A-Z as for a-z, and 0 for white space.
_BYTES = np.random.default_rng(13).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_BYTES[[0x20, *range(0x09, 0x0E)]] = 0


class Band(NamedTuple):
    """How the pairs whose larger set has ``low`` to ``high`` - 1 elements are searched for."""

    number: int
    low: int
    high: int
    segments: int
    deletions: bool


def most_apart(larger: int, percent: int) -> int:
    """How many elements two linked sets can differ in, the larger one having ``larger``."""
    return 2 * larger * (100 - percent) // (100 + percent)


def probes(size: int, percent: int, deletions: bool) -> int:
    """Segments that a set must look up: each may hide one difference, or two where deletions are indexed."""
    return most_apart(size, percent) // (2 if deletions else 1) + 1


@functools.cache
def bands(percent: int) -> list[Band]:
    """Bands of sizes so wide that two linked sets lie in one or in neighbours, and most sets need only one.

    Some segments more than needed let a set choose the fullest, which few others share by chance.
    """
    found, low = [], 1
    while low < 1 << 40:
        high = (low * 100 // percent + 1) * 100 // percent + 1
        deletions = high <= DELETIONS_BELOW
        needed = probes(high - 1, percent, deletions)
        segments = needed + (needed > 1) if deletions else needed * 110 // 100 + 4
        found.append(Band(len(found), low, high, segments, deletions))
        low = high
    return found


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ngrams(text: pa.Buffer | bytes | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words in a UTF-8 text, case of A-Z aside.

    A text with fewer words has its whole sequence as one run; one without words has none. Words are
    hashed where they stand, all at once: numbers of their bytes times powers of an odd number, added up.
    """
    values = _BYTES[np.frombuffer(text or b"", np.uint8)]
    edges = np.flatnonzero(np.diff(values != 0, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    powers = np.cumprod(np.full(lengths.max(), _ODD[0]), dtype=np.uint64)
    letters = values[values != 0] * powers[np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)]
    hashes = _mix(np.add.reduceat(letters, np.cumsum(lengths) - lengths))
    width = min(words, len(hashes))
    runs = np.full(len(hashes) - width + 1, width, np.uint64)
    for at in range(width):
        runs = _mix(runs * _ODD[0] + hashes[at : at + len(runs)] * _ODD[1])
    return np.unique(runs)


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """The keys under which a sorted set of hashes meets all sets linked to it.

    The top bits of an element choose its segment, and a segment's key is a sum over its elements. The
    two lowest bits of each key tell whether the set looks others up by it, and whether it stands for
    the whole segment. A set is indexed in its own band, where it also looks others up, and in the
    next one if larger sets from there may be linked to it.
    """
    size, plan = len(elements), bands(percent)
    own = next(band for band in plan if size < band.high)
    mixed = _mix(elements ^ _ODD[0])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
    keys = []
    for band in plan[own.number : own.number + 1 + (size * 100 // percent >= own.high)]:
        segment = ((elements >> np.uint64(32)) * np.uint64(band.segments)) >> np.uint64(32)
        bounds = np.searchsorted(segment, np.arange(band.segments + 1, dtype=np.uint64))
        names = np.uint64(band.number << 40) + np.arange(band.segments, dtype=np.uint64)
        whole = sums[bounds[1:]] - sums[bounds[:-1]]
        flags = np.full(band.segments, WHOLE, np.uint64)
        if band is own:
            fullest = np.argsort(-np.diff(bounds), kind="stable")
            flags[fullest[: probes(size, percent, band.deletions)]] |= np.uint64(PROBE)
        keys.append((_mix(whole + _mix(names)) & ~np.uint64(3)) | flags)
        if band.deletions:
            at = segment.astype(np.int64)
            keys.append((_mix(whole[at] - mixed + _mix(names)[at]) & ~np.uint64(3)) | (flags[at] & np.uint64(PROBE)))
    return np.unique(np.concatenate(keys)).view(np.int64)


def parities(elements: np.ndarray) -> bytes:
    """For each of some places, whether it has an odd number of the elements: 2 to 4 places for each of them."""
    width = max(64, 1 << (2 * len(elements) - 1).bit_length())
    odd = np.bincount((elements & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def folded(bits: bytes, width: int) -> int:
    """A parity bitmap brought to ``width`` bytes, as a number."""
    value, size = int.from_bytes(bits, "little"), len(bits)
    while size > width:
        size //= 2
        value = (value >> (8 * size)) ^ (value & ((1 << (8 * size)) - 1))
    return value


def may_link(left: int, left_size: int, right: int, right_size: int, percent: int) -> bool:
    """False only for sets that can't be linked: each odd place that isn't shared stands for an element that isn't."""
    return (100 + percent) * (left ^ right).bit_count() <= (100 - percent) * (left_size + right_size)


def _indexed(documents: DataFrame, words: int, percent: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Keys take more room than the texts they come from, so only those of some rows are held at once.
        for batch in (batch.slice(start, ROWS) for batch in batches for start in range(0, len(batch), ROWS)):
            rows = []
            for text in batch.column("text"):
                own = ngrams(text.as_buffer(), words)
                rows.append((len(own), parities(own), signatures(own, percent)) if len(own) else (0, None, None))
            counts, bits, found = zip(*rows, strict=True)
            columns = [pa.array(counts, pa.int64()), pa.array(bits, pa.binary()), pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_shingles", "bits", "signatures"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, bits binary, signatures array<long>")


def _buckets(sets: DataFrame) -> DataFrame:
    """(bucket, doc_id, leader): documents with a key in common, at least one of which looks others up by it.

    ``leader`` is the smallest doc_id of a bucket. One shuffle and a sort; large buckets spill to disk.
    """
    keyed = sets.select("doc_id", F.explode("signatures").alias("key")).select(
        F.shiftright("key", 2).alias("bucket"), "doc_id", F.col("key").bitwiseAND(3).cast("tinyint").alias("flags")
    )
    whole = "(PARTITION BY bucket)"
    return keyed.select(
        "*", F.expr(f"min(doc_id) OVER {whole}").alias("leader"), F.expr(f"max(doc_id) OVER {whole}").alias("last"),
        F.expr(f"bit_or(flags) OVER {whole}").alias("any"),
    ).where("leader < last AND any = 3").select("bucket", "doc_id", "leader")


def _stored(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _linked(pairs: DataFrame, firsts: DataFrame, documents: DataFrame, words: int, percent: int, folder: str) -> DataFrame:
    """Those of the pairs (a, b) that are linked, by their whole sets."""
    pairs = _stored(pairs, f"{folder}/pairs")
    ends = _stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().join(firsts, "doc_id"), f"{folder}/ends")
    texts = _stored(join_measured(documents, ends, ["doc_id", "digest"]).select("doc_id", "text"), f"{folder}/texts")
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"{side}_text")), side)

    @F.arrow_udf("boolean")
    def link(*columns: pa.Array) -> pa.Array:
        known: dict[int, np.ndarray] = {}

        def elements(doc_id: pa.Scalar, text: pa.Scalar) -> np.ndarray:
            if doc_id.as_py() not in known:
                if len(known) >= 64:
                    known.clear()
                known[doc_id.as_py()] = ngrams(text.as_buffer(), words)
            return known[doc_id.as_py()]

        found = []
        for a, a_text, b, b_text in zip(*columns, strict=True):
            left, right = elements(a, a_text), elements(b, b_text)
            shared = len(np.intersect1d(left, right, assume_unique=True))
            found.append(100 * shared >= percent * (len(left) + len(right) - shared))
        return pa.array(found, pa.bool_())

    return pairs.where(link("a", "a_text", "b", "b_text")).select("a", "b").distinct()


def _nearest(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b): each document and that leader with which it shares most buckets, unless their bitmaps rule it out."""
    shared = buckets.where("doc_id > leader").groupBy("doc_id", "leader").agg(F.count("*").alias("n"))
    best = shared.groupBy("doc_id").agg(F.max(F.struct("n", F.bitwise_not("leader").alias("b"))).alias("best"))
    pairs = best.select(F.col("doc_id").alias("a"), F.bitwise_not("best.b").alias("b"))
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"{side}_size"), F.col("bits").alias(f"{side}_bits")), side)

    @F.arrow_udf("boolean")
    def possible(*columns: pa.Array) -> pa.Array:
        checked = []
        for a, n, b, m in zip(*(column.to_pylist() for column in columns), strict=True):
            width = min(len(a), len(b))
            checked.append(may_link(folded(a, width), n, folded(b, width), m, percent))
        return pa.array(checked, pa.bool_())

    return pairs.where(possible("a_bits", "a_size", "b_bits", "b_size")).select("a", "b")


def _across(buckets: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that share a bucket but no component yet, unless their bitmaps rule them out.

    In each bucket, documents outside its largest component are compared with all others; those inside
    need no comparison with each other. Large buckets are dealt into blocks: each document is owned by
    one, and only those outside the largest component go to the others as well.
    """
    joined = buckets.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    sizes = joined.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.sum("n").alias("n"), F.count("*").alias("components"), F.max(F.struct("n", "component")).alias("most")
    )
    mixed = sizes.where("components > 1").select("bucket", F.col("most.component").alias("largest"), F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    members = joined.join(mixed, "bucket").join(sets.select("doc_id", "n_shingles", "bits"), "doc_id")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    members = members.withColumn("own", own).withColumn("outside", F.col("component") != F.col("largest"))
    dealt = members.withColumn("block", F.explode(F.when(F.col("outside"), F.expr("sequence(0, blocks - 1)")).otherwise(F.array("own"))))
    tasks = F.lit(joined.count() // TASK + 1)
    dealt = dealt.select(
        F.pmod(F.xxhash64("bucket", "block"), tasks).alias("task"), "bucket", "block", "doc_id", "component", "outside",
        (F.col("own") == F.col("block")).alias("owned"), "n_shingles", "bits",
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("bucket", "ascending"), ("block", "ascending"), ("doc_id", "ascending")])
        columns = {name: table.column(name).to_pylist() for name in ("doc_id", "component", "outside", "owned", "n_shingles", "bits")}
        bucket, block = table.column("bucket").to_numpy(), table.column("block").to_numpy()
        edges = np.flatnonzero((bucket[1:] != bucket[:-1]) | (block[1:] != block[:-1])) + 1
        found = set()
        for start, end in pairwise([0, *edges.tolist(), len(bucket)]):
            ids, component, outside, owned, size, bits = (column[start:end] for column in columns.values())
            width = min(map(len, bits))
            bits = [folded(value, width) for value in bits]
            here = [at for at in range(len(ids)) if owned[at]]
            for at in range(len(ids)):
                if outside[at]:
                    for other in here:
                        if component[at] != component[other] and may_link(bits[at], size[at], bits[other], size[other], percent):
                            found.add((max(ids[at], ids[other]), min(ids[at], ids[other])))
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return dealt.groupBy("task").applyInArrow(compare, "a long, b long").distinct()


def join_ngrams(documents: DataFrame, folder: str, words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents (doc_id, text) that share at least ``percent`` hundredths of their ``words``-word n-grams.

    The share is of the union of two documents' distinct n-grams; ``percent`` is 50 to 99. One row for
    each doc_id: ``n_shingles`` (distinct n-grams) and ``component_id`` (the smallest doc_id that links
    lead to, its own included). The join is exact: no linked pair is missed, but those already joined by
    other links aren't compared. A text with fewer words has its whole sequence as one n-gram; texts
    without words, and null ones, are linked with nothing. Rows that repeat a doc_id count once, with
    the text of the smallest MD5 digest; rows without doc_id are left out. ``folder``, shared by all
    executors, takes intermediate tables.
    """
    if not 50 <= percent <= 99:
        raise ValueError("percent must be 50 to 99")
    digest = F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))
    documents = documents.where("doc_id IS NOT NULL").select("doc_id", "text", digest.alias("digest"))
    # Equal texts are one from here on: the smallest doc_id stands for them all.
    texts = documents.groupBy("doc_id", "digest").agg(F.lit(True))
    own = texts.groupBy("doc_id").agg(F.min("digest").alias("digest"))
    equal = own.groupBy("digest").agg(F.min("doc_id").alias("first"))
    # They are dealt out again for the join, so that it can split the copies of a text that is very common.
    members = _stored(own.join(equal.repartition("digest", "first"), "digest"), f"{folder}/documents")
    firsts = members.where("doc_id = first").select("doc_id", "digest")
    # The others are few as a rule. Below a counted bound they go to the texts, which then needn't be shuffled.
    others = _stored(texts.join(firsts, ["doc_id", "digest"], "left_anti").select("doc_id", "digest"), f"{folder}/others")
    sets = _stored(_indexed(join_measured(documents, others, ["doc_id", "digest"], "left_anti"), words, percent), f"{folder}/sets")

    buckets = _stored(_buckets(sets), f"{folder}/buckets")
    near = _stored(_linked(_nearest(buckets, sets, percent), firsts, documents, words, percent, f"{folder}/near"), f"{folder}/near/links")
    components = connected_components(near, f"{folder}/near/components")
    rest = _across(buckets, components, sets, percent)
    rest = _stored(_linked(rest, firsts, documents, words, percent, f"{folder}/rest"), f"{folder}/rest/links")
    components = connected_components(near.unionByName(rest), f"{folder}/components")
    found = sets.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")).join(components, F.col("doc_id") == F.col("node"), "left")
    found = found.select(F.col("doc_id").alias("first"), "n_shingles", "component").repartition("first", "component")
    # Copies of an empty text are linked with nothing, and each stands for itself.
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.coalesce("component", "first"))
    return members.join(found, "first").select("doc_id", "n_shingles", component.alias("component_id"))


def ngram_joined_documents(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word n-grams, found by an exact join."""
    return join_ngrams(read_table(spark, location, "documents"), run_dir(spark, "ngram_join"))
