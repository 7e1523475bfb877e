"""Mixing sources to target weights: equal blocks of text, those due first going first.

A block of each source is due at even intervals that its weight decides. Serving many sources by their
deadlines one slot after another would be a loop over the whole corpus. Two can be interleaved by
arithmetic alone, so sources are merged in pairs, the two lightest first, until one stream is left.
A block's slot then follows from its number and the weights on its way up.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulark.sources.tables import read_table

#: Weights are whole parts of this total, so that slots are exact; it leaves room for 2**31 blocks.
WEIGHT_PARTS = 2**31
MERGES_SCHEMA = "map<string, array<struct<first: boolean, own: long, both: long>>>"


def merges(weights: dict[str, float]) -> dict[str, list[dict[str, int]]]:
    """For each source the merges on its way to the whole mix: whether it wins ties (``first``), the
    weight of its side (``own``) and that of ``both``."""
    if not weights or min(weights.values()) <= 0:
        raise ValueError("weights must be positive")
    total = sum(weights.values())
    parts = {source: max(1, round(weight / total * WEIGHT_PARTS)) for source, weight in weights.items()}
    heap = [(part, source, [source]) for source, part in parts.items()]
    heapq.heapify(heap)
    found: dict[str, list[dict[str, int]]] = {source: [] for source in weights}
    while len(heap) > 1:
        light, heavy = heapq.heappop(heap), heapq.heappop(heap)
        both = light[0] + heavy[0]
        for first, (own, _, sources) in ((True, light), (False, heavy)):
            for source in sources:
                found[source].append({"first": first, "own": own, "both": both})
        heapq.heappush(heap, (both, min(light[1], heavy[1]), light[2] + heavy[2]))
    return found


def slot(path: str, block: str) -> Column:
    """The slot in the whole mix of a source's block, counted from 0, after all merges in the column ``path``.

    In a merge, block k of the side with a share s of the slots is due at (k + 1/2) / s, and the side
    whose next block is due first gets the slot. So each slot is taken exactly once. A merge puts a side
    at most half a slot off its share, and further merges add less and less: in all a source is never
    1.7 blocks ahead or behind, whatever the weights and however long the mix.
    """
    return F.expr(
        f"aggregate({path}, {block}, (k, merge) -> CASE WHEN merge.first "
        "THEN ((2 * k + 1) * merge.both + 2 * merge.own - 1) div (2 * merge.own) - 1 "
        "ELSE ((2 * k + 1) * merge.both) div (2 * merge.own) END)"
    )


def mix_sources(
    documents: DataFrame,
    weights: dict[str, float],
    other_weight: float,
    block_chars: int = 1_000_000,
    range_rows: int = 20_000,
    seed: int = 1,
) -> DataFrame:
    """Add ``block`` and ``position`` to documents (doc_id, text, source and others).

    Read by ``position``, the text of each source keeps to its weight, within less than ``block_chars``
    characters and the document that runs over a block's end: blocks are half as long, see :func:`slot`.
    Any number of sources can have a weight. Those without one, null among them, share ``other_weight``
    as one. A source's documents come in a random order that only ``seed`` and their ids decide.
    ``block`` numbers the blocks of a source; a document is in the block where it starts, and a null
    text has no characters. No document is left out or repeated: once a source has ended, the others go
    on by their weights. Positions then have gaps. They are unique for each block; documents of one
    follow each other by ``within``, the characters of the source before them. Columns of these names are
    replaced. Documents are sorted in ranges of about ``range_rows``, however many a source has.
    """
    named = {f"source {source}": weight for source, weight in weights.items()} | {"others": other_weight}
    plan = F.from_json(F.lit(json.dumps(merges(named))), MERGES_SCHEMA)
    ranges = max(512, documents.count() // range_rows)

    # Numbered names keep apart the documents' columns and those worked out here.
    named_as = {name: f"c{at}" for at, name in enumerate(documents.columns)}
    source = F.col(named_as["source"])
    rows = documents.toDF(*named_as.values()).withColumns({
        "stream": F.when(source.isin(list(weights)), F.concat(F.lit("source "), source)).otherwise("others"),
        "size": F.coalesce(F.char_length(named_as["text"]), F.lit(0)).cast("long"),
        "order": F.xxhash64(F.lit(seed), named_as["doc_id"]),
    }).withColumn("range", F.shiftrightunsigned("order", 64 - (ranges - 1).bit_length()))
    # A source may hold most of the text, so it is summed up in ranges of the random order, each from where the last ends.
    before = Window.partitionBy("stream").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("stream", "range").agg(F.sum("size").alias("chars")).select(
        "stream", "range", F.coalesce(F.sum("chars").over(before), F.lit(0)).alias("start")
    )
    paths = documents.sparkSession.range(1).select(F.explode(plan).alias("stream", "path"))
    earlier = Window.partitionBy("stream", "range").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        rows.withColumn("earlier", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
        .join(starts.join(paths, "stream"), ["stream", "range"])
        .withColumn("within", F.col("start") + F.col("earlier"))
        .withColumn("block", F.floor(F.col("within") / (block_chars / 2)))
    )
    own = [F.col(short).alias(name) for name, short in named_as.items() if name not in ("block", "position", "within")]
    return placed.select(*own, "block", slot("path", "block").alias("position"), "within")


def source_weights(documents: DataFrame, power: float = 0.5) -> tuple[dict[str, float], float]:
    """The weight of every source with text, its characters to ``power``, and that of documents without a source.

    A power below 1 gives small sources more than their share of the text. One number for each source
    reaches the driver.
    """
    sizes = documents.groupBy("source").agg(F.sum(F.char_length("text")).alias("chars")).where("chars > 0").collect()
    weights = {row.source: float(row.chars) ** power for row in sizes}
    return weights, weights.pop(None, 1.0)


def mixing_order(spark: SparkSession, location: str) -> DataFrame:
    """Where each document stands in a training mix that favours small sources."""
    documents = read_table(spark, location, "documents").select("doc_id", "text", "source")
    return mix_sources(documents, *source_weights(documents)).drop("text")
