"""Packing documents into token sequences of one length, with as few sequences as possible.

Which documents share a sequence depends on their lengths alone, and there are no more lengths than
a sequence has places. So the plan is made from the count of each length, however many documents
there are, and then every document looks up its place by its rank among those of its length. Its ids
move there in one shuffle, and the filled sequences are written.
"""

from __future__ import annotations

import bisect
import functools
import io
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulark.llm.files import fetch, publish
from tabulark.llm.tokens import encoder, pieces, vocabulary_path
from tabulark.session import run_dir
from tabulark.sources.tables import read_table

#: Ids of a piece are little-endian unsigned 16-bit numbers, those of a sequence a list that any reader takes.
PIECE_SCHEMA = "piece int, start long, length long, ids binary, task int, nth long"
SEQUENCE_SCHEMA = (
    "sequence_id long, ids array<int>, pieces array<struct<doc_id: long, piece: int, start: long, length: long, offset: long>>"
)


class Slot(NamedTuple):
    """Where the pieces of one length from rank ``first_rank`` on go: ``copies`` of them in each sequence."""

    length: int
    first_rank: int
    first_sequence: int
    offset: int
    copies: int


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Slot]:
    """Large-item matching, then best fit, over counts of lengths from 1 to ``capacity``.

    At most two pieces above a third of the capacity fit into a sequence. The longest is matched
    with the longest that still fits beside it, until none is left. Smaller pieces, longest first,
    go where they leave the least room, and into new sequences once nothing has room for them. Each
    step places as many equal pieces in equal sequences as there are, so the number of steps is
    bounded by ``capacity`` and not by the number of pieces.
    """
    left = [counts.get(length, 0) for length in range(capacity + 1)]
    placed = [0] * (capacity + 1)
    slots: list[Slot] = []
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: runs of sequences (first, number)
    gaps: list[int] = []  # the keys of room, sorted
    sequences = 0

    def place(length: int, first: int, number: int, gap: int, copies: int) -> None:
        slots.append(Slot(length, placed[length], first, capacity - gap, copies))
        placed[length] += number * copies
        left[length] -= number * copies
        leave(gap - copies * length, first, number)

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if not room[gap]:
                bisect.insort(gaps, gap)
            room[gap].append((first, number))

    def take(gap: int) -> tuple[int, int]:
        run = room[gap].pop()
        if not room[gap]:
            gaps.remove(gap)
        return run

    smallest_large = capacity // 3 + 1
    for length in range(capacity, smallest_large - 1, -1):
        partner = min(length, capacity - length)
        while left[length]:
            while partner >= smallest_large and left[partner] < 1 + (partner == length):
                partner -= 1
            paired = partner >= smallest_large
            number = left[length]
            if paired:
                number = left[length] // 2 if partner == length else min(left[length], left[partner])
            first, sequences = sequences, sequences + number
            if paired and partner == length:
                place(length, first, number, capacity, 2)
                continue
            place(length, first, number, capacity, 1)
            if paired:
                take(capacity - length)
                place(partner, first, number, capacity - length, 1)
    for length in range(smallest_large - 1, 0, -1):
        while left[length]:
            at = bisect.bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, number = take(gap)
            else:
                gap, first = capacity, sequences
                number = -(-left[length] // (capacity // length))
                sequences += number
            copies = gap // length
            full = min(number, left[length] // copies)
            if full:
                place(length, first, full, gap, copies)
                leave(gap, first + full, number - full)
            else:
                leave(gap, first + 1, number - 1)
                place(length, first, 1, gap, left[length])
    return slots


def token_pieces(documents: DataFrame, vocabulary: str, longest: int, end_id: int = 0, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Token ids of each text (null: none) and the closing ``end_id``, cut into pieces of at most ``longest``.

    One row a piece, with the place of its first id in the document, its length and its ids. Only
    longer documents are cut, and only their first piece may then be shorter than ``longest``. A task
    numbers its pieces of each length from 0 as ``nth``. The whole numbers in ``keys`` come along. A
    vocabulary with ids beyond 16 bits is refused.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, task, seen = encoder(vocabulary).ids, TaskContext.get().partitionId(), [0] * (longest + 1)
        if max(encoder(vocabulary).encoding.max_token_value, end_id) >= 2**16:
            raise ValueError(f"{vocabulary} has token ids beyond 16 bits")
        for batch in batches:
            owners, rows = [], []
            for at, text in enumerate(batch.column("text")):
                ids = np.append(np.frombuffer(encode_text(text.as_py() or ""), "<u4"), end_id).astype("<u2")
                for piece, (start, length) in enumerate(pieces(len(ids), longest)):
                    owners.append(at)
                    rows.append((piece, start, length, ids[start : start + length].tobytes(), task, seen[length]))
                    seen[length] += 1
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True) if rows else [()] * 6, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(key).take(pa.array(owners, pa.int64())) for key in keys], *columns],
                names=[*keys, "piece", "start", "length", "ids", "task", "nth"],
            )

    schema = ", ".join([*[f"{key} long" for key in keys], PIECE_SCHEMA])
    return documents.select(*[F.col(key).cast("long").alias(key) for key in keys], "text").mapInArrow(encode, schema)


def write_first_ranks(found: DataFrame, folder: str, capacity: int) -> None:
    """For each task that made pieces, a file with the rank of its first piece of every length.

    So a piece finds its rank among all of its length where it is read, and its ids need not move for it.
    """
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = found.groupBy("length", "task").agg(F.count("*").alias("n")).select(
        "length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")
    )

    def write(own: pd.DataFrame) -> pd.DataFrame:
        ranks, content = np.zeros(capacity + 1, np.int64), io.BytesIO()
        ranks[own["length"]] = own["first"]
        np.save(content, ranks)
        publish(folder, f"{own['task'].iloc[0]}.npy", content.getvalue())
        return own[["task"]].head(1)

    firsts.groupBy("task").applyInPandas(write, "task int").count()


@functools.lru_cache(maxsize=256)
def _first_ranks(folder: str, task: int) -> np.ndarray:
    return np.load(io.BytesIO(fetch(folder, f"{task}.npy")))


def find_places(slots: list[Slot], length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of pieces by their length and their rank in it."""
    table = np.array(sorted(slots), dtype=np.int64).reshape(-1, len(Slot._fields))
    key = (table[:, 0] << 44) + table[:, 1]
    _, first_rank, first_sequence, offset, copies = table[np.searchsorted(key, (length << 44) + rank, "right") - 1].T
    along, nth = np.divmod(rank - first_rank, copies)
    return first_sequence + along, offset + nth * length


def join_pieces(placed: pa.Table) -> pa.RecordBatch:
    """The sequences that pieces make up, which come in the order of ``sequence_id`` and ``offset``."""
    column = lambda name: pa.concat_arrays(placed.column(name).chunks)
    sequence = column("sequence_id").to_numpy()
    firsts = np.flatnonzero(np.diff(sequence, prepend=-1))
    bounds = np.append(firsts, len(sequence))
    ids = np.frombuffer(b"".join(column("ids").to_pylist()), "<u2").astype(np.int32)
    ends = np.concatenate([[0], np.cumsum(column("length").to_numpy())])[bounds]
    names = ["doc_id", "piece", "start", "length", "offset"]
    held = pa.StructArray.from_arrays([column(name) for name in names], names)
    lists = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), values) for at, values in ((ends, pa.array(ids)), (bounds, held))]
    return pa.RecordBatch.from_arrays([pa.array(sequence[firsts]), *lists], names=["sequence_id", "ids", "pieces"])


def _join_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """:func:`join_pieces` for a stream; the last sequence of a batch may go on in the next."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*rest, batch])
        sequence = table.column("sequence_id").to_numpy()
        whole = int(np.searchsorted(sequence, sequence[-1]))
        if whole:
            yield join_pieces(table.slice(0, whole))
        rest = table.slice(whole).to_batches()
    if rest:
        yield join_pieces(pa.Table.from_batches(rest))


def pack(documents: DataFrame, folder: str, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences of at most ``capacity`` tokens.

    One row a sequence: its ``ids``, and the ``pieces`` they come from (see :func:`token_pieces`), which
    follow each other from ``offset`` 0 without gaps. Empty and null texts are a piece of one token.
    Rows that repeat a doc_id are packed each on its own; a null doc_id stays null. ``folder``, which
    all executors share, takes the sequences as the table ``sequences``, and the pieces before them so
    that texts are encoded once.
    """
    spark = documents.sparkSession
    token_pieces(documents, vocabulary, capacity, end_id).write.option("compression", "zstd").parquet(f"{folder}/pieces")
    found = spark.read.parquet(f"{folder}/pieces")
    counts = {row["length"]: row["count"] for row in found.groupBy("length").count().collect()}  # capacity rows at most
    slots = plan_sequences(counts, capacity)
    write_first_ranks(found, f"{folder}/first_ranks", capacity)

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(task: pd.Series, length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(np.int64), nth.to_numpy(np.int64).copy()
        for own in task.unique():
            of_task = (task == own).to_numpy()
            rank[of_task] += _first_ranks(f"{folder}/first_ranks", int(own))[length[of_task]]
        return pd.DataFrame(dict(zip(("sequence_id", "offset"), find_places(slots, length, rank), strict=True)))

    placed = found.withColumn("place", place("task", "length", "nth")).select(
        "doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset"
    )
    ordered = placed.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")
    ordered.mapInArrow(_join_batches, SEQUENCE_SCHEMA).write.option("compression", "zstd").parquet(f"{folder}/sequences")
    return spark.read.parquet(f"{folder}/sequences")


def pack_stretch(pieces_of: pa.Table, capacity: int) -> pa.RecordBatch:
    """Pack the pieces of one stretch, given in their order; sequences are numbered by the first piece in them."""
    length = pieces_of.column("length").to_numpy()
    by_length = np.argsort(length, kind="stable")
    lengths, firsts, counts = np.unique(length[by_length], return_index=True, return_counts=True)
    rank = np.empty(len(length), np.int64)
    rank[by_length] = np.arange(len(length)) - np.repeat(firsts, counts)
    sequence, offset = find_places(plan_sequences(dict(zip(lengths.tolist(), counts.tolist(), strict=True)), capacity), length, rank)
    _, first_piece, own = np.unique(sequence, return_index=True, return_inverse=True)
    numbers = np.argsort(np.argsort(first_piece))[own] + (pieces_of.column("stretch")[0].as_py() << 20)
    placed = pieces_of.append_column("sequence_id", pa.array(numbers)).append_column("offset", pa.array(offset))
    return join_pieces(placed.take(pa.array(np.lexsort((offset, numbers)))))


def pack_in_order(documents: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack documents (doc_id, text, stretch, place) so that sequences follow their order.

    The rows are those of :func:`pack`. Documents of one ``stretch`` (a number below 2**43) are packed
    among themselves, and ``sequence_id`` goes up with the stretches and, within one, with the ``place`` of
    a sequence's first document. A stretch meets in one task, so it should be some thousand documents at most.
    """
    found = token_pieces(documents, vocabulary, capacity, end_id, ("doc_id", "stretch", "place")).drop("task", "nth")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            ends = np.flatnonzero(np.diff(batch.column("stretch").to_numpy())) + 1
            for start, end in zip([0, *ends], [*ends, batch.num_rows], strict=True):
                part = batch.slice(start, end - start)
                if part.num_rows and rest and rest[0].column("stretch")[0] != part.column("stretch")[0]:
                    yield pack_stretch(pa.Table.from_batches(rest), capacity)
                    rest = []
                rest += [part] * (part.num_rows > 0)
        if rest:
            yield pack_stretch(pa.Table.from_batches(rest), capacity)

    return found.repartition("stretch").sortWithinPartitions("stretch", "place", "piece").mapInArrow(fill, SEQUENCE_SCHEMA)


def piece_digests(sequences: DataFrame) -> DataFrame:
    """Where each piece lies in packed sequences, with the CRC-32 of its ids there as 32-bit numbers."""

    @F.pandas_udf("array<long>")
    def digests(ids: pd.Series, lengths: pd.Series) -> pd.Series:
        def of(own: np.ndarray, parts: np.ndarray) -> list[int]:
            return [zlib.crc32(part.tobytes()) for part in np.split(own.astype("<u4"), np.cumsum(parts)[:-1])]

        return pd.Series([of(*row) for row in zip(ids, lengths, strict=True)], dtype=object)

    rows = sequences.select("sequence_id", F.explode(F.arrays_zip("pieces", digests("ids", "pieces.length").alias("crc"))).alias("at"))
    piece = F.col("at.pieces")
    return rows.select(
        *[piece[name].alias(name) for name in ("doc_id", "piece", "start", "length")],
        F.col("at.crc").alias("ids_crc32"), "sequence_id", piece["offset"].alias("offset"),
    )


def pack_documents(spark: SparkSession, location: str) -> DataFrame:
    """Write every document's tokens as training sequences of 2048 tokens and list where each piece went."""
    return piece_digests(pack(read_table(spark, location, "documents"), run_dir(spark, "packed_sequences"), vocabulary_path()))
