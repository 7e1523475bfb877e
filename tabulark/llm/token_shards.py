"""Token ids of documents as binary files that a trainer can map into memory."""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.llm.files import publish
from tabulark.llm.tokens import encoder, pieces, vocabulary_path
from tabulark.session import run_dir
from tabulark.sources.tables import read_table

#: The vocabulary's end-of-text token; it closes each document and fills what is left of a sequence.
END_OF_TEXT = 50256

SEGMENT_SCHEMA = (
    "doc_id string, piece int, start long, length long, ids_crc32 long, shard string, sequence long, offset long"
)


class RoomTree:
    """The open sequences by room left, in a segment tree that finds the tightest one for a length."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.size)  # open sequences below each node; leaves stand for amounts of room
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, row) of a sequence with the least room of at least ``length``."""
        node = length + self.size
        if not self.open[node]:
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node + (not self.open[2 * node])
        room = node - self.size
        self._count(room, -1)
        return room, self.rows[room].pop()

    def _count(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.open[node] += change
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The row and the offset of each piece, longest first into the row it fills best, and the number of rows."""
    rows, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, used = RoomTree(capacity), 0
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        found = tree.take(length)
        if found is None:
            found, used = (capacity, used), used + 1
        room, row = found
        rows[at], offsets[at] = row, capacity - room
        if room > length:
            tree.add(room - length, row)
    return rows, offsets, used


def shard_files(segments: pd.DataFrame, ids: np.ndarray, capacity: int) -> dict[str, np.ndarray]:
    """The arrays of one shard from its segments (row, offset, length) and their ids one after another.

    ``ids``: a sequence in each row, filled up with the end-of-text token. ``lengths``: running sums of
    the lengths of all segments over the rows in turn, from 0, where what fills up a row is a segment
    of its own. ``resets``: a bit for each token, set where positions start again at 0.
    """
    order = np.lexsort([segments["offset"], segments["row"]])
    row, offset, length = (segments[name].to_numpy()[order] for name in ("row", "offset", "length"))
    n_rows = int(row.max()) + 1
    matrix = np.full(n_rows * capacity, END_OF_TEXT, dtype=np.uint16)
    source = np.concatenate([[0], np.cumsum(segments["length"].to_numpy())])[:-1][order]
    starts = row * capacity + offset
    for to, at, n in zip(starts.tolist(), source.tolist(), length.tolist(), strict=True):
        matrix[to : to + n] = ids[at : at + n]
    bounds = np.unique(np.concatenate([starts, starts + length, [0, n_rows * capacity]]))
    resets = np.zeros(n_rows * capacity, dtype=bool)
    resets[bounds[:-1]] = True
    return {
        "ids": matrix.reshape(n_rows, capacity),
        "lengths": bounds.astype(np.int64),
        "resets": np.packbits(resets.reshape(n_rows, capacity), axis=1),
    }


def write_shards(documents: DataFrame, folder: str, vocabulary: str, capacity: int = 2048, shard_tokens: int = 8 << 20) -> DataFrame:
    """Write the ids of all documents (doc_id, text) to ``folder`` and return where each piece lies.

    Texts end with the end-of-text token; a null text is empty. Documents above ``capacity`` are cut
    without loss into full pieces, the first of which may be shorter. A task packs its documents into
    shards of about ``shard_tokens`` tokens and writes ``<shard>-ids.npy``, ``-lengths.npy`` and
    ``-resets.npy`` (see :func:`shard_files`), so it holds one shard and one document at most. Rows
    that repeat a doc_id are written each on its own.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode_text, end = encoder(vocabulary).ids, np.uint32(END_OF_TEXT).tobytes()
        part, number, rows, texts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def close() -> pd.DataFrame:
            shard = f"tokens-{part:06d}-{number:04d}"
            segments = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            segments["row"], segments["offset"], _ = best_fit_decreasing(segments["length"].to_numpy(), capacity)
            for kind, array in shard_files(segments, np.concatenate(texts), capacity).items():
                content = io.BytesIO()
                np.save(content, array)
                publish(folder, f"{shard}-{kind}.npy", content.getvalue())
            return segments.assign(shard=shard).rename(columns={"row": "sequence"})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.frombuffer(encode_text(text or "") + end, "<u4").astype("<u2")
                texts.append(ids)
                size += len(ids)
                for piece, (start, length) in enumerate(pieces(len(ids), capacity)):
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[start : start + length])))
                if size >= shard_tokens:
                    yield close()
                    number, rows, texts, size = number + 1, [], [], 0
        if rows:
            yield close()

    texts = documents.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    texts.mapInPandas(write, SEGMENT_SCHEMA).write.parquet(f"{folder}/segments")
    return documents.sparkSession.read.parquet(f"{folder}/segments").withColumn("doc_id", F.col("doc_id").cast("long"))


def write_token_shards(spark: SparkSession, location: str) -> DataFrame:
    """Write every document's token ids as packed binary shards and list where each piece went."""
    return write_shards(read_table(spark, location, "documents"), run_dir(spark, "token_shards"), vocabulary_path())
