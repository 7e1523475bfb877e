"""Web archives whose records are compressed one by one with a dictionary made from those records.

An archive is a series of Zstandard frames, one for each WARC record, so any record can be read on
its own. Ahead of them a skippable frame holds the dictionary that all of them need.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.llm.files import publish
from tabulark.session import run_dir
from tabulark.sources.tables import read_table

#: First four bytes of the skippable frame that holds an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

RECORD_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "url string, payload string"
)


def mark_revisits(pages: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Add to (page_id, url, html) the payload's SHA-1 and, for repeated payloads, whom they revisit.

    Of rows with equal payloads of at least ``min_payload_bytes`` bytes, that with the largest page_id
    is the original; ``refers_to`` holds its id on the others and is null elsewhere. A null html is an
    empty payload. Rows that repeat the original's page_id are originals too, and so are all rows of a
    payload that only occurs without page_id. Other columns are left behind.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("sha1", F.sha1("html"))
    originals = (
        pages.where(F.octet_length("html") >= min_payload_bytes)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
        .repartition("sha1", "original")
    )
    # Only the payloads' side can have a hot key. It is split when skewed, as long as the other side is
    # dealt out for the join alone and not as its grouping left it.
    marked = pages.join(originals.hint("shuffle_hash"), "sha1", "left")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    return marked.select("page_id", "url", "html", "sha1", F.when(revisit, F.col("original")).alias("refers_to"))


def _record(page_id: str | None, url: str | None, html: str, sha1: str, refers_to: str | None, date: str) -> bytes:
    payload = html.encode("utf-8")
    digest = "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode()
    revisit = refers_to is not None
    block = HTTP_HEAD.encode() + (b"" if revisit else payload)
    name = f"urn:page:{page_id}" if page_id is not None else uuid.uuid5(uuid.NAMESPACE_URL, f"{url}#{sha1}").urn
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": digest,
        "WARC-Payload-Length": len(payload),
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{key}: {value}\r\n" for key, value in head.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes], size: int) -> zstandard.ZstdCompressionDict:
    """A dictionary from evenly spaced records, of about a hundred times its size in all."""
    step = max(1, sum(map(len, records)) // (100 * size))
    samples = records[::step]
    try:
        return zstandard.train_dictionary(size, samples, k=200, d=8)
    except zstandard.ZstdError:  # too few or too short records to find common parts in: take them as they are
        return zstandard.ZstdCompressionDict(b"".join(samples)[:size], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def compress_archive(records: list[bytes], dictionary_bytes: int, level: int) -> bytes:
    """The bytes of one archive: the dictionary in a skippable frame, then a frame for each record."""
    dictionary = _dictionary(records, dictionary_bytes)
    content = dictionary.as_bytes()
    compressor = zstandard.ZstdCompressor(level=level, dict_data=dictionary, write_checksum=True)
    return b"".join([struct.pack("<II", DICTIONARY_FRAME, len(content)), content, *map(compressor.compress, records)])


def write_archives(
    pages: DataFrame,
    folder: str,
    min_payload_bytes: int = 0,
    archive_bytes: int = 64 << 20,
    dictionary_bytes: int = 32 << 10,
    level: int = 3,
) -> None:
    """Write pages (page_id, url, html) as WARC records to ``folder``, and a list of its archives.

    A task closes an archive once its records have ``archive_bytes`` bytes before compression, so a
    task holds one archive at most. Each archive is complete in itself. ``folder`` is a path that all
    executors share; ``folder/archives`` lists the files with their counts of records. An empty table
    gives an empty list.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number, records, size = TaskContext.get().partitionId(), 0, [], 0

        def close() -> pd.DataFrame:
            name = f"pages-{part:06d}-{number:04d}.warc.zst"
            publish(folder, name, compress_archive(records, dictionary_bytes, level))
            return pd.DataFrame({"file": [name], "records": [len(records)]})

        for batch in batches:
            for page_id, url, html, sha1, refers_to in batch.itertuples(index=False):
                records.append(_record(page_id, url, html, sha1, refers_to, date))
                size += len(records[-1])
                if size >= archive_bytes:
                    yield close()
                    number, records, size = number + 1, [], 0
        if records:
            yield close()

    marked = mark_revisits(pages, min_payload_bytes)
    # pandas turns whole numbers with gaps into floating point, which is exact to 2^53 only; text is exact.
    marked = marked.withColumns({name: F.col(name).cast("string") for name in ("page_id", "refers_to")})
    marked.mapInPandas(write, "file string, records long").write.parquet(f"{folder}/archives")


def read_records(archive: bytes) -> Iterator[tuple]:
    """The records of one archive, as in ``RECORD_SCHEMA``; a damaged payload raises an error."""
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_FRAME:
        raise ValueError("no dictionary frame at the start of the archive")
    dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + size])
    frames = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        io.BytesIO(memoryview(archive)[8 + size :]), read_across_frames=True
    )
    lines = io.BufferedReader(frames, 1 << 18)
    number = lambda name: int(name[len("<urn:page:") : -1]) if name and name.startswith("<urn:page:") else None
    while lines.readline():
        head = {}
        while (line := lines.readline().decode().rstrip("\r\n")):
            key, _, value = line.partition(": ")
            head[key] = value
        payload = lines.read(int(head["Content-Length"])).partition(b"\r\n\r\n")[2]
        lines.read(4)
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        revisit = head["WARC-Type"] == "revisit"
        if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"payload of {head['WARC-Record-ID']} does not match its digest")
        yield (
            number(head["WARC-Record-ID"]), int(head["WARC-Payload-Length"]), digest, head["WARC-Type"],
            number(head.get("WARC-Refers-To")), head.get("WARC-Target-URI"),
            None if revisit else payload.decode("utf-8"),
        )


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the archives in ``folder``, one row each; revisits have no payload of their own."""
    columns = [column.split()[0] for column in RECORD_SCHEMA.split(", ")]
    schema = RECORD_SCHEMA if payloads else RECORD_SCHEMA.rpartition(",")[0]
    columns = columns if payloads else columns[:-1]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = [row[: len(columns)] for row in read_records(bytes(content))]
                frame = pd.DataFrame(rows, columns=columns, dtype=object)
                for start in range(0, len(frame), 5000):
                    yield frame.iloc[start : start + 5000]

    schema_of_files = "path string, modificationTime timestamp, length long, content binary"
    files = spark.read.format("binaryFile").schema(schema_of_files).option("pathGlobFilter", "*.warc.zst").load(folder)
    return files.select("content").mapInPandas(read, schema)


def archive_pages(spark: SparkSession, location: str) -> DataFrame:
    """Archive every page and read the archives back: what was stored whole and what revisits it."""
    folder = run_dir(spark, "web_archives")
    write_archives(read_table(spark, location, "pages"), folder)
    return read_archives(spark, folder, payloads=False)
