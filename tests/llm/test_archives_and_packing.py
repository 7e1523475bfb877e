from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabulark.llm import packing, token_shards, warc
from tabulark.llm.tokens import encoder, vocabulary_path

DOCUMENTS = "doc_id long, text string, length string"  # length: a column whose name the jobs use themselves


@pytest.fixture
def texts(spark):
    rows = [(1, "one two three", "x"), (2, None, "x"), (3, "", None), (3, "", None), (None, "no id", "x"), (4, "word " * 3000, "x")]
    return spark.createDataFrame(rows + [(10 + i, "some more text " * (i % 40), "x") for i in range(60)], DOCUMENTS)


def test_archives_give_back_every_page(spark, tmp_path):
    long = "long page " * 50_000
    rows = [(1, "http://a/1", "same"), (5, "http://a/5", "same"), (3, None, "same"), (5, "http://a/5", "same"), (2, "http://b/ü\r\nx", None), (9, "u", "only é"), (None, "v", "same"), (7, "w", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path), archive_bytes=300)
    found = warc.read_archives(spark, str(tmp_path)).collect()
    digest = lambda text: base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()
    kinds = {(r.page_id, r.payload_digest): (r.payload_bytes, r.record_type, r.refers_to) for r in found}
    assert len(found) == len(rows)
    assert kinds == {
        (1, digest("same")): (4, "revisit", 5), (3, digest("same")): (4, "revisit", 5), (None, digest("same")): (4, "revisit", 5),
        (5, digest("same")): (4, "response", None), (2, digest("")): (0, "response", None),
        (9, digest("only é")): (7, "response", None), (7, digest(long)): (500_000, "response", None),
    }
    assert {r.payload for r in found if r.record_type == "response"} == {"same", "", "only é", long}


def test_no_pages_give_an_empty_archive_list(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path))
    assert warc.read_archives(spark, str(tmp_path)).count() == 0


def test_ids_are_those_of_the_reference_tokenizer():
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    for text in ("", " a  b\n\n c", "Don't 12é!?\t\x1c中​", "<|endoftext|> x"):
        assert np.frombuffer(encoder(vocabulary_path()).ids(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(40))
def test_plans_are_gapless_and_tight(seed):
    draw = random.Random(seed)
    capacity = draw.choice([7, 30, 2048])
    lengths = [draw.randint(1, capacity if draw.random() < 0.5 else max(1, capacity // 5)) for _ in range(draw.choice([0, 1, 300]))]
    slots = sorted(packing.plan_sequences(Counter(lengths), capacity))
    places = defaultdict(list)
    for length, number in Counter(lengths).items():
        for rank in range(number):
            slot = max(s for s in slots if s.length == length and s.first_rank <= rank)
            along, nth = divmod(rank - slot.first_rank, slot.copies)
            places[slot.first_sequence + along].append((slot.offset + nth * length, length))
    for pieces in places.values():
        ends = [0, *np.cumsum([length for _, length in sorted(pieces)])]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= capacity
    _, _, rows = token_shards.best_fit_decreasing(np.array(lengths, dtype=np.int64), capacity)
    assert len(places) <= rows + 1 + len(lengths) // 50


def test_packed_documents_are_whole(spark, texts, tmp_path):
    sequences = packing.pack(texts, str(tmp_path), vocabulary_path(), capacity=512)
    found = packing.piece_digests(sequences).toPandas()
    sizes = Counter()
    for row in texts.collect():
        sizes[row.doc_id] += len(encoder(vocabulary_path()).ids(row.text or "")) // 4 + 1
    assert {None if k != k else int(k): v for k, v in found.groupby("doc_id", dropna=False)["length"].sum().items()} == sizes
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()][:-1] and sequence["length"].sum() <= 512
    assert found[found["doc_id"] == 4].sort_values("piece")["length"].tolist()[1:] == [512] * (len(found[found["doc_id"] == 4]) - 1)
    read = defaultdict(list)
    for sequence in sequences.collect():
        assert len(sequence.ids) == sum(p.length for p in sequence.pieces)
        for p in sequence.pieces:
            read[p.doc_id].append((p.start, sequence.ids[p.offset : p.offset + p.length]))
    for row in texts.where("doc_id <> 3").collect():
        ids = [one for _, part in sorted(read[row.doc_id]) for one in part]
        assert ids == [*np.frombuffer(encoder(vocabulary_path()).ids(row.text or ""), "<u4").tolist(), 0]
        crcs = found[found["doc_id"] == row.doc_id].sort_values("piece")
        assert crcs["ids_crc32"].tolist() == [zlib.crc32(np.array(part, "<u4").tobytes()) for _, part in sorted(read[row.doc_id])]


def test_shards_hold_every_document(spark, texts, tmp_path):
    segments = token_shards.write_shards(texts, str(tmp_path), vocabulary_path(), capacity=256, shard_tokens=2000).collect()
    assert len({s.shard for s in segments}) > 1
    read = defaultdict(list)
    for s in segments:
        ids = np.load(tmp_path / f"{s.shard}-ids.npy", mmap_mode="r")
        part = ids[s.sequence, s.offset : s.offset + s.length]
        assert zlib.crc32(part.tobytes()) == s.ids_crc32
        resets = np.unpackbits(np.load(tmp_path / f"{s.shard}-resets.npy"), axis=1)
        assert resets[s.sequence, s.offset] and not resets[s.sequence, s.offset + 1 : s.offset + s.length].any()
        bounds = np.load(tmp_path / f"{s.shard}-lengths.npy")
        assert s.sequence * 256 + s.offset in bounds and s.sequence * 256 + s.offset + s.length in bounds
        read[s.doc_id].append((s.start, part))
    for row in texts.where("doc_id <> 3").collect():
        ids = np.concatenate([part for _, part in sorted(read[row.doc_id], key=lambda at: at[0])])
        assert ids[-1] == token_shards.END_OF_TEXT
        assert ids[:-1].tolist() == np.frombuffer(encoder(vocabulary_path()).ids(row.text or ""), "<u4").tolist()
