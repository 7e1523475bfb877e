from __future__ import annotations

import random

import corpus_pipeline
import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    """Made-up documents: clean ones of two sources, near copies, poor and missing texts, and a credential."""
    draw = random.Random(8)
    common = "the of and to in is that for it was on are as with they be at this have from".split()
    words = (
        "water people house river morning garden letter winter number school children music paper doctor window market story answer country "
        "village mother brother summer station picture reason question table evening teacher picked walked opened carried turned found looked "
        "asked wanted another little small great early young heavy quiet yellow always never under after before around between through"
    ).split()
    clean = lambda: " ".join(draw.choice(common if draw.random() < 0.45 else words) for _ in range(draw.randint(150, 400)))
    rows = [(i, clean(), "en", "large" if i % 4 else "small") for i in range(1200)]
    rows += [(5000, rows[7][1] + " end", "en", "small"), (5001, rows[7][1], "en", "large"), (5002, "too short", "en", None), (5003, None, None, None)]
    rows += [(5004, clean() + ' password="T7$k,q9 vL;pX2#w"', "en", "small")]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(*row, len(row[1] or "")) for row in rows], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    return folder, {row[0]: row for row in rows}


def test_pipeline_keeps_clean_documents_and_the_mix(spark, documents, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STRETCH_ROWS", 100)
    monkeypatch.setattr(corpus_pipeline, "BLOCK_CHARS", 20_000)
    folder, rows = documents
    found = corpus_pipeline.run(spark, folder).orderBy("sequence_id").collect()
    packed = [piece for row in found for piece in sorted(row.pieces, key=lambda piece: piece.offset)]
    assert {piece.doc_id for piece in packed} == {*range(1200), 5004}
    assert all(sum(piece.length for piece in row.pieces) == len(row.ids) <= 2048 for row in found)
    assert sum(len(row.ids) for row in found) > 0.9 * 2048 * len(found)

    # A third of the text is weighted up to its root, and the mix keeps to that while both sources last.
    size = {source: sum(len(rows[i][1]) for i in range(1200) if rows[i][3] == source) for source in ("large", "small")}
    share = size["small"] ** 0.5 / (size["small"] ** 0.5 + size["large"] ** 0.5)
    start = packed[: len(packed) // 2]
    small = sum(piece.length for piece in start if rows[piece.doc_id][3] == "small")
    assert small / sum(piece.length for piece in start) == pytest.approx(share, abs=0.06)


def test_every_stage_takes_an_empty_table(spark, documents, tmp_path):
    docs = spark.read.parquet(f"{documents[0]}/documents.parquet").limit(0)
    docs.write.parquet(f"{tmp_path}/empty")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.read.parquet(f"{tmp_path}/empty"), documents[0]).count() == 0
