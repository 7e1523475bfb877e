from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulark.llm import ngram_join
from tabulark.llm.near_duplicates import shingle_hashes


def components_by_all_pairs(sets, percent):
    component = {doc_id: doc_id for doc_id in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = {k: low if v == high else v for k, v in component.items()}
    return component


def made_up_documents(draw):
    """Copies of a few texts with ever more changes, passages that many texts share, very short texts and odd rows."""
    word = lambda: f"w{draw.randint(0, 3000)}"
    rows, passage = [(900, None), (901, ""), (902, " \t\n"), (903, "one two"), (904, "ONE  two"), (905, "x" * 50_000), (None, "one two")], [word() for _ in range(40)]
    for i in range(160):
        if i % 40 == 0:
            base = [word() for _ in range(draw.choice([6, 11, 60, 300]))]
        words = [w if draw.random() > (i % 40) / 800 else word() for w in base] + [word() for _ in range(draw.randint(0, 2))]
        rows.append((i, " ".join(words)))
    rows += [(300 + i, " ".join(passage + [word() for _ in range(draw.randint(0, 60))])) for i in range(60)]
    return rows


@pytest.mark.parametrize("percent,words", [(80, 5), (60, 2)])
def test_join_matches_all_pairs(spark, tmp_path, monkeypatch, percent, words):
    monkeypatch.setattr(ngram_join, "BLOCK", 8)  # buckets in several blocks
    rows = made_up_documents(random.Random(percent))
    documents = spark.createDataFrame(rows + rows[10:12], "doc_id long, text string").withColumn("component_id", F.lit("own"))
    found = ngram_join.join_ngrams(documents, str(tmp_path / "join"), words, percent).collect()
    sets = {doc_id: set(shingle_hashes(text, words).tolist()) for doc_id, text in rows if doc_id is not None}
    expected = components_by_all_pairs(sets, percent)
    assert {r.doc_id: r.component_id for r in found} == expected and len(found) == len(sets)
    assert {r.doc_id: r.n_shingles for r in found} == {doc_id: len(own) for doc_id, own in sets.items()}
    assert 20 < len(set(expected.values())) < len(expected) - 30  # the texts do hold both kinds


def test_join_of_no_documents(spark, tmp_path):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.join_ngrams(documents, str(tmp_path / "join")).count() == 0


def test_linked_sets_always_meet():
    draw = np.random.default_rng(7)
    for n in [*range(1, 80), 150, 700, 5000]:
        pool = np.unique(draw.integers(0, 1 << 63, 2 * n, dtype=np.uint64) << np.uint64(1))
        draw.shuffle(pool)
        for removed in range(0, ngram_join.most_apart(n, 80) + 1, max(1, n // 20)):
            left, right = np.sort(pool[:n]), np.sort(pool[removed : n + draw.integers(0, ngram_join.most_apart(n, 80) - removed + 1)])
            shared = len(np.intersect1d(left, right))
            if not len(right) or 100 * shared < 80 * (len(left) + len(right) - shared):
                continue
            flags = {key >> 2: key & 3 for key in sorted(ngram_join.signatures(left, 80).tolist())}
            assert any(flags.get(key >> 2, 0) | key & 3 == 3 for key in ngram_join.signatures(right, 80).tolist() if key >> 2 in flags)
            bits = [ngram_join.parities(own) for own in (left, right)]
            width = min(map(len, bits))
            assert ngram_join.may_link(ngram_join.folded(bits[0], width), len(left), ngram_join.folded(bits[1], width), len(right), 80)


def test_ngrams_are_the_distinct_runs_of_words():
    draw = random.Random(2)
    for text in ["", " \n", "a", "A\x00b a\x0bB c", "É é É é", "x" * 5000, *(" ".join(draw.choices(["a", "b", "ab", "Ab", "\tba", "é"], k=k)) for k in range(60))]:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text))
        runs = {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()
        assert len(ngram_join.ngrams(text.encode(), 3)) == len(runs)
    same = [ngram_join.ngrams(text, 3).tolist() for text in (b"One two  three four", b"one TWO\nthree four ", b"one two three fou r")]
    assert same[0] == same[1] != same[2]
