from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulark.llm import periodic_runs, whitening


def test_principal_components_match_a_dense_solver():
    draw = np.random.default_rng(0)
    for size in (1, 2, 3, 20, 64):
        rows = draw.normal(size=(3 * size, size)) * draw.choice([1, 5], size)
        for matrix in (rows.T @ rows, np.eye(size), np.zeros((size, size)), np.outer(rows[0], rows[0]), np.diag([3.0] * (size // 2) + [1.0] * (size - size // 2))):
            expected = np.linalg.eigvalsh(matrix)[::-1]
            scale = max(1.0, expected[0])
            for wanted in (1, 4, size):
                values, vectors = whitening.principal_components(matrix, wanted)
                assert np.abs(values - expected[:wanted]).max() < 1e-12 * scale
                assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11 * scale
                assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12


def test_embeddings_are_whitened_over_distinct_vectors(spark, tmp_path):
    draw = np.random.default_rng(3)
    vectors = [[float(v) for v in row] for row in draw.normal(size=(300, 6)) * [3, 2, 1, 1, 0.5, 0.1]]
    rows = [(i, vector) for i, vector in enumerate(vectors)] + [(1000 + i, vectors[0]) for i in range(400)]
    rows += [(2000, None), (2001, [1.0, None]), (2002, [math.nan] * 6), (2003, [math.inf] * 6), (2004, [0.5, -0.25])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("x", F.lit("own"))
    frame.write.parquet(str(tmp_path / "embeddings.parquet"))
    found = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()
    assert len(found) == 4 * 701 and not set(found.vec_id) & {2000, 2001, 2002, 2003} and found.identity_error.max() < 1e-12

    usable = {i: np.floor(256 * np.array((vector + [0.0] * 4)[:6])).astype(int) for i, vector in rows if i < 2000 or i == 2004}
    fit = np.unique(np.array(list(usable.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, components = np.linalg.eigh(np.cov(fit.T, bias=True))
    for row in found.itertuples():
        assert row.n == n and row.deviation == ((n * usable[row.vec_id] - sums) ** 2).sum()
        expected = (usable[row.vec_id] - sums / n) @ components[:, -row.component] / math.sqrt(values[-row.component])
        assert abs(row.whitened) == pytest.approx(abs(expected), abs=1e-9)
        assert row.explained == pytest.approx(values[-row.component] / values.sum())


def test_embeddings_without_variance_and_none_at_all(spark, tmp_path):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    same.write.parquet(str(tmp_path / "same" / "embeddings.parquet"))
    rows = whitening.whitened_embeddings(spark, str(tmp_path / "same")).collect()
    assert len(rows) == 4 and all((r.n, r.deviation, r.whitened, r.explained, r.identity_error) == (1, 0, None, None, None) for r in rows)
    same.limit(0).write.parquet(str(tmp_path / "none" / "embeddings.parquet"))
    assert whitening.whitened_embeddings(spark, str(tmp_path / "none")).count() == 0


def runs_by_brute_force(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start : start + length]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_brute_force():
    draw = random.Random(1)
    for _ in range(1500):
        words = []
        while len(words) < draw.randint(0, 60):
            words += [draw.choice("abc"[: draw.randint(1, 3)]) for _ in range(draw.randint(1, 9))] * draw.randint(1, 6)
        runs = periodic_runs.find_runs(words)
        expected = runs_by_brute_force(words)
        assert list(zip(*(column.tolist() for column in runs), strict=True)) == expected
        dropped = {at for start, length, period in expected for at in range(start + period, start + length)}
        assert periodic_runs.first_periods(words, runs) == [word for at, word in enumerate(words) if at not in dropped]


def test_runs_of_odd_texts(spark):
    rows = [(1, None), (2, " \n"), (3, "a b " * 100_000), (4, "x\ty\nz"), (5, "a a a a a a b b b b b b b"), (5, "a a a a a a b b b b b b b")]
    texts = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("own"))
    found = texts.select("doc_id", periodic_runs.periodic_runs("text").alias("found")).select("doc_id", "found.*")
    found = found.withColumn("best", periodic_runs.strongest("runs")).collect()
    plain = lambda row: (row.words, [tuple(run) for run in row.runs], row.collapsed, row.best and tuple(row.best))
    assert [plain(row) for row in found[:4]] == [(0, [], "", None), (0, [], "", None), (200_000, [(0, 200_000, 2)], "a b", (0, 200_000, 2)), (3, [], "x y z", None)]
    assert plain(found[4]) == plain(found[5]) == (13, [(0, 6, 1), (6, 7, 1)], "a b", (6, 7, 1))
    assert texts.limit(0).select(periodic_runs.periodic_runs("text")).count() == 0
