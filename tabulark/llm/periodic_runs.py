"""Passages that repeat with a fixed period, found with a dictionary of basic factors.

The dictionary numbers all stretches of 1, 2, 4, 8, ... words of a text so that equal stretches have
equal numbers. Where a stretch of L words keeps coming back p words later for start after start, the
words run with period p. Repeated menus, tables of the same line and texts that got stuck look so.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RUNS_SCHEMA = "words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class Runs(NamedTuple):
    """Runs by start and then period, as arrays of word numbers and counts."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def find_runs(words: list[str], min_length: int = 6, min_periods: int = 4) -> Runs:
    """All longest stretches of words with a smallest period, at least ``min_periods`` (2 or more) times as long as it.

    A period is looked for among stretches of L words, L being the first power of two that isn't below
    it. A stretch as long as the period can't come back any sooner inside a run, so all starts of a run
    have their next equal stretch one period on: a progression that ends where the run does. Each run
    is thus found once, whole and with its smallest period. Memory and time follow the text's length
    and the logarithm of the longest period; texts without repeated stretches are done at once.
    """
    numbers: dict[str, int] = {}
    names = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    found, size = [], 1
    while min_periods * (size // 2 + 1) <= len(words):
        order = np.argsort(names, kind="stable")
        ranked = names[order]
        again = ranked[1:] == ranked[:-1]
        if not again.any():
            break
        ahead = np.zeros(len(names) + 2, np.int64)  # from each start to the next equal stretch, with an end on both sides
        ahead[order[:-1][again] + 1] = (order[1:] - order[:-1])[again]
        ahead[(ahead <= size // 2) | (ahead > size)] = 0
        edges = np.flatnonzero(ahead[1:] != ahead[:-1])
        period = ahead[edges[:-1] + 1]
        start, length = edges[:-1], np.diff(edges) - 1 + size + period
        keep = (period > 0) & (length >= np.maximum(min_length, min_periods * period))
        found.append((start[keep], length[keep], period[keep]))
        # Two stretches in a row make one of twice the length.
        ranks = np.empty(len(names), np.int64)
        ranks[order] = np.concatenate([[0], np.cumsum(~again)])
        names = ranks[:-size] * len(names) + ranks[size:]
        size *= 2
    start, length, period = (np.concatenate(parts) if parts else np.empty(0, np.int64) for parts in (zip(*found) if found else ((), (), ())))
    order = np.lexsort((period, start))
    return Runs(start[order], length[order], period[order])


def first_periods(words: list[str], runs: Runs) -> list[str]:
    """The words without those that any run has after its first period."""
    if not len(runs.start):
        return words
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs.start + runs.period, 1)
    np.add.at(depth, runs.start + runs.length, -1)
    return [words[at] for at in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]


def periodic_runs(text: str, min_length: int = 6, min_periods: int = 4) -> Column:
    """A column on the texts in column ``text``: ``words``, their number; ``runs``; and ``collapsed``.

    Words are what white space separates. ``runs`` holds start (a word number from 0), length and period
    of each run, by start and then period. ``collapsed`` is the text with each run cut to its first
    period, one blank between words. A null text is empty: no words, no runs, an empty collapsed text.
    """

    @F.arrow_udf(RUNS_SCHEMA)
    def find(texts: pa.Array) -> pa.Array:
        counts, collapsed, found = [], [], []
        for value in texts:
            words = WORD.findall(value.as_py() or "")
            runs = find_runs(words, min_length, min_periods)
            counts.append(len(words))
            found.append(runs)
            collapsed.append(" ".join(first_periods(words, runs)))
        offsets = np.concatenate([[0], np.cumsum([len(runs.start) for runs in found])]).astype(np.int32)
        parts = [pa.array(np.concatenate([np.empty(0, np.int64), *column])) for column in (zip(*found) if found else ((), (), ()))]
        runs = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(parts, names=list(Runs._fields)))
        columns = [pa.array(counts, pa.int64()), runs, pa.array(collapsed, pa.string())]
        return pa.StructArray.from_arrays(columns, names=["words", "runs", "collapsed"])

    return find(text)


def strongest(runs: str) -> Column:
    """Of an array of runs, the one that repeats most often for its length; of equals, the first. Null if there is none."""
    better = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(better(best, run), run).otherwise(best))
