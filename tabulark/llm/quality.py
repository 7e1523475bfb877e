"""Quality rules: plain limits on words and repeats, then how far a text strays from its language."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"

#: Frequent function words of the languages that have a reference.
COMMON_WORDS = {
    "de": "als am an auch auf aus bei das dem den der des die ein eine einen er es für hat ich im in ist mit nicht "
    "nach sich sie sind so und von war wie wird zu",
    "en": "a all an and are as at be but by for from had has have he his i in is it not of on or that the their "
    "they this to was we were which with you",
    "es": "a al como con de del el en es esta este ha la las lo los más no o para pero por que se si sin sobre "
    "son su sus también un una y ya",
    "fr": "a au aux avec ce ces cette comme dans de des du elle en est et il la le les leur mais ne ou par pas "
    "plus pour que qui sa se ses son sont sur un une",
}

#: Kinds of characters by their UTF-8 bytes; the letters beyond ASCII start with a byte from 0xC3 on.
BYTE_CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\n\v\f\r",
    "sentence": b".,;:!?'\"()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "other letter": bytes(range(0xC3, 0xF8)),
}

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT_SCHEMA = ", ".join(f"{name} long" for name in STATISTICS) + ", divergence double, base_failed boolean, kept boolean"

_CLASS_OF_BYTE = np.full(256, len(BYTE_CLASSES))
for _at, _members in enumerate(BYTE_CLASSES.values()):
    _CLASS_OF_BYTE[list(_members)] = _at
_PLACE = {lang: {word: at for at, word in enumerate(words.split())} for lang, words in COMMON_WORDS.items()}


def repeated_words(words: list[str], window: int = 5) -> int:
    """How many words lie in a run of ``window`` words that occurs twice or more, the first time included."""
    if len(words) <= window:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(len(words) - window + 1, np.uint64)
    for at in range(window):
        runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[at : at + len(runs)]
    _, kind, times = np.unique(runs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[kind] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    change[starts] += 1
    change[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(change)[:-1]))


def statistics(text: str, words: list[str]) -> tuple[int, ...]:
    """The values of ``STATISTICS``: a repeated line counts if it has a word and equals an earlier one."""
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def histogram(text: str, words: list[str], lang: str) -> np.ndarray:
    """Shares of character kinds, then of the language's common words and all others; each part adds up to 1."""
    kinds = np.bincount(_CLASS_OF_BYTE[np.frombuffer(text.encode(), np.uint8)], minlength=len(BYTE_CLASSES) + 1)[:-1]
    place = _PLACE[lang]
    found = [place[word] for word in map(str.lower, words) if word in place]
    common = np.bincount(np.array(found, np.int64), minlength=len(place) + 1)
    common[-1] = len(words) - len(found)
    return np.concatenate([kinds / max(1, kinds.sum()), common / max(1, len(words))])


def jensen_shannon(left: np.ndarray, right: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms: the root of the divergence in bits, from 0 to 1."""
    middle = (left + right) / 2
    part = lambda own: float(np.sum(own[own > 0] * np.log2(own[own > 0] / middle[own > 0])))
    return max(0.0, (part(left) + part(right)) / 2) ** 0.5


def language_references(documents: DataFrame, min_words: int = 50) -> dict[str, np.ndarray]:
    """The mean histogram of each language in ``COMMON_WORDS``, over all documents of ``min_words`` words or more.

    Those with over one symbol for ten words would blur it and don't count. Tasks add up their documents; a few dozen sums for each language reach the driver.
    """

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {lang: np.zeros(len(BYTE_CLASSES) + len(place) + 1) for lang, place in _PLACE.items()}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                if not text or lang not in sums:
                    continue
                words = WORD.findall(text)
                if len(words) >= min_words and 10 * sum(map(text.count, SYMBOLS)) <= len(words):
                    sums[lang] += histogram(text, words, lang)
        for lang, values in sums.items():
            if values.any():
                yield pd.DataFrame({"lang": lang, "place": range(len(values)), "value": values})

    rows = documents.select("text", "lang").mapInPandas(add_up, "lang string, place int, value double")
    found: dict[str, np.ndarray] = {}
    for row in rows.groupBy("lang", "place").agg(F.sum("value").alias("value")).collect():
        found.setdefault(row.lang, np.zeros(len(BYTE_CLASSES) + len(_PLACE[row.lang]) + 1))[row.place] = row.value
    return {lang: values / values[: len(BYTE_CLASSES)].sum() for lang, values in found.items()}


def judge(
    documents: DataFrame, references: dict[str, np.ndarray], min_words: int = 50, characters: float = 0.21, words: float = 0.34
) -> DataFrame:
    """Add to documents (text, lang and others) a struct ``verdict`` of ``VERDICT_SCHEMA``.

    ``base_failed``: fewer than 10 words, or over a fifth of the words in repeated runs. Other texts of
    ``min_words`` words or more are dropped if the Jensen-Shannon distance to their language's reference
    is above ``characters`` for kinds of characters or above ``words`` for common words; ``divergence``
    is the larger of the two as a share of its limit. Shorter texts and languages without reference are
    not compared, and ``divergence`` is null. A null text is empty.
    """

    @F.pandas_udf(VERDICT_SCHEMA)
    def verdict(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        rows = []
        for text, lang in zip(texts, langs, strict=True):
            found = WORD.findall(text := text or "")
            values = statistics(text, found)
            failed = len(found) < 10 or 100 * values[-1] > 20 * len(found)
            divergence = None
            if len(found) >= min_words and lang in references:
                own, cut = histogram(text, found, lang), len(BYTE_CLASSES)
                divergence = max(
                    jensen_shannon(own[:cut], references[lang][:cut]) / characters,
                    jensen_shannon(own[cut:], references[lang][cut:]) / words,
                )
            rows.append((*values, divergence, failed, not failed and (divergence is None or divergence <= 1)))
        return pd.DataFrame(rows, columns=[*STATISTICS, "divergence", "base_failed", "kept"])

    return documents.withColumn("verdict", verdict("text", "lang"))


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Which documents to keep for training, with the figures that decide it."""
    documents = read_table(spark, location, "documents").select("doc_id", "text", "lang")
    return judge(documents, language_references(documents)).select("doc_id", "verdict.*")
