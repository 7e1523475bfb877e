"""Secrets in texts: known forms by pattern, and passwords by how many guesses they would take."""

from __future__ import annotations

import functools
import math
import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.sources.tables import read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
#: Runs are as long as they can be, so asking for the full length at once finds the same ones.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: What people write before a credential, also at the end of a longer name, and the whole value after it:
#: up to the closing quote on its line, or without quotes up to a blank, quote or closing mark.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|credentials?|secret(?:[_-]?key)?|(?:auth|access)[_-]?(?:token|key)|api[_-]?key|private[_-]?key|token)"""
    r"""["']?\x20*(?:[:=]|(?P<prose>\x20is\x20))\x20*"""
    r"""(?:"(?P<double>(?:[^"\\\n]|\\.)++)"|'(?P<single>(?:[^'\\\n]|\\.)++)'|["']?(?P<bare>[^\s"'<>,;()]{6,}))""",
    re.IGNORECASE | re.ASCII,
)
#: A word of running text, which a quoted value of several words may hold.
_PROSE_WORD = re.compile(r"(?:(?<=\s)|^)[^\W\d_]+(?:['’-][^\W\d_]+)*[.,:;!?]*(?=\s|$)")

#: Words that passwords are often made of, the most common first.
PASSWORD_WORDS = (
    "password love admin welcome monkey dragon letmein master hello secret sunshine princess football baseball "
    "shadow michael jennifer login test user guest changeme default example your token value none null true false "
    "the and for you with this that from have not are was summer winter spring autumn computer internet freedom "
    "flower orange purple yellow black white green blue red king queen star angel baby money happy lucky tiger"
).split()
#: Rows of keyboard keys; walks go along them either way.
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "qwertzuiop", "azertyuiop", "abcdefghijklmnopqrstuvwxyz")

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


class Span(NamedTuple):
    """Code points ``start`` to ``end``, end exclusive."""

    kind: str
    start: int
    end: int


_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
_PLAIN = str.maketrans("@401357$!", "aaoiestsi")
_RANK = {word: at + 1 for at, word in enumerate(PASSWORD_WORDS)}
_LONGEST_WORD = max(map(len, PASSWORD_WORDS))
_WALKS = [line for row in KEYBOARD_ROWS for line in (row, row[::-1])]


def _brute_force(character: str) -> float:
    """log10 of the characters that an attacker tries in place of this one."""
    return math.log10(10 if character.isdigit() else 26 if character.isalpha() and character.isascii() else 33)


@functools.lru_cache(maxsize=4096)
def guess_cost(value: str, enough: float = math.inf) -> float:
    """log10 of the guesses that find ``value`` if it is put together in the cheapest way.

    Parts can be a known word (its rank, more with capitals or digits for letters), a date, a walk along
    the keyboard, one character over and over, the up to 32 characters before once or more often again, or
    single characters by brute force. ``cost[end]`` is the cheapest way to make the first ``end``
    characters; each further part costs a factor of 2 for the order of parts. Repeats may be of any
    length and other parts up to 64 characters, so work grows with the length. It ends once no way to go
    on can cost less than ``enough``.
    """
    lower = value.lower() if value.isascii() else value  # some letters have a lower case of two characters
    plain = lower.translate(_PLAIN)
    cost = [0.0] + [math.inf] * len(value)
    # For each length, and each of the last ends, the cheapest start from which on the text only repeats that many characters.
    repeats = [[math.inf] * length for length in range(33)]
    same = 0  # where the stretch of the latest character starts
    for end in range(1, len(value) + 1):
        if lower[end - 1] != lower[same]:
            same = end - 1
        cost[end] = cost[end - 1] + _brute_force(value[end - 1])

        def part(start: int, own: float, end: int = end) -> None:
            cost[end] = min(cost[end], cost[start] + own + math.log10(2))

        for start in range(max(0, end - 64), end - 2):
            length, text = end - start, lower[start:end]
            if length <= _LONGEST_WORD and (rank := _RANK.get(text) or _RANK.get(plain[start:end])):
                changed = sum(a != b for a, b in zip(value[start:end], plain[start:end], strict=True))
                part(start, math.log10(rank * 2 ** min(changed, length - changed + 1)))
            if length <= 10 and _DATE.fullmatch(text):
                part(start, math.log10(365 * 100))
            if length <= 26 and any(text in line for line in _WALKS):
                part(start, math.log10(len(_WALKS) * 10 * length))
            if text == text[0] * length:
                part(start, _brute_force(text[0]) + math.log10(length))
        if end - same > 64:
            part(same, _brute_force(lower[same]) + math.log10(end - same))
        for length in range(2, min(32, end // 2) + 1):
            own, at = repeats[length], end % length
            if lower[end - length : end] == lower[end - 2 * length : end - length]:
                own[at] = min(own[at], cost[end - length])
                cost[end] = min(cost[end], own[at] + math.log10(2 * length) + math.log10(2))
            else:
                own[at] = math.inf
        if cost[end] >= enough and min(cost[same], *cost[max(0, end - 63) : end + 1]) >= enough and min(map(min, repeats[2:])) >= enough:
            return cost[end]
    return cost[-1]


def find_secrets(text: str | None, min_guesses: float = 10.0) -> list[Span]:
    """All spans of secrets in a text, by start and then kind.

    ``assign``, ``access`` and ``hex`` are the known forms: a named value of 6 characters or more, an
    access key id, and a hexadecimal string of 24 digits or more. ``guess`` is a value after a word for
    a credential that takes 10 to the power ``min_guesses`` guesses or more; names, sample values and
    plain words take fewer. A null text is empty.
    """
    if not text:
        return []
    spans = [Span("access", *found.span()) for found in ACCESS.finditer(text)] if "AKIA" in text else []
    spans += [Span("hex", *found.span()) for found in HEX.finditer(text)]
    if ":" in text or "=" in text:
        spans += [Span("assign", *found.span()) for found in ASSIGN.finditer(text) if len(found[2]) >= 6]
    for found in CONTEXT.finditer(text):
        kind = found.lastgroup
        value = found[kind]
        if found["prose"] and kind == "bare":
            value = value.rstrip(".:!?")  # the end of the sentence
        # Words of a quoted sentence are no secret, however many they are.
        priced = _PROSE_WORD.sub("", value).strip() if " " in value else value.rstrip(".:!?")
        cost = guess_cost if len(priced) <= 256 else guess_cost.__wrapped__  # long values would fill the cache
        if len(priced) >= 6 and cost(priced, min_guesses) >= min_guesses:
            spans.append(Span("guess", found.start(kind), found.start(kind) + len(value)))
    order = ("assign", "access", "hex", "guess")
    return sorted(spans, key=lambda span: (span.start, order.index(span.kind)))


def redact(text: str, spans: list[Span], mark: str = "[secret]") -> str:
    """``text`` with each stretch that spans cover replaced by ``mark``."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def spans_of(text: str, min_guesses: float = 10.0):
    """A column with the spans of secrets in the column ``text``."""

    @F.pandas_udf(SPANS_SCHEMA)
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(lambda value: [span._asdict() for span in find_secrets(value, min_guesses)])

    return find(text)


def redacted(text: str, min_guesses: float = 10.0):
    """The column ``text`` without its secrets; null stays null."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda value: value and redact(value, find_secrets(value, min_guesses)))

    return clean(text)


def scan_documents(spark: SparkSession, location: str) -> DataFrame:
    """Where every document holds secrets, with counts and a digest of the known forms."""
    found = read_table(spark, location, "documents").select("doc_id", spans_of("text").alias("found"))
    known = F.filter("found", lambda span: span["kind"] != "guess")
    listed = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
