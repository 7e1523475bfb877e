"""Income label coding: text <-> boolean, where true means the low-income class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulark.functions.text import strip_unicode_space
from tabulark.schema import HIGH_INCOME, LOW_INCOME

# Spellings that a stored boolean label can take once turned into text.
TRUE_SPELLINGS = ["True", "true", "1", "1.0"]
FALSE_SPELLINGS = ["False", "false", "0", "0.0"]


def encode_label(text: Column, true_label: str = LOW_INCOME, false_label: str = HIGH_INCOME) -> Column:
    """Exact match only: ``true_label`` -> true, ``false_label`` -> false, anything else -> null."""
    return F.when(text == F.lit(true_label), F.lit(True)).when(text == F.lit(false_label), F.lit(False))


def decode_label(flag: Column, true_label: str = LOW_INCOME, false_label: str = HIGH_INCOME) -> Column:
    """Boolean income back to display text; null stays null."""
    return F.when(flag, F.lit(true_label)).when(~flag, F.lit(false_label))


def normalize_label(value: Column, true_label: str = LOW_INCOME, false_label: str = HIGH_INCOME) -> Column:
    """Display text for a label stored as boolean, number or text.

    The value is cast to text and stripped; boolean and 0/1 spellings map to the two classes
    and any other text passes through unchanged.
    """
    text = strip_unicode_space(value.cast("string"))
    return (
        F.when(text.isin(TRUE_SPELLINGS), F.lit(true_label))
        .when(text.isin(FALSE_SPELLINGS), F.lit(false_label))
        .otherwise(text)
    )


def is_known_label(text: Column) -> Column:
    return text.isin(LOW_INCOME, HIGH_INCOME)
