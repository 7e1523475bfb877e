"""Fingerprints of documents from what follows their common words.

Common words lie all over running text but hardly in menus, lists and notices around it. So the
chain of content words after each of them marks the text itself, and documents are as alike as
their sets of such chains. All of it is made of Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common words of English, German, French and Spanish that chains start from.
ANCHORS = (
    "a an and are as at be but by for from had has have he his in is it not of on or that the this to was were which with you "
    "als auch auf aus das dem den der des die ein eine er es für im ist mit nicht sich sie und von zu "
    "au avec ce dans de du elle en est et il la le les ne par pas plus pour que qui se sur un une "
    "como con del el esta las lo los más no para pero por si su y"
).split()


def with_signatures(documents: DataFrame, text: str = "text", signatures: str = "signatures") -> DataFrame:
    """Add the sorted set of 64-bit hashes of the chains in the column ``text``.

    A chain is a common word and the two content words after it, other common words left aside. Words
    are letters and digits in lower case. A text without common words has a chain at each word; one
    without words, or null, has an empty set. Equal texts have equal sets.
    """
    common = lambda word: word.isin(ANCHORS)
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")), " ")
    first, second, third = "signature_words", "signature_content", "signature_chains"
    return (
        documents.withColumn(first, words)
        .withColumn(
            second,
            F.filter(
                F.zip_with(first, F.concat(F.array(F.lit("")), first), lambda word, before: F.struct(word.alias("word"), before.alias("before"))),
                lambda at: ~common(at["word"]) & (at["word"] != ""),
            ),
        )
        .withColumn(
            third,
            F.zip_with(
                second,
                F.slice(second, F.lit(2), F.greatest(F.size(second), F.lit(1))),
                lambda at, after: F.struct(
                    common(at["before"]).alias("anchored"), F.xxhash64(at["before"], at["word"], after["word"]).alias("hash")
                ),
            ),
        )
        .withColumn(third, F.when(F.exists(third, lambda at: at["anchored"]), F.filter(third, lambda at: at["anchored"])).otherwise(F.col(third)))
        .withColumn(signatures, F.array_sort(F.array_distinct(F.transform(third, lambda at: at["hash"]))))
        .drop(first, second, third)
    )


def fingerprint(signatures: str) -> Column:
    """A set of signatures as text: 16 hexadecimal digits for each, a blank between them."""
    return F.array_join(F.transform(signatures, lambda value: F.lower(F.lpad(F.hex(value), 16, "0"))), " ")


def length_partition(signatures: str, at_least: float) -> Column:
    """A number for the set's length; sets more than one apart can't have a likeness of ``at_least``."""
    return F.floor(F.ln(F.greatest(F.size(signatures), F.lit(1))) / -math.log(at_least))


def likeness(left: str, right: str, at_least: float = 0.1) -> Column:
    """The Jaccard similarity of two sets of signatures, or 0 where their lengths rule out ``at_least``.

    Two empty sets are alike. Sets are first compared by their length partitions and by the bound that
    the shorter one sets, so that most pairs of unlike documents never have their contents compared.
    """
    shorter, longer = F.least(F.size(left), F.size(right)), F.greatest(F.size(left), F.size(right))
    apart = F.abs(length_partition(left, at_least) - length_partition(right, at_least)) > 1
    shared = F.size(F.array_intersect(left, right))
    return (
        F.when(longer == 0, 1.0)
        .when(apart | (shorter < at_least * longer), 0.0)
        .otherwise(shared / (shorter + longer - shared))
    )
