"""Logged chats as training texts, without the snapshots that a longer log contains.

Chat services often log the conversation so far with every reply, so most logs are the beginning of
another. Each turn gets a hash of all turns up to it; a log whose last hash occurs inside a longer
one adds nothing and is dropped before any text is put together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulark.sources.tables import read_table

PREFIX = ["length", "prefix_a", "prefix_b"]


def rendered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) as texts show them: no nulls, and no ``<|`` that could end a turn."""
    safe = lambda name, default: F.replace(F.coalesce(name, F.lit(default)), F.lit("<|"), F.lit("< |"))
    return conversations.select("conv_id", "turn", safe("role", "unknown").alias("role"), safe("text", "").alias("text"))


def turn_prefixes(conversations: DataFrame) -> DataFrame:
    """(conv_id, length, prefix_a, prefix_b, last): two 64-bit hashes of the first ``length`` turns, for every length.

    Each turn is hashed as it is rendered, together with its place, so a running XOR tells any two orders apart.
    """
    turns = rendered_turns(conversations).select(
        "conv_id", "turn", F.xxhash64(F.lit(1), "role", "text").alias("a"), F.xxhash64(F.lit(2), "text", "role").alias("b")
    ).distinct()
    in_order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = turns.select("*", F.row_number().over(in_order).alias("length"), F.lead("a").over(in_order).isNull().alias("last"))
    rolling = lambda name: F.bit_xor(F.xxhash64("length", name)).over(so_far)
    return numbered.select("conv_id", "turn", "a", "b", "length", "last").select(
        "conv_id", "length", rolling("a").alias("prefix_a"), rolling("b").alias("prefix_b"), "last"
    )


def longest_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_turns, copies) of the conversations that are not the beginning of a longer one.

    Of equal conversations that with the smallest conv_id stays; ``copies`` counts them all.
    """
    prefixes = turn_prefixes(conversations.where("conv_id IS NOT NULL"))
    # Equal conversations and equal beginnings are one row each before they meet, however common they are.
    whole = prefixes.where("last").groupBy(PREFIX).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    inner = prefixes.where("NOT last").select(PREFIX).distinct()
    return whole.join(inner, PREFIX, "left_anti").select("conv_id", F.col("length").alias("n_turns"), "copies")


def render_chats(conversations: DataFrame) -> DataFrame:
    """One text for each conversation (conv_id, turn, role, text) that no longer one begins with.

    ``chat`` has the turns in order, each as ``<|im_start|>role``, its text on the next lines and
    ``<|im_end|>``. A blank is put into ``<|`` within roles and texts, so that they can't end a turn. Rows that
    repeat a turn count once; different ones for the same turn all stay, by role and text. A null text
    is empty, a null role is ``unknown``, and turns without conv_id belong to no conversation. A
    conversation is one text, so its turns meet in one task, and only they do.
    """
    kept = longest_conversations(conversations)
    line = lambda turn: F.concat(F.lit("<|im_start|>"), turn["role"], F.lit("\n"), turn["text"], F.lit("<|im_end|>\n"))
    return (
        rendered_turns(conversations).join(kept, "conv_id")
        .groupBy("conv_id", "n_turns", "copies")
        .agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
        .select("conv_id", "n_turns", "copies", F.array_join(F.transform("turns", line), "").alias("chat"))
    )


def chat_texts(spark: SparkSession, location: str) -> DataFrame:
    """All logged conversations, each once and at its longest, ready for training."""
    return render_chats(read_table(spark, location, "conversations"))
