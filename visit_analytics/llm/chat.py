"""Chat formatting with collapse of cumulative snapshots.

Chat logs often store a conversation again after every turn, so one
conversation appears as many prefixes of itself. Each conversation gets a
rolling hash per turn (the hash of all turns so far); one whose last hash equals
an inner hash of a longer conversation is a snapshot of it and is dropped by an
anti join. Of conversations that are equal turn by turn the smallest id stays.
The conversations that remain are rendered into one training text each.

Defined results for odd input: exact repeats of a (conversation, turn, role,
text) row count once; several texts for one turn follow each other in order of
role and text; a null turn number sorts first; a null role or text differs from
an empty one in the comparison and is rendered as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, sorted ``turns``, rolling ``prefixes``."""
    turn = F.struct(F.col("turn"), F.col("role"), F.col("text"))
    conversations = (
        turns.select("conv_id", turn.alias("t")).distinct()
        .groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    )

    def extend(so_far: Column, t: Column) -> Column:
        # As JSON, a null differs from an empty text and fields cannot run into each other.
        own = F.to_json(F.struct(t["role"], t["text"]), {"ignoreNullFields": "false"})
        before = F.coalesce(F.element_at(so_far, -1), F.lit(""))
        return F.concat(so_far, F.array(F.md5(F.concat(before, own))))

    # The seed holds the hash of no turns; it is cut off at the end.
    seed = F.array(F.lit(""))
    prefixes = F.aggregate("turns", seed, extend, lambda a: F.slice(a, 2, F.greatest(F.size(a) - 1, F.lit(0))))
    return conversations.withColumn("prefixes", prefixes)


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that are no prefix of another: ``conv_id``, ``turns``, ``n_snapshots``.

    ``n_snapshots`` counts the logged conversations equal to this one, itself included.
    """
    hashed = with_prefix_hashes(turns)
    whole = hashed.withColumn("whole", F.element_at("prefixes", -1))
    inner = whole.select(
        F.explode(F.slice("prefixes", 1, F.size("prefixes") - 1)).alias("whole")
    ).distinct()
    first = whole.groupBy("whole").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_snapshots"))
    keep = first.join(inner, "whole", "left_anti").select("conv_id", "n_snapshots")
    return hashed.select("conv_id", "turns").join(keep, "conv_id")


def render(turns: Column) -> Column:
    """A conversation as text: each turn between markers, its role on the first line."""
    parts = F.transform(
        turns,
        lambda t: F.concat(
            F.lit(TURN_START), F.coalesce(t["role"], F.lit("")), F.lit("\n"),
            F.coalesce(t["text"], F.lit("")), F.lit(TURN_END),
        ),
    )
    return F.array_join(parts, "")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns``, ``n_snapshots`` and the rendered ``text`` of every maximal conversation."""
    return maximal_conversations(turns).select(
        "conv_id", F.size("turns").alias("n_turns"), "n_snapshots", render(F.col("turns")).alias("text")
    )
