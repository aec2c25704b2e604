"""Logged conversations as training text, without the snapshots that longer ones repeat.

Chat logs often hold a conversation once after each turn. Every turn gets a
rolling hash of all turns up to it, so that a conversation is the beginning of a
longer one exactly when its last hash occurs within the longer one. Anti-joins
drop those before anything is rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gridscout.scratch import Scratch

BLOCK_TURNS = 512  # turns of one conversation that one task puts in order


def _before(blocks: DataFrame, column: str, total) -> DataFrame:
    """``column`` combined over the earlier blocks of each conversation."""
    earlier = W.partitionBy("conv").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    return blocks.withColumn(column, F.coalesce(total(column).over(earlier), F.lit(0).cast("long")))


def rolling_turns(turns: DataFrame) -> DataFrame:
    """Adds place (from 1) and the rolling hashes h1 and h2 to turns of (conv, turn, role, text).

    Order and hashes come from blocks of turns and then from their totals, so
    that no task has to hold a whole conversation.
    """
    turns = turns.withColumn("block", F.floor(F.coalesce("turn", F.lit(-1)) / BLOCK_TURNS))
    key = ["conv", "block"]
    sizes = _before(turns.groupBy(*key).agg(F.count("*").alias("ahead")), "ahead", F.sum)
    order = W.partitionBy(*key).orderBy("turn", "role", "text")
    turns = turns.withColumn("row", F.row_number().over(order)).join(sizes, key)
    turns = turns.withColumn("place", F.col("row") + F.col("ahead")).drop("row", "ahead")
    for k, h in enumerate(("h1", "h2")):
        turns = turns.withColumn(h, F.xxhash64("role", "text", "place", F.lit(k)))
    totals = turns.groupBy(*key).agg(F.bit_xor("h1").alias("b1"), F.bit_xor("h2").alias("b2"))
    totals = _before(_before(totals, "b1", F.bit_xor), "b2", F.bit_xor)
    running = W.partitionBy(*key).orderBy("place").rowsBetween(W.unboundedPreceding, 0)
    return turns.join(totals, key).select(
        "conv", "turn", "role", "text", "place", F.bit_xor("h1").over(running).bitwiseXOR(F.col("b1")).alias("h1"),
        F.bit_xor("h2").over(running).bitwiseXOR(F.col("b2")).alias("h2"))


def format_conversations(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text", part_turns: int = 64) -> DataFrame:
    """(conv_col, part, n_turns, text): the maximal conversations in chat markup.

    A conversation is left out when another one starts with all of its turns; of
    equal ones the least id stays. Each row renders up to ``part_turns`` turns as
    ``<|role|>`` line, text and ``<|end|>`` line; the parts of a conversation,
    joined in order of ``part``, are its whole text. Markup inside roles and texts
    is broken up by a blank, and so are line ends in roles.

    A null text is an empty turn, a null role is ``unknown``, a turn without a
    number comes first, and of turns with the same number the order is by role
    and text. Exactly repeated rows count once; rows without an id are left out.
    """
    scratch = Scratch(conversations.sparkSession, "conversations")
    turns = (conversations.filter(F.col(conv_col).isNotNull())
             .select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                     F.coalesce(role_col, F.lit("unknown")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
             .distinct())
    turns = scratch.keep(rolling_turns(turns))
    lengths = turns.groupBy("conv").agg(F.max("place").alias("n"))
    prefix = ["place", "h1", "h2"]
    marked = scratch.keep(turns.select("conv", *prefix).join(lengths, "conv"))
    # one row for each distinct beginning that goes on, however many conversations share it
    beginnings = marked.filter("place < n").select(*prefix).distinct()
    whole = marked.filter("place = n").groupBy(*prefix).agg(F.min("conv").alias("conv"))
    maximal = scratch.keep(whole.join(beginnings, prefix, "left_anti").select("conv"))
    plain = lambda column: F.replace(F.replace(column, F.lit("<|"), F.lit("< |")), F.lit("|>"), F.lit("| >"))
    shown = F.concat(F.lit("<|"), F.regexp_replace(plain("role"), r"[\r\n]+", " "), F.lit("|>\n"),
                     F.replace("text", F.lit("<|"), F.lit("< |")), F.lit("\n<|end|>\n"))
    parts = (turns.join(maximal, "conv", "left_semi")
             .groupBy("conv", F.floor((F.col("place") - 1) / part_turns).cast("int").alias("part"))
             .agg(F.count("*").alias("n_turns"), F.sort_array(F.collect_list(F.struct("place", shown.alias("s")))).alias("all")))
    return parts.select(F.col("conv").alias(conv_col), "part", "n_turns", F.array_join("all.s", "").alias("text"))
