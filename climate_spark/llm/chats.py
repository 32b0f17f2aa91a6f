"""Rendering logged conversations, each once and whole.

Chat services log a conversation anew at every turn, so that the log holds its
beginnings as conversations of their own. Every conversation's turns get a
rolling hash of all turns so far. One whose last hash occurs inside another is
a beginning of that one and goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from climate_spark.llm.store import read_table
from climate_spark.session import job

TURN = ("<|im_start|>", "\n", "<|im_end|>\n")


def format_chats(turns: DataFrame, marks: tuple[str, str, str] = TURN) -> DataFrame:
    """One row per conversation that no other one continues: ``conv_id``,
    ``n_turns`` and its ``text``.

    Columns ``conv_id``, ``turn``, ``role`` and ``text`` are read. Of equal
    conversations the one with the smallest id stays. Repeated rows count
    once, and turns with equal numbers follow in order of role and text. A null
    role is rendered as ``unknown``, a null text as an empty one. Marks inside
    a text are broken up by a space, so that no text can forge a turn. Rows
    with a null id belong to no conversation and are left out.
    """
    role = F.coalesce(F.col("role"), F.lit("unknown"))
    body = F.coalesce(F.col("text"), F.lit(""))
    turns = turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), body.alias("text"))

    # Two 64-bit hashes of a turn with its position; their running exclusive-or
    # stands for all turns so far. Only hashes are shuffled here, no texts.
    hashed = turns.select("conv_id", "turn", F.xxhash64("role").alias("r"), F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b")).distinct()
    ordered = W.partitionBy("conv_id").orderBy("turn", "r", "a", "b")
    so_far = ordered.rowsBetween(W.unboundedPreceding, W.currentRow)
    rolling = hashed.withColumn("at", F.row_number().over(ordered)).select(
        "conv_id", "at",
        F.bit_xor(F.xxhash64("at", "r", "a")).over(so_far).alias("x"),
        F.bit_xor(F.xxhash64("b", "r", "at")).over(so_far).alias("y"),
        F.lead("at").over(ordered).isNull().alias("last"),
    )
    whole = rolling.where("last").groupBy("at", "x", "y").agg(F.min("conv_id").alias("conv_id"))
    beginnings = rolling.where("not last").select("at", "x", "y").distinct()
    longest = whole.join(beginnings, ["at", "x", "y"], "left_anti").select("conv_id")

    opening, after_role, closing = marks
    safe = lambda c: F.replace(F.replace(c, F.lit(opening), F.lit(opening[0] + " " + opening[1:])), F.lit(closing.strip()), F.lit(closing[0] + " " + closing.strip()[1:]))
    in_order = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    rendered = F.transform(in_order, lambda t: F.concat(F.lit(opening), safe(t["role"]), F.lit(after_role), safe(t["text"]), F.lit(closing)))
    return turns.join(longest, "conv_id", "left_semi").groupBy("conv_id").agg(F.size(in_order).alias("n_turns"), F.array_join(rendered, "").alias("text"))


@job
def format_logged_chats(spark: SparkSession, tables: str) -> DataFrame:
    """Render every logged conversation that isn't the beginning of another."""
    return format_chats(read_table(spark, tables, "conversations"))
