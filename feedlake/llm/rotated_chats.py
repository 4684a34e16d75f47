"""Dialogues seen from every participant, as training samples with loss masks.

For each speaker of a conversation the whole dialogue is rendered once with that speaker as the
assistant and everyone else as named users. The mask marks the assistant's words, so one dialogue
between many people teaches a model to speak for each of them. Everything is Column expressions,
joins and aggregates.

A conversation of up to ``TURNS_PER_PART`` turn numbers is one sample. A longer one is rendered in parts,
so that no task ever holds an endless one. Each further part begins with the last ``CONTEXT_TURNS`` turn
numbers of the part before, which its mask leaves out: every turn is learnt once, and with what led to it.

Defined results for odd input: a row that repeats in full counts once; turns with equal numbers
are ordered by speaker and text; a null text is empty; a null speaker is called ``unknown``; rows
without a conversation or turn number become parts of their own, after the numbered ones; a
conversation in which only the system speaks has one sample without an assistant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.tables import read_table

TURNS_PER_PART = 1024
CONTEXT_TURNS = 128
SYSTEM = "system"
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _header(speaker: Column, perspective: Column) -> Column:
    """The line before a turn: its role seen from ``perspective``, and the name of a user."""
    return F.concat(F.lit(OPEN), F.when(speaker == SYSTEM, F.lit("system"))
                    .when(speaker == perspective, F.lit("assistant"))
                    .otherwise(F.concat(F.lit("user name="), speaker)), F.lit("\n"))


def _masks(turns: Column, perspective: Column) -> Column:
    """[start, end) character spans of the assistant's turns in the rendered text."""
    start = F.struct(F.lit(0).cast("long").alias("at"),
                     F.array().cast("array<struct<start:long,end:long>>").alias("spans"))

    def step(done: Column, turn: Column) -> Column:
        begin = done["at"] + F.length(_header(turn["speaker"], perspective))
        end = begin + F.length(turn["text"]) + len(CLOSE)
        own = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"),
                        F.when(turn["speaker"].eqNullSafe(perspective) & ~turn["context"], F.concat(done["spans"], own))
                        .otherwise(done["spans"]).alias("spans"))

    return F.aggregate(turns, start, step, lambda done: done["spans"])


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                        speaker: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation part and participant: the rendered text and its loss mask.

    The end mark of a turn belongs to the mask, as the model has to learn to stop.
    """
    rows = turns.select(
        F.col(conversation).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(speaker), F.lit("unknown")).alias("speaker"),
        F.coalesce(F.col(text), F.lit("")).alias("text")).distinct()
    # Rows that have no place in a dialogue are spread by their text.
    loose = F.col("turn").isNull() | F.col("conv_id").isNull()
    rows = rows.withColumn("part", F.when(~loose, F.floor(F.col("turn") / TURNS_PER_PART))) \
        .withColumn("loose", F.when(loose, F.xxhash64("speaker", "text")))
    led = F.col("turn") % TURNS_PER_PART >= TURNS_PER_PART - CONTEXT_TURNS
    placed = rows.select("conv_id", "loose", "turn", "speaker", "text", F.explode(
        F.when(led & ~loose, F.array(F.struct("part", F.lit(False).alias("context")),
                                     F.struct((F.col("part") + 1).alias("part"), F.lit(True).alias("context"))))
        .otherwise(F.array(F.struct("part", F.lit(False).alias("context"))))).alias("at"))
    # A part that would hold nothing but turns of the one before is none.
    parts = placed.groupBy("conv_id", "at.part", "loose").agg(
        F.sort_array(F.collect_list(F.struct("turn", "speaker", "text", "at.context"))).alias("turns")) \
        .where(F.exists("turns", lambda t: ~t["context"]))
    # A null conversation is no conversation: each of its rows has only its own speaker.
    key = F.coalesce(F.col("conv_id").cast("string"), F.concat(F.lit("loose "), F.col("loose")))
    people = (rows.withColumn("key", key).where(F.col("speaker") != SYSTEM)
              .select("key", F.col("speaker").alias("perspective")).distinct())
    seen = parts.withColumn("key", key).join(people, "key", "left")
    rendered = F.array_join(F.transform("turns", lambda t: F.concat(
        _header(t["speaker"], F.coalesce("perspective", F.lit(""))), t["text"], F.lit(CLOSE))), "")
    return seen.select("conv_id", "part", "perspective", F.size("turns").alias("n_turns"),
                       rendered.alias("text"), _masks(F.col("turns"), F.col("perspective")).alias("mask"))


def conversation_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Every dialogue of ``conversations`` from every participant's perspective."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))
