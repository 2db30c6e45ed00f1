"""Dialogues rendered once from the view of every participant.

A dialogue of several speakers gives one training text for each of them: that
speaker's turns become the assistant's, everybody else speaks as a named user,
and only the assistant's turns count for the loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

START, END = "<|im_start|>", "<|im_end|>"


def _unmarked(text: Column) -> Column:
    """Text in which nothing reads as a turn marker: ``<|`` becomes ``< |``."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                        text: str = "text", narrators: Sequence[str] = ("system",),
                        turns_per_part: int = 256) -> DataFrame:
    """One row per conversation, participant and part of the dialogue.

    Columns: ``conversation``, ``assistant`` (the participant whose view it
    is), ``part`` (from 0), ``n_turns`` (the dialogue's turns in this part),
    ``rendered`` and ``mask``, the ``[start, stop)`` character ranges of
    ``rendered`` that the assistant said, end markers included.

    A dialogue of more than ``turns_per_part`` turns is cut into parts of that
    many, so that no row grows without bound. Each later part begins with what
    narrators said before anyone else spoke; apart from that, the parts in order
    are the whole dialogue. Narrators keep their role in every view and get none
    of their own. Turns are ordered by number, then speaker, then text, missing
    ones first. Exactly repeated turns count once, a missing text is an empty
    turn, and turns without a speaker are said by an unnamed user. A
    conversation without participants gives no rows. Other input columns are
    ignored.
    """
    said = turns.select(F.col(conversation).alias("conv"), F.col(turn).alias("turn"),
                        F.col(speaker).alias("speaker"), F.col(text).alias("text")).distinct()
    speakers = said.where(F.col("speaker").isNotNull() & ~F.col("speaker").isin(*narrators)).select(
        F.col("conv").alias("of"), F.col("speaker").alias("assistant")).distinct()

    # Turns are numbered in blocks, which very long dialogues have many of, and blocks by the turns before them.
    said = said.withColumn("block", F.floor(F.col("turn") / turns_per_part))
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = said.groupBy("conv", "block").count().select(
        F.col("conv").alias("of"), F.col("block").alias("at"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    order = Window.partitionBy("conv", "block").orderBy("turn", "speaker", "text")
    place = F.col("before") + F.row_number().over(order) - 1
    parts = (
        said.join(blocks, F.col("conv").eqNullSafe(F.col("of")) & F.col("block").eqNullSafe(F.col("at")))
        .withColumn("part", F.floor(place / turns_per_part)).groupBy("conv", "part")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns"))
        .withColumn("n_turns", F.size("turns"))
    )
    others = F.transform("turns", lambda t: ~F.coalesce(t["speaker"].isin(*narrators), F.lit(False)))
    opening = parts.where("part = 0").select(
        F.col("conv").alias("of"), F.slice("turns", 1, F.array_position(others, True).cast("int") - 1).alias("opening"))
    later = parts.where("part > 0").join(opening, F.col("conv").eqNullSafe(F.col("of")), "left")
    parts = parts.where("part = 0").unionByName(later.withColumn(
        "turns", F.concat(F.coalesce("opening", F.slice("turns", 1, 0)), "turns")).drop("of", "opening"))

    def header(t: Column) -> Column:
        return (
            F.when(t["speaker"] == F.col("assistant"), F.lit(f"{START}assistant\n"))
            .when(t["speaker"].isin(*narrators), F.concat(F.lit(START), t["speaker"], F.lit("\n")))
            .when(t["speaker"].isNull(), F.lit(f"{START}user\n"))
            .otherwise(F.concat(F.lit(f"{START}user name="), _unmarked(t["speaker"]), F.lit("\n")))
        )

    def message(t: Column) -> Column:
        return F.struct(header(t).alias("header"), F.concat(_unmarked(t["text"]), F.lit(END)).alias("body"),
                        F.coalesce(t["speaker"] == F.col("assistant"), F.lit(False)).alias("own"))

    def append_range(ranges: Column, m: Column) -> Column:
        start = F.coalesce(F.try_element_at(ranges, F.lit(-1))["stop"] + 1, F.lit(0)) + F.length(m["header"])
        return F.concat(ranges, F.array(F.struct(
            start.alias("start"), (start + F.length(m["body"])).alias("stop"), m["own"].alias("own"))))

    none = F.array().cast("array<struct<start:int,stop:int,own:boolean>>")
    ranges = F.aggregate("messages", none, append_range)
    return (
        parts.join(speakers, F.col("conv").eqNullSafe(F.col("of")))
        .withColumn("messages", F.transform("turns", message))
        .select(
            F.col("conv").alias(conversation), "assistant", "part", "n_turns",
            F.array_join(F.transform("messages", lambda m: F.concat(m["header"], m["body"], F.lit("\n"))), "")
            .alias("rendered"),
            F.transform(F.filter(ranges, lambda r: r["own"]),
                        lambda r: F.struct(r["start"].alias("start"), r["stop"].alias("stop"))).alias("mask"),
        )
    )
