"""Chat training samples from every participant's point of view.

A conversation between several speakers becomes one sample per speaker: that
speaker's turns are the assistant's, everybody else's are those of named
users, and the mask marks the assistant's words as the ones to learn. System
turns instruct every sample and are nobody's point of view.

Long conversations are rendered in parts of consecutive turns, so that a
conversation of any length is spread over many rows and tasks. Joining the
parts of one sample in order gives the whole dialogue, and the masks count
through it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURNS_PER_PART = 512
"""Turn numbers covered by one part."""

UNNAMED = "unknown"
"""The speaker of turns that name none."""


END = "<|im_end|>\n"
"""What closes a turn."""


def _head(speaker: Column, mine: Column) -> Column:
    """The header of a turn: the assistant's when the sample is from its speaker's view."""
    return (
        F.when(speaker == "system", F.lit("<|im_start|>system\n"))
        .when(mine, F.lit("<|im_start|>assistant\n"))
        .otherwise(F.concat(F.lit("<|im_start|>user name="), speaker, F.lit("\n")))
    )


def _rendered(turn: Column, speaker: Column) -> Column:
    """One turn as text in three pieces: header, words, end mark."""
    mine = turn["speaker"] == speaker
    return F.struct(_head(turn["speaker"], mine).alias("head"), turn["text"].alias("words"), F.lit(END).alias("end"), mine.alias("mine"))


def _views(parts: DataFrame) -> DataFrame:
    """Every participant with every part of the conversation, and the characters of their sample before it.

    Works on lengths alone: those of a part as others see it, less what the
    assistant's shorter headers save in the participant's own turns.
    """
    lengths = F.transform("turns", lambda t: F.struct(t["speaker"].alias("speaker"), F.length(t["text"]).alias("words")))
    seen = F.length(_head(F.col("speaker"), F.lit(False))) + F.col("words") + len(END)
    said = parts.select("conv", "part", F.explode(lengths).alias("t")).select("conv", "part", "t.*")
    said = said.groupBy("conv", "part", "speaker").agg(F.count("*").alias("own"), F.sum(seen).alias("chars"))
    speakers = said.where("speaker <> 'system'").select("conv", "speaker").distinct()
    saved = F.length(_head(F.col("speaker"), F.lit(False))) - F.length(_head(F.col("speaker"), F.lit(True)))
    earlier = Window.partitionBy("conv", "speaker").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return (
        said.groupBy("conv", "part")
        .agg(F.sum("chars").alias("chars"))
        .join(speakers, "conv")
        .join(said.select("conv", "part", "speaker", "own"), ["conv", "part", "speaker"], "left")
        .withColumn("length", F.col("chars") - F.coalesce("own", F.lit(0)) * saved)
        .select("conv", "part", "speaker", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("begins"))
    )


def _spans(pieces: Column, begins: Column) -> Column:
    """Start and end, in characters of the whole sample, of what the speaker says, end mark included."""
    walked = F.aggregate(
        pieces,
        F.struct(begins.cast("long").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans")),
        lambda acc, p: F.struct(
            (acc["at"] + F.length(p["head"]) + F.length(p["words"]) + F.length(p["end"])).alias("at"),
            F.when(
                p["mine"],
                F.concat(
                    acc["spans"],
                    F.array(
                        F.struct(
                            (acc["at"] + F.length(p["head"])).alias("start"),
                            (acc["at"] + F.length(p["head"]) + F.length(p["words"]) + F.length(F.lit("<|im_end|>"))).alias("end"),
                        )
                    ),
                ),
            )
            .otherwise(acc["spans"])
            .alias("spans"),
        ),
    )
    return walked["spans"]


def rotate_perspectives(
    conversations: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """One row per conversation, participant and part.

    Columns: the conversation's key, ``speaker`` (whose view it is), ``part``,
    ``n_turns``, ``rendered`` (the text), ``begins`` (characters in the parts
    before) and ``mask`` (spans to learn, as character offsets in the whole
    sample, all parts joined). Other columns of the input are ignored.

    Exact repeats of a row count once. Turns without a number come first, in
    part -1; turns that share a number are ordered by speaker and text. A null
    text is an empty turn, a null or blank speaker is "unknown", and white
    space and angle brackets in a speaker's name become underscores so that a
    name cannot imitate a turn's header. Control marks inside a text are
    broken up with a space. Null conversation keys form one conversation. A
    conversation with system turns alone gives no row.
    """
    name = F.regexp_replace(F.trim(F.col(f"`{speaker}`").cast("string")), r"[\s<>|]+", "_")
    turns = conversations.select(
        # Inside a struct, a null key equals another null key, so that joins and groups share one partitioning.
        F.struct(F.col(f"`{conversation}`").alias("key")).alias("conv"),
        F.col(f"`{turn}`").cast("long").alias("turn"),
        F.when(F.length(name) > 0, name).otherwise(F.lit(UNNAMED)).alias("speaker"),
        F.regexp_replace(F.coalesce(F.col(f"`{text}`"), F.lit("")), r"<\|(im_start|im_end)\|>", r"< |$1|>").alias("text"),
    ).withColumn("part", F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(-1)))
    parts = turns.groupBy("conv", "part").agg(F.sort_array(F.collect_set(F.struct("turn", "speaker", "text"))).alias("turns"))
    pieces = parts.join(_views(parts), ["conv", "part"]).withColumn(
        "pieces", F.transform("turns", lambda t: _rendered(t, F.col("speaker")))
    )
    return pieces.select(
        F.col("conv.key").alias(conversation),
        "speaker",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["words"], p["end"])), "").alias("rendered"),
        "begins",
        _spans(F.col("pieces"), F.col("begins")).alias("mask"),
    )
