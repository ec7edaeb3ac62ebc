"""Conversations of several speakers as training texts, once from each speaker's side.

For every speaker the dialogue is rendered with that speaker as the assistant and all others
as named users; the mask marks what the speaker said, so that a model learns only that.
System messages keep their role. Everything runs in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turns with numbers in one stretch of this length are rendered as one text, so that a very
#: long conversation becomes many rows and never one.
TURNS_PER_PART = 64
SYSTEM = "system"
#: Turns of the part before that open each later part, after the system's opening message.
CONTEXT_TURNS = 8
#: Parts that rows without a turn number are spread over.
UNNUMBERED_PARTS = 1024
END = "<|im_end|>\n"


def _plain(text: Column) -> Column:
    """Text in which no control mark can stand: a blank parts the signs that begin one."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(?=\|)", "< ")


def _head(speaker: Column, assistant: Column) -> Column:
    name = F.regexp_replace(_plain(F.coalesce(speaker, F.lit("unknown"))), r"\s+", " ")
    role = (
        F.when(speaker == assistant, F.lit("assistant"))
        .when(speaker == SYSTEM, F.lit(SYSTEM))
        .otherwise(F.concat(F.lit("user name="), name))
    )
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"))


def _rendered(turns: Column, assistant: Column) -> Column:
    """The text of the turns, and the stretches of it that the assistant said."""
    empty = F.lit(None).cast("array<struct<begin:int,past:int>>")
    start = F.struct(
        F.lit("").alias("text"), F.coalesce(empty, F.array()).alias("mask"), F.lit(0).alias("size")
    )

    def add(acc: Column, turn: Column) -> Column:
        head = _head(turn["speaker"], assistant)
        said = _plain(turn["text"])
        begin = acc["size"] + F.char_length(head)
        past = begin + F.char_length(said)
        span = F.struct(begin.alias("begin"), past.alias("past"))
        return F.struct(
            F.concat(acc["text"], head, said, F.lit(END)).alias("text"),
            F.when((turn["speaker"] == assistant) & turn["own"], F.array_append(acc["mask"], span))
            .otherwise(acc["mask"])
            .alias("mask"),
            (past + len(END)).alias("size"),
        )

    return F.aggregate(turns, start, add)


def speaker_perspectives(
    conversations: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Renders each conversation once per speaker.

    Returns ``conversation``, ``assistant`` (whose side it is), ``part`` (from 0; rows
    without a turn number come in negative parts), ``n_turns``, ``text`` and ``mask`` (begin
    and end of each stretch to learn, in characters). Turns go by number, those with the same
    number by speaker and text; repeated rows count once. A null speaker is an unknown user,
    a null text is empty, and a conversation in which only the system speaks gives no row.
    Rows without a conversation belong to one conversation with a null id. Further input
    columns are not used.

    A long conversation comes in parts. Each later part opens with the first system message and
    the last turns before it, which are neither counted in ``n_turns`` nor learned again. Signs
    that would make a control mark in a text or a name are parted by a blank.
    """
    turn = F.col(turn_col)
    unnumbered = -1 - F.pmod(F.xxhash64(speaker_col, text_col), F.lit(UNNUMBERED_PARTS))
    part = F.coalesce(F.floor(turn / turns_per_part), unnumbered).cast("long")
    said = F.struct(
        turn.alias("turn"),
        F.col(speaker_col).alias("speaker"),
        F.col(text_col).alias("text"),
        F.lit(True).alias("own"),
    )
    rows = conversations.select(
        F.col(conversation_col).alias("conversation"), part.alias("part"), said.alias("said")
    )
    speakers = (
        rows.select("conversation", F.col("said.speaker").alias("assistant"))
        .where(F.col("assistant") != SYSTEM)
        .distinct()
        .withColumnRenamed("conversation", "of")
    )
    context = F.col("said").withField("own", F.lit(False)).alias("said")
    late = F.pmod(F.col("said.turn"), F.lit(turns_per_part)) >= turns_per_part - CONTEXT_TURNS
    before = rows.where((F.col("part") >= 0) & late).select("conversation", F.col("part") + 1, context)
    opening = (
        rows.where((F.col("said.speaker") == SYSTEM) & (F.col("part") >= 0))
        .groupBy(F.col("conversation").alias("of"))
        .agg(F.min("said").alias("said"))
    )
    later = rows.where("part > 0").select("conversation", "part").distinct()
    openings = later.join(opening, F.col("conversation").eqNullSafe(F.col("of")))
    first = openings.where(F.floor(F.col("said.turn") / turns_per_part) < F.col("part"))
    parts = (
        rows.union(before)
        .union(first.select("conversation", "part", context))
        .groupBy("conversation", "part")
        .agg(F.sort_array(F.collect_set("said")).alias("turns"))
        .where(F.exists("turns", lambda turn: turn["own"]))
    )
    each = parts.join(speakers, F.col("conversation").eqNullSafe(F.col("of")))
    return each.withColumn("made", _rendered(F.col("turns"), F.col("assistant"))).select(
        "conversation",
        "assistant",
        "part",
        F.size(F.filter("turns", lambda turn: turn["own"])).alias("n_turns"),
        F.col("made.text").alias("text"),
        F.col("made.mask").alias("mask"),
    )
