"""Chat formatting: every dialogue once from each participant's point of view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOS, EOS = "<|start|>", "<|end|>\n"


def _plain(text: Column) -> Column:
    """A text that can't hold marks: ``<|`` gets a space between its characters."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                        text: str = "text", narrator: str = "system", part_turns: int = 256) -> DataFrame:
    """One row per conversation, part and participant, with that participant as the assistant.

    Columns: the conversation, ``part``, ``perspective`` (the participant), ``n_turns``,
    ``text`` and ``masks``.  The text holds every turn in order as
    ``<|start|>role name=speaker\\n...<|end|>``: the participant's turns as ``assistant``, those
    of others as ``user`` with their names, those of ``narrator`` as ``system``.  ``masks`` are
    the character ranges ``(start, end)`` to train on: what the participant says, with the end
    mark.  Ranges count from 0, without their end.  Where a text or name has ``<|`` itself, a space
    parts it, and names are written on one line, so that nothing said can pass for another turn.

    Turns ``256 k`` to ``256 k + 255`` form part ``k``, so that no conversation has to fit into
    one row; a participant gets every part, even those without own turns.  A null text is
    empty, a null speaker is called ``unknown``, and rows without a turn number follow in part 0.
    Equal turn numbers are ordered by speaker and text, and repeated rows stay.  A conversation
    with nobody but the narrator has no participant and returns no row.
    """
    rows = turns.select(F.col(conversation).alias("conv"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(F.col(speaker).cast("string"), F.lit("unknown")).alias("speaker"),
                        F.coalesce(F.col(text), F.lit("")).alias("said"))
    rows = rows.withColumn("part", F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)))
    parts = rows.groupBy("conv", "part").agg(F.sort_array(F.collect_list(F.struct(
        F.col("turn").isNull().alias("last"), "turn", "speaker", "said"))).alias("said"))
    people = rows.filter(F.col("speaker") != narrator).select("conv", "speaker").distinct()

    own = lambda t: t["speaker"] == F.col("perspective")
    head = lambda t: F.concat(F.lit(BOS), F.when(t["speaker"] == narrator, F.lit("system"))
                              .when(own(t), F.lit("assistant"))
                              .otherwise(F.concat(F.lit("user name="), F.regexp_replace(_plain(t["speaker"]), r"\s+", " "))),
                              F.lit("\n"))
    shown = F.transform("said", lambda t: F.struct(head(t).alias("head"), F.concat(_plain(t["said"]), F.lit(EOS)).alias("body"),
                                                   own(t).alias("own")))
    # Running character position over the turns, keeping the ranges of the participant.
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("masks"))

    def step(seen, t):
        begin = seen["at"] + F.char_length(t["head"])
        end = begin + F.char_length(t["body"])
        span = F.struct(begin.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(t["own"], F.concat(seen["masks"], F.array(span)))
                        .otherwise(seen["masks"]).alias("masks"))

    joined = parts.join(people.withColumnRenamed("speaker", "perspective"), parts["conv"].eqNullSafe(people["conv"]))
    return (joined.select(parts["conv"].alias(conversation), "part", "perspective", F.size("said").alias("n_turns"),
                          shown.alias("shown"))
            .select(conversation, "part", "perspective", "n_turns",
                    F.array_join(F.transform("shown", lambda t: F.concat(t["head"], t["body"])), "").alias("text"),
                    F.aggregate("shown", start, step)["masks"].alias("masks")))
