"""Training examples from pairs of preferred and rejected conversations.

The turns that both conversations of a pair begin with are the prompt. It is
rendered once; what follows becomes two completions of the same prompt, each
with a mask that marks the characters to learn from: the assistant's words, not
the other roles' turns nor the template's markers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TURN = "array<struct<role:string,text:string>>"


def _opening(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("user")), F.lit("|>\n"))


CLOSING = "<|end|>\n"


def _body(turn: Column) -> Column:
    return F.coalesce(turn["text"], F.lit(""))


def render(turns: Column) -> Column:
    """Turns as one text: a role marker, the turn's text and an end marker each."""
    return F.array_join(
        F.transform(turns, lambda t: F.concat(_opening(t), _body(t), F.lit(CLOSING))), ""
    )


def learnt_spans(turns: Column) -> Column:
    """[start, end) character spans of ``render(turns)`` to learn from.

    These are the assistant's texts with their end marker, so that a model
    also learns where to stop.
    """
    spans = F.aggregate(
        turns,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda acc, t: F.struct(
            (
                acc["at"] + F.length(_opening(t)) + F.length(_body(t)) + F.lit(len(CLOSING))
            ).alias("at"),
            F.when(
                t["role"] == "assistant",
                F.concat(
                    acc["spans"],
                    F.array(
                        F.struct(
                            (acc["at"] + F.length(_opening(t))).alias("start"),
                            (
                                acc["at"] + F.length(_opening(t)) + F.length(_body(t)) + F.lit(len(CLOSING))
                            ).alias("end"),
                        )
                    ),
                ),
            )
            .otherwise(acc["spans"])
            .alias("spans"),
        ),
    )
    return spans["spans"]


def common_turns(chosen: Column, rejected: Column) -> Column:
    """How many turns both conversations begin with (role and text equal, null equals null)."""
    pairs = F.arrays_zip(chosen.alias("c"), rejected.alias("r"))
    n = F.least(F.size(chosen), F.size(rejected))
    differs = F.transform(
        F.slice(pairs, F.lit(1), n),
        lambda p: ~(p["c"]["role"].eqNullSafe(p["r"]["role"]) & p["c"]["text"].eqNullSafe(p["r"]["text"])),
    )
    first = F.array_position(differs, True)
    return F.when(first > 0, first - 1).otherwise(n).cast("int")


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Prompt and masked completions for each pair of turn lists.

    ``chosen`` and ``rejected`` hold arrays of (role, text). Keeps the other
    columns and replaces the two, adding prompt_turns, prompt, chosen_text,
    rejected_text, chosen_spans and rejected_spans. A missing conversation
    counts as one without turns; if one conversation is the beginning of the
    other, or both are equal, its completion is empty.
    """
    empty = F.array().cast(TURN)
    rows = pairs.withColumns(
        {chosen: F.coalesce(F.col(chosen).cast(TURN), empty), rejected: F.coalesce(F.col(rejected).cast(TURN), empty)}
    ).withColumn("prompt_turns", common_turns(F.col(chosen), F.col(rejected)))
    rest = {
        side: F.slice(F.col(side), F.col("prompt_turns") + 1, F.greatest(F.size(side), F.lit(1)))
        for side in (chosen, rejected)
    }
    return rows.withColumns(
        {
            "prompt": render(F.slice(F.col(chosen), F.lit(1), F.col("prompt_turns"))),
            "chosen_text": render(rest[chosen]),
            "rejected_text": render(rest[rejected]),
            "chosen_spans": learnt_spans(rest[chosen]),
            "rejected_spans": learnt_spans(rest[rejected]),
        }
    ).drop(chosen, rejected)


def conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation with its turns in order; repeated rows count once."""
    return (
        turns.select("conv_id", "turn", "role", "text")
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_set(F.struct("turn", F.struct("role", "text").alias("said")))).alias("t"))
        .select("conv_id", F.transform("t", lambda t: t["said"]).alias("turns"))
    )
