"""Preference data for chat models: one prompt with a chosen and a rejected completion.

The turns that both conversations begin with are the prompt, rendered once. What
follows in each is a completion. Spans say which of its characters are trained on: the
turns of the assistant, without those of others that lie between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def _head(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.coalesce(turn["role"], F.lit("")), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))


def render(turns: Column) -> Column:
    """Turns as one text, each between its markers."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t))), "")


def trained_spans(turns: Column) -> Column:
    """(start, length) in characters of the assistant's texts, end markers included, within ``render(turns)``."""
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        start, length = state["at"] + F.char_length(_head(turn)), F.char_length(_body(turn))
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        spans = F.when(turn["role"] == TRAINED_ROLE, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((start + length).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, zero, add, lambda state: state["spans"])


def format_preferences(pairs: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per pair: id, n_prompt_turns, prompt, chosen, chosen_spans, rejected, rejected_spans.

    ``chosen`` and ``rejected`` hold turns in order, as arrays of (role, text);
    null counts as no turns, and null roles or texts equal each other and render
    as nothing. Equal conversations are all prompt and have two empty
    completions. Repeated rows are formatted alike; other columns are ignored.
    """
    turns = "array<struct<role:string,text:string>>"
    rows = pairs.select(id_col, *[F.coalesce(F.col(c).cast(turns), F.array().cast(turns)).alias(c) for c in ("chosen", "rejected")])
    both = F.least(F.size("chosen"), F.size("rejected"))
    same = F.zip_with(F.slice("chosen", F.lit(1), both), F.slice("rejected", F.lit(1), both), lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, False)
    rows = rows.withColumn("n_prompt_turns", F.when(differs > 0, differs - 1).otherwise(both).cast("int"))
    rest = {c: F.slice(c, F.col("n_prompt_turns") + 1, F.greatest(F.size(c) - F.col("n_prompt_turns"), F.lit(0))) for c in ("chosen", "rejected")}
    return rows.select(
        id_col,
        "n_prompt_turns",
        render(F.slice("chosen", F.lit(1), F.col("n_prompt_turns"))).alias("prompt"),
        *[column for c, turns in rest.items() for column in (render(turns).alias(c), trained_spans(turns).alias(f"{c}_spans"))],
    )
