"""Format pairs of preferred and rejected conversations for preference training.

The longest run of equal turns at the start of both is rendered once, as the
prompt. What follows it is each side's completion, as parts of text that say
whether they are trained on: the words of the trained role are, headers and
other roles' turns are not.

Turns compare by role and text. Equal rows of a side count once; turns follow
their number, then role and text, nulls first. Null roles and texts count as
empty. If one side continues the other, or both are equal, the completion that
has nothing left is empty. A pair that lacks a side gets an empty prompt and an
empty completion for it. Rows with a null pair make up one pair of their own.
A turn that does not say which side it is on raises, since either guess could
train on the wrong side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parts(turns: F.Column, opening: str, closing: str, trained_role: str) -> F.Column:
    """A header and a body for each turn."""
    def render(turn: F.Column) -> F.Column:
        header = F.format_string(opening, turn["role"])
        return F.array(F.struct(header.alias("text"), F.lit(False).alias("trained")),
                       F.struct(F.concat(turn["text"], F.lit(closing)).alias("text"),
                                (turn["role"] == trained_role).alias("trained")))
    return F.flatten(F.transform(turns, render))


def format_preferences(turns: DataFrame, pair_column: str = "pair_id", chosen_column: str = "chosen",
                       turn_column: str = "turn", role_column: str = "role", text_column: str = "text",
                       opening: str = "<|%s|>\n", closing: str = "<|end|>\n", trained_role: str = "assistant") -> DataFrame:
    """One row per pair: ``prompt``, ``prompt_turns``, ``chosen`` and ``rejected`` completions and their parts.

    ``chosen_column`` is true for turns of the preferred conversation.
    """
    said = F.struct(F.col(turn_column).alias("turn"), F.coalesce(role_column, F.lit("")).alias("role"),
                    F.coalesce(text_column, F.lit("")).alias("text"))
    preferred = F.coalesce(F.col(chosen_column), F.raise_error(F.lit(f"a turn has no value in {chosen_column}")).cast("boolean"))
    side = lambda chosen: F.transform(F.sort_array(F.collect_set(F.when(preferred == chosen, said))),
                                      lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    both = turns.groupBy(F.col(pair_column)).agg(side(True).alias("_yes"), side(False).alias("_no"))
    shorter = F.least(F.size("_yes"), F.size("_no"))
    same = F.zip_with(F.slice("_yes", 1, shorter), F.slice("_no", 1, shorter), lambda a, b: a == b)
    split = both.withColumn("_differs", F.array_position(same, F.lit(False)).cast("int")).withColumn(
        "prompt_turns", F.when(F.col("_differs") > 0, F.col("_differs") - 1).otherwise(shorter))
    rest = lambda c: F.slice(c, F.col("prompt_turns") + 1, F.greatest(F.size(c), F.lit(1)))
    text = lambda p: F.array_join(F.transform(p, lambda x: x["text"]), "")
    made = split.select(
        pair_column, "prompt_turns", parts(F.slice("_yes", 1, F.col("prompt_turns")), opening, closing, trained_role).alias("_prompt"),
        parts(rest("_yes"), opening, closing, trained_role).alias("chosen_parts"),
        parts(rest("_no"), opening, closing, trained_role).alias("rejected_parts"))
    return made.select(pair_column, "prompt_turns", text(F.col("_prompt")).alias("prompt"),
                       text(F.col("chosen_parts")).alias("chosen"), text(F.col("rejected_parts")).alias("rejected"),
                       "chosen_parts", "rejected_parts")
