"""Preference pairs as training text: a shared prompt and two completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
CHOSEN, REJECTED = "chosen", "rejected"


def _header(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit("\n"))


def _body(turn: Column) -> Column:
    # A marker inside a text would end its turn, so it gets a blank.
    return F.concat(F.regexp_replace(turn["text"], r"<\|(im_start|im_end)\|>", "<| $1|>"), F.lit(f"{CLOSE}\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), _body(t))), "")


def _masked(turns: Column) -> Column:
    """Pieces of text with whether to train on them: what assistants say."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(_body(t).alias("text"), (t["role"] == "assistant").alias("trained")))))


def format_preferences(turns: DataFrame, pair_col: str = "pair_id") -> DataFrame:
    """One row for every pair of conversations: ``pair_col``, ``n_shared``
    (turns that both begin with), ``prompt`` (these turns, rendered once),
    ``chosen`` and ``rejected`` (the other turns of each, as pieces of text
    with a flag for those to train on) and ``differs``.

    ``turns`` has ``pair_col``, ``side`` (chosen or rejected), ``turn``,
    ``role`` and ``text``; other columns are ignored. Turns go by number, null
    last, then role and text; a turn delivered twice counts once. A null role
    is ``user`` and a null text is empty. Equal conversations have no
    completion and ``differs`` false; a missing side is an empty conversation.
    """
    turn = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn",
                    F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def side(name: str) -> Column:
        ordered = F.array_sort(F.collect_set(F.when(F.col("side") == name, turn)))
        return F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(name)

    pairs = turns.groupBy(pair_col).agg(side(CHOSEN), side(REJECTED))
    # The shorter side is filled with nulls, which equal no turn.
    same = F.zip_with(CHOSEN, REJECTED, lambda x, y: x.eqNullSafe(y))
    first = F.array_position(same, F.lit(False)).cast("int")
    shared = F.when(first > 0, first - 1).otherwise(F.size(CHOSEN))
    pairs = pairs.withColumn("n_shared", shared)

    def rest(name: str) -> Column:
        return F.slice(name, F.col("n_shared") + 1, F.size(name))

    return pairs.select(
        pair_col, "n_shared", _rendered(F.slice(CHOSEN, F.lit(1), F.col("n_shared"))).alias("prompt"),
        _masked(rest(CHOSEN)).alias(CHOSEN), _masked(rest(REJECTED)).alias(REJECTED),
        (F.greatest(F.size(CHOSEN), F.size(REJECTED)) > F.col("n_shared")).alias("differs"))
