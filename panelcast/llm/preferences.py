"""Preference formatting: one prompt and two masked completions per pair.

A chosen and a rejected conversation begin with the same turns.  This shared
part is rendered once as the prompt; what follows on either side becomes a
completion, with the spans of it that a model should be trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.spans import offsets

TRAINED_ROLE = "assistant"


def _turns(side: str) -> Column:
    """The distinct turns of one side in order."""
    return F.array_distinct(F.array_sort(F.collect_list(
        F.when(F.col("side") == side, F.struct("turn", "role", "text")))))


def _rendered(turn: Column) -> tuple[Column, Column, Column]:
    """A turn's header, its text and its end.  Texts can't hold the markers themselves."""
    body = F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n")), body, F.lit("<|end|>\n")


def _text(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(*_rendered(t))), "")


def _trained(turns: Column) -> Column:
    """``(start, end)`` in the rendered turns of what the trained role says, its end marker included."""
    at = F.array(offsets(F.flatten(F.transform(turns, lambda t: F.array(*_rendered(t))))))
    spans = F.element_at(F.transform(at, lambda a: F.transform(turns, lambda t, i: F.when(
        t["role"] == TRAINED_ROLE,
        F.struct(F.element_at(a, 3 * i + 2).alias("start"), F.element_at(a, 3 * i + 4).alias("end"))))), 1)
    return F.filter(spans, lambda s: s.isNotNull())


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """``conv_id, n_shared, prompt, chosen, chosen_spans, rejected, rejected_spans``, one row per conversation id.

    Both tables have ``conv_id, turn, role, text``.  ``n_shared`` turns open both
    sides alike, in role and text.  Turns are ordered by number, a null number
    first, then by role and text; a repeated row counts once.  A side that ends
    with the shared turns, or is absent, has an empty completion.  Null roles and
    texts are rendered as empty.  Rows without a ``conv_id`` belong to no pair and
    are left out.
    """
    columns = ["conv_id", "turn", "role", "text"]
    both = chosen.select(*columns, F.lit("chosen").alias("side")).unionByName(
        rejected.select(*columns, F.lit("rejected").alias("side")))
    pairs = both.where("conv_id IS NOT NULL").groupBy("conv_id").agg(
        _turns("chosen").alias("c"), _turns("rejected").alias("r"))
    alike = F.zip_with("c", "r", lambda a, b: a.isNotNull() & b.isNotNull() & a["role"].eqNullSafe(b["role"])
                       & a["text"].eqNullSafe(b["text"]))
    differs = F.array_position(alike, F.lit(False)).cast("int")
    split = pairs.withColumn("n_shared", F.when(differs > 0, differs - 1).otherwise(F.size("c")))
    rest = {side: F.slice(side, F.col("n_shared") + 1, F.greatest(F.size(side), F.lit(1))) for side in "cr"}
    return split.select("conv_id", "n_shared", F.slice("c", F.lit(1), F.col("n_shared")).alias("shared"),
                        rest["c"].alias("c"), rest["r"].alias("r")).select(
        "conv_id", "n_shared", _text(F.col("shared")).alias("prompt"),
        _text(F.col("c")).alias("chosen"), _trained(F.col("c")).alias("chosen_spans"),
        _text(F.col("r")).alias("rejected"), _trained(F.col("r")).alias("rejected_spans"))
