"""Mixing sources to target weights by capped water-filling.

Every source gets its weight's share of the mix, but no source is repeated more
than a set number of times; what a capped source can't supply goes to the
others in proportion to their weights.  A source's words are then taken as
whole passes over it, and a last, partial pass over documents in seeded order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelcast.llm.joins import join_null_safe
from panelcast.sources.reports import read_table
from panelcast.storage import stored

MIX_SHARE = 1.5
MAX_EPOCHS = 2
WEIGHTS = (5, 2, 1)
SEED = 29
# Slices of a source's seeded order, over which its running sum of words is spread.
SLICES = 4096

_SPACE = r"[\x20\x09-\x0D]"


def word_count(text: Column) -> Column:
    """The number of words of a text, cut at ASCII white space; 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), _SPACE + "+"), "")).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its ``count``-th word."""
    pieces = F.split(text, f"(?<=[^\\x20\\x09-\\x0D])(?={_SPACE})")
    return F.array_join(F.slice(pieces, F.lit(1), count.cast("int")), "")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``source, weight``: the weights dealt out in turn to the distinct sources, in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.select("source").distinct().select(
        "source", F.element_at(values, (place % len(weights) + 1).cast("int")).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float = MIX_SHARE,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``source, source_size, target`` for each row of ``sizes`` (``source, source_size``, one row per source).

    Sources are ordered by how soon they fill up.  Taking all earlier ones as
    full leaves a level (words per unit of weight) for the rest; the first source
    that isn't full at its level sets the level of the mix.  Sources without a
    weight get nothing.
    """
    cap = F.col("source_size") * float(max_epochs)
    filled = join_null_safe(sizes, weights, ["source"], "left").select(
        "source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"), cap.alias("cap"))
    order = Window.orderBy((F.col("cap") / F.nullif(F.col("weight"), F.lit(0.0))).asc_nulls_last(), F.col("source"))
    whole = Window.partitionBy()
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    taken = F.coalesce(F.sum(F.when(F.col("weight") > 0, F.col("cap"))).over(before), F.lit(0.0))
    level = (F.sum("source_size").over(whole) * float(share) - taken) / F.nullif(F.sum("weight").over(after), F.lit(0.0))
    filled = filled.withColumn("level", level).withColumn("place", F.row_number().over(order))
    free = F.when(F.col("cap") > F.col("level") * F.col("weight"), F.struct("place", "level"))
    return filled.withColumn("first_free", F.min(free).over(whole)).select(
        "source", "source_size",
        F.when(F.col("weight") == 0, 0.0).otherwise(
            F.least("cap", F.coalesce(F.col("first_free.level") * F.col("weight"), F.col("cap")))).alias("target"))


def taken_words(docs: DataFrame, weights: DataFrame | None = None, share: float = MIX_SHARE,
                max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """``row, size, source_size, target, taken``: how many words of each document the mix takes.

    ``docs`` has ``doc_id, source, size`` and a struct ``row`` to carry along.
    ``weights`` (``source, weight``) are dealt out in turn when not given.  A
    document is taken whole as often as its source is repeated, and once more in
    full or in part while the last pass lasts, so that each source's taken words
    equal its target to the word.  Documents without words take nothing; null is
    a source like any other; repeated rows count as often as they occur.
    """
    order = F.xxhash64("doc_id", "size", F.lit(seed))
    placed = docs.withColumn("order", order).withColumn("slice", F.pmod("order", F.lit(SLICES)))
    slices = stored(placed.groupBy("source", "slice").agg(F.sum("size").alias("words")), "slice-sizes")
    sizes = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, cycled_weights(sizes) if weights is None else weights, share, max_epochs)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select("source", "slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    plan = stored(join_null_safe(starts, targets, ["source"]), "slice-starts")
    running = Window.partitionBy("source", "slice").orderBy("order", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    passes = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    rest = F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")
    start = F.col("before") + F.sum("size").over(running) - F.col("size")
    return join_null_safe(placed, plan, ["source", "slice"]).withColumn("passes", passes).select(
        "row", "size", "source_size", "target",
        (F.col("passes") * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - start))).cast("long")
        .alias("taken"))


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None, share: float = MIX_SHARE,
                    max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The mix itself: a row of ``docs`` for each time it is taken, cut short where only a part is."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("row"))
    mix = taken_words(sized, weights, share, max_epochs, seed).where("taken > 0")
    passes = F.sequence(F.lit(0), F.floor((F.col("taken") - 1) / F.col("size")))
    copies = mix.select("row", "size", F.explode(F.transform(
        passes, lambda i: F.col("taken") - i * F.col("size"))).alias("left"))
    text = F.when(F.col("left") >= F.col("size"), F.col("row.text")).otherwise(
        first_words(F.col("row.text"), F.col("left")))
    return copies.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a weighted mix takes of every document of a folder of tables."""
    docs = read_table(spark, folder, "documents")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    return taken_words(sized.select("*", F.struct("doc_id").alias("row"))).select(
        "row.doc_id", "size", "source_size", "target", "taken")
