"""Exact deduplication by block naming.

A text is cut into fixed-size blocks.  Distinct blocks are sorted and numbered,
so that each block has an integer name; then adjacent names are paired and
every distinct pair gets a new name, until one name is left for the document.
Two documents end with the same name exactly when their texts are equal: names
stand for contents, not for hashes of them, so there are no collisions.  A text
of n blocks takes about log2(n) rounds of naming, over integers only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.joins import rows_with_keys
from panelcast.sources.reports import read_table
from panelcast.storage import stored

# Characters in a block.  Most documents are one block; longer ones take more rounds.
BLOCK_CHARS = 8192


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def named(parts: DataFrame, *content: str) -> DataFrame:
    """The distinct values of the ``content`` columns with an integer ``name`` each.

    The values are sorted within their hash partitions and numbered in that order.
    """
    distinct = parts.select(*content).distinct().sortWithinPartitions(*content)
    return distinct.withColumn("name", F.monotonically_increasing_id())


def text_names(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id, text_sha256, times, level, name`` for every document of ``docs``.

    Equal texts share ``(level, name)``.  ``times`` counts repeated rows: rows
    with the same id and text may come out as one row.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("norm"))
    # Texts are cut twice, to name blocks and to use the names: that is cheaper than to store them once more.
    blocks = texts.select(
        "doc_id",
        F.sha2("norm", 256).alias("text_sha256"),
        F.regexp_extract_all("norm", F.lit("(?s)^$|.{1,%d}" % block_chars), F.lit(0)).alias("blocks"),
    ).select("doc_id", "text_sha256", F.size("blocks").alias("width"), F.posexplode("blocks").alias("pos", "block"))
    parts = stored(
        blocks.join(named(blocks, "block"), "block").select(
            "doc_id", "text_sha256", "width", "pos", "name", F.lit(1).alias("times")),
        "block-names")

    longest = parts.agg(F.max("width")).first()[0] or 1
    finished, level = [], 0
    while True:
        finished.append(parts.where("width = 1").withColumn("level", F.lit(level)))
        if longest == 1:
            break
        pairs = (
            parts.where("width > 1")
            .groupBy("doc_id", "text_sha256", F.ceil(F.col("width") / 2).cast("int").alias("width"),
                     F.floor(F.col("pos") / 2).cast("int").alias("pos"))
            .agg(F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
                 F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
                 F.sum(F.when(F.col("pos") % 2 == 0, F.col("times")).otherwise(0)).cast("int").alias("times"))
        )
        parts = stored(pairs.join(named(pairs, "left", "right"), ["left", "right"]).select(parts.columns),
                       "pair-names")
        longest, level = (longest + 1) // 2, level + 1
    names = finished[0]
    for more in finished[1:]:
        names = names.unionByName(more)
    return names.select("doc_id", "text_sha256", "times", "level", "name")


def exact_copies(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the one with the smallest ``doc_id`` is kept; a document
    without an id is kept only when no copy has one.  Null and empty texts are
    equal.  When a row is repeated, id and all, exactly one of its copies is
    kept.  An empty table gives an empty result.
    """
    ids = (text_names(docs, block_chars)
           .groupBy("level", "name", "doc_id", "text_sha256").agg(F.sum("times").alias("times")))
    groups = ids.groupBy("level", "name").agg(
        F.min("doc_id").alias("keep_id"), F.sum("times").cast("long").alias("group_size"))
    return (
        ids.join(groups, ["level", "name"])
        .select("doc_id", "keep_id", "group_size", "text_sha256",
                F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("copy"))
        .select("doc_id", "keep_id", "group_size",
                (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256")
    )


def without_copies(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows of ``docs`` whose text is kept, with all their columns; one row for each distinct text."""
    kept = exact_copies(docs, block_chars).where("kept").select(F.struct("doc_id", "text_sha256").alias("key"))
    key = F.struct("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"))
    return rows_with_keys(docs, key, kept)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents of a folder of tables."""
    return exact_copies(read_table(spark, folder, "documents"))
