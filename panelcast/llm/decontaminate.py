"""Benchmark decontamination by a prefix-filtered join.

A benchmark item is cut into windows of consecutive words.  A document contains
a window only if it contains all its words, so it is enough to look up one of
them, the rarest over all documents.  The words around each such place are then
compared with the window, which fixes both its position and its length.  Only
places that hold a window's rarest word leave the scan, never whole texts.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.joins import join_null_safe
from panelcast.sources.reports import read_table
from panelcast.storage import stored

WINDOW_WORDS = 10

_SEPARATORS = "".join(chr(i) for i in range(128) if not chr(i).isalnum())


def words(text: Column) -> Column:
    """The words of a text: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    plain = F.translate(F.coalesce(text, F.lit("")), _SEPARATORS + string.ascii_uppercase,
                        " " * len(_SEPARATORS) + string.ascii_lowercase)
    return F.array_remove(F.split(plain, " "), "")


def item_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``item_id, window``: each item's distinct windows; a shorter item is one window."""
    items = benchmark.select("item_id", words(F.col("text")).alias("w")).where("size(w) > 0")
    return items.select("item_id", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("w") - size, F.lit(0)) + 1),
        lambda at: F.slice("w", at, F.lit(size)))).alias("window")).distinct()


def keyed_windows(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """``window, word, before``: each distinct window's rarest word and how many words precede it there."""
    counts = docs.select(F.explode(words(F.col("text"))).alias("word")).groupBy(
        F.xxhash64("word").alias("hash")).agg(F.count("*").alias("times"))
    places = windows.select("window").distinct().select("window", F.posexplode("window").alias("before", "word"))
    rated = places.withColumn("hash", F.xxhash64("word")).join(counts, "hash", "left")
    rarest = F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "word", "before")).alias("rarest")
    return rated.groupBy("window").agg(rarest).select("window", "rarest.word", "rarest.before")


def contained_windows(docs: DataFrame, windows: DataFrame, size: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """Each document's length, and where it contains which window.

    The first table is ``doc_id, text_hash, n_words``, the second ``doc_id,
    text_hash, start, window``.
    """
    keyed = stored(keyed_windows(windows, docs), "keyed-windows")
    # An empty word closes each text; its position is the number of words.
    wanted = stored(keyed.select("word").unionByName(docs.sparkSession.createDataFrame([("",)], "word string"))
                    .distinct(), "looked-up-words")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("w"))
    places = texts.select("doc_id", "text_hash", "w", F.posexplode(F.array_append("w", F.lit(""))).alias("pos", "word"))
    first = F.greatest(F.col("pos") - (size - 1), F.lit(0))
    found = stored(
        places.join(wanted, "word", "left_semi").select(
            "doc_id", "text_hash", "pos", "word", first.alias("first"),
            F.when(F.col("word") != "", F.slice("w", first + 1, F.col("pos") - first + size)).alias("around")),
        "looked-up-places")
    lengths = found.where("word = ''").select("doc_id", "text_hash", F.col("pos").alias("n_words"))
    start = F.col("pos") - F.col("before")
    matches = (
        found.where("word != ''").join(keyed, "word").where(start >= F.col("first"))
        .where(F.slice("around", start - F.col("first") + 1, F.size("window")) == F.col("window"))
        .select("doc_id", "text_hash", start.alias("start"), "window")
    )
    return lengths, matches


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.

    ``n_hit`` counts the words inside any occurrence of a window, ``n_items`` the
    items with such a window.  Null, empty and wordless texts are clean, and such
    items match nothing; an item without an id still marks words but isn't
    counted.  Repeated rows are reported as often as they occur.  Without
    benchmark items every document is clean.
    """
    windows = stored(item_windows(benchmark, size), "item-windows")
    lengths, matches = contained_windows(docs, windows, size)
    matches = stored(matches, "window-matches")
    key = ["doc_id", "text_hash"]
    hit = matches.select(*key, F.explode(F.sequence("start", F.col("start") + F.size("window") - 1)).alias("at"))
    hits = hit.distinct().groupBy(*key).agg(F.count("*").alias("n_hit"))
    items = (matches.select(*key, "window").distinct().join(windows, "window")
             .groupBy(*key).agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    found = join_null_safe(hits, items, key)
    listed = F.coalesce("items", F.array().cast("array<string>"))
    return join_null_safe(lengths, found, key, "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` that hold no window of any benchmark item, with all their columns."""
    _, matches = contained_windows(docs, stored(item_windows(benchmark, size), "item-windows"), size)
    found = stored(matches.select(F.struct("doc_id", "text_hash").alias("key")).distinct(), "contaminated")
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"), F.struct("*").alias("row"))
    return keyed.join(found, "key", "left_anti").select("row.*")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in all documents of a folder of tables."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
