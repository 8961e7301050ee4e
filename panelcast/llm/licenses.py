"""License scanning by votes on diagonals.

Every run of consecutive words of a document is looked up in the license
templates.  A run at word i of the document and word j of a template votes for
the diagonal i - j, on which the template would start.  Words that were put in or
left out move the votes to a diagonal close by, so neighbouring diagonals are
merged.  Where they gather, the document's own words are compared with the
template's.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.joins import join_null_safe
from panelcast.llm.license_texts import NAMES, NOTICES, VARIANTS
from panelcast.sources.reports import read_table
from panelcast.storage import stored

_SEPARATORS = bytes(i for i in range(128) if not chr(i).isalnum())
_PLAIN = bytes.maketrans(_SEPARATORS + string.ascii_uppercase.encode(),
                         b" " * len(_SEPARATORS) + string.ascii_lowercase.encode())
# What counts as a word, for Spark.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Words in a run: notices are looked up by long runs, which ordinary text rarely has, names by pairs.
NAME_RUN, NOTICE_RUN = 2, 5
TEXTS_AT_ONCE = 64
# Diagonals of a notice so close together are merged.
SHIFT = 20
# The share of a notice's runs that must vote; with a fifth of its words replaced, a third of its runs remain.
VOTES = 0.1
# The share of a notice's words that must be there, in order.
COVERAGE = 0.8


def words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, in UTF-8; A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


def run_hashes(texts: list[list[bytes]]) -> list[np.ndarray]:
    """For each word of each text the hash of the pair that starts there, then that of the long run; 0 where none does."""
    tokens = np.array([word for text in texts for word in text], dtype=object)
    single = pd.util.hash_array(tokens) if len(tokens) else np.empty(0, dtype=np.uint64)
    found, end = [], 0
    for text in texts:
        start, end = end, end + len(text)
        hashes = np.zeros((len(text), 2), dtype=np.uint64)
        for column, length in enumerate((NAME_RUN, NOTICE_RUN)):
            rows = max(len(text) - length + 1, 0)
            run = np.zeros(rows, dtype=np.uint64)
            for at in range(start, start + length):
                run = (run ^ single[at:at + rows]) * np.uint64(0x9E3779B97F4A7C15)
                run ^= run >> np.uint64(29)
            hashes[:rows, column] = run
        found.append(hashes.ravel().view(np.int64))
    return found


def in_order(template: list[bytes], found: list[bytes]) -> int:
    """The length of the longest common subsequence, by one addition of long integers for each word found."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(template):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(template)) - 1
    missing = every
    for word in found:
        if at := places.get(word):
            missing = (missing + (missing & at) | missing & ~at) & every
    return len(template) - missing.bit_count()


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, text_hash, runs``: the hashes of each text's runs, few texts at a time as they take more room than these."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            hashes = run_hashes([words(text) for text in part["text"].to_pylist()])
            ends = np.cumsum([0, *map(len, hashes)]).astype(np.int32)
            runs = pa.ListArray.from_arrays(ends, np.concatenate(hashes))
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["text_hash"], runs], ["doc_id", "text_hash", "runs"])


def template_runs(spark: SparkSession, names: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """``template, offset, hash, kind, n_runs`` of all templates; ``kind`` is 0 for names and 1 for notices."""
    rows = []
    for kind, length, texts in ((0, NAME_RUN, names), (1, NOTICE_RUN, notices.values())):
        for template in texts:
            hashes = run_hashes([words(template)])[0][kind::2]
            n_runs = len(hashes) - length + 1
            if n_runs < 1:
                raise ValueError(f"template of less than {length} words: {template}")
            rows += [(template, i, int(hashes[i]), kind, n_runs) for i in range(n_runs)]
    return spark.createDataFrame(rows, "template string, offset int, hash long, kind int, n_runs int")


def candidates(docs: DataFrame, names: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """``doc_id, text_hash, places``: where templates may start and end in a document, by the votes of its runs."""
    keys = ["doc_id", "text_hash"]
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    listed = T.StructType([*texts.schema.fields[:2], T.StructField("runs", T.ArrayType(T.LongType()))])
    runs = texts.mapInArrow(_runs, listed).select(*keys, F.posexplode("runs").alias("pos", "hash"))
    # As many rows as the templates have words, whatever the documents.
    wanted = F.broadcast(template_runs(docs.sparkSession, names, notices))
    start = F.floor(F.col("pos") / 2).cast("int") - F.col("offset")
    votes = runs.join(wanted, "hash").where("pos % 2 = kind").groupBy(
        *keys, "template", "kind", "n_runs", start.alias("start")).agg(F.count("*").alias("votes"))
    order = Window.partitionBy(*keys, "template").orderBy("start")
    # Names are exact: each diagonal is a place of its own.
    apart = F.coalesce(F.col("start") - F.lag("start").over(order) > F.when(F.col("kind") == 1, SHIFT).otherwise(0), F.lit(True))
    merged = votes.withColumn("apart", apart.cast("int")).withColumn("place", F.sum("apart").over(order)).groupBy(
        *keys, "template", "kind", "n_runs", "place").agg(
        F.min("start").alias("low"), F.max("start").alias("high"), F.sum("votes").alias("votes"))
    enough = F.col("votes") >= F.when(F.col("kind") == 1, F.col("n_runs") * VOTES).otherwise(F.col("n_runs"))
    return merged.where(enough).groupBy(*keys).agg(F.collect_list(F.struct("template", "low", "high")).alias("places"))


def license_spans(docs: DataFrame, names: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """``doc_id, text_hash, spans``: the verified ``template, start, end, score`` of documents that have some.

    Positions count words from 0; ``score`` is the share of the template's words
    that are there in order, 1 for names.
    """
    wanted = {template: words(template) for template in [*names, *notices.values()]}

    def verified(tokens: list[bytes], places: list[dict]) -> list[tuple]:
        spans = []
        for place in places:
            template = wanted[place["template"]]
            start, end = max(place["low"], 0), min(place["high"] + len(template), len(tokens))
            score = in_order(template, tokens[start:end]) / len(template)
            if score >= (1 if place["template"] in names else COVERAGE):
                spans.append((place["template"], start, end, score))
        return spans

    @F.pandas_udf("array<struct<template:string,start:int,end:int,score:double>>")
    def verify(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, places in batches:
            yield pd.Series([verified(words(text), found) for text, found in zip(texts, places)])

    keys = ["doc_id", "text_hash"]
    found = stored(candidates(docs, names, notices), "license-places")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    read = join_null_safe(texts, found, keys).select(*keys, verify("text", "places").alias("spans"))
    return read.where("size(spans) > 0").groupBy(*keys).agg(F.first("spans").alias("spans"))


def _labels(spans: Column, labels: dict[str, str]) -> Column:
    """The distinct labels of the spans whose template has one, sorted and comma-joined."""
    known = F.create_map(*[F.lit(x) for pair in labels.items() for x in pair])
    return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.transform(spans, lambda s: known[s["template"]])))), ",")


def licensed(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``.

    ``n_base`` counts the places of the plain license names, and ``first_word`` and
    ``last_word`` are the first and last of them; ``labels`` adds those of exacter
    names and of notices.  ``score`` is the best match, 0 without one.  Null texts
    have no words; repeated rows are reported as often as they occur.
    """
    notices = {text: label for label, text in NOTICES.items()}
    spans = license_spans(docs, NAMES | VARIANTS, NOTICES)
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                          F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    none = F.array().cast("array<struct<template:string,start:int,end:int,score:double>>")
    found = join_null_safe(counted, spans, ["doc_id", "text_hash"], "left").withColumn("spans", F.coalesce("spans", none))
    base = F.filter("spans", lambda s: s["template"].isin(*NAMES))
    starts = F.transform(base, lambda s: s["start"].cast("long"))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), _labels(base, NAMES).alias("base_labels"),
        _labels(F.col("spans"), NAMES | VARIANTS | notices).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices in all documents of a folder of tables."""
    return licensed(read_table(spark, folder, "documents"))
