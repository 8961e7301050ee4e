"""SimHash near-duplicate detection with deletion-variant signatures.

A text's fingerprint has a bit set when more than half of its word shingles'
64-bit hashes have it set, so near copies differ in few bits.  Fingerprints
within two bits are found without comparing all of them: cut in two halves, one
half of such a pair differs in at most one bit.  Each half is therefore indexed
once for every bit, with that bit left out, and fingerprints that share an
entry are candidates, to be verified on all 64 bits.

An entry that three or more distinct fingerprints share could hold a large
group of near copies, whose pairs would grow with its square.  Members of such
entries are linked through centres instead: two fingerprints within two bits
have a 64-bit value within one bit of both, and all fingerprints within one bit
of a value are within two bits of each other.  At most 65 fingerprints surround
a centre, so these groups are small whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.components import component_roots
from panelcast.llm.joins import rows_with_keys
from panelcast.sources.reports import read_table
from panelcast.storage import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Shingles whose bits are counted at once, which bounds memory for very long texts.
COUNTED_AT_ONCE = 65536


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text as a signed integer; 0 for a text without words."""
    # On bytes, lower() changes A-Z only and split() cuts at ASCII white space only.
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = [end - 1 for end in accumulate(len(t) + 1 for t in tokens)]
    starts = [0, *(end + 1 for end in ends[:-1])]
    ends = ends[words - 1:] or ends[-1:]
    digest = xxhash.xxh64_digest
    ones, count = np.zeros(64, dtype=np.int64), len(ends)
    for at in range(0, count, COUNTED_AT_ONCE):
        hashes = b"".join([digest(line[a:b], HASH_SEED)
                           for a, b in zip(starts[at:at + COUNTED_AT_ONCE], ends[at:at + COUNTED_AT_ONCE])])
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text_hash, print`` of every row of ``docs``."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(text, words) for text in batch], dtype="int64")

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), of("text").alias("print"))


def close_links(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all values of ``prints`` (distinct ``print``) within two bits.

    Every link joins values within two bits, and any two such values are linked
    directly or through others that are as close.
    """
    # Each value becomes 64 entries: spread the few bytes before they grow.
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prints = prints.repartition(parts)
    half = "shiftrightunsigned(print, IF(bit < 32, 0, 32)) & 4294967295L"
    entries = prints.select("print", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")).select(
        "print", F.expr(f"({half} & ~shiftleft(1L, bit % 32)) | shiftleft(CAST(bit AS BIGINT), 32)").alias("entry"))
    shared = stored(
        entries.groupBy("entry").agg(F.count("*").alias("size"), F.min("print").alias("a"), F.max("print").alias("b"))
        .where("size > 1"),
        "shared-entries")
    pairs = shared.where(f"size = 2 AND bit_count(a ^ b) <= {MAX_BITS}").select("a", "b")

    crowded = entries.join(shared.where("size > 2").select("entry"), "entry", "left_semi").select("print").distinct()
    centres = crowded.select("print", F.explode(F.sequence(F.lit(0), F.lit(64))).alias("bit")).select(
        "print", F.expr("CASE WHEN bit = 64 THEN print ELSE print ^ shiftleft(1L, bit) END").alias("centre"))
    around = centres.groupBy("centre").agg(F.min("print").alias("a"), F.collect_set("print").alias("all"))
    stars = around.where("size(all) > 1").select("a", F.explode("all").alias("b")).where("a != b")
    return pairs.unionByName(stars).distinct()


def copy_groups(prints: DataFrame) -> DataFrame:
    """``prints`` with their group's ``root``, a fingerprint, and its smallest id, ``component_id``."""
    firsts = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = component_roots(close_links(firsts.select("print")))
    rooted = firsts.join(roots, firsts["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(lowest, "root").select("print", "root", "component_id"), "print")


def near_copies(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints of at most two differing bits.  Null, empty and blank texts
    have fingerprint zero and link like any other.  Rows without an id take part
    and are reported, but never name a component that has another id.  An empty
    table gives an empty result.
    """
    return copy_groups(stored(fingerprints(docs, words), "fingerprints")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of ``docs`` for each group of near copies, with all its columns: that with the smallest id."""
    groups = copy_groups(stored(fingerprints(docs, words), "fingerprints"))
    # False sorts before true, so a row without an id stays only when its group has no other.
    first = F.min(F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "text_hash")).alias("first")
    kept = groups.groupBy("root").agg(first).select(F.struct("first.doc_id", "first.text_hash").alias("key"))
    return rows_with_keys(docs, F.struct("doc_id", F.xxhash64("text").alias("text_hash")), kept)


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents of a folder of tables."""
    return near_copies(read_table(spark, folder, "documents"))
