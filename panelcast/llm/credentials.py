"""Secret scanning with multipart credential linking.

Access identifiers, named secrets and long hexadecimal strings are reported
wherever they occur.  Other parts of a credential look like ordinary text: a
40-character key without a name, or a service address.  These weak candidates
are reported only when a complementary part lies close by in the same text, an
identifier or a named secret, found by an interval join on text positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.joins import join_null_safe
from panelcast.llm.spans import match_spans
from panelcast.sources.reports import read_table
from panelcast.storage import stored

# Characters between two parts of one credential, at most.
SCOPE_CHARS = 400

ASSIGNMENT = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
ASSIGNED_CHARS = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
BARE_KEY = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
ENDPOINT = r"""[a-z][a-z0-9+.-]{1,15}://[^\x00-\x20"'<>]+"""

# In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "key", "endpoint")
# The strong kinds that make a weak candidate worth reporting.
COMPLEMENTS = {"key": ("access",), "endpoint": ("access", "assign")}


def assignment_spans(text: Column) -> Column:
    """Spans of named secrets whose value is long enough."""
    values = F.regexp_extract_all(text, F.lit(ASSIGNMENT), F.lit(1))
    return F.array_compact(F.zip_with(match_spans(text, ASSIGNMENT), values, lambda span, value: F.when(
        F.char_length(value) >= ASSIGNED_CHARS, span)))


def _listed(spans: Column) -> Column:
    """Spans ``(start, rank, end)`` as text, ``kind:start:end`` joined by commas."""
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _ranked(kind: str) -> Column:
    return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                                                s["end"].alias("end")))


def linked_parts(scanned: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """``doc_id, text_hash, linked``: the weak spans that have a complementary part within ``scope`` characters.

    Positions are cut into cells of ``scope`` characters.  Weak parts are entered
    in the cells of both their ends, as a strong part may follow a long one, and
    strong parts in their neighbours too.  Spans of a kind don't overlap, so a
    cell holds few parts however many the text has.
    """
    key = ["doc_id", "text_hash"]
    found = []
    for weak, strong_kinds in COMPLEMENTS.items():
        parts = scanned.where(F.size(weak) > 0)
        ones = parts.select(*key, F.explode(_ranked(weak)).alias("part")).withColumn(
            "cell", F.explode(F.array_distinct(F.array(F.floor(F.col("part.start") / scope),
                                                       F.floor(F.col("part.end") / scope)))))
        others = parts.select(*key, F.explode(F.concat(*strong_kinds)).alias("other")).withColumn(
            "cell", F.explode(F.sequence(F.floor(F.col("other.start") / scope) - 1,
                                         F.floor(F.col("other.end") / scope) + 1)))
        apart = F.greatest(F.col("part.start") - F.col("other.end"), F.col("other.start") - F.col("part.end"))
        # At less than 0 they overlap: the value of a named secret isn't a second part.
        found.append(join_null_safe(ones, others, [*key, "cell"], "left_semi", apart.between(0, scope)))
    return found[0].unionByName(found[1]).groupBy(*key).agg(F.collect_set("part").alias("linked"))


def secret_spans(docs: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """One row per document with its spans: ``doc_id``, an array for each base kind, and ``linked``.

    Null texts count as empty and have no spans; repeated rows are reported as
    often as they occur.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    scanned = stored(docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), assignment_spans(text).alias("assign"),
        match_spans(text, ACCESS).alias("access"), match_spans(text, HEX).alias("hex"),
        match_spans(text, BARE_KEY).alias("key"), match_spans(text, ENDPOINT).alias("endpoint")), "scanned-texts")
    linked = linked_parts(scanned, scope)
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    return join_null_safe(scanned, linked, ["doc_id", "text_hash"], "left").select(
        "doc_id", *[_ranked(kind).alias(kind) for kind in KINDS[:3]], F.coalesce("linked", none).alias("linked"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents of a folder of tables, with their positions as text."""
    found = secret_spans(read_table(spark, folder, "documents"))
    base = F.concat("assign", "access", "hex")
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.concat(base, "linked")).alias("spans"))
