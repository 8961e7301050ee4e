"""From raw documents to a training mix.

Five stages, each over everything that its predecessor kept: drop poorly
written and toxic documents, drop exact copies, keep one document of each group
of near copies, drop documents with benchmark passages, and mix the sources to
their target weights.  All but the last return rows of ``documents`` unchanged;
the last repeats documents, or cuts them short, as the mix asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm.decontaminate import without_benchmark
from panelcast.llm.exact_dedup import without_copies
from panelcast.llm.grading import well_graded
from panelcast.llm.mixing import mixed_documents
from panelcast.llm.simhash import without_near_copies
from panelcast.sources.reports import read_table
from panelcast.storage import stored


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model fitted on the folder's labels grades as good."""
    return well_graded(docs, read_table(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each distinct text."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the folder's benchmark."""
    return without_benchmark(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix of the sources by weight."""
    return mixed_documents(docs)


STAGES = [
    ("quality", select_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of a folder of tables; every stage's result is stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
