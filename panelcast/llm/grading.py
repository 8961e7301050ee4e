"""Text grading by ordinal regression.

Graded examples train one set of weights over hashed text features and ordered
thresholds between the grades (a cumulative-link model): the chance that a text
is of grade k or better is the logistic function of its score less threshold k.
All grades share the weights, so a rare grade learns from the others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.reports import read_table
from panelcast.storage import stored

FEATURES = 1 << 18
# Labelled texts that the model is fitted on, at most; scoring covers every text.
TRAINING_TEXTS = 16_000
STEPS = 150
RATE = 0.05
PENALTY = 3e-4
SEED = 17
# A feature that a smaller share of the training texts has gets no weight: it would only tell those texts apart.
LEAST_SHARE = 0.0035
# Grades: 0 poor, 1 well written but toxic, 2 good.
TOP_GRADE = 2
# A text is kept when it is of the top grade with at least this chance.
KEEP_CHANCE = 0.6

_TOKEN = re.compile(r"\w+|[^\w\s]+")
_SHAPES = (("upper", str.isupper), ("word", str.isalnum), ("long", lambda token: len(token) > 12))


def text_features(text: str | None) -> np.ndarray:
    """The hashed features of a text: its distinct lower-case tokens and coarse shares that tell its shape."""
    tokens = Counter(_TOKEN.findall(text or ""))
    total = sum(tokens.values()) or 1
    shares = {name: sum(n for token, n in tokens.items() if test(token)) / total for name, test in _SHAPES}
    shares["distinct"] = len(tokens) / total ** 0.8
    shares["top"] = max(tokens.values(), default=0) / total
    names = {token.lower() for token in tokens}
    names.update(f" {name} {round(10 * share)}" for name, share in shares.items())
    return np.unique(np.fromiter((crc32(name.encode("utf-8", "surrogatepass")) for name in names),
                                 dtype=np.int64, count=len(names)) % FEATURES)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class OrdinalModel:
    """Weights of the text features and the ordered thresholds between grades 0, 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, text: str | None) -> np.ndarray:
        """The chance of grade 1 or better, of grade 2 or better, and so on."""
        return _logistic(self.weights[text_features(text)].sum() - self.thresholds)


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, steps: int = STEPS) -> OrdinalModel:
    """Fit the model to feature rows and their grades by gradient steps on all rows at once.

    Without any rows, every text is taken to be of the top grade.
    """
    levels = TOP_GRADE
    if not rows:
        return OrdinalModel(np.zeros(FEATURES, dtype=np.float32), np.full(levels, -np.inf))
    doc = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    feature = np.concatenate(rows)
    common = np.bincount(feature, minlength=FEATURES)[feature] >= max(2, LEAST_SHARE * len(rows))
    doc, feature = doc[common], feature[common]
    weights = np.zeros(FEATURES)
    # The first threshold and the logarithms of the steps to the next keep the thresholds in order.
    order = np.zeros(levels)
    order[0] = -1.0
    state = [[np.zeros(FEATURES), np.zeros(FEATURES)], [np.zeros(levels), np.zeros(levels)]]
    for step in range(1, steps + 1):
        gaps = np.exp(order[1:])
        limits = np.concatenate([[-np.inf], order[0] + np.concatenate([[0.0], np.cumsum(gaps)]), [np.inf]])
        score = np.bincount(doc, weights[feature], minlength=len(rows))
        above, below = _logistic(limits[grades + 1] - score), _logistic(limits[grades] - score)
        chance = np.maximum(above - below, 1e-9)
        by_score = (1 - above - below) / len(rows)
        by_limit = (np.bincount(grades, -above * (1 - above) / chance, minlength=levels + 1)[:levels]
                    + np.bincount(grades, below * (1 - below) / chance, minlength=levels + 1)[1:]) / len(rows)
        by_order = np.cumsum(by_limit[::-1])[::-1] * np.concatenate([[1.0], gaps])
        by_weight = np.bincount(feature, by_score[doc], minlength=FEATURES) + PENALTY * np.sign(weights)
        for value, slope, (mean, square) in zip((weights, order), (by_weight, by_order), state):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            value -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return OrdinalModel(weights.astype(np.float32), order[0] + np.concatenate([[0.0], np.cumsum(np.exp(order[1:]))]))


def fit_grades(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> OrdinalModel:
    """Fit the model on at most ``most`` labelled texts, drawn by a hash of their id.

    Labels without a quality are left out; a missing toxicity counts as none.  Of
    documents or labels that share an id, one is taken, by a hash.
    """
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(TOP_GRADE)
    grades = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max(grade).alias("grade"))
    sample = stored(grades.orderBy(F.xxhash64("doc_id", F.lit(SEED)), "doc_id").limit(most), "graded-sample")

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: text_features(text).astype(np.int32).tobytes())

    texts = docs.join(sample, "doc_id").groupBy("doc_id", "grade").agg(
        F.max_by("text", F.xxhash64("text", F.lit(SEED))).alias("text"))
    rows = texts.select("doc_id", "grade", features("text").alias("features")).collect()
    rows.sort(key=lambda row: row["doc_id"])
    return fit_ordinal([np.frombuffer(row["features"], dtype=np.int32) for row in rows],
                       np.array([row["grade"] for row in rows], dtype=np.int64))


def graded(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``docs`` with one more column ``grading``: ``expected_grade``, ``top_chance`` and ``kept``.

    Null, empty and very long texts are graded like any other, each row by itself.
    """

    @F.pandas_udf("expected_grade double, top_chance double")
    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            tails = np.array([model.tails(text) for text in texts]).reshape(-1, TOP_GRADE)
            yield pd.DataFrame({"expected_grade": tails.sum(axis=1), "top_chance": tails[:, -1]})

    found = docs.withColumn("grading", grade("text"))
    return found.withColumn("grading", F.col("grading").withField("kept", F.col("grading.top_chance") >= KEEP_CHANCE))


def well_graded(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the fitted model keeps, with their own columns."""
    rows = docs.select("text", F.struct("*").alias("_row"))
    return graded(rows, fit_grades(docs, labels)).where("grading.kept").select("_row.*")


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade, chance of the top grade and selection of every document of a folder of tables."""
    docs = read_table(spark, folder, "documents")
    model = fit_grades(docs, read_table(spark, folder, "labels"))
    return graded(docs.select("doc_id", "text"), model).select("doc_id", "grading.*")
