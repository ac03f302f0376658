"""Toxicity severity by cumulative-link ordinal regression.

``P(grade <= k) = sigmoid(threshold_k - w . x)``: one set of word weights
serves all grades, and only the thresholds between them differ. ``x`` marks
which words of a learned vocabulary a text holds. The result is the expected
severity, and a document is toxic if grade 0 is less likely than the others.

Labels say only whether a document is toxic. Its grade is then 1 plus one for
each marker word after the first, up to ``GRADES - 1``; markers are words
found almost only in toxic documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from geoheat.llm.common import documents
from geoheat.sources.tables import read_table

#: The model is fitted on at most this many documents of each label.
SAMPLE_DOCUMENTS = 3_000
#: Words in the vocabulary, and documents of the sample that must hold a word.
VOCABULARY, MIN_DOCUMENTS = 2_000, 8
#: How many times likelier a marker word is in toxic documents.
MARKER_RATIO = 20
GRADES = 4

_words = re.compile(r"[^\W\d_]+").findall


@F.arrow_udf(ArrayType(StringType()))
def distinct_words(texts: pa.Array) -> pa.Array:
    """The distinct lower-cased words of each text; none for null."""
    return pa.array([sorted(set(_words((t.as_py() or "").lower()))) for t in texts], pa.list_(pa.string()))


@dataclass
class OrdinalModel:
    """Word weights shared by all grades, and the thresholds between grades."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def at_least(self, text: str | None) -> np.ndarray:
        """P(grade >= k) for k from 1; null and empty texts have no word that speaks for a grade."""
        words = self.weights.keys() & set(_words((text or "").lower()))
        return _sigmoid(sum(self.weights[w] for w in words) - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, features: int, grade_count: int,
                penalty: float = 0.02, steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of greatest penalised likelihood, by Adam over all rows.

    ``rows`` holds the active features of each row, ``grades`` its grade. The
    thresholds stay in order because the gaps between them are exponentials.
    """
    row_of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature_of = np.concatenate([*rows, np.empty(0, int)]).astype(int)
    params = np.concatenate([np.zeros(features), [1.0], np.zeros(grade_count - 2)])
    mean = square = np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, first, gaps = params[:features], params[features], np.exp(params[features + 1 :])
        thresholds = np.concatenate([[-np.inf], first + np.cumsum([0, *gaps]), [np.inf]])
        score = np.bincount(row_of, weights[feature_of], len(rows))
        upper, lower = _sigmoid(thresholds[grades + 1] - score), _sigmoid(thresholds[grades] - score)
        likelihood = np.maximum(upper - lower, 1e-12)
        by_upper, by_lower = upper * (1 - upper) / likelihood, -lower * (1 - lower) / likelihood
        by_threshold = np.bincount(grades + 1, by_upper, grade_count + 1) + np.bincount(grades, by_lower, grade_count + 1)
        by_threshold = by_threshold[1:-1]
        after = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([
            np.bincount(feature_of, -(by_upper + by_lower)[row_of], features), after[:1], after[1:] * gaps]) / max(1, len(rows))
        gradient[:features] -= penalty / 100 * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        params = params + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return params[:features], params[features] + np.cumsum([0, *np.exp(params[features + 1 :])])


def train(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> OrdinalModel:
    """Fit on a bounded sample of ``doc_id, text`` with ``doc_id, toxic``; equal texts count once.

    Labels that are null, and labels without a document, are left out. Without
    labels of both kinds nothing can be learned, and all texts get grade 0.
    """
    order = F.xxhash64("doc_id")
    chosen = None
    for toxic in (0, 1):
        part = labels.where(F.col("toxic") == toxic).select("doc_id", "toxic").orderBy(order, "doc_id").limit(sample_documents)
        chosen = part if chosen is None else chosen.unionByName(part)
    words = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", distinct_words("text").alias("words"))
    sample = {(int(r["toxic"]), tuple(r["words"])) for r in words.distinct().collect()}
    sample = sorted(sample)
    toxic = np.array([t for t, _ in sample], int)
    counts: dict[str, list[int]] = {}
    for label, row in sample:
        for word in row:
            counts.setdefault(word, [0, 0])[label] += 1
    sizes = np.maximum(1, np.bincount(toxic, minlength=2))
    ratio = {w: (t + 0.5) / sizes[1] / ((c + 0.5) / sizes[0]) for w, (c, t) in counts.items() if c + t >= MIN_DOCUMENTS}
    if len(set(toxic)) < 2 or not ratio:
        return OrdinalModel({}, np.full(GRADES - 1, 20.0))
    vocabulary = sorted(ratio, key=lambda w: (-abs(np.log(ratio[w])) * np.sqrt(sum(counts[w])), w))[:VOCABULARY]
    index = {w: k for k, w in enumerate(vocabulary)}
    markers = {w for w in vocabulary if ratio[w] >= MARKER_RATIO}
    grades = np.array([label * min(GRADES - 1, max(1, len(markers.intersection(row)))) for label, row in sample])
    weights, thresholds = fit_ordinal([np.array([index[w] for w in row if w in index], int) for _, row in sample],
                                      grades, len(index), GRADES)
    return OrdinalModel(dict(zip(vocabulary, weights.tolist())), thresholds)


def grade(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Add ``severity`` (expected grade) and ``toxic`` to every row, replacing columns of these names."""
    docs = docs.drop("severity", "toxic")
    made = pa.struct([("severity", pa.float64()), ("toxic", pa.bool_())])

    @F.arrow_udf("struct<severity double, toxic boolean>")
    def graded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chances = [model.at_least(t.as_py()) for t in texts]
            yield pa.array([{"severity": float(c.sum()), "toxic": bool(c[0] >= 0.5)} for c in chances], made)

    return docs.withColumn("__graded", graded("text")).select(*[F.col(f"`{c}`") for c in docs.columns], "__graded.*")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document, learned from the labelled ones."""
    docs = documents(spark, tables_dir)
    model = train(docs, read_table(spark, tables_dir, "labels"))
    return grade(docs.select("doc_id", "text"), model).select("doc_id", "severity", "toxic")
