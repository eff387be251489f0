"""Text quality from graded ratings: cumulative-link (ordinal) regression.

One set of weights over hashed text features gives each text a latent score;
ordered thresholds cut that score into grades:
``P(grade <= k) = sigmoid(threshold[k] - score)``.  All grades share the
weights, so rare grades profit from the others.  The features are the text's
words, and the short patterns in which kinds of characters (upper and lower
case, digits, spaces, each punctuation mark) and repeated words follow each
other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.llm.arrays import mix, slices, text_bytes, word_hashes
from feedlane.llm.labels import Adam, Sparse, grouped_counts, labelled_features, row_sums, sigmoid
from feedlane.llm.storage import read_documents

BUCKETS = 1 << 16
STEPS = 150
#: Bytes of text whose features are found at once, which takes about a hundred times as much memory.
PART_BYTES = 1 << 18
#: Rated documents of each grade that fitting reads at most.
SAMPLE_PER_GRADE = 3000
#: A text is selected if it reaches this grade at least as likely as this.
SELECT_GRADE, SELECT_PROBABILITY = 1, 0.5


def _kinds() -> np.ndarray:
    kinds = np.arange(256, dtype=np.uint64)
    kinds[[*range(97, 123), *range(128, 256)]] = 97
    kinds[65:91] = 65
    kinds[48:58] = 48
    return kinds


KINDS = _kinds()


def text_features(data: np.ndarray, offsets: np.ndarray) -> Sparse:
    """Square roots of the shares of words and of patterns, by bucket."""
    cuts = np.flatnonzero(np.diff(offsets[:-1] // PART_BYTES)) + 1
    parts = [_part_features(data, offsets[a : b + 1]) for a, b in pairwise([0, *cuts.tolist(), len(offsets) - 1])]
    buckets, values, bounds = zip(*parts, strict=True)
    sizes = np.concatenate([np.diff(b) for b in bounds])
    return np.concatenate(buckets), np.concatenate(values), np.concatenate([[0], np.cumsum(sizes)])


def _part_features(data: np.ndarray, offsets: np.ndarray) -> Sparse:
    """Features of the texts between ``offsets``; patterns reach into the bytes that follow."""
    n_rows = len(offsets) - 1
    begin, end = offsets[0], offsets[-1]
    m = max(0, min(end, len(data) - 3) - begin)
    kinds = KINDS[data[begin : begin + m + 2]]
    data, offsets = data[begin:end], offsets - begin
    hashes, rows = word_hashes(data, offsets)
    repeated = [np.zeros(len(hashes), np.uint64) for _ in range(2)]
    for gap, out in enumerate(repeated, 1):
        out[gap:] = (hashes[gap:] == hashes[:-gap]) & (rows[gap:] == rows[:-gap])
    relation = repeated[0] + np.uint64(2) * repeated[1] + np.uint64(7)
    pattern = kinds[:m] + (kinds[1 : m + 1] << np.uint64(8)) + (kinds[2 : m + 2] << np.uint64(16))
    pattern_rows = np.repeat(np.arange(n_rows), np.diff(np.minimum(offsets, m)))
    parts = []
    for keys, at in ((hashes, rows), (relation, rows), (pattern + np.uint64(1 << 40), pattern_rows)):
        buckets, counts, bounds = grouped_counts(at, (mix(keys) >> np.uint64(64 - 16)).astype(np.int64), n_rows, BUCKETS)
        total = np.repeat(np.maximum(1, row_sums(counts, bounds)), np.diff(bounds))
        parts.append((np.repeat(np.arange(n_rows), np.diff(bounds)), buckets, np.sqrt(counts / total)))
    at, buckets, values = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(at, kind="stable")
    return buckets[order], values[order].astype(np.float32), np.searchsorted(at[order], np.arange(n_rows + 1))


class OrdinalModel:
    """Weights by bucket and ordered thresholds; grade k lies between thresholds k - 1 and k."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray) -> None:
        self.weights, self.thresholds = weights, thresholds

    @classmethod
    def fit(cls, grades: np.ndarray, features: Sparse) -> OrdinalModel:
        """Least negative log-likelihood with a small penalty on the weights; grades are 0, 1, ... up to the highest seen."""
        top = int(grades.max()) if len(grades) else 0
        if top < 1:
            return cls(np.zeros(BUCKETS, np.float32), np.full(max(1, top), -6.0))
        buckets, values, bounds = features
        rows = np.repeat(np.arange(len(grades)), np.diff(bounds))
        weights = np.zeros(BUCKETS)
        # the first threshold, and the logarithms of the steps between thresholds
        lowest, steps = np.zeros(1), np.zeros(top - 1)
        balance = (1 / np.maximum(1, np.bincount(grades)))[grades]
        balance /= balance.sum()
        adam = Adam([weights, lowest, steps], 0.1)
        for _ in range(STEPS):
            score = row_sums(weights[buckets] * values, bounds)
            thresholds = np.concatenate([[-np.inf], lowest + np.concatenate([[0], np.cumsum(np.exp(steps))]), [np.inf]])
            upper, lower = sigmoid(thresholds[grades + 1] - score), sigmoid(thresholds[grades] - score)
            likelihood = np.maximum(upper - lower, 1e-9)
            up, down = balance * upper * (1 - upper) / likelihood, balance * lower * (1 - lower) / likelihood
            by_threshold = np.bincount(grades, down, top + 1)[1:] - np.bincount(grades, up, top + 1)[:-1]
            above = np.cumsum(by_threshold[::-1])[::-1]
            slope = up - down
            adam.update([np.bincount(buckets, slope[rows] * values, BUCKETS) + 1e-5 * weights, above[:1], above[1:] * np.exp(steps)])
        return cls(weights.astype(np.float32), lowest + np.concatenate([[0], np.cumsum(np.exp(steps))]))

    def tails(self, features: Sparse) -> np.ndarray:
        """For each text, the probabilities of reaching grade 1, 2, ... at least."""
        buckets, values, bounds = features
        score = row_sums(self.weights[buckets] * values, bounds)
        return sigmoid(score[:, None] - self.thresholds[None, :])


def fit_quality(docs: DataFrame, ratings: DataFrame, per_grade: int = SAMPLE_PER_GRADE) -> OrdinalModel:
    """Fit on at most ``per_grade`` documents of each grade; ``ratings`` has ``doc_id`` and ``label`` (0 is worst)."""
    return OrdinalModel.fit(*labelled_features(docs, ratings, text_features, per_grade))


def score_quality(docs: DataFrame, model: OrdinalModel, select_grade: int = SELECT_GRADE) -> DataFrame:
    """All columns of ``docs`` and ``quality``: expected grade, and the probability of reaching ``select_grade``.

    Empty and NULL texts have no features and score as such; nothing is
    dropped.  ``quality`` replaces a column of that name.
    """
    columns = [c for c in docs.columns if c != "quality"]
    tail = min(max(1, select_grade), len(model.thresholds)) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            tails = model.tails(text_features(*text_bytes(part.column("text"))))
            quality = pa.StructArray.from_arrays([pa.array(tails.sum(1)), pa.array(tails[:, tail])], ["expected_grade", "select_probability"])
            yield pa.RecordBatch.from_arrays([*part.columns, quality], [*columns, "quality"])

    rows = docs.select(*columns)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(run, f"{fields}, quality struct<expected_grade:double,select_probability:double>")


def select_documents(docs: DataFrame, ratings: DataFrame, probability: float = SELECT_PROBABILITY) -> DataFrame:
    """The documents that reach ``SELECT_GRADE`` with at least this probability, with their ``quality``."""
    return score_quality(docs, fit_quality(docs, ratings)).filter(F.col("quality.select_probability") >= probability)


def document_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Grades from the ``labels`` table: 0 poor text, 1 sound but toxic, 2 good."""
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    grade = F.when(F.col("quality") == 0, 0).when((F.col("quality") == 1) & (F.col("toxic") == 1), 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("label"))


def selected_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` worth training on: ``doc_id, expected_grade, select_probability``."""
    selected = select_documents(read_documents(spark, root).select("doc_id", "text"), document_ratings(spark, root))
    return selected.select("doc_id", "quality.*")
