"""Toxicity scores from subword embeddings.

A text is the bag of the character n-grams of its words.  Their embeddings are
averaged and fed to a linear softmax; embeddings and softmax are trained
jointly, in numpy, on a bounded sample of labelled documents.  Misspelt and
inflected words share most n-grams with the words seen in training, so they
share their vectors.  Since everything after the averaging is linear, scoring
needs one number for each n-gram bucket, and runs over all documents in Spark
tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.llm.arrays import NOT_ALNUM, byte_codes, slices, text_bytes
from feedlane.llm.labels import Adam, Sparse, grouped_counts, labelled_features, row_sums, sigmoid
from feedlane.llm.storage import read_documents

#: Lengths in bytes of the n-grams; the edges of a word count as one byte each.
LENGTHS = (3, 4, 5)
BUCKETS = 1 << 17
DIMENSIONS = 8
STEPS = 200
#: Steps that together see each training text once.
BATCHES = 4
#: Documents of each label that training reads at most.
SAMPLE_PER_LABEL = 2000
#: A text's toxic words are few among many, so averages are small; the softmax sees them this many times larger.
SCALE = 100.0
THRESHOLD = 0.3


def subwords(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the bucket of the n-gram at every position, and whether there is one within a word."""
    codes = np.where(NOT_ALNUM[data], np.uint64(0), byte_codes(True)[data])
    edge = codes == 0
    total, inner = np.zeros(len(data), np.uint64), np.ones(len(data), bool)
    for n in range(1, max(LENGTHS) + 1):
        m = len(data) - n + 1
        if m <= 0:
            return
        total, inner = total[:m], inner[:m]
        total = (total + codes[n - 1 :]) * np.uint64(0xD6E8FEB86659FD93)
        total ^= total >> np.uint64(32)
        if n > 2:
            inner = inner & ~edge[n - 2 : n - 2 + m]
        if n in LENGTHS:
            across = (offsets[1:-1, None] - np.arange(1, n)).ravel()
            valid = inner.copy()
            valid[across[(across >= 0) & (across < m)]] = False
            yield (total >> np.uint64(64 - 17)).astype(np.int32), valid


def subword_counts(data: np.ndarray, offsets: np.ndarray) -> Sparse:
    positions = [(np.flatnonzero(valid), buckets) for buckets, valid in subwords(data, offsets)]
    at = np.concatenate([p for p, _ in positions] or [np.zeros(0, np.int64)])
    buckets = np.concatenate([b[p] for p, b in positions] or [np.zeros(0, np.int32)])
    return grouped_counts(np.searchsorted(offsets, at, side="right") - 1, buckets, len(offsets) - 1, BUCKETS)


def train(labels: np.ndarray, bags: Sparse, prior: float, seed: int = 7) -> tuple[np.ndarray, float]:
    """Fit embeddings and softmax; return each bucket's share in the difference of the two classes' outputs, and the bias.

    ``prior`` is the share of label 1 among all labelled documents; the sample
    holds both labels alike and is weighted back to it.
    """
    buckets, counts, bounds = bags
    if len(np.unique(labels)) < 2:
        return np.zeros(BUCKETS, np.float32), -6.0 if not len(labels) or labels[0] == 0 else 6.0
    share = SCALE * counts / np.repeat(np.maximum(1, row_sums(counts, bounds)), np.diff(bounds))
    weight = (np.array([1 - prior, prior]) / np.bincount(labels, minlength=2))[labels]

    draw = np.random.default_rng(seed)
    batches = []
    for texts in np.array_split(draw.permutation(len(labels)), min(BATCHES, len(labels))):
        sizes = np.diff(bounds)[texts]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        entries = np.arange(ends[-1]) + np.repeat(bounds[texts] - ends[:-1], sizes)
        batches.append((buckets[entries], share[entries].astype(np.float32), ends, labels[texts], weight[texts] / weight[texts].sum()))

    embedding = (draw.normal(size=(BUCKETS, DIMENSIONS)) * 0.01).astype(np.float32)
    embedding[np.bincount(buckets, minlength=BUCKETS) == 0] = 0  # never seen, so never trained
    softmax = draw.normal(size=(DIMENSIONS, 2)).astype(np.float32) * 0.5
    bias = np.log(np.array([1 - prior, prior], np.float32))
    adam = Adam([embedding, softmax, bias], 0.02)
    for step in range(STEPS):
        ids, shares, ends, target, weights = batches[step % len(batches)]
        # with two classes only the difference of their outputs counts, and their errors are opposite:
        # one number for each bucket leads through both layers, and one leads back
        apart = softmax[:, 1] - softmax[:, 0]
        output = row_sums(shares * (embedding @ apart)[ids], ends) + bias[1] - bias[0]
        error = (sigmoid(output) - target) * weights
        back = np.bincount(ids, shares * np.repeat(error, np.diff(ends)), BUCKETS).astype(np.float32)
        both = np.array([-1, 1], np.float32)
        adam.update([np.outer(back, apart) + 1e-4 * embedding, np.outer(back @ embedding, both) + 1e-4 * softmax, error.sum() * both])
    return SCALE * embedding @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0])


def score_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """``doc_id, score``: how likely each text has label 1, from 0 to 1.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); training reads at most
    ``per_label`` documents of each label and nothing of a document but its
    text.  Empty and NULL texts score as the bias alone, NULL ids stay NULL,
    and without labels of both kinds every text scores alike.
    """
    known = labels.filter("doc_id is not null and label is not null")
    prior = known.agg(F.avg("label")).first()[0]
    weights, bias = train(*labelled_features(docs, known, subword_counts, per_label), prior=min(0.99, max(0.01, prior or 0.0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, offsets = text_bytes(part.column("text"))
            total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
            for buckets, valid in subwords(data, offsets):
                bounds = np.minimum(offsets, len(valid))
                total += row_sums(np.where(valid, weights[buckets], 0), bounds)
                count += row_sums(valid, bounds)
            score = sigmoid(total / np.maximum(1, count) + bias)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all ``documents``, trained on three quarters of the ids; ``held_out`` marks the others."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    scored = score_toxicity(read_documents(spark, root), labels.filter(~held_out))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
