"""Sparse text features of labelled documents, gathered to fit a small model.

Fitting reads a bounded sample: at most ``limit`` documents of each label,
chosen by a hash of their ids.  Everything else covers all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlane.llm.arrays import slices, text_bytes

#: (buckets, values, row bounds) of a slice of texts.
Sparse = tuple[np.ndarray, np.ndarray, np.ndarray]


def grouped_counts(rows: np.ndarray, buckets: np.ndarray, n_rows: int, n_buckets: int) -> Sparse:
    """How often each row has each bucket."""
    keys, counts = np.unique(rows.astype(np.int64) * n_buckets + buckets, return_counts=True)
    bounds = np.searchsorted(keys, np.arange(n_rows + 1, dtype=np.int64) * n_buckets)
    return (keys % n_buckets).astype(np.int32), counts.astype(np.float32), bounds


def labelled_features(docs: DataFrame, labels: DataFrame, features: Callable[[np.ndarray, np.ndarray], Sparse], limit: int) -> tuple[np.ndarray, Sparse]:
    """Labels and features of the sample; ``labels`` has ``doc_id`` and an integer ``label``.

    Rows with a NULL id or label are left out; a document labelled twice
    counts with its highest label.
    """
    spark = docs.sparkSession
    labels = labels.filter("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    chosen = []
    for (label,) in labels.select("label").distinct().orderBy("label").collect():
        chosen += labels.filter(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).collect()
    sample = F.broadcast(spark.createDataFrame(chosen, "doc_id long, label int"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            buckets, values, bounds = features(*text_bytes(part.column("text")))
            bounds = pa.array(bounds, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column("label"), pa.ListArray.from_arrays(bounds, pa.array(buckets)), pa.ListArray.from_arrays(bounds, pa.array(values))],
                ["label", "buckets", "values"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(sample, "doc_id").select("label", "text")
    table = rows.mapInArrow(run, "label int, buckets array<int>, values array<float>").toArrow().combine_chunks()
    if not table.num_rows:
        return np.zeros(0, int), (np.zeros(0, np.int32), np.zeros(0, np.float32), np.zeros(1, np.int64))
    lists = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in table.columns]
    bounds = lists[1].offsets.to_numpy().astype(np.int64)
    return lists[0].to_numpy(), (lists[1].values.to_numpy(), lists[2].values.to_numpy(), bounds)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the values between consecutive bounds; empty rows give 0."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Adam:
    """Adam steps for a list of arrays, changed in place."""

    def __init__(self, parameters: list[np.ndarray], rate: float) -> None:
        self.parameters, self.rate, self.step = parameters, rate, 0
        self.mean, self.square = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]

    def update(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        for p, g, m, v in zip(self.parameters, gradients, self.mean, self.square, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= self.rate * (m / (1 - 0.9**self.step)) / (np.sqrt(v / (1 - 0.99**self.step)) + 1e-8)
