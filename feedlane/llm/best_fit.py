"""Best-fit packing of whole documents by the sum-of-squares rule.

A document goes into the open sequence for which the squared counts of open
sequences per remaining gap become smallest in sum, so that no gap becomes
common and gaps of every size stay at hand.  A new sequence is opened only if
no open one has room.

Documents are dealt by a hash into groups of some ten thousand, and each group
is packed on its own, longest documents first.  What is remembered of a group
is only how many tokens its open sequences have left; rows pass through, with
their place in their sequence.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.llm.arrays import slices
from feedlane.llm.byte_level import byte_level_encoder
from feedlane.llm.storage import read_documents

WINDOW = 1024
END_ID = 2
#: Text bytes in a group, about.
GROUP_BYTES = 32 << 20

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Each document's ids and ``end_id``, whole if ``window`` holds them; longer ones in full pieces after a first shorter one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer)
        for part in slices(batches, "text"):
            rows = []
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True):
                ids = np.append(encoder.ids(text or ""), end_id).astype("<u4")
                starts = [0, *range(len(ids) % window or window, len(ids), window)]
                rows += [(doc_id, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True))]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], [f.split()[0] for f in PIECES.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


class SumOfSquares:
    """Places items of up to ``window`` tokens; ``open[g]`` holds the sequences with ``g`` tokens left."""

    def __init__(self, window: int, first: int) -> None:
        self.window, self.following = window, first
        self.open: list[list[int]] = [[] for _ in range(window)]
        self.counts = np.zeros(window, np.int64)

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes the item, and the item's offset there."""
        gaps = np.flatnonzero(self.counts[length:]) + length
        if len(gaps):
            # what the sum of squares changes by: one sequence less with gap g, one more with gap g - length
            change = 2 * (self.counts[gaps - length] - self.counts[gaps] + 1)
            if gaps[0] == length:  # filled up: it is no longer open
                change[0] = 1 - 2 * self.counts[length]
            gap = int(gaps[change.argmin()])
            sequence = self.open[gap].pop()
            self.counts[gap] -= 1
        else:
            gap, sequence = self.window, self.following
            self.following += 1
        if gap > length:
            self.open[gap - length].append(sequence)
            self.counts[gap - length] += 1
        return sequence, self.window - gap


def pack_best_fit(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pack all documents into few sequences of at most ``window`` tokens: one row per piece.

    Columns are those of ``token_pieces`` (``ids`` are 32-bit little-endian)
    with ``sequence_id`` and ``offset``, the piece's place in its sequence,
    which has no gaps.  ``tokenizer`` is the path of a byte-level vocabulary
    that every executor can read.  NULL and empty texts are their end id alone,
    repeated rows are packed each, NULL ids stay NULL, no rows give no rows,
    and other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    # the ids are part of the hash, so that rows without an id are dealt out too
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids"), F.lit(size // GROUP_BYTES + 1))
    pieces = token_pieces(docs, tokenizer, window, end_id).withColumn("group", group)
    pieces = pieces.repartition("group").sortWithinPartitions("group", F.desc("length"), "doc_id", "piece")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, packer = None, None
        for batch in batches:
            places = []
            for group, length in zip(batch["group"].to_pylist(), batch["length"].to_pylist(), strict=True):
                if group != current:
                    current, packer = group, SumOfSquares(window, group << 32)
                places.append(packer.place(length))
            sequences, offsets = zip(*places, strict=True) if places else ((), ())
            kept = batch.drop_columns(["group"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())], [*kept.schema.names, "sequence_id", "offset"])

    return pieces.mapInArrow(pack, f"{PIECES}, sequence_id long, offset long")


def best_fit_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """All ``documents``, packed; each piece with the CRC-32 of its ids instead of the ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_best_fit(read_documents(spark, root), tokenizer)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
