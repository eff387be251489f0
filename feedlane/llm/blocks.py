"""Blocks of documents, and the keys that blocks have in common.

Finding what documents share starts from hashed keys (word shingles, sampled
byte strings), most of which no other document has.  Documents are stored in
blocks of about a MB.  Each block sends its distinct keys once, as bare sorted
numbers, to the buckets of a shuffle; a bucket finds the keys that came from
several blocks and answers with one bit for each key.  A key that a third of
all documents have is thus sent once by each block, and only what is truly
shared goes on to the costly steps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlane.llm.arrays import slices, text_bytes
from feedlane.llm.storage import stored

BLOCK_BYTES = 1 << 20
#: Keys that a bucket of the shuffle holds, about.
BUCKET_KEYS = 3_000_000

BLOCKS = "block long, ids array<long>, lengths array<int>, size long, text binary"


@dataclass
class Block:
    """Documents' ids (None where NULL), all their UTF-8 bytes, and the offsets at which each begins."""

    number: int
    ids: list
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch) -> Iterator[tuple[Block, dict]]:
        """The blocks of a batch, each with the batch's other columns."""
        for row in range(batch.num_rows):
            values = {name: column[row] for name, column in zip(batch.schema.names, batch.columns, strict=True)}
            text = pa.decompress(values.pop("text").as_buffer(), values.pop("size").as_py(), "zstd")
            lengths = values.pop("lengths").values.to_numpy()
            yield cls(values.pop("block").as_py(), values.pop("ids").as_py(), np.frombuffer(text, np.uint8), np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])), values

    def parts(self) -> Iterator[tuple[int, Block]]:
        """The block cut into smaller ones of about ``BLOCK_BYTES``, whole documents only, each with the place of its first document."""
        cuts = np.flatnonzero(np.diff(self.offsets[:-1] // BLOCK_BYTES)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(self.ids)], strict=True):
            offsets = self.offsets[a : b + 1]
            yield int(a), Block(self.number, self.ids[a:b], self.data[offsets[0] : offsets[-1]], offsets - offsets[0])


def store_blocks(docs: DataFrame, name: str, size: int = BLOCK_BYTES) -> DataFrame:
    """Store ``doc_id`` and ``text`` of all documents in blocks of about ``size`` bytes; NULL texts are empty.

    A struct column ``rest`` of the documents is kept along, as an array.
    """
    kept = [c for c in docs.columns if c == "rest"]
    schema = BLOCKS + "".join(f", rest array<{docs.schema['rest'].dataType.simpleString()}>" for _ in kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for part in slices(batches, "text", size):
            data, offsets = text_bytes(part.column("text"))
            whole = lambda column: pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([number]),
                    whole(part.column("doc_id")),
                    whole(pa.array(np.diff(offsets), pa.int32())),
                    pa.array([len(data)]),
                    pa.array([pa.compress(data.tobytes(), "zstd", asbytes=True)], pa.binary()),
                    *(whole(part.column(c)) for c in kept),
                ],
                ["block", "ids", "lengths", "size", "text", *kept],
            )
            number += 1

    return stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *kept).mapInArrow(run, schema), name)


_KEYS = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("keys", pa.binary())])
_FOUND = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("shared", pa.binary())])


def bucket_bits(blocks: DataFrame, bytes_per_key: float) -> int:
    """Bits that number the buckets, so that each holds about ``BUCKET_KEYS`` keys."""
    total = blocks.agg(F.sum("size")).first()[0] or 0
    return max(2, int(total / bytes_per_key / BUCKET_KEYS).bit_length())


def with_shared_keys(blocks: DataFrame, keys_of: Callable[[Block], np.ndarray], bits: int, spread: bool = False) -> DataFrame:
    """``blocks`` with ``shared``: for each bucket, which of the block's distinct keys other blocks have too.

    ``keys_of`` gives a block's keys as evenly spread 64-bit numbers.  A key
    counts by its bucket and its next 32 bits, so a few keys may be taken for
    shared that are not.  With ``spread``, answers also say how many blocks
    have each shared key, as a power of two.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, _ in Block.read(batch):
                keys = np.unique(keys_of(block))
                low = (keys >> np.uint64(32 - bits)).astype("<u4")
                edges = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
                rows = [{"bucket": k, "block": block.number, "keys": low[a:b].tobytes()} for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, _KEYS)

    def find(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(k.as_buffer(), "<u4") for k in table["keys"]]
        # a block's keys may agree in these 32 bits; only other blocks' count
        merged = np.sort(np.concatenate([np.unique(p) for p in parts]))
        several, counts = np.unique(merged[1:][merged[1:] == merged[:-1]], return_counts=True)
        level = np.log2(counts + 1).astype(np.uint8)
        masks = []
        for part in parts:
            at = np.minimum(np.searchsorted(several, part), max(0, len(several) - 1))
            found = several[at] == part if len(several) else np.zeros(len(part), bool)
            masks.append(np.packbits(found).tobytes() + (level[at[found]].tobytes() if spread else b""))
        return pa.Table.from_arrays([table["block"], table["bucket"], pa.array(masks, pa.binary())], schema=_FOUND)

    sent = blocks.mapInArrow(send, "bucket int, block long, keys binary")
    found = sent.groupBy("bucket").applyInArrow(find, "block long, bucket int, shared binary")
    answers = found.groupBy("block").agg(F.collect_list(F.struct("bucket", "shared")).alias("shared"))
    return blocks.join(answers, "block", "left")


def shared_with_others(keys: np.ndarray, answers: pa.Scalar, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For each key, its number among the block's distinct keys; and for each of those, 0 if no other block has it.

    For keys that other blocks have, it is the power of two that
    ``with_shared_keys`` was asked for, or 1.
    """
    distinct, number = np.unique(keys, return_inverse=True)
    shared = np.zeros(len(distinct), np.uint8)
    edges = np.searchsorted(distinct >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    for answer in answers.as_py() or []:
        a, b = edges[answer["bucket"]], edges[answer["bucket"] + 1]
        answer = np.frombuffer(answer["shared"], np.uint8)
        shared[a:b] = np.unpackbits(answer, count=b - a)
        levels = answer[(b - a + 7) // 8 :]
        if len(levels):
            shared[a:b][shared[a:b] > 0] = levels
    return number, shared


def in_several_rows(number: np.ndarray, rows: np.ndarray, n_distinct: int) -> np.ndarray:
    """For each distinct key of a block, whether several of its documents have it."""
    lowest, highest = np.full(n_distinct, np.iinfo(np.int64).max), np.full(n_distinct, -1)
    np.minimum.at(lowest, number, rows)
    np.maximum.at(highest, number, rows)
    return highest > lowest
