"""Packing of documents into training windows by lexical retrieval.

Documents are encoded once and stored.  Each task reads its share of them in
shards and builds a BM25 index of a shard.  The first unused document is a
window's seed; the index returns the unused documents most like it, which fill
the window one after the other.  The last one is cut where the window ends,
and what is left of it seeds the next window, so windows are full.  How rare a
token is counts over the whole corpus, not the shard.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.llm.arrays import slices
from feedlane.llm.storage import read_documents, stored
from feedlane.llm.tokenizing import column_encoder

WINDOW = 4096
END_ID = 2
#: Bytes of text encoded at once: more of it repeats more words.
ENCODED_BYTES = 4 << 20
#: Tokens in a shard of the index.
SHARD_TOKENS = 2_000_000
#: A seed is searched by its tokens of most weight.
QUERY_TOKENS = 48
K1, B = 1.2, 0.75

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id, ids``: each text's token ids as little-endian 32-bit integers, then ``end_id``."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = column_encoder(tokenizer)
        for part in slices(batches, "text", ENCODED_BYTES):
            texts = [t or "" for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), encoder.encode_column(texts, end)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids binary")


@dataclass
class CorpusStatistics:
    """Documents, tokens, and how many documents hold each token id."""

    documents: int
    tokens: int
    holding: np.ndarray

    @classmethod
    def of(cls, encoded: DataFrame) -> "CorpusStatistics":
        """Counted over all documents; what reaches the driver is one row for each id of the vocabulary."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            holding, documents, tokens = np.zeros(1 << 16, np.int64), 0, 0
            last = np.zeros(1 << 16, np.int64)
            for batch in batches:
                for ids in batch.column("ids"):
                    ids = np.frombuffer(ids.as_buffer(), "<u4")
                    if ids.max() >= len(holding):
                        holding = np.concatenate([holding, np.zeros(ids.max() + 1, np.int64)])
                        last = np.zeros_like(holding)
                    # an id counts once, where it stands last
                    places = np.arange(len(ids))
                    last[ids] = places
                    holding[ids[last[ids] == places]] += 1
                    documents, tokens = documents + 1, tokens + len(ids)
            used = np.flatnonzero(holding)
            yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *used]), pa.array([documents, tokens, *holding[used]])], ["id", "n"])

        totals = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
        counts = {r.id: r.n for r in totals}
        holding = np.zeros(max(counts, default=0) + 1, np.int64)
        for i, n in counts.items():
            if i >= 0:
                holding[i] = n
        return cls(counts.get(-2, 0), counts.get(-1, 0), holding)

    def rarity(self) -> np.ndarray:
        return np.log1p((self.documents - self.holding + 0.5) / (self.holding + 0.5)).astype(np.float32)


class Shard:
    """A BM25 index of some documents, which knows the ones already used."""

    def __init__(self, documents: list[np.ndarray], rarity: np.ndarray, mean_length: float) -> None:
        self.used = np.zeros(len(documents), bool)
        terms, owners, weights, self.queries = [], [], [], []
        for at, ids in enumerate(documents):
            distinct, counts = np.unique(ids, return_counts=True)
            weight = rarity[distinct] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * len(ids) / mean_length))
            terms.append(distinct)
            owners.append(np.full(len(distinct), at, np.int32))
            weights.append(weight.astype(np.float32))
            heavy = np.argpartition(-weight, QUERY_TOKENS)[:QUERY_TOKENS] if len(weight) > QUERY_TOKENS else slice(None)
            self.queries.append(distinct[heavy])
        term = np.concatenate(terms)
        order = np.argsort(term, kind="stable")
        self.owners, self.weights = np.concatenate(owners)[order], np.concatenate(weights)[order]
        self.terms, self.bounds = np.unique(term[order], return_index=True)
        self.bounds = np.append(self.bounds, len(term))

    def neighbours(self, query: np.ndarray) -> Iterator[int]:
        """Unused documents, those most like the query first, then the rest in order."""
        at = np.searchsorted(self.terms, query)
        at = at[at < len(self.terms)]
        at = at[np.isin(self.terms[at], query)]
        if len(at):
            spans = [slice(self.bounds[k], self.bounds[k + 1]) for k in at]
            scores = np.bincount(np.concatenate([self.owners[s] for s in spans]), np.concatenate([self.weights[s] for s in spans]), len(self.used))
            scores[self.used] = 0
            best = np.argpartition(-scores, 32)[:32] if len(scores) > 32 else np.arange(len(scores))
            for k in best[np.argsort(-scores[best], kind="stable")].tolist():
                if scores[k] > 0 and not self.used[k]:
                    yield k
            yield from (k for k in np.argsort(-scores, kind="stable").tolist() if not self.used[k])
        yield from np.flatnonzero(~self.used).tolist()


class Packer:
    """Fills windows with pieces of documents; ``pieces`` collects them."""

    def __init__(self, window: int, sequence: int) -> None:
        self.window, self.sequence, self.filled, self.pieces = window, sequence, 0, []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Append a document, cut wherever a window ends."""
        start = 0
        while start < len(ids):
            length = min(self.window - self.filled, len(ids) - start)
            self.pieces.append((doc_id, start, length, ids[start : start + length].tobytes(), len(ids), self.sequence, self.filled))
            start, self.filled = start + length, self.filled + length
            if self.filled == self.window:
                self.sequence, self.filled = self.sequence + 1, 0

    def finish(self) -> None:
        """Cut an unfilled last window into sequences whose lengths are powers of two, which need no padding."""
        last = [p for p in self.pieces if p[5] == self.sequence]
        self.pieces = self.pieces[: len(self.pieces) - len(last)]
        rest, room, offset = self.filled, 0, 0
        for doc_id, start, length, ids, total, *_ in last:
            while length:
                if not room:
                    room, offset = 1 << (rest.bit_length() - 1), 0
                    self.sequence += 1
                take = min(room, length)
                self.pieces.append((doc_id, start, take, ids[: 4 * take], total, self.sequence, offset))
                start, length, ids = start + take, length - take, ids[4 * take :]
                room, rest, offset = room - take, rest - take, offset + take


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens: one row per piece of a document.

    ``start`` and ``length`` say which of the document's ``doc_tokens`` ids the
    piece holds, ``ids`` are they (32-bit, little-endian), and ``offset`` is its
    place in sequence ``sequence_id``.  Every id is in exactly one piece.  Each
    task leaves at most one window unfilled, which is cut into shorter
    sequences of power-of-two lengths.  NULL and empty texts are their end id
    alone, repeated rows are packed each, and NULL ids stay NULL.
    """
    encoded = stored(encode_documents(docs, tokenizer, end_id), "encoded")
    corpus = CorpusStatistics.of(encoded)
    rarity, mean_length = corpus.rarity(), corpus.tokens / max(1, corpus.documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, query = Packer(window, TaskContext.get().partitionId() << 32), np.zeros(0, np.uint32)

        def shards() -> Iterator[tuple[list, list]]:
            doc_ids, documents, size = [], [], 0
            for batch in batches:
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                    doc_ids.append(doc_id)
                    documents.append(np.frombuffer(ids.as_py(), "<u4"))
                    size += len(documents[-1])
                    if size >= SHARD_TOKENS:
                        yield doc_ids, documents
                        doc_ids, documents, size = [], [], 0
            if documents:
                yield doc_ids, documents

        def rows() -> pa.RecordBatch:
            done, packer.pieces = packer.pieces, [p for p in packer.pieces if p[5] == packer.sequence]
            done = done[: len(done) - len(packer.pieces)]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), PIECE_TYPES, strict=True)], PIECE_NAMES) if done else NO_PIECES

        for doc_ids, documents in shards():
            shard, following = Shard(documents, rarity, mean_length), iter(())
            seeded = -1
            for _ in range(len(documents)):
                if packer.sequence != seeded or packer.filled == 0:
                    # a new window: its seed is what was cut at the end of the last one, or else the first unused document
                    seeded, following = packer.sequence, shard.neighbours(query if packer.filled else query[:0])
                at = next(k for k in following if not shard.used[k])
                shard.used[at] = True
                if packer.filled == 0:
                    query, seeded = shard.queries[at], -1
                before = packer.sequence
                packer.add(doc_ids[at], documents[at])
                if packer.sequence != before:
                    query = shard.queries[at]
                if len(packer.pieces) >= 2000:
                    yield rows()
            yield rows()
        packer.finish()
        packer.sequence += 1
        yield rows()

    return encoded.mapInArrow(run, PIECES)


PIECE_NAMES = [field.split()[0] for field in PIECES.split(", ")]
PIECE_TYPES = [pa.binary() if name == "ids" else pa.int64() for name in PIECE_NAMES]
NO_PIECES = pa.RecordBatch.from_arrays([pa.array([], t) for t in PIECE_TYPES], PIECE_NAMES)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """All ``documents``, packed; each piece with the CRC-32 of its ids instead of the ids."""
    pieces = pack_documents(read_documents(spark, root), tokenizer or default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
