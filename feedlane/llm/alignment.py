"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens.  Wherever a token of each ends
at the same byte, the text falls into groups, and inside a group every token
overlaps some of the other's.

A long text is cut into byte ranges, which Spark deals over its tasks.  A
range has the tokens that end in it, and what it knows of the groups is a
``Fragment``: tokens up to its first common end, which belong to a group that
may have begun earlier, groups it holds as a whole, and tokens after its last
common end.  Joining neighbours is associative, so a tree of joins closes the
groups that reach across ranges.  What the tree carries is only those few.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from feedlane.llm.arrays import slices
from feedlane.llm.byte_level import byte_level_encoder
from feedlane.llm.storage import read_documents, stored

#: Characters in a range of a long text.
RANGE = 1 << 19
#: Text bytes that are aligned together.
BLOCK_BYTES = 4 << 20
#: Fragments that one step of the tree joins.
FAN_IN = 32
#: Characters to look through, on either side of a cut, for a place where no token reaches across.
REACH = 1 << 14

#: Neither tokenizer joins a character that is no white space with a space after it.
_APART = re.compile(r"(?<=\S)(?= )")

RANGES = "doc long, doc_id long, part int, parts int, text string, skip int, take int"
TOKENS = "doc long, doc_id long, part int, parts int, sound boolean, a binary, b binary, a_start int, b_start int"
SPANS = "doc long, doc_id long, part int, place int, parts int, a binary, b binary"


@dataclass
class Tokens:
    """Ids of both tokenizers over one stretch of bytes."""

    a: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))
    b: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(np.concatenate([self.a, other.a]), np.concatenate([self.b, other.b]))

    @classmethod
    def read(cls, a: bytes, b: bytes) -> Tokens:
        return cls(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32))


@dataclass
class Fragment:
    """What some neighbouring byte ranges know of a text's groups.

    ``head`` is open to the left.  Without any common end (``closed`` false)
    all tokens are in it.  ``joined`` are groups closed by joining, each with
    the number of the range in which it ends.
    """

    head: Tokens
    closed: bool = False
    tail: Tokens = field(default_factory=Tokens)
    part: int = 0
    joined: list[tuple[int, Tokens]] = field(default_factory=list)

    def __add__(self, other: Fragment) -> Fragment:
        if not self.closed:
            return replace(other, head=self.head + other.head)
        if not other.closed:
            return replace(self, tail=self.tail + other.head)
        return Fragment(self.head, True, other.tail, self.part, [*self.joined, (other.part, self.tail + other.head), *other.joined])


class Pair:
    """Both tokenizers: a byte-level vocabulary, and a ``sentencepiece`` model that puts a space before each text."""

    def __init__(self, first: str, second: str) -> None:
        self.first, self.second = byte_level_encoder(first), SentencePieceProcessor(model_file=second)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError(f"pieces of {second} reach from one word into the next")
        byte = re.compile(r"<0x([0-9A-F]{2})>")
        self.a_bytes = self.first.token_bytes
        self.b_bytes = [bytes.fromhex(m[1]) if (m := byte.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces]
        self.a_sizes, self.b_sizes = (np.array([*map(len, tokens)], np.int64) for tokens in (self.a_bytes, self.b_bytes))

    def encode(self, text: str) -> tuple[Tokens, bool]:
        """Ids of a text that begins with a space, and whether both tokenizers keep its bytes."""
        a, b = self.first.plain_ids(text), self.second.encode(text[1:], num_threads=1)
        data = text.encode()
        sound = b"".join(map(self.b_bytes.__getitem__, b)) == data == b"".join(map(self.a_bytes.__getitem__, a.tolist()))
        return Tokens(a, np.array(b, np.uint32)), sound

    def ends(self, tokens: Tokens, a_start: int = 0, b_start: int = 0) -> tuple[np.ndarray, np.ndarray]:
        return a_start + np.cumsum(self.a_sizes[tokens.a]), b_start + np.cumsum(self.b_sizes[tokens.b])


@cache
def tokenizer_pair(first: str, second: str) -> Pair:
    """One pair for each Python worker."""
    return Pair(first, second)


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary(), "string": pa.string()}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields, strict=True)], [n for n, _ in fields])


def cut_ranges(text: str, size: int = RANGE) -> list[tuple[str, int, int]]:
    """Ranges of a text that begins with a space: each with text around it, and the bytes at which it begins and ends there.

    What is around a range ends where no token reaches across, so that its own
    tokens come out as in the whole text.  A cut for which there is no such
    place near is left out.
    """
    cuts = []
    for at in range(size, len(text), size):
        before = [m.start() for m in _APART.finditer(text, max(0, at - REACH), at)]
        after = _APART.search(text, at, at + REACH)
        if before and after and before[-1] > (cuts[-1][1] if cuts else 0):
            cuts.append((before[-1], at, after.start()))
    length = lambda begin, end: len(text[begin:end].encode())
    edges = [(0, 0, 0), *cuts, (len(text),) * 3]
    return [(text[begin:until], length(begin, low), length(begin, high)) for (begin, low, _), (_, high, until) in zip(edges[:-1], edges[1:], strict=True)]


def encode_short(batches: Iterator[pa.RecordBatch], pair: Pair) -> Iterator[pa.RecordBatch]:
    """``SPANS`` of whole texts; those without text, or whose bytes a tokenizer doesn't keep, have no tokens."""
    for batch in slices(batches, "text", BLOCK_BYTES):
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            tokens, sound = pair.encode(f" {text}") if text else (Tokens(), False)
            tokens = tokens if sound else Tokens()
            rows.append((None, doc_id, 0, 0, 1, tokens.a.tobytes(), tokens.b.tobytes()))
        yield _table(rows, SPANS)


def encode_ranges(docs: DataFrame, first: str, second: str, size: int = RANGE) -> DataFrame:
    """``TOKENS``: the ids of each byte range, and where its first tokens begin, counted from the range's begin."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ranges = cut_ranges(f" {text}", size)
                rows += [(doc, doc_id, part, len(ranges), *r) for part, r in enumerate(ranges)]
                doc += 1
            yield _table(rows, RANGES)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(first, second)
        for batch in slices(batches, "text"):
            rows = []
            for doc, doc_id, part, parts, text, skip, take in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                tokens, sound = pair.encode(text)
                own, begins = [], []
                for ids, ends in zip((tokens.a, tokens.b), pair.ends(tokens), strict=True):
                    low, high = np.searchsorted(ends, (skip, take), side="right")
                    own.append(ids[low:high].tobytes())
                    begins.append(int(ends[low - 1] if low else 0) - skip)
                rows.append((doc, doc_id, part, parts, sound, *own, *begins))
            yield _table(rows, TOKENS)

    ranges = stored(docs.mapInArrow(cut, RANGES), "ranges")
    return stored(ranges.repartition("doc", "part").mapInArrow(encode, TOKENS), "tokens")


def fragment(tokens: Tokens, a_ends: np.ndarray, b_ends: np.ndarray, part: int) -> tuple[Fragment, Tokens]:
    """A byte range's fragment, and the tokens of the groups that it holds as a whole."""
    common = np.intersect1d(a_ends, b_ends, assume_unique=True)
    if part == 0:  # the text's begin is where both begin
        common = np.concatenate([[0], common])
    if not len(common):
        return Fragment(tokens, part=part), Tokens()
    a, b = (np.searchsorted(ends, (common[0], common[-1]), side="right") for ends in (a_ends, b_ends))
    head, whole, tail = (Tokens(tokens.a[i:j], tokens.b[k:m]) for i, j, k, m in ((0, a[0], 0, b[0]), (*a, *b), (a[1], None, b[1], None)))
    return Fragment(head, True, tail, part), whole


def whole_groups(encoded: DataFrame, first: str, second: str) -> DataFrame:
    """``SPANS`` of texts in ranges: stretches that begin and end with a group; ``part`` and ``place`` order a text's."""
    unsound = encoded.groupBy("doc", "doc_id").agg(F.every("sound").alias("sound")).filter("not sound").drop("sound")
    long = encoded.join(unsound.select("doc"), "doc", "left_anti")
    fragments = "doc long, doc_id long, parts int, part int, ending int, closed boolean, a binary, b binary, tail_a binary, tail_b binary, joined array<struct<part:int,a:binary,b:binary>>"
    names = [f.split()[0] for f in fragments.split(", ")]

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = tokenizer_pair(first, second)
        for frame in frames:
            rows = []
            for r in frame.itertuples(index=False):
                tokens = Tokens.read(r.a, r.b)
                own, whole = fragment(tokens, *pair.ends(tokens, r.a_start, r.b_start), r.part)
                rows.append((*row_of(own, r), whole.a.tobytes(), whole.b.tobytes()))
            yield pd.DataFrame(rows, columns=[*names, "whole_a", "whole_b"])

    def row_of(x: Fragment, r) -> tuple:
        joined = [{"part": part, "a": t.a.tobytes(), "b": t.b.tobytes()} for part, t in x.joined]
        return r.doc, r.doc_id, r.parts, r.part, x.part, x.closed, x.head.a.tobytes(), x.head.b.tobytes(), x.tail.a.tobytes(), x.tail.b.tobytes(), joined

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        rows = list(frame.sort_values("part").itertuples(index=False))
        total = None
        for r in rows:
            own = Fragment(Tokens.read(r.a, r.b), r.closed, Tokens.read(r.tail_a, r.tail_b), r.ending, [(j["part"], Tokens.read(j["a"], j["b"])) for j in r.joined])
            total = own if total is None else total + own
        return pd.DataFrame([row_of(total, rows[0])], columns=names).assign(part=rows[0].part // FAN_IN)

    split_up = stored(long.mapInPandas(split, f"{fragments}, whole_a binary, whole_b binary"), "fragments")
    tree, width = split_up.select(*names), split_up.agg(F.max("parts")).first()[0] or 0
    while width > 1:
        tree, width = tree.groupBy("doc", F.expr(f"part div {FAN_IN}")).applyInPandas(join, fragments), -(-width // FAN_IN)
    closed = tree.select("doc", "doc_id", "parts", F.explode("joined").alias("j"))
    whole = split_up.select("doc", "doc_id", "part", F.lit(1).alias("place"), "parts", F.col("whole_a").alias("a"), F.col("whole_b").alias("b"))
    across = closed.select("doc", "doc_id", "j.part", F.lit(0).alias("place"), "parts", "j.a", "j.b")
    empty = F.lit(b"")
    none = unsound.select("doc", "doc_id", *(F.lit(k).alias(c) for c, k in (("part", 0), ("place", 0), ("parts", 1))), empty.alias("a"), empty.alias("b"))
    return whole.unionByName(across).unionByName(none)


@cache
def _digits() -> tuple[np.ndarray, np.ndarray]:
    """For each number below 100,000 its decimal digits, right-aligned in five bytes, and how many they are."""
    numbers = np.arange(100_000)
    return (numbers[:, None] // 10 ** np.arange(4, -1, -1) % 10 + 48).astype(np.uint8), np.searchsorted([10, 100, 1000, 10_000], numbers, side="right") + 1


def described_groups(tokens: Tokens, a_groups: np.ndarray, b_groups: np.ndarray) -> bytes:
    """``a1,a2|b1;a3|b2,b3``: ids in order, a comma between tokens, a bar between tokenizers, a semicolon between groups."""
    a_groups, b_groups = a_groups.astype(np.int64), b_groups.astype(np.int64)
    # a token comes after all of the earlier groups', and one of b after those of a in its group
    at_a = np.arange(len(a_groups)) + np.searchsorted(b_groups, a_groups)
    at_b = np.arange(len(b_groups)) + np.searchsorted(a_groups, b_groups, side="right")
    ids = np.zeros(len(at_a) + len(at_b), np.int64)
    ids[at_a], ids[at_b] = tokens.a, tokens.b
    after = np.full(len(ids), ord(","), np.uint8)
    after[at_a[np.flatnonzero(np.diff(a_groups, append=-1))]] = ord("|")
    after[at_b[np.flatnonzero(np.diff(b_groups, append=-1))]] = ord(";")
    digits, length = _digits()
    cells = np.column_stack([digits[ids], after])
    return cells[np.arange(6) >= 5 - length[ids, None]].tobytes()[:-1]


ALIGNED = "doc long, doc_id long, part int, place int, parts int, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups binary"


def align_spans(batches: Iterator[pa.RecordBatch], pair: Pair) -> Iterator[pa.RecordBatch]:
    """Blocks of aligned stretches: ``rows`` (``ALIGNED``), the distinct ``links`` between ids with their ``counts``, and which link each overlap is."""
    block = TaskContext.get().partitionId() << 32
    whole = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
    for batch in batches:
        rows, links = [], [np.zeros(0, np.int64)]
        for doc, doc_id, part, place, parts, a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            tokens = Tokens.read(a, b)
            a_ends, b_ends = pair.ends(tokens)
            common = np.intersect1d(a_ends, b_ends, assume_unique=True)
            text = described_groups(tokens, np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)) if len(common) else b""
            # two tokens overlap in one stretch of bytes, which ends where one of them ends
            ends = np.union1d(a_ends, b_ends)
            links.append(tokens.a[np.searchsorted(a_ends, ends)].astype(np.int64) << 32 | tokens.b[np.searchsorted(b_ends, ends)])
            digest = None if parts > 1 else hashlib.sha256(text).hexdigest() if text else ""
            rows.append((doc, doc_id, part, place, parts, len(tokens.a), len(tokens.b), len(common), len(ends), digest, text if parts > 1 else None))
        distinct, number, counts = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
        # the most frequent links have the smallest numbers, and equal places of all numbers stand together: this packs well
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(order), "<u4")
        rank[order] = np.arange(len(order))
        overlaps = pa.compress(rank[number].view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)
        table = _table(rows, ALIGNED)
        yield pa.RecordBatch.from_arrays(
            [pa.array([block]), whole(pa.StructArray.from_arrays(table.columns, table.schema.names)), whole(pa.array(distinct[order])), whole(pa.array(counts[order])), pa.array([overlaps], pa.binary())],
            ["block", "rows", "links", "counts", "overlaps"],
        )
        block += 1


BLOCKS = f"block long, rows array<struct<{','.join(f.replace(' ', ':') for f in ALIGNED.split(', '))}>>, links array<long>, counts array<long>, overlaps binary"


def link_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, n, best``: how many overlaps link the ids ``a`` and ``b`` in all texts, and whether no other ``a`` has more with that ``b``."""
    each = aligned.select(F.explode(F.arrays_zip("links", "counts")).alias("x"))
    total = each.groupBy(F.col("x.links").alias("link")).agg(F.sum("x.counts").alias("n"))
    total = stored(total.select(F.shiftright("link", 32).alias("a"), F.col("link").bitwiseAND((1 << 32) - 1).alias("b"), "n"), "links")
    highest = total.groupBy("b").agg(F.max("n").alias("highest"))
    return total.join(highest, "b").select("a", "b", "n", (F.col("n") == F.col("highest")).alias("best"))


SCORED = f"{ALIGNED}, n_best long, count_sum long"


def scored(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """The stretches of all blocks, with ``n_best`` and ``count_sum`` over their links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                rows, known = batch["rows"][k].values, batch["known"][k].values
                edges = np.concatenate([[0], np.cumsum(rows.field("n_links").to_numpy())])
                n, best = np.zeros(edges[-1], np.int64), np.zeros(edges[-1], np.int64)
                overlaps = np.zeros(0, np.int64)
                if known is not None:
                    at = known.field("at").to_numpy()
                    n[at], best[at] = known.field("n").to_numpy(), known.field("best").to_numpy(zero_copy_only=False)
                    planes = pa.decompress(batch["overlaps"][k].as_buffer(), 4 * int(edges[-1]), "zstd")
                    overlaps = np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4")[:, 0]
                sums = [np.diff(np.concatenate([[0], np.cumsum(x[overlaps])])[edges]) for x in (best, n)]
                yield pa.RecordBatch.from_arrays([*rows.flatten(), *map(pa.array, sums)], [f.split()[0] for f in SCORED.split(", ")])

    wanted = aligned.select("block", F.posexplode("links").alias("at", "link"))
    links = counts.select((F.shiftleft("a", 32).bitwiseOR(F.col("b"))).alias("link"), "n", "best")
    known = wanted.join(links, "link").groupBy("block").agg(F.collect_list(F.struct("at", "n", "best")).alias("known"))
    return aligned.join(known, "block", "left").select("rows", "overlaps", "known").mapInArrow(run, SCORED)


SUMS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def align_tokenizers(docs: DataFrame, first: str, second: str, size: int = RANGE) -> DataFrame:
    """How two tokenizers' tokens line up, one row per document.

    ``first`` is the path of a byte-level vocabulary, which encodes a space and
    the text, and ``second`` that of a ``sentencepiece`` model, which adds that
    space itself; every executor must be able to read both.  ``n_a`` and
    ``n_b`` count tokens, ``n_groups`` the groups between common ends, and
    ``n_links`` the pairs of tokens that overlap.  How often two ids are linked
    is counted over all documents: ``count_sum`` adds that up over a document's
    links, and ``n_best`` counts those for which no other id of ``first`` has
    more links with that id of ``second``.  ``groups_sha256`` is the digest of
    the groups as ``described_groups`` writes them.

    A NULL or empty text, or one whose bytes a tokenizer doesn't keep, has no
    tokens: zeros and an empty digest.  Repeated rows are aligned and counted
    each, NULL ids stay NULL, and other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    is_long = F.coalesce(F.length("text") > size, F.lit(False))
    spans = whole_groups(encode_ranges(docs.filter(is_long), first, second, size), first, second)
    whole = docs.filter(~is_long).mapInArrow(lambda batches: align_spans(encode_short(batches, tokenizer_pair(first, second)), tokenizer_pair(first, second)), BLOCKS)
    parts = spans.select([f.split()[0] for f in SPANS.split(", ")]).mapInArrow(lambda batches: align_spans(slices(batches, "a", BLOCK_BYTES), tokenizer_pair(first, second)), BLOCKS)
    aligned = stored(whole.unionByName(parts), "aligned")
    rows = stored(scored(aligned, link_counts(aligned)), "scored")

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Digests of texts whose groups come in several rows, in order; one row is in memory at a time."""
        current, state, joint = None, None, b""
        for frame in frames:
            done = []
            for doc, groups in zip(frame["doc"], frame["groups"], strict=True):
                if doc != current:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state, joint = doc, hashlib.sha256(), b""
                if groups:
                    state.update(joint + groups)
                    joint = b";"
            yield pd.DataFrame(done, columns=["doc", "groups_sha256"])
        if state:
            yield pd.DataFrame([(current, state.hexdigest())], columns=["doc", "groups_sha256"])

    long = rows.filter("parts > 1")
    ordered = long.select("doc", "part", "place", "groups").repartition("doc").sortWithinPartitions("doc", "part", "place")
    sums = long.groupBy("doc", "doc_id").agg(*(F.sum(c).alias(c) for c in SUMS))
    columns = ["doc_id", *SUMS, "groups_sha256"]
    return rows.filter("parts = 1").select(columns).unionByName(sums.join(ordered.mapInPandas(digest, "doc long, groups_sha256 string"), "doc").select(columns))


def aligned_documents(spark: SparkSession, root: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """All ``documents``, aligned by the two vocabularies in ``$TOKENIZER_DIR`` unless others are given."""
    folder = lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
    return align_tokenizers(read_documents(spark, root), first or folder("byte_bpe_50k.json"), second or folder("piece_bpe_32k.model"))
