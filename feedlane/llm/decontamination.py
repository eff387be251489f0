"""Removal of benchmark passages: greedy string tiling.

A document and a benchmark item that share a run of ``SEED_WORDS`` words are
compared in full: running Karp-Rabin hashes find the longest runs that both
have and that no longer run has taken, these become tiles, and the search goes
on with shorter runs.  Tiles may stand in any order, so a passage whose
sentences were moved is still found.  A document is contaminated when tiles
cover enough of an item's words.

The benchmark is read in blocks of bounded size, each sent to all tasks; the
documents are only scanned, never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.llm.arrays import BASE, NOT_ALNUM, mix, shingle_hashes, slices, text_bytes, word_hashes
from feedlane.llm.storage import read_documents

#: Shortest tile, in words.
SEED_WORDS = 5
#: Share of an item's words that tiles must cover.
COVERAGE = 0.6
#: Bytes of benchmark text sent to the tasks at a time.
BLOCK_BYTES = 32 << 20
#: Places of shared seeds that are held at a time.
PLACES = 1 << 20


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Karp-Rabin hashes of all windows of ``width`` words."""
    total = np.zeros(len(words) - width + 1, np.uint64)
    power, done = words.copy(), 0
    # double the width of what is hashed: hash(a + b) = hash(a) * factor ** len(b) + hash(b)
    length, bits = 1, width
    while bits:
        if bits & 1:
            total = total * np.uint64(pow(BASE, length, 1 << 64)) + power[done : done + len(total)]
            done += length
        bits >>= 1
        if bits:
            power = power[:-length] * np.uint64(pow(BASE, length, 1 << 64)) + power[length:]
            length *= 2
    return mix(total)


def _free_windows(free: np.ndarray, width: int) -> np.ndarray:
    taken = np.concatenate([[0], np.cumsum(~free)])
    return taken[width:] == taken[:-width]


def _common_windows(a: np.ndarray, free_a: np.ndarray, b: np.ndarray, free_b: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Free windows of this width that both have: start and hash of those in ``a``, then of those in ``b``."""
    if width > min(len(a), len(b)):
        return (np.zeros(0, np.int64),) * 4
    at_a, at_b = np.flatnonzero(_free_windows(free_a, width)), np.flatnonzero(_free_windows(free_b, width))
    hashes_a, hashes_b = window_hashes(a, width)[at_a], window_hashes(b, width)[at_b]
    in_a, in_b = np.isin(hashes_a, hashes_b), np.isin(hashes_b, hashes_a)
    return at_a[in_a], hashes_a[in_a], at_b[in_b], hashes_b[in_b]


def tile(a: np.ndarray, b: np.ndarray, shortest: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiling of two sequences of word hashes: ``(start in a, start in b, words)``, longest tiles first."""
    free_a, free_b, tiles = np.ones(len(a), bool), np.ones(len(b), bool), []
    longest = min(len(a), len(b))
    while longest >= shortest:
        # the longest width at which the free parts still share a window
        low, high = shortest - 1, longest
        while low < high:
            middle = (low + high + 1) // 2
            if len(_common_windows(a, free_a, b, free_b, middle)[0]):
                low = middle
            else:
                high = middle - 1
        if low < shortest:
            break
        at_a, hashes_a, at_b, hashes_b = _common_windows(a, free_a, b, free_b, low)
        where = defaultdict(list)
        for h, j in zip(hashes_b[::-1].tolist(), at_b[::-1].tolist(), strict=True):
            where[h].append(j)
        for i, h in zip(at_a.tolist(), hashes_a.tolist(), strict=True):
            # what a tile has taken never becomes free again, so each window of b is looked at once
            while where[h] and free_a[i : i + low].all():
                j = where[h].pop()
                if free_b[j : j + low].all():
                    free_a[i : i + low] = free_b[j : j + low] = False
                    tiles.append((i, j, low))
        longest = low
    return tiles


class BenchmarkBlock:
    """Word hashes of a block of items, and an index of their seeds."""

    def __init__(self, ids: list, texts: pa.Array) -> None:
        hashes, rows = word_hashes(*text_bytes(texts), NOT_ALNUM)
        bounds = np.searchsorted(rows, np.arange(len(ids) + 1))
        self.ids = ids
        self.items = [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        self.lengths = np.diff(bounds)
        seeds, owners, starts = shingle_hashes(hashes, rows, SEED_WORDS)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owners, self.starts = seeds[order], owners[order], (starts - bounds[owners])[order]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[seeds >> np.uint64(42)] = True

    def candidates(self, rows: np.ndarray, groups: np.ndarray, sizes: np.ndarray, coverage: float) -> Iterator[tuple[int, int, np.ndarray]]:
        """Texts and items whose shared seeds could reach the coverage, with those seeds.

        ``rows`` says which texts have a seed that begins at ``groups`` in the
        index and has ``sizes`` places there.  Tiles consist of seeds, so they
        cover no more of an item than its shared seeds do.
        """
        total = np.concatenate([[0], np.cumsum(sizes)])
        ends = np.flatnonzero(np.append(np.diff(rows) > 0, True)) + 1
        begin = 0
        while begin < len(rows):
            # whole texts, as many as have about PLACES places together
            end = int(ends[max(np.searchsorted(total[ends], total[begin] + PLACES, side="right") - 1, np.searchsorted(ends, begin, side="right"))])
            size = sizes[begin:end]
            seed = np.repeat(np.arange(begin, end), size)
            place = groups[seed] + np.arange(len(seed)) - np.repeat(total[begin:end] - total[begin], size)
            owner, start = self.owners[place], self.starts[place]
            order = np.lexsort((start, owner, rows[seed]))
            seed, owner, start = seed[order], owner[order], start[order]
            new = np.append(True, (np.diff(owner) != 0) | (np.diff(rows[seed]) != 0))
            first = np.flatnonzero(new)
            covers = np.append(np.where(new[1:], SEED_WORDS, np.minimum(np.diff(start), SEED_WORDS)), SEED_WORDS)
            enough = np.minimum(np.add.reduceat(covers, first), self.lengths[owner[first]]) >= coverage * self.lengths[owner[first]]
            for a, b in zip(first[enough].tolist(), np.append(first[1:], len(seed))[enough].tolist(), strict=True):
                yield int(rows[seed[a]]), int(owner[a]), groups[seed[a:b]]
            begin = end

    def matches(self, data: np.ndarray, offsets: np.ndarray, coverage: float) -> Iterator[tuple[int, int, float, list]]:
        """``(row, item, coverage, tiles)`` for each text and item over the threshold."""
        hashes, rows = word_hashes(data, offsets, NOT_ALNUM)
        seeds, seed_rows, starts = shingle_hashes(hashes, rows, SEED_WORDS)
        likely = np.flatnonzero(self.maybe[seeds >> np.uint64(42)])
        first, last = (np.searchsorted(self.seeds, seeds[likely], side=s) for s in ("left", "right"))
        found = last > first
        at, first, last = likely[found], first[found], last[found]
        _, once = np.unique(seed_rows[at] * np.int64(len(self.seeds) + 1) + first, return_index=True)
        bounds, places = np.searchsorted(rows, np.arange(len(offsets))), np.searchsorted(seed_rows[at], np.arange(len(offsets)))
        for row, item, groups in self.candidates(seed_rows[at[once]], first[once], (last - first)[once], coverage):
            words, begin, end = self.items[item], bounds[row], bounds[row + 1]
            here = slice(places[row], places[row + 1])
            shared = starts[at[here]][np.isin(first[here], groups)]
            # only the words that seeds cover take part, with a break between stretches
            covered = np.unique((shared[:, None] + np.arange(SEED_WORDS)).ravel())
            covered = covered[covered < end]
            breaks = np.flatnonzero(np.diff(covered) > 1) + 1
            positions = np.insert(covered, breaks, -1)
            part = np.where(positions < 0, np.uint64(0), hashes[positions])
            shortest = min(SEED_WORDS, len(words))
            tiles = [(int(positions[i] - begin), j, n) for i, j, n in tile(part, words, shortest)]
            share = sum(n for *_, n in tiles) / len(words)
            if share >= coverage:
                yield row, item, share, tiles


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[BenchmarkBlock]:
    """The benchmark's items ``(item_id, text)`` in blocks of about ``block_bytes``; items without words are skipped."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // block_bytes)
    for k in range(parts):
        table = items.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == k).orderBy("item_id", "text").toArrow()
        table = table.filter(pc.utf8_length(pc.utf8_trim_whitespace(table["text"])).to_numpy() > 0).combine_chunks()
        if table.num_rows:
            yield BenchmarkBlock(table["item_id"].to_pylist(), table["text"].chunk(0))


def find_contamination(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """One row per document and item whose words tiles cover to ``coverage`` at least.

    ``tiles`` lists where each tile begins in the document and in the item, in
    words, and its length.  Words are runs of letters and digits, A-Z
    lower-cased.  Items shorter than a seed must occur as a whole text of
    their own.  NULL and empty texts match nothing; repeated documents are
    reported row by row; an empty benchmark gives no rows.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, coverage double, tiles array<struct<doc_word:int,item_word:int,words:int>>"
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    out = spark.createDataFrame([], schema)
    for block in benchmark_blocks(benchmark):
        shared = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            block = shared.value
            for part in slices(batches, "text"):
                ids = part.column("doc_id").to_pylist()
                found = [
                    {"doc_id": ids[row], "item_id": block.ids[item], "coverage": share, "tiles": [{"doc_word": i, "item_word": j, "words": n} for i, j, n in tiles]}
                    for row, item, share, tiles in block.matches(*text_bytes(part.column("text")), coverage)
                ]
                if found:
                    yield pa.RecordBatch.from_pylist(found, MATCH)

        out = out.unionByName(rows.mapInArrow(run, schema))
    return out


MATCH = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("item_id", pa.int64()),
        ("coverage", pa.float64()),
        ("tiles", pa.list_(pa.struct([("doc_word", pa.int32()), ("item_word", pa.int32()), ("words", pa.int32())]))),
    ]
)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``docs`` with all its columns, without the documents that ``find_contamination`` reports."""
    for block in benchmark_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "text"):
                clean = np.ones(part.num_rows, bool)
                clean[[row for row, *_ in shared.value.matches(*text_bytes(part.column("text")), coverage)]] = False
                yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` that hold items of ``benchmark``."""
    return find_contamination(read_documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))
