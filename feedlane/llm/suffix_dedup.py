"""Removal of byte strings that an earlier document already has.

Every byte that lies in a 50-byte string which also starts in a document with
a smaller id is removed.  Equal strings are found by sorting suffixes, one
bucket at a time:

1. Each window of 50 bytes belongs to the smallest hash among its 16-byte
   strings.  Equal windows have equal hashes, so they meet in one bucket, and
   neighbouring windows mostly have the same one and travel as one passage.
2. Only passages whose hash occurs in several documents are sent on.  Within a
   block of documents, equal passages are sent once, for the smallest id, with
   all places where that document has them.
3. A bucket ranks the suffixes of its distinct passages by their first 8, 16
   and 32 bytes, each rank from two of the ranks before, and so tells equal
   windows by two integers, however long they agree.  It holds a bounded slice
   of passages at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.llm.arrays import byte_codes, mix, powers
from feedlane.llm.blocks import Block, bucket_bits, shared_with_others, store_blocks, with_shared_keys
from feedlane.llm.storage import read_documents

WINDOW = 50
SAMPLE = 16
#: Bytes of passages whose suffixes are ranked at a time.
SLICE_BYTES = 3 << 20
#: Each block sends a row to each bucket, so larger blocks make fewer rows; their texts are hashed part by part.
SENDER_BYTES = 8 << 20

PASSAGES = "bucket int, block long, hashes binary, contents binary, places binary, owners binary, ids binary, starts binary, counts binary, text binary"
REPEATS = "block long, owners binary, starts binary, counts binary"
_NO_ID = np.iinfo(np.int64).max


def words8(data: np.ndarray) -> np.ndarray:
    """The eight bytes that begin at each position, as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    out = np.empty(len(data) + 8, np.uint64)
    for k in range(8):
        part = padded[k : k + (len(out) - k + 7) // 8 * 8]
        out[k::8] = part[: len(part) // 8 * 8].view(np.uint64)[: len(out[k::8])]
    return out[: len(data)]


def _passages(block: Block, contents: bool = False) -> tuple[np.ndarray, ...]:
    """Runs of windows with one smallest hash: the hash, first window, number of windows, and document.

    With ``contents``, also a hash of all bytes of the run.
    """
    found = []
    for first, part in block.parts():
        hashes, starts, counts, rows = _passages_of_part(part)
        more = [_contents(part.data, starts, counts)] if contents else []
        found.append((hashes, starts + block.offsets[first], counts, rows + first, *more))
    return tuple(np.concatenate(f) for f in zip(*found, strict=True))


def _passages_of_part(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, n = block.data, len(block.data)
    none = np.zeros(0, np.int64)
    if n < WINDOW:
        return none.astype(np.uint64), none, none, none
    eight = words8(data)
    low = mix(eight[: n - 8] * np.uint64(0xD6E8FEB86659FD93) + eight[8:])[: n - SAMPLE + 1]
    width, total = 1, WINDOW - SAMPLE + 1
    while width < total:
        step = min(width, total - width)
        low = np.minimum(low[: len(low) - step], low[step:])
        width += step
    # windows that reach into the next document are none
    lengths = np.diff(block.offsets)
    valid = np.zeros(n + 1, np.int32)
    whole = lengths >= WINDOW
    np.add.at(valid, block.offsets[:-1][whole], 1)
    np.add.at(valid, block.offsets[1:][whole] - WINDOW + 1, -1)
    valid = np.cumsum(valid)[: len(low)] > 0
    new = valid.copy()
    new[1:] &= (low[1:] != low[:-1]) | ~valid[:-1]
    starts_of_rows = block.offsets[:-1][whole]
    new[starts_of_rows] = True
    starts = np.flatnonzero(new)
    rows = np.searchsorted(block.offsets, starts, side="right") - 1
    ends = np.minimum(np.append(starts[1:], n), block.offsets[rows + 1] - WINDOW + 1)
    return mix(low[starts]), starts, ends - starts, rows


def _contents(data: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hashes of the passages' bytes."""
    prefix = np.zeros(len(data) + 1, np.uint64)
    forward, inverse = powers(len(data) + 1)
    np.cumsum(mix(words8(data) + byte_codes(False)[1]) * forward[: len(data)], out=prefix[1:])
    # the last eight-byte word of a passage ends with it
    return mix((prefix[starts + counts + WINDOW - 8] - prefix[starts]) * inverse[starts] + counts.astype(np.uint64))


def _order(ids: list) -> np.ndarray:
    return np.array([_NO_ID if i is None else i for i in ids], np.int64)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one range after the other."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def _first_of_groups(keys: tuple[np.ndarray, ...], order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group equal keys; for each element its group, and for each group the element of least ``order``."""
    sort = np.lexsort((order, *keys))
    new = np.ones(len(sort), bool)
    new[1:] = np.logical_or.reduce([k[sort][1:] != k[sort][:-1] for k in keys])
    group = np.empty(len(sort), np.int64)
    group[sort] = np.cumsum(new) - 1
    return group, sort[new]


def equal_windows(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Ranks that are equal exactly for windows of equal bytes, at the given starts."""

    def rank(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.unique(a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64), return_inverse=True)[1].astype(np.uint32)

    padded = np.concatenate([text, np.zeros(WINDOW, np.uint8)])
    ranks = np.unique(words8(padded), return_inverse=True)[1].astype(np.uint32)
    for length in (8, 16):
        ranks = rank(ranks[:-length], ranks[length:])
    return rank(ranks[starts], ranks[starts + WINDOW - 32])


def find_repeats(blocks: DataFrame) -> DataFrame:
    """Runs of windows that an earlier document has: ``block``, and packed documents, first windows and numbers of windows."""
    bits = bucket_bits(blocks, 18)
    buckets = 1 << max(4, bits + 3)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, more in Block.read(batch):
                hashes, starts, counts, rows, contents = _passages(block, contents=True)
                if not len(hashes):
                    continue
                order = _order(block.ids)[rows]
                number, shared = shared_with_others(hashes, more["shared"], bits)
                lowest, highest = np.full(len(shared), _NO_ID), np.full(len(shared), -_NO_ID - 1)
                np.minimum.at(lowest, number, order)
                np.maximum.at(highest, number, order)
                keep = np.flatnonzero((shared | (lowest < highest))[number])
                if not len(keep):
                    continue
                hashes, starts, counts, rows, contents, order = (x[keep] for x in (hashes, starts, counts, rows, contents, order))
                group, first = _first_of_groups((contents, hashes), order)
                repeated = order > order[first][group]
                offsets = starts - block.offsets[rows]
                local = np.flatnonzero(repeated)
                if len(local):
                    yield _rows(_PASSAGES, [0, len(local)], bucket=[-1 - block.number % buckets], block=[block.number], owners=rows[local], starts=offsets[local], counts=counts[local])
                # what is found for a sent passage holds for each place where its document has it
                same = np.flatnonzero(~repeated)
                same = same[np.argsort(group[same], kind="stable")]
                places = np.bincount(group[same], minlength=len(first))
                places_before = np.cumsum(places) - places
                to = (hashes[first] >> np.uint64(40)) % np.uint64(buckets)
                sort = np.lexsort((hashes[first], to))
                at, to = first[sort], to[sort]
                edges = np.append(np.flatnonzero(np.r_[True, to[1:] != to[:-1]]), len(at))
                places, places_before = places[sort], places_before[sort]
                every = same[_ranges(places_before, places)]
                text = [
                    pa.compress(block.data[_ranges(starts[at[a:b]], counts[at[a:b]] + WINDOW - 1)].tobytes(), "zstd", asbytes=True)
                    for a, b in zip(edges[:-1], edges[1:], strict=True)
                ]
                yield _rows(
                    _PASSAGES,
                    edges,
                    np.append(0, np.cumsum(places))[edges],
                    bucket=to[edges[:-1]],
                    block=np.full(len(text), block.number),
                    hashes=hashes[at],
                    contents=contents[at],
                    places=places,
                    owners=rows[every],
                    ids=order[at],
                    starts=offsets[every],
                    counts=counts[at],
                    text=text,
                )

    def find(table: pa.Table) -> pa.Table:
        if table["bucket"][0].as_py() < 0:
            return table.select(["block", "owners", "starts", "counts"])
        column = lambda name: np.frombuffer(b"".join(table[name].to_pylist()), _PACKED[name])
        hashes, contents, ids, counts = column("hashes"), column("contents"), column("ids"), column("counts").astype(np.int64)
        owners, starts, places = column("owners"), column("starts"), column("places")
        source = np.repeat(np.arange(table.num_rows), pc.binary_length(table["ids"]).to_numpy() // 8)
        lengths = counts + WINDOW - 1
        sizes = np.bincount(source, lengths, table.num_rows).astype(int).tolist()
        text = np.concatenate([np.frombuffer(pa.decompress(v.as_buffer(), n, "zstd"), np.uint8) for v, n in zip(table["text"], sizes, strict=True)])
        begins = np.cumsum(lengths) - lengths
        # a passage that a smaller id has as a whole is repeated from end to end
        group, first = _first_of_groups((contents, hashes), ids)
        later = ids > ids[first][group]
        whole = np.flatnonzero(later)
        # equal passages of the smallest id share what is found for one of them
        judged = np.where(later, np.arange(len(ids)), first[group])
        found = [[whole], [np.zeros(len(whole), np.int64)], [counts[whole]]]
        # windows are only compared between different passages of one hash
        first = first[np.argsort(hashes[first], kind="stable")]
        same = hashes[first][1:] == hashes[first][:-1]
        by_hash = first[np.append(same, False) | np.append(False, same)]
        sizes = np.cumsum(lengths[by_hash])
        new = np.append(np.flatnonzero(np.r_[True, hashes[by_hash][1:] != hashes[by_hash][:-1]][: len(by_hash)]), len(by_hash))
        begin = 0
        while begin < len(new) - 1:
            # whole hashes until the slice is full
            limit = SLICE_BYTES + (sizes[new[begin] - 1] if new[begin] else 0)
            end = max(begin + 1, int(np.searchsorted(sizes[new[begin + 1 :] - 1], limit)) + begin)
            part = by_hash[new[begin] : new[end]]
            begin = end
            _repeats_in(text, begins[part], lengths[part], counts[part], ids[part], part, found)
        at, offset, count = (np.concatenate(f) for f in found)
        passage = np.repeat(np.arange(len(ids)), places)
        by_judged = np.argsort(judged[passage], kind="stable")
        of_judged = np.bincount(judged[passage], minlength=len(ids))
        place = by_judged[_ranges((np.cumsum(of_judged) - of_judged)[at], of_judged[at])]
        offset, count = np.repeat(offset, of_judged[at]), np.repeat(count, of_judged[at])
        # back to the blocks, one row for each
        sort = np.argsort(source[passage[place]], kind="stable")
        place, offset, count = place[sort], offset[sort], count[sort]
        to = source[passage[place]]
        edges = np.append(np.flatnonzero(np.diff(to, prepend=-1)), len(to))
        return pa.Table.from_batches([_rows(_REPEATS, edges, block=table["block"].to_numpy()[to[edges[:-1]]], owners=owners[place], starts=starts[place] + offset, counts=count)])

    passages = with_shared_keys(blocks, lambda b: _passages(b)[0], bits).mapInArrow(send, PASSAGES)
    return passages.groupBy("bucket").applyInArrow(find, REPEATS)


def _repeats_in(text, begins, lengths, counts, ids, numbers, found) -> None:
    """Windows of these passages that a passage of a smaller id has too, as runs: passage, first window, number."""
    own = text[_ranges(begins, lengths)]
    starts = _ranges(np.cumsum(lengths) - lengths, counts)
    passage = np.repeat(np.arange(len(counts)), counts)
    ranks = equal_windows(own, starts)
    least = np.full(int(ranks.max()) + 1, _NO_ID)
    np.minimum.at(least, ranks, ids[passage])
    repeated = np.flatnonzero(least[ranks] < ids[passage])
    if not len(repeated):
        return
    new = np.r_[True, (np.diff(repeated) > 1) | (passage[repeated][1:] != passage[repeated][:-1])]
    first = repeated[new]
    found[0].append(numbers[passage[first]])
    found[1].append(first - (np.cumsum(counts) - counts)[passage[first]])
    found[2].append(np.diff(np.append(np.flatnonzero(new), len(repeated))))


_PACKED = {"hashes": np.uint32, "contents": np.uint64, "places": np.int32, "owners": np.int32, "ids": np.int64, "starts": np.int32, "counts": np.int32}
_PASSAGES = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), *((c, pa.binary()) for c in (*_PACKED, "text"))])
_REPEATS = pa.schema([("block", pa.int64()), *((c, pa.binary()) for c in ("owners", "starts", "counts"))])


def _rows(schema: pa.Schema, edges: np.ndarray, place_edges: np.ndarray | None = None, **values) -> pa.RecordBatch:
    """Rows whose packed columns hold the values between two edges; owners and starts have edges of their own if given."""

    def column(name: str, kind: pa.DataType) -> pa.Array:
        if name not in values:
            return pa.nulls(len(edges) - 1, kind)
        if name not in _PACKED:
            return pa.array(values[name], kind)
        data = np.ascontiguousarray(values[name].astype(_PACKED[name]))
        cuts = place_edges if place_edges is not None and name in ("owners", "starts") else edges
        return pa.Array.from_buffers(kind, len(cuts) - 1, [None, pa.py_buffer((np.asarray(cuts) * data.itemsize).astype(np.int32)), pa.py_buffer(data)])

    return pa.RecordBatch.from_arrays([column(f.name, f.type) for f in schema], schema=schema)


def remove_repeats(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: each text's bytes without those that an earlier document has.

    With ``as_text``, ``kept`` is text, without characters that were cut in
    two.  Other columns of ``docs`` come along in a struct ``rest``.

    Texts are UTF-8 bytes; strings are judged on the input, whatever is
    removed, and never cross documents.  ``n_spans`` counts the maximal runs
    removed.  NULL and empty texts keep nothing and lose nothing.  Rows of one
    id are one document, so neither is earlier; rows with a NULL id come last.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    blocks = store_blocks(docs.select("doc_id", "text", F.struct(*others).alias("rest")) if others else docs, "searched", SENDER_BYTES)
    has_rest = bool(others)
    kept_type = pa.string() if as_text else pa.binary()
    schema = f"doc_id long, n_bytes long, n_removed long, n_spans long, kept {kept_type}"
    if others:
        schema += f", rest {blocks.schema['rest'].dataType.elementType.simpleString()}"
    repeats = find_repeats(blocks).groupBy("block").agg(F.collect_list(F.struct("owners", "starts", "counts")).alias("repeats"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, more in Block.read(batch):
                runs = more["repeats"].as_py() or []
                owners, starts, counts = (np.concatenate([np.frombuffer(r[c], np.int32) for r in runs] or [np.zeros(0, np.int32)]).astype(np.int64) for c in ("owners", "starts", "counts"))
                begins = block.offsets[owners] + starts
                depth = np.zeros(len(block.data) + 1, np.int32)
                np.add.at(depth, begins, 1)
                np.add.at(depth, begins + counts + WINDOW - 1, -1)
                removed = np.cumsum(depth, dtype=np.int32)[:-1] > 0
                for first, part in block.parts():
                    out = []
                    for doc_id, a, b in zip(part.ids, part.offsets[:-1] + block.offsets[first], part.offsets[1:] + block.offsets[first], strict=True):
                        gone = removed[a:b]
                        n_gone = int(gone.sum())
                        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()) if n_gone else 0
                        kept = (block.data[a:b][~gone] if n_gone else block.data[a:b]).tobytes()
                        out.append((doc_id, int(b - a), n_gone, spans, kept.decode("utf-8", "ignore") if as_text else kept))
                    columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), [*[pa.int64()] * 4, kept_type], strict=True)]
                    if has_rest:
                        columns.append(more["rest"].values[first : first + len(out)])
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "rest"][: len(columns)])

    return blocks.join(repeats, "block", "left").mapInArrow(run, schema)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What all ``documents`` lose to earlier ones, with the SHA-256 of the bytes that stay."""
    kept = remove_repeats(read_documents(spark, root).select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
