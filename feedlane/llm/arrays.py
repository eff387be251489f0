"""Numpy views of the texts in Arrow batches, and hashes of their words.

Texts are handled as one array of UTF-8 bytes with the offsets at which each
text begins, so that hashing and splitting run over millions of bytes at once.
A hash of any span comes from prefix sums: with ``P`` the running sum of
``code[byte] * base ** position``, the span's hash is the difference of two
entries divided by ``base ** start``, all modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64

#: The white space between words: space, and tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True

#: White space and every other ASCII character that is neither letter nor digit.
NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``size`` bytes of ``column``, whole rows only."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(lengths) // size
        cuts = np.flatnonzero(np.diff(part)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if end > start:
                yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column, and the offsets at which its texts begin and end; NULL is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE ** i`` and its inverse, modulo 2**64, for i below 2**bits."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        row = np.ones(1, np.uint64)
        for k in range(bits):
            row = np.concatenate([row, row * np.uint64(pow(base, 1 << k, 1 << 64))])
        out.append(row)
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    bits = max(21, int(n).bit_length())  # one table serves all usual lengths
    if bits > 23:  # a single very long text: not worth keeping
        return _powers.__wrapped__(bits)
    return _powers(bits)


@cache
def byte_codes(lower: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    if lower:
        codes[65:91] = codes[97:123]
    return codes


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes))[0][: len(codes)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of spans; equal content gives equal hashes wherever it stands."""
    inverse = powers(len(prefix))[1]
    return mix((prefix[ends] - prefix[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word (a run of bytes not in ``apart``), and the row it belongs to."""
    inside = ~apart[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def word_hashes(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word with A-Z lower-cased, and the row it belongs to."""
    starts, ends, rows = words(data, offsets, apart)
    return span_hashes(prefix_sums(byte_codes(True)[data]), starts, ends), rows


def shingle_hashes(hashes: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each run of ``width`` words within a row, its row, and its first word.

    A row with fewer words has one shingle: all its words.
    """
    n = len(hashes)
    if not n:
        return hashes, rows, np.zeros(0, np.int64)
    factor = [np.uint64(pow(BASE, 2 * j + 3, 1 << 64)) for j in range(width)]
    total = np.zeros(n, np.uint64)
    for j in range(min(width, n)):
        total[: n - j] += np.where(rows[j:] == rows[: n - j], hashes[j:] * factor[j], np.uint64(0))
    whole = np.zeros(n, bool)
    m = max(0, n - width + 1)
    whole[:m] = rows[n - m :] == rows[:m]
    first = np.r_[True, rows[1:] != rows[:-1]]
    keep = np.flatnonzero(whole | first)
    return mix(total[keep]), rows[keep], keep
