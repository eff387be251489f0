"""Document fingerprints from prefix polynomial hashes.

``PrefixHashes`` keeps, for every prefix of a text, a polynomial hash modulo
2**31 - 1 under two bases.  From two entries follows the hash of any span, so
any two spans are compared in constant time, and the longest common extension
of two positions is found by binary search.

A text's fingerprint holds the hash of the whole text and the smallest hashes
among all its spans of ``SPAN`` characters.  How alike two texts are is
estimated from their fingerprints alone, as the share of common spans.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = 24
#: Span hashes kept in a fingerprint.
SKETCH = 64
PRIME = (1 << 31) - 1
BASES = (911_382_323, 972_663_749)


def _fold(x: np.ndarray) -> np.ndarray:
    """An equal value modulo 2**31 - 1, below 2**34; of a value below 2**34, one of 2**31 + 7 at most."""
    return (x & np.uint64(PRIME)) + (x >> np.uint64(31))


def _reduce(x: np.ndarray) -> np.ndarray:
    """The remainder modulo 2**31 - 1."""
    x = _fold(_fold(x))
    return x - np.uint64(PRIME) * (x >= PRIME)


@lru_cache(maxsize=4)
def _powers(bits: int, inverse: bool) -> list[np.ndarray]:
    """For each base, its powers up to 2**bits, or their inverses, modulo the prime."""
    out = []
    for base in BASES:
        base, row = pow(base, -1 if inverse else 1, PRIME), np.ones(1, np.uint64)
        for k in range(bits):
            row = np.concatenate([row, _reduce(row * np.uint64(pow(base, 1 << k, PRIME)))])
        out.append(row)
    return out


class PrefixHashes:
    """Prefix hashes of a text's code points."""

    def __init__(self, text: str) -> None:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.size = len(points)
        bits = max(17, self.size.bit_length())
        self.inverse = _powers(bits, True)
        self.prefix = []
        for powers in _powers(bits, False):
            prefix = np.zeros(self.size + 1, np.uint64)
            # sums of up to 2**30 terms below 2**34 stay exact
            np.cumsum(_fold(points * powers[: self.size]), out=prefix[1:])
            self.prefix.append(_fold(_fold(prefix)))

    def span(self, start: int, length: int) -> int:
        """Hash of a span, equal for equal spans of any text."""
        one, two = (int(_reduce(_fold(p[start + length] + np.uint64(8 * PRIME) - p[start]) * i[start])) for p, i in zip(self.prefix, self.inverse, strict=True))
        return one << 31 | two

    def all_spans(self, length: int) -> np.ndarray:
        """Hashes, under the first base alone, of the spans of this length at every start."""
        prefix, m = self.prefix[0], self.size - length + 1
        return _reduce(_fold(prefix[length:] + np.uint64(8 * PRIME) - prefix[:m]) * self.inverse[0][:m])

    def equal(self, i: int, other: PrefixHashes, j: int, length: int) -> bool:
        """Whether the spans of this length at ``i`` here and at ``j`` in the other text are the same."""
        return self.span(i, length) == other.span(j, length)

    def common_extension(self, i: int, other: PrefixHashes, j: int) -> int:
        """How many characters from ``i`` here and from ``j`` in the other text are the same."""
        low, high = 0, min(self.size - i, other.size - j)
        while low < high:
            middle = (low + high + 1) // 2
            if self.equal(i, other, j, middle):
                low = middle
            else:
                high = middle - 1
        return low


def _spread(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return (h ^ (h >> np.uint64(29))) >> np.uint64(24)


def fingerprint(text: str | None) -> str:
    """The text's length and whole hash, then its span hashes, as fixed-width hexadecimal; NULL is empty."""
    hashes = PrefixHashes(text or "")
    n = hashes.size
    spans = _spread(hashes.all_spans(min(n, SPAN)))
    if len(spans) > 4 * SKETCH:
        # no need to sort all of a long text's spans, unless the smallest are repeats of too few
        few = spans[spans <= np.partition(spans, 4 * SKETCH)[4 * SKETCH]]
        distinct = np.unique(few)
        spans = distinct if len(distinct) >= SKETCH else np.unique(spans)
    sketch = np.unique(spans)[:SKETCH] if n else np.zeros(0, np.uint64)
    return f"{n:010x}{hashes.span(0, n):016x}" + sketch.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes().hex()


def likeness(a: str | None, b: str | None) -> float | None:
    """Estimated share of common spans of two texts, from 0 to 1; 1 for equal texts, NULL without a fingerprint."""
    if a is None or b is None:
        return None
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(f[26:]), "V5") for f in (a, b))
    if not len(x) or not len(y):
        return 0.0
    first, second = set(x.tolist()), set(y.tolist())
    smallest = sorted(first | second)[:SKETCH]
    return sum(h in first and h in second for h in smallest) / len(smallest)


def with_fingerprints(df: DataFrame, **columns: str) -> DataFrame:
    """Add fingerprint columns: ``name=text column``.  A NULL text has that of an empty one; rows are never dropped."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint, na_action=None)

    return df.withColumns({name: of(F.coalesce(F.col(text).cast("string"), F.lit(""))) for name, text in columns.items()})


def fingerprint_likeness(a: str | Column, b: str | Column) -> Column:
    """Likeness of two fingerprint columns, NULL where one is."""

    @F.pandas_udf("double")
    def of(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y) for x, y in zip(a, b, strict=True)], dtype="float64")

    return of(a, b)
