"""The posting-event key and key-based sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unified_key(df: DataFrame, aliases: tuple[str, ...] = ("ind", "index")) -> Column:
    """The first non-NULL of the key columns present, ``ind`` before ``index``.

    Older post records name the key ``index``; newer ones ``ind``.
    """
    present = [a for a in aliases if a in df.columns]
    if not present:
        raise ValueError(f"none of the key columns {aliases} is present in {df.columns}")
    if len(present) == 1:
        return F.col(present[0]).cast("bigint")
    return F.coalesce(*[F.col(a).cast("bigint") for a in present])


def sample_bucket(key: Column, seed: str) -> Column:
    """A key's position in [0, 2^32): the first 8 hex digits of md5('seed:key').

    Depends only on the key, so every feed sampled with the same seed keeps
    the same events and the samples still join.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
