"""Keeping one row per key by a fixed order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by(fields: Sequence[tuple[str, Column, bool]]) -> Column:
    """An aggregate picking the smallest row under a lexicographic order.

    ``fields`` lists ``(name, value, descending)``; NULLs sort last in every
    field.  The result is a struct holding each ``name``.  Built on ``min``
    over a struct, it aggregates partially before the shuffle, so a key with
    a huge number of rows costs one small row per task.
    """
    parts = []
    for name, value, descending in fields:
        parts.append(value.isNull().alias(f"{name}__null"))
        parts.append((-value if descending else value).alias(f"{name}__key"))
        parts.append(value.alias(name))
    return F.min(F.struct(*parts))


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], fields: Sequence[tuple[str, Column, bool]]
) -> DataFrame:
    """One row per key: the first under ``fields`` (see ``first_by``)."""
    picked = df.groupBy(*keys).agg(first_by(fields).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{name}").alias(name) for name, _, _ in fields])
