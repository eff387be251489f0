"""Joins on the posting-event key without multiplying rows.

The reports join posts, locations and users on ``ind``, where a key may repeat
on every side and the join multiplies: a key with ``p`` posts, ``u`` users and
``g`` locations yields ``p * u * g`` joined rows.  Most reports only count or
rank those rows.  So each side is first reduced to one row per key and
attribute value with its multiplicity (``event_weights``), which aggregates
partially before any shuffle, and the reduced sides are joined
(``weighted_join``).  A joined row then stands for ``weight`` rows of the plain
join.  A hot key that holds a third of all posts becomes a handful of rows,
so no task receives a skewed share, and the join output stays proportional to
the distinct (key, attribute) combinations rather than their product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "ind"


def event_weights(df: DataFrame, attrs: Sequence[str | Column], weight: str) -> DataFrame:
    """Rows per (non-NULL key, attribute values), in column ``weight``."""
    return (
        df.filter(F.col(KEY).isNotNull())
        .groupBy(F.col(KEY), *attrs)
        .agg(F.count(F.lit(1)).alias(weight))
    )


def event_keys(df: DataFrame) -> DataFrame:
    """The distinct non-NULL keys of a table."""
    return df.filter(F.col(KEY).isNotNull()).select(KEY).distinct()


def weighted_join(sides: Sequence[DataFrame], weights: Sequence[str], out: str = "weight") -> DataFrame:
    """Inner-join reduced sides on the key; ``out`` = product of their weights."""
    joined = sides[0]
    for side in sides[1:]:
        joined = joined.join(side, KEY, "inner")
    product = F.col(weights[0])
    for w in weights[1:]:
        product = product * F.col(w)
    return joined.withColumn(out, product).drop(*weights)
