"""Top-k rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Keep the first ``k`` rows of each group under a total order.

    ``order`` must break every tie the caller cares about, so the result is
    deterministic.  The rank filter sits directly on the window, which Spark
    plans as a group limit applied before and after the shuffle, so each task
    keeps at most ``k`` rows per group in memory.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "_rank"
    ranked = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)
    return ranked if rank_col else ranked.drop(name)
