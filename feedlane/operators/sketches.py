"""Bounded-memory summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, share: float, counters: int = 10_000) -> DataFrame:
    """Values of ``column`` holding at least ``share`` of all rows, with estimates.

    One frequent-items sketch with ``counters`` counters, merged from those of
    all partitions.  An estimate is off by at most 3.5 / ``counters`` of the
    rows.  Reported is every value whose estimate is at most that far below
    ``share``.
    """
    most = min(counters, int(2 / share) + 1)
    sketch = F.expr(f"approx_top_k(`{column}`, {most}, {counters}) FILTER (WHERE `{column}` IS NOT NULL)")
    found = df.agg(F.count("*").alias("rows"), sketch.alias("top")).select("rows", F.explode("top").alias("top"))
    found = found.filter(F.col("top.count") >= (share - 3.5 / counters) * F.col("rows"))
    return found.select(F.col("top.item").alias(column), F.col("top.count").alias("estimate"))
