"""Sampling the feeds by posting event so the samples still join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane import functions as fx
from feedlane.sources import read_feed


def sample_aligned(df: DataFrame, key, fraction: float, seed: str) -> DataFrame:
    """Rows whose key hashes below ``fraction`` of the 32-bit range.

    The decision depends on (seed, key) alone, so every table sampled with
    the same seed keeps the same events; rows with a NULL key are dropped.
    """
    threshold = int(fraction * (1 << 32))
    return df.filter(key.isNotNull() & (fx.sample_bucket(key, seed) < F.lit(threshold)))


def sample_aligned_feeds(spark: SparkSession, root: str, fraction: float = 0.1, seed: str = "7") -> DataFrame:
    """Rows per (feed, kept event key) of a 10% event sample of the three feeds."""
    parts = []
    for t in ("pin", "geo", "user"):
        d = read_feed(spark, root, t)
        key = fx.unified_key(d) if t == "pin" else F.col("ind")
        kept = sample_aligned(d.select(key.alias("ind")), F.col("ind"), fraction, seed)
        parts.append(kept.groupBy("ind").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("feed"), "ind", "rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# DuckDB statement of the sample, for the tests.
SAMPLE_ALIGNED_FEEDS_SQL = """
WITH k AS (
  SELECT 'pin' AS feed, coalesce(ind, "index") AS ind FROM pin_feed
  UNION ALL SELECT 'geo', ind FROM geo_feed
  UNION ALL SELECT 'user', ind FROM user_feed
)
SELECT feed, ind, count(*) AS rows FROM k
WHERE ind IS NOT NULL
  AND ('0x' || substr(md5('7:' || CAST(ind AS VARCHAR)), 1, 8))::UBIGINT < 429496729
GROUP BY ALL
"""
