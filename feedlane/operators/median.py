"""Exact medians from value histograms, with bounded work per task.

The reports define the median over rows in which a NULL value still counts:
with ``n`` rows sorted ascending and NULLs first, the median is the mean of the
non-NULL values at positions ``(n+1)//2`` and ``n//2 + 1`` (NULL, 10, 20, 30,
40 gives 20).  Spark's ``median`` ignores NULLs (it gives 25 there), and
``percentile_approx`` does not interpolate, so neither fits.

The input is a histogram: one row per (group, value) with a row count.  A full
sort of each group's values would put a whole group into one task.  Instead:

1. values fall into coarse buckets that preserve order -- about 64 per power
   of two, so at most ~140 000 per group whatever the data size, in practice a
   few hundred -- and a running count over the buckets of each group finds
   the (at most two) buckets holding the middle positions;
2. twice, each target bucket is split into 65 536 finer buckets (the same
   order key at 65 536 times the resolution, so the finer buckets nest in
   the coarser), and a running count continued from where the bucket starts
   finds the finer buckets holding the positions;
3. only the values of the final buckets are ordered.

A final bucket spans 1/(64 x 65536 x 65536) of a power of two, so it holds
at most ~11 000 distinct doubles (and usually one).  Every step
is a partial-then-final aggregation or a window over a bounded number of rows
(buckets, sub-buckets or values of one final sub-bucket), and only the rows
of the target buckets take part after the first step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlane.session import stored

# Buckets per power of two of |value|; sets the width of a coarse bucket.
BUCKETS_PER_OCTAVE = 64
# Equal-width sub-buckets per bucket at each refinement, and refinements.
SUB_BUCKETS = 1 << 16
REFINEMENTS = 2


def order_bucket(v: Column, per_octave: int = BUCKETS_PER_OCTAVE) -> Column:
    """A BIGINT that never decreases as ``v`` grows, NULL lowest of all.

    ``per_octave`` buckets per power of two of |v|.  Scaling log2|v| by a
    power of two is exact, so with ``per_octave`` = 64 x 2^16 the bucket
    divided by 2^16 (rounded down) is the 64-per-octave bucket: the
    resolutions nest.
    """
    lg = F.least(F.greatest(F.log2(F.abs(v)), F.lit(-1100.0)), F.lit(1100.0))
    step = F.floor(lg * F.lit(float(per_octave)))
    base = F.lit(per_octave * 4096)
    return (
        F.when(v.isNull(), -F.lit(4) * base)
        .when(v < 0, -F.lit(2) * base - step)
        .when(v == 0, F.lit(0))
        .otherwise(F.lit(2) * base + step)
        .cast("bigint")
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return left.join(right, cond, "inner").drop(*[right[k] for k in keys])


def weighted_median(
    hist: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    nulls: str = "lowest",
    out: str = "median",
    lower_only: bool = False,
) -> DataFrame:
    """Median of ``value`` per group of ``keys`` over a weighted histogram.

    ``hist`` holds (keys..., value, weight); rows may repeat a value.
    ``nulls='lowest'`` counts NULL values as the lowest rows; ``'ignore'``
    leaves them out (a group with only NULLs then gets a NULL median).  Group
    keys may be NULL; a NULL key is a group of its own.  ``lower_only``
    returns the value at the lower middle position instead of the mean of
    the two middle values, so the result is always one of the values.
    """
    if nulls not in ("lowest", "ignore"):
        raise ValueError("nulls must be 'lowest' or 'ignore'")
    keys = list(keys)
    v = F.col(value)
    w = F.col(weight)
    if nulls == "ignore":
        w = F.when(v.isNotNull(), w).otherwise(F.lit(0))
    # Every later step reads this copy, so what made the histogram runs once.
    grouped = stored(hist.groupBy(*keys, value).agg(F.sum(w).cast("bigint").alias("_w")), "histogram")
    resolutions = [BUCKETS_PER_OCTAVE * SUB_BUCKETS**depth for depth in range(REFINEMENTS + 1)]
    grouped = grouped.withColumns({f"_b{d}": order_bucket(v, r) for d, r in enumerate(resolutions)})

    # 1. Coarse buckets and the buckets holding the middle positions.
    coarse = grouped.groupBy(*keys, "_b0").agg(F.sum("_w").alias("_bw"))
    by_group = Window.partitionBy(*keys)
    running = by_group.orderBy("_b0").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    coarse = (
        coarse.withColumn("_n", F.sum("_bw").over(by_group))
        .withColumn("_upto", F.sum("_bw").over(running))
        .withColumn("_lo", F.floor((F.col("_n") + 1) / 2))
        .withColumn("_hi", F.floor(F.col("_n") / 2) + 1)
        .withColumn("_before", F.col("_upto") - F.col("_bw"))
    )

    def holds(position: str) -> Column:
        return (F.col("_before") < F.col(position)) & (F.col(position) <= F.col("_upto"))

    targets = coarse.filter((F.col("_n") > 0) & (holds("_lo") | holds("_hi"))).select(
        *keys, "_b0", "_before", "_lo", "_hi"
    )

    # 2. Narrow each target bucket to the finer buckets holding the positions.
    rows = grouped
    for depth in range(1, REFINEMENTS + 1):
        coarser, finer = f"_b{depth - 1}", f"_b{depth}"
        rows = _null_safe_join(rows, targets, keys + [coarser])
        sub = rows.groupBy(*keys, coarser, finer, "_before", "_lo", "_hi").agg(F.sum("_w").alias("_bw"))
        in_bucket = Window.partitionBy(*keys, coarser).orderBy(finer).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sub = sub.withColumn("_upto", F.col("_before") + F.sum("_bw").over(in_bucket))
        sub = sub.withColumn("_before", F.col("_upto") - F.col("_bw"))
        targets = sub.filter(holds("_lo") | holds("_hi")).select(*keys, finer, "_before", "_lo", "_hi")
        rows = rows.drop("_before", "_lo", "_hi")
    last = f"_b{REFINEMENTS}"
    rows = _null_safe_join(rows, targets, keys + [last])

    # 3. Order only the values of the final sub-buckets.
    fine = rows
    in_bucket = Window.partitionBy(*keys, last).orderBy(F.col(value).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    fine = fine.withColumn("_upto", F.col("_before") + F.sum("_w").over(in_bucket))
    fine = fine.withColumn("_before", F.col("_upto") - F.col("_w"))
    picked = fine.groupBy(*keys).agg(
        F.max(F.when(holds("_lo"), v)).alias("_vlo"),
        F.max(F.when(holds("_hi"), v)).alias("_vhi"),
    )
    median = F.col("_vlo") if lower_only else (
        F.when(F.col("_vlo").isNull(), F.col("_vhi"))
        .when(F.col("_vhi").isNull(), F.col("_vlo"))
        .otherwise((F.col("_vlo") + F.col("_vhi")) / 2.0)
    )
    result = picked.select(*keys, median.cast("double").alias(out))
    if nulls == "ignore":
        groups = coarse.select(*keys).distinct()
        result = groups.join(result, [groups[k].eqNullSafe(result[k]) for k in keys], "left").select(
            *[groups[k] for k in keys], result[out]
        )
    return result
