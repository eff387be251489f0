"""The exact weighted median against a brute-force positional median."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from feedlane.operators import weighted_median


def positional_median(values, nulls="lowest"):
    """Sort with NULLs first; mean of the non-NULL values at the middle positions."""
    if nulls == "ignore":
        values = [v for v in values if v is not None]
    n = len(values)
    if n == 0:
        return None
    ordered = sorted(values, key=lambda v: (v is not None, v if v is not None else 0))
    picks = [ordered[(n + 1) // 2 - 1], ordered[n // 2]]
    known = [p for p in picks if p is not None]
    return sum(known) / len(known) if known else None


def _groups(seed: int):
    rng = random.Random(seed)
    pool = [None, 0.0, -0.0, 1.0, 10.0, 20.0, 30.0, 40.0, 1e9, -5.5, 2.5e-8, 1.5e300, -3e6, 12000.0, 12000.0]
    rows = []
    for g in [None, "a", "b", "c", "d", "e"]:
        size = rng.choice([1, 2, 3, 7, 40])
        for _ in range(size):
            rows.append((g, rng.choice(pool)))
    return rows


def _run(spark, rows, nulls):
    df = spark.createDataFrame(rows, "g string, v double")
    hist = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("w"))
    return {r["g"]: r["m"] for r in weighted_median(hist, ["g"], "v", "w", nulls=nulls, out="m").collect()}


def test_example_from_definition(spark):
    rows = [("x", None), ("x", 10.0), ("x", 20.0), ("x", 30.0), ("x", 40.0)]
    assert _run(spark, rows, "lowest") == {"x": 20.0}
    assert _run(spark, rows, "ignore") == {"x": 25.0}


def test_matches_brute_force_on_random_groups(spark):
    for seed in range(6):
        rows = _groups(seed)
        for nulls in ("lowest", "ignore"):
            expected = {}
            for g in {r[0] for r in rows}:
                expected[g] = positional_median([v for k, v in rows if k == g], nulls)
            got = _run(spark, rows, nulls)
            assert got.keys() == expected.keys()
            for g in expected:
                e, a = expected[g], got[g]
                assert (e is None and a is None) or abs(a - e) <= 1e-9 * max(1.0, abs(e)), (seed, nulls, g, a, e)


def test_all_null_group(spark):
    rows = [("x", None), ("x", None), ("y", 3.0)]
    assert _run(spark, rows, "lowest") == {"x": None, "y": 3.0}
    assert _run(spark, rows, "ignore") == {"x": None, "y": 3.0}


def test_weights_equal_repeated_rows(spark):
    hist = spark.createDataFrame([("k", 1.0, 3), ("k", 2.0, 1), ("k", None, 2)], "g string, v double, w long")
    got = weighted_median(hist, ["g"], "v", "w", out="m").collect()
    assert got[0]["m"] == positional_median([1.0, 1.0, 1.0, 2.0, None, None])


def test_many_distinct_values_in_one_group(spark):
    rng = random.Random(3)
    values = [rng.uniform(-1e6, 1e6) for _ in range(3001)] + [None] * 17
    got = _run(spark, [("g", v) for v in values], "lowest")
    assert abs(got["g"] - positional_median(values)) < 1e-6


def test_values_crowded_into_one_bucket(spark):
    # Thousands of distinct values inside one coarse bucket (and a few ties)
    # exercise every refinement level.
    rng = random.Random(9)
    values = [1.0 + rng.random() * 1e-4 for _ in range(4000)] + [1.00005] * 7 + [None] * 3
    rows = [("g", v) for v in values] + [("h", 2.0 + i * 1e-12) for i in range(50)]
    got = _run(spark, rows, "lowest")
    assert got["g"] == positional_median(values)
    assert got["h"] == positional_median([2.0 + i * 1e-12 for i in range(50)])
