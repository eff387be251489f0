"""Reports on built feeds with a hot key and repeated keys, and plan shape."""

from __future__ import annotations

import contextlib
import io
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedlane.plans import report_jobs, reports
from tests.conftest import as_bag, duck

PIN_COLS = ["ind", "index", "unique_id", "title", "description", "poster_name", "follower_count", "tag_list",
            "is_image_or_video", "image_src", "downloaded", "save_location", "category", "partition"]


def _build(folder: str, seed: int = 5) -> None:
    """Made-up feeds: key 7 holds a third of all rows on every side."""
    rng = random.Random(seed)
    pins, geos, users = [], [], []
    counts = ["875", "12k", "1.5M", "3B", "User Info Error", None, "1,200", "12k", "2m"]
    for i in range(600):
        key = 7 if i % 3 == 0 else rng.randint(1, 60)
        pins.append({
            "ind": key if i % 2 else None, "index": key, "unique_id": f"u{rng.randint(1, 200)}",
            "title": rng.choice(["t", "No Title Data Available", None]), "description": "d",
            "poster_name": rng.choice(["Lumio", "A", "B", None]), "follower_count": rng.choice(counts),
            "tag_list": "a,b", "is_image_or_video": "image", "image_src": "x", "downloaded": rng.randint(0, 1),
            "save_location": "Local save in /data/x", "category": rng.choice(["art", "home", None, " art"]),
            "partition": rng.randint(0, 3),
        })
    for i in range(300):
        key = 7 if i % 3 == 0 else rng.randint(1, 70)
        geos.append({"ind": key, "timestamp": rng.choice(["2018-01-01 00:00:00", "2021-06-01 12:00:00", None]),
                     "latitude": 1.0 * rng.randint(0, 3), "longitude": 2.0, "country": rng.choice(["Peru", "Chad", None]),
                     "partition": 0})
        users.append({"ind": key, "first_name": rng.choice(["Ana", None]), "last_name": rng.choice(["Lo", "Li"]),
                      "age": rng.choice([16, 20, 30, 40, 60, None]),
                      "date_joined": rng.choice(["2016-01-01 00:00:00", "2019-02-03 04:05:06", "bad"]), "partition": 0})
    os.makedirs(folder, exist_ok=True)
    pin_schema = pa.schema([(c, pa.int64() if c in ("ind", "index", "downloaded") else pa.int32() if c == "partition" else pa.string()) for c in PIN_COLS])
    pq.write_table(pa.Table.from_pylist(pins, schema=pin_schema), os.path.join(folder, "pin_feed.parquet"))
    geo_schema = pa.schema([("ind", pa.int64()), ("timestamp", pa.string()), ("latitude", pa.float64()),
                            ("longitude", pa.float64()), ("country", pa.string()), ("partition", pa.int32())])
    pq.write_table(pa.Table.from_pylist(geos, schema=geo_schema), os.path.join(folder, "geo_feed.parquet"))
    user_schema = pa.schema([("ind", pa.int64()), ("first_name", pa.string()), ("last_name", pa.string()),
                             ("age", pa.int64()), ("date_joined", pa.string()), ("partition", pa.int32())])
    pq.write_table(pa.Table.from_pylist(users, schema=user_schema), os.path.join(folder, "user_feed.parquet"))


@pytest.fixture(scope="module")
def hot_feeds(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hot"))
    _build(folder)
    return folder


NAMES = [n[:-4].lower() for n in dir(reports) if n.endswith("_SQL") and hasattr(report_jobs, n[:-4].lower())]


@pytest.mark.parametrize("name", sorted(NAMES))
def test_reports_with_a_hot_key(spark, hot_feeds, name):
    got = getattr(report_jobs, name)(spark, hot_feeds).collect()
    expected = duck(hot_feeds).execute(getattr(reports, name.upper() + "_SQL")).fetchall()
    assert as_bag(got) == as_bag(expected)


def _plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_reports_stay_in_the_jvm_and_never_pair_all_rows(spark, hot_feeds):
    for name in NAMES:
        plan = _plan(getattr(report_jobs, name)(spark, hot_feeds))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan, (name, bad)


def test_top_one_is_a_group_limit(spark, hot_feeds):
    assert "WindowGroupLimit" in _plan(report_jobs.top_category_by_country(spark, hot_feeds))


def test_scans_prune_columns(spark, hot_feeds):
    df = report_jobs.users_joined_by_year(spark, hot_feeds)
    scans = [b for b in _plan(df).split("\n\n") if "Scan parquet" in b and "user_feed" in b]
    assert scans
    read_schema = [line for line in scans[0].split("\n") if line.startswith("ReadSchema")][0]
    assert "partition" not in read_schema and "user_name" not in read_schema


def test_deduplication_shuffles_a_digest_not_whole_posts(spark, hot_feeds):
    plan = _plan(report_jobs.top_category_by_country(spark, hot_feeds))
    exchanges = [b for b in plan.split("\n\n") if ") Exchange" in b]
    assert any("_digest" in b for b in exchanges)
    assert not any("description" in b for b in exchanges)


def test_distinct_values_per_group_with_shared_values(spark):
    from feedlane.plans.reports import distinct_values_per_group

    values = spark.createDataFrame(
        [(1, "a"), (1, "b"), (1, "b"), (2, "b"), (2, "c"), (3, None), (None, "z"), (4, "d")], "ind bigint, v string"
    )
    groups = spark.createDataFrame([(1, "x"), (2, "x"), (2, "y"), (3, "y"), (1, None), (5, "w")], "ind bigint, g string")
    got = sorted((r["g"] or "", r["distinct_values"]) for r in distinct_values_per_group(values, groups, "v", ["g"]).collect())
    assert got == [("", 2), ("x", 3), ("y", 2)]


# Global aggregates merge one partial row per input partition in a single task.
GLOBAL_AGGREGATES = {"feed_quality_summary"}
WRITES_TABLES = {"quarantine_bad_pin_rows", "frequent_posters_approx"}


def test_no_job_funnels_rows_through_one_task(spark):
    import inspect

    from feedlane.plans import audits, feed_reports

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    checked = 0
    for module in (report_jobs, feed_reports, audits):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in WRITES_TABLES:
                continue
            if list(inspect.signature(fn).parameters)[:2] != ["spark", "root"]:
                continue
            plan = _plan(fn(spark, root), "simple")
            assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
            if name not in GLOBAL_AGGREGATES:
                assert "SinglePartition" not in plan, name
            checked += 1
    assert checked >= 45
