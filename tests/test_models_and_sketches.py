"""Category model quality, incremental report, heavy hitters and estimates."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedlane.operators.sketches import heavy_hitters
from feedlane.plans import category_model, feed_reports, incremental, report_jobs, reports
from feedlane.plans.cleaning import clean_feed
from feedlane.session import job_folder
from tests.conftest import as_bag, data_dir


def test_category_model_holdout_accuracy(spark):
    root = data_dir("sf0.01")
    predictions = category_model.predict_missing_category(spark, root)
    accuracy = spark.read.parquet(job_folder(spark, "predict_missing_category", root) + "/holdout_accuracy").first()
    assert accuracy["holdout_rows"] > 100 and accuracy["accuracy"] >= 0.8
    pin = clean_feed(spark, root, "pin")
    missing = pin.groupBy("unique_id").agg(F.max("category").alias("c")).filter(F.col("c").isNull() & F.col("unique_id").isNotNull())
    assert predictions.count() == missing.count()
    assert predictions.filter(F.col("predicted_category").isNull()).count() == 0


def test_incremental_report_ignores_repeats_and_matches_full_run(spark, scratch):
    source = data_dir("odd")
    for name in ("pin_feed", "geo_feed"):
        table = pq.read_table(os.path.join(source, f"{name}.parquet"))
        # A later increment repeating rows of partition 0 must change nothing.
        repeats = table.filter(pa.array([p == 0 for p in table.column("partition").to_pylist()]))
        position = repeats.schema.get_field_index("partition")
        repeats = repeats.set_column(position, table.schema.field(position), pa.array([9] * repeats.num_rows, pa.int32()))
        pq.write_table(pa.concat_tables([table, repeats]), os.path.join(scratch, f"{name}.parquet"))
    inc = incremental.incremental_category_report(spark, scratch).collect()
    full = report_jobs.top_category_by_country(spark, source).collect()
    assert as_bag(inc) == as_bag(full)
    folder = job_folder(spark, "incremental_category_report", scratch)
    assert incremental.processed_increments(spark, folder) == {0, 1, 2, 3, 4}
    # every increment reads the earlier posts again, so their long texts are left out
    assert set(spark.read.parquet(f"{folder}/pin").columns) == {"ind", "category", "digest", "inc"}


def test_incremental_report_takes_new_files_and_recovers(spark, scratch, monkeypatch):
    source = data_dir("odd")

    def land(part):
        for name in ("pin_feed", "geo_feed"):
            table = pq.read_table(os.path.join(source, f"{name}.parquet"))
            os.makedirs(os.path.join(scratch, f"{name}.parquet"), exist_ok=True)
            pq.write_table(table.filter(pa.array([i % 2 == part for i in range(table.num_rows)])), os.path.join(scratch, f"{name}.parquet", f"{part}.parquet"))

    land(0)
    incremental.incremental_category_report(spark, scratch).collect()
    land(1)  # new files in the partitions already processed
    kept = incremental.store

    def fail_at_report(df, path):
        if path.endswith("/report"):
            raise OSError("stopped before the report")
        return kept(df, path)

    monkeypatch.setattr(incremental, "store", fail_at_report)
    with pytest.raises(OSError):
        incremental.incremental_category_report(spark, scratch)
    monkeypatch.undo()
    got = incremental.incremental_category_report(spark, scratch).collect()
    assert as_bag(got) == as_bag(report_jobs.top_category_by_country(spark, source).collect())


def _land(spark, folder, name, posts, places):
    """One file in each feed, of (ind, index, title, category, partition) and (ind, country, partition)."""
    pins = spark.createDataFrame(posts, "ind long, index long, title string, category string, partition int")
    texts = ["unique_id", "description", "poster_name", "follower_count", "tag_list", "is_image_or_video", "image_src", "save_location"]
    pins = pins.select("*", *[F.lit(None).cast("string").alias(c) for c in texts], F.lit(1).cast("long").alias("downloaded"))
    geos = spark.createDataFrame(places, "ind long, country string, partition int")
    geos = geos.select("*", F.lit("2020-01-01 00:00:00").alias("timestamp"), F.lit(1.0).alias("latitude"), F.lit(2.0).alias("longitude"))
    for feed, rows in (("pin_feed", pins), ("geo_feed", geos)):
        os.makedirs(os.path.join(folder, f"{feed}.parquet"), exist_ok=True)
        pq.write_table(rows.toArrow(), os.path.join(folder, f"{feed}.parquet", f"{name}.parquet"))


def test_incremental_report_after_each_increment(spark, scratch):
    posts = [
        (1, None, "a", "art", 0), (1, None, "a", "art", 0), (1, None, "a", "art", 1),  # repeats count once
        (None, 2, "b", None, 0), (None, None, "c", "art", 0), (None, 2, "d", "food", 1), (1, None, None, "food", 2),
    ]
    places = [(1, "Peru", 0), (2, None, 0), (1, "Peru", 2), (None, "Peru", 0), (2, "Peru", 1), (3, "Chad", 1)]
    _land(spark, scratch, "first", posts, places)
    incremental.incremental_category_report(spark, scratch).collect()
    _land(spark, scratch, "second", [(3, None, "e", "art", 0), (1, None, "a", "art", 0)], [(1, "Chad", 1)])
    report = incremental.incremental_category_report(spark, scratch)
    folder = job_folder(spark, "incremental_category_report", scratch)
    counts = {n: {tuple(r) for r in spark.read.parquet(f"{folder}/counts/inc={n}").collect()} for n in range(5)}
    # of earlier records, an increment joins only those with its own keys
    assert {r[0] for r in spark.read.parquet(f"{folder}/pin").collect()} == {1, 2, 3}
    assert {r[0] for r in spark.read.parquet(f"{folder}/touched/pin").collect()} == {1}
    assert counts[0] == {("Peru", "art", 1), (None, None, 0)}
    assert counts[1] == counts[0] | {(None, "food", 1), ("Peru", "food", 1), ("Peru", None, 0)}
    assert counts[2] == counts[1] - {("Peru", "food", 1)} | {("Peru", "food", 2)}
    assert counts[3] == counts[2] | {("Chad", "art", 1)}
    assert counts[4] == counts[3] - {("Chad", "art", 1)} | {("Chad", "art", 2), ("Chad", "food", 1)}
    assert {tuple(r) for r in report.collect()} == {("Peru", "food", 2), (None, "food", 1), ("Chad", "art", 2)}


def test_incremental_report_reads_the_archive_once_for_all_increments(spark, monkeypatch):
    read, apply = [], incremental.apply_increment

    def noted(spark, folder, inc, *rows):
        read.append([file for df in rows for file in df.inputFiles()])
        apply(spark, folder, inc, *rows)

    monkeypatch.setattr(incremental, "apply_increment", noted)
    incremental.incremental_category_report(spark, data_dir("sf0.001")).collect()
    assert len(read) > 1 and not any("_feed.parquet" in file for files in read for file in files)


def test_heavy_hitters_bounds(spark):
    values = ["hot"] * 400 + ["warm"] * 30 + [f"v{i}" for i in range(800)] + [None] * 20
    df = spark.createDataFrame([(v,) for v in values], "name string").repartition(6)
    got = {r["name"]: r["estimate"] for r in heavy_hitters(df, "name", 0.02, counters=100).collect()}
    n = len(values)
    assert "hot" in got and abs(got["hot"] - 400) <= n / 101
    assert "warm" in got and abs(got["warm"] - 30) <= n / 101
    assert all(k in ("hot", "warm") for k in got)


def test_frequent_posters_meet_the_bounds(spark):
    root = data_dir("sf0.01")
    pin = clean_feed(spark, root, "pin")
    n = pin.count()
    exact = {r[0]: r[1] for r in pin.filter(F.col("poster_name").isNotNull()).groupBy("poster_name").count().collect()}
    got = {r[0]: r[1] for r in feed_reports.frequent_posters_approx(spark, root).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n and abs(got[k] - exact[k]) <= 0.005 * n for k in got)


def test_estimates_within_bounds(spark):
    root = data_dir("sf0.01")
    exact = {r[0]: r[1] for r in report_jobs.users_joined_by_year(spark, root).collect()}
    approx = {r[0]: r[1] for r in report_jobs.approx_users_joined_by_year(spark, root).collect()}
    assert exact.keys() == approx.keys()
    for k, c in exact.items():
        assert abs(approx[k] - c) <= (0.05 * c if c >= 100 else 5)


def test_approx_median_is_a_value_near_the_middle(spark):
    root = data_dir("sf0.01")
    pin, user, geo = (clean_feed(spark, root, t) for t in ("pin", "user", "geo"))
    joined = reports.join_posts_users_geo(pin, user, geo).withColumn("age_group", F.expr(
        "CASE WHEN age BETWEEN 18 AND 24 THEN '18-24' WHEN age BETWEEN 25 AND 35 THEN '25-35' "
        "WHEN age BETWEEN 36 AND 50 THEN '36-50' WHEN age > 50 THEN '+50' END"))
    values = {}
    for r in joined.select("age_group", "follower_count").collect():
        values.setdefault(r[0], []).append(r[1])
    got = {r[0]: r[1] for r in reports.approx_median_followers_by_age_group(pin, user, geo).collect()}
    assert got.keys() == values.keys()
    for g, vs in values.items():
        known = sorted(v for v in vs if v is not None)
        m = len(known)
        if m == 0:
            assert got[g] is None
            continue
        positions = [i + 1 for i, v in enumerate(known) if v == got[g]]
        assert positions and min(abs(p - (m + 1) / 2) for p in positions) <= 0.01 * m + 1


def test_distinct_posters_estimate_within_bounds(spark):
    root = data_dir("odd")
    pin, geo = clean_feed(spark, root, "pin"), clean_feed(spark, root, "geo")
    joined = pin.filter(F.col("ind").isNotNull()).join(geo, "ind")
    exact = {r[0]: r[1] for r in joined.groupBy("country").agg(F.count_distinct("poster_name")).collect()}
    approx = {r[0]: r[1] for r in reports.approx_distinct_posters_by_country(pin, geo).collect()}
    assert exact.keys() == approx.keys()
    for k, c in exact.items():
        assert abs(approx[k] - c) <= (0.05 * c if c >= 100 else 5), (k, c, approx[k])
