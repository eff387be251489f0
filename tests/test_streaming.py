"""Stream cleaners and sinks over several landed files, restarts included."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from feedlane.streaming import jobs, metrics
from feedlane.streaming.decode import decode
from feedlane.plans.cleaning import PIN_DEDUPE_COLUMNS
from feedlane.streaming.sinks import (
    append_to_table,
    append_within_horizon,
    maintain_counts,
    maintain_latest,
    merge_latest,
    read_counts,
    read_latest,
    read_merged,
)
from feedlane.streaming.source import read_records
from tests import streams as s


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_decode_rules(spark, scratch):
    records = [
        s.record(1, "user", s.user(1, age="27"), 1),  # quoted number -> NULL
        s.record(2, "user", s.user(99999999999), 2),  # beyond 32 bits -> NULL
        s.record(3, "user", dict(s.user(3), extra_key=5), 3),  # unknown key ignored
        s.record(4, "user", s.user(4, last_name=None), 4),  # JSON null
        s.record(5, "user", '{"ind": 5, "first_name": "Tor', 5),  # truncated
        s.record(6, "user", s.user(6, first_name=12), 6),  # number in a text field keeps its text
        s.record(7, "user", b"\xff\xfe not json", 7),  # invalid UTF-8
    ]
    s.land(scratch, "a", records)
    df = spark.read.schema(read_records(spark, scratch).schema).parquet(scratch)
    got = {r["sequence_number"]: r for r in decode(df, "user", keep=("sequence_number",)).collect()}
    assert got[1]["age"] is None and got[1]["ind"] == 1
    assert got[2]["ind"] is None and got[2]["age"] == 30
    assert got[3]["ind"] == 3 and not got[3]["malformed"]
    assert got[4]["last_name"] is None and got[4]["first_name"] == "Ana"
    assert got[5]["malformed"] and all(got[5][f] is None for f in ("ind", "first_name", "age"))
    assert got[6]["first_name"] == "12"
    assert got[7]["malformed"]


def test_numbers_in_text_fields_keep_their_characters(spark, scratch):
    texts = ['{"ind": 1, "country": 1.50}', '{"ind": 2, "country" : -1e3, "latitude": 1.50}', r'{"ind": 3, "country": "a \"country\": 7"}', '{"country":12345678901234567890.0}']
    s.land(scratch, "a", [s.record(i, "geo", text, i) for i, text in enumerate(texts)])
    got = decode(spark.read.schema(read_records(spark, scratch).schema).parquet(scratch), "geo")
    assert _rows(got, "ind", "country", "latitude") == [(1, "1.50", None), (2, "-1e3", 1.5), (3, 'a "country": 7', None), (None, "12345678901234567890.0", None)]


def test_only_one_json_object_is_well_formed(spark, scratch):
    good = '{"ind": 1, "latitude": 1.5, "country": "Peru"}'
    # Deliberately corrupted texts: more than one object, or brackets that close what they did not open.
    bad = [good + " trailing", good + good, good + "]", good + "}", good + "] [" + good, "[" + good + "]", "1", "", "null"]
    s.land(scratch, "a", [s.record(i, "geo", text, i) for i, text in enumerate([good, f"  {good}\n", *bad])])
    got = decode(spark.read.schema(read_records(spark, scratch).schema).parquet(scratch), "geo", keep=("sequence_number",))
    assert _rows(got.filter("not malformed"), "sequence_number") == [(0,), (1,)]


def test_numbers_that_are_none_are_null(spark, scratch):
    texts = ['{"ind": 1, "latitude": "NaN", "longitude": "Infinity"}', '{"ind": 2, "latitude": 1e39, "longitude": 2}']
    s.land(scratch, "a", [s.record(i, "geo", text, i) for i, text in enumerate(texts)])
    got = decode(spark.read.schema(read_records(spark, scratch).schema).parquet(scratch), "geo")
    assert _rows(got, "ind", "latitude", "longitude") == [(1, None, None), (2, None, 2.0)]


def _pin_stream(spark, root, folder, once=True):
    stream = jobs.clean_pin_query(read_records(spark, root, max_files_per_trigger=1))
    append_to_table(stream, f"{folder}/table", f"{folder}/checkpoint", once=once)
    return spark.read.parquet(f"{folder}/table")


def test_pin_stream_dedupes_across_batches_and_restarts(spark, scratch):
    root, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    s.land(root, "1", [s.record(1, "pin", s.pin(1, "u1"), 1), s.record(2, "pin", s.pin(2, "u2", title="No Title Data Available"), 2)])
    s.land(root, "2", [s.record(3, "pin", s.pin(1, "u1"), 3), s.record(4, "pin", s.pin(1, "u1", downloaded=0), 4)])
    first = _pin_stream(spark, root, out)
    assert first.count() == 3  # the re-sent copy is dropped; a copy differing in downloaded stays
    assert first.filter(F.col("ind") == 2).first()["title"] is None
    assert first.first()["follower_count"] == 12000
    # A restart with nothing new appends nothing; a new file with an old record adds nothing.
    s.land(root, "3", [s.record(5, "pin", s.pin(2, "u2", title="No Title Data Available"), 5), s.record(6, "pin", s.pin(7, "u7"), 6)])
    again = _pin_stream(spark, root, out)
    assert again.count() == 4
    assert _rows(again.filter(F.col("ind") == 7), "unique_id") == [("u7",)]


def test_new_checkpoint_against_full_table_is_refused(spark, scratch):
    root, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    s.land(root, "1", [s.record(1, "pin", s.pin(1), 1)])
    _pin_stream(spark, root, out)
    stream = jobs.clean_pin_query(read_records(spark, root))
    with pytest.raises(RuntimeError, match="refusing"):
        append_to_table(stream, f"{out}/table", f"{out}/other-checkpoint")


def test_geo_stream_keeps_late_events_and_malformed_once(spark, scratch):
    root, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    s.land(root, "1", [s.record(1, "geo", s.geo(1, timestamp="2022-01-01 00:00:00"), 1), s.record(2, "geo", "{bad", 2)])
    s.land(root, "2", [s.record(3, "geo", s.geo(2, timestamp="2018-01-01T00:00:00.5"), 3), s.record(4, "geo", "{bad again", 4)])
    stream = jobs.clean_geo_query(read_records(spark, root, max_files_per_trigger=1))
    append_to_table(stream, f"{out}/table", f"{out}/checkpoint")
    rows = spark.read.parquet(f"{out}/table").collect()
    assert len(rows) == 3
    late = [r for r in rows if r["ind"] == 2][0]
    assert late["timestamp"] == datetime.datetime(2018, 1, 1, 0, 0, 0, 500000)
    nulls = [r for r in rows if r["ind"] is None]
    assert len(nulls) == 1 and list(nulls[0]["coordinates"]) == [None, None]


def test_user_stream_validates_and_keeps_repeats(spark, scratch):
    root, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    s.land(root, "1", [
        s.record(1, "user", s.user(1), 1),
        s.record(2, "user", s.user(1), 2),
        s.record(3, "user", s.user(3, age="40"), 3),
        s.record(4, "user", {k: v for k, v in s.user(4).items() if k != "date_joined"}, 4),
        s.record(5, "user", s.user(5, first_name="", last_name="Lo "), 5),
    ])
    stream = jobs.clean_user_query(read_records(spark, root))
    append_to_table(stream, f"{out}/table", f"{out}/checkpoint")
    got = _rows(spark.read.parquet(f"{out}/table"), "ind", "user_name")
    assert got == [(1, "Ana Lo"), (1, "Ana Lo"), (5, " Lo ")]
    rejected = jobs.rejected_users_query(spark.read.schema(s_schema(spark)).parquet(root))
    assert _rows(rejected, "sequence_number", "reason") == [(3, "null_age"), (4, "null_date_joined")]


def s_schema(spark):
    from feedlane.schemas import STREAM_RECORDS

    return STREAM_RECORDS


def test_upsert_keeps_highest_sequence_whatever_the_batches(spark, scratch):
    root = os.path.join(scratch, "in")
    s.land(root, "1", [s.record(1, "user", s.user(1, age=20), 1), s.record(3, "user", s.user(2, age=50), 2)])
    s.land(root, "2", [s.record(2, "user", s.user(1, age=21), 3), s.record(4, "user", s.user(2, age="x"), 4)])
    results = []
    for per_trigger in (1, None):
        out = os.path.join(scratch, f"out-{per_trigger}")
        users = jobs.accepted_users_query(read_records(spark, root, max_files_per_trigger=per_trigger))
        for _ in range(2):  # a restart with nothing new changes nothing
            merge_latest(users, f"{out}/table", f"{out}/checkpoint", ["ind"], "sequence_number", buckets=2)
        merged = read_merged(spark, f"{out}/table", users.schema)
        assert merged.columns == users.columns
        results.append(_rows(merged, "ind", "age", "sequence_number"))
    assert results[0] == results[1] == [(1, 21, 2), (2, 50, 3)]


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, scratch):
    root, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")

    def merge() -> None:
        users = jobs.accepted_users_query(read_records(spark, root))
        merge_latest(users, f"{out}/table", f"{out}/checkpoint", ["ind"], "sequence_number", buckets=16)

    s.land(root, "1", [s.record(i, "user", s.user(i), i) for i in range(100)])
    merge()
    s.land(root, "2", [s.record(200, "user", s.user(7, age=77), 200), s.record(201, "user", s.user(500), 201)])
    merge()
    written = spark.read.parquet(f"{out}/table")
    assert written.filter("batch_id = 0").select("_bucket").distinct().count() == 16
    assert written.filter("batch_id = 1").select("_bucket").distinct().count() <= 2
    ages = dict(_rows(read_merged(spark, f"{out}/table", written.drop("batch_id", "_bucket").schema), "ind", "age"))
    assert len(ages) == 101 and ages[7] == 77 and ages[8] == 30


def _horizon(spark, root, out, per_trigger=None):
    posts = jobs.arriving_posts_query(read_records(spark, root, max_files_per_trigger=per_trigger))
    append_within_horizon(posts, PIN_DEDUPE_COLUMNS, f"{out}/table", f"{out}/checkpoint")
    return _rows(spark.read.parquet(f"{out}/table"), "ind", "arrival_time")


def test_dedupe_within_horizon(spark, scratch):
    root = os.path.join(scratch, "in")
    s.land(root, "1", [s.record(1, "pin", s.pin(1), 0), s.record(2, "pin", s.pin(1), 5)])
    s.land(root, "2", [s.record(3, "pin", s.pin(2, "u2"), 90), s.record(4, "pin", s.pin(1), 61), s.record(5, "pin", s.pin(1), 8)])
    s.land(root, "3", [s.record(6, "pin", s.pin(3, "u3"), 2), s.record(7, "pin", s.pin(2, "u2"), 85)])  # the oldest come last
    for per_trigger in (1, None):
        got = _horizon(spark, root, os.path.join(scratch, f"out-{per_trigger}"), per_trigger)
        assert {i for i, _ in got} == {1, 2, 3}
        for i in (1, 2, 3):
            times = sorted(t for j, t in got if i == j)
            assert all(b - a > datetime.timedelta(minutes=10) for a, b in zip(times, times[1:]))
    # A restart appends a late post never seen before, and no near copy of an old one.
    s.land(root, "4", [s.record(8, "pin", s.pin(4, "u4"), 1), s.record(9, "pin", s.pin(3, "u3"), 3)])
    again = _horizon(spark, root, os.path.join(scratch, "out-1"), 1)
    assert {i for i, _ in again} == {1, 2, 3, 4} and sum(i == 3 for i, _ in again) == 1


def test_windowed_counts_match_brute_force(spark, scratch):
    root = os.path.join(scratch, "in")
    minutes = [130.0, 61.5, 61.0, 10.0, 9.99, 5.0, 4.9, 1.1, 0.7, 0.2]  # the oldest come last
    countries = ["Peru", None] * 5
    records = [s.record(i, "geo", s.geo(i, country=c), m) for i, (m, c) in enumerate(zip(minutes, countries))]
    expected = {}
    for m, c in zip(minutes, countries):
        for start in (int(m // 5) * 5, int(m // 5) * 5 - 5):
            key = (s.START.replace(tzinfo=None) + datetime.timedelta(minutes=start), c)
            expected[key] = expected.get(key, 0) + 1
    for n, part in enumerate((records[:4], records[4:7])):
        s.land(root, str(n), part)
    for per_trigger in (1, None):
        out = os.path.join(scratch, f"out-{per_trigger}")
        for _ in range(2):  # the second run is a restart that finds one more file at first
            stream = metrics.country_counts_sliding_query(read_records(spark, root, max_files_per_trigger=per_trigger))
            maintain_counts(stream, f"{out}/table", f"{out}/checkpoint")
            s.land(root, "last", records[7:]) if not os.path.exists(f"{root}/stream_records-last.parquet") else None
        got = _rows(read_counts(spark, f"{out}/table", stream.schema), "window_start", "country", "records")
        assert got == sorted(((k[0], k[1], v) for k, v in expected.items()), key=repr)


def test_late_events_match_brute_force(spark, scratch):
    times = ["2020-01-01 00:00:00", "2019-01-01 00:00:00", "2021-01-01 00:00:00", None, "2021-01-01 00:00:00", "2018-06-01 00:00:00"]
    s.land(scratch, "1", [s.record(i + 1, "geo", s.geo(i, timestamp=t), i) for i, t in enumerate(times)])
    got = _rows(metrics.stream_late_geo_events(spark, scratch, block=2), "event_year", "events", "late_events")
    assert got == [(2018, 1, 1), (2019, 1, 1), (2020, 1, 0), (2021, 2, 0)]


def test_sessions_match_gap_rule(spark, scratch):
    arrivals = [0, 10, 39.99, 70, 100, 200]
    s.land(scratch, "1", [s.record(i + 1, "pin", s.pin(i, f"u{i}"), m) for i, m in enumerate(arrivals)])
    got = _rows(metrics.stream_poster_sessions(spark, scratch), "session_start", "records")
    base = s.START.replace(tzinfo=None)
    assert [(t - base, n) for t, n in got] == [
        (datetime.timedelta(0), 3), (datetime.timedelta(minutes=70), 1), (datetime.timedelta(minutes=100), 1),
        (datetime.timedelta(minutes=200), 1),
    ]


def test_sessions_across_block_edges_match_brute_force(spark):
    import random

    from pyspark.sql import Row

    rng = random.Random(11)
    base = s.START.replace(tzinfo=None)
    rows, t = [], base
    for _ in range(400):
        t += datetime.timedelta(minutes=rng.choice([1, 5, 29, 30, 31, 45, 59.5, 90]))
        rows.append(Row(k=rng.choice(["hot", "hot", "hot", "cold"]), t=t))
    df = spark.createDataFrame(rows)
    got = sorted((r["k"], r["session_start"], r["records"]) for r in metrics.sessions(df, "k", "t", 30, block_minutes=17).collect())
    expected = []
    for k in ("cold", "hot"):
        times = sorted(r.t for r in rows if r.k == k)
        start, n = times[0], 1
        for prev, cur in zip(times, times[1:]):
            if cur - prev >= datetime.timedelta(minutes=30):
                expected.append((k, start, n))
                start, n = cur, 1
            else:
                n += 1
        expected.append((k, start, n))
    assert got == sorted(expected)


def test_archive_restart_neither_loses_nor_repeats_lines(spark, scratch):
    root = os.path.join(scratch, "in")
    s.land(root, "1", [s.record(1, "pin", s.pin(1), 1, shard=2), s.record(2, "geo", "{truncated", 2, shard=0)])
    first = jobs.archive_stream_to_topics(spark, root)
    assert _rows(first, "topic", "partition", "value") == [("geo", 0, "{truncated"), ("pin", 2, first.filter(F.col("topic") == "pin").first()["value"])]
    s.land(root, "2", [s.record(3, "user", s.user(1), 3, shard=1), s.record(4, "geo", "{truncated", 4, shard=0)])
    again = jobs.archive_stream_to_topics(spark, root)
    assert again.count() == 4
    assert again.filter((F.col("topic") == "geo") & (F.col("value") == "{truncated")).count() == 2
    assert [d for d in os.listdir(os.path.join(_archive(spark, root), "topics", "geo")) if d[0] not in "._"] == ["partition=0"]


def test_a_payload_with_line_breaks_stays_one_line(spark, scratch):
    root = os.path.join(scratch, "in")
    s.land(root, "1", [s.record(1, "geo", '{"ind":\n 1,\r\n"country": "a\u2028b"}\r', 1)])
    assert _rows(jobs.archive_stream_to_topics(spark, root), "topic", "value") == [("geo", '{"ind":\t 1,\t\t"country": "a\u2028b"}\t')]


def _archive(spark, root):
    from feedlane.session import job_folder

    return job_folder(spark, "archive_stream_to_topics", root)


def test_jobs_over_a_stream_without_matching_records(spark, scratch):
    root = os.path.join(scratch, "in")
    s.land(root, "1", [s.record(1, "geo", s.geo(1), 1)])
    assert jobs.clean_user_stream(spark, root).count() == 0
    assert jobs.quarantine_malformed_stream_records(spark, root).count() == 0
    assert jobs.upsert_latest_user_by_ind(spark, root).count() == 0
    assert metrics.stream_max_followers_by_poster(spark, root).count() == 0
    assert [tuple(r) for r in jobs.run_all_streams(spark, root).orderBy("stream_job").collect()] == [
        ("clean_geo_stream", 1), ("clean_pin_stream", 0), ("clean_user_stream", 0)
    ]


def test_running_counts_take_the_newest_version(spark, scratch):
    root, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    s.land(root, "1", [s.record(1, "pin", s.pin(1, "u1"), 1), s.record(2, "pin", s.pin(2, "u2", category="art"), 2)])
    s.land(root, "2", [s.record(3, "pin", s.pin(3, "u3"), 3), s.record(4, "pin", s.pin(1, "u1"), 4)])
    s.land(root, "3", [s.record(5, "pin", s.pin(5, "u5", category=None), 5)])
    stream = metrics.category_counts_query(read_records(spark, root, max_files_per_trigger=1))
    maintain_latest(stream, f"{out}/table", f"{out}/checkpoint")
    versions = spark.read.parquet(f"{out}/table")
    assert versions.select("batch_id").distinct().count() == 3
    got = _rows(read_latest(spark, f"{out}/table", ["category"]), "category", "posts")
    assert got == [("art", 1), ("cooking", 2), (None, 1)]


def test_live_lateness_does_not_depend_on_file_order(spark, scratch):
    times = ["2020-01-01 00:00:00", "2019-01-01 00:00:00", "2021-01-01 00:00:00", None, "2021-01-01 00:00:00",
             "2018-06-01 00:00:00", "2022-03-01 00:00:00", "2020-05-05 05:05:05"]
    records = [s.record(i + 1, "geo", s.geo(i, timestamp=t), i) for i, t in enumerate(times)]
    for n, part in enumerate((records[:2], records[2:5], records[5:])):
        os.utime(s.land(scratch, str(n), part), (1_700_000_000 - 60 * n,) * 2)
    live = _rows(metrics.stream_late_geo_events_live(spark, scratch, block=2, files_per_batch=1), "event_year", "events", "late_events")
    whole = _rows(metrics.stream_late_geo_events(spark, scratch, block=2), "event_year", "events", "late_events")
    assert live == whole == [(2018, 1, 1), (2019, 1, 1), (2020, 2, 1), (2021, 2, 0), (2022, 1, 0)]


def test_stream_queries_never_pair_all_rows(spark, scratch):
    import contextlib
    import io

    s.land(scratch, "1", [s.record(1, "pin", s.pin(1), 1)])
    records = read_records(spark, scratch)
    builders = [
        jobs.clean_pin_query, jobs.clean_geo_query, jobs.clean_user_query, jobs.quarantine_query,
        jobs.rejected_users_query, jobs.arriving_posts_query, jobs.accepted_users_query,
        metrics.arrivals_per_minute_query, metrics.country_counts_sliding_query, metrics.hourly_category_counts_query,
        metrics.partition_key_load_query, metrics.category_counts_query, metrics.max_followers_query,
    ]
    for build in builders:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            build(records).explain()
        plan = out.getvalue()
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition", "BatchEvalPython"):
            assert bad not in plan, (build.__name__, bad)


def test_a_long_running_table_is_read_from_its_last_era(spark, scratch):
    root, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    keep = lambda: maintain_latest(
        metrics.category_counts_query(read_records(spark, root, max_files_per_trigger=1)), f"{out}/table", f"{out}/checkpoint", keys=["category"], compact_after=2
    )
    read = lambda: read_latest(spark, f"{out}/table", ["category"])
    land = lambda n, category: s.land(root, str(n), [s.record(n, "pin", s.pin(n, f"u{n}", category=category), n)])
    with pytest.raises(FileNotFoundError):
        read()
    land(1, "art")
    land(2, None)
    land(3, "cooking")
    land(4, "art")
    keep()
    assert _rows(read(), "category", "posts") == [("art", 2), ("cooking", 1), (None, 1)]
    # a job that failed while it began the next era has left a part of it
    spark.createDataFrame([("art", 9)], "category string, posts long").write.parquet(f"{out}/table/era=2/batch_id=-1")
    assert _rows(read(), "category", "posts") == [("art", 2), ("cooking", 1), (None, 1)]
    land(5, "cooking")
    keep()
    assert _rows(read(), "category", "posts") == [("art", 2), ("cooking", 2), (None, 1)]
    assert all("/era=2/" in f for f in read().inputFiles())
