"""Related posts, retention, released events and stream drift on small built rows."""

from __future__ import annotations

import os

from feedlane.plans.anonymous import anonymous_events
from feedlane.plans.cohorts import category_retention
from feedlane.plans.related import related_by_tags
from feedlane.streaming import drift
from tests import streams as s


def test_related_posts_against_all_pairs(spark):
    import random

    rng = random.Random(2)
    tags = {f"p{i:03}": {t for t in "abcdefgh" if rng.random() < 0.3} for i in range(150)}
    tags |= {f"q{i:02}": {"a"} for i in range(40)} | {"alone": {"unique"}, "rare": {"a", "b", "zz"}, "none": set()}
    rows = [(post, " , ".join(sorted(own))) for post, own in tags.items()] + [("p000", "a"), (None, "a,b"), ("none", None)]
    tags["p000"].add("a")
    got: dict = {}
    for r in related_by_tags(spark.createDataFrame(rows, "unique_id string, tag_list string"), 4).orderBy("unique_id", "rank").collect():
        got.setdefault(r["unique_id"], []).append((r["related_id"], round(r["similarity"], 9)))
        assert r["rank"] == len(got[r["unique_id"]])
    expected = {}
    for post, own in tags.items():
        near = sorted((-len(own & other) / len(own | other), x) for x, other in tags.items() if x != post and own & other)
        if near:
            expected[post] = [(x, round(-share, 9)) for share, x in near[:4]]
    assert got == expected


def test_retention_counts_users_not_rows(spark):
    pin = spark.createDataFrame([(1, "art"), (1, "art"), (2, "art"), (3, "food"), (4, "art"), (5, None), (6, "food"), (None, "art")], "ind long, category string")
    user = spark.createDataFrame(
        [(1, "stays", "2015-01-01"), (2, "stays", "2015-02-01"), (1, "leaves", "2015-01-01"), (3, "leaves", "2015-01-01"), (4, "once", "2016-01-01"), (5, "stays", "2015-01-01"), (6, "tie", None), (4, "tie", None)],
        "ind long, user_name string, date_joined string",
    ).selectExpr("ind", "user_name", "to_timestamp(date_joined) as date_joined")
    geo = spark.createDataFrame(
        [(1, "2018-01-01"), (2, "2019-05-01"), (2, "2018-06-01"), (3, "2020-01-01"), (4, "2018-01-01"), (5, "2021-01-01"), (6, "2018-01-01"), (6, "2019-01-01"), (1, None)],
        "ind long, timestamp string",
    ).selectExpr("ind", "to_timestamp(timestamp) as timestamp")
    got = {r["year_joined"]: tuple(r)[1:] for r in category_retention(pin, user, geo).collect()}
    assert got == {2015: (2, 1, 0.5), 2016: (0, 0, None), None: (1, 0, 0.0)}


def test_only_groups_of_enough_names_are_released(spark):
    people = [(i, f"name {i % 5}", 30) for i in range(9)] + [(20 + i, f"name {i % 4}", 40) for i in range(9)] + [(40, "twice", 40), (40, "twice", 40), (50, None, 40)]
    user = spark.createDataFrame(people, "ind long, user_name string, age long").selectExpr("*", "timestamp'2015-01-01' as date_joined")
    pin = spark.createDataFrame([(p[0], "art") for p in people] + [(0, None)], "ind long, category string")
    geo = spark.createDataFrame([(p[0], None) for p in people if p[0] != 40], "ind long, country string").selectExpr("*", "timestamp'2020-01-01' as timestamp")
    released = anonymous_events(pin, user, geo)
    assert released.columns == ["country", "age_group", "year_joined", "post_year", "category"]
    assert {tuple(r)[:4] for r in released.collect()} == {(None, "25-35", 2015, 2020)} and released.count() == 10


def test_repeated_keys_and_types_survive():
    text = '{"a": 1, "a": "1", "a": 2.5, "b": {"c": [], "c": {}}, "d": [{"e": 1}], "é": null, "\\u00e9": true, "": {}}'
    expected = {("a", "number"), ("a", "string"), ("b", "object"), ("d", "array"), ("é", "null"), ("é", "boolean"), ("", "object")}
    assert drift.fields_of(text) == expected and drift.fields_of("{}") == set()


def test_payload_fields_across_restarts(spark, scratch):
    s.land(scratch, "1", [s.record(1, "geo", '{"x": 1}', 5), s.record(2, "geo", '{"x": 1} {}', 1), s.record(3, "pin", '{"x": "1", "x": 1}', 2)])
    drift.stream_payload_fields(spark, scratch)
    s.land(scratch, "2", [s.record(4, "geo", '{"x": 7}', 3)])
    rows = drift.stream_payload_fields(spark, scratch).collect()
    got = {(r["stream_name"], r["field"], r["json_type"]): (r["records"], r["first_arrival"].minute) for r in rows}
    assert got == {("posts-stream-geo", "x", "number"): (2, 3), ("posts-stream-pin", "x", "string"): (1, 2), ("posts-stream-pin", "x", "number"): (1, 2)}


def test_an_earlier_copy_moves_a_post_to_its_day(spark, scratch):
    root, day = os.path.join(scratch, "in"), 24 * 60
    post = lambda i, tags: s.pin(i, f"u{i}", tag_list=tags)
    s.land(root, "1", [s.record(1, "geo", "{}", 0), s.record(2, "pin", post(1, "old"), day), s.record(3, "pin", post(2, "new, new ,x"), 3 * day), s.record(4, "pin", post(3, "new"), 3 * day)])
    rows = lambda: sorted((r["arrival_day"].day, r["rank"], r["tag"], r["posts"], r["previous_posts"]) for r in drift.stream_trending_tags(spark, root).collect())
    assert rows() == [(9, 1, "new", 2, 0), (9, 2, "x", 1, 0)]
    s.land(root, "2", [s.record(5, "pin", post(3, "new"), 2 * day), s.record(6, "pin", post(4, "new"), 3 * day), s.record(7, "pin", post(2, "new, new ,x"), 4 * day)])
    assert rows() == [(8, 1, "new", 1, 0), (9, 1, "new", 2, 1), (9, 2, "x", 1, 0)]
