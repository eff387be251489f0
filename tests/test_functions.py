"""Column expressions on small hand-built inputs, odd values included."""

from __future__ import annotations

import datetime
import hashlib

import pytest
from pyspark.sql import functions as F

from feedlane import functions as fx


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_follower_count_parses_abbreviations(spark):
    values = ["875", "12k", "1.5M", "3B", "2m", " 12k ", "1.005k", "-2.5k", "+7", "0.1B"]
    expected = [875.0, 12000.0, 1.5e6, 3e9, 2e6, 12000.0, 1005.0, -2500.0, 7.0, 1e8]
    assert _one(spark, fx.follower_count_number, values) == expected


def test_follower_count_rejects_junk(spark):
    # Junk texts as they appear in the post feed, plus non-ASCII digits.
    values = ["User Info Error", "", "1,200", "5 k", "12d", "k", "1kk", "N/A", "-", "१२३", "1.", ".5", "12k\n", None]
    assert _one(spark, fx.follower_count_number, values) == [None] * len(values)


def test_saturate_int_truncates_and_clamps(spark):
    values = [3e9, -3e9, 12.9, -12.9, None, 2147483647.0, 2147483648.0]
    assert _one(spark, fx.saturate_int, values, "double") == [
        2147483647, -2147483648, 12, -12, None, 2147483647, 2147483647
    ]


def test_save_path(spark):
    values = ["Local save in /data/art", "Local save in", None, "x /a/b\nsecond /line", "/root"]
    assert _one(spark, fx.save_path, values) == ["/data/art", "", None, "/a/b", "/root"]


def test_full_name_skips_nulls_and_keeps_spaces(spark):
    df = spark.createDataFrame([("Ana ", "Lo"), (None, "Lo"), ("Ana", None), (None, None)], "f string, l string")
    got = [r[0] for r in df.select(fx.full_name(F.col("f"), F.col("l"))).collect()]
    assert got == ["Ana  Lo", "Lo", "Ana", ""]


def test_strict_time(spark):
    values = ["2021-03-04 05:06:07", "2021-03-04T05:06:07", "2021-03-04 05:06:07.5", "2021-02-30 00:00:00",
              "not a date", None, "2021-3-4 05:06:07", "2021-03-04 24:00:00"]
    got = _one(spark, fx.strict_time, values)
    assert got == [datetime.datetime(2021, 3, 4, 5, 6, 7)] + [None] * 7


def test_lenient_time(spark):
    values = ["2021-03-04 05:06:07", "2021-03-04T05:06:07", "2021-03-04 05:06:07.25", "2021-03-04T05:06:07.1234567",
              "2021-02-30 00:00:00", "2021-03-04", "garbage"]
    got = _one(spark, fx.lenient_time, values)
    assert got[:4] == [
        datetime.datetime(2021, 3, 4, 5, 6, 7),
        datetime.datetime(2021, 3, 4, 5, 6, 7),
        datetime.datetime(2021, 3, 4, 5, 6, 7, 250000),
        datetime.datetime(2021, 3, 4, 5, 6, 7, 123456),
    ]
    assert got[4:] == [None, None, None]


def test_time_text_form(spark):
    values = [None, "2021-03-04 05:06:07", "2021-03-04T05:06:07", "2021-03-04 05:06:07.123", "2021-03-04T05:06:07.1",
              "2021-02-30 10:00:00", "2021-02-30T10:00:00", "not a date", "2021-02-30 10:00:00.5"]
    assert _one(spark, fx.time_text_form, values) == [
        "null", "ok", "iso_t", "fraction", "fraction", "invalid_date", "other", "other", "other"
    ]


@pytest.mark.parametrize(
    "band, expected",
    [
        (fx.age_group, [None, None, "18-24", "18-24", "25-35", "36-50", "36-50", "+50", None]),
        (fx.age_group_or_over_50, ["+50", "+50", "18-24", "18-24", "25-35", "36-50", "36-50", "+50", "+50"]),
    ],
)
def test_age_bands(spark, band, expected):
    ages = [16, 17, 18, 24, 25, 50, 36, 51, None]
    assert _one(spark, band, ages, "bigint") == expected


def test_placeholders_are_substrings(spark):
    df = spark.createDataFrame(
        [("An Untitled sketch", "No Title Data Available!", ""), ("fine", "ok", None)], "d string, t string, p string"
    )
    row = df.select(
        fx.null_placeholder("description", F.col("d")).alias("d"), fx.null_placeholder("title", F.col("t")).alias("t"),
        fx.null_placeholder("poster_name", F.col("p")).alias("p"),
    ).collect()
    assert [tuple(r) for r in row] == [(None, None, ""), ("fine", "ok", None)]


def test_sample_bucket_matches_md5(spark):
    keys = [0, 1, 123, 99999999999, -5]
    got = _one(spark, lambda c: fx.sample_bucket(c, "7"), keys, "bigint")
    assert got == [int(hashlib.md5(f"7:{k}".encode()).hexdigest()[:8], 16) for k in keys]


def test_replace_all_applies_rules_in_order(spark):
    got = _one(spark, lambda c: fx.replace_all(c, [("k", "000"), ("0+$", "!")]), ["12k", "5", None])
    assert got == ["12!", "5", None]


def test_null_placeholders_on_a_frame(spark):
    df = spark.createDataFrame([("User Info Error", "Image src error.", "x")], "poster_name string, image_src string, other string")
    assert tuple(fx.null_placeholders(df).first()) == (None, None, "x")
