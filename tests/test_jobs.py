"""The refresh job and the tables that it publishes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedlane import schemas
from feedlane.plans import refresh
from feedlane.plans.publishing import published_release, published_table
from feedlane.sources import read_feed
from tests import streams as s
from tests.conftest import as_bag, data_dir


@pytest.fixture()
def feeds(spark):
    return {topic: read_feed(spark, data_dir("odd"), topic) for topic in schemas.FEEDS}


def test_two_refreshes_give_equal_tables(spark, scratch, feeds):
    names = refresh.refresh_tables(spark, feeds, scratch)
    first = published_release(spark, scratch)
    snapshot = {name: as_bag(published_table(spark, scratch, name).collect()) for name in names}
    assert refresh.refresh_tables(spark, feeds, scratch) == names and published_release(spark, scratch) > first
    for name in names:
        assert as_bag(published_table(spark, scratch, name).collect()) == snapshot[name], name
    assert set(names) >= {"clean/pin", "clean/geo", "clean/user", "reports/top_category_by_country", "reports/median_followers_by_age_and_year"}


def test_a_refresh_that_fails_midway_leaves_the_old_tables(spark, scratch, feeds):
    with pytest.raises(FileNotFoundError):
        published_table(spark, scratch, "clean/pin")
    refresh.refresh_tables(spark, feeds, scratch)
    before = published_release(spark, scratch)
    broken = feeds | {"user": feeds["user"].withColumn("first_name", F.raise_error(F.lit("no such feed")).cast("string"))}
    with pytest.raises(Exception, match="no such feed"):
        refresh.refresh_tables(spark, broken, scratch)  # posts and locations are stored by then
    assert published_release(spark, scratch) == before
    assert published_table(spark, scratch, "clean/pin").count() > 0


def test_archived_feeds_follow_new_records(spark, scratch):
    s.land(scratch, "1", [
        s.record(1, "pin", s.pin(1, follower_count="2k"), 1),
        s.record(2, "geo", s.geo(2**40, country="Peru", latitude="12"), 2, shard=3),
        s.record(3, "geo", '{"ind": 1,\r\n "country": 1.50}', 3),
        s.record(4, "user", "{cut off", 4),
    ])
    value = lambda: {(r.report, r.group_1): r.value for r in refresh.refresh_reports_from_archive(spark, scratch).collect()}
    assert value() == {("top_category_by_country", "1.50"): 1.0}
    folder = refresh.job_folder(spark, "refresh_reports_from_archive", scratch)
    geo = {r.ind: r for r in refresh.read_archived_feed(spark, folder, "geo").collect()}
    assert (geo[2**40].partition, geo[2**40].latitude, geo[2**40].longitude) == (3, None, -20.25)
    s.land(scratch, "2", [s.record(5, "geo", s.geo(1), 5), s.record(6, "geo", s.geo(1), 6)])
    assert value() == {("top_category_by_country", "1.50"): 1.0, ("top_category_by_country", "Peru"): 1.0, ("top_category_by_year", "2020"): 1.0}
