"""``(spark, root)`` entry points of the join reports.

Each job cleans the archived feeds under ``root`` (see
``feedlane.plans.cleaning``) and runs the report of the same name in
``feedlane.plans.reports`` on the clean tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlane.plans import reports
from feedlane.plans.cleaning import clean_feed


def _posts_and_places(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return clean_feed(spark, root, "pin"), clean_feed(spark, root, "geo")


def _posts_users_places(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return clean_feed(spark, root, "pin"), clean_feed(spark, root, "user"), clean_feed(spark, root, "geo")


def top_category_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Most posted category per country; ties to the smallest category."""
    return reports.top_category_by_country(*_posts_and_places(spark, root))


def top_category_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Most posted category per posting year from 2018 to 2022."""
    return reports.top_category_by_year(*_posts_and_places(spark, root))


def top3_categories_by_country(spark: SparkSession, root: str) -> DataFrame:
    """The three most posted categories per country, ranked 1 to 3."""
    return reports.top3_categories_by_country(*_posts_and_places(spark, root))


def category_share_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Share of each category among a country's categorized joined posts."""
    return reports.category_share_by_country(*_posts_and_places(spark, root))


def posts_by_country_and_hour(spark: SparkSession, root: str) -> DataFrame:
    """Joined posts per country and UTC hour of day."""
    return reports.posts_by_country_and_hour(*_posts_and_places(spark, root))


def posts_by_country_and_year(spark: SparkSession, root: str) -> DataFrame:
    """Joined rows and distinct posts per (country, posting year)."""
    return reports.posts_by_country_and_year(*_posts_and_places(spark, root))


def posts_by_category_and_month(spark: SparkSession, root: str) -> DataFrame:
    """Joined posts per category and UTC calendar month."""
    return reports.posts_by_category_and_month(*_posts_and_places(spark, root))


def cumulative_posts_by_country_year(spark: SparkSession, root: str) -> DataFrame:
    """Posts per country and year with the running total over the years."""
    return reports.cumulative_posts_by_country_year(*_posts_and_places(spark, root))


def category_growth_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Posts per (category, year) against the same category one year earlier."""
    return reports.category_growth_year_over_year(*_posts_and_places(spark, root))


def median_followers_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Median follower count per country, NULL counts ranked lowest."""
    return reports.median_followers_by_country(*_posts_and_places(spark, root))


def approx_distinct_posters_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct posting accounts per country (HyperLogLog sketches)."""
    return reports.approx_distinct_posters_by_country(*_posts_and_places(spark, root))


def join_posts_with_geo(spark: SparkSession, root: str) -> DataFrame:
    """The post-location join itself, one row per matching pair."""
    return reports.join_posts_with_geo(*_posts_and_places(spark, root))


def top_user_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Joined row with the most followers per country; ties to the smallest name."""
    return reports.top_user_by_country(*_posts_users_places(spark, root))


def top_category_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    """Most posted category per age band of the posting user."""
    return reports.top_category_by_age_group(*_posts_users_places(spark, root))


def median_followers_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    """Median follower count per age band over joined posts, NULLs lowest."""
    return reports.median_followers_by_age_group(*_posts_users_places(spark, root))


def median_followers_by_age_group_ignoring_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Conventional median per age band over posts that have a count."""
    return reports.median_followers_by_age_group_ignoring_nulls(*_posts_users_places(spark, root))


def median_followers_by_age_and_year(spark: SparkSession, root: str) -> DataFrame:
    """Median per (age band, joining year); ages outside the bands are '+50'."""
    return reports.median_followers_by_age_and_year(*_posts_users_places(spark, root))


def median_followers_by_age_and_year_strict(spark: SparkSession, root: str) -> DataFrame:
    """Median per (age band, joining year); under-18 and unknown ages apart."""
    return reports.median_followers_by_age_and_year_strict(*_posts_users_places(spark, root))


def users_joined_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Distinct user names per joining year among users with a post and a location."""
    return reports.users_joined_by_year(*_posts_users_places(spark, root))


def approx_users_joined_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct user names per joining year (HyperLogLog++)."""
    return reports.approx_users_joined_by_year(*_posts_users_places(spark, root))


def users_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posting user names per age band."""
    return reports.users_by_age_group(*_posts_users_places(spark, root))


def dedupe_users_by_name(spark: SparkSession, root: str) -> DataFrame:
    """One representative joined row per user name."""
    return reports.dedupe_users_by_name(*_posts_users_places(spark, root))


def median_followers_by_join_year(spark: SparkSession, root: str) -> DataFrame:
    """Median follower count per joining year over one row per user name."""
    return reports.median_followers_by_join_year(*_posts_users_places(spark, root))


def mean_followers_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    """Joined posts and mean follower count per age band."""
    return reports.mean_followers_by_age_group(*_posts_users_places(spark, root))


def posts_per_user_name(spark: SparkSession, root: str) -> DataFrame:
    """Joined rows, events and joining years per user name (namesakes merge)."""
    return reports.posts_per_user_name(*_posts_users_places(spark, root))


def posting_delay_after_join(spark: SparkSession, root: str) -> DataFrame:
    """Posts, posts before the join date and mean delay per joining year."""
    return reports.posting_delay_after_join(*_posts_users_places(spark, root))


def approx_median_followers_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    """A middle follower count per age band, NULL counts ignored."""
    return reports.approx_median_followers_by_age_group(*_posts_users_places(spark, root))


def join_posts_users_geo(spark: SparkSession, root: str) -> DataFrame:
    """The three-way join itself, one row per matching triple."""
    return reports.join_posts_users_geo(*_posts_users_places(spark, root))
