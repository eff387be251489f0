"""Posting events for use outside, without anything that names a person.

Events keep only coarse attributes, and a group of people who look alike in
country, age band and joining year is released only if it is large enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.functions import age_group
from feedlane.operators.weighted import event_keys
from feedlane.plans.cleaning import clean_feed
from feedlane.plans.publishing import new_release, publish, published_table
from feedlane.plans.reports import JOIN_POSTS_USERS_GEO_SQL
from feedlane.session import job_folder

#: Different names that a group must have at least.
LEAST_PEOPLE = 5
GROUP = ["country", "age_group", "year_joined"]


def anonymous_events(pin: DataFrame, user: DataFrame, geo: DataFrame, least: int = LEAST_PEOPLE) -> DataFrame:
    """Joined posts as ``country, age_group, year_joined, post_year, category``, of groups with ``least`` names or more.

    Repeated rows and namesakes count as one name.  Smaller groups are left out
    as a whole.
    """
    people = user.filter("ind is not null").select("ind", "user_name", age_group(F.col("age")).alias("age_group"), F.year("date_joined").alias("year_joined"))
    places = geo.filter("ind is not null").select("ind", "country", F.year("timestamp").alias("post_year"))
    # names are counted over events, whatever the number of their posts
    seen = people.distinct().join(places.select("ind", "country").distinct(), "ind").join(event_keys(pin), "ind", "left_semi")
    large = seen.groupBy(*GROUP).agg(F.count_distinct("user_name").alias("people")).filter(F.col("people") >= least)
    events = pin.select("ind", "category").join(people.drop("user_name"), "ind").join(places, "ind")
    same = [events[c].eqNullSafe(large[c]) for c in GROUP]
    return events.join(large, same, "left_semi").select(*GROUP, "post_year", "category")


def release_anonymous_events(spark: SparkSession, root: str) -> DataFrame:
    """Publish the archive's anonymous events in place of the earlier release, and return them."""
    out = job_folder(spark, "release_anonymous_events", root)
    release = new_release(out)
    anonymous_events(*(clean_feed(spark, root, topic) for topic in ("pin", "user", "geo"))).write.parquet(f"{release}/events")
    publish(spark, out, release)
    return published_table(spark, out, "events")


RELEASE_ANONYMOUS_EVENTS_SQL = f"""
WITH e AS (
  SELECT country, CASE WHEN age BETWEEN 18 AND 24 THEN '18-24' WHEN age BETWEEN 25 AND 35 THEN '25-35'
                       WHEN age BETWEEN 36 AND 50 THEN '36-50' WHEN age > 50 THEN '+50' END AS age_group, CAST(year(date_joined) AS INTEGER) AS year_joined,
         CAST(year("timestamp") AS INTEGER) AS post_year, category, user_name
  FROM ({JOIN_POSTS_USERS_GEO_SQL})
)
SELECT e.country, e.age_group, e.year_joined, post_year, category FROM e JOIN (
  SELECT country, age_group, year_joined FROM e GROUP BY ALL HAVING count(DISTINCT user_name) >= {LEAST_PEOPLE}
) g ON e.country IS NOT DISTINCT FROM g.country AND e.age_group IS NOT DISTINCT FROM g.age_group AND e.year_joined IS NOT DISTINCT FROM g.year_joined
"""
