"""Whether users stay with the category of their first post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlane.plans.cleaning import CLEAN_GEO_SQL, CLEAN_PIN_SQL, CLEAN_USER_SQL, clean_feed


def category_retention(pin: DataFrame, user: DataFrame, geo: DataFrame) -> DataFrame:
    """Per joining year, how many users post in later years, and how many of them only in their first post's category.

    Each side is reduced before the join: a post's event to its smallest and
    largest category, its places to the earliest time in each year.  For a user
    and a year, the earliest post and the range of categories then merge like
    sums, and what is left of a user is one row for each year.
    """
    categories = pin.filter("ind is not null and category is not null").groupBy("ind").agg(F.min("category").alias("low"), F.max("category").alias("high"))
    times = geo.filter("ind is not null and timestamp is not null").groupBy("ind", F.year("timestamp").alias("year")).agg(F.min("timestamp").alias("time"))
    users = user.filter("ind is not null").select("ind", "user_name", F.year("date_joined").alias("year_joined")).distinct()
    years = users.join(categories, "ind").join(times, "ind").groupBy("year_joined", "user_name", "year")
    years = years.agg(F.min(F.struct("time", "low")).alias("first"), F.min("low").alias("low"), F.max("high").alias("high"))
    of_user = Window.partitionBy("year_joined", "user_name")
    years = years.withColumn("first", F.min("first").over(of_user))
    later = F.col("year") > F.year("first.time")
    people = years.groupBy("year_joined", "user_name").agg(
        F.bool_or(later).alias("returns"),
        F.every(~later | ((F.col("low") == F.col("first.low")) & (F.col("high") == F.col("first.low")))).alias("stays"),
    )
    counts = people.groupBy("year_joined").agg(F.count_if("returns").alias("returning_users"), F.count_if(F.col("returns") & F.col("stays")).alias("staying_users"))
    return counts.withColumn("retention", F.try_divide("staying_users", "returning_users"))


def category_retention_by_join_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Category retention per joining year over the archived feeds."""
    return category_retention(*(clean_feed(spark, root, topic) for topic in ("pin", "user", "geo")))


CATEGORY_RETENTION_BY_JOIN_COHORT_SQL = f"""
WITH j AS (
  SELECT DISTINCT CAST(year(date_joined) AS INTEGER) AS year_joined, user_name, "timestamp" AS t, category
  FROM ({CLEAN_PIN_SQL}) p JOIN ({CLEAN_USER_SQL}) u ON p.ind = u.ind JOIN ({CLEAN_GEO_SQL}) g ON p.ind = g.ind
  WHERE "timestamp" IS NOT NULL AND category IS NOT NULL
), f AS (
  SELECT *, first_value(t) OVER w AS first_t, first_value(category) OVER w AS first_category
  FROM j WINDOW w AS (PARTITION BY year_joined, user_name ORDER BY t, category)
), u AS (
  SELECT year_joined, user_name, count(*) FILTER (WHERE year(t) > year(first_t)) AS later,
         count(*) FILTER (WHERE year(t) > year(first_t) AND category <> first_category) AS elsewhere
  FROM f GROUP BY ALL
)
SELECT year_joined, count(*) FILTER (WHERE later > 0) AS returning_users,
       count(*) FILTER (WHERE later > 0 AND elsewhere = 0) AS staying_users,
       count(*) FILTER (WHERE later > 0 AND elsewhere = 0) / nullif(count(*) FILTER (WHERE later > 0), 0) AS retention
FROM u GROUP BY ALL
"""
