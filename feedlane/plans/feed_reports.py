"""Reports over one clean table: posts, locations or users alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlane.functions.text import PLACEHOLDERS
from feedlane.operators import top_per_group, weighted_median
from feedlane.operators.sketches import heavy_hitters
from feedlane.plans.cleaning import CLEAN_GEO_SQL, CLEAN_PIN_SQL, CLEAN_USER_SQL, clean_feed

TAG_PLACEHOLDER = PLACEHOLDERS["tag_list"][0]


def _pin(spark: SparkSession, root: str) -> DataFrame:
    return clean_feed(spark, root, "pin")


def top_tags_by_category(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most used tags per category, ranked.

    Tag lists are split on ',' and each tag stripped of surrounding white
    space; empty tags and placeholder lists are skipped.
    """
    pin = _pin(spark, root).filter(F.col("tag_list").isNotNull() & ~F.col("tag_list").contains(TAG_PLACEHOLDER))
    tags = pin.select("category", F.explode(F.split("tag_list", ",")).alias("tag")).select(
        "category", F.regexp_replace("tag", r"^\s+|\s+$", "").alias("tag")
    )
    counts = tags.filter(F.col("tag") != "").groupBy("category", "tag").agg(F.count(F.lit(1)).alias("occurrences"))
    order = [F.col("occurrences").desc(), F.col("tag").asc()]
    ranked = top_per_group(counts, ["category"], order, k=k, rank_col="rank")
    return ranked.select("category", F.col("rank").cast("int"), "tag", "occurrences")


def posts_per_save_folder(spark: SparkSession, root: str) -> DataFrame:
    """Clean posts and distinct categories per saved folder path."""
    return _pin(spark, root).groupBy("save_location").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("category").alias("categories")
    )


def follower_count_range_by_poster(spark: SparkSession, root: str) -> DataFrame:
    """Posts and spread of recorded follower counts per account."""
    return (
        _pin(spark, root)
        .filter(F.col("poster_name").isNotNull())
        .groupBy("poster_name")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.min("follower_count").alias("min_follower_count"),
            F.max("follower_count").alias("max_follower_count"),
            F.count_distinct("follower_count").alias("distinct_counts"),
        )
    )


def media_type_mix_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Posts and share of each media type within each category."""
    counts = _pin(spark, root).groupBy("category", "is_image_or_video").agg(F.count(F.lit(1)).alias("posts"))
    total = F.sum("posts").over(Window.partitionBy("category"))
    return counts.withColumn("share", F.col("posts") / total)


def top_poster_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Account with the largest follower count per category."""
    pin = _pin(spark, root).filter(F.col("poster_name").isNotNull())
    best = pin.groupBy("category", "poster_name").agg(F.max("follower_count").alias("follower_count"))
    order = [F.col("follower_count").desc_nulls_last(), F.col("poster_name").asc()]
    return top_per_group(best, ["category"], order).select("category", "poster_name", "follower_count")


def poster_follower_ranking(spark: SparkSession, root: str, top: int = 100) -> DataFrame:
    """Accounts holding the ``top`` largest distinct follower counts, ties included.

    Only the ``top`` largest distinct maxima are ranked: a per-partition
    top-``top`` merged once, so no task sorts all accounts.
    """
    best = (
        _pin(spark, root)
        .filter(F.col("poster_name").isNotNull())
        .groupBy("poster_name")
        .agg(F.max("follower_count").alias("max_follower_count"))
        .filter(F.col("max_follower_count").isNotNull())
    )
    leaders = best.select("max_follower_count").distinct().orderBy(F.col("max_follower_count").desc()).limit(top)
    ranks = leaders.withColumn("rank", F.dense_rank().over(Window.orderBy(F.col("max_follower_count").desc())))
    return best.join(F.broadcast(ranks), "max_follower_count").select(
        "poster_name", "max_follower_count", F.col("rank").cast("int")
    )


def median_followers_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Median follower count per category over clean posts, NULL counts lowest."""
    hist = _pin(spark, root).groupBy("category", "follower_count").agg(F.count(F.lit(1)).alias("weight"))
    return weighted_median(hist, ["category"], "follower_count", "weight", out="median_follower_count")


def median_followers_by_poster(spark: SparkSession, root: str) -> DataFrame:
    """Median follower count per account over its clean posts, NULL counts lowest.

    Shows how much an account's recorded count moves from post to post.  One
    group per account, so it exercises the bucketed median with many groups.
    """
    pin = _pin(spark, root).filter(F.col("poster_name").isNotNull())
    hist = pin.groupBy("poster_name", "follower_count").agg(F.count(F.lit(1)).alias("weight"))
    return weighted_median(hist, ["poster_name"], "follower_count", "weight", out="median_follower_count")


def frequent_posters_approx(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``share`` of all clean posts, found in one pass by a sketch."""
    return heavy_hitters(_pin(spark, root).select("poster_name"), "poster_name", share).withColumnRenamed("estimate", "posts_estimate")


def _geo_points(spark: SparkSession, root: str) -> DataFrame:
    geo = clean_feed(spark, root, "geo")
    return geo.select(
        "country", F.col("coordinates")[0].alias("latitude"), F.col("coordinates")[1].alias("longitude")
    )


def _in_range():
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def invalid_coordinates_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Location rows per country with missing or impossible coordinates."""
    points = _geo_points(spark, root)
    missing = F.col("latitude").isNull() | F.col("longitude").isNull()
    return points.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(missing.cast("int")).cast("bigint").alias("missing"),
        F.sum((~missing & ~_in_range()).cast("int")).cast("bigint").alias("out_of_range"),
    )


def country_coordinate_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Plain average position of each country's valid locations."""
    points = _geo_points(spark, root).filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & _in_range()
    )
    return points.groupBy("country").agg(
        F.count(F.lit(1)).alias("points"),
        F.avg("latitude").alias("mean_latitude"),
        F.avg("longitude").alias("mean_longitude"),
    )


def users_joined_by_year_month(spark: SparkSession, root: str) -> DataFrame:
    """Distinct user names joining per calendar month, over all clean users."""
    users = clean_feed(spark, root, "user").filter(F.col("date_joined").isNotNull())
    return users.groupBy(F.trunc(F.to_date("date_joined"), "month").alias("month_start")).agg(
        F.count_distinct("user_name").alias("users")
    )


# --------------------------------------------------------------------------
# DuckDB statements of the reports, for the tests.

_PIN = f"WITH pin AS ({CLEAN_PIN_SQL})"

TOP_TAGS_BY_CATEGORY_SQL = _PIN + r"""
, tags AS (
  SELECT category, regexp_replace(unnest(string_split(tag_list, ',')), '^\s+|\s+$', '', 'g') AS tag
  FROM pin WHERE tag_list IS NOT NULL AND NOT contains(tag_list, 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e')
)
SELECT category, CAST(rn AS INTEGER) AS rank, tag, occurrences FROM (
  SELECT category, tag, count(*) AS occurrences,
         row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, tag ASC) AS rn
  FROM tags WHERE tag <> '' GROUP BY category, tag
) WHERE rn <= 5
"""

POSTS_PER_SAVE_FOLDER_SQL = _PIN + """
SELECT save_location, count(*) AS posts, count(DISTINCT category) AS categories FROM pin GROUP BY ALL
"""

FOLLOWER_COUNT_RANGE_BY_POSTER_SQL = _PIN + """
SELECT poster_name, count(*) AS posts, min(follower_count) AS min_follower_count,
       max(follower_count) AS max_follower_count, count(DISTINCT follower_count) AS distinct_counts
FROM pin WHERE poster_name IS NOT NULL GROUP BY ALL
"""

MEDIA_TYPE_MIX_BY_CATEGORY_SQL = _PIN + """
SELECT category, is_image_or_video, count(*) AS posts,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
FROM pin GROUP BY category, is_image_or_video
"""

TOP_POSTER_BY_CATEGORY_SQL = _PIN + """
SELECT category, poster_name, follower_count FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY follower_count DESC NULLS LAST, poster_name) AS rn
  FROM pin WHERE poster_name IS NOT NULL
) WHERE rn = 1
"""

POSTER_FOLLOWER_RANKING_SQL = _PIN + """
SELECT poster_name, max_follower_count, CAST(rk AS INTEGER) AS rank FROM (
  SELECT poster_name, max_follower_count, dense_rank() OVER (ORDER BY max_follower_count DESC) AS rk
  FROM (SELECT poster_name, max(follower_count) AS max_follower_count FROM pin
        WHERE poster_name IS NOT NULL GROUP BY ALL HAVING max(follower_count) IS NOT NULL)
) WHERE rk <= 100
"""

MEDIAN_FOLLOWERS_BY_CATEGORY_SQL = _PIN + """
SELECT category, avg(follower_count) FILTER (WHERE rn = (n + 1) // 2 OR rn = n // 2 + 1) AS median_follower_count
FROM (
  SELECT category, follower_count,
         row_number() OVER (PARTITION BY category ORDER BY follower_count ASC NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY category) AS n
  FROM pin
) GROUP BY ALL
"""

MEDIAN_FOLLOWERS_BY_POSTER_SQL = _PIN + """
SELECT poster_name, avg(follower_count) FILTER (WHERE rn = (n + 1) // 2 OR rn = n // 2 + 1) AS median_follower_count
FROM (
  SELECT poster_name, follower_count,
         row_number() OVER (PARTITION BY poster_name ORDER BY follower_count ASC NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY poster_name) AS n
  FROM pin WHERE poster_name IS NOT NULL
) GROUP BY ALL
"""

_GEO = f"""WITH geo AS ({CLEAN_GEO_SQL}),
pts AS (SELECT country, coordinates[1] AS latitude, coordinates[2] AS longitude FROM geo)"""

INVALID_COORDINATES_BY_COUNTRY_SQL = _GEO + """
SELECT country, count(*) AS rows,
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS missing,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL
                        AND (latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180)) AS out_of_range
FROM pts GROUP BY ALL
"""

COUNTRY_COORDINATE_CENTROIDS_SQL = _GEO + """
SELECT country, count(*) AS points, avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude
FROM pts WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL
"""

USERS_JOINED_BY_YEAR_MONTH_SQL = f"WITH usr AS ({CLEAN_USER_SQL})" + """
SELECT CAST(date_trunc('month', date_joined) AS DATE) AS month_start, count(DISTINCT user_name) AS users
FROM usr WHERE date_joined IS NOT NULL GROUP BY ALL
"""
