"""Engagement reports over the post-location and post-user-location joins.

All reports are defined over the inner join of the clean tables on equal
non-NULL ``ind``, where repeated keys multiply rows.  They are computed without
materializing that product: each side is reduced to (key, attributes, row
count) and joined (see ``feedlane.operators.weighted``), so a count over the
plain join becomes a sum of weights, a distinct count needs only key
existence, and a median runs on a weighted value histogram.  Only
``join_posts_with_geo`` and ``join_posts_users_geo``, whose output *is* the
product, materialize it.

Report functions take clean DataFrames; the ``(spark, root)`` jobs in
``feedlane.plans.report_jobs`` clean the archived feeds first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlane.functions import age_group, age_group_or_over_50
from feedlane.operators import keep_first_per_key, top_per_group, weighted_median
from feedlane.operators.weighted import event_keys, event_weights, weighted_join
from feedlane.plans.cleaning import CLEAN_GEO_SQL, CLEAN_PIN_SQL, CLEAN_USER_SQL

# Inclusive range of posting years of the yearly category report.
FIRST_REPORT_YEAR = 2018
LAST_REPORT_YEAR = 2022


def _year(c: Column) -> Column:
    return F.year(c).cast("int")


def _category_order() -> list[Column]:
    return [F.col("category_count").desc(), F.col("category").asc_nulls_last()]


def _category_counts(joined: DataFrame, keys: list[str]) -> DataFrame:
    """Joined rows with a non-NULL category per (keys, category)."""
    counted = F.when(F.col("category").isNotNull(), F.col("weight")).otherwise(F.lit(0))
    return joined.groupBy(*keys, "category").agg(F.sum(counted).cast("bigint").alias("category_count"))


# --------------------------------------------------------------------------
# Post-location reports


def posts_geo_weights(pin: DataFrame, geo: DataFrame, pin_attrs: list, geo_attrs: list) -> DataFrame:
    """The post-location join, one row per (ind, attributes) with ``weight``."""
    return weighted_join(
        [event_weights(pin, pin_attrs, "pw"), event_weights(geo, geo_attrs, "gw")], ["pw", "gw"]
    )


def top_category_by_country(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Most posted category per country; ties to the smallest category."""
    counts = _category_counts(posts_geo_weights(pin, geo, ["category"], ["country"]), ["country"])
    return top_per_group(counts, ["country"], _category_order()).select(
        "country", "category", "category_count"
    )


def top_category_by_year(
    pin: DataFrame, geo: DataFrame, first: int = FIRST_REPORT_YEAR, last: int = LAST_REPORT_YEAR
) -> DataFrame:
    """Most posted category per posting year within [first, last]."""
    dated = geo.withColumn("post_year", _year(F.col("timestamp"))).filter(
        F.col("post_year").between(first, last)
    )
    counts = _category_counts(posts_geo_weights(pin, dated, ["category"], ["post_year"]), ["post_year"])
    return top_per_group(counts, ["post_year"], _category_order()).select(
        "post_year", "category", "category_count"
    )


def top3_categories_by_country(pin: DataFrame, geo: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most posted categories per country, ranked 1..k."""
    counts = _category_counts(posts_geo_weights(pin, geo, ["category"], ["country"]), ["country"])
    ranked = top_per_group(counts, ["country"], _category_order(), k=k, rank_col="rank")
    return ranked.select("country", F.col("rank").cast("int"), "category", "category_count")


def category_share_by_country(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Share of each category among a country's categorized joined posts."""
    joined = posts_geo_weights(pin.filter(F.col("category").isNotNull()), geo, ["category"], ["country"])
    posts = joined.groupBy("country", "category").agg(F.sum("weight").cast("bigint").alias("posts"))
    total = F.sum("posts").over(Window.partitionBy("country"))
    return posts.select("country", "category", "posts", (F.col("posts") / total).alias("share"))


def distinct_values_per_group(values: DataFrame, groups: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """Distinct ``value`` per group over the join of (ind, value) and (ind, group).

    Most values occur under one event key only; those are counted per key
    and the counts summed over each group's keys, so a key with many values
    is never paired with each of its groups value by value.  Only values seen
    under several keys are paired with their groups and deduplicated.
    """
    pairs = values.filter(F.col("ind").isNotNull() & F.col(value).isNotNull()).select("ind", value).distinct()
    spread = pairs.groupBy(value).agg(F.count(F.lit(1)).alias("_keys"), F.min("ind").alias("_only"))
    per_key = (
        spread.filter(F.col("_keys") == 1).groupBy(F.col("_only").alias("ind")).agg(F.count(F.lit(1)).alias("_n"))
    )
    shared = pairs.join(spread.filter(F.col("_keys") > 1).select(value), value, "left_semi")
    single = per_key.join(groups, "ind").groupBy(*keys).agg(F.sum("_n").alias("_n"))
    multi = shared.join(groups, "ind").select(*keys, value).distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return single.unionByName(multi).groupBy(*keys).agg(F.sum("_n").cast("bigint").alias("distinct_values"))


def posts_by_country_and_hour(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Joined posts per country and UTC hour of day."""
    timed = geo.filter("timestamp is not null").withColumn("post_hour", F.hour("timestamp"))
    joined = posts_geo_weights(pin, timed, [], ["country", "post_hour"])
    return joined.groupBy("country", "post_hour").agg(F.sum("weight").cast("bigint").alias("posts"))


def posts_by_country_and_year(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Joined rows and distinct posts per (country, posting year)."""
    dated = geo.withColumn("post_year", _year(F.col("timestamp")))
    keys = ["country", "post_year"]
    joined = posts_geo_weights(pin, dated, [], keys)
    rows = joined.groupBy(*keys).agg(F.sum("weight").cast("bigint").alias("joined_rows"))
    groups = dated.filter(F.col("ind").isNotNull()).select("ind", *keys).distinct()
    posts = distinct_values_per_group(pin, groups, "unique_id", keys)
    out = rows.join(posts, [rows[k].eqNullSafe(posts[k]) for k in keys], "left")
    return out.select(
        *[rows[k] for k in keys], "joined_rows", F.coalesce(posts["distinct_values"], F.lit(0)).alias("distinct_posts")
    )


def posts_by_category_and_month(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Joined posts per category and UTC calendar month."""
    dated = geo.filter(F.col("timestamp").isNotNull()).withColumn(
        "month_start", F.trunc(F.to_date(F.col("timestamp")), "month")
    )
    joined = posts_geo_weights(pin, dated, ["category"], ["month_start"])
    return joined.groupBy("category", "month_start").agg(F.sum("weight").cast("bigint").alias("posts"))


def _posts_by_country_year(pin: DataFrame, geo: DataFrame) -> DataFrame:
    dated = geo.withColumn("post_year", _year(F.col("timestamp"))).filter(F.col("post_year").isNotNull())
    joined = posts_geo_weights(pin, dated, [], ["country", "post_year"])
    return joined.groupBy("country", "post_year").agg(F.sum("weight").cast("bigint").alias("posts"))


def cumulative_posts_by_country_year(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Posts per country and year with the running total over the years."""
    posts = _posts_by_country_year(pin, geo)
    running = Window.partitionBy("country").orderBy("post_year").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return posts.withColumn("cumulative_posts", F.sum("posts").over(running).cast("bigint"))


def category_growth_year_over_year(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Posts per (category, year) against the same category one year earlier."""
    dated = geo.withColumn("post_year", _year(F.col("timestamp"))).filter(F.col("post_year").isNotNull())
    joined = posts_geo_weights(pin.filter(F.col("category").isNotNull()), dated, ["category"], ["post_year"])
    posts = joined.groupBy("category", "post_year").agg(F.sum("weight").cast("bigint").alias("posts"))
    previous = posts.select(
        "category", (F.col("post_year") + 1).alias("post_year"), F.col("posts").alias("previous_posts")
    )
    out = posts.join(previous, ["category", "post_year"], "left")
    return out.select(
        "category",
        "post_year",
        "posts",
        "previous_posts",
        (F.col("posts") / F.col("previous_posts") - 1).alias("growth"),
    )


def median_followers_by_country(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Median follower count per country, NULL counts ranked lowest."""
    hist = posts_geo_weights(pin, geo, ["follower_count"], ["country"])
    return weighted_median(hist, ["country"], "follower_count", "weight", out="median_follower_count")


def approx_distinct_posters_by_country(pin: DataFrame, geo: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct posting accounts per country (HyperLogLog sketches).

    Each event key gets one sketch of its posters; the sketches of a
    country's keys are merged.  A key is paired only with its distinct
    countries, never each poster with each location.  With ``lg_k`` = 14
    the relative standard error is about 0.8%.
    """
    posters = (
        pin.filter(F.col("ind").isNotNull())
        .groupBy("ind")
        .agg(F.hll_sketch_agg("poster_name", lg_k).alias("sketch"))
    )
    countries = geo.filter(F.col("ind").isNotNull()).select("ind", "country").distinct()
    merged = posters.join(countries, "ind").groupBy("country").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("country", F.hll_sketch_estimate("sketch").cast("bigint").alias("posters_estimate"))


def join_posts_with_geo(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """The post-location join itself, one row per matching pair."""
    left = pin.filter(F.col("ind").isNotNull()).select("ind", "category", "follower_count", "poster_name")
    right = geo.filter(F.col("ind").isNotNull()).select("ind", "country", "timestamp")
    return left.join(right, "ind", "inner")


# --------------------------------------------------------------------------
# Post-user-location reports


def posts_users_geo_weights(
    pin: DataFrame, user: DataFrame, geo: DataFrame, pin_attrs: list, user_attrs: list, geo_attrs: list
) -> DataFrame:
    """The three-way join, one row per (ind, attributes) with ``weight``."""
    return weighted_join(
        [
            event_weights(pin, pin_attrs, "pw"),
            event_weights(user, user_attrs, "uw"),
            event_weights(geo, geo_attrs, "gw"),
        ],
        ["pw", "uw", "gw"],
    )


def posting_users(pin: DataFrame, user: DataFrame, geo: DataFrame) -> DataFrame:
    """Clean user rows whose event has both a post and a location row."""
    return (
        user.filter(F.col("ind").isNotNull())
        .join(event_keys(pin), "ind", "left_semi")
        .join(event_keys(geo), "ind", "left_semi")
    )


def top_user_by_country(pin: DataFrame, user: DataFrame, geo: DataFrame) -> DataFrame:
    """Joined row with the most followers per country; ties to the smallest name.

    Within one key every post pairs with every user row, so the key's best
    pair is its largest follower count with its smallest user name.
    """
    best_post = pin.filter(F.col("ind").isNotNull()).groupBy("ind").agg(
        F.max("follower_count").alias("follower_count")
    )
    best_name = user.filter(F.col("ind").isNotNull()).groupBy("ind").agg(F.min("user_name").alias("user_name"))
    places = geo.filter(F.col("ind").isNotNull()).select("ind", "country").distinct()
    joined = best_post.join(best_name, "ind").join(places, "ind")
    order = [F.col("follower_count").desc_nulls_last(), F.col("user_name").asc_nulls_last()]
    return top_per_group(joined, ["country"], order).select("country", "user_name", "follower_count")


def top_category_by_age_group(pin: DataFrame, user: DataFrame, geo: DataFrame) -> DataFrame:
    """Most posted category per age band of the posting user."""
    joined = posts_users_geo_weights(pin, user, geo, ["category"], [age_group(F.col("age")).alias("age_group")], [])
    counts = _category_counts(joined, ["age_group"])
    return top_per_group(counts, ["age_group"], _category_order()).select(
        "age_group", "category", "category_count"
    )


def _age_median(pin, user, geo, band, nulls: str) -> DataFrame:
    hist = posts_users_geo_weights(pin, user, geo, ["follower_count"], [band(F.col("age")).alias("age_group")], [])
    return weighted_median(hist, ["age_group"], "follower_count", "weight", nulls=nulls, out="median_follower_count")


def median_followers_by_age_group(pin: DataFrame, user: DataFrame, geo: DataFrame) -> DataFrame:
    """Median follower count per age band over joined posts, NULLs lowest."""
    return _age_median(pin, user, geo, age_group, "lowest")


def median_followers_by_age_group_ignoring_nulls(pin: DataFrame, user: DataFrame, geo: DataFrame) -> DataFrame:
    """Conventional median per age band over posts that have a count."""
    return _age_median(pin, user, geo, age_group, "ignore")


def _age_year_median(pin, user, geo, band) -> DataFrame:
    attrs = [band(F.col("age")).alias("age_group"), _year(F.col("date_joined")).alias("year_joined")]
    hist = posts_users_geo_weights(pin, user, geo, ["follower_count"], attrs, [])
    return weighted_median(
        hist, ["age_group", "year_joined"], "follower_count", "weight", out="median_follower_count"
    )


def median_followers_by_age_and_year(pin: DataFrame, user: DataFrame, geo: DataFrame) -> DataFrame:
    """Median per (age band, joining year); ages outside the bands are '+50'."""
    return _age_year_median(pin, user, geo, age_group_or_over_50)


def median_followers_by_age_and_year_strict(pin: DataFrame, user: DataFrame, geo: DataFrame) -> DataFrame:
    """Median per (age band, joining year); under-18 and unknown ages apart."""
    return _age_year_median(pin, user, geo, age_group)


def users_joined_by_year(pin: DataFrame, user: DataFrame, geo: DataFrame) -> DataFrame:
    """Distinct user names per joining year among users with a post and a location."""
    users = posting_users(pin, user, geo).select(_year(F.col("date_joined")).alias("year_joined"), "user_name")
    return users.groupBy("year_joined").agg(F.count_distinct("user_name").alias("number_users_joined"))


def approx_users_joined_by_year(pin: DataFrame, user: DataFrame, geo: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct user names per joining year (HyperLogLog++)."""
    users = posting_users(pin, user, geo).select(_year(F.col("date_joined")).alias("year_joined"), "user_name")
    return users.groupBy("year_joined").agg(
        F.approx_count_distinct("user_name", rsd).cast("bigint").alias("users_estimate")
    )


def users_by_age_group(pin: DataFrame, user: DataFrame, geo: DataFrame) -> DataFrame:
    """Distinct posting user names per age band."""
    users = posting_users(pin, user, geo).select(age_group(F.col("age")).alias("age_group"), "user_name")
    return users.groupBy("age_group").agg(F.count_distinct("user_name").alias("users"))


def dedupe_users_by_name(pin: DataFrame, user: DataFrame, geo: DataFrame) -> DataFrame:
    """One representative joined row per user name.

    The lowest ``ind``, then the highest follower count, then the earliest
    join date, NULLs last; the smallest known age among rows tied on all
    three.  A key's best follower count is the same for all its user rows, so
    the choice is one partial aggregation per name.
    """
    best_post = pin.filter(F.col("ind").isNotNull()).groupBy("ind").agg(
        F.max("follower_count").alias("follower_count")
    )
    candidates = (
        user.filter(F.col("ind").isNotNull())
        .join(event_keys(geo), "ind", "left_semi")
        .join(best_post, "ind")
    )
    fields = [
        ("ind", F.col("ind"), False),
        ("follower_count", F.col("follower_count"), True),
        ("date_joined", F.col("date_joined"), False),
        ("age", F.col("age"), False),
    ]
    return keep_first_per_key(candidates, ["user_name"], fields).select(
        "user_name", "ind", "follower_count", "age", "date_joined"
    )


def median_followers_by_join_year(pin: DataFrame, user: DataFrame, geo: DataFrame) -> DataFrame:
    """Median follower count per joining year over one row per user name."""
    people = dedupe_users_by_name(pin, user, geo).select(
        _year(F.col("date_joined")).alias("year_joined"), "follower_count", F.lit(1).alias("weight")
    )
    return weighted_median(people, ["year_joined"], "follower_count", "weight", out="median_follower_count")


def mean_followers_by_age_group(pin: DataFrame, user: DataFrame, geo: DataFrame) -> DataFrame:
    """Joined posts and mean follower count per age band."""
    joined = posts_users_geo_weights(pin, user, geo, ["follower_count"], [age_group(F.col("age")).alias("age_group")], [])
    known = F.when(F.col("follower_count").isNotNull(), F.col("weight"))
    return joined.groupBy("age_group").agg(
        F.sum("weight").cast("bigint").alias("posts"),
        (F.sum(F.col("follower_count") * F.col("weight")) / F.sum(known)).alias("mean_follower_count"),
    )


def posts_per_user_name(pin: DataFrame, user: DataFrame, geo: DataFrame) -> DataFrame:
    """Joined rows, events and joining years per user name (namesakes merge)."""
    joined = posts_users_geo_weights(
        pin, user, geo, [], ["user_name", _year(F.col("date_joined")).alias("year_joined")], []
    )
    return joined.groupBy("user_name").agg(
        F.sum("weight").cast("bigint").alias("joined_rows"),
        F.count_distinct("ind").alias("events"),
        F.count_distinct("year_joined").alias("join_years"),
    )


def posting_delay_after_join(pin: DataFrame, user: DataFrame, geo: DataFrame) -> DataFrame:
    """Posts, posts before the join date and mean delay per joining year.

    Over joined rows with both times known, delay = post time - join time.
    Sums of delays split into per-key sums of times, so no user row is
    paired with the location rows of its key.  Counting pairs with the post
    before the join merges the distinct times of both sides of a key in
    order, in two levels so that no task holds all times of one key: within
    (key, UTC day) -- at most 86 400 distinct whole seconds per side -- and
    then a running total over the days of each key.
    """
    posts = event_weights(pin, [], "pw")
    users = event_weights(user.filter(F.col("date_joined").isNotNull()), ["date_joined"], "uw")
    places = event_weights(geo.filter(F.col("timestamp").isNotNull()), ["timestamp"], "gw")
    per_key = places.groupBy("ind").agg(
        F.sum("gw").alias("g_rows"), F.sum(F.unix_seconds("timestamp") * F.col("gw")).alias("g_seconds")
    )
    timeline = users.select(
        "ind", F.col("date_joined").alias("t"), F.lit(0).alias("kind"), "uw", F.lit(0).cast("bigint").alias("gw")
    ).unionByName(
        places.select("ind", F.col("timestamp").alias("t"), F.lit(1).alias("kind"), F.lit(0).cast("bigint").alias("uw"), "gw")
    ).withColumn("day", F.to_date("t"))
    # Location rows of the key on earlier days.
    daily = timeline.groupBy("ind", "day").agg(F.sum("gw").alias("day_gw"))
    days_before = Window.partitionBy("ind").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    daily = daily.select("ind", "day", F.coalesce(F.sum("day_gw").over(days_before), F.lit(0)).alias("g_days_before"))
    # Location rows of the key earlier on the same day (ties: the user row first).
    earlier = Window.partitionBy("ind", "day").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, -1)
    users_before = (
        timeline.withColumn("g_today", F.coalesce(F.sum("gw").over(earlier), F.lit(0)))
        .filter(F.col("kind") == 0)
        .join(daily, ["ind", "day"])
        .select("ind", F.col("t").alias("date_joined"), "uw", (F.col("g_today") + F.col("g_days_before")).alias("g_before"))
    )
    rows = users_before.join(per_key, "ind").join(posts, "ind")
    weight = F.col("pw") * F.col("uw")
    delay_seconds = weight * (F.col("g_seconds") - F.col("g_rows") * F.unix_seconds("date_joined"))
    return rows.groupBy(_year(F.col("date_joined")).alias("year_joined")).agg(
        F.sum(weight * F.col("g_rows")).cast("bigint").alias("posts"),
        F.sum(weight * F.col("g_before")).cast("bigint").alias("before_join"),
        (F.sum(delay_seconds.cast("decimal(38,0)")).cast("double") / F.sum(weight * F.col("g_rows")) / 86400.0).alias("mean_delay_days"),
    )


def approx_median_followers_by_age_group(pin: DataFrame, user: DataFrame, geo: DataFrame) -> DataFrame:
    """A middle follower count per age band, NULL counts ignored.

    Returns the value at the lower middle position of the band's non-NULL
    counts, which is always one of the values and within one position of
    the middle.  It runs on the weighted histogram of the join (see
    ``weighted_median``), so no joined row is materialized and no group is
    sorted whole; bands whose rows all lack a count get NULL.
    """
    hist = posts_users_geo_weights(pin, user, geo, ["follower_count"], [age_group(F.col("age")).alias("age_group")], [])
    return weighted_median(
        hist, ["age_group"], "follower_count", "weight", nulls="ignore", out="median_estimate", lower_only=True
    )


def join_posts_users_geo(pin: DataFrame, user: DataFrame, geo: DataFrame) -> DataFrame:
    """The three-way join itself, one row per matching triple."""
    p = pin.filter(F.col("ind").isNotNull()).select("ind", "category", "follower_count")
    u = user.filter(F.col("ind").isNotNull()).select("ind", "user_name", "age", "date_joined")
    g = geo.filter(F.col("ind").isNotNull()).select("ind", "country", "timestamp")
    return p.join(u, "ind").join(g, "ind").select(
        "ind", "category", "follower_count", "user_name", "age", "date_joined", "country", "timestamp"
    )


# --------------------------------------------------------------------------
# DuckDB statements stating each report over the plain joins of the clean
# tables, for the tests.  They materialize the joins and sort whole groups,
# which is fine at test sizes.

_JOINS = f"""
WITH pin AS ({CLEAN_PIN_SQL}),
geo AS ({CLEAN_GEO_SQL}),
usr AS ({CLEAN_USER_SQL}),
j2 AS (
  SELECT p.ind, p.unique_id, p.category, p.follower_count, p.poster_name, g.country, g."timestamp"
  FROM pin p JOIN geo g ON p.ind = g.ind
),
j3 AS (
  SELECT p.ind, p.unique_id, p.category, p.follower_count, p.poster_name,
         u.user_name, u.age, u.date_joined, g.country, g."timestamp",
         CASE WHEN u.age BETWEEN 18 AND 24 THEN '18-24' WHEN u.age BETWEEN 25 AND 35 THEN '25-35'
              WHEN u.age BETWEEN 36 AND 50 THEN '36-50' WHEN u.age > 50 THEN '+50' END AS age_group,
         CASE WHEN u.age BETWEEN 18 AND 24 THEN '18-24' WHEN u.age BETWEEN 25 AND 35 THEN '25-35'
              WHEN u.age BETWEEN 36 AND 50 THEN '36-50' ELSE '+50' END AS age_group_or_over_50,
         CAST(year(u.date_joined) AS INTEGER) AS year_joined
  FROM pin p JOIN usr u ON p.ind = u.ind JOIN geo g ON p.ind = g.ind
)
"""


def _top1(keys: str, source: str) -> str:
    return f"""
SELECT {keys}, category, category_count FROM (
  SELECT *, row_number() OVER (PARTITION BY {keys}
                               ORDER BY category_count DESC, category ASC NULLS LAST) AS rn
  FROM (SELECT {keys}, category, count(category) AS category_count FROM {source} GROUP BY ALL)
) WHERE rn = 1
"""


def _median(keys: str, source: str) -> str:
    return f"""
SELECT {keys}, avg(follower_count) FILTER (WHERE rn = (n + 1) // 2 OR rn = n // 2 + 1)
       AS median_follower_count
FROM (
  SELECT {keys}, follower_count,
         row_number() OVER (PARTITION BY {keys} ORDER BY follower_count ASC NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY {keys}) AS n
  FROM {source}
) GROUP BY ALL
"""


TOP_CATEGORY_BY_COUNTRY_SQL = _JOINS + _top1("country", "j2")

TOP_CATEGORY_BY_YEAR_SQL = _JOINS + _top1(
    "post_year",
    "(SELECT CAST(year(\"timestamp\") AS INTEGER) AS post_year, category FROM j2 "
    "WHERE year(\"timestamp\") BETWEEN 2018 AND 2022)",
)

TOP_USER_BY_COUNTRY_SQL = _JOINS + """
SELECT country, user_name, follower_count FROM (
  SELECT country, user_name, follower_count,
         row_number() OVER (PARTITION BY country ORDER BY follower_count DESC NULLS LAST,
                                                          user_name ASC NULLS LAST) AS rn
  FROM j3
) WHERE rn = 1
"""

TOP_CATEGORY_BY_AGE_GROUP_SQL = _JOINS + _top1("age_group", "j3")

MEDIAN_FOLLOWERS_BY_AGE_GROUP_SQL = _JOINS + _median("age_group", "j3")

USERS_JOINED_BY_YEAR_SQL = _JOINS + """
SELECT year_joined, count(DISTINCT user_name) AS number_users_joined FROM j3 GROUP BY ALL
"""

_ONE_ROW_PER_NAME = """
SELECT user_name, ind, follower_count, age, date_joined FROM (
  SELECT *, row_number() OVER (PARTITION BY user_name
      ORDER BY ind ASC NULLS LAST, follower_count DESC NULLS LAST, date_joined ASC NULLS LAST,
               age ASC NULLS LAST) AS rn
  FROM j3
) WHERE rn = 1
"""

DEDUPE_USERS_BY_NAME_SQL = _JOINS + _ONE_ROW_PER_NAME

MEDIAN_FOLLOWERS_BY_JOIN_YEAR_SQL = (
    _JOINS
    + f", dd AS ({_ONE_ROW_PER_NAME})"
    + _median("year_joined", "(SELECT CAST(year(date_joined) AS INTEGER) AS year_joined, follower_count FROM dd)")
)

MEDIAN_FOLLOWERS_BY_AGE_AND_YEAR_SQL = _JOINS + _median(
    "age_group, year_joined",
    "(SELECT age_group_or_over_50 AS age_group, year_joined, follower_count FROM j3)",
)

MEDIAN_FOLLOWERS_BY_AGE_AND_YEAR_STRICT_SQL = _JOINS + _median("age_group, year_joined", "j3")

MEDIAN_FOLLOWERS_BY_AGE_GROUP_IGNORING_NULLS_SQL = _JOINS + """
SELECT age_group, median(follower_count) AS median_follower_count FROM j3 GROUP BY ALL
"""

MEDIAN_FOLLOWERS_BY_COUNTRY_SQL = _JOINS + _median("country", "j2")

JOIN_POSTS_WITH_GEO_SQL = _JOINS + """
SELECT ind, category, follower_count, poster_name, country, "timestamp" FROM j2
"""

JOIN_POSTS_USERS_GEO_SQL = _JOINS + """
SELECT ind, category, follower_count, user_name, age, date_joined, country, "timestamp" FROM j3
"""

TOP3_CATEGORIES_BY_COUNTRY_SQL = _JOINS + """
SELECT country, CAST(rn AS INTEGER) AS rank, category, category_count FROM (
  SELECT *, row_number() OVER (PARTITION BY country
                               ORDER BY category_count DESC, category ASC NULLS LAST) AS rn
  FROM (SELECT country, category, count(category) AS category_count FROM j2 GROUP BY ALL)
) WHERE rn <= 3
"""

CATEGORY_SHARE_BY_COUNTRY_SQL = _JOINS + """
SELECT country, category, count(*) AS posts,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM j2 WHERE category IS NOT NULL GROUP BY country, category
"""

POSTS_BY_COUNTRY_AND_HOUR_SQL = _JOINS + """
SELECT country, CAST(hour("timestamp") AS INTEGER) AS post_hour, count(*) AS posts FROM j2 WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""

POSTS_BY_COUNTRY_AND_YEAR_SQL = _JOINS + """
SELECT country, CAST(year("timestamp") AS INTEGER) AS post_year, count(*) AS joined_rows,
       count(DISTINCT unique_id) AS distinct_posts
FROM j2 GROUP BY ALL
"""

POSTS_BY_CATEGORY_AND_MONTH_SQL = _JOINS + """
SELECT category, CAST(date_trunc('month', "timestamp") AS DATE) AS month_start, count(*) AS posts
FROM j2 WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""

CUMULATIVE_POSTS_BY_COUNTRY_YEAR_SQL = _JOINS + """
SELECT country, post_year, posts,
       CAST(sum(posts) OVER (PARTITION BY country ORDER BY post_year) AS BIGINT) AS cumulative_posts
FROM (SELECT country, CAST(year("timestamp") AS INTEGER) AS post_year, count(*) AS posts
      FROM j2 WHERE "timestamp" IS NOT NULL GROUP BY ALL)
"""

CATEGORY_GROWTH_YEAR_OVER_YEAR_SQL = _JOINS + """
, c AS (SELECT category, CAST(year("timestamp") AS INTEGER) AS post_year, count(*) AS posts
        FROM j2 WHERE "timestamp" IS NOT NULL AND category IS NOT NULL GROUP BY ALL)
SELECT c.category, c.post_year, c.posts, p.posts AS previous_posts,
       c.posts / p.posts - 1 AS growth
FROM c LEFT JOIN c p ON p.category = c.category AND p.post_year = c.post_year - 1
"""

MEAN_FOLLOWERS_BY_AGE_GROUP_SQL = _JOINS + """
SELECT age_group, count(*) AS posts, sum(follower_count) / count(follower_count) AS mean_follower_count
FROM j3 GROUP BY ALL
"""

USERS_BY_AGE_GROUP_SQL = _JOINS + """
SELECT age_group, count(DISTINCT user_name) AS users FROM j3 GROUP BY ALL
"""

POSTS_PER_USER_NAME_SQL = _JOINS + """
SELECT user_name, count(*) AS joined_rows, count(DISTINCT ind) AS events,
       count(DISTINCT year_joined) AS join_years
FROM j3 GROUP BY ALL
"""

POSTING_DELAY_AFTER_JOIN_SQL = _JOINS + """
SELECT year_joined, count(*) AS posts,
       count(*) FILTER (WHERE epoch("timestamp") < epoch(date_joined)) AS before_join,
       sum(epoch("timestamp") - epoch(date_joined)) / count(*) / 86400.0 AS mean_delay_days
FROM j3 WHERE date_joined IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
"""
