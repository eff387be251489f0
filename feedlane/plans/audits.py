"""Data-quality audits of the raw feeds and the clean tables.

These jobs show what cleaning and the report joins silently do: values that
fail to parse, repeated records, orphan keys, conflicting copies, spelling
variants of one country.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from feedlane import functions as fx
from feedlane.operators.weighted import event_keys
from feedlane.plans.cleaning import (
    CLEAN_GEO_SQL,
    CLEAN_PIN_SQL,
    CLEAN_USER_SQL,
    FOLLOWER_COUNT_SQL,
    STRICT_TIME_SQL,
    clean_feed,
    store,
)
from feedlane.session import job_folder, use_utc
from feedlane.sources import read_feed

TOPICS = ("pin", "geo", "user")

# Columns whose text is parsed by cleaning, with their parse.
PARSED_COLUMNS = {
    ("pin", "follower_count"): fx.follower_count_number,
    ("geo", "timestamp"): fx.strict_time,
    ("user", "date_joined"): fx.strict_time,
}


def _feed_key(df: DataFrame, topic: str) -> Column:
    return fx.unified_key(df) if topic == "pin" else F.col("ind")


def parse_follower_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw follower-count text with its parsed values and uses."""
    pin = read_feed(spark, root, "pin").filter(F.col("follower_count").isNotNull())
    counts = pin.groupBy(F.col("follower_count").alias("raw")).agg(F.count(F.lit(1)).alias("posts"))
    as_double = fx.follower_count_number(F.col("raw"))
    return counts.select("raw", as_double.alias("as_double"), fx.saturate_int(as_double).alias("as_int"), "posts")


def pin_rejection_reason() -> Column:
    """The first failed check of a raw post record, NULL when accepted."""
    count = F.col("follower_count")
    bad_count = count.isNotNull() & ~count.contains("User Info Error") & fx.follower_count_number(count).isNull()
    both_keys = F.col("ind").isNotNull() & F.col("index").isNotNull()
    return (
        F.when(F.col("ind").isNull() & F.col("index").isNull(), F.lit("no_key"))
        .when(both_keys & (F.col("ind") != F.col("index")), F.lit("key_conflict"))
        .when(bad_count, F.lit("bad_follower_count"))
        .when(F.col("category").isNull(), F.lit("no_category"))
    )


def quarantine_bad_pin_rows(spark: SparkSession, root: str) -> DataFrame:
    """Split raw post records into accepted rows and quarantined rows.

    Quarantined rows, with the first failed check, go to their own table;
    accepted raw rows are written onward for cleaning.  Returns every row
    with its key, id, partition and reason (NULL when accepted).
    """
    pin = read_feed(spark, root, "pin").withColumn("reason", pin_rejection_reason())
    folder = job_folder(spark, "quarantine_bad_pin_rows", root)
    key = fx.unified_key(pin).alias("ind")
    quarantined = store(
        pin.filter(F.col("reason").isNotNull()).select(key, "unique_id", "partition", "reason"),
        f"{folder}/quarantine",
    )
    accepted = store(pin.filter(F.col("reason").isNull()).drop("reason"), f"{folder}/accepted")
    return quarantined.unionByName(
        accepted.select(fx.unified_key(accepted).alias("ind"), "unique_id", "partition", F.lit(None).cast("string").alias("reason"))
    )


def feed_counts_by_partition(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct records and distinct keys per topic and topic partition."""
    parts = []
    for topic in TOPICS:
        df = read_feed(spark, root, topic)
        record = F.struct(*[c for c in df.columns if c != "partition"])
        parts.append(
            df.groupBy("partition").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(record).alias("distinct_records"),
                F.count_distinct(_feed_key(df, topic)).alias("distinct_keys"),
            ).select(F.lit(topic).alias("topic"), "partition", "rows", "distinct_records", "distinct_keys")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _column_quality(topic: str, name: str) -> Column:
    c = F.col(name)
    placeholder = fx.is_placeholder(name, c) if topic == "pin" else F.lit(False)
    parse = PARSED_COLUMNS.get((topic, name))
    unparseable = c.isNotNull() & ~placeholder & parse(c).isNull() if parse else F.lit(False)
    return F.struct(
        F.lit(name).alias("column_name"),
        F.coalesce(F.sum(c.isNull().cast("int")), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(placeholder.cast("int")), F.lit(0)).cast("bigint").alias("placeholders"),
        F.coalesce(F.sum(unparseable.cast("int")), F.lit(0)).cast("bigint").alias("unparseable"),
    )


def feed_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """NULL, placeholder and unparseable values per feed column, one scan per feed."""
    use_utc(spark)
    parts = []
    for topic in TOPICS:
        df = read_feed(spark, root, topic)
        summary = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.array(*[_column_quality(topic, c) for c in df.columns]).alias("columns"),
        )
        parts.append(
            summary.select(F.lit(topic).alias("topic"), "rows", F.explode("columns").alias("q")).select(
                "topic", "q.column_name", "rows", "q.nulls", "q.placeholders", "q.unparseable"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_events_by_feed(spark: SparkSession, root: str) -> DataFrame:
    """Event keys present in some feeds but missing from others."""
    flags = []
    for topic in TOPICS:
        df = read_feed(spark, root, topic)
        keys = df.select(_feed_key(df, topic).alias("ind")).filter(F.col("ind").isNotNull()).distinct()
        flags.append(keys.select("ind", *[F.lit(t == topic).alias(f"in_{t}") for t in TOPICS]))
    union = flags[0].unionByName(flags[1]).unionByName(flags[2])
    present = union.groupBy("ind").agg(*[F.max(f"in_{t}").alias(f"in_{t}") for t in TOPICS])
    return present.filter(~(F.col("in_pin") & F.col("in_geo") & F.col("in_user")))


def conflicting_copies_by_ind(spark: SparkSession, root: str) -> DataFrame:
    """Keys with more than one clean row after deduplication, per topic."""
    use_utc(spark)
    parts = []
    for topic in TOPICS:
        clean = clean_feed(spark, root, topic).filter(F.col("ind").isNotNull())
        parts.append(
            clean.groupBy("ind").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1).select(
                F.lit(topic).alias("topic"), "ind", "rows"
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def users_without_posts(spark: SparkSession, root: str) -> DataFrame:
    """Clean user rows the user reports leave out, with what their event lacks."""
    user = clean_feed(spark, root, "user")
    posts = event_keys(clean_feed(spark, root, "pin")).withColumn("has_post", F.lit(True))
    places = event_keys(clean_feed(spark, root, "geo")).withColumn("has_location", F.lit(True))
    flagged = user.join(posts, "ind", "left").join(places, "ind", "left").select(
        "ind",
        "user_name",
        "age",
        "date_joined",
        F.coalesce("has_post", F.lit(False)).alias("has_post"),
        F.coalesce("has_location", F.lit(False)).alias("has_location"),
    )
    return flagged.filter(~(F.col("has_post") & F.col("has_location")))


def country_normal_form():
    """A vectorized UDF: NFC form, surrounding white space stripped, lower case.

    Spark has no Unicode normalization built in; the UDF runs once per
    distinct spelling, not per row.
    """

    def normal(names: pd.Series) -> pd.Series:
        return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())

    return pandas_udf(normal, StringType())


def country_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Country names differing only in case, surrounding spaces or Unicode form.

    Spellings are counted first, so the normal form is computed once per
    distinct spelling rather than per row.
    """
    geo = read_feed(spark, root, "geo").filter(F.col("country").isNotNull())
    spellings = geo.groupBy("country").agg(F.count(F.lit(1)).alias("rows"))
    normal = spellings.withColumn("normal_form", country_normal_form()(F.col("country")))
    grouped = normal.groupBy("normal_form").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sort_array(F.collect_list("country")).alias("spellings"),
        F.sum("rows").cast("bigint").alias("rows"),
    )
    return grouped.filter(F.col("variants") > 1)


def time_text_forms(spark: SparkSession, root: str) -> DataFrame:
    """Counts of time values by textual form in the location and user feeds."""
    use_utc(spark)
    geo = read_feed(spark, root, "geo").select(F.lit("geo").alias("topic"), fx.time_text_form(F.col("timestamp")).alias("form"))
    user = read_feed(spark, root, "user").select(
        F.lit("user").alias("topic"), fx.time_text_form(F.col("date_joined")).alias("form")
    )
    return geo.unionByName(user).groupBy("topic", "form").agg(F.count(F.lit(1)).alias("values"))


# --------------------------------------------------------------------------
# DuckDB statements of the audits, for the tests.

_SATURATED = """CASE WHEN d IS NULL THEN NULL WHEN d >= 2147483647 THEN 2147483647
  WHEN d <= -2147483648 THEN -2147483648 ELSE CAST(trunc(d) AS INTEGER) END"""

PARSE_FOLLOWER_COUNTS_SQL = f"""
SELECT raw, d AS as_double, {_SATURATED} AS as_int, posts FROM (
  SELECT follower_count AS raw, {FOLLOWER_COUNT_SQL.format(c="follower_count")} AS d, count(*) AS posts
  FROM pin_feed WHERE follower_count IS NOT NULL GROUP BY follower_count
)
"""

QUARANTINE_BAD_PIN_ROWS_SQL = f"""
SELECT coalesce(ind, "index") AS ind, unique_id, "partition",
  CASE WHEN ind IS NULL AND "index" IS NULL THEN 'no_key'
       WHEN ind IS NOT NULL AND "index" IS NOT NULL AND ind <> "index" THEN 'key_conflict'
       WHEN follower_count IS NOT NULL AND NOT contains(follower_count, 'User Info Error')
            AND ({FOLLOWER_COUNT_SQL.format(c="follower_count")}) IS NULL THEN 'bad_follower_count'
       WHEN category IS NULL THEN 'no_category' END AS reason
FROM pin_feed
"""


def _feed_counts(topic: str, table: str, key: str) -> str:
    return f"""
SELECT '{topic}' AS topic, r."partition", r.rows, d.distinct_records, r.distinct_keys FROM
  (SELECT "partition", count(*) AS rows, count(DISTINCT {key}) AS distinct_keys FROM {table} GROUP BY 1) r
  JOIN (SELECT "partition", count(*) AS distinct_records FROM (SELECT DISTINCT * FROM {table}) GROUP BY 1) d
  ON r."partition" = d."partition"
"""


FEED_COUNTS_BY_PARTITION_SQL = " UNION ALL ".join(
    [
        _feed_counts("pin", "pin_feed", 'coalesce(ind, "index")'),
        _feed_counts("geo", "geo_feed", "ind"),
        _feed_counts("user", "user_feed", "ind"),
    ]
)

_FEED_COLUMNS = {
    "pin": ("pin_feed", ["ind", "index", "unique_id", "title", "description", "poster_name", "follower_count",
                         "tag_list", "is_image_or_video", "image_src", "downloaded", "save_location", "category",
                         "partition"]),
    "geo": ("geo_feed", ["ind", "timestamp", "latitude", "longitude", "country", "partition"]),
    "user": ("user_feed", ["ind", "first_name", "last_name", "age", "date_joined", "partition"]),
}


def _quality_sql(topic: str, table: str, column: str) -> str:
    from feedlane.functions.text import PLACEHOLDERS

    q = f'"{column}"'
    ph = " OR ".join(f"contains({q}, '{p}')" for p in PLACEHOLDERS.get(column, ())) if topic == "pin" else ""
    ph = f"coalesce({ph}, false)" if ph else "false"
    parse = {
        ("pin", "follower_count"): FOLLOWER_COUNT_SQL.format(c=q),
        ("geo", "timestamp"): STRICT_TIME_SQL.format(c=q),
        ("user", "date_joined"): STRICT_TIME_SQL.format(c=q),
    }.get((topic, column))
    bad = f"{q} IS NOT NULL AND NOT {ph} AND ({parse}) IS NULL" if parse else "false"
    return f"""
SELECT '{topic}' AS topic, '{column}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {q} IS NULL) AS nulls,
       count(*) FILTER (WHERE {ph}) AS placeholders,
       count(*) FILTER (WHERE {bad}) AS unparseable
FROM {table}"""


FEED_QUALITY_SUMMARY_SQL = " UNION ALL ".join(
    _quality_sql(topic, table, c) for topic, (table, cols) in _FEED_COLUMNS.items() for c in cols
)

ORPHAN_EVENTS_BY_FEED_SQL = """
WITH k AS (
  SELECT DISTINCT coalesce(ind, "index") AS ind, 'pin' AS f FROM pin_feed WHERE coalesce(ind, "index") IS NOT NULL
  UNION ALL SELECT DISTINCT ind, 'geo' FROM geo_feed WHERE ind IS NOT NULL
  UNION ALL SELECT DISTINCT ind, 'user' FROM user_feed WHERE ind IS NOT NULL
)
SELECT ind, bool_or(f = 'pin') AS in_pin, bool_or(f = 'geo') AS in_geo, bool_or(f = 'user') AS in_user
FROM k GROUP BY ind
HAVING NOT (bool_or(f = 'pin') AND bool_or(f = 'geo') AND bool_or(f = 'user'))
"""

_CLEAN = f"WITH pin AS ({CLEAN_PIN_SQL}), geo AS ({CLEAN_GEO_SQL}), usr AS ({CLEAN_USER_SQL})"

CONFLICTING_COPIES_BY_IND_SQL = _CLEAN + """
SELECT 'pin' AS topic, ind, count(*) AS rows FROM pin WHERE ind IS NOT NULL GROUP BY ind HAVING count(*) > 1
UNION ALL
SELECT 'geo', ind, count(*) FROM geo WHERE ind IS NOT NULL GROUP BY ind HAVING count(*) > 1
UNION ALL
SELECT 'user', ind, count(*) FROM usr WHERE ind IS NOT NULL GROUP BY ind HAVING count(*) > 1
"""

USERS_WITHOUT_POSTS_SQL = _CLEAN + """
SELECT * FROM (
  SELECT u.ind, u.user_name, u.age, u.date_joined,
         coalesce(u.ind IN (SELECT ind FROM pin WHERE ind IS NOT NULL), false) AS has_post,
         coalesce(u.ind IN (SELECT ind FROM geo WHERE ind IS NOT NULL), false) AS has_location
  FROM usr u
) WHERE NOT (has_post AND has_location)
"""

COUNTRY_NAME_VARIANTS_SQL = r"""
SELECT normal_form, count(*) AS variants, list_sort(list(country)) AS spellings, sum(rows)::BIGINT AS rows
FROM (
  SELECT country, lower(regexp_replace(nfc_normalize(country), '^\s+|\s+$', '', 'g')) AS normal_form,
         count(*) AS rows
  FROM geo_feed WHERE country IS NOT NULL GROUP BY country
) GROUP BY normal_form HAVING count(*) > 1
"""


def _time_form_sql(c: str) -> str:
    ok = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"
    iso = "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}'"
    frac = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]+'"
    base = rf"replace(regexp_replace({c}, '\.[0-9]+$', ''), 'T', ' ')"
    return f"""CASE WHEN {c} IS NULL THEN 'null'
  WHEN regexp_full_match({c}, {ok}) AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'ok'
  WHEN regexp_full_match({c}, {ok}) THEN 'invalid_date'
  WHEN regexp_full_match({c}, {iso}) AND try_strptime(replace({c}, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'iso_t'
  WHEN regexp_full_match({c}, {frac}) AND try_strptime({base}, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'fraction'
  ELSE 'other' END"""


TIME_TEXT_FORMS_SQL = f"""
SELECT topic, form, count(*) AS "values" FROM (
  SELECT 'geo' AS topic, {_time_form_sql('"timestamp"')} AS form FROM geo_feed
  UNION ALL
  SELECT 'user', {_time_form_sql('date_joined')} FROM user_feed
) GROUP BY ALL
"""
