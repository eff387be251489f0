"""Cleaners of the post, location and user feeds, shared by batch and streams.

A frozen ``Profile`` holds what differs between the batch archive and the live
streams (types, placeholder handling, deduplication, validation); the step
order is the same.  Deduplication compares the *cleaned* fields, so two raw
texts that clean to the same value collapse, and the topic partition never
takes part.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane import functions as fx
from feedlane.session import job_folder, use_utc
from feedlane.sources import read_feed

PIN_COLUMNS = (
    "ind",
    "unique_id",
    "title",
    "description",
    "follower_count",
    "poster_name",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "save_location",
    "category",
)
# Deduplication also compares ``downloaded``, which is not output: copies
# that differ only there both stay.
PIN_DEDUPE_COLUMNS = PIN_COLUMNS + ("downloaded",)
GEO_COLUMNS = ("ind", "country", "coordinates", "timestamp")
USER_COLUMNS = ("ind", "user_name", "age", "date_joined")


@dataclass(frozen=True)
class Profile:
    """What differs between cleaning the archive and cleaning a stream."""

    key_type: str  # type of ``ind``
    whole_type: str  # type of ages
    coordinate_type: str  # element type of ``coordinates``
    follower_count_int: bool  # saturate the count to 32 bits
    null_placeholders: bool  # placeholder texts become NULL
    dedupe_pin_geo: bool
    dedupe_user: bool
    require_complete_user: bool
    strict_times: bool  # only 'yyyy-MM-dd HH:mm:ss' parses


BATCH = Profile("bigint", "bigint", "double", False, False, True, True, False, True)
BATCH_NULLED = Profile("bigint", "bigint", "double", False, True, True, True, False, True)
STREAM = Profile("int", "int", "float", True, True, True, False, True, False)


def parse_time(profile: Profile, c):
    """Parse a time text by the profile's rule."""
    return fx.strict_time(c) if profile.strict_times else fx.lenient_time(c)


def pin_fields(df: DataFrame, profile: Profile = BATCH, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned post fields before deduplication: ``PIN_DEDUPE_COLUMNS``.

    Unify the key (``ind``, else ``index``), optionally null placeholders,
    parse the abbreviated follower count and keep the bare save path.
    ``keep`` names input columns carried along unchanged.
    """
    values = {
        "ind": fx.unified_key(df).cast(profile.key_type),
        "downloaded": F.col("downloaded").cast("string") if "downloaded" in df.columns else F.lit(None),
    }
    for name in PIN_COLUMNS[1:]:
        c = F.col(name)
        if profile.null_placeholders:
            c = fx.null_placeholder(name, c)
        values[name] = c
    count = fx.follower_count_number(values["follower_count"])
    values["follower_count"] = fx.saturate_int(count) if profile.follower_count_int else count
    values["save_location"] = fx.save_path(values["save_location"])
    return df.select(*keep, *[values[n].alias(n) for n in PIN_DEDUPE_COLUMNS])


def record_digest(df: DataFrame, columns: tuple[str, ...]) -> Column:
    """A digest that is equal for records that are equal in ``columns``."""
    # adding 0.0 makes -0.0 equal to 0.0, as DISTINCT does
    same = {f.name: F.col(f.name) + F.lit(0.0) if f.dataType.typeName() in ("double", "float") else F.col(f.name) for f in df.schema.fields}
    return F.unhex(F.sha2(F.to_json(F.struct(*[same[c].alias(c) for c in columns])), 256))


def distinct_records(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Rows that differ in ``columns``, one of each, told apart by a digest.

    A shuffle carries the digest and only those columns that later steps use,
    not every text of a record; a stream's state keeps the digest alone.
    """
    return df.withColumn("_digest", record_digest(df, columns)).dropDuplicates(["_digest"]).drop("_digest")


def clean_pin(df: DataFrame, profile: Profile = BATCH) -> DataFrame:
    """Raw post rows -> clean post rows (columns ``PIN_COLUMNS``).

    The fields of ``pin_fields``, then whole-record duplicates dropped
    (``downloaded`` included) and the output columns projected.
    """
    cleaned = pin_fields(df, profile)
    if profile.dedupe_pin_geo:
        cleaned = distinct_records(cleaned, PIN_DEDUPE_COLUMNS)
    return cleaned.select(*PIN_COLUMNS)


def clean_geo(df: DataFrame, profile: Profile = BATCH) -> DataFrame:
    """Raw location rows -> (ind, country, coordinates, timestamp), distinct."""
    coords = F.array(
        F.col("latitude").cast(profile.coordinate_type), F.col("longitude").cast(profile.coordinate_type)
    )
    cleaned = df.select(
        F.col("ind").cast(profile.key_type).alias("ind"),
        F.col("country"),
        coords.alias("coordinates"),
        parse_time(profile, F.col("timestamp")).alias("timestamp"),
    )
    if profile.dedupe_pin_geo:
        cleaned = cleaned.distinct()
    return cleaned


def require_complete(df: DataFrame, columns) -> DataFrame:
    """Rows where every listed field is non-NULL; empty strings pass."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def clean_user(df: DataFrame, profile: Profile = BATCH) -> DataFrame:
    """Raw user rows -> (ind, user_name, age, date_joined).

    The archive profile keeps incomplete rows and removes duplicates; the
    stream profile drops records with any NULL field and keeps repeats.
    """
    parsed = df.select(
        F.col("ind").cast(profile.key_type).alias("ind"),
        "first_name",
        "last_name",
        F.col("age").cast(profile.whole_type).alias("age"),
        parse_time(profile, F.col("date_joined")).alias("date_joined"),
    )
    if profile.require_complete_user:
        parsed = require_complete(parsed, ["ind", "first_name", "last_name", "age", "date_joined"])
    cleaned = parsed.select(
        "ind", fx.full_name(F.col("first_name"), F.col("last_name")).alias("user_name"), "age", "date_joined"
    )
    if profile.dedupe_user:
        cleaned = cleaned.distinct()
    return cleaned


CLEANERS = {"pin": clean_pin, "geo": clean_geo, "user": clean_user}


def clean_feed(spark: SparkSession, root: str, topic: str, profile: Profile = BATCH) -> DataFrame:
    """The clean table of one archived feed, computed from the archive."""
    use_utc(spark)
    return CLEANERS[topic](read_feed(spark, root, topic), profile)


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back.

    The stored copy cuts the lineage: later steps scan the table instead of
    recomputing the cleaning.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _clean_job(spark: SparkSession, root: str, topic: str, profile: Profile, name: str) -> DataFrame:
    table = f"{job_folder(spark, name, root)}/table"
    return store(clean_feed(spark, root, topic, profile), table)


def clean_pin_batch(spark: SparkSession, root: str) -> DataFrame:
    """Clean the archived post topic and store the clean post table."""
    return _clean_job(spark, root, "pin", BATCH, "clean_pin_batch")


def clean_pin_batch_nulled(spark: SparkSession, root: str) -> DataFrame:
    """Clean the archived post topic with placeholder texts nulled first."""
    return _clean_job(spark, root, "pin", BATCH_NULLED, "clean_pin_batch_nulled")


def clean_geo_batch(spark: SparkSession, root: str) -> DataFrame:
    """Clean the archived location topic and store the clean location table."""
    return _clean_job(spark, root, "geo", BATCH, "clean_geo_batch")


def clean_user_batch(spark: SparkSession, root: str) -> DataFrame:
    """Clean the archived user topic and store the clean user table."""
    return _clean_job(spark, root, "user", BATCH, "clean_user_batch")


# DuckDB statements computing the same clean tables from the feed tables;
# the tests compare the jobs with them, and report statements build on them.

# The abbreviated-count parse of ``follower_count_number``, for column {c}.
FOLLOWER_COUNT_SQL = r"""CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\.[0-9]+)?[kKmMbB]?')
  THEN CAST(regexp_extract(trim({c}), '^[+-]?[0-9]+(\.[0-9]+)?') || 'e' ||
            CASE lower(right(trim({c}), 1)) WHEN 'k' THEN '3' WHEN 'm' THEN '6' WHEN 'b' THEN '9' ELSE '0' END
            AS DOUBLE) END"""

# The strict time parse of ``strict_time``, for column {c}.
STRICT_TIME_SQL = r"""CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
  THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"""

CLEAN_PIN_SQL = f"""
SELECT ind, unique_id, title, description, follower_count, poster_name, tag_list,
       is_image_or_video, image_src, save_location, category
FROM (
  SELECT DISTINCT
    coalesce(ind, "index") AS ind, unique_id, title, description,
    {FOLLOWER_COUNT_SQL.format(c="follower_count")} AS follower_count,
    poster_name, tag_list, is_image_or_video, image_src, downloaded,
    regexp_extract(save_location, '/[^\\r\\n]*') AS save_location, category
  FROM pin_feed
)
"""

_NULLED_COUNT = "CASE WHEN NOT contains(follower_count, 'User Info Error') THEN follower_count END"

CLEAN_PIN_NULLED_SQL = f"""
SELECT ind, unique_id, title, description, follower_count, poster_name, tag_list,
       is_image_or_video, image_src, save_location, category
FROM (
  SELECT DISTINCT
    coalesce(ind, "index") AS ind, unique_id,
    CASE WHEN NOT contains(title, 'No Title Data Available') THEN title END AS title,
    CASE WHEN NOT (contains(description, 'No description available') OR contains(description, 'Untitled'))
         THEN description END AS description,
    {FOLLOWER_COUNT_SQL.format(c=f"({_NULLED_COUNT})")} AS follower_count,
    CASE WHEN NOT contains(poster_name, 'User Info Error') THEN poster_name END AS poster_name,
    CASE WHEN NOT contains(tag_list, 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e') THEN tag_list END AS tag_list,
    is_image_or_video,
    CASE WHEN NOT contains(image_src, 'Image src error.') THEN image_src END AS image_src,
    downloaded,
    regexp_extract(save_location, '/[^\\r\\n]*') AS save_location, category
  FROM pin_feed
)
"""

CLEAN_GEO_SQL = f"""
SELECT DISTINCT ind, country, [latitude, longitude] AS coordinates,
  {STRICT_TIME_SQL.format(c='"timestamp"')} AS "timestamp"
FROM geo_feed
"""

CLEAN_USER_SQL = f"""
SELECT DISTINCT ind, concat_ws(' ', first_name, last_name) AS user_name, age,
  {STRICT_TIME_SQL.format(c="date_joined")} AS date_joined
FROM user_feed
"""
