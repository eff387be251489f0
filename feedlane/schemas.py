"""Declared schemas of the feeds, their topic archives and stream payloads.

Schemas are declared rather than inferred: inference scans the data once per
read and gives the batch and stream paths different types for one entity.
"""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Archived post topic: ``ind`` and its older name ``index`` both appear.
PIN_FEED = _struct(
    ("ind", LongType()),
    ("index", LongType()),
    ("unique_id", StringType()),
    ("title", StringType()),
    ("description", StringType()),
    ("poster_name", StringType()),
    ("follower_count", StringType()),
    ("tag_list", StringType()),
    ("is_image_or_video", StringType()),
    ("image_src", StringType()),
    ("downloaded", LongType()),
    ("save_location", StringType()),
    ("category", StringType()),
    ("partition", IntegerType()),
)

GEO_FEED = _struct(
    ("ind", LongType()),
    ("timestamp", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("country", StringType()),
    ("partition", IntegerType()),
)

USER_FEED = _struct(
    ("ind", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("age", LongType()),
    ("date_joined", StringType()),
    ("partition", IntegerType()),
)

FEEDS = {"pin": PIN_FEED, "geo": GEO_FEED, "user": USER_FEED}
FEED_TABLES = {"pin": "pin_feed", "geo": "geo_feed", "user": "user_feed"}

STREAM_RECORDS = _struct(
    ("sequence_number", LongType()),
    ("stream_name", StringType()),
    ("shard_id", StringType()),
    ("partition_key", StringType()),
    ("arrival_time", TimestampType()),
    ("data", BinaryType()),
)

ACCESS_KEYS = _struct(
    ("user_name", StringType()),
    ("access_key_id", StringType()),
    ("secret_access_key", StringType()),
)

# Stream payloads.  Times are decoded as text and parsed by our own rule so
# that only the documented forms are accepted.
PIN_PAYLOAD = _struct(
    ("index", IntegerType()),
    ("unique_id", StringType()),
    ("title", StringType()),
    ("description", StringType()),
    ("poster_name", StringType()),
    ("follower_count", StringType()),
    ("tag_list", StringType()),
    ("is_image_or_video", StringType()),
    ("image_src", StringType()),
    ("downloaded", StringType()),
    ("save_location", StringType()),
    ("category", StringType()),
)

GEO_PAYLOAD = _struct(
    ("ind", IntegerType()),
    ("timestamp", StringType()),
    ("latitude", FloatType()),
    ("longitude", FloatType()),
    ("country", StringType()),
)

USER_PAYLOAD = _struct(
    ("ind", IntegerType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("age", IntegerType()),
    ("date_joined", StringType()),
)

PAYLOADS = {"pin": PIN_PAYLOAD, "geo": GEO_PAYLOAD, "user": USER_PAYLOAD}

# Stream names of the three entities.
STREAM_NAMES = {
    "pin": "posts-stream-pin",
    "geo": "posts-stream-geo",
    "user": "posts-stream-user",
}
