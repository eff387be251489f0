"""Parquet copies of the feeds: one table per feed in a folder.

Reads use declared schemas so only the projected columns are scanned and
filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlane import schemas


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """The Parquet table ``<root>/<name>.parquet``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """The archived feed of one topic ('pin', 'geo' or 'user'), all partitions."""
    return read_table(spark, root, schemas.FEED_TABLES[topic], schemas.FEEDS[topic])


def read_stream_records(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file of raw stream records (``stream_records*.parquet``), as a batch table."""
    return spark.read.schema(schemas.STREAM_RECORDS).parquet(f"{root.rstrip('/')}/stream_records*.parquet")
