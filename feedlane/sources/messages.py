"""Encoding feed rows as topic messages and stream put-records.

Both encoders are column expressions (``to_json``, ``base64``), so encoding
runs in the executors with no Python per row.  NULL fields are written as
JSON null rather than dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane import functions as fx
from feedlane.schemas import STREAM_NAMES
from feedlane.sources.feeds import read_feed

_JSON = {"ignoreNullFields": "false"}


def _value(df: DataFrame) -> Column:
    return F.struct(*[c for c in df.columns if c != "partition"])


def topic_message(df: DataFrame) -> Column:
    """JSON text {"records": [{"value": <row>}]} of each row."""
    return F.to_json(F.struct(F.array(F.struct(_value(df).alias("value"))).alias("records")), _JSON)


def stream_data(df: DataFrame) -> Column:
    """Standard base64 of the row's UTF-8 JSON, padded, with no line breaks."""
    return F.regexp_replace(F.base64(F.encode(F.to_json(_value(df), _JSON), "UTF-8")), r"[\r\n]", "")


def encode_topic_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the three feeds as a topic message."""
    parts = []
    for t in ("pin", "geo", "user"):
        d = read_feed(spark, root, t)
        parts.append(d.select(F.lit(t).alias("topic"), topic_message(d).alias("message")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def encode_stream_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the three feeds as a stream put-record keyed by its event."""
    parts = []
    for t in ("pin", "geo", "user"):
        d = read_feed(spark, root, t)
        key = fx.unified_key(d) if t == "pin" else F.col("ind")
        parts.append(
            d.select(
                F.lit(STREAM_NAMES[t]).alias("stream_name"),
                F.coalesce(key.cast("string"), F.lit("none")).alias("partition_key"),
                stream_data(d).alias("data"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
