"""Sources and encoders: round trips on small built tables."""

from __future__ import annotations

import base64
import json
import os

from pyspark.sql import functions as F

from feedlane import schemas
from feedlane.plans.sampling import sample_aligned
from feedlane.sources import messages
from feedlane.sources.credentials import lookup_key, read_csv
from feedlane.sources.topics import read_topic, read_topics, write_topic
from tests.conftest import data_dir


def test_lookup_key_reads_strings_and_matches_exactly(spark, scratch):
    path = os.path.join(scratch, "keys.csv")
    # Made-up credentials for the test.
    with open(path, "w") as f:
        f.write("user_name,access_key_id,secret_access_key\n")
        f.write("feed-reader,AK2,s/2+x\n feed-reader,AK0,s0\nfeed-reader,AK1,s1\nother,007,s7\n")
    keys = read_csv(spark, path)
    assert all(t == "string" for _, t in keys.dtypes)
    assert [tuple(r) for r in lookup_key(keys, "feed-reader").collect()] == [("AK1", "s1")]
    assert lookup_key(keys, "nobody").count() == 0


def test_topic_archive_round_trip_reads_every_partition(spark, scratch):
    feed = spark.read.schema(schemas.PIN_FEED).parquet(os.path.join(data_dir("odd"), "pin_feed.parquet"))
    write_topic(feed, scratch, "pin")
    assert len([d for d in os.listdir(os.path.join(scratch, "topics", "pin")) if d.startswith("partition=")]) > 1
    back = read_topic(spark, scratch, "pin", schemas.PIN_FEED).select(*schemas.PIN_FEED.fieldNames())
    assert back.exceptAll(feed).count() == 0 and feed.exceptAll(back).count() == 0
    only_zero = read_topic(spark, scratch, "pin", schemas.PIN_FEED, partitions=[0])
    assert only_zero.count() == feed.filter(F.col("partition") == 0).count()


def test_several_topics_are_read_by_their_schemas(spark, scratch):
    root = data_dir("odd")
    feeds = {topic: spark.read.schema(schemas.FEEDS[topic]).parquet(os.path.join(root, f"{schemas.FEED_TABLES[topic]}.parquet")) for topic in ("geo", "user")}
    for topic, feed in feeds.items():
        write_topic(feed, scratch, topic)
    back = read_topics(spark, scratch, {topic: schemas.FEEDS[topic] for topic in feeds})
    assert list(back) == list(feeds)
    for topic, feed in feeds.items():
        assert feed.exceptAll(back[topic].select(feed.columns)).count() == 0 and back[topic].count() == feed.count()


def test_topic_messages_decode_to_the_row(spark):
    root = data_dir("odd")
    msgs = messages.encode_topic_messages(spark, root).filter(F.col("topic") == "user").collect()
    feed = spark.read.schema(schemas.USER_FEED).parquet(os.path.join(root, "user_feed.parquet")).collect()
    decoded = sorted((json.loads(m["message"])["records"][0]["value"] for m in msgs), key=repr)
    expected = sorted(({k: v for k, v in r.asDict().items() if k != "partition"} for r in feed), key=repr)
    assert decoded == expected


def test_stream_messages_decode_to_the_row(spark):
    root = data_dir("odd")
    recs = messages.encode_stream_messages(spark, root).filter(F.col("stream_name") == "posts-stream-pin").collect()
    feed = spark.read.schema(schemas.PIN_FEED).parquet(os.path.join(root, "pin_feed.parquet")).collect()
    assert all("\n" not in r["data"] for r in recs)
    decoded = sorted(((r["partition_key"], json.loads(base64.b64decode(r["data"]))) for r in recs), key=repr)
    expected = []
    for row in feed:
        value = {k: v for k, v in row.asDict().items() if k != "partition"}
        key = row["ind"] if row["ind"] is not None else row["index"]
        expected.append(("none" if key is None else str(key), value))
    assert decoded == sorted(expected, key=repr)


def test_aligned_samples_still_join(spark):
    keys = spark.range(0, 5000).select(F.col("id").alias("ind"))
    a = sample_aligned(keys, F.col("ind"), 0.1, "7")
    b = sample_aligned(keys.filter(F.col("ind") % 2 == 0), F.col("ind"), 0.1, "7")
    kept = {r[0] for r in a.collect()}
    assert {r[0] for r in b.collect()} == {k for k in kept if k % 2 == 0}
    assert 350 < len(kept) < 650
