"""One table of posting events from the archive and the live streams.

History wins: a stream row joins a topic's table only if the archive has no
row of its event.  So a part that only the stream has can complete an archived
event, and nothing that the archive holds changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.plans.cleaning import CLEAN_GEO_SQL, CLEAN_PIN_SQL, CLEAN_USER_SQL, clean_feed
from feedlane.plans.publishing import new_release, publish, published_table
from feedlane.session import job_folder
from feedlane.streaming import jobs

TOPICS = ("pin", "user", "geo")


def unified(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """All rows of ``batch``, and those of ``stream`` whose non-NULL ``ind`` it lacks, in its types; ``from_stream`` tells which."""
    types = {f.name: f.dataType for f in batch.schema.fields}
    more = stream.filter("ind is not null").select(*(F.col(c).cast(t).alias(c) for c, t in types.items()))
    more = more.join(batch.select("ind").filter("ind is not null").distinct(), "ind", "left_anti").select(*types)
    return batch.withColumn("from_stream", F.lit(False)).unionByName(more.withColumn("from_stream", F.lit(True)))


def unified_events(pin: DataFrame, user: DataFrame, geo: DataFrame) -> DataFrame:
    """Every matching post, user and location row of the unified tables."""
    columns = {"pin": ["category", "follower_count"], "user": ["user_name", "age", "date_joined"], "geo": ["country", "timestamp"]}
    sides = [t.select("ind", *columns[name], F.col("from_stream").alias(f"{name}_live")) for name, t in zip(TOPICS, (pin, user, geo), strict=True)]
    joined = sides[0].join(sides[1], "ind").join(sides[2], "ind")
    live = F.col("pin_live") | F.col("user_live") | F.col("geo_live")
    return joined.select("ind", *(c for name in TOPICS for c in columns[name]), live.alias("from_stream"))


def unify_batch_and_stream_events(spark: SparkSession, root: str) -> DataFrame:
    """Store the unified post, user and location tables, and return their join."""
    out = job_folder(spark, "unify_batch_and_stream_events", root)
    # a re-sent user record is one user
    streams = {"pin": jobs.clean_pin_stream(spark, root), "user": jobs.clean_user_stream(spark, root).distinct(), "geo": jobs.clean_geo_stream(spark, root)}
    release = new_release(out)
    for topic in TOPICS:
        unified(clean_feed(spark, root, topic), streams[topic]).write.parquet(f"{release}/{topic}")
    publish(spark, out, release)
    return unified_events(*(published_table(spark, out, topic) for topic in TOPICS))


def _unified_sql(batch: str, stream: str, columns: str) -> str:
    return (
        f"SELECT ind, {columns}, false AS live FROM ({batch}) UNION ALL SELECT ind, {columns}, true FROM ({stream}) "
        f"WHERE ind IS NOT NULL AND ind NOT IN (SELECT ind FROM ({batch}) WHERE ind IS NOT NULL)"
    )


UNIFY_BATCH_AND_STREAM_EVENTS_SQL = f"""
WITH pin AS ({_unified_sql(CLEAN_PIN_SQL, jobs.CLEAN_PIN_STREAM_SQL, "category, follower_count")}),
usr AS ({_unified_sql(CLEAN_USER_SQL, f"SELECT DISTINCT * FROM ({jobs.CLEAN_USER_STREAM_SQL})", "user_name, age, date_joined")}),
geo AS ({_unified_sql(CLEAN_GEO_SQL, jobs.CLEAN_GEO_STREAM_SQL, 'country, "timestamp"')})
SELECT p.ind, category, CAST(follower_count AS DOUBLE) AS follower_count, user_name, age, date_joined, country, "timestamp",
       p.live OR u.live OR g.live AS from_stream
FROM pin p JOIN usr u ON p.ind = u.ind JOIN geo g ON p.ind = g.ind
"""
