"""One wide live table of posts with their location and user.

Three queries append the cleaned streams to named tables, and a fourth reads
these tables as streams and joins them.  Each record is decoded and cleaned
once, and what was joined before is not read again: Spark keeps both sides of
a join as state by key, so a micro-batch only looks up the partners of its own
rows.  There is no time bound, since the parts of one event may arrive any
time apart; the state therefore grows with the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlane.session import job_folder, use_utc
from feedlane.streaming.jobs import CLEAN_GEO_STREAM_SQL, CLEAN_PIN_STREAM_SQL, CLEAN_USER_STREAM_SQL, CLEANERS, landed_records
from feedlane.streaming.sinks import append_to_table


def enriched_posts(pin: DataFrame, geo: DataFrame, user: DataFrame) -> DataFrame:
    """Every matching post, location and user row of clean tables or streams, joined on ``ind``."""
    posts = pin.select("ind", "unique_id", "poster_name", "follower_count", "category")
    places = geo.select("ind", "country", "timestamp")
    joined = posts.join(user.select("ind", "user_name", "age", "date_joined"), "ind").join(places, "ind")
    return joined.select("ind", "unique_id", "poster_name", "follower_count", "category", "user_name", "age", "date_joined", "country", "timestamp")


def start_enrichment(records: DataFrame, folder: str, prefix: str, fmt: str = "parquet", once: bool = True, interval: str | None = None) -> dict:
    """Clean a stream of records and keep the enriched table up to date; returns the running queries.

    ``records`` may come from any source.  The tables are known to the catalog
    as ``<prefix>_pin``, ``_geo``, ``_user`` and ``_enriched``; their files, in
    format ``fmt``, and the checkpoints lie in ``folder``.  Starting again with
    the same folder resumes all four queries.  With ``once`` this handles the
    records that are there and waits.
    """
    spark = records.sparkSession
    use_utc(spark)
    place = lambda name: {"table": f"{folder}/{name}", "checkpoint": f"{folder}/checkpoints/{name}", "name": f"{prefix}_{name}"}
    how = {"once": once, "interval": interval, "fmt": fmt, "wait": False}
    queries, clean = {}, {}
    for job, build in CLEANERS.items():
        topic = job.split("_")[1]
        clean[topic] = build(records)
        queries[topic] = append_to_table(clean[topic], **place(topic), **how)
    if once:
        for query in queries.values():
            query.awaitTermination()
    sides = [spark.readStream.table(f"{prefix}_{topic}") for topic in ("pin", "geo", "user")]
    queries["enriched"] = append_to_table(enriched_posts(*sides), **place("enriched"), **how)
    if once:
        queries["enriched"].awaitTermination()
    return queries


def enrich_post_stream(spark: SparkSession, root: str) -> DataFrame:
    """Join the landed post, location and user streams into one named table, and return it."""
    folder = job_folder(spark, "enrich_post_stream", root)
    prefix = f"posts_{folder.rpartition('/')[2]}"
    start_enrichment(landed_records(spark, root), folder, prefix)
    return spark.table(f"{prefix}_enriched")


# The final table over the clean stream tables, for the tests.
ENRICH_POST_STREAM_SQL = f"""
SELECT p.ind, unique_id, poster_name, follower_count, category, user_name, age, date_joined, country, "timestamp"
FROM ({CLEAN_PIN_STREAM_SQL}) p JOIN ({CLEAN_USER_STREAM_SQL}) u ON p.ind = u.ind JOIN ({CLEAN_GEO_STREAM_SQL}) g ON p.ind = g.ind
"""
