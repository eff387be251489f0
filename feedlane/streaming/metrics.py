"""Live metrics of the ingest streams.

Windowed counts add up over micro-batches: each writes its own counts and
readers sum them (``maintain_counts``), so records count however late they
arrive.

Metrics that need the whole stream in one order (lateness, sessions, byte
repeats) are computed over the landed stream records as batch jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlane.plans.cleaning import STREAM, parse_time, pin_fields
from feedlane.plans.reports import top_category_by_country
from feedlane.session import job_folder, use_utc
from feedlane.sources import read_stream_records
from feedlane.streaming.decode import DECODED_GEO_SQL, DECODED_PIN_SQL, LENIENT_TIME_SQL, decode, records_of
from feedlane.streaming.jobs import (
    CLEAN_GEO_STREAM_SQL,
    CLEAN_PIN_STREAM_SQL,
    STREAM_NO_DEDUPE,
    STREAM_PIN_FIELDS_SQL,
    clean_geo_stream,
    clean_pin_query,
    clean_pin_stream,
    landed_records,
    run_append_job,
    run_latest_job,
)
from feedlane.streaming.sinks import maintain_counts, read_counts
from feedlane.streaming.source import read_records


def run_count_job(spark: SparkSession, name: str, root: str, stream: DataFrame) -> DataFrame:
    """Count the equal rows of ``stream`` until caught up; return them with their total ``records``."""
    folder = job_folder(spark, name, root)
    maintain_counts(stream, f"{folder}/table", f"{folder}/checkpoint")
    return read_counts(spark, f"{folder}/table", stream.schema)


def arrivals_per_minute_query(records: DataFrame) -> DataFrame:
    windowed = records.select("stream_name", F.window("arrival_time", "1 minute").alias("w"))
    return windowed.select("stream_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))


def stream_arrivals_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Records per stream in each one-minute window of arrival time."""
    return run_count_job(spark, "stream_arrivals_per_minute", root, arrivals_per_minute_query(landed_records(spark, root)))


def country_counts_sliding_query(records: DataFrame) -> DataFrame:
    geo = decode(records_of(records, "geo"), "geo", keep=("arrival_time",))
    windowed = geo.select(F.window("arrival_time", "10 minutes", "5 minutes").alias("w"), "country")
    return windowed.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "country")


def stream_country_counts_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Location records per country in 10-minute windows sliding by 5 minutes."""
    return run_count_job(spark, "stream_country_counts_sliding", root, country_counts_sliding_query(landed_records(spark, root)))


def hourly_category_counts_query(records: DataFrame) -> DataFrame:
    posts = pin_fields(decode(records_of(records, "pin"), "pin", keep=("arrival_time",)), STREAM_NO_DEDUPE, keep=("arrival_time",))
    return posts.select(F.window("arrival_time", "1 hour")["start"].alias("hour_start"), "category")


def stream_hourly_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Post records per category in each hour of arrival."""
    return run_count_job(spark, "stream_hourly_category_counts", root, hourly_category_counts_query(landed_records(spark, root)))


def partition_key_load_query(records: DataFrame) -> DataFrame:
    return records.select("partition_key", "shard_id", F.window("arrival_time", "1 hour")["start"].alias("hour_start"))


def stream_partition_key_load(spark: SparkSession, root: str) -> DataFrame:
    """Records per producer key and shard per hour of arrival, all streams."""
    return run_count_job(spark, "stream_partition_key_load", root, partition_key_load_query(landed_records(spark, root)))


def category_counts_query(records: DataFrame) -> DataFrame:
    """Running count of distinct clean posts per category."""
    return clean_pin_query(records).groupBy("category").agg(F.count(F.lit(1)).alias("posts"))


def stream_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cleaned posts per category, updated each micro-batch."""
    return run_latest_job(spark, "stream_category_counts", root, category_counts_query(landed_records(spark, root)), ["category"])


def max_followers_query(records: DataFrame) -> DataFrame:
    posts = pin_fields(decode(records_of(records, "pin"), "pin"), STREAM_NO_DEDUPE)
    return (
        posts.filter(F.col("poster_name").isNotNull())
        .groupBy("poster_name")
        .agg(F.max("follower_count").alias("max_follower_count"), F.count(F.lit(1)).alias("records"))
    )


def stream_max_followers_by_poster(spark: SparkSession, root: str) -> DataFrame:
    """Largest follower count and records so far per account on the post stream."""
    return run_latest_job(
        spark, "stream_max_followers_by_poster", root, max_followers_query(landed_records(spark, root)), ["poster_name"]
    ).select("poster_name", "max_follower_count", "records")


def stream_live_top_category_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Most posted category per country from the cleaned post and location streams.

    The two stream cleaners keep their tables current; the report joins the
    tables with no time bound, so late partners still match.
    """
    return top_category_by_country(clean_pin_stream(spark, root), clean_geo_stream(spark, root))


# --------------------------------------------------------------------------
# Whole-stream metrics over the landed records

# Records per block of the ordered lateness scan.
LATENESS_BLOCK = 1 << 20


def late_flags(events: DataFrame, block: int = LATENESS_BLOCK) -> DataFrame:
    """Adds ``late``: the event time ``t`` is earlier than any before it in sequence order.

    A parallel prefix scan: the largest time of each block of sequence
    numbers, a running maximum over the (few) blocks, then a running maximum
    inside each block started from the blocks before it.  No task holds more
    than one block.
    """
    events = events.withColumn("_block", F.floor(F.col("sequence_number") / block))
    block_max = events.groupBy("_block").agg(F.max("t").alias("_block_max"))
    before_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_start = block_max.select("_block", F.max("_block_max").over(before_blocks).alias("_carried"))
    within = Window.partitionBy("_block").orderBy("sequence_number").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.col("_carried"), F.max("t").over(within))
    scanned = events.join(block_start, "_block").withColumn("_seen", seen)
    late = F.col("_seen").isNotNull() & (F.col("t") < F.col("_seen"))
    return scanned.withColumn("late", late).drop("_block", "_carried", "_seen")


def _geo_times(records: DataFrame) -> DataFrame:
    geo = decode(records_of(records, "geo"), "geo", keep=("sequence_number",))
    return geo.select("sequence_number", parse_time(STREAM, F.col("timestamp")).alias("t")).filter(
        F.col("t").isNotNull()
    )


def _late_counts(flagged: DataFrame) -> DataFrame:
    return flagged.groupBy(F.year("t").cast("int").alias("event_year")).agg(
        F.count(F.lit(1)).alias("events"), F.sum(F.when(F.col("late"), 1).otherwise(0)).cast("bigint").alias("late_events")
    )


def stream_late_geo_events(spark: SparkSession, root: str, block: int = LATENESS_BLOCK) -> DataFrame:
    """Per event year, location events older than an event already seen.

    A record is late when its time is earlier than the largest time of all
    records before it in sequence order; computed over the landed records
    with ``late_flags``.
    """
    use_utc(spark)
    return _late_counts(late_flags(_geo_times(read_stream_records(spark, root)), block))


def stream_late_geo_events_live(
    spark: SparkSession, root: str, block: int = LATENESS_BLOCK, files_per_batch: int | None = None
) -> DataFrame:
    """The lateness counts over a table that a streaming query keeps current.

    The query appends each location event's sequence number and time; which
    events are late is decided over the whole table on reading, so it doesn't
    matter in which order files or micro-batches arrive.
    """
    use_utc(spark)
    times = _geo_times(read_records(spark, root, max_files_per_trigger=files_per_batch))
    return _late_counts(late_flags(run_append_job(spark, "stream_late_geo_events_live", root, times), block))


def sessions(
    df: DataFrame, key: str, time: str, gap_minutes: int = 30, block_minutes: int = 60
) -> DataFrame:
    """Sessions per ``key``: a silence of ``gap_minutes`` or more starts a new one.

    Two levels, so no task receives all records of one key:

    1. records are sessionized within (key, block of ``block_minutes`` of
       ``time``) with Spark's session windows -- the shuffle is by key and
       block, so a key holding a large share of the records is spread over
       its blocks;
    2. block sessions are merged across block edges with a running maximum
       over the sessions of each key.  A block holds at most
       block_minutes / gap_minutes + 1 sessions of a key, so this step sees a
       number of rows per key bounded by the time span, not by the records.

    Spark's session windows also merge windows that only touch, so the window
    gap is one microsecond (the timestamp resolution) shorter than the
    silence: a gap of exactly ``gap_minutes`` starts a new session.  Output:
    key, session_start, last_time, records.
    """
    window_gap = f"{gap_minutes - 1} minutes 59 seconds 999 milliseconds 999 microseconds"
    block = F.floor(F.unix_micros(F.col(time)) / F.lit(block_minutes * 60 * 1_000_000)).alias("_block")
    pieces = df.groupBy(key, block, F.session_window(time, window_gap).alias("_s")).agg(
        F.min(time).alias("session_start"), F.max(time).alias("last_time"), F.count(F.lit(1)).alias("records")
    )
    ordered = Window.partitionBy(key).orderBy("session_start", "last_time")
    previous_end = F.max(F.unix_micros("last_time")).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    silence = F.unix_micros("session_start") - previous_end >= F.lit(gap_minutes * 60 * 1_000_000)
    starts = F.when(previous_end.isNull() | silence, 1).otherwise(0)
    numbered = pieces.withColumn("_starts", starts).withColumn(
        "_session", F.sum("_starts").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(key, "_session").agg(
        F.min("session_start").alias("session_start"),
        F.max("last_time").alias("last_time"),
        F.sum("records").cast("bigint").alias("records"),
    ).drop("_session")


def stream_poster_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions per account on the post stream (see ``sessions``).

    The session ends ``gap_minutes`` after its last record.
    """
    use_utc(spark)
    posts = pin_fields(
        decode(records_of(read_stream_records(spark, root), "pin"), "pin", keep=("arrival_time",)),
        STREAM_NO_DEDUPE,
        keep=("arrival_time",),
    ).filter(F.col("poster_name").isNotNull())
    found = sessions(posts, "poster_name", "arrival_time", gap_minutes)
    end = F.col("last_time") + F.make_interval(mins=F.lit(gap_minutes))
    return found.select("poster_name", "session_start", end.alias("session_end"), "records")


def stream_resend_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records, distinct payloads and byte-for-byte repeats per stream."""
    records = read_stream_records(spark, root)
    per_payload = records.groupBy("stream_name", "data").agg(F.count(F.lit(1)).alias("n"))
    return per_payload.groupBy("stream_name").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("distinct_payloads"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("resent"),
    )


# --------------------------------------------------------------------------
# DuckDB statements of the metrics over the stream_records table, for the tests.

STREAM_ARRIVALS_PER_MINUTE_SQL = """
SELECT stream_name, date_trunc('minute', CAST(arrival_time AS TIMESTAMP)) AS window_start,
       date_trunc('minute', CAST(arrival_time AS TIMESTAMP)) + INTERVAL 1 MINUTE AS window_end, count(*) AS records
FROM stream_records GROUP BY ALL
"""

STREAM_COUNTRY_COUNTS_SLIDING_SQL = f"""
WITH g AS (SELECT country, time_bucket(INTERVAL 5 MINUTE, arrival_time) AS b FROM ({DECODED_GEO_SQL})),
w AS (SELECT b AS window_start, country FROM g UNION ALL SELECT b - INTERVAL 5 MINUTE, country FROM g)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, country, count(*) AS records
FROM w GROUP BY ALL
"""

STREAM_HOURLY_CATEGORY_COUNTS_SQL = f"""
SELECT date_trunc('hour', arrival_time) AS hour_start, category, count(*) AS records
FROM ({DECODED_PIN_SQL}) GROUP BY ALL
"""

STREAM_PARTITION_KEY_LOAD_SQL = """
SELECT partition_key, shard_id, date_trunc('hour', CAST(arrival_time AS TIMESTAMP)) AS hour_start, count(*) AS records
FROM stream_records GROUP BY ALL
"""

STREAM_CATEGORY_COUNTS_SQL = f"""
SELECT category, count(*) AS posts FROM ({CLEAN_PIN_STREAM_SQL}) GROUP BY ALL
"""

STREAM_MAX_FOLLOWERS_BY_POSTER_SQL = f"""
SELECT poster_name, max(follower_count) AS max_follower_count, count(*) AS records
FROM ({STREAM_PIN_FIELDS_SQL}) WHERE poster_name IS NOT NULL GROUP BY ALL
"""

STREAM_LIVE_TOP_CATEGORY_BY_COUNTRY_SQL = f"""
WITH j AS (SELECT g.country, p.category FROM ({CLEAN_PIN_STREAM_SQL}) p JOIN ({CLEAN_GEO_STREAM_SQL}) g ON p.ind = g.ind)
SELECT country, category, category_count FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY category_count DESC, category ASC NULLS LAST) AS rn
  FROM (SELECT country, category, count(category) AS category_count FROM j GROUP BY ALL)
) WHERE rn = 1
"""

STREAM_LATE_GEO_EVENTS_SQL = f"""
WITH e AS (
  SELECT sequence_number, {LENIENT_TIME_SQL.format(c='"timestamp"')} AS t FROM ({DECODED_GEO_SQL})
), s AS (
  SELECT t, max(t) OVER (ORDER BY sequence_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM e WHERE t IS NOT NULL
)
SELECT CAST(year(t) AS INTEGER) AS event_year, count(*) AS events,
       count(*) FILTER (WHERE t < seen) AS late_events
FROM s GROUP BY ALL
"""

STREAM_POSTER_SESSIONS_SQL = f"""
WITH p AS (
  SELECT poster_name, arrival_time,
         CASE WHEN arrival_time - lag(arrival_time) OVER (PARTITION BY poster_name ORDER BY arrival_time)
                   < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM ({STREAM_PIN_FIELDS_SQL}) WHERE poster_name IS NOT NULL
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY poster_name ORDER BY arrival_time
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM p
)
SELECT poster_name, min(arrival_time) AS session_start, max(arrival_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS records
FROM s GROUP BY poster_name, session
"""

STREAM_RESEND_COUNTS_SQL = """
SELECT stream_name, count(*) AS records, count(DISTINCT data) AS distinct_payloads,
       count(*) - count(DISTINCT data) AS resent
FROM stream_records GROUP BY ALL
"""
