"""Stream cleaners and live metrics.

Every ``(spark, root)`` job reads the stream records landed under ``root``,
runs its streaming query until the available records are processed
(``availableNow``), and returns the query's table read back as a batch
DataFrame.  Each job keeps its checkpoint and table in a folder of its own
under the shared checkpoint folder, so running it again resumes where it
stopped: records already processed are never appended twice.

The ``*_query`` functions build the streaming DataFrames; use them with
``feedlane.streaming.sinks`` and a processing-time trigger to run the jobs
continuously against a live connector.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane import schemas
from feedlane.functions import full_name
from feedlane.plans.cleaning import (
    FOLLOWER_COUNT_SQL,
    PIN_COLUMNS,
    PIN_DEDUPE_COLUMNS,
    STREAM,
    clean_geo,
    clean_pin,
    clean_user,
    parse_time,
    pin_fields,
    require_complete,
)
from feedlane.session import job_folder, use_utc
from feedlane.sources.topics import read_topic_lines, topic_path
from feedlane.streaming.decode import (
    DECODED_GEO_SQL,
    DECODED_PIN_SQL,
    DECODED_USER_SQL,
    LENIENT_TIME_SQL,
    decode,
    is_json_object,
    payload_text,
    records_of,
)
from feedlane.streaming.sinks import (
    append_to_table,
    append_within_horizon,
    maintain_latest,
    merge_latest,
    read_latest,
    read_merged,
    read_table,
    write_each_batch,
)
from feedlane.streaming.source import read_records

STREAM_NO_DEDUPE = dataclasses.replace(STREAM, dedupe_pin_geo=False)


def landed_records(spark: SparkSession, root: str) -> DataFrame:
    """The stream records landed under ``root``, as a stream, in a UTC session."""
    use_utc(spark)
    return read_records(spark, root)


def run_append_job(spark: SparkSession, name: str, root: str, stream: DataFrame, **kw) -> DataFrame:
    """Append ``stream`` to the job's table until caught up; return the table."""
    folder = job_folder(spark, name, root)
    append_to_table(stream, f"{folder}/table", f"{folder}/checkpoint", **kw)
    return read_table(spark, f"{folder}/table", stream.schema)


def run_latest_job(spark: SparkSession, name: str, root: str, stream: DataFrame, keys, mode="update") -> DataFrame:
    """Keep the job's versioned table of ``stream`` until caught up; return the newest row per key."""
    folder = job_folder(spark, name, root)
    maintain_latest(stream, f"{folder}/table", f"{folder}/checkpoint", output_mode=mode, keys=keys)
    try:
        return read_latest(spark, f"{folder}/table", keys)
    except FileNotFoundError:
        return spark.createDataFrame([], stream.schema)


# --------------------------------------------------------------------------
# Cleaners


def clean_pin_query(records: DataFrame) -> DataFrame:
    """Post records -> distinct clean posts (placeholders nulled, INT counts).

    Deduplication state holds every distinct record seen, across
    micro-batches and restarts, so a re-sent payload appears once.
    """
    return clean_pin(decode(records_of(records, "pin"), "pin"), STREAM)


def clean_geo_query(records: DataFrame) -> DataFrame:
    """Location records -> distinct clean locations; late events are kept."""
    return clean_geo(decode(records_of(records, "geo"), "geo"), STREAM)


def clean_user_query(records: DataFrame) -> DataFrame:
    """User records -> complete clean users; repeats are kept."""
    return clean_user(decode(records_of(records, "user"), "user"), STREAM)


def clean_pin_stream(spark: SparkSession, root: str) -> DataFrame:
    """Continuously clean the post stream into an append-only post table."""
    return run_append_job(spark, "clean_pin_stream", root, clean_pin_query(landed_records(spark, root)))


def clean_geo_stream(spark: SparkSession, root: str) -> DataFrame:
    """Continuously clean the location stream into an append-only table."""
    return run_append_job(spark, "clean_geo_stream", root, clean_geo_query(landed_records(spark, root)))


def clean_user_stream(spark: SparkSession, root: str) -> DataFrame:
    """Continuously validate and clean the user stream into an append-only table."""
    return run_append_job(spark, "clean_user_stream", root, clean_user_query(landed_records(spark, root)))


def start_cleaners(
    spark: SparkSession, root: str, once: bool = True, interval: str | None = None, records: DataFrame | None = None
):
    """Start the three stream cleaners together, each with its own table and checkpoint.

    They read the records landed under ``root``, or ``records``, a stream of
    the same columns from any source, such as ``read_connector``; ``root`` then
    only names the jobs' folders.

    With ``once`` the queries process the available records and this waits
    for all three; otherwise they keep running and are returned.  Starting
    again with the same folders resumes each query from its checkpoint.
    """
    if records is None:
        records = landed_records(spark, root)
    use_utc(spark)
    queries = {}
    for name, build in CLEANERS.items():
        folder = job_folder(spark, name, root)
        queries[name] = append_to_table(
            build(records), f"{folder}/table", f"{folder}/checkpoint", once=once, interval=interval, wait=False
        )
    if once:
        for q in queries.values():
            q.awaitTermination()
    return queries


CLEANERS = {
    "clean_pin_stream": clean_pin_query,
    "clean_geo_stream": clean_geo_query,
    "clean_user_stream": clean_user_query,
}


def run_all_streams(spark: SparkSession, root: str) -> DataFrame:
    """Run the three cleaners together; report the rows of each table."""
    start_cleaners(spark, root, once=True)
    records = landed_records(spark, root)
    counts = [
        read_table(spark, f"{job_folder(spark, name, root)}/table", build(records).schema).select(
            F.lit(name).alias("stream_job"), F.count(F.lit(1)).alias("table_rows")
        )
        for name, build in CLEANERS.items()
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


# --------------------------------------------------------------------------
# Landing, quarantine and rejects


def topic_of(stream_name) -> F.Column:
    """'posts-stream-pin' -> 'pin': the text after the last '-'."""
    return F.substring_index(stream_name, "-", -1)


def shard_number(shard_id) -> F.Column:
    """The integer value of the digits ending a shard id."""
    return F.regexp_extract(shard_id, r"([0-9]+)$", 1).cast("int")


def land_topics(records: DataFrame, root: str, once: bool = True, interval: str | None = None):
    """Land stream payloads as text, one line each, under ``<root>/topics/<topic>/partition=<p>/``.

    One query lands all topics.  A micro-batch has a folder of its own in each
    partition, which a retry overwrites, so no line is lost or repeated.  Line
    feeds and carriage returns in a payload, which JSON only allows between
    its values, become tabs.
    """
    lines = records.select(
        topic_of(F.col("stream_name")).alias("topic"),
        shard_number(F.col("shard_id")).alias("partition"),
        F.translate(payload_text(F.col("data")), "\n\r", "\t\t").alias("value"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("batch_id", F.lit(batch_id)).persist()
        for topic in schemas.FEEDS:
            writer = batch.filter(F.col("topic") == topic).drop("topic").write.mode("overwrite")
            writer.option("partitionOverwriteMode", "dynamic").partitionBy("partition", "batch_id").text(topic_path(root, topic))
        batch.unpersist()

    return write_each_batch(lines, f"{root}/topics", f"{root}/checkpoint", write_batch, once, interval, "text")


def archive_stream_to_topics(spark: SparkSession, root: str) -> DataFrame:
    """Land the stream's payloads as a topic archive; returns the archive's lines."""
    records = landed_records(spark, root)
    folder = job_folder(spark, "archive_stream_to_topics", root)
    land_topics(records, folder)
    topics = [read_topic_lines(spark, folder, t).select(F.lit(t).alias("topic"), "partition", "value") for t in schemas.FEEDS]
    return topics[0].unionByName(topics[1]).unionByName(topics[2])


def quarantine_query(records: DataFrame) -> DataFrame:
    """Records whose payload is not a JSON object, with the payload as text."""
    text = payload_text(F.col("data"))
    return records.filter(~is_json_object(text)).select(
        "sequence_number", "stream_name", "arrival_time", text.alias("payload")
    )


def quarantine_malformed_stream_records(spark: SparkSession, root: str) -> DataFrame:
    """Divert malformed stream records to their own append-only table."""
    return run_append_job(spark, "quarantine_malformed_stream_records", root, quarantine_query(landed_records(spark, root)))


USER_FIELDS = ("ind", "first_name", "last_name", "age", "date_joined")


def rejected_users_query(records: DataFrame) -> DataFrame:
    """User records the user cleaner drops, with the first reason."""
    users = decode(records_of(records, "user"), "user", keep=("sequence_number",))
    users = users.withColumn("date_joined", parse_time(STREAM, F.col("date_joined")))
    reason = F.when(F.col("malformed"), F.lit("malformed"))
    for field in USER_FIELDS:
        reason = reason.when(F.col(field).isNull(), F.lit(f"null_{field}"))
    return users.select("sequence_number", reason.alias("reason")).filter(F.col("reason").isNotNull())


def rejected_user_stream_records(spark: SparkSession, root: str) -> DataFrame:
    """Every user stream record the cleaner drops, with the reason."""
    return run_append_job(spark, "rejected_user_stream_records", root, rejected_users_query(landed_records(spark, root)))


# --------------------------------------------------------------------------
# Bounded-state deduplication and upserts


def arriving_posts_query(records: DataFrame) -> DataFrame:
    """Clean posts with their arrival times, repeats included."""
    return pin_fields(decode(records_of(records, "pin"), "pin", keep=("arrival_time",)), STREAM, keep=("arrival_time",))


def dedupe_pin_stream_within_horizon(spark: SparkSession, root: str) -> DataFrame:
    """Posts without repeats that arrived within 10 minutes of each other."""
    folder = job_folder(spark, "dedupe_pin_stream_within_horizon", root)
    posts = arriving_posts_query(landed_records(spark, root))
    append_within_horizon(posts, PIN_DEDUPE_COLUMNS, f"{folder}/table", f"{folder}/checkpoint")
    return read_table(spark, f"{folder}/table", posts.schema).select(*PIN_COLUMNS, "arrival_time")


def accepted_users_query(records: DataFrame) -> DataFrame:
    """Accepted clean user records with their sequence numbers."""
    users = decode(records_of(records, "user"), "user", keep=("sequence_number",))
    parsed = users.select(
        "sequence_number",
        F.col("ind").cast("int").alias("ind"),
        "first_name",
        "last_name",
        F.col("age").cast("int").alias("age"),
        parse_time(STREAM, F.col("date_joined")).alias("date_joined"),
    )
    complete = require_complete(parsed, list(USER_FIELDS))
    return complete.select(
        "ind",
        full_name(F.col("first_name"), F.col("last_name")).alias("user_name"),
        "age",
        "date_joined",
        "sequence_number",
    )


def upsert_latest_user_by_ind(spark: SparkSession, root: str) -> DataFrame:
    """Keep, per event key, the latest accepted user record from the stream.

    Each micro-batch is merged into the table, which holds the record of the
    highest sequence number for each key, whatever the batches and restarts.
    """
    users = accepted_users_query(landed_records(spark, root))
    folder = job_folder(spark, "upsert_latest_user_by_ind", root)
    merge_latest(users, f"{folder}/table", f"{folder}/checkpoint", ["ind"], "sequence_number")
    return read_merged(spark, f"{folder}/table", users.schema)


# --------------------------------------------------------------------------
# DuckDB statements of the final tables over the stream_records table, for
# the tests.  A stream's final table does not depend on micro-batch
# boundaries, so each can be stated as one query.

SATURATED_INT_SQL = """CASE WHEN {d} IS NULL THEN NULL WHEN {d} >= 2147483647 THEN 2147483647
  WHEN {d} <= -2147483648 THEN -2147483648 ELSE CAST(trunc({d}) AS INTEGER) END"""

_NULLED_PIN = f"""
SELECT "index" AS ind, unique_id,
  CASE WHEN NOT contains(title, 'No Title Data Available') THEN title END AS title,
  CASE WHEN NOT (contains(description, 'No description available') OR contains(description, 'Untitled'))
       THEN description END AS description,
  CASE WHEN NOT contains(follower_count, 'User Info Error') THEN follower_count END AS follower_text,
  CASE WHEN NOT contains(poster_name, 'User Info Error') THEN poster_name END AS poster_name,
  CASE WHEN NOT contains(tag_list, 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e') THEN tag_list END AS tag_list,
  is_image_or_video,
  CASE WHEN NOT contains(image_src, 'Image src error.') THEN image_src END AS image_src,
  downloaded, save_location, category, arrival_time, sequence_number
FROM ({DECODED_PIN_SQL})
"""

# Cleaned post records of the stream, before deduplication.
STREAM_PIN_FIELDS_SQL = f"""
SELECT ind, unique_id, title, description,
  {SATURATED_INT_SQL.format(d="(" + FOLLOWER_COUNT_SQL.format(c="follower_text") + ")")} AS follower_count,
  poster_name, tag_list, is_image_or_video, image_src, downloaded,
  regexp_extract(save_location, '/[^\\r\\n]*') AS save_location, category, arrival_time, sequence_number
FROM ({_NULLED_PIN})
"""

CLEAN_PIN_STREAM_SQL = f"""
SELECT ind, unique_id, title, description, follower_count, poster_name, tag_list, is_image_or_video,
       image_src, save_location, category
FROM (SELECT DISTINCT ind, unique_id, title, description, follower_count, poster_name, tag_list,
                      is_image_or_video, image_src, downloaded, save_location, category
      FROM ({STREAM_PIN_FIELDS_SQL}))
"""

CLEAN_GEO_STREAM_SQL = f"""
SELECT DISTINCT ind, country, [latitude, longitude] AS coordinates,
  {LENIENT_TIME_SQL.format(c='"timestamp"')} AS "timestamp"
FROM ({DECODED_GEO_SQL})
"""

_ACCEPTED_USERS = f"""
SELECT ind, first_name || ' ' || last_name AS user_name, age,
       {LENIENT_TIME_SQL.format(c="date_joined")} AS date_joined, sequence_number
FROM ({DECODED_USER_SQL})
WHERE ind IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND age IS NOT NULL
  AND ({LENIENT_TIME_SQL.format(c="date_joined")}) IS NOT NULL
"""

CLEAN_USER_STREAM_SQL = f"SELECT ind, user_name, age, date_joined FROM ({_ACCEPTED_USERS})"

RUN_ALL_STREAMS_SQL = f"""
SELECT 'clean_pin_stream' AS stream_job, count(*) AS table_rows FROM ({CLEAN_PIN_STREAM_SQL})
UNION ALL SELECT 'clean_geo_stream', count(*) FROM ({CLEAN_GEO_STREAM_SQL})
UNION ALL SELECT 'clean_user_stream', count(*) FROM ({CLEAN_USER_STREAM_SQL})
"""

ARCHIVE_STREAM_TO_TOPICS_SQL = """
SELECT split_part(stream_name, '-', -1) AS topic,
       CAST(regexp_extract(shard_id, '([0-9]+)$', 1) AS INTEGER) AS "partition",
       translate(decode(data), chr(10) || chr(13), chr(9) || chr(9)) AS value
FROM stream_records
"""

QUARANTINE_MALFORMED_STREAM_RECORDS_SQL = """
SELECT sequence_number, stream_name, CAST(arrival_time AS TIMESTAMP) AS arrival_time, decode(data) AS payload
FROM stream_records
WHERE NOT coalesce(CASE WHEN json_valid(decode(data)) THEN json_type(decode(data)) = 'OBJECT' END, false)
"""

REJECTED_USER_STREAM_RECORDS_SQL = f"""
SELECT sequence_number, reason FROM (
  SELECT sequence_number,
    CASE WHEN malformed THEN 'malformed' WHEN ind IS NULL THEN 'null_ind'
         WHEN first_name IS NULL THEN 'null_first_name' WHEN last_name IS NULL THEN 'null_last_name'
         WHEN age IS NULL THEN 'null_age'
         WHEN ({LENIENT_TIME_SQL.format(c="date_joined")}) IS NULL THEN 'null_date_joined' END AS reason
  FROM ({DECODED_USER_SQL})
) WHERE reason IS NOT NULL
"""

UPSERT_LATEST_USER_BY_IND_SQL = f"""
SELECT ind, user_name, age, date_joined, sequence_number FROM (
  SELECT *, row_number() OVER (PARTITION BY ind ORDER BY sequence_number DESC) AS rn FROM ({_ACCEPTED_USERS})
) WHERE rn = 1
"""
