"""What the streams really carry, and what is rising in them.

Both jobs cover the whole stream: no record is too late to count.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.functions.text import tags_of
from feedlane.operators import top_per_group
from feedlane.plans.cleaning import PIN_DEDUPE_COLUMNS
from feedlane.session import job_folder
from feedlane.streaming.decode import is_json_object, payload_text
from feedlane.streaming.jobs import STREAM_PIN_FIELDS_SQL, arriving_posts_query, landed_records, run_latest_job
from feedlane.streaming.sinks import read_table, write_each_batch

_FIELD_KEYS = ["stream_name", "field", "json_type"]


def _json_type(value) -> str:
    if isinstance(value, bool):
        return "boolean"
    return {str: "string", float: "number", tuple: "object", list: "array"}.get(type(value), "null")


def fields_of(text: str) -> set[tuple[str, str]]:
    """The top-level keys of a JSON object, each with the types of its values; repeated keys all count."""
    # objects become tuples of pairs, so that no key is lost and none is taken for an array
    pairs = json.loads(text, strict=False, object_pairs_hook=tuple, parse_int=lambda _: 0.0, parse_float=lambda _: 0.0)
    return {(key.encode("utf-8", "replace").decode(), _json_type(value)) for key, value in pairs}


def payload_fields(records: DataFrame) -> DataFrame:
    """``stream_name, arrival_time, field, json_type`` of every record that is one JSON object."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(fields_of(text)) for text in batch["text"].to_pylist()]
            rows = pa.array([row for row, fields in enumerate(found) for _ in fields], pa.int32())
            names, types = ([f[k] for fields in found for f in fields] for k in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [batch["stream_name"].take(rows), batch["arrival_time"].take(rows), pa.array(names, pa.string()), pa.array(types, pa.string())],
                ["stream_name", "arrival_time", "field", "json_type"],
            )

    text = payload_text(F.col("data"))
    objects = records.filter(is_json_object(text)).select("stream_name", "arrival_time", text.alias("text"))
    return objects.mapInArrow(run, "stream_name string, arrival_time timestamp, field string, json_type string")


def stream_payload_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every field and JSON type in the streams' payloads, with its records and when it first arrived.

    Each micro-batch adds its own counts, in a folder that a retry overwrites.
    """
    folder = job_folder(spark, "stream_payload_fields", root)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*_FIELD_KEYS).agg(F.count("*").alias("records"), F.min("arrival_time").alias("first_arrival"))
        counts.write.mode("overwrite").parquet(f"{folder}/table/batch_id={batch_id}")

    fields = payload_fields(landed_records(spark, root))
    write_each_batch(fields, f"{folder}/table", f"{folder}/checkpoint", write_batch)
    schema = fields.select(*_FIELD_KEYS).schema.add("records", "long").add("first_arrival", "timestamp")
    return read_table(spark, f"{folder}/table", schema).groupBy(*_FIELD_KEYS).agg(F.sum("records").alias("records"), F.min("first_arrival").alias("first_arrival"))


def first_arrivals_query(records: DataFrame) -> DataFrame:
    """``record, tag_list, day``: each distinct clean post with the day on which it first arrived.

    A copy that turns out to be earlier brings the record again, with that day.
    """
    record = F.sha2(F.to_json(F.struct(*PIN_DEDUPE_COLUMNS)), 256).alias("record")
    return arriving_posts_query(records).groupBy(record).agg(F.first("tag_list").alias("tag_list"), F.min(F.to_date("arrival_time")).alias("day"))


def trending_tags(first_arrivals: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` tags that gained most posts over the day before; the first day has none before it."""
    start = first_arrivals.agg(F.min("day").alias("start"))
    tagged = first_arrivals.select("day", F.explode(tags_of(F.col("tag_list"))).alias("tag"))
    counts = tagged.groupBy("day", "tag").agg(F.count("*").alias("posts"))
    # a day's count also stands on the next day, as the one before it
    both = counts.select("day", "tag", "posts", F.lit(0).cast("long").alias("previous_posts")).unionByName(
        counts.select(F.date_add("day", 1).alias("day"), "tag", F.lit(0).cast("long").alias("posts"), F.col("posts").alias("previous_posts"))
    )
    days = both.groupBy("day", "tag").agg(F.sum("posts").alias("posts"), F.sum("previous_posts").alias("previous_posts"))
    rising = days.filter("posts > previous_posts").join(F.broadcast(start), F.col("day") > F.col("start"))
    ranked = top_per_group(rising, ["day"], [F.desc(F.col("posts") - F.col("previous_posts")), F.col("tag").asc()], k, "rank")
    return ranked.select(F.col("day").alias("arrival_day"), F.col("rank").cast("int"), "tag", "posts", "previous_posts")


def stream_trending_tags(spark: SparkSession, root: str) -> DataFrame:
    """The ten tags that gained most posts over the day before, for each day of the post stream."""
    arrivals = run_latest_job(spark, "stream_trending_tags", root, first_arrivals_query(landed_records(spark, root)), ["record"])
    return trending_tags(arrivals)


STREAM_PAYLOAD_FIELDS_SQL = """
WITH o AS (
  SELECT stream_name, CAST(arrival_time AS TIMESTAMP) AS arrival_time, decode(data) AS obj FROM stream_records
  WHERE json_valid(decode(data)) AND json_type(decode(data)) = 'OBJECT'
), f AS (SELECT *, unnest(json_keys(obj)) AS field FROM o),
t AS (SELECT *, json_type(obj, '$."' || field || '"') AS kind FROM f)
SELECT stream_name, field,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END AS json_type,
       count(*) AS records, min(arrival_time) AS first_arrival
FROM t GROUP BY ALL
"""

STREAM_TRENDING_TAGS_SQL = rf"""
WITH r AS (
  SELECT min(CAST(arrival_time AS DATE)) AS day, tag_list FROM ({STREAM_PIN_FIELDS_SQL})
  GROUP BY ind, unique_id, title, description, follower_count, poster_name, tag_list, is_image_or_video, image_src, downloaded, save_location, category
), t AS (
  SELECT day, unnest(list_distinct(list_transform(string_split(tag_list, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')))) AS tag FROM r
), c AS (SELECT day, tag, count(*) AS posts FROM t WHERE tag <> '' GROUP BY ALL),
g AS (
  SELECT c.day, c.tag, c.posts, coalesce(p.posts, 0) AS previous_posts FROM c LEFT JOIN c p ON p.tag = c.tag AND p.day = c.day - 1
  WHERE c.day > (SELECT min(day) FROM r)
)
SELECT day AS arrival_day, CAST(place AS INTEGER) AS rank, tag, posts, previous_posts FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY posts - previous_posts DESC, tag) AS place FROM g WHERE posts > previous_posts
) WHERE place <= 10
"""
