"""Building small stream-record files for the stream tests."""

from __future__ import annotations

import datetime
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime.datetime(2024, 5, 6, 0, 0, tzinfo=datetime.timezone.utc)

SCHEMA = pa.schema(
    [
        ("sequence_number", pa.int64()),
        ("stream_name", pa.string()),
        ("shard_id", pa.string()),
        ("partition_key", pa.string()),
        ("arrival_time", pa.timestamp("us", tz="UTC")),
        ("data", pa.binary()),
    ]
)


def record(seq: int, topic: str, payload, minutes: float, shard: int = 0, key: str = "pk-00") -> dict:
    """One stream record; ``payload`` is a dict (encoded as JSON) or raw text/bytes."""
    if isinstance(payload, dict):
        data = json.dumps(payload).encode()
    elif isinstance(payload, str):
        data = payload.encode()
    else:
        data = payload
    return {
        "sequence_number": seq,
        "stream_name": f"posts-stream-{topic}",
        "shard_id": f"shardId-{shard:012d}",
        "partition_key": key,
        "arrival_time": START + datetime.timedelta(minutes=minutes),
        "data": data,
    }


def land(folder: str, name: str, records: list[dict]) -> str:
    """Write records as one Parquet file ``stream_records-<name>.parquet``."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"stream_records-{name}.parquet")
    pq.write_table(pa.Table.from_pylist(records, schema=SCHEMA), path)
    return path


def pin(index, unique_id="u1", **fields) -> dict:
    """A made-up post payload for the tests."""
    payload = {
        "index": index,
        "unique_id": unique_id,
        "title": "Warm bread",
        "description": "a loaf",
        "poster_name": "Baker",
        "follower_count": "12k",
        "tag_list": "bread,oven",
        "is_image_or_video": "image",
        "image_src": "https://img.invalid/1.jpg",
        "downloaded": 1,
        "save_location": "Local save in /data/cooking",
        "category": "cooking",
    }
    payload.update(fields)
    return payload


def geo(ind, **fields) -> dict:
    """A made-up location payload for the tests."""
    payload = {"ind": ind, "timestamp": "2020-01-02 03:04:05", "latitude": 10.5, "longitude": -20.25, "country": "Peru"}
    payload.update(fields)
    return payload


def user(ind, **fields) -> dict:
    """A made-up user payload for the tests."""
    payload = {"ind": ind, "first_name": "Ana", "last_name": "Lo", "age": 30, "date_joined": "2019-05-06 07:08:09"}
    payload.update(fields)
    return payload
