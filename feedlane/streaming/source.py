"""Stream sources: the raw records of the posting streams.

Locally the streams are landed as Parquet files; a file stream over the
folder picks up new files as they arrive.  On a cluster the same records come
from a message service's connector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane import schemas

#: Options with which a connector's first run starts at the earliest record that the service still has.
EARLIEST = {"kafka": {"startingOffsets": "earliest"}, "kinesis": {"initialPosition": "earliest"}}

#: What gives the columns of a stream record, for connectors that name them differently.
RECORD_COLUMNS = {
    "kafka": {
        "sequence_number": "offset",
        "stream_name": "topic",
        "shard_id": "concat('shardId-', partition)",
        "partition_key": "cast(key as string)",
        "arrival_time": "timestamp",
        "data": "value",
    },
    "kinesis": {
        "sequence_number": "sequenceNumber",
        "stream_name": "stream",
        "shard_id": "shardId",
        "partition_key": "partitionKey",
        "arrival_time": "approximateArrivalTimestamp",
    },
}


def read_records(
    spark: SparkSession,
    folder: str,
    file_pattern: str = "stream_records*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of stream records landed as Parquet in ``folder``.

    Every file named like ``file_pattern`` is read once; files landed later
    are picked up by the next micro-batch or run.
    """
    reader = spark.readStream.schema(schemas.STREAM_RECORDS).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_connector(spark: SparkSession, fmt: str, options: dict[str, str], columns: dict[str, str] | None = None) -> DataFrame:
    """A streaming DataFrame of stream records from any streaming source.

    A first run starts at the earliest record, unless ``options`` say
    otherwise; later runs resume from the checkpoint of the writing query.
    ``columns`` gives an expression for each record column that the source
    names differently, and defaults to ``RECORD_COLUMNS``.  A sequence number
    that isn't a 64-bit integer is NULL.
    """
    stream = spark.readStream.format(fmt).options(**EARLIEST.get(fmt, {}) | options).load()
    columns = RECORD_COLUMNS.get(fmt, {}) if columns is None else columns
    return stream.select(*(F.expr(columns.get(f.name, f.name)).try_cast(f.dataType).alias(f.name) for f in schemas.STREAM_RECORDS.fields))
