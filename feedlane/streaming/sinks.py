"""Durable stream sinks with checkpoints.

``append_to_table`` appends a stream to a Parquet table through the file
sink, whose commit log makes each micro-batch land exactly once; a restart
with the same checkpoint resumes after the last committed batch.  Starting a
*new* checkpoint against a table that already holds rows is refused: the file
sink would skip batch ids it has already seen and silently lose new rows.

``maintain_latest`` keeps an aggregate or upsert table current.  Each
micro-batch's changed rows are written to their own folder
(``batch_id=<n>``), overwriting it when a failed batch is retried, so a retry
never duplicates rows.  ``read_latest`` resolves the table to the newest
version of each key (merge on read), one partial aggregation with no sort.
After a number of micro-batches a new era of the table begins with the newest
row of every key, so a read lists and scans one era however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.errors import AnalysisException


def readable(reader) -> bool:
    """True when ``reader()`` succeeds, False when the path is missing or empty."""
    try:
        return reader() is not None
    except AnalysisException:
        return False


def checkpoint_started(spark: SparkSession, checkpoint: str) -> bool:
    """True when a streaming query has already written this checkpoint."""
    return readable(lambda: spark.read.text(f"{checkpoint}/metadata").head())


def table_has_rows(spark: SparkSession, table: str, fmt: str = "parquet") -> bool:
    """True when the table's folder, or a folder below it, holds at least one row in format ``fmt``."""
    return readable(lambda: spark.read.format(fmt).option("recursiveFileLookup", "true").load(table).head())


def refuse_new_checkpoint_on_full_table(spark: SparkSession, table: str, checkpoint: str, fmt: str = "parquet") -> None:
    """Raise when a new checkpoint would write to a table that holds rows."""
    if not checkpoint_started(spark, checkpoint) and table_has_rows(spark, table, fmt):
        raise RuntimeError(
            f"refusing to start a new checkpoint {checkpoint} against the non-empty table {table}; "
            "resume with its original checkpoint or write to a new table"
        )


def _trigger(writer, once: bool, interval: str | None):
    if once:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def append_to_table(
    df: DataFrame,
    table: str,
    checkpoint: str,
    once: bool = True,
    interval: str | None = None,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    wait: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Append a stream to the table in folder ``table``, in storage format ``fmt``.

    With a ``name`` the table is also known to the session's catalog by it,
    and is added there if it isn't yet.  ``once`` processes the records
    available now and stops (waiting for it unless ``wait`` is False);
    otherwise the query keeps running on the default or ``interval`` trigger.
    """
    spark = df.sparkSession
    refuse_new_checkpoint_on_full_table(spark, table, checkpoint, fmt)
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = _trigger(writer, once, interval)
    query = writer.option("path", table).toTable(name) if name else writer.start(table)
    if once and wait:
        query.awaitTermination()
    return query


def maintain_latest(
    df: DataFrame,
    table: str,
    checkpoint: str,
    output_mode: str = "update",
    once: bool = True,
    interval: str | None = None,
    keys: Sequence[str] = (),
    compact_after: int = 64,
) -> StreamingQuery:
    """Write each micro-batch's changed rows as a new version of their keys.

    With ``keys``, the table is compacted after every ``compact_after``
    micro-batches; without, all versions stay in one era.
    """
    spark = df.sparkSession
    refuse_new_checkpoint_on_full_table(spark, table, checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        era, place = divmod(batch_id, compact_after) if keys else (0, batch_id)
        if era and not place:
            newest = _newest_rows(batch.sparkSession.read.parquet(f"{table}/era={era - 1}"), keys)
            newest.write.mode("overwrite").parquet(f"{table}/era={era}/batch_id=-1")
        batch.write.mode("overwrite").parquet(f"{table}/era={era}/batch_id={batch_id}")

    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    query = _trigger(writer, once, interval).start()
    if once:
        query.awaitTermination()
    return query


def dedupe_stream(stream: DataFrame, keys: Sequence[str] | None = None, time: str = "arrival_time") -> DataFrame:
    """Emit each distinct row (or key) of a stream once, across micro-batches and restarts.

    See ``append_within_horizon`` for deduplication with bounded state.
    """
    return stream.dropDuplicates(list(keys) if keys else [c for c in stream.columns if c != time])


def write_each_batch(
    stream: DataFrame, table: str, checkpoint: str, write, once: bool = True, interval: str | None = None, fmt: str = "parquet"
) -> StreamingQuery:
    """Run ``write(batch, batch_id)`` for every micro-batch of a table of batch folders."""
    refuse_new_checkpoint_on_full_table(stream.sparkSession, table, checkpoint, fmt)
    query = _trigger(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), once, interval).start()
    if once:
        query.awaitTermination()
    return query


def maintain_counts(stream: DataFrame, table: str, checkpoint: str, once: bool = True, interval: str | None = None) -> StreamingQuery:
    """Count the stream's equal rows.

    Each micro-batch adds its own counts, in a folder that a retry overwrites;
    ``read_counts`` sums them.  No record is ever too late to be counted, and
    nothing is kept between micro-batches.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*batch.columns).agg(F.count(F.lit(1)).alias("records"))
        counts.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return write_each_batch(stream, table, checkpoint, write_batch, once, interval)


def read_counts(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Total ``records`` of each distinct row, from a table kept by ``maintain_counts``."""
    counts = read_table(spark, table, StructType([*schema.fields, StructField("records", LongType())]))
    return counts.groupBy(*schema.names).agg(F.sum("records").alias("records"))


def append_within_horizon(
    stream: DataFrame,
    keys: Sequence[str],
    table: str,
    checkpoint: str,
    minutes: int = 10,
    time: str = "arrival_time",
    once: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Append rows unless an equal one (in ``keys``) with a ``time`` at most ``minutes`` away was appended.

    The appended rows are the state: a micro-batch compares its rows with
    those of earlier ones from the hours around them, and no others are read.
    A row never seen before is appended however late it comes.
    """
    digest = F.sha2(F.to_json(F.struct(*keys)), 256)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        values = [c for c in batch.columns if c != time]
        new = batch.groupBy(digest.alias("_digest")).agg(F.min_by(F.struct(*values, time), time).alias("_row"))
        new = new.select("_digest", "_row.*").withColumn("_hour", F.date_trunc("hour", time).cast("long"))
        low, high = new.agg(F.min("_hour"), F.max("_hour")).first()
        if low is not None and table_has_rows(spark, table):
            around = -(-minutes // 60) * 3600
            earlier = spark.read.parquet(table).filter(F.col("_hour").between(low - around, high + around) & (F.col("batch_id") < batch_id))
            earlier = earlier.select("_digest", F.col(time).alias("_seen"))
            apart = F.abs(F.unix_micros(time) - F.unix_micros("_seen"))
            new = new.join(earlier, (new["_digest"] == earlier["_digest"]) & (apart <= minutes * 60_000_000), "left_anti")
        new.write.mode("overwrite").partitionBy("_hour").parquet(f"{table}/batch_id={batch_id}")

    return write_each_batch(stream, table, checkpoint, write_batch, once, interval)


def read_table(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """A sink table read with the stream's schema; empty if nothing was written yet."""
    if not readable(lambda: spark.read.schema(schema).parquet(table).schema):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table)


def _newest_rows(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in versions.columns if c not in keys and c != "batch_id"]
    latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def _newest_era(spark: SparkSession, table: str) -> int:
    """The last era that holds a micro-batch of its own, and so is complete; -1 if none does."""
    begun = lambda era: readable(lambda: spark.read.parquet(f"{table}/era={era}/batch_id=[0-9]*").schema)
    low, high = -1, 0
    while begun(high):
        low, high = high, 2 * high + 1
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if begun(middle) else (low, middle)
    return low


def read_latest(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key in a table kept by ``maintain_latest``."""
    era = _newest_era(spark, table)
    if era < 0:
        raise FileNotFoundError(f"no versions written to {table} yet")
    return _newest_rows(spark.read.parquet(f"{table}/era={era}"), keys)


def _current_buckets(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The newest version of each bucket in a table kept by ``merge_latest``; None if there is none."""
    if not readable(lambda: spark.read.parquet(table).schema):
        return None
    rows = spark.read.parquet(table)
    if before is not None:
        rows = rows.filter(F.col("batch_id") < before)
    versions: dict[int, list[int]] = {}
    for bucket, version in rows.groupBy("_bucket").agg(F.max("batch_id")).collect():  # one row for each bucket
        versions.setdefault(version, []).append(bucket)
    current = F.lit(False)
    for version, buckets in versions.items():
        current = current | ((F.col("batch_id") == version) & F.col("_bucket").isin(buckets))
    return rows.filter(current).drop("batch_id")


def merge_latest(
    df: DataFrame, table: str, checkpoint: str, keys: Sequence[str], order: str, buckets: int = 64, once: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Merge a stream into a table that holds one row per key, the one with the largest ``order``.

    The table is cut into ``buckets`` by key.  A micro-batch writes a new
    version of each bucket that it has rows for, in a folder that a retry
    overwrites; read the table with ``read_merged``.
    """
    values = [c for c in df.columns if c not in keys]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))
        touched = [r[0] for r in new.select("_bucket").distinct().collect()]
        old = _current_buckets(batch.sparkSession, table, batch_id)
        if old is not None:
            new = new.unionByName(old.filter(F.col("_bucket").isin(touched)))
        merged = new.groupBy("_bucket", *keys).agg(F.max_by(F.struct(*values), order).alias("row"))
        merged.select("_bucket", *keys, "row.*").write.mode("overwrite").partitionBy("_bucket").parquet(f"{table}/batch_id={batch_id}")

    return write_each_batch(df, table, checkpoint, write_batch, once, interval)


def read_merged(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The rows of a table kept by ``merge_latest``, one per key."""
    rows = _current_buckets(spark, table)
    return spark.createDataFrame([], schema) if rows is None else rows.select(*schema.names)
