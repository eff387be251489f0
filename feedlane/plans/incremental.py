"""Keeping the country category report current as archive increments land.

State, all in the job folder:

* ``pin/inc=<n>``, ``geo/inc=<n>`` -- clean records with a key first seen in
  increment n (whole-record deduplicated against all earlier increments); of
  a post, its key, its category and a digest of the whole record;
* ``counts/inc=<n>`` -- joined rows with a category per (country, category)
  after increment n, a small table;
* ``report`` -- the top category per country, overwritten after each
  increment;
* ``done/inc=<n>`` -- the archive files and partitions of increment n;
* ``landed`` -- of the latest run, the files and partitions not yet processed
  and what the report needs of their rows, by partition;
* ``touched`` -- of the latest increment, its keys and the earlier records
  with these keys.

An increment is the rows of one archive partition in files not yet processed.
It is processed once: it counts as done when its ``done`` folder exists, which
is written last, after the report.  A retried increment rewrites its own
folders and compares only with increments before it, so a crash midway repeats
nothing.  A file may hold rows of every partition, so a run reads the archive's
rows once for all its increments.  The join grows by new x all plus old x new, never old x old:
with P, G the earlier records and dP, dG the new ones,
(P + dP)(G + dG) - PG = dP (G + dG) + P dG.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.operators import top_per_group
from feedlane.plans.cleaning import BATCH, PIN_DEDUPE_COLUMNS, clean_geo, pin_fields, record_digest, store
from feedlane.plans.reports import posts_geo_weights
from feedlane.session import job_folder, use_utc
from feedlane.sources import read_feed
from feedlane.streaming.sinks import readable


def _exists(spark: SparkSession, path: str) -> bool:
    return readable(lambda: spark.read.parquet(path).schema)


def _before(spark: SparkSession, path: str, inc: int) -> DataFrame | None:
    """Rows of all increments before ``inc``, or None when there are none."""
    if not _exists(spark, path):
        return None
    return spark.read.parquet(path).filter(F.col("inc") < inc).drop("inc")


def _counts(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Joined rows with a category per (country, category); NULL categories count 0."""
    joined = posts_geo_weights(pin, geo, ["category"], ["country"])
    counted = F.when(F.col("category").isNotNull(), F.col("weight")).otherwise(F.lit(0))
    return joined.groupBy("country", "category").agg(F.sum(counted).cast("bigint").alias("category_count"))


def _keys(df: DataFrame) -> DataFrame:
    return df.select("ind").distinct()


def post_digests(pin_rows: DataFrame) -> DataFrame:
    """Of each raw post row with a key: its partition, key, category and a digest of the whole cleaned record."""
    posts = pin_fields(pin_rows, BATCH, keep=("partition",)).filter(F.col("ind").isNotNull())
    return posts.select("partition", "ind", "category", record_digest(posts, PIN_DEDUPE_COLUMNS).alias("digest"))


def apply_increment(spark: SparkSession, folder: str, inc: int, posts: DataFrame, geo_rows: DataFrame) -> None:
    """Fold one increment, ``post_digests`` and raw location rows, into the state.

    Earlier state is read once, for the event keys of the increment: what it
    holds of them is stored, and both the deduplication and the delta joins use
    that.  The keys are stored first, so that Spark knows their size and, if
    they are few, shuffles no history.  Records without a key never join and
    are not kept.  Posts are told apart by their digests, so that their texts
    are neither shuffled nor stored.
    """
    old_pin = _before(spark, f"{folder}/pin", inc)
    old_geo = _before(spark, f"{folder}/geo", inc)
    new_pin = posts.select("ind", "category", "digest").distinct()
    new_geo = clean_geo(geo_rows, BATCH).filter(F.col("ind").isNotNull())
    if old_pin is not None or old_geo is not None:
        keys = store(_keys(new_pin).union(_keys(new_geo)).distinct(), f"{folder}/touched/keys")
    if old_pin is not None:
        old_pin = store(old_pin.join(keys, "ind", "left_semi"), f"{folder}/touched/pin")
        new_pin = new_pin.join(old_pin.select("ind", "digest"), ["ind", "digest"], "left_anti")
    if old_geo is not None:
        old_geo = store(old_geo.join(keys, "ind", "left_semi"), f"{folder}/touched/geo")
        new_geo = new_geo.subtract(old_geo)
    new_pin = store(new_pin, f"{folder}/pin/inc={inc}")
    new_geo = store(new_geo, f"{folder}/geo/inc={inc}")
    delta = _counts(new_pin, new_geo if old_geo is None else old_geo.unionByName(new_geo))
    if old_pin is not None:
        delta = delta.unionByName(_counts(old_pin, new_geo))
    done = sorted(i for i in processed_increments(spark, folder) if i < inc)
    if done:
        previous = spark.read.parquet(f"{folder}/counts/inc={done[-1]}")
        delta = delta.unionByName(previous.select("country", "category", "category_count"))
    counts = delta.groupBy("country", "category").agg(F.sum("category_count").cast("bigint").alias("category_count"))
    counts = store(counts, f"{folder}/counts/inc={inc}")
    order = [F.col("category_count").desc(), F.col("category").asc_nulls_last()]
    store(top_per_group(counts, ["country"], order), f"{folder}/report")


def processed_increments(spark: SparkSession, folder: str) -> set[int]:
    """Numbers of the increments that are done."""
    path = f"{folder}/done"
    if not _exists(spark, path):
        return set()
    return {r[0] for r in spark.read.parquet(path).select("inc").distinct().collect()}


# What tells a landed file: a file written anew under its old name is a new one.
FILE = ["file", "modified", "partition"]


def _with_file(feed: DataFrame) -> DataFrame:
    return feed.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("modified"))


def _store_by_partition(df: DataFrame, path: str) -> DataFrame:
    """Like ``store``, with a folder for each archive partition, so that one is read without the others."""
    df.write.mode("overwrite").partitionBy("partition").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


REPORT_SCHEMA = "country STRING, category STRING, category_count BIGINT"


def incremental_category_report(spark: SparkSession, root: str) -> DataFrame:
    """Process the archive files not yet processed, partition by partition in increasing order.

    Only partition and increment numbers reach the driver; each increment is
    processed by Spark jobs over its own rows and the stored state.
    """
    use_utc(spark)
    folder = job_folder(spark, "incremental_category_report", root)
    pin, geo = _with_file(read_feed(spark, root, "pin")), _with_file(read_feed(spark, root, "geo"))
    landed = pin.select(*FILE).union(geo.select(*FILE)).distinct()
    done = processed_increments(spark, folder)
    if done:
        landed = landed.subtract(spark.read.parquet(f"{folder}/done").select(*FILE))
    # Stored first, so that what is processed and what is marked as done are the same.
    landed = store(landed, f"{folder}/landed/files")
    partitions = sorted(r[0] for r in landed.select("partition").distinct().collect())
    if partitions:
        pin, geo = (feed.join(landed, FILE, "left_semi").drop("file", "modified") for feed in (pin, geo))
        posts = _store_by_partition(post_digests(pin), f"{folder}/landed/pin")
        places = _store_by_partition(geo, f"{folder}/landed/geo")
    for inc, partition in enumerate(partitions, max(done, default=-1) + 1):
        own = F.col("partition") == partition
        apply_increment(spark, folder, inc, posts.filter(own), places.filter(own))
        store(landed.filter(own), f"{folder}/done/inc={inc}")
    report = f"{folder}/report"
    if not _exists(spark, report):
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.parquet(report).select("country", "category", "category_count")
