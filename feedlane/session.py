"""Session settings the jobs rely on, and where durable job output lives."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from feedlane import __version__

# Feed times carry no zone; every job reads and reports them as UTC.
SESSION_TIME_ZONE = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Make the session read and render zone-less feed times as UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != SESSION_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)


def builder(master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """A session builder with the settings the jobs are tuned for.

    The master and the number of shuffle partitions are left to the cluster
    unless given.

    Adaptive execution re-plans joins and coalesces or splits shuffle
    partitions at run time (skewed join keys are split), which matters
    because one account or event key can hold a large share of all rows.
    Stream state lives in RocksDB, so exact deduplication state (every
    distinct record seen) is kept on local disk rather than executor memory.
    """
    builder = SparkSession.builder
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder.config("spark.sql.session.timeZone", SESSION_TIME_ZONE)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    This is the cluster's ``spark.checkpoint.dir``.  A local session without
    the setting uses its warehouse folder; a cluster must name a folder, since
    one beside the driver is not seen by the executors.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared state folder and read it back.

    What reads the result repeats none of the work before it, also after
    executors were lost.
    """
    path = f"{state_root(df.sparkSession)}/feedlane/steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs.

    Re-running a job over the same inputs finds its earlier checkpoint and
    tables there, so streaming jobs resume instead of starting over.  The
    library version is part of the name: a new version, whose query plans
    may differ, starts fresh rather than resuming an older plan's checkpoint.
    """
    tag = hashlib.sha1("\n".join((__version__, *inputs)).encode()).hexdigest()[:12]
    return f"{state_root(spark)}/feedlane/{job}/{tag}"
