"""Tables that operators store between steps, in the folder all executors share."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from feedlane.session import state_root

#: Spark's setting to remove a query's shuffle files when it ends, not when the driver next collects garbage.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders of the tables that ``stored`` made in this process.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared state folder and read it back.

    This cuts the lineage: whatever reads the result repeats none of the work
    before it, also after executors were lost, and sees the same rows every
    time even if ``df`` itself depends on the order in which rows arrive.  So
    the shuffle files behind ``df`` are removed at once.
    """
    spark = df.sparkSession
    path = f"{state_root(spark)}/feedlane/llm/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Remove the files of a table that ``stored`` returned, once nothing will read it again."""
    spark = table.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
