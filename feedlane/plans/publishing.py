"""Sets of tables that are replaced as a whole.

A run writes its tables to a folder of its own, a release, and names it in a
small table of published releases once all of them are complete.  Readers take
the last one named.  So a run that fails leaves the earlier tables in place,
and a reader never sees tables of two runs or half a table.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_release(out: str) -> str:
    """A new folder under ``out``; later ones come later in order of their names."""
    return f"{out}/releases/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, out: str, release: str) -> None:
    """Make ``release`` the tables that readers of ``out`` see."""
    spark.createDataFrame([(release.rpartition("/")[2],)], "release string").coalesce(1).write.mode("append").parquet(f"{out}/published")


def published_release(spark: SparkSession, out: str) -> str | None:
    """The folder that was published last under ``out``, or None."""
    try:
        name = spark.read.schema("release string").parquet(f"{out}/published").agg(F.max("release")).first()[0]
    except AnalysisException:
        return None
    return name and f"{out}/releases/{name}"


def published_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A table of the release that was published last."""
    release = published_release(spark, out)
    if release is None:
        raise FileNotFoundError(f"nothing is published under {out}")
    return spark.read.parquet(f"{release}/{name}")
