"""The topic archive: JSON-lines files under <root>/topics/<topic>/partition=<p>/."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def topic_path(root: str, topic: str) -> str:
    return f"{root.rstrip('/')}/topics/{topic}"


def read_topic(spark: SparkSession, root: str, topic: str, schema: StructType, partitions: list[int] | None = None) -> DataFrame:
    """Every partition folder of one topic, read with a declared schema.

    The folder is read as a whole (not ``*.json``), so files of any name
    count, and ``partition`` comes from the folder names.  ``partitions``
    optionally restricts the read; the filter prunes folders.
    """
    df = spark.read.schema(schema).json(topic_path(root, topic))
    if partitions is not None:
        df = df.filter(df["partition"].isin(partitions))
    return df


def read_topic_lines(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """``value, partition``: the lines of one topic as text; none if nothing has been landed yet."""
    schema = "value string, partition int"
    try:
        lines = spark.read.schema(f"{schema}, batch_id long").option("lineSep", "\n").text(topic_path(root, topic))
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return lines.select("value", "partition")


def write_topic(df: DataFrame, root: str, topic: str) -> None:
    """Land rows as JSON lines per partition folder, NULL written as null."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").partitionBy("partition").json(
        topic_path(root, topic)
    )


def read_topics(spark: SparkSession, root: str, topic_schemas: dict[str, StructType]) -> dict[str, DataFrame]:
    """Several topics of one archive, keyed by topic name."""
    return {topic: read_topic(spark, root, topic, schema) for topic, schema in topic_schemas.items()}
