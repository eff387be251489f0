"""The credentials export: header CSV text, every column a string."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_csv(spark: SparkSession, path: str, header: bool = True, sep: str = ",") -> DataFrame:
    """Delimited text with a header row; all columns are read as strings."""
    return spark.read.option("header", str(header).lower()).option("sep", sep).option("inferSchema", "false").csv(path)


def lookup_key(keys: DataFrame, account: str) -> DataFrame:
    """The key pair of ``account``: exact name match, smallest key id first.

    An account can hold several keys, so the choice is ordered; no row when
    the account is missing.
    """
    return (
        keys.filter(F.col("user_name") == F.lit(account))
        .orderBy(F.col("access_key_id").asc())
        .limit(1)
        .select("access_key_id", "secret_access_key")
    )
