"""The scheduled refresh: rebuild the clean tables and the eight reports.

Each run cleans the three feeds, stores the clean tables (cutting the lineage,
so the reports scan Parquet instead of cleaning again), computes every report
from them, and publishes all tables at once.  A run that fails leaves the
tables of the last one in place, and running it twice over the same feeds
gives the same tables.

The feeds come as Parquet copies or from a topic archive of JSON lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlane import schemas
from feedlane.plans import reports
from feedlane.plans.cleaning import CLEANERS, store
from feedlane.plans.publishing import new_release, publish, published_table
from feedlane.session import job_folder, use_utc
from feedlane.sources import read_feed
from feedlane.sources.topics import read_topic_lines
from feedlane.streaming.decode import archived_feed_sql, typed_fields
from feedlane.streaming.jobs import land_topics, landed_records

TWO_WAY = ("top_category_by_country", "top_category_by_year")
THREE_WAY = (
    "top_user_by_country",
    "top_category_by_age_group",
    "median_followers_by_age_group",
    "users_joined_by_year",
    "median_followers_by_join_year",
    "median_followers_by_age_and_year",
)


def refresh_tables(spark: SparkSession, feeds: dict[str, DataFrame], out: str) -> list[str]:
    """Rebuild clean tables and reports from raw ``feeds`` and publish them under ``out``; returns their names.

    ``feeds`` holds the raw rows of 'pin', 'geo' and 'user'.  Read a table back
    with ``published_table(spark, out, name)``.
    """
    use_utc(spark)
    release = new_release(out)
    clean = {topic: store(CLEANERS[topic](feed), f"{release}/clean/{topic}") for topic, feed in feeds.items()}
    for name in TWO_WAY:
        store(getattr(reports, name)(clean["pin"], clean["geo"]), f"{release}/reports/{name}")
    for name in THREE_WAY:
        store(getattr(reports, name)(clean["pin"], clean["user"], clean["geo"]), f"{release}/reports/{name}")
    publish(spark, out, release)
    return [*(f"clean/{topic}" for topic in feeds), *(f"reports/{name}" for name in TWO_WAY + THREE_WAY)]


def refresh_reports(spark: SparkSession, root: str) -> DataFrame:
    """Run the refresh into the job folder; one row per stored table with its rows."""
    out = job_folder(spark, "refresh_reports", root)
    names = refresh_tables(spark, {topic: read_feed(spark, root, topic) for topic in schemas.FEEDS}, out)
    parts = [
        published_table(spark, out, name).select(F.lit(name.rpartition("/")[2]).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        for name in names
    ]
    found = parts[0]
    for p in parts[1:]:
        found = found.unionByName(p)
    return found


def read_archived_feed(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """One topic of an archive of JSON lines, every partition, with the feed's declared types.

    A value that isn't of its field's JSON type is NULL, and a line that isn't
    one JSON object gives a row of NULLs.
    """
    schema = schemas.FEEDS[topic]
    fields = StructType([f for f in schema.fields if f.name != "partition"])
    rows = typed_fields(read_topic_lines(spark, root, topic), F.col("value"), fields, keep=("partition",))
    return rows.select(*schema.names)


def report_lines(report: DataFrame, name: str) -> DataFrame:
    """A report in the common form ``report, group_1, group_2, winner, value``: its value column is its last."""
    *groups, value = report.columns
    winner = next((c for c in ("category", "user_name") if c in groups), None)
    groups = [F.col(c).cast("string") for c in groups if c != winner] + [F.lit(None).cast("string")]
    return report.select(
        F.lit(name).alias("report"),
        groups[0].alias("group_1"),
        groups[1].alias("group_2"),
        (F.col(winner) if winner else F.lit(None).cast("string")).alias("winner"),
        F.col(value).cast("double").alias("value"),
    )


def refresh_reports_from_archive(spark: SparkSession, root: str) -> DataFrame:
    """Land the message streams as a topic archive, and rebuild and publish all reports from it.

    Landing resumes where the last run stopped.  Returns all reports' rows.
    """
    folder = job_folder(spark, "refresh_reports_from_archive", root)
    land_topics(landed_records(spark, root), folder)
    refresh_tables(spark, {topic: read_archived_feed(spark, folder, topic) for topic in schemas.FEEDS}, folder)
    lines = [report_lines(published_table(spark, folder, f"reports/{name}"), name) for name in TWO_WAY + THREE_WAY]
    found = lines[0]
    for more in lines[1:]:
        found = found.unionByName(more)
    return found


def _line_sql(name: str, groups: str, winner: str, value: str) -> str:
    return f"SELECT '{name}' AS report, {groups}, {winner} AS winner, CAST({value} AS DOUBLE) AS value FROM ({getattr(reports, f'{name.upper()}_SQL')})"


# All reports over the feeds as the archive holds them, for the tests.
REFRESH_REPORTS_FROM_ARCHIVE_SQL = (
    f"WITH pin_feed AS ({archived_feed_sql('pin')}), geo_feed AS ({archived_feed_sql('geo')}), user_feed AS ({archived_feed_sql('user')})\n"
    + "\nUNION ALL ".join(
        [
            _line_sql("top_category_by_country", "country AS group_1, CAST(NULL AS VARCHAR) AS group_2", "category", "category_count"),
            _line_sql("top_category_by_year", "CAST(post_year AS VARCHAR), NULL", "category", "category_count"),
            _line_sql("top_user_by_country", "country, NULL", "user_name", "follower_count"),
            _line_sql("top_category_by_age_group", "age_group, NULL", "category", "category_count"),
            _line_sql("median_followers_by_age_group", "age_group, NULL", "NULL", "median_follower_count"),
            _line_sql("users_joined_by_year", "CAST(year_joined AS VARCHAR), NULL", "NULL", "number_users_joined"),
            _line_sql("median_followers_by_join_year", "CAST(year_joined AS VARCHAR), NULL", "NULL", "median_follower_count"),
            _line_sql("median_followers_by_age_and_year", "age_group, CAST(year_joined AS VARCHAR)", "NULL", "median_follower_count"),
        ]
    )
)
