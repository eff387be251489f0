"""Readers and writers: feed tables, topic archives, CSV, JDBC, messages."""

from feedlane.sources.feeds import read_feed, read_stream_records, read_table

__all__ = ["read_feed", "read_stream_records", "read_table"]
