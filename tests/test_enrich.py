"""The enriched live table: any source, any cut into batches, restarts, refusals."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from feedlane.streaming.enrich import start_enrichment
from feedlane.streaming.source import read_connector, read_records
from tests import streams as s

RECORDS = [
    s.record(1, "pin", s.pin(1), 1), s.record(2, "user", s.user(1), 2), s.record(3, "user", s.user(1), 3),
    s.record(4, "geo", s.geo(2), 4), s.record(5, "pin", s.pin(None), 5), s.record(6, "geo", s.geo(None), 6),
    s.record(7, "geo", s.geo(1), 7), s.record(8, "geo", s.geo(1, country="Chile"), 8), s.record(9, "pin", s.pin(1, "u2"), 9),
    s.record(10, "pin", s.pin(2, "u3"), 10), s.record(11, "user", s.user(2, age=None), 11), s.record(12, "user", s.user(2), 12),
    s.record(13, "geo", s.geo(1), 13),
]
EXPECTED = sorted([(1, u, c) for u in ("u1", "u2") for c in ("Peru", "Chile") for _ in range(2)] + [(2, "u3", "Peru")])


def _table(spark, name):
    return sorted((r["ind"], r["unique_id"], r["country"]) for r in spark.table(name).collect())


def test_result_does_not_depend_on_batches_or_restarts(spark, scratch):
    root = os.path.join(scratch, "in")
    s.land(root, "1", RECORDS[:5])
    start_enrichment(read_records(spark, root), f"{scratch}/a", "restarted")
    assert _table(spark, "restarted_enriched") == []
    s.land(root, "2", RECORDS[5:9])
    start_enrichment(read_records(spark, root), f"{scratch}/a", "restarted")
    spark.sql("DROP TABLE restarted_enriched")  # as in a new session whose catalog doesn't know the table
    s.land(root, "3", RECORDS[9:])
    start_enrichment(read_records(spark, root, max_files_per_trigger=1), f"{scratch}/a", "restarted")
    start_enrichment(read_records(spark, root), f"{scratch}/b", "whole", fmt="orc")
    assert _table(spark, "restarted_enriched") == _table(spark, "whole_enriched") == EXPECTED
    assert spark.sql("DESCRIBE EXTENDED whole_enriched").filter("col_name = 'Provider'").first()["data_type"].lower() == "orc"


@pytest.mark.parametrize("fmt", ["json", "parquet"])
def test_a_lost_checkpoint_is_refused(spark, scratch, fmt):
    root = os.path.join(scratch, "in")
    s.land(root, "1", RECORDS)
    start_enrichment(read_records(spark, root), f"{scratch}/out", f"lost_{fmt}", fmt=fmt)
    os.rename(f"{scratch}/out/checkpoints", f"{scratch}/out/elsewhere")
    with pytest.raises(RuntimeError, match="refusing"):
        start_enrichment(read_records(spark, root), f"{scratch}/out", f"lost_{fmt}", fmt=fmt)


class MessageReader(SimpleDataSourceStreamReader):
    """Reads a file of messages, two at a time, as a service would send them."""

    def __init__(self, path: str) -> None:
        self.path = path

    def initialOffset(self) -> dict:
        return {"next": 0}

    def _between(self, start: int, end: int):
        with open(self.path) as file:
            rows = [json.loads(line) for line in file][start:end]
        return [(i, topic, "shardId-0", None, bytes.fromhex(data)) for i, topic, data in rows]

    def read(self, start: dict):
        rows = self._between(start["next"], start["next"] + 2)
        return iter(rows), {"next": start["next"] + len(rows)}

    def readBetweenOffsets(self, start: dict, end: dict):
        return iter(self._between(start["next"], end["next"]))


class Messages(DataSource):
    @classmethod
    def name(cls) -> str:
        return "test_messages"

    def schema(self) -> str:
        return "number long, stream_name string, shard_id string, partition_key string, data binary"

    def simpleStreamReader(self, schema) -> MessageReader:
        return MessageReader(self.options["path"])


def test_records_come_from_a_message_service(spark, scratch):
    spark.dataSource.register(Messages)
    path = os.path.join(scratch, "messages")
    columns = {"sequence_number": "number", "arrival_time": "timestamp'2024-05-06'"}

    def run(records: list[dict]) -> list:
        with open(path, "a") as file:
            file.writelines(json.dumps([r["sequence_number"], r["stream_name"], r["data"].hex()]) + "\n" for r in records)
        queries = start_enrichment(read_connector(spark, "test_messages", {"path": path}, columns), f"{scratch}/out", "messages", once=False, interval="0 seconds")
        try:
            for _ in range(3):  # the join follows the cleaners, whose tables it reads
                for query in queries.values():
                    query.processAllAvailable()
        finally:
            for query in queries.values():
                query.stop()
        return _table(spark, "messages_enriched")

    assert run(RECORDS[:8]) == [(1, "u1", "Chile")] * 2 + [(1, "u1", "Peru")] * 2
    assert run(RECORDS[8:]) == EXPECTED
