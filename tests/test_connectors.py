"""Tests for the Kafka and Cassandra connectors using fake data sources, with no live services."""

import json
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from starledger.defaults import FIRST_DAY
from starledger.plans.producer.publish import publish_search
from starledger.plans.reports.languages import report_on_table
from starledger.schemas import (
    CATALOG_ENTRY_SCHEMA,
    KEYED_ROW_SCHEMA,
    PARTITIONED_ROW_SCHEMA,
    RECORD_SCHEMA,
)
from starledger.sources.keyed_table import CassandraKeyedTable
from starledger.sources.message_log import KafkaLog
from starledger.streaming.ingest import Ingest
from tests.made_up_data import START, make_catalog_entry, make_df, record


@pytest.fixture
def kafka_format(spark) -> str:
    """Register a fake Kafka format that uses the bootstrap servers option as its data directory."""

    class FakeTopic(DataSourceWriter, DataSourceReader):
        def __init__(self, options, topic_option):
            self.folder = Path(
                options["kafka.bootstrap.servers"], options[topic_option]
            )

        def write(self, rows):
            self.folder.mkdir(exist_ok=True)
            for row in rows:
                (self.folder / row.key).write_bytes(row.value)
            return WriterCommitMessage()

        def read(self, partition):
            for offset, path in enumerate(sorted(self.folder.iterdir())):
                yield path.read_bytes(), 0, offset, START

    class FakeTopicStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            assert options["startingOffsets"] == "earliest"
            self.topic = FakeTopic(options, "subscribe")

        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            rows = list(self.topic.read(None))
            return iter(rows[start["offset"] :]), {"offset": len(rows)}

    class FakeKafkaSource(DataSource):
        @classmethod
        def name(cls):
            return "kafka_stand_in"

        def schema(self):
            return "value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"

        def writer(self, schema, overwrite):
            return FakeTopic(self.options, "topic")

        def reader(self, schema):
            return FakeTopic(self.options, "subscribe")

        def simpleStreamReader(self, schema):
            return FakeTopicStreamReader(self.options)

    spark.dataSource.register(FakeKafkaSource)
    return FakeKafkaSource.name()


@pytest.fixture
def cassandra_table(spark, tmp_path) -> CassandraKeyedTable:
    """Return a fake Cassandra table that resolves each key to the row with the latest write time."""
    folder = tmp_path / "cassandra"
    folder.mkdir()
    field_names = RECORD_SCHEMA.names
    record_schema = RECORD_SCHEMA

    class FakeTable(DataSourceWriter, DataSourceReader):
        def __init__(self, options):
            assert (options["keyspace"], options["table"]) == ("keyspace", "repos")
            self.write_time = options.get("writetime")

        def write(self, rows):
            for row in rows:
                values = json.dumps([row[name] for name in field_names])
                (folder / f"{row[self.write_time]:020d}-{row.id}").write_text(values)
            return WriterCommitMessage()

        def read(self, partition):
            writes = (json.loads(path.read_text()) for path in sorted(folder.iterdir()))
            yield from {values[0]: tuple(values) for values in writes}.values()

    class FakeCassandraSource(DataSource):
        @classmethod
        def name(cls):
            return "cassandra_stand_in"

        def schema(self):
            return record_schema

        def writer(self, schema, overwrite):
            return FakeTable(self.options)

        def reader(self, schema):
            return FakeTable(self.options)

    spark.dataSource.register(FakeCassandraSource)
    return CassandraKeyedTable(
        spark, "spark_catalog.keyspace.repos", format=FakeCassandraSource.name()
    )


def test_cassandra_upsert_keeps_latest_record_across_out_of_order_batches(
    spark, cassandra_table
):
    for seq in (9, -4):
        cassandra_table.upsert(
            make_df(spark, [record(1, seq=seq, stars=seq)], KEYED_ROW_SCHEMA)
        )
    for day, offset in ((1, 3), (0, 100)):
        log_position = {
            "sent_at": START + timedelta(day),
            "log_partition": day,
            "log_offset": offset,
        }
        cassandra_table.upsert(
            make_df(
                spark, [record(2, stars=offset, **log_position)], PARTITIONED_ROW_SCHEMA
            )
        )
    assert dict(cassandra_table.read().select("id", "stars").collect()) == {1: 9, 2: 3}


def test_publish_ingest_and_report_through_connectors(
    spark, kafka_format, cassandra_table, tmp_path
):
    log = KafkaLog(spark, str(tmp_path), "repos", format=kafka_format)
    entries = [make_catalog_entry(1), make_catalog_entry(2, language=None)]
    publish_search(make_df(spark, entries, CATALOG_ENTRY_SCHEMA), log, FIRST_DAY)
    assert json.loads((tmp_path / "repos" / "1").read_bytes()) == record(1)
    assert log.read().count() == 2

    for name, stream in (
        ("by-offset", log.stream()),
        ("by-time", log.partition_stream()),
    ):
        rows = Ingest(cassandra_table, str(tmp_path / name)).catch_up(stream).collect()
        assert [row.asDict() for row in rows] == [record(1)]
    assert report_on_table(cassandra_table, FIRST_DAY).count() == 2
