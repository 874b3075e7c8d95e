"""Tests for Kafka topics using a fake, file-backed connector. No broker is required."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from tests.support import NOON, event_doc, make_df, make_payload_rows, rows, write_shop
from tillroll.sources import shop, topics
from tillroll.sources.topics import FolderTopic, from_kafka_records, open_topic
from tillroll.streaming.intake import Intake

KAFKA_RECORD_SCHEMA = "partition int, offset bigint, timestamp timestamp, value binary"


@pytest.fixture
def stand_in_connector(spark, tmp_path, monkeypatch):
    """Register a fake Kafka connector.

    The classes are defined locally so that Spark pickles them by value for its workers.
    """

    def get_log_path(options, topic_option):
        return Path(
            tmp_path, f"{options['kafka.bootstrap.servers']}-{options[topic_option]}"
        )

    class Producer(DataSourceWriter):
        def __init__(self, path):
            self.path = path

        def write(self, records):
            with self.path.open("a") as file:
                file.write("".join(f"{record.value}\n" for record in records))
            return WriterCommitMessage()

    class Consumer(DataSourceReader):
        def __init__(self, path):
            self.path = path

        def read(self, partition):
            for offset, value in enumerate(self.path.read_bytes().splitlines()):
                yield 0, offset, datetime.now(UTC), value

    class FakeKafkaSource(DataSource):
        def schema(self):
            return KAFKA_RECORD_SCHEMA

        def reader(self, schema):
            return Consumer(get_log_path(self.options, "subscribe"))

        def writer(self, schema, overwrite):
            assert schema.names == ["value"] and not overwrite
            return Producer(get_log_path(self.options, "topic"))

    spark.dataSource.register(FakeKafkaSource)
    monkeypatch.setattr(topics, "_CONNECTOR", FakeKafkaSource.name())


def test_accepted_requests_are_published_without_a_key(
    spark, tmp_path, stand_in_connector
):
    data_dir = write_shop(
        tmp_path / "data", event_requests=make_payload_rows([event_doc(), {}])
    )
    topic = open_topic("kafka://broker/UserEvents")
    job = Intake.for_events(topic, str(tmp_path / "receipts"))
    for _ in range(2):
        requests = shop.event_request_stream(spark, data_dir)
        job.start(requests, str(tmp_path / "checkpoint")).awaitTermination()
    assert [json.loads(message.payload) for message in topic.read(spark).collect()] == [
        event_doc()
    ]


def test_open_topic_parses_uris():
    assert open_topic("s3a://bucket/orders", 5) == FolderTopic("s3a://bucket/orders", 5)
    topic = open_topic(
        "kafka://one:9092,two:9092/PurchasedItem", 1000, {"minPartitions": "64"}
    )
    assert topic.reader_options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "PurchasedItem",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "1000",
        "minPartitions": "64",
    }
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        open_topic("kafka://one:9092")


def test_offsets_stay_unique_across_partitions(spark):
    records = make_df(
        spark, [(0, 1, NOON, "ş".encode()), (1, 1, NOON, None)], KAFKA_RECORD_SCHEMA
    )
    assert rows(from_kafka_records(records)) == [
        (65536, NOON, "ş"),
        (65537, NOON, None),
    ]
