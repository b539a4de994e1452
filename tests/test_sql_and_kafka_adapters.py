"""Replayed batches in the SQL sink, reads in ranges, and the options and columns
given to the Kafka connector (which is not needed for that)."""

from types import SimpleNamespace

import pytest
from creditflow.sources import kafka


class Recorder:
    """Stands for a reader or writer: keeps its options, format and mode."""

    def __init__(self):
        self.given = {}

    def format(self, name):
        self.given["format"] = name
        return self

    def option(self, name, value):
        self.given[name] = value
        return self

    def options(self, **more):
        self.given |= more
        return self

    def load(self):
        return self.given

    save = start = load


class Messages:
    """Stands for a DataFrame: keeps the selected columns and its writer."""

    def __init__(self):
        self.write = self.writeStream = Recorder()

    def select(self, *columns):
        self.columns = columns
        return self


def test_kafka_reader_options():
    reader = SimpleNamespace(readStream=Recorder())
    given = kafka.read_topic_stream(reader, "host:9092", "applications", max_offsets_per_trigger=500,
                                    options={"kafka.security.protocol": "SSL"})
    assert given == {"format": "kafka", "kafka.bootstrap.servers": "host:9092", "subscribe": "applications",
                     "startingOffsets": "earliest", "failOnDataLoss": "true", "includeHeaders": "true", "maxOffsetsPerTrigger": 500,
                     "kafka.security.protocol": "SSL"}


def test_kafka_writers_send_key_and_value(spark):
    messages = Messages()
    kafka.publish(messages, "host:9092", "applications")
    assert messages.write.given == {"format": "kafka", "kafka.bootstrap.servers": "host:9092", "topic": "applications"}
    sent = spark.createDataFrame([("C1", "{}", 7)], "msg_key string, value string, line_no int").select(*messages.columns)
    assert sent.columns == ["key", "value"] and sent.first() == ("C1", "{}")
    kafka.publish_stream(messages, "host:9092", "applications", "/shared/checkpoint")
    assert messages.writeStream.given["checkpointLocation"] == "/shared/checkpoint"
