"""The options that the Kafka source and sink are given; no broker takes part, so delivery is not tested."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from hedonic.sources.messages import kafka_stream
from hedonic.streaming.scoring import kafka_reply_writer


def _record(monkeypatch, cls, end, result):
    """Replace format, option and ``end`` of a reader or writer class; return what they are told."""
    told = {}

    def option(self, key, value):
        told[key] = value
        return self

    monkeypatch.setattr(cls, "format", lambda self, name: option(self, "format", name))
    monkeypatch.setattr(cls, "option", option)
    monkeypatch.setattr(cls, end, result)
    return told


def test_source_options(spark, monkeypatch):
    columns = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
    records = spark.createDataFrame([(None, b"{}", "listings", 2, 5, None)], columns)
    told = _record(monkeypatch, DataStreamReader, "load", lambda self: records)
    rows = kafka_stream(spark, "one:9092", "listings", "earliest", {"maxOffsetsPerTrigger": "10"}).collect()
    assert told == {
        "format": "kafka",
        "kafka.bootstrap.servers": "one:9092",
        "subscribe": "listings",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "10",
    }
    assert (rows[0]["msg_id"], rows[0]["value"]) == ((2 << 40) + 5, b"{}")


def test_sink_options_and_unkeyed_value(spark, monkeypatch):
    written = []
    told = _record(monkeypatch, DataFrameWriter, "save", lambda self: written.append(self._df.columns))
    kafka_reply_writer("one:9092", "valuations")(spark.createDataFrame([(1, "{}")], "msg_id BIGINT, value STRING"), "batch_id=0")
    assert told == {"format": "kafka", "kafka.bootstrap.servers": "one:9092", "topic": "valuations"}
    assert written == [["value"]]
