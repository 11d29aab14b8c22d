"""The listing topic: reading its records in batch or as a stream, and decoding them.

A record has Kafka's envelope (topic, partition, offset, timestamp, key) and a
binary ``value`` holding one listing as UTF-8 JSON. Jobs identify a record by
``msg_id`` when the source provides one; Kafka records are identified by
(topic, partition, offset), which the reader turns into the same column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.functions.json_codec import decode_listings, payload_text
from hedonic.storage import path_exists

MESSAGE_COLUMNS = "msg_id BIGINT, topic STRING, kafka_partition INT, kafka_offset BIGINT, kafka_ts TIMESTAMP, key BINARY, value BINARY"


def payload_as_text(messages: DataFrame) -> DataFrame:
    """(msg_id, text): each record's payload bytes read as UTF-8 text."""
    return messages.select("msg_id", payload_text(F.col("value")).alias("text"))


def decoded_messages(messages: DataFrame) -> DataFrame:
    """(msg_id, 21 listing fields): every record decoded, unreadable input as nulls."""
    return decode_listings(messages, "value", ("msg_id",))


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic as a stream of listing records.

    A new query starts at the latest offset unless told otherwise; a restarted
    query resumes from its checkpoint. Extra ``options`` (for example
    ``maxOffsetsPerTrigger``, or ``minPartitions`` to split offset ranges
    over more tasks without a shuffle) pass through. ``msg_id`` is derived
    from the partition and offset so every record has a stable identity.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        "key",
        "value",
    )


def table_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, min_partitions: int | None = None
) -> DataFrame:
    """Read an exported topic (Parquet files with the record columns) as a file stream.

    ``path`` may be a folder, or a single file given as a glob pattern. Tasks
    follow the files' own splits, so payloads are not shuffled. Only with
    ``min_partitions`` are the records of each batch dealt over that many
    tasks: use it for a topic in a few large row groups, each of which one task
    would have to decode (see :func:`hedonic.storage.missing_parallelism`).
    """
    reader = spark.readStream.schema(MESSAGE_COLUMNS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(path)
    return stream.repartition(min_partitions) if min_partitions else stream


def as_stream_path(path: str) -> str:
    """A path a file stream accepts: a single ``.parquet`` file becomes a one-file glob."""
    if path.endswith(".parquet"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def end_positions(topic: DataFrame) -> DataFrame:
    """(kafka_partition, kafka_offset): the last offset of each partition of a topic table."""
    return topic.groupBy("kafka_partition").agg(F.max("kafka_offset").alias("kafka_offset"))


def start_positions(spark: SparkSession, topic_path: str, checkpoint: str) -> dict[int, int]:
    """Where a new query on an exported topic starts: the partitions' end offsets when it first starts.

    The positions are written beside the checkpoint the first time, so a
    restarted query resumes from its checkpoint instead of skipping again.
    """
    marker = f"{checkpoint}-start-positions"
    if not path_exists(spark, marker):
        end_positions(spark.read.schema(MESSAGE_COLUMNS).parquet(topic_path)).write.parquet(marker)
    return {int(r["kafka_partition"]): int(r["kafka_offset"]) for r in spark.read.parquet(marker).collect()}


def after_positions(stream: DataFrame, positions: dict[int, int]) -> DataFrame:
    """Records past the given per-partition offsets (all records of partitions not listed)."""
    if not positions:
        return stream
    pairs = [x for p, o in sorted(positions.items()) for x in (F.lit(p), F.lit(o))]
    start = F.element_at(F.create_map(*pairs), F.col("kafka_partition"))
    return stream.where(F.col("kafka_offset") > F.coalesce(start, F.lit(-1).cast("bigint")))
