"""The listing scoring stream: decode, score and route each record, with no state.

One streaming query reads the listing topic, loads the saved price model once
when it starts, and routes every record to a reply or a reject (see
:mod:`hedonic.plans.routing`). Each micro-batch is a narrow projection: no
shuffle, no state store, no watermark. Broker time and arrival order do not
matter.

Sinks:

* a folder: one Parquet file sink partitioned by outcome. Replies and rejects
  commit together, once per micro-batch, through the sink's log, so a restart
  from the checkpoint neither loses nor repeats output.
* Kafka: replies are appended to the output topic, unkeyed, and rejects to a
  folder, from ``foreachBatch``. Kafka delivery is at least once; the rejects
  folder of a batch is overwritten when the batch is replayed, and a query with
  a new checkpoint writes beside the rejects of earlier ones.

The default policy routes unscorable records to the rejects. The strict policy
does not route: a record missing a numeric input stops the query, and every
restart stops on it again, since its offsets never commit.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hedonic.plans.model import PriceModel
from hedonic.plans.routing import rejects, replies, route_messages, score_strict
from hedonic.sources.messages import decoded_messages
from hedonic.sources.text_lines import LINE_KEYS, text_lines, with_places

ROUTE = "route"
STRICT = "strict"


@dataclass(frozen=True)
class Trigger:
    """When micro-batches run: ``available_now`` drains what is there and stops."""

    available_now: bool = False
    processing_time: str | None = None

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        if self.processing_time:
            return writer.trigger(processingTime=self.processing_time)
        return writer


DRAIN = Trigger(available_now=True)


def start_scoring_stream(
    stream: DataFrame,
    model_path: str,
    out_path: str,
    checkpoint: str,
    policy: str = ROUTE,
    trigger: Trigger = Trigger(),
    keys: tuple[str, ...] = ("msg_id",),
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the scoring query with a folder sink and return it.

    The model is loaded here, once, and travels with the query's plan.
    """
    model = PriceModel.load(stream.sparkSession, model_path)
    if policy == ROUTE:
        out = route_messages(model, stream, keys)
        writer = out.writeStream.format("parquet").partitionBy("outcome")
    elif policy == STRICT:
        out = score_strict(model, stream, keys)
        writer = out.writeStream.format("parquet")
    else:
        raise ValueError(f"unknown policy {policy!r}")
    writer = writer.outputMode("append").option("path", out_path).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return trigger.apply(writer).start()


def kafka_reply_writer(bootstrap_servers: str, reply_topic: str) -> Callable[[DataFrame, str], None]:
    """Append a batch's reply values to a Kafka topic, unkeyed (at-least-once: a replayed batch is sent again)."""

    def write(replies_batch: DataFrame, batch: str) -> None:
        (
            replies_batch.select("value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", reply_topic)
            .save()
        )

    return write


def folder_reply_writer(path: str) -> Callable[[DataFrame, str], None]:
    """Write a batch's replies to its own folder under ``path``, replacing that folder when the batch is replayed."""

    def write(replies_batch: DataFrame, batch: str) -> None:
        replies_batch.write.mode("overwrite").parquet(f"{path}/{batch}")

    return write


def start_batch_sink_stream(
    stream: DataFrame,
    model_path: str,
    write_replies: Callable[[DataFrame, str], None],
    rejects_path: str,
    checkpoint: str,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Start the scoring query with a per-batch reply writer (for example Kafka) and a rejects folder.

    Each micro-batch is persisted while its two outputs are written, so it is
    decoded and scored once. Rejects go to ``query_id=<id>/batch_id=<n>`` under
    ``rejects_path``, replaced when the batch is replayed; the id is that of the
    checkpoint, which both outputs share.
    """
    model = PriceModel.load(stream.sparkSession, model_path)
    routed = route_messages(model, stream)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        name = _batch_folder(batch.sparkSession, checkpoint, batch_id)
        batch.persist()
        try:
            write_replies(replies(batch), name)
            rejects(batch).write.mode("overwrite").parquet(f"{rejects_path}/{name}")
        finally:
            batch.unpersist()

    writer = routed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def _batch_folder(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """The folder of one batch: the same when it is replayed, another one for a query with a new checkpoint."""
    return f"query_id={spark.read.json(f'{checkpoint}/metadata').first()['id']}/batch_id={batch_id}"


def start_line_scoring_stream(
    lines: DataFrame, model_path: str, out_path: str, checkpoint: str, trigger: Trigger = Trigger()
) -> StreamingQuery:
    """Start the scoring query over JSON-lines files (see :func:`jsonl_stream`) with a folder sink.

    Replies and rejects carry their line's file, block and place, which
    :func:`hedonic.sources.text_lines.number_lines` turns into line numbers. A
    batch's folder is replaced when the batch is replayed, so a restart neither
    loses nor repeats a line.
    """
    model = PriceModel.load(lines.sparkSession, model_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        routed = route_messages(model, with_places(batch), LINE_KEYS)
        folder = f"{out_path}/{_batch_folder(batch.sparkSession, checkpoint, batch_id)}"
        routed.write.mode("overwrite").partitionBy("outcome").parquet(folder)

    return trigger.apply(lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)).start()


def start_kafka_scoring_stream(
    stream: DataFrame,
    model_path: str,
    bootstrap_servers: str,
    reply_topic: str,
    rejects_path: str,
    checkpoint: str,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Start the scoring query that appends reply values to a Kafka topic, unkeyed, at least once."""
    return start_batch_sink_stream(
        stream, model_path, kafka_reply_writer(bootstrap_servers, reply_topic), rejects_path, checkpoint, trigger
    )


def start_decode_stream(stream: DataFrame, out_path: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Decode the listing topic into typed 21-field records, keeping every record."""
    decoded = decoded_messages(stream)
    writer = (
        decoded.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )
    return trigger.apply(writer).start()


def run_to_completion(query: StreamingQuery) -> StreamingQuery:
    """Wait for a drained query to stop; re-raise its failure."""
    query.awaitTermination()
    return query


def read_replies(spark: SparkSession, out_path: str, keys: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """Replies committed to a folder sink."""
    return replies(spark.read.parquet(out_path), keys)


def read_rejects(spark: SparkSession, out_path: str, keys: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """Rejects committed to a folder sink."""
    return rejects(spark.read.parquet(out_path), keys)


def jsonl_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Listing records from JSON-lines files, one per line: file_name, block_start and value.

    Large files are split between tasks. Score them with
    :func:`start_line_scoring_stream`, which gives each line its place.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return text_lines(reader, folder).select("file_name", "block_start", F.col("line").cast("binary").alias("value"))
