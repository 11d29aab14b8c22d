"""Streaming jobs over the listing topic exported as Parquet (the stand-in for the broker).

Each job trains and saves the ridge price model, starts the scoring query over
the exported topic with the ``available_now`` trigger, waits for it to drain,
and returns what the sink committed. The same query runs against Kafka with
:func:`hedonic.sources.messages.kafka_stream` as its source.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from hedonic.plans.scoring import train_and_save_ridge
from hedonic.sources.messages import as_stream_path, table_stream
from hedonic.storage import missing_parallelism, new_output_path, read_table, table_path
from hedonic.streaming.price_cuts import read_alerts, start_price_cut_stream
from hedonic.streaming.scoring import (
    DRAIN,
    STRICT,
    read_rejects,
    read_replies,
    run_to_completion,
    start_decode_stream,
    start_scoring_stream,
)


# Files of the exported topic per micro-batch: what a failed batch has to repeat.
FILES_PER_BATCH = 256


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    wanted = missing_parallelism(read_table(spark, data_dir, "listing_messages"))
    return table_stream(spark, as_stream_path(table_path(data_dir, "listing_messages")), FILES_PER_BATCH, wanted)


def scoring_run(spark: SparkSession, data_dir: str, name: str) -> str:
    """Train and save the model, run the scoring stream to completion; returns the run folder."""
    run = new_output_path(spark, name)
    train_and_save_ridge(read_table(spark, data_dir, "house_sales"), f"{run}/model")
    query = start_scoring_stream(_topic(spark, data_dir), f"{run}/model", f"{run}/out", f"{run}/checkpoint", trigger=DRAIN)
    run_to_completion(query)
    return run


def score_listing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies (msg_id, id, prediction, value) of the scoring stream over the whole topic."""
    run = scoring_run(spark, data_dir, "score-stream")
    return read_replies(spark, f"{run}/out")


def stream_score_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(msg_id, id, prediction) of every scorable record, scored by the stream."""
    run = scoring_run(spark, data_dir, "stream-score")
    return read_replies(spark, f"{run}/out").select("msg_id", "id", "prediction")


def stream_quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(msg_id, reason) of the records the scoring stream diverted to its rejects."""
    run = scoring_run(spark, data_dir, "stream-quarantine")
    return read_rejects(spark, f"{run}/out").select("msg_id", "reason")


def stream_record_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records on the topic, and how many the stream answered or rejected."""
    run = scoring_run(spark, data_dir, "stream-accounting")
    n_records = read_table(spark, data_dir, "listing_messages").count()
    outcomes = spark.read.parquet(f"{run}/out").groupBy("outcome").count().collect()
    by_outcome = {r["outcome"]: int(r["count"]) for r in outcomes}
    return spark.createDataFrame(
        [(n_records, by_outcome.get("reply", 0), by_outcome.get("reject", 0))],
        "n_records BIGINT, n_replies BIGINT, n_rejects BIGINT",
    )


def stream_decode_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic decoded by a stream into typed 21-field records, every record kept."""
    run = new_output_path(spark, "stream-decode")
    run_to_completion(start_decode_stream(_topic(spark, data_dir), f"{run}/out", f"{run}/checkpoint", DRAIN))
    return spark.read.parquet(f"{run}/out")


def fail_and_restart(spark: SparkSession, stream: DataFrame, model_path: str, run: str, attempts: int = 2) -> DataFrame:
    """Run the strict scoring stream ``attempts`` times from one checkpoint and report each run.

    Under the strict policy a record missing a numeric input fails its
    micro-batch; the batch's offsets never commit, so each restart replays it
    and fails again.
    """
    rows = []
    for attempt in range(1, attempts + 1):
        query = start_scoring_stream(stream, model_path, f"{run}/out", f"{run}/checkpoint", policy=STRICT, trigger=DRAIN)
        error = None
        try:
            query.awaitTermination()
        except StreamingQueryException as exc:
            error = str(exc).splitlines()[0][:300]
        progress = query.lastProgress or {}
        rows.append((attempt, error is not None, progress.get("batchId"), error))
    return spark.createDataFrame(rows, "attempt INT, failed BOOLEAN, last_batch_id BIGINT, error STRING")


def stream_fail_on_bad_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict stream stops on a record missing a numeric input, and again after a restart."""
    run = new_output_path(spark, "stream-strict")
    train_and_save_ridge(read_table(spark, data_dir, "house_sales"), f"{run}/model")
    return fail_and_restart(spark, _topic(spark, data_dir), f"{run}/model", run)


def stream_price_cut_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for listings whose seller cut the price to below the model's valuation, once the topic is drained."""
    run = new_output_path(spark, "price-cuts")
    train_and_save_ridge(read_table(spark, data_dir, "house_sales"), f"{run}/model")
    run_to_completion(start_price_cut_stream(_topic(spark, data_dir), f"{run}/model", f"{run}/out", DRAIN))
    return read_alerts(spark, f"{run}/out")
