"""Command-line entry point for the jobs, for use with spark-submit or python -m.

    spark-submit --py-files hedonic.zip hedonic/__main__.py train \\
        --sales hdfs:///data/house_sales --grid hdfs:///data/tuning_grid --out hdfs:///models/price/v1

Paths are folders (or files) of Parquet tables; ``train`` also reads CSV files
with a header line (``--format csv``), and ``stream`` a Kafka topic
(``--servers``, with the connector on the classpath). The session comes from
spark-submit; the shared folder for stream checkpoints is
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    from hedonic.operators.tuning import collect_grid
    from hedonic.plans.training import train_from_csv_job, train_job

    grid = collect_grid(spark.read.parquet(args.grid))
    results = (f"{args.out}/model", args.overwrite)
    if args.format == "csv":
        metrics = train_from_csv_job(spark, args.sales, grid, *results)
    else:
        metrics = train_job(spark.read.parquet(args.sales), grid, *results)
    print(json.dumps(metrics.first().asDict()))


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    from hedonic.plans.scoring import batch_score_job

    batch_score_job(spark.read.parquet(args.sales), args.model, args.out)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    from hedonic.plans.messages import backlog_job

    backlog_job(spark.read.parquet(args.topic), args.model, args.out)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    from hedonic.plans.exports import ingest_job

    ingest_job(spark.read.parquet(args.lines), args.out)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    from hedonic.sources.messages import after_positions, kafka_stream, start_positions, table_stream
    from hedonic.streaming.scoring import DRAIN, ROUTE, STRICT, Trigger, start_kafka_scoring_stream, start_scoring_stream

    trigger = DRAIN if args.drain else Trigger(processing_time=args.every)
    if args.servers:
        start = "latest" if args.from_latest else "earliest"
        options = {"maxOffsetsPerTrigger": str(args.max_records)} if args.max_records else None
        stream = kafka_stream(spark, args.servers, args.topic, start, options)
        start_kafka_scoring_stream(
            stream, args.model, args.servers, args.reply_topic, args.out, args.checkpoint, trigger
        ).awaitTermination()
        return
    stream = table_stream(spark, args.topic, max_files_per_trigger=args.max_files)
    if args.from_latest:
        stream = after_positions(stream, start_positions(spark, args.topic, args.checkpoint))
    policy = STRICT if args.strict else ROUTE
    start_scoring_stream(stream, args.model, args.out, args.checkpoint, policy=policy, trigger=trigger).awaitTermination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hedonic", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("train", help="tune, evaluate and save the price model")
    p.add_argument("--sales", required=True)
    p.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="format of the sales")
    p.add_argument("--grid", required=True)
    p.add_argument("--out", required=True, help="folder for model/, which also holds the metrics")
    p.add_argument("--overwrite", action="store_true")
    p.set_defaults(run=_train)

    p = sub.add_parser("score", help="score sales in batch with a saved model")
    p.add_argument("--sales", required=True)
    p.add_argument("--model", required=True)
    p.add_argument("--out", required=True)
    p.set_defaults(run=_score)

    p = sub.add_parser("backfill", help="score a whole exported topic as one batch")
    p.add_argument("--topic", required=True)
    p.add_argument("--model", required=True)
    p.add_argument("--out", required=True)
    p.set_defaults(run=_backfill)

    p = sub.add_parser("ingest", help="parse raw CSV export lines into typed sales and a quarantine")
    p.add_argument("--lines", required=True)
    p.add_argument("--out", required=True)
    p.set_defaults(run=_ingest)

    p = sub.add_parser("stream", help="score a Kafka topic or an exported topic folder as a stream")
    p.add_argument("--topic", required=True, help="folder, or topic name with --servers")
    p.add_argument("--servers", help="Kafka bootstrap servers; without them --topic is a folder")
    p.add_argument("--reply-topic", help="Kafka topic for the replies; rejects go to --out")
    p.add_argument("--max-records", type=int, default=None, help="most Kafka records in a micro-batch")
    p.add_argument("--model", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--max-files", type=int, default=None)
    p.add_argument("--every", default="30 seconds", help="micro-batch interval")
    p.add_argument("--drain", action="store_true", help="process what is there, then stop")
    p.add_argument("--from-latest", action="store_true", help="skip records already on the topic at first start")
    p.add_argument("--strict", action="store_true", help="stop on a record that cannot be scored")
    p.set_defaults(run=_stream)

    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)
    if args.command == "stream" and args.servers and (args.strict or not args.reply_topic):
        parser.error("--servers needs --reply-topic and cannot be combined with --strict")
    builder = SparkSession.builder.appName(f"hedonic-{args.command}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    args.run(builder.getOrCreate(), args)


if __name__ == "__main__":
    main()
