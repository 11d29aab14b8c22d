"""Replay the scoring stream's rejects: read them leniently, fill gaps from other records of the same listing, and score them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.functions.json_codec import encode_reply
from hedonic.functions.lenient_json import decode_leniently
from hedonic.operators.regression import RIDGE
from hedonic.plans.model import PriceModel, fit_price_model
from hedonic.plans.routing import REJECT, REPLY, classify_messages
from hedonic.schema import DEFAULT_SPEC, FeatureSpec
from hedonic.storage import new_output_path, read_table, spread


def read_again(messages: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Each record's reject reason under the strict rules, and its id and model inputs under the lenient ones.

    ``raw`` is the payload of the rejected records, null for the others.
    """
    keys = ["msg_id", "kafka_ts"]
    judged = classify_messages(messages, tuple(keys)).select(*keys, "reason", "raw")
    inputs = (*spec.numeric, *spec.categorical)
    read = decode_leniently(judged, [*keys, "reason", "raw"], (spec.key, *inputs), "raw")
    return read.withColumn("raw", F.when(F.col("reason").isNotNull(), F.col("raw")))


def latest_inputs(read: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per listing (its id without surrounding spaces), the latest known value of each model input."""
    latest = [
        F.expr(f"max_by({c}, struct(kafka_ts, msg_id)) filter (where {c} is not null)").alias(f"latest_{c}")
        for c in (*spec.numeric, *spec.categorical)
    ]
    return read.where(F.col(spec.key).isNotNull()).groupBy(F.trim(spec.key).alias("listing")).agg(*latest)


def replay(model: PriceModel, read: DataFrame) -> DataFrame:
    """Score the rejected records of :func:`read_again`, their gaps filled.

    Gives msg_id, outcome, reason, id, prediction and value for each: a reply
    where all numeric inputs are known by now, else a reject with its payload in
    ``raw``.
    """
    spec = model.spec
    rejected = read.where(F.col("reason").isNotNull()).withColumn("listing", F.trim(spec.key))
    filled = rejected.join(latest_inputs(read, spec), "listing", "left").select(
        "msg_id", "reason", "raw", spec.key, *[F.coalesce(c, f"latest_{c}").alias(c) for c in (*spec.numeric, *spec.categorical)]
    )
    known = F.lit(True)
    for c in spec.numeric:
        known = known & F.col(c).isNotNull()
    # The model refuses null inputs, so records that stay rejects pass it with zeros, and their prediction is dropped.
    guarded = filled.withColumn("known", known).withColumns({c: F.coalesce(c, F.lit(0)) for c in spec.numeric})
    prediction = F.when(F.col("known"), F.col(spec.prediction_col))
    return model.transform(guarded).select(
        "msg_id",
        F.when(F.col("known"), REPLY).otherwise(REJECT).alias("outcome"),
        "reason",
        F.col(spec.key).alias("id"),
        prediction.alias("prediction"),
        F.when(F.col("known"), encode_reply(F.col(spec.key), F.col(spec.prediction_col))).alias("value"),
        F.when(~F.col("known"), F.col("raw")).alias("raw"),
    )


def replay_job(model: PriceModel, messages: DataFrame, out_path: str) -> DataFrame:
    """Write the missing replies and the remaining rejects to ``out_path``/outcomes, partitioned by outcome, and return them.

    All records are decoded once, into ``out_path``/read.
    """
    spark = messages.sparkSession
    read_again(messages, model.spec).write.parquet(f"{out_path}/read")
    replay(model, spark.read.parquet(f"{out_path}/read")).write.partitionBy("outcome").parquet(f"{out_path}/outcomes")
    schema = "msg_id BIGINT, reason STRING, id STRING, prediction DOUBLE, value STRING, raw BINARY, outcome STRING"
    return spark.read.schema(schema).parquet(f"{out_path}/outcomes")


def replay_rejected_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record that the scoring stream rejected, with the prediction it can be given after all."""
    model, _ = fit_price_model(read_table(spark, data_dir, "house_sales"), *RIDGE)
    messages = spread(read_table(spark, data_dir, "listing_messages"))
    return replay_job(model, messages, new_output_path(spark, "replay")).select("msg_id", "reason", "id", "prediction")
