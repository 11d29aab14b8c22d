"""Score listing records and route each to a reply or a reject, in one pass.

Every record is decoded once. A record that cannot be scored (empty payload,
not one JSON object, or a missing numeric input) is routed to the rejects with
its reason and its raw payload; every other record is scored and routed to
the replies with its JSON reply text. Both outcomes come out of the same
projection, so a batch backfill or a micro-batch reads and decodes its input
once, and a file sink partitioned by outcome writes both in one commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedonic.functions.json_codec import encode_reply, parse_messages, reject_reason, staged_decode
from hedonic.plans.model import PriceModel
from hedonic.schema import DEFAULT_SPEC, LISTING_COLUMNS

REPLY = "reply"
REJECT = "reject"


def classify_messages(messages: DataFrame, keys: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """Record keys, the raw payload, the 21 decoded fields and the reject reason (null when scorable)."""
    staged = parse_messages(messages.withColumn("raw", F.col("value")), [*keys, "raw"])
    decoded = staged_decode(staged, [*keys, "raw", "_text", "_obj"])
    numeric = [F.col(c) for c in DEFAULT_SPEC.numeric]
    reason = reject_reason(F.col("_text"), F.col("_obj"), numeric)
    return decoded.withColumn("reason", reason).drop("_text", "_obj")


def route_messages(model: PriceModel, messages: DataFrame, keys: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """One row per record: (keys…, outcome, id, prediction, value, reason, raw, model_version).

    Replies carry id, prediction and the reply JSON; rejects carry the reason
    and the raw payload. Both carry the stored version of the model, null for
    one that was not loaded. Rejected rows get placeholder numeric inputs before
    the model sees them (its predictor raises on a null input), and their
    prediction is discarded.
    """
    spec = model.spec
    classified = classify_messages(messages, keys)
    scorable = F.col("reason").isNull()
    guarded = classified.select(
        *keys,
        "raw",
        "reason",
        *[
            F.when(scorable, F.col(c)).otherwise(F.lit(0).cast(classified.schema[c].dataType)).alias(c)
            if c in spec.numeric
            else F.col(c)
            for c in LISTING_COLUMNS
        ],
    )
    scored = model.transform(guarded)
    prediction = F.when(scorable, F.col(spec.prediction_col))
    key = F.when(scorable, F.col(spec.key))
    return scored.select(
        *keys,
        F.when(scorable, F.lit(REPLY)).otherwise(F.lit(REJECT)).alias("outcome"),
        key.alias("id"),
        prediction.alias("prediction"),
        F.when(scorable, encode_reply(F.col(spec.key), F.col(spec.prediction_col))).alias("value"),
        "reason",
        F.when(~scorable, F.col("raw")).alias("raw"),
        F.lit(model.version).cast("string").alias("model_version"),
    )


def replies(routed: DataFrame, keys: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """(keys…, id, prediction, value) of the routed records that were scored."""
    return routed.where(F.col("outcome") == F.lit(REPLY)).select(*keys, "id", "prediction", "value")


def rejects(routed: DataFrame, keys: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """(keys…, reason, raw) of the routed records that could not be scored."""
    return routed.where(F.col("outcome") == F.lit(REJECT)).select(*keys, "reason", "raw")


def score_strict(model: PriceModel, messages: DataFrame, keys: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """Score every record with no routing: a record missing a numeric input makes the job fail."""
    spec = model.spec
    decoded = classify_messages(messages, keys).drop("reason")
    scored = model.transform(decoded)
    return scored.select(
        *keys,
        F.col(spec.key).alias("id"),
        F.col(spec.prediction_col).alias("prediction"),
        encode_reply(F.col(spec.key), F.col(spec.prediction_col)).alias("value"),
    )
