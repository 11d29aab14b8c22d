"""Explain valuations: how much each model input moves a listing's prediction away from the average sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.operators.regression import RIDGE, input_parts
from hedonic.plans.model import TRAIN, PriceModel, TrainingData, fit_price_model
from hedonic.plans.routing import classify_messages
from hedonic.storage import read_table, spread


def average_parts(model: PriceModel, data: TrainingData) -> dict[str, float]:
    """What each input adds to a prediction on average over the training rows, from their moments."""
    spec, added = model.spec, model.fit.coefficients * data.pooled(*TRAIN).mean[:-1]
    parts = dict(zip(spec.numeric, added.tolist()))
    start = len(spec.numeric)
    for c in spec.categorical:
        parts[c] = float(added[start : start + model.vocab.size(c)].sum())
        start += model.vocab.size(c)
    return parts


def explain_messages(messages: DataFrame, model: PriceModel, data: TrainingData) -> DataFrame:
    """msg_id, prediction, the average prediction, and an effect in dollars per input, for every record that can be scored.

    The average plus all effects is the prediction. A null or unseen category
    has the effect of adding nothing where others do.
    """
    scorable = classify_messages(messages).where("reason is null")
    average = average_parts(model, data)
    effects = [(F.expr(part) - average[c]).alias(f"{c}_effect") for c, part in input_parts(model.fit, model.vocab, model.spec).items()]
    overall = model.fit.intercept + sum(average.values())
    return model.transform(scorable).select("msg_id", F.col(model.spec.prediction_col).alias("prediction"), F.lit(overall).alias("average"), *effects)


def explain_listing_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the ridge model's valuation of each record of the listing topic."""
    model, data = fit_price_model(read_table(spark, data_dir, "house_sales"), *RIDGE)
    return explain_messages(spread(read_table(spark, data_dir, "listing_messages")), model, data)
