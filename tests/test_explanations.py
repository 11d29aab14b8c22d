"""Explained valuations add up, and agree with predictions over the training rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from hedonic.operators.regression import RIDGE
from hedonic.plans.explanations import explain_listing_valuations
from hedonic.plans.model import TRAIN, fit_price_model
from hedonic.plans.routing import replies, route_messages
from hedonic.storage import read_table


def test_effects_add_up_to_the_prediction(spark, odd):
    got = {r["msg_id"]: r for r in explain_listing_valuations(spark, odd).collect()}
    model, data = fit_price_model(read_table(spark, odd, "house_sales"), *RIDGE)
    scored = replies(route_messages(model, read_table(spark, odd, "listing_messages"))).collect()
    assert {r["msg_id"]: r["prediction"] for r in scored} == {i: r["prediction"] for i, r in got.items()}
    training = model.transform(data.rows(*TRAIN))
    average = training.agg(F.avg("prediction")).first()[0]
    for row in got.values():
        assert math.isclose(row["average"], average, rel_tol=1e-9)
        assert math.isclose(row["average"] + sum(row[3:]), row["prediction"], rel_tol=1e-9, abs_tol=1e-3)
    weight, mean = model.fit.coefficients[2], training.agg(F.avg("sqft_living")).first()[0]
    areas = training.sparkSession.createDataFrame([(i, r["sqft_living_effect"]) for i, r in got.items()], "msg_id BIGINT, effect DOUBLE")
    from hedonic.sources.messages import decoded_messages

    for row in decoded_messages(read_table(spark, odd, "listing_messages")).join(areas, "msg_id").select("sqft_living", "effect").collect():
        assert math.isclose(row["effect"], weight * (row["sqft_living"] - mean), rel_tol=1e-6, abs_tol=1e-3)
