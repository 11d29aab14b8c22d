"""Zip code models: fits equal a direct solve, the choice rests on validation rows, and stored models score alike."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hedonic.operators.regression import RIDGE
from hedonic.plans.model import fit_price_model
from hedonic.plans.zipcode_models import ZipcodeModels, train_zipcode_models_job
from hedonic.storage import new_output_path, read_table
from tests.oracles import NUMERIC, elastic_net


def features(rows, grades, conditions):
    return np.array(
        [[float(r[c]) for c in NUMERIC] + [float(r["grade"] == g) for g in grades] + [float(r["condition"] == c) for c in conditions] for r in rows]
    )


def fitted(rows, grades, conditions):
    """A function that predicts the prices of rows by a model of the given ones."""
    prices = np.array([r["price"] for r in rows])
    if np.ptp(prices) == 0:
        return lambda others: np.full(len(others), prices[0])
    b, beta = elastic_net(features(rows, grades, conditions), prices, *RIDGE)
    return lambda others: b + features(others, grades, conditions) @ beta


def rmse(rows, predictions):
    return math.sqrt(np.mean([(r["price"] - p) ** 2 for r, p in zip(rows, predictions, strict=True)])) if rows else None


@pytest.mark.parametrize("folder", ["odd", "medium"])
def test_models_equal_direct_fits(spark, request, folder):
    sales = read_table(spark, request.getfixturevalue(folder), "house_sales")
    path = new_output_path(spark, "test-zipcode-models")
    got = {r["zipcode"]: r for r in train_zipcode_models_job(sales, path).collect()}

    common, data = fit_price_model(sales, *RIDGE, train_sides=("fit",))
    rows = common.transform(data.sided).collect()
    grades, conditions = ({r[c] for r in rows} - {None} for c in ("grade", "condition"))
    by_zip: dict = {}
    for r in rows:
        by_zip.setdefault(r["zipcode"], {"fit": [], "validation": [], "holdout": []})[r["side"]].append(r)
    assert set(got) == {z for z, sides in by_zip.items() if z is not None and sides["fit"]}
    for zipcode, row in got.items():
        sides = by_zip[zipcode]
        own = fitted(sides["fit"], grades, conditions)
        errors = {s: (rmse(sides[s], own(sides[s]) if sides[s] else []), rmse(sides[s], [r["prediction"] for r in sides[s]])) for s in ("validation", "holdout")}
        chosen = bool(sides["validation"]) and errors["validation"][0] < errors["validation"][1]
        assert (row["n_fit"], row["n_holdout"], row["own_chosen"]) == (len(sides["fit"]), len(sides["holdout"]), chosen)
        for value, want in ((row["common_rmse"], errors["holdout"][1]), (row["chosen_rmse"], errors["holdout"][0 if chosen else 1])):
            assert value == want or math.isclose(value, want, rel_tol=1e-5, abs_tol=1e-2)

    models = ZipcodeModels.load(spark, path)
    squared = (F.col("price") - F.col("prediction")) ** 2
    stored = models.predict(data.rows("holdout"), ["zipcode", "price"]).groupBy("zipcode").agg(F.sqrt(F.avg(squared)).alias("rmse")).collect()
    for r in stored:
        if r["zipcode"] in got:
            assert math.isclose(r["rmse"], got[r["zipcode"]]["chosen_rmse"], rel_tol=1e-9)
    assert {r["zipcode"] for r in models.own.collect()} == {z for z, r in got.items() if r["own_chosen"]}


def test_holdout_prices_change_no_choice(spark, medium):
    sales = read_table(spark, medium, "house_sales")
    _, data = fit_price_model(sales, *RIDGE)
    changed = data.sided.withColumn("price", F.when(F.col("side") == "holdout", 1.0).otherwise(F.col("price"))).drop("side")
    before, after = (
        {r["zipcode"]: r["own_chosen"] for r in train_zipcode_models_job(s, new_output_path(spark, "test-zipcode-models")).collect()}
        for s in (sales, changed)
    )
    assert before == after
