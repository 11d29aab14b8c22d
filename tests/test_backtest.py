"""The quarterly backtest equals models trained separately on each quarter's past."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from hedonic.operators.cleaning import clean_rows
from hedonic.operators.evaluation import regression_metrics
from hedonic.operators.regression import RIDGE
from hedonic.plans.backtest import backtest_by_quarter, sale_day
from hedonic.plans.model import fit_price_model
from hedonic.storage import read_table


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_each_quarter_against_a_model_of_its_past(spark, request, folder):
    sales = clean_rows(read_table(spark, request.getfixturevalue(folder), "house_sales")).withColumn("day", sale_day(F.col("date")))
    got = backtest_by_quarter(sales).orderBy("quarter_start").collect()
    assert len(got) == sales.where("day is not null").select(F.trunc("day", "quarter")).distinct().count() - 1
    for row in (got[0], got[-1]):
        past = sales.where(F.col("day") < F.lit(row["quarter_start"]))
        quarter = sales.where(F.trunc("day", "quarter") == F.lit(row["quarter_start"]))
        model, _ = fit_price_model(past, *RIDGE, train_sides=("fit", "validation", "holdout"))
        want = regression_metrics(model.predict(quarter.withColumn("label", F.col("price")), ["label"])).first()
        assert (row["n_train"], row["n_test"]) == (past.count(), want["n"])
        assert math.isclose(row["rmse"], want["rmse"], rel_tol=1e-6) and math.isclose(row["r2"], want["r2"], rel_tol=1e-6)


def test_constant_test_prices(spark, small):
    sales = read_table(spark, small, "house_sales").withColumn("price", F.lit(250000.1))
    rows = backtest_by_quarter(sales).collect()
    assert rows and all(r["r2"] == float("-inf") and r["rmse"] < 0.1 for r in rows)
