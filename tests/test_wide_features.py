"""Fits stay exact when a category has thousands of values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hedonic.operators.elastic_net import scores
from hedonic.operators.regression import ELASTIC_NET, LASSO, RIDGE
from hedonic.plans.model import prepare_training

ZIPCODES = 6_000


@pytest.fixture(scope="module")
def wide(spark):
    """Made-up sales over 6,000 zip codes, one of which holds a third of the rows."""
    i = F.col("i")
    noise = [F.pmod(F.xxhash64(i, F.lit(k)), F.lit(1000)) / 1000 for k in range(6)]
    rows = spark.range(30_000).withColumnRenamed("id", "i").select(
        i.cast("string").alias("id"),
        (1 + F.floor(noise[0] * 6)).cast("int").alias("bedrooms"),
        (F.floor(noise[1] * 16) / 4).alias("bathrooms"),
        (500 + F.floor(noise[2] * 5000)).cast("int").alias("sqft_living"),
        F.lit(0.7).alias("floors"),
        (4 + F.floor(noise[3] * 8)).cast("int").alias("grade"),
        (1 + i % 5).cast("int").alias("condition"),
        F.when(i % 3 == 0, 10_000).otherwise(10_000 + i % ZIPCODES).cast("int").alias("zipcode"),
        noise[4].alias("noise"),
    )
    area = F.pmod(F.xxhash64("zipcode"), F.lit(200_000))
    price = F.col("sqft_living") * 200 + F.col("grade") * 30_000 + area + F.col("noise") * 90_000
    data = prepare_training(rows.withColumn("price", price.cast("double")))
    table = data.rows("fit", "validation").select("price", *data.spec.numeric, *data.spec.categorical).toPandas()
    return data, table


@pytest.mark.parametrize("setting", [RIDGE, LASSO, ELASTIC_NET, (0.001, 0.01), (3_000.0, 1.0), (3_000.0, 0.5)])
def test_wide_fit_meets_the_optimality_conditions(wide, setting):
    data, table = wide
    reg_param, alpha = setting
    fit = data.fit(*setting).fit
    columns = [table[c].to_numpy(float) for c in data.spec.numeric]
    for c in data.spec.categorical:
        text = table[c].astype(str).to_numpy()
        columns += [(text == v).astype(np.float32) for v in data.vocab.labels_of(c)]
    assert len(columns) == len(fit.coefficients) > 4_000
    y = table["price"].to_numpy()
    residual = y - fit.intercept - sum(b * x for b, x in zip(fit.coefficients, columns) if b)
    assert abs(residual.mean()) < 1e-6 * y.mean()
    residual -= residual.mean()
    centred = y - y.mean()
    worst = scale = 0.0
    for x, b in zip(columns, fit.coefficients):
        x = x.astype(float)
        deviation = x.std()
        if deviation < 1e-9:
            assert b == 0.0
            continue
        weight = b * deviation
        slope = -(x @ residual) / len(y) / deviation + reg_param * (1 - alpha) / y.std() * weight
        l1 = reg_param * alpha
        worst = max(worst, abs(slope + l1 * np.sign(weight)) if weight else abs(slope) - l1)
        scale = max(scale, abs(x @ centred) / len(y) / deviation)
    assert worst < 1e-7 * scale
    result = scores(fit, data.pooled("fit", "validation"))
    assert np.isclose(result.sse, residual @ residual, rtol=1e-8)


def test_sales_are_grouped_before_they_are_rolled_up(spark, small):
    from hedonic.operators.moments import grouped_sums
    from hedonic.storage import read_table

    rows = read_table(spark, small, "house_sales").withColumn("side", F.lit("fit"))
    plan = grouped_sums(rows)._jdf.queryExecution().executedPlan().toString()
    expand = plan.index("Expand")
    assert "HashAggregate" in plan[expand:] and "Exchange" in plan[expand:]
