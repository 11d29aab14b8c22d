"""Splits, fits and metrics, checked against NumPy and DuckDB."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from hedonic.operators.encoding import assemble
from hedonic.operators.evaluation import regression_metrics
from hedonic.operators.regression import ELASTIC_NET, LASSO, RIDGE
from hedonic.operators.splitting import random_side, three_way_side, with_holdout_split
from hedonic.operators.tuning import GridPoint, best_index
from hedonic.plans.model import fit_price_model, prepare_training
from hedonic.plans.training import holdout_predictions, select_and_refit
from hedonic.storage import read_table, table_path
from tests import oracles


def _arrays(data, sides):
    rows = assemble(data.rows(*sides), data.vocab).select("price", vector_to_array("features").alias("x")).collect()
    return np.array([r["x"] for r in rows]), np.array([r["price"] for r in rows])


def _objective(x, y, b, beta, lam, alpha):
    n = len(y)
    sd, sy = x.std(0), y.std()
    r = y - b - x @ beta
    w = sd * beta
    return r @ r / (2 * n) + lam * alpha * np.abs(w).sum() + lam * (1 - alpha) / (2 * sy) * (w @ w)


def _kkt_violation(x, y, b, beta, lam, alpha):
    """Largest violation of the optimality conditions, relative to the size of the gradient terms."""
    n = len(y)
    mu, sd, sy = x.mean(0), x.std(0), y.std()
    live = sd > 0
    z = (x[:, live] - mu[live]) / sd[live]
    w = beta[live] * sd[live]
    smooth = z.T @ (z @ w - (y - y.mean())) / n + lam * (1 - alpha) / sy * w
    l1 = lam * alpha
    on = w != 0
    worst = max(
        np.max(np.abs(smooth[on] + l1 * np.sign(w[on])), initial=0.0),
        np.max(np.abs(smooth[~on]) - l1, initial=0.0),
    )
    assert np.all(beta[~live] == 0.0)
    assert abs(b - (y.mean() - beta @ x.mean(0))) <= 1e-9 * abs(y.mean())
    return worst / np.abs(z.T @ (y - y.mean()) / n).max()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("setting", [RIDGE, LASSO, ELASTIC_NET, (0.001, 1.0), (0.3, 0.01), (0.8, 0.66)])
def test_fit_is_the_exact_minimizer(spark, folder, setting):
    from tests.conftest import DATA_ROOT

    model, data = fit_price_model(read_table(spark, str(DATA_ROOT / folder), "house_sales"), *setting)
    x, y = _arrays(data, ("fit", "validation"))
    b, beta = model.fit.intercept, model.fit.coefficients
    assert _kkt_violation(x, y, b, beta, *setting) < 1e-7
    b_cd, beta_cd = oracles.elastic_net(x, y, *setting, iters=2000)
    assert _objective(x, y, b, beta, *setting) <= _objective(x, y, b_cd, beta_cd, *setting) * (1 + 1e-12)


def test_ridge_matches_spark_ml(spark, small):
    sales = read_table(spark, small, "house_sales")
    model, data = fit_price_model(sales, *RIDGE)
    train = assemble(data.rows("fit", "validation"), data.vocab)
    spark_ml = LinearRegression(labelCol="price", regParam=RIDGE[0], elasticNetParam=RIDGE[1]).fit(train)
    assert np.allclose(spark_ml.coefficients.toArray(), model.fit.coefficients, rtol=1e-7, atol=1e-6)
    assert math.isclose(spark_ml.intercept, model.fit.intercept, rel_tol=1e-9)


def test_pipeline_prediction_equals_dot_product(spark, odd):
    model, data = fit_price_model(read_table(spark, odd, "house_sales"), *LASSO)
    cols = ["bedrooms", "bathrooms", "sqft_living", "floors", "grade", "condition", "zipcode"]
    scored = model.predict(data.rows("holdout", "fit"), cols).collect()
    layout = {(c, v): p for p, c, v in ((r[0], r[1], r[2]) for r in model.layout(spark).collect())}
    for r in scored:
        x = np.zeros(len(model.fit.coefficients))
        x[:4] = [r["bedrooms"], r["bathrooms"], r["sqft_living"], r["floors"]]
        for c in ("grade", "condition", "zipcode"):
            if r[c] is not None and (c, str(r[c])) in layout:
                x[layout[(c, str(r[c]))]] = 1.0
        assert math.isclose(r["prediction"], model.fit.predict(x), rel_tol=1e-12)


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("value", [0.1, 0.7, 2.0, 2.3])
def test_constant_feature_gets_zero_weight(spark, request, folder, value):
    sales = read_table(spark, request.getfixturevalue(folder), "house_sales").withColumn("floors", F.lit(value))
    model, _ = fit_price_model(sales, *RIDGE)
    assert model.fit.coefficients[3] == 0.0


def test_split_matches_duckdb_and_ignores_partitioning(spark, medium):
    sales = read_table(spark, medium, "house_sales").select("id")
    got = {(r["id"], r["bucket"]) for r in with_holdout_split(sales).collect()}
    again = {(r["id"], r["bucket"]) for r in with_holdout_split(sales.repartition(7)).collect()}
    assert got == again
    con = duckdb.connect()
    want = set(
        con.execute(
            "SELECT id, CAST(CAST(concat('0x', substr(md5(concat('holdout:', id)), 1, 8)) AS BIGINT) % 100 AS INTEGER)"
            f" FROM read_parquet('{table_path(medium, 'house_sales')}')"
        ).fetchall()
    )
    assert got == want


def test_three_way_split_proportions_and_key_stability(spark, medium):
    sales = read_table(spark, medium, "house_sales")
    sided = sales.select("id", three_way_side(F.col("id")).alias("side"))
    assert sided.groupBy("id").agg(F.countDistinct("side").alias("n")).where("n > 1").count() == 0
    counts = {r["side"]: r["count"] for r in sided.groupBy("side").count().collect()}
    total = sum(counts.values())
    assert abs(counts["holdout"] / total - 0.2) < 0.05
    assert abs(counts["validation"] / total - 0.16) < 0.05


def test_random_split_covers_every_row_once(spark, medium):
    sales = read_table(spark, medium, "house_sales")
    sided = sales.select(random_side(0.2).alias("side")).groupBy("side").count().collect()
    counts = {r["side"]: r["count"] for r in sided}
    n = sales.count()
    assert counts["train"] + counts["holdout"] == n
    assert abs(counts["holdout"] - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1


def test_metrics_match_definitions(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 1.0), (3.0, 3.5), (4.0, 4.0)], "label DOUBLE, prediction DOUBLE")
    row = regression_metrics(df).first()
    y = np.array([1.0, 2.0, 3.0, 4.0])
    p = np.array([1.5, 1.0, 3.5, 4.0])
    assert row["n"] == 4
    assert math.isclose(row["r2"], 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum(), rel_tol=1e-12)
    assert math.isclose(row["rmse"], math.sqrt(((y - p) ** 2).mean()), rel_tol=1e-12)


def test_metrics_edge_cases(spark):
    const = spark.createDataFrame([(5.0, 4.0), (5.0, 6.0)], "label DOUBLE, prediction DOUBLE")
    assert regression_metrics(const).first()["r2"] == float("-inf")
    empty = spark.createDataFrame([], "label DOUBLE, prediction DOUBLE")
    with pytest.raises(Exception):
        regression_metrics(empty).collect()


def test_holdout_predictions_cover_every_holdout_row(spark, odd):
    sales = read_table(spark, odd, "house_sales")
    scored = holdout_predictions(sales, RIDGE)
    clean = sales.dropna(subset=["price", "bedrooms", "bathrooms", "sqft_living", "floors"])
    expected = with_holdout_split(clean).where("side = 'holdout'").count()
    assert scored.count() == expected
    assert scored.where(F.col("prediction").isNull()).count() == 0


def test_selection_prefers_well_separated_best(spark, small):
    grid = [GridPoint(0, 1.0, 0.0), GridPoint(1, 5000.0, 0.0), GridPoint(2, 50000.0, 0.0)]
    data = prepare_training(read_table(spark, small, "house_sales"))
    point, validation_r2, model, holdout = select_and_refit(data, grid)
    x_fit, y_fit = _arrays(data, ("fit",))
    x_val, y_val = _arrays(data, ("validation",))
    scores = []
    for p in grid:
        b, beta = oracles.elastic_net(x_fit, y_fit, p.reg_param, 0.0)
        pred = x_val @ beta + b
        scores.append(1 - ((y_val - pred) ** 2).sum() / ((y_val - y_val.mean()) ** 2).sum())
    assert point == grid[int(np.argmax(scores))]
    assert math.isclose(validation_r2, max(scores), rel_tol=1e-9)
    x_hold, y_hold = _arrays(data, ("holdout",))
    pred = model.fit.predict(x_hold)
    assert math.isclose(holdout.r2, 1 - ((y_hold - pred) ** 2).sum() / ((y_hold - y_hold.mean()) ** 2).sum(), rel_tol=1e-9)
    assert holdout.n == len(y_hold)
    assert best_index(grid, [0.5, 0.5, 0.1]) == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_pass_moments_match_numpy(spark, folder):
    from hedonic.operators.cleaning import clean_rows
    from hedonic.operators.vocabulary import learn_vocabulary
    from tests.conftest import DATA_ROOT

    sales = read_table(spark, str(DATA_ROOT / folder), "house_sales")
    data = prepare_training(sales)
    assert data.vocab == learn_vocabulary(clean_rows(sales))
    for side in ("fit", "validation", "holdout"):
        x, y = _arrays(data, (side,))
        xy = np.column_stack([x, y])
        m = data.moments[side]
        assert m.n == len(y)
        assert np.allclose(m.mean, xy.mean(0), rtol=1e-12, atol=1e-9)
        scale = np.sqrt(np.outer(xy.var(0), xy.var(0))) + 1e-12
        assert np.max(np.abs(m.cov - np.cov(xy, rowvar=False, bias=True)) / scale) < 1e-9


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_every_grid_point_is_optimal(spark, folder):
    from hedonic.operators.tuning import collect_grid, fit_grid
    from tests.conftest import DATA_ROOT

    data_dir = str(DATA_ROOT / folder)
    data = prepare_training(read_table(spark, data_dir, "house_sales"))
    grid = collect_grid(read_table(spark, data_dir, "tuning_grid"))
    fits = fit_grid(data.moments["fit"], grid)
    x, y = _arrays(data, ("fit",))
    assert len(fits) == 72
    for point, fit in zip(grid, fits):
        violation = _kkt_violation(x, y, fit.intercept, fit.coefficients, point.reg_param, point.elastic_net_param)
        assert violation < 1e-7, (point, violation)
