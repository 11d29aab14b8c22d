"""The tree model competes with the linear one on the same holdout."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from hedonic.operators.evaluation import regression_metrics
from hedonic.plans.challenger import challenge_job
from hedonic.plans.training import holdout_residuals
from hedonic.schema import DEFAULT_SPEC
from hedonic.storage import new_output_path, read_table


def test_tree_model_on_the_holdout(spark, medium):
    run = new_output_path(spark, "test-challenger")
    sales = read_table(spark, medium, "house_sales")
    scored = challenge_job(sales, run)
    linear = holdout_residuals(spark, medium).select("id", "label", "prediction")
    rows = sorted(map(tuple, linear.collect()))
    assert all(math.isclose(a[2], b[2], rel_tol=1e-9) and a[:2] == b[:2] for a, b in zip(rows, sorted(tuple(r[:3]) for r in scored.collect()), strict=True))
    metrics = {r["model"]: r for r in spark.read.parquet(f"{run}/metrics").collect()}
    assert metrics["tree"]["rmse"] <= 1.3 * metrics["linear"]["rmse"]
    assert math.isclose(metrics["tree"]["rmse"], regression_metrics(scored, prediction="tree_prediction").first()["rmse"])
    inputs = sales.select("id", F.col("price").alias("label"), F.struct(*DEFAULT_SPEC.numeric, *DEFAULT_SPEC.categorical).alias("inputs"))
    alike = scored.join(inputs, ["id", "label"]).groupBy("inputs").agg(F.count_distinct("tree_prediction").alias("n"))
    assert alike.where("n > 1").count() == 0
