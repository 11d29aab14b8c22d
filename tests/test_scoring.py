"""Saved models, batch scoring, preview order and the scoring plan's shape."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hedonic.operators.regression import RIDGE
from hedonic.operators.tuning import GridPoint
from hedonic.plans.model import PriceModel, fit_price_model, read_metrics
from hedonic.plans.scoring import batch_score_job, preview, save_reload_job, score_sales, train_and_save_ridge
from hedonic.plans.training import train_job
from hedonic.storage import new_output_path, read_table


def test_reloaded_model_scores_identically(spark, odd):
    sales = read_table(spark, odd, "house_sales")
    both = save_reload_job(sales, new_output_path(spark, "test-reload"))
    rows = both.collect()
    assert rows and all(r["prediction_before"] == r["prediction_after"] for r in rows)
    scorable = sales.dropna(subset=["bedrooms", "bathrooms", "sqft_living", "floors"]).count()
    assert len(rows) == scorable


def test_model_folder_is_not_overwritten_unless_asked(spark, small):
    sales = read_table(spark, small, "house_sales")
    path = new_output_path(spark, "test-overwrite")
    model, _ = fit_price_model(sales, *RIDGE)
    model.save(spark, path)
    with pytest.raises(FileExistsError):
        model.save(spark, path)
    model.save(spark, path, overwrite=True)
    loaded = PriceModel.load(spark, path)
    assert loaded.vocab == model.vocab
    assert loaded.fit.intercept == model.fit.intercept
    assert list(loaded.fit.coefficients) == list(model.fit.coefficients)


@pytest.mark.parametrize("step", ["PriceModel.coefficients", "publish"])
def test_broken_off_retraining_leaves_the_old_model_whole(spark, small, monkeypatch, step):
    """Retraining stops between writing the pipeline and the weights, or just before the end."""
    sales = read_table(spark, small, "house_sales")
    grid = [GridPoint(0, 1.0, 0.0)]
    path = new_output_path(spark, "test-broken-off")
    old_metrics = train_job(sales, grid, path).first()
    old = PriceModel.load(spark, path)
    other_sales = sales.where("grade > 6")

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(f"hedonic.plans.model.{step}", stop)
        with pytest.raises(InterruptedError):
            train_job(other_sales, grid, path, overwrite=True)
    kept = PriceModel.load(spark, path)
    assert (kept.version, kept.vocab, kept.fit.intercept) == (old.version, old.vocab, old.fit.intercept)
    assert read_metrics(spark, path).collect() == [old_metrics]
    new_metrics = train_job(other_sales, grid, path, overwrite=True).first()
    new = PriceModel.load(spark, path)
    assert new_metrics != old_metrics and new.vocab != old.vocab and new.version > old.version


def test_loading_an_unpublished_model_fails(spark, small):
    path = new_output_path(spark, "test-unpublished")
    with pytest.raises(FileNotFoundError):
        PriceModel.load(spark, path)


def test_batch_scoring_keeps_every_scorable_row(spark, odd):
    sales = read_table(spark, odd, "house_sales")
    run = new_output_path(spark, "test-batch")
    train_and_save_ridge(sales, f"{run}/model")
    scored = batch_score_job(sales, f"{run}/model", f"{run}/scored")
    assert scored.columns == ["id", "label", "prediction"]
    assert scored.count() == sales.dropna(subset=["bedrooms", "bathrooms", "sqft_living", "floors"]).count()
    assert scored.where(F.col("prediction").isNull()).count() == 0
    assert scored.where(F.col("label").isNull()).count() == sales.where(
        F.col("price").isNull() & F.col("bedrooms").isNotNull() & F.col("bathrooms").isNotNull()
        & F.col("sqft_living").isNotNull() & F.col("floors").isNotNull()
    ).count()


def test_preview_order(spark):
    rows = [("2", 1.0, 5.0), ("10", None, 1.0), ("10", 2.0, 0.5), ("01", 3.0, 9.0), ("2", 1.0, 4.0)]
    df = spark.createDataFrame(rows, "id STRING, label DOUBLE, prediction DOUBLE")
    got = [tuple(r) for r in preview(df, 4).collect()]
    assert got == [("01", 3.0, 9.0), ("10", None, 1.0), ("10", 2.0, 0.5), ("2", 1.0, 4.0)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_plan_is_narrow_and_jvm_only(spark, small):
    sales = read_table(spark, small, "house_sales")
    model, _ = fit_price_model(sales, *RIDGE)
    plan = _plan(score_sales(model, sales))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_clean_filter_and_projection_reach_the_scan(spark, small):
    from hedonic.plans.features import holdout_split

    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(holdout_split(spark, small))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(price), IsNotNull(bedrooms), IsNotNull(bathrooms), IsNotNull(sqft_living), IsNotNull(floors)]" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "zipcode" not in read_schema and "lat" not in read_schema


def test_training_refuses_an_existing_model_folder_up_front(spark, small):
    from hedonic.operators.tuning import collect_grid

    sales = read_table(spark, small, "house_sales")
    grid = collect_grid(read_table(spark, small, "tuning_grid"))
    run = new_output_path(spark, "test-train-twice")
    train_job(sales, grid, f"{run}/model")
    with pytest.raises(FileExistsError):
        train_job(sales, grid, f"{run}/model")
