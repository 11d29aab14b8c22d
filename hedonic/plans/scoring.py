"""Batch scoring with a saved price model.

Scoring is a narrow, row-by-row projection: the loaded pipeline indexes,
encodes, assembles and applies the weights as JVM expressions in one stage,
with no shuffle and no Python. The model is small (vocabularies and one weight
per feature) and ships inside the tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.operators.cleaning import scorable_rows
from hedonic.operators.regression import RIDGE
from hedonic.plans.model import TRAIN, PriceModel, fit_price_model
from hedonic.plans.training import metrics_table, ridge_model_sql, scored_rows_sql
from hedonic.schema import DEFAULT_SPEC, FeatureSpec
from hedonic.storage import new_output_path, read_table

PREVIEW_ROWS = 20


def score_sales(model: PriceModel, sales: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """(id, label, prediction) for every sale whose numeric inputs are present, holdout included.

    The label is the recorded price and may be null; predictions are not clamped.
    """
    rows = scorable_rows(sales, spec).withColumn("label", F.col(spec.label).cast("double"))
    return model.predict(rows, [spec.key, "label"])


def train_and_save_ridge(sales: DataFrame, model_path: str, spec: FeatureSpec = DEFAULT_SPEC, overwrite: bool = False) -> PriceModel:
    """Fit the ridge model (λ = 1, α = 0) on the training rows and publish it with its holdout metrics."""
    model, data = fit_price_model(sales, *RIDGE, spec, TRAIN)
    metrics = metrics_table(data, RIDGE, data.evaluate([model.fit], "holdout")[0])
    model.save(sales.sparkSession, model_path, overwrite, metrics)
    return model


def batch_score_job(sales: DataFrame, model_path: str, out_path: str) -> DataFrame:
    """Load a saved model, score the sales and write the scored table; returns the written table."""
    model = PriceModel.load(sales.sparkSession, model_path)
    score_sales(model, sales).write.parquet(out_path)
    return sales.sparkSession.read.parquet(out_path)


def batch_score_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every house sale with the saved ridge model and write the scored table."""
    sales = read_table(spark, data_dir, "house_sales")
    run = new_output_path(spark, "batch-score")
    train_and_save_ridge(sales, f"{run}/model")
    return batch_score_job(sales, f"{run}/model", f"{run}/scored")


def preview(scored: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` scored rows by id (text order), then label (nulls first), then prediction.

    A top-n sort: each task keeps its own n best rows and one task merges them.
    """
    order = [F.col("id").asc(), F.col("label").asc_nulls_first(), F.col("prediction").asc()]
    return scored.orderBy(*order).limit(n)


def preview_scored_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable preview: the first 20 scored sales by id."""
    return preview(batch_score_sales(spark, data_dir))


def save_reload_job(sales: DataFrame, model_path: str, overwrite: bool = False) -> DataFrame:
    """Fit the ridge model, save it, load it back and score the sales with both.

    Both predictions come from the same projection over the same rows, so no
    join is needed to put them side by side.
    """
    model, _ = fit_price_model(sales, *RIDGE, DEFAULT_SPEC, TRAIN)
    model.save(sales.sparkSession, model_path, overwrite=overwrite)
    loaded = PriceModel.load(sales.sparkSession, model_path)
    rows = scorable_rows(sales)
    before = model.predict(rows, [*rows.columns], "prediction_before")
    both = loaded.predict(before, ["id", "prediction_before"], "prediction_after")
    return both


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the fitted and the reloaded ridge model, side by side."""
    sales = read_table(spark, data_dir, "house_sales")
    return save_reload_job(sales, new_output_path(spark, "model-save-reload"))


# DuckDB reference SQL: the ridge model solved in DuckDB (see training.ridge_model_sql), scoring the sales.
_SCORABLE_SQL = """,
scorable AS (
    SELECT * FROM house_sales
    WHERE bedrooms IS NOT NULL AND bathrooms IS NOT NULL AND sqft_living IS NOT NULL AND floors IS NOT NULL
)
"""

BATCH_SCORE_SALES_SQL = ridge_model_sql() + _SCORABLE_SQL + f"""
SELECT id, CAST(price AS DOUBLE) AS label, prediction FROM ({scored_rows_sql("scorable")})
"""

PREVIEW_SCORED_SALES_SQL = f"""
SELECT * FROM ({BATCH_SCORE_SALES_SQL}) ORDER BY id ASC, label ASC NULLS FIRST, prediction ASC LIMIT 20
"""

MODEL_SAVE_RELOAD_SQL = f"""
SELECT id, prediction AS prediction_before, prediction AS prediction_after FROM ({BATCH_SCORE_SALES_SQL})
"""
