"""Reports built on the price model: current valuations, asking-price gaps, per-market errors.

All three group with partial aggregation (a hot zip code or a listing repeated
many times is pre-combined inside every task) and need no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.operators.regression import RIDGE
from hedonic.plans.model import fit_price_model
from hedonic.plans.routing import classify_messages
from hedonic.plans.training import holdout_predictions, ridge_model_sql, scored_rows_sql
from hedonic.storage import read_table, spread


def scored_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scorable listing record with its asking price, zip code, broker position and valuation."""
    sales = read_table(spark, data_dir, "house_sales")
    model, _ = fit_price_model(sales, *RIDGE)
    messages = spread(read_table(spark, data_dir, "listing_messages"))
    keys = ("msg_id", "kafka_ts", "kafka_partition", "kafka_offset")
    classified = classify_messages(messages, keys).where(F.col("reason").isNull())
    return model.predict(classified, [*keys, "id", "price", "zipcode"])


def current_valuations(scored: DataFrame) -> DataFrame:
    """Per listing id: its latest scorable record (by broker time, partition, offset) and how many it had."""
    order = F.struct("kafka_ts", "kafka_partition", "kafka_offset")
    latest = F.max_by(F.struct("msg_id", "price", "prediction"), order)
    return (
        scored.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(latest.alias("l"), F.count(F.lit(1)).alias("n_records"))
        .select(
            "id",
            F.col("l.msg_id").alias("msg_id"),
            F.col("l.price").alias("asking_price"),
            F.col("l.prediction").alias("prediction"),
            "n_records",
        )
    )


def current_listing_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's current valuation of each listing on the topic: its latest scorable record."""
    return current_valuations(scored_listings(spark, data_dir))


def price_gaps(scored: DataFrame) -> DataFrame:
    """Per zip code: listings, mean asking price, mean valuation, mean gap and median asking/valuation ratio."""
    asking = F.col("price").cast("double")
    return (
        scored.where(F.col("price").isNotNull())
        .groupBy("zipcode")
        .agg(
            F.count(F.lit(1)).alias("n_listings"),
            F.avg(asking).alias("mean_asking"),
            F.avg("prediction").alias("mean_prediction"),
            F.avg(asking - F.col("prediction")).alias("mean_gap"),
            F.percentile_approx(asking / F.col("prediction"), 0.5, 10_000).alias("median_ratio"),
        )
    )


def listing_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far asking prices on the topic sit from the model's valuations, per zip code."""
    return price_gaps(scored_listings(spark, data_dir))


def errors_by_zipcode(predictions: DataFrame) -> DataFrame:
    """Per zip code: holdout rows, RMSE and mean residual (label − prediction)."""
    residual = F.col("label") - F.col("prediction")
    return predictions.groupBy("zipcode").agg(
        F.count(F.lit(1)).alias("n_holdout"),
        F.sqrt(F.avg(residual * residual)).alias("rmse"),
        F.avg(residual).alias("mean_residual"),
    )


def holdout_error_by_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the ridge model is least accurate: holdout RMSE and bias per zip code."""
    scored = holdout_predictions(read_table(spark, data_dir, "house_sales"), RIDGE, extra=("zipcode",))
    return errors_by_zipcode(scored)


# DuckDB reference SQL: per-zip holdout errors of the ridge model solved in DuckDB.
HOLDOUT_ERROR_BY_ZIPCODE_SQL = ridge_model_sql() + f"""
SELECT zipcode, COUNT(*) AS n_holdout, sqrt(AVG((price - prediction) * (price - prediction))) AS rmse,
       AVG(price - prediction) AS mean_residual
FROM ({scored_rows_sql("holdout")}) GROUP BY zipcode
"""
