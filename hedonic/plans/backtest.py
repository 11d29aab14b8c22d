"""Backtest the price model over time: each quarter's sales against a model of all earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.functions.dates import sale_day
from hedonic.operators.cleaning import clean_rows
from hedonic.operators.elastic_net import scores, solve
from hedonic.operators.moments import training_moments
from hedonic.operators.regression import RIDGE
from hedonic.schema import DEFAULT_SPEC, FeatureSpec
from hedonic.storage import read_table


def backtest_by_quarter(sales: DataFrame, setting: tuple[float, float] = RIDGE, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per quarter but the first: quarter_start, n_train, n_test, r2 and rmse.

    One pass sums the moments of every quarter; adding up those of earlier
    quarters gives each model without reading the sales again. A category that
    only later sales have is constant in the earlier ones, so it has no weight.
    """
    rows = clean_rows(sales, spec).withColumn("side", F.trunc(sale_day(F.col("date")), "quarter").cast("string")).where("side is not null")
    quarters = sorted(r["side"] for r in rows.select("side").distinct().collect())
    _, moments = training_moments(rows, tuple(quarters), spec)
    tested, past = [], None
    for quarter in quarters:
        if past is not None:
            result = scores(solve(past, *setting), moments[quarter])
            tested.append((quarter, past.n, result.n, result.r2 if result.sst else float("-inf"), result.rmse))
        past = moments[quarter] if past is None else past.combine(moments[quarter])
    result = sales.sparkSession.createDataFrame(tested, "quarter_start STRING, n_train BIGINT, n_test BIGINT, r2 DOUBLE, rmse DOUBLE")
    return result.withColumn("quarter_start", F.to_date("quarter_start"))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the ridge model over the whole house_sales table."""
    return backtest_by_quarter(read_table(spark, data_dir, "house_sales"))
