"""Challenge the linear price model with an ensemble of decision trees.

A random forest, whose trees grow side by side in one pass a level, learns from
the linear model's training rows, and both score the same holdout. Categories are replaced by their mean training price, so any
number of zip codes fits, and a null or unseen one gets a value of its own.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, TargetEncoder, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.operators.evaluation import regression_metrics
from hedonic.operators.regression import RIDGE
from hedonic.plans.model import TRAIN, fit_price_model
from hedonic.schema import DEFAULT_SPEC, FeatureSpec
from hedonic.storage import new_output_path, read_table

#: Weight of the overall mean price in a category's, in rows.
SMOOTHING = 5.0


def tree_pipeline(spec: FeatureSpec = DEFAULT_SPEC, trees: int = 40, depth: int = 8) -> Pipeline:
    """Mean prices of the categories, then a random forest; adds ``tree_prediction``."""
    means = [f"{c}_mean_price" for c in spec.categorical]
    # The encoder marks its results as categories; an expression makes them plain numbers, which trees can order.
    as_numbers = SQLTransformer(statement=f"SELECT *, {', '.join(f'{c} + 0D AS {c}_number' for c in means)} FROM __THIS__")
    return Pipeline(stages=[
        TargetEncoder(
            inputCols=[*spec.categorical], outputCols=means, labelCol="label", targetType="continuous", handleInvalid="keep", smoothing=SMOOTHING
        ),
        as_numbers,
        VectorAssembler(inputCols=[*spec.numeric, *(f"{c}_number" for c in means)], outputCol="tree_features"),
        RandomForestRegressor(
            featuresCol="tree_features",
            labelCol="label",
            predictionCol="tree_prediction",
            numTrees=trees,
            maxDepth=depth,
            minInstancesPerNode=2,
            featureSubsetStrategy="0.6",
            maxBins=64,
            seed=1,
        ),
    ])


def challenge_job(sales: DataFrame, out_path: str, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Fit both models on the training rows and score the holdout with both: id, label and the two predictions.

    Saves the challenger to ``out_path``/model, the scored holdout to
    ``out_path``/holdout and one row per model (model, n, r2, rmse) to
    ``out_path``/metrics.
    """
    spark = sales.sparkSession
    linear, data = fit_price_model(sales, *RIDGE, spec, TRAIN)
    label = F.col(spec.label).cast("double")
    inputs = [*spec.numeric, *spec.categorical]
    tree_pipeline(spec).fit(data.rows(*TRAIN).select(label.alias("label"), *inputs)).write().save(f"{out_path}/model")
    challenger = PipelineModel.load(f"{out_path}/model")
    scored = linear.predict(data.rows("holdout").withColumn("label", label), [spec.key, "label", *inputs], "linear_prediction")
    challenger.transform(scored).select(spec.key, "label", "linear_prediction", "tree_prediction").write.parquet(f"{out_path}/holdout")
    holdout = spark.read.parquet(f"{out_path}/holdout")
    metrics = [
        regression_metrics(holdout, prediction=f"{name}_prediction").select(F.lit(name).alias("model"), "n", "r2", "rmse") for name in ("linear", "tree")
    ]
    metrics[0].unionByName(metrics[1]).write.parquet(f"{out_path}/metrics")
    return holdout


def tree_model_challenge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set a random forest against the ridge model on the holdout of the whole house_sales table."""
    return challenge_job(read_table(spark, data_dir, "house_sales"), new_output_path(spark, "tree-challenge"))
