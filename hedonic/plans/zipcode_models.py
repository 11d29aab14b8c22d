"""A price model for each zip code, used where it beats the common one on sales that neither has seen.

The sales of a zip code reach its fit as sums by grade and condition, so a
zip code with a third of all sales is as small there as any other, and zip
codes are fitted side by side on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.operators.elastic_net import solve
from hedonic.operators.moments import grouped_sums, side_moments
from hedonic.operators.regression import RIDGE
from hedonic.operators.vocabulary import Vocabulary
from hedonic.plans.model import PriceModel, fit_price_model
from hedonic.schema import FeatureSpec
from hedonic.storage import new_output_path, new_version, publish, published_version, read_table

ZIPCODE = "zipcode"
OWN_MODELS = "zipcode INT, n_fit BIGINT, intercept DOUBLE, weights ARRAY<DOUBLE>"


def spec_within(spec: FeatureSpec) -> FeatureSpec:
    """The model inputs that differ within a zip code: all but the zip code."""
    return replace(spec, categorical=tuple(c for c in spec.categorical if c != ZIPCODE))


def fit_each_zipcode(rows: DataFrame, common: PriceModel, setting: tuple[float, float]) -> DataFrame:
    """Fit one model per zip code of ``rows``; null zip codes get none.

    ``weights`` has the numeric inputs first, then the categories in the order
    of the common model's vocabulary.
    """
    spec = spec_within(common.spec)
    vocab = Vocabulary(spec.categorical, tuple(common.vocab.labels_of(c) for c in spec.categorical))

    def fit(sums: pd.DataFrame) -> pd.DataFrame:
        moments = side_moments(sums.to_dict("records"), vocab, spec)
        fitted = solve(moments, *setting)
        row = (sums["_by"].iloc[0], moments.n, fitted.intercept, fitted.coefficients)
        return pd.DataFrame([row], columns=["zipcode", "n_fit", "intercept", "weights"])

    return grouped_sums(rows.where(F.col(ZIPCODE).isNotNull()), spec, ZIPCODE).groupBy("_by").applyInPandas(fit, OWN_MODELS)


def own_prediction(common: PriceModel) -> Column:
    """The prediction by ``intercept`` and ``weights``, over rows that the common model has indexed; null without them."""
    spec = spec_within(common.spec)
    total = F.col("intercept")
    for j, c in enumerate(spec.numeric):
        total = total + F.col(c) * F.get("weights", F.lit(j))
    start = len(spec.numeric)
    for c in spec.categorical:
        index, size = F.col(spec.index_col(c)).cast("int"), common.vocab.size(c)
        total = total + F.when(index < size, F.get("weights", index + start)).otherwise(0.0)
        start += size
    return total


def compare(rows: DataFrame, common: PriceModel, own: DataFrame) -> DataFrame:
    """Per zip code with a model of its own: the choice, made on validation rows, and the errors on holdout rows."""
    scored = common.transform(rows).join(own.drop("n_fit"), ZIPCODE).select(
        ZIPCODE, "side", F.col("price").alias("price"), F.col(common.spec.prediction_col).alias("common"), own_prediction(common).alias("own")
    )

    def rmse(side: str, prediction: str) -> Column:
        error = F.col("price") - F.col(prediction)
        return F.sqrt(F.avg(F.when(F.col("side") == side, error * error)))

    errors = scored.groupBy(ZIPCODE).agg(
        F.count_if(F.col("side") == "holdout").alias("n_holdout"),
        (rmse("validation", "own") < rmse("validation", "common")).alias("better"),
        rmse("holdout", "common").alias("common_rmse"),
        rmse("holdout", "own").alias("own_rmse"),
    )
    chosen = F.coalesce("better", F.lit(False))
    return own.join(errors, ZIPCODE, "left").select(
        ZIPCODE,
        "n_fit",
        F.coalesce("n_holdout", F.lit(0).cast("bigint")).alias("n_holdout"),
        chosen.alias("own_chosen"),
        "common_rmse",
        F.when(chosen, F.col("own_rmse")).otherwise(F.col("common_rmse")).alias("chosen_rmse"),
    )


@dataclass
class ZipcodeModels:
    """The common model, and those of the zip codes that chose their own."""

    common: PriceModel
    own: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ZipcodeModels":
        """Read the models last published at ``path``."""
        version = published_version(spark, path)
        if version is None:
            raise FileNotFoundError(f"no models were published at {path}")
        return cls(PriceModel.load(spark, f"{version}/common"), spark.read.parquet(f"{version}/own"))

    def predict(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` columns plus the prediction by the zip code's own model, or else by the common one."""
        scored = self.common.transform(rows).join(self.own.select(ZIPCODE, "intercept", "weights"), ZIPCODE, "left")
        name = self.common.spec.prediction_col
        return scored.select(*keep, F.coalesce(own_prediction(self.common), name).alias(name))


def train_zipcode_models_job(sales: DataFrame, path: str, setting: tuple[float, float] = RIDGE) -> DataFrame:
    """Fit, choose and publish the models at ``path`` for :meth:`ZipcodeModels.load`; returns the comparison per zip code.

    All models are fitted on the fit rows. A zip code chooses its own if that
    errs less on its validation rows. Holdout rows only measure the outcome.
    """
    spark = sales.sparkSession
    common, data = fit_price_model(sales, *setting, train_sides=("fit",))
    version = new_version(spark, path)
    common.save(spark, f"{version}/common")
    fit_each_zipcode(data.rows("fit"), common, setting).write.parquet(f"{version}/candidates")
    candidates = spark.read.parquet(f"{version}/candidates")
    compare(data.rows("validation", "holdout"), common, candidates).write.parquet(f"{version}/comparison")
    comparison = spark.read.parquet(f"{version}/comparison")
    candidates.join(comparison.where("own_chosen"), ZIPCODE, "left_semi").write.parquet(f"{version}/own")
    publish(spark, version)
    return comparison


def train_zipcode_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ridge models per zip code and report where they beat the common one."""
    return train_zipcode_models_job(read_table(spark, data_dir, "house_sales"), new_output_path(spark, "zipcode-models"))
