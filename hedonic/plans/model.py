"""The price model and the training data it is fitted on.

A model is the category vocabularies plus an intercept and one weight per
feature. It is stored as a Spark ML ``PipelineModel`` (one keep-mode
``StringIndexerModel`` per categorical column, then a ``SQLTransformer``
holding the linear predictor) together with a coefficient table and its
metrics, all in one folder on shared storage. That folder is the only artifact
that passes from training to scoring, and it publishes the vocabularies, the
feature layout and the coefficients to other jobs.

Each save writes a new version beside the earlier ones and publishes it with
one marker file at the end. So a job that loads the model gets one version
whole, also while a retraining writes the next one or after it broke off.

Training data is summarized once: the clean rows are split by key hash and
reduced, in a single grouped aggregation, to the vocabularies and per-side
moments (see :mod:`hedonic.operators.moments`). Every fit, grid point and
metric afterwards works from those moments on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.operators.cleaning import clean_rows
from hedonic.operators.elastic_net import LinearFit
from hedonic.operators.encoding import feature_layout
from hedonic.operators.evaluation import Scores
from hedonic.operators.moments import Moments, training_moments
from hedonic.operators.regression import (
    coefficient_table,
    fit_from_rows,
    predictor_stage,
)
from hedonic.operators.splitting import three_way_side
from hedonic.operators.tuning import GridPoint, evaluate_grid, fit_grid
from hedonic.operators.vocabulary import Vocabulary
from hedonic.schema import DEFAULT_SPEC, FeatureSpec
from hedonic.storage import new_version, publish, published_version

SIDES = ("fit", "validation", "holdout")
TRAIN = ("fit", "validation")


@dataclass
class PriceModel:
    """Vocabularies, linear fit and the scoring pipeline built from them."""

    vocab: Vocabulary
    fit: LinearFit
    spec: FeatureSpec = DEFAULT_SPEC
    pipeline: PipelineModel | None = field(default=None)
    version: str | None = None  # name of the stored version it was loaded from

    def __post_init__(self) -> None:
        if self.pipeline is None:
            stages = [*self.vocab.indexers(self.spec), predictor_stage(self.fit, self.vocab, self.spec)]
            self.pipeline = PipelineModel(stages)

    def transform(self, df: DataFrame) -> DataFrame:
        """Index columns and the prediction added to ``df``; a null numeric input raises."""
        return self.pipeline.transform(df)

    def predict(self, df: DataFrame, keep: list[str], prediction: str | None = None) -> DataFrame:
        """``keep`` columns plus the prediction (renamed if asked)."""
        scored = self.pipeline.transform(df)
        return scored.select(*keep, F.col(self.spec.prediction_col).alias(prediction or self.spec.prediction_col))

    def coefficients(self, spark: SparkSession) -> DataFrame:
        return coefficient_table(spark, self.fit, self.vocab, self.spec)

    def layout(self, spark: SparkSession) -> DataFrame:
        return feature_layout(spark, self.vocab, self.spec)

    def save(self, spark: SparkSession, path: str, overwrite: bool = False, metrics: DataFrame | None = None) -> str:
        """Publish the model at ``path``, with its metrics if there are any.

        A model that is already there is an error unless ``overwrite``, which
        replaces it for all later loads. If anything fails before the end,
        nothing changes for readers.
        """
        if not overwrite and published_version(spark, path):
            raise FileExistsError(f"there is a model at {path}; pass overwrite=True to replace it")
        version = new_version(spark, path)
        self.pipeline.save(f"{version}/pipeline")
        self.coefficients(spark).coalesce(1).write.parquet(f"{version}/coefficients")
        if metrics is not None:
            metrics.coalesce(1).write.parquet(f"{version}/metrics")
        publish(spark, version)
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str, spec: FeatureSpec = DEFAULT_SPEC) -> "PriceModel":
        """Read the model published at ``path``; scoring uses the stored pipeline as written."""
        version = _published(spark, path)
        pipeline = PipelineModel.load(f"{version}/pipeline")
        indexers = [s for s in pipeline.stages if isinstance(s, StringIndexerModel)]
        vocab = Vocabulary(tuple(s.getInputCol() for s in indexers), tuple(tuple(s.labels) for s in indexers))
        fit = fit_from_rows(spark.read.parquet(f"{version}/coefficients").collect())
        return cls(vocab, fit, spec, pipeline, version.rsplit("/", 1)[1])


def _published(spark: SparkSession, path: str) -> str:
    version = published_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no model was published at {path}")
    return version


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """The metrics published with the model at ``path``."""
    return spark.read.parquet(f"{_published(spark, path)}/metrics")


@dataclass
class TrainingData:
    """Clean rows with their split side, the vocabulary, and the moments that every fit and score comes from."""

    sided: DataFrame
    vocab: Vocabulary
    moments: dict[str, Moments]
    spec: FeatureSpec = DEFAULT_SPEC

    def rows(self, *sides: str) -> DataFrame:
        return self.sided.where(F.col("side").isin(*sides))

    def pooled(self, *sides: str) -> Moments:
        out = self.moments[sides[0]]
        for s in sides[1:]:
            out = out.combine(self.moments[s])
        return out

    def count(self, *sides: str) -> int:
        return sum(self.moments[s].n for s in sides)

    def fit_grid(self, grid: list[GridPoint], sides: tuple[str, ...]) -> list[LinearFit]:
        """One fit per grid point on the ``sides`` rows, in grid order."""
        return fit_grid(self.pooled(*sides), grid)

    def evaluate(self, fits: list[LinearFit], side: str) -> list[Scores]:
        """Count and error sums of every fit over the rows of one side."""
        return evaluate_grid(fits, self.moments[side])

    def fit(self, reg_param: float, elastic_net_param: float, sides: tuple[str, ...] = TRAIN) -> PriceModel:
        point = GridPoint(0, float(reg_param), float(elastic_net_param))
        return PriceModel(self.vocab, self.fit_grid([point], sides)[0], self.spec)


def prepare_training(sales: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> TrainingData:
    """Clean, split, learn vocabularies on all clean rows and summarize each side, in one grouped aggregation."""
    sided = clean_rows(sales, spec).withColumn("side", three_way_side(F.col(spec.key)))
    vocab, moments = training_moments(sided, SIDES, spec)
    return TrainingData(sided, vocab, moments, spec)


def fit_price_model(
    sales: DataFrame,
    reg_param: float,
    elastic_net_param: float,
    spec: FeatureSpec = DEFAULT_SPEC,
    train_sides: tuple[str, ...] = TRAIN,
) -> tuple[PriceModel, TrainingData]:
    """Fit one (λ, α) setting on the ``train_sides`` rows; vocabularies come from all clean rows."""
    data = prepare_training(sales, spec)
    return data.fit(reg_param, elastic_net_param, train_sides), data
