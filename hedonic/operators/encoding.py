"""Category indexing, one-hot encoding and feature assembly, with Spark ML stages.

Two encodings exist:

* keep (the model's): indexes come from a vocabulary learned on the training
  rows; null and unseen values get the extra index k, and one-hot blocks are k
  wide, so such values encode as an all-zero block. The model's predictor
  reads the index directly (one weight per block position); the assembled
  vectors here publish the same features as arrays.
* strict (the library call): a StringIndexer is fitted on the rows it encodes,
  a null is an error, and blocks are k - 1 wide with the last-ranked value
  encoded as all zeros.

All stages run as JVM expressions inside one projection; nothing shuffles.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, OneHotEncoderModel, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.operators.vocabulary import Vocabulary
from hedonic.schema import DEFAULT_SPEC, FeatureSpec


def one_hot_encoder(spec: FeatureSpec = DEFAULT_SPEC) -> OneHotEncoder:
    """One-hot encoder over the index columns, dropping the last category."""
    return OneHotEncoder(inputCols=spec.index_cols, outputCols=spec.vector_cols, dropLast=True)


def fit_one_hot(indexed: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> OneHotEncoderModel:
    """Fit the encoder; block widths come from the index columns' metadata, without a scan."""
    return one_hot_encoder(spec).fit(indexed)


def feature_assembler(spec: FeatureSpec = DEFAULT_SPEC) -> VectorAssembler:
    """Numeric inputs then the category blocks; a null numeric input raises."""
    return VectorAssembler(
        inputCols=[*spec.numeric, *spec.vector_cols], outputCol=spec.features_col, handleInvalid="error"
    )


def encode_keep(df: DataFrame, vocab: Vocabulary, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Add index and one-hot columns using a learned vocabulary (keep mode)."""
    indexed = vocab.index(df, spec)
    return fit_one_hot(indexed, spec).transform(indexed)


def assemble(df: DataFrame, vocab: Vocabulary, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Add the model's ``features`` vector to rows with non-null numeric inputs."""
    return feature_assembler(spec).transform(encode_keep(df, vocab, spec))


def vectors_as_arrays(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace ML vector columns with ARRAY<DOUBLE> columns of the same name."""
    return df.select(*[vector_to_array(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])


def strict_indexer(spec: FeatureSpec = DEFAULT_SPEC) -> StringIndexer:
    """StringIndexer over the categorical columns that rejects null and unseen values.

    Order is by frequency, descending, with ties in ascending text order.
    """
    return StringIndexer(
        inputCols=list(spec.categorical),
        outputCols=spec.index_cols,
        handleInvalid="error",
        stringOrderType="frequencyDesc",
    )


def encode_categoricals(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Fit strict indexers and the one-hot encoder on ``df`` and apply them in one step.

    The fitted models are discarded. A null category, or a column with a single
    value (a zero-width block), makes the job fail.
    """
    pipeline = Pipeline(stages=[strict_indexer(spec), one_hot_encoder(spec)])
    return pipeline.fit(df).transform(df)


def feature_layout(spark: SparkSession, vocab: Vocabulary, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """What each position of the feature vector stands for.

    Positions 0.. are the numeric inputs (no category value), then each
    categorical column's block with its values in vocabulary order.
    """
    return spark.createDataFrame(
        layout_rows(vocab, spec), "position INT, source_column STRING, category_value STRING"
    )


def layout_rows(vocab: Vocabulary, spec: FeatureSpec = DEFAULT_SPEC) -> list[tuple[int, str, str | None]]:
    """The feature layout as plain tuples (position, source_column, category_value)."""
    rows: list[tuple[int, str, str | None]] = [(i, c, None) for i, c in enumerate(spec.numeric)]
    for c in spec.categorical:
        for v in vocab.labels_of(c):
            rows.append((len(rows), c, v))
    return rows
