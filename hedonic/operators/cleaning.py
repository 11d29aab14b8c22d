"""Which sales the trainer may use, and why the others are left out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedonic.schema import DEFAULT_SPEC, FeatureSpec


def clean_rows(sales: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows whose label and numeric inputs are all non-null; repeats are kept.

    A null numeric input would make feature assembly fail and a null label would
    make fitting fail. Null categories are fine: they encode as unseen. The
    filter is a conjunction of IS NOT NULL tests, so it reaches the Parquet scan.
    """
    cond = F.lit(True)
    for c in spec.required:
        cond = cond & F.col(c).isNotNull()
    return sales.where(cond)


def scorable_rows(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows whose numeric inputs are all non-null, so the model can score them (label not needed)."""
    cond = F.lit(True)
    for c in spec.numeric:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def rejected_training_rows(sales: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows the trainer must leave out: key and the first null required column, in spec order."""
    reason = F.lit(None).cast("string")
    for c in reversed(spec.required):
        reason = F.when(F.col(c).isNull(), F.lit(c)).otherwise(reason)
    return sales.select(F.col(spec.key).alias(spec.key), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
