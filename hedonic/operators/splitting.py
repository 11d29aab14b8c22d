"""Training, validation and holdout splits.

The default split hashes the key with a salt, so it is repeatable, independent
of partitioning and order, and puts every row of one key on the same side (a
resale never straddles training and holdout). The random split reproduces an
unseeded 80/20 sample, drawn in one pass so that every row lands on exactly one
side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.functions.hashing import hash_bucket

HOLDOUT_SALT = "holdout:"
VALIDATION_SALT = "validation:"
DEFAULT_CUT = 80


def three_way_side(
    key: Column,
    cut: int = DEFAULT_CUT,
    holdout_salt: str = HOLDOUT_SALT,
    validation_salt: str = VALIDATION_SALT,
) -> Column:
    """'holdout' (about 20%), then 'validation' (about 16%) or 'fit' (about 64%) for the rest."""
    return (
        F.when(hash_bucket(holdout_salt, key) >= F.lit(cut), F.lit("holdout"))
        .when(hash_bucket(validation_salt, key) >= F.lit(cut), F.lit("validation"))
        .otherwise(F.lit("fit"))
    )


def with_holdout_split(df: DataFrame, key: str = "id", cut: int = DEFAULT_CUT) -> DataFrame:
    """Add ``bucket`` and ``side`` columns for the salted-hash 80/20 split."""
    return df.withColumn("bucket", hash_bucket(HOLDOUT_SALT, F.col(key))).withColumn(
        "side", F.when(F.col("bucket") >= F.lit(cut), F.lit("holdout")).otherwise(F.lit("train"))
    )


def random_side(holdout_fraction: float = 0.2, seed: int | None = None) -> Column:
    """'holdout' with probability ``holdout_fraction``, else 'train'; unseeded by default."""
    draw = F.rand() if seed is None else F.rand(seed)
    return F.when(draw < F.lit(holdout_fraction), F.lit("holdout")).otherwise(F.lit("train"))


def random_holdout_split(
    df: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Spark's random split into (train, holdout). Unseeded by default, as the trainer does.

    Each half is a separate sampled plan over the same input; prefer
    :func:`random_side` when both halves are consumed in one pass.
    """
    train, holdout = df.randomSplit(list(weights), seed)
    return train, holdout
