"""Regression metrics computed in one aggregation pass.

R² = 1 − Σ(y−ŷ)² / Σ(y−ȳ)² and RMSE = sqrt(mean((y−ŷ)²)). Both come from the
same pass: the row count, the sum of squared errors and the population
variance of the label (a mergeable, numerically stable moment), so evaluating
a model costs one scan however many metrics are asked for, and evaluating many
models over the same rows costs one scan too.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _r2(sse: Column, sst: Column) -> Column:
    # A constant label with any error gives -inf, and with none 0/0 = NaN.
    return (
        F.when(sst != F.lit(0.0), F.lit(1.0) - sse / sst)
        .when(sse > F.lit(0.0), F.lit(float("-inf")))
        .otherwise(F.lit(float("nan")))
    )


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, r2, rmse over ``df``. An empty input raises when the row is computed."""
    y = F.col(label).cast("double")
    err = y - F.col(prediction)
    moments = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("sst"),
    )
    n = F.col("n")
    guarded = F.when(n > F.lit(0), F.col("sse")).otherwise(
        F.raise_error(F.lit("cannot evaluate a model on zero rows")).cast("double")
    )
    return moments.select(
        n.cast("long").alias("n"),
        _r2(guarded, F.col("sst")).alias("r2"),
        F.sqrt(guarded / n).alias("rmse"),
    )


@dataclass(frozen=True)
class Scores:
    """Count and error sums of one model over one set of rows."""

    n: int
    sse: float
    sst: float

    @property
    def r2(self) -> float:
        if self.n == 0:
            raise ValueError("cannot evaluate a model on zero rows")
        if self.sst != 0.0:
            return 1.0 - self.sse / self.sst
        return float("-inf") if self.sse > 0.0 else float("nan")

    @property
    def rmse(self) -> float:
        if self.n == 0:
            raise ValueError("cannot evaluate a model on zero rows")
        return math.sqrt(self.sse / self.n)

