"""Column selections the two jobs apply before encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from hedonic.functions.json_codec import reply_struct
from hedonic.schema import UNUSED_COLUMNS


def training_projection(df: DataFrame, key: str = "id", label: str = "price") -> DataFrame:
    """Drop the key and unused fields and rename the price to ``label``.

    Dropping a missing column does nothing, so any listing-shaped table works.
    The remaining columns keep their order.
    """
    return df.drop(key, *UNUSED_COLUMNS).withColumnRenamed(label, "label")


def scoring_projection(df: DataFrame, label: str = "price") -> DataFrame:
    """Like :func:`training_projection` but keeps the key, which the replies echo."""
    return df.drop(*UNUSED_COLUMNS).withColumnRenamed(label, "label")


def struct_flatten(df: DataFrame, struct_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Expand a struct column to top-level columns, after the ``keep`` columns."""
    return df.select(*keep, f"{struct_col}.*")


def struct_pack(key: Column, prediction: Column) -> Column:
    """The reply struct: key then prediction, in that order (what the reply JSON encodes)."""
    return reply_struct(key, prediction)
