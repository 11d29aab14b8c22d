"""The listing record and the model's feature specification.

A listing (a house for sale, or a recorded sale) has 21 flat, nullable fields.
Listing messages on the topic carry them as JSON; sales tables and CSV exports
carry them as columns. The price model reads a subset of them: four numeric
inputs and three categorical ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 21 listing fields in record order, with the type a listing message declares.
LISTING_FIELDS: tuple[tuple[str, str], ...] = (
    ("id", "STRING"),
    ("date", "DATE"),
    ("price", "INT"),
    ("bedrooms", "INT"),
    ("bathrooms", "DOUBLE"),
    ("sqft_living", "INT"),
    ("sqft_lot", "INT"),
    ("floors", "DOUBLE"),
    ("waterfront", "INT"),
    ("view", "INT"),
    ("condition", "INT"),
    ("grade", "INT"),
    ("sqft_above", "INT"),
    ("sqft_basement", "INT"),
    ("yr_built", "INT"),
    ("yr_renovated", "INT"),
    ("zipcode", "INT"),
    ("lat", "DOUBLE"),
    ("long", "DOUBLE"),
    ("sqft_living15", "INT"),
    ("sqft_lot15", "INT"),
)

LISTING_COLUMNS: tuple[str, ...] = tuple(name for name, _ in LISTING_FIELDS)
DECLARED_TYPES: dict[str, str] = dict(LISTING_FIELDS)

_SPARK_TYPES = {
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
}


def spark_type(type_name: str) -> T.DataType:
    """Spark data type for one of the SQL type names used in this package."""
    return _SPARK_TYPES[type_name]


def listing_schema(overrides: dict[str, str] | None = None) -> T.StructType:
    """StructType of the listing message, optionally with some field types replaced."""
    overrides = overrides or {}
    return T.StructType(
        [T.StructField(n, spark_type(overrides.get(n, t)), True) for n, t in LISTING_FIELDS]
    )


# Columns neither job feeds to the model; training also drops the key.
UNUSED_COLUMNS: tuple[str, ...] = ("date", "waterfront", "view", "yr_renovated", "lat", "long")


@dataclass(frozen=True)
class FeatureSpec:
    """Names the key, label, numeric inputs and categorical inputs of the price model.

    The feature vector is the numeric inputs in order, then one one-hot block per
    categorical column in order. The default describes the listing record.
    """

    key: str = "id"
    label: str = "price"
    numeric: tuple[str, ...] = ("bedrooms", "bathrooms", "sqft_living", "floors")
    categorical: tuple[str, ...] = ("grade", "condition", "zipcode")
    index_suffix: str = "_index"
    vector_suffix: str = "_vector"
    features_col: str = "features"
    prediction_col: str = "prediction"

    def index_col(self, name: str) -> str:
        return f"{name}{self.index_suffix}"

    def vector_col(self, name: str) -> str:
        return f"{name}{self.vector_suffix}"

    @property
    def index_cols(self) -> list[str]:
        return [self.index_col(c) for c in self.categorical]

    @property
    def vector_cols(self) -> list[str]:
        return [self.vector_col(c) for c in self.categorical]

    @property
    def required(self) -> tuple[str, ...]:
        """Columns that must be non-null for a row to train the model."""
        return (self.label, *self.numeric)


DEFAULT_SPEC = FeatureSpec()
