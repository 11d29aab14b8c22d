"""Category vocabularies: the values of each categorical column, most frequent first.

A vocabulary is learned with one pass over the rows: the categorical columns
are unpivoted into (column_name, value) pairs and counted. The count is a
partial aggregation, so a hot value (one zip code holding a third of the rows)
is pre-counted inside every task and only one row per distinct value and task
is shuffled. The result has one row per distinct value, which is small and
bounded by the number of categories, not by the data; only that reaches the
driver, and its size is checked before it is collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.schema import DEFAULT_SPEC, FeatureSpec

# Largest vocabulary (summed over the categorical columns) that is collected to the driver.
MAX_VOCABULARY = 1_000_000


def category_pairs(df: DataFrame, columns: tuple[str, ...], only_when: str | None = None) -> DataFrame:
    """Unpivot categorical columns to (column_name, value) rows; values as text, nulls kept.

    ``only_when`` names a boolean column; rows where it is not true give no pairs.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    if only_when is not None:
        pairs = F.when(F.col(only_when), pairs)
    return df.select(F.explode(pairs).alias("p")).select("p.column_name", "p.value")


def category_vocabulary(rows: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per (column_name, value): n rows hold it, idx its rank from 0.

    Values are the column cast to text (integers as integer text). Rank is by
    count descending, then by text ascending, so "10" precedes "9". Null values
    are not part of a vocabulary.
    """
    counts = (
        category_pairs(rows, spec.categorical)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rank = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.select(
        "column_name", "value", "n", (F.row_number().over(rank) - 1).cast("int").alias("idx")
    )


@dataclass(frozen=True)
class Vocabulary:
    """The learned labels of each categorical column, in index order."""

    columns: tuple[str, ...]
    labels: tuple[tuple[str, ...], ...]

    def labels_of(self, column: str) -> tuple[str, ...]:
        return self.labels[self.columns.index(column)]

    def size(self, column: str) -> int:
        return len(self.labels_of(column))

    @property
    def total(self) -> int:
        return sum(len(x) for x in self.labels)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The vocabulary as (column_name, value, idx) rows, without counts."""
        rows = [(c, v, i) for c, labels in zip(self.columns, self.labels) for i, v in enumerate(labels)]
        return spark.createDataFrame(rows, "column_name STRING, value STRING, idx INT")

    def indexers(self, spec: FeatureSpec = DEFAULT_SPEC, handle_invalid: str = "keep") -> list[StringIndexerModel]:
        """One fitted StringIndexerModel per column, for these labels.

        With ``keep``, null and unseen values share the extra index k.
        """
        return [
            StringIndexerModel.from_labels(
                list(labels), inputCol=c, outputCol=spec.index_col(c), handleInvalid=handle_invalid
            )
            for c, labels in zip(self.columns, self.labels)
        ]

    def index(self, df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, handle_invalid: str = "keep") -> DataFrame:
        """Add the ``<col>_index`` columns to ``df``."""
        for indexer in self.indexers(spec, handle_invalid):
            df = indexer.transform(df)
        return df


def collect_vocabulary(vocab: DataFrame, columns: tuple[str, ...], limit: int = MAX_VOCABULARY) -> Vocabulary:
    """Bring a vocabulary frame to the driver after checking its size."""
    rows = vocab.select("column_name", "value", "idx").limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"vocabulary has more than {limit} values; it is too large to publish with a model")
    labels = []
    for c in columns:
        mine = sorted((r["idx"], r["value"]) for r in rows if r["column_name"] == c)
        labels.append(tuple(v for _, v in mine))
    return Vocabulary(tuple(columns), tuple(labels))


def learn_vocabulary(rows: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> Vocabulary:
    """Learn and collect the vocabulary of ``spec.categorical`` over ``rows``."""
    return collect_vocabulary(category_vocabulary(rows, spec), spec.categorical)


# Vocabularies up to this many values are tested with an in-list inside the scan;
# larger ones are broadcast and joined (their size is bounded by MAX_VOCABULARY).
INLINE_MEMBERSHIP = 10_000


def vocabulary_frame(spark: SparkSession, labels: dict[str, list[str]] | Vocabulary) -> DataFrame:
    """(column_name, value) rows of a vocabulary."""
    if isinstance(labels, Vocabulary):
        labels = {c: list(labels.labels_of(c)) for c in labels.columns}
    rows = [(c, v) for c, values in labels.items() for v in values]
    return spark.createDataFrame(rows, "column_name STRING, value STRING")


def split_by_membership(pairs: DataFrame, labels: dict[str, list[str]]) -> tuple[DataFrame, DataFrame]:
    """(known, unknown) rows of a (column_name, value) frame against per-column label lists.

    Small vocabularies become an in-list test inside the scan; large ones a
    broadcast semi/anti join. A null value is never known.
    """
    total = sum(len(v) for v in labels.values())
    if total <= INLINE_MEMBERSHIP:
        known = F.lit(False)
        for c, values in labels.items():
            known = known | ((F.col("column_name") == F.lit(c)) & F.col("value").isin(list(values)))
        known = F.coalesce(known, F.lit(False))
        return pairs.where(known), pairs.where(~known)
    vocab = F.broadcast(vocabulary_frame(pairs.sparkSession, labels))
    keys = ["column_name", "value"]
    return pairs.join(vocab, keys, "left_semi"), pairs.join(vocab, keys, "left_anti")
