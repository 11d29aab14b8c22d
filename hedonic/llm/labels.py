"""Split labelled documents into learning and held-out rows by a hash of their id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The most labels that a classifier learns from, so that they can be broadcast and no text is shuffled.
MOST_LABELS = 100_000


def in_fold(folds: int, fold: int) -> Column:
    """Whether crc32 of the doc_id's text falls into a fold; false for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, most: int = MOST_LABELS) -> DataFrame:
    """Text and label (0 or 1) of the labelled documents that are not held out, for ``most`` labels picked by hash of the id."""
    known = labels.where(F.col(label).isin(0, 1) & ~held_out).select("doc_id", F.col(label).cast("int").alias("label"))
    known = F.broadcast(known.orderBy(F.xxhash64("doc_id")).limit(most))
    return docs.select("doc_id", "text").join(known, "doc_id").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label")
