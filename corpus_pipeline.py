"""Prepare a corpus for training: filter, deduplicate, decontaminate and tokenize documents.

Each stage is a function of (spark, docs, data_dir). It works on every document
that the stage before kept; its result is written to the shared folder and read
back as the next one's input. All stages but the last return the columns of
``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm import byte_bpe, decontamination, exact_dedup, near_dedup, toxicity
from hedonic.llm.labels import labelled_texts
from hedonic.llm.tables import document_key, saved
from hedonic.storage import new_output_path, read_table


def keep(docs: DataFrame, decisions: DataFrame, key: Column | None = None) -> DataFrame:
    """The rows of ``docs`` whose key is in ``decisions`` as document_key; rows that share only their doc_id are told apart."""
    keyed = docs.select((document_key() if key is None else key).alias("document_key"), F.struct("*").alias("row"))
    return keyed.join(decisions.select("document_key").distinct(), "document_key", "left_semi").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that a model learned from the labelled ones calls toxic."""
    labels = read_table(spark, data_dir, "labels")
    model = toxicity.fit(labelled_texts(docs, labels, "toxic", F.lit(False)))
    return toxicity.score_rows(docs, model).where(F.col("score") < toxicity.THRESHOLD).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside, also where rows repeat their doc_id."""
    index = exact_dedup.DigestIndex(spark, new_output_path(spark, "digest-index"))
    kept = exact_dedup.deduplicate(docs, index).where("kept").groupBy(F.xxhash64("doc_id", "text_sha256").alias("document_key"))
    kept = saved(kept.agg(F.count("*").alias("copies")), "kept-texts")
    key = F.xxhash64("doc_id", F.sha2(exact_dedup.without_white_space(F.coalesce("text", F.lit(""))), 256))
    longest = F.max_by(F.struct(*docs.columns), F.struct(F.char_length("text"), "text"))
    repeated = keep(docs, kept.where("copies > 1"), key).groupBy(key.alias("key")).agg(longest.alias("row")).select("row.*")
    return keep(docs, kept.where("copies = 1"), key).union(repeated)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep(docs, near_dedup.near_duplicates(docs).where("kept"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain a passage of the benchmark."""
    return decontamination.mark_rows(docs, read_table(spark, data_dir, "benchmark")).where("n_hit = 0").select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that is left, and a digest of what they decode to: doc_id, ids, decoded_sha256."""
    return byte_bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.MULTILINGUAL_RANKS))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
