"""Score documents for toxicity with a factorization machine over hashed terms.

Terms are the distinct words of a text and their first letters, so inflected
forms share evidence. The machine gives every term a weight and a small factor
vector; products of factors score pairs of terms, such as an insult beside a
mention of a group, that single weights miss.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm.labels import in_fold, labelled_texts
from hedonic.storage import read_table

#: Buckets that terms are hashed into, and how many of them the machine uses.
HASH_BUCKETS, MODEL_BUCKETS = 1 << 20, 2000
#: A bucket needs this many labelled documents to be used.
LEAST_DOCUMENTS = 5
#: Labelled documents the machine is fitted on at most (a uniform sample by hash of the id).
SAMPLE_DOCUMENTS = 20_000
#: The sample's vectors are small; few partitions keep each pass of the fit short.
SAMPLE_PARTITIONS = 6
PREFIX_LETTERS = 4
THRESHOLD = 0.3

_TERMS = f"""
    transform(array_distinct(split(lower(text), '[^\\\\p{{L}}]+')), w -> array(w, concat(substring(w, 1, {PREFIX_LETTERS}), '*')))"""


def hashed_terms(texts: DataFrame) -> DataFrame:
    """Add ``terms``: the distinct hash buckets, as text, of each text's words and word beginnings."""
    return texts.withColumn("terms", F.expr(f"array_distinct(transform(flatten({_TERMS}), t -> cast(pmod(xxhash64(t), {HASH_BUCKETS}) as string)))"))


def informative_buckets(terms: DataFrame, keep: int = MODEL_BUCKETS, least: int = LEAST_DOCUMENTS) -> list[str]:
    """The buckets whose presence depends most on the label, by the chi-squared statistic of their 2x2 table."""
    totals = terms.agg(F.count("*").alias("n"), F.sum("label").alias("n1")).first()
    n, n1 = float(totals["n"]), float(totals["n1"] or 0)
    counts = terms.select("label", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").cast("double").alias("with"), F.sum("label").cast("double").alias("toxic")
    )
    skew = F.col("toxic") * n - F.col("with") * n1
    spread = F.col("with") * (n - F.col("with") + 0.5)
    best = counts.where(F.col("with") >= least).orderBy((skew * skew / spread).desc(), "term").limit(keep)
    return [r["term"] for r in best.select("term").collect()]


def fit(
    labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS, keep: int = MODEL_BUCKETS, least: int = LEAST_DOCUMENTS
) -> PipelineModel | None:
    """Fit the machine to texts with labels 0 and 1; None unless both labels occur.

    It learns from about ``sample`` documents at most, and from the ``keep``
    buckets of terms that tell most about the label, each in at least ``least`` of
    these documents. Other terms do not count in a score.
    """
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    share = min(1.0, sample / sum(counts.values()))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    terms = hashed_terms(chosen).select("terms", "label").persist()
    buckets = informative_buckets(terms, keep, least)
    if not buckets:
        terms.unpersist()
        return None
    vectorizer = CountVectorizerModel.from_vocabulary(buckets, inputCol="terms", outputCol="features")
    vectorizer.setBinary(True)
    vectors = vectorizer.transform(terms).select("features", "label").coalesce(SAMPLE_PARTITIONS)
    machine = FMClassifier(factorSize=4, stepSize=0.05, maxIter=60, regParam=1e-4, seed=1).fit(vectors)
    terms.unpersist()
    return PipelineModel([vectorizer, machine])


def score_rows(docs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Each row of ``docs``, with all its columns, as the struct ``row`` beside its score (0 to 1).

    ``docs`` needs text; a null one counts as empty. Repeated rows are scored
    alike, and long texts whole. Without a model, when no labels were there to
    learn from, every score is 0.
    """
    texts = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    if model is None:
        return texts.select("row", F.lit(0.0).alias("score"))
    scored = model.transform(hashed_terms(texts).select("row", "terms"))
    return scored.select("row", vector_to_array("probability")[1].alias("score"))


def score(docs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """doc_id and score of each document; see :func:`score_rows`."""
    return score_rows(docs.select("doc_id", "text"), model).select("row.doc_id", "score")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole documents table with a model learned from the labels of three quarters of the ids."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = in_fold(4, 2)
    scored = score(docs, fit(labelled_texts(docs, labels, "toxic", held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
