"""Exact deduplication against a persistent digest index.

The index is a table with one row per distinct text, bucketed and sorted by
the SHA-256 digest of the text without white space. A new batch is first
reduced to one row per digest (partial aggregation, so a text copied millions
of times costs one row per task), then sort-merge anti-joined with the index,
and only the digests it adds are appended. Texts themselves are never shuffled.
"""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm.tables import saved
from hedonic.storage import new_output_path, path_exists, read_table

#: The characters that do not count when two texts are compared.
WHITE_SPACE = (" ", "\t", "\n", "\x0b", "\f", "\r")


def without_white_space(text: Column) -> Column:
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, code points and digest of each text; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id", F.char_length(text).cast("long").alias("n_chars"), F.sha2(without_white_space(text), 256).alias("text_sha256")
    )


class DigestIndex:
    """The digests of all texts accepted so far, in a bucketed table under ``location``.

    A later session that opens the same location goes on with the same index.
    The number of buckets is fixed when the index is made, and stored with it.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self.spark, self.files = spark, f"{location}/digests"
        self.table = f"digest_index_{md5(location.encode()).hexdigest()}"
        if not path_exists(spark, f"{location}/buckets/_SUCCESS"):
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            spark.range(1).select(F.lit(buckets).alias("buckets")).write.mode("overwrite").parquet(f"{location}/buckets")
        buckets = spark.read.schema("buckets INT").parquet(f"{location}/buckets").first()["buckets"]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (text_sha256 STRING, keep_id BIGINT, group_size BIGINT) USING parquet "
            f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS LOCATION '{self.files}'"
        )

    def add(self, digests: DataFrame) -> None:
        """Append the digests that the index lacks, each with the row that stays: the longest text, then the smallest doc_id, null last."""
        longest = F.min(F.struct((-F.col("n_chars")).alias("order"), F.isnull("doc_id").alias("no_id"), "doc_id"))["doc_id"]
        groups = digests.groupBy("text_sha256").agg(longest.alias("keep_id"), F.count("*").alias("group_size"))
        known = self.spark.table(self.table).select("text_sha256")
        # Saved first: Spark would otherwise move the join below the aggregation and shuffle every copy.
        saved(groups, "digest-groups").join(known.hint("merge"), "text_sha256", "left_anti").write.insertInto(self.table)

    def entries(self) -> DataFrame:
        """The index as plain files, so that joins with it can split a hot digest over tasks."""
        return self.spark.read.schema("text_sha256 STRING, keep_id BIGINT, group_size BIGINT").parquet(self.files)


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add a batch of documents to the index and say for each one whether it stays.

    ``docs`` needs doc_id and text; other columns are ignored. Texts are equal
    when they are identical without white space (null counts as empty). Returns
    one row per document: doc_id, keep_id (the document that stays for this
    text, possibly from an earlier batch), group_size (equal texts in the batch
    that brought the text), kept and text_sha256. Adding a batch again gives
    the same answer, and rows that repeat a doc_id and text get the same one. A
    row without a doc_id stays only where no equally long copy has one. Long texts
    count whole.
    """
    digests = saved(text_digests(docs), "digests")
    index.add(digests)
    return digests.join(index.entries(), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the whole documents table against a new index."""
    return deduplicate(read_table(spark, data_dir, "documents"), DigestIndex(spark, new_output_path(spark, "digest-index")))
