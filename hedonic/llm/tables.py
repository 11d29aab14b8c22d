"""Tables that a job writes for itself between its steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.storage import new_output_path

#: Rows of 64 bits each in the filter of :func:`likely_members` at most; it takes some 40 MB of a task's memory.
MOST_FILTER_WORDS = 1_000_000


def document_key() -> Column:
    """A number that tells rows apart by doc_id and text, either of which can be null."""
    return F.xxhash64("doc_id", "text")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to a new folder of the shared storage and read it back.

    This cuts the lineage, survives lost executors, and gives later joins a
    plain file scan, whose skewed keys Spark can split.
    """
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def likely_members(rows: DataFrame, key: str, members: DataFrame) -> DataFrame:
    """Leave out most rows whose ``key``, a hash, is not in ``members``, so that a join need not shuffle them.

    Every member passes. The filter is a bitmap of bounded size, with eight bits
    for each member as long as they fit; beyond that more rows pass in vain.
    """
    words = min(MOST_FILTER_WORDS, 1 + members.count() // 8)

    def place(column: str) -> Column:
        return F.pmod(F.col(column), F.lit(64 * words))

    bits = members.select(place(key).alias("place")).groupBy(F.expr("place div 64").alias("filter_word"))
    bits = bits.agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("filter_bits"))
    marked = rows.withColumn("filter_place", place(key)).withColumn("filter_word", F.expr("filter_place div 64"))
    passed = marked.join(F.broadcast(bits), "filter_word").where("getbit(filter_bits, cast(filter_place % 64 as int)) = 1")
    return passed.select(rows.columns)
