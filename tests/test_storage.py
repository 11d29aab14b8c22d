"""Output folders and input spreading."""

from __future__ import annotations

from hedonic.storage import missing_parallelism, new_output_path, path_exists, shared_folder, spread


def test_outputs_go_under_the_shared_folder(spark):
    base = shared_folder(spark)
    a, b = new_output_path(spark, "job"), new_output_path(spark, "job")
    assert a.startswith(base) and b.startswith(base) and a != b
    assert not path_exists(spark, a)


def test_spread_only_when_splits_are_few(spark):
    cores = spark.sparkContext.defaultParallelism
    few = spark.range(100).coalesce(1)
    assert spread(few).rdd.getNumPartitions() == cores
    many = spark.range(0, 1000, 1, cores * 2)
    assert spread(many).rdd.getNumPartitions() == cores * 2


def test_one_row_group_is_spread(spark):
    """A file has several splits, but one task reads a row group."""
    path = new_output_path(spark, "test-row-group")
    spark.range(1_000_000).selectExpr("id", "uuid() as text").coalesce(1).write.parquet(path)
    table = spark.read.parquet(path)
    assert table.rdd.getNumPartitions() > 1
    assert missing_parallelism(table) == spark.sparkContext.defaultParallelism
