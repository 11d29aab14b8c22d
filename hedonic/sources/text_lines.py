"""Lines of text files, read in blocks by several tasks and numbered afterwards.

A large file is split between tasks, so no task knows the number of a line. It
knows the block that the line starts in and the line's place among the rows it
reads. Once lines are written with these two, :func:`number_lines` turns them
into line numbers from the number of lines per block, without moving a text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

#: Identify a line: its file, the offset of its block in the file, and its place among the lines of a task.
LINE_KEYS = ("file_name", "block_start", "place")


def text_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Lines of the text files under a path, as file_name, block_start and line; works for batch and stream readers."""
    files = reader.format("text").option("recursiveFileLookup", "true").option("lineSep", "\n").load(path)
    return files.select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block_start"), F.col("value").alias("line"))


def with_places(lines: DataFrame) -> DataFrame:
    """Add the place of each line; write the result before using it twice."""
    return lines.withColumn("place", F.monotonically_increasing_id())


def number_lines(written: DataFrame, lines: DataFrame) -> DataFrame:
    """Replace block_start and place of ``lines`` by line_no, counted from 0.

    ``written`` is the table that holds all lines of the files, ``lines`` any of
    its rows. Each file must have been written by one job.
    """
    blocks = written.groupBy("file_name", "block_start").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("file_name").orderBy("block_start")) - F.col("n")
    shifts = blocks.select("file_name", "block_start", (before - F.col("first")).alias("shift"))
    numbered = lines.join(shifts, ["file_name", "block_start"]).withColumn("line_no", F.col("place") + F.col("shift"))
    return numbered.drop("block_start", "place", "shift")
