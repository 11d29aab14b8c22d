"""Run a Python function over the rows of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Rows handed to a function at once; bounds a worker's memory when texts are long.
ROWS_PER_CALL = 500


def map_columns(df: DataFrame, function: Callable[..., list[list]], schema: str, rows: int = ROWS_PER_CALL) -> DataFrame:
    """Apply ``function`` to the columns of ``df``, a few hundred rows at a time.

    ``function`` takes one list per column and returns one list per column of
    ``schema``; it may return more or fewer rows than it was given.
    """
    out_schema = to_arrow_schema(T._parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                columns = function(*(c.to_pylist() for c in batch.slice(start, rows).columns))
                arrays = [pa.array(c, type=f.type) for c, f in zip(columns, out_schema, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, schema=out_schema)

    return df.mapInArrow(run, schema)
