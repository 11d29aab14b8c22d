"""Reading sales CSV files: with inferred types, as reports on a folder need it, or checked line by line for training.

Type inference follows plain rules over the text of all cells, in one pass.
It can silently disagree with the declared message schema (ids lose leading
zeros, a price with an exponent becomes a double). The reports here make that
visible before a model trained on inferred types meets typed messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hedonic.schema import LISTING_COLUMNS, LISTING_FIELDS
from hedonic.sources.exports import DOUBLE_TEXT, EXPORT_TYPES, INT_TEXT, SALE_DATE, classify_lines, quarantined_lines, typed_sales
from hedonic.sources.text_lines import LINE_KEYS, number_lines, text_lines, with_places

# What a cell's text can be read as. Each kind is one bit, so that the kinds of a column are the union of its cells'.
_INT, _BIGINT, _DECIMAL, _DOUBLE, _TIMESTAMP, _DATE, _BOOLEAN, _TEXT = (1 << i for i in range(8))
# A column has the first type whose kinds cover those of its cells.
_TYPES = (
    (_INT, "INT"),
    (_INT | _BIGINT, "BIGINT"),
    (_INT | _BIGINT | _DECIMAL, "DECIMAL"),
    (_INT | _BIGINT | _DECIMAL | _DOUBLE, "DOUBLE"),
    (_DATE, "DATE"),
    (_TIMESTAMP | _DATE, "TIMESTAMP"),
    (_BOOLEAN, "BOOLEAN"),
)
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?$"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_MOST_DIGITS = 38

# Types of the sales table, which keeps a date's text.
SALES_TYPES = {**EXPORT_TYPES, "date": SALE_DATE}


def _digits(cell: Column) -> Column:
    return F.char_length(F.regexp_replace(cell, "^[+-]?0*", ""))


def _kind(cell: Column) -> Column:
    """The narrowest kind of a non-empty cell; null for an empty one."""
    whole = cell.rlike(INT_TEXT)
    return (
        F.when(cell.isNull(), F.lit(None).cast("int"))
        .when(whole & cell.try_cast("int").isNotNull(), _INT)
        .when(whole & cell.try_cast("bigint").isNotNull(), _BIGINT)
        .when(whole & (_digits(cell) <= _MOST_DIGITS), _DECIMAL)
        .when(cell.rlike(DOUBLE_TEXT), _DOUBLE)
        .when(cell.rlike(_TIMESTAMP_TEXT) & cell.try_cast("timestamp").isNotNull(), _TIMESTAMP)
        .when(cell.rlike(_DATE_TEXT) & cell.try_cast("date").isNotNull(), _DATE)
        .when(F.lower(cell).isin("true", "false"), _BOOLEAN)
        .otherwise(_TEXT)
    )


def infer_types(cells: DataFrame) -> list[str]:
    """The type of each text column: INT, BIGINT, DECIMAL(p,0), DOUBLE, DATE, TIMESTAMP, BOOLEAN or STRING.

    It is the first that fits every cell. Nulls fit all types; a column without
    any other cell is STRING. One row of aggregates comes back.
    """
    columns = [F.col(f"`{c}`") for c in cells.columns]
    kinds = [F.bit_or(_kind(c)).alias(f"kinds{i}") for i, c in enumerate(columns)]
    digits = [F.max(F.when(c.rlike(INT_TEXT), _digits(c))).alias(f"digits{i}") for i, c in enumerate(columns)]
    found = cells.agg(*kinds, *digits).first()
    types = []
    for i in range(len(columns)):
        name = next((name for cover, name in _TYPES if found[f"kinds{i}"] and not found[f"kinds{i}"] & ~cover), "STRING")
        types.append(f"DECIMAL({found[f'digits{i}']},0)" if name == "DECIMAL" else name)
    return types


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read CSV files with a header line; types are inferred unless a schema is given (see :func:`infer_types`).

    Every file's first line is its header, and the same line repeated further
    down is none of its rows. Quotes around a cell don't count, and an empty
    cell is null. Sub-folders are read too, and no partition columns are
    derived from folder names.
    """
    reader = spark.read.option("header", "true").option("recursiveFileLookup", "true")
    if schema is not None:
        return reader.schema(schema).csv(path)
    cells = drop_repeated_headers(reader.csv(path))
    cells = cells.select(*[F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in cells.columns])
    return cells.select(*[F.col(f"`{c}`").cast(t).alias(c) for c, t in zip(cells.columns, infer_types(cells))])


def drop_repeated_headers(cells: DataFrame) -> DataFrame:
    """Drop rows of text columns whose cells are the columns' own names."""
    repeated = F.lit(True)
    for c in cells.columns:
        repeated = repeated & F.col(f"`{c}`").eqNullSafe(F.lit(c))
    return cells.where(~repeated)


def ingest_sales_csv(spark: SparkSession, path: str, out_path: str) -> DataFrame:
    """Load a folder of sales CSV files into a table, typed as a sales table, and return its valid rows.

    Lines are judged like those of sales exports (see
    :mod:`hedonic.sources.exports`), so a file's columns can be in any order,
    and a malformed line is set aside with its reason (see
    :func:`malformed_lines`). A date keeps its text; it is written
    yyyyMMddT000000 or yyyy-MM-dd. The files are read twice, first for their
    headers; large ones are split between tasks.
    """
    lines = with_places(text_lines(spark.read, path))
    headers = lines.where("block_start = 0").groupBy("file_name").agg(F.min_by("line", "place").alias("line"))
    classify_lines(lines, headers, LINE_KEYS, SALES_TYPES).write.partitionBy("kind").parquet(out_path)
    return typed_sales(spark.read.parquet(out_path), ()).select(*LISTING_COLUMNS)


def malformed_lines(spark: SparkSession, out_path: str) -> DataFrame:
    """(file_name, line_no, reason, line) of the lines that :func:`ingest_sales_csv` set aside."""
    written = spark.read.parquet(out_path)
    malformed = number_lines(written, quarantined_lines(written, LINE_KEYS))
    return malformed.select("file_name", "line_no", "reason", "line")


def type_name(data_type: T.DataType) -> str:
    """The name under which an inferred type is reported, such as INT or DECIMAL(20,0)."""
    return data_type.simpleString().upper()


def inferred_schema(df: DataFrame) -> DataFrame:
    """(position, column_name, inferred_type) of a DataFrame read with inferred types."""
    rows = [(i, f.name, type_name(f.dataType)) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position INT, column_name STRING, inferred_type STRING")


def schema_drift(inferred: DataFrame) -> DataFrame:
    """Inferred versus declared type for each of the 21 listing columns.

    ``same`` is false when the types differ or the column is missing from the
    files (names match exactly, case included).
    """
    spark = inferred.sparkSession
    declared = spark.createDataFrame(
        [(i, n, t) for i, (n, t) in enumerate(LISTING_FIELDS)], "_order INT, column_name STRING, declared_type STRING"
    )
    joined = declared.join(F.broadcast(inferred.select("column_name", "inferred_type")), "column_name", "left")
    same = F.coalesce(F.col("inferred_type") == F.col("declared_type"), F.lit(False))
    return joined.orderBy("_order").select("column_name", "inferred_type", "declared_type", same.alias("same"))
