"""Raw lines of CSV sales export files, parsed into typed sales.

Each export file starts with a header naming the 21 listing columns. Lines
are classified as header (equal to the file's first line), blank, valid or
invalid. A data line is valid when it has exactly 21 cells and every
non-empty cell parses as its column's type; empty cells are nulls. Invalid
lines go to a quarantine with a reason instead of stopping the job, and so do
all lines of a file whose first line names no listing column.

Cells are mapped to columns by the file's own header, so files with a
different column order still load correctly. The header of each file is
attached to its lines with a join on the file name; the header table has one
row per file and is broadcast when it is provably small, otherwise the join
shuffles (and adaptive execution splits an oversized file's partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.functions.dates import sale_day
from hedonic.schema import LISTING_FIELDS

# Header tables up to this many files are broadcast to every task.
MAX_BROADCAST_FILES = 200_000

INT_TEXT = r"^[+-]?[0-9]+$"
DOUBLE_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_EXPORT_DATE = r"^[0-9]{8}T000000$"
# Column types of an export file: the listing schema, except the price, which may be fractional.
EXPORT_TYPES = {**dict(LISTING_FIELDS), "price": "DOUBLE"}

# A date that is checked but keeps its text, as in the sales table.
SALE_DATE = "SALE_DATE"
LINE_ID = ("file_name", "line_no")

HEADER, BLANK, VALID, INVALID = "header", "blank", "valid", "invalid"


def _unquote(cell: Column) -> Column:
    """A cell in double quotes loses them."""
    return F.when(cell.rlike(r'^".*"$'), F.regexp_extract(cell, r'^"(.*)"$', 1)).otherwise(cell)


def _cells(text: Column) -> Column:
    return F.transform(F.split(text, ",", -1), _unquote)


def _parse(cell: Column, type_name: str) -> tuple[Column, Column]:
    """(typed value, parses) for one cell; an empty or missing cell is a valid null."""
    empty = cell.isNull() | (cell == F.lit(""))
    if type_name == "STRING":
        return F.when(~empty, cell), F.lit(True)
    if type_name == "DATE":
        value = F.when(cell.rlike(_EXPORT_DATE), F.try_to_date(F.substring(cell, 1, 8), "yyyyMMdd"))
    elif type_name == SALE_DATE:
        value = F.when(sale_day(cell).isNotNull(), cell)
    elif type_name == "INT":
        value = F.when(cell.rlike(INT_TEXT), cell.try_cast("int"))
    elif type_name == "DOUBLE":
        value = F.when(cell.rlike(DOUBLE_TEXT), cell.try_cast("double"))
    else:
        raise ValueError(type_name)
    return F.when(~empty, value), empty | value.isNotNull()


def attach_headers(lines: DataFrame, first_lines: DataFrame | None = None, keys: tuple[str, ...] = LINE_ID) -> DataFrame:
    """Lines with the trailing carriage return dropped, and their file's header line and column names.

    ``first_lines`` (file_name, line) are by default those with line_no 0.
    Header names are unquoted once per file, on the small header table. A first
    line that names no listing column is no header; such a file has nulls there.
    """
    text = F.regexp_replace(F.col("line"), "\r$", "").alias("text")
    stripped = lines.select(*keys, text)
    first_lines = lines.where(F.col("line_no") == F.lit(0)) if first_lines is None else first_lines
    headers = first_lines.select("file_name", text).select(
        "file_name", F.col("text").alias("header"), F.transform(F.split(F.col("text"), ",", -1), _unquote).alias("_names")
    )
    headers = headers.where(F.arrays_overlap("_names", F.array(*[F.lit(name) for name, _ in LISTING_FIELDS])))
    n_files = headers.limit(MAX_BROADCAST_FILES + 1).count()
    if n_files <= MAX_BROADCAST_FILES:
        headers = F.broadcast(headers)
    return stripped.join(headers, "file_name", "left")


def classify_lines(
    lines: DataFrame, first_lines: DataFrame | None = None, keys: tuple[str, ...] = LINE_ID, types: dict[str, str] = EXPORT_TYPES
) -> DataFrame:
    """Every line with its kind, reason (for invalid lines) and the 21 typed columns (for valid ones).

    ``keys`` identify a line, file_name first; ``first_lines`` are the files'
    headers where lines have no line_no.

    Built in stages (cells, then per-column values and checks, then the
    verdict) so each per-column expression is written once; cells are
    unquoted as they are picked, so every stage stays in generated code.
    """
    with_header = attach_headers(lines, first_lines, keys)
    staged = with_header.select(
        *keys, "text", "header", "_names", F.split(F.col("text"), ",", -1).alias("_cells")
    )
    picked = staged.select(
        *keys, "text", "header", F.size(F.col("_cells")).alias("_width"),
        *[
            _unquote(
                F.when(
                    F.array_position(F.col("_names"), F.lit(name)) > F.lit(0),
                    F.try_element_at(F.col("_cells"), F.array_position(F.col("_names"), F.lit(name)).cast("int")),
                )
            ).alias(f"_cell_{name}")
            for name, _ in LISTING_FIELDS
        ],
    )
    parsed_cols, ok_cols = [], []
    for name, _ in LISTING_FIELDS:
        value, ok = _parse(F.col(f"_cell_{name}"), types[name])
        parsed_cols.append(value.alias(name))
        ok_cols.append(ok.alias(f"_ok_{name}"))
    parsed = picked.select(*keys, "text", "header", "_width", *parsed_cols, *ok_cols)
    reason = F.when(F.col("header").isNull(), F.lit("no_header")).when(F.col("_width") != F.lit(len(LISTING_FIELDS)), F.lit("wrong_cell_count"))
    for name, _ in LISTING_FIELDS:
        reason = reason.when(~F.col(f"_ok_{name}"), F.lit(f"bad_{name}"))
    with_reason = parsed.withColumn("_reason", reason)
    kind = (
        F.when(F.col("text") == F.lit(""), F.lit(BLANK))
        .when(F.col("text") == F.col("header"), F.lit(HEADER))
        .when(F.col("_reason").isNull(), F.lit(VALID))
        .otherwise(F.lit(INVALID))
    )
    with_kind = with_reason.withColumn("kind", kind)
    return with_kind.select(
        *keys,
        F.col("text").alias("line"),
        "kind",
        F.when(F.col("kind") == F.lit(INVALID), F.col("_reason")).alias("reason"),
        *[name for name, _ in LISTING_FIELDS],
    )


def typed_sales(classified: DataFrame, keys: tuple[str, ...] = LINE_ID) -> DataFrame:
    """The keys and the 21 listing columns of the valid lines."""
    return classified.where(F.col("kind") == F.lit(VALID)).select(*keys, *[name for name, _ in LISTING_FIELDS])


def quarantined_lines(classified: DataFrame, keys: tuple[str, ...] = LINE_ID) -> DataFrame:
    """The keys, reason and text of the malformed lines."""
    return classified.where(F.col("kind") == F.lit(INVALID)).select(*keys, "reason", "line")


def line_audit(classified: DataFrame) -> DataFrame:
    """Per file: all lines and how many were header, blank, valid and invalid."""
    def n(kind: str) -> Column:
        return F.count(F.when(F.col("kind") == F.lit(kind), F.lit(1))).alias(f"n_{kind}")

    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), n(HEADER), n(BLANK), n(VALID), n(INVALID)
    )
