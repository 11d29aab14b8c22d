"""CSV files: inferred types, and training from them."""

from __future__ import annotations

import math

import pytest

from hedonic.__main__ import main
from hedonic.plans.exports import ingest_job
from hedonic.plans.model import read_metrics
from hedonic.schema import LISTING_FIELDS
from hedonic.sources.csv_files import csv_scan, inferred_schema, ingest_sales_csv, malformed_lines
from hedonic.storage import new_output_path, read_table, table_path


def _write_csv(spark, folder, lines, parts=1):
    spark.createDataFrame([("\n".join(lines),)], "line STRING").coalesce(parts).write.mode("append").text(folder)


@pytest.mark.parametrize(
    "cells, expected",
    [
        (["7", "-012", '"8"', ""], "INT"),
        (["7", "3000000000"], "BIGINT"),
        (["7", "12345678901234567890123"], "DECIMAL(23,0)"),
        (["1" * 39, "1"], "DOUBLE"),
        (["7", "12345678901234567890123", "1.234e+006"], "DOUBLE"),
        ([".5", "7."], "DOUBLE"),
        (["2023-01-02T10:30:00", "2024-02-29T00:00:00"], "TIMESTAMP"),
        (["2023-02-30T10:30:00"], "STRING"),
        (["2023-01-02"], "DATE"),
        (["true", "FALSE", '"True"'], "BOOLEAN"),
        (["true", "1"], "STRING"),
        (["20230102T000000"], "STRING"),
        (["5d", "1"], "STRING"),
        (["NaN", "1.5"], "STRING"),
        (["", '""'], "STRING"),
    ],
)
def test_inferred_types(spark, cells, expected):
    folder = new_output_path(spark, "test-csv-types")
    _write_csv(spark, folder, ["a,b", *(f"{cell},x" for cell in cells[:-1])])
    _write_csv(spark, folder, ["a,b", f"{cells[-1]},x", "a,b"])
    rows = csv_scan(spark, folder)
    assert [r["inferred_type"] for r in inferred_schema(rows).orderBy("position").collect()] == [expected, "STRING"]
    assert rows.count() == len(cells)
    present = [c for c in cells if c.strip('"')]
    assert rows.where("a is not null").count() == len(present)


def test_malformed_lines_are_set_aside(spark):
    """The same lines as in raw sales exports, whatever the order of a file's columns."""
    folder, out = new_output_path(spark, "test-csv-folder"), new_output_path(spark, "test-csv-sales")
    names = [name for name, _ in LISTING_FIELDS]
    # Made-up sales for the test.
    good = dict(zip(names, '"01",20141013T000000,221900,3,1,1180,5650,1,0,0,3,7,1180,0,1955,0,98178,47.5,-122.2,1340,5650'.split(",")))
    changed = [{}, {"date": "2014-10-13"}, {"price": "1.5e+006"}, {"price": ""}, {"date": "garbage"}, {"date": "20141399T000000"}]
    changed += [{"price": "5d"}, {"price": "NaN"}, {"grade": "7.0"}, {"zipcode": '"98178"'}]
    for order in (names, names[::-1]):
        lines = [",".join({**good, **change}[name] for name in order) for change in changed]
        _write_csv(spark, folder, [",".join(order), *lines, "", ",".join(order) + "\r", "1,2"])
    sales = ingest_sales_csv(spark, folder, out)
    assert sales.columns == names
    kept = [r for r in sales.collect() if r["id"] == "01" and r["zipcode"] == 98178]
    assert len(kept) == sales.count() == 10
    assert sorted({str(r["price"]) for r in kept}) == ["1500000.0", "221900.0", "None"]
    assert {r["date"] for r in kept} == {"20141013T000000", "2014-10-13"}
    malformed = malformed_lines(spark, out).collect()
    expected = [(5, "bad_date"), (6, "bad_date"), (7, "bad_price"), (8, "bad_price"), (9, "bad_grade"), (13, "wrong_cell_count")]
    assert sorted((r["line_no"], r["reason"]) for r in malformed) == sorted(expected * 2)


def test_a_folder_gives_the_rows_of_the_export_lines(spark, odd):
    lines = read_table(spark, odd, "sale_exports")
    folder, run = new_output_path(spark, "test-export-folder"), new_output_path(spark, "test-export-rows")
    lines.repartition("file_name").sortWithinPartitions("file_name", "line_no").select("file_name", "line").write.partitionBy("file_name").text(folder)
    got = ingest_sales_csv(spark, folder, f"{run}/folder").drop("date")
    want = ingest_job(lines, f"{run}/lines").select(*got.columns)
    assert got.count() > 0 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_training_from_csv_equals_training_from_a_table(spark, small):
    run = new_output_path(spark, "test-csv-training")
    read_table(spark, small, "house_sales").write.option("header", "true").csv(f"{run}/sales")
    grid = ["--grid", table_path(small, "tuning_grid")]
    main(["train", "--sales", table_path(small, "house_sales"), *grid, "--out", f"{run}/table"])
    from_csv = ["train", "--format", "csv", "--sales", f"{run}/sales", *grid, "--out", f"{run}/csv", "--overwrite"]
    main(from_csv)
    main(from_csv)
    want, got = (read_metrics(spark, f"{run}/{x}/model").collect() for x in ("table", "csv"))
    assert len(got) == 1
    assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(want[0], got[0]))
