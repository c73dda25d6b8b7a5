import csv
import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests import plain
from tests.support import assert_same_rows, select_columns, read_rows, collect_rows
from tillvoice.operators.sales_typing import clean_sales
from tillvoice.plans import loading as plans
from tillvoice.schemas import SALE_COLUMNS, string_schema
from tillvoice.sources.tables import Table
from tillvoice.streaming.totals import track_sales_totals

HEADER = ",".join(SALE_COLUMNS)
LINE = "ana,2025-07-01,Norland,Soup,2,1.50,3.00"


@pytest.fixture
def source(tmp_path):
    (tmp_path / "files").mkdir()
    return tmp_path / "files"


def test_extreme_numeric_values_do_not_hang_or_fail_load(spark):
    numeric_strings = [
        "1e-999999999",
        "1e999999999",
        "1e99999999999999999999",
        "0." + "0" * 60 + "1",
        "1." + "4" * 60,
    ]
    raw_df = spark.createDataFrame(
        [("ana", None, None, None, text, text, text) for text in numeric_strings],
        string_schema(*SALE_COLUMNS),
    )
    assert clean_sales(raw_df).select("quantity", "unit_price").collect() == [
        (0, 0),
        (0, 0),
        (1, Decimal("1.44")),
    ]


def test_quantity_is_truncated_without_rounding(spark):
    expected = {
        "0." + "9" * 29: 0,
        "2." + "9" * 40: 2,
        "0.0125e3": 12,
        "15E-1": 1,
        "2147483647.000": 2**31 - 1,
    }
    out_of_range = ["2147483647." + "0" * 40 + "1", "2147483648", "1e19"]
    rows = [
        (text, None, None, None, text, None, None)
        for text in [*expected, *out_of_range]
    ]
    raw_df = spark.createDataFrame(rows, string_schema(*SALE_COLUMNS))
    assert (
        dict(clean_sales(raw_df).select("username", "quantity").collect()) == expected
    )


def test_new_ids_start_after_existing_max_id(spark, folder):
    result_df = plans.sales_id_assignment(spark, folder)
    rows = collect_rows(result_df)
    previous_max_id = max(row["id"] for row in read_rows(folder, "sales_curated"))
    assert_same_rows(
        select_columns(rows, "line_id"),
        select_columns(
            plain.to_stored_sales(read_rows(folder, "sales_raw")), "line_id"
        ),
    )
    assert len({row["id"] for row in rows}) == len(rows)
    assert all(row["id"] > row["previous_max_id"] == previous_max_id for row in rows)
    assert_same_rows(result_df, rows)


def read_sales_files(folder):
    for file in plain.bucket(folder, "raw-sales"):
        header, *lines = plain.parse_csv_rows(file["body"]) or [[]]
        columns = {
            name: [(line + [""] * len(header))[header.index(name)] for line in lines]
            for name in header
            if name
        }
        yield file["object_path"], columns, len(lines)


def test_csv_scan_maps_columns_by_header(spark, folder):
    expected = [
        {
            "object_path": path,
            **{
                name: name in columns and columns[name][index] or None
                for name in SALE_COLUMNS
            },
        }
        for path, columns, line_count in read_sales_files(folder)
        for index in range(line_count)
    ]
    assert_same_rows(plans.sales_csv_scan(spark, folder), expected)


def test_reports_load_outcomes_per_franchise_file(spark, folder):
    expected = {}
    for path, columns, line_count in read_sales_files(folder):
        cells = {name: columns.get(name, [""] * line_count) for name in SALE_COLUMNS}
        lines = [
            {"line_id": index, **{name: cells[name][index] for name in cells}}
            for index in range(line_count)
        ]
        stored_rows = plain.to_stored_sales(lines)
        filtered_count = sum(
            (plain.number(line["quantity"]) or 0) <= 0 for line in lines
        )
        cast_failure_count = sum(
            any(cells[name][row["line_id"]] and row[name] is None for name in cells)
            for row in stored_rows
        )
        revenue = sum(row["total_amount"] or 0 for row in stored_rows)
        if lines:
            expected[path] = (
                len(stored_rows),
                filtered_count,
                line_count - len(stored_rows) - filtered_count,
                cast_failure_count,
                revenue,
            )
    assert {
        row.object_path: row[1:]
        for row in plans.franchise_file_outcomes(spark, folder).collect()
    } == expected


def test_column_types_are_inferred_per_file(spark, folder):
    def is_integer(text, bits):
        return re.fullmatch(r"[+-]?[0-9]+", text) and -(2 ** (bits - 1)) <= int(
            text
        ) < 2 ** (bits - 1)

    def is_timestamp(text):
        try:
            return (
                plain.strict_date(text)
                or len(text) == 19
                and datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
            )
        except ValueError:
            return False

    type_checks = {
        "int": lambda text: is_integer(text, 32),
        "bigint": lambda text: is_integer(text, 64),
        "double": lambda text: plain.number(text) is not None,
        "date": plain.strict_date,
        "timestamp": is_timestamp,
    }
    expected = []
    for path, columns, _ in read_sales_files(folder):
        for name, cells in columns.items():
            non_empty = [cell for cell in cells if cell]
            inferred_type = next(
                (
                    dtype
                    for dtype in type_checks
                    if non_empty and all(map(type_checks[dtype], non_empty))
                ),
                "string",
            )
            expected.append(
                {
                    "object_path": path,
                    "column_name": name,
                    "inferred_type": inferred_type,
                    "filled_count": len(non_empty),
                }
            )
    assert_same_rows(plans.sales_csv_type_inference(spark, folder), expected)
