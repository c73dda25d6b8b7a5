"""Tests for the database jobs, run against embedded Derby."""

from dataclasses import replace

import pytest

from tests import plain
from tests.support import assert_same_rows, select_columns, collect_rows
from tillvoice.plans import loading
from tillvoice.plans.enrichment import build_enricher
from tillvoice.schemas import SALE_COLUMNS
from tillvoice.sources.database import Database, get_configured_database


@pytest.fixture
def database(spark):
    return replace(get_configured_database(spark), table_prefix="shop_")


def test_each_franchise_file_is_loaded_once(spark, folder):
    raw_rows = [
        row | {"line_id": 0}
        for row in collect_rows(loading.sales_csv_scan(spark, folder))
    ]
    loaded_df = loading.database_sales_load(spark, folder)
    assert_same_rows(
        loaded_df.drop("id"),
        select_columns(plain.to_stored_sales(raw_rows), *SALE_COLUMNS),
    )
    assert loaded_df.dtypes[0] == ("id", "int")
