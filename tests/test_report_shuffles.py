"""Test that per-customer reports shuffle sales once, pre-aggregate hot keys, and are exact with or without skew."""

from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    run_sql,
    measure_shuffle_bytes,
    write_datasets,
)
from tillvoice.operators.skew import estimate_tasks_and_hot_keys
from tillvoice.plans import reports
from tillvoice.plans.sql import get_equivalent_sql
from tillvoice.reports.attribution import find_last_purchase
from tillvoice.reports.sales import rollup
from tillvoice.sources.datasets import Datasets


@pytest.fixture
def sales(spark):
    """Return synthetic sales in which customers rarely buy the same product twice."""
    return spark.range(200_000, numPartitions=2).selectExpr(
        "id",
        "concat('customer', pmod(hash(id, 1), 20000)) AS username",
        "date_add(DATE '2025-01-01', pmod(hash(id, 2), 360)) AS sale_date",
        "concat('country', pmod(hash(id, 3), 2)) AS country",
        "concat('product', pmod(hash(id, 4), 10)) AS product",
        "CAST(pmod(hash(id, 5), 900) / 100 AS DECIMAL(10, 2)) AS total_amount",
    )


@pytest.fixture
def standing_order(sales):
    """Return a fully skewed copy of ``sales``, with a single customer and a single product."""
    return sales.withColumns(
        {"username": F.lit("caterer"), "product": F.lit("product0")}
    )


@pytest.fixture(scope="module")
def mixed_folder(tmp_path_factory):
    """Write synthetic datasets with the same nulls, empty strings and duplicate IDs for hot and non-hot keys."""
    usernames = ["guest"] * 300 + [None, "", "ana", "Ana"]
    sale_dates = [None, date(2025, 3, 31), date(2025, 4, 2)]
    products = [None, "", "tea", "Tea"]
    country_amounts = [
        (None, None),
        ("north", Decimal("-1.05")),
        ("north", Decimal("99999999.99")),
    ]
    sales_rows = [
        (-i, user, day, country, item, 1, amount, amount)
        for i, (user, day, item, (country, amount)) in enumerate(
            product(usernames, sale_dates, products, country_amounts)
        )
    ]
    mapping = [
        ("TEA1", "tea"),
        ("TEA2", "tea"),
        ("BLANK", ""),
        ("NONE", None),
        ("UNSOLD", "pie"),
    ]
    feedback_dates = [
        *sale_dates,
        date(2025, 3, 30),
        date(2025, 4, 1),
        date(2052, 1, 1),
    ]
    feedback_rows = product(
        [*usernames[-6:], "stranger"], feedback_dates, [*dict(mapping), "UNKNOWN", None]
    )
    return write_datasets(
        tmp_path_factory.mktemp("mixed"),
        sales_curated=sales_rows + sales_rows[::2],
        feedback_curated=[
            (i, *row, None, None, None) for i, row in enumerate(feedback_rows)
        ],
        campaign_product_mapping=mapping,
    )


def measure_report_shuffle(spark, build_report):
    return measure_shuffle_bytes(
        spark, lambda: build_report().write.format("noop").mode("append").save()
    )


def build_last_purchase_report(sales, num_promoted):
    """Build the report with feedback on every tenth sale and campaigns for the first ``num_promoted`` products."""
    feedback = sales.filter("id % 10 = 0").withColumnsRenamed(
        {"sale_date": "feedback_date", "product": "campaign_id"}
    )
    name = F.concat(F.lit("product"), "id")
    mapping = sales.sparkSession.range(num_promoted).select(
        name.alias("campaign_id"), name.alias("product")
    )
    return find_last_purchase(feedback, sales, mapping)


def test_task_count_scales_with_rows_and_only_null_and_skewed_keys_are_hot(sales):
    username = F.when(F.col("id") % 5 == 0, "caterer").when(
        F.col("id") % 5 > 1, F.col("username")
    )
    skewed_df = sales.withColumn("username", username)
    num_tasks, is_hot = estimate_tasks_and_hot_keys(skewed_df, "username", 1000)
    assert num_tasks == max(200, skewed_df.sparkSession.sparkContext.defaultParallelism)
    assert dict(skewed_df.groupBy(is_hot).count().collect()) == {
        True: 80_000,
        False: 120_000,
    }


def test_rollup_shuffles_sales_once(spark, sales):
    baseline_bytes = measure_report_shuffle(
        spark, lambda: sales.repartition("username")
    )
    assert measure_report_shuffle(spark, lambda: rollup(sales)) < 1.2 * baseline_bytes


def test_rollup_aggregates_hot_keys_before_shuffle(spark, standing_order):
    baseline_bytes = measure_report_shuffle(
        spark, lambda: standing_order.repartition("username")
    )
    assert (
        measure_report_shuffle(spark, lambda: rollup(standing_order))
        < baseline_bytes / 20
    )


@pytest.mark.parametrize(("promoted", "share"), [(10, 1.2), (1, 0.4)])
def test_last_purchase_shuffles_sales_once_and_only_for_promoted_products(
    spark, sales, promoted, share
):
    baseline_bytes = measure_report_shuffle(
        spark, lambda: sales.repartition("username")
    )
    assert (
        measure_report_shuffle(
            spark, lambda: build_last_purchase_report(sales, promoted)
        )
        < share * baseline_bytes
    )


def test_last_purchase_aggregates_hot_keys_before_shuffle(spark, standing_order):
    baseline_bytes = measure_report_shuffle(
        spark, lambda: standing_order.repartition("username")
    )
    assert (
        measure_report_shuffle(
            spark, lambda: build_last_purchase_report(standing_order, 10)
        )
        < baseline_bytes / 5
    )


@pytest.mark.parametrize(
    "query", [reports.sales_rollup, reports.feedback_last_purchase]
)
def test_edge_cases_match_sql_for_hot_and_non_hot_keys(
    spark, mixed_folder, like_a_cluster, monkeypatch, query
):
    monkeypatch.setattr("tillvoice.operators.skew.MAX_HOT_KEYS", 1)
    sales_df = Datasets(spark, mixed_folder)["sales_curated"]
    _, is_hot = estimate_tasks_and_hot_keys(sales_df, "username", 10_000)
    assert {row.username for row in sales_df.filter(is_hot).collect()} == {
        "guest",
        None,
    }
    assert_same_rows(
        query(spark, mixed_folder),
        run_sql(mixed_folder, get_equivalent_sql(query.__name__)),
    )


def test_last_purchase_preserves_duplicate_feedback_rows(spark, mixed_folder):
    data = Datasets(spark, mixed_folder)
    duplicated = data["feedback_curated"].union(data["feedback_curated"])
    expected = run_sql(mixed_folder, get_equivalent_sql("feedback_last_purchase"))
    assert_same_rows(
        find_last_purchase(
            duplicated, data["sales_curated"], data["campaign_product_mapping"]
        ),
        expected * 2,
    )


@pytest.mark.parametrize(
    "query", [reports.sales_rollup, reports.feedback_last_purchase]
)
def test_empty_tables_return_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
