from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import plain
from tests.support import assert_same_rows, read_rows, run_sql
from tillvoice.plans import reports as plans
from tillvoice.reports import estimates


def approx_estimate(expected, scale=None):
    return pytest.approx(expected, abs=max(2, 0.05 * (scale or expected)))


def test_distinct_buyers(spark, folder):
    exact_sql = """
        SELECT ['country_month', 'country', 'month', 'all'][grouping(country, month) + 1] AS level, country, month,
               count(*) AS sale_count, count(DISTINCT username) AS buyers
        FROM (SELECT *, date_trunc('month', sale_date)::DATE AS month FROM sales_curated WHERE username IS NOT NULL)
        GROUP BY CUBE (country, month)
    """
    actual = {
        row[:4]: row.buyers
        for row in plans.approx_distinct_buyers(spark, folder).collect()
    }
    assert actual == {
        tuple(row.values())[:4]: approx_estimate(row["buyers"])
        for row in run_sql(folder, exact_sql)
    }


def test_rolling_reach(spark, folder):
    exact_sql = """
        WITH known AS (SELECT * FROM feedback_curated WHERE username IS NOT NULL)
        SELECT d.*, count(DISTINCT username) AS authors
        FROM (SELECT campaign_id, feedback_date, count(*) AS feedback_count FROM known GROUP BY ALL) d
        JOIN known k ON k.campaign_id = d.campaign_id AND d.feedback_date - k.feedback_date BETWEEN 0 AND 27
        GROUP BY ALL
    """
    actual = {
        row[:3]: row.authors_28d
        for row in plans.approx_rolling_reach(spark, folder).collect()
    }
    assert actual == {
        tuple(row.values())[:3]: approx_estimate(row["authors"])
        for row in run_sql(folder, exact_sql)
    }


def test_amount_quantiles(spark, folder):
    priced_sales = [
        row
        for row in read_rows(folder, "sales_curated")
        if row["total_amount"] is not None
    ]
    by_product = plain.group_by(priced_sales, lambda row: row["product"])
    actual = plans.approx_amount_quantiles(spark, folder).collect()
    assert {row.product: row.sale_count for row in actual} == {
        product: len(rows) for product, rows in by_product.items()
    }
    for row in actual:
        amounts = sorted(sale["total_amount"] for sale in by_product[row.product])
        for name, quantile in estimates.QUANTILES.items():
            assert row[name] in amounts
            assert bisect_left(amounts, row[name]) <= (quantile + 0.005) * len(amounts)
            assert bisect_right(amounts, row[name]) >= (quantile - 0.005) * len(amounts)


def test_audience_overlap(spark, folder):
    def get_users_by_product(dataset, get_product):
        user_rows = [
            row for row in read_rows(folder, dataset) if row["username"] is not None
        ]
        return {
            product: {row["username"] for row in rows}
            for product, rows in plain.group_by(user_rows, get_product).items()
        }

    campaign_products = plain.read_campaign_products(folder)
    buyers = get_users_by_product("sales_curated", lambda row: row["product"])
    authors = get_users_by_product(
        "feedback_curated", lambda row: campaign_products.get(row["campaign_id"])
    )
    expected = {
        product: (
            approx_estimate(len(buyers[product])),
            approx_estimate(len(product_authors)),
            approx_estimate(
                len(buyers[product] & product_authors),
                len(buyers[product] | product_authors),
            ),
        )
        for product, product_authors in authors.items()
        if product is not None and product in buyers
    }
    assert {
        row.product: row[1:]
        for row in plans.approx_audience_overlap(spark, folder).collect()
    } == expected


def test_estimates_stay_accurate_when_cardinality_exceeds_sketch_size(spark):
    def make_users(start, end, **columns):
        return spark.range(start, end).withColumns(
            {"username": F.col("id").cast("string")}
            | {name: F.lit(value) for name, value in columns.items()}
        )

    sales = make_users(
        0, 200_000, product="Soup", country="Norland", sale_date=date(2025, 1, 1)
    )
    feedback = make_users(
        150_000, 250_000, campaign_id="CAMP1", feedback_date=date(2025, 1, 1)
    )
    mapping = spark.createDataFrame(
        [("CAMP1", "Soup")], "campaign_id string, product string"
    )

    assert [row.buyers for row in estimates.distinct_buyers(sales).collect()] == [
        approx_estimate(200_000)
    ] * 4
    with_duplicates = estimates.distinct_buyers(sales.union(sales).repartition(5))
    assert_same_rows(
        with_duplicates.drop("sale_count"),
        estimates.distinct_buyers(sales).drop("sale_count"),
    )
    assert estimates.rolling_reach(feedback).first().authors_28d == approx_estimate(
        100_000
    )
    overlap = estimates.audience_overlap(sales, feedback, mapping).first()
    assert overlap == (
        "Soup",
        approx_estimate(200_000),
        approx_estimate(100_000),
        approx_estimate(50_000, 250_000),
    )
