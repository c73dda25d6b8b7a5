"""Sales reports by period, country and product. Strings are compared exactly, and rows are not deduplicated."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillvoice.functions.measures import (
    as_money_sum,
    count_sums,
    money_sum,
    sales_totals,
)
from tillvoice.functions.times import period_start
from tillvoice.operators.shaping import union_all
from tillvoice.operators.skew import (
    lookup_join,
    estimate_tasks_and_hot_keys,
    top_n_per_group,
)

# Approximate maximum number of sales per task when the rollup counts distinct buyers.
SALES_PER_TASK = 400_000


def summarize_sales(sales: DataFrame, period: str = "month") -> DataFrame:
    """Aggregate sales, units and revenue by period, country and product. Null keys are kept, so totals reconcile."""
    return sales.groupBy(
        period_start("sale_date", period).alias(period), "country", "product"
    ).agg(*sales_totals())


def rollup(sales: DataFrame) -> DataFrame:
    """Aggregate sales, revenue and exact distinct buyers for every grouping set of quarter, country and product.

    ``level`` holds the initials of the grouped dimensions, which distinguishes a subtotal from a null in the data.

    A cube with a distinct count would shuffle every sale eight times. Instead, sales are shuffled once by customer,
    and all grouping sets are expanded and aggregated within each partition. Only hot keys, such as the shared guest
    account, are pre-aggregated by all dimensions and then repartitioned by product. Sales are counted up front so that
    a larger input increases the number of tasks rather than their size.
    """
    num_tasks, is_hot_key = estimate_tasks_and_hot_keys(
        sales, "username", SALES_PER_TASK
    )
    with_quarter = sales.withColumn("quarter", period_start("sale_date", "quarter"))
    dimensions = ("quarter", "country", "product")
    # Summing integer cents is several times faster than summing high-precision decimals.
    amounts = with_quarter.select(
        "username",
        *dimensions,
        (F.col("total_amount") * 100).cast("long").alias("cents"),
    )
    revenue = as_money_sum(F.sum("cents").cast("decimal(20,0)") / 100)

    # These rows expand to eight grouping sets rather than four, so use twice as many partitions.
    regular_sales = (
        amounts.filter(~is_hot_key)
        .repartition(2 * num_tasks, "username")
        .withColumn("sale_count", F.lit(1))
    )
    hot_key_totals = (
        amounts.filter(is_hot_key)
        .groupBy("username", *dimensions)
        .agg(F.count("*").alias("sale_count"), *count_sums("cents"))
    )
    customer_totals = [
        _aggregate_grouping_sets(regular_sales, free=dimensions),
        _aggregate_grouping_sets(
            hot_key_totals.repartition(num_tasks, "username", "product"),
            free=("quarter", "country"),
            fixed=("product",),
        ),
        _aggregate_grouping_sets(hot_key_totals, free=("quarter", "country")),
    ]
    return (
        union_all(customer_totals)
        .groupBy("level", *dimensions)
        .agg(
            *count_sums("sale_count"),
            revenue.alias("revenue"),
            F.count("username").alias("buyers"),
        )
    )


def _aggregate_grouping_sets(
    sales: DataFrame, free: tuple[str, ...], fixed: tuple[str, ...] = ()
) -> DataFrame:
    """Aggregate per customer over each grouping set made of the ``fixed`` dimensions and a subset of ``free``.

    No shuffle is needed if the input is already partitioned by customer and the fixed dimensions.
    """

    def build_grouping_key(grouping_set: tuple[str, ...]) -> Column:
        level = F.lit("".join(name[0] for name in grouping_set) or "all").alias("level")
        return F.struct(
            level,
            *(
                F.when(F.lit(name in grouping_set), F.col(name)).alias(name)
                for name in free
            ),
        )

    grouping_sets = [
        subset + fixed
        for size in range(len(free) + 1)
        for subset in combinations(free, size)
    ]
    return (
        sales.select(
            "username",
            *fixed,
            "sale_count",
            "cents",
            F.inline(F.array(*map(build_grouping_key, grouping_sets))),
        )
        .groupBy("username", "level", *free, *fixed)
        .agg(*count_sums("sale_count", "cents"))
    )


def top_products(sales: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top products by revenue per country and month. Revenue share is null unless the total is positive."""
    group_keys = ["country", "month"]
    revenues = (
        sales.dropna(subset=["sale_date", "country", "product", "total_amount"])
        .groupBy(
            "country", period_start("sale_date", "month").alias("month"), "product"
        )
        .agg(money_sum("total_amount").alias("revenue"))
    )
    totals = revenues.groupBy(*group_keys).agg(
        F.sum("revenue").cast("double").alias("total")
    )
    ranked = top_n_per_group(
        revenues, group_keys, [F.desc("revenue"), "product"], top_n
    )
    share = F.when(F.col("total") > 0, F.col("revenue") / F.col("total"))
    return lookup_join(ranked, totals, group_keys).select(
        *group_keys, "place", "product", "revenue", share.alias("revenue_share")
    )


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate ``revenue`` by ``product`` and ``sale_date``, excluding sales with a null date."""
    dated_sales = sales.filter(F.col("sale_date").isNotNull())
    return dated_sales.groupBy("product", "sale_date").agg(
        money_sum("total_amount").alias("revenue")
    )


def revenue_trend(sales: DataFrame) -> DataFrame:
    """Return daily revenue per product with rolling 7-day, previous 7-day and running totals."""
    # Each window partition has one row per day.
    window = Window.partitionBy("product").orderBy(F.unix_date("sale_date"))

    def sum_revenue_between(start_offset: int, end_offset: int) -> Column:
        return as_money_sum(
            F.sum("revenue").over(window.rangeBetween(start_offset, end_offset))
        )

    return daily_revenue(sales.filter(F.col("product").isNotNull())).withColumns(
        {
            "revenue_7d": sum_revenue_between(-6, 0),
            "previous_7d": sum_revenue_between(-13, -7),
            "running_revenue": sum_revenue_between(Window.unboundedPreceding, 0),
        }
    )
