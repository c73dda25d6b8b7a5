"""Approximate distinct counts and quantiles using mergeable sketches.

Tasks shuffle one bounded-size sketch per group instead of the underlying rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillvoice.functions.times import period_start
from tillvoice.operators.mapping import with_product

# Sketches keep 2 ** SKETCH_BITS entries, for a standard error of about 1.1%.
SKETCH_BITS = 13
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def distinct_buyers(sales_df: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Estimate distinct buyers by country and month, merging the same sketches to compute subtotals.

    A theta sketch depends only on the set of usernames, so row order and duplicate sales do not affect the estimate.
    """
    dimensions = ("country", "month")
    sketches_df = (
        sales_df.filter(F.col("username").isNotNull())
        .groupBy("country", period_start("sale_date", "month").alias("month"))
        .agg(
            F.count("*").alias("sale_count"),
            F.theta_sketch_agg(_username_hash(), sketch_bits).alias("sketch"),
        )
    )
    grouping_level = F.concat_ws(
        "_", *(F.when(F.grouping(name) == 0, name) for name in dimensions)
    )
    totals_df = sketches_df.cube(*dimensions).agg(
        F.when(grouping_level == "", "all").otherwise(grouping_level).alias("level"),
        F.sum("sale_count").alias("sale_count"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", sketch_bits)).alias(
            "buyers"
        ),
    )
    return totals_df.select("level", *dimensions, "sale_count", "buyers")


def rolling_reach(
    feedback_df: DataFrame, days: int = 28, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimate distinct authors over the trailing ``days`` days for each campaign and day with feedback."""
    daily_sketches_df = (
        feedback_df.dropna(subset=["campaign_id", "feedback_date", "username"])
        .groupBy("campaign_id", "feedback_date")
        .agg(
            F.count("*").alias("feedback_count"),
            F.hll_sketch_agg(_username_hash(), sketch_bits).alias("sketch"),
        )
    )
    trailing_window = (
        Window.partitionBy("campaign_id")
        .orderBy(F.unix_date("feedback_date"))
        .rangeBetween(1 - days, 0)
    )
    reach = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(trailing_window))
    return daily_sketches_df.withColumn(f"authors_{days}d", reach).drop("sketch")


def amount_quantiles(sales_df: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the ``QUANTILES`` of sale amounts per product.

    Each estimate is an observed amount for that product whose rank is within ``rank_error`` of the target quantile.
    """
    estimates = F.percentile_approx(
        "total_amount", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        sales_df.filter(F.col("total_amount").isNotNull())
        .groupBy("product")
        .agg(
            F.count("*").alias("sale_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def audience_overlap(
    sales_df: DataFrame,
    feedback_df: DataFrame,
    mapping_df: DataFrame,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Estimate distinct buyers, distinct feedback authors and their overlap for each product."""

    def build_user_sketches(df: DataFrame, sketch_col: str) -> DataFrame:
        valid_df = df.dropna(subset=["product", "username"])
        return valid_df.groupBy("product").agg(
            F.theta_sketch_agg(_username_hash(), sketch_bits).alias(sketch_col)
        )

    sketches_df = build_user_sketches(sales_df, "buying").join(
        build_user_sketches(with_product(feedback_df, mapping_df), "writing"), "product"
    )
    buyer_count = F.theta_sketch_estimate("buying")
    author_count = F.theta_sketch_estimate("writing")
    overlap_count = F.least(
        F.theta_sketch_estimate(F.theta_intersection("buying", "writing")),
        buyer_count,
        author_count,
    )
    return sketches_df.select(
        "product",
        buyer_count.alias("buyers"),
        author_count.alias("authors"),
        overlap_count.alias("shared"),
    )


def _username_hash() -> Column:
    """Hash the username to an integer, because sketches ignore empty strings."""
    return F.xxhash64("username")
