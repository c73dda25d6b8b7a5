"""Market basket analysis of products that are bought together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.operators.skew import lookup_join
from tillvoice.schemas import GUEST_USERNAME
from tillvoice.sources.scratch import materialize

MIN_SHARED_BASKETS = 2


def product_affinity(sales_df: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two baskets, where a basket is one customer's products on one day.

    ``lift`` is the ratio of observed co-occurrences to the number expected if the products were independent.

    Counts are exact without enumerating every pair in every basket. Identical baskets are first deduplicated and
    counted. Each product then skips its largest single-occurrence basket during pair generation, because a qualifying
    pair must also occur in another basket. Only those candidate pairs are looked up in the skipped basket, so the cost
    of an oversized basket is linear in its size rather than quadratic.
    """
    baskets_df = materialize(_distinct_baskets(sales_df))
    items_df = baskets_df.withColumn("size", F.size("products")).withColumn(
        "product", F.explode("products")
    )
    skippable_basket = F.when(F.col("copies") == 1, F.struct("size", "basket"))
    product_stats_df = materialize(
        items_df.groupBy("product").agg(
            F.sum("copies").alias("baskets"),
            F.max(skippable_basket)["basket"].alias("basket"),
        )
    )

    product_a_df = product_stats_df.select(
        F.col("product").alias("product_a"),
        F.col("baskets").alias("baskets_a"),
        "basket",
    )
    product_b_df = product_stats_df.select(
        F.col("product").alias("product_b"), F.col("baskets").alias("baskets_b")
    )
    skipped_items_df = baskets_df.join(product_stats_df, "basket", "left_semi").select(
        "basket",
        F.explode("products").alias("product_b"),
        F.col("copies").alias("met_in_skipped"),
    )
    candidates_df = lookup_join(
        _count_unskipped_pairs(baskets_df, product_stats_df),
        product_a_df,
        ["product_a"],
        "inner",
    )
    pairs_df = (
        lookup_join(
            lookup_join(candidates_df, product_b_df, ["product_b"], "inner"),
            skipped_items_df,
            ["basket", "product_b"],
        )
        .withColumn("baskets_both", F.col("meetings") + F.zeroifnull("met_in_skipped"))
        .filter(F.col("baskets_both") >= MIN_SHARED_BASKETS)
    )
    total_baskets = baskets_df.agg(F.sum("copies")).scalar()
    lift = (
        F.col("baskets_both") / F.col("baskets_a") * total_baskets / F.col("baskets_b")
    )
    return pairs_df.select(
        "product_a",
        "product_b",
        "baskets_both",
        "baskets_a",
        "baskets_b",
        lift.alias("lift"),
    )


def _distinct_baskets(sales_df: DataFrame) -> DataFrame:
    """Return each distinct ``products`` set (bounded by catalog size) with its count (``copies``) and a basket ID."""
    return (
        sales_df.dropna(subset=["sale_date", "product"])
        .filter(F.col("username") != GUEST_USERNAME)
        .groupBy("username", "sale_date")
        .agg(F.sort_array(F.collect_set("product")).alias("products"))
        .groupBy("products")
        .agg(F.count("*").alias("copies"))
        .withColumn("basket", F.monotonically_increasing_id())
    )


def _count_unskipped_pairs(
    baskets_df: DataFrame, product_stats_df: DataFrame
) -> DataFrame:
    skipped_products_df = (
        product_stats_df.dropna(subset="basket")
        .groupBy("basket")
        .agg(F.collect_list("product").alias("skipping"))
    )
    unskipped_products = F.coalesce(F.array_except("products", "skipping"), "products")
    subsequent_products = F.slice(
        "products",
        F.array_position("products", F.col("product_a")) + 1,
        F.size("products"),
    )
    return (
        baskets_df.join(skipped_products_df, "basket", "left")
        .withColumn("product_a", F.explode(unskipped_products))
        .select(
            "product_a", F.explode(subsequent_products).alias("product_b"), "copies"
        )
        .groupBy("product_a", "product_b")
        .agg(F.sum("copies").alias("meetings"))
    )
