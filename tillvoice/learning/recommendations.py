"""Product recommendations using cluster-based collaborative filtering.

Customers are clustered by purchase history, and products are ranked once per segment. Each customer gets the
top-ranked products they have not bought, so the cost scales with purchases rather than customers times products.
"""

from datetime import date

from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillvoice.learning.clustering import assign_segments
from tillvoice.operators.skew import lookup_join
from tillvoice.schemas import GUEST_USERNAME
from tillvoice.sources.scratch import materialize

# Smooth each segment's buyer counts with this many average customers, so products it never bought can still be ranked.
PRIOR_CUSTOMERS = 10


def recommend_products(
    sales: DataFrame, as_of: date, top_n: int = 10, num_segments: int = 28
) -> DataFrame:
    """Recommend up to ``top_n`` products each customer has not yet bought, based on sales before ``as_of``."""
    preferences = materialize(_build_preferences(sales, as_of))
    num_customers = preferences.count()
    segmented_df = (
        _cluster_customers(preferences, num_segments)
        if num_customers
        else preferences.withColumn("segment", F.lit(0))
    )
    purchases = materialize(
        segmented_df.select(
            "username", "segment", F.explode(F.array_distinct("taste")).alias("product")
        )
    )

    rankings = materialize(_rank_products(purchases, num_segments, num_customers))
    by_customer = lookup_join(purchases, rankings, ["segment", "product"]).groupBy(
        "username", "segment"
    )
    candidate_ranks = F.array_except(
        F.sequence(F.lit(1), F.size("ranks") + top_n), "ranks"
    )
    top_ranks = by_customer.agg(F.collect_list("rank").alias("ranks")).select(
        "username",
        "segment",
        F.posexplode(F.slice(candidate_ranks, 1, top_n)).alias("index", "rank"),
    )
    recommendations = lookup_join(top_ranks, rankings, ["segment", "rank"], "inner")
    return recommendations.select(
        "username", (F.col("index") + 1).alias("place"), "product"
    )


def _cluster_customers(preferences: DataFrame, num_segments: int) -> DataFrame:
    """Cluster customers on normalized preference vectors with one dimension per product, sorted by name."""
    products = sorted(
        row[0] for row in preferences.select(F.explode("taste")).distinct().collect()
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        products, inputCol="taste", outputCol="counts"
    )
    features_df = Normalizer(inputCol="counts", outputCol="features").transform(
        vectorizer.transform(preferences)
    )
    return assign_segments(
        features_df, "username", num_segments, max_passes=12, tolerance=0.01
    )


def _build_preferences(sales: DataFrame, as_of: date) -> DataFrame:
    """Collect each customer's products into an array, repeating each ``floor(log2(purchase count)) + 1`` times.

    The number of distinct products per array is bounded by the size of the menu.
    """
    history = sales.filter(
        (F.col("sale_date") < as_of)
        & (F.col("username") != GUEST_USERNAME)
        & F.col("product").isNotNull()
    )
    repeated_product = F.array_repeat("product", F.log2("count").cast("int") + 1)
    purchase_counts = history.groupBy("username", "product").count()
    return purchase_counts.groupBy("username").agg(
        F.flatten(F.collect_list(repeated_product)).alias("taste")
    )


def _rank_products(
    purchases: DataFrame, num_segments: int, num_customers: int
) -> DataFrame:
    """Rank all products within each segment by smoothed buyer count."""
    buyer_counts = purchases.groupBy("segment", "product").agg(
        F.count("*").alias("buyers")
    )
    prior = PRIOR_CUSTOMERS * F.sum("buyers") / max(num_customers, 1)
    product_priors = buyer_counts.groupBy("product").agg(prior.alias("prior"))
    product_priors = product_priors.withColumn(
        "segment", F.explode(F.sequence(F.lit(0), F.lit(num_segments - 1)))
    )
    rank_window = Window.partitionBy("segment").orderBy(
        F.desc(F.zeroifnull("buyers") + F.col("prior")), "product"
    )
    joined_df = product_priors.join(buyer_counts, ["segment", "product"], "left")
    return joined_df.select(
        "segment", "product", F.row_number().over(rank_window).alias("rank")
    )
