"""Reports over the curated tables."""

from pyspark.sql import DataFrame, SparkSession

from tillvoice.operators.mapping import with_product
from tillvoice.reports import (
    attribution,
    baskets,
    customers,
    estimates,
    feedback,
    sales,
)
from tillvoice.sources.datasets import Datasets


def sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sale count, units and revenue by month, country and product."""
    return sales.summarize_sales(Datasets(spark, folder)["sales_curated"])


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sales totals and subtotals by quarter, country and product."""
    return sales.rollup(Datasets(spark, folder)["sales_curated"])


def top_products_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five products by revenue for each country and month."""
    return sales.top_products(Datasets(spark, folder)["sales_curated"])


def product_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily revenue per product with trailing, previous-week and running totals."""
    return sales.revenue_trend(Datasets(spark, folder)["sales_curated"])


def product_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Find products that are bought together, as candidates for joint campaigns."""
    return baskets.product_affinity(Datasets(spark, folder)["sales_curated"])


def campaign_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute feedback volume, mean score and label distribution by campaign and week."""
    return feedback.campaign_sentiment(Datasets(spark, folder)["feedback_curated"])


def feedback_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Join each feedback row to the product that its campaign promotes."""
    datasets = Datasets(spark, folder)
    joined_df = with_product(
        datasets["feedback_curated"], datasets["campaign_product_mapping"]
    )
    return joined_df.select(
        "id",
        "campaign_id",
        "feedback_date",
        "sentiment_score",
        "sentiment_label",
        "product",
        "mapped",
    )


def product_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue beside sentiment for each product."""
    datasets = Datasets(spark, folder)
    return feedback.product_scorecard(
        datasets["sales_curated"],
        datasets["feedback_curated"],
        datasets["campaign_product_mapping"],
    )


def country_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sentiment by each author's most frequent purchase country."""
    datasets = Datasets(spark, folder)
    return feedback.country_sentiment(
        datasets["feedback_curated"], datasets["sales_curated"]
    )


def campaign_complaint_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten terms that best distinguish each campaign's negative comments from its positive ones."""
    return feedback.complaint_terms(Datasets(spark, folder)["feedback_curated"])


def feedback_review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of five comments per campaign and label for manual review of the scores."""
    return feedback.review_sample(Datasets(spark, folder)["feedback_curated"])


def copied_comment_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of accounts that distort a campaign's sentiment by posting the same long comments."""
    return feedback.copied_comment_rings(Datasets(spark, folder)["feedback_curated"])


def feedback_last_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Join feedback to its author's latest purchase of the promoted product to identify verified buyers."""
    datasets = Datasets(spark, folder)
    return attribution.find_last_purchase(
        datasets["feedback_curated"],
        datasets["sales_curated"],
        datasets["campaign_product_mapping"],
    )


def purchase_after_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize authors' purchases in the 30 days after their feedback, by campaign and label."""
    datasets = Datasets(spark, folder)
    return attribution.purchases_after_feedback(
        datasets["feedback_curated"], datasets["sales_curated"]
    )


def campaign_sales_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare a promoted product's revenue before and after its campaign's peak, relative to all other sales."""
    datasets = Datasets(spark, folder)
    return attribution.campaign_lift(
        datasets["feedback_curated"],
        datasets["sales_curated"],
        datasets["campaign_product_mapping"],
    )


def sentiment_sales_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each product's weekly sentiment with its same-week and next-week revenue."""
    datasets = Datasets(spark, folder)
    return attribution.sentiment_sales_correlation(
        datasets["feedback_curated"],
        datasets["sales_curated"],
        datasets["campaign_product_mapping"],
    )


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per customer with purchase totals, revenue rank and latest sentiment label."""
    datasets = Datasets(spark, folder)
    return customers.summarize_customers(
        datasets["sales_curated"], datasets["feedback_curated"]
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first purchase month."""
    return customers.cohort_retention(Datasets(spark, folder)["sales_curated"])


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyers by country and month, with subtotals and a grand total."""
    return estimates.distinct_buyers(Datasets(spark, folder)["sales_curated"])


def approx_rolling_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct feedback authors per campaign over a trailing 28-day window."""
    return estimates.rolling_reach(Datasets(spark, folder)["feedback_curated"])


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of sale amounts per product."""
    return estimates.amount_quantiles(Datasets(spark, folder)["sales_curated"])


def approx_frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent bigrams in negative feedback."""
    return feedback.frequent_phrases(Datasets(spark, folder)["feedback_curated"])


def approx_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the overlap between each product's feedback authors and its buyers."""
    datasets = Datasets(spark, folder)
    return estimates.audience_overlap(
        datasets["sales_curated"],
        datasets["feedback_curated"],
        datasets["campaign_product_mapping"],
    )
