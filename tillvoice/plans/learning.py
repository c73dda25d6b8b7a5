"""Queries that train models on the curated tables. The default dates assume the data ends in June 2025."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillvoice.functions.times import utc_date
from tillvoice.learning import (
    churn,
    classifiers,
    forecast,
    recommendations,
    scores,
    segments,
    topics,
)
from tillvoice.learning.translator import Translator, translate_missing
from tillvoice.operators.translation import build_memory
from tillvoice.plans.enrichment import build_enricher
from tillvoice.sources.datasets import Datasets
from tillvoice.sources.scratch import materialize, new_scratch_location

LAST_QUARTER = date(2025, 4, 1)
LAST_FOUR_WEEKS = date(2025, 6, 3)
AFTER_LAST_DAY = date(2025, 7, 1)


def sentiment_classifier(
    spark: SparkSession, folder: str, test_from: date = LAST_QUARTER
) -> DataFrame:
    """Train a multilingual sentiment classifier and label all comments without translating them."""
    feedback = Datasets(spark, folder)["feedback_curated"]
    return classifiers.classify_sentiment(
        feedback, test_from, new_scratch_location(spark, "sentiment-classifier")
    )


def language_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language classifier on manually labelled comments and evaluate it on a holdout set."""
    samples = Datasets(spark, folder)["language_samples"]
    return classifiers.classify_language(
        samples, new_scratch_location(spark, "language-classifier")
    )


def learned_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Learn word weights from stored scores to extend the English lexicon to slang and other languages."""
    data = Datasets(spark, folder)
    return scores.learn_lexicon(data["feedback_curated"], data["sentiment_lexicon"])


def rater_adjusted_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return campaign scores adjusted for rater bias."""
    return scores.adjust_for_rater_bias(Datasets(spark, folder)["feedback_curated"])


def customer_segments(
    spark: SparkSession, folder: str, as_of: date = AFTER_LAST_DAY
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(Datasets(spark, folder)["sales_curated"], as_of)


def demand_forecast(
    spark: SparkSession, folder: str, start: date = LAST_FOUR_WEEKS
) -> DataFrame:
    """Forecast daily units per product over a four-week horizon, alongside actual sales."""
    return forecast.forecast_demand(Datasets(spark, folder)["sales_curated"], start)


def churn_prediction(
    spark: SparkSession, folder: str, as_of: date = LAST_QUARTER
) -> DataFrame:
    """Predict each customer's probability of churn (no purchase for 90 days), alongside the actual outcome."""
    data = Datasets(spark, folder)
    return churn.predict_churn(data["sales_curated"], data["feedback_curated"], as_of)


def product_recommendations(
    spark: SparkSession, folder: str, as_of: date = LAST_QUARTER
) -> DataFrame:
    """Recommend ten products that each customer has not bought yet."""
    return recommendations.recommend_products(
        Datasets(spark, folder)["sales_curated"], as_of
    )


def comment_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Extract comment topics, such as price, staff or packaging, and report sentiment per topic and campaign."""
    data = Datasets(spark, folder)
    return topics.topic_sentiment(data["feedback_curated"], build_enricher(data))


def machine_translation(spark: SparkSession, folder: str) -> DataFrame:
    """Translate non-English comments that lack a usable stored translation, using a model trained on past responses."""
    data = Datasets(spark, folder)
    return translate_missing(
        data["feedback_curated"].select("id", "comment"), build_enricher(data)
    )


def machine_translation_quality(
    spark: SparkSession, folder: str, test_from: date = LAST_QUARTER
) -> DataFrame:
    """Train a translator on the responses before ``test_from`` and evaluate it per language on the rest."""
    memory = materialize(build_memory(Datasets(spark, folder)["translation_calls"]))
    is_test = utc_date("answered_at") >= test_from
    return Translator.learn(memory.filter(~is_test)).evaluate(memory.filter(is_test))
