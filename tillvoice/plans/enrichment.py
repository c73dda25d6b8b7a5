"""Queries for feedback enrichment: language detection, translation and sentiment scoring."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillvoice.functions.sentiment import SentimentThresholds
from tillvoice.jobs import lookups
from tillvoice.jobs.warehouse import enrich_unscored
from tillvoice.operators import language, translation
from tillvoice.operators.enrichment import Enricher
from tillvoice.operators.messages import get_valid_messages, validate_messages
from tillvoice.operators.sentiment import Lexicon, relabel
from tillvoice.operators.shaping import split_at_time_midpoint
from tillvoice.operators.texts import TEXT_ID, distinct_texts, apply_per_distinct_text
from tillvoice.reports import feedback
from tillvoice.schemas import FEEDBACK
from tillvoice.sources.datasets import Datasets
from tillvoice.sources.scratch import materialize, new_scratch_location
from tillvoice.sources.warehouse import feedback_table

WIDE_NEUTRAL_BAND = SentimentThresholds(positive=0.25, negative=-0.25)


def build_enricher(data: Datasets, **settings) -> Enricher:
    """Build an ``Enricher`` from the language samples, translation call log and sentiment lexicon in ``data``."""
    memory = translation.build_memory(data["translation_calls"])
    return Enricher(
        _build_detector(data), memory, Lexicon(data["sentiment_lexicon"]), **settings
    )


def language_code_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each sample's tag to a language code, falling back to English for unsupported languages."""
    return language.normalize_tags(Datasets(spark, folder)["language_samples"])


def language_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the token profiles used for language detection."""
    return lookups.refresh_profiles(
        Datasets(spark, folder)["language_samples"],
        new_scratch_location(spark, "profiles"),
    )


def detect_language(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the language of each stored comment, falling back to English."""
    data = Datasets(spark, folder)
    return apply_per_distinct_text(
        data["feedback_curated"].select("id", "comment"), _build_detector(data).detect
    ).drop("comment")


def translation_memory_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the translator's call log in two batches into a table with one response per language and text."""
    memory = lookups.memory_table(spark, new_scratch_location(spark, "translations"))
    for batch_name, calls in split_at_time_midpoint(
        Datasets(spark, folder)["translation_calls"], "called_at"
    ).items():
        lookups.merge_calls(calls, memory, batch_name)
    return memory.read().drop("answer_id", TEXT_ID)


def translate_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Translate stored comments to English using the translation memory, with a success flag for each."""
    data = Datasets(spark, folder)
    comments = data["feedback_curated"].select("id", "comment")
    return apply_per_distinct_text(comments, build_enricher(data).to_english).drop(
        "comment"
    )


def pending_translations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the texts awaiting translation, excluding those that have already failed three times."""
    data = Datasets(spark, folder)
    texts = _build_detector(data).detect(distinct_texts(data["feedback_curated"]))
    return translation.get_pending_texts(
        texts, translation.build_memory(data["translation_calls"])
    )


def translator_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often the translator fails, returns empty text or echoes its input, by language and month."""
    return translation.translator_reliability(
        Datasets(spark, folder)["translation_calls"]
    )


def lexicon_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Score and label each stored comment with the sentiment lexicon, without translating it."""
    data = Datasets(spark, folder)
    scored = Lexicon(data["sentiment_lexicon"]).score(
        data["feedback_curated"], "comment"
    )
    return scored.select("id", "sentiment_score", "sentiment_label").toDF(
        "id", "lexicon_score", "lexicon_label"
    )


def sentiment_relabel(spark: SparkSession, folder: str) -> DataFrame:
    """Relabel stored sentiment scores with the neutral band widened to +/-0.25."""
    return relabel(Datasets(spark, folder)["feedback_curated"], WIDE_NEUTRAL_BAND)


def enrich_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Re-enrich all stored feedback with language, English text, sentiment score, label and scoring method."""
    data = Datasets(spark, folder)
    return build_enricher(data).enrich(data["feedback_curated"])


def enrich_unscored_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the stored feedback table, evolve its schema, enrich its unscored rows and return the result."""
    data = Datasets(spark, folder)
    table = feedback_table(spark, new_scratch_location(spark, "feedback"))
    replace(table, schema=FEEDBACK).adopt(data["feedback_curated"])
    enrich_unscored(spark, table.location, build_enricher(data))
    return table.read()


def scorer_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare stored and recomputed sentiment by language, as a check before switching scorers."""
    data = Datasets(spark, folder)
    return feedback.scorer_agreement(data["feedback_curated"], build_enricher(data))


def language_sentiment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the topic's sentiment by language and scoring method to show the bias from failed translations."""
    data = Datasets(spark, folder)
    comments = materialize(
        get_valid_messages(validate_messages(data["feedback_topic"])).select(
            "message_id", "comment"
        )
    )
    return feedback.language_mix(build_enricher(data).enrich(comments))


def _build_detector(data: Datasets) -> language.LanguageDetector:
    return language.LanguageDetector(language.build_profiles(data["language_samples"]))
