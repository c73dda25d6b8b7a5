from collections import Counter
from dataclasses import replace
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests import plain
from tests.support import assert_same_rows, read_rows, run_sql
from tillvoice.functions.language import translation_outcome
from tillvoice.functions.sentiment import SentimentThresholds, sentiment_label
from tillvoice.operators.language import LanguageDetector, build_profiles
from tillvoice.operators.sentiment import Lexicon
from tillvoice.operators.texts import apply_per_distinct_text
from tillvoice.plans import enrichment as plans
from tillvoice.plans.sql import get_equivalent_sql
from tillvoice.sources.datasets import Datasets


def test_stored_feedback_is_enriched(spark, folder):
    expected = [
        row | plain.enricher(folder)(row["comment"])
        for row in read_rows(folder, "feedback_curated")
    ]
    assert_same_rows(plans.enrich_feedback(spark, folder), expected)


def test_only_unscored_rows_are_enriched_in_place(spark, folder):
    null_enrichment = dict.fromkeys(("lang", "comment_en", "sentiment_method"))
    expected = [
        row
        | (
            plain.enricher(folder)(row["comment"])
            if row["sentiment_score"] is None
            else null_enrichment
        )
        for row in read_rows(folder, "feedback_curated")
    ]
    assert_same_rows(plans.enrich_unscored_feedback(spark, folder), expected)


def test_lexicon_scores_match_sql_above_inline_limit(spark, folder):
    datasets = Datasets(spark, folder)
    scored_df = Lexicon(datasets["sentiment_lexicon"], max_inline_entries=2).score(
        datasets["feedback_curated"], "comment"
    )
    actual_df = scored_df.select("id", "sentiment_score", "sentiment_label").toDF(
        "id", "lexicon_score", "lexicon_label"
    )
    assert_same_rows(
        actual_df, run_sql(folder, get_equivalent_sql("lexicon_sentiment"))
    )


def test_language_detection_matches_sql_with_many_languages(spark, folder):
    datasets = Datasets(spark, folder)
    feedback_df = datasets["feedback_curated"]
    detector = LanguageDetector(build_profiles(datasets["language_samples"]), 2)
    detected_df = apply_per_distinct_text(feedback_df, detector.detect).select(
        "id", "detected", "lang"
    )
    assert_same_rows(
        detected_df, run_sql(folder, get_equivalent_sql("detect_language"))
    )


def test_scorer_agreement(spark, folder):
    scored_rows = [
        row
        for row in read_rows(folder, "feedback_curated")
        if row["sentiment_score"] is not None
    ]
    rescored_rows = [
        {"stored": row, **plain.enricher(folder)(row["comment"])} for row in scored_rows
    ]
    groups = plain.group_by(
        rescored_rows,
        lambda row: (
            row["lang"],
            row["stored"]["sentiment_label"],
            row["sentiment_label"],
        ),
    )
    expected = [
        {
            **dict(zip(("lang", "stored_label", "new_label"), key)),
            "feedback_count": len(rows),
            "mean_abs_difference": fmean(
                abs(row["sentiment_score"] - row["stored"]["sentiment_score"])
                for row in rows
            ),
        }
        for key, rows in groups.items()
    ]
    assert_same_rows(plans.scorer_agreement(spark, folder), expected)


def test_language_mix(spark, folder):
    enriched = plain.read_enriched_messages(folder)
    language_counts = Counter(row["lang"] for row in enriched)
    expected = [
        {
            "lang": lang,
            "sentiment_method": method,
            "feedback_count": len(rows),
            "mean_score": fmean(row["sentiment_score"] for row in rows),
            "positive_count": sum(row["sentiment_label"] == "positive" for row in rows),
            "neutral_count": sum(row["sentiment_label"] == "neutral" for row in rows),
            "negative_count": sum(row["sentiment_label"] == "negative" for row in rows),
            "language_share": len(rows) / language_counts[lang],
        }
        for (lang, method), rows in plain.group_by(
            enriched, lambda row: (row["lang"], row["sentiment_method"])
        ).items()
    ]
    assert_same_rows(plans.language_sentiment_mix(spark, folder), expected)


def test_settings_change_languages_labels_and_method_names(spark, odd_folder):
    settings = {
        "supported": ["en", "zh"],
        "thresholds": SentimentThresholds(0.9, -0.9),
        "method_prefix": "lexicon",
    }
    feedback_df = spark.createDataFrame(
        [(1, "La soupe est bonne"), (2, "汤很好。")], "id long, comment string"
    )
    enriched_df = plans.build_enricher(Datasets(spark, odd_folder), **settings).enrich(
        feedback_df
    )
    assert sorted(
        enriched_df.select("lang", "sentiment_label", "sentiment_method").collect()
    ) == [
        ("en", "neutral", "lexicon_en"),
        ("zh", "neutral", "lexicon_translated"),
    ]


def test_label_bounds_are_inclusive(spark):
    cases = [
        (0.05, "positive"),
        (0.0499, "neutral"),
        (-0.0499, "neutral"),
        (-0.05, "negative"),
        (None, None),
    ]
    scores_df = spark.createDataFrame(cases, "score double, label string")
    assert scores_df.select("score", sentiment_label(F.col("score"))).collect() == cases


def test_translation_outcomes(spark):
    cases = {
        ("", "fr", "anything"): (None, False),
        ("fine", "en", None): ("fine", True),
        ("bon", "fr", " good "): ("good", True),
        ("Super", "fr", "super"): ("Super", False),
        ("gut", "de", "\u00a0"): ("gut", False),
        ("gut", "de", None): ("gut", False),
        ("goed", "nl", "good"): ("goed", False),
    }
    input_df = spark.createDataFrame(
        list(cases), "text string, lang string, answer string"
    )
    outcomes_df = input_df.select(
        translation_outcome(F.col("text"), F.col("lang"), F.col("answer"))
    )
    assert [row[0] for row in outcomes_df.collect()] == list(cases.values())
