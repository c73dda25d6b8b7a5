"""Test models against exact solutions where available, and otherwise on held-out data."""

import math
from collections import Counter
from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests import plain
from tests.support import (
    assert_same_rows,
    select_columns,
    read_rows,
    collect_rows,
    run_sql,
    measure_shuffle_bytes,
)
from tillvoice.learning import churn, classifiers, forecast, recommendations, topics
from tillvoice.learning.language_model import LanguageModel
from tillvoice.learning.ridge import fit_ridge
from tillvoice.learning.translator import Translator
from tillvoice.plans import learning as plans
from tillvoice.plans.learning import LAST_FOUR_WEEKS, LAST_QUARTER
from tillvoice.sources.datasets import Datasets


def design_matrix(feature_sets, features):
    return np.array(
        [
            [feature in present for feature in features]
            for present in map(set, feature_sets)
        ],
        dtype=float,
    )


def solve_ridge_exactly(matrix, targets, penalty):
    return np.linalg.solve(
        matrix.T @ matrix + penalty * np.eye(matrix.shape[1]), matrix.T @ targets
    )


def test_ridge_matches_closed_form_solution(spark):
    rows = [
        (["all", "a"], 1.0, 3),
        (["all", "a", "b"], -0.5, 1),
        (["all", "c", "unknown"], 0.25, 2),
        (["all"], 0.1, 1),
    ]
    features = ["all", "a", "b", "c", "unused"]
    examples = spark.createDataFrame(
        rows, "features array<string>, target double, copies long"
    )
    vocabulary = spark.createDataFrame([(name,) for name in features], "feature string")

    weights = dict(fit_ridge(examples, vocabulary, 2.0, 1e-13).collect())

    repeated = [row for row in rows for _ in range(row[2])]
    expected = solve_ridge_exactly(
        design_matrix([row[0] for row in repeated], features),
        [row[1] for row in repeated],
        2.0,
    )
    assert [weights[name] for name in features] == pytest.approx(expected, abs=1e-5)


def test_ridge_matches_closed_form_solution_across_many_blocks(
    spark, like_a_cluster, settings, monkeypatch
):
    monkeypatch.setattr("tillvoice.learning.ridge.MENTIONS_PER_BLOCK", 40)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    features = ["a", "b", "ç", "unknown", None]
    rows = [
        (
            [name for bit, name in enumerate(features) if n >> bit & 1],
            math.sin(n),
            1 + n % 3,
        )
        for n in range(90)
    ]
    examples = spark.createDataFrame(
        [*rows, (None, 1.0, 1)], "features array<string>, target double, copies long"
    )
    vocabulary = spark.createDataFrame(
        [(name,) for name in features[:3]], "feature string"
    )

    weights = dict(fit_ridge(examples.coalesce(2), vocabulary, 2.0, 1e-13).collect())

    repeated = [row for row in rows for _ in range(row[2])]
    expected = solve_ridge_exactly(
        design_matrix([row[0] for row in repeated], features[:3]),
        [row[1] for row in repeated],
        2.0,
    )
    assert weights == pytest.approx(dict(zip(features, expected)), abs=1e-8)


def test_ridge_shuffles_examples_once_across_all_iterations(spark, like_a_cluster):
    words = F.array_distinct(
        F.array(
            *(
                F.pmod(F.hash("id", F.lit(n)), F.lit(n)).cast("string")
                for n in range(2, 10)
            )
        )
    )
    target = (F.size(words) / 8).alias("target")
    examples = spark.range(50_000, numPartitions=2).select(
        words.alias("features"), target, F.lit(1).alias("copies")
    )
    vocabulary = spark.range(9).select(F.col("id").cast("string").alias("feature"))
    baseline_bytes = measure_shuffle_bytes(
        spark, examples.repartition("features").write.format("noop").mode("append").save
    )
    assert (
        measure_shuffle_bytes(spark, lambda: fit_ridge(examples, vocabulary, 2.0, 1e-9))
        < 2 * baseline_bytes
    )


def test_learned_lexicon_loss_is_near_optimal(spark, folder):
    scored = [
        row
        for row in read_rows(folder, "feedback_curated")
        if row["sentiment_score"] is not None
    ]
    token_sets = [set(plain.tokenize(row["comment"])) for row in scored]
    doc_frequencies = Counter(token for tokens in token_sets for token in tokens)
    lexicon_tokens = {row["token"] for row in read_rows(folder, "sentiment_lexicon")}

    learned = plans.learned_lexicon(spark, folder).collect()

    assert {row[:3] for row in learned} == {
        (token, count, token in lexicon_tokens)
        for token, count in doc_frequencies.items()
        if count >= 5
    }
    matrix = design_matrix(token_sets, [row.token for row in learned])
    scores = [row["sentiment_score"] for row in scored]
    actual_loss, optimal_loss = (
        np.sum((scores - matrix @ weights) ** 2) + 10 * np.sum(weights**2)
        for weights in (
            np.array([row.weight for row in learned]),
            solve_ridge_exactly(matrix, scores, 10),
        )
    )
    assert actual_loss <= 1.001 * optimal_loss


def test_rater_adjusted_scores_match_closed_form_solution(spark, folder):
    rows = [
        row
        for row in read_rows(folder, "feedback_curated")
        if None not in (row["username"], row["campaign_id"], row["sentiment_score"])
    ]
    feature_pairs = [
        [("author", row["username"]), ("campaign", row["campaign_id"])] for row in rows
    ]
    features = list({feature for pair in feature_pairs for feature in pair})
    scores = np.array([row["sentiment_score"] for row in rows])
    effects = dict(
        zip(
            features,
            solve_ridge_exactly(
                design_matrix(feature_pairs, features), scores - scores.mean(), 5
            ),
        )
    )
    expected = {
        campaign: (
            len(campaign_rows),
            pytest.approx(fmean(row["sentiment_score"] for row in campaign_rows)),
            pytest.approx(scores.mean() + effects["campaign", campaign], abs=1e-4),
        )
        for campaign, campaign_rows in plain.group_by(
            rows, lambda row: row["campaign_id"]
        ).items()
    }
    assert {
        row.campaign_id: row[1:]
        for row in plans.rater_adjusted_scores(spark, folder).collect()
    } == expected


def test_sentiment_classifier_beats_majority_class_baseline(
    spark, sample_folder, tmp_path
):
    feedback = Datasets(spark, sample_folder)["feedback_curated"]
    predictions = classifiers.classify_sentiment(feedback, LAST_QUARTER, str(tmp_path))
    splits = plain.group_by(
        collect_rows(predictions.join(feedback, "id")), lambda row: row["role"]
    )

    majority_label = Counter(
        row["sentiment_label"] for row in splits["train"]
    ).most_common(1)[0][0]
    accuracy = fmean(
        row["predicted_label"] == row["sentiment_label"] for row in splits["test"]
    )
    assert (
        accuracy
        >= fmean(row["sentiment_label"] == majority_label for row in splits["test"])
        + 0.15
    )
    assert all(row["feedback_date"] < LAST_QUARTER for row in splits["train"])
    assert predictions.dropna().count() == feedback.count()
    reported = (
        spark.read.parquet(f"{tmp_path}/accuracy")
        .filter("sentiment_label is null")
        .first()
    )
    assert reported.accuracy == pytest.approx(accuracy)
    rescored = classifiers.predict_sentiment(
        PipelineModel.load(f"{tmp_path}/model"),
        feedback.select("id", "comment"),
        "comment",
    )
    assert_same_rows(
        rescored.select("id", F.col("predicted").alias("predicted_label")),
        predictions.drop("role"),
    )


def test_language_classifier_is_accurate_on_held_out_samples(spark, sample_folder):
    texts = {
        row["sample_id"]: row["sample_text"]
        for row in read_rows(sample_folder, "language_samples")
    }
    predictions = plans.language_classifier(spark, sample_folder).collect()
    test_rows = [
        row
        for row in predictions
        if row.role == "test" and plain.tokenize(texts[row.sample_id])
    ]
    assert len(predictions) == len(texts)
    assert all(row.sample_id % 5 == 0 for row in test_rows)
    assert fmean(row.predicted_lang == row.tagged_lang for row in test_rows) >= 0.9
    assert {row.predicted_lang for row in predictions} <= {
        row.tagged_lang for row in predictions if row.role == "train"
    }


def test_classifiers_handle_single_class_and_empty_training_sets(spark, tmp_path):
    df = spark.createDataFrame(
        [(None, "negative"), ("", "negative")], "text string, answer string"
    )
    for examples, sentiment, language in [
        (df, "negative", "negative"),
        (df.filter("false"), "neutral", None),
    ]:
        predictions = classifiers.predict_sentiment(
            classifiers.fit_sentiment(examples, "text", "answer"), df, "text"
        )
        model = LanguageModel(spark, f"{tmp_path}/{sentiment}").fit(
            examples, "text", "answer"
        )
        assert [row.predicted for row in predictions.collect()] == [sentiment] * 2
        assert [row.predicted for row in model.predict(df, "text").collect()] == [
            language
        ] * 2


def test_rarest_of_300_languages_is_predicted_and_reported(spark, tmp_path):
    # Synthetic languages, each with two unique Han characters. The last has only one training sample.
    texts = {
        f"x{index}": chr(0x4E00 + 2 * index) + chr(0x4E01 + 2 * index)
        for index in range(300)
    }
    rows = [
        (5 * n + k, lang, texts[lang])
        for n, lang in enumerate(texts)
        for k in range(2 if lang == "x299" else 5)
    ]
    samples = spark.createDataFrame(
        rows, "sample_id long, lang string, sample_text string"
    )
    predictions = classifiers.classify_language(samples, str(tmp_path))
    assert predictions.filter("predicted_lang = tagged_lang").count() == len(rows)
    assert (
        spark.read.parquet(f"{tmp_path}/accuracy").filter("accuracy = 1").count() == 301
    )


def test_customer_segments_converge_to_compact_clusters(spark, sample_folder):
    rfm_sql = """
        SELECT username, DATE '2025-07-01' - max(sale_date) AS recency_days, count(DISTINCT sale_date) AS active_days,
               greatest(sum(total_amount), 0) AS spend
        FROM sales_curated WHERE sale_date < DATE '2025-07-01' AND username <> 'guest' GROUP BY ALL
    """
    customers = collect_rows(plans.customer_segments(spark, sample_folder))
    assert_same_rows(
        select_columns(customers, "username", "recency_days", "active_days", "spend"),
        run_sql(sample_folder, rfm_sql),
    )

    points = np.log1p(
        [
            [row["recency_days"], row["active_days"], float(row["spend"])]
            for row in customers
        ]
    )
    points, segments = (points - points.mean(0)) / points.std(0), np.array(
        [row["segment"] for row in customers]
    )
    assert set(segments) == set(range(5))
    distances = (
        (
            points[:, None]
            - [points[segments == segment].mean(0) for segment in range(5)]
        )
        ** 2
    ).sum(2)
    assert (distances.argmin(1) == segments).mean() >= 0.97
    assert distances[np.arange(len(points)), segments].sum() <= 0.35 * (points**2).sum()


def test_forecast_beats_seasonal_naive_baseline(spark, sample_folder):
    units = Counter()
    for row in read_rows(sample_folder, "sales_curated"):
        if (
            row["product"] is not None
            and row["sale_date"]
            and (row["quantity"] or 0) > 0
        ):
            units[row["product"], row["sale_date"]] += row["quantity"]
    expected = {
        (
            product,
            day,
            units[product, day],
            units[product, LAST_FOUR_WEEKS + timedelta(offset % 7 - 7)],
        )
        for product in {product for product, day in units if day < LAST_FOUR_WEEKS}
        for offset in range(28)
        if (day := LAST_FOUR_WEEKS + timedelta(offset))
    }
    forecasts = plans.demand_forecast(spark, sample_folder).collect()
    assert {row[:4] for row in forecasts} == expected
    forecast_error, naive_error = (
        math.dist(
            [row[name] for row in forecasts], [row.actual_units for row in forecasts]
        )
        for name in ("forecast_units", "naive_units")
    )
    assert forecast_error <= 0.9 * naive_error


def test_forecast_is_exact_for_constant_weekly_pattern(spark):
    rows = [
        ("Soup", date(2025, 1, 6) + timedelta(day), day % 7 + 1) for day in range(35)
    ]
    sales = spark.createDataFrame(rows, "product string, sale_date date, quantity int")
    forecasts = forecast.forecast_demand(sales, date(2025, 1, 27), days=14).collect()
    assert [row.forecast_units for row in forecasts] == pytest.approx(
        [row.actual_units for row in forecasts]
    )


def test_forecast_caps_outlier_days_only_when_max_day_factor_is_set(spark):
    rows = [
        ("Soup", date(2025, 1, 6) + timedelta(day), 10)
        for day in [*range(70), *[60] * 1000]
    ]
    sales = spark.createDataFrame(rows, "product string, sale_date date, quantity int")
    forecasts = forecast.forecast_demand(sales, date(2025, 3, 17), days=7).collect()
    assert sum(row.forecast_units for row in forecasts) > 1000
    forecasts = forecast.forecast_demand(
        sales, date(2025, 3, 17), days=7, max_day_factor=1.25
    ).collect()
    assert [row.forecast_units for row in forecasts] == pytest.approx(
        [10] * 7, rel=0.05
    )


def test_churned_customers_rank_above_retained_customers(spark, sample_folder):
    labels_sql = """
        SELECT username, NOT bool_or(sale_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-29') AS churned
        FROM sales_curated WHERE username <> 'guest' GROUP BY ALL HAVING min(sale_date) < DATE '2025-04-01'
    """
    customers = collect_rows(plans.churn_prediction(spark, sample_folder))
    assert_same_rows(
        select_columns(customers, "username", "churned"),
        run_sql(sample_folder, labels_sql),
    )
    churned_scores, retained_scores = (
        np.array(
            [row["churn_probability"] for row in customers if row["churned"] is label]
        )
        for label in (True, False)
    )
    assert (1 + np.sign(churned_scores[:, None] - retained_scores).mean()) / 2 >= 0.75
    assert all(0 <= row["churn_probability"] <= 1 for row in customers)


def split_purchases(folder):
    """Return each customer's purchased products, split into train and test sets at the start of the last quarter."""
    train, test = {}, {}
    for row in read_rows(folder, "sales_curated"):
        if (
            row["username"] not in (None, "guest")
            and row["product"] is not None
            and row["sale_date"]
        ):
            (train if row["sale_date"] < LAST_QUARTER else test).setdefault(
                row["username"], set()
            ).add(row["product"])
    return train, test


def test_recommendations_beat_popularity_baseline(spark, sample_folder):
    train, test = split_purchases(sample_folder)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            set([name for name in popular if name not in purchased][:10])
            & test.get(user, set())
        )
        for user, purchased in train.items()
    )
    recommended = plans.product_recommendations(spark, sample_folder).collect()
    assert (
        len({(row.username, row.product) for row in recommended})
        == len(recommended)
        == 10 * len(train)
    )
    assert not any(row.product in train[row.username] for row in recommended)
    assert (
        sum(row.product in test.get(row.username, ()) for row in recommended)
        >= 1.1 * baseline_hits
    )


def test_recommends_all_unpurchased_products_for_small_catalog(spark):
    purchases = {"ana": "abc", "bo": "ab", "cy": "a", "guest": "z"}
    rows = [
        (user, product, date(2025, 1, 1))
        for user in purchases
        for product in purchases[user]
    ]
    sales = spark.createDataFrame(
        rows, "username string, product string, sale_date date"
    )
    recommended = recommendations.recommend_products(sales, LAST_QUARTER)
    assert sorted(recommended.collect()) == [
        ("bo", 1, "c"),
        ("cy", 1, "b"),
        ("cy", 2, "c"),
    ]


def test_future_data_does_not_leak_into_predictions(spark, sample_folder):
    data = Datasets(spark, sample_folder)
    sales = data["sales_curated"]
    feedback = data["feedback_curated"]
    history = sales.filter(F.col("sale_date") < LAST_QUARTER).repartition(
        3
    ), feedback.filter(F.col("feedback_date") < LAST_QUARTER)
    for predict in (
        lambda sales, feedback: churn.predict_churn(sales, feedback, LAST_QUARTER).drop(
            "churned"
        ),
        lambda sales, feedback: forecast.forecast_demand(sales, LAST_QUARTER).drop(
            "actual_units"
        ),
        lambda sales, feedback: recommendations.recommend_products(sales, LAST_QUARTER),
    ):
        assert_same_rows(predict(sales, feedback), predict(*history))


def test_topics_are_aspect_terms(spark, sample_folder):
    topic_counts = dict(
        plans.comment_topics(spark, sample_folder)
        .groupBy("topic")
        .sum("feedback_count")
        .collect()
    )
    assert {"price", "staff", "packaging", "taste", "service"} <= topic_counts.keys()
    assert not {"good", "very", "the", "and", "but"} & topic_counts.keys()
    assert topic_counts[topics.NO_TOPIC] < 0.15 * len(
        read_rows(sample_folder, "feedback_curated")
    )


def test_topics_of_untranslated_comments_are_inferred_from_translated_ones(spark):
    comments = [
        ("Le prix est bon", "The price is good", True),
        ("Le colis est bon", "The parcel is good", True),
    ] * 4
    comments += [
        ("Quel prix !", "Quel prix !", False),
        ("Le jour est bon", "Le jour est bon", False),
    ]
    rows = [(text_id, "fr", *comment) for text_id, comment in enumerate(comments)]
    translations = spark.createDataFrame(
        rows,
        "text_id long, lang string, source_text string, comment_en string, translated_ok boolean",
    )
    actual = translations.filter("not translated_ok").join(
        topics.find_topics(translations), "text_id", "left"
    )
    assert dict(actual.select("source_text", "topics").collect()) == {
        "Quel prix !": ["price"],
        "Le jour est bon": [],
    }


def test_machine_translation_covers_every_untranslated_comment(spark, sample_folder):
    enriched = [
        row | plain.enricher(sample_folder)(row["comment"])
        for row in read_rows(sample_folder, "feedback_curated")
    ]
    untranslated = [
        (row["id"], row["comment"], row["lang"])
        for row in enriched
        if row["sentiment_method"] == "vader_fallback"
    ]
    translated = plans.machine_translation(spark, sample_folder).collect()
    assert sorted(row[:3] for row in translated) == sorted(untranslated)
    assert all(
        row.comment_en and 0 <= row.sentence_coverage <= row.word_coverage <= 1
        for row in translated
    )


def test_translator_is_accurate_on_held_out_translations(spark, sample_folder):
    metrics = plans.machine_translation_quality(spark, sample_folder).collect()
    assert len(metrics) == 9
    assert all(
        row.word_f1 >= 0.8 and row.pair_f1 >= 0.6 and row.exact_share > 0
        for row in metrics
    )
    assert fmean(row.pair_f1 for row in metrics) >= 0.85


def test_translator_reuses_known_sentences_and_reorders_words_in_unseen_ones(spark):
    # A synthetic language with verb-final word order.
    subjects = {"supa": "soup", "tea": "tea", "pano": "bread"}
    adjectives = {
        "bona": "good",
        "mala": "bad",
        "nova": "new",
    }
    corpus = [
        (
            "xx",
            f"{subject} {adjective} esta.",
            f"{subjects[subject].title()} is {adjectives[adjective]}.",
        )
        for subject in subjects
        for adjective in adjectives
        if (subject, adjective) != ("supa", "mala")
    ]
    translator = Translator.learn(
        spark.createDataFrame(
            corpus, "lang string, source_text string, translated string"
        )
    )
    texts = spark.createDataFrame(
        [(1, "xx", "PANO bona esta!! Supa mala esta。 Zorba 7")],
        "id long, lang string, source_text string",
    )
    assert translator.translate(texts, "id").first()[3:] == (
        "BREAD is good!! Soup is bad. Zorba 7",
        3 / 8,
        6 / 8,
    )


def test_translator_takes_case_numbers_and_emoji_from_input_not_training_data(spark):
    # Synthetic test data.
    corpus = [
        ("fr", "LE DESSERT EST ORDINAIRE.", "THE DESSERT IS ORDINARY."),
        ("fr", "L'emballage est AGRÉABLE.", "The packaging is PLEASANT."),
        ("fr", "Le dessert est agréable.", "The dessert is pleasant."),
        ("fr", "L'emballage est ordinaire.", "The packaging is ordinary."),
        ("es", "Esperamos 12 minutos.", "We waited 12 minutes."),
        ("de", "Gut, danke.", "Good. Thanks."),
    ]
    expected = {
        ("fr", "Le dessert est ordinaire."): "The dessert is ordinary.",
        ("fr", "l'emballage est agréable."): "the packaging is pleasant.",
        ("fr", "👍 Le dessert est AGRÉABLE !! ❤️"): "👍 The dessert is PLEASANT !! ❤️",
        (
            "fr",
            "L'EMBALLAGE EST ORDINAIRE 😐 Dessert agréable",
        ): "THE PACKAGING IS ORDINARY 😐 Dessert pleasant",
        ("es", "¡Esperamos 47 minutos!"): "We waited 47 minutes!",
        ("de", "Danke"): "Thanks",
    }
    translator = Translator.learn(
        spark.createDataFrame(
            corpus, "lang string, source_text string, translated string"
        )
    )
    rows = [(text_id, *comment) for text_id, comment in enumerate(expected)]
    texts = spark.createDataFrame(rows, "id long, lang string, source_text string")
    assert {
        row[1:3]: row.comment_en for row in translator.translate(texts, "id").collect()
    } == expected

    scrambled = texts.filter("lang = 'es'").selectExpr(
        "*", "id AS answer_id", "'Minutes 47 waited we' AS translated"
    )
    assert translator.evaluate(scrambled).first()[2:] == (1.0, 0.0, 0.0)
