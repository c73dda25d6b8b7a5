"""Sentiment and language classifiers, saved for reuse and evaluated on held-out data."""

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.language import parse_language_tag
from tillvoice.functions.sentiment import LABELS
from tillvoice.functions.text import bigrams, tokenize
from tillvoice.learning.language_model import LanguageModel
from tillvoice.operators.texts import TEXT_ID, apply_per_distinct_text
from tillvoice.sources.scratch import cached, materialize

log = logging.getLogger(__name__)

HOLD_OUT_EVERY = 5


def fit_sentiment(
    df: DataFrame, text_col: str, label_col: str, num_features: int = 1 << 16
) -> PipelineModel | None:
    """Train a classifier for the three ``LABELS`` on ``num_features`` hashed features. Return None for empty input."""
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )
    examples = _with_ngrams(
        df.groupBy(text_col, label_col).agg(F.count("*").alias("copies")), text_col
    )
    label_index = (
        (F.array_position(F.lit(list(LABELS)), F.col(label_col)) - 1)
        .cast("double")
        .alias("label")
    )
    with cached(
        hashing_tf.transform(examples).select("features", label_index, "copies")
    ) as train_df:
        if train_df.isEmpty():
            return None
        model = LogisticRegression(regParam=0.1, maxIter=12, weightCol="copies").fit(
            train_df
        )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=list(LABELS)
    )
    return PipelineModel([hashing_tf, model, label_converter])


def predict_sentiment(
    model: PipelineModel | None, df: DataFrame, text_col: str
) -> DataFrame:
    """Add a ``predicted`` label based only on the text. Use ``PipelineModel.load`` to load a saved model."""
    if model is None:
        return df.withColumn("predicted", F.lit("neutral"))

    def classify(texts: DataFrame) -> DataFrame:
        return model.transform(_with_ngrams(texts, "source_text")).select(
            TEXT_ID, "predicted"
        )

    return apply_per_distinct_text(df, classify, text_col)


def classify_sentiment(
    feedback: DataFrame, test_from: date, location: str
) -> DataFrame:
    """Train on feedback dated before ``test_from``, test on later feedback, and predict a label for every comment."""
    is_labelled = F.col("sentiment_label").isin(*LABELS)
    day = F.col("feedback_date")
    split = (
        F.when(is_labelled & (day < test_from), "train")
        .when(is_labelled & (day >= test_from), "test")
        .otherwise("apply")
    )
    df = feedback.select("id", split.alias("role"), "comment", "sentiment_label")
    model = fit_sentiment(df.filter("role = 'train'"), "comment", "sentiment_label")
    if model is not None:
        model.save(f"{location}/model")
    predictions = _evaluate_predictions(
        predict_sentiment(model, df, "comment").drop("comment"),
        "sentiment_label",
        location,
    )
    return predictions.select("id", "role", F.col("predicted").alias("predicted_label"))


def classify_language(samples: DataFrame, location: str) -> DataFrame:
    """Train on tagged samples, holding out every fifth for testing, and predict the language of every sample."""
    tag = parse_language_tag(F.col("lang"))
    split = (
        F.when(tag.isNull(), "apply")
        .when(F.col("sample_id") % HOLD_OUT_EVERY == 0, "test")
        .otherwise("train")
    )
    df = samples.select(
        "sample_id", split.alias("role"), tag.alias("tagged_lang"), "sample_text"
    )
    model = LanguageModel(samples.sparkSession, f"{location}/model")
    model.fit(df.filter("role = 'train'"), "sample_text", "tagged_lang")
    predictions = _evaluate_predictions(
        model.predict(df, "sample_text").drop("sample_text"), "tagged_lang", location
    )
    return predictions.withColumnRenamed("predicted", "predicted_lang")


def _with_ngrams(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``terms``: unigrams, bigrams (to capture "not good") and skip-grams (to capture "not very good")."""
    tokens = F.col("tokens")
    skip_grams = F.transform(
        F.slice(tokens, 3, F.size(tokens)),
        lambda token, i: F.concat_ws(" ", tokens[i], token),
    )
    # The start token ensures that even an empty text has one term.
    padded_tokens = F.concat(
        F.array(F.lit("^")), tokenize(F.coalesce(text_col, F.lit("")))
    )
    return df.withColumn("tokens", padded_tokens).withColumn(
        "terms", F.concat(tokens, bigrams(tokens), skip_grams)
    )


def _evaluate_predictions(
    predictions: DataFrame, label_col: str, location: str
) -> DataFrame:
    """Write and log per-label and overall test ``accuracy``, and return the materialized predictions."""
    predictions = materialize(predictions)
    test_rollup = predictions.filter(F.col("role") == "test").rollup(label_col)
    accuracy = F.avg(F.col("predicted").eqNullSafe(F.col(label_col)).cast("double"))
    test_rollup.agg(
        F.count("*").alias("test_rows"), accuracy.alias("accuracy")
    ).write.parquet(f"{location}/accuracy")
    for label, count, label_accuracy in predictions.sparkSession.read.parquet(
        f"{location}/accuracy"
    ).toLocalIterator():
        log.info(
            "accuracy on %d test rows of %s: %.3f",
            count,
            label or "all labels",
            label_accuracy,
        )
    return predictions
