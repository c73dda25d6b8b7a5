"""Lexicon learning and rater bias adjustment from stored sentiment scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.measures import count_sums, pooled_mean_score, score_totals
from tillvoice.functions.text import tokenize
from tillvoice.learning.ridge import fit_ridge
from tillvoice.sources.scratch import materialize


def learn_lexicon(
    feedback: DataFrame, lexicon: DataFrame, min_rows: int = 5, penalty: float = 10.0
) -> DataFrame:
    """Fit a sentiment ``weight`` for each token that occurs in at least ``min_rows`` scored comments, in any language.

    A comment's score is modelled as the sum of its distinct tokens' weights. ``in_lexicon`` flags tokens that are
    already in ``lexicon``.
    """
    examples = materialize(
        feedback.dropna(subset=["sentiment_score", "comment"]).select(
            F.array_distinct(tokenize("comment")).alias("features"),
            F.col("sentiment_score").alias("target"),
            F.lit(1).alias("copies"),
        )
    )
    by_token = examples.select(F.explode("features").alias("feature")).groupBy(
        "feature"
    )
    vocabulary = materialize(
        by_token.agg(F.count("*").alias("feedback_count")).filter(
            F.col("feedback_count") >= min_rows
        )
    )
    token_weights = vocabulary.join(
        fit_ridge(examples, vocabulary, penalty, tolerance=1e-6), "feature"
    )
    lexicon_tokens = lexicon.select(F.col("token").alias("feature"), "kind")
    return token_weights.join(lexicon_tokens, "feature", "left").select(
        F.col("feature").alias("token"),
        "feedback_count",
        F.col("kind").isNotNull().alias("in_lexicon"),
        "weight",
    )


def adjust_for_rater_bias(feedback: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Return each campaign's raw mean score and its score adjusted for author bias.

    A score is modelled as the global mean plus an author effect and a campaign effect, fitted jointly.
    """
    author_campaign_totals = materialize(
        feedback.dropna(subset=["username", "campaign_id", "sentiment_score"])
        .groupBy("username", "campaign_id")
        .agg(*score_totals())
    )
    global_mean = author_campaign_totals.agg(pooled_mean_score()).first()[0] or 0.0
    campaign_feature = F.concat(F.lit("campaign "), "campaign_id")
    # Sort to co-locate each author's rows, so each iteration shuffles one value per author instead of one per block.
    examples = materialize(
        author_campaign_totals.orderBy("username", "campaign_id").select(
            F.array(F.concat(F.lit("author "), "username"), campaign_feature).alias(
                "features"
            ),
            (F.col("score_sum") / F.col("scored_count") - global_mean).alias("target"),
            F.col("scored_count").alias("copies"),
        )
    )
    vocabulary = materialize(
        examples.select(F.explode("features").alias("feature")).distinct()
    )
    effects = fit_ridge(examples, vocabulary, penalty, tolerance=1e-13)
    campaigns = author_campaign_totals.groupBy("campaign_id").agg(
        *count_sums("feedback_count"), pooled_mean_score()
    )
    campaign_effects = campaigns.join(effects, campaign_feature == F.col("feature"))
    return campaign_effects.select(
        *campaigns.columns, (global_mean + F.col("weight")).alias("adjusted_score")
    )
