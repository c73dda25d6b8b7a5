"""Sentiment reports by campaign, product, language and country, plus comment text analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillvoice.functions import measures
from tillvoice.functions.sentiment import LABELS
from tillvoice.functions.text import bigrams, strip, tokenize
from tillvoice.functions.times import period_start
from tillvoice.operators.components import connected_components
from tillvoice.operators.enrichment import Enricher
from tillvoice.operators.mapping import with_product
from tillvoice.operators.shaping import union_all
from tillvoice.operators.skew import lookup_join, salted_lookup_join, top_n_per_group
from tillvoice.operators.texts import TEXT_ID, text_id
from tillvoice.schemas import GUEST_USERNAME
from tillvoice.sources.scratch import materialize

LABEL_COUNTS = tuple(f"{label}_count" for label in LABELS)


def campaign_sentiment(feedback: DataFrame, period: str = "week") -> DataFrame:
    """Aggregate volume, mean score and label counts by campaign and period. Null and invalid labels count as ``other``."""
    totals = feedback.groupBy(
        "campaign_id", period_start("feedback_date", period).alias(period)
    ).agg(
        F.count("*").alias("feedback_count"),
        F.count("sentiment_score").alias("scored_count"),
        F.avg("sentiment_score").alias("mean_score"),
        *measures.label_counts(),
    )
    return totals.withColumn(
        "other_count", F.col("feedback_count") - sum(map(F.col, LABEL_COUNTS))
    )


def product_scorecard(
    sales: DataFrame, feedback: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Revenue beside sentiment for each product. Each side is summed first, so neither multiplies the other."""
    sales_by_product = sales.groupBy("product").agg(*measures.sales_totals())
    feedback_by_campaign = feedback.groupBy("campaign_id").agg(
        *measures.score_totals(), *measures.label_counts()
    )
    combined = union_all(
        [sales_by_product, with_product(feedback_by_campaign, mapping)]
    )
    return combined.groupBy("product").agg(
        *measures.count_sums("sale_count", "units"),
        measures.money_sum("revenue").alias("revenue"),
        *measures.count_sums("feedback_count"),
        measures.pooled_mean_score(),
        *measures.count_sums(*LABEL_COUNTS),
    )


def language_mix(enriched: DataFrame) -> DataFrame:
    """Aggregate sentiment by language and scoring method, with each method's share of the language's feedback."""
    totals = enriched.groupBy("lang", "sentiment_method").agg(
        F.count("*").alias("feedback_count"),
        F.avg("sentiment_score").alias("mean_score"),
        *measures.label_counts(),
    )
    share = F.col("feedback_count") / F.sum("feedback_count").over(
        Window.partitionBy("lang")
    )
    return totals.withColumn("language_share", share)


def scorer_agreement(feedback: DataFrame, enricher: Enricher) -> DataFrame:
    """Compare stored and recomputed sentiment labels by language, with the mean absolute score difference."""
    scored = feedback.filter(F.col("sentiment_score").isNotNull()).select(
        "id",
        "comment",
        F.col("sentiment_score").alias("stored_score"),
        F.col("sentiment_label").alias("stored_label"),
    )
    abs_difference = F.abs(F.col("sentiment_score") - F.col("stored_score"))
    return (
        enricher.enrich(scored)
        .groupBy("lang", "stored_label", F.col("sentiment_label").alias("new_label"))
        .agg(
            F.count("*").alias("feedback_count"),
            F.avg(abs_difference).alias("mean_abs_difference"),
        )
    )


def country_sentiment(feedback: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate sentiment by each author's most frequent purchase country, which is null for authors without one."""
    primary_countries = (
        sales.dropna(subset=["username", "country"])
        .groupBy("username", "country")
        .count()
        .groupBy("username")
        .agg(measures.stable_max_by("country", "count").alias("country"))
    )
    author_totals = feedback.groupBy("username").agg(
        *measures.score_totals(), measures.label_count("negative")
    )
    authors_with_country = author_totals.join(primary_countries, "username", "left")
    return authors_with_country.groupBy("country").agg(
        *measures.count_sums("feedback_count"),
        F.count("username").alias("authors"),
        measures.pooled_mean_score(),
        *measures.count_sums("negative_count"),
    )


def complaint_terms(
    feedback: DataFrame, top_n: int = 10, min_rows: int = 2
) -> DataFrame:
    """Return the top tokens per campaign, ranked by share of negative comments minus share of positive comments."""
    polarized = feedback.filter(
        F.col("campaign_id").isNotNull()
        & F.col("sentiment_label").isin("negative", "positive")
    )
    count_exprs = [measures.label_count("negative"), measures.label_count("positive")]
    token_counts = (
        polarized.withColumn("token", F.explode(F.array_distinct(tokenize("comment"))))
        .groupBy("campaign_id", "token")
        .agg(*count_exprs)
        .withColumnsRenamed(
            {"negative_count": "negative_rows", "positive_count": "positive_rows"}
        )
        .filter(F.col("negative_rows") >= min_rows)
    )
    # Compare the shares over a common denominator so that equal fractions tie exactly.
    negative_total = F.col("negative_count").cast("decimal(18,0)")
    positive_total = F.greatest("positive_count", F.lit(1)).cast("decimal(18,0)")
    scored_tokens = (
        lookup_join(
            token_counts,
            polarized.groupBy("campaign_id").agg(*count_exprs),
            ["campaign_id"],
            "inner",
        )
        .withColumn(
            "lead",
            F.col("negative_rows") * positive_total
            - F.col("positive_rows") * negative_total,
        )
        .filter(F.col("lead") > 0)
        .withColumn(
            "excess", F.col("lead").cast("double") / (negative_total * positive_total)
        )
    )
    top_tokens = top_n_per_group(
        scored_tokens, ["campaign_id"], [F.desc("lead"), "token"], top_n
    )
    return top_tokens.select(
        "campaign_id", "place", "token", "negative_rows", "positive_rows", "excess"
    )


def frequent_phrases(
    feedback: DataFrame, label: str = "negative", min_share: float = 0.0015
) -> DataFrame:
    """Return the bigrams that make up at least ``min_share`` of all bigrams in comments with the given label.

    Partial aggregation before the shuffle makes exact counts cheaper than the second pass a sketch would need.
    """
    counts = (
        feedback.filter(F.col("sentiment_label") == label)
        .select(tokenize("comment").alias("tokens"))
        .select(F.explode(bigrams(F.col("tokens"))).alias("phrase"))
        .groupBy("phrase")
        .agg(F.count("*").alias("occurrences"))
    )
    return counts.filter(
        F.col("occurrences") >= min_share * counts.agg(F.sum("occurrences")).scalar()
    )


def review_sample(feedback: DataFrame, per_stratum: int = 5) -> DataFrame:
    """Return a deterministic sample stratified by campaign and label, with weights that sum to the input row count."""
    stratum_keys = ["campaign_id", "sentiment_label"]
    candidates = feedback.select("id", *stratum_keys, "comment")
    sampled = top_n_per_group(
        candidates, stratum_keys, [F.sha2(F.col("id").cast("string"), 256)], per_stratum
    )
    stratum_sizes = feedback.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return lookup_join(sampled.drop("place"), stratum_sizes, stratum_keys).withColumn(
        "sample_weight", weight
    )


def copied_comment_rings(feedback: DataFrame, min_length: int = 100) -> DataFrame:
    """Find connected components of accounts that posted identical long comments.

    Each author is linked only to the minimum username for that text, so a text with n authors produces n edges.
    """
    long_comments = feedback.filter(
        (F.col("username") != GUEST_USERNAME)
        & (F.length(strip("comment")) >= min_length)
    )
    author_texts = materialize(
        long_comments.select(
            "username", text_id(strip("comment")).alias(TEXT_ID)
        ).distinct()
    )
    text_stats = author_texts.groupBy(TEXT_ID).agg(
        F.min("username").alias("neighbour"), F.count("*").alias("copies")
    )
    edges = salted_lookup_join(
        author_texts, text_stats.filter(F.col("copies") > 1), [TEXT_ID], text_stats
    )
    members = connected_components(edges.withColumnRenamed("username", "node")).toDF(
        "username", "ring"
    )
    return lookup_join(
        members, members.groupBy("ring").agg(F.count("*").alias("ring_size")), ["ring"]
    )
