"""Topic extraction from comments using aspect-based opinion mining (based on Hu and Liu, KDD 2004)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.functions import measures
from tillvoice.functions.language import ENGLISH
from tillvoice.functions.text import tokenize
from tillvoice.operators.enrichment import Enricher
from tillvoice.operators.shaping import union_all
from tillvoice.operators.skew import lookup_join
from tillvoice.operators.texts import TEXT_ID, apply_per_distinct_text
from tillvoice.sources.scratch import materialize

NO_TOPIC = "(other)"
# Captures the last word of a short noun phrase before a linking verb, e.g. "price" in "the lunch price seemed".
_SUBJECT_PATTERN = (
    r"\b(?:the|this|that|my|our|your|their) (?:\p{L}+ ){0,2}?(\p{L}+) "
    r"(?:is|are|was|were|seems|seemed|feels|felt|looks|looked|tastes|tasted)(?:n't)?\b"
)
# Minimum support and precision, measured on translated texts, for a non-English token to be used as a topic cue.
MIN_CUE_TEXTS = 4
MIN_CUE_PRECISION = 0.9
MIN_SUPPORT = 4


def topic_sentiment(
    feedback: DataFrame, enricher: Enricher, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Aggregate feedback count, mean stored score and label counts by topic and campaign.

    A comment with multiple topics is counted once under each.
    """
    comments = feedback.select(
        "id", "campaign_id", "comment", "sentiment_score", "sentiment_label"
    )
    tagged_df = apply_per_distinct_text(
        comments, lambda texts: find_topics(enricher.to_english(texts), min_support)
    )
    mentions = tagged_df.withColumn("topic", F.explode_outer("topics")).fillna(
        NO_TOPIC, "topic"
    )
    return mentions.groupBy("topic", "campaign_id").agg(
        F.count("*").alias("feedback_count"),
        F.avg("sentiment_score").alias("mean_score"),
        *measures.label_counts()
    )


def find_topics(english_df: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Return the ``topics`` for each text ID in the output of ``Enricher.to_english``.

    A topic is any word that is the grammatical subject of at least ``min_support`` distinct English texts. Topics of
    untranslated texts are inferred from source-language tokens that co-occur with a topic in translated texts.
    """
    texts = materialize(english_df)
    translated_df = texts.filter("translated_ok")
    untranslated_df = texts.filter("not translated_ok")
    topics = materialize(
        _count_subjects(translated_df)
        .filter(F.col("count") >= min_support)
        .withColumn("token", F.col("topic"))
    )
    tokens = translated_df.select(
        TEXT_ID,
        F.explode_outer(F.array_distinct(tokenize("comment_en"))).alias("token"),
    )
    mentions = (
        lookup_join(tokens, topics, ["token"])
        .groupBy(TEXT_ID)
        .agg(F.collect_set("topic").alias("topics"))
    )
    tagged_df = materialize(translated_df.join(mentions, TEXT_ID))

    cues = materialize(_find_foreign_cues(tagged_df.filter(F.col("lang") != ENGLISH)))
    cue_matches = _explode_source_tokens(untranslated_df).join(
        cues, ["lang", "token"], "left"
    )
    inferred_df = cue_matches.groupBy(TEXT_ID).agg(
        F.collect_set("topic").alias("topics")
    )
    return union_all([tagged_df.select(TEXT_ID, "topics"), inferred_df])


def _count_subjects(texts: DataFrame) -> DataFrame:
    subjects = F.array_distinct(
        F.regexp_extract_all(F.lower("comment_en"), F.lit(_SUBJECT_PATTERN), 1)
    )
    return texts.select(F.explode(subjects).alias("topic")).groupBy("topic").count()


def _explode_source_tokens(texts: DataFrame) -> DataFrame:
    return texts.withColumn(
        "token", F.explode(F.array_distinct(tokenize("source_text")))
    )


def _find_foreign_cues(translated_df: DataFrame) -> DataFrame:
    cue_cols = ["lang", "token", "topic"]
    tokens = _explode_source_tokens(translated_df)
    cooccurrences = (
        tokens.withColumn("topic", F.explode("topics")).groupBy(*cue_cols).count()
    )
    cue_stats = lookup_join(
        cooccurrences,
        tokens.groupBy("lang", "token").agg(F.count("*").alias("texts")),
        ["lang", "token"],
    )
    is_reliable = (F.col("count") >= MIN_CUE_TEXTS) & (
        F.col("count") >= MIN_CUE_PRECISION * F.col("texts")
    )
    return cue_stats.filter(is_reliable).select(*cue_cols)
