"""Language detection using token profiles built from manually labelled comments."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillvoice.functions.language import (
    SUPPORTED_LANGUAGES,
    effective_language,
    normalize_language,
    parse_language_tag,
)
from tillvoice.functions.measures import stable_max_by, count_sum
from tillvoice.functions.text import tokenize
from tillvoice.operators.shaping import with_pushdown_barrier
from tillvoice.operators.texts import TEXT_ID
from tillvoice.schemas import LONG, STRING, build_schema
from tillvoice.sources.scratch import cached, materialize

PROFILE_SCHEMA = build_schema(lang=STRING, token=STRING, occurrences=LONG, weight=LONG)
# Pivot weights to one column per language up to this limit. Above it, keep one row per token and language.
MAX_LANGUAGE_COLUMNS = 64


def normalize_tags(
    samples: DataFrame, supported: Collection[str] = SUPPORTED_LANGUAGES
) -> DataFrame:
    """Return each sample's normalized language ``code``, a ``supported`` flag and its effective language."""
    code = F.col("code")
    return samples.withColumn("code", normalize_language(F.col("lang"))).select(
        "sample_id",
        code,
        code.isin(*supported).alias("supported"),
        effective_language(code, F.col("sample_text"), supported).alias(
            "effective_lang"
        ),
    )


def build_profiles(samples: DataFrame) -> DataFrame:
    """Count tokens by language. ``weight`` is the language's share of a token's occurrences, in thousandths."""
    counts = (
        with_pushdown_barrier(samples, {"lang": parse_language_tag(F.col("lang"))})
        .filter(F.col("lang").isNotNull())
        .select("lang", F.explode(tokenize("sample_text")).alias("token"))
        .groupBy("lang", "token")
        .agg(F.count("*").alias("occurrences"))
    )
    # Each window partition has at most one row per language.
    totals = counts.withColumn(
        "everywhere", F.sum("occurrences").over(Window.partitionBy("token"))
    )
    return totals.withColumn(
        "weight", F.expr("1000 * occurrences div everywhere")
    ).select(*PROFILE_SCHEMA.names)


class LanguageDetector:
    """Picks the language with the highest total token weight for a text, breaking ties by lowest language code.

    The weights are materialized once, so Spark knows whether they are small enough to broadcast. If they are, the
    tokens are never shuffled.
    """

    def __init__(
        self, profiles: DataFrame, max_language_columns: int = MAX_LANGUAGE_COLUMNS
    ):
        with cached(
            profiles.filter(F.col("weight") > 0).select("lang", "token", "weight")
        ) as weights:
            sorted_languages = weights.select("lang").distinct().orderBy("lang")
            self._languages = [
                row.lang for row in sorted_languages.take(max_language_columns + 1)
            ]
            self._in_columns = 0 < len(self._languages) <= max_language_columns
            self._weights = materialize(
                self._pivot(weights) if self._in_columns else weights
            )

    def detect(
        self, texts: DataFrame, supported: Collection[str] = SUPPORTED_LANGUAGES
    ) -> DataFrame:
        """Add ``detected`` and ``lang`` to ``distinct_texts`` output.

        ``lang`` falls back to English unless a supported language is detected.
        """
        tokens = texts.select(
            TEXT_ID, F.explode(tokenize("source_text")).alias("token")
        )
        # With an inner join, Spark might broadcast the tokens because it underestimates their row count.
        token_weights = tokens.join(self._weights, "token", "left")
        detected = (
            self._winners_of_columns(token_weights)
            if self._in_columns
            else self._winners_of_rows(token_weights)
        )
        lang = effective_language(F.col("detected"), F.col("source_text"), supported)
        return texts.join(detected, TEXT_ID, "left").withColumn("lang", lang)

    def _columns(self) -> list[str]:
        return [f"weight_{index}" for index in range(len(self._languages))]

    def _pivot(self, weights: DataFrame) -> DataFrame:
        weight_sums = [
            count_sum(F.when(F.col("lang") == lang, F.col("weight")))
            for lang in self._languages
        ]
        return (
            weights.groupBy("token").agg(*weight_sums).toDF("token", *self._columns())
        )

    def _winners_of_columns(self, token_weights: DataFrame) -> DataFrame:
        totals = token_weights.groupBy(TEXT_ID).agg(
            F.array(*map(F.sum, self._columns())).alias("totals")
        )
        max_total = F.array_max("totals")
        top_language = F.element_at(
            F.lit(self._languages), F.array_position("totals", max_total).cast("int")
        )
        return totals.select(
            TEXT_ID, F.when(max_total > 0, top_language).alias("detected")
        )

    @staticmethod
    def _winners_of_rows(token_weights: DataFrame) -> DataFrame:
        totals = token_weights.groupBy(TEXT_ID, "lang").agg(
            count_sum("weight").alias("total")
        )
        return totals.groupBy(TEXT_ID).agg(
            stable_max_by("lang", "total").alias("detected")
        )
