"""Lexicon-based sentiment scoring."""

import json
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.functions import sentiment
from tillvoice.functions.sentiment import SentimentThresholds

# Spark scans a map literal linearly on each lookup, so a join is faster above this size.
MAX_INLINE_ENTRIES = 512


class Lexicon:
    """A table of ``token``, ``kind`` (valence, modifier or negator) and ``weight``, one row per token.

    A small lexicon is inlined in the query plan to avoid a shuffle. A larger one is joined to the exploded words.
    """

    def __init__(
        self, entries: DataFrame, max_inline_entries: int = MAX_INLINE_ENTRIES
    ):
        strength = (F.col("weight") * sentiment.VALENCE_SCALE).cast("long")
        self._entries = entries.select("token", "kind", strength.alias("strength"))
        self._max_inline_entries = max_inline_entries

    def score(
        self,
        df: DataFrame,
        text_col: str,
        key_col: str = "id",
        thresholds: SentimentThresholds = SentimentThresholds(),
    ) -> DataFrame:
        """Compute ``sentiment_score`` and ``sentiment_label`` from ``text_col``. ``key_col`` must be unique."""
        tokenized = df.withColumn("words", sentiment.words(F.col(text_col)))
        with_hits = (
            self._join_hits(tokenized, key_col)
            if self._inline_entries is None
            else self._inline_hits(tokenized)
        )
        context_columns = {
            "first_but": sentiment.first_but_index(F.col(text_col), F.col("words")),
            "mixed_case": sentiment.has_lower_case(F.col(text_col)),
        }
        return (
            with_hits.withColumns(context_columns)
            .withColumn(
                "valence",
                sentiment.valence_sum(
                    F.col("hits"), F.col("first_but"), F.col("mixed_case")
                ),
            )
            .withColumn(
                "sentiment_score",
                sentiment.compound_score(F.col("valence"), F.col(text_col)),
            )
            .withColumn(
                "sentiment_label",
                sentiment.sentiment_label(F.col("sentiment_score"), thresholds),
            )
            .drop("words", "hits", "valence", *context_columns)
        )

    @cached_property
    def _inline_entries(self) -> dict[str, dict] | None:
        entries = self._entries.take(self._max_inline_entries + 1)
        if len(entries) > self._max_inline_entries:
            return None
        return {
            entry.token: {"kind": entry.kind, "strength": entry.strength}
            for entry in entries
        }

    def _inline_hits(self, tokenized: DataFrame) -> DataFrame:
        entries = self._inline_entries
        lookup_map = F.from_json(
            F.lit(json.dumps(entries)),
            "map<string, struct<kind: string, strength: long>>",
        )

        def match_word(word: Column, index: Column) -> Column:
            return F.when(
                F.lower(word).isin(*entries),
                sentiment.lexicon_hit(index, word, lookup_map[F.lower(word)]),
            )

        return tokenized.withColumn(
            "hits", F.array_compact(F.transform("words", match_word))
        )

    def _join_hits(self, tokenized: DataFrame, key_col: str) -> DataFrame:
        exploded = tokenized.select(
            key_col, F.posexplode_outer("words").alias("place", "word")
        )
        hit = sentiment.lexicon_hit(
            F.col("place"), F.col("word"), F.struct("kind", "strength")
        )
        # Each collected list is bounded by the number of matches in a single text.
        hits = (
            exploded.join(self._entries, F.lower("word") == F.col("token"), "left")
            .groupBy(key_col)
            .agg(
                F.sort_array(
                    F.collect_list(F.when(F.col("token").isNotNull(), hit))
                ).alias("hits")
            )
        )
        return tokenized.join(hits, key_col, "left")


def relabel(
    feedback: DataFrame, thresholds: SentimentThresholds = SentimentThresholds()
) -> DataFrame:
    """Compute ``new_label`` from each stored score. ``changed`` flags rows where it differs from the stored label."""
    new_label = sentiment.sentiment_label(F.col("sentiment_score"), thresholds)
    changed = ~new_label.eqNullSafe(F.col("sentiment_label"))
    return feedback.select("id", new_label.alias("new_label"), changed.alias("changed"))
