"""Feedback enrichment: detect the language, translate, score and label."""

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.language import SUPPORTED_LANGUAGES
from tillvoice.functions.sentiment import (
    METHOD_PREFIX,
    SentimentThresholds,
    sentiment_method,
)
from tillvoice.functions.text import clean_text
from tillvoice.operators.language import LanguageDetector
from tillvoice.operators.sentiment import Lexicon
from tillvoice.operators.texts import (
    TEXT_ID,
    distinct_texts,
    apply_per_distinct_text,
    text_id,
    join_text_results,
)
from tillvoice.operators.translation import translate, with_text_id
from tillvoice.sources.scratch import cached, materialize

DERIVED_COLUMNS = (
    "sentiment_score",
    "sentiment_label",
    "lang",
    "comment_en",
    "sentiment_method",
)
MAX_BROADCAST_DIGESTS = 1_000_000


@dataclass(frozen=True)
class Enricher:
    """Enriches feedback using a language detector, a translation memory and a sentiment lexicon.

    Distinct comments are partitioned by text hash, and all three steps preserve that partitioning.
    ``reread_memory`` reloads a stored translation memory, so a running stream picks up new translations.
    """

    detector: LanguageDetector
    memory: DataFrame
    lexicon: Lexicon
    thresholds: SentimentThresholds = SentimentThresholds()
    supported: Collection[str] = SUPPORTED_LANGUAGES
    method_prefix: str = METHOD_PREFIX
    reread_memory: Callable[[], DataFrame] | None = None

    def for_reuse(self) -> "Enricher":
        """Return an enricher with its translation memory hashed and materialized, unless ``reread_memory`` is set."""
        return (
            self
            if self.reread_memory
            else replace(self, memory=materialize(with_text_id(self.memory)))
        )

    @contextmanager
    def enriching(self, batch: DataFrame) -> Iterator[DataFrame]:
        """Enrich a cached micro-batch. Write the result inside the ``with`` block.

        The translation memory is filtered to the batch's text hashes during the scan, to avoid hashing or shuffling
        the entire table.
        """
        memory = with_text_id(
            self.reread_memory() if self.reread_memory else self.memory
        )
        with cached(distinct_texts(batch)) as texts:
            if texts.count() <= MAX_BROADCAST_DIGESTS:
                memory = memory.join(
                    F.broadcast(texts.select(TEXT_ID)), TEXT_ID, "left_semi"
                )
            yield join_text_results(
                batch, texts, replace(self, memory=memory)._analyse(texts)
            )

    def to_english(self, texts: DataFrame) -> DataFrame:
        """Add ``lang``, ``comment_en``, ``translated_ok`` and ``sentiment_method`` to ``distinct_texts`` output."""
        detected = self.detector.detect(texts, self.supported).drop("detected")
        method = sentiment_method(
            F.col("lang"), F.col("translated_ok"), self.method_prefix
        )
        return translate(detected, self.memory, self.supported).withColumn(
            "sentiment_method", method
        )

    def enrich(self, df: DataFrame) -> DataFrame:
        """Compute ``DERIVED_COLUMNS`` from ``comment``. If there is no translation, the original text is scored."""
        return apply_per_distinct_text(df.drop(*DERIVED_COLUMNS), self._analyse)

    def rescore(self, df: DataFrame) -> DataFrame:
        """Re-enrich and return the rows that were scored untranslated and now have a translation.

        Rows keep their stored language, even if the language profiles have since changed.
        """
        fallback_method = sentiment_method(F.lit(""), F.lit(False), self.method_prefix)
        pending = df.filter(F.col("sentiment_method") == fallback_method).drop(
            *set(DERIVED_COLUMNS) - {"lang"}
        )
        keyed = pending.withColumn("source_text", clean_text("comment")).withColumn(
            TEXT_ID, text_id("source_text")
        )
        matched = translate(keyed, self.memory, self.supported).filter("translated_ok")
        method = sentiment_method(
            F.col("lang"), F.col("translated_ok"), self.method_prefix
        )
        scored = self.lexicon.score(
            matched.withColumn("sentiment_method", method),
            "comment_en",
            "id",
            self.thresholds,
        )
        return scored.select(*df.columns)

    def _analyse(self, texts: DataFrame) -> DataFrame:
        return self.lexicon.score(
            self.to_english(texts).drop("translated_ok"),
            "comment_en",
            TEXT_ID,
            self.thresholds,
        )
