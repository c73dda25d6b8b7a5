"""Translation memory: one cached response per language and text, built from the translator's call log."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tillvoice.functions.language import (
    ENGLISH,
    SUPPORTED_LANGUAGES,
    classify_translation,
    translation_outcome,
)
from tillvoice.functions.measures import count_sums
from tillvoice.functions.text import strip
from tillvoice.functions.times import period_start, utc_date
from tillvoice.operators.shaping import with_pushdown_barrier
from tillvoice.operators.texts import TEXT_ID, text_id
from tillvoice.schemas import LONG, STRING, TIMESTAMP, build_schema

MEMORY_KEY_COLUMNS = ("lang", "source_text")
MEMORY_SCHEMA = build_schema(
    lang=STRING,
    source_text=STRING,
    translated=STRING,
    answered_at=TIMESTAMP,
    attempts=LONG,
    failures=LONG,
    answer_id=LONG,
)
KEYED_MEMORY_SCHEMA = build_schema(MEMORY_SCHEMA, **{TEXT_ID: BinaryType()})
MAX_ATTEMPTS = 3


def calls_to_memory_entries(calls: DataFrame) -> DataFrame:
    """Convert each translator call to a translation memory entry for ``combine_entries``."""
    has_response = F.col("translated").isNotNull()
    return calls.select(
        *MEMORY_KEY_COLUMNS,
        "translated",
        F.when(has_response, F.col("called_at")).alias("answered_at"),
        F.lit(1).alias("attempts"),
        (~has_response).cast("int").alias("failures"),
        F.when(has_response, F.col("call_id")).alias("answer_id"),
    )


def combine_entries(entries: DataFrame) -> DataFrame:
    """Aggregate entries to one per language and text, keeping the earliest response even if it is empty or echoed."""
    response = F.when(
        F.col("translated").isNotNull(),
        F.struct("answered_at", "answer_id", "translated"),
    )
    combined = entries.groupBy(*MEMORY_KEY_COLUMNS).agg(
        F.min(response).alias("earliest"), *count_sums("attempts", "failures")
    )
    return combined.select("*", "earliest.*").select(*MEMORY_SCHEMA.names)


def build_memory(calls: DataFrame) -> DataFrame:
    """Build the translation memory from a full call log."""
    return combine_entries(calls_to_memory_entries(calls))


def with_text_id(memory: DataFrame) -> DataFrame:
    """Add the ``TEXT_ID`` column if it is missing. A stored translation memory already has it."""
    return (
        memory
        if TEXT_ID in memory.columns
        else memory.withColumn(TEXT_ID, text_id("source_text"))
    )


def translate(
    texts: DataFrame,
    memory: DataFrame,
    supported: Collection[str] = SUPPORTED_LANGUAGES,
) -> DataFrame:
    """Add ``comment_en`` and ``translated_ok`` to ``distinct_texts`` output that has a ``lang`` column."""
    joined = _join_memory(texts, memory.filter(F.col("translated").isNotNull()))
    outcome = translation_outcome(
        F.col("source_text"), F.col("lang"), F.col("translated"), supported
    )
    return with_pushdown_barrier(joined, {"outcome": outcome}).select(
        *texts.columns, "outcome.*"
    )


def get_pending_texts(
    texts: DataFrame, memory: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return the non-English ``distinct_texts`` rows with no response and fewer than ``max_attempts`` attempts."""
    joined = _join_memory(texts.filter(F.col("lang") != ENGLISH), memory).fillna(
        0, "attempts"
    )
    is_pending = F.col("translated").isNull() & (F.col("attempts") < max_attempts)
    return joined.filter(is_pending).select(
        *MEMORY_KEY_COLUMNS, "attempts", F.col("copies").alias("waiting_rows")
    )


def translator_reliability(calls: DataFrame) -> DataFrame:
    """Count the calls that failed, returned empty text, echoed their input or were usable, by language and UTC month."""
    qualities = ("failed", "empty", "echoed", "usable")
    classified = calls.select(
        *MEMORY_KEY_COLUMNS,
        period_start(utc_date("called_at"), "month").alias("month"),
        classify_translation(strip("source_text"), F.col("translated")).alias(
            "quality"
        ),
    )
    return classified.groupBy("lang", "month").agg(
        F.count("*").alias("calls"),
        *(
            F.count_if(F.col("quality") == quality).alias(f"{quality}_calls")
            for quality in qualities
        ),
        F.count_distinct("source_text").alias("distinct_texts"),
    )


def _join_memory(texts: DataFrame, memory: DataFrame) -> DataFrame:
    known_id = F.col("known_id")
    known_lang = F.col("known_lang")
    lookup = with_text_id(memory).select(TEXT_ID, "lang", "translated", "attempts")
    # A range predicate keeps the language out of the join key, which avoids shuffling the texts again.
    join_condition = (F.col(TEXT_ID) == known_id) & F.col("lang").between(
        known_lang, known_lang
    )
    return texts.join(
        lookup.toDF("known_id", "known_lang", "translated", "attempts"),
        join_condition,
        "left",
    )
