"""Rule-based sentiment scores and labels, based on the five heuristics of Hutto and Gilbert (ICWSM 2014)."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillvoice.functions.language import ENGLISH

LABELS = ("positive", "neutral", "negative")
METHOD_PREFIX = "vader"

# Strengths are integer thousandths and factors are integer percentages, so sums are exact.
VALENCE_SCALE = 1000
ALL_CAPS_BOOST = 733
EXCLAMATION_BOOST = 292
MAX_EXCLAMATIONS = 4
NEGATION_PERCENT = -74
NEGATION_WINDOW = 3
BEFORE_BUT_PERCENT = 50
AFTER_BUT_PERCENT = 150
NORMALIZATION_ALPHA = 15

_LOWER_CASE_PATTERN = r"\p{Ll}"


@dataclass(frozen=True)
class SentimentThresholds:
    """The minimum score for a positive label and the maximum score for a negative label. Both are inclusive."""

    positive: float = 0.05
    negative: float = -0.05


def sentiment_label(
    score: Column, thresholds: SentimentThresholds = SentimentThresholds()
) -> Column:
    """Map a score to its sentiment label. Return null for a null score."""
    return (
        F.when(score >= thresholds.positive, "positive")
        .when(score <= thresholds.negative, "negative")
        .when(score.isNotNull(), "neutral")
    )


def sentiment_method(
    lang: Column, translated_ok: Column, prefix: str = METHOD_PREFIX
) -> Column:
    """Identify which text was scored: an English original, a translation, or the untranslated text as a fallback."""
    return (
        F.when(lang == ENGLISH, f"{prefix}_en")
        .when(translated_ok, f"{prefix}_translated")
        .otherwise(f"{prefix}_fallback")
    )


def words(text: Column) -> Column:
    """Extract sequences of letters, digits and apostrophes, preserving case."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}']++"), 0)


def first_but_index(text: Column, tokens: Column) -> Column:
    """Return the zero-based index of the first "but" (case-insensitive) in the text's tokens, or -1 if absent."""
    position = F.array_position(F.transform(tokens, lambda word: F.lower(word)), "but")
    return F.when(text.rlike("(?i)but"), position).otherwise(0) - 1


def lexicon_hit(position: Column, word: Column, entry: Column) -> Column:
    """Build a struct of a word, its position and its lexicon entry (a struct of ``kind`` and ``strength``)."""
    return F.struct(position.alias("place"), word.alias("word"), entry.alias("entry"))


def valence_sum(hits: Column, but_position: Column, is_mixed_case: Column) -> Column:
    """Sum the valences of a text's words, in thousandths scaled by two percentage factors.

    ``hits`` holds the text's lexicon hits in order, ``but_position`` is the index of its first "but" or -1, and
    ``is_mixed_case`` indicates whether all-caps words count as emphasis.
    """

    def compute_valence(hit: Column, index: Column) -> Column:
        position, entry = hit["place"], hit["entry"]
        previous_hits = [
            F.get(hits, index - offset) for offset in range(1, NEGATION_WINDOW + 1)
        ]

        def precedes(other_hit: Column, kind: str, max_distance: int) -> Column:
            return (other_hit["entry"]["kind"] == kind) & (
                position - other_hit["place"] <= max_distance
            )

        magnitude = (
            F.abs(entry["strength"])
            + F.when(
                is_mixed_case & ~has_lower_case(hit["word"]), ALL_CAPS_BOOST
            ).otherwise(0)
            + F.when(
                precedes(previous_hits[0], "modifier", 1),
                previous_hits[0]["entry"]["strength"],
            ).otherwise(0)
        )
        is_negated = F.exists(
            F.array(*previous_hits),
            lambda other_hit: precedes(other_hit, "negator", NEGATION_WINDOW),
        )
        negation_percent = F.when(is_negated, NEGATION_PERCENT).otherwise(100)
        contrast_percent = (
            F.when(position < but_position, BEFORE_BUT_PERCENT)
            .when((but_position >= 0) & (position > but_position), AFTER_BUT_PERCENT)
            .otherwise(100)
        )
        valence = magnitude * F.signum(entry["strength"]).cast("long")
        return F.when(
            entry["kind"] == "valence", valence * negation_percent * contrast_percent
        ).otherwise(0)

    return F.aggregate(
        F.transform(hits, compute_valence),
        F.lit(0).cast("long"),
        lambda acc, x: acc + x,
    )


def compound_score(total_valence: Column, text: Column) -> Column:
    """Normalize a ``valence_sum`` to a score from -1 to 1, boosted by the text's exclamation marks."""
    percent_squared = 100 * 100
    exclamation_count = F.least(
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit("!"))),
        F.lit(MAX_EXCLAMATIONS),
    )
    emphasis = (
        F.signum(total_valence)
        * exclamation_count
        * (EXCLAMATION_BOOST * percent_squared)
    )
    raw_score = (total_valence + emphasis) / (VALENCE_SCALE * percent_squared)
    return F.coalesce(
        F.round(raw_score / F.sqrt(raw_score * raw_score + NORMALIZATION_ALPHA), 4),
        F.lit(0.0),
    )


def has_lower_case(text: Column) -> Column:
    """Check whether the text contains a lowercase letter."""
    return text.rlike(_LOWER_CASE_PATTERN)
