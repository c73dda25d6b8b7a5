"""Text decoding, whitespace stripping and tokenization."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillvoice.schemas import MAX_LENGTHS

# Unicode whitespace and the four ASCII separator control characters, matching str.strip.
_WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}"
# Unicode script lookups are slow, so check for plain ASCII first.
TOKEN_PATTERN = rf"(?![\x00-@])(?:(?:[a-zA-Z]++|(?![\x00-@])[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPTS}]])++|[{_UNSPACED_SCRIPTS}])"
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, preserving nulls."""
    return F.regexp_extract(
        text, rf"(?s)\A[{_WHITESPACE_CHARS}]*+(.*[^{_WHITESPACE_CHARS}])?", 1
    )


def clean_text(text: Column | str) -> Column:
    """Strip the text and replace null with an empty string."""
    return F.coalesce(strip(text), F.lit(""))


def tokenize(text: Column | str) -> Column:
    """Extract lowercase tokens: single Han, Hiragana or Katakana characters, and runs of other letters and marks."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def bigrams(tokens: Column) -> Column:
    """Join each pair of adjacent tokens with a space."""
    next_tokens = F.slice(tokens, 2, F.size(tokens))
    return F.transform(
        next_tokens, lambda token, index: F.concat_ws(" ", tokens[index], token)
    )


def decode_utf8_replace(value: Column) -> Column:
    """Decode UTF-8, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def decode_utf8_ignore(value: Column) -> Column:
    """Decode UTF-8, dropping invalid bytes.

    Any U+FFFD already in the input is preserved by percent-escaping it during the repair.
    """
    text = value.cast("string")
    escaped = apply_replacements(text, [("%", "%25"), (_REPLACEMENT_CHAR, "%FD")])
    repaired = apply_replacements(
        F.make_valid_utf8(escaped),
        [(_REPLACEMENT_CHAR, ""), ("%FD", _REPLACEMENT_CHAR), ("%25", "%")],
    )
    return F.when(F.is_valid_utf8(text), text).otherwise(repaired)


def too_long(*columns: str) -> Column:
    """Check whether any given column exceeds its maximum length in the curated tables. Nulls are ignored."""
    excess_lengths = [F.length(name) - MAX_LENGTHS[name] for name in columns]
    return F.greatest(F.lit(0), *excess_lengths) > 0


def apply_replacements(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    """Apply ``(old, new)`` string replacements sequentially."""
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
