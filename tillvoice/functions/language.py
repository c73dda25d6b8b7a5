"""Language code normalization and translation result classification."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillvoice.functions.text import clean_text, strip

ENGLISH = "en"
# Languages supported by the translator, and the regional tags that normalize to "zh".
SUPPORTED_LANGUAGES = ("en", "fr", "es", "de", "it", "pt", "ar", "zh", "ja", "hi")
CHINESE_TAGS = ("zh-cn", "zh-tw", "zh-hans", "zh-hant")


def parse_language_tag(tag: Column) -> Column:
    """Parse a manually entered tag into a language code. Return null for a null or blank tag."""
    return F.nullif(_canonicalize_tag(tag), F.lit(""))


def normalize_language(tag: Column) -> Column:
    """Normalize a tag to a language code. Null or empty tags default to English; whitespace-only tags yield ``""``."""
    return F.when(tag != "", _canonicalize_tag(tag)).otherwise(ENGLISH)


def effective_language(
    code: Column, text: Column, supported: Collection[str] = SUPPORTED_LANGUAGES
) -> Column:
    """Return the language code if it is supported and the text is not blank; otherwise fall back to English."""
    return F.when(code.isin(*supported) & (clean_text(text) != ""), code).otherwise(
        ENGLISH
    )


def classify_translation(text: Column, translation: Column) -> Column:
    """Classify the translation of a stripped text as ``failed``, ``empty``, ``echoed`` or ``usable``."""
    return (
        F.when(translation.isNull(), "failed")
        .when(strip(translation) == "", "empty")
        .when(F.lower(strip(translation)) == F.lower(text), "echoed")
        .otherwise("usable")
    )


def translation_outcome(
    text: Column,
    lang: Column,
    translation: Column,
    supported: Collection[str] = SUPPORTED_LANGUAGES,
) -> Column:
    """Return a struct of ``comment_en`` and ``translated_ok`` for a stripped text.

    Falls back to the original text if there is no usable translation.
    """

    def build_outcome(comment_en: Column, translated_ok: bool) -> Column:
        return F.struct(
            comment_en.alias("comment_en"), F.lit(translated_ok).alias("translated_ok")
        )

    return (
        F.when(text == "", build_outcome(F.lit(None).cast("string"), False))
        .when(lang == ENGLISH, build_outcome(text, True))
        .when(
            lang.isin(*supported)
            & (classify_translation(text, translation) == "usable"),
            build_outcome(strip(translation), True),
        )
        .otherwise(build_outcome(text, False))
    )


def _canonicalize_tag(tag: Column) -> Column:
    code = strip(F.lower(tag))
    return F.when(code.isin(*CHINESE_TAGS), "zh").otherwise(code)
