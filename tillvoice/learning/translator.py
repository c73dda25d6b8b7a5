"""A fallback translator trained on the translation memory, for comments with no usable stored translation.

New comments mostly consist of previously seen sentences. A known sentence gets its most frequent translation. Other
sentences are translated word by word: each token is replaced by its usual aligned words, shifted by their typical
offset, which moves a negation in front of its adjective. Out-of-vocabulary words, such as names, pass through.

Training data is lowercased and its numbers are masked. Capitalization, numbers, end punctuation and emoji, which the
sentiment scorer also uses, are restored from the source comment.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.language import ENGLISH, classify_translation
from tillvoice.functions.text import TOKEN_PATTERN, bigrams, strip
from tillvoice.learning.word_alignment import align_words
from tillvoice.operators.enrichment import Enricher
from tillvoice.operators.shaping import last_per_key, with_pushdown_barrier
from tillvoice.operators.skew import lookup_join
from tillvoice.operators.texts import TEXT_ID, apply_per_distinct_text
from tillvoice.sources.scratch import materialize

# Sentence terminators and their English equivalents. Opening marks have no English equivalent and are dropped.
_ENDS = ".!?。！？।؟"
_ENGLISH_ENDS = ".!?.!?.?"
_OPENINGS = "¡¿"
_WORD_CHARS = r"\p{L}\p{M}\d"
# A sentence ends at a terminator or emoji and includes trailing non-alphanumerics. The first also includes leading ones.
_SENTENCE_PATTERN = rf"(?:\A[^\p{{L}}\d]++)?[\p{{L}}\d](?:[^{_ENDS}\p{{So}}]++|(?<=\d)\.(?=\d))*+[^\p{{L}}\d]*+"
_SENTENCE_BODY_PATTERN = rf"(?s)[\p{{L}}\d](?:.*[\p{{L}}\d])?\p{{M}}*+"
_ENGLISH_WORD_PATTERN = rf"[{_WORD_CHARS}]++(?:['’][{_WORD_CHARS}]++)*+"
# Masks numbers in sentence pairs. On the English side it is followed by the number's 1-based index in the source.
_NUMBER_PLACEHOLDER = "#"


@dataclass(frozen=True)
class Translator:
    """A translator backed by two lookup tables: ``sentences`` (lang, wording, english) and ``words`` (lang, token, glosses)."""

    sentences: DataFrame
    words: DataFrame

    @classmethod
    def learn(cls, memory: DataFrame) -> "Translator":
        """Train on all usable translations, aligned by sentence, or as whole texts when sentence counts differ."""
        pairs = materialize(_build_sentence_pairs(filter_usable_translations(memory)))
        sentences = last_per_key(
            pairs.drop("pair"), ["lang", "wording"], ["copies", "english"]
        ).drop("copies")
        source = F.array_remove(F.split("wording", " "), _NUMBER_PLACEHOLDER)
        target = F.regexp_extract_all(
            F.regexp_replace("english", rf"{_NUMBER_PLACEHOLDER}\d++", ""),
            F.lit(_ENGLISH_WORD_PATTERN),
            0,
        )
        words = align_words(pairs.withColumns({"source": source, "target": target}))
        return cls(materialize(sentences), materialize(words))

    def translate(self, texts: DataFrame, key_col: str) -> DataFrame:
        """Add the translation as ``comment_en``. The input needs a unique ``key_col``, ``lang`` and ``source_text``.

        ``sentence_coverage`` is the fraction of tokens in known sentences. ``word_coverage`` is the fraction covered
        by either lookup table.
        """
        exploded_df = texts.select(
            key_col,
            "lang",
            F.posexplode(_split_sentences(F.col("source_text"))).alias(
                "number", "sentence"
            ),
        )
        sentences = materialize(
            exploded_df.withColumns(
                {
                    "tokens": _tokens(F.col("sentence")),
                    "wording": _normalize_sentence("sentence"),
                }
            )
        )
        joined_df = lookup_join(sentences, self.sentences, ["lang", "wording"]).join(
            self._gloss(sentences, key_col), [key_col, "number"]
        )

        num_tokens = F.size("tokens")
        is_known_sentence = F.col("english").isNotNull()
        num_known = F.when(is_known_sentence, num_tokens).otherwise(F.col("known"))
        sorted_sentences = F.sort_array(
            F.collect_list(
                F.struct("number", _restore_source_formatting().alias("text"))
            )
        )
        translations = joined_df.groupBy(key_col).agg(
            F.array_join(sorted_sentences["text"], " ").alias("comment_en"),
            F.zeroifnull(
                F.try_divide(
                    F.sum(F.when(is_known_sentence, num_tokens)), F.sum(num_tokens)
                )
            ).alias("sentence_coverage"),
            F.zeroifnull(F.try_divide(F.sum(num_known), F.sum(num_tokens))).alias(
                "word_coverage"
            ),
        )
        return texts.join(translations, key_col, "left")

    def evaluate(self, memory: DataFrame) -> DataFrame:
        """Compute per-language quality metrics against held-out reference translations.

        ``word_f1`` is the mean F1 score between the predicted and reference word sets. ``pair_f1`` is the same for
        bigrams, which penalizes missing, duplicated and misplaced words. ``exact_share`` is the fraction of texts
        whose token sequences match exactly.
        """
        predictions = self.translate(filter_usable_translations(memory), "answer_id")
        predicted = _tokens(F.lower(F.coalesce("comment_en", F.lit(""))))
        reference = _tokens(F.lower("translated"))
        padding = F.array(F.lit(""))
        padded_bigrams = [
            bigrams(F.concat(padding, name, padding)) for name in ("ours", "theirs")
        ]
        return (
            with_pushdown_barrier(predictions, {"ours": predicted, "theirs": reference})
            .groupBy("lang")
            .agg(
                F.count("*").alias("texts"),
                F.avg(_dice_similarity(F.col("ours"), F.col("theirs"))).alias(
                    "word_f1"
                ),
                F.avg(_dice_similarity(*padded_bigrams)).alias("pair_f1"),
                F.avg((F.col("ours") == F.col("theirs")).cast("double")).alias(
                    "exact_share"
                ),
            )
        )

    def _gloss(self, sentences: DataFrame, key_col: str) -> DataFrame:
        """Translate each sentence word by word into ``glossed``.

        ``known`` counts the in-vocabulary tokens, and ``shouted`` lists the translations of all-caps tokens.
        """
        tokens = sentences.select(
            key_col,
            "lang",
            "number",
            F.posexplode_outer("tokens").alias("place", "written"),
        )
        passthrough = F.array(
            F.struct(F.col("token").alias("english"), F.lit(0.0).alias("shift"))
        )
        glosses = F.coalesce("glosses", passthrough)

        def apply_shift(gloss: Column) -> Column:
            return F.struct(
                (F.col("place") + gloss["shift"]).alias("order"),
                gloss["english"].alias("word"),
                "token",
            )

        def is_not_duplicate(entry: Column, i: Column) -> Column:
            """Check that neither of the previous two entries has the same word from a different source token.

            Adjacent tokens often translate to the same English word. Only repeats present in the source are kept.
            """
            previous = F.array(F.get("moved", i - 1), F.get("moved", i - 2))
            is_duplicate = F.exists(
                previous,
                lambda other: (other.word == entry.word) & (other.token != entry.token),
            )
            return ~is_duplicate.eqNullSafe(True)

        token_glosses = lookup_join(
            tokens.withColumn("token", F.lower("written")),
            self.words,
            ["lang", "token"],
        )
        reordered_df = token_glosses.groupBy(key_col, "number").agg(
            F.sort_array(
                F.flatten(F.collect_list(F.transform(glosses, apply_shift)))
            ).alias("moved"),
            F.collect_list(
                F.when(_is_all_caps(F.col("written")), F.get(glosses["english"], 0))
            ).alias("shouted"),
            F.count("glosses").alias("known"),
        )
        return reordered_df.withColumn(
            "glossed", F.array_join(F.filter("moved", is_not_duplicate)["word"], " ")
        ).drop("moved")


def translate_missing(feedback: DataFrame, enricher: Enricher) -> DataFrame:
    """Train on the enricher's translation memory and translate non-English comments with no usable translation."""
    enricher = enricher.for_reuse()
    translator = Translator.learn(enricher.memory)

    def translate(texts: DataFrame) -> DataFrame:
        untranslated_df = enricher.to_english(texts).filter(
            (F.col("lang") != ENGLISH) & ~F.col("translated_ok")
        )
        return translator.translate(
            materialize(untranslated_df.select(TEXT_ID, "lang", "source_text")), TEXT_ID
        )

    return apply_per_distinct_text(feedback, translate).filter(
        F.col("lang").isNotNull()
    )


def filter_usable_translations(memory: DataFrame) -> DataFrame:
    """Drop translation memory rows whose translation is missing, empty or a copy of the source text."""
    return memory.filter(
        classify_translation(F.col("source_text"), F.col("translated")) == "usable"
    )


def _split_sentences(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_SENTENCE_PATTERN), 0)


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(rf"\d++|(?!\p{{M}}){TOKEN_PATTERN}"), 0)


def _extract_numbers(sentence_col: str) -> Column:
    return F.regexp_extract_all(sentence_col, F.lit(r"\d++"), 0)


def _normalize_sentence(sentence_col: str) -> Column:
    return F.regexp_replace(
        F.lower(F.array_join(_tokens(F.col(sentence_col)), " ")),
        r"\d++",
        _NUMBER_PLACEHOLDER,
    )


def _is_all_caps(text: Column) -> Column:
    return text.rlike(r"\p{Lu}.*\p{Lu}") & ~text.rlike(r"[\p{Ll}\p{Lo}]")


def _dice_similarity(left: Column, right: Column) -> Column:
    total_size = F.size(F.array_distinct(left)) + F.size(F.array_distinct(right))
    return F.try_divide(2 * F.size(F.array_intersect(left, right)), total_size)


def _restore_source_formatting() -> Column:
    """Apply the source sentence's numbers, capitalization and surrounding punctuation to its translation."""
    sentence = F.col("sentence")

    def restore_fragment(fragment: Column) -> Column:
        number = F.try_element_at(
            _extract_numbers("sentence"),
            F.nullifzero(F.substr(fragment, F.lit(2)).try_cast("int")),
        )
        # Skip the first token: it is capitalized regardless, so only later tokens show a proper noun's casing.
        source_token = F.get(
            F.filter("tokens", lambda token, i: (i > 0) & (F.lower(token) == fragment)),
            0,
        )
        needs_uppercase = F.array_contains("shouted", fragment) | fragment.rlike(
            r"\Ai(?!\p{L})"
        )
        word = F.when(needs_uppercase, F.upper(fragment)).otherwise(
            F.coalesce(source_token, fragment)
        )
        return F.coalesce(
            F.when(fragment.startswith(_NUMBER_PLACEHOLDER), number), word
        )

    fragments = F.regexp_extract_all(
        F.coalesce("english", "glossed"),
        F.lit(rf"(?s){_NUMBER_PLACEHOLDER}\d++|{_ENGLISH_WORD_PATTERN}|."),
        0,
    )
    restored = F.array_join(F.transform(fragments, restore_fragment), "")
    body = (
        F.when(_is_all_caps(sentence), F.upper(restored))
        .when(sentence.rlike(r"\A[^\p{L}\d]*+\p{Ll}"), restored)
        .otherwise(
            F.concat(F.upper(F.left(restored, F.lit(1))), F.substr(restored, F.lit(2)))
        )
    )
    punctuation = F.split(
        F.translate(sentence, _ENDS + _OPENINGS, _ENGLISH_ENDS),
        _SENTENCE_BODY_PATTERN,
        2,
    )
    return strip(F.concat(F.get(punctuation, 0), body, F.get(punctuation, 1)))


def _build_sentence_pairs(translations: DataFrame) -> DataFrame:
    """Return distinct normalized sentence pairs (``wording``, ``english``) with their frequency in ``copies``."""
    texts = {"source": F.col("source_text"), "target": F.col("translated")}
    split_df = with_pushdown_barrier(
        translations, {side: _split_sentences(text) for side, text in texts.items()}
    )
    full_text_pair = F.array(
        F.struct(*(text.alias(side) for side, text in texts.items()))
    )
    aligned_pairs = F.when(
        F.size("source") == F.size("target"), F.arrays_zip(*texts)
    ).otherwise(full_text_pair)

    def mask_number(fragment: Column) -> Column:
        position = F.array_position(_extract_numbers("source"), fragment)
        return F.when(
            position > 0, F.concat(F.lit(_NUMBER_PLACEHOLDER), position)
        ).otherwise(fragment)

    fragments = F.regexp_extract_all(
        F.lower(F.regexp_extract("target", _SENTENCE_BODY_PATTERN, 0)),
        F.lit(r"\d++|\D++"),
        0,
    )
    english = F.array_join(F.transform(fragments, mask_number), "")
    normalized_df = split_df.select("lang", F.inline(aligned_pairs)).select(
        "lang", _normalize_sentence("source").alias("wording"), english
    )
    pair_counts = (
        normalized_df.toDF("lang", "wording", "english")
        .groupBy("lang", "wording", "english")
        .count()
    )
    return pair_counts.withColumnRenamed("count", "copies").withColumn(
        "pair", F.monotonically_increasing_id()
    )
