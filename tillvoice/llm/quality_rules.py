"""Quality rules with adaptive thresholds per language and source, using only native Spark expressions.

Document metrics are computed once. Outlier bounds for each language and source are derived from quantile sketches and
joined back to the metrics. The bounds lie well outside a group's interquartile range (IQR), so a clean source loses
no documents, whereas a fixed percentile cutoff would always drop some.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.llm import quantile_sketch
from tillvoice.llm.corpus import (
    filter_by_keys,
    optional_column,
    index_range,
    text_or_empty,
)
from tillvoice.operators.skew import lookup_join, salted_lookup_join
from tillvoice.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
# Hard limits for all groups: minimum word count and maximum percentage of words in repeated n-grams.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
GROUP_COLUMNS = ["lang", "source"]
SCOPE_COLUMNS = ["level", *GROUP_COLUMNS]


@dataclass(frozen=True)
class OutlierRule:
    """An IQR-based outlier rule on the ratio of two metrics.

    ``fallback_spread`` replaces an IQR of 0, which would otherwise reject a document for a single symbol.
    """

    name: str
    numerator: str
    denominator: str
    fallback_spread: float
    two_sided: bool = False

    def ratio(self) -> Column:
        """Return the metric ratio, or null if the denominator is zero."""
        return F.try_divide(self.numerator, self.denominator)


OUTLIER_RULES = (
    OutlierRule("word_length", "word_chars", "n_words", 1.0, two_sided=True),
    OutlierRule("symbols", "n_symbols", "n_words", 0.1),
    OutlierRule("capitals", "n_capitals", "word_chars", 0.1),
    OutlierRule("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
    OutlierRule("repeated_words", "n_repeat_words", "n_words", 0.06),
)


def compute_document_metrics(documents: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``lang``, ``source``, ``row_key`` (a hash of these and the text) and metrics."""
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = documents.select(
        "doc_id",
        *(optional_column(documents, name).alias(name) for name in GROUP_COLUMNS),
        _row_key(documents).alias("row_key"),
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        lines.alias("lines"),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": F.col("n_capitals"),
    }
    metric_columns = [count.cast("long").alias(name) for name, count in counts.items()]
    return tokenized.select("doc_id", *GROUP_COLUMNS, "row_key", *metric_columns)


def build_metric_sketches(metrics: DataFrame) -> DataFrame:
    """Build a quantile sketch per language, source and ``rule``. Sketches of different corpora can be merged by union."""
    ratios = metrics.unpivot(
        GROUP_COLUMNS,
        [rule.ratio().alias(rule.name) for rule in OUTLIER_RULES],
        "rule",
        "ratio",
    )
    return quantile_sketch.build_sketches(ratios, [*GROUP_COLUMNS, "rule"], "ratio")


def fit_outlier_bounds(
    sketches: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 100
) -> DataFrame:
    """Return the ``documents`` count and ``fences`` (a map from rule to ``low, high`` bounds) per language and source.

    Bounds lie ``iqr_multiplier`` IQRs beyond the quartiles. Groups smaller than ``min_documents`` fall back to the
    bounds of their language's merged sketches, or to corpus-wide bounds if the language is also too small.
    """
    null = F.lit(None)
    scopes = [
        (2, F.col("lang"), F.col("source")),
        (1, F.col("lang"), null),
        (0, null, null),
    ]
    exploded_scopes = F.inline(
        F.array(
            *(
                F.struct(
                    *(
                        F.lit(value).alias(name)
                        for name, value in zip(SCOPE_COLUMNS, scope)
                    )
                )
                for scope in scopes
            )
        )
    )
    merged = quantile_sketch.merge(
        sketches.select(exploded_scopes, "rule", "bin", "count"),
        [*SCOPE_COLUMNS, "rule"],
    )
    quartiles = quantile_sketch.estimate_quantiles(
        merged, [*SCOPE_COLUMNS, "rule"], {"lower": 0.25, "upper": 0.75}
    )

    fallbacks = F.create_map(
        *(
            F.lit(value)
            for rule in OUTLIER_RULES
            for value in (rule.name, rule.fallback_spread)
        )
    )
    iqr = F.col("upper") - F.col("lower")
    margin = iqr_multiplier * F.when(iqr > 0, iqr).otherwise(fallbacks[F.col("rule")])
    bounds = F.struct(
        (F.col("lower") - margin).alias("low"), (F.col("upper") + margin).alias("high")
    )
    bounds_by_scope = quartiles.groupBy(*SCOPE_COLUMNS).agg(
        F.max("count").alias("measured"),
        F.map_from_entries(F.collect_list(F.struct("rule", bounds))).alias("fences"),
    )
    eligible_bounds = bounds_by_scope.filter(
        (F.col("measured") >= min_documents) | (F.col("level") == 0)
    )

    groups = (
        sketches.filter(F.col("rule") == OUTLIER_RULES[0].name)
        .groupBy(*GROUP_COLUMNS)
        .agg(F.sum("count").alias("documents"))
    )
    candidates = lookup_join(
        groups.select(F.struct("*").alias("group"), exploded_scopes),
        eligible_bounds,
        SCOPE_COLUMNS,
        "inner",
    )
    return (
        candidates.groupBy("group")
        .agg(F.max_by("fences", "level").alias("fences"))
        .select("group.*", "fences")
    )


def evaluate_quality_rules(
    documents: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 100
) -> DataFrame:
    """Return the ``compute_document_metrics`` columns plus ``base_failed``, ``failed_rules`` and ``kept`` per document.

    Null or blank texts have no words, fail the base rule and do not affect the bounds. A null language or source forms
    its own group, and either column is treated as null if missing. Duplicate rows are counted individually and get
    the same result. Bounds are inclusive. Other columns are ignored.
    """
    metrics = materialize(compute_document_metrics(documents))
    bounds = materialize(
        fit_outlier_bounds(
            materialize(build_metric_sketches(metrics)), iqr_multiplier, min_documents
        )
    )
    group_sizes = bounds.select(*GROUP_COLUMNS, F.col("documents").alias("copies"))
    with_bounds = salted_lookup_join(
        metrics, bounds.drop("documents"), GROUP_COLUMNS, group_sizes
    )

    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
    failed_rules = F.concat_ws(
        ",", *(F.when(_is_outlier(rule), rule.name) for rule in OUTLIER_RULES)
    )
    result_columns = {
        "base_failed": base_failed,
        "failed_rules": failed_rules,
        "kept": ~base_failed & (failed_rules == ""),
    }
    return with_bounds.withColumns(result_columns).drop("fences")


def filter_by_quality_rules(
    documents: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 100
) -> DataFrame:
    """Keep documents that pass ``evaluate_quality_rules``, preserving all columns."""
    failed_keys = materialize(
        evaluate_quality_rules(documents, iqr_multiplier, min_documents)
        .filter(~F.col("kept"))
        .select("row_key")
    )
    return filter_by_keys(documents, _row_key(documents), failed_keys, keep=False)


def _row_key(documents: DataFrame) -> Column:
    lang, source = (optional_column(documents, name) for name in GROUP_COLUMNS)
    # xxhash64 skips nulls, so without the null flag (lang=x, source=null) would collide with (lang=null, source=x).
    return F.xxhash64("doc_id", F.isnull(lang), lang, source, text_or_empty())


def _is_outlier(rule: OutlierRule) -> Column:
    bounds = F.col("fences")[rule.name]
    return (rule.ratio() > bounds.high) | (
        F.lit(rule.two_sided) & (rule.ratio() < bounds.low)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. The sort is skipped for texts with no duplicate n-gram hashes."""

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start + 1, REPEAT_WINDOW)

    def find_repeated_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return (F.get(ngrams, index - 1).text == ngram.text) | (
                F.get(ngrams, index + 1).text == ngram.text
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def accumulate_coverage(acc: Column, start: Column) -> Column:
        newly_covered = F.least(start - acc["last"], F.lit(REPEAT_WINDOW))
        return F.struct(
            start.alias("last"), (acc.covered + newly_covered).alias("covered")
        )

    starts = index_range(F.size(words) - REPEAT_WINDOW + 1)
    n_distinct = F.size(
        F.array_distinct(
            F.transform(starts, lambda start: F.xxhash64(get_ngram(start)))
        )
    )
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", get_ngram(start)).alias("text"), start.alias("start")
        ),
    )
    # Bind the sorted n-grams to a lambda variable so Spark sorts them once instead of on every reference.
    repeated_starts = F.transform(F.array(F.sort_array(ngrams)), find_repeated_starts)[
        0
    ]
    coverage = F.aggregate(
        repeated_starts,
        F.struct(F.lit(-REPEAT_WINDOW).alias("last"), F.lit(0).alias("covered")),
        accumulate_coverage,
    )
    return F.when(n_distinct < F.size(starts), coverage.covered).otherwise(0)
