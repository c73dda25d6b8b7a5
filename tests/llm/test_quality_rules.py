import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.rows import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    stored,
    table,
    with_conflicting_columns,
)
from tillvoice.llm import quantile_sketch, queries
from tillvoice.llm.quality_rules import filter_by_quality_rules, evaluate_quality_rules

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * num_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_counts_match_python_reference_on_edge_cases(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", " \n", "#\r\n"], k=rng.randint(1, 60)))
        for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 5,
        "x " * 6,
        " ".join(generate_words(0, 40_000) * 2),
        "\n".join(generate_words(1, 30_000)),
    ]
    ids = [None, None, *(i // 2 for i in range(len(texts) - 2))]
    actual = (
        evaluate_quality_rules(
            with_conflicting_columns(make_documents(spark, texts, ids))
        )
        .select("doc_id", *COUNT_COLUMNS, "kept")
        .collect()
    )
    assert Counter(row[:-1] for row in actual) == Counter(
        (i, *reference_counts(text)) for i, text in zip(ids, texts)
    )
    assert not any(row.kept and row.base_failed or row.kept is None for row in actual)


def test_keeps_high_quality_and_drops_low_quality_sample_documents(
    spark, sample_folder
):
    results_by_id = {
        row.doc_id: row
        for row in queries.quality_rule_results(spark, sample_folder).collect()
    }
    for row in stored(sample_folder, "documents"):
        assert tuple(
            results_by_id[row["doc_id"]][name] for name in COUNT_COLUMNS
        ) == reference_counts(row["text"])
    labeled_results = [
        (label["quality"], results_by_id[label["doc_id"]])
        for label in stored(sample_folder, "labels")
    ]
    assert (
        np.mean(
            [
                row.kept
                for is_high_quality, row in labeled_results
                if is_high_quality and not row.base_failed
            ]
        )
        > 0.97
    )
    assert (
        np.mean(
            [
                row.kept
                for is_high_quality, row in labeled_results
                if not is_high_quality
            ]
        )
        < 0.2
    )


def test_outlier_bounds_are_per_source_with_language_fallback_for_small_groups(
    spark, like_a_cluster
):
    def make_markup_text(seed):
        return " ".join(f"<{word}>" for word in generate_words(seed, 50))

    rows = [(n, " ".join(generate_words(n, 50)), "en", "books") for n in range(100)]
    rows += [(100 + n, make_markup_text(n), None, None) for n in range(30)]
    rows += [
        (200, make_markup_text(0), "en", "books"),
        (201, make_markup_text(1), "en", "rare"),
        (202, make_markup_text(2), None, "rare"),
    ]
    corpus = with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))
    filtered_df = filter_by_quality_rules(corpus, min_documents=20)
    assert filtered_df.columns == corpus.columns
    assert {row.doc_id for row in filtered_df.collect()} == {*range(130), 202}


def test_outlier_bounds_adapt_to_low_variance_group(spark):
    def make_text(seed, num_transformed, transform):
        return " ".join(
            transform(word) if i < num_transformed else word
            for i, word in enumerate(generate_words(seed, 100))
        )

    # The uppercase-heavy and long-word outliers are synthetic.
    texts = [
        *(make_text(n, 8 + n % 9, str.title) for n in range(100)),
        make_text(0, 25, str.upper),
    ]
    texts.append(" ".join(f"{word}ba" for word in generate_words(1, 100)))
    rejected_df = (
        evaluate_quality_rules(make_documents(spark, texts))
        .filter("NOT kept")
        .select("doc_id", "failed_rules")
    )
    assert dict(rejected_df.collect()) == {100: "capitals", 101: "word_length"}


def test_merged_sketches_estimate_quantiles_within_error_bound(spark):
    values = [*np.random.default_rng(0).lognormal(0, 3, 2000).tolist(), *[0.0] * 300]
    df = table(
        spark,
        [("all", n % 7, value) for n, value in enumerate(values)],
        "k string, part int, v double",
    )
    merged = quantile_sketch.merge(
        quantile_sketch.build_sketches(df, ["k", "part"], "v"), ["k"]
    )
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    actual = quantile_sketch.estimate_quantiles(merged, ["k"], probabilities).first()
    for name, probability in probabilities.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, probability, method="inverted_cdf"), rel=0.0101
        )


def test_empty_input_returns_no_results(spark):
    assert evaluate_quality_rules(make_documents(spark, [])).collect() == []
