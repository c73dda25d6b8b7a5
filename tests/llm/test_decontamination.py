import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_words,
    stored,
    table,
    with_conflicting_columns,
)
from tillvoice.llm import queries, simhash
from tillvoice.llm.decontamination import (
    STRIDE_BY_WIDTH,
    drop_contaminated,
    find_contamination,
    join_within_hamming_radius,
)

SIZES_SCHEMA = "array<struct<width:int,stride:int>>"
ITEM_SCHEMA = "item_id long, text string"


def shingle_set(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force_similarities(texts: dict, items: dict) -> dict:
    """Return the IDF-weighted containment of each item's shingles in each full text, for pairs meeting the threshold."""
    shingles_by_item = {
        item_id: shingles
        for item_id, text in items.items()
        if (shingles := shingle_set(text))
    }
    item_frequency = Counter(
        shingle for shingles in shingles_by_item.values() for shingle in shingles
    )

    def sum_idf(shingles):
        return sum(
            math.log1p(len(shingles_by_item) / item_frequency[shingle])
            for shingle in shingles
        )

    shingles_by_doc = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    scores = {
        (d, i): sum_idf(item & doc) / sum_idf(item)
        for d, doc in shingles_by_doc.items()
        for i, item in shingles_by_item.items()
    }
    return {pair: score for pair, score in scores.items() if round(score, 12) >= 0.75}


def test_fingerprints_match_bitwise_majority_vote(spark):
    rng = random.Random(0)
    hashes = [*(rng.getrandbits(64) - (1 << 63) for _ in range(100)), *[-1] * 70]
    df = table(
        spark,
        [(hashes, list(STRIDE_BY_WIDTH.items()))],
        f"words array<long>, sizes {SIZES_SCHEMA}",
    )

    def compute_simhash(window):
        return sum(
            1 << bit
            for bit in range(60)
            if 2 * sum(word_hash >> bit & 1 for word_hash in window) > len(window)
        )

    windows = (
        (width, start)
        for width, stride in STRIDE_BY_WIDTH.items()
        for start in range(0, 171 - width, stride)
    )
    expected = {
        (width, start): compute_simhash(hashes[start : start + width])
        for width, start in windows
    }
    actual = simhash.window_fingerprints(df, "words", df.sizes).collect()
    assert {(row.width, row.start): row.fingerprint for row in actual} == expected


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_radius_join_matches_brute_force(spark, radius):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(60) for _ in range(20)]
    probes = [
        fp ^ sum(1 << bit for bit in rng.sample(range(60), n % 12))
        for fp in indexed
        for n in range(120)
    ]
    actual = join_within_hamming_radius(
        table(spark, [(3, probe) for probe in probes], "width int, fingerprint long"),
        table(spark, [(3, fp) for fp in indexed], "width int, item_fingerprint long"),
        radius,
    )
    expected = {
        (probe, fp)
        for probe in probes
        for fp in indexed
        if (probe ^ fp).bit_count() <= radius
    }
    assert {
        (row.fingerprint, row.item_fingerprint) for row in actual.collect()
    } == expected


def test_sample_contamination_flags_match_brute_force(spark, sample_folder):
    texts = {row["doc_id"]: row["text"] for row in stored(sample_folder, "documents")}
    expected = {
        d
        for d, _ in brute_force_similarities(
            texts, {r["item_id"]: r["text"] for r in stored(sample_folder, "benchmark")}
        )
    }
    report = queries.benchmark_contamination(spark, sample_folder).collect()
    assert len(report) == len(texts) and expected
    assert {row.doc_id for row in report if row.contaminated} == expected


def test_detects_copies_at_every_length_and_offset_with_split_index(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr("tillvoice.llm.decontamination.MAX_INDEX_ROWS", 30_000)
    items = {length: generate_words(length, length) for length in (*range(5, 64), 300)}
    items |= {
        1000 + length: [*generate_words(1000 + length, length - 1), "of", "it"]
        for length in (5, 8, 14, 20, 59)
    }
    cases = [(item_id, offset) for item_id in items for offset in range(12)]
    texts = [
        " ".join(
            [
                *generate_words(2000, offset),
                "!! ".join(items[item_id]).upper(),
                *generate_words(2001, offset % 2 * 9),
            ]
        )
        for item_id, offset in cases
    ]
    benchmark = table(
        spark,
        [(item_id, " ".join(words)) for item_id, words in items.items()],
        ITEM_SCHEMA,
    )
    actual = (
        find_contamination(make_documents(spark, texts), benchmark)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.item_id, row.similarity) for row in actual] == [
        (item_id, 1.0) for item_id, _ in cases
    ]


def test_scores_edited_copies_exactly_and_ignores_shared_boilerplate(spark):
    boilerplate = generate_words(999, 40)
    items = {n: " ".join(generate_words(n, 70)) for n in range(40)}
    items |= {
        100 + n: " ".join([*boilerplate, *generate_words(100 + n, 8)])
        for n in range(30)
    }
    texts = {
        n: " ".join(
            [
                *generate_words(500, n),
                *replace_random_words(generate_words(n, 70), 2, n),
                *generate_words(501, 30),
            ]
        )
        for n in range(40)
    }
    texts |= {
        50: " ".join([*boilerplate, *generate_words(502, 8)]),
        51: " ".join(generate_words(0, 70)[::-1]),
        52: " ".join(generate_words(0, 30)),
    }
    actual = find_contamination(
        make_documents(spark, list(texts.values()), list(texts)),
        table(spark, items.items(), ITEM_SCHEMA),
    )
    actual, expected = {
        (row.doc_id, row.item_id): row.similarity for row in actual.collect()
    }, brute_force_similarities(texts, items)
    assert actual == pytest.approx({pair: expected[pair] for pair in actual}, abs=1e-3)
    assert len(actual) >= 0.9 * len(expected) == 36


def test_detects_all_edited_copies_meeting_similarity_threshold(spark):
    # The benchmark items and their edited copies are synthetic.
    rng = random.Random(0)
    items, texts = {}, {}
    for length in range(15, 60):
        words = [
            rng.choice(["the", "of", "a"]) if rng.random() < 0.35 else word
            for word in generate_words(length, length)
        ]
        words[: length % 3 * 5] = generate_words(999, length % 3 * 5)
        items[length] = " ".join(words)
        for num_removed, num_added in [
            (1, 1),
            (1, 0),
            (0, 1),
            (2, 2),
            (0, length // 5),
        ] * 4:
            pos = rng.randrange(length)
            edited = [
                *words[:pos],
                *generate_words(1000 + pos, num_added),
                *words[pos + num_removed :],
            ]
            texts[len(texts)] = " ".join(
                [
                    *generate_words(500, rng.randrange(99)),
                    *edited,
                    *generate_words(501, 99),
                ]
            )
    actual = find_contamination(
        make_documents(spark, list(texts.values())),
        table(spark, items.items(), ITEM_SCHEMA),
    ).collect()
    expected = brute_force_similarities(texts, items)
    assert 600 < len(expected) < len(texts)
    assert {
        (row.doc_id, row.item_id): row.similarity for row in actual
    } == pytest.approx(expected, abs=1e-3)


def test_long_item_with_mixed_shingle_weights_matches_brute_force(spark):
    words = generate_words(7, 4000)
    items = {
        0: " ".join(words),
        1: " ".join([*words[:900], *generate_words(8, 900)]),
        2: " ".join([*words[:90], *generate_words(9, 90)]),
    }
    texts = {
        0: " ".join([*generate_words(10, 50), *replace_random_words(words, 100, 0)]),
        1: " ".join(replace_random_words(words, 400, 1)),
    }
    actual = find_contamination(
        make_documents(spark, list(texts.values())),
        table(spark, items.items(), ITEM_SCHEMA),
    ).collect()
    expected = brute_force_similarities(texts, items)
    assert list(expected) == [(0, 0)]
    assert {
        (row.doc_id, row.item_id): row.similarity for row in actual
    } == pytest.approx(expected, abs=1e-3)


def test_detects_short_items_and_items_without_spaces(spark):
    # The benchmark items and their copies are synthetic.
    items = [
        "What is 17 times 23",
        "Name the largest planet",
        "Define entropy",
        "太阳系中最大的行星是哪一颗？",
        "?!",
    ]
    texts = [
        "So WHAT is 17 times 23, then?",
        "name the largest planet",
        "Now define: entropy",
        "请问太阳系中最大的行星是哪一颗呢",
    ]
    texts += [
        "What is 17 times 24",
        "name the largest moon",
        "entropy define",
        "太阳系中最小的卫星",
        "?!",
    ]
    actual = find_contamination(
        make_documents(spark, texts), table(spark, enumerate(items), ITEM_SCHEMA)
    ).orderBy("doc_id")
    assert [(row.doc_id, row.item_id, row.similarity) for row in actual.collect()] == [
        (n, n, 1.0) for n in range(4)
    ]


def test_filters_edge_case_rows_by_text_regardless_of_id(spark):
    item = " ".join(generate_words(1, 30))
    texts = [
        *EDGE_CASE_TEXTS,
        item,
        "clean",
        item,
        item,
        " ".join([*generate_words(2, 100_000), item]),
        "a " * 3000,
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), None, 20, 20, 20, 21, 22]
    corpus = with_conflicting_columns(make_documents(spark, texts, ids))
    items = [(None, item), (None, item), (1, None), (2, ""), (3, "one"), (4, "a " * 20)]
    clean_df = drop_contaminated(
        corpus, with_conflicting_columns(table(spark, items, ITEM_SCHEMA))
    )
    assert clean_df.columns == corpus.columns
    assert Counter(row.text for row in clean_df.collect()) == Counter(
        [*EDGE_CASE_TEXTS, "clean"]
    ) - Counter(["one"])


def test_empty_inputs_return_no_contamination(spark):
    corpus = make_documents(spark, ["a b c d e f"])
    benchmark = table(spark, [(1, "a b c d e f")], ITEM_SCHEMA)
    assert find_contamination(corpus.filter(F.lit(False)), benchmark).collect() == []
    assert drop_contaminated(corpus, benchmark.filter(F.lit(False))).count() == 1
