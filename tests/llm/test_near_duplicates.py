import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_words,
    stored,
    with_conflicting_columns,
)
from tillvoice.llm import queries
from tillvoice.llm.minhash import MinHash
from tillvoice.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def shingle_set(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_groups(texts: dict[int, str]) -> list[tuple]:
    shingles_by_doc = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingles_by_doc.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in shingles_by_doc}
    for (left_id, right_id), overlap in Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    ).items():
        if 100 * overlap >= 75 * len(
            shingles_by_doc[left_id] | shingles_by_doc[right_id]
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles_by_doc[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    )


def test_sample_groups_match_brute_force(spark, sample_folder):
    expected = brute_force_groups(
        {row["doc_id"]: row["text"] for row in stored(sample_folder, "documents")}
    )
    assert (
        sorted(map(tuple, queries.near_duplicates(spark, sample_folder).collect()))
        == expected
    )
    assert not all(is_canonical for *_, is_canonical in expected)


def test_split_buckets_transitive_chains_and_edge_cases_match_brute_force(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr("tillvoice.llm.near_duplicates.BLOCK_LOAD", 7)
    base_words = generate_words(1, 150)
    chain_words = generate_words(2, 400)
    long_words = generate_words(3, 60_000)
    boundary_words = generate_words(4, 104)
    variants = [
        replace_random_words(base_words, 1 + seed % 6, seed) for seed in range(120)
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 300, 10)]
    at_and_under_threshold = [boundary_words, boundary_words[:79], boundary_words[26:]]
    texts = [
        " ".join(words)
        for words in [
            *variants,
            *chain,
            *at_and_under_threshold,
            long_words,
            replace_random_words(long_words, 500, 0),
        ]
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two words",
        "Two\nwords",
        "words two",
        "É a",
        "é a",
        *["same text"] * 20,
    ]

    actual = find_near_duplicate_groups(
        with_conflicting_columns(make_documents(spark, texts)).repartition(5)
    )
    assert sorted(map(tuple, actual.collect())) == brute_force_groups(
        dict(enumerate(texts))
    )


def test_removes_duplicates_and_preserves_null_id_rows(spark):
    first = " ".join(generate_words(1, 40))
    second = " ".join(generate_words(2, 40))
    texts = [first, first, first, second, second, None]
    ids = [5, 5, 9, None, None, 7]
    corpus = with_conflicting_columns(make_documents(spark, texts, ids))
    deduplicated_df = drop_near_duplicates(corpus)
    assert deduplicated_df.columns == corpus.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        5: 1,
        None: 2,
        7: 1,
    }


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 40, 150])
def test_jaccard_estimates_correct_for_random_collisions(bits, shared):
    minhash = MinHash(bits=bits)
    rng = np.random.default_rng(0)
    estimates = []
    for _ in range(200):
        union = rng.integers(1 << 64, size=200, dtype=np.uint64)
        hash_sets = union[: 100 + shared // 2], union[100 - shared // 2 :]
        signatures = minhash.unpack(
            [minhash.signature(minhash.minima(hashes)) for hashes in hash_sets]
        )
        estimates.append(minhash.estimate(signatures[0], signatures[1:])[0])
    assert signatures[0].nbytes == 256 * bits // 8
    assert np.mean(estimates) == pytest.approx(shared / 200, abs=0.015)
    assert shared < 150 or min(estimates) > minhash.least_estimate
