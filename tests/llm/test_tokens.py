import json
import os
import random
import struct
from hashlib import sha256
from itertools import accumulate, product
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    stored,
    table,
    with_conflicting_columns,
)
from tillvoice.llm import bpe, queries
from tillvoice.llm.merge_trie import build_trie
from tillvoice.llm.token_store import StorageLayout, TokenStore
from tillvoice.llm.tokenizing import LibraryEncoder, read_tokenizer_json

TEXT_FRAGMENTS = [
    "the",
    "ing",
    " ",
    "\n",
    ".",
    ",",
    "'s",
    "'",
    "A",
    "é",
    "é",
    "Σ",
    "7",
    "<|endoftext|>",
    "\x85",
    "\x1f",
]
TEXT_STRATEGY = st.lists(
    st.one_of(st.sampled_from(TEXT_FRAGMENTS), st.text(max_size=4)), max_size=25
).map("".join)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer_json(None))


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def coders(request):
    tokenizer_json = read_tokenizer_json(
        str(Path(os.environ["TOKENIZER_DIR"], request.param))
    )
    return (
        Tokenizer.from_str(tokenizer_json),
        bpe.TrieCodec(tokenizer_json),
        LibraryEncoder(tokenizer_json),
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_encode_and_decode_match_reference_tokenizer(coders, texts):
    reference, codec, cached_encoder = coders
    expected = [reference_token_ids(reference, text) for text in texts]
    utf8_texts = [text.encode() for text in texts]
    assert (
        codec.encode(utf8_texts)
        == cached_encoder.encode(utf8_texts)
        == list(map(packed, expected))
    )
    for ids in (expected[0], expected[0][::2]):
        assert codec.decode(np.array(ids, int)) == reference.decode(
            ids, skip_special_tokens=False
        )


def test_merge_order_matches_reference_for_repeated_symbols_and_full_vocabulary(coders):
    reference, codec, _ = coders
    texts = [
        "".join(letters)
        for length in range(1, 8)
        for letters in product("aho", repeat=length)
    ]
    texts += [
        symbol * length for symbol in "a!.*-é" for length in (*range(1, 70), 20_000)
    ]
    texts += [f"a{chr(code)} {chr(code)}s\n{chr(code)}\u0338 " for code in range(0x180)]
    texts += [token.removesuffix("</w>") for token in reference.get_vocab()]
    assert codec.encode([text.encode() for text in texts]) == [
        packed(reference_token_ids(reference, text)) for text in texts
    ]


def test_trie_stores_shared_prefixes_once():
    words = [*generate_words(0, 500), "ba", "b"]

    def count_symbols(node):
        return sum(
            child.depth - node.depth + count_symbols(child)
            for child in node.children.values()
        )

    assert count_symbols(build_trie(words)) == len(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )


def test_cache_eviction_does_not_change_encoding(tokenizer):
    encoder = LibraryEncoder(read_tokenizer_json(None), cache_bytes=1000)
    for text in (" ".join(generate_words(seed % 2, 50)) for seed in range(4)):
        assert encoder.encode([text.encode()]) == [
            packed(reference_token_ids(tokenizer, text))
        ]


def test_rejects_unsupported_tokenizer():
    config = json.loads(read_tokenizer_json(None))
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.TrieCodec(json.dumps(config))


def test_encoding_digests_match_reference_tokenizer(spark, sample_folder, tokenizer):
    def compute_digests(text):
        ids = reference_token_ids(tokenizer, text)
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        return (
            len(ids),
            sha256(packed(ids)).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )

    expected = {
        row["doc_id"]: compute_digests(row["text"])
        for row in stored(sample_folder, "documents")
    }
    assert {
        row[0]: row[1:]
        for row in queries.encoding_digests(spark, sample_folder).collect()
    } == expected


def test_byte_level_round_trip_handles_edge_cases(spark):
    tokenizer_path = str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", " ".join(generate_words(0, 200_000))]
    ids = [None, *range(len(EDGE_CASE_TEXTS) - 1), 50, 50, 51]
    decoded_df = bpe.decode(
        bpe.encode(
            with_conflicting_columns(make_documents(spark, texts, ids)), tokenizer_path
        ),
        tokenizer_path,
    )
    assert [tuple(row) for row in decoded_df.collect()] == [
        (doc_id, text or "") for doc_id, text in zip(ids, texts)
    ]

    invalid_tokens_df = table(
        spark,
        [(1, None), (2, [-1, None, 64, 99_999])],
        "doc_id long, token_ids array<int>",
    )
    assert [
        row.decoded for row in bpe.decode(invalid_tokens_df, tokenizer_path).collect()
    ] == ["", "a"]
    assert bpe.round_trip(make_documents(spark, [])).collect() == []


def test_token_store_returns_offset_and_token_ids_per_document(
    spark, sample_folder, tokenizer
):
    rows = sorted(stored(sample_folder, "documents"), key=lambda row: row["doc_id"])
    encoded = [[*reference_token_ids(tokenizer, row["text"]), 1] for row in rows]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (row["doc_id"], offset, len(ids), crc32(packed(ids)))
        for row, offset, ids in zip(rows, offsets, encoded)
    ]
    assert (
        sorted(map(tuple, queries.stored_tokens(spark, sample_folder).collect()))
        == expected
    )


def test_token_store_sorts_edge_case_rows_and_supports_selective_reads(
    spark, tmp_path, tokenizer, like_a_cluster
):
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        *(" ".join(generate_words(n, 200)) for n in range(200)),
        " ".join(generate_words(0, 30_000)),
    ]
    rows = list(
        zip([None, *range(len(EDGE_CASE_TEXTS) - 1), 50, 50, *range(100, 301)], texts)
    )
    expected_tokens = [
        token
        for _, text in rows
        for token in (*reference_token_ids(tokenizer, text), 7)
    ]
    random.Random(0).shuffle(rows)
    store = TokenStore(spark, str(tmp_path))
    corpus_df = with_conflicting_columns(table(spark, rows, "doc_id long, text string"))
    store.write(
        corpus_df,
        7,
        layout=StorageLayout(row_group_bytes=8192, page_bytes=2048, page_rows=4),
    )

    for start, end in [
        (0, len(expected_tokens) + 5),
        (3, 4),
        (1000, 30_000),
        (len(expected_tokens), len(expected_tokens) + 1),
    ]:
        span = store.read_span(start, end).orderBy("start").collect()
        assert [token for row in span for token in row.token_ids] == expected_tokens[
            start:end
        ]

    files = [
        pq.ParquetFile(file) for file in sorted((tmp_path / "tokens").glob("*.parquet"))
    ]
    assert [
        token
        for file in files
        for ids in file.read()["token_ids"].to_pylist()
        for token in ids
    ] == expected_tokens
    assert len(files) > 1 and max(file.num_row_groups for file in files) > 1
    doc_id_metadata, token_metadata = (
        files[1].metadata.row_group(0).column(index) for index in (0, 3)
    )
    assert (
        "DELTA_BINARY_PACKED" in doc_id_metadata.encodings
        and "RLE_DICTIONARY" in token_metadata.encodings
    )
    assert doc_id_metadata.has_column_index and token_metadata.has_offset_index

    plan = (
        store.read()
        .filter("doc_id = 50")
        .select("start")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "EqualTo(doc_id,50)" in plan and "token_ids" not in plan


def test_token_store_handles_empty_input(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(make_documents(spark, []), 1)
    assert store.read().collect() == []
