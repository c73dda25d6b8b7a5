"""Tests for chat formatting. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import stored, table, with_conflicting_columns
from tillvoice.llm.chat import conversation_digests, format_conversations, parse_turns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_digests(rows) -> dict:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    digests = {}
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests[conv_id] = (
            len(turns),
            sha256(transcript.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )
    return digests


def collect_digests(turns_df, **options) -> dict:
    return {
        row[0]: row[1:5]
        for row in conversation_digests(
            format_conversations(turns_df, **options)
        ).collect()
    }


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_assistant(spark):
    rows = [
        (1, 2, "assistant", "😀 </s>"),
        (1, 0, "user", "hi"),
        (1, 1, "user", "<|end|>"),
        (1, 3, "assistant", "b"),
    ]
    (row,) = format_conversations(table(spark, rows, TURN_SCHEMA)).collect()
    assert row.formatted == (
        "<|start|>user<|text|>hi<|more|><\\|end|><|end|>\n<|start|>assistant<|text|>😀 <\\/s><|more|>b<|end|>\n"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["😀 <\\/s>", "b"]


@pytest.mark.parametrize("segment_turns", [3, 256])
def test_adversarial_and_edge_case_turns_round_trip(spark, segment_turns):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        "<|end|>\n",
        "<|more|>",
        "<|text|>",
        "</s>",
        "[",
        "INST]",
        "<<SYS>>",
        "\n",
        "é😀",
        "$1",
        "a",
    ]

    def make_adversarial_text():
        return rng.choice(
            [None, "", *("".join(rng.choices(fragments, k=6)) for _ in range(6))]
        )

    roles = ["user", "assistant", "assistant", "system", None, "<|text|>\n"]
    rows = [
        (
            rng.choice([None, *range(25)]),
            rng.choice([None, *range(-2, 12)]),
            rng.choice(roles),
            make_adversarial_text(),
        )
        for _ in range(500)
    ]
    rows += [*rows[:20], (99, 0, "assistant", "long <" + "\\" * 200_000 + "|")]
    turns_df = with_conflicting_columns(table(spark, rows, TURN_SCHEMA))
    assert collect_digests(turns_df, segment_turns=segment_turns) == expected_digests(
        rows
    )


def test_sample_conversations_round_trip(spark, sample_folder):
    rows = [tuple(row.values()) for row in stored(sample_folder, "conversations")]
    assert collect_digests(table(spark, rows, TURN_SCHEMA)) == expected_digests(rows)


def test_splits_long_conversation_into_bounded_segments(spark):
    turns_df = spark.range(5000).selectExpr(
        "1L AS conv_id", "id AS turn", "'assistant' AS role", "'ok' AS text"
    )
    segments = format_conversations(turns_df).collect()
    assert sorted(len(row.loss_spans) for row in segments) == [136, *[256] * 19]
    assert {row.n_rows for row in segments} == {20}


def test_duplicate_and_null_turn_numbers_respect_segment_limit(spark, like_a_cluster):
    rows = [
        (None, i % 2, ("user", "assistant")[i % 2], f"text {i}") for i in range(300)
    ]
    rows += [(1, None, "assistant", "again")] * 200 + [
        (1, None, "assistant", "a"),
        (1, 0, "user", "last"),
    ]
    rows += [(2, 0, "user", "alone")]
    turns_df = table(spark, rows, TURN_SCHEMA)
    turn_counts_df = format_conversations(turns_df, segment_turns=64).select(
        F.size(parse_turns(F.col("formatted")))
    )
    assert sorted(size for (size,) in turn_counts_df.collect()) == [
        1,
        1,
        9,
        44,
        *[64] * 7,
    ]
    assert collect_digests(turns_df, segment_turns=64) == expected_digests(rows)


def test_merges_consecutive_same_role_turns_across_segments(spark):
    roles = ["user", "user", "user", "assistant", "user", "assistant", "assistant"]
    turns_by_conv = {
        1: range(7),
        2: range(0, 7000, 1000),
        None: [None, None, None, 4, 4, 5, 5],
    }
    rows = [
        (conv_id, turn, roles[i], str(i))
        for conv_id, turns in turns_by_conv.items()
        for i, turn in enumerate(turns)
    ]
    texts = defaultdict(str)
    for row in (
        format_conversations(table(spark, rows, TURN_SCHEMA), segment_turns=2)
        .orderBy("segment", "part")
        .collect()
    ):
        texts[row.conv_id] += row.formatted
    runs = groupby(range(7), roles.__getitem__)
    expected = "".join(
        f"<|start|>{role}<|text|>{'<|more|>'.join(map(str, run))}<|end|>\n"
        for role, run in runs
    )
    assert texts == dict.fromkeys(turns_by_conv, expected)


def test_empty_input_returns_no_conversations(spark):
    assert collect_digests(table(spark, [], TURN_SCHEMA)) == {}
