import random
import re

import pytest

from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    make_documents,
    stored,
    with_conflicting_columns,
)
from tillvoice.llm import queries
from tillvoice.llm.licenses import Signature, scan_licenses, load_default_signatures

BASE_LICENSE_LABELS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "CC BY-NC-SA and also CC-BY": ["cc-by-nc-sa", "cc-by"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl"],
    "// SPDX-License-Identifier: GPL-2.0-only": ["gpl"],
    "see https://www.apache.org/licenses/LICENSE-2.0": ["apache"],
    "This is NOT licensed under the MIT License.": [],
    "Permission is hereby granted, free of charge,\n * to any person obtaining a copy of this software": [
        "mit"
    ],
    "Tous droits RÉSERVÉS. All rights reserved.": ["proprietary", "proprietary"],
    "submit license plates; émit license; mit licensee; cc by mistake": [],
}


def tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force(text: str) -> list[tuple]:
    """Match every rule at every word offset, then resolve overlapping matches by pairwise comparison."""
    words, candidates = tokenize(text.lower()), []
    rules = [
        (re.compile(f"(?:{rule.pattern})(?![^ ])"), rule)
        for rule in load_default_signatures()
    ]
    for start in range(len(words)):
        matches = [
            (match, rule)
            for pattern, rule in rules
            if (match := pattern.match(" ".join(words[start:])))
        ]
        spans = [
            (rule.priority, start + len(match[0].split()), start, rule.label)
            for match, rule in matches
        ]
        candidates += [max(spans, key=lambda span: span[:2])] if spans else []
    return [
        (start, end, label)
        for priority, end, start, label in candidates
        if label != "-"
        and not any(p > priority and s < end and start < e for p, e, s, _ in candidates)
        and not any(
            p == priority and s < start and end <= e for p, e, s, _ in candidates
        )
    ]


def test_overlapping_matches_resolve_to_the_most_specific(spark):
    actual = (
        scan_licenses(make_documents(spark, list(NOTICES))).orderBy("doc_id").collect()
    )
    assert [
        [detection.label for detection in row.detections] for row in actual
    ] == list(NOTICES.values())


def test_keyword_prefilter_and_overlap_suppression_match_brute_force(spark):
    literal_patterns = [
        rule.pattern
        for rule in load_default_signatures()
        if re.fullmatch(r"[\w ]+", rule.pattern)
    ]
    rng = random.Random(0)
    texts = [
        *literal_patterns,
        *(
            " ".join(
                rng.choices(
                    [*literal_patterns, *NOTICES, "gnu", "3", "not", "nc"], k=12
                )
            )
            for _ in range(60)
        ),
    ]
    actual = scan_licenses(make_documents(spark, texts)).orderBy("doc_id").collect()
    assert [
        [(d.start, d.end, d.label) for d in row.detections] for row in actual
    ] == list(map(brute_force, texts))
    assert len(load_default_signatures()) > 200


def test_report_counts_all_base_phrase_occurrences(spark, sample_folder, tmp_path):
    texts = [row["text"] for row in stored(sample_folder, "documents")]
    texts += [
        *NOTICES,
        *EDGE_CASE_TEXTS,
        "cc by cc_BY\x00cc by",
        "MİT license",
        "x " * 50_000 + "MIT\nlicense " * 3000,
    ]
    ids = [*range(len(texts) - 2), None, 0]
    with_conflicting_columns(make_documents(spark, texts, ids)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def build_expected_row(doc_id, text):
        words = tokenize(text)
        phrases = (
            (i, " ".join(words[i : i + size]))
            for size in (2, 4)
            for i in range(len(words) - size + 1)
        )
        matches = {
            i: BASE_LICENSE_LABELS[phrase]
            for i, phrase in phrases
            if phrase in BASE_LICENSE_LABELS
        }
        labels = ",".join(sorted(set(matches.values())))
        return (
            doc_id,
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            labels,
        )

    report = queries.license_report(spark, str(tmp_path)).collect()
    assert sorted((row[:6] for row in report), key=repr) == sorted(
        map(build_expected_row, ids, texts), key=repr
    )
    for row in report:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.resolved_labels)


def test_empty_input_returns_no_detections(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_rejects_signature_without_leading_keyword():
    with pytest.raises(ValueError, match="must open"):
        Signature("mit", "licen[cs]e mit", 1, 1.0).keywords()
