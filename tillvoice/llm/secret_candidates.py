"""Candidate secret detection and feature extraction for the random forest classifier."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Set
from itertools import pairwise

# Publicly documented prefixes of provider API keys and JWTs.
ISSUER_PREFIX = re.compile(
    r"AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|hf_|npm_|eyJ"
)

# Listed in priority order: the earlier pattern takes precedence when matches overlap.
CANDIDATE_PATTERNS = {
    "private_key": re.compile(
        r"PRIVATE KEY-----\s*+([A-Za-z0-9+/=]{16,}+(?:\s++[A-Za-z0-9+/=]++)*+)"
    ),
    "url_password": re.compile(r"://[^\s:/@]*+:([^\s/@]++)@"),
    "assigned_value": re.compile(r"""[=:][ \t]*+["']?+((?!//)[^\s"',;]{8,}+)"""),
    "token": re.compile(r"([A-Za-z0-9_][A-Za-z0-9+/_.\-]{14,}[A-Za-z0-9+/_\-]={0,2})"),
}
ASSIGNMENT = re.compile(r"[=:][=>]*+[ \t]*+")
QUOTED_VALUE = re.compile(r"""("{3}|'{3}|["'`])((?:\\.|\1\1|(?!\1).)*+)\1""")
# An unquoted value includes commas and semicolons, unless they are trailing or precede another assignment.
BARE_VALUE = re.compile(
    r"""["']?+((?:[^\s,;]|[,;]++(?!\s|$|["']?[A-Za-z_]++["']?[=:]))++)"""
)
NON_WORD_PATTERN = re.compile(rf"\d|[a-z][A-Z]|^(?:{ISSUER_PREFIX.pattern})")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
CONTEXT_CHARS = 60
DICTIONARY_LENGTHS = range(16, 3, -1)

# Context keywords that suggest the type of a nearby value.
CREDENTIAL_WORDS = frozenset(
    "apikey auth authorization bearer credential credentials key pass passphrase passwd password private pwd secret "
    "token".split()
)
IDENTIFIER_WORDS = frozenset(
    "build checksum commit digest etag file fingerprint hash id integrity md name order path public revision sha "
    "trace url uuid version".split()
)
PLACEHOLDER_WORDS = frozenset(
    "changeme dummy example fake here insert placeholder redacted replace sample your".split()
)
# Path keywords for config, example and generated files, respectively.
PATH_WORDS = (
    frozenset(
        "conf config credentials deploy env ini prod production properties secrets settings".split()
    ),
    frozenset(
        "doc docs example examples fixtures md readme sample spec test tests tutorial".split()
    ),
    frozenset("checksums dist lock log logs manifest min sum vendor".split()),
)


def find_candidates(text: str) -> list[tuple[int, int, str]]:
    """Return ``(start, end, kind)`` for every candidate in the text, sorted by start offset, then longest first.

    Only ``credential_value`` spans can overlap others, so a secret nested in a benign value is still scored separately.
    """
    candidates, matched_mask = [], None
    for kind, pattern in CANDIDATE_PATTERNS.items():
        for match in pattern.finditer(text):
            if kind == "token" and not NON_WORD_PATTERN.search(match[1]):
                continue
            start, end = match.span(1)
            matched_mask = matched_mask or bytearray(len(text))
            if matched_mask.find(1, start, end) < 0:
                matched_mask[start:end] = b"\x01" * (end - start)
                candidates.append((start, end, kind))
    spans = {(start, end) for start, end, _ in candidates}
    candidates += [
        (*span, "credential_value")
        for span in _find_credential_spans(text)
        if span not in spans
    ]
    return sorted(candidates, key=lambda candidate: (candidate[0], -candidate[1]))


def extract_features(
    text: str, start: int, end: int, path: str, dictionary: Set[str]
) -> list[float]:
    """Return a candidate's composition, character transition, dictionary, placeholder, path and context features."""
    value = text[start:end]
    return [
        *_composition_features(value),
        *_transition_features(value),
        dictionary_coverage(value, dictionary),
        len(PLACEHOLDER_WORDS.intersection(_split_words(value))),
        *(not keywords.isdisjoint(_split_words(path)) for keywords in PATH_WORDS),
        *_context_features(
            text[max(start - CONTEXT_CHARS, 0) : start], text[end : end + CONTEXT_CHARS]
        ),
    ]


def dictionary_coverage(value: str, dictionary: Set[str]) -> float:
    """Return the fraction of a string covered by dictionary words, using greedy longest-match."""
    covered_chars = 0
    for letters in re.findall(r"[a-z]{4,}", value.lower()):
        offset = 0
        while offset < len(letters):
            prefixes = (
                letters[offset : offset + length] for length in DICTIONARY_LENGTHS
            )
            word = next((prefix for prefix in prefixes if prefix in dictionary), "")
            covered_chars += len(word)
            offset += len(word) or 1
    return covered_chars / max(len(value), 1)


def _find_credential_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the full span of each value, of any length, assigned to a name containing a credential keyword."""
    bare_end = 0
    for assignment in ASSIGNMENT.finditer(text):
        name = "".join(
            text[
                max(assignment.start() - CONTEXT_CHARS, 0) : assignment.start()
            ].split()[-1:]
        )
        if CREDENTIAL_WORDS.isdisjoint(_split_words(ASSIGNMENT.split(name)[-1])):
            continue
        if quoted := QUOTED_VALUE.match(text, assignment.end()):
            if quoted[2]:
                yield quoted.span(2)
        elif assignment.end() >= bare_end and (
            bare := BARE_VALUE.match(text, assignment.end())
        ):
            bare_end = bare.end()
            yield bare.span(1)


def _split_words(text: str) -> list[str]:
    return [word.lower() for word in WORD.findall(text)]


def _char_class(character: str) -> str:
    return (
        "9"
        if character.isdigit()
        else "a" if character.islower() else "A" if character.isupper() else "-"
    )


def _composition_features(value: str) -> list[float]:
    length = max(len(value), 1)
    char_counts = Counter(value)
    class_counts = Counter(map(_char_class, value))
    entropy = -sum(
        count / length * math.log2(count / length) for count in char_counts.values()
    )
    hex_ratio = sum(char_counts[digit] for digit in "0123456789abcdefABCDEF") / length
    has_issuer_prefix = bool(ISSUER_PREFIX.match(value))
    return [
        len(value),
        entropy,
        hex_ratio,
        has_issuer_prefix,
        *(class_counts[kind] / length for kind in "9aA-"),
    ]


def _transition_features(value: str) -> list[float]:
    """Return the fractions of adjacent characters that change class, change case, repeat or ascend as in ``abc``."""
    num_pairs = max(len(value) - 1, 1)
    transitions = Counter(pairwise(map(_char_class, value)))
    deltas = Counter(ord(second) - ord(first) for first, second in pairwise(value))
    changes = sum(
        count for (first, second), count in transitions.items() if first != second
    )
    return [
        changes / num_pairs,
        (transitions["a", "A"] + transitions["A", "a"]) / num_pairs,
        deltas[0] / num_pairs,
        deltas[1] / num_pairs,
    ]


def _context_features(before: str, after: str) -> list[float]:
    leading = _split_words(before)[-4:]
    trailing = _split_words(after)[:3]
    keyword_sets = (CREDENTIAL_WORDS, IDENTIFIER_WORDS, PLACEHOLDER_WORDS)
    counts = [
        sum(word in keywords for word in words)
        for keywords in keyword_sets
        for words in (leading[-1:], leading, trailing)
    ]
    return [
        *counts,
        before.rstrip("\"' \t").endswith(("=", ":")),
        before.endswith(("'", '"')),
        after.startswith("@"),
    ]
