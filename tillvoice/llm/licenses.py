"""Detect licenses with ordered signature rules, using only Spark expressions.

Every rule starts with a keyword. A single pass over the words finds the keywords, and only each keyword's own rules
are evaluated, on the short phrase starting there. Overlapping matches are resolved by priority and containment, so
"CC BY-NC" is not also reported as "CC BY", nor the LGPL as the GPL. Runtime is linear in text length, with no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.llm.corpus import index_range, text_or_empty

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_RULE_WORDS = 24
FALSE_POSITIVE_LABEL = "-"

HEADING_PATTERN = re.compile(r"\[priority (\d+), confidence ([\d.]+)]")
LEADING_KEYWORD_PATTERN = re.compile(r"(?:\(([\w|]+)\)|(\w+))(?=\(? |$)")


@dataclass(frozen=True)
class Signature:
    """A detection rule: a Java regular expression over lowercase words, with its label, priority and confidence."""

    label: str
    pattern: str
    priority: int
    confidence: float

    def keywords(self) -> list[str]:
        """Return the leading keywords that trigger this rule."""
        match = LEADING_KEYWORD_PATTERN.match(self.pattern)
        if not match:
            raise ValueError(
                f"a signature must open with a word or a choice of words: {self.pattern}"
            )
        return (match[1] or match[2]).split("|")


def parse_signatures(rules_text: str) -> list[Signature]:
    """Parse rules in the ``license_rules.txt`` format, preserving their order."""
    signatures, priority, confidence = [], 0, 1.0
    for line in map(str.strip, rules_text.splitlines()):
        if heading := HEADING_PATTERN.fullmatch(line):
            priority = int(heading[1])
            confidence = float(heading[2])
        elif line and not line.startswith("#"):
            signatures.append(Signature(*line.split(maxsplit=1), priority, confidence))
    return signatures


def load_default_signatures() -> list[Signature]:
    """Load the rules bundled with the library."""
    return parse_signatures(
        files(__package__).joinpath("license_rules.txt").read_text(encoding="utf-8")
    )


def scan_licenses(
    documents: DataFrame, signatures: Sequence[Signature] | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, all rule ``matches`` and the unsuppressed ``detections``.

    Both arrays hold ``start, end`` (zero-based word offsets, end exclusive) and ``priority, label, confidence,
    pattern``, in text order. A match is suppressed by an overlapping match of higher priority, or by one of equal
    priority that contains it; if priority and span are equal, the earlier rule wins. Null or empty text has no words
    and no matches. Null ids and duplicate rows pass through, and other columns are ignored.
    """
    rules_by_keyword = defaultdict(list)
    for signature in signatures or load_default_signatures():
        for keyword in signature.keywords():
            rules_by_keyword[keyword].append(signature)

    tokenized = documents.select(
        "doc_id",
        F.regexp_extract_all(F.lower(text_or_empty()), F.lit(WORD_PATTERN), 0).alias(
            "words"
        ),
    )
    keyword_positions = F.filter(
        index_range(F.size("words")),
        lambda index: F.get("words", index).isin(list(rules_by_keyword)),
    )
    candidates = F.transform(
        keyword_positions,
        lambda index: _candidate_phrase(
            F.slice("words", index + 1, MAX_RULE_WORDS), index
        ),
    )
    with_candidates = tokenized.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        candidates.alias("openings"),
    )
    with_matches = with_candidates.withColumn(
        "by_start",
        F.filter(
            _matches_by_start(rules_by_keyword), lambda matches: F.size(matches) > 0
        ),
    )
    return with_matches.withColumn(
        "leaders", F.transform("by_start", _best_match)
    ).select(
        "doc_id",
        "n_words",
        F.flatten("by_start").alias("matches"),
        _suppress_overlaps(F.col("leaders")).alias("detections"),
    )


def format_labels(labels: Column) -> Column:
    """Format labels as a deduplicated, sorted, comma-separated string."""
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def _candidate_phrase(words: Column, start: Column) -> Column:
    return F.struct(
        start.alias("start"),
        words[0].alias("keyword"),
        F.concat_ws(" ", words).alias("phrase"),
    )


def _matches_by_start(rules_by_keyword: dict[str, list[Signature]]) -> Column:
    """Match each phrase in ``openings`` against its keyword's rules. Literal patterns are compiled once per task."""

    def build_rule_sql(rule: Signature) -> str:
        extract_sql = f"regexp_extract(opening.phrase, {_quote_sql_string(f'^(?:{rule.pattern})(?![^ ])')}, 0)"
        metadata_sql = f"'priority', {rule.priority}, 'label', {_quote_sql_string(rule.label)}, 'confidence', {rule.confidence}D"
        return f"named_struct('found', {extract_sql}, {metadata_sql}, 'pattern', {_quote_sql_string(rule.pattern)})"

    cases = (
        f"WHEN {_quote_sql_string(keyword)} THEN array({', '.join(map(build_rule_sql, rules))})"
        for keyword, rules in rules_by_keyword.items()
    )
    return F.expr(f"""
        transform(openings, opening -> transform(
            filter(CASE opening.keyword {" ".join(cases)} END, rule -> rule.found != ''),
            rule -> named_struct(
                'start', opening.start, 'end', opening.start + size(split(rule.found, ' ')), 'priority', rule.priority,
                'label', rule.label, 'confidence', rule.confidence, 'pattern', rule.pattern)))
    """)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _best_match(matches: Column) -> Column:
    """Select the best match at one start position: highest priority, then longest, then earliest rule."""

    def pick_better(best: Column, match: Column) -> Column:
        is_better = (match.priority > best.priority) | (
            (match.priority == best.priority) & (match["end"] > best["end"])
        )
        return F.when(is_better, match).otherwise(best)

    return F.aggregate(matches, matches[0], pick_better)


def _suppress_overlaps(best_matches: Column) -> Column:
    """Drop false positives and matches suppressed by an overlapping match.

    Start positions are distinct, so only matches within ``MAX_RULE_WORDS`` entries of each other can overlap.
    """

    def should_keep(match: Column, index: Column) -> Column:
        def suppresses(other: Column) -> Column:
            overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
            contains = (other["start"] < match["start"]) & (
                match["end"] <= other["end"]
            )
            return (overlaps & (other.priority > match.priority)) | (
                contains & (other.priority == match.priority)
            )

        nearby_matches = F.slice(
            best_matches,
            F.greatest(index - MAX_RULE_WORDS, F.lit(0)) + 1,
            2 * MAX_RULE_WORDS + 1,
        )
        return (match.label != FALSE_POSITIVE_LABEL) & ~F.exists(
            nearby_matches, suppresses
        )

    return F.filter(best_matches, should_keep)
