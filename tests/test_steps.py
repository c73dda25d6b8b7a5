"""Test each pipeline step against a pure-Python reference implementation."""

import json
from collections import Counter

import pytest

from tests import plain
from tests.support import assert_same_rows, select_columns, read_rows, collect_rows
from tillvoice.plans import steps
from tillvoice.schemas import SALE_COLUMNS


def accepted_events(folder):
    for request in read_rows(folder, "feedback_requests"):
        if not plain.get_validation_errors(
            body := plain.parse_strict_json(request["body"])
        ):
            ingested_at = request["received_at"].isoformat(timespec="microseconds")
            yield {
                "request_id": request["request_id"],
                "ingested_at": ingested_at,
                **select_columns([body], *plain.FIELDS)[0],
            }


def test_keeps_only_positive_quantities(spark, odd_folder):
    lines = [
        line
        for line in read_rows(odd_folder, "sales_raw")
        if (plain.number(line["quantity"]) or 0) > 0
    ]
    expected = [
        {
            "line_id": line["line_id"],
            **{name: line[name] or None for name in SALE_COLUMNS},
        }
        for line in lines
    ]
    assert_same_rows(steps.positive_quantity(spark, odd_folder), expected)


def test_reports_column_constraint_violations(spark, odd_folder):
    lines = read_rows(odd_folder, "sales_raw")
    positive_quantity_ids = {
        line["line_id"] for line in lines if (plain.number(line["quantity"]) or 0) > 0
    }
    expected = [
        ("sales_raw", line_id)
        for line_id in positive_quantity_ids
        - {row["line_id"] for row in plain.to_stored_sales(lines)}
    ]
    for row in plain.read_validated_messages(odd_folder):
        expected += [("feedback_topic", row["message_id"])] * (
            row["reason"] in ("bad_date", "too_long")
        )
    for row in read_rows(odd_folder, "mapping_submissions"):
        is_invalid = (
            row["campaign_id"] is None
            or len(row["campaign_id"]) > 50
            or len(row["product"] or "") > 255
        )
        expected += [("mapping_submissions", row["submission_id"])] * is_invalid
    assert sorted(
        row[:2] for row in steps.column_limit_breaches(spark, odd_folder).collect()
    ) == sorted(expected)


def test_reports_null_and_duplicate_primary_keys(spark, odd_folder):
    rows = read_rows(odd_folder, "campaign_product_mapping") + read_rows(
        odd_folder, "mapping_submissions"
    )
    counts = Counter(row["campaign_id"] for row in rows)
    expected = {key: count for key, count in counts.items() if key is None or count > 1}
    assert dict(steps.primary_key_clashes(spark, odd_folder).collect()) == expected


def test_topic_scan_starts_from_earliest_message(spark, odd_folder):
    rows = read_rows(odd_folder, "feedback_topic")
    expected = [
        {"bytes": None if (value := row.pop("value")) is None else len(value), **row}
        for row in rows
    ]
    assert_same_rows(steps.topic_scan(spark, odd_folder), expected)


def test_backfill_explodes_json_arrays_into_requests(spark, odd_folder):
    parsed_files = {
        file["object_path"]: plain.parse_strict_json(file["body"])
        for file in plain.bucket(odd_folder, "backfill")
    }
    arrays = {
        path: items for path, items in parsed_files.items() if isinstance(items, list)
    }
    expected = {
        (path, index): item
        for path, items in arrays.items()
        for index, item in enumerate(items)
    }
    assert {
        row[:2]: json.loads(row.body)
        for row in steps.backfill_requests(spark, odd_folder).collect()
    } == expected


def test_requests_are_validated_timestamped_and_archived(spark, odd_folder):
    requests = read_rows(odd_folder, "feedback_requests")
    error_counts = {
        row["request_id"]: len(
            plain.get_validation_errors(plain.parse_strict_json(row["body"]))
        )
        for row in requests
    }
    validated = steps.validate_feedback(spark, odd_folder).collect()
    assert sorted(validated) == sorted(
        (request_id, not count, count) for request_id, count in error_counts.items()
    )
    assert_same_rows(
        steps.stamp_event(spark, odd_folder).drop("feedback_id"),
        accepted_events(odd_folder),
    )
    archived = collect_rows(steps.archive_events(spark, odd_folder))
    fields = ("ingested_at", *plain.FIELDS)
    assert_same_rows(
        select_columns(archived, *fields),
        select_columns(accepted_events(odd_folder), *fields),
    )
    assert all(
        row["dt"] == row["feedback_date"]
        for row in archived
        if len(row["feedback_date"]) < 80
    )


def test_messages_are_parsed_and_typed(spark, odd_folder):
    landed = plain.read_landed_messages(odd_folder)
    columns = ("message_id", "username", "campaign_id", "comment")
    assert_same_rows(
        steps.project_feedback(spark, odd_folder),
        select_columns(landed, "message_id", *plain.FIELDS),
    )
    assert_same_rows(
        steps.parse_feedback_json(spark, odd_folder).select(*columns),
        select_columns(landed, *columns),
    )
    dates = steps.parse_feedback_date(spark, odd_folder).collect()
    assert {row.message_id: row.parsed for row in dates} == {
        row["message_id"]: row["feedback_date"] for row in landed
    }
    assert all(
        row.parsed == plain.parse_lenient_date(row.feedback_date) for row in dates
    )


def test_reports_translation_outcome_per_call(spark, folder):
    def get_expected_outcome(call):
        text = (call["source_text"] or "").strip()
        translation = (call["translated"] or "").strip()
        if not text or call["lang"] == "en":
            return text or None, bool(text)
        is_usable = call[
            "lang"
        ] in "fr es de it pt ar zh ja hi".split() and translation.lower() not in (
            "",
            text.lower(),
        )
        return (translation, True) if is_usable else (text, False)

    expected = {
        call["call_id"]: get_expected_outcome(call)
        for call in read_rows(folder, "translation_calls")
    }
    assert {
        row.call_id: row[1:]
        for row in steps.translation_outcome(spark, folder).collect()
    } == expected


@pytest.fixture
def violations(odd_folder):
    sales = read_rows(odd_folder, "sales_curated")
    feedback = read_rows(odd_folder, "feedback_curated")
    allowed_labels = (None, "positive", "neutral", "negative")
    return {
        ("exists", "sale_date"): None,
        ("not_null", "sale_date"): sum(row["sale_date"] is None for row in sales),
        ("between", "quantity"): sum(
            row["quantity"] is not None and row["quantity"] < 1 for row in sales
        ),
        ("between", "total_amount"): sum(
            (row["total_amount"] or 0) < 0 for row in sales
        ),
        ("exists", "campaign_id"): None,
        ("not_null", "campaign_id"): sum(
            row["campaign_id"] is None for row in feedback
        ),
        ("in_set", "sentiment_label"): sum(
            row["sentiment_label"] not in allowed_labels for row in feedback
        ),
    }


def test_row_and_violation_counts(spark, odd_folder, violations):
    table_names = ("sales_curated", "feedback_curated", "campaign_product_mapping")
    tables = {name: read_rows(odd_folder, name) for name in table_names}
    sales, feedback, _ = tables.values()
    assert dict(steps.row_count(spark, odd_folder).collect()) == {
        name: len(rows) for name, rows in tables.items()
    }
    expected = {
        steps.table_volumes: (len(sales), len(feedback)),
        steps.null_sale_date: (violations["not_null", "sale_date"],),
        steps.bad_quantity: (violations["between", "quantity"],),
        steps.null_feedback_date: (
            sum(row["feedback_date"] is None for row in feedback),
        ),
        steps.null_comment: (sum(not row["comment"] for row in feedback),),
    }
    assert {query: query(spark, odd_folder).first() for query in expected} == expected


def test_quality_checks_report_violations(spark, odd_folder, violations):
    rules = {steps.expect_column: "exists", steps.expect_not_null: "not_null"}
    rules |= {steps.expect_between: "between", steps.expect_in_set: "in_set"}
    checks = {
        query: [check for check in violations if check[0] == rule]
        for query, rule in rules.items()
    }
    checks |= {
        steps.validate_sales: list(violations)[:4],
        steps.validate_tables: list(violations),
    }
    for query, expected in checks.items():
        actual = (
            query(spark, odd_folder)
            .select("rule", "column_name", "unexpected_count", "success")
            .collect()
        )
        assert sorted(actual) == sorted(
            (*check, violations[check], not violations[check]) for check in expected
        )
