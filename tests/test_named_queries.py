"""Test that named queries handle empty and edge-case input, with no Python UDFs or cross joins in their plans."""

import json
import re

import pytest

from tests import plain
from tests.support import (
    assert_same_rows,
    get_final_plan,
    select_columns,
    read_rows,
    collect_rows,
)
from tillvoice.plans import learning, steps
from tillvoice.plans.catalog import discover_queries

FORBIDDEN_OPERATORS = "EvalPython|CartesianProduct|NestedLoopJoin"


@pytest.mark.parametrize("name", discover_queries())
def test_query_handles_empty_datasets(spark, empty_folder, name):
    assert not re.search(
        FORBIDDEN_OPERATORS,
        get_final_plan(discover_queries()[name](spark, empty_folder)),
    )


@pytest.mark.parametrize(
    "query",
    [
        query
        for query in discover_queries().values()
        if query.__module__ in (learning.__name__, steps.__name__)
    ],
)
def test_query_handles_edge_case_datasets(spark, odd_folder, query):
    result = query(spark, odd_folder)
    assert not re.search(FORBIDDEN_OPERATORS, get_final_plan(result))
    assert query is learning.product_recommendations or not result.isEmpty()


def test_decode_message_matches_python_bytes_decode(spark, odd_folder):
    expected = [
        {
            "message_id": row["message_id"],
            "replaced": (
                row["value"]
                if row["value"] is None
                else row["value"].decode(errors="replace")
            ),
            "dropped": (
                row["value"]
                if row["value"] is None
                else row["value"].decode(errors="ignore")
            ),
        }
        for row in read_rows(odd_folder, "feedback_topic")
    ]
    assert_same_rows(steps.decode_message(spark, odd_folder), expected)


def test_filters_drop_blank_and_malformed_messages(spark, odd_folder):
    validated = plain.read_validated_messages(odd_folder)
    non_blank = [row for row in validated if row["reason"] != "blank"]
    well_formed = [
        row for row in validated if row["reason"] in (None, "bad_date", "too_long")
    ]
    assert_same_rows(
        steps.drop_blank_messages(spark, odd_folder).select("message_id"),
        select_columns(non_blank, "message_id"),
    )
    assert_same_rows(
        steps.drop_malformed_json(spark, odd_folder),
        select_columns(well_formed, "message_id", *plain.FIELDS),
    )


def test_timestamps_are_formatted_in_utc(spark, odd_folder):
    expected = [
        {
            "request_id": row["request_id"],
            "event_time": row["received_at"].isoformat(timespec="microseconds"),
            "run_time": f"{row['received_at']:%Y%m%dT%H%M%S.%fZ}",
        }
        for row in read_rows(odd_folder, "feedback_requests")
    ]
    assert_same_rows(steps.format_utc(spark, odd_folder), expected)


def test_published_events_match_accepted_requests(spark, odd_folder):
    bodies = [
        plain.parse_strict_json(row["body"])
        for row in read_rows(odd_folder, "feedback_requests")
    ]
    published = [
        json.loads(row["text"])
        for row in collect_rows(steps.publish_events(spark, odd_folder))
    ]
    accepted = [body for body in bodies if not plain.get_validation_errors(body)]
    assert_same_rows(
        select_columns(published, *plain.FIELDS),
        select_columns(accepted, *plain.FIELDS),
    )
