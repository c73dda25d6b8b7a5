import re
from collections import Counter
from itertools import accumulate

import pytest

from tests import plain
from tests.support import (
    assert_same_rows,
    select_columns,
    read_rows,
    collect_rows,
    run_sql,
)
from tillvoice.operators.expectations import SALES_SUITE, validate
from tillvoice.plans import quality as plans
from tillvoice.plans.sql import get_equivalent_sql
from tillvoice.sources.datasets import DATASET_SCHEMAS, Datasets


def test_suite_results_count_failed_rows(spark, folder):
    failures = Counter(
        row["column_name"]
        for row in run_sql(folder, get_equivalent_sql("validation_failed_rows"))
    )
    expected = []
    for dataset, suite in plans.STANDARD_SUITES.items():
        rows = read_rows(folder, dataset)
        for check in suite.checks:
            evaluated_count = sum(
                check.rule == "not_null" or row[check.column] is not None
                for row in rows
            )
            unexpected_count = failures[check.column]
            counts = {
                "element_count": len(rows),
                "unexpected_count": unexpected_count,
                "unexpected_percent": 100 * unexpected_count / evaluated_count,
            }
            is_exists_check = check.rule == "exists"
            expected.append(
                {
                    "suite": suite.name,
                    "rule": check.rule,
                    "column_name": check.column,
                    "severity": "critical",
                }
                | (dict.fromkeys(counts) if is_exists_check else counts)
                | {
                    "success": is_exists_check or not unexpected_count,
                    "suite_success": False,
                    "run_name": "manual_run",
                    "batch_id": "batch",
                }
            )

    results = collect_rows(plans.suite_validation_run(spark, folder))

    assert_same_rows(select_columns(results, *expected[0]), expected)
    assert all(re.fullmatch(r"\d{8}T\d{6}\.\d{6}Z", row["run_time"]) for row in results)


def test_empty_table_passes_validation(spark, empty_folder):
    results = validate(
        Datasets(spark, empty_folder)["sales_curated"], SALES_SUITE
    ).collect()
    assert [
        (row.success, row.suite_success, row.unexpected_percent) for row in results
    ] == [(True, True, None)] * 4


def test_daily_checks_return_zeros_on_empty_tables_and_fail_on_missing_tables(
    spark, empty_folder, tmp_path
):
    assert plans.daily_quality_checks(spark, empty_folder).collect() == [(0,) * 6]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        plans.daily_quality_checks(spark, str(tmp_path))


def test_rule_table_validation(spark, folder):
    tables = {name: read_rows(folder, name) for name in plans.PRIMARY_KEYS}

    def count_violations(rule):
        table = rule["table_name"]
        params = rule["kwargs"] or {}
        column = params.get("column_name")
        if table not in tables or column not in DATASET_SCHEMAS[table].names:
            return None
        data_type = DATASET_SCHEMAS[table][column].dataType.typeName()
        values = [row[column] for row in tables[table] if row[column] is not None]
        low = params["min_value"]
        high = params["max_value"]
        if rule["rule_type"] == "between" and data_type not in ("string", "date"):
            return sum(
                (low is not None and value < low) or (high is not None and value > high)
                for value in map(float, values)
            )
        if rule["rule_type"] == "in_set" and data_type == "string":
            return sum(value not in (params["value_set"] or []) for value in values)
        return {"exists": 0, "not_null": len(tables[table]) - len(values)}.get(
            rule["rule_type"]
        )

    rule_counts = [
        select_columns([rule], "rule_id", "suite")[0]
        | {"unexpected_count": count_violations(rule)}
        for rule in read_rows(folder, "quality_rules")
    ]
    failed_suites = {
        row["suite"] for row in rule_counts if row["unexpected_count"] != 0
    }
    expected = [
        row
        | {
            "success": row["unexpected_count"] == 0,
            "suite_success": row["suite"] not in failed_suites,
        }
        for row in rule_counts
    ]
    assert_same_rows(plans.rule_table_validation(spark, folder), expected)


def test_schema_drift(spark, folder):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    observed_fields = [
        {"key": (field, json_types[type(value)]), "at": message["published_at"]}
        for message in read_rows(folder, "feedback_topic")
        if isinstance(
            payload := plain.parse_strict_json(
                (message["value"] or b"").decode(errors="ignore").strip()
            ),
            dict,
        )
        for field, value in payload.items()
    ]
    expected = [
        {
            "field": field,
            "json_type": json_type,
            "messages": len(rows),
            "first_seen": min(row["at"] for row in rows),
            "last_seen": max(row["at"] for row in rows),
            "expected": json_type == "string" and field in plain.EVENT_FIELDS,
        }
        for (field, json_type), rows in plain.group_by(
            observed_fields, lambda row: row["key"]
        ).items()
    ]
    assert_same_rows(plans.payload_schema_drift(spark, folder), expected)


def test_arrival_delays(spark, folder):
    delays = Counter(
        row["feedback_date"]
        and (row["published_at"].date() - row["feedback_date"]).days
        for row in plain.read_landed_messages(folder)
    )
    expected = [
        {"delay_days": None, "messages": delays.pop(None), "cumulative_share": None}
    ]
    for delay, cumulative in zip(
        sorted(delays), accumulate(delays[delay] for delay in sorted(delays))
    ):
        expected.append(
            {
                "delay_days": delay,
                "messages": delays[delay],
                "cumulative_share": cumulative / delays.total(),
            }
        )
    assert_same_rows(plans.feedback_arrival_delay(spark, folder), expected)
