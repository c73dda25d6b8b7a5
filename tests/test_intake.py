import json
import re
import uuid
from pathlib import Path
from urllib.parse import unquote

import pytest

from tests import plain
from tests.support import (
    assert_same_rows,
    get_final_plan,
    with_task_retries,
    select_columns,
    read_rows,
    collect_rows,
)
from tillvoice.jobs.archive import compact_archive, republish_missing
from tillvoice.jobs.feedback_flow import run_feedback_flow
from tillvoice.jobs.intake import Intake, backfill_feedback, ingest_feedback
from tillvoice.plans import intake as plans
from tillvoice.plans.enrichment import build_enricher
from tillvoice.sources.datasets import Datasets
from tillvoice.sources.tables import Table
from tillvoice.sources.topics import FolderTopic
from tillvoice.sources.warehouse import streamed_feedback_table

# Synthetic test data.
REQUEST = {
    "username": "ana",
    "feedback_date": "2025-04-04",
    "campaign_id": "CAMP1",
    "comment": "Très bon",
}


class UnreachableTopic(FolderTopic):
    def publish(self, messages, batch):
        raise ConnectionError("the broker is down")


@pytest.fixture
def intake(spark, tmp_path):
    return Intake(
        spark,
        f"{tmp_path}/journal",
        f"{tmp_path}/archive",
        FolderTopic(spark, f"{tmp_path}/topic"),
    )


def validate_requests(folder):
    for request in read_rows(folder, "feedback_requests"):
        payload = plain.parse_strict_json(request["body"])
        yield request, payload, plain.get_validation_errors(payload)


def expected_outcomes(folder):
    null_fields = dict.fromkeys(
        (
            "campaign_id",
            "feedback_date",
            "product",
            "lang",
            "sentiment_score",
            "sentiment_label",
        )
    )
    products = plain.read_campaign_products(folder)
    for request, payload, errors in validate_requests(folder):
        row = {"request_id": request["request_id"], **null_fields}
        if errors:
            yield row | {"outcome": "rejected"}
            continue
        day = plain.parse_lenient_date(payload["feedback_date"])
        campaign_id = payload["campaign_id"]
        if day is None or len(payload["username"]) > 255 or len(campaign_id) > 50:
            yield row | {"outcome": "refused"}
            continue
        enrichment = select_columns(
            [plain.enricher(folder)(payload["comment"])],
            "lang",
            "sentiment_score",
            "sentiment_label",
        )[0]
        dimensions = {
            "campaign_id": campaign_id,
            "feedback_date": day,
            "product": products.get(campaign_id),
        }
        yield row | enrichment | dimensions | {"outcome": "stored"}


def test_rejects_list_every_validation_error(spark, folder):
    expected = [
        {"request_id": request["request_id"], "field": field, "reason": reason}
        for request, _, errors in validate_requests(folder)
        for field, reason in errors.items()
    ]
    assert_same_rows(plans.intake_rejects(spark, folder), expected)


def test_receipts_match_accepted_requests(spark, folder):
    receipts = collect_rows(plans.feedback_intake(spark, folder))
    expected = [
        {
            "request_id": request["request_id"],
            **{name: payload[name] for name in plain.FIELDS},
            "ingested_at": request["received_at"].isoformat(timespec="microseconds"),
            "topic": "feedback.created",
        }
        for request, payload, errors in validate_requests(folder)
        if not errors
    ]
    assert_same_rows(select_columns(receipts, *expected[0]), expected)
    assert len({uuid.UUID(receipt["feedback_id"]) for receipt in receipts}) == len(
        receipts
    )


def test_archive_topic_and_receipts_are_consistent_after_failed_publish(
    spark, odd_folder, intake, tmp_path
):
    source = f"{odd_folder}/feedback_requests.parquet"
    failing_intake = Intake(
        spark,
        intake.journal.location,
        intake.archive.location,
        UnreachableTopic(spark, "nowhere"),
    )
    with pytest.raises(ConnectionError):
        ingest_feedback(spark, source, failing_intake, "monday")
    ingest_feedback(spark, source, intake, "monday")
    receipts = collect_rows(ingest_feedback(spark, source, intake, "monday"))

    events = select_columns(receipts, *plain.EVENT_FIELDS)
    archived = {
        path: [json.loads(line) for line in path.read_bytes().splitlines()]
        for path in tmp_path.rglob("*.json")
    }
    assert_same_rows(
        [json.loads(row["value"]) for row in collect_rows(intake.topic.read())], events
    )
    assert_same_rows([event for lines in archived.values() for event in lines], events)
    for receipt, event in zip(receipts, events):
        path, day = (
            Path(receipt["stored"].removeprefix("file:")),
            event["feedback_date"],
        )
        assert any(event in archived[file] for file in path.glob("*.json"))
        assert unquote(path.name) == f"dt={day if len(day) < 253 else 'unnameable'}"
    assert not re.search("Join|Scan json", get_final_plan(intake.receipts("monday")))
    rejected = [
        request for request, _, errors in validate_requests(odd_folder) if errors
    ]
    assert_same_rows(
        intake.rejects().select("request_id", "received_at", "body"), rejected
    )


def test_archive_uses_fallback_partition_only_for_overlong_dates(spark, intake):
    partitions = {
        "é" * 126: "é" * 126,
        "/" * 84: "%2F" * 84,
        "x" * 253: "unnameable",
        "/" * 85: "unnameable",
    }
    ascii_chars = "".join(map(chr, range(1, 128)))
    rows = [
        (n, None, json.dumps(REQUEST | {"feedback_date": day}))
        for n, day in enumerate([*partitions, ascii_chars])
    ]
    intake.submit(
        spark.createDataFrame(
            rows, "request_id long, received_at timestamp, body string"
        ),
        "monday",
    )
    paths = {
        row.feedback_date: Path(row.stored.removeprefix("file:"))
        for row in intake.receipts("monday").collect()
    }
    assert all(path.is_dir() for path in paths.values())
    assert {day: paths[day].name for day in partitions} == {
        day: f"dt={name}" for day, name in partitions.items()
    }


def test_archive_and_topic_ids_match_after_task_retries(spark, odd_folder, intake):
    intake.submit(
        with_task_retries(
            Datasets(spark, odd_folder)["feedback_requests"].repartition(3)
        ),
        "monday",
    )
    published = [json.loads(row["value"]) for row in collect_rows(intake.topic.read())]
    assert len(published) == sum(
        not errors for _, _, errors in validate_requests(odd_folder)
    )
    assert_same_rows(intake.archive.read(), published)


def test_backfill_reports_counts_per_file(spark, folder):
    def summarize_file(file):
        elements = plain.parse_strict_json(file["body"])
        readable = isinstance(elements, list)
        valid_flags = (
            [not plain.get_validation_errors(element) for element in elements]
            if readable
            else []
        )
        counts = {
            "accepted": valid_flags.count(True),
            "rejected": valid_flags.count(False),
        }
        return {"object_path": file["object_path"], "readable": readable, **counts}

    assert_same_rows(
        plans.feedback_backfill(spark, folder),
        map(summarize_file, plain.bucket(folder, "backfill")),
    )


def test_backfill_reads_files_from_disk(spark, intake, tmp_path):
    source = tmp_path / "past exports"
    source.mkdir()
    bodies = {
        "a+b 1%.json": json.dumps([REQUEST, REQUEST, {}], indent=2, ensure_ascii=False),
        "ü.json": "",
        "c.json": "[]",
    }
    for name, body in bodies.items():
        (source / name).write_text(body, encoding="utf-8")

    report = backfill_feedback(spark, str(source), intake).collect()

    assert sorted((Path(row.object_path).name, *row[1:]) for row in report) == [
        ("a+b 1%.json", True, 2, 1),
        ("c.json", True, 0, 0),
        ("ü.json", False, 0, 0),
    ]
    assert_same_rows(intake.archive.read().select(*REQUEST), [REQUEST, REQUEST])
    assert intake.topic.read().count() == 2


def test_backfill_fails_on_missing_input(spark, intake, tmp_path):
    with pytest.raises(FileNotFoundError):
        backfill_feedback(spark, f"{tmp_path}/absent.json", intake)


def test_end_to_end_accounts_for_every_request(spark, sample_folder):
    assert_same_rows(
        plans.feedback_end_to_end(spark, sample_folder),
        expected_outcomes(sample_folder),
    )


def test_end_to_end_is_idempotent_across_restarts(spark, odd_folder, intake, tmp_path):
    data = Datasets(spark, odd_folder)
    requests = data["feedback_requests"]
    mapping = data["campaign_product_mapping"]
    enricher = build_enricher(data)
    intake.submit(requests, "monday")
    run_feedback_flow(requests, intake, enricher, mapping, str(tmp_path), "monday")
    outcomes = run_feedback_flow(
        requests, intake, enricher, mapping, str(tmp_path), "monday"
    )

    assert_same_rows(outcomes, expected_outcomes(odd_folder))
    assert (
        intake.archive.read().count()
        == outcomes.filter("outcome != 'rejected'").count()
    )
    stored = streamed_feedback_table(spark, f"{tmp_path}/enriched").read()
    assert stored.count() == outcomes.filter("outcome = 'stored'").count()


def expected_events(folder):
    copies = plain.read_archive_copies(folder).values()
    return [
        select_columns(group, *plain.EVENT_FIELDS)[0] | {"copies": len(group)}
        for group in copies
    ]


def test_compaction_deduplicates_events(spark, sample_folder):
    assert_same_rows(
        plans.archive_compaction(spark, sample_folder), expected_events(sample_folder)
    )


def test_republish_sends_events_missing_from_topic(spark, folder):
    published_ids = {
        message["feedback_id"] for message in plain.read_landed_messages(folder)
    }
    missing = [
        event
        for event in expected_events(folder)
        if event["feedback_id"] not in published_ids
    ]
    republished = collect_rows(plans.archive_republish(spark, folder))
    assert_same_rows(
        [json.loads(row["message"]) for row in republished],
        select_columns(missing, *plain.EVENT_FIELDS),
    )
    columns = ("feedback_id", "campaign_id", "ingested_at")
    assert_same_rows(
        select_columns(republished, *columns), select_columns(missing, *columns)
    )
