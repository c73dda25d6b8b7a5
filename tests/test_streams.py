"""Test streaming output in a single run and across out-of-order batches with restarts and replays."""

import random
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path
from statistics import fmean

import pytest
from pyspark.errors import StreamingQueryException

from tests import plain
from tests.support import (
    assert_same_rows,
    append_stream_file,
    select_columns,
    read_rows,
)
from tillvoice.operators.enrichment import DERIVED_COLUMNS
from tillvoice.operators.topic_audits import landing_coverage
from tillvoice.plans import streams as plans
from tillvoice.plans.enrichment import build_enricher
from tillvoice.sources.datasets import Datasets
from tillvoice.sources.topics import FolderTopic
from tillvoice.streaming import alerts, feedback, totals
from tillvoice.streaming.runner import StreamRunner
from tillvoice.streaming.sessions import UserSessions


def hour(message):
    return message["published_at"].replace(minute=0, second=0, microsecond=0)


def count_distinct(rows, column):
    return len({row[column] for row in rows} - {None})


def count_negative(rows):
    return sum(row["sentiment_label"] == "negative" for row in rows)


def expected_landing(folder):
    return select_columns(
        plain.read_landed_messages(folder), "message_id", *plain.FIELDS
    )


def expected_enrichment(folder):
    return select_columns(
        plain.read_enriched_messages(folder),
        "message_id",
        *plain.FIELDS,
        *DERIVED_COLUMNS,
    )


def expected_quarantine(folder):
    return select_columns(
        (row for row in plain.read_validated_messages(folder) if row["reason"]),
        "message_id",
        "reason",
        "excerpt",
    )


def expected_events(folder):
    messages = sorted(
        plain.read_landed_messages(folder), key=lambda row: row["message_id"]
    )
    messages_by_event = plain.group_by(
        messages,
        lambda row: (
            row["message_id"] if row["feedback_id"] is None else row["feedback_id"]
        ),
    )
    return [
        select_columns(rows, "message_id", "feedback_id", *plain.FIELDS)[0]
        | {"deliveries": len(rows)}
        for rows in messages_by_event.values()
    ]


def expected_hourly(folder):
    return [
        {
            "campaign_id": campaign,
            "hour_start": start,
            "messages": len(rows),
            "authors": count_distinct(rows, "username"),
        }
        for (campaign, start), rows in plain.group_by(
            plain.read_landed_messages(folder),
            lambda row: (row["campaign_id"], hour(row)),
        ).items()
    ]


def expected_monitor(folder):
    for start, rows in plain.group_by(plain.read_landed_messages(folder), hour).items():
        violation_counts = {
            "null_campaign": sum(row["campaign_id"] is None for row in rows),
            "null_feedback_date": sum(row["feedback_date"] is None for row in rows),
            "null_comment": sum(not row["comment"] for row in rows),
        }
        yield {
            "hour_start": start,
            "messages": len(rows),
            **violation_counts,
            "success": not any(violation_counts.values()),
        }


def expected_alerts(folder):
    windowed_rows = [
        row | {"start": hour(row) - timedelta(hours=hour(row).hour % 6 + offset_hours)}
        for row in plain.read_enriched_messages(folder)
        for offset_hours in (0, 6, 12, 18)
        if row["campaign_id"] is not None
    ]
    return [
        {
            "campaign_id": campaign,
            "window_start": start,
            "feedback_count": len(rows),
            "negative_count": count_negative(rows),
        }
        for (campaign, start), rows in plain.group_by(
            windowed_rows, lambda row: (row["campaign_id"], row["start"])
        ).items()
        if count_negative(rows) >= 3 and 2 * count_negative(rows) > len(rows)
    ]


def expected_product_sentiment(folder):
    products = plain.read_campaign_products(folder)
    all_feedback = read_rows(folder, "feedback_curated") + plain.read_enriched_messages(
        folder
    )
    for product, rows in plain.group_by(
        all_feedback, lambda row: products.get(row["campaign_id"])
    ).items():
        scores = [
            row["sentiment_score"] for row in rows if row["sentiment_score"] is not None
        ]
        yield {
            "product": product,
            "feedback_count": len(rows),
            "new_count": sum("message_id" in row for row in rows),
            "negative_count": count_negative(rows),
            "mean_score": fmean(scores) if scores else None,
        }


def expected_sessions(folder):
    user_messages = [
        row for row in plain.read_landed_messages(folder) if row["username"] is not None
    ]
    sessions = []
    for row in sorted(
        user_messages, key=lambda row: (row["username"], row["published_at"])
    ):
        previous = sessions[-1][-1] if sessions else None
        if (
            not previous
            or previous["username"] != row["username"]
            or row["published_at"] - previous["published_at"] > timedelta(minutes=30)
        ):
            sessions.append([])
        sessions[-1].append(row)
    for rows in sessions:
        yield {
            "username": rows[0]["username"],
            "session_start": rows[0]["published_at"],
            "session_end": rows[-1]["published_at"],
            "messages": len(rows),
            "campaigns": count_distinct(rows, "campaign_id"),
        }


def expected_statuses(folder):
    archive_copies = plain.read_archive_copies(folder)
    messages = plain.group_by(
        plain.read_landed_messages(folder), lambda row: row["feedback_id"]
    )
    for feedback_id in {*archive_copies, *messages} - {None}:
        archived_at = min(
            (copy["stored_at"] for copy in archive_copies[feedback_id]), default=None
        )
        published_at = min(
            (message["published_at"] for message in messages[feedback_id]), default=None
        )
        if archived_at and published_at:
            status = (
                "late" if published_at - archived_at > timedelta(seconds=5) else "ok"
            )
        else:
            status = "unarchived" if published_at else "unpublished"
        timestamps = {"archived_at": archived_at, "published_at": published_at}
        yield {
            "feedback_id": feedback_id,
            **timestamps,
            "deliveries": len(messages[feedback_id]),
            "status": status,
        }


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (plans.feedback_landing_stream, expected_landing),
        (plans.feedback_enrichment_stream, expected_enrichment),
        (plans.message_quarantine_stream, expected_quarantine),
        (plans.stream_event_dedup, expected_events),
        (plans.stream_campaign_hourly, expected_hourly),
        (plans.stream_quality_monitor, expected_monitor),
        (plans.stream_negative_alerts, expected_alerts),
        (plans.stream_product_sentiment, expected_product_sentiment),
        (plans.stream_user_sessions, expected_sessions),
        (plans.stream_publish_reconciliation, expected_statuses),
    ],
)
def test_stream_matches_reference_on_full_topic(spark, sample_folder, query, expected):
    assert_same_rows(query(spark, sample_folder), expected(sample_folder))


def split_into_batches(rows: list[dict]) -> list[list[dict]]:
    shuffled = random.Random(5).sample(rows, len(rows))
    return [shuffled[batch_index::3] for batch_index in range(3)]


def run_with_crash_recovery(
    tmp_path: Path,
    publish_batch: Callable[[int], None],
    job: Callable[[StreamRunner], object],
):
    """Crash after writing the first batch but before its checkpoint commit, then restart with two more batches."""

    class CrashingRunner(StreamRunner):
        def for_each_batch(self, stream_df, write, mode="append"):
            def write_then_crash(batch_df, batch_name):
                write(batch_df, batch_name)
                raise RuntimeError("power cut")

            super().for_each_batch(stream_df, write_then_crash, mode)

    publish_batch(0)
    with pytest.raises(StreamingQueryException, match="power cut"):
        job(CrashingRunner(f"{tmp_path}/progress"))
    publish_batch(1)
    publish_batch(2)
    return job(StreamRunner(f"{tmp_path}/progress"))


@pytest.fixture
def rough_ride(spark, odd_folder, tmp_path):
    """Return a function that runs a job on out-of-order edge-case messages, with a crash and restart.

    The function calls ``job(messages, location, runner)`` and returns the result of the restarted run.
    """
    batches = split_into_batches(read_rows(odd_folder, "feedback_topic"))
    topic = FolderTopic(spark, f"{tmp_path}/topic", files_per_batch=1)

    def run_job(job):
        return run_with_crash_recovery(
            tmp_path,
            lambda batch_index: append_stream_file(
                tmp_path / "topic", "feedback_topic", batches[batch_index]
            ),
            lambda runner: job(topic.stream(), f"{tmp_path}/table", runner),
        )

    return run_job


def test_new_checkpoint_is_not_treated_as_replay(spark, odd_folder, tmp_path):
    topic = FolderTopic(spark, f"{odd_folder}/feedback_topic.parquet")
    for checkpoint in ("first", "second"):
        feedback.quarantine_messages(
            topic.stream(),
            f"{tmp_path}/table",
            StreamRunner(f"{tmp_path}/{checkpoint}"),
        )
    stored_df = feedback.json_sink_table(spark, f"{tmp_path}/table").read()
    assert stored_df.count() == 2 * len(expected_quarantine(odd_folder))


def test_table_write_failure_fails_stream(spark, odd_folder, tmp_path):
    (tmp_path / "table").write_text("a file where the table should be")
    messages = FolderTopic(spark, f"{odd_folder}/feedback_topic.parquet").stream()
    with pytest.raises(StreamingQueryException):
        feedback.land_feedback(
            messages, f"{tmp_path}/table", StreamRunner(f"{tmp_path}/progress")
        )


def test_deduplicates_events_across_batches(spark, odd_folder, tmp_path, rough_ride):
    feedback.event_table(spark, f"{tmp_path}/table").list_as("events")
    rough_ride(feedback.deduplicate_events)
    assert_same_rows(spark.table("events"), expected_events(odd_folder))


def test_hourly_distinct_author_counts_are_exact(
    spark, odd_folder, tmp_path, rough_ride
):
    totals.hourly_counts_table(spark, f"{tmp_path}/table").list_as("hourly")
    rough_ride(totals.count_campaigns_hourly)
    assert_same_rows(spark.table("hourly"), expected_hourly(odd_folder))


def test_quality_monitor_counts_late_messages(odd_folder, rough_ride):
    assert_same_rows(rough_ride(totals.monitor_quality), expected_monitor(odd_folder))


def test_alerts_account_for_late_messages(spark, odd_folder, tmp_path, rough_ride):
    enricher = build_enricher(Datasets(spark, odd_folder))
    rough_ride(
        lambda messages, location, runner: alerts.watch_negative_feedback(
            messages, enricher, location, runner
        )
    )
    assert expected_alerts(odd_folder)
    assert_same_rows(
        alerts.alert_table(spark, f"{tmp_path}/table").read(),
        expected_alerts(odd_folder),
    )


def test_product_totals_apply_each_batch_exactly_once(
    spark, odd_folder, tmp_path, rough_ride
):
    datasets = Datasets(spark, odd_folder)
    inputs = (
        datasets["feedback_curated"],
        datasets["campaign_product_mapping"],
        build_enricher(datasets),
    )
    rough_ride(
        lambda messages, location, runner: totals.track_product_sentiment(
            messages, *inputs, location, runner
        )
    )
    stored_df = totals.product_sentiment_table(spark, f"{tmp_path}/table").read()
    assert_same_rows(
        stored_df.drop("scored_count", "score_sum"),
        expected_product_sentiment(odd_folder),
    )


def test_late_messages_are_merged_into_sessions(
    spark, odd_folder, tmp_path, rough_ride
):
    sessions = UserSessions(spark, f"{tmp_path}/table")
    sessions.table.list_as("sessions")
    rough_ride(lambda messages, location, runner: sessions.follow(messages, runner))
    assert_same_rows(spark.table("sessions"), expected_sessions(odd_folder))
