"""Maintenance jobs for a file-per-event archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.operators.messages import (
    deduplicate_archived_events,
    parse_archive,
    parse_messages,
)
from tillvoice.operators.requests import event_to_json
from tillvoice.schemas import LONG, STRING, TIMESTAMP, build_schema
from tillvoice.sources.scratch import cached, materialize
from tillvoice.sources.tables import Table, new_batch_name
from tillvoice.sources.topics import Topic
from tillvoice.sources.warehouse import archive_table

UNREADABLE_FILES_SCHEMA = build_schema(object_path=STRING, stored_at=TIMESTAMP)


def compact_archive(
    files: DataFrame, target_path: str, quarantine_path: str
) -> DataFrame:
    """Append missing events to the compacted table at ``target_path`` and return all of its events.

    Paths of unreadable files are recorded at ``quarantine_path``. The source files are not modified.
    """
    spark = files.sparkSession
    compacted_table = archive_table(spark, target_path, build_schema(copies=LONG))
    quarantine_table = Table(spark, quarantine_path, UNREADABLE_FILES_SCHEMA)
    batch_name = new_batch_name()
    with cached(parse_archive(files)) as parsed:
        events = deduplicate_archived_events(parsed)
        compacted_table.append(
            events.join(compacted_table.read(), "feedback_id", "left_anti"), batch_name
        )
        quarantine_table.append(
            parsed.filter("not readable").join(
                quarantine_table.read(), "object_path", "left_anti"
            ),
            batch_name,
        )
    return compacted_table.read().select(*events.columns)


def republish_missing(files: DataFrame, messages: DataFrame, topic: Topic) -> DataFrame:
    """Republish and return the archived events missing from ``messages``, preserving their IDs and timestamps."""
    published_ids = (
        parse_messages(messages, ["feedback_id"]).select("feedback_id").distinct()
    )
    missing_events = deduplicate_archived_events(parse_archive(files)).join(
        published_ids, "feedback_id", "left_anti"
    )
    events_to_publish = materialize(
        missing_events.select(
            "feedback_id",
            "campaign_id",
            "ingested_at",
            event_to_json().alias("message"),
        )
    )
    topic.publish(
        events_to_publish.select(F.col("message").alias("value")), new_batch_name()
    )
    return events_to_publish
