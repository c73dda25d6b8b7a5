"""Reconciliation of the archive against the topic to detect events that were lost or published late."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvoice.functions.times import to_microseconds
from tillvoice.operators.messages import parse_archive, parse_messages
from tillvoice.operators.shaping import union_all
from tillvoice.schemas import LONG, STRING, TIMESTAMP, build_schema
from tillvoice.sources.merging import RunningTable
from tillvoice.sources.tables import Table
from tillvoice.streaming.runner import StreamRunner

EVENT_OBSERVATIONS = build_schema(
    feedback_id=STRING, archived_at=TIMESTAMP, published_at=TIMESTAMP, deliveries=LONG
)
FIRST_SEEN_SQL = """
    SELECT feedback_id, min(archived_at) AS archived_at, min(published_at) AS published_at,
           zeroifnull(sum(deliveries)) AS deliveries
    FROM {rows} GROUP BY feedback_id
"""
STATUSES_SQL = """
    SELECT *, CASE WHEN published_at IS NULL THEN 'unpublished'
                   WHEN archived_at IS NULL THEN 'unarchived'
                   WHEN unix_micros(published_at) - unix_micros(archived_at) > {deadline} THEN 'late'
                   ELSE 'ok' END AS status
    FROM {{rows}}
"""
# Matches the broker timeout used by intake.
PUBLISH_DEADLINE = timedelta(seconds=5)


def status_table(
    spark: SparkSession, location: str, deadline: timedelta = PUBLISH_DEADLINE
) -> RunningTable:
    """Return a table of each event's first archive and publish times and status (unpublished, unarchived, late, ok)."""
    status_sql = STATUSES_SQL.format(deadline=to_microseconds(deadline))
    return RunningTable(
        Table(spark, location, EVENT_OBSERVATIONS), FIRST_SEEN_SQL, status_sql
    )


def reconcile_publishing(
    files: DataFrame, messages: DataFrame, statuses: RunningTable, runner: StreamRunner
) -> None:
    """Keep a ``status_table`` up to date from the archive file stream and the message stream.

    The streams are unioned and merged by ID. A stream-stream join would require a time bound between the two sides
    and would fan out on duplicates.
    """
    archived_df = (
        parse_archive(files)
        .filter("readable")
        .select("feedback_id", F.col("stored_at").alias("archived_at"))
    )
    parsed_df = parse_messages(messages, ["feedback_id"]).filter(
        F.col("feedback_id").isNotNull()
    )
    published_df = parsed_df.select(
        "feedback_id", "published_at", F.lit(1).alias("deliveries")
    )
    runner.for_each_batch(union_all([archived_df, published_df]), statuses.merge)
