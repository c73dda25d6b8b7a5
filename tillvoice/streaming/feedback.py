"""Streaming ingestion of the feedback topic in raw, enriched or deduplicated form.

Landing and enrichment are alternatives. Running both against the same table stores every message twice.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvoice.operators.enrichment import Enricher
from tillvoice.operators.messages import (
    FIELDS_WITH_ID,
    get_valid_messages,
    parse_messages,
    get_rejected_messages,
    validate_messages,
)
from tillvoice.schemas import (
    LONG,
    MESSAGE_POSITION,
    FEEDBACK_CONTENT,
    STRING,
    build_schema,
)
from tillvoice.sources.merging import RunningTable
from tillvoice.sources.scratch import cached
from tillvoice.sources.tables import Table
from tillvoice.sources.warehouse import MESSAGE_ORIGIN, streamed_feedback_table
from tillvoice.streaming.runner import StreamRunner

REJECTED_MESSAGES = build_schema(MESSAGE_ORIGIN, reason=STRING, excerpt=STRING)
UNIQUE_EVENTS = build_schema(
    build_schema(message_id=LONG, feedback_id=STRING), FEEDBACK_CONTENT, deliveries=LONG
)
# Each message without a feedback_id is treated as a distinct event.
FIRST_DELIVERIES_SQL = """
    SELECT earliest.*, deliveries FROM (
        SELECT min(struct(message_id, feedback_id, username, feedback_date, campaign_id, comment)) AS earliest,
               sum(deliveries) AS deliveries
        FROM {rows} GROUP BY feedback_id, CASE WHEN feedback_id IS NULL THEN message_id END
    )
"""


def json_sink_table(spark: SparkSession, location: str) -> Table:
    """Return the quarantine table of messages skipped by enrichment, with their rejection reasons."""
    return Table(spark, location, REJECTED_MESSAGES)


def event_table(spark: SparkSession, location: str) -> RunningTable:
    """Return the deduplicated event table: each event's message with the lowest ID, plus a ``deliveries`` count."""
    return RunningTable(Table(spark, location, UNIQUE_EVENTS), FIRST_DELIVERIES_SQL)


def json_copy(spark: SparkSession, location: str) -> Table:
    """Return a secondary landing sink that stores every parsed message in full as JSON Lines."""
    return Table(
        spark,
        location,
        build_schema(MESSAGE_POSITION, FEEDBACK_CONTENT),
        file_format="json",
    )


def print_batch(rows: DataFrame, batch: str) -> None:
    """Print the first rows of a batch to the console without truncating values."""
    print(f"Batch {batch}")
    rows.show(truncate=False)


def land_feedback(
    messages: DataFrame,
    location: str,
    run: StreamRunner,
    second_sink: Callable[[DataFrame, str], None] = print_batch,
) -> None:
    """Append all parsed, unscored messages to the feedback table and pass each non-empty batch to a second sink."""
    table = streamed_feedback_table(messages.sparkSession, location)

    def write_batch(rows: DataFrame, batch: str) -> None:
        with cached(rows):
            if not rows.isEmpty():
                table.append_and_fold(rows, batch)
                second_sink(rows, batch)

    run.for_each_batch(parse_messages(messages), write_batch)


def enrich_feedback(
    messages: DataFrame,
    enricher: Enricher,
    location: str,
    quarantine_path: str,
    run: StreamRunner,
) -> None:
    """Enrich valid messages and append them to the feedback table. Quarantine invalid messages."""
    table = streamed_feedback_table(messages.sparkSession, location)
    quarantine_table = json_sink_table(messages.sparkSession, quarantine_path)
    enricher = enricher.for_reuse()

    def write_batch(validated_df: DataFrame, batch: str) -> None:
        with cached(validated_df), enricher.enriching(
            get_valid_messages(validated_df)
        ) as enriched_df:
            quarantine_table.append_and_fold(get_rejected_messages(validated_df), batch)
            table.append_and_fold(enriched_df, batch)

    run.for_each_batch(validate_messages(messages), write_batch)


def quarantine_messages(
    messages: DataFrame, quarantine_path: str, run: StreamRunner
) -> None:
    """Quarantine invalid messages, for deployments that land feedback without enriching it."""
    quarantine_table = json_sink_table(messages.sparkSession, quarantine_path)
    run.for_each_batch(
        get_rejected_messages(validate_messages(messages)),
        quarantine_table.append_and_fold,
    )


def deduplicate_events(messages: DataFrame, location: str, run: StreamRunner) -> None:
    """Deduplicate the message stream into ``event_table``.

    Duplicates can arrive arbitrarily late, which rules out a watermark. State is therefore kept in the table rather
    than the executors' state store, and a batch does not need to read earlier batches.
    """
    deliveries = parse_messages(messages, FIELDS_WITH_ID).withColumn(
        "deliveries", F.lit(1)
    )
    run.for_each_batch(
        deliveries.select(*UNIQUE_EVENTS.names),
        event_table(messages.sparkSession, location).merge,
    )
