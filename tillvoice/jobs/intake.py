"""Feedback ingestion: validate requests, add event metadata, then archive and publish the events."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillvoice.functions.measures import count_sums
from tillvoice.operators.requests import (
    event_to_json,
    extract_requests_from_files,
    add_event_metadata,
    validate_requests,
)
from tillvoice.schemas import (
    BOOLEAN,
    EVENT_FIELDS,
    EVENTS,
    REQUESTS,
    STRING,
    build_schema,
    string_schema,
)
from tillvoice.sources.objects import BACKFILL_BUCKET, read_objects
from tillvoice.sources.scratch import materialize
from tillvoice.sources.tables import Table, new_batch_name
from tillvoice.sources.topics import Topic
from tillvoice.sources.warehouse import archive_partition_name, archive_table

log = logging.getLogger(__name__)

JOURNAL_SCHEMA = build_schema(
    REQUESTS,
    EVENTS,
    object_path=STRING,
    accepted=BOOLEAN,
    faults=ArrayType(string_schema("field", "reason")),
)


class Intake:
    """Ingests batches of requests into an archive and a topic.

    Every request is first written to a journal, either as an event with metadata or as a reject with its validation
    errors. The archive and topic are populated from the journal, so their randomly generated IDs stay consistent
    across task and job retries.
    """

    def __init__(self, spark: SparkSession, journal: str, archive: str, topic: Topic):
        self.journal = Table(spark, journal, JOURNAL_SCHEMA)
        self.archive = archive_table(spark, archive)
        self.topic = topic

    def submit(self, requests: DataFrame, batch_name: str) -> None:
        """Ingest rows of ``request_id``, ``received_at`` and ``body``. Resubmitting a batch resumes unfinished work."""
        is_accepted = F.col("accepted")
        entries = add_event_metadata(validate_requests(requests)).withColumns(
            {
                "body": F.when(~is_accepted, F.col("body")),
                **{name: F.when(is_accepted, F.col(name)) for name in EVENT_FIELDS},
            }
        )
        self.journal.append(entries, batch_name)
        events = self.journal.read_batch(batch_name).filter(is_accepted)
        self.archive.append(events, batch_name)
        self.topic.publish(events.select(event_to_json().alias("value")), batch_name)

    def receipts(self, batch_name: str) -> DataFrame:
        """Return each accepted request in a batch with its event, archive partition path (``stored``) and topic."""
        partition_path = F.concat(
            F.lit(f"{self.archive.batch_location(batch_name)}/"),
            archive_partition_name(),
        ).alias("stored")
        events = self.journal.read_batch(batch_name).filter("accepted")
        return events.select(
            "request_id",
            *EVENT_FIELDS,
            partition_path,
            F.lit(self.topic.name).alias("topic"),
        )

    def rejects(self) -> DataFrame:
        """Return all rejected requests with their bodies and validation errors."""
        return self.journal.read(~F.col("accepted")).select(
            *REQUESTS.names, "object_path", "faults"
        )


def ingest_feedback(
    spark: SparkSession, source: str, intake: Intake, batch_name: str | None = None
) -> DataFrame:
    """Ingest the Parquet requests at ``source`` and return their receipts."""
    batch_name = batch_name or new_batch_name()
    intake.submit(spark.read.schema(REQUESTS).parquet(source), batch_name)
    return intake.receipts(batch_name)


def backfill_feedback(
    spark: SparkSession, source: str, intake: Intake, batch_name: str | None = None
) -> DataFrame:
    """Ingest files that each contain a JSON array of historical requests. Fails if ``source`` does not exist.

    Returns one row per file, with a ``readable`` flag and counts of ``accepted`` and ``rejected`` requests.
    """
    batch_name = batch_name or new_batch_name()
    files = read_objects(spark, source, BACKFILL_BUCKET)
    # Rebalance before validation to avoid skew, since one file can contain most of the requests.
    requests = (
        extract_requests_from_files(files)
        .hint("rebalance")
        .withColumn("received_at", F.current_timestamp())
    )
    intake.submit(requests, batch_name)

    is_request = F.col("request_id").isNotNull()
    entries_by_file = intake.journal.read_batch(batch_name).groupBy("object_path")
    file_stats = entries_by_file.agg(
        F.bool_and(is_request).alias("readable"),
        F.count_if("accepted").alias("accepted"),
        F.count_if(is_request & ~F.col("accepted")).alias("rejected"),
    )
    empty_array_defaults = {"readable": True, "accepted": 0, "rejected": 0}
    report = materialize(
        files.select("object_path")
        .join(file_stats, "object_path", "left")
        .fillna(empty_array_defaults)
    )
    log.info(
        "backfill done: %d successes, %d failures",
        *report.agg(*count_sums("accepted", "rejected")).first(),
    )
    return report
