"""Queries for feedback ingestion and archive maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvoice.jobs import archive
from tillvoice.jobs.feedback_flow import run_feedback_flow
from tillvoice.jobs.intake import Intake, backfill_feedback, ingest_feedback
from tillvoice.operators.requests import validate_requests
from tillvoice.plans.enrichment import build_enricher
from tillvoice.sources.datasets import Datasets
from tillvoice.sources.objects import ARCHIVE_BUCKET, read_objects
from tillvoice.sources.scratch import new_scratch_location
from tillvoice.sources.tables import new_batch_name
from tillvoice.sources.topics import FolderTopic


def feedback_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Validate feedback requests, add ingestion metadata, archive and publish them, and return the receipts."""
    return ingest_feedback(
        spark,
        Datasets(spark, folder).location("feedback_requests"),
        _create_intake(spark),
    )


def intake_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the field-level validation errors of every rejected request."""
    return validate_requests(Datasets(spark, folder)["feedback_requests"]).select(
        "request_id", F.inline("faults")
    )


def feedback_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill historical feedback files through intake and count the successes and failures per file."""
    return backfill_feedback(
        spark, Datasets(spark, folder).location("raw_objects"), _create_intake(spark)
    )


def feedback_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Run feedback requests through intake, the topic and enrichment, and account for every request."""
    data = Datasets(spark, folder)
    return run_feedback_flow(
        data["feedback_requests"],
        _create_intake(spark),
        build_enricher(data),
        data["campaign_product_mapping"],
        new_scratch_location(spark, "flow"),
        new_batch_name(),
    )


def archive_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the archive's per-event files into a dataset partitioned by feedback date."""
    files = read_objects(
        spark, Datasets(spark, folder).location("raw_objects"), ARCHIVE_BUCKET
    )
    root = new_scratch_location(spark, "compaction")
    return archive.compact_archive(files, f"{root}/archive", f"{root}/unreadable")


def archive_republish(spark: SparkSession, folder: str) -> DataFrame:
    """Republish archived events that are missing from the topic."""
    data = Datasets(spark, folder)
    files = read_objects(spark, data.location("raw_objects"), ARCHIVE_BUCKET)
    topic = FolderTopic(spark, new_scratch_location(spark, "topic"))
    return archive.republish_missing(files, data["feedback_topic"], topic)


def _create_intake(spark: SparkSession) -> Intake:
    root = new_scratch_location(spark, "intake")
    return Intake(
        spark, f"{root}/journal", f"{root}/archive", FolderTopic(spark, f"{root}/topic")
    )
