"""Plans that run each streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tillvoice.operators.enrichment import DERIVED_COLUMNS
from tillvoice.plans.enrichment import build_enricher
from tillvoice.schemas import FEEDBACK_CONTENT
from tillvoice.sources.datasets import Datasets
from tillvoice.sources.objects import ARCHIVE_BUCKET, stream_objects
from tillvoice.sources.sales_files import stream_sales_files
from tillvoice.sources.scratch import new_scratch_location
from tillvoice.sources.topics import FolderTopic
from tillvoice.sources.warehouse import streamed_feedback_table
from tillvoice.streaming import alerts, feedback, reconciliation, totals
from tillvoice.streaming.runner import StreamRunner
from tillvoice.streaming.sessions import UserSessions


def feedback_landing_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Append every message, unscored, to the feedback table and write a copy to a secondary JSON sink."""
    location = new_scratch_location(spark, "landed")
    json_sink = feedback.json_copy(spark, new_scratch_location(spark, "landed-copy"))
    feedback.land_feedback(
        _read_message_stream(spark, folder),
        location,
        _create_stream_run(spark),
        json_sink.append_and_fold,
    )
    return (
        streamed_feedback_table(spark, location)
        .read()
        .select("message_id", *FEEDBACK_CONTENT.names)
    )


def feedback_enrichment_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the language of each valid message, translate, score and label it, and store the enriched rows."""
    location = new_scratch_location(spark, "enriched")
    quarantine_location = new_scratch_location(spark, "quarantine")
    enricher = build_enricher(Datasets(spark, folder))
    feedback.enrich_feedback(
        _read_message_stream(spark, folder),
        enricher,
        location,
        quarantine_location,
        _create_stream_run(spark),
    )
    enriched_df = streamed_feedback_table(spark, location).read()
    return enriched_df.select("message_id", *FEEDBACK_CONTENT.names, *DERIVED_COLUMNS)


def message_quarantine_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine messages that cannot be enriched, recording the rejection reason for each."""
    location = new_scratch_location(spark, "quarantine")
    feedback.quarantine_messages(
        _read_message_stream(spark, folder), location, _create_stream_run(spark)
    )
    return (
        feedback.json_sink_table(spark, location)
        .read()
        .select("message_id", "reason", "excerpt")
    )


def stream_event_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate events so that each is stored once, even if a producer resends it."""
    location = new_scratch_location(spark, "events")
    feedback.deduplicate_events(
        _read_message_stream(spark, folder), location, _create_stream_run(spark)
    )
    return feedback.event_table(spark, location).read()


def stream_campaign_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages and authors per campaign and hour."""
    location = new_scratch_location(spark, "hourly")
    totals.count_campaigns_hourly(
        _read_message_stream(spark, folder), location, _create_stream_run(spark)
    )
    return totals.hourly_counts_table(spark, location).read()


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the feedback quality rules to incoming messages in hourly windows."""
    return totals.monitor_quality(
        _read_message_stream(spark, folder),
        new_scratch_location(spark, "monitor"),
        _create_stream_run(spark),
    )


def stream_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate incoming sales files into daily totals per country."""
    sales_stream_df = stream_sales_files(
        spark, Datasets(spark, folder).location("sales_raw")
    )
    return totals.track_sales_totals(
        sales_stream_df,
        new_scratch_location(spark, "sales-totals"),
        _create_stream_run(spark),
    )


def stream_product_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-product sentiment from stored feedback and merge in newly enriched messages."""
    datasets = Datasets(spark, folder)
    location = new_scratch_location(spark, "product-sentiment")
    stored_df = datasets["feedback_curated"]
    mapping_df = datasets["campaign_product_mapping"]
    enricher = build_enricher(datasets)
    totals.track_product_sentiment(
        _read_message_stream(spark, folder),
        stored_df,
        mapping_df,
        enricher,
        location,
        _create_stream_run(spark),
    )
    return (
        totals.product_sentiment_table(spark, location)
        .read()
        .drop("scored_count", "score_sum")
    )


def stream_negative_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag 24-hour windows in which most of a campaign's feedback is negative."""
    location = new_scratch_location(spark, "alerts")
    enricher = build_enricher(Datasets(spark, folder))
    alerts.watch_negative_feedback(
        _read_message_stream(spark, folder),
        enricher,
        location,
        _create_stream_run(spark),
    )
    return alerts.alert_table(spark, location).read()


def stream_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each author's messages to detect follow-ups and message floods."""
    sessions = UserSessions(spark, new_scratch_location(spark, "sessions"))
    sessions.follow(_read_message_stream(spark, folder), _create_stream_run(spark))
    return sessions.read()


def stream_publish_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the archive against the topic to detect events that were lost or published late."""
    archive_stream_df = stream_objects(
        spark, Datasets(spark, folder).location("raw_objects"), ARCHIVE_BUCKET
    )
    status_table = reconciliation.status_table(
        spark, new_scratch_location(spark, "statuses")
    )
    reconciliation.reconcile_publishing(
        archive_stream_df,
        _read_message_stream(spark, folder),
        status_table,
        _create_stream_run(spark),
    )
    return status_table.read()


def _read_message_stream(spark: SparkSession, folder: str) -> DataFrame:
    return FolderTopic(
        spark, Datasets(spark, folder).location("feedback_topic")
    ).stream()


def _create_stream_run(spark: SparkSession) -> StreamRunner:
    return StreamRunner(new_scratch_location(spark, "progress"))
