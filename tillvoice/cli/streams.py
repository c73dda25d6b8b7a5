"""CLI commands for streaming jobs. Each processes the available data, or runs indefinitely if given an interval."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tillvoice.cli.arguments import ENRICHER_ARGS, build_enricher
from tillvoice.sources.database import Database
from tillvoice.sources.merging import RunningTable
from tillvoice.sources.objects import ARCHIVE_BUCKET, stream_objects
from tillvoice.sources.sales_files import stream_sales_files
from tillvoice.sources.tables import Table
from tillvoice.sources.topics import open_topic
from tillvoice.sources.warehouse import feedback_table, mapping_table
from tillvoice.streaming import alerts, database, feedback, reconciliation, totals
from tillvoice.streaming.runner import StreamRunner
from tillvoice.streaming.sessions import UserSessions


def land_feedback(spark: SparkSession, args: Namespace) -> None:
    """Append the topic's messages to the feedback table without scoring them."""
    secondary_sink = (
        feedback.json_copy(spark, args.copy_to).append_and_fold
        if args.copy_to
        else feedback.print_batch
    )
    feedback.land_feedback(
        _read_topic_stream(spark, args),
        args.feedback,
        _build_stream_run(args),
        secondary_sink,
    )


def enrich_feedback(spark: SparkSession, args: Namespace) -> None:
    """Enrich the topic's messages with language, translation and sentiment, and append them to the feedback table."""
    enricher = build_enricher(spark, args)
    feedback.enrich_feedback(
        _read_topic_stream(spark, args),
        enricher,
        args.feedback,
        args.quarantine,
        _build_stream_run(args),
    )


def land_in_database(spark: SparkSession, args: Namespace) -> None:
    """Append the topic's messages to the feedback table of a SQL database without scoring them."""
    database.land_in_database(
        _read_topic_stream(spark, args),
        Database(spark, args.url),
        _build_stream_run(args),
    )


def enrich_into_database(spark: SparkSession, args: Namespace) -> None:
    """Enrich the topic's messages and append them to the feedback table of a SQL database."""
    enricher = build_enricher(spark, args)
    database.enrich_into_database(
        _read_topic_stream(spark, args),
        enricher,
        Database(spark, args.url),
        _build_stream_run(args),
    )


def deduplicate_events(spark: SparkSession, args: Namespace) -> None:
    """Maintain a deduplicated table of the topic's events."""
    _register_table(feedback.event_table(spark, args.target), args)
    feedback.deduplicate_events(
        _read_topic_stream(spark, args), args.target, _build_stream_run(args)
    )


def count_hourly(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly message and author counts per campaign."""
    _register_table(totals.hourly_counts_table(spark, args.target), args)
    totals.count_campaigns_hourly(
        _read_topic_stream(spark, args), args.target, _build_stream_run(args)
    )


def monitor_quality(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly data quality rule counts for feedback."""
    totals.monitor_quality(
        _read_topic_stream(spark, args), args.target, _build_stream_run(args)
    )


def track_sessions(spark: SparkSession, args: Namespace) -> None:
    """Sessionize the topic's messages by author."""
    sessions = UserSessions(spark, args.target)
    _register_table(sessions.table, args)
    sessions.follow(_read_topic_stream(spark, args), _build_stream_run(args))


def track_sales_totals(spark: SparkSession, args: Namespace) -> None:
    """Maintain daily sales totals per country as sales files arrive."""
    totals.track_sales_totals(
        stream_sales_files(spark, args.source), args.target, _build_stream_run(args)
    )


def track_product_sentiment(spark: SparkSession, args: Namespace) -> None:
    """Maintain per-product sentiment from the topic, bootstrapped from the feedback table on the first run."""
    stored_feedback = feedback_table(spark, args.feedback).existing().read()
    mapping = mapping_table(spark, args.mapping).existing().read()
    enricher = build_enricher(spark, args)
    _register_table(totals.product_sentiment_table(spark, args.target).table, args)
    totals.track_product_sentiment(
        _read_topic_stream(spark, args),
        stored_feedback,
        mapping,
        enricher,
        args.target,
        _build_stream_run(args),
    )


def watch_negative_feedback(spark: SparkSession, args: Namespace) -> None:
    """Maintain alerts for campaigns whose recent feedback is mostly negative."""
    _register_table(alerts.alert_table(spark, args.target), args)
    alerts.watch_negative_feedback(
        _read_topic_stream(spark, args),
        build_enricher(spark, args),
        args.target,
        _build_stream_run(args),
    )


def reconcile_publishing(spark: SparkSession, args: Namespace) -> None:
    """Track each event's publishing status by reconciling the archive with the topic."""
    files = stream_objects(spark, args.archive, ARCHIVE_BUCKET, args.by_line)
    statuses = reconciliation.status_table(spark, args.target)
    _register_table(statuses, args)
    reconciliation.reconcile_publishing(
        files, _read_topic_stream(spark, args), statuses, _build_stream_run(args)
    )


_TOPIC_ARGS = "topic target checkpoint --start --interval"
COMMANDS = {
    land_feedback: "topic feedback checkpoint --copy-to --start --interval",
    enrich_feedback: f"topic feedback quarantine checkpoint {ENRICHER_ARGS} --start --interval",
    land_in_database: "topic url checkpoint --start --interval",
    enrich_into_database: f"topic url checkpoint {ENRICHER_ARGS} --start --interval",
    deduplicate_events: f"{_TOPIC_ARGS} --list-as",
    count_hourly: f"{_TOPIC_ARGS} --list-as",
    monitor_quality: _TOPIC_ARGS,
    track_sessions: f"{_TOPIC_ARGS} --list-as",
    track_sales_totals: "source target checkpoint --interval",
    track_product_sentiment: f"{_TOPIC_ARGS} feedback mapping {ENRICHER_ARGS} --list-as",
    watch_negative_feedback: f"{_TOPIC_ARGS} {ENRICHER_ARGS} --list-as",
    reconcile_publishing: f"archive {_TOPIC_ARGS} --by-line --list-as",
}


def _register_table(table: Table | RunningTable, args: Namespace) -> None:
    if args.list_as:
        table.list_as(args.list_as)


def _read_topic_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return open_topic(spark, args.topic).stream(args.start)


def _build_stream_run(args: Namespace) -> StreamRunner:
    return StreamRunner(args.checkpoint, args.interval)
