"""Individual job steps, run over full datasets to inspect the effect of a single rule on real data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvoice.functions import casts, language, text, times
from tillvoice.operators import audits, expectations, messages, requests, sales_typing
from tillvoice.operators.duplicates import key_violations
from tillvoice.operators.expectations import STANDARD_SUITES, Suite
from tillvoice.operators.json_records import parse_json_lenient
from tillvoice.operators.mapping import submission_fault
from tillvoice.operators.sentiment import relabel
from tillvoice.operators.shaping import union_all
from tillvoice.plans.quality import PRIMARY_KEYS, daily_quality_checks
from tillvoice.schemas import (
    EVENT_FIELDS,
    FEEDBACK_CONTENT,
    REQUEST_FIELDS,
    SALE_COLUMNS,
)
from tillvoice.sources.database import get_configured_database
from tillvoice.sources.datasets import Datasets
from tillvoice.sources.objects import BACKFILL_BUCKET, read_objects
from tillvoice.sources.scratch import materialize, new_scratch_location
from tillvoice.sources.tables import Table, new_batch_name
from tillvoice.sources.topics import FolderTopic
from tillvoice.sources.warehouse import archive_table
from tillvoice.streaming.runner import StreamRunner


def parse_sale_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw and parsed date of each sales line."""
    parsed_date = casts.to_strict_date(F.col("sale_date")).alias("parsed")
    return Datasets(spark, folder)["sales_raw"].select(
        "line_id", "sale_date", parsed_date
    )


def cast_money(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each sales line's unit price and total amount as the sales load does."""
    amount_cols = [
        casts.to_money(F.col(name)).alias(name)
        for name in ("unit_price", "total_amount")
    ]
    return Datasets(spark, folder)["sales_raw"].select("line_id", *amount_cols)


def positive_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Keep sales lines with a positive quantity. This is the only filter in the sales load."""
    validated_df = sales_typing.validate_lines(Datasets(spark, folder)["sales_raw"])
    return validated_df.filter(F.col("outcome") != sales_typing.FILTERED).select(
        "line_id", *SALE_COLUMNS
    )


def column_limit_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Find sales lines, messages and mapping submissions that do not fit the curated tables' column types."""
    datasets = Datasets(spark, folder)
    lines_df = sales_typing.validate_lines(datasets["sales_raw"])
    messages_df = _load_validated_messages(spark, folder)
    violations = {
        "sales_raw": sales_typing.get_dropped_lines(lines_df)
        .filter("outcome = 'refused'")
        .select("line_id", "reason"),
        "feedback_topic": messages_df.filter(
            "reason in ('bad_date', 'too_long')"
        ).select("message_id", "reason"),
        "mapping_submissions": datasets["mapping_submissions"].select(
            "submission_id", submission_fault()
        ),
    }
    tagged_dfs = (
        df.toDF("row_id", "reason").select(F.lit(name).alias("dataset"), "*")
        for name, df in violations.items()
    )
    return union_all(tagged_dfs).dropna(subset="reason")


def primary_key_clashes(spark: SparkSession, folder: str) -> DataFrame:
    """Find campaign IDs that would be null or duplicated if all submissions were added to the mapping."""
    datasets = Datasets(spark, folder)
    return key_violations(
        union_all(
            [datasets["campaign_product_mapping"], datasets["mapping_submissions"]]
        ),
        "campaign_id",
    )


def sales_to_database(spark: SparkSession, folder: str) -> DataFrame:
    """Append the typed sales lines to a new table in the configured database and query its row count."""
    database = get_configured_database(spark)
    table_name = f"sales_{new_batch_name()}"
    database.append(
        sales_typing.clean_sales(Datasets(spark, folder)["sales_raw"]).select(
            *SALE_COLUMNS
        ),
        table_name,
    )
    return database.query(
        f"SELECT CAST(COUNT(*) AS BIGINT) AS counted FROM {table_name}"
    ).toDF("row_count")


def feedback_from_database(spark: SparkSession, folder: str) -> DataFrame:
    """Append the feedback to a new table in the configured database and read it as the view ``feedback_query``."""
    database = get_configured_database(spark)
    table_name = f"feedback_{new_batch_name()}"
    database.append(Datasets(spark, folder)["feedback_curated"], table_name)
    return database.register_query(
        "feedback_query", f"SELECT * FROM {table_name}", split_by="id"
    )


def backfill_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Extract one request from each element of the backfill files."""
    files_df = read_objects(
        spark, Datasets(spark, folder).location("raw_objects"), BACKFILL_BUCKET
    )
    return requests.extract_requests_from_files(files_df).dropna(subset="body")


def validate_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's acceptance status and validation error count."""
    validated_df = requests.validate_requests(
        Datasets(spark, folder)["feedback_requests"]
    )
    return validated_df.select(
        "request_id", "accepted", F.size("faults").alias("fault_count")
    )


def stamp_event(spark: SparkSession, folder: str) -> DataFrame:
    """Convert accepted requests to events with a stable ID and an arrival timestamp."""
    accepted_df = requests.validate_requests(
        Datasets(spark, folder)["feedback_requests"]
    ).filter("accepted")
    return materialize(
        requests.add_event_metadata(accepted_df).select("request_id", *EVENT_FIELDS)
    )


def serialize_event(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each accepted request as a JSON event."""
    return stamp_event(spark, folder).select(
        "request_id", requests.event_to_json().alias("message")
    )


def archive_events(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the accepted requests and read the events back with their ``dt`` partition."""
    archive = archive_table(spark, new_scratch_location(spark, "archive"))
    batch_name = new_batch_name()
    archive.append(stamp_event(spark, folder), batch_name)
    return archive.read_batch(batch_name)


def publish_events(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the accepted requests and read the topic back as text."""
    topic = FolderTopic(spark, new_scratch_location(spark, "topic"))
    topic.publish(
        serialize_event(spark, folder).withColumnRenamed("message", "value"),
        new_batch_name(),
    )
    return messages.with_message_text(topic.read())


def topic_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic from its earliest message and record each message's position and size."""
    stream_df = FolderTopic(
        spark, Datasets(spark, folder).location("feedback_topic")
    ).stream()
    metadata_df = stream_df.withColumn("bytes", F.octet_length("value")).drop("value")
    table = Table(spark, new_scratch_location(spark, "positions"), metadata_df.schema)
    StreamRunner(new_scratch_location(spark, "progress")).for_each_batch(
        metadata_df, table.append_and_fold
    )
    return table.read()


def decode_message(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each message as UTF-8, with invalid bytes replaced (as in landing) and dropped (as in enrichment)."""
    value = F.col("value")
    decoded_cols = [
        text.decode_utf8_replace(value).alias("replaced"),
        text.decode_utf8_ignore(value).alias("dropped"),
    ]
    return Datasets(spark, folder)["feedback_topic"].select("message_id", *decoded_cols)


def parse_feedback_json(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the four request fields of each JSON message as strings."""
    parsed_df = parse_json_lenient(
        decode_message(spark, folder), "replaced", REQUEST_FIELDS
    )
    return parsed_df.select("message_id", *REQUEST_FIELDS)


def parse_feedback_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw and parsed date of each message."""
    parsed_date = casts.to_lenient_date(F.col("feedback_date")).alias("parsed")
    return parse_feedback_json(spark, folder).select(
        "message_id", "feedback_date", parsed_date
    )


def project_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each message into the typed row that the landing job stores."""
    return messages.parse_messages(Datasets(spark, folder)["feedback_topic"]).select(
        "message_id", *FEEDBACK_CONTENT.names
    )


def drop_blank_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Drop empty and whitespace-only messages."""
    decoded_df = messages.with_message_text(Datasets(spark, folder)["feedback_topic"])
    return decoded_df.filter(F.col("text") != "").select("message_id", "text")


def drop_malformed_json(spark: SparkSession, folder: str) -> DataFrame:
    """Keep messages that are JSON objects whose comment, if present, is a string."""
    is_well_formed = F.col("reason").isNull() | F.col("reason").isin(
        "bad_date", "too_long"
    )
    return (
        _load_validated_messages(spark, folder)
        .filter(is_well_formed)
        .select("message_id", *FEEDBACK_CONTENT.names)
    )


def format_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Format each request's arrival time in the UTC formats used for events and validation runs."""
    formats = {"event_time": times.EVENT_TIME_FORMAT, "run_time": times.RUN_TIME_FORMAT}
    formatted_cols = [
        times.format_utc(F.col("received_at"), pattern).alias(name)
        for name, pattern in formats.items()
    ]
    return Datasets(spark, folder)["feedback_requests"].select(
        "request_id", *formatted_cols
    )


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the enrichment job's text cleaning to each stored comment."""
    return Datasets(spark, folder)["feedback_curated"].select(
        "id", text.clean_text("comment").alias("text")
    )


def normalize_language(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct hand-entered language tag with its sample count and normalized code."""
    tag_counts_df = (
        Datasets(spark, folder)["language_samples"]
        .groupBy("lang")
        .agg(F.count("*").alias("samples"))
    )
    return tag_counts_df.withColumn("code", language.normalize_language(F.col("lang")))


def translation_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Return the enrichment outcome for each individual response in the translation log."""
    outcome = language.translation_outcome(
        text.clean_text("source_text"), F.col("lang"), F.col("translated")
    )
    return (
        Datasets(spark, folder)["translation_calls"]
        .withColumn("outcome", outcome)
        .select("call_id", "outcome.*")
    )


def sentiment_label(spark: SparkSession, folder: str) -> DataFrame:
    """Relabel stored scores using the default thresholds and flag mismatches with the stored labels."""
    return relabel(Datasets(spark, folder)["feedback_curated"])


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each curated table."""
    datasets = Datasets(spark, folder)
    count_dfs = (
        datasets[name].agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in PRIMARY_KEYS
    )
    return union_all(count_dfs)


def table_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row counts of the sales and feedback tables as a single row."""
    return daily_quality_checks(spark, folder).select("sales_count", "feedback_count")


def null_sale_date(spark: SparkSession, folder: str) -> DataFrame:
    """Count sales with a null date."""
    return audits.sales_health(Datasets(spark, folder)["sales_curated"]).select(
        "null_sale_date"
    )


def bad_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Count sales with a quantity of 0 or less."""
    return audits.sales_health(Datasets(spark, folder)["sales_curated"]).select(
        "bad_quantity"
    )


def null_feedback_date(spark: SparkSession, folder: str) -> DataFrame:
    """Count feedback rows with a null date."""
    return _feedback_counts(spark, folder).select("null_feedback_date")


def null_comment(spark: SparkSession, folder: str) -> DataFrame:
    """Count feedback rows with a null or empty comment."""
    return _feedback_counts(spark, folder).select("null_comment")


def expect_column(spark: SparkSession, folder: str) -> DataFrame:
    """Run the standard column existence checks."""
    return _run_standard_checks(spark, folder, "exists")


def expect_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Run the standard not-null checks."""
    return _run_standard_checks(spark, folder, "not_null")


def expect_between(spark: SparkSession, folder: str) -> DataFrame:
    """Run the standard range checks."""
    return _run_standard_checks(spark, folder, "between")


def expect_in_set(spark: SparkSession, folder: str) -> DataFrame:
    """Run the standard allowed-values check on the sentiment labels."""
    return _run_standard_checks(spark, folder, "in_set")


def validate_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Run the sales suite without persisting the results."""
    return expectations.validate(
        Datasets(spark, folder)["sales_curated"], expectations.SALES_SUITE
    )


def validate_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run both standard suites without persisting the results."""
    datasets = Datasets(spark, folder)
    return union_all(
        expectations.validate(datasets[name], suite)
        for name, suite in STANDARD_SUITES.items()
    )


def _load_validated_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.validate_messages(Datasets(spark, folder)["feedback_topic"])


def _feedback_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Datasets(spark, folder)["feedback_curated"].agg(
        *audits.named(audits.feedback_counts())
    )


def _run_standard_checks(spark: SparkSession, folder: str, rule: str) -> DataFrame:
    datasets = Datasets(spark, folder)
    return union_all(
        expectations.validate(datasets[name], Suite(suite.name, checks)).drop(
            "suite_success", "batch_id"
        )
        for name, suite in STANDARD_SUITES.items()
        if (checks := [check for check in suite.checks if check.rule == rule])
    )
