"""Parse topic messages and archive files. These steps are stateless, so they work in batch and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.casts import to_lenient_date
from tillvoice.functions.text import (
    clean_text,
    decode_utf8_ignore,
    decode_utf8_replace,
    too_long,
)
from tillvoice.operators.json_records import parse_json_lenient, parse_json_strict
from tillvoice.operators.shaping import first_per_key, with_pushdown_barrier
from tillvoice.schemas import EVENT_FIELDS, REQUEST_FIELDS

FIELDS_WITH_ID = (*REQUEST_FIELDS, "feedback_id")
EXCERPT_LENGTH = 200


def parse_messages(
    messages: DataFrame, fields: Sequence[str] = REQUEST_FIELDS
) -> DataFrame:
    """Replace ``value`` with its fields and cast ``feedback_date`` to a date. Malformed rows are kept with nulls."""
    decoded = messages.withColumn("value", decode_utf8_replace(F.col("value")))
    parsed = parse_json_lenient(decoded, "value", fields).drop("value")
    if "feedback_date" not in fields:
        return parsed
    return parsed.withColumn("feedback_date", to_lenient_date(F.col("feedback_date")))


def with_message_text(messages: DataFrame) -> DataFrame:
    """Replace ``value`` with trimmed ``text``, dropping invalid UTF-8 bytes. Null becomes an empty string."""
    return messages.withColumn(
        "text", clean_text(decode_utf8_ignore(F.col("value")))
    ).drop("value")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse and validate messages for enrichment. Invalid ones get a ``reason`` and an ``excerpt`` of their text."""
    parsed = parse_json_strict(with_message_text(messages), "text", FIELDS_WITH_ID)
    with_date = parsed.withColumn("day", to_lenient_date(F.col("feedback_date")))
    reason = (
        F.when(F.col("text") == "", "blank")
        .when(F.col("json_fault").isNotNull(), F.col("json_fault"))
        .when(~F.col("is_string.comment"), "bad_comment")
        .when(F.col("feedback_date").isNotNull() & F.col("day").isNull(), "bad_date")
        .when(too_long("username", "campaign_id"), "too_long")
    )
    excerpt = F.when(
        F.col("reason").isNotNull(), F.substring("text", 1, EXCERPT_LENGTH)
    )
    return (
        with_pushdown_barrier(with_date, {"reason": reason})
        .withColumns({"feedback_date": F.col("day"), "excerpt": excerpt})
        .drop("text", "day", "json_fault", "is_string")
    )


def get_valid_messages(validated: DataFrame) -> DataFrame:
    """Return the rows that passed ``validate_messages``, for enrichment."""
    return validated.filter(F.col("reason").isNull()).drop("reason", "excerpt")


def get_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the rows that failed ``validate_messages``, for quarantine."""
    return validated.filter(F.col("reason").isNotNull())


def parse_archive(files: DataFrame) -> DataFrame:
    """Replace each file's ``body`` with its event fields. ``readable`` flags objects where all six are strings."""
    parsed = parse_json_strict(files, "body", EVENT_FIELDS)
    all_strings = F.least(
        *(F.col("is_string")[name].eqNullSafe(True) for name in EVENT_FIELDS)
    )
    is_readable = F.col("json_fault").isNull() & all_strings
    return parsed.withColumn("readable", is_readable).drop(
        "body", "json_fault", "is_string"
    )


def deduplicate_archived_events(parsed: DataFrame) -> DataFrame:
    """Deduplicate readable ``parse_archive`` rows by ``feedback_id``, keeping the earliest and counting ``copies``."""
    valid_events = parsed.filter("readable").select(
        "stored_at", "object_path", *EVENT_FIELDS
    )
    deduped = first_per_key(
        valid_events,
        ["feedback_id"],
        ["stored_at", "object_path"],
        F.count("*").alias("copies"),
    )
    return deduped.select("feedback_id", "ingested_at", *REQUEST_FIELDS, "copies")
