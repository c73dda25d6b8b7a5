"""Validate feedback requests and convert them to events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.functions import json_text
from tillvoice.functions.times import EVENT_TIME_FORMAT, format_utc
from tillvoice.operators.json_records import parse_json_strict
from tillvoice.operators.shaping import with_pushdown_barrier
from tillvoice.schemas import EVENT_FIELDS, REQUEST_FIELDS

# Minimum length of each field at ingestion, in code points. Values are not trimmed or parsed.
MIN_LENGTHS = {"username": 1, "feedback_date": 10, "campaign_id": 4, "comment": 1}


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse ``body`` into the request fields, and add ``faults`` (``field``, ``reason``) and an ``accepted`` flag."""
    parsed = parse_json_strict(requests, "body", REQUEST_FIELDS)
    field_errors = F.array(
        *(_validation_error(name, _field_error_reason(name)) for name in REQUEST_FIELDS)
    )
    errors = F.when(
        F.col("json_fault").isNull(),
        F.filter(field_errors, lambda error: error["reason"].isNotNull()),
    ).otherwise(F.array(_validation_error("body", F.col("json_fault"))))
    validated = with_pushdown_barrier(parsed, {"faults": errors}).drop(
        "json_fault", "is_string"
    )
    return validated.withColumn("accepted", F.size("faults") == 0)


def add_event_metadata(requests: DataFrame) -> DataFrame:
    """Generate a ``feedback_id`` and derive ``ingested_at`` from ``received_at``.

    The IDs are non-deterministic, so materialize the result before reusing it.
    """
    ingested_at = format_utc(F.col("received_at"), EVENT_TIME_FORMAT)
    return requests.withColumns({"feedback_id": F.uuid(), "ingested_at": ingested_at})


def event_to_json() -> Column:
    """Serialize the six event fields to JSON for publishing."""
    return json_text.serialize(EVENT_FIELDS)


def extract_requests_from_files(files: DataFrame) -> DataFrame:
    """Explode each file's JSON array into one request per element, using the array index as ``request_id``.

    A malformed file yields a single request with a null ``request_id`` and ``body``.
    """
    null_placeholder = F.array(F.lit(None).cast("string"))
    elements = files.select(
        "object_path",
        F.posexplode(
            F.coalesce(json_text.array_elements(F.col("body")), null_placeholder)
        ).alias("place", "body"),
    )
    return elements.select(
        "object_path",
        F.when(F.col("body").isNotNull(), F.col("place")).alias("request_id"),
        "body",
    )


def _validation_error(field: str, reason: Column) -> Column:
    return F.struct(F.lit(field).alias("field"), reason.alias("reason"))


def _field_error_reason(field: str) -> Column:
    return (
        F.when(
            F.col("is_string")[field],
            F.when(F.length(field) < MIN_LENGTHS[field], "too_short"),
        )
        .when(F.array_contains(F.json_object_keys("body"), field), "not_string")
        .otherwise("missing")
    )
