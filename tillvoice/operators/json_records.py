"""Parse a JSON column into string fields. Keys are case-sensitive, and duplicate keys resolve to the last value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.functions import json_text
from tillvoice.operators.shaping import with_pushdown_barrier


def parse_json_lenient(
    df: DataFrame, json_col: str, fields: Sequence[str]
) -> DataFrame:
    """Add ``fields`` as columns from the leading object in ``json_col``, keeping non-string values as JSON text.

    Single quotes and trailing text are allowed. Anything other than a complete object yields nulls.
    """
    parsed = F.col("parsed")
    is_valid = parsed[json_text.CORRUPT_RECORD_COLUMN].isNull()
    values = {
        name: F.when(is_valid, json_text.unwrap_numbers(parsed[name]))
        for name in fields
    }
    return (
        with_pushdown_barrier(
            df, {"parsed": json_text.parse_fields(F.col(json_col), fields)}
        )
        .withColumns(values)
        .drop("parsed")
    )


def parse_json_strict(df: DataFrame, json_col: str, fields: Sequence[str]) -> DataFrame:
    """Add ``fields`` as columns from ``json_col``, which must contain exactly one strictly valid JSON object.

    ``json_fault`` is ``not_json``, ``not_object`` or null. When it is null, the fields match ``parse_json_lenient``,
    and the ``is_string`` struct flags whether each field was a JSON string (null if the field was null or missing).
    """
    parsed = F.col("probe")
    is_object = F.col("is_object")
    marked_fields = {name: json_text.marked_field(parsed, name) for name in fields}
    error = (
        F.when(is_object, None)
        .when(json_text.is_json(parsed), "not_object")
        .otherwise("not_json")
    )
    string_flags = F.struct(
        *(json_text.is_string(F.col(name)).alias(name) for name in fields)
    )
    parsed_df = (
        with_pushdown_barrier(
            df, {"probe": json_text.parse_strict_fields(F.col(json_col), fields)}
        ).withColumns({**marked_fields, "is_object": json_text.is_object(parsed)})
        # Reparse only the few values that are not objects, to classify the error.
        .withColumn(
            "probe", F.when(~is_object, json_text.parse_strict_value(F.col(json_col)))
        )
    )
    values = {name: json_text.unmark(F.col(name)) for name in fields}
    return with_pushdown_barrier(
        parsed_df, {**values, "is_string": string_flags, "json_fault": error}
    ).drop("probe", "is_object")
