"""Schemas and storage layouts for the curated tables and the feedback archive."""

from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillvoice import schemas
from tillvoice.schemas import LONG, STRING, build_schema
from tillvoice.sources.files import escape_partition_value
from tillvoice.sources.tables import Table

# Optional lineage columns that identify a row's source.
LINE_ORIGIN = build_schema(line_id=LONG)
MESSAGE_ORIGIN = build_schema(schemas.MESSAGE_POSITION, feedback_id=STRING)

UNDATED_PARTITION = "undated"
# Maximum file name length on most file systems.
MAX_NAME_BYTES = 255
INVALID_DATE_PARTITION = "unnameable"


def format_month(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``, falling back to ``undated``."""
    return F.coalesce(
        F.substring(F.to_date(date_col).cast("string"), 1, 7), F.lit(UNDATED_PARTITION)
    )


def date_range_filter(date_col: str, start: date, end: date) -> Column:
    """Build an inclusive date filter for ``Table.read`` that prunes month partitions of the sales or feedback table."""
    return F.col(date_col).between(start, end) & F.col("month").between(
        start.isoformat()[:7], end.isoformat()[:7]
    )


def sales_table(
    spark: SparkSession, location: str, lineage_schema: StructType = build_schema()
) -> Table:
    """Return the sales table, partitioned by month and sorted by date."""
    schema = build_schema(schemas.SALES, lineage_schema)
    return Table(
        spark,
        location,
        schema,
        {"month": format_month("sale_date")},
        ["sale_date"],
        identity="id",
    )


def feedback_table(
    spark: SparkSession, location: str, lineage_schema: StructType = build_schema()
) -> Table:
    """Return the feedback table, partitioned by month and sorted by campaign and date."""
    schema = build_schema(schemas.ENRICHED_FEEDBACK, lineage_schema)
    partitions = {"month": format_month("feedback_date")}
    return Table(
        spark,
        location,
        schema,
        partitions,
        ["campaign_id", "feedback_date"],
        identity="id",
    )


def streamed_feedback_table(spark: SparkSession, location: str) -> Table:
    """Return the feedback table with lineage columns for each row's source message, where known."""
    return feedback_table(spark, location, MESSAGE_ORIGIN)


def mapping_table(spark: SparkSession, location: str) -> Table:
    """Return the campaign-to-product mapping table."""
    return Table(spark, location, schemas.MAPPING, sort_by=["campaign_id"])


def archive_table(
    spark: SparkSession, location: str, extra_schema: StructType = build_schema()
) -> Table:
    """Return the event archive, stored as JSON Lines and partitioned by ``dt=<feedback_date>``.

    The date is unvalidated user input. Values that are not valid directory names go to ``dt=unnameable``.
    """
    schema = build_schema(schemas.EVENTS, extra_schema)
    return Table(
        spark,
        location,
        schema,
        {"dt": _archive_date()},
        file_format="json",
        gather=True,
    )


def archive_partition_name() -> Column:
    """Return the name of an event's partition directory within an archive batch."""
    value = F.when(
        _is_valid_partition_value(), escape_partition_value(F.col("feedback_date"))
    ).otherwise(INVALID_DATE_PARTITION)
    return F.concat(F.lit("dt="), value)


def _archive_date() -> Column:
    return F.when(_is_valid_partition_value(), F.col("feedback_date")).otherwise(
        INVALID_DATE_PARTITION
    )


def _is_valid_partition_value() -> Column:
    date_col = F.col("feedback_date")
    return (
        F.octet_length(escape_partition_value(date_col)) <= MAX_NAME_BYTES - len("dt=")
    ) & ~date_col.contains("\0")
