"""Audits for issues that topic consumers silently ignore: schema drift, offset gaps and late-arriving data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillvoice.functions import json_text
from tillvoice.functions.times import utc_date
from tillvoice.operators.messages import parse_messages, with_message_text
from tillvoice.operators.shaping import union_all, with_pushdown_barrier
from tillvoice.schemas import EVENT_FIELDS, REQUEST_FIELDS

OFFSET_BLOCK_BITS = 16


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Count messages per top-level key and JSON type, with first and last seen times and an ``expected`` flag."""
    probe, key = F.col("probe"), F.col("key")
    parsed = with_pushdown_barrier(
        with_message_text(messages),
        {"probe": json_text.parse_strict_members(F.col("text"))},
    )
    # Reverse the members so that a duplicate key resolves to its last occurrence.
    members = {"members": F.reverse(json_text.marked_members(probe))}
    last_value = F.element_at(
        "members", F.array_position("members.key", key).cast("int")
    )["value"]
    fields = (
        with_pushdown_barrier(parsed.filter(json_text.is_object(probe)), members)
        .withColumn("key", F.explode(F.array_distinct("members.key")))
        .withColumn("value", last_value)
        .withColumns(
            {
                "field": json_text.unmark(key),
                "json_type": json_text.type_of(F.col("value")),
            }
        )
    )
    field_stats = fields.groupBy("field", "json_type").agg(
        F.count("*").alias("messages"),
        F.min("published_at").alias("first_seen"),
        F.max("published_at").alias("last_seen"),
    )
    return field_stats.withColumn(
        "expected",
        F.col("field").isin(*EVENT_FIELDS) & (F.col("json_type") == "string"),
    )


def find_offset_gaps(
    messages: DataFrame, block_bits: int = OFFSET_BLOCK_BITS
) -> DataFrame:
    """Return the missing offset ranges between each topic partition's minimum and maximum offset.

    A topic partition is far too large to sort in one task. Gaps are found within blocks of ``2 ** block_bits``
    offsets, and then between blocks using one summary row per block.
    """
    blocks = messages.groupBy(
        "topic_partition", F.shiftright("topic_offset", block_bits)
    )
    offsets = F.col("offsets")

    def pair_with_previous(offset: Column, index: Column) -> Column:
        return F.struct(
            F.get(offsets, index - 1).alias("before"), offset.alias("after")
        )

    within_blocks = blocks.agg(
        F.sort_array(F.collect_set("topic_offset")).alias("offsets")
    ).select("topic_partition", F.inline(F.transform(offsets, pair_with_previous)))
    previous_end = F.lag("end").over(
        Window.partitionBy("topic_partition").orderBy("after")
    )
    between_blocks = blocks.agg(
        F.min("topic_offset").alias("after"), F.max("topic_offset").alias("end")
    ).select("topic_partition", previous_end.alias("before"), "after")
    candidate_gaps = union_all([within_blocks, between_blocks]).select(
        "topic_partition",
        (F.col("before") + 1).alias("first_missing"),
        (F.col("after") - 1).alias("last_missing"),
        (F.col("after") - F.col("before") - 1).alias("missing_count"),
    )
    return candidate_gaps.filter(F.col("missing_count") > 0)


def arrival_delays(messages: DataFrame) -> DataFrame:
    """Return a histogram of the days between feedback date and publish date, with the cumulative share of messages."""
    delay = F.date_diff(utc_date("published_at"), "feedback_date").alias("delay_days")
    histogram = (
        parse_messages(messages, ["feedback_date"])
        .groupBy(delay)
        .agg(F.count("*").alias("messages"))
    )
    is_delay_known = F.col("delay_days").isNotNull()
    # The window holds only one row per distinct delay, regardless of message volume.
    window = Window.partitionBy(is_delay_known)
    cumulative_share = F.sum("messages").over(window.orderBy("delay_days")) / F.sum(
        "messages"
    ).over(window)
    return histogram.withColumn(
        "cumulative_share", F.when(is_delay_known, cumulative_share)
    )


def landing_coverage(landed: DataFrame) -> DataFrame:
    """Summarise landed rows and offsets per topic partition. More rows than offsets indicates a duplicate write."""
    is_empty = F.least(*(F.isnull(name) for name in REQUEST_FIELDS))
    return landed.groupBy("topic_partition").agg(
        F.count("*").alias("landed_rows"),
        F.count_distinct("topic_offset").alias("distinct_offsets"),
        F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"),
        F.count_if(is_empty).alias("empty_rows"),
    )
