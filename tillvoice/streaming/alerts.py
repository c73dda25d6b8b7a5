"""Alerts for campaigns whose recent feedback is mostly negative."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvoice.functions.measures import label_count
from tillvoice.operators.enrichment import Enricher
from tillvoice.operators.messages import get_valid_messages, validate_messages
from tillvoice.operators.shaping import union_all
from tillvoice.schemas import LONG, STRING, TIMESTAMP, build_schema
from tillvoice.sources.merging import RunningTable
from tillvoice.sources.scratch import cached
from tillvoice.sources.tables import Table
from tillvoice.streaming.runner import StreamRunner, batch_time_range_filter

WINDOW_COUNTS = build_schema(
    campaign_id=STRING, window_start=TIMESTAMP, feedback_count=LONG, negative_count=LONG
)
WINDOW_TOTALS_SQL = """
    SELECT campaign_id, window_start, sum(feedback_count) AS feedback_count, sum(negative_count) AS negative_count
    FROM {rows} GROUP BY campaign_id, window_start
"""


@dataclass(frozen=True)
class AlertRule:
    """Alert when a sliding window's negative count is at least ``min_negative`` and exceeds ``share`` of its total."""

    length: str = "24 hours"
    slide: str = "6 hours"
    min_negative: int = 3
    share: float = 0.5

    def is_met(self) -> Column:
        """Return a predicate matching windows whose counts trigger an alert."""
        negative_count = F.col("negative_count")
        return (negative_count >= self.min_negative) & (
            negative_count > self.share * F.col("feedback_count")
        )


def alert_table(spark: SparkSession, location: str) -> Table:
    """Return the table of windows that meet the alert rule, based on all messages processed so far."""
    return Table(spark, f"{location}/alerts", WINDOW_COUNTS)


def watch_negative_feedback(
    messages: DataFrame,
    enricher: Enricher,
    location: str,
    runner: StreamRunner,
    rule: AlertRule = AlertRule(),
) -> None:
    """Keep ``alert_table`` up to date. Each batch re-evaluates its windows, so late data can retract an alert."""
    spark = messages.sparkSession
    enricher = enricher.for_reuse()
    alerts = alert_table(spark, location)
    counts_table = Table(
        spark, f"{location}/windows", WINDOW_COUNTS, sort_by=["window_start"]
    )
    windows = RunningTable(counts_table, WINDOW_TOTALS_SQL)

    def write_batch(df: DataFrame, batch: str) -> None:
        with cached(df), enricher.enriching(df) as enriched_df:
            counts_df = (
                enriched_df.groupBy(
                    "campaign_id", F.window("published_at", rule.length, rule.slide)
                )
                .agg(F.count("*").alias("feedback_count"), label_count("negative"))
                .withColumn("window_start", F.col("window.start"))
            )
            windows.merge(counts_df, batch)
            starts_df = df.select(
                F.window("published_at", rule.length, rule.slide)["start"].alias(
                    "window_start"
                )
            )
            in_range = batch_time_range_filter(starts_df, "window_start")
        alerts.replace(
            union_all(
                [alerts.read(~in_range), windows.read(in_range).filter(rule.is_met())]
            ),
            batch,
        )

    valid_df = get_valid_messages(validate_messages(messages)).filter(
        F.col("campaign_id").isNotNull()
    )
    runner.for_each_batch(
        valid_df.select("message_id", "published_at", "campaign_id", "comment"),
        write_batch,
    )
