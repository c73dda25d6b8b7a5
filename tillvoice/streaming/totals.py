"""Incrementally updated dashboard totals. Late rows count toward their event-time period, with no lateness limit."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvoice.functions import measures
from tillvoice.functions.times import floor_time
from tillvoice.operators.audits import feedback_counts, named
from tillvoice.operators.enrichment import Enricher
from tillvoice.operators.mapping import with_product
from tillvoice.operators.messages import (
    get_valid_messages,
    parse_messages,
    validate_messages,
)
from tillvoice.operators.sales_typing import clean_sales
from tillvoice.operators.skew import lookup_join
from tillvoice.schemas import (
    DATE,
    DOUBLE,
    LONG,
    MONEY_SUM,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tillvoice.sources.merging import MergeTable, RunningTable
from tillvoice.sources.sales_files import arrived_lines
from tillvoice.sources.scratch import cached
from tillvoice.sources.tables import Table
from tillvoice.streaming.runner import StreamRunner, batch_time_range_filter

SALES_TOTALS = build_schema(
    sale_date=DATE, country=STRING, sale_count=LONG, units=LONG, revenue=MONEY_SUM
)
CAMPAIGN_HOUR = build_schema(campaign_id=STRING, hour_start=TIMESTAMP)
HOURLY_COUNTS = build_schema(CAMPAIGN_HOUR, messages=LONG, authors=LONG)
HOURLY_AUTHORS = build_schema(CAMPAIGN_HOUR, username=STRING)
HOURLY_TOTALS_SQL = """
    SELECT campaign_id, hour_start, sum(messages) AS messages, sum(authors) AS authors
    FROM {rows} GROUP BY campaign_id, hour_start
"""
PRODUCT_SENTIMENT = build_schema(
    product=STRING,
    feedback_count=LONG,
    new_count=LONG,
    negative_count=LONG,
    mean_score=DOUBLE,
    scored_count=LONG,
    score_sum=DOUBLE,
)


def track_sales_totals(
    files_df: DataFrame, location: str, run: StreamRunner
) -> DataFrame:
    """Aggregate sales, units and revenue from ``stream_sales_files`` by day and country; return totals when it ends."""
    group_keys = ["sale_date", "country"]
    totals_table = MergeTable(
        Table(files_df.sparkSession, location, SALES_TOTALS),
        lambda df: df.groupBy(*group_keys).agg(
            *measures.count_sums("sale_count", "units", "revenue")
        ),
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        totals_table.merge(
            clean_sales(arrived_lines(batch_df))
            .groupBy(*group_keys)
            .agg(*measures.sales_totals()),
            batch_id,
        )

    run.for_each_batch(files_df, write_batch)
    return totals_table.read()


def monitor_quality(messages: DataFrame, location: str, run: StreamRunner) -> DataFrame:
    """Maintain feedback data quality counts and pass/fail status by UTC hour. The state is one row per hour."""
    counts_df = (
        parse_messages(messages)
        .groupBy(F.window("published_at", "1 hour"))
        .agg(*named(feedback_counts()))
    )
    violation_cols = ("null_campaign", "null_feedback_date", "null_comment")
    quality_df = counts_df.select(
        F.col("window.start").alias("hour_start"),
        F.col("feedback_count").alias("messages"),
        *violation_cols,
        (F.greatest(*violation_cols) == 0).alias("success"),
    )
    return run.keep_aggregate(quality_df, ["hour_start"], location)


def hourly_counts_table(spark: SparkSession, location: str) -> RunningTable:
    """Return the table of message and distinct author counts by campaign and UTC hour."""
    return RunningTable(
        Table(spark, f"{location}/counts", HOURLY_COUNTS, sort_by=["hour_start"]),
        HOURLY_TOTALS_SQL,
    )


def count_campaigns_hourly(
    messages: DataFrame, location: str, run: StreamRunner
) -> None:
    """Update ``hourly_counts_table`` incrementally. An auxiliary hourly authors table keeps distinct counts exact."""
    spark = messages.sparkSession
    counts_table = hourly_counts_table(spark, location)
    authors_table = Table(
        spark, f"{location}/authors", HOURLY_AUTHORS, sort_by=["hour_start"]
    )

    def write_batch(parsed_df: DataFrame, batch_id: str) -> None:
        with cached(
            parsed_df.groupBy(*HOURLY_AUTHORS.names).agg(F.count("*").alias("messages"))
        ) as activity_df:
            known_authors_df = authors_table.read(
                batch_time_range_filter(activity_df, "hour_start")
            ).withColumn("known", F.lit(True))
            joined_df = lookup_join(activity_df, known_authors_df, HOURLY_AUTHORS.names)
            is_new_author = F.col("username").isNotNull() & F.col("known").isNull()
            # Merge counts first: once the authors are stored, a replayed batch cannot identify which were new.
            counts_table.merge(
                joined_df.withColumn("authors", is_new_author.cast("long")), batch_id
            )
            authors_table.append_and_fold(joined_df.filter(is_new_author), batch_id)

    hour_start = floor_time("published_at", timedelta(hours=1))
    run.for_each_batch(
        parse_messages(messages, ["username", "campaign_id"]).withColumn(
            "hour_start", hour_start
        ),
        write_batch,
    )


def product_sentiment_table(spark: SparkSession, location: str) -> MergeTable:
    """Return the table of feedback counts and mean score by product. It is small, so every batch rewrites it."""
    sum_exprs = measures.count_sums(
        "feedback_count", "new_count", "negative_count", "scored_count", "score_sum"
    )
    return MergeTable(
        Table(spark, location, PRODUCT_SENTIMENT),
        lambda df: df.groupBy("product").agg(*sum_exprs, measures.pooled_mean_score()),
    )


def track_product_sentiment(
    messages: DataFrame,
    stored_df: DataFrame,
    mapping_df: DataFrame,
    enricher: Enricher,
    location: str,
    run: StreamRunner,
) -> None:
    """Seed ``product_sentiment_table`` once from the feedback in ``stored_df``, then merge each batch of messages."""
    sentiment_table = product_sentiment_table(messages.sparkSession, location)
    enricher = enricher.for_reuse()

    def merge_feedback(feedback_df: DataFrame, batch_id: str, is_new: bool) -> None:
        totals_df = feedback_df.groupBy("campaign_id").agg(
            *measures.score_totals(),
            measures.label_count("negative"),
            F.count_if(F.lit(is_new)).alias("new_count"),
        )
        sentiment_table.merge(with_product(totals_df, mapping_df), batch_id)

    def write_batch(valid_df: DataFrame, batch_id: str) -> None:
        with cached(valid_df), enricher.enriching(valid_df) as enriched_df:
            merge_feedback(enriched_df, batch_id, is_new=True)

    merge_feedback(stored_df, "stored-feedback", is_new=False)
    run.for_each_batch(
        get_valid_messages(validate_messages(messages)).select(
            "message_id", "campaign_id", "comment"
        ),
        write_batch,
    )
