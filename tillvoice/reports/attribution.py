"""Time-based attribution between feedback and sales.

A high-volume account's sales are always pre-aggregated by day before being combined with feedback. This limits its
window partitions to two rows per calendar day and avoids joining each feedback row to all of its author's sales.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillvoice.functions.measures import (
    as_money_sum,
    stable_max_by,
    count_sum,
    money_sum,
)
from tillvoice.functions.times import period_start
from tillvoice.operators.mapping import with_product
from tillvoice.operators.shaping import union_all
from tillvoice.operators.skew import (
    lookup_join,
    salted_lookup_join,
    estimate_tasks_and_hot_keys,
)
from tillvoice.reports.sales import daily_revenue

MIN_WEEKS = 3
TIME_BUCKET_DAYS = 256
# Approximate maximum number of sales and feedback rows sorted per task when finding last purchases.
ROWS_PER_TASK = 200_000


def find_last_purchase(
    feedback_df: DataFrame, sales_df: DataFrame, mapping_df: DataFrame
) -> DataFrame:
    """Join each feedback row to its author's latest purchase of the promoted product on or before the feedback date.

    For regular customers, this as-of join takes a single shuffle. Only hot keys, such as the shared account, are
    pre-aggregated to one row per product and day.
    """
    keys = ["username", "product", "day"]
    product_feedback_df = with_product(feedback_df, mapping_df).select(
        "id", "username", "product", F.col("feedback_date").alias("day")
    )
    dated_sales_df = sales_df.withColumnRenamed("sale_date", "day").dropna(subset=keys)
    # Safe to broadcast: bounded by the size of the product catalog, regardless of campaign or sales volume.
    promoted_products_df = F.broadcast(mapping_df.select("product").distinct())
    purchases_df = (
        dated_sales_df.join(promoted_products_df, "product", "left_semi")
        .select(*keys, F.col("id").alias("sale_id"))
        .dropna()
    )

    usernames_df = union_all(df.select("username") for df in (sales_df, feedback_df))
    num_partitions, is_hot_key = estimate_tasks_and_hot_keys(
        usernames_df, "username", ROWS_PER_TASK
    )
    regular_df = _with_last_purchase(
        union_all([purchases_df, product_feedback_df])
        .filter(~is_hot_key)
        .repartition(num_partitions, "username")
    )
    hot_key_df = _find_last_purchase_by_day(
        product_feedback_df.filter(is_hot_key), purchases_df.filter(is_hot_key)
    )
    return union_all([regular_df, hot_key_df]).select(
        "id", "product", "sale_id", "days_since"
    )


def _find_last_purchase_by_day(
    feedback_df: DataFrame, purchases_df: DataFrame
) -> DataFrame:
    """Find the last purchase once per customer, product and day, then join it back to the feedback rows."""
    join_keys = ["username", "product", "day"]
    daily_purchases_df = purchases_df.groupBy(*join_keys).agg(
        F.max("sale_id").alias("sale_id")
    )
    key_counts_df = feedback_df.groupBy(*join_keys).agg(F.count("*").alias("copies"))
    last_purchases_df = _with_last_purchase(
        union_all([daily_purchases_df, key_counts_df.drop("copies").dropna()])
    )
    return salted_lookup_join(
        feedback_df,
        last_purchases_df.dropna(subset="sale_id"),
        join_keys,
        key_counts_df,
    )


def _with_last_purchase(timeline_df: DataFrame) -> DataFrame:
    """Return the non-purchase rows with ``sale_id`` and ``days_since`` from the latest purchase as of their day."""
    purchase = F.when(F.col("sale_id").isNotNull(), F.struct("day", "sale_id"))
    latest_purchase = F.max(purchase).over(
        Window.partitionBy("username", "product").orderBy("day")
    )
    return (
        timeline_df.withColumn("latest", latest_purchase)
        .filter(F.col("sale_id").isNull())
        .withColumns(
            {
                "sale_id": F.col("latest.sale_id"),
                "days_since": F.date_diff("day", "latest.day"),
            }
        )
        .drop("latest")
    )


def purchases_after_feedback(
    feedback_df: DataFrame, sales_df: DataFrame, days: int = 30
) -> DataFrame:
    """Count feedback rows whose author buys in the next ``days`` days and sum that revenue, by campaign and label."""
    join_keys = ["username", "day"]
    dated_feedback_df = feedback_df.withColumnRenamed("feedback_date", "day").dropna(
        subset=join_keys
    )
    feedback_counts_df = dated_feedback_df.groupBy(
        *join_keys, "campaign_id", "sentiment_label"
    ).count()
    dated_sales_df = sales_df.withColumnRenamed("sale_date", "day").dropna(
        subset=join_keys
    )
    daily_spend_df = dated_sales_df.groupBy(*join_keys).agg(
        money_sum("total_amount").alias("spent")
    )

    # Split each author's timeline into buckets. Replicate daily spend into earlier buckets whose lookahead covers it.
    epoch_day = F.unix_date("day")
    first_bucket, current_bucket = (
        F.floor(day / TIME_BUCKET_DAYS) for day in (epoch_day - days, epoch_day)
    )
    bucketed_spend_df = daily_spend_df.withColumn(
        "stretch", F.explode(F.sequence(first_bucket, current_bucket))
    )
    timeline_df = union_all(
        [
            bucketed_spend_df,
            feedback_counts_df.select(*join_keys)
            .distinct()
            .withColumn("stretch", current_bucket),
        ]
    )

    lookahead_window = (
        Window.partitionBy("username", "stretch")
        .orderBy(epoch_day)
        .rangeBetween(1, days)
    )
    spend_after_df = (
        timeline_df.withColumn("spent_after", F.sum("spent").over(lookahead_window))
        .filter(F.col("spent").isNull() & F.col("spent_after").isNotNull())
        .drop("spent", "stretch")
    )
    grouped = lookup_join(feedback_counts_df, spend_after_df, join_keys).groupBy(
        "campaign_id", "sentiment_label"
    )
    return grouped.agg(
        count_sum("count").alias("feedback_count"),
        count_sum(F.when(F.col("spent_after").isNotNull(), F.col("count"))).alias(
            "returned_count"
        ),
        count_sum(F.col("spent_after") * F.col("count"))
        .cast("decimal(30,2)")
        .alias(f"revenue_{days}d"),
    )


def campaign_lift(
    feedback_df: DataFrame, sales_df: DataFrame, mapping_df: DataFrame, days: int = 14
) -> DataFrame:
    """Compute a promoted product's revenue growth around its campaign's peak feedback day, relative to other sales."""
    peak_dates_df = (
        feedback_df.dropna(subset=["campaign_id", "feedback_date"])
        .groupBy("campaign_id", "feedback_date")
        .count()
        .groupBy("campaign_id")
        .agg(stable_max_by("feedback_date", "count").alias("peak_date"))
    )
    campaign_days_df = (
        peak_dates_df.join(mapping_df.dropna(subset="product"), "campaign_id")
        .withColumn("offset", F.explode(F.sequence(F.lit(-days), F.lit(days - 1))))
        .withColumn("sale_date", F.date_add("peak_date", "offset"))
    )
    product_revenue_df = daily_revenue(sales_df)
    overall_revenue_df = product_revenue_df.groupBy("sale_date").agg(
        F.sum("revenue").alias("overall")
    )
    joined_df = lookup_join(
        lookup_join(campaign_days_df, product_revenue_df, ["product", "sale_date"]),
        overall_revenue_df,
        ["sale_date"],
    )

    amounts = {
        "revenue": F.col("revenue"),
        "other": F.col("overall") - F.zeroifnull("revenue"),
    }
    periods = {"before": F.col("offset") < 0, "after": F.col("offset") >= 0}
    agg_exprs = {
        f"{metric}_{period}": money_sum(F.when(in_period, amount))
        for metric, amount in amounts.items()
        for period, in_period in periods.items()
    }
    totals_df = joined_df.groupBy("campaign_id", "product", "peak_date").agg(
        *(agg_exprs[name].alias(name) for name in agg_exprs)
    )
    product_before, product_after, other_before, other_after = (
        F.col(name).cast("double") for name in agg_exprs
    )
    has_positive_denominators = F.least(product_before, other_before, other_after) > 0
    return totals_df.withColumn(
        "lift",
        F.when(
            has_positive_denominators,
            (product_after / product_before) / (other_after / other_before),
        ),
    )


def sentiment_sales_correlation(
    feedback_df: DataFrame, sales_df: DataFrame, mapping_df: DataFrame
) -> DataFrame:
    """Correlate each product's weekly mean sentiment score with its same-week and next-week revenue."""
    join_keys = ["product", "week"]
    # Decimal sums do not depend on row order, so a series of equal weekly means is detected as constant.
    mean_score = F.avg(F.col("sentiment_score").cast("decimal(20,18)")).cast("double")
    weekly_sentiment_df = (
        with_product(feedback_df, mapping_df)
        .dropna(subset=["product", "feedback_date", "sentiment_score"])
        .groupBy("product", period_start("feedback_date", "week").alias("week"))
        .agg(mean_score.alias("mood"))
    )
    weekly_revenue_df = sales_df.groupBy(
        "product", period_start("sale_date", "week").alias("week")
    ).agg(F.sum("total_amount").alias("revenue"))
    next_week_revenue_df = weekly_revenue_df.select(
        "product",
        F.date_sub("week", 7).alias("week"),
        F.col("revenue").alias("next_revenue"),
    )
    joined_df = weekly_sentiment_df.join(weekly_revenue_df, join_keys, "left").join(
        next_week_revenue_df, join_keys, "left"
    )
    return joined_df.groupBy("product").agg(
        F.count("*").alias("weeks"),
        _correlation(F.col("mood"), as_money_sum(F.col("revenue"))).alias("same_week"),
        _correlation(F.col("mood"), as_money_sum(F.col("next_revenue"))).alias(
            "next_week"
        ),
    )


def _correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation, or null if there are fewer than ``MIN_WEEKS`` rows or either input is constant.

    The built-in ``corr`` is avoided because it raises on constant input in ANSI mode.
    """
    is_meaningful = (
        (F.count("*") >= MIN_WEEKS) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    )
    return F.when(
        is_meaningful,
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )
