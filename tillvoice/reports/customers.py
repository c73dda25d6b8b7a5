"""Customer-level and cohort-level reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillvoice.functions.measures import as_money_sum, money_sum
from tillvoice.functions.times import period_start
from tillvoice.operators.skew import running_total, salted_lookup_join
from tillvoice.sources.scratch import materialize


def summarize_customers(sales_df: DataFrame, feedback_df: DataFrame) -> DataFrame:
    """Return each customer's purchase totals, revenue rank, feedback metrics and latest sentiment label."""
    has_username = F.col("username").isNotNull()
    sales_by_user = sales_df.filter(has_username).groupBy("username")
    sales_stats_df = sales_by_user.agg(
        F.count("*").alias("sale_count"),
        F.sum("total_amount").alias("revenue"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )
    has_date_and_label = (
        F.col("feedback_date").isNotNull() & F.col("sentiment_label").isNotNull()
    )
    latest_feedback = F.max(
        F.when(has_date_and_label, F.struct("feedback_date", "id", "sentiment_label"))
    )
    feedback_by_user = feedback_df.filter(has_username).groupBy("username")
    feedback_stats_df = feedback_by_user.agg(
        F.count("*").alias("feedback_count"),
        F.avg("sentiment_score").alias("mean_score"),
        latest_feedback["sentiment_label"].alias("latest_label"),
    )
    customers_df = materialize(
        sales_stats_df.join(feedback_stats_df, "username", "full")
        .fillna(0, ["sale_count", "feedback_count"])
        .withColumn("revenue", as_money_sum(F.col("revenue")))
    )
    revenue_counts_df = customers_df.groupBy("revenue").agg(
        F.count("*").alias("copies")
    )
    rank = (F.col("running_total") - F.col("copies") + 1).alias("revenue_rank")
    ranks_df = running_total(revenue_counts_df, [], F.desc("revenue"), "copies").select(
        "revenue", rank
    )
    ranked_df = salted_lookup_join(
        customers_df, ranks_df, ["revenue"], revenue_counts_df
    )
    return ranked_df.select(
        *sales_stats_df.columns, "revenue_rank", *feedback_stats_df.columns[1:]
    )


def cohort_retention(sales_df: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for cohorts defined by first purchase month."""
    # In both windows, each partition holds only one row per month.
    active_months_df = (
        sales_df.dropna(subset=["username", "sale_date"])
        .groupBy("username", period_start("sale_date", "month").alias("month"))
        .agg(F.sum("total_amount").alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("username")))
    )
    cohort_age = F.round(F.months_between("month", "cohort_month")).cast("int")
    cohorts_df = active_months_df.groupBy(
        "cohort_month", cohort_age.alias("months_since")
    ).agg(F.count("*").alias("customers"), money_sum("revenue").alias("revenue"))
    cohort_size = F.max("customers").over(Window.partitionBy("cohort_month"))
    retention = F.col("customers") / cohort_size
    return cohorts_df.select(
        "cohort_month",
        "months_since",
        "customers",
        cohort_size.alias("cohort_size"),
        retention.alias("retention"),
        "revenue",
    )
