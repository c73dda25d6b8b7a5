"""Reports on delivered sales files, for following up with data providers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.casts import to_money
from tillvoice.functions.measures import count_sum, money_sum
from tillvoice.operators.sales_typing import (
    FILTERED,
    REFUSED,
    STORED,
    validate_lines,
    line_errors,
)
from tillvoice.operators.skew import lookup_join
from tillvoice.schemas import SALE_COLUMNS
from tillvoice.sources.scratch import materialize


def file_outcomes(lines_df: DataFrame, file_col: str) -> DataFrame:
    """Count lines by load outcome and sum the revenue that would be stored, grouped by ``file_col``.

    ``damaged`` counts the stored lines that would lose their date or an amount.
    """
    is_stored = F.col("outcome") == STORED
    lines_by_file = validate_lines(lines_df).groupBy(file_col)
    return lines_by_file.agg(
        *(
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in (STORED, FILTERED, REFUSED)
        ),
        F.count_if(is_stored & (F.size(line_errors()) > 0)).alias("damaged"),
        money_sum(F.when(is_stored, to_money(F.col("total_amount")))).alias("revenue"),
    )


def redelivery_changes(lines_df: DataFrame) -> DataFrame:
    """Diff the first and last delivery of each file that was delivered more than once.

    Lines are weighted -1 in the first delivery and +1 in the last, so unchanged lines cancel out in a single
    aggregation. A corrected line counts as both removed and added.
    """
    delivery_cols = ["source_file", "first_delivered_at", "last_delivered_at"]
    delivery_ranges_df = (
        lines_df.groupBy("source_file")
        .agg(F.min("delivered_at"), F.max("delivered_at"))
        .toDF(*delivery_cols)
    )
    first_delivered_at = F.col("first_delivered_at")
    last_delivered_at = F.col("last_delivered_at")
    count_delta = F.col("surplus")
    sign = F.when(F.col("delivered_at") == last_delivered_at, 1).when(
        F.col("delivered_at") == first_delivered_at, -1
    )
    deltas_df = (
        lookup_join(
            lines_df,
            materialize(
                delivery_ranges_df.filter(first_delivered_at < last_delivered_at)
            ),
            ["source_file"],
            "inner",
        )
        .groupBy(*delivery_cols, *SALE_COLUMNS)
        .agg(count_sum(sign).alias("surplus"))
    )
    stored_amount = F.when(F.col("outcome") == STORED, to_money(F.col("total_amount")))
    deltas_by_file = validate_lines(deltas_df).groupBy(*delivery_cols)
    return deltas_by_file.agg(
        count_sum(F.when(count_delta > 0, count_delta)).alias("added_lines"),
        count_sum(F.when(count_delta < 0, -count_delta)).alias("removed_lines"),
        money_sum(count_delta * stored_amount).alias("revenue_change"),
    )
