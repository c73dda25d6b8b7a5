"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillvoice.functions.sentiment import LABELS
from tillvoice.schemas import MONEY_SUM


def as_money_sum(amount: Column) -> Column:
    """Cast a summed amount to the ``MONEY_SUM`` reporting type, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_SUM)


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of amounts, or 0 if there are no values."""
    return as_money_sum(F.sum(amount))


def count_sum(count: Column | str) -> Column:
    """Return the sum of an integer column, or 0 if there are no values."""
    return F.coalesce(F.sum(count), F.lit(0))


def count_sums(*columns: str) -> list[Column]:
    """Apply ``count_sum`` to each column, preserving its name."""
    return [count_sum(name).alias(name) for name in columns]


def sales_totals() -> list[Column]:
    """Return the ``sale_count``, ``units`` and ``revenue`` aggregates for sales rows."""
    return [
        F.count("*").alias("sale_count"),
        count_sum("quantity").alias("units"),
        money_sum("total_amount").alias("revenue"),
    ]


def label_count(label: str) -> Column:
    """Count the feedback rows with exactly this label, aliased as ``<label>_count``."""
    return F.count_if(F.col("sentiment_label") == label).alias(f"{label}_count")


def label_counts() -> list[Column]:
    """Return a ``label_count`` for each valid label."""
    return [label_count(label) for label in LABELS]


def score_totals() -> list[Column]:
    """Return the additive partial aggregates ``feedback_count``, ``scored_count`` and ``score_sum``."""
    return [
        F.count("*").alias("feedback_count"),
        F.count("sentiment_score").alias("scored_count"),
        F.sum("sentiment_score").alias("score_sum"),
    ]


def pooled_mean_score() -> Column:
    """Compute ``mean_score`` from ``score_totals`` rows. Return null if nothing was scored."""
    return F.try_divide(F.sum("score_sum"), F.sum("scored_count")).alias("mean_score")


def stable_max_by(value_col: str, order_by: Column | str) -> Column:
    """Return the ``value_col`` with the highest ``order_by``, breaking ties by the smallest value."""
    return F.min(F.struct(F.negate(order_by), value_col))[value_col]
