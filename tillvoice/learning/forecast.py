"""Daily demand forecasting per product."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.measures import count_sum
from tillvoice.operators.skew import lookup_join
from tillvoice.sources.scratch import materialize

WEEK = 7
# Daily sales per product are noisy, so shares need a long half-life. Chain-wide volume can track its trend closely.
SHARE_HALF_LIFE_WEEKS = 20
VOLUME_HALF_LIFE_WEEKS = 6
# Quantile of chain-wide daily units that defines a busy day, the baseline for capping outliers.
BUSY_DAY_QUANTILE = 0.95


def forecast_demand(
    sales: DataFrame, start: date, days: int = 28, max_day_factor: float | None = None
) -> DataFrame:
    """Forecast daily units per product for ``days`` days from ``start``, using only earlier sales.

    The forecast is chain-wide weekly volume * weekday share * product share, each an exponentially weighted mean.
    The output also includes the actual units and a seasonal naive baseline that repeats the last week.

    Sales are uncapped by default. For tables with duplicate loads of some days, ``max_day_factor`` caps each
    historical day's total at that multiple of the ``BUSY_DAY_QUANTILE`` daily total.
    """
    offset = F.col("offset")
    daily_units = materialize(
        sales.filter(F.col("product").isNotNull() & (F.col("quantity") > 0))
        .filter(F.col("sale_date") < start + timedelta(days))
        .groupBy("product", F.date_diff("sale_date", F.lit(start)).alias("offset"))
        .agg(F.sum("quantity").alias("units"))
    )
    by_weekday = [
        count_sum(
            F.when(F.pmod(offset, WEEK) == day, _decayed_units(SHARE_HALF_LIFE_WEEKS))
        )
        for day in range(WEEK)
    ]
    observed = F.collect_list(F.when(offset >= -WEEK, F.struct(offset, "units")))
    product_stats = materialize(
        _with_capped_units(daily_units, max_day_factor)
        .groupBy("product")
        .agg(
            F.min(offset).alias("first_offset"),
            F.array(*by_weekday).alias("by_weekday"),
            F.sum(_decayed_units(SHARE_HALF_LIFE_WEEKS)).alias("demand"),
            F.sum(_decayed_units(VOLUME_HALF_LIFE_WEEKS)).alias("recent"),
            F.map_from_entries(observed).alias("observed"),
        )
        .filter(F.col("first_offset") < 0)
    )
    weekday = offset % WEEK
    return product_stats.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    ).select(
        "product",
        F.date_add(F.lit(start), offset).alias("day"),
        F.zeroifnull(F.try_element_at("observed", offset)).alias("actual_units"),
        F.zeroifnull(F.try_element_at("observed", weekday - WEEK)).alias("naive_units"),
        (F.col("demand") * F.lit(_weekday_factors(product_stats))[weekday]).alias(
            "forecast_units"
        ),
    )


def _with_capped_units(
    daily_units: DataFrame, max_day_factor: float | None
) -> DataFrame:
    if max_day_factor is None:
        return daily_units.withColumn("credible_units", F.col("units"))
    daily_totals = (
        daily_units.filter(F.col("offset") < 0)
        .groupBy("offset")
        .agg(F.sum("units").alias("day_total"))
    )
    cap = max_day_factor * (
        daily_totals.agg(F.percentile("day_total", BUSY_DAY_QUANTILE)).first()[0] or 0
    )
    capped_units = F.col("units") * F.least(cap / F.col("day_total"), F.lit(1.0))
    return lookup_join(daily_units, daily_totals, ["offset"]).withColumn(
        "credible_units", capped_units
    )


def _decay_factor(half_life_weeks: float) -> float:
    return 0.5 ** (1 / half_life_weeks)


def _decayed_units(half_life_weeks: float) -> Column:
    """Apply exponential decay to historical units, measuring age in whole weeks to avoid weekday bias."""
    age_weeks = F.floor((-F.col("offset") - 1) / WEEK)
    return F.when(
        age_weeks >= 0,
        F.col("credible_units")
        * F.pow(F.lit(_decay_factor(half_life_weeks)), age_weeks),
    )


def _weekday_factors(product_stats: DataFrame) -> list[float]:
    """Return the per-weekday factors that convert a product's decayed ``demand`` into expected daily units."""
    totals = product_stats.agg(
        F.min("first_offset").alias("first_offset"),
        F.sum("recent").alias("recent"),
        F.sum("demand").alias("demand"),
        F.array(*(F.sum(F.col("by_weekday")[day]) for day in range(WEEK))).alias(
            "by_weekday"
        ),
    ).first()
    if not totals.demand:
        return [0.0] * WEEK
    decay = _decay_factor(VOLUME_HALF_LIFE_WEEKS)
    history_weeks = max(1, -totals.first_offset / WEEK)
    weekly_volume = totals.recent * (1 - decay) / (1 - decay**history_weeks)
    return [
        weekly_volume / totals.demand * (units / totals.demand)
        for units in totals.by_weekday
    ]
