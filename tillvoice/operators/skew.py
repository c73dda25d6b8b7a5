"""Joins, running totals and rankings that stay parallel on skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillvoice.sources.scratch import materialize

SLICE_COLUMN = "slice"
# A salted join splits up to MAX_HOT_KEYS of the most frequent keys into buckets of about ROWS_PER_SALT rows.
MAX_HOT_KEYS = 1000
MAX_SALTS = 4096
ROWS_PER_SALT = 1000
# A key with more than this fraction of one task's rows is pre-aggregated before the shuffle.
HOT_TASK_SHARE = 0.1


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table that has one row per key, using null-safe equality.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits the hot keys of ``df`` across tasks.
    That skew join optimization requires both sides to come directly from a shuffle. A plain equi-join to an aggregate
    on the same keys does not meet this requirement, but the null-safe join does.
    """
    key_aliases = {key: f"looked_up_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def salted_lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], key_counts: DataFrame
) -> DataFrame:
    """Run a left ``lookup_join`` that salts hot keys, based on each key's row count (``copies``) in ``key_counts``.

    Spark detects skew by compressed size, so it underestimates skew from repeated text. The salt is a hash of all
    columns of ``df``, which should therefore include an id and no unnecessary columns.
    """
    salts_needed = (
        F.least(F.ceil(F.col("copies") / ROWS_PER_SALT), F.lit(MAX_SALTS))
        .cast("int")
        .alias("salts")
    )
    top_keys = (
        key_counts.filter(F.col("copies") > ROWS_PER_SALT)
        .orderBy(F.desc("copies"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = F.broadcast(top_keys.select(*keys, salts_needed))
    num_salts = F.coalesce("salts", F.lit(1))
    salted = lookup_join(df, hot_keys, keys).withColumn(
        "salt", F.pmod(F.hash(*df.columns), num_salts)
    )
    replicated = lookup_join(lookup, hot_keys, keys).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup_join(
        salted.drop("salts"), replicated.drop("salts"), [*keys, "salt"]
    ).drop("salt")


def estimate_tasks_and_hot_keys(
    df: DataFrame, key: str, rows_per_task: int
) -> tuple[int, Column]:
    """Return the number of tasks needed and a predicate that matches hot keys.

    The predicate matches null and at most ``MAX_HOT_KEYS`` values, and never evaluates to null. The values are
    estimated from a fixed-size sketch, so use it only to choose between strategies that give the same result.
    """
    sketch = F.call_function("approx_top_k", F.col(key), F.lit(MAX_HOT_KEYS))
    total, top_keys = df.agg(F.count("*"), sketch).first()
    num_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total / rows_per_task),
    )
    hot_keys = [
        value
        for value, count in top_keys
        if value is not None and count > HOT_TASK_SHARE * total / num_tasks
    ]
    return num_tasks, F.col(key).isNull() | F.col(key).isin(hot_keys)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit in every input task before the shuffle, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Range-partition by ``keys`` and ``order_by`` into even slices, with the partition id in ``SLICE_COLUMN``.

    A window over the keys and the slice never exceeds one shuffle partition, and a key has at most as many slices
    as there are partitions. The result is materialized because the range boundaries come from sampling.
    """
    return materialize(
        df.repartitionByRange(*keys, order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )


def running_total(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, column: str
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``column`` within each group, and ``group_total``.

    ``order_by`` must be unique within a group. Without keys, the whole table is one group; Spark then warns about an
    unpartitioned window, but that window holds only one row per slice.
    """
    sliced = assign_range_slices(df, keys, order_by)
    slice_totals = sliced.groupBy(*keys, SLICE_COLUMN).agg(
        F.sum(column).alias("slice_total")
    )
    group_window = Window.partitionBy(*keys)
    preceding_slices = group_window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only groups that span a slice boundary need a correction: at most two rows per slice.
    corrections = slice_totals.select(
        *keys,
        SLICE_COLUMN,
        F.sum("slice_total").over(preceding_slices).alias("in_earlier_slices"),
        (F.sum("slice_total").over(group_window) - F.col("slice_total")).alias(
            "in_other_slices"
        ),
    ).filter((F.col("in_earlier_slices") != 0) | (F.col("in_other_slices") != 0))

    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(order_by)
    running = slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local = sliced.withColumns(
        {
            "running_total": F.sum(column).over(running),
            "group_total": F.sum(column).over(full),
        }
    )
    return lookup_join(local, corrections, [*keys, SLICE_COLUMN]).select(
        *df.columns,
        (F.col("running_total") + F.zeroifnull("in_earlier_slices")).alias(
            "running_total"
        ),
        (F.col("group_total") + F.zeroifnull("in_other_slices")).alias("group_total"),
    )
