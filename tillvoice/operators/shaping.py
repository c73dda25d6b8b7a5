"""Common DataFrame transformations shared by the operators."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown on them.

    Use this for expensive expressions that will be filtered on or exploded (which implies a filter). The optimizer
    pushes a filter below a projection by inlining the expressions, which would repeat a parse for every use of its
    result. It does not push a filter below the generator that produces its columns.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select(*passthrough_cols, F.inline(F.array(values)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def split_at_time_midpoint(df: DataFrame, timestamp_col: str) -> dict[str, DataFrame]:
    """Split all rows into ``earlier`` and ``later`` batches at the midpoint of their time range."""
    micros = F.unix_micros(timestamp_col)
    min_micros, max_micros = df.agg(
        F.zeroifnull(F.min(micros)), F.zeroifnull(F.max(micros))
    ).first()
    is_later = (micros > (min_micros + max_micros) // 2).eqNullSafe(True)
    return {"earlier": df.filter(~is_later), "later": df.filter(is_later)}


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``, with any additional aggregates.

    Unlike a window function, this partially aggregates before the shuffle.
    """
    return _select_row_per_key(df, keys, order_by, F.min, aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return the last row per key, sorted by ``order_by`` with nulls first, with any additional aggregates."""
    return _select_row_per_key(df, keys, order_by, F.max, aggs)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    min_or_max: Callable[[Column], Column],
    aggs: Sequence[Column],
) -> DataFrame:
    agg_cols = df.agg(*aggs).columns if aggs else []
    other_cols = [
        name for name in df.columns if name not in (*keys, *order_by, *agg_cols)
    ]
    aggregated = df.groupBy(*keys).agg(
        min_or_max(F.struct(*order_by, *other_cols)).alias("picked"), *aggs
    )
    return aggregated.select(*keys, "picked.*", *agg_cols)
