"""Mergeable quantile sketches stored as rows of logarithmic bin counts (DDSketch; Masson et al., VLDB 2019).

A sketch consists of the ``bin, count`` rows for one key. Merging sums the counts, so the result is independent of
partitioning and merge order, and sketches from different crawls can be persisted and merged later.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
BIN_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Build one sketch per key from a non-negative numeric column. Nulls are ignored, and zeros go in the null bin."""
    bin_index = F.ceil(F.log(value_column) / math.log(BIN_GROWTH_FACTOR))
    return (
        df.filter(F.col(value_column).isNotNull())
        .groupBy(*keys, bin_index.alias("bin"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bin counts."""
    return sketches.groupBy(*keys, "bin").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's ``count`` and a quantile column per name in ``probabilities``, within ``RELATIVE_ERROR``.

    Each window partition holds only the bins of one sketch: about 115 per order of magnitude that its values span.
    """
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bin")) / F.sum("count").over(window)
    bin_value = F.zeroifnull(
        2 * F.pow(BIN_GROWTH_FACTOR, "bin") / (BIN_GROWTH_FACTOR + 1)
    )
    quantiles = (
        F.min(F.when(F.col("reached") >= prob, bin_value)).alias(name)
        for name, prob in probabilities.items()
    )
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *quantiles)
    )
