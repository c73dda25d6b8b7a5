"""Deterministic k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 7


def assign_segments(
    df: DataFrame, key_col: str, num_segments: int, max_passes: int, tolerance: float
) -> DataFrame:
    """Cluster the ``features`` vectors and add a ``segment`` ID in the range [0, ``num_segments``).

    Centroid initialization depends on row order, so rows are repartitioned and sorted by key first. This makes the
    result independent of the input's partitioning and order.
    """
    if num_segments < 2 or df.isEmpty():
        return df.withColumn("segment", F.lit(0))
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    sorted_df = df.repartition(num_partitions, key_col).sortWithinPartitions(key_col)
    kmeans = KMeans(
        k=num_segments,
        maxIter=max_passes,
        tol=tolerance,
        seed=SEED,
        predictionCol="segment",
    )
    return kmeans.fit(sorted_df).transform(df)
