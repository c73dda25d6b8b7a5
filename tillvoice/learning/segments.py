"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.functions.measures import as_money_sum
from tillvoice.learning.clustering import assign_segments
from tillvoice.schemas import GUEST_USERNAME
from tillvoice.sources.scratch import materialize

RFM_FEATURES = ("recency_days", "active_days", "spend")


def segment_customers(
    sales: DataFrame, as_of: date, num_segments: int = 5
) -> DataFrame:
    """Cluster customers on log-transformed, standardized ``RFM_FEATURES`` computed from sales before ``as_of``."""
    customers = materialize(
        sales.filter(
            (F.col("sale_date") < as_of) & (F.col("username") != GUEST_USERNAME)
        )
        .groupBy("username")
        .agg(
            F.date_diff(F.lit(as_of), F.max("sale_date")).alias("recency_days"),
            F.count_distinct("sale_date").alias("active_days"),
            as_money_sum(F.greatest(F.sum("total_amount"), F.lit(0))).alias("spend"),
        )
    )
    log_features = [F.log1p(name) for name in RFM_FEATURES]
    stats = customers.agg(
        *(F.struct(F.avg(value), F.stddev_pop(value)) for value in log_features)
    ).first()
    scaled = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, (mean, stddev) in zip(log_features, stats)
    ]
    features_df = customers.withColumn("features", array_to_vector(F.array(*scaled)))
    return assign_segments(
        features_df, "username", num_segments, max_passes=100, tolerance=0.005
    ).drop("features")
