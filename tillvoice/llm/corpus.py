"""Helpers for reading corpus tables and filtering documents without shuffling their text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_KEYS = 2_000_000


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the Parquet table at ``<directory>/<name>.parquet``."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def optional_column(documents: DataFrame, name: str) -> Column:
    """Return a string metadata column such as ``source``, or null if the column is missing."""
    return F.col(name) if name in documents.columns else F.lit(None).cast("string")


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is 0 or less."""
    return F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)).otherwise(
        F.array().cast("array<int>")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Have a stored table of a few numbers per row broadcast, if it has at most ``MAX_BROADCAST_KEYS`` rows."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_KEYS else df


def filter_by_keys(
    documents: DataFrame, key: Column, keys_df: DataFrame, keep: bool
) -> DataFrame:
    """Keep or drop the documents whose integer ``key`` is in the materialized single-column table ``keys_df``.

    A small key table is broadcast to avoid shuffling the text. A larger one falls back to a regular join.
    """
    keys_df = broadcast_if_small(keys_df.toDF("listed_key"))
    keyed = documents.select(key.alias("key"), F.struct("*").alias("document"))
    return keyed.join(
        keys_df, F.col("key") == F.col("listed_key"), "semi" if keep else "anti"
    ).select("document.*")
