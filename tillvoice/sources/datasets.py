"""Readers for a folder of input datasets, each a Parquet file or directory named ``<dataset>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillvoice import schemas

BATCH_BYTES_PER_CORE = 128 << 20
DATASET_SCHEMAS = {
    "sales_curated": schemas.SALES,
    "sales_raw": schemas.SALES_LINES,
    "feedback_curated": schemas.FEEDBACK,
    "feedback_requests": schemas.REQUESTS,
    "feedback_topic": schemas.MESSAGES,
    "raw_objects": schemas.OBJECTS,
    "translation_calls": schemas.TRANSLATION_CALLS,
    "language_samples": schemas.LANGUAGE_SAMPLES,
    "mapping_submissions": schemas.MAPPING_SUBMISSIONS,
    "campaign_product_mapping": schemas.MAPPING,
    "sentiment_lexicon": schemas.LEXICON,
    "quality_rules": schemas.QUALITY_RULES,
}


@dataclass(frozen=True)
class Datasets:
    """Reads the datasets in a folder with their declared schemas: ``Datasets(spark, folder)["sales_raw"]``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(DATASET_SCHEMAS[name]).parquet(
            self.location(name)
        )

    def location(self, name: str) -> str:
        """Return the path of the named dataset."""
        return f"{self.folder}/{name}.parquet"


def is_parquet(location: str) -> bool:
    """Return whether a location has a ``.parquet`` extension."""
    return location.rstrip("/").endswith(".parquet")


def stream_files(
    spark: SparkSession,
    location: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    **options: str | bool,
) -> DataFrame:
    """Stream a file or directory tree, oldest file first, processing any backlog in micro-batches sized to the cluster.

    Newly arrived files are picked up regardless of their age.
    """
    reader = spark.readStream.format(file_format).schema(schema)
    reader = reader.options(recursiveFileLookup=True, maxFileAge="36500d", **options)
    if files_per_batch:
        return reader.load(location, maxFilesPerTrigger=files_per_batch)
    return reader.load(
        location,
        maxBytesPerTrigger=BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )
