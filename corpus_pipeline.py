"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve their input columns. See each stage's operator for how it
handles null and empty texts, null and duplicate ids, and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvoice.llm import (
    bpe,
    decontamination,
    near_duplicates,
    quality_classifier,
    secret_scan,
)
from tillvoice.llm.corpus import read_table
from tillvoice.llm.queries import train_quality_model, round_trip_digests
from tillvoice.session import build_session
from tillvoice.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality_classifier.drop_low_quality(docs, train_quality_model(docs, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact the credentials in each text and recompute ``n_chars`` if the column is present."""
    redacted = secret_scan.redact_secrets(docs, secret_scan.fit_secret_scanner(docs))
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning its token ids, token count, and digests of the ids and the decoded text."""
    return bpe.round_trip(docs).select("doc_id", *round_trip_digests(), "token_ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline as a Spark application."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "folder",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new Parquet folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
