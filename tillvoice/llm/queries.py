"""Queries that run each corpus operator on the tables in a data directory and return one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvoice.llm import (
    bpe,
    decontamination,
    licenses,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
)
from tillvoice.llm.corpus import read_table, text_or_empty
from tillvoice.llm.near_duplicates import find_near_duplicate_groups
from tillvoice.llm.subword_model import SubwordModel
from tillvoice.llm.token_store import TokenStore, ids_crc32
from tillvoice.sources.scratch import new_scratch_location

# Names of the most common licenses. Their match positions are reported separately from other rules' matches.
BASE_PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")
END_OF_DOCUMENT = 1
NUM_SHARDS = 24


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, ``BASE_PHRASES`` match positions and highest detection confidence."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match.pattern.isin(*BASE_PHRASES))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        licenses.format_labels(F.col("base.label")).alias("base_labels"),
        licenses.format_labels(F.concat("base.label", "detections.label")).alias(
            "labels"
        ),
        F.zeroifnull(F.array_max("detections.confidence")).alias("score"),
        licenses.format_labels(F.col("detections.label")).alias("resolved_labels"),
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and its rule results for its language and source."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = quality_rules.evaluate_quality_rules(
        read_table(spark, data_dir, "documents")
    )
    return results.select(
        "doc_id", *metric_columns, "base_failed", "kept", "failed_rules"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token store and read back each document's offset, token count and checksum."""
    store = TokenStore(spark, new_scratch_location(spark, "tokens"))
    store.write(read_table(spark, data_dir, "documents"), END_OF_DOCUMENT)
    return store.read().select(
        "doc_id", "start", "n_tokens", ids_crc32(F.col("token_ids")).alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.contamination_report(documents, benchmark)


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shuffled shards balanced by row count and read back each document's shard and slot."""
    sharded = sharding.write_shards(
        read_table(spark, data_dir, "documents"),
        new_scratch_location(spark, "shards"),
        NUM_SHARDS,
    )
    return sharded.select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token IDs and decoded text."""
    return bpe.round_trip(read_table(spark, data_dir, "documents")).select(
        "doc_id", *round_trip_digests()
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained without the holdout set's labels."""
    documents = read_table(spark, data_dir, "documents")
    scored = quality_classifier.score_quality(
        documents, train_quality_model(documents, data_dir)
    )
    predicted = (F.col("score") >= quality_classifier.QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate count, detected secret spans and the digest of its redacted text."""
    documents = read_table(spark, data_dir, "documents")
    scanned = secret_scan.scan_secrets(
        documents, secret_scan.fit_secret_scanner(documents)
    )
    secrets = F.filter("findings", lambda finding: finding.is_secret)
    spans = F.transform(
        secrets,
        lambda secret: F.format_string(
            "%s:%d-%d", secret.kind, secret["start"], secret["end"]
        ),
    )
    return scanned.select(
        "doc_id",
        F.size("findings").cast("long").alias("n_candidates"),
        F.size(secrets).cast("long").alias("n_secrets"),
        F.array_join(spans, ",").alias("secret_spans"),
        F.zeroifnull(F.array_max("findings.score")).alias("score"),
        F.sha2("redacted", 256).alias("redacted_sha256"),
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout set, the third of all IDs reserved for evaluating the classifier."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_quality_model(documents: DataFrame, data_dir: str) -> SubwordModel:
    """Train the classifier on the quality labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(documents.sparkSession, data_dir, "labels").filter(
        ~is_held_out()
    )
    return quality_classifier.fit_quality_model(
        documents, labels.select("doc_id", F.col("quality").alias("label"))
    )


def round_trip_digests() -> list[Column]:
    """Return the token count and digest columns used to compare runs of ``bpe.round_trip``."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]
