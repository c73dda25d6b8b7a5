"""Document quality classifier using subword embeddings trained on labelled documents.

The model is trained in a single task on a bounded sample of the labelled documents. Full texts are then scored in
parallel without a shuffle. A document's score depends only on its text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvoice.llm.corpus import text_or_empty
from tillvoice.llm.subword_model import SubwordModel, SubwordFeaturizer, train_sgd
from tillvoice.llm.workers import prepare_workers
from tillvoice.operators.skew import running_total, top_n_per_group
from tillvoice.sources.scratch import materialize

QUALITY_THRESHOLD = 0.5


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is capped at ``max_documents`` untruncated texts and ``max_bytes`` in total."""

    max_documents: int = 6000
    max_bytes: int = 24 << 20
    subwords: SubwordFeaturizer = SubwordFeaturizer()
    dimensions: int = 8
    steps: int = 30_000
    rate: float = 0.1
    seed: int = 0


def sample_training_data(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return a seeded sample of labelled documents with columns ``draw, label, text`` and one row per ID.

    ``labels`` contains ``doc_id`` and a ``label`` of 0 or 1. Other values and IDs with conflicting labels are ignored.
    """
    mean_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    valid_labels = mean_labels.filter(F.col("label").isin(0, 1)).join(
        documents.select("doc_id").distinct(), "doc_id"
    )
    with_sample_key = valid_labels.withColumn(
        "draw", F.xxhash64(F.lit(config.seed), "doc_id")
    )
    sampled_labels = materialize(
        with_sample_key.orderBy("draw").limit(config.max_documents)
    )

    texts = documents.select(
        "doc_id", text_or_empty().cast("binary").alias("text")
    ).join(F.broadcast(sampled_labels), "doc_id")
    eligible_texts = texts.withColumn("bytes", F.length("text")).filter(
        F.col("bytes") <= config.max_bytes
    )
    with_totals = running_total(
        materialize(top_n_per_group(eligible_texts, ["draw"], ["text"], 1)),
        [],
        "draw",
        "bytes",
    )
    return with_totals.filter(F.col("running_total") <= config.max_bytes).select(
        "draw", F.col("label").cast("int"), "text"
    )


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Fit the classifier on the output of ``sample_training_data``. Deterministic regardless of input partitioning."""
    prepare_workers(documents.sparkSession)
    hyperparams = (
        config.subwords,
        config.dimensions,
        config.steps,
        config.rate,
        config.seed,
    )

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = list(batches)
        texts = (text.as_py() for batch in sample for text in batch["text"])
        model = train_sgd(
            texts,
            [label for batch in sample for label in batch["label"].to_pylist()],
            *hyperparams,
        )
        yield pa.record_batch(
            {
                "embeddings": [model.embeddings.tobytes()],
                "output": [model.output.tobytes()],
            }
        )

    sorted_sample = (
        sample_training_data(documents, labels, config)
        .repartition(1)
        .sortWithinPartitions("draw")
    )
    model_rows = sorted_sample.mapInArrow(
        fit, "embeddings binary, output binary"
    ).collect()
    if not model_rows:
        return train_sgd([], [], *hyperparams)
    embeddings, output = (
        np.frombuffer(weights, np.float32) for weights in model_rows[0]
    )
    return SubwordModel(
        config.subwords,
        embeddings.reshape(-1, config.dimensions),
        output.reshape(-1, 2),
    )


def score_quality(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """Add or replace the ``score`` column with the predicted probability of label 1.

    Null text is scored as an empty string. Duplicate rows are preserved and each gets a score.
    """
    return documents.withColumn(
        "score", _quality_score_column(documents.sparkSession, model)
    )


def drop_low_quality(
    documents: DataFrame, model: SubwordModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep documents with a quality score of at least ``threshold``, preserving all columns."""
    return documents.filter(
        _quality_score_column(documents.sparkSession, model) >= threshold
    )


def _quality_score_column(spark: SparkSession, model: SubwordModel) -> Column:
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_model.value.score(text.as_py()) for text in texts], pa.float64()
        )

    return predict_quality(text_or_empty().cast("binary"))
