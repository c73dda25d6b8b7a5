"""Secret detection and redaction.

High-recall regexes generate candidates, and a random forest trained on labelled findings filters out false positives:
digests, ids, names and placeholders. The first pass counts corpus words to build the dictionary. The second detects,
classifies and redacts within the tasks that read the text, so it needs no shuffle.
"""

from collections.abc import Set
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tillvoice.llm.corpus import optional_column, text_or_empty
from tillvoice.llm.forest import Forest, fit_forest
from tillvoice.llm.secret_candidates import extract_features, find_candidates
from tillvoice.llm.secret_examples import CODE_WORDS, starter_findings
from tillvoice.llm.workers import prepare_workers
from tillvoice.operators.skew import running_total
from tillvoice.sources.scratch import create_literal_df, materialize

MASK = "[REDACTED]"
SPAN = {"start": pa.int32(), "end": pa.int32()}
LABELLED_FINDING = pa.schema(
    {"text": pa.string(), "path": pa.string(), **SPAN, "is_secret": pa.bool_()}
)
FINDING = pa.struct(
    {**SPAN, "kind": pa.string(), "score": pa.float64(), "is_secret": pa.bool_()}
)
SCAN_RESULT = pa.struct({"findings": pa.list_(FINDING), "redacted": pa.string()})


@dataclass(frozen=True)
class TrainingConfig:
    """Scanner training parameters. The forest is trained on a seeded sample of at most ``max_findings`` rows."""

    max_findings: int = 100_000
    starter_findings: int = 4000
    dictionary_words: int = 20_000
    trees: int = 32
    depth: int = 10
    seed: int = 0


@dataclass(frozen=True)
class SecretScanner:
    """Random forest scanner that classifies candidates scoring at least ``min_score`` as secrets."""

    dictionary: frozenset[str]
    forest: Forest
    min_score: float = 0.5

    def scan(self, text: str, path: str) -> tuple[list[tuple], str | None]:
        """Return the findings and the redacted text. The redacted text is None if no secrets are found."""
        candidates = find_candidates(text)
        if not candidates:
            return [], None
        features = np.array(
            [
                extract_features(text, start, end, path, self.dictionary)
                for start, end, _ in candidates
            ],
            float,
        )
        scores = self.forest.predict(features).tolist()
        findings, unmasked_parts, mask_end = [], [], 0
        for (start, end, kind), score in zip(candidates, scores):
            # Skip candidates contained in a detected secret. Overlapping secrets are merged into one mask.
            if end <= mask_end:
                continue
            is_secret = score >= self.min_score
            findings.append((start, end, kind, score, is_secret))
            if is_secret:
                if start >= mask_end:
                    unmasked_parts.append(text[mask_end:start])
                mask_end = end
        return findings, (
            MASK.join([*unmasked_parts, text[mask_end:]]) if unmasked_parts else None
        )


def build_corpus_dictionary(documents: DataFrame, size: int) -> frozenset[str]:
    """Return the top ``size`` words of 4 to 16 ASCII letters by document frequency, plus ``CODE_WORDS``."""
    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit("[a-z]{4,}+"), 0)
    words_df = documents.select(F.explode(F.array_distinct(words)).alias("word")).where(
        F.length("word") <= 16
    )
    doc_freq_df = materialize(
        words_df.groupBy("word")
        .agg(F.count("*").alias("uses"))
        .where(F.col("uses") > 1)
    )
    # A plain top-k would collect ``size`` words per partition, so derive a cutoff from the small frequency histogram.
    histogram_df = running_total(
        doc_freq_df.groupBy("uses").count(), [], F.desc("uses"), "count"
    )
    cutoff = (
        histogram_df.where(F.col("running_total") >= size)
        .agg(F.zeroifnull(F.max("uses")))
        .first()[0]
    )
    top_words_df = (
        doc_freq_df.where(F.col("uses") >= cutoff)
        .orderBy(F.desc("uses"), "word")
        .limit(size)
    )
    return frozenset([*CODE_WORDS, *(row.word for row in top_words_df.collect())])


def fit_secret_scanner(
    documents: DataFrame,
    labelled_df: DataFrame | None = None,
    config: TrainingConfig = TrainingConfig(),
) -> SecretScanner:
    """Fit a secret scanner for a corpus.

    ``labelled_df`` holds labelled findings as ``text, path, start, end, is_secret``; rows with a null offset or label
    are dropped. The rest are unioned with the synthetic starter findings, which can be disabled in ``config``.
    """
    spark = documents.sparkSession
    dictionary = build_corpus_dictionary(documents, config.dictionary_words)
    synthetic_rows = list(
        starter_findings(sorted(dictionary), config.starter_findings, config.seed)
    )
    findings_df = create_literal_df(
        spark, synthetic_rows, from_arrow_schema(LABELLED_FINDING)
    )
    if labelled_df is not None:
        findings_df = findings_df.unionByName(
            labelled_df.select(*findings_df.columns).dropna(subset=[*SPAN, "is_secret"])
        )
    examples_df = findings_df.select(
        F.xxhash64(F.lit(config.seed), *findings_df.columns).alias("draw"),
        _features_column(spark, dictionary).alias("features"),
        F.col("is_secret").cast("double").alias("label"),
    )
    sample_df = materialize(
        materialize(examples_df).orderBy("draw").limit(config.max_findings)
    )
    return SecretScanner(
        dictionary, fit_forest(sample_df, config.trees, config.depth, config.seed)
    )


def scan_secrets(
    documents: DataFrame, scanner: SecretScanner, path: Column | str | None = None
) -> DataFrame:
    """Add ``findings`` and ``redacted`` columns, replacing any existing columns with those names.

    Each finding has ``start`` (zero-based, in code points), ``end`` (exclusive), ``kind``, the classifier ``score`` and
    ``is_secret``; it never contains the matched value. ``path`` gives the document's origin and defaults to the
    ``source`` column, if present. Null paths are treated as empty. Null or empty text has no findings and is left
    unchanged. Duplicate rows are scanned independently.
    """
    prepare_workers(documents.sparkSession)
    scanner_bc = documents.sparkSession.sparkContext.broadcast(scanner)

    @F.arrow_udf(from_arrow_type(SCAN_RESULT))
    def scan(texts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            [
                scanner_bc.value.scan(_decode_text(text), _decode_text(doc_path))
                for text, doc_path in zip(texts, paths)
            ],
            SCAN_RESULT,
        )

    result = scan(text_or_empty().cast("binary"), _path(documents, path).cast("binary"))
    return documents.withColumns(
        {"findings": result.findings, "redacted": F.coalesce(result.redacted, "text")}
    )


def redact_secrets(
    documents: DataFrame, scanner: SecretScanner, path: Column | str | None = None
) -> DataFrame:
    """Replace each secret in ``text`` with ``MASK``, preserving all rows and columns."""
    nested_df = documents.select(
        "text", _path(documents, path).alias("path"), F.struct("*").alias("document")
    )
    scanned_df = scan_secrets(nested_df, scanner, "path")
    return scanned_df.select(
        F.col("document").withField("text", F.col("redacted")).alias("document")
    ).select("document.*")


def _path(documents: DataFrame, path: Column | str | None) -> Column:
    return F.coalesce(
        optional_column(documents, "source") if path is None else path, F.lit("")
    )


def _decode_text(text: pa.Scalar) -> str:
    return text.as_py().decode(errors="replace")


def _features_column(spark: SparkSession, dictionary: Set[str]) -> Column:
    prepare_workers(spark)

    @F.arrow_udf("array<double>")
    def featurize(
        texts: pa.Array, starts: pa.Array, ends: pa.Array, paths: pa.Array
    ) -> pa.Array:
        findings = zip(
            map(_decode_text, texts),
            starts.to_pylist(),
            ends.to_pylist(),
            paths.to_pylist(),
        )
        features = [
            list(map(float, extract_features(*finding, dictionary)))
            for finding in findings
        ]
        return pa.array(features, pa.list_(pa.float64()))

    return featurize(
        text_or_empty().cast("binary"), "start", "end", F.coalesce("path", F.lit(""))
    )
