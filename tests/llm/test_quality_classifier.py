from zlib import crc32

import numpy as np

from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    stored,
    table,
    with_conflicting_columns,
)
from tillvoice.llm import queries
from tillvoice.llm.quality_classifier import (
    TrainingConfig,
    drop_low_quality,
    fit_quality_model,
    score_quality,
    sample_training_data,
)
from tillvoice.llm.subword_model import SubwordFeaturizer

LABEL_SCHEMA = "doc_id long, label int"


def shouted(seed):
    """Generate synthetic low-quality text: uppercase words separated by exclamation marks."""
    return "!! ".join(generate_words(seed, 60)).upper()


def test_classifies_held_out_documents_accurately(spark, sample_folder):
    scores = {
        row.doc_id: row
        for row in queries.quality_scores(spark, sample_folder).collect()
    }
    assert len(scores) == len(stored(sample_folder, "documents"))
    for doc_id, row in scores.items():
        assert row.held_out == (
            crc32(str(doc_id).encode()) % 3 == 1
        ) and row.predicted == (row.score >= 0.5)
    held_out = [
        label
        for label in stored(sample_folder, "labels")
        if scores[label["doc_id"]].held_out
    ]
    for quality in (0, 1):
        predictions = [
            scores[row["doc_id"]].predicted
            for row in held_out
            if row["quality"] == quality
        ]
        assert predictions.count(quality) > 0.85 * len(predictions)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    corpus = make_documents(
        spark, [" ".join(generate_words(doc_id, 20)) for doc_id in range(30)]
    )
    held_out = [
        (doc_id, 1) for doc_id in range(30) if crc32(str(doc_id).encode()) % 3 == 1
    ]
    table(spark, held_out, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert {
        row.score
        for row in score_quality(
            corpus, queries.train_quality_model(corpus, str(tmp_path))
        ).collect()
    } == {0.5}


def test_scores_edge_case_rows_on_full_text(spark):
    texts = [
        shouted(n) if n % 2 else " ".join(generate_words(n, 60)) for n in range(60)
    ]
    labels = table(
        spark,
        [*((n, 1 - n % 2) for n in range(60)), (None, 1), (0, None), (0, 1), (99, 0)],
        LABEL_SCHEMA,
    )
    corpus = with_conflicting_columns(make_documents(spark, texts))
    config = TrainingConfig(steps=1000)
    model = fit_quality_model(corpus, labels, config)
    assert np.array_equal(
        model.embeddings,
        fit_quality_model(corpus.repartition(7), labels, config).embeddings,
    )

    clean_text = " ".join(generate_words(70, 3000))
    noisy_text = " ".join([*generate_words(70, 3000), *map(shouted, range(100, 1100))])
    edge_case_df = with_conflicting_columns(
        make_documents(
            spark,
            [*EDGE_CASE_TEXTS, clean_text, clean_text, noisy_text],
            [None] * (len(EDGE_CASE_TEXTS) + 3),
        )
    )
    scores = [row.score for row in score_quality(edge_case_df, model).collect()]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]
    retained_rows = (
        drop_low_quality(edge_case_df, model).filter("length(text) > 1000").collect()
    )
    assert [(row.text, row.score) for row in retained_rows] == [
        (clean_text, "extra")
    ] * 2
    assert score_quality(make_documents(spark, []), model).collect() == []


def test_training_sample_respects_limits_and_skips_conflicting_labels(spark):
    corpus = make_documents(spark, ["0123456789"] * 200, [i // 2 for i in range(200)])
    labels = table(
        spark, [*((doc_id, 1) for doc_id in range(100)), (0, 0)], LABEL_SCHEMA
    )
    configs = (
        TrainingConfig(),
        TrainingConfig(max_documents=20),
        TrainingConfig(max_bytes=75),
    )
    assert [
        sample_training_data(corpus, labels, config).count() for config in configs
    ] == [99, 20, 7]


def test_chunked_hashing_preserves_all_ngrams(monkeypatch):
    text = " ".join(generate_words(0, 500)).encode()
    expected = np.sort(SubwordFeaturizer().of(text))
    monkeypatch.setattr("tillvoice.llm.subword_model.CHARACTERS_AT_ONCE", 101)
    assert np.array_equal(np.sort(SubwordFeaturizer().of(text)), expected)
