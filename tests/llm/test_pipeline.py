"""Tests for the corpus pipeline. The injected texts and the credential are synthetic."""

from hashlib import sha1

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.rows import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_words,
    stored,
    table,
)
from tests.support import with_task_retries
from tillvoice.llm import (
    chat,
    decontamination,
    licenses,
    near_duplicates,
    quality_rules,
    secret_scan,
    sharding,
)
from tillvoice.llm.corpus import read_table
from tillvoice.llm.token_store import TokenStore
from tillvoice.llm.tokenizing import read_tokenizer_json
from tillvoice.sources.scratch import materialize


def test_each_stage_processes_previous_stage_output(spark, sample_folder):
    high_quality_ids = {
        row["doc_id"] for row in stored(sample_folder, "labels") if row["quality"]
    }
    items = [row["text"] for row in stored(sample_folder, "benchmark")]
    long_docs = [
        row for row in stored(sample_folder, "documents") if row["n_chars"] > 3000
    ]
    clean_texts = [
        row["text"] for row in long_docs if row["doc_id"] in high_quality_ids
    ]
    first, second, third = (
        " ".join(reversed(text.split(" "))) for text in clean_texts[:3]
    )
    secret = sha1(b"5").hexdigest()
    injected_texts = {
        -1: first + " and more",
        -2: first,
        -3: "!! ".join(second.upper().split()),
        -4: f"{second} {items[0]}",
        -5: f'{third} token = "{secret}"',
    }
    rows = [
        (i, text, None, None, None)
        for i, text in [
            *injected_texts.items(),
            (-2, first),
            *((None, t) for t in EDGE_CASE_TEXTS),
        ]
    ]
    docs = read_table(spark, sample_folder, "documents").union(
        table(spark, rows, f"{DOCUMENT_SCHEMA}, n_chars long")
    )

    retained_ids_by_stage, columns = [], docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_folder))
        assert docs.columns == columns
        retained_ids_by_stage.append(
            sorted(row.doc_id for row in docs.where("doc_id < 0").collect())
        )
    assert retained_ids_by_stage == [
        [-5, -4, -2, -2, -1],
        [-5, -4, -2],
        [-5, -2],
        [-5, -2],
    ]

    redacted_row = docs.where("doc_id = -5").first()
    assert secret not in redacted_row.text and redacted_row.n_chars == len(
        redacted_row.text
    )
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, sample_folder)
    expected = (
        Tokenizer.from_str(read_tokenizer_json(None))
        .encode(redacted_row.text, add_special_tokens=False)
        .ids
    )
    assert encoded_df.count() == docs.count() > 700
    assert encoded_df.where("doc_id = -5").first().token_ids == expected


def test_empty_tables_pass_through_all_stages(spark, sample_folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, sample_folder, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_filters_require_only_id_and_text_columns(spark):
    text = " ".join(generate_words(1, 60))
    secret = sha1(b"5").hexdigest()
    minimal_df = make_documents(
        spark, [text, f'{text} token = "{secret}"', "too short"]
    ).select("doc_id", "text")
    filtered_df = quality_rules.filter_by_quality_rules(minimal_df)
    redacted_df = secret_scan.redact_secrets(
        filtered_df, secret_scan.fit_secret_scanner(filtered_df)
    )
    assert sorted(redacted_df.collect()) == [
        (0, text),
        (1, f'{text} token = "{secret_scan.MASK}"'),
    ]


def test_task_retries_and_disabled_broadcast_do_not_change_results(
    spark, tmp_path, monkeypatch
):
    corpus = make_documents(
        spark,
        [
            " ".join(replace_random_words(generate_words(i % 40, 100), 1, i))
            for i in range(100)
        ],
    )

    def collect_results(df, output_dir):
        store = TokenStore(spark, f"{output_dir}/tokens")
        store.write(df, 1)
        shards_df = sharding.write_shards(df, f"{output_dir}/shards", 3)
        return [
            sorted(result.collect())
            for result in (
                store.read(),
                shards_df,
                near_duplicates.drop_near_duplicates(df),
            )
        ]

    baseline = collect_results(corpus, tmp_path / "calm")
    monkeypatch.setattr("tillvoice.llm.corpus.MAX_BROADCAST_KEYS", 0)
    assert (
        collect_results(with_task_retries(corpus.coalesce(2)), tmp_path / "rough")
        == baseline
    )


def test_expression_only_operators_use_no_python_udfs(spark):
    corpus = make_documents(spark, ["a b c d e f"])
    results = [
        chat.format_conversations(
            corpus.selectExpr(
                "doc_id AS conv_id", "0 AS turn", "'user' AS role", "text"
            )
        ),
        licenses.scan_licenses(corpus),
        quality_rules.compute_document_metrics(corpus),
        decontamination.find_contamination(
            corpus, corpus.withColumnRenamed("doc_id", "item_id")
        ),
        sharding.shuffle_into_shards(corpus, 2),
    ]
    for result in results:
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
