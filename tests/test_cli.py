import os

import pytest

from tests.support import assert_same_rows
from tillvoice.cli import main
from tillvoice.sources.database import Database
from tillvoice.sources.topics import FolderTopic
from tillvoice.sources.warehouse import sales_table, streamed_feedback_table
from tillvoice.streaming.feedback import json_copy
from tillvoice.streaming.reconciliation import status_table

LOOKUP_ARGS = "{work}/profiles {work}/translations {data}/sentiment_lexicon.parquet"


@pytest.fixture
def run(spark, odd_folder, tmp_path):
    def run_command(command: str, status: int = 0) -> None:
        assert (
            main(
                [arg.format(work=tmp_path, data=odd_folder) for arg in command.split()]
            )
            == status
        )

    return run_command


def test_sales_pipeline_end_to_end(spark, run, tmp_path, capsys):
    (tmp_path / "sales.csv").write_text(
        "product,quantity,sale_date\nSoup,2,2025-07-01\nTea,1,yesterday\nBun,0,\n"
    )
    table_args = "{work}/sales {work}/campaign_feedback_enriched"
    url = "jdbc:derby:memory:dashboards;create=true"

    run("create-tables {work} operations")
    run("load-sales {work}/sales.csv {work}/sales {work}/dropped")
    run("sync-database {work} " + url)
    run("nightly-sales {work}/sales.csv {work}/sales {work}/dropped monday")
    run("compact-tables " + table_args)
    run("nightly-sales {work}/sales.csv {work}/sales {work}/dropped monday")
    run("sync-database {work} " + url)
    run("check-quality " + table_args)
    run("validate " + table_args + " {work}/validations --strict", status=1)

    sales = sales_table(spark, f"{tmp_path}/sales")
    assert (sales.read().count(), sales.batch_count()) == (4, 1)
    assert_same_rows(
        Database(spark, url).query("SELECT * FROM sales").drop("id", "row_key"),
        sales.read().drop("id"),
    )
    assert spark.table("operations.sales").count() == 4
    query_args = [
        "--query",
        "sales_curated",
        'SELECT "sale_date" AS sale_date, "quantity", "total_amount" FROM sales',
    ]
    assert (
        main(
            [
                "validate-database",
                url,
                f"{tmp_path}/validations",
                *query_args,
                "--strict",
            ]
        )
        == 1
    )
    assert "null_sale_date" in capsys.readouterr().out


def test_feedback_pipeline_end_to_end(spark, run, tmp_path):
    run(
        "take-in-feedback {data}/feedback_requests.parquet {work}/journal {work}/archive {work}/topic"
    )
    run(
        "backfill-feedback {data}/raw_objects.parquet {work}/journal {work}/archive {work}/topic"
    )
    run("republish {data}/raw_objects.parquet {work}/topic")
    run("compact-archive {data}/raw_objects.parquet {work}/compact {work}/unreadable")
    run("refresh-profiles {data}/language_samples.parquet {work}/profiles")
    run("merge-translations {data}/translation_calls.parquet {work}/translations june")
    run(
        "upsert-mapping {data}/mapping_submissions.parquet {work}/mapping {work}/invalid"
    )
    run(
        "enrich-feedback {work}/topic {work}/enriched {work}/skipped {work}/enriching --positive-from 2 "
        + LOOKUP_ARGS
    )
    run("land-feedback {work}/topic {work}/landed {work}/landing --copy-to {work}/copy")
    run("enrich-unscored {work}/landed " + LOOKUP_ARGS)
    run("merge-double-writes {work}/landed {work}/twins")

    enriched_df, landed_df = (
        streamed_feedback_table(spark, f"{tmp_path}/{name}").read()
        for name in ("enriched", "landed")
    )
    assert {row.sentiment_label for row in enriched_df.collect()} == {
        "neutral",
        "negative",
    }
    assert {row.sentiment_label for row in landed_df.collect()} == {
        "positive",
        "neutral",
        "negative",
    }
    published_df = FolderTopic(spark, f"{tmp_path}/topic").read()
    copied_df = json_copy(spark, f"{tmp_path}/copy").read()
    assert (
        landed_df.select("message_id").distinct().count()
        == published_df.count()
        == copied_df.count()
    )
    with pytest.raises(FileNotFoundError, match="mistyped"):
        run(
            "enrich-unscored {work}/landed "
            + LOOKUP_ARGS.replace("translations", "mistyped")
        )

    streaming_commands = {
        "deduplicate-events {work}/topic": "",
        "count-hourly {work}/topic": "",
        "monitor-quality {work}/topic": "",
        "track-sessions {work}/topic": "",
        "track-sales-totals {data}/sales_raw.parquet": "",
        "track-product-sentiment {work}/topic": "{work}/landed {work}/mapping "
        + LOOKUP_ARGS,
        "watch-negative-feedback {work}/topic": LOOKUP_ARGS,
        "reconcile-publishing {data}/raw_objects.parquet {work}/topic": "",
    }
    for index, (command, extra_args) in enumerate(streaming_commands.items()):
        run(
            f"{command} {tmp_path}/table{index} {tmp_path}/progress{index} {extra_args}"
        )
        assert (
            spark.read.parquet(
                f"{tmp_path}/table{index}", recursiveFileLookup=True
            ).count()
            > 0
        )


def test_republish_restores_topic_from_archive(spark, run, tmp_path):
    run(
        "take-in-feedback {data}/feedback_requests.parquet {work}/journal {work}/archive {work}/lost"
    )
    run("republish {work}/archive {work}/lost --by-line --output {work}/nothing")
    (tmp_path / "topic").mkdir()
    run("republish {work}/archive {work}/topic --by-line")
    run(
        "reconcile-publishing {work}/archive {work}/topic {work}/statuses {work}/progress --by-line"
    )

    original_df, restored_df = (
        FolderTopic(spark, f"{tmp_path}/{name}").read().select("value")
        for name in ("lost", "topic")
    )
    assert spark.read.parquet(f"{tmp_path}/nothing").isEmpty()
    assert_same_rows(restored_df, original_df)
    assert (
        status_table(spark, f"{tmp_path}/statuses")
        .read()
        .filter("status in ('ok', 'late')")
        .count()
        == original_df.count()
    )


def test_quality_check_fails_on_missing_table(run):
    with pytest.raises(FileNotFoundError):
        run("check-quality {work}/sales {work}/feedback")


def test_queries_are_listed_and_run_by_name(spark, run, tmp_path, capsys):
    run("queries")
    assert "Revenue beside sentiment" in capsys.readouterr().out
    run("query sales_summary {data} --output {work}/summary")
    assert "revenue" in spark.read.parquet(f"{tmp_path}/summary").columns
    with pytest.raises(SystemExit):
        run("query no_such_query {data}")
