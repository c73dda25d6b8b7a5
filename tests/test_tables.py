import shutil
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_final_plan, read_rows
from tillvoice.plans import loading, steps
from tillvoice.schemas import FEEDBACK, LONG, MESSAGES, STRING, build_schema
from tillvoice.sources.database import PASSWORD_VARIABLE, Database
from tillvoice.sources.datasets import Datasets
from tillvoice.sources.files import Folder
from tillvoice.sources.scratch import new_scratch_location
from tillvoice.sources.tables import FOLD_COUNT, Table
from tillvoice.sources.topics import FolderTopic, KafkaTopic, open_topic
from tillvoice.sources.warehouse import date_range_filter, sales_table


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark,
        str(tmp_path),
        build_schema(id=LONG, amount=LONG, note=STRING),
        identity="id",
    )


def make_amounts(spark, count):
    return spark.range(count, numPartitions=3).toDF("amount")


def test_ids_and_batch_names_persist_after_old_data_is_deleted(
    spark, table, tmp_path_factory
):
    table.append(make_amounts(spark, 10), "a")
    last_id = table.last_id()
    first_folder = table.version().parts[0].path
    table.replace(table.read().filter("amount = 0"), "b")
    pruned_path = tmp_path_factory.mktemp("pruned") / "table"
    shutil.copytree(
        table.location, pruned_path, ignore=shutil.ignore_patterns(first_folder)
    )
    pruned_table = replace(table, location=str(pruned_path))

    pruned_table.append(make_amounts(spark, 10), "a")
    pruned_table.append(make_amounts(spark, 3), "c")

    assert pruned_table.read().count() == 4
    assert pruned_table.read_batch("c").agg(F.min("id")).first()[0] > last_id


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.append(make_amounts(spark, 5), "a")
    failing_df = make_amounts(spark, 9).withColumn(
        "note", F.when(F.col("amount") == 8, F.raise_error("disk full"))
    )
    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="disk full"):
            write(failing_df, "b")
    assert table.read().count() == 5
    table.append(make_amounts(spark, 9), "b")
    assert (
        table.read().count()
        == spark.read.parquet(table.current_location()).count()
        == 14
    )


def with_concurrent_writer(table, concurrent_job):
    """Return a copy of ``table`` that runs ``concurrent_job`` between each write and its commit."""

    class ConcurrentWriteTable(Table):
        def _write(self, *args):
            super()._write(*args)
            concurrent_job()

    return ConcurrentWriteTable(**vars(table))


def test_concurrent_full_and_incremental_compactions_preserve_rows(
    spark, table, monkeypatch
):
    monkeypatch.setattr("tillvoice.sources.tables.FOLD_COUNT", 2)
    for batch, count in {"large": 100_000, "medium": 10_000, "a": 3, "b": 3}.items():
        table.append(make_amounts(spark, count), batch)
    assert with_concurrent_writer(table, table.fold).compact()[0] == 6
    for batch in "cd":
        table.append(make_amounts(spark, 3), batch)
    with_concurrent_writer(table, table.compact).fold()
    assert (table.batch_count(), table.read().count()) == (1, 110_012)


def test_later_commit_fails_for_concurrent_rewrites_or_identity_appends(spark, table):
    table.append(make_amounts(spark, 4), "a")
    with pytest.raises(RuntimeError, match="at the same time"):
        with_concurrent_writer(
            table, lambda: table.rewrite(lambda df: df.filter("amount > 0"), "b")
        ).replace(table.read(), "c")
    with pytest.raises(RuntimeError, match="at the same time"):
        with_concurrent_writer(
            table, lambda: table.append(make_amounts(spark, 2), "d")
        ).append(make_amounts(spark, 9), "e")
    assert table.read().count() == 5


def test_uncommitted_files_are_ignored_after_crash(spark, table):
    def crash():
        raise InterruptedError

    table.list_as("crashed")
    with pytest.raises(InterruptedError):
        with_concurrent_writer(table, crash).append(make_amounts(spark, 5), "a")
    assert (
        not table.holds("a")
        and table.read().isEmpty()
        and spark.table("crashed").isEmpty()
    )
    table.append(make_amounts(spark, 5), "a")
    assert table.read().count() == spark.table("crashed").count() == 5


def test_partition_rewrite_preserves_files_in_other_partitions(
    spark, odd_folder, tmp_path
):
    sales_df = Datasets(spark, odd_folder)["sales_curated"]
    table = sales_table(spark, str(tmp_path))
    table.adopt(sales_df)
    table.list_as("by_month")
    files_before = set(table.read().inputFiles())
    version = table.version().number

    table.rewrite(lambda df: df.withColumn("quantity", F.lit(0)), "repair", ["2025-04"])

    assert (
        files_before & set(table.read().inputFiles())
        == {file for file in files_before if "month=2025-04" not in file}
        != files_before
    )
    in_april = F.trunc("sale_date", "month") == date(2025, 4, 1)
    expected_df = sales_df.withColumn(
        "quantity", F.when(in_april, 0).otherwise(sales_df.quantity)
    )
    assert_same_rows(spark.table("by_month"), expected_df)
    assert [df.count() for df in table.difference(version, version + 1)] == [
        sales_df.filter(in_april).count()
    ] * 2


def test_latest_version_lookup_uses_few_existence_checks(
    spark, table, tmp_path, monkeypatch
):
    table.append(make_amounts(spark, 2), "a")
    for version in range(1, 3000):
        shutil.copy(
            tmp_path / "_versions" / f"{0:09d}",
            tmp_path / "_versions" / f"{version:09d}",
        )
    exists_calls, original_exists = [], Folder.exists
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda folder: exists_calls.append(folder) or original_exists(folder),
    )
    assert table.version().number == 2999 and len(exists_calls) < 30


def test_reads_are_snapshot_isolated(spark, table):
    table.append(make_amounts(spark, 2), "a")
    first_snapshot_df = table.read()
    table.append(make_amounts(spark, 3), "b")
    second_snapshot_df = table.read()
    table.replace(second_snapshot_df.filter("amount = 2"), "c")
    table.append(make_amounts(spark, 7), "a")
    counts_df = (
        first_snapshot_df.groupBy()
        .count()
        .union(second_snapshot_df.groupBy().count())
        .union(table.read().groupBy().count())
    )
    assert [row[0] for row in counts_df.collect()] == [2, 5, 1]


@pytest.mark.parametrize("batch", ["", "../up", "a*"])
def test_rejects_unsafe_batch_names(spark, table, batch):
    with pytest.raises(ValueError, match="batch name"):
        table.append(make_amounts(spark, 1), batch)


def test_curated_tables_are_populated_from_sources(spark, folder):
    column_stats = {
        (row.table_name, row.column_name): row
        for row in loading.create_curated_tables(spark, folder).collect()
    }
    sales = read_rows(folder, "sales_curated")
    assert len(column_stats) == 20
    non_null_count = sum(row["unit_price"] is not None for row in sales)
    assert column_stats["sales", "unit_price"][2:] == (
        "decimal(10,2)",
        len(sales),
        non_null_count,
    )
    assert column_stats["campaign_feedback_enriched", "lang"].filled_count == 0


def test_date_filter_prunes_month_partitions(spark, odd_folder, tmp_path):
    table = sales_table(spark, str(tmp_path))
    day = date(2025, 4, 1)
    table.adopt(Datasets(spark, odd_folder)["sales_curated"])
    filtered_df = table.read(date_range_filter("sale_date", day, day))
    assert_same_rows(
        filtered_df,
        [
            row
            for row in read_rows(odd_folder, "sales_curated")
            if row["sale_date"] == day
        ],
    )
    assert "PartitionFilters: [isnotnull(month" in get_final_plan(filtered_df)


def test_database_round_trip_preserves_rows(spark, folder):
    assert_same_rows(
        loading.database_round_trip(spark, folder), read_rows(folder, "sales_curated")
    )
    assert_same_rows(
        steps.feedback_from_database(spark, folder),
        read_rows(folder, "feedback_curated"),
    )
    guest_sale_count = sum(
        row["username"] == "guest" for row in read_rows(folder, "sales_curated")
    )
    assert (
        spark.sql("SELECT * FROM sales_query WHERE username = 'guest'").count()
        == guest_sale_count
    )
    assert spark.table("sales_query").rdd.getNumPartitions() > 1


def test_password_is_read_from_environment_and_omitted_from_repr(spark, monkeypatch):
    # Dummy password for this test.
    monkeypatch.setenv(PASSWORD_VARIABLE, "not-a-real-password")
    database = Database(spark, "jdbc:postgresql://db.invalid/shop")
    assert database.options["password"] == "not-a-real-password"
    assert "not-a-real-password" not in repr(database)


def test_kafka_read_options_and_record_conversion(spark):
    topic = open_topic(spark, "kafka://one:9092,two:9092")
    assert (
        topic.read_options("earliest").items()
        >= {
            "kafka.bootstrap.servers": "one:9092,two:9092",
            "subscribe": "feedback.created",
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }.items()
    )
    records_df = spark.range(12).selectExpr(
        "int(id % 3) partition",
        "id div 3 offset",
        "now() timestamp",
        "binary('{}') value",
    )
    messages_df = KafkaTopic.as_messages(records_df)
    assert messages_df.schema.simpleString() == MESSAGES.simpleString()
    assert messages_df.select("message_id").distinct().count() == 12
    assert isinstance(open_topic(spark, "s3a://bucket/topic"), FolderTopic)


def test_scratch_location_is_under_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_location(spark, "test").startswith(checkpoint_dir)
