"""CLI commands for batch jobs."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tillvoice import schemas
from tillvoice.cli.arguments import ENRICHER_ARGS, build_enricher
from tillvoice.jobs import archive, database, intake, lookups, sales, warehouse
from tillvoice.jobs.validation import ValidationStore
from tillvoice.operators.audits import daily_checks
from tillvoice.operators.expectations import FEEDBACK_SUITE, SALES_SUITE
from tillvoice.plans.catalog import discover_queries
from tillvoice.sources.database import Database
from tillvoice.sources.objects import ARCHIVE_BUCKET, SALES_BUCKET, read_objects
from tillvoice.sources.sales_files import read_sales_lines
from tillvoice.sources.topics import open_topic
from tillvoice.sources.warehouse import feedback_table, sales_table


def create_tables(spark: SparkSession, args: Namespace) -> None:
    """Create missing curated tables and register them in the catalog, which stays in sync with later writes."""
    warehouse.create_curated_tables(spark, args.root, args.database)


def compact_tables(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in the sales and feedback tables without stopping their writers."""
    warehouse.compact_tables(spark, args.sales, args.feedback)


def sync_database(spark: SparkSession, args: Namespace) -> None:
    """Sync inserts, updates and deletes from the three curated tables to a SQL database."""
    database.sync_database(args.root, Database(spark, args.url)).show()


def load_sales_into_database(spark: SparkSession, args: Namespace) -> None:
    """Append sales CSV files that have not been loaded yet to the sales table of a SQL database."""
    database.load_sales_files(
        read_objects(spark, args.source, SALES_BUCKET), Database(spark, args.url)
    )


def validate_database(spark: SparkSession, args: Namespace) -> int:
    """Validate named queries on a SQL database; sales_curated and feedback_curated use the standard suites."""
    rules = (
        spark.read.schema(schemas.QUALITY_RULES).parquet(args.rules)
        if args.rules
        else None
    )
    source = Database(spark, args.url)
    store = ValidationStore(spark, args.target)
    return _report_check_results(
        database.check_database(
            source, dict(args.query), store, rules, run_name=args.run_name
        ),
        args,
    )


def load_sales(spark: SparkSession, args: Namespace) -> None:
    """Append sales CSV files to the sales table."""
    sales.load_sales(
        spark, args.source, args.sales, args.quarantine, args.batch, args.multiline
    )


def nightly_sales(spark: SparkSession, args: Namespace) -> None:
    """Check the source, run the nightly sales load, and show table health before and after."""
    sales.run_nightly(
        spark, args.source, args.sales, args.quarantine, args.batch
    ).show()


def load_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new and redelivered sales files, replacing their earlier versions."""
    sales.IncrementalSales(spark, args.target).apply(
        read_sales_lines(spark, args.source, args.multiline)
    )


def take_in_feedback(spark: SparkSession, args: Namespace) -> None:
    """Validate, archive and publish feedback requests, and output their receipts."""
    _write_or_show(
        intake.ingest_feedback(
            spark, args.source, _build_intake(spark, args), args.batch
        ),
        args,
    )


def backfill_feedback(spark: SparkSession, args: Namespace) -> None:
    """Ingest historical feedback from JSON array files."""
    _write_or_show(
        intake.backfill_feedback(
            spark, args.source, _build_intake(spark, args), args.batch
        ),
        args,
    )


def compact_archive(spark: SparkSession, args: Namespace) -> None:
    """Compact a file-per-event archive into larger files."""
    archive.compact_archive(
        read_objects(spark, args.source, ARCHIVE_BUCKET), args.target, args.quarantine
    )


def republish(spark: SparkSession, args: Namespace) -> None:
    """Republish archived events that are missing from the topic."""
    files = read_objects(spark, args.archive, ARCHIVE_BUCKET, args.by_line)
    topic = open_topic(spark, args.topic)
    _write_or_show(archive.republish_missing(files, topic.read(), topic), args)


def enrich_unscored(spark: SparkSession, args: Namespace) -> None:
    """Enrich the feedback rows that were landed without a score."""
    warehouse.enrich_unscored(spark, args.feedback, build_enricher(spark, args))


def rescore_translated(spark: SparkSession, args: Namespace) -> None:
    """Merge a Parquet batch of the translator's call log and rescore the newly translated feedback."""
    calls = spark.read.schema(schemas.TRANSLATION_CALLS).parquet(args.source)
    translation_memory = lookups.memory_table(spark, args.translations)
    _write_or_show(
        warehouse.rescore_translated(
            args.feedback,
            calls,
            args.batch,
            translation_memory,
            build_enricher(spark, args),
        ),
        args,
    )


def merge_double_writes(spark: SparkSession, args: Namespace) -> None:
    """Move unscored duplicates of enriched feedback to a quarantine table."""
    warehouse.merge_double_writes(spark, args.feedback, args.quarantine)


def refresh_profiles(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the language profiles from manually labeled samples in Parquet."""
    lookups.refresh_profiles(
        spark.read.schema(schemas.LANGUAGE_SAMPLES).parquet(args.source), args.profiles
    )


def merge_translations(spark: SparkSession, args: Namespace) -> None:
    """Merge a Parquet batch of the translator's call log into the translation memory."""
    calls = spark.read.schema(schemas.TRANSLATION_CALLS).parquet(args.source)
    lookups.merge_calls(
        calls, lookups.memory_table(spark, args.translations), args.batch
    )


def upsert_mapping(spark: SparkSession, args: Namespace) -> None:
    """Upsert Parquet submissions into the campaign mapping and output the changes."""
    submissions = spark.read.schema(schemas.MAPPING_SUBMISSIONS).parquet(args.source)
    _write_or_show(
        lookups.upsert_mapping(submissions, args.mapping, args.quarantine), args
    )


def check_quality(spark: SparkSession, args: Namespace) -> None:
    """Show daily volume and data quality rule counts for the sales and feedback tables."""
    daily_checks(*_read_curated_tables(spark, args)).show()


def validate(spark: SparkSession, args: Namespace) -> int:
    """Run the standard expectation suites on the sales and feedback tables and store the results."""
    table_suite_pairs = zip(
        _read_curated_tables(spark, args), (SALES_SUITE, FEEDBACK_SUITE)
    )
    return _report_check_results(
        ValidationStore(spark, args.target).run(table_suite_pairs, args.run_name), args
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory of datasets."""
    _write_or_show(discover_queries()[args.name](spark, args.folder), args)


COMMANDS = {
    create_tables: "root database",
    compact_tables: "sales feedback",
    sync_database: "root url",
    load_sales_into_database: "source url",
    validate_database: "url target --query --rules --run-name --strict",
    load_sales: "source sales quarantine --batch --multiline",
    nightly_sales: "source sales quarantine batch",
    load_deliveries: "source target --multiline",
    take_in_feedback: "source journal archive topic --batch --output",
    backfill_feedback: "source journal archive topic --batch --output",
    compact_archive: "source target quarantine",
    republish: "archive topic --by-line --output",
    enrich_unscored: f"feedback {ENRICHER_ARGS}",
    rescore_translated: f"feedback source batch {ENRICHER_ARGS} --output",
    merge_double_writes: "feedback quarantine",
    refresh_profiles: "source profiles",
    merge_translations: "source translations batch",
    upsert_mapping: "source mapping quarantine --output",
    check_quality: "sales feedback",
    validate: "sales feedback target --run-name --strict",
    query: "name folder --output",
}


def _build_intake(spark: SparkSession, args: Namespace) -> intake.Intake:
    return intake.Intake(
        spark, args.journal, args.archive, open_topic(spark, args.topic)
    )


def _read_curated_tables(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    return [
        table.existing().read()
        for table in (
            sales_table(spark, args.sales),
            feedback_table(spark, args.feedback),
        )
    ]


def _report_check_results(results: DataFrame, args: Namespace) -> int:
    results.show(results.count(), truncate=False)
    return int(args.strict and not results.filter("not success").isEmpty())


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=80)
