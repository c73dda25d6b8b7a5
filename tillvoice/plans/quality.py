"""Data quality checks, audits and repairs for the stored tables and the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvoice.jobs.validation import ValidationStore
from tillvoice.jobs.warehouse import merge_double_writes
from tillvoice.operators import audits, duplicates, expectations, topic_audits
from tillvoice.operators.expectations import STANDARD_SUITES
from tillvoice.operators.shaping import union_all
from tillvoice.schemas import FEEDBACK
from tillvoice.sources.datasets import Datasets
from tillvoice.sources.scratch import new_scratch_location
from tillvoice.sources.warehouse import feedback_table

DATE_COLUMNS = {"sales_curated": "sale_date", "feedback_curated": "feedback_date"}
PRIMARY_KEYS = {
    "sales_curated": "id",
    "feedback_curated": "id",
    "campaign_product_mapping": "campaign_id",
}


def daily_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily volume and rule check counts for the sales and feedback tables as a single row."""
    data = Datasets(spark, folder)
    return audits.daily_checks(data["sales_curated"], data["feedback_curated"])


def suite_validation_run(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the sales and feedback tables against their standard suites and store the results."""
    data = Datasets(spark, folder)
    store = ValidationStore(spark, new_scratch_location(spark, "validations"))
    return store.run((data[name], suite) for name, suite in STANDARD_SUITES.items())


def validation_history_report(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the sales and feedback tables by month, store every run and summarise the run history."""
    data = Datasets(spark, folder)
    store = ValidationStore(spark, new_scratch_location(spark, "validations"))
    for name, suite in STANDARD_SUITES.items():
        store.run_by_month(data[name], suite, DATE_COLUMNS[name])
    return store.refresh_summary().drop("run_name", "run_time")


def validation_failed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return every stored row that fails a standard check, so that it can be repaired."""
    data = Datasets(spark, folder)
    return union_all(
        expectations.find_failed_rows(data[name], suite)
        for name, suite in STANDARD_SUITES.items()
    )


def rule_table_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the curated tables against the user-defined suites in the ``quality_rules`` table."""
    data = Datasets(spark, folder)
    return expectations.validate_rule_table(
        data["quality_rules"], {name: data[name] for name in PRIMARY_KEYS}
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of the sales and feedback tables, as a basis for writing validation rules."""
    data = Datasets(spark, folder)
    return union_all(
        audits.profile_columns(data[name]).select(F.lit(name).alias("table_name"), "*")
        for name in STANDARD_SUITES
    )


def sales_amount_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find sales whose source total differs from quantity times price, which the load does not validate."""
    return audits.amount_mismatches(Datasets(spark, folder)["sales_curated"])


def broken_links(spark: SparkSession, folder: str) -> DataFrame:
    """Check campaign and product referential integrity across feedback, mapping and sales, which lack foreign keys."""
    data = Datasets(spark, folder)
    return audits.broken_links(
        data["sales_curated"],
        data["feedback_curated"],
        data["campaign_product_mapping"],
    )


def daily_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find days with abnormally low or high row counts, such as after a missed or duplicate load."""
    data = Datasets(spark, folder)
    date_dfs = [
        data[name].select(F.lit(name).alias("table_name"), F.col(column).alias("day"))
        for name, column in DATE_COLUMNS.items()
    ]
    return audits.volume_anomalies(union_all(date_dfs))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find sales whose price is an outlier for the product, such as cents entered as whole currency units."""
    return audits.price_outliers(Datasets(spark, folder)["sales_curated"])


def sales_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate sales, such as those left by a rerun of the load, and the excess revenue they add."""
    return duplicates.duplicate_sales(Datasets(spark, folder)["sales_curated"])


def feedback_double_write_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the feedback table and remove the unscored duplicates caused by landing and enrichment both writing to it."""
    root = new_scratch_location(spark, "double-writes")
    table = feedback_table(spark, f"{root}/feedback")
    table.adopt(Datasets(spark, folder)["feedback_curated"])
    merge_double_writes(spark, table.location, f"{root}/cancelled")
    return table.read().select(*FEEDBACK.names)


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the keys and value types that producers actually send, since consumers silently drop unknown keys."""
    return topic_audits.detect_schema_drift(Datasets(spark, folder)["feedback_topic"])


def topic_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the missing offset ranges that the landing job silently skips."""
    return topic_audits.find_offset_gaps(Datasets(spark, folder)["feedback_topic"])


def feedback_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Report feedback arrival delays, which show how long a date partition keeps receiving late data."""
    return topic_audits.arrival_delays(Datasets(spark, folder)["feedback_topic"])
