"""Queries that load sales and the campaign mapping into the curated tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillvoice.jobs import lookups, sales, warehouse
from tillvoice.jobs.database import load_sales_files
from tillvoice.operators import csv_objects, mapping, sales_typing
from tillvoice.operators.shaping import split_at_time_midpoint
from tillvoice.reports import deliveries
from tillvoice.sources.database import get_configured_database
from tillvoice.sources.datasets import Datasets
from tillvoice.sources.objects import SALES_BUCKET, read_objects
from tillvoice.sources.scratch import new_scratch_location
from tillvoice.sources.tables import new_batch_name
from tillvoice.sources.warehouse import sales_table


def create_curated_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create, populate and describe the three curated tables. Creation runs twice to exercise idempotency."""
    data = Datasets(spark, folder)
    root = new_scratch_location(spark, "curated")
    initial_data = {
        "sales": data["sales_curated"],
        "campaign_feedback_enriched": data["feedback_curated"],
        "campaign_product_mapping": data["campaign_product_mapping"],
    }
    database = f"curated_{new_batch_name()}"
    for _ in range(2):
        warehouse.create_curated_tables(spark, root, database, initial_data)
    return warehouse.describe_curated_tables(spark, database)


def nightly_sales_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nightly load on a copy of the sales table and return its health metrics before and after."""
    data = Datasets(spark, folder)
    root = new_scratch_location(spark, "nightly")
    sales_table(spark, f"{root}/sales").adopt(data["sales_curated"])
    return sales.run_nightly(
        spark,
        data.location("sales_raw"),
        f"{root}/sales",
        f"{root}/refused",
        new_batch_name(),
    )


def sales_id_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the surrogate keys assigned to new sales in a copy of the sales table, continuing from its maximum id."""
    data = Datasets(spark, folder)
    root = new_scratch_location(spark, "ids")
    table = sales_table(spark, f"{root}/sales")
    table.adopt(data["sales_curated"])
    previous_max_id = table.last_id()
    load_result = sales.load_sales(
        spark, data.location("sales_raw"), table.location, f"{root}/refused"
    )
    sales.verify_ids(table)
    return load_result.new_rows.select(
        "line_id", "id", F.lit(previous_max_id).cast("long").alias("previous_max_id")
    )


def sales_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the deliveries incrementally in two batches. A redelivered file replaces its previous version."""
    table = sales.IncrementalSales(spark, new_scratch_location(spark, "deliveries"))
    for batch in split_at_time_midpoint(
        Datasets(spark, folder)["sales_raw"], "delivered_at"
    ).values():
        table.apply(batch)
    return table.read()


def sales_load_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Return every invalid cell that causes the sales load to drop a line or silently lose a value."""
    return sales_typing.find_invalid_cells(Datasets(spark, folder)["sales_raw"])


def sales_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the franchise CSV files, whose headers differ, into one dataset with the declared columns."""
    return csv_objects.scan_lines(
        read_objects(
            spark, Datasets(spark, folder).location("raw_objects"), SALES_BUCKET
        )
    )


def sales_csv_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each franchise file's column types from its values to find files that would load with the wrong types."""
    return csv_objects.infer_types(
        read_objects(
            spark, Datasets(spark, folder).location("raw_objects"), SALES_BUCKET
        )
    )


def franchise_file_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report each franchise file's revenue and how many lines a load would store, corrupt, filter out or reject."""
    return deliveries.file_outcomes(sales_csv_scan(spark, folder), "object_path")


def sales_redelivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Report the changes in each redelivered sales file to distinguish harmless duplicates from revenue changes."""
    return deliveries.redelivery_changes(Datasets(spark, folder)["sales_raw"])


def database_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Append the sales to a new table in the configured database and read them back as the view ``sales_query``."""
    database = get_configured_database(spark)
    table = f"sales_{new_batch_name()}"
    database.append(Datasets(spark, folder)["sales_curated"], table)
    return database.register_query(
        "sales_query", f"SELECT * FROM {table}", split_by="id"
    )


def database_sales_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load each franchise file into the configured database once, over two runs: the earlier files, then all files."""
    files = read_objects(
        spark, Datasets(spark, folder).location("raw_objects"), SALES_BUCKET
    )
    database = get_configured_database(spark)
    load_sales_files(split_at_time_midpoint(files, "stored_at")["earlier"], database)
    return load_sales_files(files, database).read()


def mapping_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check submitted rows against the mapping's primary key and column constraints."""
    data = Datasets(spark, folder)
    return mapping.check_inserts(
        data["mapping_submissions"], data["campaign_product_mapping"]
    )


def mapping_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the submissions into a copy of the mapping and return the result, showing what changed."""
    data = Datasets(spark, folder)
    root = new_scratch_location(spark, "mapping")
    lookups.live_mapping(spark, f"{root}/mapping").table.adopt(
        data["campaign_product_mapping"]
    )
    return lookups.upsert_mapping(
        data["mapping_submissions"], f"{root}/mapping", f"{root}/invalid"
    )


def mapping_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the history of which product each campaign promoted over time."""
    data = Datasets(spark, folder)
    location = new_scratch_location(spark, "mapping-history")
    return lookups.refresh_mapping_history(
        data["campaign_product_mapping"], data["mapping_submissions"], location
    )
