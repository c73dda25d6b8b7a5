"""Register stored tables in the Spark catalog for SQL clients and dashboards.

Tables are external, so catalog operations never modify the data files. The table comment holds the stored table's path.
"""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def register_table(
    spark: SparkSession,
    name: str,
    table_path: str,
    schema: StructType,
    file_format: str,
    data_glob: str,
) -> None:
    """Create an external table for ``table_path`` if missing. Raise ``ValueError`` if ``name`` refers to another table."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema.toDDL()}) USING {file_format} "
        "OPTIONS (recursiveFileLookup 'true') LOCATION :folders COMMENT :table",
        {"name": name, "folders": data_glob, "table": table_path},
    )
    if not _is_registered(spark, name, table_path):
        raise ValueError(f"{name} already names another table than {table_path}")


def update_table_location(
    spark: SparkSession, name: str, table_path: str, data_glob: str
) -> None:
    """Atomically set the table's location to a directory glob. Do nothing if the table is not registered."""
    if _is_registered(spark, name, table_path):
        spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folders",
            {"name": name, "folders": data_glob},
        )


def _is_registered(spark: SparkSession, name: str, table_path: str) -> bool:
    return (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).description == table_path
    )
