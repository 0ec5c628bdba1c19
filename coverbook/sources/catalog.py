"""Register and look up tables in the Spark catalog, where SQL users can query them by name."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coverbook.session import create_local_df
from coverbook.storage.warehouse import Warehouse
from coverbook.tables import Table


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {{location}}",
        location=location,
    )


def register_table(spark: SparkSession, database: str, table: Table, path: str) -> None:
    """Register the Parquet files at ``path`` as an external table, unless it already exists. No data is copied."""
    qualified_name = f"{_quote_identifier(database)}.{table.name}"
    if not spark.catalog.tableExists(qualified_name):
        spark.catalog.createTable(qualified_name, path, "parquet", table.schema)


def sync_table(
    spark: SparkSession, database: str, table: Table, warehouse: Warehouse
) -> None:
    """Register a warehouse table, or update its location if it was already registered from the same warehouse."""
    qualified_name = f"{_quote_identifier(database)}.{table.name}"
    location = warehouse.location(table)
    description = f"{table.name} of {warehouse.root}"
    if not spark.catalog.tableExists(qualified_name):
        spark.catalog.createTable(
            qualified_name, location, "parquet", table.schema, description
        )
    elif spark.catalog.getTable(qualified_name).description == description:
        spark.sql(
            f"ALTER TABLE {qualified_name} SET LOCATION {{location}}", location=location
        )
        spark.catalog.refreshTable(qualified_name)


def list_tables(spark: SparkSession, database: str, like: str = "%") -> DataFrame:
    """List the database's tables that match a SQL LIKE pattern, sorted by ``table_name``."""
    all_tables = spark.sql(f"SHOW TABLES IN {_quote_identifier(database)}")
    matching_tables = all_tables.filter(
        ~col("isTemporary") & col("tableName").like(like)
    )
    return matching_tables.select(col("tableName").alias("table_name")).orderBy(
        "table_name"
    )


def find_tables(
    spark: SparkSession, database: str, like: str = "%"
) -> dict[str, DataFrame]:
    """Return a DataFrame for each table found by ``list_tables``, keyed by name."""
    names = [row.table_name for row in list_tables(spark, database, like).collect()]
    return {
        name: spark.table(f"{_quote_identifier(database)}.{_quote_identifier(name)}")
        for name in names
    }


def filter_tables_like(
    spark: SparkSession, tables: Mapping[str, DataFrame], like: str
) -> dict[str, DataFrame]:
    """Filter a mapping of unregistered tables to those whose names match a SQL LIKE pattern."""
    names_df = create_local_df(
        spark, [{"name": name} for name in tables], "name string"
    )
    return {
        row.name: tables[row.name]
        for row in names_df.filter(col("name").like(like)).collect()
    }


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
