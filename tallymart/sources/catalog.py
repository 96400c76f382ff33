"""Expose warehouse layers as SQL schemas for analysts and BI tools."""

from pyspark.sql import DataFrame

from tallymart.sources.literals import create_literal_df
from tallymart.sources.warehouse import Warehouse


def publish_layer(
    warehouse: Warehouse, layer: str, schema_name: str | None = None
) -> None:
    """Register a layer's current tables as ``<schema>.<table>`` in the session catalog.

    The tables are external, and republishing updates their locations. A catalog table has
    a single location, so a table written by multiple jobs is compacted first.
    """
    spark = warehouse.spark
    schema_name = schema_name or layer
    sql_args = {"name": schema_name, "folder": f"{warehouse.root}/_catalog"}
    spark.sql(
        "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder", sql_args
    )
    for table_name in warehouse.layer(layer):
        table = f"{schema_name}.{table_name}"
        path = warehouse.compact(f"{layer}.{table_name}")
        version = warehouse.version(f"{layer}.{table_name}")
        if not spark.catalog.tableExists(table):
            spark.catalog.createTable(
                table, path, "parquet", version.schema, recursiveFileLookup="true"
            )
            continue
        if (
            spark.catalog.getTable(table).tableType != "EXTERNAL"
            or spark.table(table).columns != version.schema.names
        ):
            raise ValueError(
                f"{table} exists, but is a managed table or has other columns"
            )
        spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder",
            {"name": table, "folder": path},
        )


def list_columns(warehouse: Warehouse) -> DataFrame:
    """Return the position, name and data type of every column in every warehouse table."""
    rows = [
        (table_name, position, column.name, column.dataType.simpleString())
        for table_name in warehouse.names
        for position, column in enumerate(warehouse.version(table_name).schema, start=1)
    ]
    return create_literal_df(
        warehouse.spark,
        rows,
        "table_name string, position int, column_name string, type string",
    )
