"""Jobs that parse the CSV records in a source directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.schema.extracts import CSV_RECORDS, ORDER_ITEMS, ORDER_REVIEWS
from tallymart.schema.table import Table
from tallymart.sources.csv_records import data_records, parse_records
from tallymart.sources.parquet import SourceFolder


def ingest_order_items_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse order item records into typed columns and flag malformed records."""
    return _ingest(spark, source_dir, ORDER_ITEMS)


def ingest_reviews_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse reviews into typed columns, preserving quotes, commas and line breaks, and flag malformed records."""
    return _ingest(spark, source_dir, ORDER_REVIEWS)


def _ingest(spark: SparkSession, source_dir: str, table: Table) -> DataFrame:
    records = data_records(SourceFolder(spark, source_dir).read(CSV_RECORDS), table)
    return parse_records(records, table).select(
        "record_id", "is_malformed", *table.columns
    )
