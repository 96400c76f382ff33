"""Streaming jobs that each process all available data in a source folder into their own temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.schema.extracts import (
    CSV_RECORDS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_UPDATES,
)
from tallymart.sources.parquet import SourceFolder
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming import cancellations, delivery_sla, landing, reconciliation


def stream_csv_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest CSV records into bronze exactly once, quarantine malformed ones, and count both per extract."""
    source = SourceFolder(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    landing.land_records(source.stream(CSV_RECORDS), warehouse).awaitTermination()
    return landing.landed_counts(warehouse)


def stream_cancellation_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream order updates and flag days with an unusually high cancellation rate among closed orders."""
    source = SourceFolder(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    cancellations.monitor_cancellations(
        source.stream(ORDER_UPDATES), warehouse
    ).awaitTermination()
    return warehouse.table(cancellations.DAILY_CANCELLATIONS)


def stream_delivery_sla(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream order updates and return the delivered or open orders that breach the delivery SLA."""
    source = SourceFolder(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    delivery_sla.monitor_delivery_sla(
        source.stream(ORDER_UPDATES), warehouse
    ).awaitTermination()
    return warehouse.table(delivery_sla.BREACHES)


def stream_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the order line and payment streams and return the unbalanced orders."""
    source = SourceFolder(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    order_lines = source.stream(ORDER_ITEMS)
    payments = source.stream(ORDER_PAYMENTS)
    reconciliation.reconcile_payments(
        order_lines, payments, warehouse
    ).awaitTermination()
    return warehouse.table(reconciliation.UNBALANCED_ORDERS)
