"""Streaming ingestion of CSV records into the bronze layer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr
from pyspark.sql.streaming import StreamingQuery

from tallymart.operators.summaries import union_all
from tallymart.plans.bronze import MALFORMED_RECORDS, stage_record_feed
from tallymart.sources.warehouse import Version, Warehouse
from tallymart.streaming.sink import start_stream


def land_records(
    records: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append well-formed records to their bronze tables and malformed ones to the quarantine table."""

    def stage_batch(batch_df: DataFrame) -> dict[str, Version]:
        # Persist the batch to avoid rereading it for each of the eight output tables.
        try:
            staged_versions = stage_record_feed(warehouse, batch_df.persist())
        finally:
            batch_df.unpersist()
        return {
            name: warehouse.appended(name, version)
            for name, version in staged_versions.items()
        }

    return start_stream(
        records, warehouse, "csv_landing", "append", stage_batch, trigger_interval
    )


def landed_counts(warehouse: Warehouse) -> DataFrame:
    """Count source files, bronze rows and quarantined records per extract."""
    dfs = [
        df.selectExpr(f"'{name}' AS extract_name", "file_name", "true AS appended")
        for name, df in warehouse.layer("bronze").items()
    ]
    dfs.append(
        warehouse.table(MALFORMED_RECORDS).selectExpr(
            "extract_name", "file_name", "false AS appended"
        )
    )
    return (
        union_all(dfs)
        .groupBy("extract_name")
        .agg(
            count_distinct("file_name").alias("files"),
            expr("count_if(appended) AS appended_rows"),
            expr("count_if(NOT appended) AS quarantined_records"),
        )
    )
