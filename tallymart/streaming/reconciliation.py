"""Streaming reconciliation of order lines and payments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallymart.functions.amounts import payment_mismatch_reason, line_total, money_sum
from tallymart.operators.constraints import violates_any_rule
from tallymart.operators.joins import semi_join
from tallymart.plans.silver import clean
from tallymart.schema.extracts import ORDER_ITEMS, ORDER_PAYMENTS
from tallymart.schema.table import Table
from tallymart.sources.warehouse import Version, Warehouse
from tallymart.streaming.sink import start_stream

UNBALANCED_ORDERS = "monitor.unbalanced_orders"

# For each duplicated line or payment key, the amounts by which its rows overstate the order's totals.
DUPLICATE_ENTRIES = "monitor.repeated_entries"

_TOTAL_COLUMNS = ("lines", "owed", "payments", "paid")


def reconcile_payments(
    order_lines: DataFrame,
    payments: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the table of orders whose valid lines and valid payments don't balance.

    A later row can invalidate an earlier one with the same key, so totals must be able to decrease. A single
    aggregation therefore counts every row twice: by order, and by its own key to detect duplicates and conflicts.
    An order's net totals are its raw totals minus the overcounts from its few duplicated keys. Each micro-batch
    processes only the affected orders and never rereads earlier lines or payments.
    """
    entries_df = _normalize_entries(
        order_lines, ORDER_ITEMS, "lines", "owed", line_total()
    ).union(
        _normalize_entries(
            payments, ORDER_PAYMENTS, "payments", "paid", col("payment_value")
        )
    )
    totals_df = (
        entries_df.withColumn("entry", explode(array("entry", lit(None))))
        .withColumn(
            "row", when(col("entry").isNotNull(), struct(*_TOTAL_COLUMNS, "content"))
        )
        .groupBy("order_id", "entry")
        .agg(
            *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
            F.min("row").alias("least"),
            F.max("row").alias("greatest"),
        )
    )

    def stage_batch(batch_df: DataFrame) -> dict[str, Version]:
        overcount_exprs = (
            f"{name} - IF(least = greatest, least.{name}, 0) AS {name}"
            for name in _TOTAL_COLUMNS
        )
        batch_df = batch_df.selectExpr("order_id", "entry", *overcount_exprs)
        batch_df = batch_df.filter("entry IS NULL OR lines + payments > 0")
        order_totals, overcounts = warehouse.stage_split(
            DUPLICATE_ENTRIES, batch_df, col("entry").isNull()
        )
        overcounts = warehouse.replacing(
            DUPLICATE_ENTRIES, overcounts.keeping("order_id", "entry"), overcounts
        )
        unbalanced = warehouse.stage(
            UNBALANCED_ORDERS,
            _find_unbalanced_orders(
                warehouse.read(order_totals), warehouse.read(overcounts)
            ),
        )
        return {
            DUPLICATE_ENTRIES: overcounts,
            UNBALANCED_ORDERS: warehouse.replacing(
                UNBALANCED_ORDERS, order_totals.keeping("order_id"), unbalanced
            ),
        }

    return start_stream(
        totals_df,
        warehouse,
        "payment_reconciliation",
        "update",
        stage_batch,
        trigger_interval,
    )


def _normalize_entries(
    raw_df: DataFrame,
    table: Table,
    count_column: str,
    total_column: str,
    amount: Column,
) -> DataFrame:
    """Map lines or payments to a common schema. Invalid rows contribute zero but can still cause key conflicts."""
    is_valid = ~violates_any_rule(table)
    measures = {
        count_column: is_valid.cast("int"),
        total_column: when(is_valid, amount).otherwise(0),
    }
    return (
        clean(raw_df, table)
        .dropna(subset=list(table.key))
        .select(
            "order_id",
            concat_ws(" ", lit(count_column), table.key[1]).alias("entry"),
            to_json(
                array(*(col(name).cast("string") for name in table.columns[2:]))
            ).alias("content"),
            *(measures.get(name, lit(0)).alias(name) for name in _TOTAL_COLUMNS),
        )
    )


def _find_unbalanced_orders(
    order_totals: DataFrame, overcounts: DataFrame
) -> DataFrame:
    adjustments_df = semi_join(overcounts, order_totals.select("order_id")).withColumns(
        {name: -col(name) for name in _TOTAL_COLUMNS}
    )
    return (
        order_totals.union(adjustments_df)
        .groupBy("order_id")
        .agg(
            when(F.sum("lines") > 0, money_sum("owed")).alias("order_total"),
            when(F.sum("payments") > 0, money_sum("paid")).alias("paid_total"),
        )
        .withColumn(
            "problem", payment_mismatch_reason(col("order_total"), col("paid_total"))
        )
        .filter("problem IS NOT NULL")
    )
