"""Monitor the order feed for delivery SLA breaches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, expr
from pyspark.sql.streaming import StreamingQuery

from tallymart.functions.labels import DELIVERY_LIMIT_DAYS, is_canceled
from tallymart.operators.constraints import violates_any_rule
from tallymart.operators.versions import get_latest_rows
from tallymart.plans.silver import clean
from tallymart.schema.extracts import ORDER_UPDATES
from tallymart.schema.gold import DELIVERY, PURCHASE
from tallymart.sources.warehouse import Version, Warehouse
from tallymart.streaming.sink import start_stream

BREACHES = "monitor.delivery_breaches"

# Orders evaluated by the last micro-batch. Includes the latest update, whose event time defines the current date.
MONITORED_ORDERS = "monitor.watched_orders"


def monitor_delivery_sla(
    order_updates: DataFrame,
    warehouse: Warehouse,
    sla_days: int = DELIVERY_LIMIT_DAYS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the table of orders that were delivered late or are still open past the SLA.

    Streaming state holds each order's latest update. Each micro-batch evaluates the updated orders and all
    open orders, which age as event time advances. Unchanged closed orders need no re-evaluation.
    """
    updates_df = clean(order_updates, ORDER_UPDATES).filter(
        ~violates_any_rule(ORDER_UPDATES)
    )
    updates_df = updates_df.select(
        "order_id",
        "changed_at",
        "update_id",
        "customer_id",
        col(PURCHASE.time).cast("date").alias("purchase_date"),
        col(DELIVERY.time).cast("date").alias("delivery_date"),
        (col(PURCHASE.time).isNotNull() & ~is_canceled()).alias("is_due"),
    )

    def stage_batch(batch_df: DataFrame) -> dict[str, Version]:
        monitored = warehouse.stage(MONITORED_ORDERS, batch_df)
        if MONITORED_ORDERS in warehouse:
            previous_df = warehouse.table(MONITORED_ORDERS)
            batch_df = warehouse.read(monitored)
            is_latest_update = (
                col("changed_at") == previous_df.agg(F.max("changed_at")).scalar()
            )
            retained_df = previous_df.filter(
                expr("is_due AND delivery_date IS NULL") | is_latest_update
            )
            monitored = warehouse.stage(
                MONITORED_ORDERS,
                retained_df.join(batch_df, "order_id", "left_anti").union(batch_df),
            )
        breaches = warehouse.stage(
            BREACHES, _find_sla_breaches(warehouse.read(monitored), sla_days)
        )
        return {
            MONITORED_ORDERS: monitored,
            BREACHES: warehouse.replacing(
                BREACHES, monitored.keeping("order_id"), breaches
            ),
        }

    latest_df = get_latest_rows(updates_df, ["order_id"], ["changed_at", "update_id"])
    return start_stream(
        latest_df, warehouse, "delivery_limit", "update", stage_batch, trigger_interval
    )


def _find_sla_breaches(orders: DataFrame, sla_days: int) -> DataFrame:
    as_of_date = orders.agg(F.max("changed_at").cast("date")).scalar()
    return (
        orders.filter("is_due")
        .select(
            "order_id",
            "customer_id",
            "purchase_date",
            datediff(coalesce("delivery_date", as_of_date), "purchase_date").alias(
                "days"
            ),
            expr("IF(delivery_date IS NULL, 'still_open', 'delivered_late') AS breach"),
        )
        .filter(col("days") > sla_days)
    )
