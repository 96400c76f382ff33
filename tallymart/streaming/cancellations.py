"""Monitor the order feed for days with an unusually high cancellation rate."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from tallymart.functions.amounts import ratio
from tallymart.functions.labels import is_canceled, is_delivered
from tallymart.plans.silver import clean
from tallymart.schema.extracts import ORDER_UPDATES
from tallymart.sources.warehouse import Version, Warehouse
from tallymart.streaming.sink import start_stream

DAILY_CANCELLATIONS = "monitor.daily_cancellations"


def aggregate_daily_cancellations(
    order_updates: DataFrame, alert_threshold: float = 0.25, late_after_hours: int = 24
) -> DataFrame:
    """Compute delivered, canceled and late event counts and the cancellation rate per event date.

    An event may arrive more than once and is late only if no copy arrived on time. Each copy emits a
    'seen' marker and, if on time, an 'in time' marker. After deduplication, the late count is the difference
    between the two. Both counts only increase, so a stream can maintain them without retractions.
    """
    is_on_time = f"received_at <= changed_at + INTERVAL {late_after_hours:d} HOURS"
    return (
        clean(order_updates, ORDER_UPDATES)
        .filter(col("order_id").isNotNull() & (is_delivered() | is_canceled()))
        .select(
            "order_id",
            "changed_at",
            is_canceled().alias("canceled"),
            expr(
                f"explode(IF({is_on_time}, array('seen', 'in time'), array('seen'))) AS mark"
            ),
        )
        .dropDuplicates()
        .groupBy(col("changed_at").cast("date").alias("day"))
        .agg(
            expr("count_if(mark = 'seen' AND NOT canceled) AS delivered_events"),
            expr("count_if(mark = 'seen' AND canceled) AS canceled_events"),
            expr("count_if(mark = 'seen') - count_if(mark = 'in time') AS late_events"),
        )
        .withColumn(
            "canceled_share",
            ratio("canceled_events", expr("delivered_events + canceled_events")),
        )
        .withColumn("alert", col("canceled_share") > alert_threshold)
    )


def monitor_cancellations(
    order_updates: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the daily cancellations table. It has only one row per day, so each micro-batch replaces it."""

    def stage_batch(daily_df: DataFrame) -> dict[str, Version]:
        return {DAILY_CANCELLATIONS: warehouse.stage(DAILY_CANCELLATIONS, daily_df)}

    return start_stream(
        aggregate_daily_cancellations(order_updates),
        warehouse,
        "cancellations",
        "complete",
        stage_batch,
        trigger_interval,
    )
