"""Order-level reports that combine order lines, payments and reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, lower, when

from tallymart.functions.amounts import (
    MONEY_TYPE,
    payment_mismatch_reason,
    count_or_zero,
    line_profit,
    line_total,
    money_or_zero,
    money_sum,
    ratio,
    share_of_total,
)
from tallymart.functions.dates import key_date
from tallymart.functions.labels import is_canceled, is_delivered
from tallymart.operators.summaries import aggregate_key_groups
from tallymart.plans.star import Star, StoredStar
from tallymart.schema.gold import PURCHASE


def order_summary(star: Star) -> DataFrame:
    """Return one row per order with its line, payment and review aggregates."""
    return star.orders(
        "dim_customer", "dim_product", "fact_sales", "fact_payments", "fact_reviews"
    ).select(
        "order_id",
        "customer_unique_id",
        lower("order_status").alias("order_status"),
        key_date(PURCHASE.key).alias("purchase_date"),
        "delivery_days",
        *(
            count_or_zero(name).alias(name)
            for name in ("line_count", "payment_count", "review_count")
        ),
        "order_total",
        "gross_profit",
        "paid_total",
        ratio("score_total", "review_count").alias("average_review_score"),
    )


def payment_reconciliation(star: Star) -> DataFrame:
    """Return orders whose payment and line totals differ by more than a cent, or that have only one of the two."""
    difference = money_or_zero("paid_total") - money_or_zero("order_total")
    return (
        star.orders("fact_sales", "fact_payments")
        .select(
            "order_id",
            "order_total",
            "paid_total",
            difference.cast(MONEY_TYPE).alias("difference"),
            payment_mismatch_reason(col("order_total"), col("paid_total")).alias(
                "problem"
            ),
        )
        .filter("problem IS NOT NULL")
    )


def payment_mix(star: Star) -> DataFrame:
    """Return payment value, share of total and installment metrics per payment type."""
    return (
        star.payments()
        .groupBy(lower("payment_type").alias("payment_type"))
        .agg(
            count("*").alias("payments"),
            money_sum("payment_value").alias("payment_value"),
            avg("payment_installments").alias("average_installments"),
            expr("avg(int(payment_installments > 1)) AS financed_share"),
        )
        .withColumn("value_share", share_of_total("payment_value"))
        .select(
            "payment_type",
            "payments",
            "payment_value",
            "value_share",
            "average_installments",
            "financed_share",
        )
    )


def kpi_headline(star: Star) -> DataFrame:
    """Return the headline KPIs as a single row."""
    totals_df = (
        _aggregate_totals_per_fact(star)
        if isinstance(star, StoredStar)
        else _aggregate_totals_single_pass(star)
    )
    return totals_df.select(
        *(
            money_or_zero(name).alias(name)
            for name in ("net_revenue", "total_revenue", "gross_profit")
        ),
        ratio("gross_profit", "net_revenue").alias("gross_margin"),
        ratio("total_revenue", "baskets").alias("aov"),
        count_or_zero("delivered_orders").alias("delivered_orders"),
        "customers",
        ratio("repeat_customers", "customers").alias("repeat_rate"),
        ratio("delivered_orders", "customers").alias("orders_per_customer"),
        ratio("on_time", "arrived").alias("on_time_rate"),
        *(
            money_or_zero(name).alias(name)
            for name in ("canceled_value", "payment_value")
        ),
    )


def _aggregate_totals_per_fact(star: StoredStar) -> DataFrame:
    """Aggregate each fact table separately and combine the totals.

    Stored facts contain only loaded rows, so amounts are summed directly, without per-order or per-customer state.
    """
    delivered = is_delivered()
    amounts = {
        "net_revenue": when(delivered, col("price")),
        "total_revenue": when(delivered, line_total()),
        "gross_profit": when(delivered, line_profit()),
        "canceled_value": when(is_canceled(), line_total()),
    }
    lines_df = star.sales("dim_product").withColumn(
        "basket", when(delivered, col(star.order_column))
    )
    sales_df = aggregate_key_groups(
        lines_df,
        ["basket"],
        *(F.sum(amount).alias(name) for name, amount in amounts.items()),
    )
    sales_df = sales_df.select(
        *amounts, expr("IF(is_complete, distinct_keys, 0) AS baskets")
    )
    payments_df = star.payments().agg(F.sum("payment_value").alias("payment_value"))
    per_customer_df = (
        star.orders("dim_customer", "dim_order")
        .groupBy("customer_unique_id")
        .agg(*_order_count_aggs())
    )
    amounts_df = sales_df.unionByName(payments_df, allowMissingColumns=True)
    subtotals_df = amounts_df.unionByName(
        _aggregate_customer_totals(per_customer_df), allowMissingColumns=True
    )
    return subtotals_df.agg(*(F.sum(name).alias(name) for name in subtotals_df.columns))


def _aggregate_totals_single_pass(star: Star) -> DataFrame:
    """Compute all totals from one join to orders, for schemas that need that join to identify loaded rows."""
    delivered = is_delivered()
    return _aggregate_customer_totals(
        star.orders(
            "dim_customer", "dim_order", "dim_product", "fact_sales", "fact_payments"
        )
        .groupBy("customer_unique_id")
        .agg(
            F.sum(when(delivered, col("net_total"))).alias("net_revenue"),
            F.sum(when(delivered, col("order_total"))).alias("total_revenue"),
            F.sum(when(delivered, col("gross_profit"))).alias("gross_profit"),
            count(when(delivered, col("line_count"))).alias("baskets"),
            *_order_count_aggs(),
            F.sum(when(is_canceled(), col("order_total"))).alias("canceled_value"),
            F.sum("paid_total").alias("payment_value"),
        )
    )


def _order_count_aggs() -> list[Column]:
    return [
        count_if(is_delivered()).alias("delivered_orders"),
        count("is_late").alias("arrived"),
        count_if(col("is_late") == 0).alias("on_time"),
    ]


def _aggregate_customer_totals(per_customer_df: DataFrame) -> DataFrame:
    return per_customer_df.agg(
        *(
            F.sum(name).alias(name)
            for name in per_customer_df.columns
            if name != "customer_unique_id"
        ),
        count_if(col("delivered_orders") >= 1).alias("customers"),
        count_if(col("delivered_orders") >= 2).alias("repeat_customers"),
    )
