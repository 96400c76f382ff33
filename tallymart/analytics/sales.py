"""Revenue, margin and order value reports by time, product, seller and discount.

Net revenue is the sum of prices; total revenue adds freight. Only delivered orders count as revenue.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    expr,
    inline,
    lit,
    row_number,
    when,
)

from tallymart.functions.amounts import (
    line_profit,
    line_total,
    money_or_zero,
    money_sum,
    ratio,
    share_of_total,
)
from tallymart.functions.dates import key_month, key_year, key_year_month
from tallymart.functions.labels import DISCOUNT_BANDS, Bands, category, is_canceled
from tallymart.plans.star import Star
from tallymart.schema.gold import DATE_ROLES, PURCHASE


def order_value_by_month(star: Star) -> DataFrame:
    """Return total revenue, order count and average order value per purchase month."""
    return (
        star.delivered_baskets()
        .groupBy(key_year_month(PURCHASE.key).alias("year_month"))
        .agg(
            money_sum("order_total").alias("total_revenue"),
            F.count("*").alias("total_orders"),
        )
        .withColumn("aov", ratio("total_revenue", "total_orders"))
        .orderBy("year_month")
    )


def revenue_by_month(star: Star) -> DataFrame:
    """Return total revenue per purchase month."""
    return (
        star.delivered_sales()
        .groupBy(key_year_month(PURCHASE.key).alias("year_month"))
        .agg(money_sum(line_total()).alias("total_revenue"))
        .orderBy("year_month")
    )


def revenue_by_date_role(star: Star) -> DataFrame:
    """Return order count and total revenue per month for each of the five order date roles."""
    role_structs = [
        expr(f"struct('{name}' AS date_role, {role.key} AS key)")
        for name, role in DATE_ROLES.items()
    ]
    return (
        star.delivered_baskets("dim_order")
        .select("order_total", inline(array(*role_structs)))
        .filter("key IS NOT NULL")
        .groupBy("date_role", key_year_month("key").alias("year_month"))
        .agg(
            F.count("*").alias("orders"),
            money_sum("order_total").alias("total_revenue"),
        )
    )


def monthly_seasonality(star: Star) -> DataFrame:
    """Return each month's order volume relative to its year's monthly average, and year-over-year revenue growth."""
    monthly_df = (
        star.delivered_baskets()
        .groupBy(
            key_year(PURCHASE.key).alias("year"), key_month(PURCHASE.key).alias("month")
        )
        .agg(
            F.count("*").alias("orders"),
            money_sum("order_total").alias("total_revenue"),
        )
    )
    return monthly_df.withColumns(
        {
            "volume_index": ratio(
                "orders", avg("orders").over(Window.partitionBy("year"))
            ),
            "revenue_growth": ratio(
                "total_revenue", _prior_year_value("total_revenue", "month")
            )
            - 1,
        }
    )


def category_profit(star: Star) -> DataFrame:
    """Return net revenue and gross profit per category, sorted by gross profit descending."""
    return (
        star.delivered_sales("dim_product")
        .groupBy(category().alias("product_category_name"))
        .agg(*_revenue_and_profit_aggs())
        .orderBy(desc("gross_profit"))
    )


def category_margin_share(star: Star) -> DataFrame:
    """Return gross margin, revenue share and profit share per category."""
    return category_profit(star).select(
        col("product_category_name").alias("category"),
        ratio("gross_profit", "net_revenue").alias("gross_margin"),
        share_of_total("net_revenue").alias("revenue_share"),
        share_of_total("gross_profit").alias("profit_share"),
    )


def top_products(star: Star, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by net revenue, breaking ties by ascending product ID."""
    sort_cols = [desc("net_revenue"), "product_id"]
    return (
        star.delivered_sales("dim_product")
        .groupBy("product_id", "product_name")
        .agg(money_sum("price").alias("net_revenue"))
        .orderBy(*sort_cols)
        .limit(count)
        .withColumn("position", row_number().over(Window.orderBy(*sort_cols)))
        .select("product_id", "position", "product_name", "net_revenue")
    )


def seller_profit(star: Star) -> DataFrame:
    """Return net revenue and gross profit per seller, sorted by net revenue descending."""
    return (
        star.delivered_sales("dim_product", "dim_seller")
        .groupBy("seller_id", "seller_company_name")
        .agg(*_revenue_and_profit_aggs())
        .orderBy(desc("net_revenue"), desc("gross_profit"))
    )


def discount_units_revenue(star: Star) -> DataFrame:
    """Return units sold and net revenue per discount rate."""
    return (
        star.delivered_sales()
        .groupBy("discount_rate")
        .agg(F.count("*").alias("units_sold"), money_sum("price").alias("net_revenue"))
        .orderBy("discount_rate")
    )


def discount_band_effect(star: Star, bands: Bands = DISCOUNT_BANDS) -> DataFrame:
    """Return volume, revenue and margin per discount band."""
    return (
        star.delivered_sales("dim_product")
        .groupBy(bands.label(col("discount_rate")).alias("discount_band"))
        .agg(F.count("*").alias("units"), *_revenue_and_profit_aggs())
        .select(
            "discount_band",
            "units",
            "net_revenue",
            ratio("gross_profit", "net_revenue").alias("gross_margin"),
            share_of_total("units").alias("unit_share"),
            share_of_total("net_revenue").alias("revenue_share"),
        )
    )


def cancellation_trend(star: Star, alert_threshold: float = 0.02) -> DataFrame:
    """Return the canceled share of order value per year, decomposed into cancel rate times relative order size.

    A year is flagged if its share rises by more than ``alert_threshold`` over the prior year.
    """
    canceled_total = when(is_canceled(), col("order_total"))
    yearly_df = (
        star.orders("fact_sales")
        .filter("line_count IS NOT NULL")
        .groupBy(key_year(PURCHASE.key).alias("year"))
        .agg(
            money_sum("order_total").alias("order_value"),
            money_or_zero(F.sum(canceled_total)).alias("canceled_value"),
            ratio(F.count(canceled_total), F.count("*")).alias("cancel_rate"),
        )
        .withColumn("canceled_share", ratio("canceled_value", "order_value"))
        .withColumn(
            "share_change", col("canceled_share") - _prior_year_value("canceled_share")
        )
    )
    # Round so that floating-point error can't trigger an alert at exactly the threshold, e.g. 0.07 - 0.05.
    exceeds_threshold = coalesce(
        F.round("share_change", 15) > alert_threshold, lit(False)
    )
    return yearly_df.select(
        "year",
        "order_value",
        "canceled_value",
        "canceled_share",
        "cancel_rate",
        ratio("canceled_share", "cancel_rate").alias("size_ratio"),
        "share_change",
        exceeds_threshold.alias("alert"),
    )


def _revenue_and_profit_aggs() -> list[Column]:
    return [
        money_sum("price").alias("net_revenue"),
        money_sum(line_profit()).alias("gross_profit"),
    ]


def _prior_year_value(measure: str, *partition_cols: str) -> Column:
    """Return the measure's value in the prior calendar year, or null if the report has no such row."""
    return F.max(measure).over(
        Window.partitionBy(*partition_cols).orderBy("year").rangeBetween(-1, -1)
    )
