"""Customer segmentation and retention reports.

A customer record is usually created per order, so these reports count unique customers by ``customer_unique_id``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_format,
    datediff,
    desc,
    explode,
    lit,
    months_between,
    struct,
    trunc,
    upper,
    when,
)

from tallymart.functions.amounts import (
    count_or_zero,
    line_total,
    money_or_zero,
    money_sum,
    ratio,
    rounded_ratio,
    share_of_total,
)
from tallymart.functions.dates import key_date
from tallymart.functions.labels import (
    AGE_GROUPS,
    CUSTOMER_TYPES,
    Bands,
    category,
    is_canceled,
    is_delivered,
    segment,
)
from tallymart.plans.star import Star
from tallymart.schema.gold import PURCHASE


def delivered_orders_per_person(star: Star) -> DataFrame:
    """Count delivered ``orders`` for each unique customer who has at least one."""
    delivered = star.orders("dim_customer").filter(is_delivered())
    return delivered.groupBy("customer_unique_id").agg(count("*").alias("orders"))


def persons_by_order_count(star: Star) -> DataFrame:
    """Count unique customers (``persons``) by their number of delivered ``orders``."""
    return (
        delivered_orders_per_person(star)
        .groupBy("orders")
        .agg(count("*").alias("persons"))
    )


def delivered_customer_count(star: Star, counted: DataFrame | None = None) -> DataFrame:
    """Count unique customers with a delivered order. Pass ``counted`` to reuse ``persons_by_order_count(star)``."""
    counted = persons_by_order_count(star) if counted is None else counted
    return counted.agg(count_or_zero(F.sum("persons")).alias("delivered_customers"))


def repeat_customer_share(star: Star, counted: DataFrame | None = None) -> DataFrame:
    """Return the count and percentage of one-time and repeat customers, based on delivered orders."""
    grand_total = F.sum("total_customers").over(Window.partitionBy())
    counted = persons_by_order_count(star) if counted is None else counted
    return (
        counted.groupBy(CUSTOMER_TYPES.label(col("orders")).alias("customer_type"))
        .agg(count_or_zero(F.sum("persons")).alias("total_customers"))
        .withColumn(
            "percentage",
            rounded_ratio(col("total_customers") * 100, grand_total).cast("double"),
        )
    )


def segment_sales(star: Star) -> DataFrame:
    """Return net revenue, units and average order value per segment. Only the order value includes freight."""
    return (
        star.delivered_baskets("dim_customer")
        .groupBy(segment().alias("customer_segment"))
        .agg(
            money_sum("net_total").alias("net_revenue"),
            F.sum("line_count").alias("units_sold"),
            ratio(F.sum("order_total"), count("*")).alias("aov"),
        )
        .orderBy(desc("net_revenue"))
    )


def revenue_by_age_segment(star: Star, age_groups: Bands = AGE_GROUPS) -> DataFrame:
    """Return customer count and net revenue per age group and segment, using each order's customer record."""
    return (
        star.delivered_baskets("dim_customer")
        .groupBy(age_groups.label(col("customer_age")).alias("age_group"), segment())
        .agg(
            count_distinct("customer_unique_id").alias("customers"),
            money_sum("net_total").alias("net_revenue"),
        )
        .withColumn("revenue_share", share_of_total("net_revenue"))
    )


def revenue_by_state(star: Star) -> DataFrame:
    """Return orders, customers and net revenue per customer state. Unmatched zip codes map to 'unknown'."""
    return (
        star.delivered_baskets("dim_geolocation")
        .groupBy(coalesce(upper("geolocation_state"), lit("unknown")).alias("state"))
        .agg(
            count("*").alias("orders"),
            count_distinct("customer_unique_id").alias("customers"),
            money_sum("net_total").alias("net_revenue"),
        )
        .withColumn("revenue_share", share_of_total("net_revenue"))
    )


def cohort_retention(star: Star) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    # collect_set deduplicates months, so the array stays bounded regardless of a customer's order count.
    active_months = collect_set(trunc(key_date(PURCHASE.key), "month"))
    orders_by_customer = (
        star.orders("dim_customer").filter(is_delivered()).groupBy("customer_unique_id")
    )
    return (
        orders_by_customer.agg(active_months.alias("months"))
        .select(array_min("months").alias("cohort"), explode("months").alias("month"))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"))
        .select(
            date_format("cohort", "yyyy-MM").alias("cohort_month"),
            months_between("month", "cohort").cast("int").alias("months_since"),
            "active_customers",
            F.max("active_customers")
            .over(Window.partitionBy("cohort"))
            .alias("cohort_size"),
        )
        .withColumn("retention", ratio("active_customers", "cohort_size"))
    )


def one_time_buyer_pool(star: Star) -> DataFrame:
    """Return customers with exactly one delivered order, with its total, main category and recency."""
    orders = star.orders("dim_customer").withColumn(
        "purchase_date", key_date(PURCHASE.key)
    )
    order_struct = struct(
        col(star.order_column).alias("link"), "order_id", "purchase_date", segment()
    )
    one_time_buyers = (
        orders.groupBy("customer_unique_id")
        .agg(
            count_if(is_delivered()).alias("delivered_orders"),
            count_if(is_canceled()).alias("canceled_orders"),
            F.max(when(is_delivered(), order_struct)).alias("only"),
        )
        .filter("delivered_orders = 1")
        .select("customer_unique_id", "canceled_orders", "only.*")
    )
    baskets = (
        star.details("fact_sales", "dim_product")
        .groupBy(col(star.order_column).alias("link"), category())
        .agg(F.sum("price").alias("spent"), F.sum(line_total()).alias("total"))
        .groupBy("link")
        .agg(
            F.sum("total").alias("total"),
            F.min(struct(-col("spent"), "category")).alias("main"),
        )
    )
    return one_time_buyers.join(baskets, "link", "left").select(
        "customer_unique_id",
        "order_id",
        "purchase_date",
        "segment",
        datediff(orders.agg(F.max("purchase_date")).scalar(), "purchase_date").alias(
            "days_since"
        ),
        money_or_zero("total").alias("order_total"),
        col("main.category").alias("main_category"),
        "canceled_orders",
    )
