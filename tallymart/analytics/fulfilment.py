"""Reports on delivery performance and its effect on review scores. Orders are included regardless of status."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    lead,
    row_number,
    sequence,
)

from tallymart.functions.amounts import ratio, rounded_ratio
from tallymart.functions.dates import key_date, key_month, key_year_month
from tallymart.functions.labels import DELIVERY_LIMIT_DAYS
from tallymart.plans.star import Star
from tallymart.schema.gold import CARRIER, DELIVERY, ESTIMATE, PURCHASE


def review_score_by_delivery_band(star: Star) -> DataFrame:
    """Return the review count and average score per delivery speed band."""
    return (
        star.reviews("dim_order")
        .groupBy("delivery_days_band")
        .agg(count("*").alias("review_count"), _average_review_score())
        .orderBy("delivery_days_band")
    )


def review_score_by_month(star: Star) -> DataFrame:
    """Return the average score per review creation month."""
    month = key_year_month("review_creation_date_key").alias("year_month")
    return (
        star.reviews().groupBy(month).agg(_average_review_score()).orderBy("year_month")
    )


def delivery_by_calendar_month(star: Star) -> DataFrame:
    """Return lead times and on-time rate of completed deliveries per calendar month of purchase, across all years."""
    return (
        star.orders("dim_order")
        .filter("delivery_days IS NOT NULL")
        .groupBy(key_month(PURCHASE.key).alias("month"))
        .agg(
            count("*").alias("orders"),
            avg("delivery_days").alias("average_delivery_days"),
            avg("days_to_carrier").alias("average_days_to_carrier"),
            avg("hours_to_approve").alias("average_hours_to_approve"),
            avg(1 - col("is_late")).alias("on_time_rate"),
        )
    )


def delivery_sla_curve(star: Star) -> DataFrame:
    """Return review scores by delivery days and flag the threshold that best separates high and low scores.

    The threshold maximises the between-class variance of the reviews on either side of it (Otsu, 1979).
    The unpartitioned windows process only one row per distinct ``delivery_days`` value.
    """
    running = Window.orderBy("delivery_days").rowsBetween(Window.unboundedPreceding, 0)
    overall = running.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    curve = (
        star.reviews("fact_orders")
        .filter("delivery_days IS NOT NULL")
        .groupBy("delivery_days")
        .agg(count("*").alias("review_count"), F.sum("review_score").alias("points"))
        .withColumns(
            {
                "n_within": F.sum("review_count").over(running),
                "points_within": F.sum("points").over(running),
            }
        )
        .withColumns(
            {
                "n_beyond": F.sum("review_count").over(overall) - col("n_within"),
                "points_beyond": F.sum("points").over(overall) - col("points_within"),
            }
        )
    )
    # Keep the difference in means scaled to an integer so that equal variances tie exactly.
    scaled_mean_diff = expr(
        "points_within::decimal(19) * n_beyond - points_beyond::decimal(19) * n_within"
    )
    between_class_variance = ratio(
        F.pow(scaled_mean_diff, 2), col("n_within").cast("double") * col("n_beyond")
    )
    rank = row_number().over(
        Window.orderBy(between_class_variance.desc(), "delivery_days")
    )
    return curve.select(
        "delivery_days",
        "review_count",
        ratio("points", "review_count").alias("average_score"),
        ratio("points_within", "n_within").alias("average_within"),
        ratio("points_beyond", "n_beyond").alias("average_beyond"),
        ((rank == 1) & (col("n_beyond") > 0)).alias("is_threshold"),
    )


def seller_delivery_scorecard(star: Star) -> DataFrame:
    """Summarise late and very slow orders, missed shipping deadlines and review scores per seller."""
    seller_orders = (
        star.sales("dim_seller", "dim_order", "fact_orders", "fact_reviews")
        .filter("delivery_days IS NOT NULL")
        .groupBy(star.order_column, "seller_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("is_late", "delivery_days", "review_count", "score_total")
            ),
            count_if(col(CARRIER.time) > col("shipping_limit_date")).alias(
                "missed_limits"
            ),
        )
    )
    return seller_orders.groupBy("seller_id").agg(
        count("*").alias("orders"),
        F.sum("is_late").alias("late_orders"),
        count_if(col("delivery_days") > DELIVERY_LIMIT_DAYS).alias("very_slow_orders"),
        avg("delivery_days").alias("average_delivery_days"),
        F.sum("missed_limits").alias("missed_limit_lines"),
        ratio(F.sum("score_total"), F.sum("review_count")).alias(
            "average_review_score"
        ),
    )


def open_order_backlog(star: Star) -> DataFrame:
    """Return daily counts of placed, delivered, open and overdue orders.

    To avoid exploding orders into one row per day, each order emits deltas on at most three dates. A running sum
    of those deltas gives the backlog.
    """
    delivered_orders = star.orders("dim_order").filter("delivery_days IS NOT NULL")
    intervals = delivered_orders.select(
        key_date(PURCHASE.key).alias("placed_on"),
        key_date(DELIVERY.key).alias("delivered_on"),
        greatest(key_date(PURCHASE.key), date_add(key_date(ESTIMATE.key), 1)).alias(
            "overdue_from"
        ),
    )
    # For on-time orders, the +1 and -1 overdue deltas both fall on the delivery date and cancel out.
    deltas = intervals.selectExpr(
        """stack(3, placed_on,                         1, 0,  0,
                    least(overdue_from, delivered_on), 0, 0,  1,
                    delivered_on,                      0, 1, -1) AS (moved_on, placed, delivered, overdue)"""
    )
    date_window = Window.orderBy("moved_on")
    backlog = (
        deltas.groupBy("moved_on")
        .agg(*(F.sum(name).alias(name) for name in ("placed", "delivered", "overdue")))
        .withColumns(
            {
                "open_orders": F.sum(col("placed") - col("delivered")).over(
                    date_window
                ),
                "overdue_orders": F.sum("overdue").over(date_window),
                "lasts_until": coalesce(
                    date_sub(lead("moved_on").over(date_window), 1), "moved_on"
                ),
            }
        )
    )
    return backlog.withColumn(
        "day", explode(sequence("moved_on", "lasts_until"))
    ).selectExpr(
        "day",
        "IF(day = moved_on, placed, 0) AS placed_orders",
        "IF(day = moved_on, delivered, 0) AS delivered_orders",
        "open_orders",
        "overdue_orders",
    )


def _average_review_score() -> Column:
    return (
        rounded_ratio(F.sum("review_score"), count("*"))
        .cast("double")
        .alias("average_review_score")
    )
