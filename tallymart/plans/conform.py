"""Filter silver rows and derive columns for the dimensional model.

These functions do not write tables or assign keys. The gold load passes in dimensions with surrogate keys and
persists the result; reports that run directly on the extracts use the same functions with natural keys.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, when

from tallymart.functions.amounts import count_or_zero
from tallymart.functions.dates import (
    date_key,
    calendar_days_between,
    clock_hours_between,
)
from tallymart.functions.labels import CUSTOMER_TYPES, DELIVERY_BANDS, is_delivered
from tallymart.operators.joins import join_parent, look_up
from tallymart.operators.summaries import union_all
from tallymart.plans.calendar import Calendar
from tallymart.schema.extracts import EXTRACTS
from tallymart.schema.gold import (
    APPROVAL,
    CARRIER,
    DATE_ROLES,
    DELIVERY,
    DIM_PRODUCT,
    DIM_SELLER,
    ESTIMATE,
    PURCHASE,
)
from tallymart.schema.table import Table
from tallymart.session import materialize


def is_complete(dimension: Table) -> Column:
    """Return whether a silver row has a non-null value for every attribute of its dimension."""
    return expr(
        " AND ".join(
            f"{name} IS NOT NULL"
            for name in dimension.columns
            if name != dimension.surrogate
        )
    )


def has_order_dates(calendar: Calendar) -> Column:
    """Return whether an order's purchase, approval and estimated delivery dates are in the calendar.

    Null checks suffice for the first two: no purchase precedes the calendar, and no silver approval precedes its purchase.
    """
    return (
        col(PURCHASE.time).isNotNull()
        & col(APPROVAL.time).isNotNull()
        & calendar.holds(ESTIMATE.time)
    )


def conform_orders(orders: DataFrame, calendar: Calendar) -> DataFrame:
    """Filter to orders with valid dates and add date keys, durations, the delivery band and the late flag."""
    delivery_days = calendar_days_between(PURCHASE.time, DELIVERY.time)
    return orders.filter(has_order_dates(calendar)).withColumns(
        {
            **{role.key: date_key(role.time) for role in DATE_ROLES.values()},
            "delivery_days": delivery_days,
            "days_to_approve": calendar_days_between(PURCHASE.time, APPROVAL.time),
            "hours_to_approve": clock_hours_between(PURCHASE.time, APPROVAL.time),
            "days_to_carrier": calendar_days_between(PURCHASE.time, CARRIER.time),
            "delivery_days_band": coalesce(
                DELIVERY_BANDS.label(delivery_days), lit("Unknown")
            ),
            "is_late": (calendar_days_between(ESTIMATE.time, DELIVERY.time) > 0).cast(
                "int"
            ),
        }
    )


def conform_order_lines(
    lines: DataFrame, products: DataFrame, sellers: DataFrame, calendar: Calendar
) -> DataFrame:
    """Filter to lines whose shipping limit date is in the calendar, and join their product and seller."""
    valid_lines = _conform_to_calendar(lines, "shipping_limit_date", calendar)
    return join_parent(
        join_parent(valid_lines, products, "product_id"), sellers, "seller_id"
    )


def conform_reviews(reviews: DataFrame, calendar: Calendar) -> DataFrame:
    return _conform_to_calendar(reviews, "review_creation_date", calendar)


def with_customer_type(
    df: DataFrame, customers: DataFrame, orders: DataFrame
) -> DataFrame:
    """Add ``customer_type`` based on each person's delivered order count across all their ``customers`` records."""
    orders_per_customer = orders.filter(is_delivered()).groupBy("customer_id").count()
    orders_per_person = (
        customers.join(orders_per_customer, "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.sum("count").alias("delivered"))
    )
    with_counts = join_parent(df, orders_per_person, "customer_unique_id", "left")
    return with_counts.withColumn(
        "customer_type", CUSTOMER_TYPES.label(count_or_zero("delivered"))
    ).drop("delivered")


def with_customer_type_for_persons(
    df: DataFrame, persons: DataFrame, silver: Mapping[str, DataFrame]
) -> DataFrame:
    """Apply ``with_customer_type`` for a subset of persons, shuffling only their customer records and orders."""
    customers = look_up(silver["customers"], persons.select("customer_unique_id"))
    customers = materialize(
        customers.select("customer_id", "customer_unique_id"), "keys"
    )
    return with_customer_type(
        df, customers, look_up(silver["orders"], customers.select("customer_id"))
    )


def find_dropped_rows(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name``, ``key_value`` and ``reason`` for each silver row excluded from gold.

    The reason is the first failed check: a parent that was not loaded, a date not in the calendar or a null attribute.
    """
    calendar = Calendar(silver)
    products = _with_drop_reason(
        silver["products"], null_attribute=is_complete(DIM_PRODUCT)
    )
    sellers = _with_drop_reason(
        silver["sellers"], null_attribute=is_complete(DIM_SELLER)
    )
    customers = _with_drop_reason(silver["customers"])
    orders = _with_drop_reason(
        silver["orders"], date=has_order_dates(calendar), customer=customers
    )
    lines = silver["order_items"]
    reviews = silver["order_reviews"]
    checked_tables = {
        "products": products,
        "sellers": sellers,
        "orders": orders,
        "order_items": _with_drop_reason(
            lines,
            order=orders,
            product=products,
            seller=sellers,
            date=calendar.holds("shipping_limit_date"),
        ),
        "order_payments": _with_drop_reason(silver["order_payments"], order=orders),
        "order_reviews": _with_drop_reason(
            reviews, order=orders, date=calendar.holds("review_creation_date")
        ),
    }
    return union_all(
        df.filter("reason IS NOT NULL").select(
            lit(name).alias("table_name"),
            concat_ws("|", *EXTRACTS[name].key).alias("key_value"),
            "reason",
        )
        for name, df in checked_tables.items()
    )


def _with_drop_reason(df: DataFrame, **checks: Column | DataFrame) -> DataFrame:
    """Add the name of the first failed check as ``reason``.

    A check is either a condition or a checked parent table in which the row's ``<name>_id`` must exist with a null ``reason``.
    """
    reasons = []
    for name, check in checks.items():
        is_valid = check
        if isinstance(check, DataFrame):
            valid_parents = check.filter("reason IS NULL").selectExpr(
                f"{name}_id", f"true AS has_{name}"
            )
            df = join_parent(df, valid_parents, f"{name}_id", "left")
            is_valid = col(f"has_{name}")
        reasons.append(when(~is_valid.eqNullSafe(True), name))
    return df.withColumn("reason", coalesce(*reasons, lit(None).cast("string")))


def _conform_to_calendar(df: DataFrame, time_col: str, calendar: Calendar) -> DataFrame:
    return df.filter(calendar.holds(time_col)).withColumn(
        f"{time_col}_key", date_key(time_col)
    )
