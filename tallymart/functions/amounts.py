"""Exact monetary sums and safe division helpers."""

from decimal import Decimal

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    lit,
    nullif,
    try_divide,
    when,
)

MONEY_TYPE = "decimal(20,2)"

# Maximum absolute difference at which two totals are considered equal.
TOLERANCE = Decimal("0.01")


def line_total() -> Column:
    """Return an order line's price plus freight. The price is already net of its discount."""
    return expr("price + freight_value")


def line_profit() -> Column:
    """Return an order line's price minus the product's current cost."""
    return expr("price - cost")


def money_sum(amount: Column | str) -> Column:
    """Return the exact decimal sum, or null if there are no rows."""
    return F.sum(amount).cast(MONEY_TYPE)


def money_or_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0)).cast(MONEY_TYPE)


def count_or_zero(count: Column | str) -> Column:
    return coalesce(count, lit(0)).cast("bigint")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient, or null if the denominator is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide an integer by a count, rounding half away from zero to two decimals. Return null if the count is 0.

    Rounding uses integer arithmetic to avoid floating-point error on ties such as 4.005.
    """
    dividend = _to_column(numerator).cast("decimal(30,0)")
    divisor = nullif(_to_column(denominator), lit(0))
    rounding_offset = when(dividend < 0, -divisor).otherwise(divisor)
    hundredths = call_function("div", dividend * 200 + rounding_offset, divisor * 2)
    return hundredths * lit(Decimal("0.01"))


def share_of_total(measure: str) -> Column:
    """Return each row's share of the column total.

    The window is unpartitioned, so use this only on small aggregated reports, never on fact tables.
    """
    return ratio(measure, F.sum(measure).over(Window.partitionBy()))


def payment_mismatch_reason(order_total: Column, paid_total: Column) -> Column:
    """Return the reason an order's payment and line totals differ, or null if they match or both are missing."""
    return (
        when(paid_total.isNull() & order_total.isNotNull(), "no_payments")
        .when(order_total.isNull() & paid_total.isNotNull(), "no_lines")
        .when(order_total - paid_total > TOLERANCE, "underpaid")
        .when(paid_total - order_total > TOLERANCE, "overpaid")
    )


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
