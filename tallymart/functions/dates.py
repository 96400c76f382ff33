"""Date key and duration expressions. All functions take column names and are time zone independent.

A date key is the date as a yyyyMMdd integer. It is computed directly, so loads need no date dimension lookup.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, expr, hour, make_date


def date_key(date_col: str) -> Column:
    """Convert a date or timestamp to a date key."""
    return expr(f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})")


def key_year(key_col: str) -> Column:
    return expr(f"int({key_col} div 10000)")


def key_month(key_col: str) -> Column:
    return expr(f"int({key_col} div 100 % 100)")


def key_date(key_col: str) -> Column:
    return make_date(key_year(key_col), key_month(key_col), col(key_col) % 100)


def key_year_start(key_col: str) -> Column:
    """Truncate a date key to the first day of its year."""
    return expr(f"{key_col} - pmod({key_col}, 10000) + 101")


def key_month_start(key_col: str) -> Column:
    """Truncate a date key to the first day of its month."""
    return expr(f"{key_col} - pmod({key_col}, 100) + 1")


def key_year_month(key_col: str) -> Column:
    """Format a date key as yyyy-MM."""
    return expr(
        f"lpad({key_col} div 10000, 4, '0') || '-' || lpad({key_col} div 100 % 100, 2, '0')"
    )


def calendar_days_between(start_col: str, end_col: str) -> Column:
    """Count the day boundaries between two timestamps: 23:59 to 00:01 is one day."""
    return datediff(end_col, start_col)


def clock_hours_between(start_col: str, end_col: str) -> Column:
    """Count the hour boundaries between two timestamps: 10:59 to 11:01 is one hour, 10:01 to 10:59 is zero."""
    return (
        calendar_days_between(start_col, end_col) * 24 + hour(end_col) - hour(start_col)
    )
