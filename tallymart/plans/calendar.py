"""Date dimension covering every day from the first purchase to one year after the latest timestamp in the data."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    col,
    date_add,
    date_format,
    date_sub,
    dayofyear,
    explode,
    extract,
    lit,
    month,
    monthname,
    quarter,
    sequence,
    weekday,
    weekofyear,
    year,
)

from tallymart.functions.dates import date_key
from tallymart.operators.summaries import union_all
from tallymart.schema.gold import DATE_ROLES, PURCHASE

# Timestamp columns that determine the calendar's end date, by silver table.
CALENDAR_TIME_COLUMNS = {
    "orders": [role.time for role in DATE_ROLES.values()],
    "order_items": ["shipping_limit_date"],
    "order_reviews": ["review_answer_timestamp"],
}


class Calendar:
    """Calendar derived from the silver tables.

    The date range is contiguous, so loads check membership with a range filter instead of joining the
    calendar once per date column. The bounds are scalar subqueries in the plan that uses them.
    """

    def __init__(self, silver: Mapping[str, DataFrame]):
        self._silver = silver

    @cached_property
    def first_day(self) -> Column:
        return self._bound(
            self._silver["orders"].agg(F.min(PURCHASE.time).cast("date"))
        )

    @cached_property
    def last_day(self) -> Column:
        timestamps = union_all(
            self._silver[name].select(array_max(array(*columns)).alias("time"))
            for name, columns in CALENDAR_TIME_COLUMNS.items()
        )
        return self._bound(timestamps.agg(add_months(F.max("time").cast("date"), 12)))

    def holds(self, time_col: str) -> Column:
        """Return whether a column's date is within the calendar range. Never true for null.

        Computing the end date scans three large tables, so it is only checked for columns that could exceed it.
        """
        day = col(time_col).cast("date")
        if any(time_col in columns for columns in CALENDAR_TIME_COLUMNS.values()):
            return day >= self.first_day
        return day.between(self.first_day, self.last_day)

    def days(self) -> DataFrame:
        """Return one row per day, with ISO weeks that start on Monday."""
        day = col("full_date")
        week_start = date_sub(day, weekday(day))
        single_row_df = self._silver["orders"].sparkSession.range(0, 1, numPartitions=1)
        return (
            single_row_df.withColumns(
                {"first_day": self.first_day, "last_day": self.last_day}
            )
            .select(explode(sequence("first_day", "last_day")).alias("full_date"))
            .withColumns(
                {
                    "date_key": date_key("full_date"),
                    "day": F.day(day),
                    "day_name": date_format(day, "EEEE"),
                    "day_of_week": weekday(day) + 1,
                    "day_of_year": dayofyear(day),
                    "week_of_year": weekofyear(day),
                    "iso_year": extract(lit("YEAROFWEEK"), day),
                    "week_start_date": week_start,
                    "week_end_date": date_add(week_start, 6),
                    "month": month(day),
                    "month_name": date_format(day, "MMMM"),
                    "month_short_name": monthname(day),
                    "quarter": quarter(day),
                    "quarter_name": date_format(day, "QQQ"),
                    "year": year(day),
                    "year_month": date_format(day, "yyyy-MM"),
                    "is_weekend": (weekday(day) >= 5).cast("int"),
                    "is_month_start": (F.day(day) == 1).cast("int"),
                    "is_month_end": (day == F.last_day(day)).cast("int"),
                }
            )
        )

    def _bound(self, bound_df: DataFrame) -> Column:
        return bound_df.scalar()


class CachedCalendar(Calendar):
    """Calendar for jobs that run many queries. Each bound is computed on first use and cached as a literal."""

    def _bound(self, bound_df: DataFrame) -> Column:
        (date_str,) = bound_df.select(bound_df[0].cast("string")).first()
        return lit(date_str).cast("date")
