"""Forecast a year of monthly unit sales per category from trend and seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    nanvl,
    sequence,
    when,
)

from tallymart.functions.amounts import count_or_zero, ratio
from tallymart.functions.dates import key_month, key_year
from tallymart.functions.labels import category
from tallymart.plans.star import Star
from tallymart.schema.gold import PURCHASE
from tallymart.session import materialize

# Exponential decay factor: the weight of each year of history relative to the following year.
YEARLY_DECAY = 0.7

# Shrinkage priors: at these volumes, a category's own growth and seasonality weigh as much as the shop-wide estimates.
GROWTH_PRIOR_UNITS = 20_000
SEASONALITY_PRIOR_MONTHLY_UNITS = 1_000


def forecast_units(star: Star, year: int) -> DataFrame:
    """Return forecast, actual and prior-year units for each month of ``year``, per category with earlier sales.

    A single aggregation reduces order lines to category-month grain; all later steps run on that small table.
    """
    period = key_year(PURCHASE.key) * 12 + key_month(PURCHASE.key) - 1
    monthly_units = materialize(
        star.delivered_sales("dim_product")
        .groupBy(category(), period.alias("period"))
        .agg(count("*").alias("units")),
        "monthly-units",
    )
    actuals = monthly_units.groupBy("category", expr("period % 12 + 1 AS month")).agg(
        expr(f"sum(units) FILTER (WHERE period div 12 = {year:d}) AS actual_units"),
        expr(
            f"sum(units) FILTER (WHERE period div 12 = {year - 1:d}) AS last_year_units"
        ),
    )
    return (
        _extrapolate(monthly_units.filter(col("period") < year * 12), year)
        .join(actuals, ["category", "month"], "left")
        .select(
            "category",
            "month",
            *(
                count_or_zero(name).alias(name)
                for name in ("actual_units", "last_year_units")
            ),
            "forecast_units",
        )
    )


def _extrapolate(history: DataFrame, year: int) -> DataFrame:
    """Project past months forward at the category's growth rate and take a weighted average per calendar month.

    Small categories are noisy, so their growth and seasonality are shrunk towards the shop-wide estimates.
    """
    overall = Window.partitionBy()
    by_category = Window.partitionBy("category")
    by_month = Window.partitionBy("month")
    all_periods = sequence(history.agg(F.min("period")).scalar(), lit(year * 12 + 11))
    monthly_series = (
        history.select("category")
        .distinct()
        .withColumn("periods", all_periods)
        .select("category", explode("periods").alias("period"))
        .join(history, ["category", "period"], "left")
        .fillna(0, ["units"])
        .withColumn("age", expr(f"{year:d} - period div 12"))
        .withColumn(
            "weight", when(col("age") > 0, F.pow(lit(YEARLY_DECAY), col("age") - 1))
        )
        .withColumn("year_before", lag("units", 12).over(by_category.orderBy("period")))
    )
    weighted_units = when(col("year_before").isNotNull(), expr("weight * units"))
    weighted_lag = expr("weight * year_before")
    shop_growth = coalesce(
        ratio(F.sum(weighted_units).over(overall), F.sum(weighted_lag).over(overall)),
        lit(1.0),
    )
    growth = ratio(
        F.sum(weighted_units).over(by_category) + GROWTH_PRIOR_UNITS * shop_growth,
        F.sum(weighted_lag).over(by_category) + GROWTH_PRIOR_UNITS,
    )
    # Use a ratio of sums rather than a mean of scaled months, to avoid amplifying low-volume early years.
    projected_units = ratio(
        expr("sum(weight * units)"), expr("sum(weight * pow(growth, -age))")
    )
    projections = (
        monthly_series.withColumn("growth", coalesce(growth, lit(1.0)))
        .groupBy("category", expr("period % 12 + 1 AS month"))
        .agg(nanvl(projected_units, lit(0.0)).alias("own"))
        .withColumn("level", avg("own").over(by_category))
    )
    pooled_forecast = col("level") * ratio(
        F.sum("own").over(by_month), F.sum("level").over(by_month)
    )
    category_weight = col("level") / (col("level") + SEASONALITY_PRIOR_MONTHLY_UNITS)
    forecast = coalesce(
        category_weight * col("own") + (1 - category_weight) * pooled_forecast, "level"
    )
    return projections.select("category", "month", forecast.alias("forecast_units"))
