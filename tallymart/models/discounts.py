"""Estimate the incremental units and profit caused by discounts.

Discounts are concentrated in November and on certain products, so a naive comparison with full-price sales is
confounded by seasonality. Units are therefore modelled as Poisson counts, with product and category-month fixed
effects (Hausman, Hall and Griliches, 1984). Periods in which a product sold nothing count as zeros.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expm1,
    expr,
    lit,
    trunc,
)

from tallymart.functions.amounts import line_profit, money_sum
from tallymart.functions.dates import key_date
from tallymart.functions.labels import category
from tallymart.plans.star import Star
from tallymart.schema.gold import PURCHASE
from tallymart.session import materialize
from tallymart.sources.literals import create_literal_df

# The fit has converged once a step would reduce the deviance by less than this.
CONVERGENCE_TOLERANCE = 1e-3
MAX_STEPS = 100

# A weakly informative normal prior keeps the response finite when, by chance, only discounted units sold.
PRIOR_STDDEV = 20

# Critical z-value for a two-sided test at the 5% significance level.
Z_CRITICAL = 1.96

_SUM_COLUMNS = ["units", "discounted_units", "profit", "discount_cost"]


class ConvergenceError(RuntimeError):
    """Raised when the fit does not converge, which makes its estimates unusable."""


def build_weekly_exposure(star: Star) -> DataFrame:
    """Build the exposure table for ``estimate_discount_lift`` from sales alone, when offers are not recorded.

    Discounts are only observed on units sold, so each product is assigned the mean discount of its category's sales
    that week. This captures category-wide campaigns but underestimates the effect of single-product discounts.
    """
    daily = _aggregate_daily_sales(star)
    week = trunc("day", "week").alias("week")
    month = trunc("day", "month").alias("month")
    depths = daily.groupBy("category", week).agg(
        expr("double(sum(rates)) / sum(units) AS depth")
    )
    min_day, max_day = (
        daily.agg(agg_func("day")).scalar() for agg_func in (F.min, F.max)
    )
    days = depths.selectExpr("*", "explode(sequence(week, week + 6)) AS day").where(
        col("day").between(min_day, max_day)
    )
    periods = days.groupBy("category", "week", month, "depth").agg(
        count("*").alias("days")
    )
    weekly_sales = daily.groupBy("product_id", week, month).agg(*_sum_exprs())
    product_periods = periods.join(
        daily.select("category", "product_id").distinct(), "category"
    )
    return product_periods.join(
        weekly_sales, ["product_id", "week", "month"], "left"
    ).fillna(0, _SUM_COLUMNS)


def build_offer_exposure(star: Star, offers: DataFrame) -> DataFrame:
    """Build the exposure table for ``estimate_discount_lift`` from the valid offers per product and day.

    Sales without a matching offer are excluded.
    """
    daily = _aggregate_daily_sales(star)
    return (
        offers.selectExpr(
            "product_id", "offer_date AS day", "double(discount_rate) AS depth"
        )
        .join(daily.select("category", "product_id").distinct(), "product_id")
        .join(daily.drop("category"), ["product_id", "day"], "left")
        .groupBy(
            "category", "product_id", trunc("day", "month").alias("month"), "depth"
        )
        .agg(count("*").alias("days"), *_sum_exprs())
        .fillna(0, _SUM_COLUMNS)
    )


def estimate_discount_lift(exposure: DataFrame) -> DataFrame:
    """Estimate the effect of discounts on units and profit, per category and overall ('ALL').

    Each ``exposure`` row covers a number of ``days`` in a ``month`` when a product was offered at a discount
    ``depth``, so the row count is bounded by the catalog size and date range. Units scale by
    ``exp(response * depth)``; the 'ALL' response is the inverse-variance weighted mean across categories. The
    response is null if no month has two distinct depths. ``extra_units`` and ``profit_effect`` compare actuals
    with a full-price counterfactual for the same days.
    """
    exposure = materialize(exposure, "discount-cells")
    estimates = create_literal_df(
        exposure.sparkSession,
        _fit(exposure),
        "category string, response double, standard_error double",
    )
    full_price_factor = expr("exp(-response * depth)")
    category_effects = (
        exposure.join(estimates, "category", "left")
        .groupBy(*estimates.columns)
        .agg(
            *_sum_exprs(),
            F.sum(col("units") * (1 - full_price_factor)).alias("extra_units"),
            F.sum(
                col("profit") - expr("profit + discount_cost") * full_price_factor
            ).alias("profit_effect"),
        )
    )
    return (
        category_effects.withColumn("category", explode(array("category", lit("ALL"))))
        .groupBy("category")
        .agg(
            expr(
                "sum(response / pow(standard_error, 2)) / sum(pow(standard_error, -2)) AS response"
            ),
            expr("pow(sum(pow(standard_error, -2)), -0.5) AS standard_error"),
            *(F.sum(name).alias(name) for name in ("units", "discounted_units")),
            money_sum("discount_cost").alias("discount_cost"),
            *(F.sum(name).alias(name) for name in ("extra_units", "profit_effect")),
        )
        .withColumn("lift_at_10_percent", expm1(col("response") / 10))
        .withColumn(
            "is_significant",
            expr(f"(abs(response) > {Z_CRITICAL} * standard_error) IS TRUE"),
        )
    )


def _aggregate_daily_sales(star: Star) -> DataFrame:
    discount_amount = expr(
        "coalesce(try_divide(price * discount_rate, 1 - discount_rate), 0)"
    )
    daily = star.delivered_sales("dim_product").groupBy(
        category(), "product_id", key_date(PURCHASE.key).alias("day")
    )
    agg_exprs = (
        count("*").alias("units"),
        count_if(col("discount_rate") > 0).alias("discounted_units"),
        F.sum("discount_rate").alias("rates"),
        money_sum(line_profit()).alias("profit"),
        money_sum(discount_amount).alias("discount_cost"),
    )
    return materialize(daily.agg(*agg_exprs), "daily-sales")


def _sum_exprs() -> list[Column]:
    return [F.sum(name).alias(name) for name in _SUM_COLUMNS]


def _fit(exposure: DataFrame) -> list[tuple[str, float, float]]:
    """Estimate each category's response and standard error using Newton's method.

    Each iteration collects one row per category and month to the driver.
    """
    months = exposure.where("units > 0").select("category", "month").distinct()
    model = months.selectExpr("*", "0D AS month_effect", "0D AS response")
    for _ in range(MAX_STEPS):
        steps = {
            name: _NewtonStep(stats)
            for name, stats in _compute_monthly_stats(exposure, model)
            .toPandas()
            .groupby("category")
        }
        if all(step.gain < CONVERGENCE_TOLERANCE for step in steps.values()):
            return [
                (name, step.response, step.standard_error)
                for name, step in steps.items()
                if step.is_identified
            ]
        model = create_literal_df(
            exposure.sparkSession,
            [row for step in steps.values() for row in step.model],
            model.schema,
        )
    raise ConvergenceError(
        f"The discount model has not converged after {MAX_STEPS} steps"
    )


def _compute_monthly_stats(exposure: DataFrame, model: DataFrame) -> DataFrame:
    """Aggregate the inputs to a Newton step per category and month. Product effects are profiled out in closed form."""
    by_product = Window.partitionBy("product_id")
    total_rate = F.sum("rate").over(by_product)
    expected = col("rate") * F.sum("units").over(by_product) / total_rate
    centred_depth = (
        col("depth") - F.sum(expr("rate * depth")).over(by_product) / total_rate
    )
    return (
        exposure.join(model, ["category", "month"])
        .withColumn("rate", expr("days * exp(month_effect + response * depth)"))
        .withColumns({"expected": expected, "x": centred_depth})
        .groupBy(*model.columns)
        .agg(
            F.sum("units").alias("units"),
            F.sum("expected").alias("expected"),
            expr("sum(expected * x) / sum(expected) AS mean_x"),
            expr("sum(expected * x * x) AS xx"),
            expr("sum((units - expected) * x) AS score"),
        )
    )


class _NewtonStep:
    """Newton update for one category. Uses the larger of the model-based and month-clustered standard errors."""

    def __init__(self, stats: pd.DataFrame):
        residuals = stats.units - stats.expected
        scores = stats.score - stats.mean_x * residuals
        information = (stats.xx - stats.mean_x**2 * stats.expected).sum()
        self.is_identified = information > 1e-9 * stats.xx.sum() + 1e-12
        information += PRIOR_STDDEV**-2
        delta = (scores.sum() - stats.response.iloc[0] / PRIOR_STDDEV**2) / information
        self.gain = delta**2 * information + (residuals**2 / stats.expected).sum()
        self.standard_error = max(information, (scores**2).sum()) ** 0.5 / information

        delta = np.clip(delta, -3, 3)
        self.response = stats.response.iloc[0] + delta
        month_effects = (
            stats.month_effect
            + np.log(stats.units / stats.expected)
            - stats.mean_x * delta
        )
        self.model = [
            (*row, self.response)
            for row in zip(stats.category, stats.month, month_effects)
        ]
