"""Predict which existing customers will order again in a given year."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tallymart.functions.dates import key_date, key_year
from tallymart.functions.labels import is_delivered
from tallymart.models.classifier import fit_classifier, with_probability
from tallymart.plans.star import Star
from tallymart.schema.gold import PURCHASE
from tallymart.session import materialize

FEATURES = {
    "log_orders": "ln(past_orders)",
    "log_recent_orders": "log1p(recent_orders)",
    "log_recency": "ln(recency_days)",
    "root_recency": "sqrt(recency_days)",
    "log_tenure": "ln(tenure_days)",
    "has_repeated": "int(past_orders > 1)",
}


def predict_repeat_purchases(star: Star, year: int) -> DataFrame:
    """Return each existing customer's probability of a delivered order in ``year``, with the actual outcome.

    The model is trained on order histories as of the start of ``year - 1``, labelled with that year's orders, and
    then scores histories as of 1 January of ``year``. Orders placed from ``year`` onwards never affect predictions.
    """
    orders = star.orders("dim_customer").filter(is_delivered())
    orders = orders.withColumns(
        {"day": key_date(PURCHASE.key), "year": key_year(PURCHASE.key)}
    )
    histories = materialize(
        orders.groupBy("customer_unique_id")
        .agg(
            array(_order_history_as_of(year - 1), _order_history_as_of(year)).alias(
                "histories"
            )
        )
        .select("customer_unique_id", inline("histories"))
        .filter("past_orders > 0"),
        "buyer-histories",
    ).withColumns({name: expr(formula) for name, formula in FEATURES.items()})

    model = fit_classifier(
        histories.filter(col("year") == year - 1), list(FEATURES), "ordered_again"
    )
    scored = with_probability(
        model, histories.filter(col("year") == year), "repeat_probability"
    )
    return scored.select(
        "customer_unique_id",
        "past_orders",
        "recency_days",
        "ordered_again",
        "repeat_probability",
    )


def _order_history_as_of(year: int) -> Column:
    """Aggregate a customer's order history as of 1 January of ``year``, and whether they ordered again that year."""
    cutoff = lit(date(year, 1, 1))
    past_order_date = when(col("year") < year, col("day"))
    return struct(
        lit(year).alias("year"),
        count(past_order_date).alias("past_orders"),
        count_if(col("year") == year - 1).alias("recent_orders"),
        datediff(cutoff, F.max(past_order_date)).alias("recency_days"),
        datediff(cutoff, F.min(past_order_date)).alias("tenure_days"),
        F.max(col("year") == year).cast("int").alias("ordered_again"),
    )
