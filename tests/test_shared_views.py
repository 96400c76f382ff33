"""Tests that dashboard views share common aggregations without affecting each other's results."""

import pytest

from tallymart.analytics.dashboard import evaluate_fact_measures
from tallymart.analytics.views import View
from tallymart.sources.literals import create_literal_df
from tests.compare import assert_same_rows
from tests.test_volume import iter_plan_nodes

PAYMENTS_SCHEMA = "order_purchase_date_key int, payment_type string, payment_value int, payment_installments int"


def aggregate_payments_by_view(spark, payments, *views):
    gold = {
        "fact_payments": create_literal_df(
            spark, [(*payment, 1) for payment in payments], PAYMENTS_SCHEMA
        )
    }
    measures_df = evaluate_fact_measures(
        gold, "fact_payments", dict(enumerate(views)), ["payment_value"]
    )
    return measures_df.selectExpr("view_id", "member", "int(amount)")


def get_max_generated_rows(df):
    df.collect()
    nodes = iter_plan_nodes(df._jdf.queryExecution().executedPlan())
    return max(
        node.metrics().apply("numOutputRows").value()
        for node in nodes
        if node.nodeName() == "Generate"
    )


def test_rows_are_not_exploded_again_for_shared_total(spark):
    payments = [(20240105, f"type {i}", 1) for i in range(100)]
    views = (
        View("payment_type"),
        View(),
        View("category"),
        View(filters={"discount_rate": ["0.10"]}),
    )
    assert (
        get_max_generated_rows(aggregate_payments_by_view(spark, payments, *views))
        == 200
    )


def test_monthly_view_preaggregates_days_before_explode(spark):
    payments = [(20240100 + day, "card", 1) for day in range(1, 32)]
    assert (
        get_max_generated_rows(
            aggregate_payments_by_view(
                spark, payments, View("year_month", {"year": ["2024"]})
            )
        )
        == 2
    )


@pytest.mark.parametrize("by_day", [False, True])
def test_shared_views_handle_nulls_duplicates_and_out_of_range_dates(spark, by_day):
    payments = [(20240229, "Card", 1)] * 2 + [
        (20241231, None, 4),
        (None, "card", 8),
        (202450101, "ALL", 16),
    ]
    views = [
        View("year"),
        View("payment_type", {"year": ["2024"]}),
        View("year_month", {"payment_type": ["CARD", "card"]}),
        View(filters={"payment_type": ["card"]}),
        View(filters={"payment_type": []}),
        View("payment_type"),
    ]
    expected = [
        {"ALL": 30, "2024": 22, "unknown": 8},
        {"ALL": 6, "card": 2, "unknown": 4},
        {"ALL": 10, "2024-02": 2, "unknown": 8},
        {"ALL": 10},
        {},
        {"ALL": 30, "card": 10, "unknown": 4, "all": 16},
    ]
    if by_day:
        views.append(
            View(filters={"fact_payments.order_purchase_date_key": ["20241231"]})
        )
        expected.append({"ALL": 4})
    expected_rows = [
        (view_id, *member)
        for view_id, members in enumerate(expected)
        for member in members.items()
    ]
    assert_same_rows(aggregate_payments_by_view(spark, payments, *views), expected_rows)
    assert aggregate_payments_by_view(spark, [], *views).isEmpty()
