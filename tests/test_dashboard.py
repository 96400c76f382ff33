"""Tests for dashboard measures and sketch-based approximate aggregations."""

from dataclasses import replace
from decimal import Decimal

import pytest

from tallymart.analytics import jobs, orders
from tallymart.analytics.dashboard import MEASURES, evaluate_measures
from tallymart.analytics.views import DATE_LINKS, View
from tallymart.functions.labels import is_delivered
from tallymart.plans.paths import AmbiguousPathError
from tallymart.plans.star import StoredStar, VirtualStar
from tallymart.schema.gold import RELATIONSHIPS

VIEWS = {
    "everything": View(),
    "nothing": View(filters={"year": ["1999"]}),
    "one product": View(
        filters={"dim_product.product_id": ["p2"], "dim_date.month": ["1"]}
    ),
    "due in january": View(
        filters={"year_month": ["2024-01"]}, using=[DATE_LINKS["shipping_limit"]]
    ),
    "by delivery": View("year_month", using=[DATE_LINKS["delivery"]]),
    "by seller's state": View("state", using=["dim_seller.seller_zip_code_prefix"]),
    "own attributes": View("payment_type", {"discount_rate": ["0.50"]}),
}


def values(warehouse, views, **options):
    """Return measure values as a nested dict keyed by view name, member and measure."""
    values_by_view = {}
    for row in evaluate_measures(
        warehouse.layer("gold"), dict(enumerate(views.values())), **options
    ).collect():
        value = row.ratio if row.amount is None else row.amount
        values_by_view.setdefault(list(views)[row.view_id], {}).setdefault(
            row.member, {}
        )[row.measure] = value
    return values_by_view


@pytest.fixture(scope="module")
def shown(flawless_original):
    return values(flawless_original, VIEWS)


def test_all_measures_match_expected_values(shown):
    assert shown["everything"]["ALL"] == {
        **{
            "total_revenue": 100,
            "net_revenue": 80,
            "gross_profit": 32,
            "gross_margin": 0.4,
            "aov": 100 / 3,
        },
        **{
            "delivered_orders": 3,
            "units_sold": 4,
            "freight_revenue": 20,
            "discounted_unit_share": 0,
        },
        **{
            "canceled_value": 25,
            "canceled_value_share": 0.2,
            "customers": 2,
            "repeat_customers": 1,
        },
        **{
            "repeat_rate": 0.5,
            "orders_per_customer": 1.5,
            "orders": 4,
            "cancel_rate": 0.25,
            "on_time_rate": 2 / 3,
        },
        **{
            "average_delivery_days": 23 / 3,
            "average_hours_to_approve": 0,
            "payment_value": 125,
        },
        **{"average_installments": 1, "review_count": 2, "average_review_score": 3},
    }
    assert isinstance(shown["everything"]["ALL"]["net_revenue"], Decimal)


def test_totals_match_kpi_headline_report(odd_warehouse):
    totals = values(odd_warehouse, {"": View()})[""]["ALL"]
    assert (
        orders.kpi_headline(StoredStar(odd_warehouse.layer("gold")))
        .first()
        .asDict()
        .items()
        <= totals.items()
    )


def test_filter_with_no_matches_still_returns_all_measures(shown):
    assert len(MEASURES) == 24
    assert shown["nothing"] == {
        "ALL": {
            name: None if measure.divisor else 0 for name, measure in MEASURES.items()
        }
    }


@pytest.mark.parametrize(
    ("view", "member", "expected"),
    [
        ("one product", "ALL", [20, 50, 1, 0]),
        ("due in january", "ALL", [0, 50, 1, 0]),
        ("own attributes", "wallet", [0, 125, 4, 2]),
    ],
)
def test_filter_propagates_only_to_facts_with_a_relationship_path(
    shown, view, member, expected
):
    one_measure_per_fact = ("net_revenue", "payment_value", "orders", "review_count")
    assert [shown[view][member][name] for name in one_measure_per_fact] == expected


def test_inactive_relationship_can_override_active_relationship(shown):
    by_delivery, by_state = (
        {
            member: (measures["units_sold"], measures["orders"])
            for member, measures in shown[view].items()
        }
        for view in ("by delivery", "by seller's state")
    )
    assert by_delivery == {
        "ALL": (4, 4),
        "2024-02": (2, 1),
        "2024-03": (2, 2),
        "unknown": (0, 1),
    }
    assert by_state == {"ALL": (4, 4), "aa": (3, 4), "bb": (1, 0)}


def test_ambiguous_relationship_paths_raise(warehouse):
    with pytest.raises(AmbiguousPathError):
        values(
            warehouse,
            {"": View()},
            model=[
                replace(relationship, active=True) for relationship in RELATIONSHIPS
            ],
        )
    with pytest.raises(AmbiguousPathError):
        values(
            warehouse, {"": View(using=[DATE_LINKS["carrier"], DATE_LINKS["delivery"]])}
        )


@pytest.mark.parametrize(
    "view",
    [View(filters={"dim_weather.rain": ["yes"]}), View(using=["dim_order.nothing"])],
)
def test_unknown_attribute_or_relationship_raises(warehouse, view):
    with pytest.raises(ValueError):
        values(warehouse, {"": view})


def test_approx_customer_counts_are_close_to_exact_counts(spark, sample_dir):
    delivered = (
        VirtualStar.of_extracts(spark, sample_dir)
        .orders("dim_customer")
        .filter(is_delivered())
        .collect()
    )
    customer_ids = {}
    for row in delivered:
        for period in (
            f"{row.order_purchase_timestamp:%Y-%m}",
            f"{row.order_purchase_timestamp:%Y}",
            "ALL",
        ):
            for segment in (row.customer_segment.lower(), "ALL"):
                customer_ids.setdefault((period, segment), []).append(
                    row.customer_unique_id
                )

    estimates = jobs.approx_customers_by_period(spark, sample_dir).collect()
    assert len(estimates) == len(customer_ids)
    for period, segment, order_count, estimate in estimates:
        exact = len(set(customer_ids[period, segment]))
        assert order_count == len(customer_ids[period, segment]) and abs(
            estimate - exact
        ) <= max(3, 0.05 * exact)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, sample_dir):
    totals = {}
    for row in (
        VirtualStar.of_extracts(spark, sample_dir)
        .delivered_baskets("dim_customer")
        .collect()
    ):
        totals.setdefault(
            (row.order_purchase_timestamp.year, row.customer_segment.lower()), []
        ).append(row.order_total)

    estimates = jobs.approx_order_value_quantiles(spark, sample_dir).collect()
    assert len(estimates) == len(totals)
    for year, segment, count, *quantiles in estimates:
        sorted_totals = sorted(totals[year, segment])
        assert count == len(sorted_totals)
        for q, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            allowed = [
                total
                for rank, total in enumerate(sorted_totals, 1)
                if abs(rank - q * count) <= 0.005 * count + 1
            ]
            assert value in allowed
