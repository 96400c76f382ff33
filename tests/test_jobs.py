"""Tests that every job with an exact result matches its reference SQL on combined sample and edge-case data."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallymart.analytics import baskets, customers, fulfilment, orders, sales
from tallymart.analytics.standard_reports import STANDARD_REPORTS
from tallymart.cli import get_source_jobs
from tallymart.crosscheck import has_sql, load_job_sql
from tallymart.plans.star import StoredStar
from tests import marketplace
from tests.compare import assert_matches_sql, assert_same_rows

JOBS = get_source_jobs()
SQL_JOBS = [name for name, job in JOBS.items() if has_sql(job)]
REPORTS = {
    name: report
    for module in (baskets, customers, fulfilment, orders, sales)
    for name, report in vars(module).items()
    if name in SQL_JOBS
}
# Jobs that must return rows even when the input is empty.
COUNTING_JOBS = [
    "validate_warehouse",
    "load_silver",
    "profile_nulls",
    "constraint_value_checks",
    "kpi_headline",
]

# Manually calculated standard report results for the valid marketplace dataset.
EXPECTED_REPORT_ROWS = {
    "revenue_by_month": [("2024-01", 50), ("2024-02", 25), ("2024-03", 25)],
    "category_profit": [("garden", 40, 16), ("toys", 40, 16)],
    "top_products": [("p1", 1, "Thing", 40), ("p2", 2, "Thing", 40)],
    "order_value_by_month": [
        ("2024-01", 50, 1, 50.0),
        ("2024-02", 25, 1, 25.0),
        ("2024-03", 25, 1, 25.0),
    ],
    "discount_units_revenue": [(0, 4, 80)],
    "repeat_customer_share": [("One-time", 1, 50.0), ("Repeat", 1, 50.0)],
    "segment_sales": [("consumer", 80, 4, 100 / 3)],
    "seller_profit": [("s1", "Shop", 60, 24), ("s2", "Shop", 20, 8)],
    "review_score_by_delivery_band": [("Fast", 1, 5.0), ("Very Slow", 1, 1.0)],
    "review_score_by_month": [("2024-03", 3.0)],
    "delivered_customer_count": [(2,)],
}


@pytest.fixture(scope="module")
def comparisons(
    request, spark, odd_dir, tmp_path_factory
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons in a thread pool, since a single job on so few rows leaves most cores idle."""
    source_dirs = {
        "odd": odd_dir,
        "empty": marketplace.write_source(tmp_path_factory.mktemp("empty"), {}),
    }

    def compare_with_sql(source: str, name: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, source_dirs[source]),
            load_job_sql(JOBS[name]),
            source_dirs[source],
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["source"], case["name"]): pool.submit(compare_with_sql, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("source", "name"),
    [
        *(("odd", name) for name in SQL_JOBS),
        *(("empty", name) for name in COUNTING_JOBS),
    ],
)
def test_job_matches_reference_sql(comparisons, source, name):
    comparisons[source, name].result()


@pytest.mark.parametrize("name", REPORTS)
def test_report_on_stored_gold_matches_reference_sql(odd_warehouse, odd_dir, name):
    assert_matches_sql(
        REPORTS[name](StoredStar(odd_warehouse.layer("gold"))),
        load_job_sql(JOBS[name]),
        odd_dir,
    )


@pytest.mark.parametrize("name", STANDARD_REPORTS)
def test_standard_report_matches_expected_rows(flawless_original, name):
    assert_same_rows(
        STANDARD_REPORTS[name](StoredStar(flawless_original.layer("gold"))),
        EXPECTED_REPORT_ROWS[name],
    )


def test_ranked_reports_are_sorted(odd_warehouse):
    star = StoredStar(odd_warehouse.layer("gold"))
    months = [row.year_month for row in sales.revenue_by_month(star).collect()]
    profits = [row.gross_profit for row in sales.category_profit(star).collect()]
    seller_totals = [
        (row.net_revenue, row.gross_profit)
        for row in sales.seller_profit(star).collect()
    ]
    assert months == sorted(months)
    assert profits == sorted(profits, reverse=True)
    assert seller_totals == sorted(seller_totals, reverse=True)
