"""Build and write the eleven standard business reports."""

from pyspark.sql import DataFrame

from tallymart.analytics import customers, fulfilment, sales
from tallymart.operators.summaries import count_rows
from tallymart.plans.star import Star
from tallymart.session import run_in_parallel, materialize
from tallymart.sources.warehouse import Version, Warehouse

STANDARD_REPORTS = {
    "revenue_by_month": sales.revenue_by_month,
    "category_profit": sales.category_profit,
    "top_products": sales.top_products,
    "order_value_by_month": sales.order_value_by_month,
    "discount_units_revenue": sales.discount_units_revenue,
    "repeat_customer_share": customers.repeat_customer_share,
    "segment_sales": customers.segment_sales,
    "seller_profit": sales.seller_profit,
    "review_score_by_delivery_band": fulfilment.review_score_by_delivery_band,
    "review_score_by_month": fulfilment.review_score_by_month,
    "delivered_customer_count": customers.delivered_customer_count,
}

# These reports share the same per-customer order counts, which are computed once for both.
PERSON_REPORTS = (customers.repeat_customer_share, customers.delivered_customer_count)


def write_standard_reports(warehouse: Warehouse, star: Star) -> DataFrame:
    """Overwrite all reports in one commit so they reflect the same gold snapshot, and return their row counts."""
    counts_df = materialize(customers.persons_by_order_count(star), "persons")

    def stage_report(name: str) -> Version:
        report = STANDARD_REPORTS[name]
        return warehouse.stage(
            f"reports.{name}",
            report(star, counts_df) if report in PERSON_REPORTS else report(star),
        )

    staged = run_in_parallel(warehouse.spark, stage_report, STANDARD_REPORTS)
    warehouse.commit({f"reports.{name}": version for name, version in staged.items()})
    return count_rows(
        {name: warehouse.table(f"reports.{name}") for name in staged}
    ).toDF("report_name", "row_count")
