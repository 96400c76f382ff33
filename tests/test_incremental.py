"""Tests that incremental batches and change feeds match a full load while keeping surrogate keys stable."""

import pytest

from tallymart.analytics import restatement
from tallymart.plans import silver
from tallymart.quality import checks
from tallymart.quality.baselines import get_model_tables
from tallymart.schema.extracts import CUSTOMERS, ORDERS
from tallymart.sources.warehouse import Warehouse
from tests import marketplace
from tests.marketplace import (
    make_customer,
    make_valid_dataset,
    make_df,
    make_order_line,
    make_order,
    payment,
    make_review,
    make_seller,
    update,
)

# Rows that cannot be loaded into gold until a later batch adds their parent row or extends the date dimension.
EARLY_ARRIVING_ROWS = {
    "customers": [make_customer("c6", "dee")],
    "orders": [
        make_order("o5", "c5"),
        make_order("o6", "c6", order_estimated_delivery_date="2023-06-01"),
    ],
    "order_items": [
        make_order_line("o5"),
        make_order_line("o6"),
        make_order_line("o1", 3, "p3"),
        make_order_line("o2", 2, "p1", "s3"),
    ],
    "order_payments": [payment("o5"), payment("o7")],
    "order_reviews": [
        make_review("r5", "o5"),
        make_review("future", "o2", review_creation_date="2025-06-01"),
    ],
}


def create_csv_records_df(spark, dataset):
    files = (
        marketplace.make_csv_records(
            name,
            [marketplace.to_csv_record(row.values()) for row in rows],
            first_id=100 * i,
        )
        for i, (name, rows) in enumerate(dataset.items())
    )
    return make_df(spark, "csv_records", [record for file in files for record in file])


@pytest.mark.parametrize(
    ("changed", "expected"),
    [
        (
            make_order("o2", "c2", "2024-04-01"),
            {"2024-01": 50, "2024-03": 25, "2024-04": 25},
        ),
        (make_order("o1", "c1", "2024-03-02"), {"2024-02": 25, "2024-03": 75}),
    ],
    ids=["month empties", "calendar start moves"],
)
def test_revenue_restatement_is_idempotent(spark, warehouse, changed, expected):
    silver_warehouse = Warehouse.temporary(spark)
    silver_warehouse.commit(
        {
            name: warehouse.version(name)
            for name in warehouse.names
            if name.startswith("silver.")
        }
    )
    restatement.write_monthly_revenue(silver_warehouse)
    for _ in range(2):
        restated_df = restatement.restate(
            silver_warehouse,
            make_df(spark, "order_updates", [update(1, "2026-01-01", changed)]),
        )
        assert dict(restated_df["year_month", "total_revenue"].collect()) == expected
