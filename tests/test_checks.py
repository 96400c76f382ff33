"""Tests that each check family passes on a valid warehouse and detects the data quality issue it targets."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, when

from tallymart.quality import baselines, checks, gate
from tallymart.sources.warehouse import Warehouse
from tests.compare import rows_of


@pytest.fixture
def tables(warehouse):
    return baselines.get_model_tables(warehouse)


def with_column_update(tables, name, column, value, where="true"):
    df = tables[name]
    return tables | {
        name: df.withColumn(
            column, when(expr(where), expr(value)).otherwise(df[column])
        )
    }


def collect_failures(results_df, *columns):
    return rows_of(results_df.filter("status = 'FAIL'").select(*columns))


def test_valid_warehouse_passes_all_checks_and_is_released(warehouse):
    versions_before = {name: warehouse.version(name) for name in warehouse.names}
    assert gate.release_if_valid(warehouse)
    results = warehouse.table(gate.RESULTS).collect()
    assert sorted(Counter(row.family for row in results).values()) == [
        1,
        3,
        3,
        6,
        10,
        10,
        21,
        26,
    ]
    assert len({(row.family, row.check_name) for row in results}) == 80
    assert len(gate.get_released_gold(warehouse)) == 10
    assert all(
        warehouse.version(name) == version for name, version in versions_before.items()
    )


def test_missing_table_fails_without_stopping_other_checks(spark, warehouse):
    incomplete = Warehouse.temporary(spark)
    incomplete.commit(
        {
            name: warehouse.version(name)
            for name in warehouse.names
            if name != "gold.fact_reviews"
        }
    )
    assert not gate.release_if_valid(incomplete)
    assert incomplete.table(gate.RESULTS).count() == 80
    assert collect_failures(incomplete.table(gate.RESULTS), "family") == [
        ("check_row_counts",),
        ("check_set_equality",),
    ]
    with pytest.raises(gate.GateClosed):
        gate.get_released_gold(incomplete)


def test_recording_control_totals_preserves_approved_baselines(warehouse, tables):
    baseline_values = dict(warehouse.table(baselines.BASELINES).collect())
    baselines.approve_baselines(warehouse)
    assert dict(warehouse.table(baselines.BASELINES).collect()) == baseline_values | {
        "canceled_orders": 1
    }

    baselines.approve_baselines(warehouse, baseline_values | {"gold.fact_sales": 6})
    baselines.record_control_totals(warehouse)
    results_df = checks.row_counts(tables, warehouse.table(baselines.BASELINES))
    assert collect_failures(
        results_df, "table_name", "actual_rows", "expected_rows"
    ) == [("gold.fact_sales", 5, 6)]


def test_drift_from_approved_baselines_blocks_release(warehouse):
    baseline_values = dict(warehouse.table(baselines.BASELINES).collect())
    baselines.approve_baselines(warehouse, baseline_values | {"canceled_orders": 2})
    assert not gate.release_if_valid(warehouse)
    assert collect_failures(warehouse.table(gate.RESULTS), "check_name") == [
        ("canceled_orders",),
        ("unknown_band_orders",),
    ]


def test_missing_table_or_baseline_fails_comparison(spark, warehouse):
    baseline_values = dict(warehouse.table(baselines.BASELINES).collect()) | {
        "canceled_orders": 1,
        "gold.fact_reviews": 0,
    }
    del baseline_values["price"]
    incomplete = Warehouse.temporary(spark)
    incomplete.commit(
        {
            name: warehouse.version(name)
            for name in warehouse.names
            if name != "gold.fact_reviews"
        }
    )
    baselines.approve_baselines(incomplete, baseline_values)
    assert collect_failures(
        baselines.compare_with_baselines(incomplete), "check_name"
    ) == [("gold.fact_reviews",), ("price",)]


def test_grain_check_detects_duplicate_key(tables):
    corrupted = with_column_update(tables, "gold.fact_sales", "order_item_id", "1")
    assert collect_failures(
        checks.grain(corrupted), "table_name", "row_count", "distinct_keys"
    ) == [("fact_sales", 5, 4)]


def test_orphan_check_detects_unmatched_and_null_foreign_keys(tables):
    corrupted = with_column_update(
        tables, "gold.fact_sales", "product_key", "99", "order_id = 'o1'"
    )
    corrupted = with_column_update(
        corrupted, "gold.fact_payments", "customer_key", "NULL", "order_id = 'o2'"
    )
    failures = collect_failures(
        checks.orphans(corrupted), "child_table", "child_column", "orphan_rows"
    )
    assert failures == [
        ("fact_payments", "customer_key", 1),
        ("fact_sales", "product_key", 2),
    ]


def test_set_equality_detects_changed_key_when_row_counts_match(tables):
    corrupted = with_column_update(
        tables, "gold.dim_order", "order_id", "'O1'", "order_id = 'o1'"
    )
    failures = collect_failures(
        checks.set_equality(corrupted), "from_table", "missing_rows"
    )
    assert failures == [("gold.dim_order", 1), ("silver.orders", 1)]


def test_money_totals_allow_one_cent_tolerance(warehouse, tables):
    corrupted = with_column_update(
        tables, "gold.fact_sales", "price", "price + 0.01", "order_id = 'o2'"
    )
    corrupted = with_column_update(
        corrupted,
        "gold.fact_sales",
        "freight_value",
        "freight_value + 0.02",
        "order_id = 'o2'",
    )
    results_df = checks.money_totals(corrupted, warehouse.table(baselines.BASELINES))
    assert collect_failures(results_df, "measure", "gold_value") == [
        ("freight_value", Decimal("25.02"))
    ]


def test_each_business_rule_detects_violations(tables):
    corrupted = with_column_update(
        tables,
        "gold.dim_order",
        "order_status",
        "IF(order_id = 'o4', 'DELIVERED', 'canceled')",
    )
    corrupted = with_column_update(
        corrupted, "gold.fact_payments", "payment_value", "payment_value + 0.01"
    )
    corrupted = with_column_update(
        corrupted,
        "gold.fact_orders",
        "order_purchase_date_key",
        "NULL",
        "order_id = 'o3'",
    )
    assert dict(
        collect_failures(checks.business_rules(corrupted), "rule_name", "violations")
    ) == {
        "canceled_has_no_delivery": 3,
        "delivered_has_date": 1,
        "reviews_only_delivered": 2,
        "payments_match_lines": 1,
        "purchase_date_agrees": 1,
        "unknown_band_equals_canceled": 2,
    }


def test_out_of_range_date_fails_calendar_coverage(tables):
    corrupted = with_column_update(
        tables, "gold.fact_reviews", "review_creation_date_key", "20300101"
    )
    failures = collect_failures(
        checks.calendar_coverage(corrupted), "dim_max_date_key", "max_used_date_key"
    )
    assert failures == [(20250321, 20300101)]


def test_only_key_consistency_detects_reassigned_surrogate_keys(warehouse):
    rekeyed_df = warehouse.table("gold.dim_customer").withColumn(
        "customer_key", 5 - col("customer_key")
    )
    warehouse.replace("gold.dim_customer", rekeyed_df)
    failures = collect_failures(
        gate.validate(warehouse), "family", "check_name", "observed"
    )
    assert failures == [("check_key_consistency", "fact_orders.customer_key", "4")]

    ungated_results_df = gate.validate_ungated_links(warehouse)
    assert ungated_results_df.count() == 16
    assert collect_failures(ungated_results_df, "check_name", "observed") == [
        ("fact_payments.customer_key", "5"),
        ("fact_reviews.customer_key", "2"),
        ("fact_sales.customer_key", "5"),
    ]
