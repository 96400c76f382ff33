"""End-to-end tests of the full refresh from CSV files, run through the CLI."""

import pytest
from pyspark.sql.functions import expr

from tallymart import cli
from tallymart.analytics import jobs, serving
from tallymart.plans import bronze, gold, refresh, silver
from tallymart.plans.star import StoredStar
from tallymart.quality import gate
from tallymart.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, rows_of
from tests.marketplace import (
    combine_datasets,
    make_customer,
    make_valid_dataset,
    make_order_line,
    make_order,
    write_delivery,
)


def test_interrupted_refresh_resumes_and_matches_clean_load(
    spark, tmp_path, monkeypatch, flawless_original
):
    reversed_dataset = {name: rows[::-1] for name, rows in make_valid_dataset().items()}
    delivery = write_delivery(tmp_path / "delivery", reversed_dataset)
    root = str(tmp_path / "warehouse")

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(gold, "enforce", interrupt)
        refresh.refresh(spark, delivery, root)
    interrupted = Warehouse(spark, root)
    assert not interrupted.layer("gold")
    assert cli.main(["report", root]) == cli.main(["serve", root]) == cli.GATE_CLOSED

    assert cli.main(["refresh", delivery, root]) == 0
    resumed = Warehouse(spark, root)
    assert resumed.version("silver.orders") == interrupted.version("silver.orders")
    assert refresh.get_table_row_counts(resumed).count() == 26
    for name, df in gate.get_released_gold(resumed).items():
        assert_same_rows(df, flawless_original.table(f"gold.{name}"))

    assert cli.main(["report", root]) == 0
    assert rows_of(
        Warehouse(spark, root).table("reports.delivered_customer_count")
    ) == [(2,)]

    assert cli.main(["serve", root]) == 0
    one_cent_off = expr("IF(member = 'wallet', amount + 0.01, amount)")
    served_df = (
        Warehouse(spark, root)
        .table(serving.MEASURES)
        .withColumn("amount", one_cent_off)
    )
    mismatches_df = serving.reconcile(
        StoredStar(gate.get_released_gold(resumed)), served_df
    ).filter("status <> 'PASS'")
    assert rows_of(mismatches_df.select("report_name", "report_value", "status")) == [
        ("payment_mix", 125, "FAIL")
    ]


def test_failed_refresh_preserves_surrogate_keys_and_last_release(
    spark, tmp_path, warehouse
):
    assert gate.release_if_valid(warehouse)
    extra_rows = {
        "customers": [make_customer("c0")],
        "orders": [make_order("o0", "c0")],
        "order_items": [make_order_line("unknown")],
    }
    delivery = write_delivery(
        tmp_path / "delivery", combine_datasets(extra_rows, make_valid_dataset())
    )
    assert cli.main(["refresh", delivery, warehouse.root]) == cli.GATE_CLOSED

    reopened = Warehouse(spark, warehouse.root)
    old_keys, new_keys = (
        dict(store.table("gold.dim_customer")["customer_id", "customer_key"].collect())
        for store in (warehouse, reopened)
    )
    assert new_keys == old_keys | {"c0": 5}
    assert gate.get_released_gold(reopened)["dim_customer"].count() == 4
    assert rows_of(reopened.table(gold.DROPPED_ROWS)) == [
        ("order_items", "unknown|1", "order")
    ]


def test_incomplete_or_malformed_delivery_leaves_tables_unchanged(
    spark, tmp_path, warehouse
):
    without_sellers = {
        name: rows for name, rows in make_valid_dataset().items() if name != "sellers"
    }
    delivery = write_delivery(tmp_path / "delivery", without_sellers)
    assert cli.main(["refresh", delivery, warehouse.root]) == cli.REFUSED
    # The record is deliberately truncated.
    (tmp_path / "delivery" / "sellers.csv").write_text("header\ns1,Shop\n")
    assert cli.main(["refresh", delivery, warehouse.root]) == cli.REFUSED

    reopened = Warehouse(spark, warehouse.root)
    assert all(
        reopened.version(name) == warehouse.version(name) for name in warehouse.names
    )
    assert rows_of(reopened.table(bronze.MALFORMED_RECORDS)) == [
        ("sellers", "sellers.csv", "s1,Shop")
    ]


def test_strict_refresh_fails_on_single_duplicate_row(spark, tmp_path, warehouse):
    delivery = write_delivery(
        tmp_path / "delivery",
        combine_datasets(
            {"order_items": [make_order_line("o1")]}, make_valid_dataset()
        ),
    )
    assert cli.main(["refresh", "--strict", delivery, warehouse.root]) == cli.REFUSED
    reopened = Warehouse(spark, warehouse.root)
    assert all(
        reopened.version(name) == warehouse.version(name)
        for name in warehouse.names
        if "bronze" not in name
    )
    assert rows_of(
        reopened.table(silver.VIOLATIONS).filter("repeated_key_rows > 0")
    ) == [("order_items", 6, 0, 1)]


def test_published_gold_reconciles_with_reports(spark, odd_dir):
    reconciled_rows = jobs.publish_and_reconcile(spark, odd_dir, "served").collect()
    assert {row.status for row in reconciled_rows} == {"PASS"} and len(
        {row.report_name for row in reconciled_rows}
    ) == 10
    grand_totals = {
        row.measure: row.served_value for row in reconciled_rows if row.member == "ALL"
    }
    assert rows_of(
        spark.sql("SELECT sum(payment_value) FROM served.fact_payments")
    ) == [(grand_totals["payment_value"],)]


def test_failed_quality_gate_blocks_publishing_and_serving(spark, warehouse):
    warehouse.replace(
        "gold.fact_reviews",
        warehouse.table("gold.fact_reviews").filter("review_id = 'r1'"),
    )
    assert serving.publish_if_valid(
        warehouse, "withheld"
    ) is None and not spark.catalog.databaseExists("withheld")
    reconciled_df = serving.reconcile(StoredStar(warehouse.layer("gold")), None)
    assert {(row.served_value, row.status) for row in reconciled_df.collect()} == {
        (None, "WITHHELD")
    }


def test_cli_lists_and_runs_jobs(spark, tmp_path, flawless_dir, capsys):
    assert cli.main(["jobs"]) == 0
    assert "category_profit" in capsys.readouterr().out
    assert (
        cli.main(
            ["run", "category_profit", flawless_dir, "--output", str(tmp_path / "out")]
        )
        == 0
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "out"))) == [
        ("garden", 40, 16),
        ("toys", 40, 16),
    ]
