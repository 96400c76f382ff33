"""Tests that stored tables are not rescanned for metrics available from an earlier scan."""

from decimal import Decimal

import pytest

from tallymart.plans import refresh
from tallymart.quality import baselines, checks, gate, totals
from tallymart.schema.extracts import ORDERS
from tallymart.sources.literals import create_literal_df
from tallymart.sources.warehouse import Version, Warehouse
from tests.compare import assert_same_rows, rows_of
from tests.marketplace import make_df, payment, update
from tests.test_checks import with_column_update
from tests.test_volume import iter_plan_nodes


@pytest.fixture
def scans(spark, monkeypatch):
    """Record the first root path and the columns of each Parquet scan run by collect()."""
    recorded_scans = []
    df_class = type(spark.range(0))
    original_collect = df_class.collect

    def collect_spy(df):
        result = original_collect(df)
        for node in iter_plan_nodes(df._jdf.queryExecution().executedPlan()):
            if node.nodeName().startswith("Scan parquet"):
                recorded_scans.append(
                    (
                        node.relation().location().rootPaths().head().toString(),
                        [*node.schema().fieldNames()],
                    )
                )
        return result

    monkeypatch.setattr(df_class, "collect", collect_spy)
    return recorded_scans


def get_scanned_columns(scans, table_name):
    return [
        columns
        for folder, columns in scans
        if f"/{table_name.replace('.', '/')}/" in folder
    ]


def test_baselines_checks_and_row_counts_share_one_aggregation_per_table(
    warehouse, scans
):
    baselines.record_control_totals(warehouse)
    assert gate.release_if_valid(warehouse)
    assert ("silver", "order_payments", 5) in rows_of(
        refresh.get_table_row_counts(warehouse)
    )
    assert get_scanned_columns(scans, "silver.geolocation") == [[]]
    assert get_scanned_columns(scans, "silver.order_payments") == [
        ["payment_value"],
        ["order_id", "payment_sequential"],
    ]


def test_totals_refresh_on_replace_and_handle_nulls_duplicates_and_empty_tables(spark):
    store = Warehouse.temporary(spark)
    name = "bronze.order_payments"

    def collect_totals():
        return rows_of(totals.get_row_counts(store)), rows_of(
            totals.get_table_totals(store)[name]
        )

    assert collect_totals() == ([], [(None,)])
    payments = [
        payment("o1", "1.25"),
        payment("o1", "1.25"),
        payment(None, "2.00"),
        payment("o2", None),
    ]
    store.replace(name, make_df(spark, "order_payments", payments))
    assert collect_totals() == ([(name, 4)], [(Decimal("4.50"),)])
    store.commit({name: Version(store.version(name).schema)})
    assert collect_totals() == ([(name, 0)], [(None,)])


def test_baselines_from_shared_totals_match_baselines_from_tables(odd_warehouse):
    tables = baselines.get_model_tables(odd_warehouse)
    table_totals = totals.get_table_totals(odd_warehouse)
    counts_df = totals.get_row_counts(odd_warehouse)
    assert_same_rows(
        baselines.row_control_totals(tables, counts_df),
        baselines.row_control_totals(tables),
    )
    assert_same_rows(
        baselines.money_control_totals(table_totals),
        baselines.money_control_totals(tables),
    )


def test_orphan_check_scans_table_once_for_all_relationships(flawless_original, scans):
    results = checks.orphans(baselines.get_model_tables(flawless_original)).collect()
    assert [row.status for row in results] == ["PASS"] * 21
    assert (
        len(get_scanned_columns(scans, "gold.fact_sales"))
        == len(get_scanned_columns(scans, "gold.dim_order"))
        == 1
    )


def test_orphan_check_is_exact_with_nulls_duplicates_and_empty_tables(
    flawless_original,
):
    # Inject synthetic data corruption.
    tables = baselines.get_model_tables(flawless_original)
    tables = with_column_update(
        tables, "gold.fact_sales", "order_key", "NULL", "order_id = 'o1'"
    )
    tables = with_column_update(
        tables,
        "gold.fact_sales",
        "customer_key",
        "customer_key - 64",
        "order_id = 'o2'",
    )
    tables = with_column_update(
        tables, "gold.dim_product", "product_key", "NULL", "product_id = 'p1'"
    )
    tables = with_column_update(
        tables,
        "gold.dim_order",
        "order_delivered_customer_date_key",
        "1",
        "order_id = 'o1'",
    )
    tables |= {
        name: tables[name].union(tables[name])
        for name in ("gold.dim_order", "gold.fact_payments")
    }
    tables |= {
        name: tables[name].limit(0) for name in ("gold.dim_seller", "gold.fact_reviews")
    }
    rows_by_table = {name: tables[f"gold.{name}"].collect() for name in checks.GOLD}
    expected = []
    for fk in checks.GATED_RELATIONSHIPS:
        parent_keys = {row[fk.parent_column] for row in rows_by_table[fk.parent]} - {
            None
        }
        required = checks.GOLD[fk.child].field(fk.column).required
        child_keys = [
            row[fk.column]
            for row in rows_by_table[fk.child]
            if required or row[fk.column] is not None
        ]
        expected.append(
            (
                fk.child,
                fk.column,
                fk.parent,
                len(child_keys),
                sum(key not in parent_keys for key in child_keys),
            )
        )
    assert_same_rows(checks.orphans(tables).drop("status"), expected)


def test_missing_and_empty_tables_total_zero_and_only_missing_tables_fail(
    spark, warehouse
):
    store = Warehouse.temporary(spark)
    store.commit(
        {"gold.fact_sales": Version(warehouse.version("gold.fact_sales").schema)}
    )
    baselines.approve_baselines(store)
    results = baselines.compare_with_baselines(store).collect()
    assert [row.actual_value for row in results] == [0] * 31
    assert {row.check_name for row in results if row.status == "PASS"} == {
        "gold.fact_sales",
        "price",
        "freight_value",
    }


def test_upsert_counts_rows_only_in_compaction_candidates(spark, scans):
    store = Warehouse.temporary(spark)
    name = "gold.fact_reviews"

    def make_reviews_df(rows):
        return create_literal_df(
            spark, rows, "review_id string, review_creation_date_key int"
        )

    def upsert_and_get_counted_months(*changed_rows):
        staged = store.stage(name, make_reviews_df(changed_rows))
        scans.clear()
        store.commit({name: store.replacing(name, staged.keeping("review_id"), staged)})
        return [
            folder[-6:]
            for folder, columns in scans
            if "month_key=" in folder and "review_id" not in columns
        ]

    initial_rows = [
        ("a", 20240105),
        ("a", 20240106),
        (None, None),
        ("b", 20240205),
        ("c", 20240305),
    ]
    store.commit({name: store.stage_by_month(name, make_reviews_df(initial_rows))})
    february_version = store.version(name).in_months(202402, 202402)
    assert upsert_and_get_counted_months(("a", 20240107), (None, None)) == []
    assert upsert_and_get_counted_months(("d", 20240306)) == ["202403"]
    assert (
        len(store.version(name).folders) == 4
        and store.version(name).in_months(202402, 202402) == february_version
    )
    assert_same_rows(
        store.table(name), [("a", 20240107), *initial_rows[2:], ("d", 20240306)]
    )
