"""The quality gate, which runs all 80 checks and releases gold for reporting only if they pass."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tallymart.quality import checks
from tallymart.quality.baselines import (
    APPROVED_KEY,
    BASELINES,
    ORDER_COUNTS,
    compare_with_baselines,
    get_model_tables,
)
from tallymart.quality.totals import get_table_totals, get_row_counts
from tallymart.schema.gold import FACTS, GOLD, RELATIONSHIPS, SOURCE_TABLES
from tallymart.session import run_in_parallel
from tallymart.sources.literals import create_literal_df, with_empty_tables
from tallymart.sources.warehouse import Warehouse

RESULTS = "quality.check_results"

# The layer that reports read: the latest version of gold that passed every check.
RELEASED = "released"

# SQL expressions for the check name, observed value and expected value, by check family.
_RESULT_COLUMNS = {
    "check_row_counts": ("table_name", "actual_rows", "expected_rows"),
    "check_grain": ("table_name", "row_count", "distinct_keys"),
    "check_orphans": ("child_table || '.' || child_column", "orphan_rows", "0"),
    "check_set_equality": ("from_table || ' in ' || to_table", "missing_rows", "0"),
    "check_money_totals": (
        "measure",
        "gold_value",
        "concat_ws(' and ', silver_value, baseline_value)",
    ),
    "check_business_rules": ("rule_name", "violations", "0"),
    "check_calendar_coverage": (
        "'dim_date'",
        "min_used_date_key || ' to ' || max_used_date_key",
        "'within ' || dim_min_date_key || ' to ' || dim_max_date_key",
    ),
    "check_key_consistency": ("checked_key", "violations", "0"),
    "check_order_counts": ("check_name", "actual_value", "baseline_value"),
}


class GateClosed(Exception):
    """Raised when no version of gold has passed validation yet."""


def validate(warehouse: Warehouse) -> DataFrame:
    """Run the 80 checks and return ``family``, ``check_name``, ``observed``, ``expected`` and ``status`` for each.

    A missing table fails its row count check and is treated as empty by the other check families.
    """
    existing_tables = get_model_tables(warehouse)
    baselines_df = warehouse.table(BASELINES)
    tables = with_empty_tables(warehouse.spark, existing_tables, checks.MODEL_TABLES)
    counts_df = get_row_counts(warehouse)
    totals = get_table_totals(warehouse)
    return _run_checks(
        warehouse,
        check_row_counts=lambda: checks.row_counts(
            existing_tables, baselines_df, counts_df
        ),
        check_grain=lambda: checks.grain(tables),
        check_orphans=lambda: checks.orphans(tables),
        check_set_equality=lambda: checks.set_equality(tables),
        check_money_totals=lambda: checks.money_totals(totals, baselines_df),
        check_business_rules=lambda: checks.business_rules(tables),
        check_calendar_coverage=lambda: checks.calendar_coverage(tables),
        check_key_consistency=lambda: checks.key_consistency(tables),
    )


def validate_ungated_links(warehouse: Warehouse) -> DataFrame:
    """Run the orphan, set equality and key consistency checks that the quality gate does not cover."""
    tables = with_empty_tables(
        warehouse.spark, get_model_tables(warehouse), checks.MODEL_TABLES
    )
    relationships = [
        rel for rel in RELATIONSHIPS if rel not in checks.GATED_RELATIONSHIPS
    ]
    silver_to_gold = [
        name for name in SOURCE_TABLES if name not in checks.GATED_INTO_GOLD
    ]
    gold_to_silver = [
        name for name in SOURCE_TABLES if name not in checks.GATED_BACK_TO_SILVER
    ]
    dimensions_by_fact = {
        fact: [
            name
            for name in ("dim_order", "dim_customer")
            if name not in checks.GATED_KEYS.get(fact, ())
        ]
        for fact in FACTS
    }
    return _run_checks(
        warehouse,
        check_orphans=lambda: checks.orphans(tables, relationships),
        check_set_equality=lambda: checks.set_equality(
            tables, silver_to_gold, gold_to_silver
        ),
        check_key_consistency=lambda: checks.key_consistency(
            tables, dimensions_by_fact
        ),
    )


def summarize(results_df: DataFrame) -> DataFrame:
    """Return the check count, failure count and status per family, along with the overall gate status."""
    total_failures = F.sum("failed_checks").over(Window.partitionBy())
    return (
        results_df.groupBy("family")
        .agg(
            count("*").alias("checks"),
            expr("count_if(status = 'FAIL') AS failed_checks"),
        )
        .withColumn("status", expr("IF(failed_checks = 0, 'PASS', 'FAIL')"))
        .withColumn("gate", when(total_failures == 0, "open").otherwise("closed"))
    )


def release_if_valid(warehouse: Warehouse) -> bool:
    """Store the check results and release gold if all checks pass. Otherwise keep the previous release.

    With approved baselines, two checks run in addition to the 80: the canceled and undelivered order counts.
    """
    results_df = validate(warehouse)
    if warehouse.marks.get(APPROVED_KEY):
        order_counts_df = compare_with_baselines(warehouse).filter(
            col("check_name").isin(*ORDER_COUNTS)
        )
        results_df = results_df.union(
            _run_checks(warehouse, check_order_counts=lambda: order_counts_df)
        )
    versions = {RESULTS: warehouse.stage(RESULTS, results_df.coalesce(1))}
    passed = results_df.filter("status = 'FAIL'").isEmpty()
    if passed:
        versions |= {
            f"{RELEASED}.{name}": warehouse.version(f"gold.{name}") for name in GOLD
        }
    warehouse.commit(versions)
    return passed


def get_released_gold(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the gold tables released for reporting, or raise ``GateClosed`` if there are none."""
    if tables := warehouse.layer(RELEASED):
        return tables
    raise GateClosed(
        f"Gold at {warehouse.root} has never passed validation; see {RESULTS}"
    )


def _run_checks(warehouse: Warehouse, **families: Callable[[], DataFrame]) -> DataFrame:
    def collect_results(family: str) -> list:
        name, observed, expected = _RESULT_COLUMNS[family]
        select_exprs = (
            f"'{family}'",
            name,
            f"string({observed})",
            f"string({expected})",
            "status",
        )
        return families[family]().selectExpr(*select_exprs).collect()

    rows = [
        row
        for family_rows in run_in_parallel(
            warehouse.spark, collect_results, families
        ).values()
        for row in family_rows
    ]
    schema = "family string, check_name string, observed string, expected string, status string"
    return create_literal_df(warehouse.spark, rows, schema)
