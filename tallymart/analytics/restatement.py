"""Incremental restatement of the monthly revenue table for late-arriving order updates."""

from collections.abc import Mapping
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallymart.analytics.sales import order_value_by_month
from tallymart.functions.amounts import MONEY_TYPE, money_or_zero, money_sum
from tallymart.operators.joins import semi_join
from tallymart.plans.calendar import Calendar
from tallymart.plans.feeds import stage_updates
from tallymart.plans.star import VirtualStar
from tallymart.schema.extracts import ORDERS
from tallymart.sources.warehouse import Version, Warehouse

MONTHLY_REVENUE = "reports.monthly_revenue"

# Key in ``Warehouse.marks`` for the fingerprint of the silver snapshot that the table reflects.
REVENUE_SOURCE_STATE = "monthly_revenue_state"


def write_monthly_revenue(warehouse: Warehouse) -> DataFrame:
    """Rebuild the monthly revenue table from silver and commit it."""
    silver = warehouse.layer("silver")
    staged = warehouse.stage(
        MONTHLY_REVENUE, _compute_monthly_revenue(silver, None, Calendar(silver))
    )
    warehouse.commit(
        {MONTHLY_REVENUE: staged},
        {REVENUE_SOURCE_STATE: _fingerprint_silver(warehouse, {})},
    )
    return warehouse.table(MONTHLY_REVENUE)


def restate(warehouse: Warehouse, updates_df: DataFrame) -> DataFrame:
    """Merge order updates into the warehouse and restate the affected months in one commit.

    Revenue is computed for the changed orders only, before and after the update, and the delta is applied.
    This is idempotent: updates that were already merged produce no delta. If another load has
    changed silver since the table was written, the table is fully rebuilt first.
    """
    if warehouse.marks.get(REVENUE_SOURCE_STATE) != _fingerprint_silver(warehouse, {}):
        write_monthly_revenue(warehouse)
    change, ignored_versions = stage_updates(warehouse, ORDERS, updates_df)
    order_ids_df = (
        None if change.moves_calendar_start else change.touched_keys("orders")
    )
    before_df = _compute_monthly_revenue(
        change.before, order_ids_df, change.calendar_before
    )
    after_df = _compute_monthly_revenue(
        change.after, order_ids_df, change.calendar_after
    )
    reversal_df = before_df.selectExpr("year_month", "-total_revenue", "-total_orders")
    restated_df = _sum_monthly_totals(
        warehouse.table(MONTHLY_REVENUE).union(after_df), reversal_df
    ).filter("total_orders > 0")
    report_versions = {MONTHLY_REVENUE: warehouse.stage(MONTHLY_REVENUE, restated_df)}
    gold = change.stage_gold()
    marks = gold.marks | {
        REVENUE_SOURCE_STATE: _fingerprint_silver(warehouse, change.versions)
    }
    warehouse.commit(
        change.versions | ignored_versions | gold.versions | report_versions, marks
    )
    return warehouse.table(MONTHLY_REVENUE)


def compare_revenue(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two snapshots of monthly revenue and flag the months that differ as ``restated``."""
    previous_df = before_df.select("year_month", col("total_revenue").alias("earlier"))
    return (
        previous_df.join(after_df, "year_month", "full")
        .select(
            "year_month",
            money_or_zero("earlier").alias("revenue_before"),
            money_or_zero("total_revenue").alias("revenue_after"),
        )
        .withColumn(
            "difference", expr("revenue_after - revenue_before").cast(MONEY_TYPE)
        )
        .withColumn("restated", col("difference") != 0)
    )


def _fingerprint_silver(warehouse: Warehouse, staged: Mapping[str, Version]) -> str:
    """Hash the silver folder names. Folders are immutable, so their names identify their contents."""
    versions = {
        name: warehouse.version(name)
        for name in warehouse.names
        if name.startswith("silver.")
    } | staged
    folders = sorted(
        folder for version in versions.values() for folder in version.folders
    )
    return sha256("\n".join(folders).encode()).hexdigest()


def _compute_monthly_revenue(
    silver: Mapping[str, DataFrame], order_ids_df: DataFrame | None, calendar: Calendar
) -> DataFrame:
    """Compute monthly revenue for the given orders (all if None), using the full layer's calendar."""
    tables = dict(silver)
    if order_ids_df is not None:
        tables["orders"] = semi_join(silver["orders"], order_ids_df)
        tables["order_items"] = semi_join(silver["order_items"], order_ids_df)
        tables["customers"] = semi_join(
            silver["customers"], tables["orders"].select("customer_id")
        )
    return order_value_by_month(VirtualStar(tables, calendar)).drop("aov")


def _sum_monthly_totals(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    aggs = money_sum("total_revenue").alias("total_revenue"), F.sum(
        "total_orders"
    ).alias("total_orders")
    return left_df.union(right_df).groupBy("year_month").agg(*aggs)
