"""Row counts and totals of stored tables, computed in one scan per table and shared across callers."""

from collections import defaultdict
from collections.abc import Collection
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit

from tallymart.functions.amounts import MONEY_TYPE
from tallymart.functions.labels import is_canceled
from tallymart.operators.summaries import count_rows, compute_summary_rows, union_all
from tallymart.quality.checks import MODEL_TABLES, MONEY_MEASURES, Tables
from tallymart.schema.gold import DELIVERY, SOURCE_TABLES
from tallymart.sources.literals import create_literal_df
from tallymart.sources.warehouse import Warehouse

# Order counts stored only in approved baselines. Every undelivered order is expected to be canceled.
CANCELED, UNKNOWN_BAND = ORDER_COUNTS = ("canceled_orders", "unknown_band_orders")

_ROW_COUNT = "row_count"


def get_row_counts(
    warehouse: Warehouse, table_names: Collection[str] = MODEL_TABLES
) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each of the given tables that exists in the warehouse."""
    rows = [
        (name, int(metrics[_ROW_COUNT]))
        for name, metrics in _get_metrics(warehouse, table_names).items()
    ]
    return create_literal_df(warehouse.spark, rows, "table_name string, row_count long")


def get_table_totals(
    warehouse: Warehouse, table_names: Collection[str] = MODEL_TABLES
) -> dict[str, DataFrame]:
    """Return one row of totals for each table with reconciled measures. Sums are null for empty or missing tables."""
    metrics = _get_metrics(warehouse, table_names)
    totals = {}
    for name in table_names:
        if columns := list(_sum_exprs(name)):
            row = [metrics.get(name, {}).get(column) for column in columns]
            schema = ", ".join(f"{column} {MONEY_TYPE}" for column in columns)
            # Coalesce to a single partition so the row can be aggregated without a shuffle.
            totals[name] = create_literal_df(warehouse.spark, [row], schema).coalesce(1)
    return totals


def _get_metrics(
    warehouse: Warehouse, table_names: Collection[str]
) -> dict[str, dict[str, Decimal | None]]:
    return warehouse.measured(
        [name for name in table_names if name in warehouse], _count_and_sum
    )


def _count_and_sum(tables: Tables) -> dict[str, dict[str, Decimal | None]]:
    metric_dfs = []
    for name, df in tables.items():
        if sum_exprs := _sum_exprs(name):
            agg_exprs = {_ROW_COUNT: count("*"), **sum_exprs}
            summary_exprs = (
                {"measure": lit(measure), "figure": expr.cast(MONEY_TYPE)}
                for measure, expr in agg_exprs.items()
            )
            metric_dfs.append(
                compute_summary_rows(df, summary_exprs).withColumn(
                    "table_name", lit(name)
                )
            )
    if count_only_tables := {
        name: df for name, df in tables.items() if not _sum_exprs(name)
    }:
        metric_dfs.append(
            count_rows(count_only_tables).selectExpr(
                "table_name", f"'{_ROW_COUNT}' AS measure", "row_count AS figure"
            )
        )
    metrics = defaultdict(dict)
    for row in union_all(metric_dfs).collect():
        metrics[row.table_name][row.measure] = row.figure
    return metrics


def _sum_exprs(table_name: str) -> dict[str, Column]:
    """Return the aggregate expressions to compute in the same scan as the table's row count."""
    if table_name == "gold.dim_order":
        return {
            CANCELED: count_if(is_canceled()),
            UNKNOWN_BAND: count_if(isnull(DELIVERY.key)),
        }
    for fact, measures in MONEY_MEASURES.items():
        if table_name in (
            f"bronze.{SOURCE_TABLES[fact]}",
            f"silver.{SOURCE_TABLES[fact]}",
            f"gold.{fact}",
        ):
            return {measure: F.sum(measure) for measure in measures}
    return {}
