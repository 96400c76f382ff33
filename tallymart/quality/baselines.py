"""Expected row counts and monetary totals. Baselines are stored in a table and never modified by a check."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tallymart.functions.amounts import MONEY_TYPE, TOLERANCE, money_or_zero
from tallymart.operators.summaries import count_rows, compute_summary_rows
from tallymart.plans.calendar import Calendar
from tallymart.quality.checks import (
    MODEL_TABLES,
    MONEY_MEASURES,
    Tables,
    sum_money_measures,
)
from tallymart.quality.totals import (
    CANCELED,
    ORDER_COUNTS,
    UNKNOWN_BAND,
    get_table_totals,
    get_row_counts,
)
from tallymart.schema.gold import SOURCE_TABLES
from tallymart.sources.literals import create_literal_df
from tallymart.sources.warehouse import Warehouse

# Columns: ``subject`` (a table or measure name) and ``expected``.
BASELINES = "quality.baselines"

# Metadata flag set when the baselines are manually approved, so that a refresh does not overwrite them.
APPROVED_KEY = "baselines_approved"


def get_model_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the 26 bronze, silver and gold tables by name, skipping any missing from the warehouse."""
    return {name: warehouse.table(name) for name in MODEL_TABLES if name in warehouse}


def money_control_totals(tables: Tables) -> DataFrame:
    """Return the monetary totals in bronze, including duplicate and invalid rows."""
    return sum_money_measures(tables, "bronze").toDF("subject", "expected")


def row_control_totals(tables: Tables, counts_df: DataFrame | None = None) -> DataFrame:
    """Return the expected row counts for a lossless load: one row per source row, distinct zip code or day.

    Pass ``counts_df`` to reuse precomputed row counts.
    """
    silver = {
        name.removeprefix("silver."): df
        for name, df in tables.items()
        if name.startswith("silver.")
    }
    bronze = {name: df for name, df in tables.items() if name.startswith("bronze.")}
    derived = {
        "zips": tables["bronze.geolocation"]
        .select("zip_code_prefix")
        .dropna()
        .distinct(),
        "days": Calendar(silver).days(),
    }
    source_overrides = {
        "silver.geolocation": "zips",
        "gold.dim_geolocation": "zips",
        "gold.dim_date": "days",
    }
    counts_df = (
        count_rows(bronze | derived)
        if counts_df is None
        else counts_df.union(count_rows(derived))
    )
    subjects_df = create_literal_df(
        counts_df.sparkSession,
        [
            (
                name,
                source_overrides.get(
                    name, f"bronze.{SOURCE_TABLES.get(table.name, table.name)}"
                ),
            )
            for name, table in MODEL_TABLES.items()
        ],
        "subject string, table_name string",
    )
    return subjects_df.join(counts_df, "table_name").select(
        "subject", col("row_count").cast(MONEY_TYPE).alias("expected")
    )


def record_control_totals(warehouse: Warehouse) -> None:
    """Store the source control totals as the baselines, unless approved baselines exist."""
    if not warehouse.marks.get(APPROVED_KEY):
        bronze_names = [name for name in MODEL_TABLES if name.startswith("bronze.")]
        row_totals_df = row_control_totals(
            get_model_tables(warehouse), get_row_counts(warehouse, bronze_names)
        )
        warehouse.replace(
            BASELINES,
            row_totals_df.union(
                money_control_totals(get_table_totals(warehouse, bronze_names))
            ),
        )


def approve_baselines(
    warehouse: Warehouse, expected: Mapping[str, object] | None = None
) -> None:
    """Store manually approved baselines, using ``expected`` if given or the current warehouse metrics otherwise."""
    if expected is None:
        metrics_df = _compute_current_metrics(warehouse).filter(
            "is_measured AND check_name = subject"
        )
        baselines_df = metrics_df.selectExpr("subject", "figure AS expected")
    else:
        rows = [(subject, str(value)) for subject, value in expected.items()]
        baselines_df = create_literal_df(
            warehouse.spark, rows, "subject string, expected string"
        )
    staged = warehouse.stage(
        BASELINES, baselines_df.withColumn("expected", col("expected").cast(MONEY_TYPE))
    )
    warehouse.commit({BASELINES: staged}, {APPROVED_KEY: True})


def compare_with_baselines(warehouse: Warehouse) -> DataFrame:
    """Compare current metrics with their baselines and report the gate status. A missing table or baseline fails."""
    expected_df = warehouse.table(BASELINES).withColumnRenamed(
        "expected", "baseline_value"
    )
    pass_condition = col("is_measured") & (F.abs("difference") <= TOLERANCE)
    return (
        _compute_current_metrics(warehouse)
        .join(expected_df, "subject", "left")
        .withColumn("difference", expr("figure - baseline_value").cast(MONEY_TYPE))
        .withColumn("status", when(pass_condition, "PASS").otherwise("FAIL"))
        .selectExpr(
            "check_name",
            "baseline_value",
            "figure AS actual_value",
            "difference",
            "status",
        )
        .withColumn(
            "gate", expr("IF(every(status = 'PASS') OVER (), 'open', 'closed')")
        )
    )


def _compute_current_metrics(warehouse: Warehouse) -> DataFrame:
    """Return each check's current value (``figure``), its baseline ``subject`` and whether its table exists."""
    existing_tables = get_model_tables(warehouse)
    totals = get_table_totals(warehouse)
    order_count_exprs = (
        {"name": lit(name), "figure": F.sum(name)} for name in ORDER_COUNTS
    )
    values_df = (
        get_row_counts(warehouse)
        .union(compute_summary_rows(totals["gold.dim_order"], order_count_exprs))
        .union(sum_money_measures(totals, "gold"))
    )

    table_by_check = {name: name for name in MODEL_TABLES} | dict.fromkeys(
        ORDER_COUNTS, "gold.dim_order"
    )
    table_by_check |= {
        measure: f"gold.{fact}"
        for fact, measures in MONEY_MEASURES.items()
        for measure in measures
    }
    rows = [
        (name, CANCELED if name == UNKNOWN_BAND else name, table in existing_tables)
        for name, table in table_by_check.items()
    ]
    checks_df = create_literal_df(
        warehouse.spark, rows, "check_name string, subject string, is_measured boolean"
    )
    metrics_df = checks_df.join(
        values_df.toDF("check_name", "figure"), "check_name", "left"
    )
    return metrics_df.withColumn("figure", money_or_zero("figure"))
