"""Full refresh: load a delivery through bronze, silver and gold, then run the validation gate."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import split

from tallymart.operators.summaries import fingerprint
from tallymart.plans import bronze, gold, silver
from tallymart.quality import baselines, gate, totals
from tallymart.schema.extracts import EXTRACTS
from tallymart.sources.csv_files import find_extracts, list_files
from tallymart.sources.warehouse import Version, Warehouse

# Key in ``Warehouse.marks`` for the checkpoint of an in-progress refresh: its file fingerprint and completed steps.
PROGRESS_KEY = "refresh"


class RefreshResult(NamedTuple):
    """Outcome of a strict refresh: 'aborted' by invalid rows, 'blocked' by failed checks, or 'released'."""

    outcome: str
    aborted_tables: int
    failed_checks: int | None


def refresh(
    spark: SparkSession, delivery_dir: str, warehouse_root: str, strict: bool = False
) -> Warehouse:
    """Replace all 26 tables from a folder of CSV extracts, and release gold if every check passes.

    Invalid rows are quarantined; if ``strict``, they raise AbortedLoad before silver changes. Each step
    commits its tables atomically. Rerunning an interrupted refresh with the same files resumes from
    the step that was interrupted.
    """
    warehouse = Warehouse(spark, warehouse_root)
    run_key = [fingerprint(list_files(spark, delivery_dir)), strict]
    checkpoint = warehouse.marks.get(PROGRESS_KEY)
    completed_steps = (
        checkpoint["finished"]
        if checkpoint and checkpoint["delivery"] == run_key
        else []
    )
    for name, step in _build_steps(
        warehouse, lambda: _stage_complete_delivery(warehouse, delivery_dir), strict
    ).items():
        if name not in completed_steps:
            warehouse.commit(
                {}, {PROGRESS_KEY: {"delivery": run_key, "finished": completed_steps}}
            )
            step()
            completed_steps = [*completed_steps, name]
    warehouse.commit({}, {PROGRESS_KEY: None})
    return warehouse


def attempt_release(
    warehouse: Warehouse, extracts: Mapping[str, DataFrame]
) -> RefreshResult:
    """Run a strict refresh from eight typed extracts. Readers see the previous release unless this one succeeds."""
    warehouse.commit({}, {PROGRESS_KEY: None})
    try:
        for step in _build_steps(
            warehouse, lambda: bronze.stage_extracts(warehouse, extracts), strict=True
        ).values():
            step()
    except silver.AbortedLoad as error:
        return RefreshResult("aborted", len(error.tables), None)
    failure_count = warehouse.table(gate.RESULTS).filter("status = 'FAIL'").count()
    return RefreshResult("blocked" if failure_count else "released", 0, failure_count)


def get_table_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return ``layer``, ``table_name`` and ``row_count`` for the bronze, silver and gold tables."""
    name_parts = split("table_name", r"\.")
    counts_df = totals.get_row_counts(warehouse)
    return counts_df.select(
        name_parts[0].alias("layer"), name_parts[1].alias("table_name"), "row_count"
    )


def _build_steps(
    warehouse: Warehouse, stage_bronze: Callable[[], dict[str, Version]], strict: bool
) -> dict[str, Callable[[], object]]:
    def load_bronze() -> None:
        staged = stage_bronze()
        warehouse.commit(
            staged, {bronze.DELIVERIES: [bronze.compute_delivery_id(warehouse, staged)]}
        )

    return {
        "bronze": load_bronze,
        "silver": lambda: (
            silver.load_silver_or_abort(warehouse)
            if strict
            else silver.load_silver(warehouse)
        ),
        "gold": lambda: gold.load_gold(warehouse),
        "losses": lambda: gold.quarantine_dropped_rows(warehouse),
        "baselines": lambda: baselines.record_control_totals(warehouse),
        "gate": lambda: gate.release_if_valid(warehouse),
    }


def _stage_complete_delivery(
    warehouse: Warehouse, delivery_dir: str
) -> dict[str, Version]:
    """Stage a delivery. Reject it if extracts are missing, since a full refresh would silently lose data."""
    extract_paths = find_extracts(warehouse.spark, delivery_dir)
    if missing := sorted(EXTRACTS.keys() - extract_paths.keys()):
        raise bronze.RefusedDelivery(f"{delivery_dir} lacks the extracts {missing}")
    return bronze.stage_delivery_or_reject(warehouse, extract_paths)
