"""Load, check and report on an order warehouse."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymart.analytics import jobs as report_jobs
from tallymart.analytics import serving
from tallymart.analytics.standard_reports import write_standard_reports
from tallymart.models import jobs as model_jobs
from tallymart.operators.constraints import ConstraintError
from tallymart.plans import deliveries, feeds, refresh
from tallymart.plans import jobs as load_jobs
from tallymart.plans.bronze import RefusedDelivery
from tallymart.plans.silver import AbortedLoad
from tallymart.plans.star import StoredStar
from tallymart.quality import baselines, gate
from tallymart.quality import jobs as quality_jobs
from tallymart.schema.extracts import EXTRACTS
from tallymart.session import create_session, run_in_parallel
from tallymart.sources import jobs as parsing_jobs
from tallymart.sources.catalog import publish_layer
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming import jobs as streaming_jobs

# Exit codes. Python already uses 1 for unhandled exceptions and 2 for usage errors.
GATE_CLOSED, REFUSED = 3, 4

MAX_DISPLAY_ROWS = 100


def get_source_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all jobs that run on a source folder, keyed by name."""
    return {
        name: job
        for module in (
            parsing_jobs,
            load_jobs,
            quality_jobs,
            report_jobs,
            streaming_jobs,
            model_jobs,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = vars(_build_parser().parse_args(argv))
    try:
        return options.pop("command")(**options) or 0
    except gate.GateClosed as error:
        print(error, file=sys.stderr)
        return GATE_CLOSED
    except (RefusedDelivery, AbortedLoad, ConstraintError) as error:
        print(error, file=sys.stderr)
        return REFUSED


def _refresh(delivery: str, warehouse: str, strict: bool) -> int:
    """Fully refresh all tables from a folder of CSV extracts, and release gold if the checks pass."""
    return _show_validation_results(
        refresh.refresh(create_session(), delivery, warehouse, strict)
    )


def _add(delivery: str, warehouse: str) -> int:
    """Incrementally load a folder of CSV extracts, and release gold if the checks pass."""
    store = Warehouse(create_session(), warehouse)
    if not deliveries.add_files(store, delivery):
        print(f"{delivery} was added before")
    baselines.record_control_totals(store)
    return _validate(warehouse)


def _merge(table: str, updates: str, warehouse: str) -> None:
    """Merge a Parquet batch of order or customer changes into silver and gold."""
    spark = create_session()
    updates_df = spark.read.schema(feeds.FEED_OF[EXTRACTS[table]].schema).parquet(
        updates
    )
    feeds.merge_updates(Warehouse(spark, warehouse), EXTRACTS[table], updates_df)


def _validate(warehouse: str) -> int:
    """Run the 80 data quality checks, and release gold if they pass."""
    store = Warehouse(create_session(), warehouse)
    gate.release_if_valid(store)
    return _show_validation_results(store)


def _approve(warehouse: str) -> None:
    """Approve the current row counts, monetary totals and canceled orders as the baselines."""
    baselines.approve_baselines(Warehouse(create_session(), warehouse))


def _report(warehouse: str) -> None:
    """Write the eleven standard reports from released gold."""
    store = Warehouse(create_session(), warehouse)
    write_standard_reports(store, StoredStar(gate.get_released_gold(store))).show(
        truncate=False
    )


def _serve(warehouse: str) -> None:
    """Write the dashboard's headline KPIs, sales cube and measures from released gold."""
    store = Warehouse(create_session(), warehouse)
    serving.serve_dashboard(store, gate.get_released_gold(store))
    store.table(serving.HEADLINE).show(vertical=True)


def _publish(warehouse: str, layer: str, schema: str) -> None:
    """Publish a layer's tables as a schema in the Spark catalog."""
    publish_layer(Warehouse(create_session(), warehouse), layer, schema)


def _compact(warehouse: str) -> None:
    """Compact each table's files into one folder, and list the folders that are no longer used."""
    store = Warehouse(create_session(), warehouse)
    run_in_parallel(store.spark, store.compact, store.names)
    print(*store.unused_folders(), sep="\n")


def _jobs() -> None:
    """List the jobs that run on a source folder."""
    for name, job in get_source_jobs().items():
        print(f"{name:32}{inspect.getdoc(job)}")


def _run(job: str, source: str, output: str | None) -> None:
    """Run one job on a source folder, and show its first rows or write the full result."""
    result_df = get_source_jobs()[job](create_session(), source)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)


def _show_validation_results(warehouse: Warehouse) -> int:
    failures_df = warehouse.table(gate.RESULTS).filter("status = 'FAIL'")
    if failures_df.isEmpty():
        print("All checks pass; gold is released")
        return 0
    failures_df.show(MAX_DISPLAY_ROWS, truncate=False)
    return GATE_CLOSED


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    choices = {
        "table": [table.name for table in feeds.FEED_OF],
        "job": list(get_source_jobs()),
    }
    for command in (
        _refresh,
        _add,
        _merge,
        _validate,
        _approve,
        _report,
        _serve,
        _publish,
        _compact,
        _jobs,
        _run,
    ):
        subparser = subparsers.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for name in inspect.signature(command).parameters:
            if name == "output":
                subparser.add_argument(
                    "--output", help="a new folder for the result, as Parquet"
                )
            elif name == "strict":
                subparser.add_argument(
                    "--strict",
                    action="store_true",
                    help="refuse the delivery if any row is bad",
                )
            else:
                subparser.add_argument(
                    name, choices=choices.get(name), metavar=name.upper()
                )
    return parser
