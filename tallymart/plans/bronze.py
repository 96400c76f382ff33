"""Bronze layer: raw extracts, typed but not validated, with the source file name on each row."""

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, isnull, lit, xxhash64
from pyspark.sql.types import StructType

from tallymart.operators.summaries import fingerprint, fingerprint_of_hashes, union_all
from tallymart.schema.extracts import EXTRACTS
from tallymart.schema.table import TEXT, Table
from tallymart.session import run_in_parallel
from tallymart.sources.csv_files import read_records, fixed_split_size
from tallymart.sources.csv_records import data_records, parse_records
from tallymart.sources.literals import create_literal_df
from tallymart.sources.parquet import SourceFolder
from tallymart.sources.warehouse import Version, Warehouse

MALFORMED_RECORDS = "quarantine.malformed_records"
FILE_REPORT = "reports.bronze_files"

# Commit metadata key listing the deliveries already in bronze, so that none is ingested twice.
DELIVERIES = "deliveries"


class RefusedDelivery(Exception):
    """Raised when a delivery is missing an extract or has a malformed file. Bronze, silver and gold are unchanged."""


class _ParsedExtract(NamedTuple):
    """Staged output for one extract: typed rows for well-formed records and raw text for malformed ones."""

    rows: Version
    malformed: Version


def register_extracts(warehouse: Warehouse, source: SourceFolder, *names: str) -> None:
    """Register Parquet extracts as bronze tables. They are already typed, so no data is copied."""
    tables = [EXTRACTS[name] for name in names or EXTRACTS]
    versions = {
        f"bronze.{table.name}": Version(_bronze_schema(table), (source.path(table),))
        for table in tables
    }
    warehouse.commit(versions, {DELIVERIES: []})


def stage_extracts(
    warehouse: Warehouse, extracts: Mapping[str, DataFrame]
) -> dict[str, Version]:
    """Stage all eight bronze tables from DataFrames that are already typed."""

    def stage_table(name: str) -> Version:
        return warehouse.stage(
            f"bronze.{name}", extracts[name].to(_bronze_schema(EXTRACTS[name]))
        )

    return {
        f"bronze.{name}": staged
        for name, staged in run_in_parallel(
            warehouse.spark, stage_table, EXTRACTS
        ).items()
    }


def compute_delivery_id(
    warehouse: Warehouse, staged: Mapping[str, Version], known_ids: Collection[str] = ()
) -> str:
    """Return a content-based id for a staged delivery, independent of row order, source files and delivery time.

    If the delivery's legacy string-based id is in ``known_ids``, return that id instead.
    """
    hashes = []
    for name, table in EXTRACTS.items():
        # xxhash64 skips nulls, so also hash a null flag for each column.
        null_flags = (isnull(column) for column in table.columns)
        row_hash = xxhash64(lit(name), *table.columns, *null_flags).alias("hash")
        hashes.append(warehouse.read(staged[f"bronze.{name}"]).select(row_hash))
    row_count, digest = fingerprint_of_hashes(union_all(hashes)).split("-")
    if (
        any(known_id.startswith(f"{row_count}-") for known_id in known_ids)
        and (name := _compute_legacy_delivery_id(warehouse, staged)) in known_ids
    ):
        return name
    return f"typed-{row_count}-{digest}"


def _compute_legacy_delivery_id(
    warehouse: Warehouse, staged: Mapping[str, Version]
) -> str:
    """Return the delivery id used by older warehouses. This is slow because it casts every value to a string."""
    extract_dfs = []
    for name, table in EXTRACTS.items():
        values = array(*(col(column).cast("string") for column in table.columns)).alias(
            "values"
        )
        extract_dfs.append(
            warehouse.read(staged[f"bronze.{name}"]).select(
                lit(name).alias("extract"), values
            )
        )
    return fingerprint(union_all(extract_dfs))


def stage_files(
    warehouse: Warehouse, locations: Mapping[str, str], fractional_seconds: bool = False
) -> dict[str, Version]:
    """Stage all eight bronze tables from CSV files, along with the malformed records and a per-file report.

    A file with any malformed record is rejected entirely. An extract without a location is staged as empty.
    """
    spark = warehouse.spark

    def stage_table(name: str) -> tuple[_ParsedExtract, DataFrame]:
        if name in locations:
            files, records = read_records(spark, locations[name])
        else:
            files = records = create_literal_df(
                spark, [], "file_name string, record_text string"
            )
        parsed = _stage_records(warehouse, EXTRACTS[name], records, fractional_seconds)
        rows, malformed = map(warehouse.read, parsed)
        report_counts = [
            _file_report_counts(files),
            _file_report_counts(malformed, records=1, malformed_records=1),
        ]
        if parsed.malformed.folders:
            rejected_files = malformed.select("file_name").distinct()
            rejected_counts = (
                rows.groupBy("file_name").count().join(rejected_files, "file_name")
            )
            report_counts.append(_file_report_counts(rejected_counts, records="count"))
            accepted_rows = rows.join(rejected_files, "file_name", "left_anti")
            parsed = parsed._replace(
                rows=warehouse.stage(
                    f"bronze.{name}", accepted_rows.select(rows.columns)
                )
            )
        report_counts.append(
            _file_report_counts(warehouse.read(parsed.rows), records=1, loaded_rows=1)
        )
        return parsed, union_all(report_counts).withColumn("extract_name", lit(name))

    with fixed_split_size(spark):
        staged = run_in_parallel(spark, stage_table, EXTRACTS)
    report = (
        union_all(report_counts for _, report_counts in staged.values())
        .groupBy("extract_name", "file_name")
        .agg(
            expr("sum(records) AS records"),
            expr("sum(malformed_records) AS malformed_records"),
            expr("IF(sum(malformed_records) = 0, 'loaded', 'aborted') AS status"),
            expr("sum(loaded_rows) AS loaded_rows"),
        )
    )
    versions = _to_table_versions(
        {name: parsed for name, (parsed, _) in staged.items()}
    )
    return versions | {FILE_REPORT: warehouse.stage(FILE_REPORT, report)}


def stage_delivery_or_reject(
    warehouse: Warehouse, locations: Mapping[str, str]
) -> dict[str, Version]:
    """Stage a delivery's files as one unit, allowing fractional seconds in timestamps.

    If any file is malformed, its bad records are quarantined and the whole delivery is rejected and must be resent.
    """
    staged = stage_files(warehouse, locations, fractional_seconds=True)
    if staged[MALFORMED_RECORDS].folders:
        warehouse.commit(
            {
                MALFORMED_RECORDS: warehouse.appended(
                    MALFORMED_RECORDS, staged[MALFORMED_RECORDS]
                )
            }
        )
        raise RefusedDelivery(
            f"The delivery has malformed records; see {MALFORMED_RECORDS}"
        )
    return staged


def load_bronze(warehouse: Warehouse, locations: Mapping[str, str]) -> DataFrame:
    """Overwrite bronze with a delivery of CSV files, and report which files were loaded or aborted."""
    warehouse.commit(stage_files(warehouse, locations), {DELIVERIES: []})
    return warehouse.table(FILE_REPORT)


def stage_record_feed(warehouse: Warehouse, records: DataFrame) -> dict[str, Version]:
    """Stage new rows for each bronze table from a CSV record feed, quarantining malformed records individually."""

    def stage_table(name: str) -> _ParsedExtract:
        return _stage_records(
            warehouse, EXTRACTS[name], data_records(records, EXTRACTS[name])
        )

    return _to_table_versions(run_in_parallel(warehouse.spark, stage_table, EXTRACTS))


def _stage_records(
    warehouse: Warehouse,
    table: Table,
    records: DataFrame,
    fractional_seconds: bool = False,
) -> _ParsedExtract:
    parsed = parse_records(
        records.select("file_name", "record_text"), table, fractional_seconds
    ).withColumns(
        {
            "extract_name": lit(table.name),
            "record_text": expr("IF(is_malformed, record_text, NULL)"),
        }
    )
    malformed, rows = warehouse.stage_split(
        f"bronze.{table.name}", parsed, col("is_malformed")
    )
    return _ParsedExtract(
        rows.keeping(*_bronze_schema(table).names),
        malformed.keeping("extract_name", "file_name", "record_text"),
    )


def _to_table_versions(extracts: Mapping[str, _ParsedExtract]) -> dict[str, Version]:
    versions = {f"bronze.{name}": parsed.rows for name, parsed in extracts.items()}
    return versions | {
        MALFORMED_RECORDS: Version.together(
            [parsed.malformed for parsed in extracts.values()]
        )
    }


def _file_report_counts(rows: DataFrame, **counts: int | str) -> DataFrame:
    """Return each row's contribution to the per-file report counts."""
    count_cols = ("records", "malformed_records", "loaded_rows")
    return rows.selectExpr(
        "file_name",
        *(f"bigint({counts.get(name, 0)}) AS {name}" for name in count_cols),
    )


def _bronze_schema(table: Table) -> StructType:
    return table.schema.add("file_name", TEXT)
