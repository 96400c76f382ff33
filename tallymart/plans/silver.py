"""Silver layer: cleaned, validated and deduplicated rows, one per key."""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    current_timestamp,
    expr,
    lit,
)

from tallymart.operators.constraints import (
    audit,
    violates_any_rule,
    violated_rule_names,
)
from tallymart.operators.joins import look_up
from tallymart.operators.summaries import count_rows, union_all
from tallymart.operators.versions import collapse_copies, collapse_stored_copies
from tallymart.schema.extracts import EXTRACTS, GEOLOCATION
from tallymart.schema.table import TEXT, Field, Table
from tallymart.session import run_in_parallel
from tallymart.sources.literals import create_literal_df
from tallymart.sources.parquet import SourceFolder
from tallymart.sources.warehouse import Version, Warehouse

LOAD_TIME_COLUMN = "dwh_create_date"

# Quarantine reason for a row that passes validation but shares its key with a different row.
KEY_CONFLICT = "key_clash"

# Per-extract counts of invalid and duplicate-key rows from the last all-or-nothing load.
VIOLATIONS = "quality.silver_violations"


class AbortedLoad(Exception):
    """Raised when extracts contain invalid rows or duplicate keys. Silver and gold are unchanged."""

    def __init__(self, tables: list[str]):
        super().__init__(f"The extracts {tables} break their rules; see {VIOLATIONS}")
        self.tables = tables


def clean(raw_df: DataFrame, table: Table) -> DataFrame:
    """Trim text, expand gender codes and aggregate geolocation to one row per zip code prefix. Ids are unchanged."""
    cleaned_df = raw_df.selectExpr(
        *(f"{_cleaning_expr(column)} AS {column.name}" for column in table.fields)
    )
    if table is not GEOLOCATION:
        return cleaned_df
    return cleaned_df.groupBy("zip_code_prefix").agg(
        *(avg(name).alias(name) for name in ("geolocation_lat", "geolocation_lng")),
        *(
            F.max(name).alias(name)
            for name in ("geolocation_city", "geolocation_state")
        ),
    )


def get_valid_rows(raw_df: DataFrame, table: Table) -> DataFrame:
    """Return cleaned rows with no rule violations or key conflicts. Identical rows are deduplicated."""
    return _filter_valid(collapse_copies(clean(raw_df, table), table.key), table)


class ValidExtracts(Mapping[str, DataFrame]):
    """A virtual silver layer: the valid rows of each extract, read lazily on first access and not persisted."""

    def __init__(self, source: SourceFolder):
        self._source = source
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = get_valid_rows(
                self._source.read(EXTRACTS[name]), EXTRACTS[name]
            )
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in EXTRACTS

    def __iter__(self) -> Iterator[str]:
        return iter(EXTRACTS)

    def __len__(self) -> int:
        return len(EXTRACTS)


def stage_with_quarantine(
    warehouse: Warehouse, table: Table, raw_df: DataFrame
) -> dict[str, Version]:
    """Stage valid rows for silver, and distinct rejected rows for quarantine with ``copies`` and ``reason``.

    A single pass resolves every key with identical rows or at most two rows. Only the rare conflicting keys
    with three or more rows need a second lookup in the extract.
    """
    silver_name = f"silver.{table.name}"
    quarantine_name = f"quarantine.{table.name}"
    cleaned_df = clean(raw_df, table)
    valid, unresolved, rejected = warehouse.stage_split(
        silver_name,
        with_load_timestamp(_collapse_duplicates(cleaned_df, table)),
        _is_valid(table),
        expr("rival IS NOT NULL AND row_count > 2"),
    )
    rejected = warehouse.read(rejected)
    rejected_dfs = [
        rejected.selectExpr(
            *table.columns, "IF(rival IS NULL, row_count, 1) AS copies"
        ),
        rejected.filter("rival IS NOT NULL").selectExpr("rival.*", "1 AS copies"),
    ]
    if unresolved.folders:
        conflicting_df = look_up(
            cleaned_df, warehouse.read(unresolved.keeping(*table.key))
        )
        rejected_dfs.append(
            conflicting_df.groupBy(*table.columns).agg(count("*").alias("copies"))
        )
    quarantine_df = union_all(rejected_dfs).withColumn(
        "reason", coalesce(violated_rule_names(table), lit(KEY_CONFLICT))
    )
    return {
        silver_name: valid.keeping(*table.columns, LOAD_TIME_COLUMN),
        quarantine_name: warehouse.stage(quarantine_name, quarantine_df),
    }


def load_silver(warehouse: Warehouse, quarantine: bool = True) -> None:
    """Overwrite silver with the valid bronze rows and, if ``quarantine`` is set, the quarantine with the rest."""
    bronze = warehouse.layer("bronze")

    def stage_table(name: str) -> dict[str, Version]:
        if quarantine:
            return stage_with_quarantine(warehouse, EXTRACTS[name], bronze[name])
        table = EXTRACTS[name]
        valid_df = _filter_valid(
            _collapse_duplicates(clean(bronze[name], table), table), table
        )
        return {
            f"silver.{name}": warehouse.stage(
                f"silver.{name}", with_load_timestamp(valid_df)
            )
        }

    staged = run_in_parallel(warehouse.spark, stage_table, bronze)
    warehouse.commit(
        {
            name: version
            for versions in staged.values()
            for name, version in versions.items()
        }
    )


def reconcile_row_counts(warehouse: Warehouse) -> DataFrame:
    """Break down each extract's bronze row count into merged, invalid, key-conflict and valid rows."""
    bronze, subsets = warehouse.layer("bronze"), {}
    for name in bronze:
        quarantine_df = warehouse.table(f"quarantine.{name}")
        subsets[f"{name} source"] = bronze[name]
        subsets[f"{name} breaking"] = quarantine_df.filter(
            col("reason") != KEY_CONFLICT
        )
        subsets[f"{name} clashing"] = quarantine_df.filter(
            col("reason") == KEY_CONFLICT
        )
        subsets[f"{name} valid"] = warehouse.table(f"silver.{name}")
    counts = dict(count_rows(subsets).collect())

    rows = []
    for name in bronze:
        source_count, *output_counts = (
            counts[f"{name} {category}"]
            for category in ("source", "breaking", "clashing", "valid")
        )
        rows.append(
            (name, source_count, source_count - sum(output_counts), *output_counts)
        )
    return create_literal_df(
        warehouse.spark,
        rows,
        "table_name string, source_rows long, merged_rows long,"
        "breaking_rows long, clashing_rows long, valid_rows long",
    )


def load_silver_strictly(warehouse: Warehouse) -> DataFrame:
    """Overwrite only the silver tables whose source has no invalid rows or duplicate keys, and report on all tables."""
    bronze = warehouse.layer("bronze")

    def load_table(name: str) -> tuple:
        table = EXTRACTS[name]
        cleaned_df = clean(bronze[name], table)
        row_count, invalid_count, duplicate_count = audit(cleaned_df, table).first()
        source_count = bronze[name].count() if table is GEOLOCATION else row_count
        if not invalid_count and not duplicate_count:
            return (
                name,
                source_count,
                0,
                0,
                "loaded",
                warehouse.replace(
                    f"silver.{name}", with_load_timestamp(cleaned_df)
                ).count(),
            )
        if f"silver.{name}" not in warehouse:
            warehouse.commit(
                {f"silver.{name}": Version(with_load_timestamp(cleaned_df).schema)}
            )
        return name, source_count, invalid_count, duplicate_count, "aborted", 0

    return create_literal_df(
        warehouse.spark,
        run_in_parallel(warehouse.spark, load_table, bronze).values(),
        "table_name string, source_rows long, breaking_rows long,"
        "repeated_key_rows long, status string, loaded_rows long",
    )


def load_silver_or_abort(warehouse: Warehouse) -> None:
    """Overwrite all of silver, or raise AbortedLoad if any extract has invalid rows or duplicate keys."""
    cleaned_dfs = {
        name: clean(df, EXTRACTS[name])
        for name, df in warehouse.layer("bronze").items()
    }
    audit_dfs = (
        audit(df, EXTRACTS[name]).selectExpr(f"'{name}' AS table_name", "*")
        for name, df in cleaned_dfs.items()
    )
    violations_df = warehouse.replace(VIOLATIONS, union_all(audit_dfs))
    if failed_audits := violations_df.filter(
        "breaking_rows + repeated_key_rows > 0"
    ).collect():
        raise AbortedLoad(sorted(row.table_name for row in failed_audits))
    tables = {
        f"silver.{name}": with_load_timestamp(df) for name, df in cleaned_dfs.items()
    }
    quarantine_names = (f"quarantine.{name}" for name in cleaned_dfs)
    empty_versions = {
        name: Version(warehouse.version(name).schema)
        for name in quarantine_names
        if name in warehouse
    }
    warehouse.commit(
        run_in_parallel(
            warehouse.spark, lambda name: warehouse.stage(name, tables[name]), tables
        )
        | empty_versions
    )


def with_load_timestamp(df: DataFrame) -> DataFrame:
    return df.withColumn(LOAD_TIME_COLUMN, current_timestamp())


def _collapse_duplicates(cleaned_df: DataFrame, table: Table) -> DataFrame:
    """Deduplicate by key. Geolocation is already grouped by key in ``clean``, so it has no shuffle to avoid."""
    return (collapse_copies if table is GEOLOCATION else collapse_stored_copies)(
        cleaned_df, table.key
    )


def _filter_valid(deduplicated_df: DataFrame, table: Table) -> DataFrame:
    return deduplicated_df.filter(_is_valid(table)).drop("row_count", "rival")


def _is_valid(table: Table) -> Column:
    return col("rival").isNull() & ~violates_any_rule(table)


def _cleaning_expr(column: Field) -> str:
    name = column.name
    if column.type != TEXT or name.endswith("_id") or name in GEOLOCATION.key:
        return name
    if name.endswith("_gender"):
        return f"decode(trim({name}), 'M', 'Male', 'm', 'Male', 'F', 'Female', 'f', 'Female', 'n/a')"
    return f"trim({name})"
