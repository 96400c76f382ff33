"""Jobs that profile a source folder's extracts or validate a warehouse freshly loaded from them."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.plans.calendar import Calendar
from tallymart.plans.feeds import merge_updates
from tallymart.plans.silver import ValidExtracts
from tallymart.plans.temporary import gold_warehouse
from tallymart.quality import baselines, checks, filter_paths, gate, profiling
from tallymart.quality.baselines import BASELINES, get_model_tables
from tallymart.schema.extracts import EXTRACTS, GEOLOCATION, ORDER_UPDATES, ORDERS
from tallymart.schema.gold import FACTS
from tallymart.session import run_in_parallel
from tallymart.sources.parquet import SourceFolder


def profile_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the nulls in every column of the raw extract files."""
    source = SourceFolder(spark, source_dir)
    raw_extracts = run_in_parallel(
        spark, lambda name: spark.read.parquet(source.path(EXTRACTS[name])), EXTRACTS
    )
    return profiling.count_nulls(raw_extracts)


def profile_order_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count raw orders with out-of-sequence timestamps, and canceled orders that, as expected, never shipped."""
    return profiling.count_order_time_anomalies(
        SourceFolder(spark, source_dir).read(ORDERS)
    )


def profile_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each year's date range, day count and days in another ISO year, to spot outliers that extend the calendar."""
    return profiling.summarize_calendar_years(
        Calendar(ValidExtracts(SourceFolder(spark, source_dir))).days()
    )


def constraint_required_and_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the cleaned rows that violate a required-value or maximum-length constraint, per column."""
    return profiling.count_required_and_length_violations(
        SourceFolder(spark, source_dir).extracts()
    )


def constraint_value_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows that violate each range and timestamp-order constraint."""
    tables_with_checks = (name for name, table in EXTRACTS.items() if table.checks)
    return profiling.count_check_violations(
        SourceFolder(spark, source_dir).extracts(*tables_with_checks)
    )


def constraint_repeated_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate keys in the extracts, distinguishing exact duplicates from conflicting rows."""
    keyed_tables = (name for name in EXTRACTS if name != GEOLOCATION.name)
    return profiling.profile_duplicate_keys(
        SourceFolder(spark, source_dir).extracts(*keyed_tables)
    )


def check_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the row counts of all 26 tables with those expected from a lossless load."""
    warehouse = gold_warehouse(spark, source_dir)
    tables = get_model_tables(warehouse)
    return checks.row_counts(
        tables, warehouse.replace(BASELINES, baselines.row_control_totals(tables))
    )


def check_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that each gold table has one row per business key."""
    return checks.grain(get_model_tables(gold_warehouse(spark, source_dir)))


def check_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check referential integrity in gold by counting orphan rows per relationship."""
    return checks.orphans(get_model_tables(gold_warehouse(spark, source_dir)))


def check_set_equality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect missing or extra keys in gold relative to silver, which matching row counts could hide."""
    return checks.set_equality(
        get_model_tables(gold_warehouse(spark, source_dir, *FACTS))
    )


def check_money_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile price, freight and payment totals across the source extracts, silver and gold, to the cent."""
    warehouse = gold_warehouse(spark, source_dir, *checks.MONEY_MEASURES)
    tables = get_model_tables(warehouse)
    return checks.money_totals(
        tables, warehouse.replace(BASELINES, baselines.money_control_totals(tables))
    )


def check_business_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check gold against the six business rules that the measures depend on."""
    return checks.business_rules(
        get_model_tables(gold_warehouse(spark, source_dir, *FACTS))
    )


def check_calendar_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that the date dimension spans every date key in gold."""
    return checks.calendar_coverage(
        get_model_tables(gold_warehouse(spark, source_dir, *FACTS))
    )


def check_ungated_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the relationships, silver/gold key sets and surrogate keys not covered by the 80 gated checks."""
    return gate.validate_ungated_links(gold_warehouse(spark, source_dir))


def check_filter_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find ambiguous filter paths from dimensions to facts, and count the rows where the paths conflict."""
    return filter_paths.check_paths(gold_warehouse(spark, source_dir).layer("gold"))


def validate_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all 80 checks, release gold only if they pass, and summarize the results per family."""
    warehouse = gold_warehouse(spark, source_dir)
    baselines.record_control_totals(warehouse)
    gate.release_if_valid(warehouse)
    return gate.summarize(warehouse.table(gate.RESULTS))


def validate_against_baselines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approve the current metrics as baselines, then compare against them before and after merging order updates."""
    warehouse = gold_warehouse(spark, source_dir)
    baselines.approve_baselines(warehouse)
    before_df = baselines.compare_with_baselines(warehouse)
    merge_updates(
        warehouse, ORDERS, SourceFolder(spark, source_dir).read(ORDER_UPDATES)
    )
    after_df = baselines.compare_with_baselines(warehouse)
    return before_df.selectExpr("'approved' AS state", "*").union(
        after_df.selectExpr("'changed' AS state", "*")
    )
