"""Temporary warehouses for single jobs, loaded from a source folder up to the layer each job needs."""

from pyspark.sql import SparkSession

from tallymart.plans.bronze import register_extracts, stage_extracts
from tallymart.plans.gold import TABLE_INPUTS, load_gold
from tallymart.plans.silver import load_silver
from tallymart.schema.gold import FACTS, GOLD, RELATIONSHIPS
from tallymart.session import scale_shuffle_partitions
from tallymart.sources.parquet import SourceFolder
from tallymart.sources.warehouse import Warehouse


def create_bronze_warehouse(
    spark: SparkSession, source_dir: str, *extract_names: str
) -> Warehouse:
    """Create a temporary warehouse with the given extracts (default: all) registered as bronze tables."""
    warehouse = Warehouse.temporary(spark)
    register_extracts(warehouse, SourceFolder(spark, source_dir), *extract_names)
    return warehouse


def create_silver_warehouse(
    spark: SparkSession, source_dir: str, *extract_names: str, quarantine: bool = False
) -> Warehouse:
    """Create a temporary warehouse with the given extracts (default: all) loaded into silver."""
    warehouse = create_bronze_warehouse(spark, source_dir, *extract_names)
    load_silver(warehouse, quarantine)
    return warehouse


def gold_warehouse(
    spark: SparkSession, source_dir: str, *table_names: str, quarantine: bool = False
) -> Warehouse:
    """Create a temporary warehouse with the given gold tables (default: all) and their upstream tables."""
    table_names = table_names or tuple(GOLD)
    extract_names = set().union(*(TABLE_INPUTS[name] for name in table_names))
    warehouse = create_silver_warehouse(
        spark, source_dir, *extract_names, quarantine=quarantine
    )
    load_gold(warehouse, {*table_names, *get_gold_dependencies(*table_names)})
    return warehouse


def create_outlet_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """Create a temporary warehouse with all tables loaded from the outlet shop's extracts."""
    warehouse = Warehouse.temporary(spark)
    warehouse.commit(
        stage_extracts(warehouse, SourceFolder(spark, source_dir).outlet_extracts())
    )
    with scale_shuffle_partitions(warehouse.table("bronze.order_items")):
        load_silver(warehouse, quarantine=False)
        load_gold(warehouse)
    return warehouse


def get_gold_dependencies(*table_names: str) -> set[str]:
    """Return the additional gold tables that the given tables need for key lookups."""
    facts = FACTS.keys() & table_names
    if not facts:
        return set()
    facts.add("fact_orders")
    return (facts | {rel.parent for rel in RELATIONSHIPS if rel.child in facts}) - set(
        table_names
    )
