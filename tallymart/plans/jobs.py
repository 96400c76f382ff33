"""Load jobs that read a source folder. Each writes to its own temporary warehouse in the scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.plans import conform, deliveries, feeds, gold, history, silver
from tallymart.plans.temporary import (
    create_bronze_warehouse,
    gold_warehouse,
    get_gold_dependencies,
    create_silver_warehouse,
)
from tallymart.schema import extracts
from tallymart.schema import gold as model
from tallymart.schema.gold import CARRIER
from tallymart.schema.table import Table
from tallymart.sources.parquet import SourceFolder
from tallymart.sources.warehouse import Warehouse


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load silver, aborting any table with invalid rows or duplicate keys. Return one status row per table."""
    return silver.load_silver_strictly(create_bronze_warehouse(spark, source_dir))


def load_silver_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load valid rows into silver, quarantine the rest, and reconcile row counts against the source."""
    return silver.reconcile_row_counts(
        create_silver_warehouse(spark, source_dir, quarantine=True)
    )


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load one complete row per customer, with text trimmed and gender codes expanded."""
    return _load_silver_table(spark, source_dir, extracts.CUSTOMERS)


def silver_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load one row per zip code prefix, with its mean coordinates and one city and state."""
    return _load_silver_table(spark, source_dir, extracts.GEOLOCATION)


def silver_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the order lines that are complete and in range, one per order and line number."""
    return _load_silver_table(spark, source_dir, extracts.ORDER_ITEMS)


def silver_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the payments that have all required fields, one per order and payment number."""
    return _load_silver_table(spark, source_dir, extracts.ORDER_PAYMENTS)


def silver_order_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the reviews whose trimmed comments are within the length limits, one per review id."""
    return _load_silver_table(spark, source_dir, extracts.ORDER_REVIEWS)


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the orders whose timestamps are in chronological order, one per order id."""
    return _load_silver_table(spark, source_dir, extracts.ORDERS)


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the products whose sizes and amounts are positive, one per product id."""
    return _load_silver_table(spark, source_dir, extracts.PRODUCTS)


def silver_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load one valid row per seller id, with text trimmed and gender codes expanded."""
    return _load_silver_table(spark, source_dir, extracts.SELLERS)


def load_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the six dimensions and four facts, and count the dropped silver rows."""
    return gold.count_dropped_rows(gold_warehouse(spark, source_dir))


def gold_load_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every valid row dropped by the gold load, with the reason, to avoid silent data loss."""
    return conform.find_dropped_rows(
        silver.ValidExtracts(SourceFolder(spark, source_dir))
    )


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customer dimension, classifying each person by their delivered orders."""
    return _dimension(
        gold_warehouse(spark, source_dir, "dim_customer"), model.DIM_CUSTOMER
    )


def dim_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the geolocation dimension: one row and surrogate key per zip code prefix."""
    return _dimension(
        gold_warehouse(spark, source_dir, "dim_geolocation"), model.DIM_GEOLOCATION
    )


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the product dimension, and quarantine products rejected for a missing attribute."""
    warehouse = gold_warehouse(spark, source_dir, "dim_product")
    gold.quarantine_dropped_rows(warehouse)
    return _dimension(warehouse, model.DIM_PRODUCT)


def dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the seller dimension, and quarantine sellers rejected for a missing attribute."""
    warehouse = gold_warehouse(spark, source_dir, "dim_seller")
    gold.quarantine_dropped_rows(warehouse)
    return _dimension(warehouse, model.DIM_SELLER)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the date dimension, from the first purchase to a year after the latest timestamp in the data."""
    return gold_warehouse(spark, source_dir, "dim_date").table("gold.dim_date")


def dim_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the order dimension: status, five date keys, delivery band and late flag."""
    return _dimension(gold_warehouse(spark, source_dir, "dim_order"), model.DIM_ORDER)


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the order fact: lead times from purchase to approval, carrier handoff and delivery."""
    fact_df = _build_fact_with_natural_keys(
        spark, source_dir, "fact_orders", model.DIM_CUSTOMER
    ).drop("order_status", CARRIER.time)
    return _move_columns_first(
        fact_df, "order_id", "order_key", "customer_key", "customer_id"
    )


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the sales fact: one row per order line, with both surrogate and natural keys."""
    # Join customers first: that join shuffles the order lines, which are narrower before the other ids are added.
    dimensions = (model.DIM_CUSTOMER, model.DIM_PRODUCT, model.DIM_SELLER)
    fact_df = _build_fact_with_natural_keys(
        spark, source_dir, "fact_sales", *dimensions
    ).drop("order_status", "shipping_limit_date")
    surrogate_keys = ("order_key", "customer_key", "product_key", "seller_key")
    return _move_columns_first(
        fact_df,
        "order_id",
        "order_item_id",
        *surrogate_keys,
        "customer_id",
        "product_id",
        "seller_id",
    )


def fact_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the payment fact, linked to order, customer and purchase date."""
    fact_df = _build_fact_with_natural_keys(
        spark, source_dir, "fact_payments", model.DIM_CUSTOMER
    )
    return _move_columns_first(
        fact_df,
        "order_id",
        "payment_sequential",
        "order_key",
        "customer_key",
        "customer_id",
    )


def fact_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the review fact, linked to order, customer and creation date, without the free-text columns."""
    fact_df = _build_fact_with_natural_keys(
        spark, source_dir, "fact_reviews", model.DIM_ORDER, model.DIM_CUSTOMER
    )
    return _move_columns_first(
        fact_df, "review_id", "order_key", "customer_key", "order_id", "customer_id"
    )


def fact_sales_load_qa(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dry-run the sales fact load, write it, and audit the written table's row count, grain and keys."""
    warehouse = create_silver_warehouse(
        spark, source_dir, *gold.TABLE_INPUTS["fact_sales"]
    )
    gold.load_gold(warehouse, get_gold_dependencies("fact_sales"))
    return gold.load_sales_with_audit(warehouse)


def load_delivery_incrementally(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the folder's extracts, add its CSV records incrementally, and report on surrogate key stability."""
    warehouse = gold_warehouse(spark, source_dir, quarantine=True)
    gold_before = warehouse.layer("gold")
    deliveries.add_records(
        warehouse, SourceFolder(spark, source_dir).read(extracts.CSV_RECORDS)
    )
    return deliveries.compare_gold(gold_before, warehouse.layer("gold"))


def merge_order_updates(
    spark: SparkSession, source_dir: str, batches: int = 3
) -> DataFrame:
    """Merge the order feed into silver in batches, and return the table with each order's latest update."""
    warehouse = create_silver_warehouse(spark, source_dir, "orders")
    for batch_df in feeds.split_feed(
        SourceFolder(spark, source_dir).read(extracts.ORDER_UPDATES), batches
    ):
        feeds.merge_updates(warehouse, extracts.ORDERS, batch_df)
    return warehouse.table("silver.orders").select(
        *extracts.ORDERS.columns, feeds.LAST_UPDATE
    )


def upsert_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the customer feed into the customer dimension, preserving surrogate keys that facts may reference."""
    warehouse = create_silver_warehouse(spark, source_dir, "customers")
    gold.load_gold(warehouse, ["dim_customer"])
    before_df = warehouse.table("gold.dim_customer")
    feeds.merge_updates(
        warehouse,
        extracts.CUSTOMERS,
        SourceFolder(spark, source_dir).read(extracts.CUSTOMER_UPDATES),
    )
    return feeds.describe_customer_changes(
        before_df, warehouse.table("gold.dim_customer")
    )


def dim_customer_history(
    spark: SparkSession, source_dir: str, batches: int = 3
) -> DataFrame:
    """Build the SCD type 2 customer history, applying the customer feed in batches."""
    source = SourceFolder(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    history.initialize_history(warehouse, silver.ValidExtracts(source)["customers"])
    for batch_df in feeds.split_feed(source.read(extracts.CUSTOMER_UPDATES), batches):
        history.apply_changes(warehouse, batch_df)
    return warehouse.table(history.HISTORY)


def _load_silver_table(spark: SparkSession, source_dir: str, table: Table) -> DataFrame:
    warehouse = create_silver_warehouse(spark, source_dir, table.name, quarantine=True)
    return warehouse.table(f"silver.{table.name}").select(table.columns)


def _dimension(warehouse: Warehouse, table: Table) -> DataFrame:
    return _move_columns_first(warehouse.table(f"gold.{table.name}"), *table.key)


def _build_fact_with_natural_keys(
    spark: SparkSession, source_dir: str, name: str, *dimensions: Table
) -> DataFrame:
    """Build a fact table and join in the natural key of each given dimension."""
    warehouse = gold_warehouse(spark, source_dir, name)
    fact_df = warehouse.table(f"gold.{name}")
    for table in dimensions:
        fact_df = fact_df.join(
            warehouse.table(f"gold.{table.name}").select(table.surrogate, *table.key),
            table.surrogate,
        )
    return fact_df


def _move_columns_first(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.select(
        *columns, *(name for name in rows.columns if name not in columns)
    )
