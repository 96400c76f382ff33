"""Gold layer: build the dimensional model from silver and commit it atomically."""

from collections.abc import Collection, Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, expr, lit

from tallymart.functions.dates import date_key
from tallymart.operators.constraints import ConstraintError, enforce
from tallymart.operators.joins import join_parent, look_up
from tallymart.operators.keys import extend_surrogate_keys, assign_surrogate_keys
from tallymart.operators.summaries import count_rows
from tallymart.plans import conform
from tallymart.plans.calendar import CALENDAR_TIME_COLUMNS, Calendar, CachedCalendar
from tallymart.schema.extracts import EXTRACTS
from tallymart.schema.gold import DIMENSIONS, FACTS, GOLD, PURCHASE, SOURCE_TABLES
from tallymart.schema.table import Table
from tallymart.session import run_in_parallel, materialize
from tallymart.sources.literals import create_literal_df, with_empty_tables
from tallymart.sources.warehouse import Version, Warehouse

DROPPED_ROWS = "quarantine.gold_losses"

# The silver tables on which each gold table depends.
TABLE_INPUTS = {
    "dim_customer": {"customers", "orders"},
    "dim_order": {"orders"},
    "dim_product": {"products"},
    "dim_seller": {"sellers"},
    "dim_geolocation": {"geolocation"},
    "dim_date": set(CALENDAR_TIME_COLUMNS),
    "fact_orders": {"orders", "customers"},
    "fact_sales": {"order_items", "orders", "customers", "products", "sellers"},
    "fact_payments": {"order_payments", "orders", "customers"},
    "fact_reviews": {"order_reviews", "customers", *CALENDAR_TIME_COLUMNS},
}

# Each stage builds on earlier stages. Its tables are written in parallel while the previous stage is validated.
LOAD_STAGES = (
    tuple(DIMENSIONS),
    ("fact_orders",),
    ("fact_sales", "fact_payments", "fact_reviews"),
)

# At this many orders or customers, a broadcast hash table of their ids and keys is about 10 MB.
MAX_BROADCAST_ORDERS = 100_000


class GoldLoad:
    """Stages gold tables from silver tables. The caller commits ``versions`` and ``marks``.

    A table listed in ``scopes`` is loaded incrementally: only the staged keys are rebuilt, in the affected months.
    Missing silver tables are treated as empty.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        silver: Mapping[str, DataFrame],
        calendar: Calendar | None = None,
        scopes: Mapping[str, Version] | None = None,
    ):
        self.warehouse = warehouse
        self.silver = with_empty_tables(warehouse.spark, silver, EXTRACTS)
        self.scopes = scopes or {}
        self.calendar = calendar or CachedCalendar(self.silver)
        self.versions: dict[str, Version] = {}
        self.marks: dict[str, int] = {}
        self._new_rows: dict[str, Version] = {}

    def stage(self, names: Collection[str] = GOLD) -> "GoldLoad":
        """Write the named tables to new folders, and raise ConstraintError on a constraint violation."""
        to_validate = []
        for load_stage in (*LOAD_STAGES, ()):
            to_write = [name for name in load_stage if name in names]
            steps = [
                *(partial(self._write, name) for name in to_write),
                *(partial(self._enforce, name) for name in to_validate),
            ]
            run_in_parallel(self.warehouse.spark, lambda step: step(), steps)
            to_validate = to_write
        return self

    def rows(self, name: str) -> DataFrame:
        """Return the rows this load would write to a table. Requires the tables from earlier stages."""
        table = GOLD[name]
        return (self._fact(name) if name in FACTS else self._dimension(table)).to(
            table.schema
        )

    def _write(self, name: str) -> None:
        warehouse, target = self.warehouse, f"gold.{name}"
        stage_fn = (
            warehouse.stage_by_month
            if name in FACTS and name not in self.scopes
            else warehouse.stage
        )
        staged = self._new_rows[name] = stage_fn(target, self.rows(name))
        self.versions[target] = (
            warehouse.replacing(target, self.scopes[name], staged)
            if name in self.scopes
            else staged
        )

    def _dimension(self, table: Table) -> DataFrame:
        if table.name == "dim_date":
            return self.calendar.days()
        source_df = self._source(table.name)
        if table.name == "dim_customer":
            if table.name in self.scopes:
                return conform.with_customer_type_for_persons(
                    self._keyed(source_df, table), source_df, self.silver
                )
            keyed_df = self._order_sized(self._keyed(source_df, table))
            customers_df = self._order_sized(source_df)
            return conform.with_customer_type(
                keyed_df, customers_df, self.silver["orders"]
            )
        if table.name == "dim_order":
            return self._keyed(conform.conform_orders(source_df, self.calendar), table)
        return self._keyed(source_df.filter(conform.is_complete(table)), table)

    def _fact(self, name: str) -> DataFrame:
        source_df = self._source(name)

        def join_gold_parent(
            rows: DataFrame, parent_name: str, join_key: str
        ) -> DataFrame:
            parent_df = self._narrowed(
                name, self._gold(parent_name), source_df.select(join_key)
            )
            return join_parent(
                rows,
                parent_df if name in self.scopes else self._order_sized(parent_df),
                join_key,
            )

        if name == "fact_orders":
            fact_df = join_gold_parent(
                conform.conform_orders(source_df, self.calendar),
                "dim_customer",
                "customer_id",
            )
            return join_gold_parent(fact_df, "dim_order", "order_id")
        if name == "fact_sales":
            fact_df = conform.conform_order_lines(
                source_df,
                self._gold("dim_product"),
                self._gold("dim_seller"),
                self.calendar,
            )
        elif name == "fact_reviews":
            fact_df = conform.conform_reviews(source_df, self.calendar)
        else:
            fact_df = source_df
        # fact_orders already has the order, customer and purchase date keys, which saves two large joins here.
        fact_df = join_gold_parent(fact_df, "fact_orders", "order_id")
        if name == "fact_sales":
            # Recompute the date key after the join to avoid shuffling it along with the timestamp.
            return fact_df.withColumn(
                "shipping_limit_date_key", date_key("shipping_limit_date")
            )
        return fact_df

    def _keyed(self, rows: DataFrame, table: Table) -> DataFrame:
        """Assign surrogate keys, preserving existing ones. A high-water mark prevents key reuse."""
        name = f"gold.{table.name}"
        mark_name = f"greatest_{table.surrogate}"
        if name not in self.warehouse:
            return assign_surrogate_keys(rows, table.key, table.surrogate)
        existing_df = self.warehouse.table(name)
        (max_key,) = existing_df.agg(F.max(table.surrogate)).first()
        self.marks[mark_name] = max(
            max_key or 0, self.warehouse.marks.get(mark_name, 0)
        )
        existing_df = self._narrowed(table.name, existing_df, rows.select(*table.key))
        return extend_surrogate_keys(
            rows, table.key, table.surrogate, existing_df, after=self.marks[mark_name]
        )

    def _source(self, name: str) -> DataFrame:
        """Return a table's silver source rows. A scoped subset is small and reused, so it is materialized."""
        source_df = self.silver[SOURCE_TABLES[name]]
        if name not in self.scopes:
            return source_df
        return materialize(
            look_up(source_df, self.warehouse.read(self.scopes[name])), name
        )

    def _narrowed(self, name: str, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Filter a large table to the given keys if ``name`` is being loaded incrementally."""
        return look_up(df, keys_df) if name in self.scopes else df

    def _order_sized(self, rows: DataFrame) -> DataFrame:
        """Hint a sort-merge join for an input with about one row per order, unless it is small enough to broadcast.

        Spark estimates size from the compressed files, and would broadcast a hash table ten times that size.
        """
        return rows.hint("merge") if self._order_count > MAX_BROADCAST_ORDERS else rows

    @cached_property
    def _order_count(self) -> int:
        return self.silver["orders"].count()

    def _gold(self, name: str) -> DataFrame:
        return self.warehouse.read(
            self.versions.get(f"gold.{name}") or self.warehouse.version(f"gold.{name}")
        )

    def _enforce(self, name: str) -> None:
        staged_df = self.warehouse.read(self._new_rows[name])
        parent_keys = []
        if name == "fact_orders":
            parent_keys.append(
                self._gold("dim_date").select(col("date_key").alias(PURCHASE.key))
            )
        row_count = enforce(staged_df, GOLD[name], parent_keys)
        if name == "dim_date" and row_count:
            (expected_days,) = staged_df.agg(
                datediff(F.max("full_date"), F.min("full_date")) + 1
            ).first()
            if expected_days != row_count:
                raise ConstraintError(name, {"no_gaps": expected_days - row_count})


def load_gold(warehouse: Warehouse, names: Collection[str] = GOLD) -> None:
    """Atomically rebuild the named gold tables from silver. Nothing is committed if a constraint is violated."""
    load = GoldLoad(warehouse, warehouse.layer("silver")).stage(names)
    warehouse.commit(load.versions, load.marks)


def quarantine_dropped_rows(warehouse: Warehouse) -> DataFrame:
    """Quarantine every silver row dropped by the gold load, with the reason."""
    silver = with_empty_tables(warehouse.spark, warehouse.layer("silver"), EXTRACTS)
    return warehouse.replace(DROPPED_ROWS, conform.find_dropped_rows(silver))


def count_dropped_rows(warehouse: Warehouse) -> DataFrame:
    """Return the silver source row count, gold row count and their difference for each gold table."""
    names = [name for name in warehouse.names if name.startswith(("silver.", "gold."))]
    counts = dict(count_rows({name: warehouse.table(name) for name in names}).collect())
    rows = [
        (name, counts.get(f"silver.{SOURCE_TABLES.get(name)}"), counts[f"gold.{name}"])
        for name in GOLD
    ]
    report_df = create_literal_df(
        warehouse.spark, rows, "table_name string, silver_rows long, gold_rows long"
    )
    return report_df.withColumn("lost_rows", expr("silver_rows - gold_rows"))


def load_sales_with_audit(warehouse: Warehouse) -> DataFrame:
    """Count the sales fact rows in a dry run, load the table, and return its audit metrics."""
    load = GoldLoad(warehouse, warehouse.layer("silver"))
    pre_load_dfs = {
        "silver_rows": load.silver["order_items"],
        "dry_run_rows": load.rows("fact_sales"),
    }
    counts = run_in_parallel(
        warehouse.spark, lambda name: pre_load_dfs[name].count(), pre_load_dfs
    )
    warehouse.commit(load.stage(["fact_sales"]).versions)

    foreign_keys = (
        "customer_key",
        "product_key",
        "seller_key",
        "shipping_limit_date_key",
        PURCHASE.key,
    )
    has_null_key = " OR ".join(f"{name} IS NULL" for name in foreign_keys)
    line_counts_df = (
        warehouse.table("gold.fact_sales")
        .groupBy("order_id", "order_item_id")
        .agg(F.count("*").alias("n"), expr(f"count_if({has_null_key}) AS lacking"))
    )
    return line_counts_df.select(
        *(lit(count).cast("long").alias(name) for name, count in counts.items()),
        expr("coalesce(sum(n), 0) AS row_count"),
        F.count("*").alias("distinct_order_items"),
        count_distinct("order_id").alias("distinct_orders"),
        expr("coalesce(sum(lacking), 0) AS missing_keys"),
    )
