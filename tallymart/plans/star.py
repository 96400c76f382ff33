"""Denormalized reporting views: orders, order lines, payments and reviews joined to their dimensions.

A report lists the gold tables whose columns it needs, and runs unchanged on a stored or virtual star schema.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallymart.functions.amounts import line_profit, line_total, money_sum
from tallymart.functions.labels import is_delivered
from tallymart.operators.joins import join_parent
from tallymart.operators.keys import assign_surrogate_keys
from tallymart.plans import conform
from tallymart.plans.calendar import Calendar
from tallymart.plans.silver import ValidExtracts
from tallymart.schema.gold import DIM_CUSTOMER, DIM_ORDER, DIM_PRODUCT, DIM_SELLER
from tallymart.sources.parquet import SourceFolder

# Facts with multiple rows per order, and dimensions that apply at order line grain rather than order grain.
_DETAIL_FACTS = ("fact_sales", "fact_payments", "fact_reviews")
_LINE_DIMENSIONS = {table.name: table for table in (DIM_PRODUCT, DIM_SELLER)}


class Star(ABC):
    """Provides fact rows enriched with the columns of the requested tables.

    ``dim_geolocation`` is the customer's location. Requesting the sales, payment or review fact adds its
    order-level totals, which are null if the order has no such rows. Each fact is aggregated before the
    join, which prevents fan-out and reduces a skewed order to one row before the join's shuffle.
    """

    # The join key from order lines, payments and reviews to their order.
    order_column: str

    def orders(self, *tables: str) -> DataFrame:
        return self._described_orders({"fact_orders", *tables})

    def sales(self, *tables: str) -> DataFrame:
        return self._with_order("fact_sales", tables)

    def payments(self, *tables: str) -> DataFrame:
        return self._with_order("fact_payments", tables)

    def reviews(self, *tables: str) -> DataFrame:
        return self._with_order("fact_reviews", tables)

    def delivered_sales(self, *tables: str) -> DataFrame:
        """Return the delivered order lines, which count as revenue."""
        return self.sales(*tables).filter(is_delivered())

    def delivered_baskets(self, *tables: str) -> DataFrame:
        """Return delivered orders that have at least one line, with their order-level sales totals."""
        return self.orders("fact_sales", *tables).filter(
            is_delivered() & col("line_count").isNotNull()
        )

    @abstractmethod
    def places(self) -> DataFrame:
        """Return one geolocation row per zip code prefix."""

    @abstractmethod
    def product_keys(self) -> DataFrame:
        """Return an integer ``product_key`` for each ``product_id`` in the catalog."""

    @abstractmethod
    def details(self, fact: str, *tables: str) -> DataFrame:
        """Return fact rows before the join to orders, for reports that do their own per-order aggregation.

        Join the result to ``orders`` to exclude orphan rows that the gold load would drop.
        """

    @abstractmethod
    def _orders(self, tables: Collection[str]) -> DataFrame:
        """Return the parent orders that order lines, payments and reviews may reference."""

    def _with_order(self, fact: str, tables: Collection[str]) -> DataFrame:
        return join_parent(
            self.details(fact, *tables),
            self._described_orders(tables),
            self.order_column,
        )

    def _described_orders(self, tables: Collection[str]) -> DataFrame:
        if "dim_geolocation" in tables:
            geolocation_df = self.places().withColumnRenamed(
                "zip_code_prefix", "customer_zip_code_prefix"
            )
            orders_df = join_parent(
                self._orders({"dim_customer", *tables}),
                geolocation_df,
                "customer_zip_code_prefix",
                "left",
            )
        else:
            orders_df = self._orders(tables)
        for fact in _DETAIL_FACTS:
            if fact in tables:
                totals_df = (
                    self.details(fact, *tables)
                    .groupBy(self.order_column)
                    .agg(*_order_totals(fact, tables))
                )
                orders_df = orders_df.join(totals_df, self.order_column, "left")
        return orders_df


class StoredStar(Star):
    """Star schema backed by stored gold tables. Joins only the requested tables, on surrogate keys."""

    order_column = "order_key"

    def __init__(self, gold: Mapping[str, DataFrame]):
        self.gold = gold

    def places(self) -> DataFrame:
        return self.gold["dim_geolocation"]

    def product_keys(self) -> DataFrame:
        return self.gold["dim_product"].select("product_key", "product_id")

    def details(self, fact: str, *tables: str) -> DataFrame:
        fact_df = self.gold[fact]
        for name, dimension in _LINE_DIMENSIONS.items():
            if fact == "fact_sales" and name in tables:
                fact_df = join_parent(fact_df, self.gold[name], dimension.surrogate)
        return fact_df

    def _orders(self, tables: Collection[str]) -> DataFrame:
        if "fact_orders" not in tables and "dim_customer" not in tables:
            return self.gold["dim_order"]
        orders_df = self.gold["fact_orders"]
        for dimension in (DIM_CUSTOMER, DIM_ORDER):
            if dimension.name in tables:
                orders_df = join_parent(
                    orders_df, self.gold[dimension.name], dimension.surrogate
                )
        return orders_df

    def _with_order(self, fact: str, tables: Collection[str]) -> DataFrame:
        if set(tables) <= _LINE_DIMENSIONS.keys():
            return self.details(fact, *tables)
        return super()._with_order(fact, tables)


class VirtualStar(Star):
    """Star schema over silver: the rows a gold load would accept, joined on natural keys, without writing anything."""

    order_column = "order_id"

    def __init__(
        self, silver: Mapping[str, DataFrame], calendar: Calendar | None = None
    ):
        self.silver = silver
        self.calendar = calendar or Calendar(silver)

    @classmethod
    def of_extracts(cls, spark: SparkSession, source_dir: str) -> "VirtualStar":
        """Build directly from a source folder, so a report runs as a single query plan over the extracts."""
        return cls(ValidExtracts(SourceFolder(spark, source_dir)))

    def places(self) -> DataFrame:
        return self.silver["geolocation"]

    def product_keys(self) -> DataFrame:
        return assign_surrogate_keys(
            self.silver["products"].select("product_id"), ["product_id"], "product_key"
        )

    def details(self, fact: str, *tables: str) -> DataFrame:
        if fact == "fact_payments":
            return self.silver["order_payments"]
        if fact == "fact_reviews":
            return conform.conform_reviews(self.silver["order_reviews"], self.calendar)
        products_df = self.silver["products"].filter(conform.is_complete(DIM_PRODUCT))
        sellers_df = self.silver["sellers"].filter(conform.is_complete(DIM_SELLER))
        return conform.conform_order_lines(
            self.silver["order_items"], products_df, sellers_df, self.calendar
        )

    def _orders(self, tables: Collection[str]) -> DataFrame:
        orders_df = conform.conform_orders(self.silver["orders"], self.calendar)
        return join_parent(orders_df, self.silver["customers"], "customer_id")


def _order_totals(fact: str, tables: Collection[str]) -> list[Column]:
    if fact == "fact_payments":
        return [
            count("*").alias("payment_count"),
            money_sum("payment_value").alias("paid_total"),
        ]
    if fact == "fact_reviews":
        return [
            count("*").alias("review_count"),
            F.sum("review_score").alias("score_total"),
        ]
    agg_exprs = [
        count("*").alias("line_count"),
        money_sum("price").alias("net_total"),
        money_sum(line_total()).alias("order_total"),
    ]
    if "dim_product" in tables:
        agg_exprs.append(money_sum(line_profit()).alias("gross_profit"))
    return agg_exprs
