"""The dimensional model: six dimensions, four facts and the relationships between them."""

from dataclasses import dataclass, replace
from typing import NamedTuple

from tallymart.schema.extracts import CUSTOMERS, GEOLOCATION, PRODUCTS, SELLERS
from tallymart.schema.table import (
    AMOUNT,
    BIGINT,
    DATE,
    INT,
    TEXT,
    TIMESTAMP,
    Field,
    Table,
    optional,
    required,
)


class DateRole(NamedTuple):
    """A role of the date dimension: an order's timestamp column in silver and its date key in gold."""

    time: str
    key: str


DATE_ROLES = {
    "purchase": DateRole("order_purchase_timestamp", "order_purchase_date_key"),
    "approval": DateRole("order_approved_at", "order_approved_date_key"),
    "carrier": DateRole(
        "order_delivered_carrier_date", "order_delivered_carrier_date_key"
    ),
    "delivery": DateRole(
        "order_delivered_customer_date", "order_delivered_customer_date_key"
    ),
    "estimate": DateRole(
        "order_estimated_delivery_date", "order_estimated_delivery_date_key"
    ),
}
PURCHASE, APPROVAL, CARRIER, DELIVERY, ESTIMATE = DATE_ROLES.values()


def _dimension(
    name: str,
    surrogate_key: str,
    source: Table,
    dropped: tuple[str, ...] = (),
    added: tuple[Field, ...] = (),
) -> Table:
    """Define a dimension from an extract's columns. Unlike in silver, all inherited columns are required."""
    source_fields = (
        replace(column, required=True)
        for column in source.fields
        if column.name not in dropped
    )
    return Table(
        name,
        (required(surrogate_key, BIGINT), *source_fields, *added),
        source.key,
        surrogate=surrogate_key,
    )


DIM_CUSTOMER = _dimension(
    "dim_customer",
    "customer_key",
    CUSTOMERS,
    dropped=("customer_city", "customer_state"),
    added=(required("customer_type", TEXT, 20),),
)
DIM_GEOLOCATION = _dimension("dim_geolocation", "zip_code_key", GEOLOCATION)
DIM_PRODUCT = _dimension("dim_product", "product_key", PRODUCTS)
DIM_SELLER = _dimension(
    "dim_seller", "seller_key", SELLERS, dropped=("seller_city", "seller_state")
)

DIM_DATE = Table(
    "dim_date",
    (
        required("date_key", INT),
        required("full_date", DATE),
        required("day", INT),
        required("day_name", TEXT),
        required("day_of_week", INT),
        required("day_of_year", INT),
        required("week_of_year", INT),
        required("iso_year", INT),
        required("week_start_date", DATE),
        required("week_end_date", DATE),
        required("month", INT),
        required("month_name", TEXT),
        required("month_short_name", TEXT),
        required("quarter", INT),
        required("quarter_name", TEXT),
        required("year", INT),
        required("year_month", TEXT),
        required("is_weekend", INT),
        required("is_month_start", INT),
        required("is_month_end", INT),
    ),
    key=("full_date",),
    checks={
        "ck_iso_year": "iso_year = year OR (month = 1 AND day <= 3) OR (month = 12 AND day >= 29)"
    },
)

DIM_ORDER = Table(
    "dim_order",
    (
        required("order_key", BIGINT),
        required("order_id", TEXT, 100),
        required("order_status", TEXT, 50),
        required(PURCHASE.key, INT),
        required(APPROVAL.key, INT),
        optional(CARRIER.key, INT),
        optional(DELIVERY.key, INT),
        required(ESTIMATE.key, INT),
        required("delivery_days_band", TEXT),
        optional("is_late", INT),
    ),
    key=("order_id",),
    checks={
        "ck_delivery_band": "delivery_days_band IN ('Fast', 'Normal', 'Slow', 'Very Slow', 'Unknown')"
    },
    surrogate="order_key",
    dated_by=PURCHASE.key,
)

# Order status is denormalized into the two main facts: nearly every report filters on it, and dim_order is as
# large as a fact table. They also keep the full carrier and shipping limit timestamps, because detecting a missed
# shipping limit depends on the time of day.
FACT_ORDERS = Table(
    "fact_orders",
    (
        required("order_key", BIGINT),
        required("order_id", TEXT, 100),
        required("customer_key", BIGINT),
        required(PURCHASE.key, INT),
        optional("delivery_days", INT),
        optional("days_to_approve", INT),
        required("hours_to_approve", INT),
        optional("days_to_carrier", INT),
        required("order_status", TEXT, 50),
        optional(CARRIER.time, TIMESTAMP),
    ),
    key=("order_key",),
    dated_by=PURCHASE.key,
)

FACT_SALES = Table(
    "fact_sales",
    (
        required("order_key", BIGINT),
        required("order_id", TEXT, 100),
        required("order_item_id", INT),
        required("customer_key", BIGINT),
        required("product_key", BIGINT),
        required("seller_key", BIGINT),
        required("shipping_limit_date_key", INT),
        required(PURCHASE.key, INT),
        required("price", AMOUNT),
        required("freight_value", AMOUNT),
        required("discount_rate", AMOUNT),
        required("order_status", TEXT, 50),
        required("shipping_limit_date", TIMESTAMP),
    ),
    key=("order_key", "order_item_id"),
    dated_by=PURCHASE.key,
)

FACT_PAYMENTS = Table(
    "fact_payments",
    (
        required("order_key", BIGINT),
        required("order_id", TEXT, 100),
        required("payment_sequential", INT),
        required("customer_key", BIGINT),
        required("payment_type", TEXT, 50),
        required("payment_installments", INT),
        required("payment_value", AMOUNT),
        required(PURCHASE.key, INT),
    ),
    key=("order_key", "payment_sequential"),
    dated_by=PURCHASE.key,
)

FACT_REVIEWS = Table(
    "fact_reviews",
    (
        required("review_id", TEXT, 100),
        required("order_key", BIGINT),
        required("customer_key", BIGINT),
        required("review_score", INT),
        required("review_creation_date_key", INT),
    ),
    key=("review_id",),
    dated_by="review_creation_date_key",
)

DIMENSIONS = {
    table.name: table
    for table in (
        DIM_CUSTOMER,
        DIM_ORDER,
        DIM_PRODUCT,
        DIM_SELLER,
        DIM_GEOLOCATION,
        DIM_DATE,
    )
}
FACTS = {
    table.name: table
    for table in (FACT_ORDERS, FACT_SALES, FACT_PAYMENTS, FACT_REVIEWS)
}
GOLD = DIMENSIONS | FACTS

# The source extract for each gold table. The date dimension has none.
SOURCE_TABLES = {
    "dim_customer": "customers",
    "dim_order": "orders",
    "dim_product": "products",
    "dim_seller": "sellers",
    "dim_geolocation": "geolocation",
    "fact_orders": "orders",
    "fact_sales": "order_items",
    "fact_payments": "order_payments",
    "fact_reviews": "order_reviews",
}


@dataclass(frozen=True)
class Relationship:
    """A many-to-one relationship. Reports use the active ones, which give a single join path to each dimension."""

    child: str
    column: str
    parent: str
    parent_column: str
    active: bool = True

    @property
    def name(self) -> str:
        return f"{self.child}.{self.column}"


RELATIONSHIPS = (
    *(Relationship(fact, "order_key", "dim_order", "order_key") for fact in FACTS),
    *(
        Relationship(fact, "customer_key", "dim_customer", "customer_key")
        for fact in FACTS
    ),
    Relationship("fact_sales", "product_key", "dim_product", "product_key"),
    Relationship("fact_sales", "seller_key", "dim_seller", "seller_key"),
    Relationship("fact_orders", PURCHASE.key, "dim_date", "date_key"),
    Relationship("fact_sales", PURCHASE.key, "dim_date", "date_key"),
    Relationship("fact_payments", PURCHASE.key, "dim_date", "date_key"),
    Relationship("fact_reviews", "review_creation_date_key", "dim_date", "date_key"),
    Relationship(
        "dim_customer", "customer_zip_code_prefix", "dim_geolocation", "zip_code_prefix"
    ),
    Relationship(
        "dim_seller",
        "seller_zip_code_prefix",
        "dim_geolocation",
        "zip_code_prefix",
        active=False,
    ),
    Relationship(
        "fact_sales", "shipping_limit_date_key", "dim_date", "date_key", active=False
    ),
    *(
        Relationship("dim_order", role.key, "dim_date", "date_key", active=False)
        for role in DATE_ROLES.values()
    ),
)
