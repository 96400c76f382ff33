"""Schemas for the eight extracts and the feeds. Bronze applies their types; silver also enforces their constraints."""

from pyspark.sql.types import ArrayType, StructType

from tallymart.schema.table import (
    AMOUNT,
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    TEXT,
    TIMESTAMP,
    Table,
    optional,
    required,
)

CUSTOMERS = Table(
    "customers",
    (
        required("customer_id", TEXT, 50),
        required("customer_unique_id", TEXT, 50),
        required("customer_name", TEXT, 100),
        required("customer_gender", TEXT, 10),
        required("customer_age", INT),
        required("customer_zip_code_prefix", TEXT, 10),
        required("customer_city", TEXT, 50),
        required("customer_state", TEXT, 20),
        required("customer_segment", TEXT, 50),
    ),
    key=("customer_id",),
)

GEOLOCATION = Table(
    "geolocation",
    (
        required("zip_code_prefix", TEXT, 10),
        required("geolocation_lat", DOUBLE),
        required("geolocation_lng", DOUBLE),
        required("geolocation_city", TEXT, 20),
        required("geolocation_state", TEXT, 20),
    ),
    key=("zip_code_prefix",),
)

ORDERS = Table(
    "orders",
    (
        required("order_id", TEXT, 100),
        required("customer_id", TEXT, 100),
        required("order_status", TEXT, 50),
        optional("order_purchase_timestamp", TIMESTAMP),
        optional("order_approved_at", TIMESTAMP),
        optional("order_delivered_carrier_date", TIMESTAMP),
        optional("order_delivered_customer_date", TIMESTAMP),
        optional("order_estimated_delivery_date", TIMESTAMP),
    ),
    key=("order_id",),
    checks={
        "ck_ord_sequence_1": "order_purchase_timestamp <= order_approved_at",
        "ck_ord_sequence_2": "order_approved_at <= order_delivered_carrier_date",
        "ck_ord_sequence_3": "order_delivered_carrier_date <= order_delivered_customer_date",
        "ck_ord_sequence_4": "order_purchase_timestamp <= order_delivered_customer_date",
    },
    dated_by="order_purchase_timestamp",
)

ORDER_ITEMS = Table(
    "order_items",
    (
        required("order_id", TEXT, 100),
        required("order_item_id", INT),
        required("product_id", TEXT, 100),
        required("seller_id", TEXT, 100),
        required("shipping_limit_date", TIMESTAMP),
        required("price", AMOUNT),
        required("freight_value", AMOUNT),
        required("discount_rate", AMOUNT),
    ),
    key=("order_id", "order_item_id"),
    checks={
        "ck_items_price": "price > 0",
        "ck_items_freight": "freight_value >= 0",
        "ck_items_discount": "discount_rate >= 0 AND discount_rate <= 1",
    },
    dated_by="shipping_limit_date",
)

ORDER_PAYMENTS = Table(
    "order_payments",
    (
        required("order_id", TEXT, 100),
        required("payment_sequential", INT),
        required("payment_type", TEXT, 50),
        required("payment_installments", INT),
        required("payment_value", AMOUNT),
    ),
    key=("order_id", "payment_sequential"),
)

ORDER_REVIEWS = Table(
    "order_reviews",
    (
        required("review_id", TEXT, 100),
        required("order_id", TEXT, 100),
        required("review_score", INT),
        optional("review_comment_title", TEXT, 50),
        optional("review_comment_message", TEXT, 200),
        optional("review_creation_date", TIMESTAMP),
        optional("review_answer_timestamp", TIMESTAMP),
    ),
    key=("review_id",),
    dated_by="review_creation_date",
)

PRODUCTS = Table(
    "products",
    (
        required("product_id", TEXT, 100),
        optional("product_category_name", TEXT, 100),
        optional("product_name", TEXT, 100),
        optional("product_brand", TEXT, 100),
        optional("product_weight_g", INT),
        optional("product_length_cm", INT),
        optional("product_height_cm", INT),
        optional("product_width_cm", INT),
        optional("cost", AMOUNT),
        optional("price", AMOUNT),
    ),
    key=("product_id",),
    checks={
        "ck_product_weight_g": "product_weight_g > 0",
        "ck_product_length_cm": "product_length_cm > 0",
        "ck_product_height_cm": "product_height_cm > 0",
        "ck_product_width_cm": "product_width_cm > 0",
        "ck_cost": "cost > 0",
        "ck_price": "price > 0",
    },
)

SELLERS = Table(
    "sellers",
    (
        required("seller_id", TEXT, 100),
        optional("seller_company_name", TEXT, 100),
        optional("seller_contact_name", TEXT, 100),
        optional("seller_contact_gender", TEXT, 20),
        optional("seller_contact_age", INT),
        optional("seller_zip_code_prefix", TEXT, 10),
        optional("seller_city", TEXT, 50),
        optional("seller_state", TEXT, 50),
    ),
    key=("seller_id",),
    checks={"ck_seller_age": "seller_contact_age >= 18 AND seller_contact_age <= 100"},
)

EXTRACTS = {
    table.name: table
    for table in (
        ORDER_ITEMS,
        ORDERS,
        CUSTOMERS,
        ORDER_PAYMENTS,
        ORDER_REVIEWS,
        PRODUCTS,
        SELLERS,
        GEOLOCATION,
    )
}

# A CDC record holds its sequence number, event time and arrival time, followed by the full updated row.
_CDC_FIELDS = (
    required("update_id", BIGINT),
    required("changed_at", TIMESTAMP),
    required("received_at", TIMESTAMP),
)
ORDER_UPDATES = Table(
    "order_updates", _CDC_FIELDS + ORDERS.fields, ("update_id",), ORDERS.checks
)
CUSTOMER_UPDATES = Table(
    "customer_updates", _CDC_FIELDS + CUSTOMERS.fields, ("update_id",), CUSTOMERS.checks
)

# Extracts delivered as unparsed CSV records. Record 1 of each file is the header.
CSV_RECORDS = Table(
    "csv_records",
    (
        required("record_id", BIGINT),
        required("extract_name", TEXT),
        required("file_name", TEXT),
        required("record_no", INT),
        required("record_text", TEXT),
    ),
    key=("record_id",),
)


def _packed(name: str, *extracts: Table) -> Table:
    struct_fields = (
        optional(f"outlet_{extract.name}", extract.schema) for extract in extracts
    )
    return Table(name, (required("row_id", BIGINT), *struct_fields), key=("row_id",))


# The outlet shop delivers the same eight extracts nested in two tables, with one struct column per extract.
PACKED_OUTLET = (
    _packed(
        "packed_outlet_book",
        CUSTOMERS,
        ORDERS,
        ORDER_ITEMS,
        ORDER_PAYMENTS,
        ORDER_REVIEWS,
    ),
    _packed("packed_outlet_masters", GEOLOCATION, SELLERS, PRODUCTS),
)

# The outlet's discount per product and day, whether or not the product sold.
PRODUCT_OFFERS = Table(
    "product_offers",
    (
        required("product_id", TEXT, 100),
        required("offer_date", DATE),
        required("discount_rate", AMOUNT),
    ),
    key=("product_id", "offer_date"),
    checks={"ck_offer_discount": "discount_rate >= 0 AND discount_rate <= 1"},
)

# Dashboard views saved by users.
REPORT_VIEWS = Table(
    "report_views",
    (
        required("view_id", BIGINT),
        optional("sliced_by", TEXT),
        optional("date_role", TEXT),
        optional(
            "filters", ArrayType(StructType().add("attribute", TEXT).add("value", TEXT))
        ),
    ),
    key=("view_id",),
)
