"""Builders for small marketplace test datasets. All people, shops, comments and malformed records are synthetic."""

import csv
import io
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallymart.schema.extracts import (
    CSV_RECORDS,
    CUSTOMER_UPDATES,
    EXTRACTS,
    ORDER_UPDATES,
    PACKED_OUTLET,
    REPORT_VIEWS,
)
from tallymart.schema.table import AMOUNT, TIMESTAMP

Rows = Mapping[str, list[dict]]

TABLES = EXTRACTS | {
    table.name: table
    for table in (
        ORDER_UPDATES,
        CUSTOMER_UPDATES,
        CSV_RECORDS,
        REPORT_VIEWS,
        *PACKED_OUTLET,
    )
}


def make_row(table: str, *values: object, **changes: object) -> dict:
    """Build a row from values in column order, then apply ``changes``. Timestamps and amounts may be strings."""
    row = dict(zip(TABLES[table].columns, values, strict=True)) | changes
    for name, value in row.items():
        converter = {TIMESTAMP: datetime.fromisoformat, AMOUNT: Decimal}.get(
            TABLES[table].field(name).type
        )
        row[name] = converter(value) if converter and isinstance(value, str) else value
    return row


def make_customer(
    customer_id: str | None, person_id: str | None = None, **changes: object
) -> dict:
    person_id = person_id or f"person-{customer_id}"
    values = (
        customer_id,
        person_id,
        f"Name of {person_id}",
        "F",
        30,
        "00001",
        "Town",
        "AA",
        "Consumer",
    )
    return make_row("customers", *values, **changes)


def make_order(
    order_id: str | None,
    customer_id: str,
    purchase_time: str = "2024-03-01 10:00",
    days: int | None = 5,
    **changes: object,
) -> dict:
    """Build an order with a 10-day delivery estimate, delivered after ``days`` or canceled if ``days`` is None."""
    purchased_at = datetime.fromisoformat(purchase_time)
    shipped_at, delivered_at = (
        (None, None) if days is None else (purchased_at, purchased_at + timedelta(days))
    )
    status = "Canceled" if days is None else "Delivered"
    timestamps = (
        purchased_at,
        purchased_at,
        shipped_at,
        delivered_at,
        purchased_at + timedelta(10),
    )
    return make_row("orders", order_id, customer_id, status, *timestamps, **changes)


def make_order_line(
    order_id: str,
    number: int | None = 1,
    product_id: str = "p1",
    seller_id: str = "s1",
    **changes,
) -> dict:
    return make_row(
        "order_items",
        order_id,
        number,
        product_id,
        seller_id,
        "2024-03-04",
        "20.00",
        "5.00",
        "0.00",
        **changes,
    )


def payment(
    order_id: str, value: str = "25.00", number: int = 1, **changes: object
) -> dict:
    return make_row("order_payments", order_id, number, "wallet", 1, value, **changes)


def make_review(
    review_id: str, order_id: str, score: int = 5, **changes: object
) -> dict:
    return make_row(
        "order_reviews",
        review_id,
        order_id,
        score,
        None,
        None,
        "2024-03-20",
        "2024-03-21",
        **changes,
    )


def make_product(product_id: str, category: str = "toys", **changes: object) -> dict:
    return make_row(
        "products",
        product_id,
        category,
        "Thing",
        "Brand",
        100,
        10,
        10,
        10,
        "12.00",
        "20.00",
        **changes,
    )


def make_seller(seller_id: str, **changes: object) -> dict:
    return make_row(
        "sellers",
        seller_id,
        "Shop",
        "Keeper",
        "M",
        40,
        "00001",
        "Town",
        "AA",
        **changes,
    )


def make_geolocation(
    zip_code: str | None,
    lat: float | None = 40.0,
    lng: float = -90.0,
    **changes: object,
) -> dict:
    return make_row("geolocation", zip_code, lat, lng, "Town", "AA", **changes)


def update(
    update_id: int, change_time: str, new_row: dict, hours_late: float = 0
) -> dict:
    changed_at = datetime.fromisoformat(change_time)
    received_at = changed_at + timedelta(hours=hours_late)
    return {
        "update_id": update_id,
        "changed_at": changed_at,
        "received_at": received_at,
    } | new_row


def view(view_id: int, sliced_by: str, date_role: str, *filters: tuple | None) -> dict:
    filter_structs = [
        pair and {"attribute": pair[0], "value": pair[1]} for pair in filters
    ]
    return make_row("report_views", view_id, sliced_by, date_role, filter_structs)


def make_csv_records(
    extract: str,
    records: Iterable[str],
    file_name: str = "extra.csv",
    first_id: int = 1,
) -> list[dict]:
    """Build the ``csv_records`` rows for one file: a header followed by the given records."""
    indexed_records = enumerate(["a header", *records])
    return [
        make_row("csv_records", first_id + index, extract, file_name, index + 1, record)
        for index, record in indexed_records
    ]


def pack_outlet_extracts(dataset: Rows) -> dict[str, list[dict]]:
    """Convert extracts to the outlet shop's packed source format, with one struct column per extract."""
    return {
        table.name: [
            {name: row}
            for name in table.columns
            for row in dataset.get(name.removeprefix("outlet_"), [])
        ]
        for table in PACKED_OUTLET
    }


def to_csv_record(values: Iterable[object]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def make_valid_dataset() -> dict[str, list[dict]]:
    """Build a dataset that passes all 80 checks: two orders for Ann, one for Bob and a canceled one for Cy."""
    return {
        "customers": [
            make_customer("c1", "ann"),
            make_customer("c2", "ann"),
            make_customer("c3", "bob"),
            make_customer("c4", "cy"),
        ],
        "orders": [
            make_order("o1", "c1", "2024-01-31 23:00", days=2),
            make_order("o2", "c2", "2024-02-27 08:00", days=16),
            make_order("o3", "c3"),
            make_order("o4", "c4", days=None),
        ],
        "order_items": [
            make_order_line("o1"),
            make_order_line("o1", 2, "p2", "s2"),
            make_order_line("o2"),
            make_order_line("o3", 1, "p2"),
            make_order_line("o4"),
        ],
        "order_payments": [
            payment("o1", "30.00"),
            payment("o1", "20.00", 2),
            *map(payment, ("o2", "o3", "o4")),
        ],
        "order_reviews": [
            make_review(
                "r1", "o1", review_comment_message='Good, "very" good\n\nthanks'
            ),
            make_review("r2", "o2", 1),
        ],
        "products": [make_product("p1"), make_product("p2", "garden")],
        "sellers": [
            make_seller("s1"),
            make_seller("s2", seller_zip_code_prefix="00002"),
        ],
        "geolocation": [
            make_geolocation("00001"),
            make_geolocation("00001", 42.0),
            make_geolocation("00002", geolocation_state="BB"),
        ],
    }


def make_edge_case_dataset() -> dict[str, list[dict]]:
    """Extend the valid dataset with boundary values and violations for every rule."""
    delivery_band_orders = [
        make_order(f"band-{days}", "c5", days=days) for days in (0, 3, 4, 7, 8, 14, 15)
    ]
    edge_cases = {
        "customers": [
            make_customer(
                "c5",
                customer_gender=" m ",
                customer_name="\tTab ",
                customer_segment="BUSINESS",
                customer_age=0,
            ),
            *(
                make_customer(f"age-{age}", customer_age=age, customer_gender=None)
                for age in (24, 25, 44, 45, 64, 65)
            ),
            make_customer("padded", customer_city=" Town"),
            make_customer("padded"),
            make_customer("clash"),
            make_customer("clash", customer_age=None),
            *(make_customer("crowded", customer_age=age) for age in (20, 21, 21, 22)),
            make_customer(
                "emoji", customer_name="😀" * 100, customer_zip_code_prefix=" "
            ),
            *[make_customer("long", customer_name="x" * 101)] * 3,
            make_customer(None),
            make_customer("twin-1", "z-twin", customer_name="Émile Ray"),
            make_customer("twin-2", "a-twin", customer_name="ÉMILE RAY"),
            make_customer("twin-3", "no-twin", customer_name="émile ray"),
        ],
        "orders": [
            *delivery_band_orders,
            *(
                make_order(f"age-{age}", f"age-{age}", order_status=" dELIVERED ")
                for age in (24, 25, 44, 45, 64, 65)
            ),
            make_order(
                "midnight",
                "padded",
                "2024-02-28 23:59",
                None,
                order_approved_at="2024-02-29 00:01",
            ),
            make_order(
                "same-day", "emoji", days=10, order_estimated_delivery_date="2024-03-11"
            ),
            make_order("no-carrier", "c5", order_delivered_carrier_date=None),
            make_order(
                "promised-before", "c5", order_estimated_delivery_date="2024-02-01"
            ),
            make_order("no-approval", "c5", order_approved_at=None),
            make_order("epoch", "c5", order_estimated_delivery_date="1970-01-01"),
            make_order("backwards", "c5", "2001-01-01", days=-1),
            make_order("stranger", "clash"),
            make_order("two-faced", "c5", "2002-01-01"),
            make_order("two-faced", "c1", "2002-01-01"),
            make_order("O1 ", "c1", order_status="Canceled"),
            make_order(None, "c1"),
        ],
        "order_items": [
            *(
                make_order_line(order["order_id"], n, product_id)
                for order in delivery_band_orders
                for n, product_id in enumerate(("p1", "p2", "p2"))
            ),
            *(
                make_order_line(f"age-{age}", discount_rate=rate)
                for age, rate in ((24, "0.10"), (25, "0.11"), (44, "0.30"))
            ),
            *(
                make_order_line(
                    f"age-{age}", 1, "upper", price="99999999.99", discount_rate="1.00"
                )
                for age in (45, 64, 65)
            ),
            make_order_line("o1"),
            make_order_line("o3", 2, price="0.00"),
            make_order_line("o3", 3, "no-brand"),
            make_order_line("o3", 4, "p1", "no-age"),
            make_order_line("o3", 5, shipping_limit_date="1970-01-01"),
            make_order_line("o3", None),
            make_order_line("same-day", 1, "p1", "no-city", freight_value="0.00"),
            make_order_line("no-carrier", shipping_limit_date="2028-02-29"),
            make_order_line("stranger"),
        ],
        "order_payments": [
            payment("band-0", "75.01"),
            payment("band-3", "75.02", payment_type=" WALLET "),
            payment("band-4", "74.99", payment_installments=0),
            payment("band-7", "74.98", payment_installments=12),
            payment("band-8", "75.00"),
            payment("band-8", "70.00"),
            payment("midnight", "-1.00"),
            payment("stranger"),
        ],
        "order_reviews": [
            *(
                make_review(f"on-{order['order_id']}", order["order_id"], 5 - index)
                for index, order in enumerate(delivery_band_orders)
            ),
            make_review(
                "again",
                "o1",
                0,
                review_comment_title="  ",
                review_comment_message=" " + "y" * 200,
            ),
            make_review("wordy", "o1", review_comment_message="y" * 201),
            make_review("last-day", "o3", review_creation_date="2029-02-28 23:59"),
            make_review("beyond", "o3", review_creation_date="2029-03-01"),
            make_review("undated", "o3", review_creation_date=None),
            make_review("of-canceled", "o4"),
            make_review("of-nothing", "unknown"),
        ],
        "products": [
            make_product("upper", " TOYS"),
            make_product("no-brand", product_brand=None),
            make_product("free", cost="0.00"),
        ],
        "sellers": [
            make_seller("no-age", seller_contact_age=None),
            make_seller(
                "no-city",
                seller_city=None,
                seller_contact_age=100,
                seller_zip_code_prefix="nowhere",
            ),
            make_seller("minor", seller_contact_age=17),
        ],
        "geolocation": [
            make_geolocation(None),
            make_geolocation(" 00001"),
            make_geolocation("00003", None),
            make_geolocation("00001", geolocation_city=" town "),
        ],
        "order_updates": [
            update(1, "2026-01-05", make_order("o3", "c3", days=None)),
            update(
                2,
                "2026-01-05",
                make_order("o3", "c3", "2024-04-01", days=20),
                hours_late=24,
            ),
            update(3, "2026-01-04", make_order("o3", "c3"), hours_late=100),
            update(4, "2026-01-04", make_order("o3", "c3"), hours_late=1),
            update(5, "2026-01-09", make_order("o2", "c2", days=-1), hours_late=24.01),
            update(
                6,
                "2026-01-06",
                make_order("new", "c1", days=None, order_status="Shipped"),
            ),
            update(7, "2026-01-07", make_order(None, "c1")),
        ],
        "customer_updates": [
            update(
                1, "2026-01-05", make_customer("c1", "ann", customer_city="Elsewhere")
            ),
            update(2, "2026-01-05", make_customer("c2", "ann", customer_age=31)),
            update(3, "2026-01-06", make_customer("c2", "ann", customer_age=None)),
            update(4, "2026-01-06", make_customer("clash")),
        ],
        "report_views": [
            view(1, "Year", "weekday", None, ("segment", None), ("weather", "fine")),
            view(2, "state", "carrier", ("year", "UNKNOWN"), ("year", "2024")),
            view(
                3,
                "year_month",
                "shipping_limit",
                ("category", "TOYS"),
                ("year", "2028"),
            ),
        ],
        "csv_records": [
            *make_csv_records(
                "order_payments",
                ['o1,3,5" card,1,1', "o1,4,wallet,1,1", 'o1,5,"open,1,1'],
                "inch.csv",
                -100,
            ),
            *make_csv_records(
                "order_items",
                [
                    to_csv_record(make_order_line("o2", n, "p2").values())
                    for n in (1, 2)
                ],
                first_id=-90,
            ),
            *make_csv_records(
                "order_items",
                ['o2,3,"p1"x,s1,,,,', "o2,4,p1,s1,2023-02-29 00:00:00,,,", ""],
                "bad.csv",
                -80,
            ),
            *make_csv_records(
                "order_reviews",
                ['r9,o3,"4",""," a\\ ""b"",\r\nc ",2024-03-20 00:00:00,'],
                first_id=-70,
            ),
            *make_csv_records(
                "products",
                [to_csv_record(make_product("upper").values())],
                first_id=-60,
            ),
            *make_csv_records("sellers", [], "_only a header/é.csv", -50),
            *make_csv_records("weather", ["sunny"], first_id=-40),
        ],
    }
    return combine_datasets(make_valid_dataset(), edge_cases)


def combine_datasets(*datasets: Rows) -> dict[str, list[dict]]:
    return {
        name: [row for dataset in datasets for row in dataset.get(name, [])]
        for name in TABLES
    }


def make_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow(table, rows), TABLES[table].schema)


def read_source(source_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(_path(Path(source_dir), name)).to_pylist()
        for name in TABLES
    }


def write_source(source_dir: Path, dataset: Rows, part_number: int = 0) -> str:
    """Write one Parquet part file per source table. Use a new ``part_number`` to append to existing tables."""
    for name in TABLES:
        _path(source_dir, name).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow(name, dataset.get(name, [])),
            _path(source_dir, name) / f"part-{part_number}.parquet",
        )
    return str(source_dir)


def write_delivery(output_dir: Path, dataset: Rows) -> str:
    """Write the given extracts as CSV files."""
    output_dir.mkdir(parents=True)
    for name in EXTRACTS.keys() & dataset.keys():
        with open(
            output_dir / f"{name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file).writerows(
                [EXTRACTS[name].columns, *(row.values() for row in dataset[name])]
            )
    return str(output_dir)


def _to_arrow(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table].schema))


def _path(source_dir: Path, name: str) -> Path:
    return source_dir / (
        f"raw_{name}.parquet" if name in EXTRACTS else f"{name}.parquet"
    )
