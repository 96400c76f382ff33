"""Edge-case tests for the silver and gold transformations, using manually calculated expected values."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tallymart.operators.constraints import ConstraintError
from tallymart.plans import gold, silver
from tallymart.schema.gold import DIMENSIONS, GOLD
from tests.compare import assert_same_rows, rows_of
from tests.marketplace import make_customer, make_df, make_seller


def collect_by_id(warehouse, table, *columns):
    rows = warehouse.table(table).select(*columns).collect()
    return {
        key: values[0] if len(values) == 1 else tuple(values) for key, *values in rows
    }


def test_cleaning_trims_only_spaces_and_expands_gender_codes(odd_warehouse):
    customers = collect_by_id(
        odd_warehouse,
        "silver.customers",
        "customer_id",
        "customer_name",
        "customer_gender",
    )
    assert customers["c5"] == ("\tTab", "Male")
    assert customers["age-24"][1] == "n/a"
    assert {"padded", "emoji"} <= customers.keys()
    assert (
        odd_warehouse.table("silver.customers")
        .filter(col(silver.LOAD_TIME_COLUMN).isNull())
        .isEmpty()
    )


def test_geolocation_uses_mean_coordinates_and_max_city_per_zip(odd_warehouse):
    zips = collect_by_id(
        odd_warehouse,
        "silver.geolocation",
        "zip_code_prefix",
        "geolocation_lat",
        "geolocation_city",
    )
    assert zips["00001"] == (pytest.approx(122 / 3), "town")
    assert " 00001" in zips and "00003" not in zips


def test_quarantined_rows_include_rejection_reason(odd_warehouse):
    quarantine_df = odd_warehouse.table("quarantine.customers").select(
        "customer_id", "customer_age", "copies", "reason"
    )
    assert_same_rows(
        quarantine_df.filter("customer_unique_id LIKE 'person-%'"),
        [
            ("clash", 30, 1, silver.KEY_CONFLICT),
            ("clash", None, 1, "required:customer_age"),
            *(
                ("crowded", age, copies, silver.KEY_CONFLICT)
                for age, copies in ((20, 1), (21, 2), (22, 1))
            ),
            ("long", 30, 3, "length:customer_name"),
            (None, 30, 1, "required:customer_id"),
        ],
    )


def test_strict_load_aborts_only_invalid_table(spark, warehouse):
    warehouse.replace(
        "bronze.customers",
        make_df(spark, "customers", [make_customer("twice"), make_customer("twice")]),
    )
    warehouse.replace("bronze.sellers", make_df(spark, "sellers", [make_seller("s9")]))
    report = {
        row.table_name: tuple(row)[1:]
        for row in silver.load_silver_strictly(warehouse).collect()
    }
    assert report["customers"] == (2, 0, 1, "aborted", 0)
    assert report["sellers"] == (1, 0, 0, "loaded", 1)
    assert report["geolocation"] == (3, 0, 0, "loaded", 2)
    assert warehouse.table("silver.customers").count() == 4
    assert rows_of(warehouse.table("silver.sellers").select("seller_id")) == [("s9",)]


def test_delivery_bands_and_late_flag_use_calendar_days(odd_warehouse):
    orders = collect_by_id(
        odd_warehouse, "gold.dim_order", "order_id", "delivery_days_band", "is_late"
    )
    bands = [orders[f"band-{days}"][0] for days in (0, 3, 4, 7, 8, 14, 15)]
    assert bands == ["Fast", "Fast", "Normal", "Normal", "Slow", "Slow", "Very Slow"]
    assert (orders["same-day"][1], orders["band-14"][1]) == (0, 1)
    assert orders["o4"] == ("Unknown", None)


def test_durations_count_day_and_hour_boundaries_crossed(odd_warehouse):
    duration_columns = ("days_to_approve", "hours_to_approve", "delivery_days")
    orders = collect_by_id(
        odd_warehouse, "gold.fact_orders", "order_id", *duration_columns
    )
    assert orders["midnight"] == (1, 1, None)


def test_customer_type_is_derived_per_unique_customer(warehouse):
    customer_types = collect_by_id(
        warehouse, "gold.dim_customer", "customer_id", "customer_type"
    )
    assert customer_types == {
        "c1": "Repeat",
        "c2": "Repeat",
        "c3": "One-time",
        "c4": "Unknown",
    }


def test_dim_date_uses_iso_weeks_and_ends_one_year_after_leap_day(odd_warehouse):
    days = collect_by_id(
        odd_warehouse,
        "gold.dim_date",
        "full_date",
        "day_name",
        "day_of_week",
        "iso_year",
        "week_of_year",
    )
    assert days[date(2019, 12, 30)] == ("Monday", 1, 2020, 1)
    assert days[date(2021, 1, 3)] == ("Sunday", 7, 2020, 53)
    assert max(days) == date(2029, 2, 28)


@pytest.mark.parametrize(
    "name", [name for name, table in DIMENSIONS.items() if table.surrogate]
)
def test_surrogate_keys_are_consecutive_from_one(odd_warehouse, name):
    keys = sorted(
        key
        for (key,) in odd_warehouse.table(f"gold.{name}")
        .select(GOLD[name].surrogate)
        .collect()
    )
    assert keys == list(range(1, len(keys) + 1))


def test_grain_violation_leaves_all_gold_tables_unchanged(warehouse):
    versions_before = {name: warehouse.version(f"gold.{name}") for name in GOLD}
    payments_df = warehouse.table("silver.order_payments")
    warehouse.replace("silver.order_payments", payments_df.union(payments_df))
    with pytest.raises(ConstraintError, match="fact_payments"):
        gold.load_gold(warehouse)
    assert {name: warehouse.version(f"gold.{name}") for name in GOLD} == versions_before
