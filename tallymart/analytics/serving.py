"""Build the dashboard's serving tables from published gold and reconcile them against the reports."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    inline,
    lit,
    lower,
    struct,
    when,
)

from tallymart.analytics import customers, fulfilment, orders, sales
from tallymart.analytics.dashboard import TOTAL, evaluate_measures, sales_cube
from tallymart.analytics.views import SLICERS, View
from tallymart.functions.amounts import MONEY_TYPE
from tallymart.operators.summaries import union_all
from tallymart.plans.star import Star, StoredStar
from tallymart.quality import gate
from tallymart.schema.gold import GOLD
from tallymart.session import run_in_parallel
from tallymart.sources.catalog import publish_layer
from tallymart.sources.warehouse import Warehouse

HEADLINE = "dashboard.headline"
SALES_CUBE = "dashboard.sales_cube"
MEASURES = "dashboard.measures"

# Attributes to slice the served measures by; None gives the grand total.
ATTRIBUTES = (None, *SLICERS, "dim_seller.seller_id")


class Report(NamedTuple):
    """A report to reconcile, with its key column, the matching dashboard attribute and the measures to compare."""

    build: Callable[[Star], DataFrame]
    key: str | None
    attribute: str | None
    measures: tuple[str, ...] | None


RECONCILED_REPORTS = (
    Report(sales.revenue_by_month, "year_month", "year_month", ("total_revenue",)),
    Report(sales.order_value_by_month, "year_month", "year_month", ("aov",)),
    Report(
        sales.category_profit,
        "product_category_name",
        "category",
        ("net_revenue", "gross_profit"),
    ),
    Report(
        sales.seller_profit,
        "seller_id",
        "dim_seller.seller_id",
        ("net_revenue", "gross_profit"),
    ),
    Report(
        sales.discount_units_revenue,
        "discount_rate",
        "discount_rate",
        ("units_sold", "net_revenue"),
    ),
    Report(
        customers.segment_sales,
        "customer_segment",
        "segment",
        ("net_revenue", "units_sold", "aov"),
    ),
    Report(orders.payment_mix, "payment_type", "payment_type", ("payment_value",)),
    Report(
        fulfilment.review_score_by_delivery_band,
        "delivery_days_band",
        "delivery_band",
        ("review_count", "average_review_score"),
    ),
    Report(
        fulfilment.review_score_by_month,
        "year_month",
        "year_month",
        ("average_review_score",),
    ),
    Report(orders.kpi_headline, None, None, None),
)


def publish_if_valid(
    warehouse: Warehouse, schema_name: str
) -> dict[str, DataFrame] | None:
    """Publish gold as a catalog schema and return its catalog tables, or return None if any quality check fails."""
    if not gate.release_if_valid(warehouse):
        return None
    publish_layer(warehouse, gate.RELEASED, schema_name)
    return {name: warehouse.spark.table(f"{schema_name}.{name}") for name in GOLD}


def serve_dashboard(warehouse: Warehouse, gold: Mapping[str, DataFrame]) -> DataFrame:
    """Write the headline KPIs, the sales cube and the measures for every slicer, and return the measures."""
    measures_df = evaluate_measures(gold, dict(enumerate(map(View, ATTRIBUTES))))
    sliced_by = lit([attribute or TOTAL for attribute in ATTRIBUTES])[col("view_id")]
    tables = {
        HEADLINE: orders.kpi_headline(StoredStar(gold)),
        SALES_CUBE: sales_cube(StoredStar(gold)),
        MEASURES: measures_df.select(
            sliced_by.alias("sliced_by"), *measures_df.columns[1:]
        ),
    }
    warehouse.commit(
        run_in_parallel(
            warehouse.spark, lambda name: warehouse.stage(name, tables[name]), tables
        )
    )
    return warehouse.table(MEASURES)


def reconcile(star: Star, served_df: DataFrame | None) -> DataFrame:
    """Compare each report value with its served measure, to the cent. All are WITHHELD if ``served_df`` is None."""
    reports_df = union_all(_unpivot_report(star, spec) for spec in RECONCILED_REPORTS)
    columns = ("report_name", "member", "measure", "report_value")
    if served_df is None:
        return reports_df.selectExpr(
            *columns,
            f"CAST(NULL AS {MONEY_TYPE}) AS served_value",
            "'WITHHELD' AS status",
        )
    served_value = coalesce("amount", _round_to_cents(col("ratio"))).alias(
        "served_value"
    )
    served_df = served_df.select(
        "sliced_by", col("member").alias("served_member"), "measure", served_value
    )
    return reports_df.join(
        served_df, ["sliced_by", "served_member", "measure"], "left"
    ).selectExpr(
        *columns,
        "served_value",
        "IF(report_value <=> served_value, 'PASS', 'FAIL') AS status",
    )


def _unpivot_report(star: Star, spec: Report) -> DataFrame:
    report_df = spec.build(star)
    member = col(spec.key).cast("string") if spec.key else lit(TOTAL)
    measure_structs = (
        struct(
            lit(name),
            (
                _round_to_cents(col(name))
                if dtype == "double"
                else col(name).cast(MONEY_TYPE)
            ),
        ).cast(f"struct<measure: string, report_value: {MONEY_TYPE}>")
        for name, dtype in report_df.select(
            *(spec.measures or report_df.columns)
        ).dtypes
    )
    return report_df.select(
        lit(spec.build.__name__).alias("report_name"),
        member.alias("member"),
        lit(spec.attribute or TOTAL).alias("sliced_by"),
        (lower(member) if spec.attribute in SLICERS else member).alias("served_member"),
        inline(array(*measure_structs)),
    )


def _round_to_cents(ratio: Column) -> Column:
    """Round half up to cents, first reducing to 15 significant digits so float error can't affect a tie like 4.005."""
    return when(ratio.isNotNull(), format_string("%.14e", ratio).cast(MONEY_TYPE))
