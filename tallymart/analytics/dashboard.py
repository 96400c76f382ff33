"""Compute the 24 dashboard measures under arbitrary filters, and build a sales cube for reports to import."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    lpad,
    struct,
    when,
)

from tallymart.analytics.views import SLICERS, Selection, ViewFilterBuilder, View
from tallymart.functions.amounts import (
    MONEY_TYPE,
    line_profit,
    line_total,
    money_or_zero,
    money_sum,
    ratio,
)
from tallymart.functions.dates import key_year
from tallymart.functions.labels import category, is_canceled, is_delivered, segment
from tallymart.operators.summaries import repartition_for_aggregation, union_all
from tallymart.plans.paths import join_along_paths
from tallymart.plans.star import Star
from tallymart.schema.gold import PURCHASE, RELATIONSHIPS, Relationship
from tallymart.session import materialize
from tallymart.sources.literals import create_literal_df

TOTAL = "ALL"
AXES = ("purchase_year", "category", "segment")

OVERVIEW = "Executive Overview"
SALES = "Sales & Profitability"
CUSTOMERS = "Customer & Geography"
OPERATIONS = "Operations & Fulfillment"
PAYMENTS = "Payments & Customer Experience"


class Measure(NamedTuple):
    """An aggregate over one fact's ``FactAggregationSpec.parts``: a ratio if it has a ``divisor``, else an amount."""

    page: str
    fact: str
    formula: str
    divisor: str | None = None


class FactAggregationSpec(NamedTuple):
    """Pre-aggregation spec for a fact table: required dimension columns and additive aggregates at ``unit`` grain.

    Distinct order and customer counts are row counts at this grain. The ``parts`` listed in ``in_cents`` stay
    integers until they are aggregated to that grain, because decimal sums take four times the memory.
    """

    columns: Mapping[str, str]
    unit: tuple[str, ...]
    parts: Mapping[str, str]
    in_cents: tuple[str, ...] = ()


FACT_AGGREGATION_SPECS = {
    "fact_sales": FactAggregationSpec(
        {"cost": "dim_product"},
        ("order_key",),
        {
            "units": "count_if(delivered)",
            "discounted": "count_if(delivered AND discount_rate > 0)",
            "net": "sum(IF(delivered, bigint(100 * price), 0))",
            "freight": "sum(IF(delivered, bigint(100 * freight_value), 0))",
            "profit": "sum(IF(delivered, bigint(100 * (price - cost)), 0))",
            "lost": "sum(IF(canceled, bigint(100 * (price + freight_value)), 0))",
            "ordered": "sum(bigint(100 * (price + freight_value)))",
        },
        in_cents=("net", "freight", "profit", "lost", "ordered"),
    ),
    "fact_orders": FactAggregationSpec(
        {"is_late": "dim_order", "customer_unique_id": "dim_customer"},
        ("customer_unique_id",),
        {
            "placed": "count(*)",
            "received": "count_if(delivered)",
            "lost": "count_if(canceled)",
            "arrived": "count(delivery_days)",
            "on_time": "count_if(is_late = 0)",
            "days": "sum(delivery_days)",
            "hours": "sum(hours_to_approve)",
        },
    ),
    "fact_payments": FactAggregationSpec(
        {},
        (),
        {
            "n": "count(*)",
            "paid": "sum(payment_value)",
            "installments": "sum(payment_installments)",
        },
    ),
    "fact_reviews": FactAggregationSpec(
        {}, (), {"n": "count(*)", "points": "sum(review_score)"}
    ),
}

MEASURES = {
    "total_revenue": Measure(OVERVIEW, "fact_sales", "sum(net + freight)"),
    "net_revenue": Measure(OVERVIEW, "fact_sales", "sum(net)"),
    "gross_profit": Measure(OVERVIEW, "fact_sales", "sum(profit)"),
    "gross_margin": Measure(OVERVIEW, "fact_sales", "sum(profit)", "sum(net)"),
    "aov": Measure(OVERVIEW, "fact_sales", "sum(net + freight)", "count_if(units > 0)"),
    "delivered_orders": Measure(OVERVIEW, "fact_orders", "sum(received)"),
    "units_sold": Measure(SALES, "fact_sales", "sum(units)"),
    "freight_revenue": Measure(SALES, "fact_sales", "sum(freight)"),
    "discounted_unit_share": Measure(
        SALES, "fact_sales", "sum(discounted)", "sum(units)"
    ),
    "canceled_value": Measure(SALES, "fact_sales", "sum(lost)"),
    "canceled_value_share": Measure(SALES, "fact_sales", "sum(lost)", "sum(ordered)"),
    "customers": Measure(CUSTOMERS, "fact_orders", "count_if(received >= 1)"),
    "repeat_customers": Measure(CUSTOMERS, "fact_orders", "count_if(received >= 2)"),
    "repeat_rate": Measure(
        CUSTOMERS, "fact_orders", "count_if(received >= 2)", "count_if(received >= 1)"
    ),
    "orders_per_customer": Measure(
        CUSTOMERS, "fact_orders", "sum(received)", "count_if(received >= 1)"
    ),
    "orders": Measure(OPERATIONS, "fact_orders", "sum(placed)"),
    "cancel_rate": Measure(OPERATIONS, "fact_orders", "sum(lost)", "sum(placed)"),
    "on_time_rate": Measure(OPERATIONS, "fact_orders", "sum(on_time)", "sum(arrived)"),
    "average_delivery_days": Measure(
        OPERATIONS, "fact_orders", "sum(days)", "sum(arrived)"
    ),
    "average_hours_to_approve": Measure(
        OPERATIONS, "fact_orders", "sum(hours)", "sum(placed)"
    ),
    "payment_value": Measure(PAYMENTS, "fact_payments", "sum(paid)"),
    "average_installments": Measure(
        PAYMENTS, "fact_payments", "sum(installments)", "sum(n)"
    ),
    "review_count": Measure(PAYMENTS, "fact_reviews", "sum(n)"),
    "average_review_score": Measure(PAYMENTS, "fact_reviews", "sum(points)", "sum(n)"),
}


def evaluate_measures(
    gold: Mapping[str, DataFrame],
    views: Mapping[int, View],
    measures: Collection[str] = MEASURES,
    model: Collection[Relationship] = RELATIONSHIPS,
) -> DataFrame:
    """Return ``view_id``, ``member``, ``measure``, ``page`` and an exact ``amount`` or a ``ratio``; one pass per fact.

    A view's members are 'ALL' plus its slicer values in the filtered rows. Every measure is returned for every
    member: with no matching rows, amounts are 0 and ratios are null, and a fact unrelated to the slicer reports its
    total. Raises AmbiguousPath if the model has more than one join path from a filter to a fact.
    """
    spark = gold["fact_orders"].sparkSession
    layout = []
    values = []
    for fact in FACT_AGGREGATION_SPECS:
        if names := [name for name in measures if MEASURES[name].fact == fact]:
            values.append(
                evaluate_fact_measures(gold, fact, views or {0: View()}, names, model)
            )
            for view_id, view in views.items():
                is_sliced = (
                    ViewFilterBuilder(fact, model).select(view).member is not None
                )
                layout += (
                    (
                        view_id,
                        is_sliced,
                        name,
                        MEASURES[name].page,
                        MEASURES[name].divisor,
                    )
                    for name in names
                )
    values = materialize(union_all(values), "measures")
    layout = create_literal_df(
        spark,
        layout,
        "view_id long, is_sliced boolean, measure string, page string, divisor string",
    )

    members = (
        values.select("view_id", "member")
        .union(layout.select("view_id", lit(TOTAL)))
        .distinct()
    )
    return (
        members.join(layout, "view_id")
        .withColumn("source", when(col("is_sliced"), col("member")).otherwise(TOTAL))
        .join(
            values.withColumnRenamed("member", "source"),
            ["view_id", "source", "measure"],
            "left",
        )
        .withColumn("amount", when(col("divisor").isNull(), money_or_zero("amount")))
        .select("view_id", "member", "measure", "page", "amount", "ratio")
    )


def evaluate_fact_measures(
    gold: Mapping[str, DataFrame],
    fact: str,
    views: Mapping[int, View],
    measure_names: Sequence[str],
    model: Collection[Relationship] = RELATIONSHIPS,
) -> DataFrame:
    """Evaluate one fact table's measures for the members that have matching rows.

    Rows are pre-aggregated by grain and attributes and shuffled before being exploded across matching views, so
    fact shuffle size does not grow with view count. More rows or views increase task count rather than task size.
    Totals and members shared by several views are computed once.
    """
    spec = FACT_AGGREGATION_SPECS[fact]
    filter_builder = ViewFilterBuilder(fact, model)
    selections = {
        view_id: filter_builder.select(view) for view_id, view in views.items()
    }
    relationships = {rel.parent: rel for rel in model if rel.child == fact}
    dim_lookups = {
        column: ((relationships[dimension],), col(column))
        for column, dimension in spec.columns.items()
    }
    joined = join_along_paths(gold[fact], gold, filter_builder.lookups | dim_lookups)
    if "order_status" in joined.columns:
        joined = joined.withColumns(
            {"delivered": is_delivered(), "canceled": is_canceled()}
        )
    aggregated = (
        filter_builder.labelled(joined)
        .filter(
            reduce(or_, (col(selection.passes) for selection in selections.values()))
        )
        .groupBy(*spec.unit, *filter_builder.groups)
        .agg(*(expr(formula).alias(name) for name, formula in spec.parts.items()))
    )
    views_by_breakdown = _group_views_by_breakdown(views, selections)
    if spec.unit:
        max_fanout = sum(
            len(breakdown) * len(view_ids)
            for breakdown, view_ids in views_by_breakdown.items()
        )
        aggregated = repartition_for_aggregation(
            aggregated, spec.unit, gold[fact].count() * max_fanout
        )
    view_ids = array(
        *(lit(ids).cast("array<bigint>") for ids in views_by_breakdown.values())
    )[col("breakdown")]
    return (
        filter_builder.labelled(aggregated)
        .select("*", inline(array(*_build_membership_exprs(views_by_breakdown))))
        .filter("passes")
        .groupBy("breakdown", "member", *spec.unit)
        .agg(*(F.sum(name).alias(name) for name in spec.parts))
        .withColumns({name: expr(f"{name} * 0.01") for name in spec.in_cents})
        .groupBy("breakdown", "member")
        .agg(array(*map(_build_measure_struct, measure_names)).alias("values"))
        .withColumn("view_id", explode(view_ids))
        .select("view_id", "member", inline("values"))
    )


def sales_cube(star: Star) -> DataFrame:
    """Aggregate delivered sales for every combination of year, category and segment, with 'ALL' for subtotals.

    A plain cube with two distinct counts would expand every line 24 times. Instead, units and amounts are
    pre-aggregated per cell, and distinct orders and customers are counted separately from only their IDs and cells.
    """
    lines = star.delivered_sales("dim_product", "dim_customer").select(
        col(star.order_column).alias("orders"),
        col("customer_unique_id").alias("customers"),
        lpad(key_year(PURCHASE.key), 4, "0").alias("purchase_year"),
        category().alias("category"),
        segment().alias("segment"),
        col("price").alias("net_revenue"),
        line_total().alias("total_revenue"),
        line_profit().alias("gross_profit"),
    )
    lines = materialize(lines, "lines")
    amount_cols = ("net_revenue", "total_revenue", "gross_profit")
    sums = lines.groupBy(*AXES).agg(
        count("*").alias("units"), *(F.sum(name).alias(name) for name in amount_cols)
    )
    partial_aggs = [_expand_grouping_sets(sums)]
    max_groups = lines.count() * 2 ** len(AXES)
    for id_col in ("orders", "customers"):
        cells = repartition_for_aggregation(
            lines.select(id_col, *AXES).distinct(), [id_col], max_groups
        )
        partial_aggs.append(
            _expand_grouping_sets(cells)
            .distinct()
            .groupBy(*AXES)
            .agg(count(id_col).alias(id_col))
        )
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), partial_aggs
        )
        .groupBy(*AXES)
        .agg(
            *(F.sum(name).alias(name) for name in ("units", "orders", "customers")),
            *(money_sum(name).alias(name) for name in amount_cols),
        )
    )


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Explode each row into one row per grouping set of the cube."""
    for dimension in AXES:
        df = df.withColumn(dimension, explode(array(dimension, lit(TOTAL))))
    return df


def _group_views_by_breakdown(
    views: Mapping[int, View], selections: Mapping[int, Selection]
) -> dict[tuple[Selection, ...], list[int]]:
    """Map each distinct breakdown of a fact (total or sliced) to the IDs of the views that use it."""
    views_by_breakdown = defaultdict(list)
    for view_id, selection in selections.items():
        total = selection._replace(member=None)
        if selection == total:
            breakdowns = [(total,)]
        elif views[view_id].sliced_by in SLICERS:
            breakdowns = [(total,), (selection,)]
        else:
            # A raw text value can collide with the 'ALL' label, in which case it merges into the total member.
            breakdowns = [(total, selection)]
        for breakdown in breakdowns:
            views_by_breakdown[breakdown].append(view_id)
    return views_by_breakdown


def _build_membership_exprs(
    breakdowns: Iterable[Sequence[Selection]],
) -> Iterator[Column]:
    for index, selections in enumerate(breakdowns):
        for filter_col, member_col in selections:
            member = lit(TOTAL) if member_col is None else col(member_col)
            yield struct(
                lit(index).alias("breakdown"),
                member.alias("member"),
                col(filter_col).alias("passes"),
            )


def _build_measure_struct(name: str) -> Column:
    *_, formula, divisor = MEASURES[name]
    amount = expr("NULL" if divisor else formula).cast(MONEY_TYPE)
    quotient = ratio(expr(formula), expr(divisor or "NULL"))
    return struct(
        lit(name).alias("measure"), amount.alias("amount"), quotient.alias("ratio")
    )
