"""The eight families of data quality checks. Each inspects the data without assuming that declared keys hold.

``tables`` maps names such as ``silver.orders`` to DataFrames. Checks are read-only and report a failure
as a row with ``status`` FAIL instead of raising an exception.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, when
from pyspark.sql.types import IntegralType

from tallymart.functions.amounts import (
    TOLERANCE,
    payment_mismatch_reason,
    count_or_zero,
    line_total,
    money_or_zero,
)
from tallymart.functions.labels import is_canceled, is_delivered
from tallymart.operators.joins import join_on_sequence_key, look_up
from tallymart.operators.summaries import (
    count_rows,
    find_covered_links,
    count_keys_by_side,
    aggregate_key_groups,
    compute_summary_rows,
    union_all,
)
from tallymart.schema.extracts import EXTRACTS
from tallymart.schema.gold import (
    CARRIER,
    DELIVERY,
    GOLD,
    PURCHASE,
    RELATIONSHIPS,
    SOURCE_TABLES,
    Relationship,
)
from tallymart.session import materialize
from tallymart.sources.literals import create_literal_df

Tables = Mapping[str, DataFrame]

MODEL_TABLES = {
    **{
        f"{layer}.{name}": table
        for layer in ("bronze", "silver")
        for name, table in EXTRACTS.items()
    },
    **{f"gold.{name}": table for name, table in GOLD.items()},
}

# Monetary columns to reconcile, by fact table.
MONEY_MEASURES = {
    "fact_sales": ("price", "freight_value"),
    "fact_payments": ("payment_value",),
}

# The relationships, silver/gold key comparisons and surrogate keys covered by the quality gate.
GATED_RELATIONSHIPS = tuple(
    rel for rel in RELATIONSHIPS if rel.name != "fact_orders.order_key"
)
GATED_INTO_GOLD = tuple(
    name for name in SOURCE_TABLES if name not in ("dim_geolocation", "fact_orders")
)
GATED_BACK_TO_SILVER = ("dim_order", "dim_customer", "fact_sales")
GATED_KEYS = {
    "fact_orders": ("dim_customer",),
    "fact_sales": ("dim_product", "dim_seller"),
}

# Dimensions at order grain, which makes them about as large as a fact table.
ORDER_DIMENSIONS = {"dim_order", "dim_customer"}


def row_counts(
    tables: Tables, baselines_df: DataFrame, counts_df: DataFrame | None = None
) -> DataFrame:
    """Compare the row count of each of the 26 tables with its baseline. A missing table or baseline fails.

    Pass ``counts_df`` to reuse precomputed row counts.
    """
    expected_df = baselines_df.selectExpr(
        "subject AS table_name", "bigint(expected) AS expected_rows"
    )
    spark = baselines_df.sparkSession
    if counts_df is None:
        counts_df = (
            count_rows(tables)
            if tables
            else create_literal_df(spark, [], "table_name string, row_count long")
        )
    table_names_df = create_literal_df(
        spark, [(name,) for name in MODEL_TABLES], "table_name string"
    )
    actual_df = table_names_df.join(counts_df, "table_name", "left")
    return actual_df.join(expected_df, "table_name", "left").select(
        "table_name",
        count_or_zero("row_count").alias("actual_rows"),
        "expected_rows",
        _status(F.expr("row_count = expected_rows")),
    )


def grain(tables: Tables) -> DataFrame:
    """Compare each gold table's row count with its number of distinct business keys."""
    metrics_df = union_all(
        aggregate_key_groups(tables[f"gold.{name}"], table.key).selectExpr(
            f"'{name}' AS table_name",
            "coalesce(sum(row_count), 0) AS row_count",
            "coalesce(sum(distinct_keys), 0) AS distinct_keys",
        )
        for name, table in GOLD.items()
    )
    return metrics_df.select("*", _status(F.expr("row_count = distinct_keys")))


def orphans(
    tables: Tables, relationships: Iterable[Relationship] = GATED_RELATIONSHIPS
) -> DataFrame:
    """Count orphan rows per relationship. A null foreign key counts as an orphan unless the column is nullable.

    Relationships with integer keys that all exist in the parent are verified with one scan per table. The rest
    fall back to per-key counts, with one shuffle shared by all children of a parent.
    """
    relationships = list(relationships)
    covered = find_covered_links(
        tables,
        {
            rel: _link_endpoints(rel)
            for rel in relationships
            if _has_integer_keys(tables, rel)
        },
    )
    covered_rows = []
    rels_by_parent = defaultdict(list)
    for rel in relationships:
        if rel in covered:
            non_null_count, null_count = covered[rel]
            orphan_count = (
                null_count if GOLD[rel.child].field(rel.column).required else 0
            )
            covered_rows.append(
                (
                    rel.child,
                    rel.column,
                    rel.parent,
                    non_null_count + orphan_count,
                    orphan_count,
                )
            )
        else:
            rels_by_parent[rel.parent, rel.parent_column].append(rel)

    def count_orphans(
        parent: str, parent_column: str, rels: Sequence[Relationship]
    ) -> DataFrame:
        key_dfs = [tables[f"gold.{parent}"].select(parent_column).dropna()]
        for rel in rels:
            child_keys_df = tables[f"gold.{rel.child}"].select(rel.column)
            key_dfs.append(
                child_keys_df
                if GOLD[rel.child].field(rel.column).required
                else child_keys_df.dropna()
            )
        return compute_summary_rows(
            count_keys_by_side(key_dfs),
            (
                {
                    "child_table": lit(rel.child),
                    "child_column": lit(rel.column),
                    "parent_table": lit(parent),
                    "checked_rows": _count_side_rows(side),
                    "orphan_rows": _count_side_rows(side, missing_in=0),
                }
                for side, rel in enumerate(rels, start=1)
            ),
        )

    schema = "child_table string, child_column string, parent_table string, checked_rows long, orphan_rows long"
    orphan_count_dfs = (
        count_orphans(*parent, rels) for parent, rels in rels_by_parent.items()
    )
    metrics_df = union_all(
        [
            create_literal_df(
                next(iter(tables.values())).sparkSession, covered_rows, schema
            ),
            *orphan_count_dfs,
        ]
    )
    return metrics_df.select("*", _status(F.expr("orphan_rows = 0")))


def set_equality(
    tables: Tables,
    silver_to_gold: Sequence[str] = GATED_INTO_GOLD,
    gold_to_silver: Sequence[str] = GATED_BACK_TO_SILVER,
) -> DataFrame:
    """Count rows whose key is in silver but not in gold, or vice versa. Both directions share one shuffle."""

    def compare_keys(name: str) -> DataFrame:
        source = EXTRACTS[SOURCE_TABLES[name]]
        table_names = (f"silver.{source.name}", f"gold.{name}")
        directions = [(0, 1)] * (name in silver_to_gold) + [(1, 0)] * (
            name in gold_to_silver
        )
        return compute_summary_rows(
            count_keys_by_side(
                [tables[table_name].select(*source.key) for table_name in table_names],
                numbered=len(source.key) == 2,
            ),
            (
                {
                    "from_table": lit(table_names[from_side]),
                    "to_table": lit(table_names[to_side]),
                    "from_rows": _count_side_rows(from_side),
                    "missing_rows": _count_side_rows(from_side, missing_in=to_side),
                }
                for from_side, to_side in directions
            ),
        )

    metrics_df = union_all(
        compare_keys(name)
        for name in SOURCE_TABLES
        if name in silver_to_gold or name in gold_to_silver
    )
    return metrics_df.select("*", _status(F.expr("missing_rows = 0")))


def sum_money_measures(tables: Tables, layer: str) -> DataFrame:
    """Return a ``measure`` and ``total`` row for each reconciled monetary column in a layer."""
    return union_all(
        compute_summary_rows(
            tables[f"{layer}.{fact if layer == 'gold' else SOURCE_TABLES[fact]}"],
            (
                {"measure": lit(measure), "total": money_or_zero(F.sum(measure))}
                for measure in measures
            ),
        )
        for fact, measures in MONEY_MEASURES.items()
    )


def money_totals(tables: Tables, baselines_df: DataFrame) -> DataFrame:
    """Reconcile gold price, freight and payment totals with silver and the baselines, to the cent."""
    silver_df, gold_df = (
        sum_money_measures(tables, layer).toDF("measure", f"{layer}_value")
        for layer in ("silver", "gold")
    )
    expected_df = baselines_df.selectExpr(
        "subject AS measure", "expected AS baseline_value"
    )
    within_tolerance = [
        F.abs(col("gold_value") - col(column)) <= TOLERANCE
        for column in ("silver_value", "baseline_value")
    ]
    return (
        silver_df.join(gold_df, "measure")
        .join(expected_df, "measure", "left")
        .select("*", _status(within_tolerance[0] & within_tolerance[1]))
    )


def business_rules(tables: Tables) -> DataFrame:
    """Count violations of the six business rules in gold that the measure definitions depend on."""
    dim_order_df = tables["gold.dim_order"]
    has_delivery = col(DELIVERY.key).isNotNull()
    # Union order lines and payments before aggregating; a row-level join would fan out and inflate both totals.
    balances_df = (
        tables["gold.fact_sales"]
        .select("order_key", line_total().alias("owed"))
        .unionByName(
            tables["gold.fact_payments"].select("order_key", "payment_value"),
            allowMissingColumns=True,
        )
        .groupBy("order_key")
        .agg(
            payment_mismatch_reason(F.sum("owed"), F.sum("payment_value")).alias(
                "problem"
            )
        )
    )
    reviews_df = (
        tables["gold.fact_reviews"]
        .groupBy("order_key")
        .count()
        .join(dim_order_df, "order_key")
    )
    orders_df = (
        tables["gold.fact_orders"]
        .selectExpr("order_key", f"{PURCHASE.key} AS fact_date")
        .join(dim_order_df, "order_key")
    )

    def evaluate_rules(df: DataFrame, **violation_exprs: Column) -> DataFrame:
        return compute_summary_rows(
            df,
            (
                {"rule_name": lit(name), "violations": expr}
                for name, expr in violation_exprs.items()
            ),
        )

    metrics_df = union_all(
        [
            evaluate_rules(
                dim_order_df,
                canceled_has_no_delivery=count_if(
                    is_canceled() & (has_delivery | col(CARRIER.key).isNotNull())
                ),
                delivered_has_date=count_if(is_delivered() & ~has_delivery),
                unknown_band_equals_canceled=F.abs(
                    count_if(col("delivery_days_band") == "Unknown")
                    - count_if(is_canceled())
                ),
            ),
            evaluate_rules(
                reviews_df.filter(~is_delivered()),
                reviews_only_delivered=count_or_zero(F.sum("count")),
            ),
            evaluate_rules(
                balances_df,
                payments_match_lines=count_if(
                    col("problem").isin("underpaid", "overpaid")
                ),
            ),
            evaluate_rules(
                orders_df,
                purchase_date_agrees=F.expr(
                    f"count_if(fact_date IS NULL OR fact_date <> {PURCHASE.key})"
                ),
            ),
        ]
    )
    return metrics_df.select("*", _status(F.expr("violations = 0")))


def calendar_coverage(tables: Tables) -> DataFrame:
    """Return one row indicating whether ``dim_date`` spans every date key used in the model."""
    date_keys_by_table = defaultdict(list)
    for rel in RELATIONSHIPS:
        if rel.parent == "dim_date":
            date_keys_by_table[rel.child].append(rel.column)
    used_keys_df = union_all(
        tables[f"gold.{name}"].select(explode(array(*keys)).alias("used"))
        for name, keys in date_keys_by_table.items()
    )
    bounds_df = used_keys_df.unionByName(
        tables["gold.dim_date"].select("date_key"), allowMissingColumns=True
    ).selectExpr(
        "min(date_key) AS dim_min_date_key",
        "min(used) AS min_used_date_key",
        "max(date_key) AS dim_max_date_key",
        "max(used) AS max_used_date_key",
    )
    is_covered = F.expr(
        "dim_min_date_key <= min_used_date_key AND max_used_date_key <= dim_max_date_key"
    )
    return bounds_df.select("*", _status(is_covered))


def key_consistency(
    tables: Tables, dimensions_by_fact: Mapping[str, Sequence[str]] = GATED_KEYS
) -> DataFrame:
    """Count fact rows whose surrogate key resolves to a different business key than the row has in silver.

    If a dimension's surrogate keys are reassigned without reloading the facts, the orphan and row count checks
    still pass. The mismatch only shows when the key is resolved through the dimension and compared with silver.

    Keys shared by an order's lines, payments and reviews are checked once per order. Only the orders
    flagged by that pass are then checked row by row.
    """

    def count_key_mismatches(
        tables: Tables, fact: str, dimensions: Sequence[str]
    ) -> DataFrame:
        source = EXTRACTS[SOURCE_TABLES[fact]]
        business_keys = {name: GOLD[name].key[0] for name in dimensions}
        silver_df = tables[f"silver.{source.name}"]
        if "dim_customer" in dimensions and "customer_id" not in source.columns:
            silver_df = silver_df.join(
                tables["silver.orders"].select("order_id", "customer_id"),
                "order_id",
                "left",
            )
        expected_df = silver_df.select(
            *source.key,
            *(
                col(business_keys[name]).alias(f"{name}_in_silver")
                for name in dimensions
            ),
        )
        df = tables[f"gold.{fact}"]
        join_keys = list(source.key)
        df = (
            join_on_sequence_key(df, expected_df, *join_keys)
            if len(join_keys) == 2
            else df.join(expected_df, join_keys, "left")
        )
        for name in dimensions:
            surrogate_key = GOLD[name].surrogate
            df = df.join(
                tables[f"gold.{name}"].select(
                    surrogate_key, col(business_keys[name]).alias(name)
                ),
                surrogate_key,
                "left",
            )
        return compute_summary_rows(
            df,
            (
                {
                    "checked_key": lit(f"{fact}.{GOLD[name].surrogate}"),
                    "checked_rows": count("*"),
                    "violations": F.expr(f"count_if({name} <> {name}_in_silver)"),
                }
                for name in dimensions
            ),
        )

    shared_key_facts = [
        fact
        for fact, dimensions in dimensions_by_fact.items()
        if ORDER_DIMENSIONS.issuperset(dimensions)
    ]
    suspect_tables = (
        _filter_to_suspect_orders(tables, shared_key_facts)
        if set(shared_key_facts) - {"fact_orders"}
        else {}
    )

    def check_fact(fact: str) -> DataFrame:
        if f"gold.{fact}" not in suspect_tables:
            return count_key_mismatches(tables, fact, dimensions_by_fact[fact])
        row_count = tables[f"gold.{fact}"].agg(count("*")).scalar()
        return count_key_mismatches(
            {**tables, **suspect_tables}, fact, dimensions_by_fact[fact]
        ).withColumn("checked_rows", row_count)

    return union_all(map(check_fact, dimensions_by_fact)).select(
        "*", _status(F.expr("violations = 0"))
    )


def _filter_to_suspect_orders(
    tables: Tables, facts: Sequence[str]
) -> dict[str, DataFrame]:
    """Return the facts and their silver tables, excluding orders whose order and customer keys are all consistent."""

    def select_order_keys(fact: str) -> DataFrame:
        df = tables[f"gold.{fact}"]
        source = EXTRACTS[SOURCE_TABLES[fact]]
        if "order_id" not in source.key:
            df = df.join(
                tables[f"silver.{source.name}"].select(*source.key, "order_id"),
                list(source.key),
            )
        return df.select("order_id", "order_key", "customer_key")

    order_keys_df = (
        union_all(map(select_order_keys, facts))
        .groupBy("order_id")
        .agg(
            F.min("order_key").alias("order_key"),
            F.min("customer_key").alias("customer_key"),
            F.expr(
                "min(order_key) < max(order_key) OR min(customer_key) < max(customer_key) AS doubtful"
            ),
        )
    )
    resolved_df = (
        order_keys_df.join(
            tables["silver.orders"].select("order_id", "customer_id"),
            "order_id",
            "left",
        )
        .join(
            tables["gold.dim_customer"].selectExpr(
                "customer_key", "customer_id AS buyer"
            ),
            "customer_key",
            "left",
        )
        .selectExpr(
            "order_id", "order_key", "doubtful OR buyer <> customer_id AS doubtful"
        )
        .join(
            tables["gold.dim_order"].selectExpr("order_key", "order_id AS reached"),
            "order_key",
            "left",
        )
    )
    suspect_orders_df = materialize(
        resolved_df.filter("doubtful OR reached <> order_id").select("order_id"), "keys"
    )
    table_names = {
        "silver.orders",
        *(f"gold.{fact}" for fact in facts),
        *(f"silver.{SOURCE_TABLES[fact]}" for fact in facts),
    }
    if suspect_orders_df.isEmpty():
        return {name: tables[name].limit(0) for name in table_names}
    tables_to_filter = ((name, tables[name]) for name in table_names)
    return {
        name: look_up(df, suspect_orders_df) if "order_id" in df.columns else df
        for name, df in tables_to_filter
    }


def _link_endpoints(rel: Relationship) -> tuple[tuple[str, str], tuple[str, str]]:
    """Return the (table, column) pairs of a relationship's parent and child, in that order."""
    return (f"gold.{rel.parent}", rel.parent_column), (f"gold.{rel.child}", rel.column)


def _has_integer_keys(tables: Tables, rel: Relationship) -> bool:
    return all(
        isinstance(tables[name].schema[column].dataType, IntegralType)
        for name, column in _link_endpoints(rel)
    )


def _count_side_rows(side: int, missing_in: int | None = None) -> Column:
    """Sum one side's counts from ``count_keys_by_side``, optionally only for keys absent from side ``missing_in``."""
    condition = "true" if missing_in is None else f"rows_{missing_in} = 0"
    return F.expr(f"coalesce(sum(rows_{side}) FILTER (WHERE {condition}), 0)")


def _status(pass_condition: Column) -> Column:
    return when(pass_condition, "PASS").otherwise("FAIL").alias("status")
