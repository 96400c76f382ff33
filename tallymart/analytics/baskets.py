"""Market basket analysis: products frequently bought together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, sort_array

from tallymart.functions.amounts import ratio
from tallymart.operators.cooccurrence import find_frequent_pairs
from tallymart.operators.joins import join_parent
from tallymart.plans.star import Star
from tallymart.session import materialize


def products_bought_together(star: Star, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` delivered orders, with their lift.

    Baskets contain distinct products, so their size is bounded by the catalog regardless of order line count. Pairs
    are counted on integer keys, and only frequent pairs are joined back to product IDs, the smaller as ``product_a``.
    """
    keys = materialize(star.product_keys(), "product-keys")
    lines = join_parent(
        star.delivered_sales("dim_product").select(star.order_column, "product_id"),
        keys,
        "product_id",
    )
    orders = lines.groupBy(star.order_column).agg(
        sort_array(collect_set("product_key")).alias("items")
    )
    baskets = materialize(
        orders.groupBy("items").agg(count("*").alias("weight")), "baskets"
    )
    total_orders = baskets.agg(F.sum("weight").cast("double")).scalar()
    support_product = col("orders_a").cast("double") * col("orders_b")
    pairs = _select_product_pair_columns(find_frequent_pairs(baskets, min_orders), keys)
    return pairs.withColumn(
        "lift", ratio(col("pair_orders") * total_orders, support_product)
    )


def _select_product_pair_columns(
    pairs: DataFrame, product_keys: DataFrame
) -> DataFrame:
    sides = ("item", "partner")
    for side in sides:
        pairs = join_parent(pairs, product_keys.toDF(side, f"{side}_id"), side)
    struct_exprs = ", ".join(
        f"struct({side}_id AS id, {side}_support AS orders)" for side in sides
    )
    return pairs.selectExpr(
        "support", f"least({struct_exprs}) AS a", f"greatest({struct_exprs}) AS b"
    ).selectExpr(
        "a.id AS product_a",
        "b.id AS product_b",
        "support AS pair_orders",
        "a.orders AS orders_a",
        "b.orders AS orders_b",
    )
