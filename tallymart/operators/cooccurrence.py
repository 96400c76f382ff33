"""Exact co-occurrence counts for item pairs that meet a minimum support."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    monotonically_increasing_id,
    posexplode,
    size,
)

from tallymart.session import materialize


def find_frequent_pairs(baskets: DataFrame, min_support: int) -> DataFrame:
    """Return frequent pairs (``item`` < ``partner``) with ``support``, ``item_support`` and ``partner_support``.

    ``baskets`` has one row per distinct sorted set of ``items``, with its frequency as ``weight``,
    so identical baskets are processed once.

    Pairs are counted per item, as in prefix filtering (Bayardo, Ma and Srikant, 2007). For each item, its
    largest baskets are deferred while their cumulative weight stays below ``min_support``. A frequent pair
    must also occur in one of the item's other baskets, so only those generate candidate pairs, and the
    deferred baskets are only probed for the candidates. No shuffle carries a basket more than once: it is
    exploded within its partition, and candidate counts are aggregated map-side.
    """
    baskets = materialize(
        baskets.withColumn("basket", monotonically_increasing_id()), "baskets"
    )
    basket_items = baskets.select(
        "basket", "weight", size("items").alias("size"), explode("items").alias("item")
    )
    size_weights = materialize(
        basket_items.groupBy("item", "size").agg(F.sum("weight").alias("weight")),
        "item-sizes",
    )
    item_supports = size_weights.groupBy("item").agg(
        F.sum("weight").alias("item_support")
    )

    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("item").orderBy(desc("size"))
    )
    deferred_sizes = (
        size_weights.withColumn("weight", cumulative_weight)
        .filter(col("weight") < min_support)
        .drop("weight")
    )
    # Fewer than min_support baskets are deferred per item, so the item count bounds the size of both tables.
    deferred = materialize(
        basket_items.join(materialize(deferred_sizes, "held-sizes"), ["item", "size"]),
        "held-baskets",
    )

    candidates = (
        baskets.join(
            deferred.groupBy("basket").agg(collect_list("item").alias("silent")),
            "basket",
            "left",
        )
        .select(
            "items", "weight", "silent", posexplode("items").alias("position", "item")
        )
        .filter("array_contains(silent, item) IS NOT TRUE")
        .selectExpr(
            "item",
            "weight",
            "explode(slice(items, position + 2, size(items))) AS partner",
        )
        .groupBy("item", "partner")
        .agg(F.sum("weight").alias("weight"))
    )
    candidates = materialize(candidates, "proposed-pairs")
    deferred_partners = basket_items.join(deferred, "basket", "left_semi").selectExpr(
        "basket", "item AS partner"
    )
    deferred_matches = (
        candidates.drop("weight")
        .join(deferred, "item")
        .join(deferred_partners, ["basket", "partner"], "left_semi")
    )
    return (
        candidates.unionByName(deferred_matches.select(candidates.columns))
        .groupBy("item", "partner")
        .agg(F.sum("weight").alias("support"))
        .filter(col("support") >= min_support)
        .join(item_supports, "item")
        .join(item_supports.toDF("partner", "partner_support"), "partner")
        .select("item", "partner", "support", "item_support", "partner_support")
    )
