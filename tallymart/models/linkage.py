"""Record linkage for customers who signed up more than once."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, expr, length, translate, when

from tallymart.operators.components import connected_components
from tallymart.operators.joins import join_parent
from tallymart.session import materialize


def link_persons(customers: DataFrame) -> DataFrame:
    """Return each customer's ``linked_id`` (the smallest id in their group) and ``group_size``.

    Customers are linked transitively by records with the same zip code prefix and name, ignoring ASCII case.
    Each customer is linked only to the smallest id sharing that match key, so the edge count for a common
    name grows linearly rather than quadratically.
    """
    normalized_name = translate("customer_name", ascii_uppercase, ascii_lowercase)
    match_key = when(
        expr("customer_name <> '' AND customer_zip_code_prefix <> ''"),
        concat_ws(
            ":",
            length("customer_zip_code_prefix"),
            "customer_zip_code_prefix",
            normalized_name,
        ),
    )
    match_keys = materialize(
        customers.select("customer_unique_id", match_key.alias("identity")).distinct(),
        "identities",
    )
    key_stats = match_keys.groupBy("identity").agg(
        F.min("customer_unique_id").alias("least"), count("*").alias("bearers")
    )
    edges = join_parent(match_keys, key_stats.filter("bearers > 1"), "identity").select(
        "customer_unique_id", "least"
    )

    components = materialize(connected_components(edges), "linked-persons")
    groups = components.groupBy("component").agg(
        F.min("node").alias("linked_id"), count("*").alias("group_size")
    )
    linked = join_parent(components, groups, "component").withColumnRenamed(
        "node", "customer_unique_id"
    )
    return (
        match_keys.select("customer_unique_id")
        .distinct()
        .join(linked, "customer_unique_id", "left")
        .selectExpr(
            "customer_unique_id",
            "coalesce(linked_id, customer_unique_id) AS linked_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
