"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tallymart.operators.joins import join_parent
from tallymart.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node linked to another in a two-column edge list.

    A component is identified by one of its nodes. Each iteration merges every node into the minimum-rank
    node among itself and its neighbours. The graph shrinks by a constant factor, so even a chain needs only
    O(log n) iterations. Neighbours are aggregated, never collected, and each iteration is materialized.
    """
    edges = _materialize_simple_graph(edges.toDF("a", "b"))
    merges = []
    for seed in count():
        merges.append(materialize(_select_merge_targets(edges, seed), "components"))
        for endpoint in ("a", "b"):
            edges = (
                join_parent(edges, merges[-1].toDF(endpoint, "target"), endpoint)
                .withColumn(endpoint, col("target"))
                .drop("target")
            )
        edges = _materialize_simple_graph(edges)
        if edges.isEmpty():
            break

    # Resolve merges backwards from the last, smallest iteration, so the largest table is joined only once.
    components = merges.pop()
    for previous_merge in reversed(merges):
        resolved = join_parent(
            previous_merge, components.toDF("target", "final"), "target", "left"
        )
        components = resolved.select(
            "node", coalesce("final", "target").alias("target")
        )
    return components.toDF("node", "component")


def _materialize_simple_graph(edges: DataFrame) -> DataFrame:
    undirected = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(undirected.distinct(), "components")


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Pick each node's merge target by seeded hash rank. Leaves rank last, so any star contracts in one iteration."""
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    rank = struct(
        (col("count") == 1).alias("leaf"),
        xxhash64(lit(seed), "node").alias("hash"),
        "node",
    )
    ranks = directed_edges.groupBy("node").count().select("node", rank.alias("rank"))
    candidates = (
        join_parent(directed_edges, ranks.toDF("neighbour", "rank"), "neighbour")
        .select("node", "rank")
        .union(ranks)
    )
    return candidates.groupBy("node").agg(F.min("rank")["node"].alias("target"))
