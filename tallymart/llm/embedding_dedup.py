"""Exact near-duplicate search over embeddings, using dual-tree traversal of cover trees.

Each label's distinct vectors are sorted by direction and split into bounded-size blocks, with one cover tree per block.
Tree pairs are pruned using their upper nodes, and each remaining pair is traversed by one task. Clustered vectors prune
well; uniformly distributed high-dimensional vectors require comparing every pair of trees in a label. To limit shuffle
volume, adjacent trees are grouped into buckets (the ``shelf`` column), and a tree is replicated once per bucket it is
compared with rather than once per tree.
"""

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, concat_ws, count, desc, expr, size

from tallymart.llm.batches import Batches, map_batches
from tallymart.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    build_cover_tree,
    find_pairs_within_radius,
)
from tallymart.llm.frames import add_global_rank, store
from tallymart.operators.components import connected_components
from tallymart.operators.joins import join_parent

MIN_COSINE = 0.93
VECTORS_PER_BLOCK = 2048

# Approximate size of the vectors in one bucket, which always has at least one tree. A task holds two buckets at a time.
SHELF_BYTES = 16 * 2**20

_BOUNDING_NODES = 8
_PAIR_BATCH_SIZE = 2**13
_TREE_SCHEMA = (
    "struct<nodes: array<long>, copies: array<long>, vectors: binary, "
    "centre: array<long>, radius: array<double>, first_child: array<long>, n_children: array<long>>"
)


class _Block(NamedTuple):
    nodes: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    tree: CoverTree

    @classmethod
    def of(cls, tree_struct: pa.StructScalar) -> "_Block":
        nodes, copies, *tree_arrays = (
            tree_struct[name].values.to_numpy()
            for name in ("nodes", "copies", *CoverTree._fields)
        )
        vectors = np.frombuffer(tree_struct["vectors"].as_py()).reshape(len(nodes), -1)
        return cls(
            nodes,
            copies,
            vectors,
            np.linalg.norm(vectors, axis=1),
            CoverTree(*tree_arrays),
        )

    @property
    def points(self) -> np.ndarray:
        return self.vectors / self.norms[:, None]


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    block: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and ``kept`` for each row.
    Two rows are linked if they share a ``label`` and dimension and their ``embedding`` cosine similarity is at least
    ``min_cosine``. Identical vectors are linked, and duplicate rows count separately. A row with a null id or label,
    or with a null, empty, zero or non-finite vector, has no links and forms its own component.
    Other columns are ignored. Pairs are counted within each task and are never shuffled.
    """
    rows = _add_vector_digest(embeddings)
    distinct_vectors = _deduplicate_vectors(rows)

    def find_local_components(batches: Batches) -> Iterator[list]:
        for left, right in _iter_block_pairs(batches):
            yield _summarise_local_components(
                left, right, *_find_block_edges(left, right, min_cosine)[:2]
            )

    tiles = _assign_trees_to_tiles(
        _build_block_index(distinct_vectors, block), min_cosine
    )
    local_components = store(
        map_batches(tiles, find_local_components, "node long, links long, leader long"),
        "links",
    )
    link_counts = local_components.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = (
        distinct_vectors.join(link_counts, "node", "left")
        .join(
            connected_components(local_components.select("node", "leader")),
            "node",
            "left",
        )
        .withColumn("n_links", expr("coalesce(links, 0) + copies - 1"))
        .selectExpr(
            "digest", "first_id", "n_links", "coalesce(component, node) AS component"
        )
    )
    nodes = store(nodes, "components")
    component_ids = nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return (
        rows.join(join_parent(nodes, component_ids, "component"), "digest", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def find_similar_pairs(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    block: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Return similar pairs of distinct vectors as ``vec_a`` <= ``vec_b``, with their ``cosine`` similarity.

    Exact duplicates are represented by their smallest id.
    """
    distinct_vectors = _deduplicate_vectors(_add_vector_digest(embeddings))

    def find_partition_pairs(batches: Batches) -> Iterator[list]:
        for left, right in _iter_block_pairs(batches):
            left_indices, right_indices, cosines = _find_block_edges(
                left, right, min_cosine
            )
            yield [left.nodes[left_indices], right.nodes[right_indices], cosines]

    pairs = map_batches(
        _assign_trees_to_tiles(_build_block_index(distinct_vectors, block), min_cosine),
        find_partition_pairs,
        "a long, b long, cosine double",
    )
    for side in "ab":
        pairs = pairs.join(
            distinct_vectors.selectExpr(f"node AS {side}", f"first_id AS id_{side}"),
            side,
        )
    return pairs.selectExpr(
        "least(id_a, id_b) AS vec_a", "greatest(id_a, id_b) AS vec_b", "cosine"
    )


def _add_vector_digest(embeddings: DataFrame) -> DataFrame:
    """Add a ``digest`` of each row's label and vector, or null if the row is not valid for matching."""
    rows = embeddings.selectExpr(
        "bigint(vec_id)", "string(label)", "CAST(embedding AS array<double>) AS vector"
    )
    is_valid = (
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x <> 0)"
        " AND forall(vector, x -> abs(x) < double('infinity'))"
    )
    digest = "struct(xxhash64(label, vector) AS high, xxhash64(size(vector), vector, label) AS low)"
    return rows.selectExpr("*", f"IF({is_valid}, {digest}, NULL) AS digest")


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    """Deduplicate vectors and assign ``node`` ids that are contiguous within each ``space`` and orthant."""
    distinct_vectors = (
        rows.filter("digest IS NOT NULL")
        .groupBy(
            "digest", concat_ws(":", size("vector"), "label").alias("space"), "vector"
        )
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
    )
    orthant = expr("transform(slice(vector, 1, 64), x -> x > 0)")
    return add_global_rank(distinct_vectors, "space", orthant, "digest")[
        0
    ].withColumnRenamed("rank", "node")


def _build_block_index(distinct_vectors: DataFrame, block: int) -> DataFrame:
    """Return each block's ``tree``, bounding balls (``outline``), ``space``, ``shelf`` and first node (``number``)."""
    members = distinct_vectors.selectExpr(
        "space", f"node div {block} AS block", "node", "copies", "vector"
    )
    partitioned = members.repartition("space", "block").sortWithinPartitions(
        "space", "block", "node"
    )
    schema = f"space string, number long, outline array<struct<centre: array<double>, radius: double>>, tree {_TREE_SCHEMA}"
    trees = store(map_batches(partitioned, _build_trees, schema), "cover-trees")
    trees_per_bucket = (
        f"greatest(1, {SHELF_BYTES // (8 * block)} div size(outline[0].centre))"
    )
    return trees.withColumn("shelf", expr(f"number div {block} div {trees_per_bucket}"))


def _find_candidate_block_pairs(trees: DataFrame, min_cosine: float) -> DataFrame:
    """Return the (``first``, ``second``) tree pairs whose bounding balls are in range, with their ``tile``.

    A tile is a pair of buckets. The join key includes ``shelf``, so a large label is spread over one task per bucket.
    """
    last_buckets = trees.groupBy("space").agg(F.max("shelf").alias("last_shelf"))
    left_bounds = join_parent(trees.drop("tree"), last_buckets, "space").selectExpr(
        "space",
        "shelf AS home",
        "number AS first",
        "outline AS ours",
        "explode(sequence(shelf, last_shelf)) AS shelf",
    )
    right_bounds = trees.selectExpr(
        "space", "shelf", "number AS second", "outline AS theirs"
    )
    distance = "sqrt(aggregate(zip_with(a.centre, b.centre, (x, y) -> (x - y) * (x - y)), 0D, (sum, x) -> sum + x))"
    is_candidate = f"exists(ours, a -> exists(theirs, b -> {distance} <= a.radius + b.radius + {_cosine_to_distance(min_cosine) + DISTANCE_TOLERANCE}))"
    return (
        left_bounds.join(right_bounds, ["space", "shelf"])
        .filter(f"first <= second AND {is_candidate}")
        .selectExpr("xxhash64(space, home, shelf) AS tile", "first", "second")
    )


def _assign_trees_to_tiles(trees: DataFrame, min_cosine: float) -> DataFrame:
    """Replicate each ``tree`` once per ``tile`` that needs it, sorted after the trees listed in its ``partners``."""
    pair_endpoints = _find_candidate_block_pairs(trees, min_cosine).selectExpr(
        "tile", "stack(2, first, second, second, NULL) AS (number, other)"
    )
    members = pair_endpoints.groupBy("tile", "number").agg(
        collect_list("other").alias("partners")
    )
    partitioned = members.join(trees.select("number", "tree"), "number").repartition(
        "tile"
    )
    return partitioned.sortWithinPartitions("tile", desc("number")).select(
        "tile", "number", "partners", "tree"
    )


def _build_trees(batches: Batches) -> Iterator[list]:
    def iter_vector_rows() -> Iterator[tuple]:
        for batch in batches:
            *keys, vectors = batch.columns
            yield from zip(
                *(column.to_pylist() for column in keys),
                vectors.to_numpy(zero_copy_only=False),
            )

    for (space, _), members in groupby(iter_vector_rows(), key=itemgetter(0, 1)):
        *_, nodes, copies, vectors = zip(*members)
        # Scaling by a power of two preserves cosine similarity and prevents overflow or underflow when squaring.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        points = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        tree = build_cover_tree(points)
        bounding_balls = [
            (points[tree.centre[node]], tree.radius[node])
            for node in tree.outline(_BOUNDING_NODES)
        ]
        yield [
            [space],
            [nodes[0]],
            [bounding_balls],
            [(nodes, copies, vectors.tobytes(), *tree)],
        ]


def _iter_block_pairs(batches: Batches) -> Iterator[tuple[_Block, _Block]]:
    rows = (row for batch in batches for row in zip(*batch.columns))
    for _, members in groupby(rows, key=lambda row: row[0].as_py()):
        blocks_by_id = {}
        for _, block_id, candidate_ids, tree in members:
            blocks_by_id[block_id.as_py()] = left = _Block.of(tree)
            yield from (
                (left, blocks_by_id[candidate_id])
                for candidate_id in candidate_ids.as_py()
            )


def _find_block_edges(
    left: _Block, right: _Block, min_cosine: float
) -> list[np.ndarray]:
    """Return the left index, right index and cosine similarity of each edge from a lower to a higher node id."""
    edge_batches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for batch in find_pairs_within_radius(
        left.tree,
        left.points,
        right.tree,
        right.points,
        _cosine_to_distance(min_cosine),
    ):
        pairs = np.array(batch)[:, left.nodes[batch[0]] < right.nodes[batch[1]]]
        for start in range(0, pairs.shape[1], _PAIR_BATCH_SIZE):
            a, b = pairs[:, start : start + _PAIR_BATCH_SIZE]
            cosines = np.einsum("ij,ij->i", left.vectors[a], right.vectors[b]) / (
                left.norms[a] * right.norms[b]
            )
            edge_batches.append(
                tuple(values[cosines >= min_cosine] for values in (a, b, cosines))
            )
    return [np.concatenate(values) for values in zip(*edge_batches)]


def _summarise_local_components(
    left: _Block, right: _Block, left_indices: np.ndarray, right_indices: np.ndarray
) -> list[np.ndarray]:
    """Return each linked node in a block pair, with its linked row count and the root of its local component."""
    nodes = np.concatenate([left.nodes, right.nodes])
    copies = np.concatenate([left.copies, right.copies])
    endpoints = (left_indices, right_indices + len(left.nodes))
    link_counts, parents = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    for src, dst in (endpoints, endpoints[::-1]):
        np.add.at(link_counts, src, copies[dst])
    while not np.array_equal(a := parents[endpoints[0]], b := parents[endpoints[1]]):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        parents = parents[parents]
    return [values[link_counts > 0] for values in (nodes, link_counts, nodes[parents])]


def _cosine_to_distance(min_cosine: float) -> float:
    """Convert a cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * min_cosine)
