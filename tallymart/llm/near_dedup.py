"""Cluster near-duplicate documents: Order MinHash generates candidates and banded alignment verifies them.

Documents that share a sketch form an LSH bucket, whose pairs are never materialized. Each document is first
aligned with only its top candidate, which connects a duplicate group of any size in linear time. Only buckets
that still contain multiple clusters are then searched exhaustively, split into tiles of bounded size.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    row_number,
    xxhash64,
)

from tallymart.llm.alignment import max_edit_distance, are_similar
from tallymart.llm.batches import (
    Batches,
    select_id_and_text,
    map_batches,
    iter_rows,
    iter_column_slices,
)
from tallymart.llm.frames import store, unused_column_prefix
from tallymart.llm.order_minhash import (
    OrderMinHash,
    TwoScaleMinHash,
    hash_with_occurrence_index,
    hash_words,
)
from tallymart.operators.components import connected_components
from tallymart.operators.joins import join_parent

MIN_SIMILARITY = 0.8

# A tile is two blocks of about this many words each. A fixed overhead per member also bounds the member count.
WORDS_PER_BLOCK = 2**20
_MEMBER_WEIGHT = 256


class _BucketMember(NamedTuple):
    # Within a tile, side -1 is compared with side 1, and side 0 is compared with itself.
    side: int
    root: int
    words: np.ndarray


def cluster_near_duplicates(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    hasher: OrderMinHash = TwoScaleMinHash(),
    block_words: int = WORDS_PER_BLOCK,
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the smallest ID in its cluster) and ``kept`` (the two are equal).

    Two texts, compared in full, are linked if they share a sketch and ``1 - word edit distance / longer word count``
    is at least ``min_similarity``. Identical texts are always linked; null is treated as empty. Rows with the same ID
    are one document, so all their texts belong to one cluster. A row with a null ID is never linked: it has no
    cluster and is kept. Other columns are ignored.
    """
    texts = select_id_and_text(docs)
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    sketches = store(_compute_sketches(texts_with_id, hasher), "sketches")
    representatives = store(
        sketches.groupBy("digest").agg(F.min("doc_id").alias("node")), "originals"
    )
    members = _build_lsh_buckets(sketches, representatives)
    member_texts = store(
        join_parent(
            texts_with_id.toDF("node", "text"),
            members.select("node").distinct(),
            "node",
        ),
        "texts",
    )

    roots = _resolve_roots(_match_top_candidates(members, member_texts, min_similarity))
    clustered_members = members.join(roots, "node", "left").selectExpr(
        "bucket", "node", "weight", "coalesce(root, node) AS root"
    )
    tiles = _assign_members_to_tiles(
        store(clustered_members, "members"), block_words
    ).join(member_texts, "node")
    cross_cluster_edges = _find_edges_in_tiles(tiles, hasher, min_similarity)
    exact_duplicate_edges = sketches.join(representatives, "digest").select(
        "doc_id", "node"
    )

    components = store(
        connected_components(
            cross_cluster_edges.union(roots).union(exact_duplicate_edges)
        ),
        "classes",
    )
    cluster_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    clusters = join_parent(components, cluster_ids, "component").selectExpr(
        "node AS doc_id", "class_id"
    )
    return (
        texts.join(clusters, "doc_id", "left")
        .selectExpr("doc_id", "coalesce(class_id, doc_id) AS class_id")
        .withColumn("kept", expr("doc_id <=> class_id"))
    )


def remove_near_duplicates(
    docs: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Keep one row per cluster (the smallest ID) with all its columns. Rows with a null ID are deduplicated by text."""
    duplicate_ids = (
        cluster_near_duplicates(docs, min_similarity)
        .filter("NOT kept")
        .select("doc_id")
    )
    key_col, row_number_col = (
        unused_column_prefix(docs) + suffix for suffix in ("key", "place")
    )
    keyed = docs.withColumn(
        key_col, coalesce(col("doc_id").cast("long"), xxhash64("text"))
    )
    ranked = keyed.withColumn(
        row_number_col,
        row_number().over(Window.partitionBy(key_col).orderBy(xxhash64("text"))),
    )
    return (
        ranked.filter(col(row_number_col) == 1)
        .join(store(duplicate_ids.toDF(key_col), "copies"), key_col, "left_anti")
        .drop(key_col, row_number_col)
    )


def _compute_sketches(texts: DataFrame, hasher: OrderMinHash) -> DataFrame:
    def sketch_partition(batches: Batches) -> Iterator[list]:
        for doc_ids, digests, batch_texts in iter_column_slices(batches):
            word_hashes = [hash_words(text) for text in batch_texts]
            yield [
                doc_ids,
                digests,
                [len(hashes) + _MEMBER_WEIGHT for hashes in word_hashes],
                list(map(hasher.sketch, word_hashes)),
            ]

    texts_with_digest = texts.selectExpr("doc_id", "unhex(md5(text)) AS digest", "text")
    return map_batches(
        texts_with_digest,
        sketch_partition,
        "doc_id long, digest binary, weight long, sketch array<long>",
    )


def _build_lsh_buckets(sketches: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return a row per ``node`` in each ``bucket`` with multiple members, with the smallest node as ``pivot``.

    Exact duplicates are excluded.
    """
    distinct_sketches = sketches.withColumnRenamed("doc_id", "node").join(
        representatives, ["digest", "node"], "left_semi"
    )
    entries = distinct_sketches.selectExpr("explode(sketch) AS bucket", "node")
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), count("*").alias("size"))
        .filter("size > 1")
    )
    members = entries.join(store(shared_buckets.drop("size"), "buckets"), "bucket")
    weights = sketches.groupBy(col("doc_id").alias("node")).agg(
        F.max("weight").alias("weight")
    )
    return store(join_parent(members, weights, "node"), "members")


def _match_top_candidates(
    members: DataFrame, texts: DataFrame, min_similarity: float
) -> DataFrame:
    """Align each document with the most frequent pivot among its buckets, and return the pairs that match."""

    def verify_partition(batches: Batches) -> Iterator[list]:
        for nodes, pivots, node_texts, pivot_texts in iter_column_slices(batches):
            pairs = (
                (hash_words(a).tolist(), hash_words(b).tolist())
                for a, b in zip(node_texts, pivot_texts)
            )
            yield [nodes, pivots, [are_similar(a, b, min_similarity) for a, b in pairs]]

    pivot_counts = members.filter("node <> pivot").groupBy("node", "pivot").count()
    top_candidates = pivot_counts.groupBy("node").agg(
        expr("min(struct(-count, pivot)).pivot AS pivot")
    )
    pairs = top_candidates.join(texts, "node").join(
        texts.toDF("pivot", "pivot_text"), "pivot"
    )
    aligned = map_batches(
        pairs.select("node", "pivot", "text", "pivot_text"),
        verify_partition,
        "node long, root long, ok boolean",
    )
    return aligned.filter("ok").select("node", "root").distinct()


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Resolve each ``node`` of a forest to its ``root`` by pointer jumping, doubling the distance on each pass."""
    while True:
        parents = store(parents, "parents")
        grandparents = parents.toDF("root", "above")
        if parents.join(grandparents, "root", "left_semi").isEmpty():
            return parents
        parents = parents.join(grandparents, "root", "left").selectExpr(
            "node", "coalesce(above, root) AS root"
        )


def _assign_members_to_tiles(members: DataFrame, block_words: int) -> DataFrame:
    """Assign the members of multi-cluster buckets to tiles so that every cross-cluster pair shares a tile.

    If the largest cluster exceeds one block, it gets dedicated blocks, numbered after the ``mixed`` ones. The
    dedicated blocks do not need to be compared with each other.
    """
    cluster_weights = members.groupBy("bucket", "root").agg(
        F.sum("weight").alias("weight")
    )
    oversized_weight = f"IF(max(weight) > {block_words}, max(weight), 0)"
    layout = (
        cluster_weights.groupBy("bucket")
        .agg(
            count("*").alias("classes"),
            expr(
                f"IF({oversized_weight} > 0, max(struct(weight, root)).root, NULL) AS largest"
            ),
            expr(f"ceil((sum(weight) - {oversized_weight}) / {block_words}) AS mixed"),
            expr(f"ceil({oversized_weight} / {block_words}) AS uniform"),
        )
        .filter("classes > 1")
    )
    block = expr(
        "IF(root = largest, mixed + pmod(xxhash64(node), uniform), pmod(xxhash64(node), mixed))"
    )
    other_blocks = expr("sequence(0L, mixed + IF(root = largest, 0, uniform) - 1)")
    tile_expr = "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile"
    return (
        join_parent(members, layout, "bucket")
        .select(
            "bucket",
            "node",
            "root",
            block.alias("block"),
            explode(other_blocks).alias("other"),
        )
        .selectExpr(
            tile_expr, "int(sign(block - other)) AS side", "bucket", "node", "root"
        )
    )


def _find_edges_in_tiles(
    tiles: DataFrame, hasher: OrderMinHash, min_similarity: float
) -> DataFrame:
    def find_partition_edges(batches: Batches) -> Iterator[list]:
        for (_, bucket), rows in groupby(iter_rows(batches), key=itemgetter(0, 1)):
            members = [
                _BucketMember(side, root, hash_words(text))
                for *_, side, root, text in rows
            ]
            if edges := list(
                _find_cross_cluster_edges(bucket, members, hasher, min_similarity)
            ):
                yield list(zip(*edges))

    tile_members = tiles.select("tile", "bucket", "side", "root", "text")
    return map_batches(
        tile_members.repartition("tile").sortWithinPartitions("tile", "bucket"),
        find_partition_edges,
        "a long, b long",
    )


def _find_cross_cluster_edges(
    bucket: int,
    members: Sequence[_BucketMember],
    hasher: OrderMinHash,
    min_similarity: float,
) -> Iterator[tuple[int, int]]:
    """Yield one edge per pair of clusters merged in a tile. Two texts are aligned only in their first shared bucket."""
    sides, roots, word_hashes = zip(
        *sorted(members, key=lambda member: len(member.words))
    )
    sides = np.array(sides)
    roots = np.array(roots)
    get_sketch = cache(lambda index: hasher.sketch(word_hashes[index]))
    for i, candidates in _filter_candidates_by_bitmap(word_hashes, min_similarity):
        for j in candidates[
            (sides[candidates] == -sides[i]) & (roots[candidates] != roots[i])
        ].tolist():
            if (
                roots[j] == roots[i]
                or get_sketch(i)[(get_sketch(i) == get_sketch(j)).argmax()] != bucket
            ):
                continue
            if are_similar(
                word_hashes[i].tolist(), word_hashes[j].tolist(), min_similarity
            ):
                yield int(roots[i]), int(roots[j])
                roots[roots == roots[i]] = roots[j]


def _filter_candidates_by_bitmap(
    texts: Sequence[np.ndarray], min_similarity: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Given texts sorted by length, yield each text's index with the indices of earlier texts that may be similar.

    Each word flips one bit of its text's bitmap, so an edit changes at most two bits, or one if it changes
    the length. Pairs whose bitmaps differ in more bits than the edit budget allows can be safely pruned.
    """
    lengths = np.array([len(words) for words in texts])
    max_edits = max_edit_distance(lengths, min_similarity)
    candidate_starts = np.searchsorted(lengths, lengths - max_edits).tolist()
    indices_with_candidates = (
        index for index, start in enumerate(candidate_starts) if start < index
    )
    for n_bits, indices in groupby(
        indices_with_candidates,
        key=lambda index: 64 << (len(texts[index]) // 16).bit_length(),
    ):
        indices = list(indices)
        offset = candidate_starts[indices[0]]
        candidate_texts = texts[offset : indices[-1] + 1]
        flip_counts = (
            np.bincount(hash_with_occurrence_index(words) % n_bits, minlength=n_bits)
            for words in candidate_texts
        )
        bitmaps = np.array(
            [np.packbits(counts % 2 == 1).view(np.uint64) for counts in flip_counts]
        )
        for index in indices:
            start = candidate_starts[index]
            hamming_distances = np.bitwise_count(
                bitmaps[start - offset : index - offset] ^ bitmaps[index - offset]
            ).sum(axis=1)
            yield index, start + np.flatnonzero(
                hamming_distances + (lengths[index] - lengths[start:index])
                <= 2 * max_edits[index]
            )
