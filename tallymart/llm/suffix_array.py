"""Distributed suffix and longest common prefix (LCP) arrays, built by prefix doubling (Manber and Myers, 1993)."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lead, lit

from tallymart.llm.frames import add_global_rank, store

# An interval may span much of the array, so the array is scanned in blocks of this many ranks.
BLOCK_RANKS = 2**16


class SuffixArray(NamedTuple):
    """Suffix ranks and LCP values. Identical suffixes share one rank, so duplicates do not grow the array."""

    # The input rows, each with the ``rank`` of the suffix starting there.
    suffixes: DataFrame
    # One row per ``rank``, where ``lcp`` is the length of its common prefix with the previous rank.
    lcp: DataFrame


def build_suffix_array(symbols: DataFrame, depth: float = math.inf) -> SuffixArray:
    """Sort all suffixes of multiple sequences, given as rows of ``sequence``, ``offset`` and a positive ``symbol``.

    Each pass doubles the prefix length and ranks prefixes by the ranks of their two halves. Iteration stops when
    the ranks converge or all LCP intervals up to ``depth`` are final; suffixes still tied at that point are treated
    as equal. Only distinct rank pairs are sorted, so frequent prefixes do not skew the sort. Every pass is
    materialized.
    """
    sequence_window = Window.partitionBy("sequence").orderBy("offset")
    suffixes = symbols.withColumnRenamed("symbol", "rank")
    prev_rank_count = 0
    levels = []
    while True:
        tail = lead("head", 2 ** len(levels), 0).over(sequence_window)
        half_ranks = store(
            suffixes.withColumnRenamed("rank", "head").withColumn("tail", tail),
            "suffixes",
        )
        ranked_pairs, rank_count = add_global_rank(
            half_ranks.select("head", "tail").distinct(), "head", "tail"
        )
        suffixes = half_ranks.join(ranked_pairs, ["head", "tail"]).drop("head", "tail")
        levels.append(ranked_pairs)
        if rank_count == prev_rank_count or 2 ** len(levels) >= depth:
            adjacent_ranks = symbols.sparkSession.range(rank_count).selectExpr(
                "id + 1 AS rank", "id AS a", "id + 1 AS b"
            )
            return SuffixArray(suffixes, _compute_lcp(adjacent_ranks, levels))
        prev_rank_count = rank_count


def add_lcp_intervals(prefixes: DataFrame, lcp: DataFrame) -> DataFrame:
    """Add the LCP ``interval`` of the first ``length`` symbols of the suffix at ``rank``.

    Two prefixes are equal if and only if their intervals are equal. An interval begins at a rank whose LCP with
    the previous rank is less than ``length``. ``prefixes`` must include every occurrence of each prefix it lists.
    """
    entries = (
        prefixes.select("rank", "length")
        .distinct()
        .join(lcp, "rank")
        .selectExpr(
            "rank",
            "length",
            f"rank div {BLOCK_RANKS} AS block",
            "IF(lcp < length, rank, NULL) AS begin",
        )
    )
    block_window = Window.partitionBy("length", "block").orderBy("rank")
    entries = store(
        entries.withColumn("begin", F.max("begin").over(block_window)), "intervals"
    )
    prior_blocks_window = (
        Window.partitionBy("length")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_carryover = (
        entries.groupBy("length", "block")
        .agg(F.max("begin").alias("last_begin"))
        .select(
            "length",
            "block",
            F.max("last_begin").over(prior_blocks_window).alias("carried"),
        )
    )
    intervals = entries.join(block_carryover, ["length", "block"]).selectExpr(
        "rank",
        "length",
        "struct(length, coalesce(begin, carried) AS begin) AS interval",
    )
    return prefixes.join(intervals, ["rank", "length"])


def _compute_lcp(adjacent_ranks: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """Compute the LCP of adjacent ranks by traversing the doubling levels in reverse.

    If the first halves match, add their length and descend into the second halves; otherwise descend into the first.
    """
    comparisons = adjacent_ranks.withColumn("lcp", lit(0))
    for level, ranked_pairs in reversed(list(enumerate(levels))):
        for side in "ab":
            half_ranks = ranked_pairs.selectExpr(
                f"rank AS {side}", f"head AS head_{side}", f"tail AS tail_{side}"
            )
            comparisons = comparisons.join(half_ranks, side, "left")
        comparisons = comparisons.selectExpr(
            "rank",
            f"lcp + IF(head_a = head_b, {2**level}, 0) AS lcp",
            *(
                f"IF(head_a = head_b, tail_{side}, head_{side}) AS {side}"
                for side in "ab"
            ),
        )
    return comparisons.select("rank", "lcp")
