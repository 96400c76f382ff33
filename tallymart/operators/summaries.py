"""Single-pass counts and summary aggregations."""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tallymart.operators.joins import sequence_bucket
from tallymart.sources.literals import create_literal_df

# Number of aggregation groups that fit in a few hundred MB of task memory.
GROUPS_PER_TASK = 1_000_000

# A (table name, column name) pair.
ColumnRef = tuple[str, str]


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), parts)


def compute_summary_rows(
    df: DataFrame, summaries: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Return one row per mapping of column names to aggregates, computed in a single scan."""
    structs = [
        struct(*(value.alias(name) for name, value in summary.items()))
        for summary in summaries
    ]
    return df.agg(array(*structs).alias("summaries")).select(inline("summaries"))


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for one or more tables, including empty ones, in a single stage."""
    spark = next(iter(tables.values())).sparkSession
    table_names = create_literal_df(
        spark, enumerate(tables), "position int, table_name string"
    )
    tagged = union_all(
        df.selectExpr(f"{position} AS position")
        for position, df in enumerate(tables.values())
    )
    counts = table_names.join(tagged.groupBy("position").count(), "position", "left")
    return counts.selectExpr("table_name", "coalesce(count, 0) AS row_count")


def repartition_for_aggregation(
    df: DataFrame, partition_cols: Sequence[str], max_groups: int
) -> DataFrame:
    """Repartition by ``partition_cols`` into enough partitions to aggregate up to ``max_groups`` groups.

    Adaptive query execution sizes tasks by input bytes and does not account for rows being expanded afterwards.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(parallelism, max_groups // GROUPS_PER_TASK + 1), *partition_cols
    )


def aggregate_key_groups(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return ``row_count``, ``distinct_keys`` and any extra aggregates for disjoint groups of keys.

    If the last key column is an integer, keys are packed into 64-bit bitmaps for the shuffle. Null is treated as a
    regular value, and ``is_complete`` is true for groups whose keys contain no nulls.
    """
    *leading_cols, last_col = key
    is_integral = isinstance(df.schema[last_col].dataType, IntegralType)
    word_index, bit_mask = (
        _word_and_bit(last_col) if is_integral else (col(last_col), None)
    )
    distinct_count = (
        coalesce(bit_count(bit_or(bit_mask)), lit(1)) if is_integral else lit(1)
    )
    count_exprs = (count("*").alias("row_count"), distinct_count.alias("distinct_keys"))
    groups = df.groupBy(*leading_cols, word_index.alias("_word")).agg(
        *count_exprs, *aggregates
    )
    is_complete = " AND ".join(
        f"{name} IS NOT NULL" for name in (*leading_cols, "_word")
    )
    return groups.withColumn("is_complete", expr(is_complete)).drop(
        *leading_cols, "_word"
    )


def count_keys_by_side(sides: Sequence[DataFrame], numbered: bool = False) -> DataFrame:
    """Return the row count per side (``rows_0``, ``rows_1``, ...) for every key found in any side.

    Each side must contain only its key columns. One shuffle of counts replaces all anti joins between
    the sides, and partial aggregation reduces a skewed key to one row per task.

    Set ``numbered`` if the key ends in a sequence number that is unique within a parent. Partial aggregation would
    not reduce such rows, so they are repartitioned by parent and ``sequence_bucket`` instead.
    """
    key = [f"key_{position}" for position in range(len(sides[0].columns))]
    tagged = union_all(
        side.toDF(*key).withColumn("side", lit(index))
        for index, side in enumerate(sides)
    )
    count_exprs = (
        expr(f"count_if(side = {index}) AS rows_{index}") for index in range(len(sides))
    )
    if not numbered:
        return tagged.groupBy(*key).agg(*count_exprs)
    repartitioned = tagged.withColumn("run", sequence_bucket(key[-1])).repartition(
        *key[:-1], "run"
    )
    return repartitioned.groupBy(*key, "run").agg(*count_exprs).drop("run")


def find_covered_links(
    tables: Mapping[str, DataFrame],
    links: Mapping[Hashable, tuple[ColumnRef, ColumnRef]],
) -> dict[Hashable, tuple[int, int]]:
    """Return the child's non-null and null counts for each (parent, child) link with no orphaned foreign keys.

    The columns must be integers, which are packed into 64-bit bitmaps for the shuffle. Each table is scanned once,
    regardless of how many links reference it.
    """
    if not links:
        return {}
    parents = list(dict.fromkeys(parent for parent, _ in links.values()))
    sides = [*((parent, parent) for parent in parents), *links.values()]
    key_exprs = defaultdict(list)
    for side, (parent, (name, column)) in enumerate(sides):
        key_exprs[name].append(
            f"struct({parents.index(parent)} AS parent, {side} AS side, bigint({column}) AS key)"
        )
    word_index, bit_mask = _word_and_bit("key")
    parent_bits = expr("bit_or(IF(side = parent, bits, 0))").over(
        Window.partitionBy("parent", "word")
    )
    side_stats = (
        union_all(
            tables[name].selectExpr(f"inline(array({', '.join(exprs)}))")
            for name, exprs in key_exprs.items()
        )
        .groupBy("parent", "side", word_index.alias("word"))
        .agg(bit_or(bit_mask).alias("bits"), count("*").alias("n"))
        .withColumn("known", parent_bits)
        .groupBy("side")
        .agg(
            expr("count_if((bits & ~known) <> 0) AS lacking"),
            expr("sum(IF(word IS NULL, 0, n)) AS values"),
            expr("sum(IF(word IS NULL, n, 0)) AS nulls"),
        )
    )
    counts_by_side = {side: counts for side, *counts in side_stats.collect()}
    covered_links = {}
    for side, link in enumerate(links, start=len(parents)):
        orphan_word_count, non_null_count, null_count = counts_by_side.get(
            side, (0, 0, 0)
        )
        if not orphan_word_count:
            covered_links[link] = non_null_count, null_count
    return covered_links


def fingerprint(df: DataFrame) -> str:
    """Return a content fingerprint that is independent of row order."""
    return fingerprint_of_hashes(df.select(xxhash64(to_json(struct("*")))))


def fingerprint_of_hashes(hashes: DataFrame) -> str:
    """Return an order-independent fingerprint from the count and sum of per-row hashes."""
    row_count, hash_sum = (
        hashes.toDF("hash")
        .selectExpr("count(*)", "sum(CAST(hash AS decimal(28,0)))")
        .first()
    )
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"


def _word_and_bit(column: str) -> tuple[Column, Column]:
    """Return the word index and bit mask of an integer in a bitmap of 64-bit words."""
    return expr(f"shiftright(bigint({column}), 6)"), expr(
        f"shiftleft(1L, int({column} & 63))"
    )
