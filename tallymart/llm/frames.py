"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    xxhash64,
)

from tallymart.session import materialize, while_set

_MAX_ID = 2**63 - 1


def store(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the shared scratch directory, clean up its shuffle files, and read it back."""
    with while_set(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df, label)


def add_global_rank(df: DataFrame, *order_by: str | Column) -> tuple[DataFrame, int]:
    """Materialize a DataFrame with a 1-based global ``rank``, and return it with its row count.

    ``order_by`` must have no ties. Rows are range-partitioned, and only partition sizes are collected to the driver.
    """
    sorted_df = store(
        df.orderBy(*order_by).withColumn("rank", monotonically_increasing_id()), "ranks"
    )
    partition_expr = "int(shiftright(rank, 33))"
    row_index_expr = f"rank % {2**33}"
    sizes = dict(sorted_df.groupBy(expr(partition_expr)).count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=1,
    )
    rank = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_expr}] + {row_index_expr}"
    )
    return sorted_df.withColumn("rank", rank), sum(sizes.values())


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a sort key that orders rows by id, nulls last. Rows share a key only if their id and content match."""
    row_id = coalesce(col(id_column).cast("long"), lit(_MAX_ID))
    return struct(row_id.alias("id"), xxhash64(*content_columns).alias("variant"))


def unused_column_prefix(df: DataFrame) -> str:
    """Return a prefix that no existing column name starts with."""
    prefix = "note"
    while any(column.lower().startswith(prefix) for column in df.columns):
        prefix += "_"
    return prefix


def join_lookup_value(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join a (key, value) lookup table, and return the result with the generated name of the value column.

    Lookup tables grow with the corpus and their Parquet size understates their size in memory, so they are
    never broadcast.
    """
    value_column = unused_column_prefix(df)
    lookup_df = lookup_df.toDF(f"{value_column}key", value_column).hint("merge")
    return (
        df.join(lookup_df, join_key == col(f"{value_column}key"), "left").drop(
            f"{value_column}key"
        ),
        value_column,
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: func(bound))[0]
