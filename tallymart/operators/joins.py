"""Skew-resistant joins and key-based row filters."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    expr,
    shiftrightunsigned,
    xxhash64,
)

# Limits the broadcast table to about 250 MB.
MAX_BROADCAST_HASHES = 4_000_000

# Number of consecutive lines or payments of an order that are shuffled to the same partition.
SEQUENCE_BUCKET_SIZE = 16


def join_parent(
    rows: DataFrame, parent: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a parent table that is unique on ``key``, adding only the columns that ``rows`` lacks.

    Adaptive query execution (AQE) splits a skewed key across tasks only if both sides come directly from
    a shuffle. If the parent has just been grouped or joined by the key, Spark would reuse that
    partitioning instead, so the parent's join key is wrapped in a no-op expression to hide it.
    """
    existing_cols = set(rows.columns)
    new_cols = [name for name in parent.columns if name not in existing_cols]
    return rows.join(
        parent.selectExpr(f"greatest({key}, {key}) AS {key}", *new_cols), key, how
    )


def sequence_bucket(number: str) -> Column:
    """Return the range bucket of a line or payment sequence number.

    Partitioning by order and bucket keeps consecutive rows together, so their shared values compress well in the
    shuffle. A very large order is still spread across many tasks.
    """
    return expr(f"{number} div {SEQUENCE_BUCKET_SIZE}")


def join_on_sequence_key(
    rows: DataFrame, other: DataFrame, parent_col: str, number: str
) -> DataFrame:
    """Left join on a parent id and a sequence number, shuffling by the id and the number's ``sequence_bucket``."""
    other = other.withColumnsRenamed({parent_col: "_parent", number: "_number"})
    same_bucket = (col(parent_col) == col("_parent")) & (
        sequence_bucket(number) == sequence_bucket("_number")
    )
    # Use between() because an equality predicate would become part of the shuffle key.
    same_number = col(number).between(col("_number"), col("_number"))
    return rows.join(other, same_bucket & same_number, "left").drop(
        "_parent", "_number"
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all of its columns, using null-safe equality.

    Pass materialized keys so that Spark knows their size and can avoid shuffling ``rows`` when they are small.
    """
    return _null_safe_join(rows, keys, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match no row of ``keys``, using null-safe equality."""
    return _null_safe_join(rows, keys, "left_anti")


def look_up(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply ``semi_join`` to a large table and materialized keys, prefiltering so only likely matches are shuffled."""
    return semi_join(split_by_keys(rows, keys)[0], keys)


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches on the first column of the materialized ``keys``."""
    first_col = keys.columns[0]
    hashes = keys.select(
        short_hash(col(first_col).try_cast(rows.schema[first_col].dataType))
    )
    return split_by_hashes(rows, short_hash(first_col), hashes)


def split_by_hashes(
    rows: DataFrame, row_hash: Column, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose hash may be in the materialized ``hashes`` and the rest, without shuffling either.

    Hashes can be broadcast even when the keys are too large. Above ``MAX_BROADCAST_HASHES``, every row is a possible match.
    """
    lookup = hashes.toDF("_hash")
    (hash_count,) = lookup.agg(approx_count_distinct("_hash")).first()
    if hash_count > MAX_BROADCAST_HASHES:
        return rows, rows.limit(0)
    lookup = broadcast(lookup.distinct())
    join_condition = row_hash == col("_hash")
    return rows.join(lookup, join_condition, "left_semi"), rows.join(
        lookup, join_condition, "left_anti"
    )


def short_hash(*columns: Column | str) -> Column:
    """Return a null-safe 40-bit hash of the columns. Collisions are rare but possible."""
    return shiftrightunsigned(xxhash64(*columns), 24)


def _null_safe_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    renamed_keys = keys.toDF(*(f"_wanted_{name}" for name in keys.columns))
    join_condition = reduce(
        and_, (col(name).eqNullSafe(col(f"_wanted_{name}")) for name in keys.columns)
    )
    return rows.join(renamed_keys, join_condition, how)
