"""Deduplicate identical, conflicting and updated records to one row per key.

These operators use aggregations rather than window functions. Partial aggregation reduces each key before
the shuffle, so a skewed key that holds a third of the table costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from tallymart.operators.joins import short_hash, split_by_hashes
from tallymart.session import materialize


def collapse_copies(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate to the minimum row per key, adding ``row_count`` and a conflicting row, if any, as ``rival``.

    A key's rows are identical if and only if its minimum and maximum rows are equal, treating nulls as equal.
    """
    return (
        rows.selectExpr(*key, "struct(*) AS row")
        .groupBy(*key)
        .agg(
            expr("min(row) AS least"),
            expr("max(row) AS greatest"),
            expr("count(*) AS row_count"),
        )
        .selectExpr(
            "least.*", "row_count", "IF(least = greatest, NULL, greatest) AS rival"
        )
    )


def collapse_stored_copies(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate like ``collapse_copies``, shuffling only possible duplicates. The input should be cheap to rescan."""
    candidates, unique_rows = split_duplicate_candidates(rows, key)
    unique_rows = unique_rows.withColumn("row_count", lit(1).cast("long"))
    return collapse_copies(candidates, key).unionByName(
        unique_rows, allowMissingColumns=True
    )


def split_duplicate_candidates(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates and rows with a unique key. Only hashes are shuffled."""
    hash_counts = rows.groupBy(short_hash(*key).alias("hash")).count()
    return split_by_hashes(
        rows,
        short_hash(*key),
        materialize(hash_counts.filter("count > 1").select("hash"), "repeats"),
    )


def get_latest_rows(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to the ``order`` columns. Also supports streaming DataFrames."""
    other_cols = [name for name in rows.columns if name not in order]
    latest = rows.groupBy(*key).agg(F.max(struct(*order, *other_cols)).alias("latest"))
    return latest.select(*(f"latest.{name}" for name in rows.columns))
