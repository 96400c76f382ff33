"""Surrogate keys that are dense, deterministic and never reassigned."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, row_number, xxhash64

from tallymart.session import materialize

# Enough buckets to saturate a large cluster, while keeping the table of bucket counts at 1 MB.
KEY_BUCKETS = 65536


def assign_surrogate_keys(
    df: DataFrame, natural_key: Sequence[str], surrogate_col: str, after: int = 0
) -> DataFrame:
    """Assign consecutive surrogate keys from ``after + 1`` to rows that are unique on ``natural_key``.

    Rows are ranked within hash buckets, then offset by the row count of the preceding buckets. The
    result depends only on the set of natural keys, not on input order, partitioning or task retries.
    """
    bucketed = df.withColumn("_bucket", pmod(xxhash64(*natural_key), lit(KEY_BUCKETS)))
    preceding_count = F.sum("count").over(Window.orderBy("_bucket")) - col("count")
    offsets = (
        bucketed.groupBy("_bucket")
        .count()
        .select("_bucket", (preceding_count + after).alias("_offset"))
    )
    return (
        bucketed.withColumn(
            "_rank",
            row_number().over(Window.partitionBy("_bucket").orderBy(*natural_key)),
        )
        .join(broadcast(offsets), "_bucket")
        .select(expr("_offset + _rank").alias(surrogate_col), *df.columns)
    )


def extend_surrogate_keys(
    df: DataFrame,
    natural_key: Sequence[str],
    surrogate_col: str,
    existing: DataFrame,
    after: int,
) -> DataFrame:
    """Reuse the surrogate keys in ``existing`` and assign new ones from ``after + 1`` to unmatched rows."""
    natural_key = list(natural_key)
    existing = existing.select(surrogate_col, *natural_key)
    # Key assignment reads its input twice, so materialize to avoid recomputing this join.
    new_keys = materialize(
        df.select(natural_key).join(existing, natural_key, "left_anti"), "keys"
    )
    return df.join(
        existing.union(
            assign_surrogate_keys(new_keys, natural_key, surrogate_col, after)
        ),
        natural_key,
    )


def add_row_number_by_time(
    df: DataFrame, key: str, time_col: str, output_col: str
) -> DataFrame:
    """Number each key's rows from 1 by their distinct timestamps, nulls first. Ranks per hour to limit skew."""
    hourly = df.withColumn(
        "_hour",
        expr(
            f"coalesce(unix_date(date({time_col})) * 24 + hour({time_col}), {-(2**31)})"
        ),
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(key).orderBy("_hour")
    ) - col("count")
    offsets = (
        hourly.groupBy(key, "_hour")
        .count()
        .select(key, "_hour", preceding_count.alias("_offset"))
    )
    return (
        hourly.withColumn(
            "_rank",
            row_number().over(Window.partitionBy(key, "_hour").orderBy(time_col)),
        )
        .join(offsets, [key, "_hour"])
        .select(*df.columns, expr("_offset + _rank").alias(output_col))
    )
