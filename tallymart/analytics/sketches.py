"""Approximate aggregations using bounded-size sketches, for metrics that are expensive to compute exactly."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from tallymart.functions.amounts import MONEY_TYPE
from tallymart.functions.dates import key_year, key_year_month
from tallymart.functions.labels import is_delivered, segment
from tallymart.plans.star import Star
from tallymart.schema.gold import PURCHASE

# HyperLogLog sketches with 2^14 registers use at most 16 KB and have a relative error of about 0.8%.
SKETCH_LOG_REGISTERS = 14

# A quantile's rank error is at most the order count divided by this value.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_buyer_sketches(star: Star) -> DataFrame:
    """Return the delivered order count and an HLL sketch of buyers per purchase month and segment."""
    return (
        star.orders("dim_customer")
        .filter(is_delivered())
        .groupBy(key_year_month(PURCHASE.key).alias("year_month"), segment())
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg(xxhash64("customer_unique_id"), SKETCH_LOG_REGISTERS).alias(
                "buyers"
            ),
        )
    )


def estimate_buyers_by_period(sketches_df: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct buyers per month, per year and overall, by and across segments."""
    return (
        sketches_df.withColumn(
            "period", expr("explode(array(year_month, left(year_month, 4), 'ALL'))")
        )
        .withColumn("segment", expr("explode(array(segment, 'ALL'))"))
        .groupBy("period", "segment")
        .agg(
            F.sum("orders").alias("orders"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_customers"),
        )
    )


def order_value_quantiles(star: Star) -> DataFrame:
    """Return approximate p50, p90 and p99 order values per year and segment, without interpolation."""
    cents = (col("order_total") * 100).cast("long")
    quantiles = percentile_approx(cents, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        star.delivered_baskets("dim_customer")
        .groupBy(key_year(PURCHASE.key).alias("year"), segment())
        .agg(
            count("*").alias("orders"),
            *(
                (quantiles[index] * Decimal("0.01")).cast(MONEY_TYPE).alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )
