"""Delivery delay analysis by shipping lane."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, avg, col, cos, count, sin, sqrt

from tallymart.functions.labels import DELIVERY_LIMIT_DAYS
from tallymart.operators.joins import join_parent
from tallymart.plans.star import VirtualStar
from tallymart.schema.gold import APPROVAL, CARRIER, DELIVERY, PURCHASE

EARTH_RADIUS_KM = 6371

PHASES = {
    "approval": (PURCHASE, APPROVAL),
    "handling": (APPROVAL, CARRIER),
    "transit": (CARRIER, DELIVERY),
}


def slow_delivery_causes(star: VirtualStar) -> DataFrame:
    """Return average hours per phase and average distance by seller state, customer state and ``very_slow`` flag.

    A shipment is a distinct (order, seller) pair with both carrier handoff and delivery timestamps. Requires
    full order timestamps, which are available in the silver layer but not in gold.
    """
    shipments = star.details("fact_sales", "dim_seller").select(
        "order_id", "seller_id", "seller_zip_code_prefix"
    )
    delivered_orders = star.orders("dim_customer").dropna(
        subset=[CARRIER.time, DELIVERY.time]
    )
    joined = join_parent(shipments.distinct(), delivered_orders, "order_id")
    for prefix, role in (("from", "seller"), ("to", "customer")):
        coords_expr = (
            "struct(radians(geolocation_lat) AS lat, radians(geolocation_lng) AS lng)"
        )
        locations = star.places().selectExpr(
            f"zip_code_prefix AS {role}_zip_code_prefix",
            f"upper(geolocation_state) AS {prefix}_state",
            f"IF(abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180, {coords_expr}, NULL) AS {role}",
        )
        joined = join_parent(
            joined, locations, f"{role}_zip_code_prefix", "left"
        ).fillna({f"{prefix}_state": "unknown"})
    is_very_slow = col("delivery_days") > DELIVERY_LIMIT_DAYS
    return joined.groupBy(
        "from_state", "to_state", is_very_slow.alias("very_slow")
    ).agg(
        count("*").alias("shipments"),
        *(
            avg(_hours_between(start.time, end.time)).alias(f"{name}_hours")
            for name, (start, end) in PHASES.items()
        ),
        avg(_great_circle_km(col("seller"), col("customer"))).alias("distance_km"),
    )


def _hours_between(start: str, end: str) -> Column:
    return (col(end) - col(start)).cast("decimal(24,6)").cast("double") / 3600


def _great_circle_km(a: Column, b: Column) -> Column:
    haversine = (
        sin((a.lat - b.lat) / 2) ** 2
        + cos(a.lat) * cos(b.lat) * sin((a.lng - b.lng) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))
