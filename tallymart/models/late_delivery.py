"""Predict at approval time whether an order will miss its estimated delivery date."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    count,
    datediff,
    expr,
    lit,
    log1p,
    nanvl,
    radians,
    sin,
    sqrt,
)

from tallymart.functions.dates import key_date, key_month
from tallymart.models.classifier import fit_classifier, with_probability
from tallymart.operators.joins import join_parent
from tallymart.plans.star import Star
from tallymart.schema.gold import DELIVERY, ESTIMATE, PURCHASE
from tallymart.session import materialize
from tallymart.sources.warehouse import Warehouse

SELLER_RECORDS = "models.seller_records"
CLASSIFIER_NAME = "models.late_delivery"

EARTH_RADIUS_KM = 6371.0

# Smooth each seller's handling time with this many average orders, shrinking low-volume sellers towards the mean.
SELLER_PRIOR_ORDERS = 3

MONTH_FEATURES = {f"month_{month}": month for month in range(1, 13)}
FEATURES = (
    "promised_days",
    "approval_days",
    "distance_km",
    "distance_unknown",
    "log_sellers",
    "seller_delay",
    *MONTH_FEATURES,
)


def build_shipments(star: Star) -> DataFrame:
    """Return one row per order and seller, with the distance to the customer. Orders without lines get one row.

    ``is_late`` and ``handling_days`` are outcomes: they are used for training, never as scoring inputs.
    """
    origins = star.places().selectExpr(
        "zip_code_prefix AS seller_zip_code_prefix",
        "geolocation_lat AS origin_lat",
        "geolocation_lng AS origin_lng",
    )
    order_lines = join_parent(
        star.details("fact_sales", "dim_seller"),
        origins,
        "seller_zip_code_prefix",
        "left",
    )
    order_sellers = order_lines.select(
        star.order_column, "seller_id", "origin_lat", "origin_lng"
    ).distinct()
    return (
        star.orders("dim_order", "dim_geolocation")
        .join(order_sellers, star.order_column, "left")
        .select(
            "order_id",
            "seller_id",
            key_date(PURCHASE.key).alias("purchase_date"),
            key_date(DELIVERY.key).alias("delivery_date"),
            key_month(PURCHASE.key).alias("month"),
            datediff(key_date(ESTIMATE.key), key_date(PURCHASE.key)).alias(
                "promised_days"
            ),
            (col("hours_to_approve") / 24).alias("approval_days"),
            _haversine_km(
                "origin_lat", "origin_lng", "geolocation_lat", "geolocation_lng"
            ).alias("distance_km"),
            expr("days_to_carrier - days_to_approve AS handling_days"),
            "is_late",
        )
    )


@dataclass(frozen=True)
class LateDeliveryModel:
    """A late-delivery classifier with per-seller statistics on handling time (days from approval to carrier)."""

    classifier: PipelineModel
    seller_records: DataFrame

    @classmethod
    def fit(cls, shipments: DataFrame, cutoff: date) -> "LateDeliveryModel":
        """Train on orders delivered before ``cutoff``."""
        history = shipments.filter(col("delivery_date") < cutoff)
        overall = Window.partitionBy()
        seller_stats = materialize(
            history.dropna(subset=["seller_id", "handling_days"])
            .groupBy("seller_id")
            .agg(
                count("*").alias("handled"), F.sum("handling_days").alias("days_taken")
            )
            .withColumn(
                "usual_days",
                F.sum("days_taken").over(overall) / F.sum("handled").over(overall),
            ),
            "seller-records",
        )
        # Use leave-one-out seller stats to avoid leakage: at scoring time, an order isn't in its seller's history.
        train_df = join_parent(history, seller_stats, "seller_id", "left").withColumns(
            {
                "handled": expr("handled - int(handling_days IS NOT NULL)"),
                "days_taken": expr("days_taken - coalesce(handling_days, 0)"),
            }
        )
        return cls(
            fit_classifier(_build_order_features(train_df), FEATURES, "is_late"),
            seller_stats,
        )

    @classmethod
    def load(cls, warehouse: Warehouse) -> "LateDeliveryModel":
        seller_stats = warehouse.table(SELLER_RECORDS)
        return cls(PipelineModel.load(warehouse.marks[CLASSIFIER_NAME]), seller_stats)

    def save(self, warehouse: Warehouse) -> None:
        model_dir = warehouse.new_folder(CLASSIFIER_NAME)
        self.classifier.save(model_dir)
        warehouse.commit(
            {SELLER_RECORDS: warehouse.stage(SELLER_RECORDS, self.seller_records)},
            {CLASSIFIER_NAME: model_dir},
        )

    def score(self, shipments: DataFrame) -> DataFrame:
        """Return ``order_id``, ``is_late`` (null if unknown) and ``late_probability`` for each order."""
        orders = _build_order_features(
            join_parent(shipments, self.seller_records, "seller_id", "left")
        )
        scored = with_probability(self.classifier, orders, "late_probability")
        return scored.select("order_id", "is_late", "late_probability")


def _build_order_features(shipments: DataFrame) -> DataFrame:
    """Build order-level features, taking the maximum delay and distance since delivery depends on every seller."""
    delay = expr(
        f"(days_taken - handled * usual_days) / (handled + {SELLER_PRIOR_ORDERS})"
    )
    return (
        shipments.groupBy(
            "order_id", "is_late", "month", "promised_days", "approval_days"
        )
        .agg(
            F.max("distance_km").alias("distance_km"),
            F.max("distance_km").isNull().cast("int").alias("distance_unknown"),
            log1p(count("seller_id")).alias("log_sellers"),
            F.max(coalesce(delay, lit(0.0))).alias("seller_delay"),
        )
        .fillna(0.0, ["distance_km"])
        .withColumns(
            {
                name: (col("month") == month).cast("int")
                for name, month in MONTH_FEATURES.items()
            }
        )
    )


def _haversine_km(*coordinates: str) -> Column:
    """Return the haversine distance between two points, or null unless all four coordinates are finite."""
    lat_a, lng_a, lat_b, lng_b = map(radians, coordinates)
    haversine = (
        sin((lat_b - lat_a) / 2) ** 2
        + cos(lat_a) * cos(lat_b) * sin((lng_b - lng_a) / 2) ** 2
    )
    return nanvl(2 * EARTH_RADIUS_KM * asin(sqrt(haversine)), lit(None))
