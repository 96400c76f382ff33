"""Jobs that fit models to the data in a source directory. Predictive models are scored on a held-out year."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymart.models import (
    clusters,
    demand,
    discounts,
    late_delivery,
    linkage,
    repeat_purchase,
    review_scores,
)
from tallymart.models.late_delivery import LateDeliveryModel
from tallymart.plans.silver import get_valid_rows
from tallymart.plans.star import VirtualStar
from tallymart.schema.extracts import CUSTOMERS, EXTRACTS, PRODUCT_OFFERS
from tallymart.session import materialize
from tallymart.sources.parquet import SourceFolder
from tallymart.sources.warehouse import Warehouse

HELD_OUT_YEAR = 2025


def person_linkage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link the ids of customers with duplicate accounts, so that repeat purchase rates aren't understated."""
    return linkage.link_persons(
        get_valid_rows(SourceFolder(spark, source_dir).read(CUSTOMERS), CUSTOMERS)
    )


def customer_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment customers into five clusters by recency, frequency and monetary value."""
    return clusters.cluster_buyers(
        clusters.build_rfm_profiles(VirtualStar.of_extracts(spark, source_dir))
    )


def review_score_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the effect on review score of each delivery day, exceeding the limit and missing the estimated date."""
    return review_scores.fit_score_coefficients(
        VirtualStar.of_extracts(spark, source_dir)
    )


def discount_sales_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the incremental units and profit from discounts, controlling for product and seasonality."""
    return discounts.estimate_discount_lift(
        discounts.build_weekly_exposure(VirtualStar.of_extracts(spark, source_dir))
    )


def offer_sales_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate discount lift for the outlet shop, whose recorded offers include discounts with no sales."""
    source = SourceFolder(spark, source_dir)
    star = VirtualStar(
        {
            name: get_valid_rows(df, EXTRACTS[name])
            for name, df in source.outlet_extracts().items()
        }
    )
    offers = get_valid_rows(source.read(PRODUCT_OFFERS), PRODUCT_OFFERS)
    return discounts.estimate_discount_lift(
        discounts.build_offer_exposure(star, offers)
    )


def late_delivery_model(
    spark: SparkSession, source_dir: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Train on deliveries before ``year``, save the model, and score delivered orders placed from ``year`` onwards."""
    cutoff = date(year, 1, 1)
    shipments = late_delivery.build_shipments(
        VirtualStar.of_extracts(spark, source_dir)
    )
    shipments = materialize(shipments.filter("is_late IS NOT NULL"), "shipments")
    model = LateDeliveryModel.fit(shipments, cutoff)
    model.save(Warehouse.temporary(spark))
    return model.score(shipments.filter(col("purchase_date") >= cutoff))


def repeat_purchase_model(
    spark: SparkSession, source_dir: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Predict which customers will order again in ``year``, using only earlier orders."""
    return repeat_purchase.predict_repeat_purchases(
        VirtualStar.of_extracts(spark, source_dir), year
    )


def demand_forecast(
    spark: SparkSession, source_dir: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Forecast monthly unit sales per category in ``year``, for inventory and staffing plans."""
    return demand.forecast_units(VirtualStar.of_extracts(spark, source_dir), year)
