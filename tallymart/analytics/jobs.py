"""Report jobs for a source directory. Most query the extracts directly in a single plan, without persisting data."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.analytics import (
    baskets,
    customers,
    dashboard,
    fulfilment,
    lanes,
    orders,
    restatement,
    sales,
    serving,
    sketches,
)
from tallymart.analytics.standard_reports import write_standard_reports
from tallymart.analytics.views import parse_saved_views
from tallymart.plans.gold import TABLE_INPUTS
from tallymart.plans.star import StoredStar, VirtualStar
from tallymart.plans.temporary import (
    gold_warehouse,
    create_outlet_warehouse,
    create_silver_warehouse,
)
from tallymart.quality.baselines import record_control_totals
from tallymart.schema.extracts import ORDER_UPDATES, REPORT_VIEWS
from tallymart.session import materialize, scale_shuffle_partitions
from tallymart.sources.parquet import SourceFolder
from tallymart.sources.warehouse import Warehouse


def revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return delivered revenue, including freight, per purchase month."""
    return sales.revenue_by_month(VirtualStar.of_extracts(spark, source_dir))


def order_value_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the average delivered order value per purchase month."""
    return sales.order_value_by_month(VirtualStar.of_extracts(spark, source_dir))


def revenue_by_date_role(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return delivered orders and revenue by purchase, approval, shipping, delivery and estimated delivery month."""
    return sales.revenue_by_date_role(VirtualStar.of_extracts(spark, source_dir))


def monthly_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each month's volume relative to a typical month of the same year, and its year-over-year growth."""
    return sales.monthly_seasonality(VirtualStar.of_extracts(spark, source_dir))


def category_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return product categories ranked by gross profit, with their net revenue."""
    return sales.category_profit(VirtualStar.of_extracts(spark, source_dir))


def category_margin_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue share, margin and profit share per category."""
    return sales.category_margin_share(VirtualStar.of_extracts(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten products by delivered net revenue."""
    return sales.top_products(VirtualStar.of_extracts(spark, source_dir))


def seller_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all sellers by delivered net revenue and gross profit."""
    return sales.seller_profit(VirtualStar.of_extracts(spark, source_dir))


def discount_units_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return units sold and net revenue per discount rate."""
    return sales.discount_units_revenue(VirtualStar.of_extracts(spark, source_dir))


def discount_band_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare discount bands by volume, revenue and margin."""
    return sales.discount_band_effect(VirtualStar.of_extracts(spark, source_dir))


def cancellation_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decompose yearly canceled value into cancellation rate and order size, and flag spikes in its share."""
    return sales.cancellation_trend(VirtualStar.of_extracts(spark, source_dir))


def delivered_customer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count unique customers with a delivered order."""
    return customers.delivered_customer_count(
        VirtualStar.of_extracts(spark, source_dir)
    )


def repeat_customer_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the count and percentage of one-time and repeat customers, based on delivered orders."""
    return customers.repeat_customer_share(VirtualStar.of_extracts(spark, source_dir))


def segment_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare customer segments by net revenue, units and average order value."""
    return customers.segment_sales(VirtualStar.of_extracts(spark, source_dir))


def revenue_by_age_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customer count and net revenue per age group and segment."""
    return customers.revenue_by_age_segment(VirtualStar.of_extracts(spark, source_dir))


def revenue_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return delivered revenue, order count and customer count per state."""
    return customers.revenue_by_state(VirtualStar.of_extracts(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    return customers.cohort_retention(VirtualStar.of_extracts(spark, source_dir))


def one_time_buyer_pool(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one-time buyers for win-back campaigns, with purchase details and recency."""
    return customers.one_time_buyer_pool(VirtualStar.of_extracts(spark, source_dir))


def review_score_by_delivery_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the review count and average score per delivery speed band."""
    return fulfilment.review_score_by_delivery_band(
        VirtualStar.of_extracts(spark, source_dir)
    )


def review_score_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the average review score per month."""
    return fulfilment.review_score_by_month(VirtualStar.of_extracts(spark, source_dir))


def delivery_by_calendar_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return fulfilment lead times per calendar month to assess peak-season performance."""
    return fulfilment.delivery_by_calendar_month(
        VirtualStar.of_extracts(spark, source_dir)
    )


def delivery_sla_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return review scores by delivery days and flag the threshold that best separates high and low scores."""
    return fulfilment.delivery_sla_curve(VirtualStar.of_extracts(spark, source_dir))


def seller_delivery_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise late and very slow deliveries per seller."""
    return fulfilment.seller_delivery_scorecard(
        VirtualStar.of_extracts(spark, source_dir)
    )


def slow_delivery_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approval, handling and transit times per shipping lane to diagnose very slow deliveries."""
    return lanes.slow_delivery_causes(VirtualStar.of_extracts(spark, source_dir))


def open_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the daily open order backlog for capacity planning."""
    return fulfilment.open_order_backlog(VirtualStar.of_extracts(spark, source_dir))


def order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate order lines, payments and reviews into one row per order."""
    return orders.order_summary(VirtualStar.of_extracts(spark, source_dir))


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders whose payments don't match their line totals."""
    return orders.payment_reconciliation(VirtualStar.of_extracts(spark, source_dir))


def payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise payments and installments per payment type."""
    return orders.payment_mix(VirtualStar.of_extracts(spark, source_dir))


def kpi_headline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return executive KPIs: revenue, margin, retention, on-time delivery, cancellations and payments."""
    return orders.kpi_headline(VirtualStar.of_extracts(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return product pairs that co-occur in delivered orders, with their lift."""
    return baskets.products_bought_together(VirtualStar.of_extracts(spark, source_dir))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per year and segment to show skew that the mean hides."""
    return sketches.order_value_quantiles(VirtualStar.of_extracts(spark, source_dir))


def approx_customers_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write buyer sketches per month and segment, then merge them to estimate distinct buyers over longer periods."""
    sketch_df = sketches.build_buyer_sketches(
        VirtualStar.of_extracts(spark, source_dir)
    )
    return sketches.estimate_buyers_by_period(
        Warehouse.temporary(spark).replace("reports.buyer_sketches", sketch_df)
    )


def dashboard_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write a cube of delivered sales by year, category and segment, with all subtotals, for reports to import."""
    cube = dashboard.sales_cube(VirtualStar.of_extracts(spark, source_dir))
    return Warehouse.temporary(spark).replace("reports.sales_cube", cube)


def dashboard_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the gold layer and compute the 24 dashboard measures for every member of each saved view."""
    views = parse_saved_views(SourceFolder(spark, source_dir).read(REPORT_VIEWS))
    return dashboard.evaluate_measures(
        gold_warehouse(spark, source_dir).layer("gold"), views
    )


def publish_and_reconcile(
    spark: SparkSession, source_dir: str, schema_name: str = "outlet_gold"
) -> DataFrame:
    """Publish the outlet's gold layer if valid, serve the dashboard from it, and reconcile it against reports."""
    warehouse = create_outlet_warehouse(spark, source_dir)
    record_control_totals(warehouse)
    with scale_shuffle_partitions(warehouse.table("gold.fact_sales")):
        published = serving.publish_if_valid(warehouse, schema_name)
        served = serving.serve_dashboard(warehouse, published) if published else None
        return materialize(
            serving.reconcile(StoredStar(warehouse.layer("gold")), served), "reconciled"
        )


def business_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the gold layer, write the eleven standard reports from that snapshot, and return their row counts."""
    warehouse = gold_warehouse(spark, source_dir, "fact_sales", "fact_reviews")
    return write_standard_reports(warehouse, StoredStar(warehouse.layer("gold")))


def restate_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write monthly revenue, apply late-arriving order updates, and report the restated months."""
    warehouse = create_silver_warehouse(spark, source_dir, *TABLE_INPUTS["fact_sales"])
    before = restatement.write_monthly_revenue(warehouse)
    after = restatement.restate(
        warehouse, SourceFolder(spark, source_dir).read(ORDER_UPDATES)
    )
    return restatement.compare_revenue(before, after)
