"""Model tests using holdout years, brute-force reference fits and synthetic sales with known effects."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallymart.models import discounts, jobs, late_delivery
from tallymart.models.late_delivery import LateDeliveryModel
from tallymart.plans.star import StoredStar, VirtualStar
from tallymart.session import run_in_parallel
from tallymart.sources.warehouse import Warehouse
from tests import marketplace
from tests.compare import assert_same_rows, rows_of
from tests.marketplace import (
    make_valid_dataset,
    make_df,
    make_order_line,
    make_order,
    make_product,
)

PREDICTION_JOBS = (
    jobs.late_delivery_model,
    jobs.repeat_purchase_model,
    jobs.demand_forecast,
)


def run_jobs(spark, source_dir, *selected_jobs):
    return run_in_parallel(
        spark, lambda job: job(spark, source_dir).toPandas(), selected_jobs
    )


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positive_count = labels.sum()
    return (scores.rank()[labels == 1].mean() - (positive_count + 1) / 2) / (
        len(labels) - positive_count
    )


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return run_jobs(spark, sample_dir, jobs.customer_clusters, *PREDICTION_JOBS)


def test_late_delivery_model_meets_auc_and_calibration_thresholds(results):
    scored = results[jobs.late_delivery_model]
    assert scored.order_id.is_unique and scored.late_probability.between(0, 1).all()
    assert compute_roc_auc(scored.is_late, scored.late_probability) >= 0.7
    assert abs(scored.late_probability.mean() - scored.is_late.mean()) <= 0.02


def test_repeat_purchase_model_meets_auc_and_calibration_thresholds(results):
    scored = results[jobs.repeat_purchase_model]
    assert (
        scored.customer_unique_id.is_unique
        and scored.repeat_probability.between(0, 1).all()
    )
    assert compute_roc_auc(scored.ordered_again, scored.repeat_probability) >= 0.9
    assert abs(scored.repeat_probability.mean() - scored.ordered_again.mean()) <= 0.03


def test_forecast_beats_seasonal_naive_baseline_and_peaks_in_november(results):
    forecast = results[jobs.demand_forecast]
    assert (forecast.groupby("category").size() == 12).all()
    errors = (
        forecast[["forecast_units", "last_year_units"]]
        .sub(forecast.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_units < errors.last_year_units
    assert forecast.groupby("month").forecast_units.sum().idxmax() == 11


def test_clusters_converge_with_low_inertia(results):
    customers = results[jobs.customer_clusters]
    features = np.log(
        np.c_[
            1 + customers.recency_days,
            customers.orders,
            customers.total_revenue.astype(float),
        ]
    )
    features = (features - features.mean(0)) / features.std(0)
    assert set(customers.cluster) == set(range(5))
    centroids = np.array(
        [features[customers.cluster == cluster].mean(0) for cluster in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == customers.cluster).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(features)), customers.cluster].sum()
        <= 0.33 * (features**2).sum()
    )


def test_holdout_year_does_not_leak_into_predictions(
    spark, tmp_path, sample_dir, results
):
    dataset = marketplace.read_source(sample_dir)
    holdout_start = datetime(jobs.HELD_OUT_YEAR, 1, 1)
    order_ids = pd.Series([order["order_id"] for order in dataset["orders"]])
    for order, is_duplicate in zip(
        dataset["orders"], order_ids.duplicated(keep=False), strict=True
    ):
        timestamps = [order[name] for name in marketplace.TABLES["orders"].columns[3:7]]
        if (
            not is_duplicate
            and all(order.values())
            and timestamps == sorted(timestamps)
            and timestamps[0] >= holdout_start
        ):
            order["order_status"] = "Returned"
            order["order_delivered_carrier_date"] += timedelta(30)
            order["order_delivered_customer_date"] += timedelta(30)
    perturbed_results = run_jobs(
        spark, marketplace.write_source(tmp_path, dataset), *PREDICTION_JOBS
    )

    keys = (["order_id"], ["customer_unique_id"], ["category", "month"])
    for job, key, label in zip(
        PREDICTION_JOBS, keys, ("is_late", "ordered_again", "actual_units"), strict=True
    ):
        before, after = (
            outputs[job].set_index(key).sort_index()
            for outputs in (results, perturbed_results)
        )
        assert before[label].sum() != after[label].sum()
        pd.testing.assert_series_equal(before.iloc[:, -1], after.iloc[:, -1], atol=1e-7)


@pytest.mark.parametrize(
    "rows", [{}, marketplace.make_valid_dataset()], ids=["no orders", "four orders"]
)
def test_models_handle_insufficient_training_data(spark, tmp_path, rows):
    source_dir = marketplace.write_source(tmp_path, rows)
    regression_jobs = (jobs.review_score_drivers, jobs.discount_sales_lift)
    outputs = run_jobs(
        spark,
        source_dir,
        jobs.customer_clusters,
        jobs.person_linkage,
        *regression_jobs,
        *PREDICTION_JOBS,
    )
    assert (
        outputs.pop(jobs.review_score_drivers).coefficient.isna().tolist() == [True] * 4
    )
    assert not outputs.pop(jobs.discount_sales_lift).is_significant.any()
    assert all(result.notna().all(axis=None) for result in outputs.values())
    assert len(outputs[jobs.demand_forecast]) == 12 * len(rows.get("products", []))


def test_reloaded_model_matches_fitted_model_on_open_orders(spark, odd_warehouse):
    shipments_df = late_delivery.build_shipments(
        StoredStar(odd_warehouse.layer("gold"))
    )
    model = LateDeliveryModel.fit(shipments_df, date(2025, 1, 1))
    model_store = Warehouse.temporary(spark)
    model.save(model_store)
    open_orders_df = shipments_df.where("delivery_date IS NULL")
    scores = rows_of(
        LateDeliveryModel.load(Warehouse(spark, model_store.root)).score(open_orders_df)
    )
    assert scores and all(0 < probability < 1 for *_, probability in scores)
    assert_same_rows(model.score(open_orders_df), scores)


def test_review_score_coefficients_match_numpy_least_squares(
    spark, odd_dir, odd_warehouse
):
    reviews = (
        StoredStar(odd_warehouse.layer("gold"))
        .reviews("dim_order", "fact_orders")
        .toPandas()
    )
    reviews = reviews.dropna(subset="delivery_days")
    design_matrix = np.c_[
        np.ones(len(reviews)),
        reviews.delivery_days,
        reviews.delivery_days > 14,
        reviews.is_late,
    ]
    coefficients = np.linalg.lstsq(design_matrix, reviews.review_score)[0].tolist()
    terms = ("intercept", "delivery_days", "very_slow", "late")
    expected = [
        (term, coefficient, len(reviews))
        for term, coefficient in zip(terms, coefficients, strict=True)
    ]
    assert_same_rows(jobs.review_score_drivers(spark, odd_dir), expected)


def test_exact_model_output_columns_match_expected_values(spark, tmp_path):
    repeat_purchase = {
        "orders": [make_order("o5", "c3", "2025-03-01")],
        "order_items": [make_order_line("o5"), make_order_line("o5", 2)],
    }
    source_dir = marketplace.write_source(
        tmp_path, marketplace.combine_datasets(make_valid_dataset(), repeat_purchase)
    )
    customers, repeat_scores, forecast = run_jobs(
        spark, source_dir, jobs.customer_clusters, *PREDICTION_JOBS[1:]
    ).values()
    assert rows_of(customers.iloc[:, :4].values) == [
        ("ann", 368, 2, 75),
        ("bob", 0, 2, 75),
    ]
    repeat_scores = repeat_scores[
        ["customer_unique_id", "past_orders", "ordered_again"]
    ]
    assert rows_of(repeat_scores.values) == [("ann", 2, 0), ("bob", 1, 1)]
    units_sold = forecast.query("actual_units + last_year_units > 0")[
        ["category", "month", "actual_units", "last_year_units"]
    ]
    garden = [("garden", 1, 0, 1), ("garden", 3, 0, 1)]
    toys = [("toys", 1, 0, 1), ("toys", 2, 0, 1), ("toys", 3, 2, 0)]
    assert rows_of(units_sold.values) == garden + toys


@pytest.fixture(scope="module")
def planted_market(spark):
    """Generate synthetic sales (0.7 units per product per month) and offers, with more discounts in the November peak."""
    rng = np.random.default_rng(7)
    dataset = make_valid_dataset() | {"orders": [], "order_items": [], "products": []}
    offers = []
    for category, response in (("responsive", 2.0), ("indifferent", 0.0)):
        product_ids, base_demand = [
            f"{category}{i}" for i in range(300)
        ], rng.exponential(0.12, 300)
        dataset["products"] += (
            make_product(product_id, category) for product_id in product_ids
        )
        for day in (date(2021, 1, 4) + timedelta(weeks=week) for week in range(156)):
            is_peak = day.month == 11
            discount_rates = 0.3 * (
                rng.random(300) < rng.choice([0.05, 0.2, 0.7]) + 0.25 * is_peak
            )
            units = rng.poisson(
                base_demand * (1 + 2 * is_peak) * np.exp(response * discount_rates)
            )
            offers += zip(product_ids, [day] * 300, discount_rates)
            dataset["orders"].append(make_order(f"{category} {day}", "c1", str(day)))
            for item_id, product_index in enumerate(np.repeat(range(300), units)):
                overrides = (
                    {"discount_rate": "0.30", "price": "14.00"}
                    if discount_rates[product_index]
                    else {}
                )
                dataset["order_items"].append(
                    make_order_line(
                        f"{category} {day}",
                        item_id,
                        product_ids[product_index],
                        **overrides,
                    )
                )
    star = VirtualStar(
        {name: make_df(spark, name, rows) for name, rows in dataset.items()}
    )
    return star, spark.createDataFrame(
        pa.table(list(zip(*offers)), ["product_id", "offer_date", "discount_rate"])
    )


@pytest.mark.parametrize("offers_are_known", [False, True])
def test_discount_lift_recovers_known_effect_despite_seasonal_confounding(
    planted_market, offers_are_known
):
    star, offers_df = planted_market
    exposure_df = (
        discounts.build_offer_exposure(star, offers_df)
        if offers_are_known
        else discounts.build_weekly_exposure(star)
    )
    estimates = (
        discounts.estimate_discount_lift(exposure_df).toPandas().set_index("category")
    )
    assert estimates.response["responsive"] == pytest.approx(2.0, rel=0.2)
    assert estimates.is_significant.to_dict() == {
        "responsive": True,
        "indifferent": False,
        "ALL": True,
    }
    full_price_margin = 20 - 12
    expected = (
        full_price_margin * estimates.extra_units
        - estimates.discount_cost.astype(float)
    )
    assert estimates.profit_effect.tolist() == pytest.approx(expected.tolist())


def test_discount_lift_raises_when_fit_does_not_converge(planted_market, monkeypatch):
    monkeypatch.setattr(discounts, "MAX_STEPS", 1)
    with pytest.raises(discounts.ConvergenceError):
        discounts.estimate_discount_lift(
            discounts.build_weekly_exposure(planted_market[0])
        )
