"""Tests of the physical plan properties needed to scale on a large cluster."""

import re

import pytest
from pyspark.sql.functions import explode, expr, lit, sequence

from tallymart.analytics import jobs, sales
from tallymart.analytics.dashboard import evaluate_fact_measures
from tallymart.analytics.views import View
from tallymart.operators import cooccurrence
from tallymart.plans import conform
from tallymart.plans.silver import get_valid_rows
from tallymart.plans.star import StoredStar, VirtualStar
from tallymart.schema.extracts import EXTRACTS
from tallymart.session import materialize
from tests.marketplace import make_valid_dataset, make_df
from tests.test_jobs import REPORTS

ROW_COUNT = 30_000


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def iter_plan_nodes(df):
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        yield (node := stack.pop())
        stack += (node.children().apply(i) for i in range(node.children().size()))


@pytest.fixture
def hot_silver(spark, set_option):
    """Build skewed silver customers, orders and payments, each with a third of its rows on one join key value."""
    set_option("spark.sql.shuffle.partitions", 32)
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    set_option("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    set_option("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    set_option("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    unique_id = expr("md5(string(id))")
    skewed_id = expr("md5(string(IF(id % 3 = 0, 0, id)))")
    column_overrides = {
        "customers": {"customer_id": unique_id, "customer_unique_id": skewed_id},
        "orders": {"order_id": unique_id, "customer_id": skewed_id},
        "order_payments": {
            "order_id": skewed_id,
            "payment_sequential": expr("hash(id)"),
            "payment_type": unique_id,
        },
    }
    silver = {}
    for name, columns in column_overrides.items():
        seed_df = make_df(spark, name, make_valid_dataset()[name][:1])
        replicated_df = seed_df.withColumn(
            "id", explode(sequence(lit(0), lit(ROW_COUNT - 1)))
        ).repartition(8)
        silver[name] = get_valid_rows(
            replicated_df.withColumns(columns), EXTRACTS[name]
        )
    return silver


def test_customer_type_uses_skew_join_on_customer_unique_id(hot_silver):
    customers_df = conform.with_customer_type(
        hot_silver["customers"], hot_silver["customers"], hot_silver["orders"]
    )
    assert len(customers_df.collect()) == ROW_COUNT
    assert re.search(
        r"Join\(skew=true\) \[customer_unique_id", get_executed_plan(customers_df)
    )


def test_payments_use_skew_joins_on_customer_id_and_order_id(hot_silver):
    payments_df = (
        VirtualStar(hot_silver).payments().select("payment_type", "customer_unique_id")
    )
    assert len(payments_df.collect()) == ROW_COUNT
    assert set(
        re.findall(r"Join\(skew=true\) \[([a-z_]+)", get_executed_plan(payments_df))
    ) == {"customer_id", "order_id"}


def test_baskets_are_not_shuffled_after_explode(spark, set_option, monkeypatch):
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    set_option("spark.sql.adaptive.enabled", False)
    captured_dfs = []
    monkeypatch.setattr(
        cooccurrence,
        "materialize",
        lambda df, label: captured_dfs.append(df) or materialize(df, label),
    )
    skewed_baskets_df = spark.range(500).selectExpr(
        "array(0L, 1 + id % 7, 10 + id % 101) AS items", "1L AS weight"
    )
    captured_dfs.append(cooccurrence.find_frequent_pairs(skewed_baskets_df, 3))
    exchanges = [
        node
        for df in captured_dfs
        for node in iter_plan_nodes(df)
        if node.nodeName() == "Exchange"
    ]
    basket_exchanges = [
        node for node in exchanges if "items" in node.schema().fieldNames()
    ]
    assert basket_exchanges and not any(
        "Generate" in node.toString() for node in basket_exchanges
    )


def test_reports_avoid_nested_loop_joins_and_python_udfs(odd_warehouse):
    star = StoredStar(odd_warehouse.layer("gold"))
    for name, report in REPORTS.items():
        assert not re.search(
            "CartesianProduct|NestedLoop|Python", get_executed_plan(report(star))
        ), name


def test_report_on_stored_gold_scans_only_required_columns(odd_warehouse):
    plan = get_executed_plan(
        sales.discount_units_revenue(StoredStar(odd_warehouse.layer("gold")))
    )
    scans = [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]
    assert scans == [{"order_status", "price", "discount_rate"}]


def test_calendar_filter_prunes_files_of_other_months(odd_warehouse, set_option):
    set_option("spark.sql.adaptive.enabled", False)
    views = {1: View(filters={"year_month": ["2024-02"]})}
    measures_df = evaluate_fact_measures(
        odd_warehouse.layer("gold"), "fact_payments", views, ["payment_value"]
    )
    measures_df.collect()
    (scan,) = (
        node
        for node in iter_plan_nodes(measures_df)
        if node.nodeName().startswith("Scan")
    )
    payments_version = odd_warehouse.version("gold.fact_payments")
    february_count = odd_warehouse.read(
        payments_version.in_months(202402, 202402)
    ).count()
    assert (
        0
        < scan.metrics().apply("numOutputRows").value()
        == february_count
        < odd_warehouse.read(payments_version).count() / 10
    )


def test_order_summary_respects_broadcast_threshold(spark, odd_dir, set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "Broadcast" not in get_executed_plan(jobs.order_summary(spark, odd_dir))
