"""Tests that loads and dashboards minimize shuffle volume and keep task sizes bounded."""

import re
from contextlib import ExitStack

import pytest

from tallymart.analytics import dashboard
from tallymart.analytics.orders import kpi_headline
from tallymart.analytics.standard_reports import (
    STANDARD_REPORTS,
    write_standard_reports,
)
from tallymart.analytics.views import View
from tallymart.operators import constraints, joins, summaries, versions
from tallymart.operators.keys import extend_surrogate_keys
from tallymart.plans import bronze, jobs
from tallymart.plans.gold import GoldLoad
from tallymart.plans.silver import load_silver
from tallymart.plans.star import StoredStar, VirtualStar
from tallymart.quality import checks, filter_paths
from tallymart.quality.baselines import get_model_tables
from tallymart.schema.extracts import EXTRACTS
from tallymart.schema.gold import FACTS
from tallymart.session import materialize, scale_shuffle_partitions, while_set
from tallymart.sources.literals import create_literal_df
from tallymart.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.marketplace import make_df, payment
from tests.test_checks import with_column_update, collect_failures
from tests.test_scale import get_executed_plan


def iter_plan_nodes(node):
    """Yield every node of an executed plan, including those inside AQE query stages."""
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from iter_plan_nodes(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from iter_plan_nodes(node.plan())
    for i in range(node.children().size()):
        yield from iter_plan_nodes(node.children().apply(i))


def count_shuffled_rows(df, column):
    """Execute the DataFrame and count the records written by shuffles that include the column."""
    df.collect()
    nodes = iter_plan_nodes(df._jdf.queryExecution().executedPlan())
    exchanges = (node for node in nodes if node.nodeName() == "Exchange")
    matching_exchanges = (
        node for node in exchanges if f"{column}:" in node.schema().catalogString()
    )
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in matching_exchanges
    )


@pytest.fixture
def writes(set_option, monkeypatch):
    """Record the DataFrames written to any warehouse, with automatic broadcast joins disabled."""
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    written_dfs, original_write = [], Warehouse._write

    def write_spy(warehouse, name, df, *partition_by):
        written_dfs.append(df)
        return original_write(warehouse, name, df, *partition_by)

    monkeypatch.setattr(Warehouse, "_write", write_spy)
    return written_dfs


def reviews(spark, start, end, score):
    return spark.range(start, end, numPartitions=1).selectExpr(
        "string(id) AS review_id",
        f"{score} AS review_score",
        "20240105 AS review_creation_date_key",
    )


def test_small_upsert_does_not_rewrite_or_shuffle_rest_of_partition(spark, writes):
    store = Warehouse.temporary(spark)
    name = "gold.fact_reviews"
    base_version = store.stage_by_month(name, reviews(spark, 0, 1000, 1))
    store.commit({name: base_version})

    def upsert_reviews(start, end):
        staged = store.stage(name, reviews(spark, start, end, 5))
        store.commit({name: store.replacing(name, staged.keeping("review_id"), staged)})

    for start in (1000, 1010):
        upsert_reviews(start, start + 10)
        assert store.version(name).folders[:-1] == base_version.folders
    upsert_reviews(0, 10)
    assert count_shuffled_rows(writes[-1], "review_score") == 20
    assert_same_rows(
        store.table(name),
        [(str(n), 1 if 10 <= n < 1000 else 5, 20240105) for n in range(1020)],
    )


@pytest.mark.parametrize(("limit", "shuffled"), [(100, 4), (1, 602)])
def test_lookup_prefilters_before_shuffle_unless_keys_exceed_broadcast_limit(
    spark, writes, monkeypatch, limit, shuffled
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", limit)
    rows = [(row_id, n, "x") for row_id in (None, *range(300)) for n in (None, 1)]
    df = create_literal_df(spark, rows, "id long, n int, payload string")
    result_df = joins.look_up(
        df,
        create_literal_df(
            spark, [(None, 1), (7, None), (7, None), (999, 1)], "id int, n int"
        ),
    )
    assert count_shuffled_rows(result_df, "payload") == shuffled
    assert_same_rows(result_df, [(None, 1, "x"), (7, None, "x")])


def test_measure_partition_count_scales_with_view_count(flawless_original, monkeypatch):
    monkeypatch.setattr("tallymart.operators.summaries.GROUPS_PER_TASK", 1)
    gold = flawless_original.layer("gold")
    views = dict.fromkeys(range(50), View("year"))
    plan = get_executed_plan(
        dashboard.evaluate_fact_measures(gold, "fact_sales", views, ["aov"])
    )
    (partition_count,) = re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)
    assert int(partition_count) >= gold["fact_sales"].count() * 100


def test_tables_use_zstd_unless_session_sets_codec(spark):
    session = spark.newSession()
    store = Warehouse.temporary(session)
    df = session.range(0, 1, numPartitions=1)
    assert store.replace("silver.things", df).inputFiles()[0].endswith(".zstd.parquet")
    session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    assert (
        store.replace("silver.things", df).inputFiles()[0].endswith(".snappy.parquet")
    )


def test_cube_partition_count_scales_with_order_line_count(odd_warehouse, monkeypatch):
    monkeypatch.setattr("tallymart.operators.summaries.GROUPS_PER_TASK", 8)
    star = StoredStar(odd_warehouse.layer("gold"))
    plan = get_executed_plan(dashboard.sales_cube(star))
    partition_counts = [
        int(count) for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)
    ]
    assert (
        len(partition_counts) == 2
        and min(partition_counts) >= star.delivered_sales().count()
        and "Expand" not in plan
    )


@pytest.mark.parametrize("quarantine", [False, True])
def test_silver_load_shuffles_only_rows_with_duplicate_keys(spark, writes, quarantine):
    payments = [payment(f"o{i}") for i in range(500)] + [
        payment("o1"),
        payment("o2", payment_type="other"),
    ]
    store = Warehouse.temporary(spark)
    store.replace(
        "bronze.order_payments", make_df(spark, "order_payments", payments).coalesce(1)
    )
    load_silver(store, quarantine)
    assert count_shuffled_rows(writes[1], "payment_type") == 2
    loaded_df = store.table("silver.order_payments").select("order_id")
    assert_same_rows(loaded_df, [(f"o{i}",) for i in range(500) if i != 2])


@pytest.mark.parametrize("limit", [100, 1])
def test_deduplication_handles_hash_collisions(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", limit)
    monkeypatch.setattr(
        versions, "short_hash", lambda *key: joins.short_hash(*key) % 64
    )
    duplicates = [(1, "x"), (2, None), (3, "y"), (3, "z"), (None, "x"), (None, "y")]
    df = create_literal_df(
        spark, [(i, "x") for i in range(60)] + duplicates, "id int, value string"
    )
    result_df = versions.collapse_stored_copies(df, ["id"])
    expected_df = versions.collapse_copies(df, ["id"])
    assert sorted(result_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )


ORDER_KEYS = dict.fromkeys(FACTS, ("dim_order", "dim_customer"))


def test_key_consistency_does_not_shuffle_lines_of_orders_with_valid_keys(
    flawless_original, writes
):
    result_df = checks.key_consistency(get_model_tables(flawless_original), ORDER_KEYS)
    assert count_shuffled_rows(result_df, "order_item_id") == 0
    row_counts = {
        "fact_orders": 4,
        "fact_sales": 5,
        "fact_payments": 5,
        "fact_reviews": 2,
    }
    keys = ("order_key", "customer_key")
    assert_same_rows(
        result_df,
        [
            (f"{fact}.{key}", count, 0, "PASS")
            for fact, count in row_counts.items()
            for key in keys
        ],
    )


def test_key_consistency_counts_rows_with_stale_keys_exactly(flawless_original):
    # Inject synthetic data corruption.
    tables = get_model_tables(flawless_original)
    tables = with_column_update(
        tables, "gold.fact_sales", "order_key", "5 - order_key", "order_item_id = 2"
    )
    tables = with_column_update(
        tables, "gold.fact_payments", "customer_key", "NULL", "order_id = 'o2'"
    )
    tables = with_column_update(
        tables,
        "gold.fact_orders",
        "customer_key",
        "5 - customer_key",
        "order_id = 'o4'",
    )
    tables = with_column_update(
        tables, "gold.fact_reviews", "order_key", "5 - order_key"
    )
    failures = collect_failures(
        checks.key_consistency(tables, ORDER_KEYS),
        "checked_key",
        "checked_rows",
        "violations",
    )
    assert failures == [
        ("fact_orders.customer_key", 4, 1),
        ("fact_reviews.order_key", 2, 2),
        ("fact_sales.order_key", 5, 1),
    ]


def test_join_on_sequence_key_matches_plain_left_join(spark, writes):
    keys = [
        (parent_id, n)
        for parent_id in (None, "a", "b")
        for n in (None, -17, -1, 0, 1, 2, 16, 2**31 - 1)
    ]
    left_df = create_literal_df(spark, keys + keys[10:14], "id string, n int")
    right_df = create_literal_df(
        spark,
        [(*key, str(key)) for key in keys[::2] + keys[::3]],
        "id string, n int, value string",
    )
    result_df = joins.join_on_sequence_key(left_df, right_df, "id", "n")
    expected_df = left_df.join(right_df, ["id", "n"], "left")
    assert sorted(result_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )


def test_key_consistency_colocates_order_lines(flawless_original, writes):
    plan = get_executed_plan(
        checks.key_consistency(get_model_tables(flawless_original))
    )
    assert (
        len(
            re.findall(
                rf"hashpartitioning\(.* div {joins.SEQUENCE_BUCKET_SIZE}\)", plan
            )
        )
        == 2
    )


def test_filter_path_check_does_not_shuffle_order_dates_with_facts(
    flawless_original, writes
):
    plan = get_executed_plan(filter_paths.check_paths(flawless_original.layer("gold")))
    last_join_keys = re.findall(r"partial_count.*?Join \[([a-z_]+)", plan, re.DOTALL)
    assert last_join_keys == ["order_key"] * len(FACTS)


def test_set_equality_colocates_order_lines_and_counts_duplicates(flawless_original):
    # Inject synthetic data corruption.
    tables = with_column_update(
        get_model_tables(flawless_original),
        "gold.fact_sales",
        "order_item_id",
        "NULL",
        "order_id = 'o1'",
    )
    result_df = checks.set_equality(tables, ["fact_sales"], ["fact_sales"])
    (partition_exprs,) = re.findall(
        r"hashpartitioning\((.*), \d+\)", get_executed_plan(result_df)
    )
    assert re.findall(r"(\w+)#", partition_exprs) == ["key_0", "run"]
    assert collect_failures(result_df, "from_rows", "missing_rows") == [(5, 2), (5, 2)]


def test_grain_check_does_not_shuffle_every_order_line(spark, flawless_original):
    lines_df = spark.range(0, 6000, numPartitions=1).selectExpr(
        "id div 60 AS order_key", "int(id % 60) AS order_item_id"
    )
    tables = get_model_tables(flawless_original) | {"gold.fact_sales": lines_df}
    result_df = checks.grain(tables).filter("table_name = 'fact_sales'")
    assert count_shuffled_rows(result_df, "order_key") < 120
    assert_same_rows(result_df, [("fact_sales", 6000, 6000, "PASS")])


def test_bitmap_encoded_keys_are_counted_exactly(spark):
    boundary_values = (None, -(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 2**63 - 1)
    keys = [(parent_id, n) for parent_id in (None, "a") for n in boundary_values]
    groups_df = summaries.aggregate_key_groups(
        create_literal_df(spark, keys + keys[::2], "id string, n long"), ["id", "n"]
    )
    assert_same_rows(
        groups_df.groupBy("is_complete").sum("row_count", "distinct_keys"),
        [(True, 16, 11), (False, 20, 13)],
    )


def test_audit_preaggregates_payments_per_order_before_shuffle(spark):
    payments_df = make_df(
        spark, "order_payments", [payment("o1"), payment("o2"), payment("o2")]
    )
    payments_df = payments_df.drop("payment_sequential").selectExpr(
        "*", "explode(sequence(1, 50)) AS payment_sequential"
    )
    result_df = constraints.audit(
        Warehouse.temporary(spark).replace("bronze.payments", payments_df),
        EXTRACTS["order_payments"],
    )
    assert count_shuffled_rows(result_df, "order_id") <= 3
    assert_same_rows(result_df, [(150, 0, 50)])


def test_orphan_check_counts_per_order_only_if_an_order_is_missing(spark):
    orders_df = spark.range(0, 1000, numPartitions=1).toDF("order_key")
    foreign_keys = [
        fk for fk in checks.GATED_RELATIONSHIPS if fk.name == "fact_sales.order_key"
    ]

    def check_orphans(*extra_keys):
        lines_df = orders_df.union(
            create_literal_df(spark, [(key,) for key in extra_keys], "order_key long")
        )
        return checks.orphans(
            {"gold.dim_order": orders_df, "gold.fact_sales": lines_df}, foreign_keys
        )

    assert count_shuffled_rows(check_orphans(7), "key_0") < 10
    for keys, orphan_count in {
        (7, 7): 0,
        (1000, 1000): 2,
        (7, None): 1,
        (7, -1): 1,
    }.items():
        assert_same_rows(
            check_orphans(*keys).select("checked_rows", "orphan_rows"),
            [(1002, orphan_count)],
        )


def test_delivery_id_is_computed_without_casting_values_to_strings(
    warehouse, monkeypatch
):
    def stage_delivery(title, message):
        reviews_df = warehouse.table("bronze.order_reviews").drop(
            "review_comment_title", "review_comment_message"
        )
        reviews_df = reviews_df.selectExpr(
            "*",
            f"{title} AS review_comment_title",
            f"{message} AS review_comment_message",
        )
        bronze_versions = {
            f"bronze.{name}": warehouse.version(f"bronze.{name}") for name in EXTRACTS
        }
        return bronze_versions | {
            "bronze.order_reviews": warehouse.stage("bronze.order_reviews", reviews_df)
        }

    original = stage_delivery("'x'", "string(NULL)")
    swapped = stage_delivery("string(NULL)", "'x'")
    legacy_id = bronze._compute_legacy_delivery_id(warehouse, original)
    assert bronze.compute_delivery_id(warehouse, original, [legacy_id]) == legacy_id
    assert bronze.compute_delivery_id(warehouse, swapped, [legacy_id]) != legacy_id
    monkeypatch.delattr(bronze, "fingerprint")
    delivery_ids = [
        bronze.compute_delivery_id(warehouse, staged)
        for staged in (original, original, swapped)
    ]
    assert delivery_ids[0] == delivery_ids[1] != delivery_ids[2]


def test_fact_sales_joins_customers_first(
    spark, flawless_original, writes, monkeypatch
):
    monkeypatch.setattr(jobs, "gold_warehouse", lambda *args: flawless_original)
    *_, first_join_key = re.findall(
        r"Join \[([a-z_]+)", get_executed_plan(jobs.fact_sales(spark, "unused"))
    )
    assert first_join_key == "customer_key"


def test_kpi_headline_on_stored_gold_does_not_shuffle_amounts_per_order_or_customer(
    odd_warehouse,
):
    result_df = kpi_headline(StoredStar(odd_warehouse.layer("gold")))
    expected_df = kpi_headline(VirtualStar(odd_warehouse.layer("silver")))
    assert (
        result_df.dtypes == expected_df.dtypes
        and result_df.collect() == expected_df.collect()
    )
    nodes = iter_plan_nodes(result_df._jdf.queryExecution().executedPlan())
    shuffle_schemas = [
        node.schema().catalogString() for node in nodes if node.nodeName() == "Exchange"
    ]
    decimal_schemas = [schema for schema in shuffle_schemas if "decimal" in schema]
    assert decimal_schemas and not any(
        re.search("order_key|customer_unique_id", schema) for schema in decimal_schemas
    )


def test_shuffle_partitions_scale_with_row_count_and_config_is_restored(
    spark, monkeypatch
):
    monkeypatch.setattr("tallymart.session.NARROW_ROWS_PER_PARTITION", 10)
    df = spark.range(3000).selectExpr("id % 1000 AS key")
    original_conf = spark.conf.getAll
    with scale_shuffle_partitions(df):
        assert ", 300), ENSURE_REQUIREMENTS" in get_executed_plan(
            df.groupBy("key").count()
        )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(("month", "moved"), [("id div 200", 20), ("id % 6", 1210)])
def test_upsert_does_not_shuffle_or_sort_table_clustered_by_date(
    spark, writes, month, moved
):
    store = Warehouse.temporary(spark)
    name = "gold.fact_reviews"
    date_expr = f"int(20240105 + 100 * ({month})) AS review_creation_date_key"
    base_df = spark.range(0, 1200, numPartitions=6).selectExpr(
        "string(id) AS review_id", "1 AS review_score", date_expr
    )
    store.replace(name, base_df)
    staged = store.stage(name, reviews(spark, 0, 10, 5))
    store.commit({name: store.replacing(name, staged.keeping("review_id"), staged)})
    assert count_shuffled_rows(writes[-1], "review_score") == moved
    sort_nodes = (
        node
        for node in iter_plan_nodes(writes[-1]._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Sort"
    )
    sorts_unchanged_rows = any(
        re.search("BroadcastHashJoin.*LeftAnti", node.toString()) for node in sort_nodes
    )
    assert sorts_unchanged_rows == (moved > 20)
    assert len(store.version(name).folders) == 6
    assert sorted(store.table(name).collect()) == sorted(
        base_df.collect()[10:] + reviews(spark, 0, 10, 5).collect()
    )


def test_config_default_stays_set_until_last_job_using_it_exits(spark):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    with ExitStack() as later_job:
        with while_set(spark, {conf_key: "3"}):
            later_job.enter_context(while_set(spark, {conf_key: "3"}))
        assert spark.conf.get(conf_key, None) == "3"
    assert spark.conf.get(conf_key, None) is None


@pytest.mark.parametrize("name", ["dim_customer", *FACTS])
def test_orders_above_row_limit_are_not_broadcast_regardless_of_file_size(
    flawless_original, monkeypatch, name
):
    monkeypatch.setattr("tallymart.plans.gold.MAX_BROADCAST_ORDERS", 1)
    df = GoldLoad(flawless_original, flawless_original.layer("silver")).rows(name)
    assert sorted(df.collect()) == sorted(
        flawless_original.table(f"gold.{name}").collect()
    )
    join_key = "customer_unique_id" if name == "dim_customer" else "order_id"
    assert set(re.findall(rf"(\w+Join) \[{join_key}", get_executed_plan(df))) == {
        "SortMergeJoin"
    }


def test_fact_sales_does_not_shuffle_derived_date_key(flawless_original, writes):
    sales_df = GoldLoad(flawless_original, flawless_original.layer("silver")).rows(
        "fact_sales"
    )
    assert (
        count_shuffled_rows(sales_df, "shipping_limit_date_key")
        == 0
        < count_shuffled_rows(sales_df, "shipping_limit_date")
    )


def test_unique_constraint_is_enforced_without_shuffling_ids(
    flawless_original, monkeypatch
):
    check_dfs, union_all = [], summaries.union_all
    monkeypatch.setattr(
        constraints, "union_all", lambda dfs: check_dfs.extend(dfs) or union_all(dfs)
    )
    assert (
        constraints.enforce(
            flawless_original.table("silver.orders"), EXTRACTS["orders"]
        )
        == 4
    )
    assert count_shuffled_rows(union_all(check_dfs), "order_id") == 0


def test_unique_constraint_ignores_hash_collisions_and_counts_duplicates(
    flawless_original, monkeypatch
):
    monkeypatch.setattr(constraints.F, "xxhash64", constraints.F.length)
    orders_df = flawless_original.table("silver.orders")
    assert constraints.enforce(orders_df, EXTRACTS["orders"]) == 4
    with pytest.raises(constraints.ConstraintError) as exc_info:
        constraints.enforce(
            orders_df.union(orders_df.filter("order_id = 'o1'")), EXTRACTS["orders"]
        )
    assert exc_info.value.violations == {"unique:order_id": 1}


def test_standard_reports_reuse_order_counts_per_customer(warehouse, writes):
    star = StoredStar(warehouse.layer("gold"))
    write_standard_reports(warehouse, star)
    assert len(writes) == len(STANDARD_REPORTS) and not any(
        "customer_unique_id" in get_executed_plan(df) for df in writes
    )
    for name in ("repeat_customer_share", "delivered_customer_count"):
        assert sorted(warehouse.table(f"reports.{name}").collect()) == sorted(
            STANDARD_REPORTS[name](star).collect()
        )


def test_materialize_uses_zstd_compression(spark):
    assert (
        materialize(spark.range(0, 1, numPartitions=1), "things")
        .inputFiles()[0]
        .endswith(".zstd.parquet")
    )


def test_surrogate_key_assignment_does_not_recompute_anti_join(spark):
    keyed_df = extend_surrogate_keys(
        spark.range(101),
        ["id"],
        "key",
        spark.range(100).selectExpr("id", "id + 1 AS key"),
        after=100,
    )
    assert "LeftAnti" not in get_executed_plan(keyed_df)
    assert_same_rows(keyed_df, [(i, i + 1) for i in range(101)])
