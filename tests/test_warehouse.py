"""Tests for staging, committing and publishing tables."""

import pytest
from pyspark.sql.functions import col

from tallymart.session import new_scratch_path
from tallymart.sources.catalog import list_columns, publish_layer
from tallymart.sources.csv_files import read_records
from tallymart.sources.literals import create_literal_df
from tallymart.sources.parquet import SourceFolder
from tallymart.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, rows_of

TABLE_NAME = "silver.things"


@pytest.fixture
def store(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "a warehouse"))


def stage_rows(store, *rows):
    return store.stage(
        TABLE_NAME, create_literal_df(store.spark, rows, "id string, n int").coalesce(1)
    )


def test_readers_see_only_committed_rows_with_snapshot_isolation(spark, store):
    store.commit({TABLE_NAME: stage_rows(store, ("a", 1))}, {"note": [1]})
    snapshot_df = store.table(TABLE_NAME)
    staged = stage_rows(store, ("b", 2))
    assert rows_of(Warehouse(spark, store.root).table(TABLE_NAME)) == [("a", 1)]

    store.commit({TABLE_NAME: staged})
    reopened = Warehouse(spark, store.root)
    assert rows_of(reopened.table(TABLE_NAME)) == [("b", 2)] and reopened.marks == {
        "note": [1]
    }
    assert rows_of(snapshot_df) == [("a", 1)]


def test_warehouse_opens_at_latest_commit(spark, store):
    for commit_number in range(1, 20):
        store.commit({}, {"number": commit_number})
        assert Warehouse(spark, store.root).marks == {"number": commit_number}


def test_conflicting_commit_is_rejected(spark, store):
    Warehouse(spark, store.root).commit({}, {"writer": "first"})
    with pytest.raises(FileExistsError):
        store.commit({}, {"writer": "second"})
    assert Warehouse(spark, store.root).marks == {"writer": "first"}


def test_replacing_keys_rewrites_only_affected_folders(spark, store):
    base_rows = [(str(n), 0) for n in range(2000)]
    base_version = stage_rows(store, *base_rows)
    store.commit({TABLE_NAME: base_version})
    store.commit(
        {
            TABLE_NAME: store.appended(
                TABLE_NAME, stage_rows(store, ("kept", 0), ("withdrawn", 0), (None, 0))
            )
        }
    )
    keys = stage_rows(store, ("withdrawn", 0), (None, 0), ("new", 0)).keeping("id")
    for n in (1, 2):
        store.commit(
            {
                TABLE_NAME: store.replacing(
                    TABLE_NAME, keys, stage_rows(store, (None, n), ("new", n))
                )
            }
        )
        expected = [*base_rows, ("kept", 0), (None, n), ("new", n)]
        assert_same_rows(Warehouse(spark, store.root).table(TABLE_NAME), expected)
        assert store.version(TABLE_NAME).folders[:-1] == base_version.folders

    rows_before_compaction = rows_of(store.table(TABLE_NAME))
    assert (
        rows_of(spark.read.parquet(store.compact(TABLE_NAME)))
        == rows_of(store.table(TABLE_NAME))
        == rows_before_compaction
    )


def test_commit_file_size_stays_bounded_across_appends(store, tmp_path):
    for n in range(50):
        store.commit(
            {TABLE_NAME: store.appended(TABLE_NAME, stage_rows(store, ("a", n)))}
        )
    commit_sizes = [
        (tmp_path / "a warehouse" / "_commits" / f"{n}.json").stat().st_size
        for n in range(1, 51)
    ]
    assert max(commit_sizes) <= 1.5 * max(commit_sizes[:5])
    assert_same_rows(store.table(TABLE_NAME), [("a", n) for n in range(50)])


def test_unused_folders_returns_exactly_the_unreferenced_folders(spark, store):
    replaced = stage_rows(store, ("a", 0), ("b", 1))
    uncommitted = stage_rows(store, ("a", 1))
    current, unmatched = store.stage_split(
        TABLE_NAME, store.read(replaced), col("n") == 0
    )
    store.commit({TABLE_NAME: replaced})
    store.commit({TABLE_NAME: current})
    assert store.unused_folders() == sorted(
        replaced.folders + uncommitted.folders + unmatched.folders
    )


def test_opening_sources_leaves_session_config_unchanged(spark, tmp_path, flawless_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    (tmp_path / "a.csv").write_text("header\n")
    SourceFolder(session, flawless_dir).extracts()
    read_records(session, str(tmp_path))
    Warehouse.temporary(session).replace(TABLE_NAME, session.range(1))
    assert session.conf.getAll == original_conf


def test_published_layer_is_queryable_with_sql(spark, store, tmp_path):
    spark.sql(f"CREATE SCHEMA published LOCATION '{tmp_path}/catalog'")
    for expected_total in (1, 2):
        store.commit(
            {TABLE_NAME: store.appended(TABLE_NAME, stage_rows(store, ("a", 1)))}
        )
        publish_layer(store, "silver", "published")
        assert rows_of(spark.sql("SELECT sum(n) FROM published.things")) == [
            (expected_total,)
        ]
    assert rows_of(list_columns(store)) == [
        (TABLE_NAME, 1, "id", "string"),
        (TABLE_NAME, 2, "n", "int"),
    ]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "x")
    second_path = new_scratch_path(spark, "x")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path and first_path.startswith(checkpoint_dir)
