"""Shared fixtures for the Spark session, source folders and warehouses."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tallymart.plans.temporary import gold_warehouse
from tallymart.quality.baselines import record_control_totals
from tallymart.session import create_session
from tallymart.sources.warehouse import Warehouse
from tests import marketplace


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Use a time zone with daylight saving time to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # Disable the optimizing JIT compiler, which is not worth its overhead for thousands of tiny stages.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = create_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_option(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark configuration for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample with enough orders for model training."""
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def smallest_dir() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory, smallest_dir: str) -> str:
    """Write a source folder that combines the smallest sample with handwritten edge cases."""
    sample = marketplace.read_source(smallest_dir)
    return marketplace.write_source(
        tmp_path_factory.mktemp("odd"),
        marketplace.combine_datasets(sample, marketplace.make_edge_case_dataset()),
    )


@pytest.fixture(scope="session")
def odd_warehouse(spark: SparkSession, odd_dir: str) -> Warehouse:
    """Build a warehouse from the edge-case dataset. It is shared, so tests must treat it as read-only."""
    return gold_warehouse(spark, odd_dir, quarantine=True)


@pytest.fixture(scope="session")
def flawless_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return marketplace.write_source(
        tmp_path_factory.mktemp("flawless"), marketplace.make_valid_dataset()
    )


@pytest.fixture(scope="session")
def flawless_original(spark: SparkSession, flawless_dir: str) -> Warehouse:
    warehouse = gold_warehouse(spark, flawless_dir, quarantine=True)
    record_control_totals(warehouse)
    return warehouse


@pytest.fixture
def warehouse(spark: SparkSession, flawless_original: Warehouse) -> Warehouse:
    """Return a writable, per-test shallow clone of the warehouse built from the valid dataset."""
    clone = Warehouse.temporary(spark)
    clone.commit(
        {name: flawless_original.version(name) for name in flawless_original.names},
        flawless_original.marks,
    )
    return clone


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
