"""Spark configuration, the shared scratch directory and concurrent job submission."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Streaming queries accept arbitrarily late data, so they need a disk-backed state store.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Fact tables have one partition per month. Listing so few on the driver is faster than launching a listing job.
LISTING_DEFAULTS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "256"}

# Defaults that the jobs rely on at scale. User-defined values always take precedence.
RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **STREAM_DEFAULTS,
    **LISTING_DEFAULTS,
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # One refresh compiles several hundred stages, far more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 12

# Keys and amounts are about 20x larger in sort buffers and hash tables than in compressed shuffle files.
NARROW_ROWS_PER_PARTITION = 250_000
NARROW_BYTES_PER_TASK = 2**24

# Number of running jobs that rely on each temporary default, keyed by (session, config key).
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_ref_counts_lock = threading.Lock()


def create_session(
    master: str | None = None, configs: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for warehouse jobs. ``master`` defaults to the value from spark-submit."""
    builder = SparkSession.builder.appName("tallymart").config(
        map={**STARTUP_DEFAULTS, **(configs or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    for key in _get_unset_configs(spark, RUNTIME_DEFAULTS):
        spark.conf.set(key, RUNTIME_DEFAULTS[key])
    return spark


@contextmanager
def while_set(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for configs that are not already set on the session.

    Defaults are reference-counted: one shared by concurrent jobs is unset only when the last job exits.
    """
    with _conf_ref_counts_lock:
        unset_keys = _get_unset_configs(spark, defaults)
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        acquired_keys = [
            key for key in defaults if key in unset_keys or _conf_ref_counts[spark, key]
        ]
        _conf_ref_counts.update((spark, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _conf_ref_counts_lock:
            for key in acquired_keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)


def scale_shuffle_partitions(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily scale shuffle partitions with the row count of ``df``, the job's largest table, to limit task size.

    Intended for joins and aggregations over narrow rows of stored tables. Adaptive query execution only coalesces
    shuffle partitions, so the initial count must be high enough for the largest table.
    """
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        df.count() // NARROW_ROWS_PER_PARTITION,
    )
    aqe_configs = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(NARROW_BYTES_PER_TASK),
    }
    return while_set(spark, aqe_configs)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that the whole cluster shares"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymart-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the configured Parquet codec, or zstd if unset: tables are mostly IDs, which Snappy compresses poorly."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to the scratch directory and read it back.

    This truncates the lineage, tolerates executor loss and gives the optimizer accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path, compression=get_parquet_codec(df.sparkSession))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently, so that small tables don't wait for large ones."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def _get_unset_configs(spark: SparkSession, keys: Iterable[str]) -> list[str]:
    return [key for key in keys if spark.conf.get(key, None) is None]
