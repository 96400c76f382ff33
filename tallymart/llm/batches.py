"""Helpers for running Python functions over a DataFrame in size-bounded Arrow batches."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Process text in slices of about 1 MB so that worker memory does not scale with Spark's batch size.
SLICE_BYTES = 2**20

Batches = Iterable[pa.RecordBatch]


def to_utf8_bytes(column_name: str) -> Column:
    """Convert a text column to valid UTF-8 bytes, treating null as empty."""
    return (
        make_valid_utf8(coalesce(col(column_name).cast("string"), lit("")))
        .cast("binary")
        .alias(column_name)
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), to_utf8_bytes("text"))


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH. Remote executors need it installed or in ``--py-files``."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def map_batches(
    df: DataFrame, partition_func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``partition_func`` to each partition. It must yield lists of columns in ``schema`` order."""
    add_package_to_worker_path(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in partition_func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def iter_column_slices(batches: Batches) -> Iterator[list[list]]:
    """Yield row slices as lists of columns, each slice with about ``SLICE_BYTES`` of data in its last column."""
    for batch in batches:
        start = buffered_bytes = 0
        for end, size in enumerate(
            pc.binary_length(batch.columns[-1]).to_pylist(), start=1
        ):
            buffered_bytes += size
            if buffered_bytes >= SLICE_BYTES or end == batch.num_rows:
                yield [column[start:end].to_pylist() for column in batch.columns]
                start, buffered_bytes = end, 0


def iter_rows(batches: Batches) -> Iterator[tuple]:
    for columns in iter_column_slices(batches):
        yield from zip(*columns)
