"""Create small DataFrames from in-memory values, such as job summaries."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymart.schema.table import Table


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so that reading it does not start a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_empty_tables(
    spark: SparkSession,
    dataframes: Mapping[str, DataFrame],
    tables: Mapping[str, Table],
) -> dict[str, DataFrame]:
    """Return a DataFrame for every table, defaulting to an empty one if it is missing from ``dataframes``."""
    return {
        name: (
            dataframes[name]
            if name in dataframes
            else create_literal_df(spark, [], table.schema)
        )
        for name, table in tables.items()
    }
