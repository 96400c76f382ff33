"""Read extracts (``raw_<name>.parquet``) and feeds (``<name>.parquet``) from a source directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.schema.extracts import EXTRACTS, PACKED_OUTLET
from tallymart.schema.table import Table
from tallymart.sources.files import Folder


class SourceFolder:
    """Reader for typed but unvalidated source data. Each table is a single Parquet file or a directory of them."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = Folder(spark, location).location

    def path(self, table: Table) -> str:
        return f"{self.location}/{_entry_name(table)}"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def extracts(self, *names: str) -> dict[str, DataFrame]:
        """Read the named extracts, or all eight by default."""
        return {name: self.read(EXTRACTS[name]) for name in names or EXTRACTS}

    def outlet_extracts(self) -> dict[str, DataFrame]:
        """Flatten the outlet shop's eight extracts. Each non-null struct yields a row, even if all fields are null."""
        return {
            column.removeprefix("outlet_"): self.read(table)
            .filter(f"{column} IS NOT NULL")
            .select(f"{column}.*")
            for table in PACKED_OUTLET
            for column in table.columns
            if column not in table.key
        }

    def stream(self, table: Table, max_files_per_trigger: int = 1000) -> DataFrame:
        """Read the table's files as a streaming DataFrame."""
        reader = self.spark.readStream.schema(table.schema).option(
            "maxFilesPerTrigger", max_files_per_trigger
        )
        # The streaming file source accepts a single file only if its path is a glob pattern.
        return reader.parquet(f"{self.location}/{{{_entry_name(table)}}}")


def _entry_name(table: Table) -> str:
    return (
        f"raw_{table.name}.parquet"
        if table.name in EXTRACTS
        else f"{table.name}.parquet"
    )
