"""Storage layout and atomic multi-table commits for the warehouse's Parquet tables.

A job first *stages* its output in new folders that are invisible to readers, then *commits* a small
JSON manifest listing the current folders of every table. A job that fails before committing has no effect,
facts and dimensions always come from the same load, and files are never overwritten or deleted.
A table is the union of its folders. Partitioned tables have a few per month, and updates replace only affected ones.
"""

import json
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import lru_cache
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_distinct,
    expr,
    lit,
    regexp_extract,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from tallymart.operators.joins import anti_join, look_up, split_by_keys
from tallymart.schema.extracts import EXTRACTS
from tallymart.schema.gold import GOLD
from tallymart.schema.table import TIMESTAMP, Table
from tallymart.session import (
    LISTING_DEFAULTS,
    get_parquet_codec,
    new_scratch_path,
    while_set,
)
from tallymart.sources.files import Folder
from tallymart.sources.literals import create_literal_df

# Partition folders are named ``month_key=yyyyMM``; rows without a date go to partition 0.
MONTH_PARTITION_COLUMN = "month_key"

# Every update adds a file to the affected partitions. They are fully rebalanced once their file count exceeds
# SPARE_FILES per partition plus one per FILE_BYTES of data.
SPARE_FILES, FILE_BYTES = 4, 2**23

# An existing folder is merged with its month's new rows if its row count is at most this multiple of theirs.
MERGE_FACTOR = 4

# A task writes to this many folders concurrently without sorting. Rows for any others are sorted and may spill.
UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

_PARTITIONED_TABLES = {
    f"{layer}.{name}": table
    for layer, tables in {"silver": EXTRACTS, "gold": GOLD, "released": GOLD}.items()
    for name, table in tables.items()
    if table.dated_by
}


class Version(NamedTuple):
    """An immutable table snapshot: a schema and its data folders."""

    schema: StructType
    folders: tuple[str, ...] = ()

    @classmethod
    def together(cls, versions: Sequence["Version"]) -> "Version":
        """Combine newly staged versions that share a schema."""
        return cls(
            versions[0].schema,
            tuple(folder for version in versions for folder in version.folders),
        )

    def keeping(self, *columns: str) -> "Version":
        """Project the schema to the given columns without rewriting any files."""
        return self._replace(schema=StructType([self.schema[name] for name in columns]))

    def in_months(self, start_month: int, end_month: int) -> "Version":
        """Prune partitions outside the inclusive yyyyMM range so that readers skip listing them."""
        selected_folders = (
            folder
            for folder in self.folders
            if (month := _parse_partition_month(folder)) is None
            or start_month <= month <= end_month
        )
        return self._replace(folders=tuple(selected_folders))


class Warehouse:
    """A catalog of tables named ``layer.table`` under one root, opened at its latest commit.

    Only one writer process is supported: a commit fails if another process has committed in the meantime.
    ``marks`` holds progress markers that jobs commit atomically with their tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root).location
        self._commits = Folder(spark, f"{self.root}/_commits")
        self._lock = threading.Lock()
        self._opened = lru_cache(maxsize=64)(self._scan)
        self._measured: dict[tuple, Any] = {}
        self._number = self._latest_commit()
        self._versions, self.marks = (
            self._load_commit(self._number) if self._number else ({}, {})
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def __contains__(self, name: str) -> bool:
        return name in self._versions

    @property
    def names(self) -> list[str]:
        return sorted(self._versions)

    def version(self, name: str) -> Version:
        if name not in self:
            raise LookupError(f"The warehouse at {self.root} has no table {name}")
        return self._versions[name]

    def table(self, name: str) -> DataFrame:
        return self.read(self.version(name))

    def layer(self, layer: str) -> dict[str, DataFrame]:
        """Return a layer's tables, keyed by unqualified name."""
        prefix = f"{layer}."
        versions = self._versions.items()
        return {
            name.removeprefix(prefix): self.read(version)
            for name, version in versions
            if name.startswith(prefix)
        }

    def read(self, version: Version) -> DataFrame:
        """Read a committed or staged version. Folders are immutable, so file listings are cached."""
        return self._opened(version.schema.json(), version.folders).toDF(
            *version.schema.names
        )

    def measured(
        self,
        names: Iterable[str],
        compute_metrics: Callable[[dict[str, DataFrame]], Mapping[str, Any]],
    ) -> dict[str, Any]:
        """Return summary metrics for each of the named tables.

        Folders are immutable, so results are cached on this instance and ``compute_metrics`` gets only uncached versions.
        """
        versions = {name: self.version(name) for name in names}
        cache_keys = {
            name: (compute_metrics, name, version.schema.json(), version.folders)
            for name, version in versions.items()
        }
        if uncached := {
            name: self.read(versions[name])
            for name, key in cache_keys.items()
            if key not in self._measured
        }:
            self._measured.update(
                (cache_keys[name], metrics)
                for name, metrics in compute_metrics(uncached).items()
            )
        return {name: self._measured[key] for name, key in cache_keys.items()}

    def new_folder(self, name: str) -> str:
        """Generate a unique output path for a table or model."""
        return f"{self.root}/{name.replace('.', '/')}/{uuid.uuid4().hex}"

    def stage(self, name: str, df: DataFrame) -> Version:
        """Write a DataFrame as a new, uncommitted version of a table."""
        return Version(df.schema, (self._write(name, df),))

    def stage_by_month(
        self, name: str, df: DataFrame, in_place: DataFrame | None = None
    ) -> Version:
        """Stage a table, partitioned by month and sorted by date if applicable. Large months still span many tasks.

        ``in_place`` holds additional rows whose files each cover few months, so they skip the shuffle and sort.
        """
        if not (table := _PARTITIONED_TABLES.get(name)):
            return self.stage(
                name, df if in_place is None else df.unionByName(in_place)
            )
        partitioned_df = df.withColumn(
            MONTH_PARTITION_COLUMN, _month_partition_expr(table)
        ).hint("rebalance", MONTH_PARTITION_COLUMN)
        partitioned_df = partitioned_df.sortWithinPartitions(
            MONTH_PARTITION_COLUMN, table.dated_by
        )
        if in_place is not None:
            partitioned_df = partitioned_df.unionByName(
                in_place.withColumn(
                    MONTH_PARTITION_COLUMN, _month_partition_expr(table)
                )
            )
        with while_set(self.spark, {} if in_place is None else UNSORTED_WRITE_CONF):
            folder = Folder(
                self.spark, self._write(name, partitioned_df, MONTH_PARTITION_COLUMN)
            )
        return Version(df.schema, tuple(folder.find(f"{MONTH_PARTITION_COLUMN}=*")))

    def stage_split(
        self, name: str, df: DataFrame, *conditions: Column
    ) -> list[Version]:
        """Stage one version per condition and one for unmatched rows in a single write. Rows go to their first match."""
        split_index = coalesce(
            *(when(condition, index) for index, condition in enumerate(conditions)),
            lit(len(conditions)),
        )
        with while_set(self.spark, UNSORTED_WRITE_CONF):
            folder = Folder(
                self.spark,
                self._write(name, df.withColumn("part", split_index), "part"),
            )
        return [
            Version(df.schema, tuple(folder.find(f"part={index}")))
            for index in range(len(conditions) + 1)
        ]

    def replacing(self, name: str, keys: Version, updates: Version) -> Version:
        """Stage an upsert: delete the rows matching the staged ``keys`` and insert the staged ``updates``.

        Only folders that contain a key, or are small relative to their month's new rows, are rewritten. Keys with
        no row in ``updates`` are deleted, and columns missing from either side are filled with nulls.
        """
        current = self.version(name) if name in self else Version(updates.schema)
        new_fields = (
            field for field in updates.schema if field.name not in current.schema.names
        )
        schema = StructType([*current.schema, *new_fields])
        affected_folders = self._touched_folders(name, current, keys, updates)
        if affected_folders or name in _PARTITIONED_TABLES:
            candidates_df, unchanged_df = split_by_keys(
                self.read(Version(schema, affected_folders)), self.read(keys)
            )
            merged_df = anti_join(candidates_df, self.read(keys)).unionByName(
                self.read(updates), allowMissingColumns=True
            )
            if self._lies_by_month(name, Version(schema, affected_folders)):
                updates = self.stage_by_month(name, merged_df, in_place=unchanged_df)
            else:
                updates = self.stage_by_month(name, merged_df.unionByName(unchanged_df))
        unaffected_folders = (
            folder for folder in current.folders if folder not in affected_folders
        )
        return self._with_few_folders(
            name, Version(schema, (*unaffected_folders, *updates.folders))
        )

    def appended(self, name: str, staged: Version) -> Version:
        """Return a version with the staged rows appended to the table's current rows."""
        existing_folders = self.version(name).folders if name in self else ()
        return self._with_few_folders(
            name, Version(staged.schema, existing_folders + staged.folders)
        )

    def commit(
        self, versions: Mapping[str, Version], marks: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically commit staged versions and progress markers."""
        with self._lock:
            versions, marks = {**self._versions, **versions}, {
                **self.marks,
                **(marks or {}),
            }
            tables = {
                name: {**version._asdict(), "schema": version.schema.jsonValue()}
                for name, version in versions.items()
            }
            self._commits.create_text(
                f"{self._number + 1}.json",
                json.dumps({"tables": tables, "marks": marks}),
            )
            self._number, self._versions, self.marks = self._number + 1, versions, marks

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Stage and commit a table's new contents, then read them back."""
        self.commit({name: self.stage(name, df)})
        return self.table(name)

    def compact(self, name: str) -> str:
        """Return a root folder containing exactly the table's current files, rewriting the table if necessary."""
        folders = self.version(name).folders
        roots = {
            folder.partition(f"/{MONTH_PARTITION_COLUMN}=")[0] for folder in folders
        }
        if len(roots) == 1 and set(
            Folder(self.spark, *roots).find(f"{MONTH_PARTITION_COLUMN}=*")
        ) <= set(folders):
            return roots.pop()
        staged = self.stage_by_month(name, self.table(name))
        self.commit(
            {name: staged if staged.folders else self.stage(name, self.read(staged))}
        )
        return self.compact(name)

    def unused_folders(self) -> list[str]:
        """List orphaned folders from old versions and aborted runs. They are safe to delete while no job is running."""
        referenced = {
            marker for marker in self.marks.values() if isinstance(marker, str)
        }
        referenced.update(
            folder for version in self._versions.values() for folder in version.folders
        )
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        data_folders = Folder(self.spark, self.root).find("[^_]*/*/*")
        partitions = (
            partition
            for parent in referenced_parents.intersection(data_folders)
            for partition in Folder(self.spark, parent).find("*=*")
        )
        return sorted({*data_folders, *partitions} - referenced - referenced_parents)

    def _scan(self, schema_json: str, folders: tuple[str, ...]) -> DataFrame:
        schema = StructType.fromJson(json.loads(schema_json))
        if not folders:
            return create_literal_df(self.spark, [], schema)
        with while_set(self.spark, LISTING_DEFAULTS):
            return self.spark.read.schema(schema).parquet(*folders)

    def _touched_folders(
        self, name: str, current: Version, keys: Version, updates: Version
    ) -> tuple[str, ...]:
        """Find the folders to rewrite with one scan of the key columns, collecting one row per folder or month.

        Folder row counts are computed only where a merge is possible: in changed months with a folder that matches no key.
        """
        if not current.folders:
            return ()
        existing_keys_df = self._with_folder(current, *keys.schema.names)
        affected_folders = set(
            _count_rows_per_folder(look_up(existing_keys_df, self.read(keys)), current)
        )
        months = {
            _parse_partition_month(folder)
            for folder in current.folders
            if folder not in affected_folders
        } - {None}
        if months and (table := _PARTITIONED_TABLES.get(name)):
            output_counts = Counter(
                dict(
                    self.read(updates)
                    .groupBy(_month_partition_expr(table))
                    .count()
                    .collect()
                )
            )
            months &= {*output_counts, *map(_parse_partition_month, affected_folders)}
            merge_candidates = current._replace(
                folders=tuple(
                    path
                    for path in current.folders
                    if _parse_partition_month(path) in months
                )
            )
            row_counts = (
                _count_rows_per_folder(
                    self._with_folder(merge_candidates), merge_candidates
                )
                if months
                else {}
            )
            for folder in reversed(merge_candidates.folders):
                month = _parse_partition_month(folder)
                row_count = row_counts.get(folder, 0)
                if (
                    folder in affected_folders
                    or 0 < row_count <= MERGE_FACTOR * output_counts[month]
                ):
                    output_counts[month] += row_count
                    affected_folders.add(folder)
        return tuple(folder for folder in current.folders if folder in affected_folders)

    def _with_folder(self, version: Version, *columns: str) -> DataFrame:
        """Select ``columns`` plus ``_folder``, the path suffix of each row's folder. The version must have folders."""
        path_suffix = substring_index("_metadata.file_path", "/", -3)
        folder_name = regexp_extract(
            path_suffix, r"([0-9a-f]{32}(?:/\w+=\d+)?)/[^/]*$", 1
        )
        return self._opened(version.schema.json(), version.folders).select(
            *columns, folder_name.alias("_folder")
        )

    def _lies_by_month(self, name: str, version: Version) -> bool:
        """Check whether partitioning by month without a shuffle would avoid creating too many small files.

        This holds for data already partitioned by month, and for tables ingested in roughly date order.
        """
        if not (table := _PARTITIONED_TABLES.get(name)):
            return False
        df = self._opened(version.schema.json(), version.folders)
        if any(_parse_partition_month(folder) is None for folder in version.folders):
            file_months_df = df.select(
                "_metadata.file_path",
                _month_partition_expr(table).alias(MONTH_PARTITION_COLUMN),
            ).distinct()
            file_count, partition_count = file_months_df.agg(
                F.count("*"), count_distinct(MONTH_PARTITION_COLUMN)
            ).first()
        else:
            file_count = len(df.inputFiles())
            partition_count = len(version.folders)
        excess_files = file_count - SPARE_FILES * partition_count
        sizes = (Folder(self.spark, folder).size for folder in version.folders)
        return excess_files <= 0 or excess_files * FILE_BYTES <= sum(sizes)

    def _with_few_folders(self, name: str, version: Version) -> Version:
        """Apply size-tiered compaction: merge a folder with all newer ones once their total size reaches its own.

        This keeps both the folder count and write amplification logarithmic.
        """
        if name in _PARTITIONED_TABLES or len(version.folders) < 2:
            return version
        sizes = [Folder(self.spark, folder).size for folder in version.folders]
        for start, size in enumerate(sizes[:-1]):
            if size <= sum(sizes[start + 1 :]):
                recent_df = self.read(version._replace(folders=version.folders[start:]))
                compacted = self.stage(name, recent_df.hint("rebalance"))
                return version._replace(
                    folders=version.folders[:start] + compacted.folders
                )
        return version

    def _write(self, name: str, df: DataFrame, *partition_by: str) -> str:
        folder = self.new_folder(name)
        df.write.parquet(
            folder,
            partitionBy=list(partition_by) or None,
            compression=get_parquet_codec(self.spark),
        )
        return folder

    def _latest_commit(self) -> int:
        """Find the latest commit by exponential search. Commit numbers are consecutive, so no listing is needed."""
        latest, step = 0, 1
        while step:
            if self._commits.has(f"{latest + step}.json"):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def _load_commit(
        self, commit_number: int
    ) -> tuple[dict[str, Version], dict[str, Any]]:
        manifest = json.loads(self._commits.read_text(f"{commit_number}.json"))
        if any(entry.get("patches") for entry in manifest["tables"].values()):
            raise ValueError(
                f"{self.root} has tables with patches; compact it with version 0.1 first"
            )
        versions = {
            name: Version(StructType.fromJson(entry["schema"]), tuple(entry["folders"]))
            for name, entry in manifest["tables"].items()
        }
        return versions, manifest["marks"]


def _count_rows_per_folder(df: DataFrame, version: Version) -> dict[str, int]:
    """Count the rows of ``df`` in each of a version's folders, omitting folders with none."""
    counts = df.groupBy("_folder").count().collect()
    return {
        folder: count
        for folder in version.folders
        for suffix, count in counts
        if folder.endswith(suffix)
    }


def _month_partition_expr(table: Table) -> Column:
    column = table.dated_by
    month = (
        f"year({column}) * 100 + month({column})"
        if table.field(column).type == TIMESTAMP
        else f"{column} div 100"
    )
    return expr(f"int(greatest({month}, 0))")


def _parse_partition_month(folder: str) -> int | None:
    _, separator, month = folder.rpartition(f"/{MONTH_PARTITION_COLUMN}=")
    return int(month) if separator else None
