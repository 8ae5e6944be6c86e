"""Versioned, file-based tables that use the write-audit-publish pattern.

Spark's overwrite mode deletes a table before writing its replacement, so a failed job leaves
nothing to read. Here each version is written to ``<root>/<schema>/<table>/v<number>`` and is
published by adding a marker file to that directory. A version that changes only some partitions
references the unchanged partition directories in its marker. Each table has one writer at a time.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lag, lit, spark_partition_id
from pyspark.sql.types import StructType

from pricetide.functions.keys import hash_range_bucket
from pricetide.operators.frames import estimate_input_bytes, create_small_df
from pricetide.operators.joins import broadcast_table_if_small, join_null_safe
from pricetide.session import run_concurrently
from pricetide.sources import csv_format
from pricetide.sources.files import FileSystemClient, escape_glob
from pricetide.sources.scans import read_partition_per_file, read_in_small_splits
from pricetide.sources.scratch import PARQUET_OPTIONS, create_session_folder

PUBLISH_MARKER = "_published.json"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Shuffle into fewer files when the average row count per file would fall below this threshold.
MIN_FILE_ROWS = 4_000
# Inputs this many times smaller than range_bytes are assumed to fit one range, skipping the stats.
UNPACKING_FACTOR = 256


class TableNotFound(LookupError):
    """Raised when a table has no published version."""


@dataclass(frozen=True)
class TableLayout:
    """Physical layout of a table. ``partition_by`` names a date or integer column.

    Files are sorted by ``cluster_by``, whose first column is a hexadecimal hash. The hash is
    uniformly distributed, so each partition is split into equal hash ranges without sampling: one
    per ``range_bytes`` of in-memory data. ``buckets`` is the partition count of a hash-partitioned
    table.

    With ``cluster_by`` or ``in_place``, suitably distributed data is written without a shuffle.
    Checking the distribution scans the layout columns, so they should be cheap to read.
    """

    partition_by: str | None = None
    cluster_by: Sequence[str] = ()
    file_format: str = "parquet"
    range_bytes: int = 256 * 1024**2
    buckets: int | None = None
    in_place: bool = False

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that produces evenly sized files, splitting large partitions across tasks."""
        partition_columns = self._partitions
        if self.cluster_by or self.in_place:
            df = self._arranged(df).sortWithinPartitions(
                *partition_columns, *self.cluster_by
            )
        elif partition_columns:
            df = df.hint("rebalance", *partition_columns)
        options = (
            csv_format.WRITE_OPTIONS if self.file_format == "csv" else PARQUET_OPTIONS
        )
        return (
            df.write.format(self.file_format)
            .options(**options)
            .partitionBy(partition_columns)
        )

    @property
    def read_options(self) -> dict[str, str]:
        return csv_format.STRICT_READ_OPTIONS if self.file_format == "csv" else {}

    @property
    def _partitions(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    def _arranged(self, df: DataFrame) -> DataFrame:
        is_small = estimate_input_bytes(df) * UNPACKING_FACTOR <= self.range_bytes
        if is_small and self.cluster_by:
            parallelism = df.sparkSession.sparkContext.defaultParallelism
            return df.repartition(parallelism, self._partition_value())
        if is_small:
            return df.hint("rebalance", *self._partitions)

        partition_stats = self._as_they_lie(df)
        row_bytes = sum(40 if dtype == "string" else 8 for _, dtype in df.dtypes)
        rows_per_range = math.ceil(self.range_bytes / row_bytes)
        meets_min_file_rows = sum(
            s.rows for s in partition_stats
        ) >= MIN_FILE_ROWS * sum(s.files for s in partition_stats)
        if not self.cluster_by:
            return (
                df if meets_min_file_rows else df.hint("rebalance", *self._partitions)
            )
        if meets_min_file_rows and not any(
            s.overlaps or s.largest > 2 * rows_per_range for s in partition_stats
        ):
            return df

        task_allocations, num_tasks = [], 0
        for stats in partition_stats:
            num_ranges = math.ceil(stats.rows / rows_per_range)
            task_allocations.append((stats.partition, num_tasks, num_ranges))
            num_tasks += num_ranges
        keyed_df = df.withColumn("_partition", self._partition_value())
        schema = f"_partition {keyed_df.dtypes[-1][1]}, _first int, _ranges int"
        lookup_df = broadcast_table_if_small(
            create_small_df(df.sparkSession, task_allocations, schema)
        )
        task_id = col("_first") + hash_range_bucket(self.cluster_by[0], col("_ranges"))
        joined_df = join_null_safe(keyed_df, lookup_df, ["_partition"], "left")
        return joined_df.repartitionById(num_tasks, task_id).drop(*lookup_df.columns)

    def _as_they_lie(self, df: DataFrame) -> list[Row]:
        """Collect per-partition statistics on the files a shuffle-free write would produce."""
        key_bucket = (
            hash_range_bucket(self.cluster_by[0], 16**6) if self.cluster_by else lit(0)
        )
        task_id = spark_partition_id()
        partition = self._partition_value()
        previous_max_key = lag("last").over(
            Window.partitionBy("partition").orderBy("first")
        )
        return (
            df.select(
                partition.alias("partition"),
                task_id.alias("task"),
                key_bucket.alias("key"),
            )
            .groupBy("partition", "task")
            .agg(
                count("*").alias("n"),
                F.min("key").alias("first"),
                F.max("key").alias("last"),
            )
            .withColumn("overlaps", col("first") <= previous_max_key)
            .groupBy("partition")
            .agg(
                count("*").alias("files"),
                F.sum("n").alias("rows"),
                F.max("n").alias("largest"),
                bool_or("overlaps").alias("overlaps"),
            )
            .collect()
        )

    def _partition_value(self) -> Column:
        return col(self.partition_by) if self.partition_by else lit(0)


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one table version. ``batch_id`` is the last micro-batch it includes.

    ``inherited`` lists the partition directories it reuses from earlier versions.
    """

    path: str
    schema: StructType
    layout: TableLayout
    batch_id: int = -1
    inherited: Sequence[str] = ()


class Warehouse:
    """Versioned tables under one root directory, addressed as ``schema.table``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileSystemClient(spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch storage, deleted on application exit."""
        return cls(spark, create_session_folder(spark, "warehouse"))

    def create_schema(self, schema: str) -> None:
        """Create a schema if it doesn't exist."""
        self.files.make_folder(f"{self.root}/{schema}")

    def schemas(self) -> list[str]:
        """List schema names, skipping the underscore-prefixed directories used for checkpoints."""
        return [
            e.name
            for e in self.files.list_folder(self.root)
            if not e.name.startswith("_")
        ]

    def tables(self, schema: str) -> list[str]:
        """List the unqualified names of the published tables in a schema."""
        folders = self.files.list_folder(f"{self.root}/{schema}")
        return [folder.name for folder in folders if self._published_path(folder.path)]

    def exists(self, name: str) -> bool:
        return self._published_path(self._folder(name)) is not None

    def current(self, name: str) -> TableVersion:
        """Return the latest published version of a table."""
        path = self._published_path(self._folder(name))
        if path is None:
            raise TableNotFound(f"{name} is not published under {self.root}")
        marker = self.files.read_marker(f"{path}/{PUBLISH_MARKER}")
        schema = StructType.fromJson(marker["schema"])
        layout = TableLayout(**marker["layout"])
        return TableVersion(
            path, schema, layout, marker["batch_id"], marker.get("inherited", ())
        )

    def superseded(self, name: str) -> list[str]:
        """List older version paths the current version doesn't reference, for a retention job."""
        current = self.current(name)
        referenced_versions = tuple(
            partition.partition("/")[0] for partition in current.inherited
        )
        older_paths = [
            path
            for path in self._version_paths(self._folder(name))
            if path < current.path
        ]
        return [path for path in older_paths if not path.endswith(referenced_versions)]

    def read(self, name: str, by_file: bool = False) -> DataFrame:
        """Read the current version. The DataFrame stays pinned to it if the table is replaced.

        ``by_file`` reads one file per task, which preserves clustering for downstream operations.
        """
        return self.read_version(self.current(name), by_file)

    def read_version(self, version: TableVersion, by_file: bool = False) -> DataFrame:
        """Read a specific version, whether or not it is published."""
        paths = self._partition_paths(version) if version.inherited else [version.path]
        return self._load(version, paths, by_file)

    def read_touched(self, name: str, changes_df: DataFrame) -> DataFrame:
        """Read only the partitions affected by ``changes_df``, without listing files in the rest."""
        version = self.current(name)
        partition_column = version.layout.partition_by
        affected_partitions = {
            f"{partition_column}={NULL_PARTITION if value is None else value}"
            for (value,) in changes_df.select(partition_column).distinct().collect()
        }
        partition_paths = self._partition_paths(version)
        return self._load(
            version,
            [
                path
                for path in partition_paths
                if path.rpartition("/")[2] in affected_partitions
            ],
        )

    def draft(
        self,
        name: str,
        df: DataFrame,
        layout: TableLayout = TableLayout(),
        batch_id: int = -1,
    ) -> TableVersion:
        """Write a new version that is invisible to readers until it is committed."""
        version = TableVersion(
            self._next_path(name), df.schema.toNullable(), layout, batch_id
        )
        self.files.claim(version.path)
        layout.writer(df).save(version.path)
        return version

    def discard(self, version: TableVersion) -> None:
        """Delete a version drafted by this instance. Versions from earlier runs are not deleted."""
        self.files.remove_if_claimed(version.path)

    def commit(self, version: TableVersion) -> None:
        """Atomically publish a draft by writing its marker file."""
        marker = {
            "schema": version.schema.jsonValue(),
            "layout": asdict(version.layout),
            "batch_id": version.batch_id,
            "inherited": version.inherited,
        }
        self.files.write_marker(f"{version.path}/{PUBLISH_MARKER}", marker)

    def publish(
        self,
        name: str,
        df: DataFrame,
        layout: TableLayout = TableLayout(),
        batch_id: int = -1,
    ) -> DataFrame:
        """Replace an entire table and return a DataFrame over the published version."""
        version = self.draft(name, df, layout, batch_id)
        self.commit(version)
        return self.read_version(version)

    def publish_all(
        self, schema: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Replace independent tables in a schema concurrently and return the published data."""
        writes = [
            partial(self.publish, f"{schema}.{name}", df) for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def create_if_missing(
        self, name: str, schema: StructType, layout: TableLayout = TableLayout()
    ) -> None:
        """Publish an empty table to append to, unless the table already exists."""
        if not self.exists(name):
            self.commit(
                TableVersion(self._next_path(name), schema.toNullable(), layout)
            )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to the current version, matching columns by name."""
        version = self.current(name)
        version.layout.writer(df.to(version.schema)).mode("append").save(version.path)

    def append_new(self, name: str, df: DataFrame, key: str) -> None:
        """Deduplicate ``df`` by ``key`` and append only new keys, making the call idempotent.

        Keys must be non-null, and in a partitioned table a key must determine its partition.
        """
        is_partitioned = self.current(name).layout.partition_by is not None
        existing_df = self.read_touched(name, df) if is_partitioned else self.read(name)
        deduplicated_df = df.dropDuplicates([key])
        self.append(
            name, deduplicated_df.join(existing_df.select(key), key, "left_anti")
        )

    def replace_partitions(self, name: str, df: DataFrame) -> None:
        """Atomically overwrite the partitions present in ``df``, leaving the others unchanged."""
        self._amend(name, df, keep_touched=False)

    def extend_partitions(self, name: str, df: DataFrame) -> None:
        """Append rows to a partitioned table. Unlike ``append``, this is atomic."""
        self._amend(name, df, keep_touched=True)

    def compact(self, name: str) -> None:
        """Compact the small files left by repeated appends into a new version with fewer files."""
        version = self.current(name)
        df = self.read_version(version).hint("rebalance")
        draft = self.draft(
            name, df, replace(version.layout, in_place=False), version.batch_id
        )
        self.commit(replace(draft, layout=version.layout))

    def _amend(self, name: str, df: DataFrame, keep_touched: bool) -> None:
        current = self.current(name)
        if current.layout.partition_by is None:
            raise ValueError(f"{name} has no partitions")
        draft = self.draft(
            name, df.to(current.schema), current.layout, current.batch_id
        )
        replaced = (
            () if keep_touched else {e.name for e in self.files.list_folder(draft.path)}
        )
        existing = [path.split("/")[-2:] for path in self._partition_paths(current)]
        inherited = [
            f"{version_dir}/{partition}"
            for version_dir, partition in existing
            if partition not in replaced
        ]
        self.commit(replace(draft, inherited=inherited))

    def _partition_paths(self, version: TableVersion) -> list[str]:
        table_path, _, version_dir = version.path.rpartition("/")
        own_partitions = [
            f"{version_dir}/{e.name}"
            for e in self.files.list_folder(version.path)
            if "=" in e.name
        ]
        return [
            f"{table_path}/{partition}"
            for partition in (*own_partitions, *version.inherited)
        ]

    def _folder(self, name: str) -> str:
        if not re.fullmatch(r"[a-z0-9_]+\.[a-z0-9_]+", name):
            raise ValueError(f"{name!r} is not of the form schema.table")
        return f"{self.root}/{name.replace('.', '/')}"

    def _version_paths(self, table_path: str) -> list[str]:
        return [
            e.path
            for e in self.files.list_folder(table_path)
            if re.fullmatch(r"v\d{9}", e.name)
        ]

    def _published_path(self, table_path: str) -> str | None:
        newest_first = reversed(self._version_paths(table_path))
        return next(
            (
                path
                for path in newest_first
                if self.files.exists(f"{path}/{PUBLISH_MARKER}")
            ),
            None,
        )

    def _next_path(self, name: str) -> str:
        table_path = self._folder(name)
        latest_version = max(
            (int(path[-9:]) for path in self._version_paths(table_path)), default=0
        )
        return f"{table_path}/v{latest_version + 1:09d}"

    def _load(
        self, version: TableVersion, paths: Sequence[str], by_file: bool = False
    ) -> DataFrame:
        layout = version.layout
        escaped_paths = [escape_glob(path) for path in paths]
        options = {"basePath": version.path, **layout.read_options}
        if version.inherited:
            table_path = version.path.rpartition("/")[0]
            options |= {"basePath": table_path, "ignoreInvalidPartitionPaths": True}
        df = (read_partition_per_file if by_file else read_in_small_splits)(
            self.spark,
            lambda reader: reader.load(
                escaped_paths, layout.file_format, version.schema, **options
            ),
        )
        return df.select(version.schema.names) if layout.partition_by else df
