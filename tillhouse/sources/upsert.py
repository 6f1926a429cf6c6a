"""Upserts into a partitioned Parquet table, rewriting only the partitions that change.

Spark doesn't overwrite multiple partitions atomically, so an interrupted in-place overwrite would lose
rows. The changed rows, and the unchanged rows in the same partitions, are therefore staged inside the
table's directory first. Publishing them is idempotent, and the next call completes an interrupted
upsert. A table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.frames import collect_bounded, union_by_name
from tillhouse.operators.joins import sparse_lookup
from tillhouse.session import run_concurrently
from tillhouse.sources.files import (
    join_path,
    list_entry_names,
    move_files,
    read_marker,
    get_size_in_bytes,
    write_marker,
)
from tillhouse.sources.scratch import ScratchFolder
from tillhouse.sources.tables import (
    COMPRESSION,
    PARTITION_COLUMN,
    get_change_log_path,
    read_latest_changes,
    get_partition_path,
    create_partitioned_writer,
    list_partitions,
    read_manifest,
    read_table,
    write_manifest,
)

# A change log is compacted once it reaches this many entries, or this fraction of its table's size in bytes.
MAX_LOG_ENTRIES, MAX_LOG_SHARE = 32, 0.25

_STAGING_DIR = "_staging"
_CHANGED, _STAYING = "changed", "staying"

# Marker files that record which steps of an upsert have completed.
_STAGED = "staged.json"
_OVERWRITTEN = "overwritten.json"


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A partitioned Parquet table that supports upserts by key.

    Attributes:
        partition: A low-cardinality integer expression that assigns each row to a partition.
        rows_move: Whether a key's partition can change, as when it depends on non-key columns. If so,
            the stored keys are scanned to find the partitions that hold the old rows.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    partition: Column
    rows_move: bool = False

    def exists(self) -> bool:
        """Complete any interrupted upsert, then return whether the table exists."""
        self._publish_staged()
        return read_manifest(self.spark, self.path) is not None

    def read(self) -> DataFrame:
        """Complete any interrupted upsert, then read the table."""
        self._publish_staged()
        return read_table(self.spark, self.path)

    def append(self, changes: DataFrame) -> None:
        """Upsert through a change log, for changes that span all partitions and have the table's columns.

        The log is merged on read and periodically compacted into the table.
        """
        if not self.exists():
            return self.upsert(changes)
        manifest = read_manifest(self.spark, self.path)
        schema = StructType.fromJson(manifest["schema"])
        entry_count = manifest.get("logged", 0) + 1
        log_df = changes.withColumn(PARTITION_COLUMN, self.partition)
        log_df = log_df.select(
            *[F.col(field.name).cast(field.dataType) for field in schema]
        )
        log_df.write.parquet(
            get_change_log_path(self.path, entry_count - 1),
            mode="overwrite",
            compression=COMPRESSION,
        )
        write_manifest(
            self.spark, self.path, schema, logged=entry_count, keys=list(self.keys)
        )

        log_bytes = sum(
            get_size_in_bytes(self.spark, get_change_log_path(self.path, entry))
            for entry in range(entry_count)
        )
        partition_paths = [
            get_partition_path(self.path, partition_id)
            for partition_id in list_partitions(self.spark, self.path)
        ]
        table_bytes = sum(
            get_size_in_bytes(self.spark, path) for path in partition_paths
        )
        if entry_count >= MAX_LOG_ENTRIES or log_bytes >= MAX_LOG_SHARE * table_bytes:
            self.upsert(self.read().limit(0))

    def upsert(self, changes: DataFrame, dropped_keys: DataFrame | None = None) -> None:
        """Upsert `changes` (one row per key), replacing all rows with a matching key, and compact the log.

        Args:
            dropped_keys: Keys whose existing rows are deleted even if `changes` has no row for them.
        """
        existing_df = (
            read_table(self.spark, self.path, with_partition=True)
            if self.exists()
            else None
        )
        if existing_df is not None and PARTITION_COLUMN not in existing_df.columns:
            raise ValueError(
                f"{self.path} must be written with a partition to take upserts"
            )
        if (manifest := read_manifest(self.spark, self.path) or {}).get("logged"):
            log_df = read_latest_changes(self.spark, self.path, manifest).drop(
                PARTITION_COLUMN
            )
            changes = union_by_name(
                [changes, log_df.join(changes, list(self.keys), "left_anti")]
            )
        staging = ScratchFolder(
            self.spark, join_path(self.path, _STAGING_DIR), "upsert"
        )
        self._stage(changes, dropped_keys, existing_df, staging.path)
        self._publish(staging.path)
        staging.remove()

    def _stage(
        self,
        changes: DataFrame,
        dropped_keys: DataFrame | None,
        existing_df: DataFrame | None,
        staging_dir: str,
    ) -> None:
        existing_types = (
            {}
            if existing_df is None
            else {field.name: field.dataType for field in existing_df.schema}
        )
        casts = {
            name: F.col(name).cast(existing_types[name])
            for name in changes.columns
            if name in existing_types
        }
        changed_df = changes.withColumns(
            {**casts, PARTITION_COLUMN: self.partition.cast("long")}
        )
        _write_partitions(
            changed_df.hint("rebalance", PARTITION_COLUMN),
            join_path(staging_dir, _CHANGED),
        )
        affected_partitions = list_partitions(
            self.spark, join_path(staging_dir, _CHANGED)
        )
        schema = changed_df.schema

        if existing_df is not None:
            schema = union_by_name([existing_df, changed_df]).schema
            changed_keys = (
                self.spark.read.schema(schema)
                .parquet(join_path(staging_dir, _CHANGED))
                .select(*self.keys)
            )
            if dropped_keys is not None:
                changed_keys = changed_keys.union(dropped_keys.select(*self.keys))
            if self.rows_move or dropped_keys is not None:
                removed_df = (
                    sparse_lookup(existing_df, changed_keys, self.keys, "left_semi")
                    if self.rows_move
                    else dropped_keys
                )
                affected_partitions |= {
                    row[0]
                    for row in collect_bounded(
                        removed_df.select(self.partition).distinct(), "partitions"
                    )
                }
            if partitions_to_rewrite := affected_partitions & list_partitions(
                self.spark, self.path
            ):
                affected_df = existing_df.where(
                    F.col(PARTITION_COLUMN).isin(partitions_to_rewrite)
                )
                unchanged_df = sparse_lookup(
                    affected_df, changed_keys, self.keys, "left_anti"
                )
                _write_partitions(unchanged_df, join_path(staging_dir, _STAYING))
        write_marker(
            self.spark,
            join_path(staging_dir, _STAGED),
            {"partitions": sorted(affected_partitions), "schema": schema.jsonValue()},
        )

    def _publish_staged(self) -> None:
        for name in list_entry_names(self.spark, join_path(self.path, _STAGING_DIR)):
            self._publish(join_path(self.path, _STAGING_DIR, name))

    def _publish(self, staging_dir: str) -> None:
        """Overwrite the affected partitions with the changed rows, then move the unchanged rows' files back."""
        staged_marker = read_marker(self.spark, join_path(staging_dir, _STAGED))
        if not staged_marker:
            return
        schema = StructType.fromJson(staged_marker["schema"])
        affected_partitions = set(staged_marker["partitions"])
        if not read_marker(self.spark, join_path(staging_dir, _OVERWRITTEN)):
            write_manifest(self.spark, self.path, schema, changing=True)
            changed_df = self.spark.read.schema(schema).parquet(
                join_path(staging_dir, _CHANGED)
            )
            _write_partitions(changed_df, self.path)
            for partition_id in affected_partitions - list_partitions(
                self.spark, join_path(staging_dir, _CHANGED)
            ):
                changed_df.drop(PARTITION_COLUMN).limit(0).write.parquet(
                    get_partition_path(self.path, partition_id), mode="overwrite"
                )
            write_marker(
                self.spark, join_path(staging_dir, _OVERWRITTEN), {"done": True}
            )

        def restore_unchanged_rows(partition_id: int) -> None:
            move_files(
                self.spark,
                get_partition_path(join_path(staging_dir, _STAYING), partition_id),
                get_partition_path(self.path, partition_id),
            )

        run_concurrently(
            self.spark,
            restore_unchanged_rows,
            list_partitions(self.spark, join_path(staging_dir, _STAYING)),
        )
        write_manifest(self.spark, self.path, schema)
        write_marker(self.spark, join_path(staging_dir, _STAGED), {})
        self.spark.catalog.refreshByPath(self.path)


def _write_partitions(df: DataFrame, path: str) -> None:
    """Overwrite only the partitions of `path` that are present in `df`."""
    writer = create_partitioned_writer(df).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", compression=COMPRESSION)
