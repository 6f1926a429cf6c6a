"""Table storage as plain folders of zstd-compressed Parquet that any tool can read.

A small manifest is written to the folder after the data. It distinguishes a complete table from an
interrupted write, and stores the schema so that empty tables can be read. It also tracks the change log
written by `KeyedTable.append`; other tools see those changes only after compaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.sources.files import (
    join_path,
    list_entry_names,
    read_marker,
    write_marker,
)

COMPRESSION = "zstd"

# The column that names a partitioned table's subfolders.
PARTITION_COLUMN = "part"

# Each task keeps up to this many partition files open and buffers one row group per file.
MAX_OPEN_FILES, ROW_GROUP_BYTES = 48, 16 * 2**20
MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

_MANIFEST_FILE = "_table.json"
_PARTIAL_WRITE_PREFIXES = ("_", ".", "part-", f"{PARTITION_COLUMN}=")


class IncompleteTableError(FileNotFoundError):
    """Raised when a table is missing or a write to it was interrupted."""


def write_table(
    df: DataFrame,
    path: str,
    partition_expr: Column | None = None,
    build_id: str | None = None,
) -> DataFrame:
    """Write `df` and return the stored table. Overwrites an existing table, but never an unrelated folder.

    Args:
        partition_expr: Low-cardinality integer expression that determines each row's partition.
        build_id: ID of the build writing the table, as returned by `get_build_id`.
    """
    spark = df.sparkSession
    output_df = (
        df
        if partition_expr is None
        else df.withColumn(PARTITION_COLUMN, partition_expr.cast("long"))
    )
    if read_manifest(spark, path):
        write_manifest(spark, path, output_df.schema, changing=True)
    elif not all(
        name.startswith(_PARTIAL_WRITE_PREFIXES)
        for name in list_entry_names(spark, path)
    ):
        raise FileExistsError(
            f"{path} holds something other than a table, and won't be replaced"
        )
    writer = (
        output_df.write
        if partition_expr is None
        else create_partitioned_writer(output_df)
    )
    writer.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", compression=COMPRESSION
    )
    write_manifest(spark, path, output_df.schema, build_id=build_id)
    return spark.read.schema(output_df.schema).parquet(path).drop(PARTITION_COLUMN)


def create_partitioned_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that writes `PARTITION_COLUMN` partitions concurrently to avoid a sort and spill.

    Spark only supports this as a session setting, so this sets `MAX_CONCURRENT_WRITERS_KEY` if it is unset.
    """
    if df.sparkSession.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None:
        df.sparkSession.conf.set(MAX_CONCURRENT_WRITERS_KEY, MAX_OPEN_FILES)
    return df.write.partitionBy(PARTITION_COLUMN).option(
        "parquet.block.size", ROW_GROUP_BYTES
    )


def read_table(
    spark: SparkSession, path: str, with_partition: bool = False
) -> DataFrame:
    """Read a table with its change log applied, raising if it is missing or partially written."""
    manifest = read_manifest(spark, path)
    if manifest is None:
        raise IncompleteTableError(f"{path} is missing or was not written to the end")
    if manifest.get("changing"):
        raise IncompleteTableError(
            f"{path} is being changed; if that job was stopped, run it again"
        )
    df = spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(path)
    if manifest.get("logged"):
        changes_df = read_latest_changes(spark, path, manifest)
        df = changes_df.unionByName(df.join(changes_df, manifest["keys"], "left_anti"))
    return df if with_partition else df.drop(PARTITION_COLUMN)


def get_change_log_path(path: str, entry_index: int) -> str:
    """Return the path of one entry in a table's change log."""
    return join_path(path, "_log", str(entry_index))


def read_latest_changes(spark: SparkSession, path: str, manifest: dict) -> DataFrame:
    """Return the latest change log row for each key."""
    schema = StructType.fromJson(manifest["schema"])
    change_log_df = spark.read.schema(schema).parquet(
        *[get_change_log_path(path, index) for index in range(manifest["logged"])]
    )
    entry_index = F.element_at(F.split("_metadata.file_path", "/"), -2).cast("int")
    return (
        change_log_df.groupBy(manifest["keys"])
        .agg(F.max_by(F.struct(*schema.names), entry_index).alias("row"))
        .select("row.*")
    )


def get_partition_path(path: str, partition_value: int) -> str:
    """Return the path of one table partition."""
    return join_path(path, f"{PARTITION_COLUMN}={partition_value}")


def list_partitions(spark: SparkSession, path: str) -> set[int]:
    """Return the partition values that have a subfolder under `path`."""
    prefix = f"{PARTITION_COLUMN}="
    return {
        int(name.removeprefix(prefix))
        for name in list_entry_names(spark, path)
        if name.startswith(prefix)
    }


def is_table_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table is fully written and can be read by `read_table`."""
    manifest = read_manifest(spark, path)
    return manifest is not None and not manifest.get("changing")


def get_build_id(spark: SparkSession, path: str) -> str | None:
    """Return the ID of the build that wrote a table, or None if the table is missing or has since been modified."""
    return (read_manifest(spark, path) or {}).get("build_id")


def set_build_id(spark: SparkSession, path: str, build_id: str) -> None:
    """Set a modified table's build ID to mark it as consistent with the other tables in that build."""
    write_manifest(
        spark,
        path,
        read_table(spark, path, with_partition=True).schema,
        build_id=build_id,
    )


def read_manifest(spark: SparkSession, path: str) -> dict | None:
    """Return a table's schema and metadata, or None if it has no readable manifest."""
    return read_marker(spark, join_path(path, _MANIFEST_FILE))


def write_manifest(
    spark: SparkSession, path: str, schema: StructType, **notes: object
) -> None:
    """Write the manifest for the table at `path`, with its schema and any metadata in `notes`."""
    write_marker(
        spark, join_path(path, _MANIFEST_FILE), {"schema": schema.jsonValue(), **notes}
    )
