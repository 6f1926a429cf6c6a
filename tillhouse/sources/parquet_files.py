"""Typed Parquet sources. Spark reads missing columns as nulls, so file schemas are validated first."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.sources.files import resolve_hadoop_path

# Up to this many files, reading footers on the driver is faster than running a Spark job.
MAX_FILES_OPENED_DIRECTLY = 64


class MissingColumnError(ValueError):
    """Raised when a Parquet file is missing a required column."""


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of `schema` from a Parquet file or folder, raising if the first file is missing any.

    Column names are case-insensitive. Partition columns in the path, such as `day=5`, count as present.
    """
    df = spark.read.schema(schema).parquet(path)
    _validate_file_schemas(df, df.inputFiles()[:1])
    return df


def validate_all_file_schemas(df: DataFrame) -> None:
    """Raise if any input file of a `read_parquet` result is missing a column.

    With many files, this requires a scan of the data.
    """
    uris = df.inputFiles()
    _validate_file_schemas(
        df,
        (
            uris[1:]
            if len(uris) <= MAX_FILES_OPENED_DIRECTLY
            else _find_files_with_all_null_column(df)
        ),
    )


def _validate_file_schemas(df: DataFrame, uris: Iterable[str]) -> None:
    for file in map(unquote, uris):
        partition_columns = {
            segment.split("=")[0].lower()
            for segment in file.split("/")
            if "=" in segment
        }
        available_columns = (
            _read_column_names(df.sparkSession, file) | partition_columns
        )
        if missing := [
            name for name in df.columns if name.lower() not in available_columns
        ]:
            raise MissingColumnError(
                f"{file} lacks these columns: {', '.join(missing)}"
            )


def _find_files_with_all_null_column(df: DataFrame) -> Iterator[str]:
    """Find files with an all-null column, since only those can be missing a column."""
    min_non_null_count = F.array_min(
        F.array(*[F.count(name) for name in df.columns])
    ).alias("fewest_values")
    candidates_df = (
        df.groupBy("_metadata.file_path")
        .agg(min_non_null_count)
        .where("fewest_values = 0")
    )
    return (row.file_path for row in candidates_df.toLocalIterator())


def _read_column_names(spark: SparkSession, file: str) -> set[str]:
    input_file_cls = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    input_file = input_file_cls.fromPath(
        resolve_hadoop_path(spark, file)[1], spark._jsc.hadoopConfiguration()
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
        input_file
    )
    try:
        return {
            field.getName().lower()
            for field in reader.getFileMetaData().getSchema().getFields()
        }
    finally:
        reader.close()
