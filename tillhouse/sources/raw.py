"""Read raw tables stored in a folder as `<name>.parquet` or `<name>.csv`."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.csv_files import read_csv
from tillhouse.sources.files import join_path, exists
from tillhouse.sources.parquet_files import read_parquet
from tillhouse.sources.schemas import RAW_SCHEMAS, REQUIRED_COLUMNS

RawTables = Mapping[str, DataFrame]


def read_raw_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the raw table `name` from a file or folder, as CSV if `path` ends in '.csv', otherwise as Parquet."""
    read_fn = read_csv if path.rstrip("/").endswith(".csv") else read_parquet
    return read_fn(spark, path, RAW_SCHEMAS[name])


def enforce_not_null(df: DataFrame, name: str) -> DataFrame:
    """Add not-null checks to the required columns of raw table `name`. A null fails the job that reads it."""
    error_messages = {
        column: F.lit(f"{name}.{column} must not be null")
        for column in REQUIRED_COLUMNS[name]
    }
    return df.withColumns(
        {
            column: F.coalesce(column, F.raise_error(message))
            for column, message in error_messages.items()
        }
    )


class RawTableCatalog(Mapping[str, DataFrame]):
    """Mapping from table name to DataFrame for a raw data folder. Tables are loaded on first access."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Return the path of a table's file or folder, preferring Parquet over CSV."""
        for extension in ("parquet", "csv"):
            path = join_path(self._folder, f"{name}.{extension}")
            if exists(self._spark, path):
                return path
        raise FileNotFoundError(
            f"{self._folder} has neither {name}.parquet nor {name}.csv"
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            if name not in RAW_SCHEMAS:
                raise KeyError(name)
            self._opened[name] = read_raw_table(self._spark, self.path(name), name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(RAW_SCHEMAS)

    def __len__(self) -> int:
        return len(RAW_SCHEMAS)
