"""Typed CSV sources with columns resolved by header name.

Spark applies a CSV schema by position, which silently swaps reordered columns. To avoid this, headers
are read first, and each layout is scanned with a schema that matches its column order.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from tillhouse.operators.frames import union_by_name
from tillhouse.sources.files import first_line

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Up to this many files, reading headers on the driver is faster than running a Spark job.
MAX_FILES_OPENED_DIRECTLY = 64

# Comma-separated UTF-8 with a header. Quotes are escaped by doubling, and whitespace is preserved.
_CSV_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With column pruning enabled, the parser doesn't validate a line's field count.
_STRICT_READ_OPTIONS = {"mode": "FAILFAST", "columnPruning": False}
_GUARD_DIGITS = 4
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


class HeaderError(ValueError):
    """Raised when a required column is missing or duplicated in a file's header."""


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of `schema` from a CSV file or folder.

    Columns are matched by name, ignoring order and case. Extra columns are ignored, and empty fields
    are read as null. A missing column raises immediately. A line with the wrong field count, or a value
    that can't be cast to its type, fails the job that reads it.

    If `schema` has string columns, quoted values may contain newlines. Multiline files aren't
    splittable, so a quick scan of the raw lines detects them, and all other files stay splittable.
    """
    layouts = _group_files_by_layout(
        spark.read.text(path), any(field.dataType == StringType() for field in schema)
    )
    if not layouts:
        raise HeaderError(f"{path} has no file with a header")
    dfs = []
    for (header, multiline), files in layouts.items():
        reader = spark.read.schema(
            _build_read_schema(header, schema, files[0])
        ).options(**_CSV_DIALECT_OPTIONS, **_STRICT_READ_OPTIONS)
        escaped_paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", file) for file in files]
        df = reader.csv(
            path if len(layouts) == 1 else escaped_paths, multiLine=multiline
        )
        dfs.append(df.select(*[_cast_to_field_type(field) for field in schema]))
    return union_by_name(dfs)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV source with an inferred schema, for exploration. Inference costs an extra pass."""
    return spark.read.options(**_CSV_DIALECT_OPTIONS).csv(
        path, inferSchema=True, enforceSchema=False
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new folder of CSV files compatible with `read_csv`."""
    df.write.options(**_CSV_DIALECT_OPTIONS).csv(path)


def _find_multiline_file_names(lines: DataFrame) -> set[str]:
    has_unclosed_quote = F.col("value").contains('"') & (
        F.regexp_count("value", F.lit('"')) % 2 == 1
    )
    # Unlike a `_metadata` column, `input_file_name` isn't copied onto every row before the filter.
    files_df = lines.where(has_unclosed_quote).select(F.input_file_name()).distinct()
    return {unquote(uri).rpartition("/")[2] for (uri,) in files_df.collect()}


def _group_files_by_layout(
    lines: DataFrame, has_string_columns: bool
) -> dict[tuple[tuple[str, ...], bool], list[str]]:
    """Group file paths by header and by whether they need multiline parsing."""
    multiline_names = _find_multiline_file_names(lines) if has_string_columns else set()
    uris = lines.inputFiles()
    if len(uris) <= MAX_FILES_OPENED_DIRECTLY:
        headers = [
            (uri, line)
            for uri in uris
            if (line := first_line(lines.sparkSession, unquote(uri))) is not None
        ]
    else:
        headers = (
            lines.where(F.col("_metadata.file_block_start") == 0)
            .select(
                "_metadata.file_path",
                "value",
                F.monotonically_increasing_id().alias("place"),
            )
            .groupBy("file_path")
            .agg(F.min_by("value", "place"))
            .collect()
        )
    layouts = defaultdict(list)
    for uri, line in sorted(headers):
        names = next(csv.reader([line.removeprefix(BYTE_ORDER_MARK)]))
        file = unquote(uri)
        layouts[
            tuple(name.lower() for name in names),
            file.rpartition("/")[2] in multiline_names,
        ].append(file)
    return layouts


def _build_read_schema(
    header: tuple[str, ...], schema: StructType, file: str
) -> StructType:
    required_fields = {field.name.lower(): field for field in schema}
    missing_or_duplicated = [
        name for name in required_fields if header.count(name) != 1
    ]
    if missing_or_duplicated:
        raise HeaderError(
            f"the header of {file} must name each of these once: {', '.join(missing_or_duplicated)}"
        )
    fields = [
        required_fields.get(name, StructField(f"_ignored_{index}", StringType()))
        for index, name in enumerate(header)
    ]
    return StructType(
        [
            StructField(field.name, StringType()) if _is_decimal(field) else field
            for field in fields
        ]
    )


def _is_decimal(field: StructField) -> bool:
    return isinstance(field.dataType, DecimalType)


def _cast_to_field_type(field: StructField) -> Column:
    """Cast a decimal field from string, failing on precision loss. Other fields pass through.

    Decimals are read as strings because Spark's reader would silently round 1.239 to 1.24.
    Fractions of a cent are rejected, but floating-point noise such as 5.55E-17 is accepted.
    """
    raw_value = F.col(field.name)
    if not _is_decimal(field):
        return raw_value
    target_type = field.dataType
    value = raw_value.try_cast(target_type)
    precise_value = raw_value.try_cast(
        DecimalType(
            target_type.precision + _GUARD_DIGITS, target_type.scale + _GUARD_DIGITS
        )
    )
    is_lossless = (
        F.length(raw_value) - F.instr(raw_value, ".") <= min(target_type.scale, 2)
    ) | (value == precise_value)
    cast_error = F.raise_error(
        F.concat(
            F.lit(f"{field.name} doesn't fit {target_type.simpleString()}: "), raw_value
        )
    )
    return F.when(
        raw_value.isNotNull(), F.coalesce(F.when(is_lossless, value), cast_error)
    ).alias(field.name)
