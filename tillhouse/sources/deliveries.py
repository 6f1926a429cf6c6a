"""Ingest sales CSV files delivered by stores: one row per file, with `file_id`, `delivered_at` and `body`.

Every file has its own header, and an invalid line must be traceable to its file and line number. Spark's
CSV reader supports neither, so file bodies are parsed with built-in string functions. Lines end in LF
or CRLF, fields may be double-quoted but never span lines, and whitespace is preserved.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.sizing import spread_if_small
from tillhouse.session import cached
from tillhouse.sources.csv_files import BYTE_ORDER_MARK
from tillhouse.sources.files import join_path
from tillhouse.sources.schemas import MONEY, SALES_LINE_SCHEMA
from tillhouse.sources.tables import write_table

# Patterns that must match the entire field. An empty amount is read as null.
INTEGER_PATTERN = r"-?[0-9]{1,18}"
MONEY_PATTERN = r"(?:-?[0-9]{1,16}(?:\.[0-9]{1,2})?)?"
NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

# Ordered from narrowest to widest. A column gets the widest type required by any of its values.
INFERRED_TYPES = ("empty", "integer", "number", "text")

# Columns that identify a line's source, in the sort order used to determine the latest line.
LINEAGE_COLUMNS = ("delivered_at", "file_id", "line_no")

# Matches a comma and the following field; group 2 is the field without its enclosing quotes.
_CSV_FIELD_PATTERN = r',(")?((?<=")(?:[^"]++|"")*+(?=")|(?<=,)[^,]*+)\1?(?=,|\z)'


class IngestedLines(NamedTuple):
    """Ingestion result: typed sales lines, and quarantined lines with their raw text."""

    accepted: DataFrame
    quarantined: DataFrame

    def verdicts(self) -> DataFrame:
        """Return every line with an `is_valid` flag and its values, which are null if quarantined."""
        combined_df = union_by_name(
            df.withColumn("is_valid", F.lit(df is self.accepted)) for df in self
        )
        return combined_df.select(
            "file_id", "line_no", "is_valid", *SALES_LINE_SCHEMA.names
        )


def to_deliveries(binary_files_df: DataFrame) -> DataFrame:
    """Convert a batch or stream from Spark's `binaryFile` source to delivery rows."""
    return binary_files_df.select(
        F.xxhash64("path").alias("file_id"),
        F.col("modificationTime").cast("timestamp_ntz").alias("delivered_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )


def read_delivery_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read one delivery row per file in `folder`. `file_id` is a hash of the file path."""
    return to_deliveries(spark.read.format("binaryFile").load(folder))


def validate_lines(deliveries_df: DataFrame) -> DataFrame:
    """Validate each non-empty data line and return its lineage, `raw_line`, `problem` and typed values.

    `problem` is null for a valid line. Columns are matched by header name, ignoring order and case.
    """
    required_names = F.lit(SALES_LINE_SCHEMA.names)
    header_names = F.col("names")
    matched_names = F.filter(
        header_names, lambda name: F.array_contains(required_names, name)
    )
    files_df = (
        _with_header(deliveries_df)
        .withColumn("names", F.transform("header", F.lower))
        .withColumn(
            "places",
            F.transform(
                required_names,
                lambda name: F.array_position(header_names, name).cast("int"),
            ),
        )
        .withColumn(
            "header_fits", F.sort_array(matched_names) == F.sort_array(required_names)
        )
    )
    lines_df = _parse_data_lines(files_df, "delivered_at", "places", "header_fits")
    raw_values = {
        name: F.get("fields", F.col("places")[index] - 1)
        for index, name in enumerate(SALES_LINE_SCHEMA.names)
    }
    patterns = {
        field.name: MONEY_PATTERN if field.dataType == MONEY else INTEGER_PATTERN
        for field in SALES_LINE_SCHEMA
    }
    # Validate all values with one regex match; only failing lines are searched for their first invalid field.
    all_values_valid = _is_full_match(
        F.concat_ws("\n", *raw_values.values()), r"\n".join(patterns.values())
    )
    field_errors = [
        F.when(~_is_full_match(raw_values[name], pattern), f"value of {name}")
        for name, pattern in patterns.items()
    ]
    rejection_reason = (
        F.when(~F.col("header_fits"), "header")
        .when(F.size("fields") != F.col("width"), "field count")
        .when(~all_values_valid, F.coalesce(*field_errors))
    )
    is_valid = F.col("problem").isNull()
    return lines_df.withColumn("problem", rejection_reason).select(
        *LINEAGE_COLUMNS,
        "raw_line",
        "problem",
        *[
            F.when(is_valid, raw_values[field.name].try_cast(field.dataType)).alias(
                field.name
            )
            for field in SALES_LINE_SCHEMA
        ],
    )


def split_by_validity(validated_df: DataFrame) -> IngestedLines:
    """Split the result of `validate_lines` into accepted and quarantined lines.

    Cache the input first, or each output parses the files again.
    """
    is_valid = F.col("problem").isNull()
    return IngestedLines(
        validated_df.where(is_valid).select(*SALES_LINE_SCHEMA.names, *LINEAGE_COLUMNS),
        validated_df.where(~is_valid).select(*LINEAGE_COLUMNS, "problem", "raw_line"),
    )


def ingest_deliveries(deliveries_df: DataFrame, folder: str) -> IngestedLines:
    """Write valid lines to `accepted_lines` and invalid lines to `quarantined_lines` under `folder`."""
    with cached(validate_lines(deliveries_df)) as validated_df:
        accepted_df, quarantined_df = split_by_validity(validated_df)
        return IngestedLines(
            write_table(accepted_df, join_path(folder, "accepted_lines")),
            write_table(quarantined_df, join_path(folder, "quarantined_lines")),
        )


def infer_file_schemas(deliveries_df: DataFrame) -> DataFrame:
    """Infer each file's column types, to detect schema drift before loading.

    Lines whose field count differs from the header's are ignored.
    """
    files_df = _with_header(deliveries_df)
    columns_df = files_df.select(
        "file_id", F.posexplode("header").alias("place", "column_name")
    )
    raw_value = F.col("text")
    type_rank = (
        F.when(
            _is_full_match(raw_value, INTEGER_PATTERN), INFERRED_TYPES.index("integer")
        )
        .when(_is_full_match(raw_value, NUMBER_PATTERN), INFERRED_TYPES.index("number"))
        .otherwise(INFERRED_TYPES.index("text"))
    )
    well_formed_fields = F.when(F.size("fields") == F.col("width"), F.col("fields"))
    column_stats_df = (
        _parse_data_lines(files_df)
        .select("file_id", F.posexplode(well_formed_fields).alias("place", "text"))
        .where(raw_value != "")
        .groupBy("file_id", "place")
        .agg(F.max(type_rank).alias("widest"), F.count("*").alias("value_count"))
    )
    return (
        columns_df.join(column_stats_df, ["file_id", "place"], "left")
        .fillna(0, ["widest", "value_count"])
        .select(
            "file_id",
            (F.col("place") + 1).cast("long").alias("column_no"),
            "column_name",
            F.get(F.lit(list(INFERRED_TYPES)), "widest").alias("inferred_type"),
            "value_count",
        )
    )


def _with_header(deliveries_df: DataFrame) -> DataFrame:
    """Add a `header` array of the column names in each file's first line, empty if that line is empty."""
    first_line = F.regexp_extract(
        "body", rf"\A{BYTE_ORDER_MARK}?+([^\n]*?)(?:\r?\n|\z)", 1
    )
    names = F.transform(
        _split_csv_fields(F.col("first_line")),
        lambda name: F.replace(name, F.lit('""'), F.lit('"')),
    )
    header = F.when(F.col("first_line") != "", names).otherwise(F.array())
    return deliveries_df.withColumn("first_line", first_line).withColumn(
        "header", header
    )


def _parse_data_lines(files_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode files into non-empty data lines split into `fields`. `width` is the header's field count."""
    lines = F.split(F.replace("body", F.lit("\r\n"), F.lit("\n")), "\n")
    return (
        files_df.withColumn("width", F.size("header"))
        .transform(spread_if_small, "file_id")
        .select(
            "file_id",
            *passthrough_columns,
            "width",
            F.posexplode(lines).alias("offset", "raw_line"),
        )
        .where((F.col("offset") > 0) & (F.col("raw_line") != ""))
        .withColumns(
            {
                "line_no": (F.col("offset") + 1).cast("long"),
                "fields": _split_csv_fields(F.col("raw_line")),
            }
        )
    )


def _split_csv_fields(line: Column) -> Column:
    """Split a line into fields and strip enclosing quotes. Most lines are unquoted and use a plain split."""
    unquoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN), 2
    )
    return F.when(line.contains('"'), unquoted_fields).otherwise(F.split(line, ","))


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
