"""JSON documents that describe reporting models: one row per document, with `doc_id` and `body`."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.csv_files import BYTE_ORDER_MARK
from tillhouse.sources.tables import write_table

logger = logging.getLogger(__name__)

# Schema of a model document. Field names are case-sensitive, and unknown fields are ignored.
DOCUMENT_SCHEMA = """struct<
    name: string,
    tables: array<struct<
        name: string, source: string, kind: string, grain: string, primaryKey: string,
        rowCount: long, isStorytellingTable: boolean, `$comment`: string,
        columns: array<struct<name: string, type: string, description: string>>,
        hierarchies: array<struct<name: string, levels: array<string>>>
    >>,
    relationships: array<struct<
        `from`: string, fromColumn: string, `to`: string, toColumn: string,
        cardinality: string, crossFilter: string, `$comment`: string
    >>,
    measures: array<struct<
        name: string, `table`: string, expression: string, format: string, description: string
    >>
>"""

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def read_document_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per JSON file at `path`. `doc_id` is a hash of the file path."""
    files_df = spark.read.text(path, wholetext=True, pathGlobFilter="*.json")
    if not files_df.inputFiles():
        raise FileNotFoundError(
            f"{path} has no .json file; Spark skips names that start with '_' or '.'"
        )
    body = F.regexp_replace("value", rf"\A{BYTE_ORDER_MARK}", "")
    return files_df.select(
        F.xxhash64("_metadata.file_path").alias("doc_id"), body.alias("body")
    )


def parse_documents(documents_df: DataFrame) -> DataFrame:
    """Return `doc_id` and the parsed `model`, which is null unless the body is one complete JSON object."""
    # `from_json` ignores content after the first value. To detect it, wrap the body in an envelope that
    # ends with a checksum, which the parser only reaches if the body has no trailing content.
    checksum = F.xxhash64("body")
    envelope = F.concat(
        F.lit('{"content":['),
        "body",
        F.lit('],"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    schema = f"content array<{DOCUMENT_SCHEMA}>, seal long, fault string"
    # The `inline` generator ensures each document is parsed once, however many expressions use the result.
    parsed_df = documents_df.select(
        "doc_id",
        checksum.alias("expected"),
        F.inline(F.array(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS))),
    )
    is_valid = (
        F.col("fault").isNull()
        & (F.col("seal") == F.col("expected"))
        & (F.size("content") == 1)
    )
    return parsed_df.select(
        "doc_id", F.when(is_valid, F.get("content", 0)).alias("model")
    )


def report_malformed_documents(parsed_df: DataFrame, path: str) -> DataFrame:
    """Write the IDs of documents that failed to parse, and log a warning if there are any."""
    malformed_df = write_table(
        parsed_df.where(F.col("model").isNull()).select("doc_id"), path
    )
    if count := malformed_df.count():
        logger.warning(
            "%d model documents can't be read; their ids are in %s", count, path
        )
    return malformed_df
