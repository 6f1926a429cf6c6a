"""Flatten parsed model documents into five catalog tables.

Each function takes the result of `parse_documents`. Malformed documents and missing or empty arrays
produce no rows, and formulas are kept as plain text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import categorize_by_keyword, fill_null_label

# Order matters: a measure gets the first category with a keyword that appears in the measure's name.
MEASURE_CATEGORIES = {
    "YoY": ("y1", "y2", "yoy"),
    "Marketing": ("lift", "exposed", "redeem", "redemption"),
    "Promotion": ("display", "mailer"),
    "Cohort": ("growing", "declining", "trend"),
    "Discount": ("discount",),
}
DEFAULT_MEASURE_CATEGORY = "Headline"

_DOCUMENT_KEYS = ("doc_id", "model_name")


def catalog_tables(parsed: DataFrame) -> DataFrame:
    """Return one row per declared table."""
    return _explode_model_entries(parsed, "tables").select(
        *_DOCUMENT_KEYS,
        *_entry_fields(
            table_name="name",
            source_file="source",
            kind="kind",
            grain="grain",
            primary_key="primaryKey",
            row_count="rowCount",
        ),
        F.coalesce("entry.isStorytellingTable", F.lit(False)).alias(
            "is_storytelling_table"
        ),
        fill_null_label("entry.$comment", "").alias("comment"),
    )


def catalog_columns(parsed: DataFrame) -> DataFrame:
    """Return one row per column of each declared table."""
    return _explode_table_entries(parsed, "columns").select(
        *_DOCUMENT_KEYS,
        "table_name",
        *_entry_fields(column_name="name", data_type="type"),
        fill_null_label("entry.description", "").alias("description"),
    )


def catalog_relationships(parsed: DataFrame) -> DataFrame:
    """Return one row per declared relationship, even if it references undeclared tables."""
    return _explode_model_entries(parsed, "relationships").select(
        *_DOCUMENT_KEYS,
        *_entry_fields(
            from_table="from",
            from_column="fromColumn",
            to_table="to",
            to_column="toColumn",
            cardinality="cardinality",
            cross_filter="crossFilter",
        ),
        fill_null_label("entry.$comment", "").alias("comment"),
    )


def catalog_measures(parsed: DataFrame) -> DataFrame:
    """Return one row per declared measure, categorized by keywords in its name."""
    return _explode_model_entries(parsed, "measures").select(
        *_DOCUMENT_KEYS,
        *_entry_fields(
            measure_name="name", host_table="table", expression="expression"
        ),
        fill_null_label("entry.format", "").alias("format_string"),
        fill_null_label("entry.description", "").alias("description"),
        categorize_by_keyword(
            "entry.name", MEASURE_CATEGORIES, DEFAULT_MEASURE_CATEGORY
        ).alias("category"),
    )


def catalog_hierarchies(parsed: DataFrame) -> DataFrame:
    """Return one row per level of each drill-down hierarchy, numbered from 1."""
    levels = _explode_table_entries(parsed, "hierarchies").select(
        *_DOCUMENT_KEYS,
        "table_name",
        *_entry_fields(hierarchy_name="name"),
        F.posexplode("entry.levels").alias("level_order", "level_column"),
    )
    return levels.withColumn("level_order", F.col("level_order").cast("long") + 1)


CATALOG_BUILDERS = {
    "catalog_tables": catalog_tables,
    "catalog_columns": catalog_columns,
    "catalog_relationships": catalog_relationships,
    "catalog_measures": catalog_measures,
    "catalog_hierarchies": catalog_hierarchies,
}


def _explode_model_entries(parsed: DataFrame, field: str) -> DataFrame:
    return parsed.select(
        "doc_id",
        F.col("model.name").alias("model_name"),
        F.explode(f"model.{field}").alias("entry"),
    )


def _explode_table_entries(parsed: DataFrame, field: str) -> DataFrame:
    return _explode_model_entries(parsed, "tables").select(
        *_DOCUMENT_KEYS,
        F.col("entry.name").alias("table_name"),
        F.explode(f"entry.{field}").alias("entry"),
    )


def _entry_fields(**field_by_alias: str) -> list[Column]:
    return [
        F.col("entry")[field].alias(alias) for alias, field in field_by_alias.items()
    ]
