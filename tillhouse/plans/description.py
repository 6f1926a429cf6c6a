"""Export a model's metadata as a model document, so that its catalog tables can describe the model itself."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame

from tillhouse.measures import MEASURES
from tillhouse.model.layout import (
    AGGREGATE_TABLES,
    CORE_TABLES,
    DIMENSION_KEYS,
    HIERARCHIES,
    RELATIONSHIPS,
)
from tillhouse.model.tables import Model
from tillhouse.operators.frames import create_literal_df
from tillhouse.sources.schemas import RAW_SCHEMAS

_KIND_BY_PREFIX = {
    "dim": "dimension",
    "fact": "fact",
    "bridge": "bridge",
    "agg": "aggregate",
}


def describe_model(model: Model, name: str = "tillhouse") -> DataFrame:
    """Return one JSON document with the tables, columns, hierarchies, relationships and measures of `model`."""

    def describe_table(table_name: str) -> dict:
        hierarchies = HIERARCHIES.get(table_name, {})
        return {
            "name": table_name,
            "kind": _KIND_BY_PREFIX[table_name.partition("_")[0]],
            "primaryKey": DIMENSION_KEYS.get(table_name),
            "columns": [
                {"name": column, "type": dtype}
                for column, dtype in model.table(table_name).dtypes
            ],
            "hierarchies": [
                {"name": hierarchy_name, "levels": levels}
                for hierarchy_name, levels in hierarchies.items()
            ],
        }

    relationship_fields = ("from", "fromColumn", "to", "toColumn")
    relationship_defaults = {"cardinality": "many-to-one", "crossFilter": "single"}
    document = {
        "name": name,
        "tables": [
            describe_table(table_name) for table_name in CORE_TABLES + AGGREGATE_TABLES
        ],
        "relationships": [
            dict(zip(relationship_fields, relationship), **relationship_defaults)
            for relationship in RELATIONSHIPS
        ],
        "measures": [
            {"name": measure.name, "description": measure.description}
            for measure in MEASURES.values()
        ],
    }
    return create_literal_df(
        model.spark, [(0, json.dumps(document))], RAW_SCHEMAS["model_documents"].toDDL()
    )
