from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.support import generate_text
from tests.support import get_sample_dir
from tillhouse.operators.frames import create_literal_df

# Column names that the operators use internally.
CLASHING_COLUMN_NAMES = (
    "row text_key text_sha256 winner place kept fingerprint node keys cut score label draw tokens planned rest "
    "weight epoch position term spans entities found_id removed_words"
).split()


@pytest.fixture(scope="session")
def samples() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """Edge-case documents: null, empty and very long texts, null ids, duplicate rows and ids, and column name collisions."""
    rows = [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\n", "a"),
        (4, generate_text(150_000, "long"), "b"),
        (5, generate_text(60, "twice"), "a"),
        (5, generate_text(60, "twice"), "a"),
        (6, generate_text(60, "one of two"), "b"),
        (6, generate_text(60, "two of two"), "b"),
        (None, generate_text(60, "twice"), None),
        (None, generate_text(60, "nameless"), "a"),
    ]
    docs = create_literal_df(
        spark, rows, "doc_id long, text string, source string"
    ).repartition(2)
    return docs.withColumns(
        {name: F.lit("mine") for name in [*CLASHING_COLUMN_NAMES, "dotted.name"]}
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs) -> DataFrame:
    return odd_docs.limit(0)
