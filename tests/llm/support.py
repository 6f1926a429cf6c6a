"""Helpers for building small test corpora. All generated words, names and numbers are synthetic."""

from __future__ import annotations

from collections.abc import Hashable, Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import create_literal_df

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wa xe yo zé ñu".split()


def words(count: int, seed: Hashable) -> list[str]:
    """Generate synthetic words from a vocabulary large enough that different seeds rarely share an n-gram."""
    rng = Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(count: int, seed: Hashable) -> str:
    """Return the output of `words` joined with spaces."""
    return " ".join(words(count, seed))


def changed(text: str, *positions: int, to: str = "changed") -> str:
    """Return `text` with the words at the given positions replaced by `to`."""
    return " ".join(
        to if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of documents with sequential ids starting at 0."""
    return make_corpus_with_ids(spark, enumerate(texts))


def make_corpus_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of documents from `(doc_id, text)` rows."""
    return create_literal_df(spark, rows, "doc_id long, text string").repartition(3)


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    """Read all rows of a sample table as dictionaries."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
