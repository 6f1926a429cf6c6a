from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import make_corpus
from tests.support import assert_same_rows, collect_sorted_rows
from tillhouse.llm.definitions import EXACT_DUPLICATES_SQL
from tillhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
    misra_gries,
)
from tillhouse.llm.queries import exact_copies

SKEWED_TEXTS = ["hot" if i % 3 == 1 else f"text {i // 3}" for i in range(300)]


def test_sample_matches_reference_sql(spark, samples):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{samples}/documents.parquet'"
        )
        assert_same_rows(
            exact_copies(spark, samples).collect(),
            connection.execute(EXACT_DUPLICATES_SQL).fetchall(),
        )


@given(
    st.lists(
        st.lists(st.sampled_from("aaaaabbcdefgh"), min_size=1, max_size=20), max_size=8
    ),
    st.integers(1, 5),
)
@settings(deadline=None)
def test_misra_gries_respects_size_and_error_bounds(batches, counters):
    summary = misra_gries(
        (pa.record_batch({"text_sha256": batch}) for batch in batches), counters
    )
    weights = {
        row["text_sha256"]: row["weight"]
        for batch in summary
        for row in batch.to_pylist()
    }
    counts = Counter(digest for batch in batches for digest in batch)
    assert len(weights) <= counters
    assert all(
        0 <= n - weights.get(digest, 0) <= counts.total() / (counters + 1)
        for digest, n in counts.items()
    )


def test_find_heavy_hitters_returns_only_the_hot_key(spark):
    digests = make_corpus(spark, SKEWED_TEXTS).withColumnRenamed("text", "text_sha256")
    assert collect_sorted_rows(find_heavy_hitters(digests, counters=4)) == [
        ("hot", 1, 100)
    ]


@pytest.mark.parametrize("counters", [1, 4, 1000])
def test_result_is_independent_of_heavy_hitter_selection(spark, counters):
    docs = make_corpus(spark, SKEWED_TEXTS)
    expected = [
        (
            n,
            SKEWED_TEXTS.index(text),
            SKEWED_TEXTS.count(text),
            SKEWED_TEXTS.index(text) == n,
        )
        for n, text in enumerate(SKEWED_TEXTS)
    ]
    assert (
        collect_sorted_rows(mark_exact_duplicates(docs, counters).drop("text_sha256"))
        == expected
    )
    assert collect_sorted_rows(drop_exact_duplicates(docs, counters), "doc_id") == [
        row[:1] for row in expected if row[3]
    ]


def test_normalization_only_collapses_ascii_whitespace(spark):
    marked_df = mark_exact_duplicates(
        make_corpus(spark, ["a b", "a\t\r\n b", "a\x0bb", " a b", "a\xa0b", "A b"])
    )
    assert [row[1] for row in collect_sorted_rows(marked_df, "doc_id", "keep_id")] == [
        0,
        0,
        0,
        3,
        4,
        5,
    ]


def test_handles_edge_case_rows(odd_docs, no_docs):
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "row") == [
        (doc_id, "mine") for doc_id in (1, 3, 4, 5, 6, 6, None)
    ]
    group_df = mark_exact_duplicates(odd_docs).where("keep_id = 5")
    assert collect_sorted_rows(group_df, "doc_id", "group_size", "kept") == [
        (5, 3, False),
        (5, 3, True),
        (None, 3, False),
    ]
    assert (
        drop_exact_duplicates(no_docs).isEmpty()
        and mark_exact_duplicates(no_docs).isEmpty()
    )
