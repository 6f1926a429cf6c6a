import string
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    changed,
    make_corpus,
    reference_connected_components,
    generate_text,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.hamming_trie import find_hamming_edges
from tillhouse.llm.queries import near_copies
from tillhouse.llm.simhash import drop_near_duplicates, group_near_duplicates
from tillhouse.operators.frames import create_literal_df


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprints_are_bitwise_majority_of_spark_xxhash64_shingle_hashes(spark):
    docs_df = make_corpus(
        spark,
        [
            "One",
            "one  TWO",
            "Élan É\xa0b\tc\x0bd",
            "a b c a b c a b",
            generate_text(200, 1),
        ],
    )
    lowercase_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    shingle_hash_sql = "xxhash64(array_join(slice(w, first, 3), ' '))"
    hashes_df = docs_df.withColumn(
        "w", F.regexp_extract_all(lowercase_text, F.lit(r"\S+"), 0)
    ).selectExpr(
        "doc_id",
        f"transform(sequence(1, greatest(size(w) - 2, 1)), first -> {shingle_hash_sql})",
    )
    expected = {
        doc_id: sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
        for doc_id, hashes in hashes_df.collect()
    }
    assert {
        row.doc_id: row.fingerprint % 2**64
        for row in group_near_duplicates(docs_df).collect()
    } == expected


@pytest.mark.parametrize(
    ("budget", "subtree_size"), [(0, 1000), (2, 1000), (2, 25), (5, 1000)]
)
def test_trie_join_components_match_brute_force(spark, tmp_path, budget, subtree_size):
    rng, fingerprints = Random(budget), {0, -1}
    for index in range(70):
        fingerprint = rng.getrandbits(64 if index % 3 else 56)
        for _ in range(8):
            fingerprints.add(fingerprint - 2**64 * (fingerprint >> 63))
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
            )
    fingerprints_df = create_literal_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = find_hamming_edges(
        fingerprints_df, budget, str(tmp_path), subtree_size
    ).collect()
    reference_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= budget
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, reference_edges)


def test_sample_groups_match_brute_force(spark, samples):
    rows = near_copies(spark, samples).collect()
    fingerprints = {row.doc_id: int(row.fingerprint, 16) for row in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    assert {
        row.doc_id: row.component_id for row in rows
    } == reference_connected_components(fingerprints, edges)
    assert all(row.fingerprint == f"{fingerprints[row.doc_id]:016x}" for row in rows)


def test_deduplicates_large_group_without_broadcast_joins(spark, no_broadcast):
    original = generate_text(20_000, 1)
    texts = [
        generate_text(50, 2),
        changed(original, 7),
        original,
        *["hot text again"] * 200,
        generate_text(50, 3),
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(make_corpus(spark, texts)), "doc_id"
    ) == [(0,), (1,), (3,), (203,)]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "fingerprint") == [
        (doc_id, "mine") for doc_id in (1, 4, 5, 5, 6, 6, None)
    ]
    assert drop_near_duplicates(no_docs).isEmpty()
