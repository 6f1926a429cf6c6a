"""Near-duplicate document detection with SimHash.

Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in more than
half of the XXH64 hashes of the word shingles, including repeats. A text with too few words forms a single
shingle. A null text or one with no words has fingerprint zero and is matched like any other.
Documents within a small Hamming distance share an edge, and each connected component forms a group.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.corpus import (
    make_text_udf,
    text_key,
    select_texts,
    drop_rejected_rows,
)
from tillhouse.llm.hamming_trie import SUBTREE_SIZE, find_hamming_edges
from tillhouse.llm.links import min_doc_id_per_component
from tillhouse.llm.words import encode_utf8
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import (
    materialize,
    create_output_folder,
    temporary_folder,
)

SEED = 42

_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    subtree_size: int = SUBTREE_SIZE,
) -> DataFrame:
    """Return `doc_id`, `text_key`, `fingerprint` and `component_id` (the group's minimum id) for every row.

    Duplicate rows are preserved. Rows with a null id are grouped too; a group containing only null ids has
    a null `component_id`. Fingerprints are deduplicated before the search.
    """
    spark = docs.sparkSession
    output_dir = create_output_folder(spark, "simhash")
    fingerprint = make_text_udf(
        partial(fingerprints, shingle_words=shingle_words), "long"
    )(F.col("text"))
    hashed_docs = materialize(
        select_texts(docs).select(
            "doc_id", text_key(), fingerprint.alias("fingerprint")
        ),
        output_dir,
    )
    with temporary_folder(spark, "simhash-search") as temp_dir:
        distinct_fingerprints = materialize(
            hashed_docs.select("fingerprint").distinct(), temp_dir
        )
        edges = find_hamming_edges(
            distinct_fingerprints, max_distance, temp_dir, subtree_size
        )
        components = min_doc_id_per_component(
            hashed_docs.withColumnRenamed("fingerprint", "node"), edges, temp_dir
        )
        components = materialize(
            components.withColumnRenamed("node", "fingerprint"), output_dir
        )
    return lookup(hashed_docs, components, ["fingerprint"], "left").select(
        "doc_id",
        "text_key",
        "fingerprint",
        F.coalesce("least_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the minimum id in each group, preserving all columns. Tied rows are all kept."""
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    return drop_rejected_rows(
        docs, groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return the SimHash fingerprint of each text as a signed 64-bit integer."""
    packed = b"".join(
        _compute_simhash(text.lower().split(), shingle_words)
        for text in encode_utf8(texts)
    )
    return pa.array(np.frombuffer(packed, np.int64))


def _compute_simhash(words: list[bytes], shingle_words: int) -> bytes:
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    byte_bins = hashes.view(np.uint8).reshape(-1, 8) + 256 * np.arange(8)
    bit_counts = (
        np.bincount(byte_bins.ravel(), minlength=8 * 256).reshape(8, 256)
        @ _BYTE_TO_BITS
    )
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
