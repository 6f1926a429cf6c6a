"""Passage-level deduplication: remove passages that already appear in an earlier document.

The basic unit is the paragraph, meaning one line. Identical paragraphs map to one node, MinHash LSH connects
similar nodes, and each connected component is kept only in the document with the lowest ID.

Paragraph similarity misses passages embedded in a longer paragraph or split across short ones. Each window
of `sure_words` words therefore also gets a single-value MinHash, its `min_words`-word excerpt with the lowest
hash (Schleimer et al., "Winnowing", 2003), and colliding excerpts are removed too. These reach to within
`sure_words - min_words` words of a passage's ends, so the outermost ones are extended word by word while
they still match any earlier document, which removes the whole passage.

Words are compared verbatim using 64-bit hashes, ignoring the whitespace between them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    broadcast_if_small,
    map_texts,
    pack_row_struct,
    make_text_udf,
    text_or_empty,
    select_texts,
)
from tillhouse.llm.links import min_doc_id_per_component
from tillhouse.llm.minhash import LshConfig, find_bucket_collisions, find_verified_edges
from tillhouse.llm.words import (
    TokenizedTexts,
    offsets_to_parent_indices,
    mix64,
    shingles,
    span_hashes,
    split_words,
)
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import (
    materialize,
    create_output_folder,
    temporary_folder,
)

# Sample this fraction of the documents to find the most frequent excerpts, which are salted to avoid skew.
_SKEW_SAMPLE, _MAX_COMMON_EXCERPTS = 0.02, 50_000

# The key for one side of an excerpt is its hash XORed with one of these values.
_START, _END = 0, 1

_NODE_SCHEMA = "doc_id long, node long"
_REMOVAL_SCHEMA = "text string, removed_words long, removed_spans array<struct<start: long, end: long>>"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_REMOVAL_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed_words": pa.int64(),
        "removed_spans": pa.list_(_SPAN_TYPE),
    }
)


@dataclass(frozen=True)
class PassageDedupConfig:
    """Thresholds for detecting duplicate passages.

    Attributes:
        min_words: Paragraphs and passages shorter than this are always kept.
        sure_words: A verbatim passage of at least this length is fully removed from all documents but the first.
    """

    min_words: int = 36
    sure_words: int = 50
    banding: LshConfig = LshConfig()

    def __post_init__(self) -> None:
        if (
            not self.banding.shingle_words
            <= self.min_words
            <= self.sure_words
            < 2 * self.min_words
        ):
            raise ValueError(
                "expected shingle_words <= min_words <= sure_words < 2 * min_words"
            )


def remove_repeated_passages(
    docs: DataFrame, rule: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove duplicate passages from `text`, keeping every row and adding `removed_words` and `removed_spans`.

    Spans are end-exclusive code point offsets into the original text. Duplicates within a document are kept,
    and rows that share an ID count as one document. Rows with a null ID or text are unchanged and do not affect
    other rows. The two added columns replace any existing columns of the same name.
    """
    duplicate_keys = broadcast_if_small(
        _find_duplicate_keys(select_texts(docs.where("doc_id IS NOT NULL")), rule)
    )
    removal_udf = make_text_udf(partial(_remove_passages, rule=rule), _REMOVAL_SCHEMA)
    input_cols = docs.drop("removed_words", "removed_spans").columns
    new_text = F.when(F.col("keys").isNull(), F.col("row.text")).otherwise(
        F.col("cut.text")
    )
    return (
        pack_row_struct(docs, "doc_id")
        .join(duplicate_keys, "doc_id", "left")
        .withColumn(
            "cut",
            removal_udf(
                F.when(F.col("keys").isNotNull(), text_or_empty("row.text")),
                F.col("keys"),
            ),
        )
        .select(
            *[
                (new_text if name == "text" else F.col("row")[name]).alias(name)
                for name in input_cols
            ],
            "cut.removed_words",
            "cut.removed_spans",
        )
    )


def _find_duplicate_keys(texts: DataFrame, rule: PassageDedupConfig) -> DataFrame:
    """Return `doc_id` and `keys`, the hashes of the paragraphs, excerpts and extended excerpts to remove."""
    spark = texts.sparkSession
    with temporary_folder(spark, "passages") as scratch_dir:
        extract_excerpts = partial(
            map_texts,
            function=partial(_select_excerpts, rule=rule),
            schema=_NODE_SCHEMA,
        )
        excerpts = _find_shared_nodes(
            extract_excerpts(texts),
            extract_excerpts(texts.sample(_SKEW_SAMPLE, seed=0)),
            scratch_dir,
        )
        duplicates = _find_duplicate_paragraphs(texts, rule, scratch_dir).union(
            excerpts.where("repeated").drop("repeated")
        )
        duplicates = materialize(_keys_by_document(duplicates), scratch_dir)
        extensions = _find_duplicate_extensions(
            texts, excerpts, duplicates, rule, scratch_dir
        ).withColumnRenamed("keys", "more")
        keys = F.concat("keys", F.coalesce("more", F.array())).alias("keys")
        duplicates = duplicates.join(
            broadcast_if_small(extensions), "doc_id", "left"
        ).select("doc_id", keys)
        return materialize(duplicates, create_output_folder(spark, "repeats"))


def _find_duplicate_paragraphs(
    texts: DataFrame, rule: PassageDedupConfig, scratch_dir: str
) -> DataFrame:
    signatures = map_texts(
        texts,
        partial(_paragraph_signatures, rule=rule),
        "doc_id long, node long, bands array<long>",
    )
    paragraphs = materialize(signatures, scratch_dir)
    collisions = find_bucket_collisions(paragraphs, rule.banding, scratch_dir)

    candidate_docs = lookup(
        paragraphs.drop("bands"),
        collisions.select("node").distinct(),
        ["node"],
        "left_semi",
    )
    candidate_docs = materialize(
        _keys_by_document(
            candidate_docs.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
        ),
        scratch_dir,
    )
    extract_candidates = partial(
        _extract_candidate_paragraphs, min_words=rule.min_words
    )
    candidate_texts = map_texts(
        texts.join(broadcast_if_small(candidate_docs), "doc_id"),
        extract_candidates,
        "node long, text string",
    )

    edges = find_verified_edges(
        collisions, materialize(candidate_texts, scratch_dir), rule.banding, scratch_dir
    )
    min_doc_ids = materialize(
        min_doc_id_per_component(paragraphs, edges, scratch_dir), scratch_dir
    )
    return (
        lookup(paragraphs.drop("bands"), min_doc_ids, ["node"])
        .where("doc_id > least_id")
        .select("doc_id", "node")
    )


def _find_duplicate_extensions(
    texts: DataFrame,
    excerpts: DataFrame,
    duplicates: DataFrame,
    rule: PassageDedupConfig,
    scratch_dir: str,
) -> DataFrame:
    """Return `doc_id` and `keys`, the hashes of extended excerpts that also occur in a document with a lower ID.

    If an excerpt ends near a word not covered by `duplicates`, every document containing it extends it on that side.
    """
    doc_ids = materialize(excerpts.select("doc_id").distinct(), scratch_dir)
    texts = materialize(
        texts.join(broadcast_if_small(doc_ids), "doc_id", "left_semi"), scratch_dir
    )

    def map_with_keys(
        keys: DataFrame, function: Callable[..., dict], schema: str
    ) -> DataFrame:
        return map_texts(
            texts.join(broadcast_if_small(keys), "doc_id"),
            partial(function, rule=rule),
            schema,
        )

    ends = map_with_keys(duplicates, _find_extendable_ends, "node long, end long")
    ends = materialize(
        ends.groupBy("node").agg(F.collect_set("end").alias("ends")), scratch_dir
    )
    doc_ends = lookup(excerpts, ends, ["node"]).select(
        "doc_id", F.explode("ends").alias("node")
    )
    extensions = materialize(
        map_with_keys(
            materialize(_keys_by_document(doc_ends), scratch_dir),
            _hash_extensions,
            _NODE_SCHEMA,
        ),
        scratch_dir,
    )
    duplicate_extensions = _find_shared_nodes(
        extensions, extensions.sample(_SKEW_SAMPLE, seed=0), scratch_dir
    ).where("repeated")
    return materialize(_keys_by_document(duplicate_extensions), scratch_dir)


def _find_shared_nodes(
    nodes: DataFrame, sample: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return the rows whose `node` occurs more than once, with `repeated` set if it also occurs in a lower `doc_id`.

    To avoid skew, the sample provides an early `doc_id` for each hot key. Later documents are then known duplicates
    and are salted by ID; only the few earlier ones share a window partition. The sample never affects the result.
    """
    hot_keys = (
        sample.groupBy("node")
        .agg(F.min("doc_id").alias("early_id"), F.count("*").alias("holders"))
        .where("holders > 2")
        .orderBy(F.desc("holders"))
        .limit(_MAX_COMMON_EXCERPTS)
    )
    salt = F.when(
        F.col("early_id").isNotNull(), F.greatest("doc_id", "early_id")
    ).alias("scatter")
    salted_window = Window.partitionBy("node", "scatter")
    hot_keys = F.broadcast(materialize(hot_keys, scratch_dir))
    shared_nodes = (
        nodes.join(hot_keys, "node", "left")
        .select("doc_id", "node", salt)
        .withColumns(
            {
                "least_id": F.min("doc_id").over(salted_window),
                "met": F.count("*").over(salted_window),
            }
        )
        .where("scatter IS NOT NULL OR met > 1")
        .join(hot_keys, "node", "left")
        .select(
            "doc_id",
            "node",
            (F.col("doc_id") > F.least("least_id", "early_id")).alias("repeated"),
        )
    )
    return materialize(shared_nodes, scratch_dir)


def _keys_by_document(df: DataFrame) -> DataFrame:
    return df.groupBy("doc_id").agg(F.collect_set("node").alias("keys"))


def _line_offsets(words: TokenizedTexts) -> np.ndarray:
    """Return the index of the first word of each non-blank line, followed by the total word count."""
    return np.unique(
        np.searchsorted(
            words.starts,
            np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n")),
        )
    )


def _hash_paragraphs(
    words: TokenizedTexts, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end word indices and the hashes of paragraphs with at least `min_words` words."""
    line_offsets = _line_offsets(words)
    long_lines = np.flatnonzero(np.diff(line_offsets) >= min_words)
    starts = line_offsets[long_lines]
    ends = line_offsets[long_lines + 1]
    return starts, ends, span_hashes(words.hashes, starts, ends)


def _paragraph_signatures(batch: pa.RecordBatch, rule: PassageDedupConfig) -> dict:
    words = split_words(batch["text"])
    starts, ends, hashes = _hash_paragraphs(words, rule.min_words)
    keys = rule.banding.band_keys(words.hashes, starts, ends).view(np.int64)
    return {
        "doc_id": batch["doc_id"].take(words.owners[starts]),
        "node": hashes.view(np.int64),
        "bands": pa.ListArray.from_arrays(
            np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1], keys.ravel()
        ),
    }


def _extract_candidate_paragraphs(batch: pa.RecordBatch, min_words: int) -> dict:
    words = split_words(batch["text"])
    starts, ends, hashes = _hash_paragraphs(words, min_words)
    candidates = np.flatnonzero(
        _is_in_text_keys(hashes, words.owners[starts], batch["keys"])
    )
    candidates = candidates[np.unique(hashes[candidates], return_index=True)[1]]
    spans = zip(words.starts[starts[candidates]], words.ends[ends[candidates] - 1])
    return {
        "node": hashes[candidates].view(np.int64),
        "text": [words.data[start:end] for start, end in spans],
    }


def _select_excerpts(batch: pa.RecordBatch, rule: PassageDedupConfig) -> dict:
    """Select the lowest-hash excerpt in each window of `sure_words` words, plus those that start or end a line."""
    words = split_words(batch["text"])
    hashes = shingles(words.hashes, rule.min_words)
    num_excerpts = len(hashes)
    max_shift = rule.sure_words - rule.min_words
    text_indices = words.owners[:num_excerpts]
    within_text = text_indices == words.owners[rule.min_words - 1 :]

    padded = np.full(num_excerpts + 2 * max_shift, np.iinfo(np.uint64).max)
    padded[max_shift : max_shift + num_excerpts][within_text] = hashes[within_text]
    window_minima = reduce(
        np.minimum,
        (
            padded[shift : shift + num_excerpts + max_shift]
            for shift in range(max_shift + 1)
        ),
    )
    selected = hashes == reduce(
        np.maximum,
        (window_minima[shift : shift + num_excerpts] for shift in range(max_shift + 1)),
    )
    is_line_boundary = np.zeros(len(words.hashes) + 1, np.bool_)
    is_line_boundary[_line_offsets(words)] = True
    selected = np.flatnonzero(
        (
            selected
            | is_line_boundary[:num_excerpts]
            | is_line_boundary[rule.min_words :]
        )
        & within_text
    )

    unique_indices = selected[
        np.unique(
            _scope_hashes_to_text(hashes[selected], text_indices[selected]),
            return_index=True,
        )[1]
    ]
    unique_indices.sort()
    return {
        "doc_id": batch["doc_id"].take(text_indices[unique_indices]),
        "node": hashes[unique_indices].view(np.int64),
    }


def _scope_hashes_to_text(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    return hashes + mix64(text_indices.astype(np.uint64))


def _is_in_text_keys(
    hashes: np.ndarray, text_indices: np.ndarray, keys: pa.ListArray
) -> np.ndarray:
    """Return whether each hash is among the keys of the text it belongs to."""
    offsets = np.cumsum([0, *keys.value_lengths().fill_null(0).to_numpy()])
    sorted_keys = np.sort(
        _scope_hashes_to_text(
            keys.flatten().to_numpy().view(np.uint64),
            offsets_to_parent_indices(offsets),
        )
    )
    lookup_keys = _scope_hashes_to_text(hashes, text_indices)
    return np.searchsorted(sorted_keys, lookup_keys, "right") > np.searchsorted(
        sorted_keys, lookup_keys
    )


def _find_matching_excerpts(
    words: TokenizedTexts, keys: pa.ListArray, min_words: int, side: int = _START
) -> np.ndarray:
    """Return the start word indices of excerpts whose key for `side` is among their text's keys."""
    hashes = shingles(words.hashes, min_words)
    excerpt_starts = np.flatnonzero(
        words.owners[: len(hashes)] == words.owners[min_words - 1 :]
    )
    return excerpt_starts[
        _is_in_text_keys(
            hashes[excerpt_starts] ^ np.uint64(side), words.owners[excerpt_starts], keys
        )
    ]


def _span_coverage_mask(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the words covered by at least one span."""
    size = len(words.hashes) + 1
    return (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )
        > 0
    )


def _initial_removal_mask(
    words: TokenizedTexts, keys: pa.ListArray, rule: PassageDedupConfig
) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Return a mask of the words in paragraphs and excerpts that match `keys`, and the extendable excerpts per side.

    An excerpt is extendable on a side if extending it there could cover unmasked words.
    """
    starts, ends, hashes = _hash_paragraphs(words, rule.min_words)
    is_duplicate = _is_in_text_keys(hashes, words.owners[starts], keys)
    excerpt_starts = _find_matching_excerpts(words, keys, rule.min_words)
    removal_mask = _span_coverage_mask(
        words,
        np.append(starts[is_duplicate], excerpt_starts),
        np.append(ends[is_duplicate], excerpt_starts + rule.min_words),
    )

    kept_prefix_sum = np.append(0, np.cumsum(~removal_mask))
    text_indices = words.owners[excerpt_starts]
    min_starts = np.maximum(
        excerpt_starts + rule.min_words - rule.sure_words, words.offsets[text_indices]
    )
    max_ends = np.minimum(
        excerpt_starts + rule.sure_words, words.offsets[text_indices + 1]
    )
    return removal_mask, {
        _START: excerpt_starts[
            kept_prefix_sum[excerpt_starts] > kept_prefix_sum[min_starts]
        ],
        _END: excerpt_starts[
            kept_prefix_sum[max_ends] > kept_prefix_sum[excerpt_starts]
        ],
    }


def _extend_excerpts(
    words: TokenizedTexts,
    excerpt_starts: np.ndarray,
    side: int,
    rule: PassageDedupConfig,
) -> np.ndarray:
    """Return the start and end word indices of excerpts extended on `side` to every length up to `sure_words`."""
    excerpt_starts, lengths = np.broadcast_arrays(
        excerpt_starts[:, None], np.arange(rule.min_words + 1, rule.sure_words + 1)
    )
    starts = (
        excerpt_starts + rule.min_words - lengths if side == _START else excerpt_starts
    )
    text_indices = words.owners[excerpt_starts]
    ends = starts + lengths
    within_text = (starts >= words.offsets[text_indices]) & (
        ends <= words.offsets[text_indices + 1]
    )
    return np.stack([starts[within_text], ends[within_text]])


def _find_extendable_ends(batch: pa.RecordBatch, rule: PassageDedupConfig) -> dict:
    words = split_words(batch["text"])
    _, starts_by_side = _initial_removal_mask(words, batch["keys"], rule)
    excerpt_starts = np.concatenate(list(starts_by_side.values()))
    nodes = span_hashes(
        words.hashes, excerpt_starts, excerpt_starts + rule.min_words
    ).view(np.int64)
    return {
        "node": nodes,
        "end": nodes
        ^ np.repeat(list(starts_by_side), list(map(len, starts_by_side.values()))),
    }


def _hash_extensions(batch: pa.RecordBatch, rule: PassageDedupConfig) -> dict:
    words = split_words(batch["text"])
    starts_by_side = {
        side: _find_matching_excerpts(words, batch["keys"], rule.min_words, side)
        for side in (_START, _END)
    }
    starts, ends = np.hstack(
        [
            _extend_excerpts(words, excerpt_starts, side, rule)
            for side, excerpt_starts in starts_by_side.items()
        ]
    )
    hashes = span_hashes(words.hashes, starts, ends)
    text_indices = words.owners[starts]
    unique_indices = np.sort(
        np.unique(_scope_hashes_to_text(hashes, text_indices), return_index=True)[1]
    )
    return {
        "doc_id": batch["doc_id"].take(text_indices[unique_indices]),
        "node": hashes[unique_indices].view(np.int64),
    }


def _remove_passages(
    texts: pa.Array, keys: pa.ListArray, rule: PassageDedupConfig
) -> pa.Array:
    words = split_words(texts)
    removal_mask, starts_by_side = _initial_removal_mask(words, keys, rule)
    starts, ends = np.hstack(
        [
            _extend_excerpts(words, excerpt_starts, side, rule)
            for side, excerpt_starts in starts_by_side.items()
        ]
    )
    is_duplicate = _is_in_text_keys(
        span_hashes(words.hashes, starts, ends), words.owners[starts], keys
    )
    removal_mask |= _span_coverage_mask(words, starts[is_duplicate], ends[is_duplicate])
    null_result = (None, 0, [])
    row_validity = enumerate(texts.is_valid().to_pylist())
    return pa.array(
        [
            (
                _remove_spans_from_text(words, row, removal_mask)
                if is_valid
                else null_result
            )
            for row, is_valid in row_validity
        ],
        _REMOVAL_TYPE,
    )


def _remove_spans_from_text(
    words: TokenizedTexts, row: int, removal_mask: np.ndarray
) -> tuple[str, int, list[tuple[int, int]]]:
    """Remove each run of masked words with the whitespace on one side, chosen to preserve an adjacent line break."""
    first_word, end_word = words.offsets[row : row + 2]
    masked_runs = (
        np.flatnonzero(
            np.diff(removal_mask[first_word:end_word], prepend=False, append=False)
        ).reshape(-1, 2)
        + first_word
    )
    kept_parts = []
    spans = []
    byte_offset = words.text_starts[row]
    char_offset = 0
    for start, end in masked_runs:
        whitespace_start = (
            words.ends[start - 1] if start > first_word else words.starts[start]
        )
        if end < end_word and (
            start == first_word
            or b"\n" in words.data[whitespace_start : words.starts[start]]
        ):
            cut_start = words.starts[start]
            cut_end = words.starts[end]
        else:
            cut_start = whitespace_start
            cut_end = words.ends[end - 1]
        kept_parts.append(words.data[byte_offset:cut_start].decode())
        char_offset += len(kept_parts[-1])
        spans.append(
            (char_offset, char_offset + len(words.data[cut_start:cut_end].decode()))
        )
        byte_offset, char_offset = cut_end, spans[-1][1]
    kept_parts.append(words.data[byte_offset : words.text_starts[row + 1] - 1].decode())
    return "".join(kept_parts), int(removal_mask[first_word:end_word].sum()), spans
