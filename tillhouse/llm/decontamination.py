"""Detect benchmark contamination in training documents.

Spark builds a BM25 index with one entry per question and one per answer, whose terms are the word
shingles that the leak rule counts. Each whole document is a query, and block-max WAND retrieves the
entries that reach their score threshold. The threshold is derived from the rule, so no leak scores below
it, however short or fragmented. Each candidate item is then verified by measuring the fraction of its
question, and of its answer, covered by shingles that also occur in the document.

A leak's `score` is informational only. To compute it, the item is split into chunks of at most `CHUNK_WORDS`
words, and the document into passages twice as long with 50% overlap. It is the highest unigram BM25 score
of any passage against any chunk, normalised by that chunk's self-score.

Case and punctuation are ignored. The corpus is scanned in place and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    join_row_results,
    make_text_udf,
    text_key,
    text_or_empty,
    select_texts,
)
from tillhouse.llm.wand import InvertedIndex
from tillhouse.llm.words import (
    TokenizedTexts,
    to_list_array,
    count_pairs,
    shingles,
    split_terms,
)
from tillhouse.operators.frames import create_literal_df, union_by_name
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import (
    materialize,
    create_output_folder,
    temporary_folder,
)

CHUNK_WORDS = 32
K1, B = 1.2, 0.75

# For items with a single text column, this trailing fraction of the words is treated as the answer.
ANSWER_SHARE = 0.25

# Approximate limit on the item words in an index shipped to the tasks. A larger benchmark is searched in
# several passes over the corpus, with the same result.
MAX_INDEX_WORDS = 1_000_000

# Floating-point tolerance, so that a leak exactly at its threshold is still retrieved.
_EPSILON = 1e-6

_METRIC_COLUMNS = ["question_overlap", "answer_overlap", "score"]
_LEAK_ARROW_TYPE = pa.struct(
    {"item_id": pa.int64(), **dict.fromkeys(_METRIC_COLUMNS, pa.float64())}
)
_LEAK_SCHEMA = (
    "item_id long, question_overlap double, answer_overlap double, score double"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds that decide whether a document contains a benchmark item.

    Attributes:
        shingle_words: Number of words per shingle.
        min_overlap: Minimum fraction of the question, or of the answer, that must match.
        min_words: Minimum total number of matching words, unless the whole item matches.
        shortest_item: Minimum item length in words. Shorter items would match by chance and are skipped.
    """

    shingle_words: int = 5
    min_overlap: float = 0.5
    min_words: int = 10
    shortest_item: int = 5


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_words: int = MAX_INDEX_WORDS,
) -> DataFrame:
    """Return one row per document row and leaked item: `doc_id`, `text_key`, `item_id`, both overlaps and `score`.

    Args:
        items: `item_id`, and either `question` and `answer` or a single `text`. Duplicate items count once,
            null texts are treated as empty, and items with a null id are matched like any other.
    """
    texts = select_texts(docs).withColumn("text_key", text_key())
    folder = create_output_folder(docs.sparkSession, "leaks")
    leak_dfs = [
        create_literal_df(
            docs.sparkSession, [], f"doc_id long, text_key long, {_LEAK_SCHEMA}"
        )
    ]
    for leaks_col in _iter_leak_columns(items, rule, index_words):
        leak_dfs.append(
            materialize(texts.select("doc_id", "text_key", F.inline(leaks_col)), folder)
        )
    return union_by_name(leak_dfs)


def mark_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best-matching item with its metrics for every row."""
    leak_summary = (
        find_leaks(docs, items, rule)
        .distinct()
        .groupBy("doc_id", "text_key")
        .agg(
            F.count("*").alias("n_items"),
            F.max(F.struct(*_METRIC_COLUMNS, "item_id")).alias("best"),
        )
        .select("doc_id", "text_key", "n_items", "best.*")
    )
    return (
        join_row_results(docs.select("doc_id", text_key()), leak_summary)
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            "n_items",
            "item_id",
            *_METRIC_COLUMNS,
        )
        .fillna(0, ["n_items", *_METRIC_COLUMNS])
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_words: int = MAX_INDEX_WORDS,
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Other columns are preserved and don't affect the result."""
    for pass_index, leaks_col in enumerate(
        _iter_leak_columns(items, rule, index_words)
    ):
        if pass_index:
            docs = materialize(
                docs, create_output_folder(docs.sparkSession, "decontaminated")
            )
        docs = docs.where(F.size(leaks_col) == 0)
    return docs


def _iter_leak_columns(
    items: DataFrame, rule: LeakRule, index_words: int
) -> Iterator[Column]:
    """Yield one column expression per benchmark shard, listing the leaks found in `text`."""
    with temporary_folder(items.sparkSession, "benchmark-index") as folder:
        items = materialize(
            _tokenize_items(items).where(F.size("words") >= max(rule.shortest_item, 1)),
            folder,
        )
        total_words = items.agg(F.sum(F.size("words"))).first()[0]
        if not total_words:
            return
        shingle_postings = _build_threshold_scaled_postings(
            materialize(_shingle_questions_and_answers(items, rule), folder)
        )
        tables = (items, shingle_postings, _build_bm25_postings(_chunk_items(items)))
        num_shards = -(-total_words // index_words)
        for shard in range(num_shards):
            in_shard = F.pmod("item", num_shards) == shard
            finder = _LeakFinder(
                *(table.where(in_shard).toArrow() for table in tables), rule
            )
            yield make_text_udf(finder.leaks, f"array<struct<{_LEAK_SCHEMA}>>")(
                text_or_empty()
            )


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Tokenize and deduplicate items into `item_id`, hashed `words`, a `question_words` count and the key `item`."""
    tokenize = make_text_udf(_hash_terms, "array<long>")
    if {"question", "answer"} <= set(items.columns) and "text" not in items.columns:
        question = tokenize(text_or_empty("question"))
        words = F.concat(question, tokenize(text_or_empty("answer")))
        question_words = F.size(question)
    else:
        words = tokenize(text_or_empty())
        question_words = F.size(words) - F.floor(F.size(words) * ANSWER_SHARE)
    tokenized = items.select(
        F.col("item_id").cast("long"),
        words.alias("words"),
        question_words.alias("question_words"),
    )
    return tokenized.distinct().withColumn(
        "item", F.xxhash64("item_id", "words", "question_words")
    )


def _hash_terms(texts: pa.Array) -> pa.Array:
    tokens = split_terms(texts)
    return to_list_array(tokens.owners, tokens.hashes.view(np.int64), len(texts))


def _chunk_items(items: DataFrame) -> DataFrame:
    """Split each item into the fewest evenly overlapping, full-length chunks. `piece` is the start offset."""
    num_strides = F.ceil(F.size("words") / CHUNK_WORDS) - 1
    stride = F.coalesce(
        F.try_divide(F.size("words") - CHUNK_WORDS, num_strides), F.lit(0)
    )
    starts = F.transform(
        F.sequence(F.lit(0), num_strides), lambda i: F.round(i * stride).cast("int")
    )
    exploded = items.select("item", "words", F.explode(starts).alias("piece"))
    return exploded.withColumn(
        "words", F.slice("words", F.col("piece") + 1, CHUNK_WORDS)
    )


def _shingle_questions_and_answers(items: DataFrame, rule: LeakRule) -> DataFrame:
    """Return one segment (`piece`) per question and answer, whose `words` are the shingles that overlap it.

    A shingle covers at most its own length in words, so a segment can leak only if `needed` shingles match.
    """

    def hash_shingles(word_lists: pa.Array) -> pa.Array:
        word_hashes = (words.values.to_numpy().view(np.uint64) for words in word_lists)
        shingle_hashes = [
            shingles(words, min(rule.shingle_words, len(words))).view(np.int64)
            for words in word_hashes
        ]
        return pa.array(shingle_hashes, pa.list_(pa.int64()))

    def build_segment(start: Column, end: Column) -> Column:
        shingle_size = F.least(F.lit(rule.shingle_words), F.size("words"))
        first_shingle = F.greatest(start - shingle_size + 1, F.lit(0))
        segment_shingles = F.slice("sequences", first_shingle + 1, end - first_shingle)
        min_matches = F.greatest(
            F.ceil((end - start) * min(rule.min_overlap, 1) / shingle_size - _EPSILON),
            F.lit(1),
        )
        return F.when(
            end > start,
            F.struct(
                start.alias("piece"),
                segment_shingles.alias("words"),
                min_matches.alias("needed"),
            ),
        )

    answer_start = F.col("question_words").cast("int")
    segments = F.array_compact(
        F.array(
            build_segment(F.lit(0), answer_start),
            build_segment(answer_start, F.size("words")),
        )
    )
    return items.withColumn(
        "sequences", F.arrow_udf(hash_shingles, "array<long>")("words")
    ).select("item", F.inline(segments))


def _build_threshold_scaled_postings(segments: DataFrame) -> DataFrame:
    """Build postings scaled so that the `needed` lowest-weight shingles of each segment sum to 1."""
    segment_window = Window.partitionBy("item", "piece")
    unit_weight = F.col("weight") / F.col("repeats")
    preceding_count = F.sum("repeats").over(
        segment_window.orderBy(unit_weight, "term")
    ) - F.col("repeats")
    return (
        lookup(
            _build_bm25_postings(segments), segments.drop("words"), ["item", "piece"]
        )
        .withColumn(
            "taken",
            F.greatest(F.least("repeats", F.col("needed") - preceding_count), F.lit(0)),
        )
        .select(
            "item",
            "piece",
            "term",
            (
                F.col("weight")
                / F.sum(unit_weight * F.col("taken")).over(segment_window)
            ).alias("weight"),
        )
    )


def _build_bm25_postings(chunks: DataFrame) -> DataFrame:
    """Return `item`, `piece`, `term`, `repeats` (term frequency) and `weight` (fraction of the BM25 self-score)."""
    num_chunks, mean_length = chunks.agg(F.count("*"), F.avg(F.size("words"))).first()
    terms = chunks.select("item", "piece", F.explode("words").alias("term"))
    term_freqs = terms.groupBy("item", "piece", "term").agg(
        F.count("*").alias("repeats")
    )
    idf = term_freqs.groupBy("term").agg(
        F.log1p((num_chunks - F.count("*") + 0.5) / (F.count("*") + 0.5)).alias("idf")
    )

    chunk_window = Window.partitionBy("item", "piece").orderBy("term")
    chunk_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    length_norm = K1 * (1 - B + B * F.sum("repeats").over(chunk_window) / mean_length)
    return (
        lookup(term_freqs, idf, ["term"])
        .withColumn(
            "impact",
            F.col("idf")
            * F.col("repeats")
            * (K1 + 1)
            / (F.col("repeats") + length_norm),
        )
        .select(
            "item",
            "piece",
            "term",
            "repeats",
            (F.col("impact") / F.sum("impact").over(chunk_window)).alias("weight"),
        )
    )


class _LeakFinder:
    """Executor-side index that retrieves and verifies leaks for one benchmark shard."""

    def __init__(
        self,
        items: pa.Table,
        shingle_postings: pa.Table,
        word_postings: pa.Table,
        rule: LeakRule,
    ) -> None:
        self.rule = rule
        self.items = items.sort_by("item")
        item_lengths = self.items["words"].combine_chunks().value_lengths().to_numpy()
        self.lengths = np.unique(np.minimum(item_lengths, rule.shingle_words)).tolist()

        segment_keys, entry_ids = np.unique(
            self._piece_keys(shingle_postings), return_inverse=True
        )
        vocabulary, term_ids = np.unique(
            shingle_postings["term"].to_numpy(), return_inverse=True
        )
        weights = shingle_postings["weight"].to_numpy()
        max_weight_order = np.argsort(
            -pd.Series(weights).groupby(entry_ids).max().to_numpy(), kind="stable"
        )
        self.item_of_entry = segment_keys[max_weight_order] >> 32
        self.vocabulary = pd.Index(vocabulary)
        self.index = InvertedIndex(
            term_ids, np.argsort(max_weight_order)[entry_ids], weights
        )

        word_postings = word_postings.sort_by(
            [(name, "ascending") for name in ("item", "piece", "term")]
        )
        self.terms = word_postings["term"].to_numpy()
        self.weights = word_postings["weight"].to_numpy()
        chunk_keys, chunk_starts = np.unique(
            self._piece_keys(word_postings), return_index=True
        )
        self.piece_starts = np.append(chunk_starts, len(word_postings))
        self.first_pieces = np.searchsorted(chunk_keys >> 32, np.arange(len(items) + 1))

    def _piece_keys(self, postings: pa.Table) -> np.ndarray:
        item_rows = np.searchsorted(
            self.items["item"].to_numpy(), postings["item"].to_numpy()
        )
        return item_rows << 32 | postings["piece"].to_numpy()

    def leaks(self, texts: pa.Array) -> pa.Array:
        tokens = split_terms(texts)
        leaks_by_row = [[] for _ in range(len(texts))]
        for row, item in self._retrieve(tokens):
            doc_words = tokens.hashes[tokens.offsets[row] : tokens.offsets[row + 1]]
            if overlaps := self._verify(doc_words, item):
                leaks_by_row[row].append(
                    (
                        self.items["item_id"][item].as_py(),
                        *overlaps,
                        self._score(doc_words, item),
                    )
                )
        return pa.array(leaks_by_row, pa.list_(_LEAK_ARROW_TYPE))

    def _retrieve(self, tokens: TokenizedTexts) -> list[tuple[int, int]]:
        """Return the candidate (row, item) pairs where the question or answer reaches its score threshold."""
        row_term_pairs = [np.empty((2, 0), np.int64)]
        for shingle_size in self.lengths:
            term_ids = self.vocabulary.get_indexer(
                shingles(tokens.hashes, shingle_size).view(np.int64)
            )
            positions = np.flatnonzero(term_ids >= 0)
            positions = positions[
                tokens.owners[positions] == tokens.owners[positions + shingle_size - 1]
            ]
            row_term_pairs.append(
                np.stack([tokens.owners[positions], term_ids[positions]])
            )
        query_ids, term_ids, _ = count_pairs(*np.hstack(row_term_pairs))

        # A search pads its queries to the longest one, so bucket them by length.
        length_buckets, hits = np.log2(np.bincount(query_ids)[query_ids]) // 3, []
        for in_bucket in (
            length_buckets == bucket for bucket in np.unique(length_buckets)
        ):
            hits += self.index.search(
                query_ids[in_bucket], term_ids[in_bucket], 1 - _EPSILON
            )
        return sorted({(row, int(self.item_of_entry[entry])) for row, entry, _ in hits})

    def _score(self, doc_words: np.ndarray, item: int) -> float:
        """Return the highest normalised BM25 score of any passage against any chunk of the item."""
        doc_words = doc_words.view(np.int64)
        best_score = 0.0
        for start, end in pairwise(
            self.piece_starts[self.first_pieces[item] : self.first_pieces[item + 1] + 1]
        ):
            term_ids = np.searchsorted(self.terms[start : end - 1], doc_words)
            positions = np.flatnonzero(self.terms[start + term_ids] == doc_words)
            half_passages = np.zeros(
                (max(-(-len(doc_words) // CHUNK_WORDS), 2), end - start), np.bool_
            )
            half_passages[positions // CHUNK_WORDS, term_ids[positions]] = True
            best_score = max(
                best_score,
                ((half_passages[:-1] | half_passages[1:]) * self.weights[start:end])
                .sum(axis=1)
                .max(),
            )
        return round(float(best_score), 9)

    def _verify(self, doc_words: np.ndarray, item: int) -> tuple[float, float] | None:
        """Return the question and answer overlap fractions, or None if they don't satisfy the leak rule."""
        item_words = self.items["words"][item].values.to_numpy().view(np.uint64)
        answer_start = self.items["question_words"][item].as_py()
        shingle_size = min(self.rule.shingle_words, len(item_words))
        matched = (
            np.convolve(
                np.isin(
                    shingles(item_words, shingle_size),
                    shingles(doc_words, shingle_size),
                ),
                np.ones(shingle_size),
            )
            > 0
        )

        # A segment shorter than a shingle counts as matched if it occurs in full, but can't trigger a leak by itself.
        segments = [
            (matched[:answer_start], item_words[:answer_start]),
            (matched[answer_start:], item_words[answer_start:]),
        ]
        leaked = matched.all() or any(
            len(mask) >= shingle_size and mask.mean() >= self.rule.min_overlap
            for mask, _ in segments
        )
        for mask, segment_words in segments:
            if 0 < len(mask) < shingle_size and shingles(segment_words, len(mask))[
                0
            ] in shingles(doc_words, len(mask)):
                mask[:] = True
        if not leaked or matched.sum() < min(self.rule.min_words, len(item_words)):
            return None
        return tuple(mask.sum() / max(len(mask), 1) for mask, _ in segments)
