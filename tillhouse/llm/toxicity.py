"""A fastText-style toxicity classifier, based on Joulin et al. (2017) and Bojanowski et al. (2017).

Each text is represented as a bag of lowercase words and their character n-grams. Their embeddings are
averaged and fed to a linear softmax layer, which is trained jointly with them. A misspelt insult shares
many n-grams, and therefore embeddings, with the correct spelling.

A few words can make a long text toxic, so learning an embedding for every subword would overfit. Only
subwords significantly associated with toxic texts get an embedding; the rest are treated as zero vectors.
The higher a subword's precision for the toxic class, the less its embedding is regularised.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import map_texts
from tillhouse.llm.training import (
    SampleLimits,
    sample_labelled_documents,
    predict_probability,
)
from tillhouse.llm.words import (
    to_list_array,
    count_pairs,
    offsets_to_parent_indices,
    iter_text_slices,
    split_terms,
)
from tillhouse.sources.scratch import temporary_folder

THRESHOLD = 0.7
BUCKET_BITS = 22
SHORTEST_GRAM, LONGEST_GRAM = 3, 6
MAX_VOCABULARY = 20_000

# A subword gets an embedding if it is at least MIN_LIFT times as frequent in toxic texts as in others,
# and the G-test statistic of that difference is at least MIN_EVIDENCE (a p-value of about 0.005).
MIN_LIFT, MIN_EVIDENCE = 3, 8.0

# Pad every bag with this many zero vectors so that a single n-gram can't dominate a very short text.
_PADDING = 400
_STEPS, _RATE, _DECAY = 300, 0.05, 1e-5


@dataclass(frozen=True)
class ToxicityModel:
    """An embedding for each hashed subword in the sorted `vocabulary`, plus the softmax layer."""

    vocabulary: np.ndarray
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. With no known subwords, only the bias contributes."""
        return self.softmax(*subword_frequencies(texts, self.vocabulary), len(texts))[
            :, 1
        ]

    def softmax(
        self,
        text_indices: np.ndarray,
        subwords: np.ndarray,
        freqs: np.ndarray,
        num_texts: int,
    ) -> np.ndarray:
        """Return both class probabilities. The output layer is linear, so it is applied before averaging."""
        class_weights = (self.vectors @ self.output).T
        logits = (
            np.column_stack(
                [
                    np.bincount(text_indices, freqs * row[subwords], num_texts)
                    for row in class_weights
                ]
            )
            + self.bias
        )
        return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    dimensions: int = 16,
) -> ToxicityModel:
    """Fit a toxicity model on a sample from `sample_labelled_documents`, where label 1 means toxic.

    If no subword separates the classes, the model predicts roughly the positive rate for every text,
    or 0.5 for an empty sample.
    """
    with temporary_folder(docs.sparkSession, "toxicity-sample") as temp_dir:
        sample = sample_labelled_documents(docs, labels, bound, temp_dir)
        vocabulary, precision = _select_informative_subwords(sample)
        schema = "draw long, label int, subwords array<int>, shares array<float>"
        bags = (
            map_texts(
                sample, partial(_build_subword_bags, vocabulary=vocabulary), schema
            )
            .toArrow()
            .sort_by("draw")
        )
    subwords, freqs = (bags[name].combine_chunks() for name in ("subwords", "shares"))
    features = (
        offsets_to_parent_indices(subwords.offsets.to_numpy()),
        subwords.flatten().to_numpy(),
        freqs.flatten().to_numpy(),
    )
    return _train(
        vocabulary,
        _PADDING * precision**2,
        features,
        bags["label"].to_numpy(),
        dimensions,
    )


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below `threshold`, preserving all columns. The score depends only on `text`."""
    return docs.where(predict_probability(model) < threshold)


def hash_subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, hashes) for words, then for each character n-gram length. Spaces mark word boundaries."""
    words = split_terms(texts)
    yield words.owners, (words.hashes >> (64 - BUCKET_BITS)).astype(np.int32)

    code_points = np.frombuffer(words.data.decode().encode("utf-32-le"), np.uint32)
    continuation_offsets = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) & 0xC0 == 0x80
    )
    text_indices = offsets_to_parent_indices(
        words.text_starts - np.searchsorted(continuation_offsets, words.text_starts)
    ).astype(np.int32)
    multiplier = np.uint32(0x9E3779B1)
    hashes = code_points * multiplier
    within_word = np.ones(len(code_points), np.bool_)
    for length in range(2, LONGEST_GRAM + 1):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + code_points[length - 1 :]
        ) * multiplier
        within_word = within_word[:-1]
        if length >= SHORTEST_GRAM:
            starts = np.flatnonzero(within_word)
            yield text_indices[starts], (hashes[starts] >> (32 - BUCKET_BITS)).view(
                np.int32
            )
        within_word = within_word & (code_points[length - 1 :] != ord(" "))


def subword_frequencies(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of text index, `vocabulary` index and relative frequency in the text's padded bag."""
    in_vocabulary = np.zeros(2**BUCKET_BITS, np.bool_)
    in_vocabulary[vocabulary] = True
    bag_sizes = np.full(len(texts), _PADDING)
    matches = []
    for text_indices, buckets in hash_subwords(texts):
        bag_sizes += np.diff(
            np.searchsorted(
                text_indices, np.arange(len(texts) + 1, dtype=text_indices.dtype)
            )
        )
        hits = np.flatnonzero(in_vocabulary[buckets])
        matches.append((text_indices[hits], buckets[hits]))
    text_indices, buckets, counts = count_pairs(*map(np.concatenate, zip(*matches)))
    return (
        text_indices,
        np.searchsorted(vocabulary, buckets),
        counts / bag_sizes[text_indices],
    )


def _train(
    vocabulary: np.ndarray,
    scales: np.ndarray,
    features: tuple[np.ndarray, ...],
    labels: np.ndarray,
    dimensions: int,
) -> ToxicityModel:
    """Minimise cross-entropy over the embeddings and softmax layer, using Adam with linear learning rate decay.

    Each embedding has its own scale factor; a larger scale weakens the effect of weight decay.
    """
    text_indices, subwords, freqs = features
    rng = np.random.default_rng(0)
    embeddings = rng.normal(0, 0.01, (len(vocabulary), dimensions))
    model = ToxicityModel(
        vocabulary, embeddings, rng.normal(0, 0.1, (dimensions, 2)), np.zeros(2)
    )
    parameters = (model.vectors, model.output, model.bias)
    moments = [(np.zeros_like(param), np.zeros(())) for param in parameters]

    freqs = freqs * scales[subwords]
    subwords = subwords.astype(np.intp)
    targets = np.eye(2)[labels]
    for step in range(1, _STEPS + 1):
        errors = (
            model.softmax(text_indices, subwords, freqs, len(labels)) - targets
        ) / max(len(labels), 1)
        subword_grads = np.outer(
            np.bincount(subwords, freqs * errors[text_indices, 1], len(vocabulary)),
            [-1, 1],
        )
        gradients = (
            subword_grads @ model.output.T + _DECAY * model.vectors,
            model.vectors.T @ subword_grads + _DECAY * model.output,
            errors.sum(axis=0),
        )
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.05 * (
                np.sum(gradient**2) / max(gradient.size, 1) - second_moment
            )
            direction = (first_moment / (1 - 0.9**step)) / (
                np.sqrt(second_moment / (1 - 0.95**step)) + 1e-12
            )
            param -= _RATE * (1 - step / _STEPS) * direction
    return ToxicityModel(
        vocabulary, model.vectors * scales[:, None], model.output, model.bias
    )


def _select_informative_subwords(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the subwords most associated with toxic texts by the G-test, and the smoothed precision of each."""
    class_counts = dict(sample.groupBy("label").count().collect())
    clean_total = F.lit(class_counts.get(0, 0))
    toxic_total = F.lit(class_counts.get(1, 0))
    counts = (
        sample.mapInArrow(_document_frequencies, "bucket int, clean long, toxic long")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    clean, toxic = F.col("clean"), F.col("toxic")
    split_log_likelihood = _log_likelihood(clean, toxic) + _log_likelihood(
        clean_total - clean, toxic_total - toxic
    )
    g_statistic = 2 * (split_log_likelihood - _log_likelihood(clean_total, toxic_total))
    top_subwords = (
        counts.where(
            (g_statistic >= MIN_EVIDENCE)
            & (toxic * clean_total >= MIN_LIFT * clean * toxic_total)
        )
        .orderBy(g_statistic.desc(), "bucket")
        .limit(MAX_VOCABULARY)
        .select("bucket", (toxic / (toxic + clean + 1)).alias("precision"))
        .toArrow()
        .sort_by("bucket")
    )
    return top_subwords["bucket"].to_numpy(), top_subwords["precision"].to_numpy()


def _log_likelihood(clean_count: Column, toxic_count: Column) -> Column:
    def xlogx(count: Column) -> Column:
        return F.coalesce(count * F.log(count), F.lit(0.0))

    return xlogx(clean_count) + xlogx(toxic_count) - xlogx(clean_count + toxic_count)


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            text_indices, buckets, _ = count_pairs(
                *map(np.concatenate, zip(*hash_subwords(batch["text"][row_slice])))
            )
            labels, buckets, counts = count_pairs(
                batch["label"][row_slice].to_numpy()[text_indices], buckets
            )
            yield pa.record_batch(
                {
                    "bucket": buckets,
                    "clean": counts * (1 - labels),
                    "toxic": counts * labels,
                }
            )


def _build_subword_bags(batch: pa.RecordBatch, vocabulary: np.ndarray) -> dict:
    text_indices, subwords, freqs = subword_frequencies(batch["text"], vocabulary)
    return {
        "draw": batch["draw"],
        "label": batch["label"],
        "subwords": to_list_array(text_indices, subwords.astype(np.int32), len(batch)),
        "shares": to_list_array(text_indices, freqs.astype(np.float32), len(batch)),
    }
