"""Shared utilities for the text classifiers: held-out splits, bounded training samples and scoring."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import make_text_udf, text_or_empty, select_texts
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.sizing import spread_if_small
from tillhouse.sources.scratch import materialize


class TextClassifier(Protocol):
    """A fitted model that is small enough to send to every task."""

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on a training sample's document count and total text size in bytes."""

    documents: int = 20_000
    text_bytes: int = 24 * 2**20


@dataclass(frozen=True)
class HeldOutSplit:
    """Holds out documents where the CRC-32 of the id string modulo `folds` is `fold`. Null ids are never held out."""

    label_column: str
    folds: int
    fold: int

    def is_held_out(self) -> Column:
        """Return whether the row's `doc_id` is in the held-out fold."""
        return (
            F.crc32(F.col("doc_id").cast("string").cast("binary")) % self.folds
        ).eqNullSafe(self.fold)

    def training_labels(self, labels: DataFrame) -> DataFrame:
        """Return `doc_id` and `label` for the rows in the training folds."""
        return labels.where(~self.is_held_out()).select(
            "doc_id", F.col(self.label_column).alias("label")
        )

    def scores(
        self, docs: DataFrame, model: TextClassifier, threshold: float
    ) -> DataFrame:
        """Return the output of `score_documents` with an added `held_out` column."""
        scored = score_documents(docs, model, threshold)
        return scored.select(
            "doc_id", self.is_held_out().alias("held_out"), "score", "predicted"
        )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, temp_dir: str
) -> DataFrame:
    """Sample labelled documents deterministically by hash, returning `draw` (text hash), `label` and full `text`.

    `labels` has `doc_id` and `label`. Null ids, labels other than 0 and 1, and documents with conflicting
    labels are excluded. Identical texts are deduplicated and take the majority label, with ties going to 1.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sampled_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
        .join(texts, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(limits.documents)
    )
    labelled = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.round(F.avg("label")).alias("label"))
    )
    candidates = materialize(
        labelled.select(
            F.xxhash64("text").alias("draw"), F.col("label").cast("int"), "text"
        ),
        temp_dir,
    )

    selected_hashes = []
    remaining_bytes = limits.text_bytes
    for text_hash, num_bytes in (
        candidates.select("draw", F.octet_length("text"))
        .orderBy("draw")
        .take(limits.documents)
    ):
        if num_bytes <= remaining_bytes:
            selected_hashes.append((text_hash,))
            remaining_bytes -= num_bytes
    sample = candidates.join(
        F.broadcast(create_literal_df(docs.sparkSession, selected_hashes, "draw long")),
        "draw",
        "left_semi",
    )
    return spread_if_small(sample, "draw")


def predict_probability(model: TextClassifier) -> Column:
    """Return the model's probability of label 1 for the `text` column."""
    return make_text_udf(lambda texts: pa.array(model.probabilities(texts)), "double")(
        text_or_empty()
    )


def score_documents(
    docs: DataFrame, model: TextClassifier, threshold: float
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if `score >= threshold`) per row, including duplicates and null ids."""
    scored = select_texts(docs).select(
        "doc_id", predict_probability(model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute the logistic (sigmoid) function without overflow."""
    return np.exp(-np.logaddexp(0, -values))
