"""A text quality classifier: a support vector machine with naive Bayes features (NBSVM).

Each text is represented by binary n-gram features. Each feature is scaled by its log-count ratio between
high- and low-quality texts (Wang and Manning, 2012), and a linear model with hinge loss is fitted by dual
coordinate descent (Hsieh et al., 2008). Platt scaling on held-out texts converts margins to probabilities.

The features include word-shape n-grams as well as word n-grams, so that all-caps text, symbol sequences
and repeated words are detected even when the words are out of vocabulary.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import make_text_udf
from tillhouse.llm.training import (
    SampleLimits,
    sample_labelled_documents,
    logistic,
    predict_probability,
)
from tillhouse.llm.words import (
    TokenizedTexts,
    to_list_array,
    count_pairs,
    mix64,
    split_words,
)
from tillhouse.sources.scratch import temporary_folder

THRESHOLD = 0.3
FEATURE_BITS = 20
LONGEST_WORD_GRAM, LONGEST_SHAPE_GRAM = 2, 6

# Minimum document frequency; rarer n-grams would only cause overfitting. Lowered for very small samples.
MIN_TEXTS_PER_GRAM = 8

# Each of these punctuation marks has its own character class; all other symbols share one.
_PROSE_PUNCTUATION = b".,;:!?\"'()"
_MAX_PASSES, _TOLERANCE = 200, 0.1
_CALIBRATION_STRIDE = 4


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios and SVM weights per hashed n-gram, plus the Platt scaling parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(
        self, text_indices: np.ndarray, ngrams: np.ndarray, num_texts: int
    ) -> np.ndarray:
        """Return the SVM margin of each text, after L2-normalising its scaled features."""
        ratios = self.ratios[ngrams]
        norms = np.sqrt(np.bincount(text_indices, ratios**2, num_texts))
        return (
            np.bincount(text_indices, ratios * self.weights[ngrams], num_texts)
            / np.where(norms, norms, 1)
            + self.bias
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality. A text with no words has the bias as its margin."""
        return logistic(
            self.slope * self.margins(*ngram_indicators(texts), len(texts)) + self.shift
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    cost: float = 1.0,
) -> QualityModel:
    """Fit a quality model on a sample from `sample_labelled_documents`, where label 1 means high quality.

    If the sample lacks either class, the model predicts the smoothed positive rate for every text,
    which is 0.5 for an empty sample.

    Args:
        cost: The SVM's C parameter: the weight of the hinge loss relative to the L2 penalty.
    """
    features_udf = make_text_udf(
        lambda texts: to_list_array(*ngram_indicators(texts), len(texts)), "array<int>"
    )
    with temporary_folder(docs.sparkSession, "quality-sample") as temp_dir:
        sample = sample_labelled_documents(docs, labels, bound, temp_dir)
        table = sample.select(
            "draw", "label", features_udf(F.col("text")).alias("grams")
        ).toArrow()
    order = np.argsort(table["draw"].to_numpy())
    examples = [table["grams"][row].values.to_numpy() for row in order]
    is_positive = table["label"].to_numpy()[order] == 1
    if is_positive.all() or not is_positive.any():
        zeros = np.zeros(2**FEATURE_BITS, np.float32)
        return QualityModel(
            zeros,
            zeros,
            float(np.log((is_positive.sum() + 1) / ((~is_positive).sum() + 1))),
        )
    svm = _fit_svm(examples, is_positive, cost)
    return QualityModel(
        svm.ratios,
        svm.weights,
        svm.bias,
        *_fit_platt_scaling(examples, is_positive, cost),
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score at least `threshold`, preserving all columns. The score depends only on `text`."""
    return docs.where(predict_probability(model) >= threshold)


def ngram_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, n-gram hash) pairs for word and word-shape n-grams."""
    words = split_words(texts)
    text_indices, ngrams = [], []
    for tokens, max_length in (
        (words.hashes, LONGEST_WORD_GRAM),
        (_hash_word_shapes(words), LONGEST_SHAPE_GRAM),
    ):
        hashes = tokens
        for offset in range(max_length):
            start_text_indices = words.owners[: len(hashes)]
            in_same_text = start_text_indices == words.owners[offset:]
            text_indices.append(start_text_indices[in_same_text])
            ngrams.append(
                (hashes[in_same_text] >> (64 - FEATURE_BITS)).astype(np.int32)
            )
            hashes = mix64(hashes[:-1]) + tokens[offset + 1 :]
    return count_pairs(np.concatenate(text_indices), np.concatenate(ngrams))[:2]


def _hash_word_shapes(words: TokenizedTexts) -> np.ndarray:
    """Hash each word's first and last character classes, or a sentinel if it repeats the previous word."""
    char_classes = np.full(256, ord("#"), np.uint64)
    char_classes[list(_PROSE_PUNCTUATION)] = list(_PROSE_PUNCTUATION)
    for first, last in ("az", "AZ", "09"):
        char_classes[ord(first) : ord(last) + 1] = ord(first)
    char_classes[0x80:] = ord("a")
    data = np.frombuffer(words.data, np.uint8)
    shapes = char_classes[data[words.starts]] << 8 | char_classes[data[words.ends - 1]]
    shapes[1:][
        (words.hashes[1:] == words.hashes[:-1])
        & (words.owners[1:] == words.owners[:-1])
    ] = (1 << 16)
    return mix64(shapes)


def log_count_ratios(examples: list[np.ndarray], is_positive: np.ndarray) -> np.ndarray:
    """Return each n-gram's smoothed log-count ratio of positive to negative examples, or 0 if it is rare."""
    counts = np.zeros((2, 2**FEATURE_BITS), np.float32)
    for ngrams, label in zip(examples, is_positive):
        counts[int(label), ngrams] += 1
    is_frequent = counts.sum(axis=0) >= np.clip(
        min(is_positive.sum(), (~is_positive).sum()) / 4, 1, MIN_TEXTS_PER_GRAM
    )
    frequencies = (counts[:, is_frequent] + 1) / (counts[:, is_frequent] + 1).sum(
        axis=1, keepdims=True
    )
    ratios = np.zeros(2**FEATURE_BITS, np.float32)
    ratios[is_frequent] = np.log(frequencies[1] / frequencies[0])
    return ratios


def dual_coordinate_descent(
    examples: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    num_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus `cost` times the hinge loss.

    Each example is a sparse vector of distinct feature indices and their values. Warns if it fails to converge.
    """
    weights = np.zeros(num_features, np.float32)
    bias = 0.0
    duals = np.zeros(len(examples))
    hessian_diag = [float(values @ values) + 1 for _, values in examples]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_PASSES):
        max_violation = 0.0
        for row in rng.permutation(len(examples)):
            features, values = examples[row]
            gradient = signs[row] * (float(weights[features] @ values) + bias) - 1
            dual = min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
            if dual != duals[row]:
                step = float((dual - duals[row]) * signs[row])
                weights[features] += step * values
                bias, duals[row], max_violation = (
                    bias + step,
                    dual,
                    max(max_violation, abs(gradient)),
                )
        if max_violation < _TOLERANCE:
            break
    else:
        warnings.warn(
            f"the quality model had not settled after {_MAX_PASSES} passes",
            RuntimeWarning,
            stacklevel=2,
        )
    return weights, bias


def _fit_svm(
    examples: list[np.ndarray], is_positive: np.ndarray, cost: float
) -> QualityModel:
    ratios = log_count_ratios(examples, is_positive)
    scaled = [
        (ngrams, ratios[ngrams] / (np.linalg.norm(ratios[ngrams]) or 1))
        for ngrams in examples
    ]
    return QualityModel(
        ratios,
        *dual_coordinate_descent(
            scaled, np.where(is_positive, 1.0, -1.0), len(ratios), cost
        ),
    )


def _fit_platt_scaling(
    examples: list[np.ndarray], is_positive: np.ndarray, cost: float
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept on held-out examples, using an SVM trained on the rest."""
    holdout_mask = np.arange(len(examples)) % _CALIBRATION_STRIDE == 0
    svm = _fit_svm(
        [ngrams for ngrams, held_out in zip(examples, holdout_mask) if not held_out],
        is_positive[~holdout_mask],
        cost,
    )
    holdout = examples[::_CALIBRATION_STRIDE]
    is_positive = is_positive[holdout_mask]
    text_indices = np.repeat(
        np.arange(len(holdout)), [len(ngrams) for ngrams in holdout]
    )
    design = np.column_stack(
        [
            svm.margins(text_indices, np.concatenate(holdout), len(holdout)),
            np.ones(len(holdout)),
        ]
    )
    targets = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )

    # Weak L2 regularisation towards the uncalibrated margin keeps the fit well defined on very small samples.
    prior = coefficients = np.array([1.0, 0.0])
    for _ in range(30):
        fitted = logistic(design @ coefficients)
        hessian = design.T * (fitted * (1 - fitted)) @ design + np.eye(2)
        coefficients = coefficients - np.linalg.solve(
            hessian, design.T @ (fitted - targets) + coefficients - prior
        )
    return float(coefficients[0]), float(coefficients[1])
