"""Deterministic L2-regularised logistic regression.

MLlib's solver needs dozens of passes, and sums floating-point values in task completion order.
Newton's method needs about six passes, and this implementation sums only fixed-point values, so
scores do not depend on row order, partitioning or task retries.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.statistics import sum_over_batches

# These scales keep per-batch sums below 2**53, where doubles represent integers exactly.
_FEATURE_LIMIT = 31
_FEATURE_SCALE = 2**8
_COEFFICIENT_SCALE = 2**24
_RESIDUAL_SCALE = 2**24
_CURVATURE_SCALE = 2**16

_MAX_PASSES = 30
_CONVERGENCE_TOLERANCE = 1e-3
_INTERCEPT_PENALTY = 0.01
_LOG_ODDS_LIMIT = 20.0


def build_feature_vector(features: Sequence[Column]) -> Column:
    """Build a fixed-point vector of an intercept and `features`, treating nulls as 0.

    Features should be logarithms, proportions or flags. Values are rounded to multiples of 1/256 and
    clipped to [-31, 31], which only affects logarithms of values above 10**13.
    """

    def to_fixed_point(value: Column) -> Column:
        clipped = F.least(
            F.greatest(F.coalesce(value, F.lit(0.0)), F.lit(-_FEATURE_LIMIT)),
            F.lit(_FEATURE_LIMIT),
        )
        return F.rint(clipped * _FEATURE_SCALE).cast("short")

    return F.transform(
        F.array(F.lit(1.0), *[feature.cast("double") for feature in features]),
        to_fixed_point,
    )


def fit_logistic(
    examples: DataFrame, feature_count: int, penalty: float = 1.0
) -> np.ndarray:
    """Fit coefficients to `features` (from `build_feature_vector`) and a boolean `label`.

    Warns if the fit has not converged after the maximum number of passes.
    """
    penalties = np.array([_INTERCEPT_PENALTY] + [penalty] * feature_count)
    coefficients = np.zeros(len(penalties))
    for _ in range(_MAX_PASSES):
        gradient, hessian = _compute_gradient_and_hessian(
            examples.select("features", "label"), coefficients
        )
        gradient -= penalties * coefficients
        step = np.linalg.solve(hessian + np.diag(penalties), gradient)
        coefficients = (
            np.rint((coefficients + step) * _COEFFICIENT_SCALE) / _COEFFICIENT_SCALE
        )
        if gradient @ step < _CONVERGENCE_TOLERANCE:
            break
    else:
        warnings.warn(
            f"the logistic fit had not settled after {_MAX_PASSES} passes",
            RuntimeWarning,
            stacklevel=2,
        )
    return coefficients


def predict_probability(features: Column | str, coefficients: np.ndarray) -> Column:
    """Return the predicted probability, strictly between 0 and 1."""
    terms = F.zip_with(
        features,
        F.lit(coefficients / _FEATURE_SCALE),
        lambda value, weight: value * weight,
    )
    log_odds = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
    return 1 / (
        1
        + F.exp(
            -F.least(
                F.greatest(log_odds, F.lit(-_LOG_ODDS_LIMIT)), F.lit(_LOG_ODDS_LIMIT)
            )
        )
    )


def _compute_gradient_and_hessian(
    examples: DataFrame, coefficients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradient and negated Hessian of the log-likelihood over all examples."""
    num_coefficients = len(coefficients)

    def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
        features = (
            batch["features"]
            .flatten()
            .to_numpy()
            .reshape(-1, num_coefficients)
            .astype(float)
        )
        labels = batch["label"].to_numpy(zero_copy_only=False)
        log_odds = np.clip(
            features @ coefficients / _FEATURE_SCALE, -_LOG_ODDS_LIMIT, _LOG_ODDS_LIMIT
        )
        probabilities = 1 / (1 + np.exp(-log_odds))
        residuals = np.rint((labels - probabilities) * _RESIDUAL_SCALE)
        weights = np.ceil(probabilities * (1 - probabilities) * _CURVATURE_SCALE)
        return np.vstack([residuals @ features, (features.T * weights) @ features])

    sums = sum_over_batches(
        examples,
        compute_batch_sums,
        (num_coefficients + 1, num_coefficients),
        exact=True,
    )
    return sums[0] / (_RESIDUAL_SCALE * _FEATURE_SCALE), sums[1:] / (
        _CURVATURE_SCALE * _FEATURE_SCALE**2
    )
