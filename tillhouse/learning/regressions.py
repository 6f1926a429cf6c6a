"""Two least-squares regressions, solved in closed form from Spark aggregates over all rows."""

from __future__ import annotations

import math
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.codes import ALL, DEMOGRAPHIC_COLUMNS
from tillhouse.operators.frames import collect_bounded, create_literal_df
from tillhouse.operators.statistics import sum_over_batches
from tillhouse.session import cached

# The normal equations have one row per demographic value or week; neither grows with data volume.
MAX_TERMS = 4096

# Residual variance below this fraction of the unadjusted variance is treated as floating-point noise.
_NUMERICAL_TOLERANCE = 1e-9

_INTERCEPT = ("intercept", ALL)
_PROMOTION_FLAGS = {"display": "on_display_any_store", "mailer": "in_mailer_any_store"}


def demographic_spend_model(
    households: DataFrame, demographics: DataFrame, penalty: float = 0.01
) -> DataFrame:
    """Estimate the spend multiplier for each demographic value, controlling for the other attributes.

    Fits a ridge regression of log spend on an intercept and one-hot encoded values, minimising the mean
    squared error plus `penalty` times the squared coefficients. Because the terms are binary, the
    Gram matrix is just the household count for each pair of values.
    """
    group_totals = (
        households.where(F.col("spend_total") > 0)
        .select("household_key", "spend_total")
        .join(demographics, "household_key")
        .groupBy(*DEMOGRAPHIC_COLUMNS)
        .agg(
            F.count("*").alias("members"),
            F.sum(F.log("spend_total")).alias("log_spend"),
        )
    )
    grouping_sets = [
        list(subset)
        for size in (0, 1, 2)
        for subset in combinations(DEMOGRAPHIC_COLUMNS, size)
    ]
    marginals = group_totals.groupingSets(grouping_sets, *DEMOGRAPHIC_COLUMNS).agg(
        F.sum("members"), F.sum("log_spend")
    )
    sums = {
        tuple(
            (name, value)
            for name, value in zip(DEMOGRAPHIC_COLUMNS, values)
            if value is not None
        ): (count, log_spend)
        for *values, count, log_spend in collect_bounded(
            marginals, "pairs of demographic answers"
        )
    }
    schema = "attribute string, value string, households long, multiplier double"
    if not sums:
        return create_literal_df(households.sparkSession, [], schema)

    terms = sorted(key for key in sums if len(key) < 2)
    counts = {frozenset(key): count for key, (count, _) in sums.items()}
    gram = np.array(
        [
            counts.get(frozenset(left + right), 0)
            for left, right in product(terms, terms)
        ],
        dtype=float,
    )
    ridge = np.diag([penalty * sums[()][0] if term else 0.0 for term in terms])
    coefficients = np.linalg.solve(
        gram.reshape(ridge.shape) + ridge, [sums[term][1] for term in terms]
    )
    rows = [
        (*(term[0] if term else _INTERCEPT), sums[term][0], math.exp(coefficient))
        for term, coefficient in zip(terms, coefficients)
    ]
    return create_literal_df(households.sparkSession, rows, schema)


def promo_effect_adjusted(promo_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate weekly sales multipliers for displays and mailers, controlling for product and week.

    Fits log sales of products with a real category using product and week fixed effects. The many
    product effects are absorbed by centring within each product; the few week effects are then
    partialled out of the summed cross-products. `multiplier` is null when a promotion is collinear
    with the fixed effects or the other promotion.
    """
    weekly_sales = (
        promo_sales.where(F.col("sales") > 0)
        .join(products.where("has_real_category").select("product_id"), "product_id")
        .select(
            "product_id",
            "week_no",
            *[
                F.col(flag).cast("double").alias(kind)
                for kind, flag in _PROMOTION_FLAGS.items()
            ],
            F.log("sales").alias("log_sales"),
        )
    )
    with cached(weekly_sales):
        promo_counts = [F.sum(kind).alias(kind) for kind in _PROMOTION_FLAGS]
        weekly_counts = weekly_sales.groupBy("week_no").agg(
            F.count("*").alias("sold"), *promo_counts
        )
        weeks = collect_bounded(weekly_counts, "weeks", MAX_TERMS)
        cross_products = _compute_centred_cross_products(
            weekly_sales, np.sort([week.week_no for week in weeks])
        )

    rows = [
        (
            kind,
            sum(week.sold for week in weeks),
            int(sum(week[kind] for week in weeks)),
            multiplier,
        )
        for kind, multiplier in zip(
            _PROMOTION_FLAGS, _estimate_promo_multipliers(cross_products)
        )
    ]
    schema = (
        "promo_kind string, product_weeks long, promoted_weeks long, multiplier double"
    )
    return create_literal_df(promo_sales.sparkSession, rows, schema)


def _compute_centred_cross_products(
    weekly_sales: DataFrame, weeks: np.ndarray
) -> np.ndarray:
    """Compute cross-products of display, mailer, log sales and the week indicators, centred per product."""
    variables = [*_PROMOTION_FLAGS, "log_sales"]

    def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
        lengths = batch["history"].value_lengths().to_numpy()
        entries = batch["history"].flatten()
        product_idx = np.repeat(np.arange(len(lengths)), lengths)
        week_idx = np.searchsorted(weeks, entries.field("week_no").to_numpy())
        values = [entries.field(name).to_numpy() for name in variables]
        centred = np.array(
            [
                value - (np.bincount(product_idx, value) / lengths)[product_idx]
                for value in values
            ]
        )

        has_sales = np.zeros((len(lengths), len(weeks)))
        has_sales[product_idx, week_idx] = 1
        variable_week_block = np.array(
            [np.bincount(week_idx, value, len(weeks)) for value in centred]
        )
        week_week_block = (
            np.diag(has_sales.sum(axis=0)) - (has_sales.T / lengths) @ has_sales
        )
        return np.block(
            [
                [centred @ centred.T, variable_week_block],
                [variable_week_block.T, week_week_block],
            ]
        )

    # collect_list is bounded: a product has at most one entry per week, and the week count was already checked.
    histories = weekly_sales.groupBy("product_id").agg(
        F.collect_list(F.struct("week_no", *variables)).alias("history")
    )
    num_terms = len(variables) + len(weeks)
    return sum_over_batches(
        histories.select("history"), compute_batch_sums, (num_terms, num_terms)
    )


def _estimate_promo_multipliers(cross_products: np.ndarray) -> list[float | None]:
    """Estimate each promotion's multiplier from its log-sales coefficient, partialling out all other terms."""
    target_idx = len(_PROMOTION_FLAGS)
    multipliers = []
    for promo_idx in range(target_idx):
        controls = [
            term
            for term in range(len(cross_products))
            if term not in (promo_idx, target_idx)
        ]
        inverse = np.linalg.pinv(
            cross_products[np.ix_(controls, controls)], rcond=1e-12, hermitian=True
        )
        residual = (
            cross_products[promo_idx]
            - cross_products[promo_idx, controls] @ inverse @ cross_products[controls]
        )
        is_identifiable = residual[promo_idx] > _NUMERICAL_TOLERANCE * max(
            1.0, cross_products[promo_idx, promo_idx]
        )
        multipliers.append(
            math.exp(residual[target_idx] / residual[promo_idx])
            if is_identifiable
            else None
        )
    return multipliers
