"""Score households on campaign propensity and decline risk using year 1 features.

Every household is scored. Those whose key is divisible by five form the holdout set: their labels
are excluded from training and used only to evaluate the model.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.codes import DEMOGRAPHIC_VALUES
from tillhouse.functions.calendar import in_full_year, period_index
from tillhouse.functions.numeric import ratio_if_positive, sum_where
from tillhouse.learning.logistic import (
    build_feature_vector,
    fit_logistic,
    predict_probability,
)
from tillhouse.operators.joins import lookup, membership_flag
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.files import join_path, write_marker
from tillhouse.sources.scratch import materialize

logger = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5
QUALITY_REPORT_FILE = "held_out_quality.json"

_QUARTERS = (1, 2, 3, 4)

# Equivalent to a prior standard deviation of about 0.3 in log odds, which avoids overfitting rare categories.
_L2_PENALTY = 10.0


class HoldoutMetrics(NamedTuple):
    """Evaluation metrics on the holdout set; `roc_area` is None unless both classes are present."""

    households: int
    positive_share: float | None
    mean_score: float | None
    roc_area: float | None


class ScoringResult(NamedTuple):
    """Per-household scores and their holdout metrics."""

    households: DataFrame
    quality: HoldoutMetrics


def campaign_propensity(
    sales: DataFrame,
    demographics: DataFrame,
    campaigns: DataFrame,
    campaigns_received: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> ScoringResult:
    """Estimate each household's `propensity` to be `targeted` by a campaign that starts after year 1.

    Comparing households with similar propensity scores removes selection bias from the raw lift.
    The training data and the quality report are written to `output_dir`.
    """
    later_campaigns = campaigns.where(F.col("start_day") > settings.year_days)
    mailings = lookup(campaigns_received, later_campaigns, ["campaign"], "left_semi")
    labels = membership_flag(
        sales.select("household_key").distinct(), mailings, ["household_key"], "label"
    )
    return _score(
        labels, sales, demographics, "targeted", "propensity", output_dir, settings
    )


def decline_risk(
    sales: DataFrame,
    demographics: DataFrame,
    households: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> ScoringResult:
    """Estimate the `risk` that a household with spend in year 1 has `declined` or churned in year 2.

    The training data and the quality report are written to `output_dir`.
    """
    has_declined = F.col("hh_trend").isin("Declining", "Lost")
    labels = households.where(F.col("spend_y1") > 0).select(
        "household_key", has_declined.alias("label")
    )
    return _score(labels, sales, demographics, "declined", "risk", output_dir, settings)


def aggregate_first_year_behaviour(
    sales: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate spend, visit frequency and visit timing per household, using year 1 transactions only."""
    quarter = period_index("day", -(-settings.year_days // len(_QUARTERS)))
    return (
        sales.where(in_full_year("day", 1, settings))
        .groupBy("household_key")
        .agg(
            F.sum("sales_value").alias("spend"),
            *[
                sum_where("sales_value", quarter == quarter_no).alias(
                    f"spend_q{quarter_no}"
                )
                for quarter_no in _QUARTERS
            ],
            F.sum("retail_disc").alias("discounts"),
            F.count("*").alias("lines"),
            F.count_if(F.col("coupon_disc") != 0).alias("coupon_lines"),
            F.count_distinct("day").alias("visits"),
            (F.sum_distinct("day") / F.count_distinct("day")).alias("mean_day"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def _build_features(settings: Settings) -> list[Column]:
    volume_cols = [
        "spend",
        *[f"spend_q{quarter_no}" for quarter_no in _QUARTERS],
        "lines",
        "coupon_lines",
        "visits",
    ]
    months_from_midyear = {
        name: (F.col(name) / settings.year_days - 0.5) * 12
        for name in ("first_day", "mean_day", "last_day")
    }
    # Shrink towards zero: a skew to one end of the year is weaker evidence of a trend with few visits.
    visit_skew = (
        months_from_midyear["mean_day"] * F.col("visits") / (F.col("visits") + 20)
    )
    return [
        *[F.log1p(F.greatest(name, F.lit(0))) for name in volume_cols],
        *months_from_midyear.values(),
        visit_skew,
        ratio_if_positive("discounts", F.col("spend") + F.col("discounts")),
        F.col("age_desc").isNotNull(),
        *[
            F.col(name) == value
            for name, values in DEMOGRAPHIC_VALUES.items()
            for value in values
        ],
    ]


def _score(
    labels: DataFrame,
    sales: DataFrame,
    demographics: DataFrame,
    label_col: str,
    score_col: str,
    output_dir: str,
    settings: Settings,
) -> ScoringResult:
    features = _build_features(settings)
    examples = materialize(
        labels.join(
            aggregate_first_year_behaviour(sales, settings), "household_key", "left"
        )
        .join(demographics, "household_key", "left")
        .select(
            "household_key",
            "label",
            (F.col("household_key") % HOLDOUT_MODULUS == 0).alias("held_out"),
            build_feature_vector(features).alias("features"),
        ),
        output_dir,
    )
    coefficients = fit_logistic(
        examples.where(~F.col("held_out")), len(features), _L2_PENALTY
    )
    scored = examples.withColumn(
        "score", predict_probability("features", coefficients)
    ).drop("features")

    metrics = _evaluate_holdout(scored.where("held_out"))
    write_marker(
        scored.sparkSession,
        join_path(output_dir, QUALITY_REPORT_FILE),
        metrics._asdict(),
    )
    logger.info("%s on held-out households: %s", score_col, metrics)
    return ScoringResult(
        scored.withColumnsRenamed({"label": label_col, "score": score_col}), metrics
    )


def _evaluate_holdout(holdout: DataFrame) -> HoldoutMetrics:
    predictions = holdout.select(F.col("label").cast("double"), "score")
    household_count, positive_share, mean_score = predictions.agg(
        F.count("*"), F.avg("label"), F.avg("score")
    ).first()
    has_both_classes = household_count > 0 and 0 < positive_share < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    roc_auc = evaluator.evaluate(predictions) if has_both_classes else None
    return HoldoutMetrics(household_count, positive_share, mean_score, roc_auc)
