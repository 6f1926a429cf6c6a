"""Entry points that fit each model on a data directory. Any artifacts go to a new shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning import household_scores, regressions
from tillhouse.learning.segments import segment_households
from tillhouse.model.tables import open_model
from tillhouse.sources.scratch import create_output_folder


def promo_effect_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly sales multipliers for displays and mailers, controlling for product and week."""
    model = open_model(spark, data_dir)
    return regressions.promo_effect_adjusted(
        model.table("agg_promo_sales_weekly"), model.dim_product
    )


def demographic_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the spend multiplier for each demographic value, controlling for the other attributes."""
    model = open_model(spark, data_dir)
    return regressions.demographic_spend_model(
        model.household_spend, model.surveyed_households
    )


def campaign_propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each household's propensity to be targeted by a campaign in year 2."""
    model = open_model(spark, data_dir)
    scores = household_scores.campaign_propensity(
        model.fact_transactions,
        model.surveyed_households,
        model.dim_campaign,
        model.fact_campaign_received,
        create_output_folder(spark, "campaign-propensity"),
        model.settings,
    )
    return scores.households


def household_decline_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each year 1 household's risk of spending less or churning in year 2."""
    model = open_model(spark, data_dir)
    output_dir = create_output_folder(spark, "decline-risk")
    scores = household_scores.decline_risk(
        model.fact_transactions,
        model.surveyed_households,
        model.household_spend,
        output_dir,
        model.settings,
    )
    return scores.households


def household_category_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster households into five segments by their share of spend per department."""
    model = open_model(spark, data_dir)
    return segment_households(
        model.fact_transactions,
        model.dim_product,
        create_output_folder(spark, "segments"),
    ).households
