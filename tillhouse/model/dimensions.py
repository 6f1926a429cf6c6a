"""Builders for the six conformed dimensions shared by the fact tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.codes import DEMOGRAPHIC_COLUMNS, NOT_SURVEYED, PRIVATE_BRAND, UNKNOWN
from tillhouse.functions.calendar import (
    anchor_date,
    calendar_periods,
    day_of_period,
    in_full_year,
    period_index,
    period_labels,
)
from tillhouse.functions.numeric import ratio_if_positive, safe_divide, sum_or_zero
from tillhouse.functions.text import contains_ignore_case, fill_null_label, strip_text
from tillhouse.functions.trend import classify_trend
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import attach_counts
from tillhouse.operators.ranking import position
from tillhouse.settings import DEFAULT_SETTINGS, DAYS_PER_WEEK, Settings

# Substrings that identify placeholder category labels.
PLACEHOLDER_COMMODITY = "NO COMMODITY"
PLACEHOLDER_SUB_COMMODITY = "NO SUBCOMMODITY"

# Columns of `dim_household` that are derived only from sales.
SPEND_COLUMNS = (
    "spend_y1",
    "spend_y2",
    "spend_total",
    "spend_delta",
    "spend_delta_pct",
    "hh_trend",
    "basket_count",
    "avg_basket_value",
    "first_day",
    "last_day",
    "active_days",
)


def dim_date(spark: SparkSession, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Build the date dimension: one row per observation day, with calendar periods, date and axis labels."""
    days = spark.range(1, settings.last_day + 1, numPartitions=1).toDF("day_idx")
    return days.withColumns(
        {
            **calendar_periods("day_idx", settings),
            "day_of_week": day_of_period("day_idx"),
            "anchor_date": anchor_date("day_idx", settings),
            **period_labels("day_idx", settings),
        }
    )


def dim_product(products: DataFrame) -> DataFrame:
    """Build the product dimension, filling null labels and flagging non-placeholder categories and private brands.

    Labels are not otherwise normalized: values that differ in case or whitespace remain distinct.
    """
    no_commodity = contains_ignore_case("commodity_desc", PLACEHOLDER_COMMODITY)
    no_sub_commodity = contains_ignore_case(
        "sub_commodity_desc", PLACEHOLDER_SUB_COMMODITY
    )
    label_cols = ("department", "brand", "commodity_desc", "sub_commodity_desc")
    return products.select(
        "product_id",
        "manufacturer",
        *[fill_null_label(name, UNKNOWN).alias(name) for name in label_cols],
        strip_text("curr_size_of_product").alias("curr_size_of_product"),
        (~no_commodity & ~no_sub_commodity).alias("has_real_category"),
        F.col("brand").eqNullSafe(PRIVATE_BRAND).alias("is_private_brand"),
    )


def dim_campaign(
    campaigns: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the campaign dimension with type, duration, weeks and a flag for ending after the observation period."""
    return campaigns.select(
        "campaign",
        F.col("description").alias("campaign_type"),
        "start_day",
        "end_day",
        (F.col("end_day") - F.col("start_day")).alias("duration_days"),
        period_index("start_day", DAYS_PER_WEEK).alias("start_week"),
        period_index("end_day", DAYS_PER_WEEK).alias("end_week"),
        (F.col("end_day") > settings.last_day).alias("extends_past_observation"),
    )


def with_start_order(campaigns: DataFrame) -> DataFrame:
    """Number campaigns by start day. A global sort is safe, as the campaign count doesn't grow with sales volume."""
    return campaigns.withColumn("start_order", position(["start_day", "campaign"]))


def dim_store(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Build the store dimension from the distinct IDs in sales and promotions, as there is no store master."""
    return sales.select("store_id").union(promotions.select("store_id")).distinct()


def dim_coupon(
    coupons: DataFrame, redemptions: DataFrame, first_by: str = "campaign"
) -> DataFrame:
    """Build the coupon dimension: every issued or redeemed coupon, with eligible product and redemption counts.

    `campaign` is the first issuing campaign, falling back to the first campaign the coupon was redeemed
    under. Rows are unordered, so "first" means the lowest ID unless `first_by` names a sequence column
    in both inputs. A coupon can belong to several campaigns; the bridge table lists them all.
    """

    def first_non_null(campaign_col: str) -> Column:
        return F.min_by(
            campaign_col, F.when(F.col(campaign_col).isNotNull(), F.col(first_by))
        )

    events = union_by_name(
        [
            coupons.select(
                "coupon_upc",
                "product_id",
                first_by,
                F.col("campaign").alias("issued_under"),
            ),
            redemptions.select(
                "coupon_upc", first_by, F.col("campaign").alias("redeemed_under")
            ),
        ]
    )
    return events.groupBy("coupon_upc").agg(
        F.coalesce(
            first_non_null("issued_under"), first_non_null("redeemed_under")
        ).alias("campaign"),
        F.count_distinct("product_id").alias("eligible_product_count"),
        F.count("redeemed_under").alias("redemption_count"),
        (F.count("redeemed_under") > 0).alias("was_redeemed"),
    )


def spend_and_tenure(settings: Settings = DEFAULT_SETTINGS) -> list[Column]:
    """Return aggregate expressions over sales lines for `spend_y1`, `spend_y2`, `first_day` and `last_day`."""
    return [
        sum_or_zero("sales_value", in_full_year("day", 1, settings)).alias("spend_y1"),
        sum_or_zero("sales_value", in_full_year("day", 2, settings)).alias("spend_y2"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    ]


def household_spend(
    sales: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute yearly spend, trend, basket metrics and tenure for each household with a sales line.

    `active_days` is the span from the first to the last purchase, not a count of shopping days.
    """
    spend_y1 = F.col("spend_y1")
    spend_y2 = F.col("spend_y2")
    return (
        sales.groupBy("household_key")
        .agg(
            *spend_and_tenure(settings),
            F.count_distinct("basket_id").alias("basket_count"),
        )
        .withColumns(
            {
                "spend_total": spend_y1 + spend_y2,
                "spend_delta": spend_y2 - spend_y1,
                "spend_delta_pct": ratio_if_positive(spend_y2 - spend_y1, spend_y1),
                "hh_trend": classify_trend(spend_y1, spend_y2, settings),
                "avg_basket_value": safe_divide(spend_y1 + spend_y2, "basket_count"),
                "active_days": F.col("last_day") - F.col("first_day") + 1,
            }
        )
        .select("household_key", *SPEND_COLUMNS)
    )


def clean_demographics(demographics: DataFrame) -> DataFrame:
    """Fill null survey responses and set `has_demographics` for rows with a non-null age."""
    return demographics.select(
        "household_key",
        *[
            fill_null_label(name, NOT_SURVEYED).alias(name)
            for name in DEMOGRAPHIC_COLUMNS
        ],
        F.col("age_desc").isNotNull().alias("has_demographics"),
    )


def dim_household(
    sales: DataFrame,
    demographics: DataFrame,
    mailings: DataFrame,
    redemptions: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the household dimension: demographics, marketing activity and spend per household with a sales line.

    `campaign_count` counts mailing rows including duplicates, so `mailings` must be the raw table.
    """
    join_keys = ["household_key"]
    households = (
        household_spend(sales, settings)
        .join(clean_demographics(demographics), join_keys, "left")
        .fillna(
            {
                **dict.fromkeys(DEMOGRAPHIC_COLUMNS, NOT_SURVEYED),
                "has_demographics": False,
            }
        )
        .transform(attach_counts, mailings, join_keys, "campaign_count")
        .transform(attach_counts, redemptions, join_keys, "redemption_count")
    )
    return households.select(
        *join_keys,
        *DEMOGRAPHIC_COLUMNS,
        "has_demographics",
        (F.col("campaign_count") > 0).alias("received_any_campaign"),
        "campaign_count",
        (F.col("redemption_count") > 0).alias("redeemed_any_coupon"),
        "redemption_count",
        *SPEND_COLUMNS,
    )
