"""Check the model's assumption that the raw sources are consistent, both internally and with each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import period_index
from tillhouse.functions.numeric import sum_or_zero, sum_where
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import membership_flag
from tillhouse.settings import DAYS_PER_WEEK
from tillhouse.sources.raw import RawTables

_TRIP_KEY = ("household_key", "day", "store_id")


def check_source_consistency(raw: RawTables) -> DataFrame:
    """Return one row per rule, with `checked` and `failed` counts, `affected_sales` and a `passed` flag.

    A sales line's week must match its day, and a basket must have a single household, day and store. A
    mailing for a known campaign must match that campaign's type, and a redeemed coupon must belong to
    the campaign it was redeemed in. `affected_sales` is null for the last two rules, which don't involve sales.
    """
    results = [
        _check_sales(raw["transaction_data"]),
        _check_mailing_types(raw["campaign_table"], raw["campaign_desc"]),
        _check_redemption_coupons(raw["coupon_redempt"], raw["coupon"]),
    ]
    return union_by_name(results).withColumn("passed", F.col("failed") == 0)


def _check_sales(lines: DataFrame) -> DataFrame:
    """Evaluate the week and basket consistency rules in a single pass."""
    is_week_mismatch = F.col("week_no") != period_index("day", DAYS_PER_WEEK)
    baskets = lines.groupBy("basket_id").agg(
        F.count("*").alias("lines"),
        F.sum("sales_value").alias("sales"),
        F.count_if(is_week_mismatch).alias("misbooked_lines"),
        sum_where("sales_value", is_week_mismatch).alias("misbooked_sales"),
        (F.array(*map(F.min, _TRIP_KEY)) != F.array(*map(F.max, _TRIP_KEY))).alias(
            "is_split"
        ),
    )
    week_check = _check_result_struct(
        "week_matches_day",
        *map(sum_or_zero, ("lines", "misbooked_lines", "misbooked_sales")),
    )
    trip_check = _check_result_struct(
        "basket_is_one_trip",
        F.count("*"),
        F.count_if("is_split"),
        sum_or_zero("sales", baskets.is_split),
    )
    return baskets.agg(F.array(week_check, trip_check).alias("findings")).select(
        F.inline("findings")
    )


def _check_mailing_types(mailings: DataFrame, campaigns: DataFrame) -> DataFrame:
    campaign_types = campaigns.select(
        "campaign", F.col("description").alias("campaign_type")
    )
    counts_df = (
        mailings.groupBy("campaign", "description")
        .count()
        .join(campaign_types, "campaign")
    )
    return _aggregate_check_result(
        "mailing_type_matches", counts_df, F.equal_null("description", "campaign_type")
    )


def _check_redemption_coupons(redemptions: DataFrame, coupons: DataFrame) -> DataFrame:
    join_keys = ["coupon_upc", "campaign"]
    counts_df = membership_flag(
        redemptions.groupBy(join_keys).count(), coupons, join_keys, "is_listed"
    )
    return _aggregate_check_result("coupon_in_campaign", counts_df, F.col("is_listed"))


def _aggregate_check_result(
    name: str, counts_df: DataFrame, is_valid: Column
) -> DataFrame:
    result = _check_result_struct(
        name, sum_or_zero("count"), sum_or_zero("count", ~is_valid), F.lit(None)
    )
    return counts_df.agg(result.alias("finding")).select("finding.*")


def _check_result_struct(
    name: str, checked: Column, failed: Column, sales: Column
) -> Column:
    fields = {
        "check_name": F.lit(name),
        "checked": checked,
        "failed": failed,
        "affected_sales": sales.cast("double"),
    }
    return F.struct(*[expr.alias(column) for column, expr in fields.items()])
