"""The fact tables and the coupon bridge table, each built from one raw table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.codes import NOT_PROMOTED
from tillhouse.functions.bitsets import bitset_mask, bitset_block_index, bitset_to_ids
from tillhouse.functions.calendar import hour_from_hhmm
from tillhouse.functions.numeric import safe_divide

DISCOUNT_COLUMNS = ("retail_disc", "coupon_disc", "coupon_match_disc")
PRODUCT_WEEK_KEY = ("product_id", "week_no")


def fact_transactions(transactions: DataFrame) -> DataFrame:
    """Build the sales fact table, making discounts positive and adding gross sales, total discount and hour of sale.

    A null amount propagates to any total that includes it.
    """
    retail_disc, coupon_disc, match_disc = (F.abs(name) for name in DISCOUNT_COLUMNS)
    total_disc = retail_disc + coupon_disc + match_disc
    return transactions.withColumns(
        {
            **dict(zip(DISCOUNT_COLUMNS, (retail_disc, coupon_disc, match_disc))),
            "gross_sales": F.col("sales_value") + total_disc,
            "total_disc": total_disc,
            "trans_hour": hour_from_hhmm("trans_time"),
        }
    )


def is_promoted(code_col: str) -> Column:
    """Check whether a display or mailer code indicates a promotion. Null and unknown codes count as promoted."""
    return ~F.col(code_col).eqNullSafe(NOT_PROMOTED)


def fact_causal_weekly(promotions: DataFrame) -> DataFrame:
    """Aggregate the store-level promotion feed to display and mailer status per product and week."""
    return weekly_from_store_blocks(store_blocks(promotions))


def store_blocks(promotions: DataFrame) -> DataFrame:
    """Pre-aggregate the promotion feed by product, week and bitset block of store IDs.

    The feed is the largest input and has about one row per store in each product-week, so `count_distinct`
    would shuffle all of it. Encoding stores as bitmasks lets partial aggregation reduce it before the shuffle.
    """
    return promotions.groupBy(
        *PRODUCT_WEEK_KEY, bitset_block_index("store_id").alias("store_block")
    ).agg(
        F.bit_or(bitset_mask("store_id")).alias("store_mask"),
        F.count_if(is_promoted("display")).alias("stores_on_display"),
        F.count_if(is_promoted("mailer")).alias("stores_in_mailer"),
    )


def merge_store_blocks(blocks: DataFrame) -> DataFrame:
    """Re-aggregate the unioned `store_blocks` output of several loads to one row per product, week and block."""
    return blocks.groupBy(*PRODUCT_WEEK_KEY, "store_block").agg(
        F.bit_or("store_mask").alias("store_mask"), *_promoted_row_sums()
    )


def weekly_from_store_blocks(blocks: DataFrame) -> DataFrame:
    """Roll `store_blocks` up to `fact_causal_weekly`."""
    return with_promotion_metrics(
        blocks.groupBy(*PRODUCT_WEEK_KEY).agg(*_weekly_counts())
    )


def summarize_promotion_feed(promotions: DataFrame) -> DataFrame:
    """Aggregate the promotion feed by product-week and, separately, by store block, so a build scans it only once."""
    return (
        store_blocks(promotions)
        .groupingSets(
            [list(PRODUCT_WEEK_KEY), ["store_block"]], *PRODUCT_WEEK_KEY, "store_block"
        )
        .agg(*_weekly_counts(), F.bit_or("store_mask").alias("store_mask"))
    )


def split_feed_summary(summary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `summarize_promotion_feed` output into `fact_causal_weekly` and store IDs. Assumes non-null feed keys."""
    is_store_row = F.col("store_block").isNotNull()
    stores = summary.where(is_store_row).select(
        F.explode(bitset_to_ids("store_block", "store_mask")).alias("store_id")
    )
    return with_promotion_metrics(summary.where(~is_store_row)), stores


def with_promotion_metrics(weekly_counts: DataFrame) -> DataFrame:
    """Add promotion flags and shares to product-week counts.

    The promoted counts are row counts while `total_stores` is a distinct count, so a share can exceed 1
    when the feed contains duplicates.
    """
    return weekly_counts.select(
        *PRODUCT_WEEK_KEY,
        (F.col("stores_on_display") > 0).alias("on_display_any_store"),
        (F.col("stores_in_mailer") > 0).alias("in_mailer_any_store"),
        "stores_on_display",
        "stores_in_mailer",
        "total_stores",
        safe_divide("stores_on_display", "total_stores").alias("display_share"),
        safe_divide("stores_in_mailer", "total_stores").alias("mailer_share"),
    )


def _weekly_counts() -> list[Column]:
    return [
        *_promoted_row_sums(),
        F.sum(F.bit_count("store_mask")).alias("total_stores"),
    ]


def _promoted_row_sums() -> list[Column]:
    return [
        F.sum(name).alias(name) for name in ("stores_on_display", "stores_in_mailer")
    ]


def fact_campaign_received(mailings: DataFrame) -> DataFrame:
    """Deduplicate mailings to one row per household and campaign."""
    return mailings.select("household_key", "campaign").distinct()


def fact_coupon_redemption(redemptions: DataFrame) -> DataFrame:
    """Return all redemptions. Duplicates are kept because a household can redeem a coupon twice in a day."""
    return redemptions.select("household_key", "day", "coupon_upc", "campaign")


def bridge_coupon_product(coupons: DataFrame) -> DataFrame:
    """Return the distinct combinations of coupon, eligible product and campaign."""
    return coupons.select("coupon_upc", "product_id", "campaign").distinct()
