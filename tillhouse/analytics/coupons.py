"""Coupon offers, redemptions and coupon-eligible sales.

Coupons and products are many-to-many. Each job first reduces the bridge table to the grain it needs,
so that join fan-out never counts a sales line once per coupon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.codes import UNKNOWN
from tillhouse.functions.numeric import safe_divide, sum_or_zero, sum_where
from tillhouse.operators.aggregation import align_aggregates, with_total_row
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import semi_join, lookup, membership_flag
from tillhouse.sources.scratch import materialize, create_output_folder

_MAILING_KEYS = ["household_key", "campaign"]
_VISIT_KEYS = ["household_key", "day"]
_COUPON_USE_KEYS = [*_VISIT_KEYS, "coupon_upc"]


def eligible_products(
    coupons: DataFrame, bridge: DataFrame, products: DataFrame
) -> DataFrame:
    """Filter `products` to those eligible for at least one of `coupons`, without duplicating rows."""
    return semi_join(
        products, semi_join(bridge, coupons, ["coupon_upc"]), ["product_id"]
    )


def coupon_funnel(
    campaigns: DataFrame,
    recipients: DataFrame,
    bridge: DataFrame,
    redemptions: DataFrame,
) -> DataFrame:
    """Count households that received a campaign, were offered one of its coupons, and redeemed one.

    Returns one row per campaign type plus a total row across all campaigns.
    """
    campaign_types = campaigns.select("campaign", "campaign_type").fillna(
        {"campaign_type": UNKNOWN}
    )
    matched_redemptions = semi_join(redemptions, bridge, ["coupon_upc", "campaign"])
    mailings = lookup(
        membership_flag(recipients, matched_redemptions, _MAILING_KEYS, "used_coupon"),
        membership_flag(campaign_types, bridge, ["campaign"], "has_coupons"),
        ["campaign"],
    )
    group_keys = ["is_total", "campaign_type"]
    stage_flags = [
        F.bool_or("has_coupons").alias("was_offered"),
        F.bool_or("used_coupon").alias("has_redeemed"),
    ]
    counts = (
        with_total_row(mailings, "campaign_type", stage_flags, within=["household_key"])
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("received"),
            F.count_if("was_offered").alias("offered"),
            F.count_if("has_redeemed").alias("redeemed"),
        )
    )
    rates = {
        "offer_rate": safe_divide("offered", "received"),
        "redeem_rate": safe_divide("redeemed", "offered"),
    }
    return (
        with_total_row(campaign_types, "campaign_type", [])
        .join(counts, group_keys, "left")
        .fillna(0)
        .withColumns(rates)
    )


def coupon_eligible_sales(
    sales: DataFrame, campaigns: DataFrame, recipients: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Sum sales of coupon-eligible products during each campaign's window, overall and for its recipients."""
    offer_counts = bridge.groupBy("campaign").agg(
        F.count_distinct("coupon_upc").alias("coupons"),
        F.count_distinct("product_id").alias("eligible_products"),
    )
    campaign_windows = campaigns.select("campaign", "start_day", "end_day")
    eligible_sales = (
        lookup(
            sales, bridge.select("product_id", "campaign").distinct(), ["product_id"]
        )
        .transform(lookup, campaign_windows, ["campaign"])
        .where(F.col("day").between(F.col("start_day"), F.col("end_day")))
        .groupBy(_MAILING_KEYS)
        .agg(F.count("*").alias("lines"), F.sum("sales_value").alias("sales"))
        .transform(membership_flag, recipients, _MAILING_KEYS, "was_sent")
        .groupBy("campaign")
        .agg(
            F.sum("lines").alias("eligible_lines"),
            F.sum("sales").alias("eligible_sales"),
            sum_where("sales", F.col("was_sent")).alias("recipient_sales"),
        )
    )
    metrics = align_aggregates([offer_counts, eligible_sales], ["campaign"])
    return campaigns.select("campaign").join(metrics, "campaign", "left").fillna(0)


def redemption_purchase_match(
    sales: DataFrame,
    campaigns: DataFrame,
    recipients: DataFrame,
    bridge: DataFrame,
    redemptions: DataFrame,
) -> DataFrame:
    """Reconcile each distinct redemption against the recipient list, campaign window and sales lines.

    A line matches if the household bought an eligible product on the same day with a coupon discount.
    """
    deduplicated = redemptions.groupBy(*_COUPON_USE_KEYS, "campaign").agg(
        F.count("*").alias("copies")
    )
    in_window = (
        F.col("day")
        .between(F.col("start_day"), F.col("end_day"))
        .alias("in_campaign_window")
    )
    return (
        deduplicated.transform(
            lookup,
            recipients.withColumn("was_sent", F.lit(True)),
            _MAILING_KEYS,
            "left",
        )
        .transform(lookup, campaigns, ["campaign"], "left")
        .join(
            _match_redemptions_to_sales(redemptions, sales, bridge),
            _COUPON_USE_KEYS,
            "left",
        )
        .select(
            *deduplicated.columns,
            "was_sent",
            in_window,
            "matched_lines",
            "matched_discount",
        )
        .fillna(False)
        .fillna(0)
    )


def _match_redemptions_to_sales(
    redemptions: DataFrame, sales: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Intersect each redemption's eligible products with the products discounted in the same visit.

    Either side can be very large: a coupon may cover thousands of products, and the shared card used
    for anonymous shoppers is a hot key with a large share of each day's lines. To limit fan-out, each
    redemption is joined to its smaller side first and then probes the larger one with an equi-join.
    """
    scratch_dir = create_output_folder(sales.sparkSession, "redemption-match")
    discounted_sales = (
        sales.where(F.col("coupon_disc") != 0)
        .groupBy(*_VISIT_KEYS, "product_id")
        .agg(F.count("*").alias("lines"), F.sum("coupon_disc").alias("discount"))
        .transform(materialize, scratch_dir)
    )
    coupon_products = bridge.select("coupon_upc", "product_id").distinct()
    coupon_uses = (
        redemptions.select(_COUPON_USE_KEYS)
        .distinct()
        .transform(
            lookup,
            discounted_sales.groupBy(_VISIT_KEYS).agg(F.count("*").alias("bought")),
            _VISIT_KEYS,
        )
        .transform(
            lookup,
            coupon_products.groupBy("coupon_upc").agg(F.count("*").alias("covers")),
            ["coupon_upc"],
        )
        .transform(materialize, scratch_dir)
    )
    visit_side_is_smaller = F.col("bought") <= F.col("covers")
    visit_first_matches = (
        coupon_uses.where(visit_side_is_smaller)
        .transform(lookup, discounted_sales, _VISIT_KEYS)
        .transform(lookup, coupon_products, ["coupon_upc", "product_id"])
    )
    coupon_first_matches = (
        coupon_uses.where(~visit_side_is_smaller)
        .transform(lookup, coupon_products, ["coupon_upc"])
        .transform(lookup, discounted_sales, [*_VISIT_KEYS, "product_id"])
    )
    return (
        union_by_name([visit_first_matches, coupon_first_matches])
        .groupBy(_COUPON_USE_KEYS)
        .agg(
            F.sum("lines").alias("matched_lines"),
            F.sum("discount").alias("matched_discount"),
        )
    )


def coupon_product_families(bridge: DataFrame, sales: DataFrame) -> DataFrame:
    """Group coupons into families: connected components over shared products, with disjoint sales.

    Each coupon has an edge only to the minimum `coupon_upc` (the anchor) of each of its products. This
    yields the same components as generating all pairwise edges.
    """
    anchors = bridge.groupBy("product_id").agg(F.min("coupon_upc").alias("anchor"))
    components = connected_components(
        lookup(bridge, anchors, ["product_id"]), "coupon_upc", "anchor"
    )
    product_sales = sales.groupBy("product_id").agg(F.sum("sales_value").alias("sales"))
    anchor_totals = (
        anchors.join(product_sales, "product_id", "left")
        .groupBy(F.col("anchor").alias("coupon_upc"))
        .agg(F.count("*").alias("products"), F.sum("sales").alias("sales"))
    )
    coupons = (
        bridge.select("coupon_upc")
        .distinct()
        .join(components.withColumnRenamed("node", "coupon_upc"), "coupon_upc", "left")
        .select("coupon_upc", F.coalesce("component", "coupon_upc").alias("family_id"))
    )
    families = (
        coupons.join(anchor_totals, "coupon_upc", "left")
        .groupBy("family_id")
        .agg(
            F.count("*").alias("family_coupons"),
            sum_or_zero("products").alias("family_products"),
            sum_or_zero("sales").alias("family_sales"),
        )
    )
    return lookup(coupons, families, ["family_id"]).select(
        "coupon_upc", *families.columns
    )
