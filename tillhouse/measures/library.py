"""Measure definitions. On empty input, sums are null and counts are 0. Ratios are null if the denominator is 0."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.marketing import marketing_lift
from tillhouse.functions.numeric import growth_rate, or_zero, safe_divide
from tillhouse.measures import totals
from tillhouse.measures.selection import Selection

TotalFn = Callable[[Selection], DataFrame]


class Measure(NamedTuple):
    """A named `formula` over the columns produced by one or more base aggregations in `totals`."""

    name: str
    description: str
    totals: tuple[TotalFn, ...]
    formula: Callable[[], Column]


def sales_measure(name: str, agg_expr: Column, description: str = "") -> Measure:
    """Create a custom measure from an aggregate expression over the sales fact table."""
    column = f"own_{name}"

    def compute_total(selection: Selection) -> DataFrame:
        return selection.aggregate(totals.SALES_TABLE, **{column: agg_expr})

    return Measure(name, description, (compute_total,), lambda: F.col(column))


def _value_measure(name: str, description: str, total_fn: TotalFn) -> Measure:
    return Measure(name, description, (total_fn,), lambda: F.col(name))


def _count_measure(name: str, description: str, total_fn: TotalFn) -> Measure:
    return Measure(name, description, (total_fn,), lambda: or_zero(name))


def _ratio_measure(
    name: str, description: str, numerator: str, denominator: str, *total_fns: TotalFn
) -> Measure:
    return Measure(
        name, description, total_fns, lambda: safe_divide(numerator, denominator)
    )


def _gross_from_totals() -> Column:
    amount_cols = (
        "total_sales",
        "retail_discount",
        "coupon_discount",
        "match_discount",
    )
    return F.when(F.coalesce(*amount_cols).isNotNull(), sum(map(or_zero, amount_cols)))


_ALL_MEASURES = (
    _value_measure("total_sales", "Sales net of all discounts.", totals.sales),
    _value_measure(
        "gross_sales",
        "Sales before discounts, over lines without a null amount.",
        totals.sales,
    ),
    Measure(
        "gross_from_totals",
        "Net sales plus the three discount totals.",
        (totals.sales,),
        _gross_from_totals,
    ),
    _value_measure("total_units", "Units sold.", totals.sales),
    _count_measure("total_baskets", "Distinct baskets.", totals.sales),
    _count_measure(
        "active_households", "Distinct households with a sales line.", totals.sales
    ),
    _ratio_measure(
        "avg_basket_value",
        "Net sales per basket.",
        "total_sales",
        "total_baskets",
        totals.sales,
    ),
    _ratio_measure(
        "spend_per_household",
        "Net sales per active household.",
        "total_sales",
        "active_households",
        totals.sales,
    ),
    _value_measure("total_discount", "All three discounts.", totals.sales),
    _value_measure(
        "retail_discount", "Discounts that the retailer gives.", totals.sales
    ),
    _value_measure(
        "coupon_discount", "Discounts from manufacturers' coupons.", totals.sales
    ),
    _value_measure(
        "match_discount",
        "Discounts by which the retailer matches a coupon.",
        totals.sales,
    ),
    Measure(
        "discount_rate",
        "The share of gross sales that is given away.",
        (totals.sales,),
        lambda: safe_divide(F.col("gross_sales") - F.col("total_sales"), "gross_sales"),
    ),
    _value_measure("sales_y1", "Net sales of year 1.", totals.yearly_sales),
    _value_measure("sales_y2", "Net sales of year 2.", totals.yearly_sales),
    Measure(
        "yoy_growth",
        "Growth of net sales from year 1 to year 2.",
        (totals.yearly_sales,),
        lambda: growth_rate("sales_y1", "sales_y2"),
    ),
    _value_measure(
        "dynamic_trend",
        "The trend label of the selected sales, such as a household's.",
        totals.yearly_sales,
    ),
    _value_measure(
        "growth_among_growing",
        "Growth among households that grow within the selection.",
        totals.cohort_growth,
    ),
    _value_measure(
        "growth_among_declining",
        "Growth among households that decline within it.",
        totals.cohort_growth,
    ),
    _value_measure(
        "growth_among_flat",
        "Growth among households that hold steady within it.",
        totals.cohort_growth,
    ),
    _count_measure(
        "hh_growing", "Households whose stored trend is 'Growing'.", totals.trend_counts
    ),
    _count_measure(
        "hh_declining",
        "Households whose stored trend is 'Declining'.",
        totals.trend_counts,
    ),
    _count_measure(
        "hh_flat", "Households whose stored trend is 'Flat'.", totals.trend_counts
    ),
    _count_measure(
        "households_receiving_campaign",
        "Distinct recipients of the selected campaigns.",
        totals.mailings,
    ),
    _value_measure(
        "exposed_sales",
        "All sales of households that were sent a selected campaign.",
        totals.exposure,
    ),
    _value_measure(
        "unexposed_sales", "All sales of the other households.", totals.exposure
    ),
    Measure(
        "marketing_lift",
        "Exposed over unexposed sales per household, less 1. Targeting inflates it.",
        (totals.exposure, totals.contact_counts),
        lambda: marketing_lift(
            "exposed_sales",
            "reached_households",
            "unexposed_sales",
            "unreached_households",
        ),
    ),
    _value_measure(
        "sales_pre",
        "Net sales in the window before a campaign starts.",
        totals.sales_around_start,
    ),
    _value_measure(
        "sales_post",
        "Net sales in the window from a campaign's start.",
        totals.sales_around_start,
    ),
    Measure(
        "pre_post_lift",
        "Growth from the window before a campaign's start to the window from it.",
        (totals.sales_around_start,),
        lambda: growth_rate("sales_pre", "sales_post"),
    ),
    _count_measure("coupons_redeemed", "Coupon redemptions.", totals.redemptions),
    _count_measure(
        "households_redeeming",
        "Distinct households that redeemed a coupon.",
        totals.redemptions,
    ),
    Measure(
        "redemption_rate",
        "Redeeming households per household that was ever sent a campaign.",
        (totals.redemptions, totals.contact_counts),
        lambda: safe_divide(or_zero("households_redeeming"), "reached_households"),
    ),
    _count_measure(
        "weeks_on_display", "Product-weeks on display in any store.", totals.promotions
    ),
    _count_measure(
        "weeks_in_mailer", "Product-weeks in any store's mailer.", totals.promotions
    ),
)
MEASURES = {measure.name: measure for measure in _ALL_MEASURES}
