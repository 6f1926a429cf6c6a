"""Hand-computed cases that catch misinterpretations shared by the implementation and the reference SQL."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import line, make_raw_df, collect_sorted_rows
from tillhouse import DerivedModel, Settings, open_model
from tillhouse.analytics import categories, lift
from tillhouse.model.dimensions import dim_coupon
from tillhouse.model.layout import CATEGORY_LEVELS
from tillhouse.settings import DEFAULT_SETTINGS
from tillhouse.sources.schemas import SOURCE_SCHEMAS


@pytest.fixture
def model_of(spark):
    def build_model(settings=DEFAULT_SETTINGS, **tables):
        raw_dfs = {
            name: make_raw_df(spark, name, tables.get(name, []))
            for name in SOURCE_SCHEMAS
        }
        return DerivedModel(spark, raw_dfs, settings)

    return build_model


def test_calendar_periods_can_span_year_boundary(model_of):
    assert collect_sorted_rows(
        model_of().dim_date.where("day_idx IN (365, 366, 711)")
    ) == [
        (365, 53, 1, 3, 5, 13, 1, date(2020, 12, 30), "2020-12", "Y1", "W053"),
        (366, 53, 2, 3, 5, 13, 2, date(2020, 12, 31), "2020-12", "Y2", "W053"),
        (711, 102, 2, 4, 8, 24, 4, date(2021, 12, 11), "2021-12", "Y2", "W102"),
    ]


def test_has_real_category_is_true_for_null_and_false_for_placeholders(model_of):
    products = [
        {"product_id": 1, "brand": "Private"},
        {"product_id": 2, "brand": "private", "commodity_desc": "no commodity x"},
        {
            "product_id": 3,
            "commodity_desc": " ",
            "sub_commodity_desc": "NO SUBCOMMODITY",
        },
    ]
    columns = ("product_id", "commodity_desc", "has_real_category", "is_private_brand")
    assert collect_sorted_rows(model_of(product=products).dim_product, *columns) == [
        (1, "(unknown)", True, True),
        (2, "no commodity x", False, False),
        (3, " ", False, False),
    ]


def test_campaign_duration_excludes_end_day(model_of):
    assert collect_sorted_rows(
        model_of(
            campaign_desc=[(1, None, 659, 719), (2, "TypeA", 659, 711)]
        ).dim_campaign
    ) == [
        (1, None, 659, 719, 60, 95, 103, True),
        (2, "TypeA", 659, 711, 52, 95, 102, False),
    ]


def test_dim_coupon_prefers_issuing_campaign_over_redemption_campaign(model_of):
    model = model_of(
        coupon=[(7, 1, 9), (7, 1, 4)],
        coupon_redempt=[(1, 5, 7, 2), (1, 5, 8, 3), (1, 5, 8, 3)],
    )
    assert collect_sorted_rows(model.dim_coupon) == [
        (7, 4, 1, 1, True),
        (8, 3, 0, 2, True),
    ]


def test_dim_coupon_selects_first_campaign_by_sequence_column(spark):
    coupons_df = make_raw_df(spark, "coupon", [(7, 1, 9), (7, 2, 4)]).withColumn(
        "place", F.col("product_id")
    )
    redemptions_df = make_raw_df(spark, "coupon_redempt", [(1, 5, 7, 2)]).withColumn(
        "place", F.lit(0)
    )
    assert collect_sorted_rows(
        dim_coupon(coupons_df, redemptions_df, first_by="place"), "campaign"
    ) == [(9,)]


def test_gross_sales_includes_absolute_discounts(model_of):
    sale = line(
        sales_value=10,
        retail_disc=-0.6,
        coupon_disc=0.25,
        coupon_match_disc=-0.15,
        trans_time=5,
    )
    model = model_of(transaction_data=[sale, line(coupon_disc=None)])
    assert collect_sorted_rows(
        model.fact_transactions, "total_disc", "gross_sales", "trans_hour"
    ) == [(1, 11, 0), (None, None, 12)]


def test_duplicate_promotion_rows_can_raise_share_above_one(model_of):
    rows = [
        (1, store, 1, display, "0")
        for store, display in [(1, "A"), (1, "A"), (1, "3"), (2, "0")]
    ]
    assert collect_sorted_rows(model_of(causal_data=rows).fact_causal_weekly) == [
        (1, 1, True, False, 3, 0, 2, 1.5, 0)
    ]


def test_dim_household_derives_from_transactions_and_counts_duplicate_mailings(
    model_of,
):
    model = model_of(
        transaction_data=[line(day=10), line(day=800, basket_id=2)],
        hh_demographic=[{"household_key": 1, "income_desc": "250K+"}],
        campaign_table=[("TypeA", 1, 5), ("TypeA", 1, 5), ("TypeA", 2, 5)],
    )
    columns = (
        "has_demographics",
        "age_desc",
        "income_desc",
        "campaign_count",
        "avg_basket_value",
        "active_days",
    )
    assert collect_sorted_rows(model.dim_household, *columns) == [
        (False, "(not surveyed)", "250K+", 2, 0.5, 791)
    ]
    assert collect_sorted_rows(model.fact_campaign_received) == [(1, 5), (2, 5)]


def test_yoy_aggregates_drop_unmatched_products_and_keep_placeholders_only_by_department(
    model_of,
):
    model = model_of(
        transaction_data=[
            line(product_id=1, sales_value=3),
            line(product_id=2, sales_value=4),
        ],
        product=[
            {
                "product_id": 1,
                "department": "D",
                "commodity_desc": "NO COMMODITY DESCRIPTION",
            }
        ],
    )
    assert collect_sorted_rows(model.table("agg_commodity_cohort_yoy")) == []
    assert collect_sorted_rows(model.table("agg_dept_yoy_by_cohort")) == [
        ("D", "Lost", 3, 0, -3, -1)
    ]


def test_cohort_assignment_includes_spend_outside_reported_categories(model_of):
    model = model_of(
        transaction_data=[
            line(product_id=1, day=1, sales_value=10),
            line(product_id=2, day=400, sales_value=8),
            line(product_id=3, day=400, sales_value=8),
        ],
        product=[
            {
                "product_id": 1,
                "department": "D",
                "commodity_desc": "TEA",
                "sub_commodity_desc": "GREEN",
            },
            {
                "product_id": 2,
                "department": "E",
                "commodity_desc": "NO COMMODITY DESCRIPTION",
            },
        ],
    )
    columns = ("department", "hh_trend", "sales_y1", "sales_y2")
    tea_row = ("D", "Growing", 10, 0)
    placeholder_row = ("E", "Growing", 0, 8)
    assert collect_sorted_rows(model.table("agg_commodity_cohort_yoy"), *columns) == [
        tea_row
    ]
    assert collect_sorted_rows(model.table("agg_dept_yoy_by_cohort"), *columns) == [
        tea_row,
        placeholder_row,
    ]


def test_campaign_window_bounds_are_inclusive(model_of):
    days = [0, 71, 72, 99, 100, 127, 128, 711, 712]
    tables = {
        "transaction_data": [
            line(day=day, sales_value=2**power) for power, day in enumerate(days)
        ],
        "campaign_desc": [
            (start, "TypeA", start, start + 30) for start in (1, 100, 684, 685, 800)
        ],
    }
    columns = (
        "campaign",
        "pre_spend",
        "post_spend",
        "spend_delta",
        "has_complete_post_window",
    )
    assert collect_sorted_rows(
        model_of(**tables).table("agg_household_campaign_lift"), *columns
    ) == [
        (1, 0, 0, 0, True),
        (100, 12, 48, 36, True),
        (684, 0, 128, 128, True),
        (685, 0, 128, 128, False),
        (800, 0, 0, 0, False),
    ]
    asymmetric_df = model_of(Settings(pre_days=29, post_days=1), **tables).table(
        "agg_household_campaign_lift"
    )
    assert collect_sorted_rows(
        asymmetric_df.where("campaign = 100"), "pre_spend", "post_spend"
    ) == [(14, 16)]


def test_promo_sales_include_only_weeks_with_sales(model_of):
    model = model_of(
        transaction_data=[line(week_no=9)], causal_data=[(1, 1, 1, "A", "A")]
    )
    assert collect_sorted_rows(model.table("agg_promo_sales_weekly")) == [
        (1, 9, 1, 1, 1, False, False, 0, 0, 0, 0, 0)
    ]


def test_difference_in_differences_counts_households_without_spend(model_of):
    spend_deltas = {1: 10, 2: 20, 3: 0, 4: 0, 5: 15}
    sales = [
        line(household_key=key, day=100 if delta else 1, sales_value=delta)
        for key, delta in spend_deltas.items()
    ]
    model = model_of(
        transaction_data=sales,
        campaign_desc=[(7, "TypeA", 100, 110)],
        campaign_table=[(None, 1, 7), (None, 2, 7), (None, 2, 7), (None, 99, 7)],
    )
    result_df = lift.diff_in_diff(
        model.fact_transactions, model.dim_campaign, model.fact_campaign_received
    )
    assert collect_sorted_rows(result_df) == [(2, 3, 0, 15, 15, 0, 5, 5, 10)]


def test_category_rollup_supports_product_level(spark, odd_dir):
    model = open_model(spark, odd_dir)
    default_df = categories.category_rollup(model.fact_transactions, model.dim_product)
    product_level_df = categories.category_rollup(
        model.fact_transactions,
        model.dim_product,
        levels=(*CATEGORY_LEVELS, "brand", "product_id"),
    )
    assert collect_sorted_rows(
        product_level_df.where("level <= 3"), *default_df.columns
    ) == collect_sorted_rows(default_df)
    assert (
        len(
            {
                total
                for _, total in collect_sorted_rows(
                    product_level_df.groupBy("level").sum("total_sales")
                )
            }
        )
        == 1
    )


def test_registered_views_are_queryable_with_spark_sql(spark, odd_dir):
    open_model(spark, odd_dir).register_views()
    totals_df = spark.sql(
        "SELECT sum(sales) FROM agg_promo_sales_weekly UNION SELECT sum(sales_value) FROM fact_transactions"
    )
    assert totals_df.count() == 1
