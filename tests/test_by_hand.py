"""Check reports against hand-calculated results on a tiny synthetic dataset, and reconcile totals with raw tables."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    line,
    collect_sorted_rows,
    run_reference_sql,
    write_raw_tables,
)
from tillhouse.reports import get_available_reports

# Household, product, day and amount. Household 1 grows from 100 to 150, 2 declines from 80 to 20, and 3 is new.
PURCHASES = [
    (1, 1, 90, 100),
    (1, 1, 400, 90),
    (1, 2, 400, 60),
    (2, 1, 110, 80),
    (2, 1, 400, 20),
    (3, 2, 700, 10),
]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    raw_dir = write_raw_tables(
        tmp_path_factory.mktemp("shop"),
        transaction_data=[
            line(
                household_key=key,
                product_id=product,
                day=day,
                sales_value=value,
                basket_id=key * 1000 + day,
            )
            | {"week_no": 13, "retail_disc": -1}
            for key, product, day, value in PURCHASES
        ],
        product=[
            (1, 1, "DRINK", "National", "TEA", "GREEN", ""),
            (2, 1, "HOME", "Private", "SOAP", "BAR", ""),
        ],
        hh_demographic=[
            {"household_key": 1, "age_desc": "65+", "income_desc": "250K+"}
        ],
        causal_data=[(1, 1, 13, "A", "0")],
        campaign_desc=[(1, "TypeA", 100, 119), (2, "TypeB", 690, 730)],
        campaign_table=[("TypeA", 2, 1), ("TypeA", 3, 2)],
        coupon=[(7, 1, 1)],
        coupon_redempt=[(2, 110, 7, 1), (2, 110, 7, 2)],
    )

    def collect_report_rows(report_name, *columns, where="true"):
        report_df = get_available_reports()[report_name](spark, raw_dir).where(where)
        if "year_slicer" in report_df.columns:
            report_df = report_df.where("year_slicer = 'Y2' AND trend_slicer = 'All'")
        return collect_sorted_rows(report_df, *columns)

    return collect_report_rows


def test_spend_page(report):
    assert_same_rows(
        report("spend_trend_kpis", "total_sales", "active_households", "yoy_growth"),
        [(180, 3, 0.0)],
    )
    assert report("household_y1_vs_y2") == [
        (1, 100, 150, "Growing"),
        (2, 80, 20, "Declining"),
        (3, 0, 10, "New"),
    ]


def test_category_page(report):
    assert report("department_y2_sales", "department", "sales_y2") == [
        ("DRINK", 110),
        ("HOME", 70),
    ]


def test_demographic_page(report):
    assert report("spend_by_age", "age_desc", "spend_per_household") == [("65+", 150)]


def test_marketing_page_excludes_campaign_with_incomplete_window(report):
    assert report("marketing_impact_kpis", "exposed_sales", "unexposed_sales") == [
        (20, 160)
    ]


def test_promotion_page(report):
    assert report("sales_by_display", "on_display_any_store", "total_sales") == [
        (False, 70),
        (True, 110),
    ]


def test_campaign_measures_cover_every_campaign_and_cohort(report):
    assert report("campaign_measures_by_trend") == [
        (1, "Declining", 1, 100, None, None, 80, None),
        (1, "Growing", 0, None, 250, 100, None, -1),
        (1, "New", 0, None, 10, None, None, None),
        (2, "Declining", 0, None, 100, None, None, None),
        (2, "Growing", 0, None, 250, None, None, None),
        (2, "New", 1, 10, None, None, 10, None),
    ]


def test_department_discounts_and_growth(report):
    assert_same_rows(
        report("department_discounts_and_growth"),
        [
            ("DRINK", 4, 0, 0, 294, "Declining", None, -70 / 180),
            ("HOME", 2, 0, 0, 72, "New (no Y1)", None, None),
        ],
    )


def test_campaign_run_lift_by_phase(report):
    control_drop = 100 / (2 * 28)
    assert_same_rows(
        report(
            "campaign_run_lift",
            "phase",
            "days",
            "exposed_daily",
            "control_daily",
            "daily_lift",
        ),
        [
            ("before", 28, 0.0, control_drop, None),
            ("during", 20, 4.0, 0.0, 4 + control_drop),
            ("after", 28, 0.0, 0.0, control_drop),
        ],
    )


def test_growing_household_can_decline_in_one_commodity(report):
    actual = report(
        "dynamic_cohort_rankings",
        "ranking",
        "commodity_desc",
        "households",
        "sales_delta",
    )
    assert actual == [
        ("fastest_decline", "TEA", 2, -70),
        ("largest_loss", "TEA", 2, -70),
    ]


def test_drilldown_counts_distinct_baskets_in_grand_total(report):
    actual = report(
        "product_drilldown",
        "product",
        "total_baskets",
        "active_households",
        where="level IN (0, 5)",
    )
    assert actual == [("(all)", 5, 3), ("1", 4, 2), ("2", 2, 2)]


def test_source_consistency(report):
    assert report("check_source_consistency") == [
        ("basket_is_one_trip", 5, 0, 0, True),
        ("coupon_in_campaign", 2, 1, None, False),
        ("mailing_type_matches", 2, 1, None, False),
        ("week_matches_day", 6, 5, 260, False),
    ]


def test_campaign_reach_and_sales_reconcile_with_raw_tables(spark, data_dir):
    measures_df = get_available_reports()["campaign_measures_by_trend"](
        spark, data_dir
    ).where("campaign IS NOT NULL")
    totals_df = (
        measures_df.fillna(0)
        .groupBy("campaign")
        .agg(
            F.sum("households_receiving_campaign"),
            F.sum(F.col("exposed_sales") + F.col("unexposed_sales")),
        )
    )
    expected_sql = """SELECT campaign, count(DISTINCT household_key), (SELECT sum(sales_value) FROM transaction_data)
                  FROM campaign_desc LEFT JOIN campaign_table USING (campaign) GROUP BY 1"""
    assert_same_rows(totals_df.collect(), run_reference_sql(data_dir, expected_sql))


def test_cohorts_include_households_exceeding_threshold_by_less_than_a_cent(
    spark, tmp_path
):
    # 5% of 100.10 is 5.005, so a change of 5.01 exceeds the trend threshold and 5.00 does not.
    y2_spend_by_household = {1: 105.11, 2: 95.09, 3: 105.10}
    raw_dir = write_raw_tables(
        tmp_path,
        transaction_data=[
            line(household_key=key, day=day, sales_value=value)
            for key, y2_spend in y2_spend_by_household.items()
            for day, value in ((1, 100.10), (400, y2_spend))
        ],
        product=[(1, 1, "DRINK", "National", "TEA", "GREEN", "")],
    )
    assert_same_rows(
        get_available_reports()["commodity_trend_matrix"](spark, raw_dir).collect(),
        [("TEA", 5.01 / 100.10, -5.01 / 100.10, 5 / 100.10, None, None, None)],
    )
    top_movers_df = get_available_reports()["fastest_moving_commodities"](
        spark, raw_dir
    )
    assert collect_sorted_rows(top_movers_df, "hh_trend", "rank", "sales_y2") == [
        ("Declining", 1, 95.09),
        ("Growing", 1, 105.11),
    ]
