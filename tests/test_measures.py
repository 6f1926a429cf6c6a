import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, line, collect_sorted_rows, write_raw_tables
from tillhouse import open_model
from tillhouse.measures import MEASURES, sales_measure, slice_measures
from tillhouse.plans.build import build_core_model


@pytest.fixture(scope="module")
def sliced(spark, tmp_path_factory):
    """Return a function that evaluates measures on a three-household model and collects the sorted rows.

    Household 1 has growing spend and receives two TypeA campaigns, household 2 has declining spend and
    receives one TypeB campaign, and household 3 receives no campaigns.
    """
    purchases = [
        (1, 1, 90, 100),
        (1, 1, 400, 90),
        (1, 2, 400, 60),
        (2, 1, 110, 80),
        (2, 1, 400, 20),
        (3, 9, 800, 10),
    ]
    raw_dir = write_raw_tables(
        tmp_path_factory.mktemp("raw"),
        transaction_data=[
            line(
                household_key=key,
                product_id=product,
                day=day,
                sales_value=value,
                basket_id=key * 1000 + day,
            )
            for key, product, day, value in purchases
        ],
        product=[
            {"product_id": 1, "department": "TEA"},
            {"product_id": 2, "department": "SOAP"},
        ],
        causal_data=[(1, 1, week, "A", "0") for week in (1, 53, 60, 200)],
        campaign_desc=[
            (1, "TypeA", 100, 130),
            (2, "TypeA", 300, 330),
            (3, "TypeB", 100, 130),
            (4, None, 5, 9),
        ],
        campaign_table=[(None, 1, 1), (None, 1, 2), (None, 2, 3)],
        coupon=[(7, 1, 1)],
        coupon_redempt=[(1, 101, 7, 1), (1, 401, 7, 1)],
    )
    model_dir = str(tmp_path_factory.mktemp("model"))
    build_core_model(spark, raw_dir, model_dir)
    model = open_model(spark, model_dir)
    return lambda measures, by=(), **filters: collect_sorted_rows(
        slice_measures(model, measures, by, filters)
    )


def test_yearly_sales_override_year_filter_but_keep_other_date_filters(sliced):
    assert_same_rows(
        sliced(["total_sales", "sales_y1", "yoy_growth"], year_idx=2, household_key=1),
        [(150, 100, 0.5)],
    )
    assert sliced(["sales_y1", "sales_y2"], day_idx=F.col("day_idx") < 100) == [
        (100, None)
    ]


def test_yearly_sales_repeat_when_grouped_by_year(sliced):
    assert sliced(["total_sales", "sales_y1"], ["year_idx"]) == [
        (1, 180, 180),
        (2, 170, 180),
        (None, 10, 180),
    ]


def test_trend_counts_override_trend_filter_and_ignore_date_filters(sliced):
    assert sliced(["total_sales", "hh_growing"], hh_trend="Declining", year_idx=1) == [
        (80, 1)
    ]


def test_filters_propagate_only_to_related_fact_tables(sliced):
    measures = [
        "total_sales",
        "households_receiving_campaign",
        "coupons_redeemed",
        "weeks_on_display",
    ]
    assert sliced(measures) == [(360, 2, 2, 4)]
    assert sliced(measures, campaign_type="TypeB") == [(360, 1, 0, 4)]
    assert sliced(measures, household_key=[2, 3]) == [(110, 1, 0, 4)]
    assert sliced(measures, year_idx=2) == [(170, 2, 1, 2)]
    assert sliced(measures, department="SOAP") == [(60, 2, 2, 0)]
    assert sliced(measures, coupon_campaign=2) == [(360, 2, 0, 4)]


def test_promotion_week_counts_once_per_overlapping_year(sliced):
    assert sliced(["weeks_on_display"], ["year_idx"]) == [(1, 2), (2, 2), (None, 1)]


def test_household_exposure_is_deduplicated_per_campaign_group(sliced):
    measures = ["exposed_sales", "unexposed_sales"]
    assert sliced(measures, ["campaign"]) == [
        (1, 250, 110),
        (2, 250, 110),
        (3, 100, 260),
        (4, None, 360),
    ]
    assert sliced(measures, ["campaign_type"]) == [
        ("TypeA", 250, 110),
        ("TypeB", 100, 260),
        (None, None, 360),
    ]
    assert sliced(measures, ["campaign_type"], campaign_type=[None]) == [
        (None, None, 360)
    ]
    assert sliced(measures, ["campaign"], campaign=1, household_key=1) == [
        (1, 250, None)
    ]


def test_campaign_filter_changes_rate_numerator_but_not_denominator(sliced):
    assert_same_rows(
        sliced(["marketing_lift", "redemption_rate"]), [(350 / 2 / 10 - 1, 0.5)]
    )
    assert_same_rows(
        sliced(["marketing_lift", "redemption_rate"], campaign=3),
        [(100 / 2 / 260 - 1, 0.0)],
    )


def test_pre_post_sales_ignore_date_filters_and_require_single_start_day(sliced):
    measures = ["sales_pre", "sales_post", "pre_post_lift"]
    assert_same_rows(sliced(measures, campaign=[1, 3], year_idx=2), [(100, 80, -0.2)])
    assert sliced(measures, campaign=[1, 2]) == [(None, None, None)]


def test_trends_are_recomputed_within_filter_context(sliced):
    assert sliced(["dynamic_trend"], ["department"], household_key=1) == [
        ("SOAP", "New (no Y1)"),
        ("TEA", "Declining"),
    ]
    growth_measures = ["growth_among_growing", "growth_among_declining"]
    assert_same_rows(sliced(growth_measures), [(0.5, -0.75)])
    assert_same_rows(sliced(growth_measures, department="TEA"), [(None, 110 / 180 - 1)])


def test_empty_selection_returns_null_sums_and_zero_counts(sliced):
    assert sliced(
        ["total_sales", "total_baskets", "avg_basket_value"], department="none"
    ) == [(None, 0, None)]


def test_grouping_by_unrelated_dimension_returns_row_per_group(sliced):
    assert sliced(["hh_growing"], ["department"]) == [("SOAP", 1), ("TEA", 1)]


def test_custom_measures_are_supported(sliced):
    largest_line = sales_measure("largest_line", F.max("sales_value"))
    assert sliced([largest_line, "total_sales"], ["department"]) == [
        ("SOAP", 60, 60),
        ("TEA", 100, 290),
        (None, 10, 10),
    ]


def test_custom_measure_does_not_collide_with_builtin_of_same_name(sliced):
    assert sliced([sales_measure("total_units", F.min("quantity")), "total_sales"]) == [
        (1, 360)
    ]


def test_all_measures_can_be_queried_together(sliced):
    rows = sliced(list(MEASURES), ["campaign_type", "hh_trend"])
    assert len(rows) == 9 and all(len(row) == 2 + len(MEASURES) for row in rows)


@pytest.mark.parametrize(
    ("measures", "by", "message"),
    [
        (["profit"], [], "unknown measures"),
        (["total_sales"], ["colour"], "no dimension has"),
        (["total_sales"], ["store_id", "coupon_upc"], "no table relates"),
    ],
)
def test_invalid_requests_are_rejected(sliced, measures, by, message):
    with pytest.raises(ValueError, match=message):
        sliced(measures, by)
