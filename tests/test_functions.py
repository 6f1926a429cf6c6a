from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tillhouse import Settings
from tillhouse.functions import bitsets, calendar, numeric, text, trend
from tillhouse.model.catalog import DEFAULT_MEASURE_CATEGORY, MEASURE_CATEGORIES
from tillhouse.operators.frames import create_literal_df


def evaluate(spark, expression, values, schema):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in create_literal_df(spark, rows, schema).select(expression).collect()
    ]


def evaluate_on_decimals(spark, expression, pairs):
    amounts = [
        tuple(None if value is None else Decimal(str(value)) for value in pair)
        for pair in pairs
    ]
    return evaluate(spark, expression, amounts, "a decimal(28,2), b decimal(28,2)")


def test_classify_trend_uses_strict_thresholds(spark):
    expected = {
        (0, 0): "Inactive",
        (0, 10): "New",
        (10, 0): "Lost",
        (100, 105): "Flat",
        (100, 105.01): "Growing",
        (100, 95): "Flat",
        (100, 94.99): "Declining",
        (0.2, 0.21): "Flat",
        (-10, 50): "Flat",
        (10, -1): "Declining",
    }
    assert evaluate_on_decimals(
        spark, trend.classify_trend("a", "b"), expected
    ) == list(expected.values())


def test_trend_threshold_is_configurable(spark):
    settings = Settings(trend_threshold=Decimal("0.2"))
    assert evaluate_on_decimals(
        spark, trend.classify_trend("a", "b", settings), [(100, 120), (100, 121)]
    ) == ["Flat", "Growing"]


def test_dynamic_trend_divides_by_negative_first_year_sales(spark):
    expected = {
        (0, 0): "New (no Y1)",
        (None, 5): "New (no Y1)",
        (5, None): "Lost (no Y2)",
        (-10, 50): "Declining",
        (-10, -50): "Growing",
        (-100, -105): "Flat",
    }
    assert evaluate_on_decimals(spark, trend.dynamic_trend("a", "b"), expected) == list(
        expected.values()
    )


def test_undefined_ratios_return_null(spark):
    pairs = [(1, 4), (1, -4), (1, 0), (1, None), (None, 4)]
    assert evaluate_on_decimals(spark, numeric.safe_divide("a", "b"), pairs) == [
        0.25,
        -0.25,
        None,
        None,
        None,
    ]
    assert evaluate_on_decimals(spark, numeric.ratio_if_positive("a", "b"), pairs) == [
        0.25,
        None,
        None,
        None,
        None,
    ]
    assert evaluate_on_decimals(spark, numeric.growth_rate("a", "b"), pairs) == [
        3,
        -5,
        -1,
        -1,
        None,
    ]


def test_fraction_sort_key_is_exact_beyond_double_precision(spark):
    big = 10**15
    pairs = [
        (big + 1, big),
        (big + 2, big + 1),
        (2, 4),
        (1, 2),
        (-1, 3),
        (1, -3),
        (-7, 2),
        (0, 5),
        (-big - 1, big),
    ]
    keys = evaluate_on_decimals(
        spark, numeric.fraction_sort_key(F.col("a"), F.col("b")), pairs
    )
    ordered = sorted(zip(keys, [Fraction(*pair) for pair in pairs]))
    for (key, fraction), (next_key, next_fraction) in zip(ordered, ordered[1:]):
        assert fraction <= next_fraction
        assert (key == next_key) == (fraction == next_fraction)


def test_periods_use_floor_division_before_day_one(spark):
    days = [-7, -6, 0, 1, 7, 8, 2**60]
    assert evaluate(spark, calendar.period_index("day", 7), days, "day long") == [
        (day - 1) // 7 + 1 for day in days
    ]
    assert evaluate(spark, calendar.day_of_period("day"), [0, 1, 7, 8], "day long") == [
        7,
        1,
        7,
        1,
    ]


def test_hour_from_hhmm_does_not_validate_range(spark):
    assert evaluate(
        spark, calendar.hour_from_hhmm("t"), [5, 959, 2430, -5], "t long"
    ) == [0, 9, 24, -1]


def test_only_observed_year_is_truncated_at_calendar_end(spark):
    days = [365, 366, 711, 712, 730, 731]
    assert evaluate(spark, calendar.in_full_year("day", 2), days, "day long") == [
        0,
        1,
        1,
        1,
        1,
        0,
    ]
    assert evaluate(spark, calendar.in_observed_year("day", 2), days, "day long") == [
        0,
        1,
        1,
        0,
        0,
        0,
    ]


def test_strip_text_removes_unicode_whitespace(spark):
    values = ["\t1 KG\N{NO-BREAK SPACE}", " a  b\n", " \N{EM SPACE}", None]
    assert evaluate(spark, text.strip_text("s"), values, "s string") == [
        "1 KG",
        "a  b",
        "",
        "",
    ]


def test_contains_ignore_case_matches_phrase_literally(spark):
    values = ["xa.Éx", "abé", None]
    assert evaluate(
        spark, text.contains_ignore_case("s", "A.é"), values, "s string"
    ) == [True, False, False]


def test_first_matching_keyword_rule_takes_precedence(spark):
    category = text.categorize_by_keyword(
        "s", MEASURE_CATEGORIES, DEFAULT_MEASURE_CATEGORY
    )
    expected = {
        "HH Flat": "Headline",
        "Discount Rate": "Discount",
        "YoY Lift": "YoY",
        None: "Headline",
    }
    assert evaluate(spark, category, expected, "s string") == list(expected.values())


def test_unknown_labels_sort_last(spark):
    sort_key = text.label_sort_key("s", ["low", "high"])
    assert evaluate(spark, sort_key, ["high", "low", "?", None], "s string") == [
        2,
        1,
        3,
        3,
    ]


def test_ids_round_trip_through_bitset_encoding(spark):
    ids = [0, 1, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63)]
    decoded = bitsets.bitset_to_ids(
        bitsets.bitset_block_index("id"), bitsets.bitset_mask("id")
    )
    assert evaluate(spark, decoded, ids, "id long") == [[value] for value in ids]


def test_settings_round_trip_through_text():
    settings = Settings(
        last_day=400, anchor_date=date(2024, 2, 29), trend_threshold=Decimal("0.125")
    )
    assert Settings.from_text(settings.as_text()) == settings


@pytest.mark.parametrize("change", [{"pre_days": 0}, {"trend_threshold": Decimal(-1)}])
def test_invalid_settings_are_rejected(change):
    with pytest.raises(ValueError):
        Settings(**change)
