"""Check results with no SQL equivalent against brute-force references or their documented error bounds."""

import math

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    line,
    get_sample_dir,
    session_config,
    run_reference_sql,
    write_raw_tables,
)
from tillhouse.analytics import queries

LINES_BY_DEPARTMENT = """
    (SELECT * REPLACE (coalesce(department, '(unknown)') AS department)
     FROM transaction_data LEFT JOIN product USING (product_id)) AS lines
"""


def test_reach_estimates_are_within_five_percent(spark, data_dir):
    exact = run_reference_sql(
        data_dir,
        f"""SELECT ['department_quarter', 'department', 'quarter', 'total'][1 + grouping(department, (day + 90) // 91)],
                   coalesce(department, '(all)'), coalesce((day + 90) // 91, 0),
                   count(*), count(DISTINCT household_key), count(DISTINCT basket_id)
            FROM {LINES_BY_DEPARTMENT} WHERE day BETWEEN 1 AND 711 GROUP BY CUBE (department, (day + 90) // 91)""",
    )
    estimated = {
        row[:3]: row[3:]
        for row in queries.approx_category_reach(spark, data_dir).collect()
    }
    assert set(estimated) == {row[:3] for row in exact}
    for row in exact:
        line_count, *estimates = estimated[row[:3]]
        assert line_count == row[3]
        assert estimates == pytest.approx(row[4:], rel=0.05, abs=2)


def test_percentile_estimates_are_within_rank_error_bound(spark, data_dir):
    groups = run_reference_sql(
        data_dir,
        f"""SELECT grouping(department) = 1, coalesce(department, '(all)'), list(quantity)
            FROM {LINES_BY_DEPARTMENT} GROUP BY ROLLUP (department)""",
    )
    estimated = {
        row[:2]: row
        for row in queries.approx_quantity_percentiles(spark, data_dir).collect()
    }
    assert set(estimated) == {group[:2] for group in groups}
    for *group, quantity_list in groups:
        row, quantities = estimated[tuple(group)], np.array(quantity_list)
        assert row[2:5] == pytest.approx(
            (len(quantities), quantities.mean(), quantities.max())
        )
        for fraction, estimate in zip((0.5, 0.95, 0.99), row[5:]):
            assert estimate in quantities
            assert (quantities < estimate).sum() <= (fraction + 0.001) * len(
                quantities
            ) + 1
            assert (quantities <= estimate).sum() >= (fraction - 0.001) * len(
                quantities
            ) - 1


def test_frequent_commodity_sets_match_depth_first_search(spark, data_dir):
    baskets_by_commodity = {
        name: set(baskets)
        for name, baskets in run_reference_sql(
            data_dir,
            "-- uses: dim_product\nSELECT commodity_desc, list(basket_id) FROM transaction_data "
            "JOIN dim_product USING (product_id) WHERE has_real_category GROUP BY 1",
        )
    }
    all_baskets = set().union(*baskets_by_commodity.values())

    def extend_itemset(names, baskets):
        for name in sorted(baskets_by_commodity):
            shared_baskets = (
                baskets & baskets_by_commodity[name]
                if not names or name > names[-1]
                else ()
            )
            if len(shared_baskets) >= 10 and 100 * len(shared_baskets) >= len(
                all_baskets
            ):
                yield (*names, name), len(shared_baskets)
                yield from extend_itemset((*names, name), shared_baskets)

    def build_expected_row(names, count):
        independent_support = math.prod(
            len(baskets_by_commodity[name]) / len(all_baskets) for name in names
        )
        return (
            " | ".join(names),
            len(names),
            count,
            count / len(all_baskets),
            count / len(all_baskets) / independent_support,
        )

    expected = [
        build_expected_row(names, count)
        for names, count in extend_itemset((), all_baskets)
        if len(names) > 1
    ]
    assert_same_rows(
        queries.frequent_commodity_sets(spark, data_dir).collect(), expected
    )


def test_itemset_with_exactly_one_percent_support_is_frequent(spark, tmp_path):
    baskets = [(1, 2)] * 11 + [(3, 4)] * 10 + [(5,)] * 1079
    raw_dir = write_raw_tables(
        tmp_path,
        transaction_data=[
            line(basket_id=key, product_id=item)
            for key, items in enumerate(baskets)
            for item in items
        ],
        product=[
            {"product_id": item, "commodity_desc": f"C{item}"} for item in range(1, 6)
        ],
    )
    assert_same_rows(
        queries.frequent_commodity_sets(spark, raw_dir).collect(),
        [("C1 | C2", 2, 11, 0.01, 100.0)],
    )


def test_bootstrap_matches_resampling_households_with_replacement(spark):
    data_dir = get_sample_dir("sf0.01")
    totals = np.array(
        run_reference_sql(
            data_dir,
            """-- uses: campaign_pairs
            SELECT sum(if(exposed, spend_delta, 0)), count_if(exposed),
                   sum(if(exposed, 0, spend_delta)), count_if(NOT exposed)
            FROM campaign_pairs WHERE window_days = 28 AND is_complete GROUP BY household_key ORDER BY household_key""",
        ),
        dtype=float,
    )
    size = len(totals)
    sums = (
        np.vstack(
            [
                np.ones(size),
                np.random.default_rng(0).multinomial(size, [1 / size] * size, 20_000),
            ]
        )
        @ totals
    )
    estimate, *resampled = sums[:, 0] / sums[:, 1] - sums[:, 2] / sums[:, 3]

    actual = queries.diff_in_diff_bootstrap(spark, data_dir).first()
    assert actual[:3] == pytest.approx((size, estimate, 1500))
    assert actual.std_error == pytest.approx(np.std(resampled), rel=0.1)
    assert actual[4:] == pytest.approx(
        (estimate - 1.96 * actual.std_error, estimate + 1.96 * actual.std_error)
    )


def test_bootstrap_does_not_depend_on_partitioning(spark, odd_dir):
    baseline = queries.diff_in_diff_bootstrap(spark, odd_dir).first()
    with session_config(
        spark,
        {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"},
    ):
        assert queries.diff_in_diff_bootstrap(spark, odd_dir).first() == baseline


def test_bootstrap_keeps_enough_resamples_with_one_household_per_arm(spark, tmp_path):
    raw_dir = write_raw_tables(
        tmp_path,
        transaction_data=[
            line(household_key=1, day=12, sales_value=5),
            line(household_key=2, day=12, sales_value=2),
        ],
        campaign_desc=[(1, "TypeA", 10, 20)],
        campaign_table=[(None, 1, 1)],
    )
    actual = queries.diff_in_diff_bootstrap(spark, raw_dir).first()
    assert (actual.estimate, actual.std_error) == (3, 0)
    assert 500 <= actual.resamples < 700


def test_bootstrap_without_recipients_has_no_estimate(spark, tmp_path):
    raw_dir = write_raw_tables(
        tmp_path, transaction_data=[line()], campaign_desc=[(1, "TypeA", 10, 20)]
    )
    assert queries.diff_in_diff_bootstrap(spark, raw_dir).first() == (
        1,
        None,
        0,
        None,
        None,
        None,
    )
