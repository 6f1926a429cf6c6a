import json
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    line,
    collect_sorted_rows,
    get_sample_dir,
    session_config,
    run_reference_sql,
    write_raw_tables,
)
from tillhouse import open_model
from tillhouse.codes import DEMOGRAPHIC_COLUMNS
from tillhouse.learning import household_scores, logistic, queries
from tillhouse.learning.logistic import build_feature_vector, fit_logistic
from tillhouse.learning.segments import segment_households
from tillhouse.operators.frames import create_literal_df
from tillhouse.sources.tables import read_table


def one_hot_encode(values):
    levels = sorted(set(values))
    return levels, np.array(
        [[value == level for level in levels] for value in values], dtype=float
    )


def roc_area(labels, scores):
    labels = np.array(labels)
    positives = labels.sum()
    return (
        (pd.Series(scores).rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_spend_model_matches_ridge_regression_on_full_design_matrix(spark, data_dir):
    rows = run_reference_sql(
        data_dir,
        f"-- uses: dim_household\nSELECT ln(spend_total), {', '.join(DEMOGRAPHIC_COLUMNS)} FROM dim_household "
        "WHERE has_demographics AND spend_total > 0",
    )
    outcome, *demographics = zip(*rows)
    blocks = [one_hot_encode(column) for column in demographics]
    terms = [("intercept", "(all)")]
    terms += [
        (name, level)
        for name, block in zip(DEMOGRAPHIC_COLUMNS, blocks)
        for level in block[0]
    ]
    design = np.column_stack([np.ones(len(rows)), *[block[1] for block in blocks]])
    l2_penalty = math.sqrt(0.01 * len(rows)) * np.eye(len(terms))[1:]
    coefficients = np.linalg.lstsq(
        np.vstack([design, l2_penalty]), [*outcome, *[0] * len(l2_penalty)]
    )[0]

    expected = [
        (*term, int(count), math.exp(value))
        for term, count, value in zip(terms, design.sum(axis=0), coefficients)
    ]
    assert_same_rows(
        queries.demographic_spend_model(spark, data_dir).collect(), expected, 1e-8
    )


@pytest.mark.parametrize("source", ["sample", "odd"])
def test_adjusted_promotion_effect_matches_fixed_effects_least_squares(
    spark, odd_dir, source
):
    data_dir = odd_dir if source == "odd" else get_sample_dir("sf0.001")
    outcome, display, mailer, products, weeks = zip(
        *run_reference_sql(
            data_dir,
            """-- uses: sold_product_weeks, dim_product
            SELECT ln(sales), on_display_any_store, in_mailer_any_store, product_id, week_no
            FROM sold_product_weeks JOIN dim_product USING (product_id) WHERE sales > 0 AND has_real_category""",
        )
    )
    design = np.column_stack(
        [display, mailer, one_hot_encode(products)[1], one_hot_encode(weeks)[1]]
    )
    coefficients = np.linalg.lstsq(design, outcome)[0]
    expected = [
        ("display", len(outcome), sum(display), math.exp(coefficients[0])),
        ("mailer", len(outcome), sum(mailer), math.exp(coefficients[1])),
    ]
    assert_same_rows(
        queries.promo_effect_adjusted(spark, data_dir).collect(), expected, 1e-8
    )


@pytest.mark.parametrize(
    ("in_mailer", "expected"),
    [
        (lambda product, week: False, [2.0, None]),
        (lambda product, week: week == 2, [2.0, None]),
        (lambda product, week: product == 3, [2.0, None]),
        (lambda product, week: product == week, [None, None]),
    ],
    ids=["never", "with a week", "with a product", "with the display"],
)
def test_unidentifiable_promotion_effect_is_null(spark, tmp_path, in_mailer, expected):
    product_weeks = [(product, week) for product in (1, 2, 3) for week in (1, 2, 3, 4)]
    raw_dir = write_raw_tables(
        tmp_path,
        transaction_data=[
            line(product_id=p, week_no=w, sales_value=p * (w + 5) * (1 + (p == w)))
            for p, w in product_weeks
        ],
        causal_data=[
            (p, 1, w, "A" if p == w else "0", "A" if in_mailer(p, w) else "0")
            for p, w in product_weeks
        ],
        product=[{"product_id": product} for product in (1, 2, 3)],
    )
    actual_df = queries.promo_effect_adjusted(spark, raw_dir).select(
        "promo_kind", "multiplier"
    )
    assert_same_rows(actual_df.collect(), zip(("display", "mailer"), expected))


def test_logistic_fit_recovers_coefficients_regardless_of_partitioning(spark):
    rng = random.Random(1)
    points = [(rng.gauss(0, 1), rng.random() < 0.5) for _ in range(20_000)]
    rows = [
        (x, flag, rng.random() < 1 / (1 + math.exp(0.5 - 2 * x + flag)))
        for x, flag in points
    ]
    training_df = create_literal_df(
        spark, rows, "x double, flag boolean, label boolean"
    ).withColumn("features", build_feature_vector([F.col("x"), F.col("flag")]))
    coefficients = fit_logistic(training_df.coalesce(1), 2)
    assert list(coefficients) == pytest.approx([-0.5, 2, -1], abs=0.1)
    assert list(fit_logistic(training_df.repartition(7, "x"), 2)) == list(coefficients)


@pytest.mark.parametrize(
    ("query", "allowance"),
    [(queries.campaign_propensity_scores, 0.03), (queries.household_decline_risk, 0)],
)
def test_holdout_scores_are_calibrated_and_meet_spend_baseline_auc(
    spark, query, allowance
):
    data_dir = get_sample_dir("sf0.1")
    spend = dict(
        run_reference_sql(
            data_dir,
            "-- uses: dim_household\nSELECT household_key, spend_y1 FROM dim_household",
        )
    )
    keys, labels, _, scores = zip(*query(spark, data_dir).where("held_out").collect())
    assert len(keys) >= 500
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.06)
    assert (
        roc_area(labels, scores)
        >= roc_area(labels, [spend[key] for key in keys]) - allowance
    )


def test_scored_households_and_labels_match_reference_sql(spark, odd_dir):
    reference_sql_by_query = {
        queries.campaign_propensity_scores: """
            SELECT DISTINCT household_key, household_key IN (
                SELECT household_key FROM campaign_table JOIN campaign_desc USING (campaign) WHERE start_day > 365
            ), household_key % 5 = 0 FROM transaction_data""",
        queries.household_decline_risk: """-- uses: household_spend
            SELECT household_key, hh_trend IN ('Declining', 'Lost'), household_key % 5 = 0
            FROM household_spend WHERE spend_y1 > 0""",
    }
    for query, statement in reference_sql_by_query.items():
        rows = query(spark, odd_dir).collect()
        assert_same_rows(
            [row[:3] for row in rows], run_reference_sql(odd_dir, statement)
        )
        assert all(0 < row[3] < 1 for row in rows)


def test_decline_risk_is_independent_of_holdout_outcomes_and_row_order(
    spark, odd_dir, tmp_path
):
    tables = generate_edge_case_tables()
    tables["transaction_data"] = [
        (
            {**sale, "sales_value": 99999}
            if sale["household_key"] % 5 == 0 and sale["day"] > 365
            else sale
        )
        for sale in reversed(tables["transaction_data"])
    ]
    baseline_df = queries.household_decline_risk(spark, odd_dir)
    with session_config(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        perturbed_df = queries.household_decline_risk(
            spark, write_raw_tables(tmp_path, **tables)
        )
    assert collect_sorted_rows(
        perturbed_df, "household_key", "declined"
    ) != collect_sorted_rows(baseline_df, "household_key", "declined")
    assert collect_sorted_rows(
        perturbed_df, "household_key", "risk"
    ) == collect_sorted_rows(baseline_df, "household_key", "risk")


def test_holdout_metrics_are_reported(spark, tmp_path):
    model = open_model(spark, get_sample_dir("sf0.01"))
    scores_df, metrics = household_scores.decline_risk(
        model.fact_transactions,
        model.surveyed_households,
        model.household_spend,
        str(tmp_path),
    )
    labels, risks = zip(
        *collect_sorted_rows(scores_df.where("held_out"), "declined", "risk")
    )
    assert metrics == pytest.approx(
        (len(labels), np.mean(labels), np.mean(risks), roc_area(labels, risks))
    )
    assert (
        json.loads((tmp_path / household_scores.QUALITY_REPORT_FILE).read_text())
        == metrics._asdict()
    )


def best_kmeans_cost(points, num_restarts=30):
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centroids = points[rng.choice(len(points), 5, replace=False)]
        for _ in range(40):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_segmentation_converges_to_low_cost_clustering(spark, data_dir, tmp_path):
    spend = run_reference_sql(
        data_dir,
        """-- uses: dim_product
        SELECT household_key, department, sum(sales_value)::DOUBLE FROM transaction_data
        JOIN dim_product USING (product_id) WHERE sales_value > 0 AND has_real_category GROUP BY 1, 2""",
    )
    amounts = pd.DataFrame(spend).pivot(index=0, columns=1, values=2).fillna(0)
    spend_shares = amounts.div(amounts.sum(axis=1), axis=0)
    model = open_model(spark, data_dir)

    result = segment_households(
        model.fact_transactions, model.dim_product, str(tmp_path)
    )

    keys, segments, distances, top_departments = map(
        np.array, zip(*collect_sorted_rows(result.households))
    )
    centroids = spend_shares.groupby(segments).mean()
    centroid_distances = ((spend_shares.values[:, None] - centroids.values) ** 2).sum(
        axis=2
    )
    assert list(keys) == list(spend_shares.index)
    assert list(top_departments) == list(amounts.idxmax(axis=1))
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(keys)), segments - 1]
    )
    assert np.mean(centroid_distances.argmin(axis=1) + 1 == segments) >= 0.98
    assert distances.sum() <= 1.3 * best_kmeans_cost(spend_shares.values)
    for segment, size, department, share in read_table(
        spark, str(tmp_path / "segment_profiles")
    ).collect():
        assert size == (segments == segment).sum()
        assert share == pytest.approx(centroids.loc[segment].get(department, 0))


@pytest.mark.parametrize("distinct_mixes", [1, 3, 5])
def test_rare_spend_mixes_get_separate_segments(spark, tmp_path, distinct_mixes):
    common_sales = [line(household_key=key, sales_value=key) for key in range(1, 301)]
    rare_sales = [
        line(household_key=key, product_id=2, sales_value=0.01)
        for key in range(1, distinct_mixes)
    ]
    products = [
        {"product_id": 1, "department": "A"},
        {"product_id": 2, "department": "B"},
    ]
    raw_dir = write_raw_tables(
        tmp_path, transaction_data=common_sales + rare_sales, product=products
    )
    actual = queries.household_category_segments(spark, raw_dir).collect()
    assert {row.segment for row in actual} == set(range(1, distinct_mixes + 1))
    assert max(row.squared_distance for row in actual) == pytest.approx(0)


def test_roc_auc_is_exact_on_large_input(spark):
    rng = np.random.default_rng(0)
    labels = rng.random(50_000) < 0.3
    scores = rng.normal(size=50_000) + labels
    negatives_below = np.searchsorted(np.sort(scores[~labels]), scores[labels])
    holdout_df = create_literal_df(
        spark, zip(labels.tolist(), scores.tolist()), "label boolean, score double"
    )
    assert household_scores._evaluate_holdout(holdout_df).roc_area == pytest.approx(
        negatives_below.mean() / sum(~labels), abs=1e-10
    )


def test_logistic_fit_warns_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(logistic, "_MAX_PASSES", 1)
    training_df = spark.range(20).select(
        build_feature_vector([F.col("id")]).alias("features"),
        (F.col("id") > 9).alias("label"),
    )
    with pytest.warns(RuntimeWarning, match="not settled"):
        fit_logistic(training_df, 1)
