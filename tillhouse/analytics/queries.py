"""Entry points that run each analysis on a data directory, with monetary columns cast to double.

The directory contains either raw tables or a persisted model. The two store-level promotion analyses
require the raw feed, because the model only stores it at product-week grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    baskets,
    categories,
    coupons,
    demographics,
    estimates,
    households,
    lift,
    marketing,
    promotions,
    sales,
)
from tillhouse.model.tables import Model, open_model
from tillhouse.operators.frames import to_report_types
from tillhouse.settings import Settings
from tillhouse.sources.raw import RawTableCatalog
from tillhouse.sources.scratch import create_output_folder
from tillhouse.sources.tables import write_table


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chain-wide headline KPIs."""
    model = open_model(spark, data_dir)
    return to_report_types(sales.headline_kpis(model.fact_transactions, model.settings))


def dim_date_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension joined with daily sales."""
    model = open_model(spark, data_dir)
    return to_report_types(sales.daily_sales(model.fact_transactions, model.dim_date))


def yoy_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly sales year over year."""
    model = open_model(spark, data_dir)
    return to_report_types(
        sales.yoy_trajectory(model.fact_transactions, model.dim_date, model.settings)
    )


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, baskets and households at every level of the calendar hierarchy."""
    model = open_model(spark, data_dir)
    return to_report_types(
        sales.calendar_rollup(model.fact_transactions, model.dim_date)
    )


def basket_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a fact table with one row per shopping trip."""
    trips_df = sales.basket_rollup(open_model(spark, data_dir).fact_transactions)
    return to_report_types(
        write_table(trips_df, create_output_folder(spark, "fact-baskets"))
    )


def sales_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and baskets by hour of day."""
    return to_report_types(
        sales.sales_by_hour(open_model(spark, data_dir).fact_transactions)
    )


def trend_cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the household count and spend of each trend cohort."""
    return households.trend_cohort_profile(open_model(spark, data_dir).household_spend)


def top_households_by_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 households with the largest increase in spend."""
    return to_report_types(
        households.top_households_by_delta(open_model(spark, data_dir).household_spend)
    )


def cohort_size_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly active households in each trend cohort."""
    model = open_model(spark, data_dir)
    return households.cohort_size_over_time(
        model.fact_transactions, model.household_spend, model.settings
    )


def household_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and cumulative spend per household."""
    return to_report_types(
        households.household_running_spend(
            open_model(spark, data_dir).fact_transactions
        )
    )


def household_department_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each household's spend trend by department."""
    model = open_model(spark, data_dir)
    return to_report_types(
        households.household_category_trend(
            model.fact_transactions, model.dim_product, "department", model.settings
        )
    )


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, baskets and buyers by department, commodity and sub-commodity."""
    model = open_model(spark, data_dir)
    return to_report_types(
        categories.category_rollup(
            model.fact_transactions, model.dim_product, model.settings
        )
    )


def product_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, baskets and buyers at each level from department through brand to product."""
    model = open_model(spark, data_dir)
    return to_report_types(
        categories.product_drilldown(
            model.fact_transactions, model.dim_product, model.settings
        )
    )


def commodity_trend_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commodity's growth by household trend cohort."""
    return categories.commodity_trend_matrix(
        open_model(spark, data_dir).table("agg_commodity_cohort_yoy")
    )


def fastest_moving_commodities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 fastest-growing and 20 fastest-declining commodities in their respective cohorts."""
    cohort_yoy_df = open_model(spark, data_dir).table("agg_commodity_cohort_yoy")
    return to_report_types(categories.fastest_moving_commodities(cohort_yoy_df))


def category_winners_and_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank commodities by sales gained and lost, and identify those at the top of both rankings."""
    cohort_yoy_df = open_model(spark, data_dir).table("agg_commodity_cohort_yoy")
    return to_report_types(categories.category_winners_and_losers(cohort_yoy_df))


def dynamic_cohort_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commodity's growth, with households grouped by their trend in that commodity."""
    model = open_model(spark, data_dir)
    return to_report_types(
        categories.dynamic_cohort_category_growth(
            model.fact_transactions, model.dim_product, model.settings
        )
    )


def dynamic_cohort_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank commodities by growth, decline and sales lost within their own growing or declining cohorts."""
    model = open_model(spark, data_dir)
    growth_df = categories.dynamic_cohort_category_growth(
        model.fact_transactions, model.dim_product, model.settings
    )
    return to_report_types(categories.dynamic_cohort_rankings(growth_df))


def department_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest departments and their share of total sales."""
    model = open_model(spark, data_dir)
    return to_report_types(
        categories.department_concentration(model.fact_transactions, model.dim_product)
    )


def top_commodities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling commodities, both including and excluding non-merchandise."""
    model = open_model(spark, data_dir)
    return to_report_types(
        categories.top_commodities(model.fact_transactions, model.dim_product)
    )


def private_label_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return private-label penetration per department."""
    model = open_model(spark, data_dir)
    return to_report_types(
        categories.private_label_share(model.fact_transactions, model.dim_product)
    )


def product_catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size and brand mix of the product master."""
    model = open_model(spark, data_dir)
    return categories.product_catalog_profile(
        model.dim_product, model.fact_transactions
    )


def frequent_commodity_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent commodity itemsets that appear in at least 1% of baskets."""
    model = open_model(spark, data_dir)
    return baskets.frequent_commodity_sets(model.fact_transactions, model.dim_product)


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per department and quarter, then estimate reach at every rollup level from the sketches."""
    model = open_model(spark, data_dir)
    sketches_df = estimates.reach_sketches(
        model.fact_transactions, model.dim_product, model.settings
    )
    return estimates.category_reach(
        write_table(sketches_df, create_output_folder(spark, "reach-sketches"))
    )


def approx_quantity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantity percentiles per department."""
    model = open_model(spark, data_dir)
    return estimates.quantity_percentiles(model.fact_transactions, model.dim_product)


def demographic_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and spend of surveyed households."""
    model = open_model(spark, data_dir)
    return to_report_types(
        demographics.demographic_kpis(
            model.fact_transactions, model.surveyed_households
        )
    )


def spend_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend and basket size for each value of each demographic attribute."""
    model = open_model(spark, data_dir)
    return to_report_types(
        demographics.spend_by_demographic(
            model.fact_transactions, model.surveyed_households
        )
    )


def trend_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate spend trends against each demographic attribute."""
    model = open_model(spark, data_dir)
    return demographics.trend_by_demographic(
        model.household_spend, model.surveyed_households
    )


def department_share_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department mix for each income bracket and household composition."""
    return to_report_types(
        demographics.department_share_by_demographic(
            *_get_demographic_tables(open_model(spark, data_dir))
        )
    )


def sales_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by every combination of income, household composition, age and department."""
    return to_report_types(
        demographics.sales_decomposition(
            *_get_demographic_tables(open_model(spark, data_dir))
        )
    )


def demographic_spend_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each demographic attribute for statistically significant differences in spend."""
    model = open_model(spark, data_dir)
    return demographics.demographic_spend_significance(
        model.household_spend, model.surveyed_households
    )


def promotion_kpis_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return promoted product-weeks and sales, overall and per year."""
    model = open_model(spark, data_dir)
    return to_report_types(
        promotions.promotion_kpis_by_year(
            model.fact_transactions,
            model.fact_causal_weekly,
            model.dim_product,
            model.dim_date,
            model.settings,
        )
    )


def promo_effect_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales in promoted and non-promoted product-weeks by department."""
    model = open_model(spark, data_dir)
    return to_report_types(
        promotions.promo_effect_by_department(
            model.table("agg_promo_sales_weekly"), model.dim_product
        )
    )


def promo_share_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each commodity's weekly sales with the share of stores running a promotion."""
    model = open_model(spark, data_dir)
    return to_report_types(
        promotions.promo_share_vs_sales(
            model.table("agg_promo_sales_weekly"), model.dim_product
        )
    )


def promotion_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display and mailer codes in use and their coverage."""
    return promotions.promotion_footprint(
        RawTableCatalog(spark, data_dir)["causal_data"]
    )


def store_promotion_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write store-level and product-week promotion flags, then aggregate each store's sales by flag."""
    raw_tables = RawTableCatalog(spark, data_dir)
    flags_df = write_table(
        promotions.store_promotion_flags(raw_tables["causal_data"]),
        create_output_folder(spark, "store-flags"),
    )
    write_table(
        promotions.any_promotion_flags(flags_df),
        create_output_folder(spark, "product-week-flags"),
    )
    return to_report_types(
        promotions.store_promotion_sales(raw_tables["transaction_data"], flags_df)
    )


def marketing_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the engagement funnel, exposed and unexposed sales, raw lift and redemption rate."""
    model = open_model(spark, data_dir)
    return to_report_types(
        marketing.marketing_kpis(
            *_get_marketing_tables(model), model.fact_coupon_redemption
        )
    )


def exposure_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean spend of recipients, non-recipients, redeemers and non-redeeming recipients."""
    return marketing.exposure_comparison(open_model(spark, data_dir).dim_household)


def unexposed_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active households that did not receive any observed campaign."""
    model = open_model(spark, data_dir)
    campaigns_df = marketing.observed_campaigns(model.dim_campaign)
    return to_report_types(
        marketing.unexposed_households(
            model.dim_household, campaigns_df, model.fact_campaign_received
        )
    )


def campaign_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize campaigns and their reach by campaign type."""
    return to_report_types(
        marketing.campaign_type_summary(
            *_get_marketing_tables(open_model(spark, data_dir))
        )
    )


def weekly_sales_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly sales for campaign recipients and non-recipients."""
    model = open_model(spark, data_dir)
    return to_report_types(
        marketing.weekly_sales_by_exposure(
            *_get_marketing_tables(model), model.settings
        )
    )


def campaign_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return performance metrics for each observed campaign."""
    model = open_model(spark, data_dir)
    return to_report_types(
        marketing.campaign_metrics(
            *_get_marketing_tables(model), model.fact_coupon_redemption, model.settings
        )
    )


def spend_to_date_at_campaign_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipient's cumulative spend as of the campaign start."""
    return to_report_types(
        marketing.spend_to_date_at_campaign_start(
            *_get_marketing_tables(open_model(spark, data_dir))
        )
    )


def diff_in_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference-in-differences in spend between recipients and controls around campaign start."""
    model = open_model(spark, data_dir)
    return lift.diff_in_diff(*_get_marketing_tables(model), model.settings)


def diff_in_diff_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference-in-differences per campaign and campaign type for 14-, 28- and 56-day windows."""
    model = open_model(spark, data_dir)
    return lift.diff_in_diff_by_group(*_get_marketing_tables(model), model.settings)


def campaign_run_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift in daily household spend during and after each campaign."""
    model = open_model(spark, data_dir)
    return to_report_types(
        lift.campaign_run_lift(*_get_marketing_tables(model), model.settings)
    )


def diff_in_diff_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference-in-differences with a bootstrap confidence interval."""
    return lift.diff_in_diff_bootstrap(*_get_lift_inputs(open_model(spark, data_dir)))


def spend_matched_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's lift against controls matched on prior spend."""
    return lift.spend_matched_lift(*_get_lift_inputs(open_model(spark, data_dir)))


def coupon_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count households at each funnel stage: mailing, coupon offer and redemption."""
    model = open_model(spark, data_dir)
    return coupons.coupon_funnel(
        model.dim_campaign,
        model.fact_campaign_received,
        model.bridge_coupon_product,
        model.fact_coupon_redemption,
    )


def coupon_eligible_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales of coupon-eligible products for each campaign."""
    model = open_model(spark, data_dir)
    return to_report_types(
        coupons.coupon_eligible_sales(
            *_get_marketing_tables(model), model.bridge_coupon_product
        )
    )


def redemption_purchase_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each redemption with its campaign mailing and transaction lines."""
    model = open_model(spark, data_dir)
    return to_report_types(
        coupons.redemption_purchase_match(
            *_get_marketing_tables(model),
            model.bridge_coupon_product,
            model.fact_coupon_redemption,
        )
    )


def coupon_product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group coupons into families connected by shared products."""
    model = open_model(spark, data_dir)
    return to_report_types(
        coupons.coupon_product_families(
            model.bridge_coupon_product, model.fact_transactions
        )
    )


def redeemed_coupon_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products eligible for at least one redeemed coupon."""
    model = open_model(spark, data_dir)
    redeemed_coupons_df = model.dim_coupon.where("was_redeemed")
    return coupons.eligible_products(
        redeemed_coupons_df, model.bridge_coupon_product, model.dim_product
    )


def _get_demographic_tables(model: Model) -> tuple[DataFrame, DataFrame, DataFrame]:
    return model.fact_transactions, model.dim_product, model.surveyed_households


def _get_marketing_tables(model: Model) -> tuple[DataFrame, DataFrame, DataFrame]:
    return model.fact_transactions, model.dim_campaign, model.fact_campaign_received


def _get_lift_inputs(
    model: Model,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame, Settings]:
    transactions_df, campaigns_df, recipients_df = _get_marketing_tables(model)
    return (
        transactions_df,
        model.household_spend,
        campaigns_df,
        recipients_df,
        model.settings,
    )
