"""Compute a single dashboard table from a data directory, for every slicer state, with monetary values as doubles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dashboard import (
    category_page,
    demographic_page,
    marketing_page,
    promotion_page,
    spend_page,
)
from tillhouse.dashboard.data import DashboardData
from tillhouse.model.tables import open_model
from tillhouse.operators.frames import to_report_types


def sales_measures_by_slicer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend page's measures, respecting per-measure slicer overrides."""
    return to_report_types(
        spend_page.sales_measures(_load_dashboard_data(spark, data_dir))
    )


def spend_trend_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, active households, year-over-year growth and trend counts."""
    return to_report_types(
        spend_page.spend_trend_kpis(_load_dashboard_data(spark, data_dir))
    )


def households_by_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count households by trend."""
    return to_report_types(
        spend_page.households_by_trend(_load_dashboard_data(spark, data_dir))
    )


def household_y1_vs_y2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's spend in year 1 and year 2."""
    return to_report_types(
        spend_page.household_y1_vs_y2(_load_dashboard_data(spark, data_dir))
    )


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and active households per week."""
    return to_report_types(
        spend_page.weekly_sales(_load_dashboard_data(spark, data_dir))
    )


def top_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 households by spend increase."""
    return to_report_types(
        spend_page.top_households(_load_dashboard_data(spark, data_dir))
    )


def category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and yearly sales for real categories."""
    return to_report_types(
        category_page.category_kpis(_load_dashboard_data(spark, data_dir))
    )


def commodity_growth_by_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales growth by commodity and trend cohort."""
    return to_report_types(
        category_page.commodity_growth_by_trend(_load_dashboard_data(spark, data_dir))
    )


def fastest_growing_commodities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 fastest-growing commodities among growing households."""
    return to_report_types(
        category_page.fastest_growing_commodities(_load_dashboard_data(spark, data_dir))
    )


def fastest_declining_commodities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 fastest-declining commodities among declining households."""
    return to_report_types(
        category_page.fastest_declining_commodities(
            _load_dashboard_data(spark, data_dir)
        )
    )


def department_y2_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year 2 sales by department."""
    return to_report_types(
        category_page.department_y2_sales(_load_dashboard_data(spark, data_dir))
    )


def surveyed_household_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of active surveyed households, their mean spend and their mean basket value."""
    return to_report_types(
        demographic_page.surveyed_household_kpis(_load_dashboard_data(spark, data_dir))
    )


def spend_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend per household by income bracket."""
    return to_report_types(
        demographic_page.spend_by_income(_load_dashboard_data(spark, data_dir))
    )


def basket_value_by_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean basket value by household composition."""
    return to_report_types(
        demographic_page.basket_value_by_composition(
            _load_dashboard_data(spark, data_dir)
        )
    )


def spend_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend per household by age band."""
    return to_report_types(
        demographic_page.spend_by_age(_load_dashboard_data(spark, data_dir))
    )


def department_share_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's share of sales within each income bracket."""
    return to_report_types(
        demographic_page.department_share_by_income(
            _load_dashboard_data(spark, data_dir)
        )
    )


def sales_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sales cube over income, composition, age and department."""
    return to_report_types(
        demographic_page.sales_drilldown(_load_dashboard_data(spark, data_dir))
    )


def marketing_impact_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exposed and unexposed sales, raw lift and redemption rate."""
    return to_report_types(
        marketing_page.marketing_impact_kpis(_load_dashboard_data(spark, data_dir))
    )


def spend_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend per household for campaign recipients and non-recipients."""
    return to_report_types(
        marketing_page.spend_by_exposure(_load_dashboard_data(spark, data_dir))
    )


def exposed_sales_by_campaign_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recipient sales by campaign type."""
    return to_report_types(
        marketing_page.exposed_sales_by_campaign_type(
            _load_dashboard_data(spark, data_dir)
        )
    )


def weekly_exposed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly sales of exposed and unexposed households."""
    return to_report_types(
        marketing_page.weekly_exposed_sales(_load_dashboard_data(spark, data_dir))
    )


def engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all households, campaign recipients and coupon redeemers."""
    return to_report_types(
        marketing_page.engagement_funnel(_load_dashboard_data(spark, data_dir))
    )


def campaign_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed campaign's redemption count and recipient sales."""
    return to_report_types(
        marketing_page.campaign_scorecard(_load_dashboard_data(spark, data_dir))
    )


def promotion_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return promoted product-week counts and sales."""
    return to_report_types(
        promotion_page.promotion_kpis(_load_dashboard_data(spark, data_dir))
    )


def sales_by_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by display status."""
    return to_report_types(
        promotion_page.sales_by_display(_load_dashboard_data(spark, data_dir))
    )


def sales_by_mailer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by mailer status."""
    return to_report_types(
        promotion_page.sales_by_mailer(_load_dashboard_data(spark, data_dir))
    )


def display_effect_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by department and display status."""
    return to_report_types(
        promotion_page.display_effect_by_department(
            _load_dashboard_data(spark, data_dir)
        )
    )


def display_share_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commodity's sales by the share of stores with a display."""
    return to_report_types(
        promotion_page.display_share_vs_sales(_load_dashboard_data(spark, data_dir))
    )


def _load_dashboard_data(spark: SparkSession, data_dir: str) -> DashboardData:
    return DashboardData(open_model(spark, data_dir))
