"""Tables for the promotion effects page, filtered to real categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.promotions import promoted_weeks_by_year
from tillhouse.dashboard.data import SLICER_COLUMNS, DashboardData
from tillhouse.functions.numeric import safe_divide


def promotion_kpis(data: DashboardData) -> DataFrame:
    """Return the KPI cards: promoted product-weeks, which ignore the trend slicer, and sales."""
    model = data.model
    products_df = model.dim_product.where("has_real_category")
    promoted_weeks_df = promoted_weeks_by_year(
        model.fact_causal_weekly, products_df, model.dim_date, model.settings
    )
    sales_df = data.cards(
        data.per_state(
            data.category_sales.where("has_real_category"), total_sales=F.sum("sales")
        )
    )
    return sales_df.join(promoted_weeks_df, "year_slicer").select(
        *SLICER_COLUMNS, "weeks_on_display", "weeks_in_mailer", "total_sales"
    )


def sales_by_display(data: DashboardData) -> DataFrame:
    """Return sales and the number of product-weeks with sales, by display status."""
    return _aggregate_sales_by(data, "on_display_any_store")


def sales_by_mailer(data: DashboardData) -> DataFrame:
    """Return sales and the number of product-weeks with sales, by mailer status."""
    return _aggregate_sales_by(data, "in_mailer_any_store")


def display_effect_by_department(data: DashboardData) -> DataFrame:
    """Return sales and the number of product-weeks with sales, by department and display status."""
    return _aggregate_sales_by(data, "department", "on_display_any_store")


def display_share_vs_sales(data: DashboardData) -> DataFrame:
    """Return each commodity's sales by the share of stores that displayed the product that week."""
    return _aggregate_sales_by(data, "commodity_desc", "display_share")


def _aggregate_sales_by(data: DashboardData, *by: str) -> DataFrame:
    """Aggregate promotion sales per slicer state and `by`. Group sizes differ, so only the means are comparable."""
    return (
        data.promotion_sales.groupBy(*SLICER_COLUMNS, *by)
        .agg(
            F.sum("product_weeks").alias("product_weeks"),
            F.sum("sales").alias("total_sales"),
        )
        .withColumn("mean_sales", safe_divide("total_sales", "product_weeks"))
    )


TABLES = (
    promotion_kpis,
    sales_by_display,
    sales_by_mailer,
    display_effect_by_department,
    display_share_vs_sales,
)
