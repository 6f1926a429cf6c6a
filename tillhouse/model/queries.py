"""Report queries that return model tables for a data directory, with monetary amounts cast to double."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import catalog
from tillhouse.model.dimensions import with_start_order
from tillhouse.model.tables import open_model
from tillhouse.operators.frames import to_report_types
from tillhouse.sources.documents import parse_documents, report_malformed_documents
from tillhouse.sources.raw import RawTableCatalog
from tillhouse.sources.scratch import create_output_folder


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned product master."""
    return open_model(spark, data_dir).dim_product


def dim_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all campaigns, numbered by start day."""
    return with_start_order(open_model(spark, data_dir).dim_campaign)


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stores that appear in sales or promotions."""
    return open_model(spark, data_dir).dim_store


def dim_coupon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all issued or redeemed coupons."""
    return open_model(spark, data_dir).dim_coupon


def dim_household(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile of each household with a sales line."""
    return to_report_types(open_model(spark, data_dir).dim_household)


def bridge_coupon_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible products for each coupon and campaign."""
    return open_model(spark, data_dir).bridge_coupon_product


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales lines, with discounts as positive amounts, gross sales and hour of sale."""
    return to_report_types(open_model(spark, data_dir).fact_transactions)


def fact_causal_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display and mailer status per product and week."""
    return open_model(spark, data_dir).fact_causal_weekly


def fact_campaign_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct household-campaign pairs with a mailing."""
    return open_model(spark, data_dir).fact_campaign_received


def fact_coupon_redemption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all coupon redemptions."""
    return open_model(spark, data_dir).fact_coupon_redemption


def agg_commodity_cohort_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year comparison by commodity and household trend cohort."""
    return to_report_types(
        open_model(spark, data_dir).table("agg_commodity_cohort_yoy")
    )


def agg_dept_yoy_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year comparison by department and household trend cohort."""
    return to_report_types(open_model(spark, data_dir).table("agg_dept_yoy_by_cohort"))


def agg_household_campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's spend before and after each campaign's start."""
    return to_report_types(
        open_model(spark, data_dir).table("agg_household_campaign_lift")
    )


def agg_promo_sales_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's weekly sales with its promotion status."""
    return to_report_types(open_model(spark, data_dir).table("agg_promo_sales_weekly"))


def catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables declared in the model documents."""
    return catalog.catalog_tables(_checked_documents(spark, data_dir))


def catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns declared in the model documents."""
    return catalog.catalog_columns(_checked_documents(spark, data_dir))


def catalog_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relationships declared in the model documents."""
    return catalog.catalog_relationships(_checked_documents(spark, data_dir))


def catalog_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures declared in the model documents, each with a category."""
    return catalog.catalog_measures(_checked_documents(spark, data_dir))


def catalog_hierarchies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hierarchy levels declared in the model documents."""
    return catalog.catalog_hierarchies(_checked_documents(spark, data_dir))


def _checked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_documents(RawTableCatalog(spark, data_dir)["model_documents"])
    report_malformed_documents(
        parsed, create_output_folder(spark, "unreadable-documents")
    )
    return parsed
