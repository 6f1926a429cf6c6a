"""Run data profiling and quality checks on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.layout import CORE_TABLES
from tillhouse.model.tables import open_model
from tillhouse.quality import checks, consistency
from tillhouse.quality.outliers import cap_outliers
from tillhouse.quality.profile import profile_columns
from tillhouse.sources.raw import RawTableCatalog
from tillhouse.sources.schemas import SOURCE_SCHEMAS


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count and range of every column in the eight raw sources."""
    raw = RawTableCatalog(spark, data_dir)
    return profile_columns({name: raw[name] for name in SOURCE_SCHEMAS})


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each raw source has one row per key."""
    return checks.check_unique_keys(RawTableCatalog(spark, data_dir))


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the days, weeks, amounts, quantities and hours in the sales fact table are in range."""
    return checks.check_value_ranges(open_model(spark, data_dir).fact_transactions)


def check_code_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw promotion codes, brands, campaign types and demographics against their allowed values."""
    return checks.check_code_domains(RawTableCatalog(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the model's fourteen relationships are many-to-one and have no orphaned rows."""
    model = open_model(spark, data_dir)
    return checks.check_relationships({name: model.table(name) for name in CORE_TABLES})


def check_source_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that weeks match days, each basket is a single trip, and mailings and redemptions match their campaigns."""
    return consistency.check_source_consistency(RawTableCatalog(spark, data_dir))


def cap_quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sales line with its quantity capped at the 99th percentile."""
    lines = open_model(spark, data_dir).fact_transactions
    return cap_outliers(lines.select("basket_id", "product_id", "quantity"), "quantity")
