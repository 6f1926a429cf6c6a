"""A common interface to the model's tables, whether read from storage or derived on demand from raw data."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.codes import DEMOGRAPHIC_COLUMNS
from tillhouse.model import aggregates, dimensions, facts
from tillhouse.model.layout import AGGREGATE_TABLES, CORE_TABLES, sales_partition_range
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.files import join_path, exists, read_marker
from tillhouse.sources.raw import RawTableCatalog, RawTables
from tillhouse.sources.tables import (
    PARTITION_COLUMN,
    IncompleteTableError,
    is_table_complete,
    read_table,
    get_build_id,
)

# Marker file in a model folder that records the latest build and its progress.
BUILD_MARKER = "_build.json"


class StaleModelError(IncompleteTableError):
    """Raised when rows were merged into the stored sales table but downstream tables have not been refreshed."""


class Model:
    """The eleven core tables and their aggregates, exposed as lazy DataFrames.

    Two narrow views of `dim_household` let analyses on raw data avoid reading unneeded sources:
    `household_spend` has the columns derived from sales, and `surveyed_households` has the
    demographics of households that reported an age.
    """

    dim_date: DataFrame
    dim_household: DataFrame
    dim_product: DataFrame
    dim_store: DataFrame
    dim_campaign: DataFrame
    dim_coupon: DataFrame
    fact_transactions: DataFrame
    fact_causal_weekly: DataFrame
    fact_coupon_redemption: DataFrame
    fact_campaign_received: DataFrame
    bridge_coupon_product: DataFrame
    household_spend: DataFrame
    surveyed_households: DataFrame

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = spark
        self.settings = settings

    def table(self, name: str) -> DataFrame:
        """Return a core or aggregate table by name."""
        if name in CORE_TABLES:
            return getattr(self, name)
        if name in AGGREGATE_TABLES:
            return self.derive_aggregate(name)
        raise KeyError(f"the model has no table {name!r}")

    def sales_between(self, first_day: int, last_day: int) -> DataFrame:
        """Return sales in the inclusive day range, scanning as little of the table as possible."""
        return self.fact_transactions.where(F.col("day").between(first_day, last_day))

    def register_views(self) -> None:
        """Register each table as a temporary view of the same name for use in `spark.sql`."""
        for name in CORE_TABLES + AGGREGATE_TABLES:
            self.table(name).createOrReplaceTempView(name)

    def derive_aggregate(self, name: str) -> DataFrame:
        """Compute an aggregate from the core tables, ignoring any stored copy."""
        sales = self.fact_transactions
        if name == "agg_promo_sales_weekly":
            return aggregates.agg_promo_sales_weekly(sales, self.fact_causal_weekly)
        if name == "agg_household_campaign_lift":
            return aggregates.agg_household_campaign_lift(
                sales,
                self.household_spend,
                self.dim_campaign,
                self.fact_campaign_received,
                self.settings,
            )
        cohort_builders = {
            "agg_commodity_cohort_yoy": aggregates.agg_commodity_cohort_yoy,
            "agg_dept_yoy_by_cohort": aggregates.agg_dept_yoy_by_cohort,
        }
        return cohort_builders[name](sales, self.dim_product, self.settings)


class DerivedModel(Model):
    """A model whose tables are lazy query plans over the raw tables; nothing is persisted."""

    def __init__(
        self, spark: SparkSession, raw: RawTables, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(spark, settings)
        self.raw = raw

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.spark, self.settings)

    @cached_property
    def dim_household(self) -> DataFrame:
        sources = (
            "transaction_data",
            "hh_demographic",
            "campaign_table",
            "coupon_redempt",
        )
        return dimensions.dim_household(
            *[self.raw[name] for name in sources], self.settings
        )

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensions.dim_product(self.raw["product"])

    @cached_property
    def dim_store(self) -> DataFrame:
        return dimensions.dim_store(
            self.raw["transaction_data"], self.raw["causal_data"]
        )

    @cached_property
    def dim_campaign(self) -> DataFrame:
        return dimensions.dim_campaign(self.raw["campaign_desc"], self.settings)

    @cached_property
    def dim_coupon(self) -> DataFrame:
        return dimensions.dim_coupon(self.raw["coupon"], self.raw["coupon_redempt"])

    @cached_property
    def fact_transactions(self) -> DataFrame:
        return facts.fact_transactions(self.raw["transaction_data"])

    @cached_property
    def fact_causal_weekly(self) -> DataFrame:
        return facts.fact_causal_weekly(self.raw["causal_data"])

    @cached_property
    def fact_coupon_redemption(self) -> DataFrame:
        return facts.fact_coupon_redemption(self.raw["coupon_redempt"])

    @cached_property
    def fact_campaign_received(self) -> DataFrame:
        return facts.fact_campaign_received(self.raw["campaign_table"])

    @cached_property
    def bridge_coupon_product(self) -> DataFrame:
        return facts.bridge_coupon_product(self.raw["coupon"])

    @cached_property
    def household_spend(self) -> DataFrame:
        return dimensions.household_spend(self.raw["transaction_data"], self.settings)

    @cached_property
    def surveyed_households(self) -> DataFrame:
        return _select_demographics(
            dimensions.clean_demographics(self.raw["hh_demographic"])
        )


class StoredModel(Model):
    """A model read from the build output in `folder`, using that build's settings.

    Raises `IncompleteTableError` if a core table is missing, or if the latest build was interrupted
    and may have left a mix of old and new tables. Raises `StaleModelError` if sales were merged and
    the model has not been refreshed since, unless `refreshing` is true.
    """

    def __init__(
        self, spark: SparkSession, folder: str, refreshing: bool = False
    ) -> None:
        self.folder = folder
        self.build_id, settings = load_completed_build(spark, folder)
        super().__init__(spark, settings)
        if incomplete := [
            name
            for name in CORE_TABLES
            if not is_table_complete(spark, join_path(folder, name))
        ]:
            raise IncompleteTableError(
                f"these tables of {folder} are missing or half written: {', '.join(incomplete)}"
            )
        if (
            not refreshing
            and get_build_id(spark, join_path(folder, "fact_transactions"))
            != self.build_id
        ):
            raise StaleModelError(
                f"lines were merged into the sales of {folder}, and it is not refreshed yet"
            )

    def __getattr__(self, name: str) -> DataFrame:
        """Load a core table lazily on first access, because file listing is slow for large tables."""
        if name not in CORE_TABLES:
            raise AttributeError(name)
        setattr(self, name, read_table(self.spark, join_path(self.folder, name)))
        return getattr(self, name)

    @cached_property
    def household_spend(self) -> DataFrame:
        return self.dim_household.select("household_key", *dimensions.SPEND_COLUMNS)

    @cached_property
    def surveyed_households(self) -> DataFrame:
        return _select_demographics(self.dim_household)

    def sales_between(self, first_day: int, last_day: int) -> DataFrame:
        """Return sales in the inclusive day range, using partition pruning to skip other periods."""
        sales = read_table(
            self.spark, join_path(self.folder, "fact_transactions"), with_partition=True
        )
        partition_filter = F.col(PARTITION_COLUMN).between(
            *sales_partition_range(first_day, last_day, self.settings)
        )
        return sales.where(
            partition_filter & F.col("day").between(first_day, last_day)
        ).drop(PARTITION_COLUMN)

    def derive_aggregate(self, name: str) -> DataFrame:
        """Compute an aggregate, reusing the trends stored in `dim_household` for the cohort aggregates."""
        if name not in ("agg_commodity_cohort_yoy", "agg_dept_yoy_by_cohort"):
            return super().derive_aggregate(name)
        inputs = (
            self.fact_transactions,
            self.dim_product,
            self.settings,
            self.dim_household,
        )
        return aggregates.split_cohort_years(aggregates.category_cohort_years(*inputs))[
            name
        ]

    def table(self, name: str) -> DataFrame:
        """Return a table by name, reading an aggregate from storage if its build ID matches the core tables."""
        path = join_path(self.folder, name)
        if name in AGGREGATE_TABLES and get_build_id(self.spark, path) == self.build_id:
            return read_table(self.spark, path)
        return super().table(name)


def open_model(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> Model:
    """Open the stored model in `folder`, or derive one from its raw tables using `settings` if no build exists."""
    if not exists(spark, join_path(folder, BUILD_MARKER)):
        return DerivedModel(spark, RawTableCatalog(spark, folder), settings)
    return StoredModel(spark, folder)


def load_completed_build(spark: SparkSession, folder: str) -> tuple[str, Settings]:
    """Return the ID and settings of the latest build in `folder`. Raise unless it wrote all core tables."""
    build = read_marker(spark, join_path(folder, BUILD_MARKER))
    if build is None or not build["core_finished"]:
        raise IncompleteTableError(
            f"{folder} holds no finished build of the core model"
        )
    # Builds that don't record `basket_buckets` wrote one partition per period.
    return build["build_id"], Settings.from_text(
        {"basket_buckets": "1", **build["settings"]}
    )


def _select_demographics(households: DataFrame) -> DataFrame:
    return households.where("has_demographics").select(
        "household_key", *DEMOGRAPHIC_COLUMNS
    )
