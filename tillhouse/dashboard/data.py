"""Slicer logic and the intermediate aggregates shared by the dashboard pages."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.marketing import observed_campaigns
from tillhouse.codes import NO_SELECTION, TRENDS, UNKNOWN
from tillhouse.functions.calendar import is_observed, period_index, year_label
from tillhouse.functions.numeric import safe_divide, sum_or_zero, sum_where
from tillhouse.model.aggregates import assign_category_ids, with_product
from tillhouse.model.facts import PRODUCT_WEEK_KEY
from tillhouse.model.tables import Model
from tillhouse.operators.aggregation import align_aggregates
from tillhouse.operators.joins import lookup, membership_flag
from tillhouse.operators.sizing import broadcast_if_enabled, repartition_by_size
from tillhouse.session import run_concurrently
from tillhouse.settings import DAYS_PER_WEEK
from tillhouse.sources.scratch import materialize

SLICER_COLUMNS = ("year_slicer", "trend_slicer")
PROFILE_COLUMNS = ("income_desc", "hh_comp_desc", "age_desc")


class DashboardData:
    """Aggregates of `model` that retain `year_label` and `hh_trend`, so the slicers can filter them.

    The aggregates are evaluated lazily. Call `store_summaries` before building many tables from them.
    """

    def __init__(self, model: Model) -> None:
        self.model = model

    def store_summaries(self, folder: str) -> None:
        """Materialize the sales aggregates in `folder` and point the cached properties at the results."""
        names = (
            "household_years",
            "weekly_sales",
            "category_sales",
            "surveyed_baskets",
            "promotion_sales",
        )
        summary_dfs = [getattr(self, name) for name in names]
        materialized_dfs = run_concurrently(
            self.model.spark, lambda df: materialize(df, folder), summary_dfs
        )
        vars(self).update(zip(names, materialized_dfs))

    def under_slicers(self, df: DataFrame, ignoring: str | None = None) -> DataFrame:
        """Explode each row into one row per matching slicer state, at most four when both slicers apply.

        A slicer applies if `df` has its column, `year_label` or `hh_trend`, and that column isn't
        `ignoring`. Otherwise the row matches every option of that slicer.
        """
        slicer_options = {
            "year_label": self.model.settings.year_labels(),
            "hh_trend": TRENDS,
        }
        for slicer, (column, options) in zip(SLICER_COLUMNS, slicer_options.items()):
            matching_options = (
                [F.col(column)]
                if column in df.columns and column != ignoring
                else map(F.lit, options)
            )
            df = df.withColumn(
                slicer, F.explode(F.array(F.lit(NO_SELECTION), *matching_options))
            )
        return df.dropna(subset=SLICER_COLUMNS).select(
            *SLICER_COLUMNS, *df.columns[: -len(SLICER_COLUMNS)]
        )

    def per_state(
        self, df: DataFrame, *by: str, ignoring: str | None = None, **aggregates: Column
    ) -> DataFrame:
        """Group `df` by slicer state and the `by` columns, and compute the named aggregates."""
        grouped = self.under_slicers(df, ignoring).groupBy(*SLICER_COLUMNS, *by)
        return grouped.agg(*[expr.alias(name) for name, expr in aggregates.items()])

    def both_years(self, df: DataFrame, *by: str) -> DataFrame:
        """Compute `sales_y1` and `sales_y2` per slicer state and `by`, ignoring the year slicer."""
        yearly_sums = {
            f"sales_y{year}": sum_where("sales", F.col("year_label") == f"Y{year}")
            for year in (1, 2)
        }
        totals_df = df.groupBy(*sorted({"hh_trend", *by})).agg(
            *[expr.alias(name) for name, expr in yearly_sums.items()]
        )
        return self.per_state(
            totals_df, *by, **{name: F.sum(name) for name in yearly_sums}
        )

    def spend_per_household(self, df: DataFrame, *by: str) -> DataFrame:
        """Aggregate `household_years` rows into household count, sales and mean spend per slicer state and `by`."""
        household_count = F.count_distinct("household_key")
        sales = F.sum("sales")
        mean_spend = safe_divide(sales, household_count)
        return self.per_state(
            df,
            *by,
            active_households=household_count,
            total_sales=sales,
            spend_per_household=mean_spend,
        )

    def cards(self, *metric_dfs: DataFrame) -> DataFrame:
        """Combine `per_state` results into one row for every slicer state, filling missing counts with 0."""
        all_states_df = self.under_slicers(
            self.model.spark.range(1, numPartitions=1)
        ).select(*SLICER_COLUMNS)
        combined_df = align_aggregates([all_states_df, *metric_dfs], SLICER_COLUMNS)
        return combined_df.fillna(
            0, [name for name, dtype in combined_df.dtypes if dtype == "bigint"]
        )

    @cached_property
    def observed_mailings(self) -> DataFrame:
        """Mailings of campaigns that end within the observation period, with `campaign_type`."""
        campaigns_df = observed_campaigns(self.model.dim_campaign).select(
            "campaign", "campaign_type"
        )
        return lookup(self.model.fact_campaign_received, campaigns_df, ["campaign"])

    @cached_property
    def household_years(self) -> DataFrame:
        """`sales` per household and `year_label`, with the household attributes used by the pages."""
        totals_df = self._lines.groupBy("household_key", "year_label").agg(_sales())
        return totals_df.join(self._households, "household_key")

    @cached_property
    def weekly_sales(self) -> DataFrame:
        """Sales and active households per slicer state and calendar week."""
        settings = self.model.settings
        household_weeks_df = (
            self._lines.where(is_observed("day", settings))
            .groupBy(
                "household_key",
                "year_label",
                period_index("day", DAYS_PER_WEEK).alias("week_no"),
            )
            .agg(_sales())
        )
        return self.per_state(
            household_weeks_df.join(self._households, "household_key"),
            "week_no",
            total_sales=F.sum("sales"),
            active_households=F.count_distinct("household_key"),
            exposed_sales=sum_where("sales", F.col("exposed")),
            unexposed_sales=sum_where("sales", ~F.col("exposed")),
        )

    @cached_property
    def category_sales(self) -> DataFrame:
        """`sales` per year, trend, household profile and category; the row count doesn't grow with data volume."""
        category_cols = ("department", "commodity_desc", "has_real_category")
        products_df, categories_df = assign_category_ids(
            self.model.dim_product, category_cols
        )
        group_cols = ("household_key", "year_label", "category_no")
        profile_cols = ("year_label", "hh_trend", "has_demographics", *PROFILE_COLUMNS)
        lines_df = with_product(
            self._lines, products_df, "category_no", how="left"
        ).select(*group_cols, "sales_value")
        spend_df = (
            repartition_by_size(lines_df, *group_cols)
            .groupBy(*group_cols)
            .agg(_sales())
            .join(self._households, "household_key")
        )
        return (
            repartition_by_size(
                spend_df.select(*profile_cols, "category_no", "sales"),
                *profile_cols,
                "category_no",
            )
            .join(broadcast_if_enabled(categories_df), "category_no", "left")
            .fillna({"department": UNKNOWN, "has_real_category": False})
            .groupBy(*profile_cols, *category_cols)
            .agg(_sales("sales"))
        )

    @cached_property
    def trips(self) -> DataFrame:
        """`sales` per basket, household and `year_label`."""
        return self._lines.groupBy("basket_id", "household_key", "year_label").agg(
            _sales()
        )

    @cached_property
    def surveyed_baskets(self) -> DataFrame:
        """`sales` per basket, year, trend and household composition, for surveyed households only."""
        surveyed_df = self._households.where("has_demographics").select(
            "household_key", "hh_trend", "hh_comp_desc"
        )
        return lookup(self.trips, surveyed_df, ["household_key"]).drop("household_key")

    @cached_property
    def promotion_sales(self) -> DataFrame:
        """`product_weeks` with sales and their `sales` per slicer state, real category and promotion status.

        A product-week counts once in each slicer state in which it has a sale. Flagging its first row
        overall, per year and per trend makes this distinct count additive, which avoids exploding
        every product-week across slicer states.
        """
        group_cols = (
            "department",
            "commodity_desc",
            "on_display_any_store",
            "in_mailer_any_store",
            "display_share",
        )
        filter_cols = ("year_label", "hh_trend")

        def is_first_row(*partition_cols: str) -> Column:
            return (
                F.row_number().over(
                    Window.partitionBy(*PRODUCT_WEEK_KEY, *partition_cols).orderBy(
                        *filter_cols
                    )
                )
                == 1
            )

        first_row_flags = {
            "first": is_first_row(),
            "first_in_year": is_first_row("year_label"),
            "first_in_trend": is_first_row("hh_trend"),
        }
        lines_df = lookup(
            self._lines,
            self.model.household_spend.select("household_key", "hh_trend"),
            ["household_key"],
        )
        totals_df = (
            repartition_by_size(
                lines_df.select(*PRODUCT_WEEK_KEY, *filter_cols, "sales_value"),
                *PRODUCT_WEEK_KEY,
            )
            .groupBy(*PRODUCT_WEEK_KEY, *filter_cols)
            .agg(_sales())
            .withColumns(first_row_flags)
            .join(self.model.fact_causal_weekly, list(PRODUCT_WEEK_KEY), "left")
            .join(self.model.dim_product.where("has_real_category"), "product_id")
            .fillna(
                {
                    "on_display_any_store": False,
                    "in_mailer_any_store": False,
                    "display_share": 0,
                }
            )
            .groupBy(*group_cols, *filter_cols, *first_row_flags)
            .agg(F.count("*").alias("rows"), _sales("sales"))
        )
        no_year_filter, no_trend_filter = (
            F.col(slicer) == NO_SELECTION for slicer in SLICER_COLUMNS
        )
        is_counted = (
            F.when(no_year_filter & no_trend_filter, F.col("first"))
            .when(no_trend_filter, F.col("first_in_year"))
            .when(no_year_filter, F.col("first_in_trend"))
            .otherwise(True)
        )
        product_weeks = sum_or_zero("rows", is_counted)
        return self.per_state(
            totals_df,
            *group_cols,
            product_weeks=product_weeks,
            sales=sum_or_zero("sales"),
        )

    @cached_property
    def _lines(self) -> DataFrame:
        return self.model.fact_transactions.withColumn(
            "year_label", year_label("day", self.model.settings)
        )

    @cached_property
    def _households(self) -> DataFrame:
        household_cols = (
            "household_key",
            "hh_trend",
            "has_demographics",
            *PROFILE_COLUMNS,
            "received_any_campaign",
        )
        households_df = self.model.dim_household.select(*household_cols)
        return membership_flag(
            households_df, self.observed_mailings, ["household_key"], "exposed"
        )


def _sales(amount_col: str = "sales_value") -> Column:
    return F.sum(amount_col).alias("sales")
