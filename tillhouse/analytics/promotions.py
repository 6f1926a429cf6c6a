"""Association between sales and promotions (in-store displays and mailers)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.codes import NO_SELECTION
from tillhouse.functions.bitsets import bitset_mask, bitset_block_index
from tillhouse.functions.calendar import year_label
from tillhouse.functions.numeric import exact_mean, safe_divide, sum_or_zero
from tillhouse.model.aggregates import with_product
from tillhouse.model.facts import PRODUCT_WEEK_KEY, is_promoted
from tillhouse.operators.aggregation import attach_totals, with_total_row
from tillhouse.operators.frames import create_label_df, union_by_name
from tillhouse.operators.joins import lookup
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.scratch import materialize, create_output_folder

PROMO_TYPES = ("display", "mailer")
PRODUCT_STORE_WEEK_KEYS = ("product_id", "store_id", "week_no")


def promotion_kpis_by_year(
    sales: DataFrame,
    promotion_weeks: DataFrame,
    products: DataFrame,
    dates: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute promoted product-week counts and sales for products with a real category, overall and per year."""
    categorized_products = products.where("has_real_category")
    yearly_sales = (
        with_product(sales, categorized_products, how="left_semi")
        .groupBy("day")
        .agg(F.sum("sales_value").alias("sales"))
        .withColumn(
            "year_slicer",
            F.explode(F.array(F.lit(NO_SELECTION), year_label("day", settings))),
        )
        .groupBy("year_slicer")
        .agg(F.sum("sales").alias("total_sales"))
    )
    return promoted_weeks_by_year(
        promotion_weeks, categorized_products, dates, settings
    ).join(yearly_sales, "year_slicer", "left")


def promoted_weeks_by_year(
    promotion_weeks: DataFrame,
    products: DataFrame,
    dates: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count display and mailer product-weeks for `products` per `year_slicer`, including those with no sales.

    Promotions have a weekly grain but the calendar is daily. Each week counts once in every year
    it overlaps, so a week that spans a year boundary counts in both years.
    """
    flag_by_metric = {
        "weeks_on_display": "on_display_any_store",
        "weeks_in_mailer": "in_mailer_any_store",
    }
    weekly_counts = (
        promotion_weeks.join(products.select("product_id"), "product_id")
        .groupBy("week_no")
        .agg(
            *[F.count_if(flag).alias(metric) for metric, flag in flag_by_metric.items()]
        )
    )
    years_by_week = dates.groupBy("week_no").agg(
        F.collect_set("year_label").alias("years")
    )
    yearly_counts = (
        lookup(weekly_counts, years_by_week, ["week_no"], "left")
        .withColumn(
            "year_slicer",
            F.explode(F.array_append(F.coalesce("years", F.array()), NO_SELECTION)),
        )
        .groupBy("year_slicer")
        .agg(*[F.sum(metric).alias(metric) for metric in flag_by_metric])
    )
    slicer_values = create_label_df(
        dates.sparkSession, "year_slicer", [NO_SELECTION, *settings.year_labels()]
    )
    return slicer_values.join(yearly_counts, "year_slicer", "left").fillna(0)


def promo_effect_by_department(
    promo_sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare promoted and non-promoted product-weeks with sales, by promotion type and department.

    Best sellers are promoted more often, so `lift_ratio` is descriptive, not causal.
    """
    product_weeks = _unpivot_promo_types(
        promo_sales,
        products,
        "department",
        "on_display_any_store",
        "in_mailer_any_store",
    )
    promoted_sales = F.when(F.col("state"), F.col("sales"))
    other_sales = F.when(~F.col("state"), F.col("sales"))
    return with_total_row(
        product_weeks,
        "department",
        [
            F.count(promoted_sales).alias("promoted_weeks"),
            F.count(other_sales).alias("other_weeks"),
            sum_or_zero(promoted_sales).alias("promoted_sales"),
            sum_or_zero(other_sales).alias("other_sales"),
            exact_mean(promoted_sales).alias("promoted_mean"),
            exact_mean(other_sales).alias("other_mean"),
        ],
        within=["promo_kind"],
    ).withColumn("lift_ratio", safe_divide("promoted_mean", "other_mean"))


def promo_share_vs_sales(promo_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate product-weeks with sales by promotion type, commodity and share of stores promoting the product."""
    return (
        _unpivot_promo_types(
            promo_sales, products, "commodity_desc", "display_share", "mailer_share"
        )
        .groupBy("promo_kind", "commodity_desc", F.col("state").alias("share"))
        .agg(
            F.count("*").alias("product_weeks"),
            F.sum("sales").alias("total_sales"),
            exact_mean("sales").alias("mean_sales"),
        )
    )


def _unpivot_promo_types(
    promo_sales: DataFrame,
    products: DataFrame,
    group_col: str,
    display_col: str,
    mailer_col: str,
) -> DataFrame:
    """Unpivot the display and mailer columns into `promo_kind` and `state`, for products with a real category."""
    categorized_products = products.where("has_real_category").select(
        "product_id", group_col
    )
    value_columns = [
        F.col(display_col).alias("display"),
        F.col(mailer_col).alias("mailer"),
    ]
    return promo_sales.join(categorized_products, "product_id").unpivot(
        [group_col, "sales"], value_columns, "promo_kind", "state"
    )


def promotion_footprint(promotions: DataFrame) -> DataFrame:
    """Count rows, distinct product-weeks and distinct stores for each display and mailer code.

    The promotions feed is scanned once and materialized as a summary that encodes store IDs as bitmasks.
    """
    summary = promotions.groupBy(
        *PRODUCT_WEEK_KEY,
        *PROMO_TYPES,
        bitset_block_index("store_id").alias("store_block"),
    ).agg(
        F.count("*").alias("rows"),
        F.bit_or(bitset_mask("store_id")).alias("store_mask"),
    )
    summary = materialize(
        summary, create_output_folder(promotions.sparkSession, "promotion-codes")
    )
    code_keys = ["promo_kind", "code"]
    unpivoted = summary.unpivot(
        summary.drop(*PROMO_TYPES).columns, list(PROMO_TYPES), *code_keys
    ).fillna({"code": ""})
    product_week_counts = unpivoted.groupBy(code_keys).agg(
        F.count_distinct(*PRODUCT_WEEK_KEY).alias("product_weeks")
    )
    store_counts = (
        unpivoted.groupBy(*code_keys, "store_block")
        .agg(
            F.sum("rows").alias("rows"),
            F.bit_count(F.bit_or("store_mask")).alias("stores"),
        )
        .groupBy(code_keys)
        .agg(F.sum("rows").alias("row_count"), F.sum("stores").alias("stores"))
    )
    return attach_totals(
        product_week_counts.join(store_counts, code_keys).select(
            *code_keys, "row_count", "product_weeks", "stores"
        ),
        summary.agg(F.count_distinct(*PRODUCT_WEEK_KEY).alias("all_product_weeks")),
    )


def store_promotion_flags(promotions: DataFrame) -> DataFrame:
    """Return display and mailer flags per product, store and week."""
    return promotions.groupBy(*PRODUCT_STORE_WEEK_KEYS).agg(
        F.bool_or(is_promoted("display")).alias("on_display"),
        F.bool_or(is_promoted("mailer")).alias("in_mailer"),
    )


def any_promotion_flags(store_flags: DataFrame) -> DataFrame:
    """Flag whether each product-week had a display or mailer promotion in any store."""
    has_promotion = F.col("on_display") | F.col("in_mailer")
    return store_flags.groupBy(*PRODUCT_WEEK_KEY).agg(
        F.bool_or(has_promotion).alias("is_promoted")
    )


def store_promotion_sales(sales: DataFrame, store_flags: DataFrame) -> DataFrame:
    """Attribute each sale to the product's promotion status in the store where it was sold.

    Sales lines and flags are unioned and aggregated by product, store and week, which retains both
    promotions without sales and sales without promotions while avoiding an outer join.
    """
    product_store_weeks = (
        union_by_name(
            [
                sales.select(
                    *PRODUCT_STORE_WEEK_KEYS,
                    "sales_value",
                    "quantity",
                    F.lit(True).alias("sold"),
                ),
                store_flags,
            ]
        )
        .fillna(False)
        .groupBy(*PRODUCT_STORE_WEEK_KEYS)
        .agg(
            *[
                F.bool_or(flag).alias(flag)
                for flag in ("on_display", "in_mailer", "sold")
            ],
            F.sum("sales_value").alias("sales"),
            F.sum("quantity").alias("units"),
        )
    )
    return product_store_weeks.groupBy("store_id", "on_display", "in_mailer").agg(
        F.count("*").alias("cells"),
        F.count_if("sold").alias("sold_cells"),
        sum_or_zero("sales").alias("sales"),
        sum_or_zero("units").alias("units"),
    )
