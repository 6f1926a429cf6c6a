"""Write the findings report: a single nested JSON file containing the key metrics.

Every topic is an aggregate bounded by a code list or a top-k limit, so its size is independent of data volume.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics import (
    categories,
    demographics,
    households,
    lift,
    marketing,
    promotions,
)
from tillhouse.analytics.sales import headline_kpis
from tillhouse.measures import slice_measures
from tillhouse.model.layout import CORE_TABLES
from tillhouse.model.tables import Model
from tillhouse.operators.frames import to_report_types, collect_bounded
from tillhouse.quality.checks import check_relationships, check_value_ranges
from tillhouse.quality.targets import TARGET_SCHEMA, targets_from_tables
from tillhouse.session import run_concurrently
from tillhouse.sources.files import write_text

Topics = dict[str, dict[str, Callable[[], DataFrame]]]

NUM_TOP_COMMODITIES = 5


def publish_findings(
    model: Model, path: str, raw_promotions: DataFrame | None = None
) -> dict:
    """Write the findings report to `path` and return it as `{section: {topic: [entry, ...]}}`.

    Args:
        raw_promotions: The raw store-level promotions. The model doesn't store promotion codes, so the
            codes in use are reported only if this is provided.
    """
    sections = _build_topics(model)
    if raw_promotions is not None:
        sections["promotions"]["codes"] = lambda: promotions.promotion_footprint(
            raw_promotions
        )
    topic_keys = [
        (section, topic) for section, topics in sections.items() for topic in topics
    ]

    def collect_entries(topic_key: tuple[str, str]) -> list[dict]:
        section, topic = topic_key
        rows = collect_bounded(
            to_report_types(sections[section][topic]()), f"entries on {topic}"
        )
        return [
            row.asDict()
            for row in sorted(
                rows, key=lambda row: [(value is None, value) for value in row]
            )
        ]

    document = {section: {} for section in sections}
    for (section, topic), entries in zip(
        topic_keys, run_concurrently(model.spark, collect_entries, topic_keys)
    ):
        document[section][topic] = entries
    write_text(
        model.spark, path, json.dumps(document, indent=2, ensure_ascii=False) + "\n"
    )
    return document


def read_findings(spark: SparkSession, path: str) -> DataFrame:
    """Read a findings report, flattened to `section`, `topic`, `entry_no`, `field` and a string `value`."""
    document = F.from_json(
        "value", "map<string, map<string, array<map<string, string>>>>"
    )
    return (
        spark.read.text(path, wholetext=True)
        .select(F.explode(document).alias("section", "topics"))
        .select("section", F.explode("topics").alias("topic", "entries"))
        .select("section", "topic", F.posexplode("entries").alias("place", "entry"))
        .withColumn("entry_no", F.col("place").cast("long") + 1)
        .select(
            "section", "topic", "entry_no", F.explode("entry").alias("field", "value")
        )
    )


def read_load_targets(spark: SparkSession, path: str) -> DataFrame:
    """Read the load targets from a findings report, in the format `validate_model` expects."""
    schema = f"load_targets struct<checks: array<struct<{TARGET_SCHEMA}>>>"
    document = spark.read.json(path, schema, multiLine=True, mode="FAILFAST")
    return document.select(F.inline("load_targets.checks"))


def _build_topics(model: Model) -> Topics:
    sales = model.fact_transactions
    products = model.dim_product
    spend = model.household_spend
    campaigns = model.dim_campaign
    mailings = model.fact_campaign_received
    surveyed = model.surveyed_households
    core_tables = {name: model.table(name) for name in CORE_TABLES}

    def get_top_winners_and_losers() -> DataFrame:
        ranked = categories.category_winners_and_losers(
            model.table("agg_commodity_cohort_yoy"), k=NUM_TOP_COMMODITIES
        )
        return ranked.where(F.least("winner_rank", "loser_rank") <= NUM_TOP_COMMODITIES)

    return {
        "load_targets": {
            "checks": lambda: targets_from_tables(core_tables),
            "ranges": lambda: check_value_ranges(sales),
        },
        "headline": {
            "totals": lambda: headline_kpis(sales, model.settings),
            "year_over_year": lambda: slice_measures(
                model, ["sales_y1", "sales_y2", "yoy_growth"]
            ),
        },
        "cohorts": {"trends": lambda: households.trend_cohort_profile(spend)},
        "marketing": {
            "funnel": lambda: marketing.marketing_kpis(
                sales, campaigns, mailings, model.fact_coupon_redemption
            ),
            "raw_comparison": lambda: marketing.exposure_comparison(
                model.dim_household
            ),
            "diff_in_diff": lambda: lift.diff_in_diff(
                sales, campaigns, mailings, model.settings
            ),
            "portfolio": lambda: marketing.campaign_type_summary(
                sales, campaigns, mailings
            ),
        },
        "demographics": {
            "coverage": lambda: demographics.demographic_kpis(sales, surveyed),
            "answers": lambda: demographics.spend_by_demographic(sales, surveyed),
        },
        "categories": {
            "top_departments": lambda: categories.department_concentration(
                sales, products
            ),
            "top_commodities": lambda: categories.top_commodities(sales, products),
            "winners_and_losers": get_top_winners_and_losers,
            "catalog": lambda: categories.product_catalog_profile(products, sales),
        },
        "promotions": {
            "product_weeks": lambda: promotions.promotion_kpis_by_year(
                sales,
                model.fact_causal_weekly,
                products,
                model.dim_date,
                model.settings,
            ),
            "raw_comparison": lambda: promotions.promo_effect_by_department(
                model.table("agg_promo_sales_weekly"), products
            ).where("is_total"),
        },
        "data_quality": {
            "overrunning_campaigns": lambda: campaigns.where(
                "extends_past_observation"
            ),
            "broken_relationships": lambda: check_relationships(core_tables).where(
                ~F.col("passed")
            ),
        },
    }
