"""Market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model.aggregates import with_product
from tillhouse.operators.aggregation import attach_totals
from tillhouse.operators.frames import collect_bounded
from tillhouse.operators.itemsets import frequent_itemsets


def frequent_commodity_sets(
    sales: DataFrame,
    products: DataFrame,
    min_support: float = 0.01,
    min_baskets: int = 10,
) -> DataFrame:
    """Return all frequent itemsets of two or more commodities, excluding placeholder categories.

    `lift` is the itemset's support divided by its expected support if the commodities were independent.
    """
    categorized = products.where("has_real_category")
    commodity_names = sorted(
        row[0]
        for row in collect_bounded(
            categorized.select("commodity_desc").distinct(), "commodities"
        )
    )
    labels = F.lit(commodity_names).cast("array<string>")
    indexed_products = categorized.withColumn(
        "item", F.array_position(labels, F.col("commodity_desc")) - 1
    )
    basket_items = with_product(sales, indexed_products, "item").select(
        F.col("basket_id").alias("basket"), "item"
    )
    itemsets = frequent_itemsets(basket_items, min_support, min_baskets)

    support_entry = F.struct(F.col("items")[0], "support")
    item_supports = itemsets.where(F.size("items") == 1).agg(
        F.map_from_entries(F.collect_list(support_entry)).alias("support_of")
    )
    expected_support = F.aggregate(
        "items", F.lit(1.0), lambda acc, item: acc * F.col("support_of")[item]
    )
    return attach_totals(itemsets.where(F.size("items") >= 2), item_supports).select(
        F.array_join(
            F.transform("items", lambda item: F.get(labels, item)), " | "
        ).alias("commodities"),
        F.size("items").cast("long").alias("set_size"),
        "baskets",
        "support",
        (F.col("support") / expected_support).alias("lift"),
    )
