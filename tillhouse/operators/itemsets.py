"""Exact frequent itemset mining with the Count Distribution algorithm (Agrawal and Shafer, 1996).

Itemsets grow by one item per iteration. Candidates come from a self-join of the frequent itemsets and are
never collected to the driver. Support is counted per chunk of baskets using bitmaps of its frequent items,
then summed. Unlike parallel FP-growth, no task has to hold all baskets that contain a given item.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import (
    materialize,
    create_output_folder,
    temporary_folder,
)

# Approximate upper bounds on the baskets and candidates that a task holds in memory.
BASKETS_PER_CHUNK = 250_000
CANDIDATES_PER_TASK = 200_000


def frequent_itemsets(
    purchases: DataFrame, min_support: float, min_baskets: int = 1
) -> DataFrame:
    """Return the itemsets that meet both thresholds, with ascending `items`, a `baskets` count and `support`.

    Args:
        purchases: Rows of `basket` and a 32-bit `item`. Duplicates are ignored.
    """
    spark = purchases.sparkSession
    output_dir = create_output_folder(spark, "itemsets")
    with temporary_folder(spark, "baskets") as temp_dir:
        baskets = purchases.groupBy("basket").agg(
            F.collect_set(F.col("item").cast("int")).alias("items")
        )
        baskets = materialize(baskets, temp_dir)
        num_baskets = baskets.count()
        num_chunks = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(num_baskets / BASKETS_PER_CHUNK),
        )
        is_frequent = F.col("baskets") >= max(
            1, min_baskets, math.ceil(Fraction(str(min_support)) * num_baskets)
        )

        item_counts = (
            baskets.select(F.explode("items").alias("item"))
            .groupBy("item")
            .agg(F.count("*").alias("baskets"))
        )
        itemsets_by_size = [
            materialize(
                item_counts.where(is_frequent).select(
                    F.array("item").alias("items"), "baskets"
                ),
                output_dir,
            )
        ]
        frequent_items = itemsets_by_size[0].select(F.col("items")[0].alias("item"))
        bitmaps = materialize(
            lookup(
                _build_item_bitmaps(baskets, num_chunks),
                frequent_items,
                ["item"],
                "left_semi",
            ),
            temp_dir,
        )
        while num_candidates := (
            candidates := materialize(
                _generate_candidates(itemsets_by_size[-1]), temp_dir
            )
        ).count():
            support_counts = _count_support(
                candidates,
                bitmaps,
                num_chunks,
                math.ceil(num_candidates / CANDIDATES_PER_TASK),
            )
            itemsets_by_size.append(
                materialize(support_counts.where(is_frequent), output_dir)
            )
    return union_by_name(itemsets_by_size).withColumn(
        "support", F.col("baskets") / num_baskets
    )


def _generate_candidates(itemsets: DataFrame) -> DataFrame:
    """Return the union of each pair of frequent itemsets that differ only in their last item."""
    prefix_and_last = itemsets.select(
        F.slice("items", 1, F.size("items") - 1), F.element_at("items", -1)
    )
    pairs = (
        prefix_and_last.toDF("start", "low")
        .join(prefix_and_last.toDF("start", "high"), "start")
        .where("low < high")
    )
    return pairs.select(F.concat("start", F.array("low", "high")).alias("items"))


def _build_item_bitmaps(baskets: DataFrame, num_chunks: int) -> DataFrame:
    """Build a `holders` bitmap per `chunk` and `item`, with one bit for each basket in the chunk."""

    def build_chunk_bitmaps(chunk_table: pa.Table) -> pa.Table:
        item_lists = chunk_table["items"].combine_chunks()
        items, item_indices = np.unique(
            item_lists.flatten().to_numpy(), return_inverse=True
        )
        item_baskets = item_lists.value_parent_indices().to_numpy().astype(np.uint64)
        bitmaps = np.zeros((len(items), len(item_lists) // 64 + 1), np.uint64)
        np.bitwise_or.at(
            bitmaps,
            (item_indices, item_baskets // 64),
            np.uint64(1) << item_baskets % 64,
        )
        chunk_ids = pa.repeat(chunk_table["chunk"][0], len(items))
        item_baskets = pa.array(map(np.ndarray.tobytes, bitmaps), pa.binary())
        return pa.table({"chunk": chunk_ids, "item": items, "holders": item_baskets})

    chunked = baskets.select(
        F.pmod(F.hash("basket"), F.lit(num_chunks)).alias("chunk"), "items"
    )
    return chunked.groupBy("chunk").applyInArrow(
        build_chunk_bitmaps, "chunk int, item int, holders binary"
    )


def _count_support(
    candidates: DataFrame, bitmaps: DataFrame, num_chunks: int, num_batches: int
) -> DataFrame:
    """Count the `baskets` that contain each candidate. A task checks one candidate batch against one chunk."""

    def count_batch_support(
        candidate_table: pa.Table, bitmap_table: pa.Table
    ) -> pa.Table:
        bitmap_by_item = {
            row["item"]: np.frombuffer(row["holders"], np.uint64)
            for row in bitmap_table.to_pylist()
        }

        def count_baskets(items: list[int]) -> int:
            if not bitmap_by_item.keys() >= set(items):
                return 0
            return np.bitwise_count(
                np.bitwise_and.reduce([bitmap_by_item[item] for item in items])
            ).sum()

        counts = np.fromiter(
            map(count_baskets, candidate_table["items"].to_pylist()), np.int64
        )
        return pa.table({"items": candidate_table["items"], "baskets": counts})

    batch_id = F.pmod(F.hash("items"), F.lit(num_batches)).alias("lot")
    replicated_candidates = candidates.select(
        F.explode(F.sequence(F.lit(0), F.lit(num_chunks - 1))).alias("chunk"),
        batch_id,
        "items",
    )
    replicated_bitmaps = bitmaps.withColumn(
        "lot", F.explode(F.sequence(F.lit(0), F.lit(num_batches - 1)))
    )
    cogrouped = replicated_candidates.groupBy("chunk", "lot").cogroup(
        replicated_bitmaps.groupBy("chunk", "lot")
    )
    partial_counts = cogrouped.applyInArrow(
        count_batch_support, "items array<int>, baskets long"
    )
    return partial_counts.groupBy("items").agg(F.sum("baskets").alias("baskets"))
