"""Running aggregates with exact distinct counts, upserted into a target table after each batch.

Streaming queries don't support `count_distinct`. Baskets and households are deduplicated within each
group and then counted. Stores, of which a product-week has many, are tracked as bitmasks. In both
cases state is partitioned by group and ID, so a hot key is never held as a single growing set.
State grows with the number of distinct IDs; on a cluster, use the RocksDB state store.

Updated rows contain totals, not increments, so writing a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.calendar import is_observed, period_index
from tillhouse.functions.trend import classify_trend
from tillhouse.model.dimensions import spend_and_tenure
from tillhouse.model.facts import (
    PRODUCT_WEEK_KEY,
    store_blocks,
    weekly_from_store_blocks,
)
from tillhouse.model.layout import week_partition
from tillhouse.operators.frames import collect_bounded, union_by_name
from tillhouse.operators.joins import semi_join
from tillhouse.settings import DEFAULT_SETTINGS, DAYS_PER_WEEK, Settings
from tillhouse.sources.files import join_path
from tillhouse.sources.scratch import materialize, temporary_folder
from tillhouse.sources.tables import PARTITION_COLUMN, read_table
from tillhouse.sources.upsert import KeyedTable
from tillhouse.streaming.feeds import start_sink

# To mitigate skew, a household's weekly lines are deduplicated in this many salt buckets before the final pass.
_HOUSEHOLD_SALT_BUCKETS = 256


def maintain_weekly_sales(
    lines: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain total sales and counts of lines, baskets and active households per calendar week."""
    keys = ["week_no"]
    observed_df = lines.where(is_observed("day", settings)).withColumn(
        "week_no", period_index("day", DAYS_PER_WEEK)
    )
    salted_df = observed_df.withColumn(
        "salt", F.pmod(F.hash("basket_id"), F.lit(_HOUSEHOLD_SALT_BUCKETS))
    )
    events = union_by_name(
        [
            observed_df.select(*keys, "day", "sales_value"),
            _deduplicate_ids_per_group(observed_df, keys, "basket_id"),
            _deduplicate_ids_per_group(
                _deduplicate_ids_per_group(salted_df, [*keys, "salt"], "household_key"),
                keys,
                "household_key",
            ),
        ]
    )
    weekly_sales = events.groupBy(keys).agg(
        F.count("day").alias("line_count"),
        F.sum("sales_value").alias("total_sales"),
        F.count("basket_id").alias("total_baskets"),
        F.count("household_key").alias("active_households"),
    )

    def upsert_batch(changes: DataFrame, _batch_id: int) -> None:
        KeyedTable(changes.sparkSession, table_path, keys, F.lit(0)).upsert(changes)

    return start_sink(weekly_sales, upsert_batch, table_path, checkpoint_dir, interval)


def maintain_household_trend(
    lines: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
    buckets: int = 8,
) -> StreamingQuery:
    """Maintain each household's yearly spend, trend, basket count and tenure.

    Each batch appends only the updated households to the change log, which is periodically compacted
    into the table's hash buckets. `buckets` must not change between runs.
    """
    keys = ["household_key"]
    households = (
        union_by_name(
            [
                lines.select(*keys, "day", "sales_value"),
                _deduplicate_ids_per_group(lines, keys, "basket_id"),
            ]
        )
        .groupBy(keys)
        .agg(*spend_and_tenure(settings), F.count("basket_id").alias("basket_count"))
        .withColumn("hh_trend", classify_trend("spend_y1", "spend_y2", settings))
        .select(
            *keys,
            "spend_y1",
            "spend_y2",
            "hh_trend",
            "basket_count",
            "first_day",
            "last_day",
        )
    )
    bucket = F.pmod(F.hash(*keys), F.lit(buckets))

    def append_batch(changes: DataFrame, _batch_id: int) -> None:
        KeyedTable(changes.sparkSession, table_path, keys, bucket).append(changes)

    return start_sink(households, append_batch, table_path, checkpoint_dir, interval)


def maintain_causal_weekly(
    promotions: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `fact_causal_weekly`. A duplicate input key counts as an additional row, not an update.

    The state is one bitmask per block of 64 stores. Updated blocks are upserted into an auxiliary table,
    from which the affected product-weeks are re-aggregated.
    """
    partition = week_partition(settings)
    blocks_path = join_path(table_path, "_stream", "store_blocks")

    def upsert_batch(changes: DataFrame, _batch_id: int) -> None:
        spark = changes.sparkSession
        with temporary_folder(spark, "changed-blocks") as temp_dir:
            changes = materialize(changes, temp_dir)
            KeyedTable(
                spark, blocks_path, [*PRODUCT_WEEK_KEY, "store_block"], partition
            ).upsert(changes)
            affected_partitions = [
                partition_id
                for (partition_id,) in collect_bounded(
                    changes.select(partition).distinct(), "periods"
                )
            ]
            blocks_df = read_table(spark, blocks_path, with_partition=True).where(
                F.col(PARTITION_COLUMN).isin(affected_partitions)
            )
            weekly_df = weekly_from_store_blocks(
                semi_join(blocks_df, changes, PRODUCT_WEEK_KEY)
            )
            KeyedTable(spark, table_path, PRODUCT_WEEK_KEY, partition).upsert(weekly_df)

    return start_sink(
        store_blocks(promotions), upsert_batch, table_path, checkpoint_dir, interval
    )


def _deduplicate_ids_per_group(
    df: DataFrame, group_columns: Sequence[str], id_column: str
) -> DataFrame:
    return df.select(*group_columns, id_column).dropDuplicates()
