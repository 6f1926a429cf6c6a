"""Keep `agg_promo_sales_weekly` up to date as loads of sales and promotion rows arrive, late or not.

Distinct baskets and stores can't be added across loads. So each load is kept as a summary that can
be combined with the others, and the product-weeks that it touches are recomputed from those. A load
replaces its own summary, which makes it safe to apply again, with corrections or after a stop.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model import facts
from tillhouse.model.aggregates import agg_promo_sales_weekly
from tillhouse.model.facts import PRODUCT_WEEK_KEY
from tillhouse.model.layout import week_partition
from tillhouse.operators.frames import collect_bounded, create_literal_df, union_by_name
from tillhouse.operators.sizing import fits_broadcast, repartition_by_size
from tillhouse.session import run_concurrently
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.files import join_path, list_entry_names
from tillhouse.sources.schemas import SOURCE_SCHEMAS
from tillhouse.sources.tables import (
    PARTITION_COLUMN,
    is_table_complete,
    read_table,
    write_table,
)
from tillhouse.sources.upsert import KeyedTable

_SALES = "transaction_data"
_PROMOTIONS = "causal_data"


def _basket_totals(lines: DataFrame) -> DataFrame:
    measures = ("sales_value", "quantity")
    lines = repartition_by_size(
        lines.select(*PRODUCT_WEEK_KEY, "basket_id", *measures), *PRODUCT_WEEK_KEY
    )
    return lines.groupBy(*PRODUCT_WEEK_KEY, "basket_id").agg(
        *[F.sum(name).alias(name) for name in measures]
    )


_SUMMARIZERS = {_SALES: _basket_totals, _PROMOTIONS: facts.store_blocks}


@dataclass(frozen=True)
class PromoSalesRefresh:
    """Maintains the weekly promotion sales table and its per-load summaries under `folder`."""

    spark: SparkSession
    folder: str
    settings: Settings = DEFAULT_SETTINGS

    def read(self) -> DataFrame:
        """Read the weekly promotion sales table."""
        return self._table.read()

    def apply_load(
        self,
        load_id: str,
        lines: DataFrame | None = None,
        promotions: DataFrame | None = None,
    ) -> None:
        """Apply a load of sales lines, promotion rows or both. Only the affected partitions are read."""
        if not re.fullmatch(r"[A-Za-z0-9_-]+", load_id):
            raise ValueError("a load id may hold only letters, digits, '_' and '-'")
        inputs = {
            source: df
            for source, df in ((_SALES, lines), (_PROMOTIONS, promotions))
            if df is not None
        }
        if not inputs:
            raise ValueError("a load needs sales lines or promotion rows")
        paths = {
            source: join_path(self.folder, "loads", source, f"load={load_id}")
            for source in inputs
        }

        def write_summary(source: str) -> DataFrame:
            return write_table(
                _SUMMARIZERS[source](inputs[source]),
                paths[source],
                week_partition(self.settings),
            )

        # Record the load's affected keys before overwriting its summary, so an interrupted run can't lose them.
        affected_keys_path = join_path(self.folder, "loads", "touched", load_id)

        def record_affected_keys(summaries: list[DataFrame]) -> None:
            union_by_name(summaries).select(*PRODUCT_WEEK_KEY).distinct().write.parquet(
                affected_keys_path, mode="append"
            )

        if existing := [
            read_table(self.spark, path)
            for path in paths.values()
            if is_table_complete(self.spark, path)
        ]:
            record_affected_keys(existing)
        record_affected_keys(run_concurrently(self.spark, write_summary, inputs))
        self._recompute(self.spark.read.parquet(affected_keys_path))

    def _recompute(self, product_weeks: DataFrame) -> None:
        """Recompute and upsert the given product-weeks.

        If the keys fit in a broadcast, filter at the scan. Otherwise filter after aggregating, reusing its shuffle.
        """
        can_broadcast = fits_broadcast(product_weeks)
        affected_periods = product_weeks.select(
            week_partition(self.settings)
        ).distinct()
        periods = [period for (period,) in collect_bounded(affected_periods, "periods")]

        def read_affected_summaries(source: str) -> DataFrame:
            pruned_df = self._summaries(source).where(
                F.col(PARTITION_COLUMN).isin(periods)
            )
            if can_broadcast:
                return pruned_df.join(
                    F.broadcast(product_weeks), list(PRODUCT_WEEK_KEY), "left_semi"
                )
            return pruned_df

        blocks = facts.merge_store_blocks(
            repartition_by_size(
                read_affected_summaries(_PROMOTIONS).drop(PARTITION_COLUMN),
                *PRODUCT_WEEK_KEY,
            )
        )
        weekly = agg_promo_sales_weekly(
            read_affected_summaries(_SALES), facts.weekly_from_store_blocks(blocks)
        )
        if not can_broadcast:
            weekly = weekly.join(
                product_weeks.hint("merge"), list(PRODUCT_WEEK_KEY), "left_semi"
            )
        self._table.upsert(weekly, dropped_keys=product_weeks)

    @property
    def _table(self) -> KeyedTable:
        path = join_path(self.folder, "agg_promo_sales_weekly")
        return KeyedTable(
            self.spark, path, PRODUCT_WEEK_KEY, week_partition(self.settings)
        )

    def _summaries(self, source: str) -> DataFrame:
        """Read all load summaries for `source`, skipping incomplete writes."""
        source_dir = join_path(self.folder, "loads", source)
        empty_source = create_literal_df(self.spark, [], SOURCE_SCHEMAS[source].toDDL())
        empty_summary = _SUMMARIZERS[source](empty_source).withColumn(
            PARTITION_COLUMN, F.lit(0).cast("long")
        )
        paths = [
            join_path(source_dir, name)
            for name in list_entry_names(self.spark, source_dir)
        ]
        complete_paths = [path for path in paths if is_table_complete(self.spark, path)]
        return (
            self.spark.read.schema(empty_summary.schema)
            .option("basePath", source_dir)
            .parquet(*complete_paths)
            if complete_paths
            else empty_summary
        )
