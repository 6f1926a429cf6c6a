"""Build the stored model: eleven core tables from the raw sources, then nine analytical tables."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numeric import sum_or_zero
from tillhouse.model import aggregates, dimensions, facts
from tillhouse.model.catalog import CATALOG_BUILDERS
from tillhouse.model.layout import AGGREGATE_TABLES, sales_partition
from tillhouse.model.tables import (
    BUILD_MARKER,
    DerivedModel,
    StoredModel,
    load_completed_build,
)
from tillhouse.operators.frames import create_literal_df
from tillhouse.session import cached, run_concurrently
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.documents import parse_documents, report_malformed_documents
from tillhouse.sources.files import (
    join_path,
    read_marker,
    get_size_in_bytes,
    write_marker,
)
from tillhouse.sources.parquet_files import validate_all_file_schemas
from tillhouse.sources.raw import RawTableCatalog, RawTables, enforce_not_null
from tillhouse.sources.schemas import SOURCE_SCHEMAS
from tillhouse.sources.scratch import temporary_folder
from tillhouse.sources.tables import set_build_id, read_table, write_table, get_build_id

logger = logging.getLogger(__name__)

# Where a build reports the model documents that failed to parse.
REJECTED_DOCUMENTS_PATH = "rejected/model_documents"

# The expression summed for each aggregate's control total, used to reconcile it with the sales.
CONTROL_TOTAL_EXPRS = {
    "agg_commodity_cohort_yoy": "sales_y1 + sales_y2",
    "agg_dept_yoy_by_cohort": "sales_y1 + sales_y2",
    "agg_household_campaign_lift": "post_spend",
    "agg_promo_sales_weekly": "sales",
}
_REPORT_SCHEMA = (
    "table_name string, row_count long, size_bytes long, control_total double"
)

# The core tables that depend on neither the sales nor the promotion feed.
_SMALL_TABLES = (
    "dim_date",
    "dim_product",
    "dim_campaign",
    "dim_coupon",
    "fact_coupon_redemption",
    "fact_campaign_received",
    "bridge_coupon_product",
)


class TableSummary(NamedTuple):
    """Table metrics collected after the write. Only aggregates have a `control_total`."""

    table_name: str
    row_count: int
    size_bytes: int
    control_total: float | None


TableCallback = Callable[[TableSummary], None]


def log_table(table: TableSummary) -> None:
    """Log the row count and size of a written table."""
    logger.info(
        "%s: %d rows, %d bytes", table.table_name, table.row_count, table.size_bytes
    )


def build_core_model(
    spark: SparkSession,
    raw_dir: str,
    model_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    on_table: TableCallback = log_table,
) -> DataFrame:
    """Write the eleven core tables from the eight CSV or Parquet sources in `raw_dir`.

    Existing tables in `model_dir` are overwritten. A missing source or column, a CSV line with the wrong
    number of fields, a type mismatch or a null key fails the build before any table is overwritten.

    Returns:
        `table_name`, `row_count` and `size_bytes` of each stored table.
    """
    raw = _open_sources(spark, raw_dir)
    build = _ModelBuild(spark, model_dir, uuid.uuid4().hex, settings, on_table)
    return create_literal_df(spark, build.write_core(raw), _REPORT_SCHEMA).drop(
        "control_total"
    )


def build_analytic_tables(
    spark: SparkSession,
    model_dir: str,
    documents: DataFrame,
    on_table: TableCallback = log_table,
) -> DataFrame:
    """Write four aggregates from the core tables in `model_dir`, and five catalogs from `documents`.

    Returns:
        `table_name`, `row_count`, `size_bytes` and, for the aggregates, a `control_total`.
    """
    model = StoredModel(spark, model_dir)
    build = _ModelBuild(spark, model_dir, model.build_id, model.settings, on_table)
    return create_literal_df(
        spark, build.write_analytics(model, documents), _REPORT_SCHEMA
    )


def build_aggregates(
    spark: SparkSession, model_dir: str, on_table: TableCallback = log_table
) -> DataFrame:
    """Like `build_analytic_tables`, without the catalogs."""
    model = StoredModel(spark, model_dir)
    build = _ModelBuild(spark, model_dir, model.build_id, model.settings, on_table)
    return create_literal_df(spark, build.write_aggregates(model), _REPORT_SCHEMA)


def rebuild_model(
    spark: SparkSession,
    raw_dir: str,
    model_dir: str,
    documents: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    on_table: TableCallback = log_table,
) -> DataFrame:
    """Run both builds, overwriting all twenty tables, and report them like `build_analytic_tables`.

    If the previous run was interrupted and the inputs and settings are unchanged, the build resumes
    and skips completed tables. The model can't be opened until the core tables are complete.
    """
    raw = _open_sources(spark, raw_dir)
    fingerprint = _fingerprint_inputs(raw, documents)
    previous_build = read_marker(spark, join_path(model_dir, BUILD_MARKER)) or {}
    can_resume = (
        previous_build.get("unfinished_inputs") == fingerprint
        and previous_build["settings"] == settings.as_text()
    )
    build = _ModelBuild(
        spark,
        model_dir,
        previous_build["build_id"] if can_resume else uuid.uuid4().hex,
        settings,
        on_table,
        fingerprint,
    )

    summaries = build.write_core(raw) + build.write_analytics(
        StoredModel(spark, model_dir), documents
    )
    build.record(core_finished=True, finished=True)
    return create_literal_df(spark, summaries, _REPORT_SCHEMA)


def refresh_from_sales(
    spark: SparkSession,
    raw_dir: str,
    model_dir: str,
    on_table: TableCallback = log_table,
) -> DataFrame:
    """Rebuild the six downstream tables after a merge into the stored sales fact table.

    `raw_dir` supplies the other sources of the household and store dimensions; its sales aren't read.
    """
    build = _ModelBuild(
        spark, model_dir, *load_completed_build(spark, model_dir), on_table
    )
    raw = RawTableCatalog(spark, raw_dir)
    summaries = build.write_dimensions(
        read_table(spark, join_path(model_dir, "fact_transactions")),
        raw,
        raw["causal_data"],
    )
    summaries += build.write_aggregates(StoredModel(spark, model_dir, refreshing=True))
    set_build_id(spark, join_path(model_dir, "fact_transactions"), build.build_id)
    return create_literal_df(spark, summaries, _REPORT_SCHEMA)


@dataclass(frozen=True)
class _ModelBuild:
    """A single build that writes to `folder`. It is resumable if `inputs`, the input fingerprint, is set."""

    spark: SparkSession
    folder: str
    build_id: str
    settings: Settings
    on_table: TableCallback
    inputs: str | None = None

    def write_core(self, sources: RawTables) -> list[TableSummary]:
        """Write the core tables. The two large sources are parsed once; dependent dimensions read the stored sales."""
        validated = {
            name: enforce_not_null(sources[name], name) for name in SOURCE_SCHEMAS
        }
        with cached(
            facts.summarize_promotion_feed(validated["causal_data"])
        ) as feed, self._read_to_the_end(validated, feed) as raw:
            self.record(core_finished=False)
            model = DerivedModel(self.spark, raw, self.settings)
            sales, (promotion_weeks, promoted_stores) = (
                model.fact_transactions,
                facts.split_feed_summary(feed),
            )
            summaries = self._write_parts(
                lambda: self.write_sales(sales, raw, promoted_stores),
                lambda: [self.write("fact_causal_weekly", promotion_weeks)],
                lambda: self.write_all(_SMALL_TABLES, model.table),
            )
        self.record(core_finished=True)
        return summaries

    def write_sales(
        self, sales: DataFrame, raw: RawTables, promotions: DataFrame
    ) -> list[TableSummary]:
        """Write the sales fact table, then the dimensions derived from it, reusing a single file listing."""
        stored_sales = self._store("fact_transactions", sales)
        return self._write_parts(
            lambda: [self._measure("fact_transactions", stored_sales)],
            lambda: self.write_dimensions(stored_sales, raw, promotions),
        )

    def write_dimensions(
        self, sales: DataFrame, raw: RawTables, promotions: DataFrame
    ) -> list[TableSummary]:
        """Write the household and store dimensions from the stored `sales`."""
        household_sources = [
            raw[name] for name in ("hh_demographic", "campaign_table", "coupon_redempt")
        ]
        return self._write_parts(
            lambda: [
                self.write(
                    "dim_household",
                    dimensions.dim_household(sales, *household_sources, self.settings),
                )
            ],
            lambda: [self.write("dim_store", dimensions.dim_store(sales, promotions))],
        )

    def write_analytics(
        self, model: StoredModel, documents: DataFrame
    ) -> list[TableSummary]:
        """Write the aggregates and the catalogs."""
        return self._write_parts(
            lambda: self.write_aggregates(model), lambda: self.write_catalogs(documents)
        )

    def write_aggregates(self, model: StoredModel) -> list[TableSummary]:
        """Write the aggregate tables. The two cohort aggregates share one scan of the sales."""
        inputs = (
            model.fact_transactions,
            model.dim_product,
            self.settings,
            model.dim_household,
        )
        with cached(aggregates.category_cohort_years(*inputs)) as cohort_years:
            cohort_tables = aggregates.split_cohort_years(cohort_years)
            return self.write_all(
                AGGREGATE_TABLES,
                lambda name: cohort_tables.get(name) or model.derive_aggregate(name),
            )

    def write_catalogs(self, documents: DataFrame) -> list[TableSummary]:
        """Write all five catalog tables, parsing the documents only once."""
        with cached(parse_documents(documents)) as parsed:
            report_malformed_documents(
                parsed, join_path(self.folder, REJECTED_DOCUMENTS_PATH)
            )
            return self.write_all(
                CATALOG_BUILDERS, lambda name: CATALOG_BUILDERS[name](parsed)
            )

    def record(self, core_finished: bool, finished: bool = False) -> None:
        """Save progress to the build marker, for readers of the model and for resuming the build."""
        progress = {
            "build_id": self.build_id,
            "settings": self.settings.as_text(),
            "core_finished": core_finished,
            "unfinished_inputs": None if finished else self.inputs,
        }
        write_marker(self.spark, join_path(self.folder, BUILD_MARKER), progress)

    def write_all(
        self, names: Iterable[str], build_table: Callable[[str], DataFrame]
    ) -> list[TableSummary]:
        """Plan and write independent tables concurrently."""
        return run_concurrently(
            self.spark, lambda name: self.write(name, build_table(name)), names
        )

    def write(self, name: str, df: DataFrame) -> TableSummary:
        """Write one table and collect its metrics. A resumed build skips the write if it already completed."""
        return self._measure(name, self._store(name, df))

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        path = join_path(self.folder, name)
        if self.inputs and get_build_id(self.spark, path) == self.build_id:
            return read_table(self.spark, path)
        partition = (
            sales_partition(self.settings) if name == "fact_transactions" else None
        )
        return write_table(df, path, partition, self.build_id)

    def _measure(self, name: str, stored_df: DataFrame) -> TableSummary:
        control_expr = (
            sum_or_zero(F.expr(CONTROL_TOTAL_EXPRS[name]))
            if name in CONTROL_TOTAL_EXPRS
            else F.lit(None)
        )
        row_count, control_total = stored_df.agg(
            F.count("*"), control_expr.cast("double")
        ).first()
        summary = TableSummary(
            name,
            row_count,
            get_size_in_bytes(self.spark, join_path(self.folder, name)),
            control_total,
        )
        self.on_table(summary)
        return summary

    def _write_parts(
        self, *writers: Callable[[], list[TableSummary]]
    ) -> list[TableSummary]:
        return list(
            chain.from_iterable(
                run_concurrently(self.spark, lambda writer: writer(), writers)
            )
        )

    @contextmanager
    def _read_to_the_end(self, raw: RawTables, feed: DataFrame) -> Iterator[RawTables]:
        """Fully read and stage all sources before overwriting a working model, so that invalid input fails first."""
        if not (
            read_marker(self.spark, join_path(self.folder, BUILD_MARKER)) or {}
        ).get("core_finished"):
            yield raw
            return
        with temporary_folder(self.spark, "checked-sources") as staging_dir:

            def stage_source(name: str) -> DataFrame:
                if name != "causal_data":
                    return write_table(raw[name], join_path(staging_dir, name))
                feed.count()
                return raw[name]

            yield dict(zip(raw, run_concurrently(self.spark, stage_source, raw)))


def _open_sources(spark: SparkSession, raw_dir: str) -> RawTableCatalog:
    """Eagerly open all eight sources to validate that they exist and that no file is missing a column."""
    raw = RawTableCatalog(spark, raw_dir)

    def open_source(name: str) -> None:
        df = raw[name]
        if raw.path(name).endswith(".parquet"):
            validate_all_file_schemas(df)

    run_concurrently(spark, open_source, SOURCE_SCHEMAS)
    return raw


def _fingerprint_inputs(raw: RawTableCatalog, documents: DataFrame) -> str:
    """Return a hash of the documents and of each source file's path, size and modification time."""
    files = (
        documents.sparkSession.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load([raw.path(name) for name in SOURCE_SCHEMAS])
    )
    hashes = files.select(
        F.xxhash64("path", "length", "modificationTime").alias("hash")
    ).union(documents.select(F.xxhash64("doc_id", "body")))
    return str(hashes.agg(F.bit_xor("hash")).first()[0])
