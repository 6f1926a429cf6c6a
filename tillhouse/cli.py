"""Build, update, check, publish and query a retail model on Spark."""

from __future__ import annotations

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.dashboard.publish import publish_dashboard
from tillhouse.measures import MEASURES, slice_measures
from tillhouse.model.tables import Model, load_completed_build, open_model
from tillhouse.plans import build
from tillhouse.plans.description import describe_model
from tillhouse.plans.findings import publish_findings, read_load_targets
from tillhouse.plans.incremental import PromoSalesRefresh
from tillhouse.plans.merge import merge_deliveries, summarize_merge
from tillhouse.quality.profile import profile_columns
from tillhouse.quality.targets import targets_from_raw, validate_model
from tillhouse.reports import get_available_reports
from tillhouse.session import cached, start_session
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.csv_files import read_csv_inferred
from tillhouse.sources.deliveries import ingest_deliveries, read_delivery_folder
from tillhouse.sources.documents import read_document_folder
from tillhouse.sources.files import join_path
from tillhouse.sources.raw import RawTableCatalog, read_raw_table
from tillhouse.streaming import summaries
from tillhouse.streaming.campaigns import maintain_campaign_window_spend
from tillhouse.streaming.deliveries import load_deliveries
from tillhouse.streaming.feeds import read_delivery_stream, read_table_stream

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_PATH_HELP = {
    "raw": "folder with one <name>.csv or <name>.parquet per raw table",
    "model": "folder of the stored model",
    "data": "folder of raw tables or of a stored model",
    "documents": "JSON model document, folder of them, or their .parquet table; by default the model's own",
    "files": "folder of delivered sales CSV files, or their .parquet table",
    "csv": "CSV file with a header, or a folder of them",
    "output": "where the job writes",
    "landing": "folder in which new files appear",
    "checkpoint": "folder in which the stream keeps its progress",
}
_SUMMARY_STREAMS = {
    "weekly-sales": ("transaction_data", summaries.maintain_weekly_sales),
    "household-trend": ("transaction_data", summaries.maintain_household_trend),
    "causal-weekly": ("causal_data", summaries.maintain_causal_weekly),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code: 0 on success, 1 if a check failed, 2 for invalid input."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = start_session(args.master, dict(args.conf))
    try:
        result_df = args.run(spark, args)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        print(f"tillhouse: {error}", file=sys.stderr)
        return 2
    return 0 if result_df is None or _output_result(result_df, args) else 1


def _output_result(result_df: DataFrame, args: Namespace) -> bool:
    """Optionally save the result, then print it. Return False if it contains a failed check."""
    if args.save:
        result_df.write.parquet(args.save)
        result_df = result_df.sparkSession.read.parquet(args.save)
    if "passed" not in result_df.columns:
        result_df.show(args.show, truncate=False)
        return True
    with cached(result_df):
        result_df.orderBy("passed").show(args.show, truncate=False)
        return result_df.where(~F.col("passed")).isEmpty()


def _build_core(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the eleven core tables from the raw sources."""
    return build.build_core_model(spark, args.raw, args.model, _parse_settings(args))


def _build_analytics(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the four aggregates and five catalog tables alongside the core tables."""
    return build.build_analytic_tables(
        spark, args.model, _read_documents(spark, args.documents, args.model)
    )


def _rebuild(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the core and analytics builds, resuming any interrupted build."""
    documents_df = _read_documents(spark, args.documents, args.raw)
    return build.rebuild_model(
        spark, args.raw, args.model, documents_df, _parse_settings(args)
    )


def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate a stored model against its raw tables or the targets in a findings document."""
    if args.findings:
        targets = read_load_targets(spark, args.findings)
    else:
        targets = targets_from_raw(
            spark, RawTableCatalog(spark, args.raw), _parse_settings(args)
        )
    return validate_model(spark, args.model, targets)


def _profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile the columns of a CSV source with an unknown schema."""
    return profile_columns({args.csv: read_csv_inferred(spark, args.csv)}).drop(
        "table_name"
    )


def _dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the tables for the five dashboard pages."""
    return publish_dashboard(_load_model(spark, args), args.output)


def _findings(spark: SparkSession, args: Namespace) -> None:
    """Write the findings document as JSON."""
    promotions_df = (
        RawTableCatalog(spark, args.raw)["causal_data"] if args.raw else None
    )
    publish_findings(_load_model(spark, args), args.output, promotions_df)


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest valid rows from delivered sales files and quarantine invalid rows."""
    return (
        ingest_deliveries(_read_deliveries(spark, args.files), args.output)
        .quarantined.groupBy("problem")
        .count()
    )


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert delivered sales files into a model's sales fact table."""
    _, settings = load_completed_build(spark, args.model)
    sales_path = join_path(args.model, "fact_transactions")
    merge_result = merge_deliveries(
        _read_deliveries(spark, args.files), sales_path, args.output, settings
    )
    if args.raw:
        build.refresh_from_sales(spark, args.raw, args.model)
    return summarize_merge(merge_result).orderBy("day")


def _load_promo_sales(spark: SparkSession, args: Namespace) -> None:
    """Apply an incremental load of sales or promotion rows to the weekly promotion sales table."""
    PromoSalesRefresh(spark, args.output, _parse_settings(args)).apply_load(
        args.load_id,
        lines=(
            read_raw_table(spark, args.sales, "transaction_data")
            if args.sales
            else None
        ),
        promotions=(
            read_raw_table(spark, args.promotions, "causal_data")
            if args.promotions
            else None
        ),
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Process files that have landed since the last run, either once or on a trigger interval."""
    sink_paths = (args.output, args.checkpoint)
    if args.job == "deliveries":
        query = load_deliveries(
            read_delivery_stream(spark, args.landing, args.files_per_batch),
            *sink_paths,
            args.interval,
        )
    elif args.job == "campaign-windows":
        if not args.data:
            raise SystemExit(
                "campaign-windows needs --data for the campaigns and their mailings"
            )
        model = _load_model(spark, args)
        transactions_df = read_table_stream(
            spark, args.landing, "transaction_data", args.files_per_batch
        )
        query = maintain_campaign_window_spend(
            transactions_df,
            model.dim_campaign,
            model.fact_campaign_received,
            *sink_paths,
            model.settings,
            args.interval,
        )
    else:
        table_name, start_query = _SUMMARY_STREAMS[args.job]
        stream_df = read_table_stream(
            spark, args.landing, table_name, args.files_per_batch
        )
        query = start_query(
            stream_df, *sink_paths, _parse_settings(args), args.interval
        )
    query.awaitTermination()


def _measure(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate measures grouped by dimension columns, with optional filters."""
    filters = {
        column: F.col(column)
        .cast("string")
        .isin([value for name, value in args.where if name == column])
        for column, _ in args.where
    }
    return slice_measures(_load_model(spark, args), args.measures, args.by, filters)


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the built-in reports."""
    return get_available_reports()[args.name](spark, args.data)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL query over the model's tables."""
    _load_model(spark, args).register_views()
    return spark.sql(args.query)


def _read_documents(spark: SparkSession, path: str | None, data_dir: str) -> DataFrame:
    if path is None:
        return describe_model(open_model(spark, data_dir))
    is_parquet = path.rstrip("/").endswith(".parquet")
    return (
        read_raw_table(spark, path, "model_documents")
        if is_parquet
        else read_document_folder(spark, path)
    )


def _read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    is_parquet = path.rstrip("/").endswith(".parquet")
    return (
        read_raw_table(spark, path, "transaction_files")
        if is_parquet
        else read_delivery_folder(spark, path)
    )


def _load_model(spark: SparkSession, args: Namespace) -> Model:
    return open_model(spark, args.data, _parse_settings(args))


def _parse_settings(args: Namespace) -> Settings:
    return Settings.from_text(dict(args.set))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {
        "action": "append",
        "type": _parse_key_value,
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="rows of the result to print",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *path_args: str, has_settings: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(
                path_arg,
                nargs="?" if path_arg == "documents" else None,
                help=_PATH_HELP[path_arg],
            )
        if has_settings:
            setting_names = ", ".join(DEFAULT_SETTINGS.as_text())
            subparser.add_argument(
                "--set",
                help=f"change one of {setting_names}; a stored model keeps its own",
                **key_value_kwargs,
            )
        return subparser

    add_command("build-core", _build_core, "raw", "model", has_settings=True)
    add_command("build-analytics", _build_analytics, "model", "documents")
    add_command("rebuild", _rebuild, "raw", "model", "documents", has_settings=True)

    targets_group = add_command(
        "validate", _validate, "model", has_settings=True
    ).add_mutually_exclusive_group(required=True)
    targets_group.add_argument("--raw", help=_PATH_HELP["raw"])
    targets_group.add_argument("--findings", help="a findings document")

    add_command("profile", _profile, "csv")

    add_command("dashboard", _dashboard, "data", "output", has_settings=True)
    findings_parser = add_command(
        "findings", _findings, "data", "output", has_settings=True
    )
    findings_parser.add_argument(
        "--raw", help="also list this folder's promotion codes"
    )

    add_command("ingest", _ingest, "files", "output")
    merge_parser = add_command("merge", _merge, "files", "model", "output")
    merge_parser.add_argument(
        "--raw",
        help="also refresh the tables derived from the sales, with this folder's other sources",
    )

    load_parser = add_command(
        "load-promo-sales", _load_promo_sales, "output", has_settings=True
    )
    load_parser.add_argument(
        "load_id", help="names the load; applying it again changes nothing"
    )
    load_parser.add_argument("--sales", help="new sales lines, as .csv or .parquet")
    load_parser.add_argument(
        "--promotions", help="new promotion rows, as .csv or .parquet"
    )

    stream_parser = add_command(
        "stream", _stream, "landing", "output", "checkpoint", has_settings=True
    )
    stream_parser.add_argument(
        "--job",
        required=True,
        choices=["deliveries", *_SUMMARY_STREAMS, "campaign-windows"],
    )
    stream_parser.add_argument("--data", help=_PATH_HELP["data"])
    stream_parser.add_argument(
        "--interval", help="keep running, for example every '5 minutes'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)

    measure_parser = add_command("measure", _measure, "data", has_settings=True)
    measure_parser.add_argument(
        "measures",
        nargs="+",
        choices=MEASURES,
        metavar="measure",
        help=", ".join(MEASURES),
    )
    measure_parser.add_argument("--by", nargs="+", default=[], metavar="COLUMN")
    measure_parser.add_argument(
        "--where",
        help="a value of a dimension column; repeat it to allow several",
        **key_value_kwargs,
    )

    reports = get_available_reports()
    add_command("report", _report, "data").add_argument(
        "name", choices=reports, metavar="name", help=", ".join(reports)
    )
    add_command("sql", _sql, "data", has_settings=True).add_argument("query")
    return parser
