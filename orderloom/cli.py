"""Command-line interface. Each command prints its job outcomes as JSON and exits with status 1 if any is an error."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql.functions import col

from orderloom.functions.cells import NULL_MARKERS
from orderloom.operators.forecasting import ADDITIVE, BOOSTED_TREES, RANDOM_FOREST
from orderloom.operators.lookups import COUNTRY, PRODUCT, Lookup
from orderloom.outcome import ERROR, SUCCESS, Outcome, job, log
from orderloom.plans import forecast
from orderloom.plans.archive import ARCHIVE_TABLE, publish_run
from orderloom.plans.file_loads import append_strict, quarantine
from orderloom.plans.full_run import run_all
from orderloom.plans.ingest import ingest, ingest_lookups, name_in_sql
from orderloom.plans.loads import (
    WRITE_MODES,
    WRITE_TRUNCATE,
    MonthlyLayout,
    clean_table,
)
from orderloom.plans.merges import merge_catalog_changes, merge_order_messages
from orderloom.plans.reports import (
    RUNS_TABLE,
    archive_forecast,
    write_charts,
    write_digest,
)
from orderloom.plans.transform import FACT_TABLE, refresh_lookups, transform
from orderloom.queries.catalog import QUERIES, format_query_overview
from orderloom.session import build_session
from orderloom.sources.landing import list_objects
from orderloom.sources.schemas import ORDER_MESSAGES, ORDERS
from orderloom.sources.scratch import scratch_scope
from orderloom.streaming.compaction import compact_batches
from orderloom.streaming.files import start_csv_ingestion
from orderloom.streaming.orders import clean_orders, enrich_orders
from orderloom.streaming.runner import read_parquet_stream
from orderloom.streaming.totals import keep_alerts, keep_daily_sales, keep_forecasts
from orderloom.warehouse.datasets import ANALYTICS, DW, RAW, Warehouse

MODELS = (
    "both",
    ADDITIVE,
    forecast.REGRESSION,
    "closed_form",
    "pooled",
    "best",
    "reconciled",
)
STREAMS = ("clean", "enrich", "daily-sales", "forecasts", "alerts")

OutcomesByName = Mapping[str, Outcome]
# Registers a subcommand and returns its parser's add_argument method.
AddCommand = Callable[..., Callable[..., object]]


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    with scratch_scope():
        outcomes = options.command(
            Warehouse(build_session(), options.warehouse, options.catalog_prefix),
            options,
        )
    fields = ("status", "message", "rows", "warnings")
    print(
        json.dumps(
            {
                step: {name: getattr(outcome, name) for name in fields}
                for step, outcome in outcomes.items()
            }
        )
    )
    return int(any(outcome.status == ERROR for outcome in outcomes.values()))


def _ingest(warehouse: Warehouse, options: Namespace) -> OutcomesByName:
    """Validate and clean landed CSV files, and load each as a table."""
    objects_df = list_objects(warehouse.spark, options.landing).filter(
        col("object_name").startswith(options.prefix)
    )
    settings = {
        name: getattr(options, name)
        for name in ("only_new", "retry_errors", "in_catalog")
    }
    return {
        "ingest": ingest(
            warehouse,
            objects_df,
            options.dataset,
            options.table,
            **settings,
            **_get_cell_parsing_options(options),
        )
    }


def _load_lookups(warehouse: Warehouse, options: Namespace) -> OutcomesByName:
    """Load lookup files into the dataset used by the transform job."""
    lookups = _resolve_lookups(options)
    return {
        "lookups": ingest_lookups(
            warehouse,
            options.landing,
            lookups=lookups,
            **_get_cell_parsing_options(options),
        )
    }


def _register_tables(warehouse: Warehouse, options: Namespace) -> OutcomesByName:
    """Register tables loaded from files in the SQL catalog."""
    return {"name": name_in_sql(warehouse, options.tables or None, options.dataset)}


def _append(warehouse: Warehouse, options: Namespace) -> OutcomesByName:
    """Append valid CSV files to one table, rejecting invalid files entirely."""
    append_args = options.table, options.dataset, options.batch, options.columns
    return {"append": append_strict(warehouse, options.landing, *append_args)}


def _quarantine(warehouse: Warehouse, options: Namespace) -> OutcomesByName:
    """List the records and files that don't match their header."""
    return {"quarantine": quarantine(warehouse, options.landing)}


def _clean(warehouse: Warehouse, options: Namespace) -> OutcomesByName:
    """Drop incomplete and duplicate rows from stored tables."""
    return {
        table: clean_table(warehouse, table, options.dataset)
        for table in options.tables
    }


def _compact(warehouse: Warehouse, options: Namespace) -> OutcomesByName:
    """Compact the micro-batches appended to tables by streams that have stopped."""
    return {
        table: compact_batches(warehouse, table, options.dataset)
        for table in options.tables
    }


def _merge_orders(warehouse: Warehouse, options: Namespace) -> OutcomesByName:
    """Upsert new and corrected orders into the orders table."""
    return {"merge": merge_order_messages(warehouse, options.messages, options.table)}


def _merge_catalog(warehouse: Warehouse, options: Namespace) -> OutcomesByName:
    """Merge landed change files into the product lookup."""
    return {
        "merge": merge_catalog_changes(
            warehouse, options.landing, options.product_table
        )
    }


def _transform(warehouse: Warehouse, options: Namespace) -> OutcomesByName:
    """Merge the raw tables, apply the lookups and load the fact table."""
    settings = {"raw": options.raw, "dw": options.dw, "write_mode": options.write_mode}
    return {
        "transform": transform(
            warehouse, options.table, **settings, **_get_fact_table_options(options)
        )
    }


def _refresh(warehouse: Warehouse, options: Namespace) -> OutcomesByName:
    """Load new versions of the lookups and apply them to the fact table."""
    return {
        "refresh": refresh_lookups(
            warehouse,
            options.landing,
            options.table,
            **_get_fact_table_options(options),
        )
    }


def _forecast(warehouse: Warehouse, options: Namespace) -> OutcomesByName:
    """Forecast daily sales, and publish a table and a view."""
    holiday_args = {
        "holiday_country": options.holiday_country,
        "calendar": options.calendar,
    }
    tree_args = {"model_type": options.trees, "extras": options.extras}
    jobs = {
        "both": partial(forecast.forecast_both, **holiday_args, **tree_args),
        ADDITIVE: partial(forecast.forecast_additive, **holiday_args),
        forecast.REGRESSION: partial(
            forecast.forecast_regression,
            **tree_args,
            carry_forward=options.carry_forward,
        ),
        "closed_form": forecast.forecast_closed_form,
        "pooled": partial(forecast.forecast_pooled, model_type=options.trees),
        "best": forecast.forecast_best_model,
        "reconciled": forecast.forecast_reconciled,
    }
    series = forecast.Series(
        options.by, options.date_column, options.amount_column, options.horizon
    )
    output_names = {
        kind: name
        for kind, name in (("table", options.table), ("view", options.view))
        if name
    }
    result = jobs[options.model](warehouse, options.source, series, **output_names)
    outcomes = {options.model: result} if isinstance(result, Outcome) else result
    if options.archive:
        outcomes |= {
            f"{name}_run": archive_forecast(warehouse, run, options.archive)
            for name, run in outcomes.items()
        }
    return outcomes


def _archive(warehouse: Warehouse, options: Namespace) -> OutcomesByName:
    """Forecast as of a given date and archive the run."""
    series = forecast.Series(options.by, horizon=options.horizon)
    return {
        "archive": publish_run(
            warehouse, options.source, options.run_date, series, options.table
        )
    }


def _chart(warehouse: Warehouse, options: Namespace) -> OutcomesByName:
    """Write the predictions and intervals of a forecast table or view as chart data."""
    return {"chart": write_charts(warehouse, options.source, options.by)}


def _summarize_forecasts(warehouse: Warehouse, options: Namespace) -> OutcomesByName:
    """Write a one-line summary of the latest archived forecast for each series and model."""
    return {"digest": write_digest(warehouse, options.runs, options.by)}


def _query(warehouse: Warehouse, options: Namespace) -> OutcomesByName:
    """Run a predefined query and write its result to an analytics table of the same name."""

    @job("The query")
    def run_query() -> Outcome:
        row_count = warehouse.table(ANALYTICS, options.name).replace(
            QUERIES[options.name](warehouse.spark, options.data)
        )
        return Outcome(
            status=SUCCESS,
            message=f"Wrote {row_count} rows to {ANALYTICS}.{options.name}.",
            rows=row_count,
        )

    return {"query": run_query()}


def _run(warehouse: Warehouse, options: Namespace) -> OutcomesByName:
    """Run the full pipeline: ingest, transform and forecast."""
    lookups = _resolve_lookups(options)
    return run_all(
        warehouse,
        options.landing,
        options.run_id,
        lookups=lookups,
        lookup_landing=options.lookups,
    )


def _watch(warehouse: Warehouse, options: Namespace) -> OutcomesByName:
    """Clean and load each CSV file as it arrives."""
    start_csv_ingestion(
        warehouse, options.landing, every=options.every, columns=options.columns
    ).awaitTermination()
    return {
        "watch": Outcome(
            status=SUCCESS, message="The files that were present are loaded."
        )
    }


def _stream(warehouse: Warehouse, options: Namespace) -> OutcomesByName:
    """Incrementally update a table as Parquet files arrive in a folder."""
    streams = {
        "clean": (clean_orders, ORDER_MESSAGES),
        "enrich": (
            partial(enrich_orders, lookups=_resolve_lookups(options)),
            ORDER_MESSAGES,
        ),
        "daily-sales": (keep_daily_sales, ORDER_MESSAGES),
        "forecasts": (keep_forecasts, ORDERS),
        "alerts": (partial(keep_alerts, runs=options.runs), ORDERS),
    }
    start_stream, schema = streams[options.kind]
    start_stream(
        warehouse,
        read_parquet_stream(warehouse.spark, options.folder, schema),
        every=options.every,
    ).awaitTermination()
    return {
        options.kind: Outcome(
            status=SUCCESS, message="The files that were present are processed."
        )
    }


def _get_cell_parsing_options(options: Namespace) -> dict[str, Sequence[str]]:
    markers = [marker for marker in NULL_MARKERS if marker not in options.not_null]
    return {"text_columns": options.text_columns, "null_markers": markers}


def _get_fact_table_options(options: Namespace) -> dict[str, object]:
    return {
        "lookups": _resolve_lookups(options),
        "layout": options.monthly,
        "columns": options.columns,
    }


def _resolve_lookups(options: Namespace) -> tuple[Lookup, Lookup]:
    return replace(COUNTRY, table=options.country_table), replace(
        PRODUCT, table=options.product_table
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="orderloom",
        description="From landed CSV files to published sales forecasts.",
    )
    parser.add_argument(
        "--warehouse", required=True, help="shared folder for the tables"
    )
    parser.add_argument(
        "--catalog-prefix", default="", help="put before the name of each database"
    )
    parser.add_argument(
        "--country-table", default=COUNTRY.table, help="name of the country lookup"
    )
    parser.add_argument(
        "--product-table", default=PRODUCT.table, help="name of the product lookup"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[Warehouse, Namespace], OutcomesByName],
        **kwargs: object,
    ) -> Callable[..., object]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **kwargs
        )
        subparser.set_defaults(command=handler)
        return subparser.add_argument

    _add_file_commands(add_command)
    _add_warehouse_commands(add_command)
    _add_analytics_commands(add_command)
    return parser


def _add_file_commands(command: AddCommand) -> None:
    add_arg = command("run", _run)
    add_arg("landing", help="folder of the order files")
    add_arg("--lookups", help="folder of lookup files to load first")
    add_arg(
        "--run-id", required=True, help="give the same id again to resume a stopped run"
    )

    add_arg = command("ingest", _ingest)
    add_arg("landing", help="folder or file")
    add_arg(
        "--prefix",
        default="",
        help="take only the objects whose name below the folder starts like this",
    )
    add_arg("--dataset", default=RAW)
    add_arg(
        "--table", help="load into this table instead of the one named after the file"
    )
    add_arg(
        "--only-new",
        action="store_true",
        help="leave out the files that an earlier run processed",
    )
    add_arg(
        "--retry-errors",
        action="store_true",
        help="with --only-new: try all files again that failed",
    )
    add_arg(
        "--in-catalog",
        nargs="+",
        default=(),
        metavar="TABLE",
        help="tables to make readable from SQL too",
    )
    _add_cell_parsing_options(add_arg)

    add_arg = command("lookups", _load_lookups)
    add_arg("landing", help="folder or file")
    _add_cell_parsing_options(add_arg)

    add_arg = command("name", _register_tables)
    add_arg("tables", nargs="*", metavar="TABLE", help="by default, all")
    add_arg("--dataset", default=RAW)

    add_arg = command("append", _append)
    add_arg("landing", help="folder or file")
    add_arg("table")
    add_arg("--dataset", default=RAW)
    add_arg("--batch", help="a name that makes this append safe to repeat")
    _add_columns(add_arg)

    add_arg = command("quarantine", _quarantine)
    add_arg("landing", help="folder or file")

    add_arg = command("watch", _watch)
    add_arg("landing", help="folder")
    _add_columns(add_arg)
    add_arg("--every", help='keep running, at an interval such as "1 minute"')


def _add_cell_parsing_options(add_arg: Callable[..., object]) -> None:
    add_arg(
        "--text-columns",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="keep these as text, whatever they hold",
    )
    add_arg(
        "--not-null",
        nargs="+",
        default=(),
        metavar="TEXT",
        help="null markers to take as values, such as NA",
    )


def _add_columns(add_arg: Callable[..., object]) -> None:
    add_arg(
        "--columns",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="columns to have beside the standard ones",
    )


def _add_fact_table_options(add_arg: Callable[..., object]) -> None:
    add_arg("--table", default=FACT_TABLE)
    add_arg(
        "--monthly",
        action="store_const",
        const=MonthlyLayout(),
        help="divide the table by month",
    )
    _add_columns(add_arg)


def _add_warehouse_commands(command: AddCommand) -> None:
    add_arg = command("transform", _transform)
    add_arg("--raw", default=RAW, help="dataset of the source tables")
    add_arg("--dw", default=DW, help="dataset of the lookups and the fact table")
    add_arg("--write-mode", default=WRITE_TRUNCATE, choices=WRITE_MODES)
    _add_fact_table_options(add_arg)

    add_arg = command("refresh", _refresh)
    add_arg("landing", help="folder of the lookup files")
    _add_fact_table_options(add_arg)

    for add_arg in (command("clean", _clean), command("compact", _compact)):
        add_arg("tables", nargs="+", metavar="TABLE")
        add_arg("--dataset", default=RAW)

    add_arg = command("merge-orders", _merge_orders)
    add_arg("messages", help="DATASET.TABLE of the order messages")
    add_arg("--table", default="orders", help=f"the stored orders in {DW}")

    add_arg = command("merge-catalog", _merge_catalog)
    add_arg("landing", help="folder or file")

    add_arg = command("stream", _stream)
    add_arg("kind", choices=STREAMS)
    add_arg("folder", help="of order messages; for forecasts and alerts, of orders")
    add_arg(
        "--runs",
        default=f"{ANALYTICS}.{RUNS_TABLE}",
        help="for alerts: DATASET.TABLE of the product forecasts",
    )
    add_arg("--every", help='keep running, at an interval such as "1 minute"')


def _add_analytics_commands(command: AddCommand) -> None:
    add_arg = command("forecast", _forecast)
    default_series = forecast.Series()
    add_arg(
        "source",
        nargs="?",
        default=f"{DW}.{FACT_TABLE}",
        help="DATASET.TABLE of the orders",
    )
    add_arg("--model", default="both", choices=MODELS)
    add_arg(
        "--trees", default=RANDOM_FOREST, help=f"{RANDOM_FOREST} or {BOOSTED_TREES}"
    )
    add_arg(
        "--by",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="forecast one series per value of these columns",
    )
    add_arg("--date-column", default=default_series.date_column)
    add_arg("--amount-column", default=default_series.amount_column)
    add_arg("--horizon", type=int, default=default_series.horizon, help="days ahead")
    add_arg(
        "--holiday-country", help="country code whose holidays the additive model uses"
    )
    add_arg(
        "--calendar",
        help="DATASET.TABLE of the holidays; the built-in one knows Europe and the US",
    )
    add_arg(
        "--extras",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="further columns for the regression",
    )
    add_arg(
        "--carry-forward",
        action="store_true",
        help="with --model regression: extras keep their last values",
    )
    add_arg(
        "--archive",
        nargs="?",
        const=RUNS_TABLE,
        metavar="TABLE",
        help="also keep the forecast as a run",
    )
    add_arg(
        "--table",
        help="name of the forecast table; for both models it must hold {model}",
    )
    add_arg("--view", help="name of its view, likewise")

    add_arg = command("archive", _archive)
    add_arg("run_date", type=date.fromisoformat, help="the last day of history to use")
    add_arg(
        "--source", default=f"{DW}.{FACT_TABLE}", help="DATASET.TABLE of the orders"
    )
    add_arg(
        "--by",
        nargs="*",
        default=("product",),
        metavar="COLUMN",
        help="the keys of the series",
    )
    add_arg("--horizon", type=int, default=default_series.horizon, help="days ahead")
    add_arg("--table", default=ARCHIVE_TABLE)

    add_arg = command("chart", _chart)
    add_arg("source", help="DATASET.NAME of a forecast table or view")
    add_arg(
        "--by",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="one chart per value of these columns",
    )

    add_arg = command("digest", _summarize_forecasts)
    add_arg(
        "runs",
        nargs="?",
        default=f"{ANALYTICS}.{RUNS_TABLE}",
        help="DATASET.TABLE of the archived runs",
    )
    add_arg(
        "--by", nargs="+", default=(), metavar="COLUMN", help="the keys of their series"
    )

    add_arg = command(
        "query",
        _query,
        epilog=format_query_overview(),
        formatter_class=RawDescriptionHelpFormatter,
    )
    add_arg("name", choices=QUERIES, metavar="NAME", help="one of the queries below")
    add_arg("data", help="folder of the input tables")
