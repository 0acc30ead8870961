"""Command-line interface. Each command runs one job that a scheduler can safely retry."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tiffin import tables
from tiffin.jobs import (
    courier_job,
    exports,
    ledger,
    loyalty,
    maintenance,
    restaurants,
    schema,
)
from tiffin.jobs.couriers import extend_name_history, get_courier_first_seen
from tiffin.jobs.facts import load_facts, load_facts_strictly
from tiffin.jobs.orphans import recover_orphans
from tiffin.jobs.settlement import replace_report, settle, settle_recent
from tiffin.plans.constraints import build_constraint_report
from tiffin.plans.settlement import SALES_TABLES, Sales, daily_report
from tiffin.queries.catalog import get_all_queries
from tiffin.session import STARTUP_SETTINGS
from tiffin.sources.documents import parse_courier_documents
from tiffin.sources.inputs import Inputs
from tiffin.sources.runs import get_latest_run
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming import facts, feeds, matching, orphans

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 50
LEDGER_MODES = {
    "upsert": ledger.upsert_ledger,
    "incremental": ledger.load_and_refresh,
    "replace": ledger.load_and_replace,
}
EXPORTS = ("deliveries", "courier-statements", "restaurant-statements")
STREAMS = (
    "courier-dimension",
    "delivery-stage",
    "courier-ledger",
    "new-versions",
    "orphans",
    "settlement",
    "hourly-monitor",
    "order-matches",
)


class JobFailedError(RuntimeError):
    """Raised when a job cannot complete because its input is missing or invalid."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tiffin").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("tiffin")
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    locations = map(dict, (options.table, options.landed, options.responses))
    inputs = Inputs(spark, options.data_dir, *locations)
    try:
        options.command(inputs, options)
    except (JobFailedError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0


def _init(inputs: Inputs, options: Namespace) -> None:
    """Create the missing warehouse tables."""
    warehouse = Warehouse(inputs.spark, options.warehouse)
    for name in options.adopt:
        table = tables.get_tables_by_name()[name]
        schema.import_table(warehouse, table, inputs.location(table))
    if options.report_by_day:
        warehouse.create(tables.SETTLEMENT_REPORT_BY_DAY)
    schema.create_missing_tables(warehouse)


def _courier_run(inputs: Inputs, options: Namespace) -> None:
    """Load one courier and delivery feed run into staging, dimension, fact and ledger tables."""
    input_feeds = _read_feeds(inputs)
    run_ts = options.run_ts or get_latest_run(input_feeds.pages)
    if run_ts is None:
        raise JobFailedError("the delivery feed holds no run")
    if not courier_job.run_once(
        _open_warehouse(inputs, options), input_feeds, run_ts, options.complete_only
    ):
        reason = (
            "was not fetched completely"
            if options.complete_only
            else "has no unbroken page"
        )
        raise JobFailedError(f"run {run_ts} {reason}")


def _courier_catch_up(inputs: Inputs, options: Namespace) -> None:
    """Process all pending runs of the courier and delivery feeds."""
    warehouse = _open_warehouse(inputs, options)
    run_range = (options.since, options.until)
    courier_job.catch_up(
        warehouse, _read_feeds(inputs), *run_range, complete_only=options.complete_only
    )


def _recover_orphans(inputs: Inputs, options: Namespace) -> None:
    """Load deliveries that were skipped because their courier record arrived late."""
    recover_orphans(_open_warehouse(inputs, options), _read_feeds(inputs))


def _courier_names(inputs: Inputs, options: Namespace) -> None:
    """Update the courier name history."""
    documents_df = parse_courier_documents(inputs.read(tables.COURIER_FEED))
    extend_name_history(_open_warehouse(inputs, options), documents_df)


def _facts(inputs: Inputs, options: Namespace) -> None:
    """Load all staged deliveries into the fact table."""
    warehouse = _open_warehouse(inputs, options)
    if not options.strict:
        load_facts(warehouse)
    elif invalid_count := load_facts_strictly(warehouse).offending:
        raise JobFailedError(f"{invalid_count} staged documents break a constraint")


def _ledger(inputs: Inputs, options: Namespace) -> None:
    """Refresh the ledger. All modes except upsert first load staged rows into the fact table."""
    LEDGER_MODES[options.mode](_open_warehouse(inputs, options))


def _settle(inputs: Inputs, options: Namespace) -> None:
    """Refresh the daily restaurant settlement report."""
    warehouse = _open_warehouse(inputs, options)
    sales = Sales(*map(inputs.read, SALES_TABLES))
    if options.replace:
        replace_report(warehouse, daily_report(sales))
    elif options.since is not None:
        settle_recent(warehouse, sales, options.since)
    else:
        settle(warehouse, sales)


def _restaurants(inputs: Inputs, options: Namespace) -> None:
    """Stage the restaurant feed's changes and refresh the restaurant and product dimensions."""
    warehouse = _open_warehouse(inputs, options)
    feed_df = inputs.read(tables.RESTAURANT_FEED)
    restaurants.stage_restaurants(warehouse, feed_df)
    restaurants.refresh_dimension(warehouse, feed_df)
    restaurants.refresh_products(warehouse, feed_df)


def _loyalty(inputs: Inputs, options: Namespace) -> None:
    """Stage the loyalty ranks and accounts."""
    warehouse = _open_warehouse(inputs, options)
    loyalty.stage_ranks(warehouse, inputs.read(tables.BONUS_RANK_FEED))
    loyalty.stage_accounts(warehouse, inputs.read(tables.BONUS_USER_FEED))


def _export(inputs: Inputs, options: Namespace) -> None:
    """Export files for downstream teams and print the output folders."""
    warehouse = _open_warehouse(inputs, options)
    match options.name:
        case "deliveries":
            folders = exports.export_deliveries(warehouse)
        case "courier-statements":
            folders = exports.export_courier_statements(warehouse)
        case _:
            report_df = warehouse.read(tables.SETTLEMENT_REPORT)
            folders = exports.export_restaurant_statements(warehouse, report_df)
    print(*folders, sep="\n")


def _stream(inputs: Inputs, options: Namespace) -> None:
    """Run a streaming job on the files that have landed since its last run."""
    warehouse = _open_warehouse(inputs, options)
    _start_stream(options.name, warehouse, inputs, options.every).awaitTermination()


def _query(inputs: Inputs, options: Namespace) -> None:
    """Run a predefined query on the tables in --data-dir. List the queries if no name is given."""
    if options.name is None:
        for name, query in get_all_queries().items():
            print(f"{name}: {query.__doc__}")
    elif inputs.data_dir is None:
        raise JobFailedError("a query needs --data-dir")
    else:
        _show_or_write(
            get_all_queries()[options.name](inputs.spark, inputs.data_dir),
            options.output,
        )


def _sql(inputs: Inputs, options: Namespace) -> None:
    """Run a Spark SQL query on the warehouse's current tables."""
    schema.register_views(_open_warehouse(inputs, options))
    _show_or_write(inputs.spark.sql(options.statement), options.output)


def _check(inputs: Inputs, options: Namespace) -> None:
    """Count the stored rows that violate a not-null, unique or range constraint."""
    violations_df = build_constraint_report(
        _open_warehouse(inputs, options).read
    ).filter("broken_rows > 0")
    _show_or_write(violations_df, options.output)


def _maintain(inputs: Inputs, options: Namespace) -> None:
    """Compact fragmented partitions and print the folders that are no longer in use."""
    warehouse = _open_warehouse(inputs, options)
    for table in filter(warehouse.exists, tables.get_tables_by_name().values()):
        maintenance.compact(warehouse, table)
        for folder in maintenance.find_unused_folders(
            warehouse, table, options.keep_versions
        ):
            print(folder)


def _start_stream(
    name: str, warehouse: Warehouse, inputs: Inputs, trigger_interval: str | None
) -> StreamingQuery:
    stream, read = inputs.stream, inputs.read
    match name:
        case "courier-dimension":
            return feeds.start_courier_dimension(
                warehouse, stream(tables.COURIER_FEED), trigger_interval
            )
        case "delivery-stage":
            return feeds.start_delivery_stage(
                warehouse,
                stream(tables.DELIVERY_PAGES),
                lambda: get_courier_first_seen(
                    warehouse, parse_courier_documents(read(tables.COURIER_FEED))
                ),
                trigger_interval,
            )
        case "courier-ledger":
            return feeds.start_courier_ledger(
                warehouse, stream(tables.DELIVERY_PAGES), trigger_interval
            )
        case "new-versions":
            return feeds.start_new_versions(
                warehouse, stream(tables.DELIVERY_PAGES), trigger_interval
            )
        case "orphans":
            streams = stream(tables.DELIVERY_PAGES), stream(tables.COURIER_FEED)
            dimension_df = warehouse.read(tables.COURIERS)
            return orphans.start_orphan_release(
                warehouse, *streams, dimension_df, trigger_interval
            )
        case "settlement":
            sale_lines_table, *dimension_tables = SALES_TABLES
            sales = Sales(stream(sale_lines_table), *map(read, dimension_tables))
            return facts.start_settlement_stream(warehouse, sales, trigger_interval)
        case "hourly-monitor":
            return facts.start_hourly_monitor(
                warehouse, stream(tables.DELIVERIES), trigger_interval
            )
        case _:
            streams = stream(tables.ORDERS), stream(tables.DELIVERIES)
            return matching.start_order_matching(
                warehouse, *streams, read(tables.TIMESTAMPS), trigger_interval
            )


def _open_warehouse(inputs: Inputs, options: Namespace) -> Warehouse:
    """Open an existing warehouse. Only ``init`` creates one, so a mistyped path fails fast."""
    warehouse = Warehouse(inputs.spark, options.warehouse)
    if warehouse.manifest.version == 0:
        raise JobFailedError(
            f"there is no warehouse at {warehouse.root}; run init first"
        )
    return warehouse


def _read_feeds(inputs: Inputs) -> courier_job.Feeds:
    return courier_job.Feeds(
        inputs.read(tables.COURIER_FEED), inputs.read(tables.DELIVERY_PAGES)
    )


def _show_or_write(df: DataFrame, output_path: str | None) -> None:
    if output_path is None:
        df.show(MAX_DISPLAY_ROWS)
    else:
        df.write.parquet(output_path)


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp as a naive datetime. As in the feeds, any UTC offset is ignored."""
    return datetime.fromisoformat(text).replace(tzinfo=None)


def _parse_named_location(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if name not in tables.get_tables_by_name() or not location:
        raise argparse.ArgumentTypeError(
            f"expected a known table and its location, not {text!r}"
        )
    return name, location


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tiffin", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    location_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_named_location,
        "metavar": "NAME=PATH",
    }
    complete_help = (
        "refuse a run in which a page was lost, or broken and not fetched again"
    )
    output_help = (
        "write the result to this new Parquet folder instead of showing its first rows"
    )

    def add_command(
        name: str, handler: Callable, warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if warehouse:
            subparser.add_argument(
                "--warehouse", required=True, help="the warehouse's root folder"
            )
        subparser.add_argument(
            "--data-dir", help="a folder with input tables as NAME.parquet"
        )
        subparser.add_argument(
            "--table", **location_kwargs, help="one input table's Parquet files"
        )
        subparser.add_argument(
            "--landed", **location_kwargs, help="one input table's landed JSON lines"
        )
        subparser.add_argument(
            "--responses",
            **location_kwargs,
            help="one feed's raw responses, a file each",
        )
        return subparser

    command = add_command("init", _init)
    command.add_argument(
        "--adopt",
        nargs="+",
        default=[],
        choices=tables.get_tables_by_name(),
        metavar="NAME",
        help="input tables that become warehouse tables without being copied",
    )
    command.add_argument(
        "--report-by-day",
        action="store_true",
        help="give the settlement report a folder per date",
    )

    command = add_command("courier-run", _courier_run)
    command.add_argument(
        "--run-ts",
        type=_parse_timestamp,
        help="the run to apply; by default the newest",
    )
    command.add_argument("--complete-only", action="store_true", help=complete_help)

    command = add_command("courier-catch-up", _courier_catch_up)
    command.add_argument(
        "--since", type=_parse_timestamp, help="the earliest run to apply"
    )
    command.add_argument(
        "--until", type=_parse_timestamp, help="the latest run to apply"
    )
    command.add_argument("--complete-only", action="store_true", help=complete_help)

    add_command("recover-orphans", _recover_orphans)
    add_command("courier-names", _courier_names)

    command = add_command("facts", _facts)
    command.add_argument(
        "--strict", action="store_true", help="load nothing if a document is bad"
    )

    command = add_command("ledger", _ledger)
    command.add_argument("--mode", choices=LEDGER_MODES, default="upsert")

    command = add_command("settle", _settle).add_mutually_exclusive_group()
    command.add_argument(
        "--replace", action="store_true", help="drop stale days, book corrections"
    )
    command.add_argument(
        "--since",
        type=_parse_timestamp,
        help="recompute only days with orders since then",
    )

    add_command("restaurants", _restaurants)
    add_command("loyalty", _loyalty)

    command = add_command("export", _export)
    command.add_argument("name", choices=EXPORTS)

    command = add_command("stream", _stream)
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--every", help='keep running, with a batch every "1 minute" or the like'
    )

    command = add_command("query", _query, warehouse=False)
    command.add_argument("name", nargs="?", choices=get_all_queries(), metavar="NAME")
    command.add_argument("--output", help=output_help)

    command = add_command("sql", _sql)
    command.add_argument("statement")
    command.add_argument("--output", help=output_help)

    command = add_command("check", _check)
    command.add_argument("--output", help=output_help)

    command = add_command("maintain", _maintain)
    command.add_argument(
        "--keep-versions",
        type=int,
        default=200,
        help="how many past states must stay readable",
    )
    return parser
