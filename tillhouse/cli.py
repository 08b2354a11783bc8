"""Command-line interface: ``python -m tillhouse COMMAND``. A scheduler such as cron invokes one command per run."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse import defaults
from tillhouse.jobs import (
    feeds,
    history,
    marts,
    nightly,
    product_snapshot,
    session_starts,
    status,
    transfer,
    violations,
)
from tillhouse.jobs.inserts import insert_rows, preview
from tillhouse.plans.closing import build_closing_report
from tillhouse.session import build_session
from tillhouse.sources.database import PART, Database
from tillhouse.sources.files import read_table, get_table_path
from tillhouse.sources.schemas import RAW_TABLES
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import carts, logins, orders, routing
from tillhouse.streaming.runner import run_available_now, read_file_stream

# job name: (job function, streaming source tables, static raw tables)
STREAMS = {
    "successful-logins": (logins.forward_successful_logins, ["login_events"], []),
    "daily-activity": (logins.track_daily_activity, ["login_events"], []),
    "new-users": (logins.track_new_users, ["login_events"], ["signup_events"]),
    "quick-purchases": (
        logins.match_logins_to_purchases,
        ["login_events", "session_events"],
        [],
    ),
    "order-state": (orders.track_order_state, ["order_status_events"], []),
    "sold-prices": (orders.track_sold_prices, ["order_items"], ["shop_orders"]),
    "open-carts": (carts.track_open_carts, ["session_events"], []),
    "inbound-routing": (routing.route_inbound, ["inbound_records"], []),
}

MART_REBUILDERS = {
    "fact_order_lines": marts.rebuild_order_line_facts,
    "fact_user_days": marts.rebuild_user_day_facts,
    "clean_session_events": marts.rebuild_clean_clickstream,
}

_MAX_DISPLAY_ROWS = 40


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.history, args.prefix)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the feeds, book orders, advance statuses, pay refunds and refresh the product snapshot."""
    _show(
        nightly.run_nightly(
            _create_warehouse(spark, args),
            args.inbox,
            args.run_time,
            args.snapshots_from,
        )
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the staging views and dimensions, or the selected ones."""
    _show(
        marts.describe_models(
            marts.build_models(
                _create_warehouse(spark, args), args.select, args.clock, args.run_date
            )
        )
    )


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a full refresh of one of the large marts."""
    print(
        f"{MART_REBUILDERS[args.table](_create_warehouse(spark, args)).count()} rows in {args.table}"
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one inbound feed into its raw table."""
    inbound_df = read_table(spark, args.inbox, "inbound_records")
    print(feeds.load_feed(_create_warehouse(spark, args), inbound_df, args.feed).counts)


def _insert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Atomically insert Parquet rows into a raw table; nothing is written if any row violates a constraint."""
    table = _create_warehouse(spark, args).raw(args.table)
    print(
        f"{insert_rows(table, spark.read.parquet(args.rows), load_id=args.load_id).count()} rows inserted"
    )


def _import_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the raw tables of a data folder into an empty warehouse, partitioned by day."""
    warehouse = _create_warehouse(spark, args)
    history.import_history(warehouse, args.data)
    _show(
        history.summarize_imported_days(warehouse)
        .groupBy("table_name")
        .sum("row_count")
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the raw rows that violate a key, length or JSON constraint, and show the failed constraints."""
    _show(
        violations.audit_constraints(_create_warehouse(spark, args)).filter(
            "failed_rows > 0"
        )
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a day's activity and the open orders that have waited longest."""
    report = build_closing_report(spark, args.data, args.as_of)
    _show(report.summary)
    _show(report.worklist.orderBy("days_in_state", "order_id", ascending=[False, True]))


def _session_starts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one day's successful logins as session starts, or all days on the first run."""
    warehouse = _create_warehouse(spark, args)
    table = session_starts.load_session_starts(
        warehouse, warehouse.raw("login_events").read, args.day
    )
    print(f"{table.read().count()} session starts are stored")


def _advance(spark: SparkSession, args: argparse.Namespace) -> None:
    """Place new orders and close those whose return period is over."""
    print(status.run_timed_pass(_create_warehouse(spark, args), args.as_of).counts)


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Catch up on missed status update runs."""
    result = status.run_catch_up(_create_warehouse(spark, args), args.days)
    print(f"resumed on {result.resume_day}: {result.counts}")


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the product snapshot for a date range."""
    num_days = product_snapshot.backfill_snapshots(
        _create_warehouse(spark, args), args.first_day, args.last_day
    )
    print(f"{num_days} days processed")


def _preview(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a few rows of a raw table."""
    _show(preview(_create_warehouse(spark, args).raw(args.table)))


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a raw table to the database at TILLHOUSE_JDBC_URL."""
    transfer.export_table(
        _create_warehouse(spark, args), args.table, Database.from_environment()
    )


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import a table from the database at TILLHOUSE_JDBC_URL into a data folder."""
    database = Database.from_environment()
    transfer.import_table(
        spark,
        database,
        args.table,
        args.data,
        args.source,
        args.split_by,
        dict(args.column),
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a live table from the new files in the inbox."""
    job, streaming_tables, static_tables = STREAMS[args.job]
    warehouse = _create_warehouse(spark, args)
    streams = [
        read_file_stream(
            spark, get_table_path(args.inbox, name), name, args.files_per_batch
        )
        for name in streaming_tables
    ]
    run_available_now(
        job(
            *streams, *[warehouse.raw(name).read() for name in static_tables], warehouse
        )
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a data folder."""
    result_df = args.query(
        spark, args.data, **({"as_of": args.as_of} if args.as_of else {})
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df)


def _time(text: str) -> datetime:
    return datetime.now() if text == "now" else datetime.fromisoformat(text)


def _ready_made_query(path: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, name = f"tillhouse.{path}".rpartition(".")
    try:
        return getattr(importlib.import_module(module), name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"there is no query {path}; try plans.sales.daily_revenue"
        ) from error


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="An online shop's event warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    time_kwargs = {"type": _time, "metavar": "'YYYY-MM-DD HH:MM'"}
    fixed_time_kwargs = {**time_kwargs, "type": datetime.fromisoformat}
    raw_tables = [spec.name for spec in RAW_TABLES]

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        return command

    def add_job_command(
        name: str, handler: Callable, reads_inbox: bool = False
    ) -> argparse.ArgumentParser:
        command = add_command(name, handler)
        command.add_argument(
            "--warehouse", required=True, help="the warehouse's folder"
        )
        command.add_argument(
            "--history", help="data folder that a new warehouse's raw tables start from"
        )
        command.add_argument(
            "--prefix",
            default="",
            help="put before each namespace's name in the catalog",
        )
        if reads_inbox:
            command.add_argument(
                "--inbox", required=True, help="data folder with the new deliveries"
            )
        return command

    command = add_job_command("nightly", _nightly, reads_inbox=True)
    command.add_argument(
        "--run-time",
        required=True,
        help="give the same time again to restart a run",
        **fixed_time_kwargs,
    )
    command.add_argument(
        "--snapshots-from", default=defaults.HISTORY_START, **date_kwargs
    )

    command = add_job_command("build", _build)
    command.add_argument(
        "--select",
        nargs="+",
        choices=marts.MODELS,
        default=marts.MODELS,
        metavar="MODEL",
    )
    command.add_argument("--clock", help="default: now", **time_kwargs)
    command.add_argument(
        "--run-date",
        help="the day of the product snapshot; default: the clock's",
        **date_kwargs,
    )

    add_job_command("rebuild", _rebuild).add_argument(
        "table", choices=list(MART_REBUILDERS)
    )
    add_job_command("load", _load, reads_inbox=True).add_argument(
        "feed", choices=feeds.LOADABLE_FEEDS
    )
    add_job_command("session-starts", _session_starts).add_argument(
        "--day", help="default: today", **date_kwargs
    )
    add_job_command("advance", _advance).add_argument(
        "--as-of", help="default: now", **time_kwargs
    )
    add_job_command("catch-up", _catch_up).add_argument(
        "--days", type=int, required=True
    )

    command = add_job_command("backfill", _backfill)
    command.add_argument("--first-day", default=defaults.HISTORY_START, **date_kwargs)
    command.add_argument(
        "--last-day", default=date.today(), help="default: today", **date_kwargs
    )

    command = add_job_command("insert", _insert)
    command.add_argument("table", choices=raw_tables)
    command.add_argument(
        "--rows", required=True, help="Parquet file or folder with the rows"
    )
    command.add_argument(
        "--load-id", help="a name under which the insert happens only once"
    )

    add_job_command("import-history", _import_history).add_argument(
        "--data", required=True, help="the data folder"
    )
    add_job_command("audit", _audit)
    add_job_command("preview", _preview).add_argument("table", choices=raw_tables)
    add_job_command("export", _export).add_argument("table", choices=raw_tables)

    command = add_job_command("stream", _stream, reads_inbox=True)
    command.add_argument("job", choices=list(STREAMS))
    command.add_argument("--files-per-batch", type=int)

    command = add_command("import", _import)
    command.add_argument("table", choices=raw_tables)
    command.add_argument("--data", required=True, help="the data folder")
    command.add_argument(
        "--source", help="the table's name in the database, if it differs"
    )
    command.add_argument(
        "--split-by",
        default=PART,
        help="integer column or expression that divides the reading",
    )
    command.add_argument(
        "--column",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "NAME_IN_DATABASE"),
    )

    command = add_command("report", _report)
    command.add_argument("--data", required=True, help="a data folder or a warehouse")
    command.add_argument("--as-of", help="default: now", **time_kwargs)

    command = add_command("query", _query)
    command.add_argument(
        "query", type=_ready_made_query, help="for example plans.sales.daily_revenue"
    )
    command.add_argument(
        "--data",
        required=True,
        help="a data folder or, for a report or model, a warehouse",
    )
    command.add_argument(
        "--output",
        help="a new folder for the result as Parquet; by default it is shown",
    )
    command.add_argument(
        "--as-of",
        help="a time or 'now', for a report that depends on one",
        **time_kwargs,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The process exits with a non-zero status on failure."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if (
        args.run is _query
        and args.as_of
        and "as_of" not in inspect.signature(args.query).parameters
    ):
        parser.error(f"{args.query.__name__} takes no time")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(args.master), args)
