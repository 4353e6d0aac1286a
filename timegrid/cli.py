"""The command line: set up a store, run collectors, keep the store in shape, and query it."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from timegrid import routines
from timegrid.analytics.views import build_sql_views
from timegrid.analytics.writes import audit_writes, write_summary
from timegrid.collectors import COLLECTORS, run_collector
from timegrid.functions.times import ensure_utc
from timegrid.jobs import backup
from timegrid.jobs.bootstrap import initialize_store
from timegrid.jobs.history import read_with_lineage
from timegrid.jobs.receipts import RetryRule, retry_list
from timegrid.plans.by_name import RequestError, run_by_name
from timegrid.plans.defaults import WORK_DIR_CONF_KEY, read_table
from timegrid.plans.index import all_queries
from timegrid.schemas import INPUT_TABLES, PRICES, STORE_TABLES, WRITE_METRICS
from timegrid.session import build_session
from timegrid.settings import Settings
from timegrid.sources.landing import LandingFolder
from timegrid.sources.sql import run_sql
from timegrid.sources.tables import DataFolder
from timegrid.stopping import stop_on_signals
from timegrid.store import Store
from timegrid.store.files import Folder
from timegrid.streaming.deliveries import (
    get_delivery_counts,
    detect_delivery_shortfalls,
)
from timegrid.streaming.runner import await_all

INBOX_FORMATS = {"json": LandingFolder, "parquet": DataFolder}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("timegrid").setLevel(logging.INFO)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")
        return
    if "stop" in options:
        _install_signal_handlers(options)
    else:
        options.run(_get_or_create_session(options), options)


def _get_or_create_session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.master)


def _install_signal_handlers(options: argparse.Namespace) -> None:
    """Let Ctrl-C or a termination request end a long command in good order, from before Spark has started."""
    with stop_on_signals(options.stop):
        try:
            spark = _get_or_create_session(options)
        except KeyboardInterrupt:
            return
        # A session that starts takes Ctrl-C for itself, so the signals are claimed once more.
        with stop_on_signals(options.stop):
            if not options.stop.is_set():
                options.run(spark, options)


def _init(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create a store's missing tables and seed its collector state."""
    initialize_store(Store(spark, options.store), options.now or Settings().now())


def _collect(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a collector from where it last stopped."""
    settings = Settings(
        backfill_months=options.months,
        backfill_step=options.step,
        backfill_pause_at=options.pause_at,
        backfill_catch_up=options.catch_up,
        keep_item_versions=options.keep_versions,
        strict_time_zones=not options.lenient_time_zones,
        fixed_time=options.now,
    )
    inbox = INBOX_FORMATS[options.format](spark, options.inbox, options.files_per_batch)
    run_collector(
        options.type,
        Store(spark, options.store),
        inbox,
        settings,
        options.every,
        options.stop,
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take the feed of parsed records in a folder of Parquet tables into a store."""
    routines.load_feed(
        Store(spark, options.store),
        DataFolder(spark, options.data),
        Settings(fixed_time=options.now),
    )


def _monitor(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the live monitors of the feed or of the errors from where they last stopped."""
    store = Store(spark, options.store)
    data = DataFolder(spark, options.data, options.files_per_batch)
    streams = routines.MONITORS[options.subject](
        store, data, Settings(fixed_time=options.now), options.every
    )
    await_all(*streams, stop=options.stop)


def _activity(spark: SparkSession, options: argparse.Namespace) -> None:
    """Sum up the collectors' recent writes, or the feed's deliveries or shortfalls, from a store's own summaries."""
    store = Store(spark, options.store)
    since = Settings(fixed_time=options.now).now() - options.hours
    if options.subject == "writes":
        report = write_summary(
            store.table(WRITE_METRICS).read_range(since), options.minutes
        )
    elif options.subject == "deliveries":
        report = get_delivery_counts(store, options.minutes, since)
    else:
        report = detect_delivery_shortfalls(store, since, since + options.hours)
    _output_result(report.orderBy(report.columns), options)


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the batches whose reported inserts differ from the rows that the history has of them."""
    store = Store(spark, options.store)
    batches = audit_writes(
        store.table(WRITE_METRICS).read(), read_with_lineage(store.table(PRICES))
    )
    _output_result(
        batches.filter("verdict <> 'agrees'").orderBy(
            "recorded_at", "run_id", "batch_id"
        ),
        options,
    )


def _retries(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the backfill requests that have only unusable responses, and when to make each again."""
    settings = Settings(backfill_months=options.months, fixed_time=options.now)
    requests = retry_list(
        Store(spark, options.store),
        settings,
        RetryRule(max_attempts=options.max_attempts),
    )
    _output_result(
        requests.orderBy("state", "retry_at", "collector_name", "requested_ts"), options
    )


def _check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Register recent gaps, repair the snapshot and resolve old errors."""
    routines.check_store(
        Store(spark, options.store),
        Settings(fixed_time=options.now),
        timedelta(hours=options.hours),
    )


def _maintain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Drop the history's expired days if a retention is given, compact old days, and list what can be purged."""
    store = Store(spark, options.store)
    settings = Settings(fixed_time=options.now)
    for folder in routines.maintain_store(store, settings, options.retention_months):
        print(folder)


def _backup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy a store's tables to a new folder of Parquet tables."""
    backup.back_up(Store(spark, options.store), DataFolder(spark, options.folder))


def _restore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a store's tables from a backup, or from any folder of Parquet tables."""
    names = Folder(spark, options.folder).names_in(".")
    specs = [spec for spec in STORE_TABLES if f"{spec.name}.parquet" in names]
    if not specs:
        raise SystemExit(f"{options.folder} holds none of a store's tables.")
    backup.restore(
        Store(spark, options.store), DataFolder(spark, options.folder), specs
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on a store or a folder of Parquet tables; an omitted setting keeps the query's own."""
    settings = {name: getattr(options, name) for name, _, _ in QUERY_OPTIONS.values()}
    if "now" in inspect.signature(all_queries()[options.name]).parameters:
        settings["now"] = Settings().now() if options.current else options.now
    if options.work_folder:
        spark.conf.set(WORK_DIR_CONF_KEY, options.work_folder)
    try:
        _output_result(
            run_by_name(all_queries(), spark, options.data, options.name, **settings),
            options,
        )
    except RequestError as problem:
        raise SystemExit(str(problem)) from problem


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL query on a store or a folder of Parquet tables."""
    names = {
        name.removesuffix(".parquet")
        for name in Folder(spark, options.data).names_in(".")
    }
    specs = [spec for spec in (*INPUT_TABLES, *STORE_TABLES) if spec.name in names]
    tables = build_sql_views(
        {spec.name: read_table(spark, options.data, spec) for spec in specs}
    )
    time_range = (
        (options.since, options.now or Settings().now()) if options.since else None
    )
    _output_result(
        run_sql(spark, options.query, tables, dict(options.parameter), time_range),
        options,
    )


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)


def _instant(text: str) -> datetime:
    try:
        return ensure_utc(datetime.fromisoformat(text))
    except ValueError as problem:
        raise argparse.ArgumentTypeError(str(problem)) from problem


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _days(text: str) -> timedelta:
    return timedelta(days=float(text))


# For each flag of the query command: the queries' parameter, its type and its meaning.
QUERY_OPTIONS = {
    "--item": ("item_id", int, "the item to report on"),
    "--hours": ("lookback", _hours, "how far back from now to look"),
    "--since": ("start", _instant, "the ISO time at which the report starts"),
    "--months": ("months", int, "the months to backfill or to retain"),
    "--limit": ("limit", int, "the length of a ranking"),
    "--min-price": ("min_price", int, "the price above which rows count"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="timegrid", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def command(
        run: Callable[[SparkSession, argparse.Namespace], None], *paths: str
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        added.add_argument(
            "--master",
            help="Spark master; by default spark-submit's, or all local cores",
        )
        added.add_argument(
            "--now",
            type=_instant,
            help="stop the clock at this ISO time, which must have a zone",
        )
        for path in paths:
            added.add_argument(path)
        return added

    command(_init, "store")
    command(_load, "store", "data")
    command(_check, "store").add_argument(
        "--hours", type=float, default=24, help="how far back to look"
    )
    command(_backup, "store", "folder")
    command(_restore, "store", "folder")
    command(_maintain, "store").add_argument(
        "--retention-months", type=int, help="drop the days older than this"
    )

    collect = command(_collect, "store", "inbox")
    collect.add_argument("type", choices=COLLECTORS)
    collect.add_argument(
        "--format",
        choices=INBOX_FORMATS,
        default="json",
        help="how the inbox holds the responses",
    )
    collect.add_argument(
        "--step-days",
        dest="step",
        type=_days,
        default=Settings.backfill_step,
        help="how much to backfill at once",
    )
    collect.add_argument(
        "--pause-at",
        type=_instant,
        help="backfill nothing before this ISO time for now",
    )
    collect.add_argument(
        "--catch-up",
        action="store_true",
        help="also load backfill responses that land late",
    )
    collect.add_argument(
        "--keep-versions",
        action="store_true",
        help="record every version of each catalogue item",
    )
    collect.add_argument(
        "--lenient-time-zones",
        action="store_true",
        help="take times without a zone as UTC",
    )
    retries = command(_retries, "store")
    retries.add_argument(
        "--max-attempts",
        type=int,
        default=RetryRule.max_attempts,
        help="then a request is given up",
    )
    for planner in (collect, retries):
        planner.add_argument(
            "--months",
            type=int,
            default=Settings.backfill_months,
            help="how far to backfill",
        )
    monitor = command(_monitor, "store", "data")
    monitor.add_argument("subject", choices=routines.MONITORS)
    for streamer in (collect, monitor):
        streamer.set_defaults(stop=Event())
        streamer.add_argument(
            "--every",
            type=_seconds,
            metavar="SECONDS",
            help="keep running and look for new input",
        )
        streamer.add_argument(
            "--files-per-batch",
            type=int,
            help="work off a backlog in batches of this many files",
        )

    activity = command(_activity, "store")
    activity.add_argument("subject", choices=("writes", "deliveries", "shortfalls"))
    activity.add_argument(
        "--hours", type=_hours, default="24", help="how far back to look"
    )
    activity.add_argument(
        "--minutes",
        type=_minutes,
        default="60",
        help="the period of writes or deliveries",
    )

    query = command(_query, "data")
    sql = command(_sql, "data")
    query.add_argument("name", choices=all_queries(), metavar="name")
    for flag, (name, kind, meaning) in QUERY_OPTIONS.items():
        query.add_argument(flag, dest=name, type=kind, help=meaning)
    query.add_argument(
        "--current",
        action="store_true",
        help="report as of the real clock, instead of --now",
    )
    query.add_argument(
        "--work-folder",
        help="where a query that writes puts its store, with any quarantine tables",
    )
    sql.add_argument("query")
    sql.add_argument(
        "--parameter",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="bind :NAME",
    )
    sql.add_argument(
        "--since",
        type=_instant,
        help="start of the range for the time macros, which ends now",
    )
    for reader in (activity, command(_audit, "store"), retries, query, sql):
        reader.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        reader.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="else print this many rows",
        )
    return parser
