"""Command-line interface with one subcommand per job, for schedulers or `spark-submit`."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from daybook import schemas
from daybook.plans.attendance import queries as attendance_queries
from daybook.plans.attendance.daily import run_daily_attendance
from daybook.plans.attendance.restatement import run_restatement
from daybook.plans.attendance.retention import purge_former_interns
from daybook.plans.attendance.store import AttendanceStore
from daybook.plans.feeds import queries as feed_queries
from daybook.plans.feeds.polling import landing_table, poll_feeds
from daybook.plans.market import queries as market_queries
from daybook.plans.prices import queries as price_queries
from daybook.plans.prices.hourly import run_hourly_prices
from daybook.plans.prices.incremental import load_landed_days
from daybook.plans.prices.store import PriceStore
from daybook.plans.registry import queries as registry_queries
from daybook.plans.registry.intake import pet_table, run_pet_registry
from daybook.session import build_session
from daybook.sources.inputs import register_views, run_query
from daybook.sources.table import Table, read_rows
from daybook.streaming import market, outages, prices
from daybook.streaming import queries as stream_queries
from daybook.streaming.attendance import stream_attendance
from daybook.streaming.runner import read_stream

_QUERY_MODULES = [
    feed_queries,
    price_queries,
    market_queries,
    attendance_queries,
    registry_queries,
    stream_queries,
]

_STORED_TABLES: dict[str, Callable[[SparkSession, str], Table]] = {
    "gold_price": lambda spark, folder: PriceStore(spark, folder).gold,
    "crypto_price": lambda spark, folder: PriceStore(spark, folder).crypto,
    "intern_attendance": lambda spark, folder: AttendanceStore(spark, folder).records,
    "pet": pet_table,
}

# Maps each stream name to (start function, input tables, target store class or None).
_STREAM_JOBS = {
    "prices": (prices.stream_prices, ["payloads"], PriceStore),
    "conversions": (prices.stream_conversions, ["payloads"], PriceStore),
    "reports": (prices.stream_reports, ["gold_price", "crypto_price"], PriceStore),
    "attendance": (stream_attendance, ["attendance_events"], AttendanceStore),
    "windows": (market.stream_window_stats, ["crypto_price"], None),
    "alerts": (market.stream_jump_alerts, ["crypto_price"], None),
    "outages": (outages.stream_outages, ["payloads"], None),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, and write its result to `--out` or show the first rows."""
    args = _build_parser().parse_args(argv)
    result = args.run(spark or build_session(), args)
    if result is not None and args.out:
        result.write.parquet(args.out)
    elif result is not None:
        result.show(truncate=60)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the `queries` modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _poll(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Poll each feed for this hour and write the responses to the landing table."""
    requests = read_rows(spark, args.requests, schemas.FEED_REQUESTS)
    transport = pkgutil.resolve_name(args.transport)
    landing = landing_table(spark, args.landing)
    return poll_feeds(requests, landing, transport, now=args.now, tasks=args.tasks)


def _hourly_prices(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate responses, store and convert their prices, and publish daily reports."""
    return run_hourly_prices(
        spark, args.payloads, args.store, args.since, strict=args.strict
    )


def _load_days(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally load landed price responses by day, tracking progress in a ledger."""
    landing = landing_table(spark, args.landing)
    return load_landed_days(landing, PriceStore(spark, args.store), args.before)


def _daily_attendance(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Open and close each intern's record for a range of weekdays, and summarise the month."""
    end_date = args.last or args.first
    return run_daily_attendance(spark, args.first, end_date, args.interns, args.store)


def _restate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply closures and corrections, and restate the affected monthly reports."""
    return run_restatement(spark, args.closures, args.changes, args.store)


def _purge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rewrite the attendance tables, removing interns who left before the cutoff date."""
    return purge_former_interns(spark, args.cutoff, args.data, args.store)


def _pet_registry(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load new pets and select those born between two dates."""
    results = run_pet_registry(
        spark, args.begin, args.end, args.intake, args.store, args.label
    )
    return results.pets_in_range


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialise a stored table from existing Parquet rows, preserving their ids."""
    table = _STORED_TABLES[args.table](spark, args.store)
    if table.labels():
        raise SystemExit(f"{table.path} has been written to already")
    table.append(read_rows(spark, args.source, schemas.SCHEMAS_BY_TABLE[args.table]))


def _read(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read the current rows of a stored table."""
    return _STORED_TABLES[args.table](spark, args.store).read()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a stored table into one batch to speed up reads after many writes."""
    _STORED_TABLES[args.table](spark, args.store).compact()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the files that land in INBOX/<input table>."""
    start_stream, input_tables, store_type = _STREAM_JOBS[args.name]
    streams = [
        read_stream(spark, f"{args.inbox}/{table}", table) for table in input_tables
    ]
    target = store_type(spark, args.store) if store_type else args.store
    start_stream(*streams, target, args.every).awaitTermination()


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL over the input tables, binding values to its ? or :name parameters."""
    register_views(spark, args.data)
    return run_query(spark, args.text, dict(args.named) if args.named else args.value)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query over the input tables."""
    return get_named_queries()[args.name](spark, args.data)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="daybook", description=__doc__)
    parser.add_argument("--out", help="a new folder for the result, as Parquet")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    today = datetime.now(UTC).date()

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True)
        return subparser

    poll = add_command("poll", _poll, "requests", "landing")
    poll.add_argument(
        "--transport", default="daybook.sources.http:http_get", metavar="MODULE:NAME"
    )
    poll.add_argument(
        "--now", type=datetime.fromisoformat, help="the time, if not the clock's"
    )
    poll.add_argument(
        "--tasks", type=int, help="how many tasks may call providers at once"
    )

    hourly = add_command("hourly-prices", _hourly_prices, "payloads", "store")
    hourly.add_argument(
        "--since", type=datetime.fromisoformat, help="skip what landed earlier"
    )
    hourly.add_argument(
        "--strict", action="store_true", help="fail if a step of any run fails"
    )

    load_days = add_command("load-days", _load_days, "landing", "store")
    load_days.add_argument("--before", type=date.fromisoformat, default=today)

    attendance = add_command("daily-attendance", _daily_attendance, "interns", "store")
    attendance.add_argument("--first", type=date.fromisoformat, default=today)
    attendance.add_argument("--last", type=date.fromisoformat)

    add_command("restate", _restate, "closures", "changes", "store")
    purge = add_command("purge", _purge, "data", "store")
    purge.add_argument("--cutoff", type=date.fromisoformat, required=True)

    registry = add_command("pet-registry", _pet_registry, "intake", "store")
    registry.add_argument("--begin", type=date.fromisoformat, required=True)
    registry.add_argument("--end", type=date.fromisoformat, required=True)
    registry.add_argument("--label", help="makes the load happen only once")

    add_command("import", _import, "source", "store").add_argument(
        "table", choices=_STORED_TABLES
    )
    add_command("read", _read, "store").add_argument("table", choices=_STORED_TABLES)
    add_command("compact", _compact, "store").add_argument(
        "table", choices=_STORED_TABLES
    )

    stream = add_command("stream", _stream, "inbox", "store")
    stream.add_argument("name", choices=_STREAM_JOBS)
    stream.add_argument(
        "--every", help="such as '1 minute'; otherwise catch up and end"
    )

    sql = add_command("sql", _sql, "data")
    sql.add_argument("text")
    sql_params = sql.add_mutually_exclusive_group()
    sql_params.add_argument(
        "--value", action="append", default=[], help="the next ? marker's value"
    )
    sql_params.add_argument(
        "--named", action="append", nargs=2, metavar=("NAME", "VALUE")
    )

    add_command("query", _query, "data").add_argument(
        "name", choices=get_named_queries(), metavar="NAME"
    )
    return parser
