"""Anti-money-laundering data jobs for Apache Spark."""

from __future__ import annotations

import argparse
import json
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgersift.catalog import QUERIES
from ledgersift.functions.dates import Period
from ledgersift.operators.similarity import SPELLING_TOLERANCE, Tolerance
from ledgersift.plans.feeds import delivery, deposits, party_sync, wire_totals
from ledgersift.plans.feeds.layouts import ACCOUNT_INTERFACES, Layout
from ledgersift.plans.feeds.rates import get_latest_rates
from ledgersift.plans.messages import manifest, requests
from ledgersift.plans.migration.context import Migration, MigrationOptions
from ledgersift.plans.migration.modules import MODULES, run_module
from ledgersift.plans.migration.rollback import roll_back
from ledgersift.plans.reports import filings, high_risk
from ledgersift.plans.screening import names, replays, rescreening, scoring
from ledgersift.plans.watchlist import directory, manual, sync
from ledgersift.runtime import build_session
from ledgersift.sources.csv_files import export_csv, read_text_csv
from ledgersift.sources.database import Database
from ledgersift.sources.regions import read_regions
from ledgersift.sources.schemas import SCHEMAS
from ledgersift.sources.tables import SourceTables
from ledgersift.sources.warehouse import Warehouse
from ledgersift.stamp import SYSTEM_ACTOR, Stamp
from ledgersift.streaming import digests, errors, payments

PASSWORD_ENV_VAR = "LEDGERSIFT_JDBC_PASSWORD"

Option = Callable[[argparse.ArgumentParser], object]
Handler = Callable[[SparkSession, Namespace], int | None]
_COMMANDS: list[tuple[Handler, Sequence[Option]]] = []


def option(name: str, help: str, **settings: object) -> Option:
    """Define a CLI argument that can be reused across subcommands."""
    return lambda parser: parser.add_argument(name, help=help, **settings)


def command(*options: Option) -> Callable[[Handler], Handler]:
    """Register the decorated function as a subcommand, using its docstring as the help text."""

    def register(handler: Handler) -> Handler:
        _COMMANDS.append((handler, options))
        return handler

    return register


def combine_options(*options: Option) -> Option:
    """Combine related CLI arguments into one reusable option."""
    return lambda parser: [add_option(parser) for add_option in options]


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp to naive UTC, as stored in the tables. No offset implies UTC."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def read_layouts(path: str) -> dict[str, Layout]:
    """Read downstream output layouts, keyed by feed name, from a local JSON file."""
    layout_configs = json.loads(Path(path).read_text(encoding="utf-8"))
    return {feed: Layout(**layout) for feed, layout in layout_configs.items()}


DATA_OPTIONS = combine_options(
    option("--data", "folder of source tables", required=True),
    option(
        "--path",
        "read one source table from elsewhere",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "PATH"),
    ),
)
OUT_OPTION = option("--out", "folder that the job publishes to", required=True)
FILES_OPTION = option("--files", "folder of input files", required=True)
ACTOR_OPTION = option("--actor", "who is stamped on changed rows", default=SYSTEM_ACTOR)
RUN_TIME_OPTION = option("--at", "the run time in UTC; now if not given", type=utc_time)
INTERVAL_OPTION = option("--every", "keep running at this interval, such as '1 minute'")
RUN_ID_OPTION = option(
    "--run-id", "the migration wave", default=MigrationOptions.run_id
)
TABLE = option("table", "name of a published table")
WATCHLISTS_OPTION = option(
    "--lists", "read the watchlists that sync-watchlists published to this folder"
)
TOLERANCE_OPTIONS = combine_options(
    option(
        "--typos",
        "errors to forgive in a name",
        type=int,
        default=SPELLING_TOLERANCE.typos,
    ),
    option(
        "--similarity",
        "share that must agree",
        type=float,
        default=SPELLING_TOLERANCE.similarity,
    ),
    option(
        "--reworded",
        "forgive legal forms, spacing and an extra word",
        action="store_true",
    ),
)
LAYOUTS_OPTION = option(
    "--layouts",
    'JSON file with {"fields": [...], "constants": {...}} for each feed in a layout of its own',
    type=read_layouts,
)
_DATE_KWARGS = {"type": date.fromisoformat, "required": True}
RUN_DATE_OPTION = option(
    "--run-date", "the day after the one to deliver", **_DATE_KWARGS
)
_TIME_RANGE_KWARGS = {
    "type": utc_time,
    "nargs": 2,
    "required": True,
    "metavar": ("START", "END"),
}


@command(
    option("name", ", ".join(QUERIES), choices=QUERIES, metavar="NAME"),
    option("--data", "folder of source tables", required=True),
    OUT_OPTION,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query and publish the result as a table of the same name."""
    _publish_tables(args, **{args.name: QUERIES[args.name](spark, args.data)})


@command(
    TABLE, OUT_OPTION, option("--rows", "how many rows to print", type=int, default=20)
)
def show(spark: SparkSession, args: Namespace) -> None:
    """Print a published table's first rows and storage location."""
    warehouse = Warehouse(spark, args.out, read_only=True)
    warehouse.read(args.table).show(args.rows)
    print(warehouse.folder(args.table))


@command(
    DATA_OPTIONS,
    OUT_OPTION,
    ACTOR_OPTION,
    RUN_TIME_OPTION,
    option(
        "--list",
        "a list to sync, with its store and group; the head-office lists if none is given",
        nargs=3,
        action="append",
        default=[],
        metavar=("NAME", "STORE", "GROUP"),
    ),
    option(
        "--authority",
        "whose list the branch must screen",
        default=sync.DEFAULT_AUTHORITY,
    ),
    option(
        "--fold-dashes", "read dashes in categories as hyphens", action="store_true"
    ),
    option(
        "--allow-empty", "let an empty list delete its whole group", action="store_true"
    ),
    option(
        "--rescreen", "also publish the name matches that change", action="store_true"
    ),
    TOLERANCE_OPTIONS,
)
def sync_watchlists(spark: SparkSession, args: Namespace) -> None:
    """Merge the sanctions feed into the watchlists, with an audit trail."""
    custom_profile = {
        name: (store, int(group_no)) for name, store, group_no in args.list
    }
    targets = sync.build_list_targets(
        custom_profile or sync.HEAD_OFFICE_PROFILE, args.authority, args.fold_dashes
    )
    sync_args = *_ends(spark, args), targets, _build_audit_stamp(args), args.allow_empty
    if args.rescreen:
        rescreening.sync_and_screen(*sync_args, _build_tolerance(args)).groupBy(
            "change"
        ).count().show()
    else:
        print(sync.run_sync(*sync_args))


@command(
    DATA_OPTIONS,
    OUT_OPTION,
    WATCHLISTS_OPTION,
    option("--group", "only this group number", type=int),
    option("--name", "only this name"),
    option("--entity", "only this feed entity", type=int),
)
def find_entries(spark: SparkSession, args: Namespace) -> None:
    """List watchlist entries with their group's description."""
    tables = _tables(spark, args)
    filters = args.group, args.name, args.entity
    _publish_tables(
        args,
        entries=directory.find_entries(
            _load_watchlist_entries(tables, args), tables.codes, *filters
        ),
    )


@command(FILES_OPTION, OUT_OPTION)
def import_list(spark: SparkSession, args: Namespace) -> None:
    """Import a manually maintained watchlist from CSV."""
    manual.import_manual_list(Warehouse(spark, args.out), args.files)


@command(
    option("modules", "the modules to run, in order", nargs="*", default=list(MODULES)),
    DATA_OPTIONS,
    OUT_OPTION,
    RUN_ID_OPTION,
    ACTOR_OPTION,
    RUN_TIME_OPTION,
    option(
        "--prefix",
        "mark of unmapped accounts and lists",
        default=MigrationOptions.prefix,
    ),
    option(
        "--shared-numbers",
        "match customers by number, without mappings",
        action="store_true",
    ),
)
def migrate(spark: SparkSession, args: Namespace) -> int:
    """Run or resume a bank migration."""
    options = MigrationOptions(
        args.run_id, args.prefix, args.shared_numbers, _build_audit_stamp(args)
    )
    migration = Migration(_tables(spark, args), args.out, options)
    return 0 if all([run_module(migration, module) for module in args.modules]) else 1


@command(DATA_OPTIONS, OUT_OPTION, RUN_ID_OPTION)
def rollback(spark: SparkSession, args: Namespace) -> None:
    """Delete the customers created by a migration, along with all related rows."""
    migration = Migration(_tables(spark, args), args.out, MigrationOptions(args.run_id))
    roll_back(migration).show()


@command(DATA_OPTIONS, OUT_OPTION)
def export_customers(spark: SparkSession, args: Namespace) -> None:
    """Export the staged customers as fully quoted CSV, directly to the output folder."""
    tables = _tables(spark, args)
    tables.check("customer_buffer")
    export_csv(tables["customer_buffer"], args.out)


@command(
    DATA_OPTIONS,
    OUT_OPTION,
    RUN_DATE_OPTION,
    LAYOUTS_OPTION,
    option(
        "--feeds",
        "the feeds to deliver",
        nargs="+",
        choices=delivery.FEEDS,
        default=list(delivery.DAILY_FEEDS),
    ),
)
def deliver_feeds(spark: SparkSession, args: Namespace) -> None:
    """Deliver a day's core-banking feeds with control totals."""
    tables = _tables(spark, args)
    control_totals_df = delivery.deliver_feeds(
        tables, args.out, args.run_date, args.feeds, args.layouts
    )
    control_totals_df.show(truncate=False)


@command(DATA_OPTIONS, OUT_OPTION, RUN_DATE_OPTION, LAYOUTS_OPTION)
def deliver_csv(spark: SparkSession, args: Namespace) -> None:
    """Deliver feeds as CSV to fixed paths; defaults to the three account interfaces."""
    layouts = args.layouts or ACCOUNT_INTERFACES
    targets = {feed: (layout, f"{args.out}/{feed}") for feed, layout in layouts.items()}
    for feed, result in delivery.deliver_csv(
        _tables(spark, args), args.run_date, targets
    ).items():
        print(f"{feed}: {result.count} rows")


@command(DATA_OPTIONS, OUT_OPTION, ACTOR_OPTION, RUN_TIME_OPTION)
def sync_parties(spark: SparkSession, args: Namespace) -> None:
    """Apply the shareholder feed to the monitored parties, and list the customers to rescore."""
    party_sync.sync_parties(*_ends(spark, args), _build_audit_stamp(args)).groupBy(
        "outcome"
    ).count().show()


@command(DATA_OPTIONS, OUT_OPTION)
def total_wires(spark: SparkSession, args: Namespace) -> None:
    """Overwrite customers' monthly wire totals for the months covered by the transactions."""
    print(
        f"{wire_totals.publish_monthly_totals(*_ends(spark, args))} wires were left out"
    )


@command(
    DATA_OPTIONS,
    OUT_OPTION,
    option("--business-day", "the day to load", **_DATE_KWARGS),
    option("--cutoff", "load what changed since this yyyyMMdd date", required=True),
)
def load_deposits(spark: SparkSession, args: Namespace) -> None:
    """Load the time deposits that changed since a cutoff, directly into the output folder."""
    tables = _tables(spark, args)
    print(
        deposits.load_changed_deposits(tables, args.out, args.business_day, args.cutoff)
    )


@command(
    OUT_OPTION,
    option("--url", "JDBC URL of the core database", required=True),
    option("--table", "its account table", required=True),
    option("--user", f"database user; the password is read from ${PASSWORD_ENV_VAR}"),
    option("--connections", "parallel connections", type=int, default=8),
)
def extract_deposits(spark: SparkSession, args: Namespace) -> None:
    """Extract time deposits from the core database."""
    credentials = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    database = Database(
        args.url, {key: value for key, value in credentials.items() if value}
    )
    deposits.extract_deposits(
        Warehouse(spark, args.out), database, args.table, args.connections
    )


@command(
    OUT_OPTION,
    option(
        "--pattern", "path of a region's event log, with {region} in it", required=True
    ),
    option("--regions", "the region codes", nargs="+", required=True),
)
def unite_regions(spark: SparkSession, args: Namespace) -> None:
    """Union the regional event logs and publish them as one table."""
    _publish_tables(
        args, events=read_regions(spark, args.pattern, args.regions, SCHEMAS["events"])
    )


@command(
    DATA_OPTIONS,
    OUT_OPTION,
    option(
        "--lowest", "lowest risk score", type=float, default=high_risk.ScoreRange.lowest
    ),
    option(
        "--highest",
        "highest risk score",
        type=float,
        default=high_risk.ScoreRange.highest,
    ),
)
def report_high_risk(spark: SparkSession, args: Namespace) -> None:
    """Publish the report on high-risk personal customers."""
    high_risk.publish_report(
        *_ends(spark, args), high_risk.ScoreRange(args.lowest, args.highest)
    )


@command(
    DATA_OPTIONS,
    OUT_OPTION,
    option("--wanted", "CSV with the single column customer_no", required=True),
)
def extract_filings(spark: SparkSession, args: Namespace) -> None:
    """Extract suspicious-activity filings for the customers requested by an examiner."""
    tables = _tables(spark, args)
    requested_df = read_text_csv(spark, args.wanted, ["customer_no"])
    _publish_tables(
        args,
        filings=filings.get_customer_filings(
            tables["customer_master"], requested_df, tables.codes
        ),
    )


@command(DATA_OPTIONS, OUT_OPTION, WATCHLISTS_OPTION, TOLERANCE_OPTIONS)
def screen_names(spark: SparkSession, args: Namespace) -> None:
    """Screen all customer and related-party names against the active watchlists."""
    tables = _tables(spark, args)
    party_dfs = (tables["core_customer"], tables["customer_alias"])
    entries_df = _load_watchlist_entries(tables, args)
    matches_df = names.screen_customers(
        *party_dfs, entries_df, tables.codes, _build_tolerance(args)
    )
    _publish_tables(args, name_matches=matches_df)


@command(
    DATA_OPTIONS,
    OUT_OPTION,
    option("--first", "the first day to score", **_DATE_KWARGS),
    option("--last", "the last day to score", **_DATE_KWARGS),
    option(
        "--stored-model", "score with the last published model", action="store_true"
    ),
)
def score_alerts(spark: SparkSession, args: Namespace) -> None:
    """Rank a period's screening alerts with a model trained on past alert dispositions."""
    tables, warehouse = _ends(spark, args)
    messages_df = tables["payment_message"]
    period = Period.days(args.first, args.last)
    if args.stored_model:
        scoring.publish_scores(
            scoring.AlertModel.load(warehouse), messages_df, period, warehouse
        )
    else:
        scoring.train_and_score(messages_df, period, warehouse)


@command(
    DATA_OPTIONS,
    OUT_OPTION,
    option("--run-a", "when run A took place", **_TIME_RANGE_KWARGS),
    option("--run-b", "when run B took place", **_TIME_RANGE_KWARGS),
    option(
        "--suffix-length", "characters a run adds to a reference", type=int, default=1
    ),
)
def compare_replays(spark: SparkSession, args: Namespace) -> None:
    """Summarize two screening replays and publish a diff of their hits."""
    tables, warehouse = _ends(spark, args)
    replay_pair = replays.Replays(
        Period(*args.run_a), Period(*args.run_b), args.suffix_length
    )
    messages_df = tables["payment_message"]
    replays.publish_results(messages_df, replay_pair, warehouse)
    _publish_tables(
        args,
        one_sided_hits=replays.one_sided_hits(messages_df, replay_pair),
        entity_statuses=replays.classify_entity_changes(messages_df, replay_pair),
    )


_MESSAGE_FOLDER_OPTIONS = combine_options(
    FILES_OPTION,
    OUT_OPTION,
    option("--prefix", "start of the file names to take", required=True),
    option("--batch-size", "messages per batch", type=int, default=requests.BATCH_SIZE),
)
_SUFFIX_OPTION = partial(option, "--suffix", "what this replay adds to each reference")


@command(
    _MESSAGE_FOLDER_OPTIONS,
    DATA_OPTIONS,
    _SUFFIX_OPTION(default=requests.JsonRequests.reference_suffix),
)
def prepare_json_requests(spark: SparkSession, args: Namespace) -> None:
    """Convert a folder of XML payment messages to routed JSON screening requests."""
    tables, warehouse = _ends(spark, args)
    files_df = requests.route_files(
        manifest.scan_messages(spark, args.files, args.prefix), tables.codes
    )
    requests.publish_requests(
        files_df, requests.JsonRequests(args.suffix), warehouse, args.batch_size
    )


@command(
    _MESSAGE_FOLDER_OPTIONS,
    _SUFFIX_OPTION(default=requests.SoapRequests.reference_suffix),
)
def prepare_soap_requests(spark: SparkSession, args: Namespace) -> None:
    """Convert a folder of text payment messages to SOAP screening requests."""
    warehouse = Warehouse(spark, args.out)
    files_df = manifest.scan_messages(spark, args.files, args.prefix)
    requests.publish_requests(
        files_df, requests.SoapRequests(args.suffix), warehouse, args.batch_size
    )


@command(
    DATA_OPTIONS,
    OUT_OPTION,
    RUN_TIME_OPTION,
    option("--minutes", "window length", type=int, default=5),
    option(
        "--warning",
        "errors that make a warning",
        type=int,
        default=errors.Thresholds.warning,
    ),
    option(
        "--critical",
        "errors that are critical",
        type=int,
        default=errors.Thresholds.critical,
    ),
)
def check_errors(spark: SparkSession, args: Namespace) -> int:
    """Check the event log's last complete window for errors and exit with its status code."""
    tables, warehouse = _ends(spark, args)
    thresholds = errors.Thresholds(args.warning, args.critical)
    open_event_stream = partial(tables.stream, "events")
    window_status_df = errors.compute_window_status(
        open_event_stream, warehouse, args.minutes, thresholds
    )
    status, summary = errors.get_status_at(
        window_status_df, _build_audit_stamp(args).at, timedelta(minutes=args.minutes)
    )
    print(f"{status}: {summary}")
    return errors.STATUS_CODES[status]


@command(
    DATA_OPTIONS,
    OUT_OPTION,
    INTERVAL_OPTION,
    option("--harmless", "codes to ignore", type=int, nargs="*", default=[]),
)
def watch_errors(spark: SparkSession, args: Namespace) -> None:
    """Count errors in sliding windows."""
    tables, warehouse = _ends(spark, args)
    errors.sliding_status(
        tables.stream("events"), warehouse, args.harmless, every=args.every
    )


@command(DATA_OPTIONS, OUT_OPTION, INTERVAL_OPTION)
def digest_errors(spark: SparkSession, args: Namespace) -> None:
    """Maintain a JSON digest of each window's errors."""
    tables, warehouse = _ends(spark, args)
    digests.maintain_window_digests(
        tables.stream("events"), warehouse, every=args.every
    )


@command(DATA_OPTIONS, OUT_OPTION, INTERVAL_OPTION)
def collect_errors(spark: SparkSession, args: Namespace) -> None:
    """Append new error events to a table."""
    errors.collect_errors(_tables(spark, args).stream("events"), args.out, args.every)


@command(DATA_OPTIONS, OUT_OPTION, INTERVAL_OPTION)
def stream_wires(spark: SparkSession, args: Namespace) -> None:
    """Add new wire transfers to the wire feed."""
    tables, warehouse = _ends(spark, args)
    rates = get_latest_rates(tables.codes)
    payments.maintain_wire_feed(tables.stream("core_txn"), rates, warehouse, args.every)


@command(
    DATA_OPTIONS,
    OUT_OPTION,
    INTERVAL_OPTION,
    option("--zone", "time zone of the local day", required=True),
)
def stream_volumes(spark: SparkSession, args: Namespace) -> None:
    """Maintain daily counts of screened messages, alerts and timeouts."""
    tables, warehouse = _ends(spark, args)
    messages_df = tables.stream("payment_message")
    payments.maintain_screening_volumes(messages_df, warehouse, args.zone, args.every)


def _tables(spark: SparkSession, args: Namespace) -> SourceTables:
    return SourceTables(spark, args.data, dict(args.path))


def _ends(spark: SparkSession, args: Namespace) -> tuple[SourceTables, Warehouse]:
    return _tables(spark, args), Warehouse(spark, args.out)


def _load_watchlist_entries(tables: SourceTables, args: Namespace) -> DataFrame:
    if args.lists:
        return Warehouse(tables.spark, args.lists, read_only=True).read(sync.ENTRIES)
    return tables["list_entry"]


def _build_tolerance(args: Namespace) -> Tolerance:
    return Tolerance(args.typos, args.similarity, args.reworded)


def _build_audit_stamp(args: Namespace) -> Stamp:
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    return Stamp(getattr(args, "actor", SYSTEM_ACTOR), args.at or now)


def _publish_tables(args: Namespace, **tables: DataFrame) -> None:
    with Warehouse(SparkSession.active(), args.out).publish() as publisher:
        for name, df in tables.items():
            print(f"{name}: {publisher.replace(name, df).count} rows")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit code."""
    parser = argparse.ArgumentParser(prog="ledgersift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS:
        name = handler.__name__.replace("_", "-")
        help_text = handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(handler=handler)
        for add_option in options:
            add_option(subparser)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ledgersift").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"ledgersift {args.handler.__name__}"
    )
    return args.handler(spark, args) or 0
