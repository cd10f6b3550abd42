"""Command-line interface. All paths are passed as arguments, and secrets are read only from the environment."""

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from custweave.catalog import find_queries
from custweave.functions.numbers import OVERFLOW_POLICIES
from custweave.plans.amount_totals import (
    publish_amount_totals,
    publish_text_totals,
    quarantine_bad_lines,
)
from custweave.plans.customer_profiles import publish_customer_profiles
from custweave.plans.enrichment import publish_customers
from custweave.plans.layout import OutputFolders
from custweave.plans.run import Sources, run_all
from custweave.plans.site_counts import publish_site_counts
from custweave.plans.typed_responses import publish_typed_responses
from custweave.plans.validation import (
    run_and_validate,
    validate_outputs,
    archive_intermediates,
)
from custweave.sinks.parquet import replace_parquet
from custweave.sinks.scratch import cleanup_scratch, materialize
from custweave.sources.http import FetchPolicy, land_responses, require_successful_fetch
from custweave.sources.notifications import WATCHED_PREFIX
from custweave.sources.tables import (
    NOTIFICATIONS_SCHEMA,
    RESPONSES_SCHEMA,
    TRANSACTIONS_SCHEMA,
    VISITS_SCHEMA,
    read_parquet,
    read_staged,
)
from custweave.sources.transaction_files import (
    TEXT_FORMATS,
    read_folder_lines,
    filter_valid_records,
    parse_lines,
)
from custweave.sources.warehouse import Warehouse, extract_new_loads
from custweave.streaming import conversions, customers, transactions, uploads, visits
from custweave.streaming.runner import read_folder_stream
from custweave.upkeep.corrections import CorrectableTotals
from custweave.upkeep.daily_totals import DailyTotals
from custweave.upkeep.erasure import (
    STORE_KINDS,
    forget_customers,
    find_stale_version_folders,
)
from custweave.upkeep.extracts import mask_customers, drop_credentials
from custweave.upkeep.monthly_totals import MonthlyTotals
from custweave.upkeep.profiles import upsert_profiles
from custweave.upkeep.refetch import retry_failed_fetches
from custweave.upkeep.snapshots import backfill_snapshots

SECRET_ENV_VAR = "CUSTWEAVE_PSEUDONYM_SECRET"
EXIT_STALE = 3
EXIT_LEFTOVERS = 4

# Maps each stream name to its job function and the schemas of its input folders.
STREAMS = {
    "totals": (transactions.refresh_totals, {"transactions": TRANSACTIONS_SCHEMA}),
    "dedupe": (transactions.drop_redeliveries, {"transactions": TRANSACTIONS_SCHEMA}),
    "spend-alerts": (
        transactions.raise_spend_alerts,
        {"transactions": TRANSACTIONS_SCHEMA},
    ),
    "site-counts": (visits.update_site_counts, {"visits": VISITS_SCHEMA}),
    "hourly-visits": (visits.count_hourly_visits, {"visits": VISITS_SCHEMA}),
    "conversions": (
        conversions.find_converted_visits,
        {"visits": VISITS_SCHEMA, "transactions": TRANSACTIONS_SCHEMA},
    ),
    "profiles": (customers.append_profiles, {"responses": RESPONSES_SCHEMA}),
    "customers": (
        customers.update_customers,
        {"responses": RESPONSES_SCHEMA, "transactions": TRANSACTIONS_SCHEMA},
    ),
    "notifications": (
        uploads.route_notifications,
        {"notifications": NOTIFICATIONS_SCHEMA},
    ),
}


def _spark() -> SparkSession:
    """Return the active session or create one. Master and resource settings are left to `spark-submit`."""
    builder = SparkSession.builder.appName("custweave").config(
        "spark.ui.enabled", "false"
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def _get_secret() -> str:
    if not os.environ.get(SECRET_ENV_VAR):
        raise SystemExit(f"pseudonyms need a secret in {SECRET_ENV_VAR}")
    return os.environ[SECRET_ENV_VAR]


def _load_responses(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read previously landed responses, or fetch the given URLs and land their responses first."""
    if args.responses:
        return read_parquet(spark, args.responses)
    urls_df = (
        spark.read.text(args.url_list)
        if args.url_list
        else spark.createDataFrame(args.url, "string")
    )
    requests_df = urls_df.filter(col("value") != "").select(
        monotonically_increasing_id(), "value"
    )
    policy = FetchPolicy(
        args.timeout, args.retries, tasks=args.fetch_tasks, schemes=tuple(args.schemes)
    )
    responses_df = land_responses(
        requests_df.toDF("response_id", "url"),
        OutputFolders(args.output).responses,
        policy,
    )
    return require_successful_fetch(responses_df)


def _load_transactions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read transactions from Parquet or text files. For text, quarantine invalid lines and return the valid records."""
    if args.format not in TEXT_FORMATS:
        return read_parquet(spark, args.transactions)
    records_df = materialize(
        parse_lines(read_folder_lines(spark, args.transactions, args.format))
    )
    quarantine_bad_lines(records_df, OutputFolders(args.output))
    return filter_valid_records(records_df)


def _build_sources(args: Namespace) -> Sources:
    warehouse, spark = Warehouse.from_env(), _spark()
    return Sources(
        visits=partial(warehouse.read, spark),
        responses=cache(lambda: _load_responses(spark, args)),
        transactions=cache(lambda: _load_transactions(spark, args)),
    )


def site_counts_command(args: Namespace) -> None:
    """Count the warehouse's site records per username."""
    publish_site_counts(Warehouse.from_env().read(_spark()), OutputFolders(args.output))


def amount_totals_command(args: Namespace) -> None:
    """Sum transaction amounts per username from a folder of Parquet, CSV or JSON Lines files."""
    folders = OutputFolders(args.output)
    if args.format in TEXT_FORMATS:
        publish_text_totals(
            read_folder_lines(_spark(), args.transactions, args.format),
            folders,
            args.on_overflow,
        )
    else:
        publish_amount_totals(
            read_parquet(_spark(), args.transactions), folders, args.on_overflow
        )


def profiles_command(args: Namespace) -> None:
    """Flatten the profile service's responses, fetching them first if URLs are given."""
    publish_customer_profiles(
        _load_responses(_spark(), args), OutputFolders(args.output)
    )


def typed_responses_command(args: Namespace) -> None:
    """Write the full responses as nested rows with an inferred schema."""
    publish_typed_responses(_load_responses(_spark(), args), OutputFolders(args.output))


def retry_fetches_command(args: Namespace) -> None:
    """Retry failed fetches and merge the successful responses into the responses folder."""
    policy = FetchPolicy(
        args.timeout, tasks=args.fetch_tasks, schemes=tuple(args.schemes)
    )
    retry_failed_fetches(_spark(), args.responses, args.failures, policy, args.attempts)


def enrich_command(args: Namespace) -> None:
    """Join the three staged folders into the final customer table."""
    publish_customers(
        _spark(), OutputFolders(args.output), args.profiles, args.keep_counts
    )


def run_command(args: Namespace) -> int:
    """Run all four jobs. Exit with code 3 if the final table was built from a stale folder."""
    sources = _build_sources(args)
    folders = OutputFolders(args.output)
    options = args.continue_on_failure, args.keep_counts, args.on_overflow
    report = run_all(_spark(), sources, folders, args.run_id, *options)
    print(report.to_json())
    return EXIT_STALE if report.stale_folders else 0


def validate_command(args: Namespace) -> None:
    """Validate a previous run's four outputs against the sources and optionally archive the intermediate ones."""
    sources = _build_sources(args)
    validate_outputs(_spark(), sources, OutputFolders(args.output)).show()
    if args.drop_intermediates:
        archive_intermediates(_spark(), args.output)


def run_and_validate_command(args: Namespace) -> None:
    """Run all four jobs, validate their outputs and optionally delete the intermediate ones."""
    sources = _build_sources(args)
    run_and_validate(
        _spark(),
        sources,
        args.output,
        args.drop_intermediates,
        args.keep_counts,
        args.on_overflow,
    ).show()


def refresh_command(args: Namespace) -> None:
    """Rerun all jobs if new notifications report an upload under the watched prefix."""
    sources = _build_sources(args)
    notifications_df = read_folder_stream(
        _spark(), args.notifications, NOTIFICATIONS_SCHEMA
    )
    as_of_trigger = bool(args.responses) and not args.current
    options = args.continue_on_failure, args.keep_counts, args.on_overflow
    uploads.refresh_on_upload(
        notifications_df,
        sources,
        OutputFolders(args.output),
        args.prefix,
        as_of_trigger,
        *options,
    )


def extract_command(args: Namespace) -> None:
    """Extract the warehouse table to Parquet, or incrementally update an existing extract."""
    warehouse = Warehouse.from_env()
    extract_new_loads(_spark(), warehouse, args.output, args.load_column)


def merge_totals_command(args: Namespace) -> None:
    """Merge newly landed transactions into a stored totals table."""
    MonthlyTotals(_spark(), args.output).catch_up(
        read_parquet(_spark(), args.transactions)
    )


def restate_command(args: Namespace) -> None:
    """Add a delivery of transactions to the stored daily totals."""
    DailyTotals(_spark(), args.output).add(
        read_parquet(_spark(), args.transactions), args.delivery
    )


def upsert_profiles_command(args: Namespace) -> None:
    """Upsert landed responses into the stored profiles."""
    profiles_df = read_parquet(_spark(), args.profiles)
    responses_df = read_parquet(_spark(), args.responses)
    upsert_profiles(
        profiles_df,
        responses_df,
        f"{args.output}/profiles",
        OutputFolders(args.output).quarantine("profiles"),
    )


def backfill_command(args: Namespace) -> None:
    """Backfill missing snapshots of the final table as of the first day of each month between two dates."""
    responses_df = read_parquet(_spark(), args.responses)
    transactions_df = read_parquet(_spark(), args.transactions)
    print(
        *backfill_snapshots(
            responses_df, transactions_df, args.output, args.first, args.last
        ),
        sep="\n",
    )


def replay_quarantine_command(args: Namespace) -> None:
    """Replay corrected lines from the quarantine into the stored totals. Use --files to initialize the totals first."""
    totals = CorrectableTotals(_spark(), args.output)
    if args.files:
        totals.load(read_parquet(_spark(), args.files))
    totals.replay(read_parquet(_spark(), args.corrections))


def forget_command(args: Namespace) -> int:
    """Erase customers from stores. If older versions still need to be deleted, list them and exit with code 4."""
    stores = {
        folder: make_store(folder)
        for kind, make_store in STORE_KINDS.items()
        for folder in getattr(args, kind)
    }
    if not stores:
        raise SystemExit(
            f"name at least one store with {', '.join(f'--{kind}' for kind in STORE_KINDS)}"
        )
    forget_customers(read_parquet(_spark(), args.requests, ["username"]), stores).show(
        len(stores), truncate=False
    )
    if stale_folders := find_stale_version_folders(_spark(), stores):
        print(
            "To complete the erasure, delete these earlier versions:",
            *stale_folders,
            sep="\n",
        )
    return EXIT_LEFTOVERS if stale_folders else 0


def masked_export_command(args: Namespace) -> None:
    """Export the final table, pseudonymized with the secret in CUSTWEAVE_PSEUDONYM_SECRET."""
    masked_df = mask_customers(read_staged(_spark(), args.customers), _get_secret())
    replace_parquet(masked_df, args.output)


def stream_command(args: Namespace) -> None:
    """Process the files that landed since the last run, then stop."""
    job, schemas = STREAMS[args.name]
    folders = {name: getattr(args, name) for name in schemas}
    if not all(folders.values()):
        raise SystemExit(
            f"the stream {args.name} needs {' and '.join(f'--{name}' for name in schemas)}"
        )
    streams = [
        read_folder_stream(
            _spark(), folders[name], schemas[name], args.max_files_per_batch
        )
        for name in schemas
    ]
    job(*streams, args.output)


def ready_made_query_command(args: Namespace) -> None:
    """Run a predefined query on a folder of tables, and write the result or show its first rows."""
    query = find_queries()[args.name]
    parameters = inspect.signature(query).parameters
    if args.date and not any(
        isinstance(param.default, date) for param in parameters.values()
    ):
        raise SystemExit(f"the query {args.name} takes no date")
    secret_kwargs = {"secret": _get_secret()} if "secret" in parameters else {}
    result_df = query(
        _spark(), args.tables, *([args.date] if args.date else []), **secret_kwargs
    )
    if args.output:
        replace_parquet(result_df, args.output)
    else:
        drop_credentials(result_df).show()


def list_command(args: Namespace) -> None:
    """List the predefined queries."""
    print(
        "\n".join(
            f"{name:30}{inspect.getdoc(query).splitlines()[0]}"
            for name, query in find_queries().items()
        )
    )


def _add_response_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--responses", metavar="PATH", help="landed responses, as Parquet"
    )
    source_group.add_argument(
        "--url", action="append", help="a URL to fetch; may be repeated"
    )
    source_group.add_argument(
        "--url-list", metavar="PATH", help="text files with one URL to fetch per line"
    )
    parser.add_argument("--retries", type=int, default=FetchPolicy.retries)
    _add_fetch_options(parser)


def _add_fetch_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--timeout", type=float, default=FetchPolicy.timeout, help="seconds per request"
    )
    parser.add_argument("--fetch-tasks", type=int, default=FetchPolicy.tasks)
    parser.add_argument(
        "--schemes",
        nargs="+",
        default=FetchPolicy.schemes,
        help="URL schemes that may be fetched",
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="custweave",
        description="Build, maintain and check an enriched customer table.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[[Namespace], int | None], *path_options: str
    ) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command_parser.set_defaults(action=action)
        for option in path_options:
            command_parser.add_argument(f"--{option}", required=True, metavar="PATH")
        return command_parser

    add_command("site-counts", site_counts_command, "output")

    totals_parser = add_command(
        "amount-totals", amount_totals_command, "transactions", "output"
    )
    profiles_parser = add_command("profiles", profiles_command, "output")

    typed_responses_parser = add_command(
        "typed-responses", typed_responses_command, "output"
    )

    retry_parser = add_command(
        "retry-fetches", retry_fetches_command, "responses", "failures"
    )
    retry_parser.add_argument("--attempts", type=int, default=3)
    _add_fetch_options(retry_parser)

    enrich_parser = add_command("enrich", enrich_command, "output")
    enrich_parser.add_argument(
        "--profiles", metavar="PATH", help="profiles to use instead of the staged ones"
    )

    run_parser = add_command("run", run_command, "transactions", "output")
    run_parser.add_argument(
        "--run-id", help="give the id of a stopped run to finish it"
    )

    run_validate_parser = add_command(
        "run-and-validate", run_and_validate_command, "transactions", "output"
    )
    validate_parser = add_command(
        "validate", validate_command, "transactions", "responses", "output"
    )

    refresh_parser = add_command(
        "refresh", refresh_command, "notifications", "transactions", "output"
    )
    refresh_parser.add_argument("--prefix", default=WATCHED_PREFIX)
    refresh_parser.add_argument(
        "--current",
        action="store_true",
        help="take the sources as of now, not of the trigger; implied by URLs",
    )

    for subparser in (
        totals_parser,
        run_parser,
        run_validate_parser,
        validate_parser,
        refresh_parser,
    ):
        subparser.add_argument(
            "--format", choices=["parquet", *TEXT_FORMATS], default="parquet"
        )
    for subparser in (
        profiles_parser,
        typed_responses_parser,
        run_parser,
        run_validate_parser,
        refresh_parser,
    ):
        _add_response_options(subparser)
    for subparser in (enrich_parser, run_parser, run_validate_parser, refresh_parser):
        subparser.add_argument(
            "--keep-counts",
            action="store_true",
            help="keep the site count in the final table",
        )
    for subparser in (totals_parser, run_parser, run_validate_parser, refresh_parser):
        subparser.add_argument(
            "--on-overflow", choices=[*OVERFLOW_POLICIES, "legacy"], default="null"
        )
    for subparser in (run_parser, refresh_parser):
        subparser.add_argument(
            "--continue-on-failure",
            action="store_true",
            help="join a failed job's last good folder",
        )
    for subparser in (run_validate_parser, validate_parser):
        subparser.add_argument(
            "--drop-intermediates",
            action="store_true",
            help="if all is valid, keep only the result",
        )

    add_command("extract", extract_command, "output").add_argument(
        "--load-column", default="loaded_at"
    )
    add_command("merge-totals", merge_totals_command, "transactions", "output")
    add_command("restate", restate_command, "transactions", "output").add_argument(
        "--delivery", required=True
    )
    add_command(
        "upsert-profiles", upsert_profiles_command, "profiles", "responses", "output"
    )
    add_command("masked-export", masked_export_command, "customers", "output")

    backfill_parser = add_command(
        "backfill", backfill_command, "responses", "transactions", "output"
    )
    for bound in ("first", "last"):
        backfill_parser.add_argument(
            f"--{bound}", required=True, type=date.fromisoformat, metavar="DATE"
        )

    replay_parser = add_command(
        "replay-quarantine", replay_quarantine_command, "corrections", "output"
    )
    replay_parser.add_argument(
        "--files", metavar="PATH", help="a table of raw files to begin the totals with"
    )

    forget_parser = add_command("forget", forget_command, "requests")
    for kind, make_store in STORE_KINDS.items():
        forget_parser.add_argument(
            f"--{kind}", nargs="+", default=[], metavar="PATH", help=make_store.__doc__
        )

    stream_parser = add_command("stream", stream_command, "output")
    stream_parser.add_argument("name", choices=STREAMS)
    for source in ("visits", "transactions", "responses", "notifications"):
        stream_parser.add_argument(
            f"--{source}", metavar="PATH", help="a folder in which Parquet files land"
        )
    stream_parser.add_argument("--max-files-per-batch", type=int)

    query_parser = add_command("query", ready_made_query_command, "tables")
    query_parser.add_argument("name", choices=find_queries(), metavar="NAME")
    query_parser.add_argument(
        "--date",
        type=date.fromisoformat,
        help="the reporting date, for queries that have one",
    )
    query_parser.add_argument("--output", metavar="PATH")

    add_command("list", list_command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("custweave").setLevel(logging.INFO)
    args = build_parser().parse_args(argv)
    try:
        return args.action(args) or 0
    finally:
        cleanup_scratch()
