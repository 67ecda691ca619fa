"""The command line: ``python -m forgepulse COMMAND ...``."""

import argparse
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from forgepulse.accounts.profiles import account_profiles
from forgepulse.catalog import discover_queries
from forgepulse.events.cleaning import FIRST_YEAR, LAST_YEAR
from forgepulse.plans import (
    account_records_merge,
    event_log_merge,
    ranking_refresh,
    repo_metrics,
    trend_report,
)
from forgepulse.plans.archive_ingest import ingest_archive
from forgepulse.plans.dashboard_refresh import refresh_dashboard
from forgepulse.plans.event_lake import load_event_lake
from forgepulse.schemas import LOOKUP_REPLY
from forgepulse.session import build_session
from forgepulse.sources.account_records import read_accounts
from forgepulse.sources.archives import (
    Archives,
    archives_in_folder,
    stream_archive_lines,
)
from forgepulse.sources.event_log import read_events, stream_events
from forgepulse.sources.results import write_result
from forgepulse.streaming import log_jobs
from forgepulse.streaming.fork_conversion import FORK_TO_PULL_REQUEST
from forgepulse.streaming.hourly_activity import start_hourly_activity
from forgepulse.streaming.sessions import ACTOR_SESSIONS
from forgepulse.streaming.trending_topics import start_trending_topics
from forgepulse.synthetic.generator import write_synthetic_log
from forgepulse.synthetic.weights import read_profile

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

STREAMS = {
    "language-popularity": (stream_events, log_jobs.start_language_popularity),
    "clean-events": (stream_events, log_jobs.start_clean_events),
    "repo-snapshots": (stream_events, log_jobs.start_repo_snapshots),
    "hourly-activity": (stream_archive_lines, start_hourly_activity),
    "trending-topics": (stream_archive_lines, start_trending_topics),
    "actor-sessions": (stream_archive_lines, ACTOR_SESSIONS.start),
    "fork-to-pull-request": (stream_archive_lines, FORK_TO_PULL_REQUEST.start),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, on the session that ``spark-submit`` configured or on a local one."""
    args = _build_parser().parse_args(argv)
    args.run(build_session(), args)


def report(spark: SparkSession, args: Arguments) -> None:
    """Clean a JSON-lines event log and publish the eight analyses with the cleaning counts."""
    trend_report.run_trend_report(spark, args.log, args.results, *args.years)
    trend_report.describe_report(spark, args.results).show(truncate=False)


def archive_report(spark: SparkSession, args: Arguments) -> None:
    """Publish the same report for a folder of hourly archives."""
    trend_report.run_archive_report(spark, args.archives, args.results, *args.years)
    trend_report.describe_report(spark, args.results).show(truncate=False)


def dashboard(spark: SparkSession, args: Arguments) -> None:
    """Publish the dashboard's views from a stored report."""
    refresh_dashboard(spark, args.results, args.views, args.year).show(truncate=False)


def accounts(spark: SparkSession, args: Arguments) -> None:
    """Publish one nested profile per account from saved account records."""
    read = account_records_merge.read_records if args.merged else read_accounts
    profiles = account_profiles(*read(spark, args.records), usernames=args.user)
    write_result(profiles, args.results, "account_profiles")


def merge_lookups(spark: SparkSession, args: Arguments) -> None:
    """Merge JSON lines of lookup replies into stored records, which the first run creates."""
    account_records_merge.initialize_record_tables(
        read_accounts(spark, args.records), args.folder
    )
    account_records_merge.merge_lookups(
        spark.read.json(args.replies, LOOKUP_REPLY), args.folder
    )


def synthesize(spark: SparkSession, args: Arguments) -> None:
    """Write a reproducible synthetic event log."""
    profile = read_profile(spark, args.profile) if args.profile else None
    write_synthetic_log(spark, args.rows, args.log, args.seed, profile)


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Append the archives that have landed since the last run to an event table."""
    ingest_archive(
        spark, args.archives, args.table, args.checkpoint, args.files_per_batch
    )


def lake(spark: SparkSession, args: Arguments) -> None:
    """Validate a log into a lake table divided by year, and a quarantine."""
    load_event_lake(read_events(spark, args.log), args.folder, *args.years)


def merge(spark: SparkSession, args: Arguments) -> None:
    """Merge archives by event id into a stored log, which the first run creates."""
    table = event_log_merge.event_table(spark, args.table)
    event_log_merge.initialize_event_table(read_events(spark, args.log), table)
    event_log_merge.merge_archives(_load_archives(spark, args), table)


def metrics(spark: SparkSession, args: Arguments) -> None:
    """Add new archives to a table of repository metrics, which the first run creates."""
    table = repo_metrics.metrics_table(spark, args.table)
    repo_metrics.initialize_metrics_table(
        read_events(spark, args.log), table, *args.years
    )
    repo_metrics.upsert_archive_days(_load_archives(spark, args), table, *args.years)


def store_ranking(spark: SparkSession, args: Arguments) -> None:
    """Store a log's yearly language ranking, ready to be refreshed."""
    ranking_refresh.store_ranking(
        read_events(spark, args.log), args.folder, *args.years
    )


def refresh_ranking(spark: SparkSession, args: Arguments) -> None:
    """Add the archives' late events to a stored ranking, rewriting only their years."""
    years = ranking_refresh.refresh_ranking(
        spark, _load_archives(spark, args), args.folder, *args.years
    )
    print("Years rewritten:", *years)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Start or resume a streaming job on a folder in which log files or archives land."""
    read, start = STREAMS[args.job]
    arrivals = read(spark, args.landing, args.files_per_batch)
    years = args.years if read is stream_events else ()
    start(arrivals, args.folder, args.interval, *years).awaitTermination()


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a data folder of Parquet tables, and show or publish its result."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.results:
        write_result(result, args.results, args.name, args.format)
    else:
        result.show(truncate=False)


def _load_archives(spark: SparkSession, args: Arguments) -> Archives:
    return archives_in_folder(spark, args.archives, args.first_hour, args.last_hour)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forgepulse")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Command, *paths: str, years: bool = False
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for path in paths:
            added.add_argument(path)
        if years:
            added.add_argument("--years", type=int, nargs=2, metavar=("FIRST", "LAST"))
            added.set_defaults(years=(FIRST_YEAR, LAST_YEAR))
        return added

    command(report, "log", "results", years=True)
    command(archive_report, "archives", "results", years=True)
    command(lake, "log", "folder", years=True)

    options = command(dashboard, "results", "views")
    options.add_argument("--year", type=int, help="the year of the one-year views")

    options = command(accounts, "records", "results")
    options.add_argument(
        "--user", action="append", help="only this account; can be repeated"
    )
    options.add_argument(
        "--merged", action="store_true", help="read a folder of merge-lookups"
    )

    command(merge_lookups, "records", "replies", "folder")

    options = command(synthesize, "log")
    options.add_argument("--rows", type=int, required=True)
    options.add_argument("--seed", type=int, default=0)
    options.add_argument("--profile", help="a data folder with weight tables")

    command(store_ranking, "log", "folder", years=True)
    for options in (
        command(refresh_ranking, "archives", "folder", years=True),
        command(merge, "log", "archives", "table"),
        command(metrics, "log", "archives", "table", years=True),
    ):
        for bound in ("--first-hour", "--last-hour"):
            options.add_argument(
                bound, type=datetime.fromisoformat, help="UTC, as 2026-01-01T06"
            )

    options = command(ingest, "archives", "table", "checkpoint")
    options.add_argument("--files-per-batch", type=int)

    options = command(stream, years=True)
    options.add_argument("job", choices=STREAMS)
    options.add_argument("landing")
    options.add_argument("folder")
    options.add_argument(
        "--interval", help='such as "5 minutes"; by default, stop when caught up'
    )
    options.add_argument("--files-per-batch", type=int)

    options = command(query)
    options.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of %(choices)s"
    )
    options.add_argument("data_dir")
    options.add_argument(
        "--results", help="publish into this folder instead of showing rows"
    )
    options.add_argument("--format", choices=("json", "parquet"), default="json")
    return parser
