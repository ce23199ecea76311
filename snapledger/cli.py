"""The command line: one command per job. The exit code is 1 when a load or a check fails."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.errors import LoadError
from snapledger.plans.backfill import backfill
from snapledger.plans.close import run_daily_close
from snapledger.plans.health import run_health_checks, build_monitoring_sections
from snapledger.plans.ingest import ingest
from snapledger.plans.insights import build_insight_sections
from snapledger.plans.profile import build_profile_sections
from snapledger.plans.sections import Section, unpivot_sections
from snapledger.plans.upkeep import (
    compact,
    migrate,
    recover_load_metrics,
    roll_back_store,
)
from snapledger.queries.catalog import get_all_queries
from snapledger.session import build_session
from snapledger.sources.inbox import Inbox
from snapledger.sources.store import Store
from snapledger.sources.tables import read_parquet
from snapledger.sources.versions import publish_table
from snapledger.spec import MOVEMENTS, FeedSpec

log = logging.getLogger(__name__)

_ARGUMENTS = {
    "inbox": "folder that the snapshots are delivered to",
    "store": "folder of the current, history, audit and quality tables",
    "history": "Parquet table with the columns of transaction_h",
    "audit": "Parquet table with the columns of load_audit",
    "reports": "folder to publish reports in",
    "tables": "folder of named Parquet tables",
    "statement": "query on transaction_c, transaction_h, load_audit and dq_result",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s [%(levelname)s] %(message)s")
    logging.getLogger("snapledger").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.local)
    try:
        return args.command(spark, args) or 0
    except (LoadError, FileNotFoundError) as error:
        log.error("stopped: %s", error)
        return 1


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load the pending snapshots into the store."""
    spec = _build_feed_spec(args)
    ingest(
        spark,
        args.inbox,
        args.store,
        spec,
        quarantine=args.quarantine,
        dates_from_names=args.dates_from_names,
    )


def _close(spark: SparkSession, args: Namespace) -> int:
    """Load the pending snapshots, then publish the closing figures."""
    return int(
        run_daily_close(
            spark, args.inbox, args.store, args.reports, _build_feed_spec(args)
        ).rejection
        is not None
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Replace the store by one built from all snapshots in the inbox."""
    backfill(spark, args.inbox, args.store, _build_feed_spec(args))


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Replace the store by a history and its audit that were exported from elsewhere."""
    recover_load_metrics(
        Store.create(
            args.store,
            read_parquet(spark, args.history),
            read_parquet(spark, args.audit),
        )
    )


def _recover(spark: SparkSession, args: Namespace) -> None:
    """Work out missing counts and quality results of successful loads from the history."""
    recover_load_metrics(Store.open(spark, args.store))


def _rollback(spark: SparkSession, args: Namespace) -> None:
    """Take back all loads after a date."""
    roll_back_store(spark, args.store, args.target)


def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Carry the history over to a further cleaning rule, which later loads must be given too."""
    migrate(spark, args.store, _build_feed_spec(args))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Write the store again in few files, without old copies of current and leftovers of failed loads."""
    compact(spark, args.store)


def _profile(spark: SparkSession, args: Namespace) -> None:
    """Profile the raw snapshots."""
    _output_sections(build_profile_sections(Inbox(spark, args.inbox).rows()), args)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Report on changes, corrections, flows and data quality."""
    _output_sections(
        build_insight_sections(Store.open(spark, args.store).tables()), args
    )


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Show the trends of churn and rule failures, from the audit and quality tables alone."""
    _output_sections(
        build_monitoring_sections(Store.open(spark, args.store).tables()), args
    )


def _check(spark: SparkSession, args: Namespace) -> int:
    """Check the store's constraints and the soundness of its history."""
    failed = (
        run_health_checks(Store.open(spark, args.store).tables())
        .filter("NOT passed")
        .collect()
    )
    for check in failed:
        log.error(
            "%s: %d violations of %s %s",
            check.table_name,
            check.violations,
            check.kind,
            check.target,
        )
    log.info("checks failed: %d", len(failed))
    return int(bool(failed))


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a query on the store, read-only."""
    _output_table(Store.open(spark, args.store).tables().sql(args.statement), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made queries on a folder of tables."""
    _output_table(get_all_queries()[args.name](spark, args.tables), args)


def _spent(spark: SparkSession, args: Namespace) -> None:
    """List the store's folders that no table reads any more, for a retention job."""
    for folder in Store.open(spark, args.store).spent_folders(args.keep_copies):
        print(folder)


def _build_feed_spec(args: Namespace) -> FeedSpec:
    return replace(MOVEMENTS, refinements=dict.fromkeys(args.lower_case, F.lower))


def _output_sections(sections: Sequence[Section], args: Namespace) -> None:
    if args.output:
        publish_table(unpivot_sections(sections), args.output)
        return
    for section in sections:
        print(section.name)
        section.for_display().show(args.rows, truncate=60)


def _output_table(result: DataFrame, args: Namespace) -> None:
    if args.output:
        publish_table(result, args.output)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="snapledger",
        description="Track and report on daily full snapshots of movements.",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with so many cores",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *arguments: str, has_result: bool = False
    ) -> ArgumentParser:
        sub = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        for name in arguments:
            sub.add_argument(name, help=_ARGUMENTS[name])
        if has_result:
            sub.add_argument(
                "--output",
                help="publish the whole result in this folder instead of printing it",
            )
            sub.add_argument(
                "--rows", type=int, default=40, help="rows to print per table"
            )
        return sub

    loading = add(_ingest, "inbox", "store")
    loading.add_argument(
        "--quarantine",
        action="store_true",
        help="set invalid rows aside and load the rest",
    )
    loading.add_argument(
        "--dates-from-names",
        action="store_true",
        help="trust a yyyy-mm-dd date in a file's name",
    )
    cleaning = [
        loading,
        add(_close, "inbox", "store", "reports"),
        add(_backfill, "inbox", "store"),
    ]
    for sub in [*cleaning, add(_migrate, "store")]:
        sub.add_argument(
            "--lower-case",
            nargs="+",
            default=[],
            metavar="COLUMN",
            help="also lower-case these columns",
        )
    add(_adopt, "history", "audit", "store")
    add(_recover, "store")
    add(_rollback, "store").add_argument(
        "target", type=date.fromisoformat, help="last snapshot date to keep"
    )
    add(_compact, "store")
    add(_profile, "inbox", has_result=True)
    add(_report, "store", has_result=True)
    add(_monitor, "store", has_result=True)
    add(_check, "store")
    add(_sql, "store", "statement", has_result=True)
    ready_made = add(_query, "tables", has_result=True)
    ready_made.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="%(choices)s"
    )
    add(_spent, "store").add_argument(
        "--keep-copies", type=int, default=1, help="copies of current to retain"
    )
    return parser
