"""The command line. Each command runs one job and exits, so any scheduler can call it."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime, timedelta, timezone

from wattshed.functions.time import as_utc
from wattshed.jobs import compaction, load, retention
from wattshed.lake import SILVER_TABLE, Lake
from wattshed.plans.catalogue import discover_plans
from wattshed.session import build_session
from wattshed.sources.bronze import BRONZE_RETENTION, HourRange
from wattshed.sources.file_swap import FileSwap
from wattshed.sources.formats import LOSSLESS_OPTIONS


def _build_lake(args: argparse.Namespace) -> Lake:
    return Lake(
        build_session(),
        args.root,
        args.silver_namespace,
        args.gold_namespace,
        args.table,
        args.landing,
    )


def _print_report(report: load.LoadReport) -> None:
    print(json.dumps(asdict(report), default=str))


def _deploy(args: argparse.Namespace) -> None:
    """Create Silver if absent and publish the Gold views."""
    _build_lake(args).deploy()


def _teardown(args: argparse.Namespace) -> None:
    """Drop the views and the table from the catalog, keeping all files."""
    _build_lake(args).tear_down()


def _land(args: argparse.Namespace) -> None:
    """Land a Parquet dataset of lines or of records in Bronze."""
    lake = _build_lake(args)
    rows = lake.spark.read.parquet(args.source)
    land = (
        lake.bronze.land_lines
        if "payload" in rows.columns
        else lake.bronze.land_records
    )
    land(rows, args.sequence)


def _quarantine(args: argparse.Namespace) -> None:
    """File the lines of a Parquet dataset that the gate refuses, and count all filed lines by reason."""
    lake = _build_lake(args)
    lake.bronze.quarantine(lake.spark.read.parquet(args.source))
    lake.bronze.quarantined().groupBy("error_type").count().show()


def _load(args: argparse.Namespace) -> None:
    """Load the recent Bronze hours into Silver."""
    _print_report(_build_lake(args).load(args.now, args.lookback_hours))


def _backfill(args: argparse.Namespace) -> None:
    """Load all of Bronze, or a range of delivery hours, into Silver."""
    _print_report(
        _build_lake(args).backfill(
            args.now, HourRange(*args.hours) if args.hours else None
        )
    )


def _stream(args: argparse.Namespace) -> None:
    """Load each new Bronze file into Silver, resuming from the last run."""
    if args.every_seconds:
        _build_lake(args).stream(
            timedelta(seconds=args.every_seconds)
        ).awaitTermination()
    else:
        _print_report(_build_lake(args).catch_up())


def _compact(args: argparse.Namespace) -> None:
    """Merge the small files of Silver's past dates, and list the folders that keep the replaced ones."""
    silver = _build_lake(args).silver()
    print(
        f"{compaction.compact(silver, as_utc(args.now).date(), args.target_rows)} files replaced"
    )
    for folder in FileSwap.retired(silver.location):
        print(folder)


def _sql(args: argparse.Namespace) -> None:
    """Query the Gold views, and show the result or store it by name."""
    lake = _build_lake(args)
    if not lake.views.published():
        lake.deploy()
    result = (
        lake.export(args.query, args.export, args.format)
        if args.export
        else lake.views.query(args.query)
    )
    result.show(args.rows, truncate=False)


def _history(args: argparse.Namespace) -> None:
    """Show the latest loads."""
    figures = (
        "rows_read",
        "rows_clean",
        "added_records",
        "total_records",
        "changed_dates",
    )
    _build_lake(args).audit.history(*figures).show(args.rows, truncate=False)


def _expired(args: argparse.Namespace) -> None:
    """List the Bronze folders, errors, results and temporary files that are past their retention."""
    landed = timedelta(days=args.retention_days)
    for paths in retention.find_expired(
        _build_lake(args), args.now, retention.Retentions(landed, landed)
    ).values():
        for path in paths:
            print(path)


def _plans(_args: argparse.Namespace) -> None:
    """List the ready-made plans."""
    for name, plan in discover_plans().items():
        print(f"{name:28} {plan.__doc__}")


def _plan(args: argparse.Namespace) -> None:
    """Run a ready-made plan on a folder of tables."""
    result = discover_plans()[args.name](build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    on_lake, timed, shown = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    on_lake.add_argument("root", help="folder of the lake")
    on_lake.add_argument(
        "--landing", help="folder that holds instantaneous/ (default: ROOT/landing)"
    )
    on_lake.add_argument("--silver-namespace", default="silver")
    on_lake.add_argument("--gold-namespace", default="gold")
    on_lake.add_argument(
        "--table", default=SILVER_TABLE, help="name of the Silver table"
    )
    timed.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="ISO time; UTC if no offset",
    )
    shown.add_argument("--rows", type=int, default=20, help="how many rows to show")

    parser = argparse.ArgumentParser(
        prog="wattshed", description="Jobs and reports on electricity meter telemetry."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[argparse.Namespace], None], *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"),
            parents=shared,
            help=run.__doc__,
            description=run.__doc__,
        )
        added.set_defaults(run=run)
        return added

    command(_deploy, on_lake)
    command(_teardown, on_lake)
    land = command(_land, on_lake)
    land.add_argument(
        "source",
        help="Parquet with delivered_at and either payload or the reading fields",
    )
    land.add_argument("--sequence", help="column that gives the order of delivery")
    command(_quarantine, on_lake).add_argument(
        "source", help="Parquet with line_id, delivered_at and payload"
    )
    command(_load, on_lake, timed).add_argument(
        "--lookback-hours", type=int, default=load.LOOKBACK_HOURS
    )
    command(_backfill, on_lake, timed).add_argument(
        "--hours",
        nargs=2,
        type=datetime.fromisoformat,
        metavar=("START", "END"),
        help="END is exclusive",
    )
    command(_stream, on_lake).add_argument(
        "--every-seconds", type=float, help="keep running (default: catch up)"
    )
    command(_compact, on_lake, timed).add_argument(
        "--target-rows", type=int, default=compaction.TARGET_ROWS
    )
    sql = command(_sql, on_lake, shown)
    sql.add_argument("query")
    sql.add_argument(
        "--export",
        metavar="NAME",
        help="store the result under results/query-results/NAME",
    )
    sql.add_argument("--format", choices=list(LOSSLESS_OPTIONS), default="parquet")
    command(_history, on_lake, shown)
    command(_expired, on_lake, timed).add_argument(
        "--retention-days", type=float, default=BRONZE_RETENTION.days
    )
    command(_plans)
    plan = command(_plan, shown)
    plan.add_argument("name", choices=list(discover_plans()), metavar="NAME")
    plan.add_argument("data_dir", help="folder with one NAME.parquet per table")
    plan.add_argument(
        "--output", help="write the full result to this new folder as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command named in ``argv``."""
    args = _build_parser().parse_args(argv)
    args.run(args)
