"""Command-line interface for scheduled and interactive use. Exits with status 1 if a load or check fails."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smelthouse.analyses import ANALYSES
from smelthouse.incremental.deliveries import merge_delivery, require_files
from smelthouse.jobs.bronze import MAX_REJECTS_PER_FILE
from smelthouse.jobs.gold import data_catalog
from smelthouse.jobs.refresh import LAYERS, refresh
from smelthouse.jobs.runs import LoadFailed, next_run_time
from smelthouse.jobs.warehouse import Warehouse
from smelthouse.quality import deliveries
from smelthouse.quality.scorecards import PASS_OR_FAIL_CHECKS, run_checks
from smelthouse.quality.star import integrity
from smelthouse.reports import mart
from smelthouse.session import build_session
from smelthouse.sources.deliveries import REJECTED_LINES, Delivery, parse_feeds
from smelthouse.storage.catalog import Namespace
from smelthouse.storage.locations import Location
from smelthouse.storage.scratch import pin
from smelthouse.storage.snapshots import TableNotPublishedError
from smelthouse.streaming.warehouse import ingest_new_files

Command = Callable[[Warehouse, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("smelthouse").setLevel(logging.INFO)
    try:
        return (
            options.command(
                Warehouse(build_session(), options.warehouse, options.prefix), options
            )
            or 0
        )
    except (LoadFailed, TableNotPublishedError) as error:
        print(f"smelthouse: {error}", file=sys.stderr)
        return 1


def _setup(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Create the layers and their empty tables."""
    warehouse.setup(options.reset)


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Load a delivery of CSV feeds and publish its star schema."""
    refresh(
        options.source,
        warehouse,
        options.run_time or next_run_time(warehouse),
        layers=options.layers,
        max_rejects=options.max_rejects,
        strict_dates=options.strict_dates,
    )
    return _verify_star(warehouse, options) if "gold" in options.layers else 0


def _preview(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Compare a delivery with the raw layer, without loading it."""
    current = warehouse.bronze.tables()
    delivery = Delivery(Location(warehouse.spark, options.source))
    require_files(delivery)
    incoming, rejected = parse_feeds(warehouse.spark, delivery.separated)
    _show(deliveries.compute_refresh_impact(current, incoming), options)
    drift_df = pin(
        deliveries.detect_drift(current, incoming, rejected).filter("drifted")
    )
    _show(drift_df, options)
    return 0 if drift_df.isEmpty() else 1


def _merge(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Merge a partial delivery into all three layers."""
    merge_delivery(
        options.source,
        warehouse,
        options.run_time or next_run_time(warehouse),
        options.max_rejects,
    )
    return _verify_star(warehouse, options)


def _ingest(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Append the CSV files that have landed since the last call to the raw layer, and bring the others up to date."""
    landing = Delivery(Location(warehouse.spark, options.source), options.in_waves)
    require_files(landing)
    ingest_new_files(landing, warehouse, options.run_time or next_run_time(warehouse))
    return _verify_star(warehouse, options)


def _check(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Run all pass-or-fail checks and keep their findings."""
    findings_store = warehouse.store("findings")
    scorecard = run_checks(warehouse.layers(), findings_store)
    _show(scorecard, options)
    print(f"The offending rows are in {findings_store.root.path}")
    return max(_exit_code(scorecard), _verify_star(warehouse, options))


def _analyse(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Run one audit, report or model and store its result."""
    snapshot = warehouse.store("analyses").replace(
        options.name, ANALYSES[options.name](warehouse.layers())
    )
    result_df = snapshot.read(options.name)
    _show(result_df, options)
    print(
        "All rows are in",
        *[folder.path for folder in snapshot.folders(options.name).values()],
    )
    return (
        int(not result_df.isEmpty())
        if options.name in PASS_OR_FAIL_CHECKS
        else _exit_code(result_df)
    )


def _superseded(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """List the data folders that no published table uses any more, one per line, for a retention job."""
    for name in (*LAYERS, "findings", "analyses", "exports"):
        for folder in warehouse.store(name).superseded_folders():
            print(folder)


def _export(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Write the flat sales table, one folder per order year, and name it exports.sales_mart."""
    store = warehouse.store("exports")
    for year, folder in mart.export(warehouse.layers(), store).items():
        print(year, folder)
    Namespace(f"{options.prefix}exports", store).show(
        store.current(), [mart.SALES_MART]
    )


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Query the tables by name, as in SELECT * FROM gold.fact_sales."""
    warehouse.register()
    _show(warehouse.spark.sql(options.statement), options)


def _catalog(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Describe every column of the star schema."""
    warehouse.register()
    _show(data_catalog(warehouse.gold), options)


def _rejects(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Show the CSV lines that the latest load of each feed refused."""
    _show(warehouse.bronze.read(REJECTED_LINES), options)


def _log(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Show the load log, newest attempt first."""
    log_df = warehouse.log.read().orderBy(F.desc("attempt"), "step")
    columns = [
        "attempt",
        "layer",
        "table_name",
        "status",
        "seconds",
        "rows_written",
        "rows_rejected",
        "error_code",
    ]
    _show(log_df.select(*columns), options)


def _verify_star(warehouse: Warehouse, options: argparse.Namespace) -> int:
    report = pin(integrity(warehouse.layers()))
    if status := _exit_code(report):
        _show(report, options)
    return status


def _exit_code(result_df: DataFrame) -> int:
    return int(
        "passed" in result_df.columns
        and not result_df.filter(~F.col("passed")).isEmpty()
    )


def _show(df: DataFrame, options: argparse.Namespace) -> None:
    df.show(options.rows, truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="smelthouse", description="Load, check and query a sales warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        name: str, command: Command, reads_delivery: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "warehouse",
            help="the warehouse's folder, on a file system that Spark can reach",
        )
        if reads_delivery:
            subparser.add_argument(
                "source", help="a folder with one subfolder of CSV files per feed"
            )
        subparser.add_argument(
            "--prefix",
            default="",
            help="put before the SQL namespaces bronze, silver and gold",
        )
        subparser.add_argument(
            "--rows", type=int, default=40, help="how many rows of a result to print"
        )
        return subparser

    add("setup", _setup).add_argument(
        "--reset", action="store_true", help="drop and recreate all tables"
    )
    load = add("refresh", _refresh, reads_delivery=True)
    load.add_argument(
        "--layers",
        nargs="+",
        choices=LAYERS,
        default=LAYERS,
        help="the layers to load; all by default",
    )
    load.add_argument(
        "--strict-dates", action="store_true", help="fail on an impossible sales date"
    )
    add("preview", _preview, reads_delivery=True)
    merge = add("merge", _merge, reads_delivery=True)
    ingest = add("ingest", _ingest, reads_delivery=True)
    ingest.add_argument(
        "--in-waves",
        action="store_true",
        help="the source holds one subfolder per delivery",
    )
    for job in (load, merge, ingest):
        job.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            help="by default now, or that of a stopped run",
        )
    for job in (load, merge):
        job.add_argument(
            "--max-rejects",
            type=int,
            default=MAX_REJECTS_PER_FILE,
            help="rejected lines allowed a file",
        )
    add("superseded", _superseded)
    add("check", _check)
    add("analyse", _analyse).add_argument(
        "name", choices=ANALYSES, metavar="name", help="one of: %(choices)s"
    )
    add("export", _export)
    add("sql", _sql).add_argument("statement")
    add("catalog", _catalog)
    add("rejects", _rejects)
    add("log", _log)
    return parser
