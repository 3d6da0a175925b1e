"""Command-line interface."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hourwatt.dashboard import DEFAULT_WINDOW, Dashboard
from hourwatt.datasets import FIRST_YEAR, REMOTE_DATASETS, years_through
from hourwatt.models.ensemble import ModelStore
from hourwatt.operators.series import PER_SUBSYSTEM
from hourwatt.plans import (
    baselines,
    features,
    feeds,
    files,
    loading,
    market,
    records,
    runs,
    streams,
    training,
)
from hourwatt.session import build_session
from hourwatt.sources.formats import USUAL_FORMATS, Formats
from hourwatt.sources.records import PAGE_SIZE, API_URL, RecordStore, request_records
from hourwatt.streaming.live import LiveTable

log = logging.getLogger("hourwatt")

_JOB_MODULES = (
    runs,
    loading,
    files,
    records,
    feeds,
    features,
    baselines,
    market,
    training,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: the ``hourwatt.plans`` functions with signature ``(spark, data_dir, ...) -> DataFrame``."""

    def is_job(func: Callable) -> bool:
        signature = inspect.signature(func)
        return (
            list(signature.parameters)[:2] == ["spark", "data_dir"]
            and signature.return_annotation is DataFrame
        )

    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and is_job(member)
    }


def _discover_live_tables() -> dict[str, type[LiveTable]]:
    return {table.name: table for table in LiveTable.__subclasses__()}


def _get_year_range(options: argparse.Namespace) -> range:
    return range(options.first_year, years_through(options.last_year).stop)


def _load_formats(options: argparse.Namespace) -> Formats:
    return (
        Formats.from_json(Path(options.formats).read_text())
        if options.formats
        else USUAL_FORMATS
    )


def _run_forecast(spark: SparkSession, options: argparse.Namespace) -> None:
    backtest = runs.backtest_from_files(
        spark,
        options.data,
        options.store,
        _get_year_range(options),
        series=runs.ALL_FILES_AS_ONE if options.single_series else PER_SUBSYSTEM,
        addresses=dict(options.address) if options.address else None,
        strict=True,
        formats=_load_formats(options),
        local_only=options.local_only,
        region=options.region,
    )
    if backtest.model is None:
        raise ValueError(
            "the files give no train rows; without numeric subsystem ids, use --formats"
        )
    ModelStore(spark, options.store).publish(backtest.model)
    runs.publish_forecasts(spark, options.store, backtest).errors().show()


def _run_dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    dashboard = Dashboard(spark, options.store)
    _write_or_show(
        (
            dashboard.chart(options.window)
            if options.chart
            else dashboard.cards(options.window)
        ),
        options,
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    all_kwargs = {
        "store": options.store,
        "years": _get_year_range(options),
        "year": options.year,
        "formats": _load_formats(options),
    }
    job_kwargs = {
        name: all_kwargs[name]
        for name in inspect.signature(job).parameters
        if name in all_kwargs
    }
    if "year" in job_kwargs and options.year is None:
        raise ValueError(f"{options.job} needs --year")
    _write_or_show(job(spark, options.data, **job_kwargs), options)


def _run_follow(spark: SparkSession, options: argparse.Namespace) -> None:
    _discover_live_tables()[options.table](spark, options.store).follow(
        options.data, options.every
    ).awaitTermination()


def _run_poll(spark: SparkSession, options: argparse.Namespace) -> None:
    RecordStore(spark, options.store).merge(
        request_records(spark, options.datasets, options.limit, options.address)
    )


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "hourwatt", description="Hourly electricity price forecasting on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs that 'run' offers")

    def add_command(
        name: str, action: Callable, summary: str, needs_store: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--store",
            required=needs_store,
            help="folder for snapshots, models and other tables",
        )
        subparser.set_defaults(action=action)
        return subparser

    forecast = add_command(
        "forecast",
        _run_forecast,
        "load yearly files, train, and publish the model and its test forecasts",
    )
    forecast.add_argument(
        "data", help="folder with the yearly CSV files, or with the archive tables"
    )
    forecast.add_argument(
        "--local-only",
        action="store_true",
        help="use only whichever local files are there",
    )
    scope = forecast.add_mutually_exclusive_group()
    scope.add_argument("--single-series", action="store_true", help="ignore subsystems")
    scope.add_argument("--region", help="forecast only this subsystem")
    forecast.add_argument(
        "--address",
        nargs=2,
        action="append",
        metavar=("DATASET", "TEMPLATE"),
        help="URL or path with {year}",
    )

    dashboard = add_command(
        "dashboard",
        _run_dashboard,
        "show the cards or the chart data of the last forecast",
    )
    dashboard.add_argument(
        "--window",
        type=int,
        default=DEFAULT_WINDOW,
        help="recent test rows, 24 to 1000",
    )
    dashboard.add_argument(
        "--chart",
        action="store_true",
        help="actual against forecast instead of the cards",
    )

    run = add_command("run", _run_job, "run one job", needs_store=False)
    run.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="a name from 'hourwatt jobs'",
    )
    run.add_argument("data", help="folder with the input tables")
    run.add_argument(
        "--year", type=int, help="the year that snapshot_backfill_year repairs"
    )
    for subparser in (forecast, run):
        subparser.add_argument(
            "--first-year",
            type=int,
            default=FIRST_YEAR,
            help="of the yearly files to read",
        )
        subparser.add_argument(
            "--last-year", type=int, help="default: the current year"
        )
        subparser.add_argument(
            "--formats", metavar="FILE", help="JSON settings for files in other formats"
        )
        subparser.add_argument(
            "--repeat",
            type=float,
            metavar="SECONDS",
            help="run again after this pause, for ever",
        )
    for subparser in (dashboard, run):
        subparser.add_argument(
            "--output",
            help="new Parquet folder for the result; default: print its first rows",
        )

    follow = add_command(
        "follow", _run_follow, "keep a live table current until stopped"
    )
    follow.add_argument("table", choices=_discover_live_tables())
    follow.add_argument("data", help="folder in whose input tables new files land")
    follow.add_argument("--every", default="1 hour")

    poll = add_command(
        "poll",
        _run_poll,
        "request records from the record service and merge them into the store",
    )
    poll.add_argument(
        "--datasets", nargs="+", choices=REMOTE_DATASETS, default=REMOTE_DATASETS
    )
    poll.add_argument(
        "--limit", type=int, default=PAGE_SIZE, help="records per dataset"
    )
    poll.add_argument("--address", default=API_URL)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        print(
            "\n".join(
                f"{name}: {inspect.getdoc(job).splitlines()[0]}"
                for name, job in discover_jobs().items()
            )
        )
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = spark or build_session()
        options.action(spark, options)
        while interval_seconds := getattr(options, "repeat", None):
            time.sleep(interval_seconds)
            options.action(spark, options)
    except (FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0
