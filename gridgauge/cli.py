"""The command line: the jobs on real folders, with their parameters."""

import argparse
import logging
import sys
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gridgauge.energy import exchange, loading, synthetic
from gridgauge.forecast import linear
from gridgauge.forecast import reports as forecast_reports
from gridgauge.functions.times import to_utc
from gridgauge.functions.windows import WINDOW_SECONDS
from gridgauge.history import reports as history_reports
from gridgauge.history.retention import ColdStore
from gridgauge.history.upkeep import create_keyed_history
from gridgauge.monitoring.corrections import backfill_late_samples
from gridgauge.monitoring.export import Exporter
from gridgauge.monitoring.usage import DEFAULT_SERVICES
from gridgauge.plans.energy import publish_readings, run_energy_etl
from gridgauge.plans.monitoring import run_monitoring
from gridgauge.plans.scripts import ScriptRunner, write_results
from gridgauge.registry import discover_queries
from gridgauge.schemas import SAMPLES
from gridgauge.session import build_session
from gridgauge.sinks.archive import WindowArchive
from gridgauge.sinks.catalog import FORECAST_TABLE, HISTORY_TABLE, READINGS_TABLE
from gridgauge.sinks.run_store import RunStore
from gridgauge.sinks.snapshot import read_snapshot
from gridgauge.sinks.workspace import cleaned_up
from gridgauge.sources.database import Database
from gridgauge.sources.history_csv import read_history_folder
from gridgauge.sources.lines import read_csv_lines
from gridgauge.sources.zips import read_zip_files
from gridgauge.streaming.samples import GRACE_SECONDS, ExportStream

Arguments = argparse.Namespace
CommandHandler = Callable[[SparkSession, Arguments], int | None]

_EXPECTED_ERRORS = (
    OSError,
    ValueError,
    linear.NothingToForecast,
    loading.CountMismatch,
)


def run(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made job on a folder of Parquet tables."""
    result = discover_queries()[args.job](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show_result(args, result)


def load_zips(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of zipped deliveries and publish the readings table."""
    _show_result(
        args,
        run_energy_etl(read_zip_files(spark, args.zips), args.root, batch=args.batch),
    )


def load_csv(spark: SparkSession, args: Arguments) -> None:
    """Append a folder of CSV deliveries to a readings table."""
    lines = read_csv_lines(spark, args.deliveries)
    _show_result(
        args, loading.append_lines(lines, args.table, args.quarantine, args.batch)
    )


def import_readings(spark: SparkSession, args: Arguments) -> None:
    """Replace the readings snapshot with a table of the configured database."""
    readings = loading.import_readings(
        spark, Database.from_settings(spark), args.table, args.parts
    )
    _show_result(args, publish_readings(readings, args.snapshot))


def import_new(spark: SparkSession, args: Arguments) -> None:
    """Add the configured database's rows above the snapshot's greatest id to the snapshot."""
    database = Database.from_settings(spark)
    readings = exchange.import_new_readings(
        spark, database, args.table, args.snapshot, args.parts
    )
    print(f"imported {readings.where('imported').count()} rows")


def reconcile(spark: SparkSession, args: Arguments) -> None:
    """List the ids on which the snapshot and a table of the configured database disagree."""
    source = loading.import_readings(
        spark, Database.from_settings(spark), args.table, args.parts
    )
    _output_results(
        spark, args, [exchange.reconcile(source, read_snapshot(spark, args.snapshot))]
    )


def load_database(spark: SparkSession, args: Arguments) -> None:
    """Append zipped deliveries, and synthetic rows if asked, to the configured database."""
    zips = read_zip_files(spark, args.zips)
    database = Database.from_settings(spark)
    n_rows = exchange.load_zips_into(
        zips, database, args.table, args.quarantine, args.connections
    )
    if args.synthetic_rows:
        jitter = synthetic.Jitter(args.clock, args.seed)
        n_rows = exchange.augment_in(
            spark, database, args.table, jitter, args.synthetic_rows
        )
    print(f"{args.table} has {n_rows} rows")


def augment(spark: SparkSession, args: Arguments) -> None:
    """Enlarge a readings table with noisy copies of its own rows."""
    jitter = synthetic.Jitter(args.clock, args.seed, args.max_days, args.noise)
    _show_result(
        args, synthetic.augment_table(spark, args.table, jitter, args.rows, args.pool)
    )


def export(spark: SparkSession, args: Arguments) -> int:
    """Archive the last closed window, a given range, or everything pending."""
    exporter = _build_exporter(spark, args)
    samples = spark.read.schema(SAMPLES).parquet(args.samples)
    if args.pending:
        print(exporter.export_pending(samples, args.clock, since=args.since))
        return 0
    if args.range:
        report = exporter.export_range(samples, *args.range)
    else:
        report = exporter.export_last_window(samples, args.clock)
    print(report)
    # A failing status lets a scheduler retry a window whose samples have not come yet.
    return 1 if report.windows_empty else 0


def follow(spark: SparkSession, args: Arguments) -> None:
    """Keep archiving windows as sample files arrive in a folder."""
    job = ExportStream(
        spark, args.state, _build_exporter(spark, args), args.grace_seconds
    )
    periodic = {"processingTime": f"{args.interval_seconds} seconds"}
    trigger = {"availableNow": True} if args.until_caught_up else periodic
    job.start(
        spark.readStream.schema(SAMPLES).parquet(args.samples), trigger
    ).awaitTermination()


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Merge what late samples change into a history table, started from the archive if absent."""
    exporter = _build_exporter(spark, args)
    samples = spark.read.schema(SAMPLES).parquet(args.samples)
    history = create_keyed_history(
        read_history_folder(spark, args.archive), args.history
    )
    closed = exporter.closed_until(args.clock - timedelta(seconds=args.grace_seconds))
    batch = f"{args.clock:%Y%m%dT%H%M%SZ}"
    merged = backfill_late_samples(
        samples, exporter, history, closed, args.grace_seconds, batch
    )
    _show_result(args, merged.groupBy("outcome").count())


def expire(spark: SparkSession, args: Arguments) -> None:
    """Move the archive's windows that end by a cutoff to a cold table."""
    cold = ColdStore(WindowArchive(spark, args.archive), args.cold)
    print(f"moved {cold.take_expired(args.cutoff)} window(s)")


def forecast(spark: SparkSession, args: Arguments) -> None:
    """Forecast CPU from an archive folder, store the run and list the skipped services."""
    history = read_history_folder(spark, args.archive)
    store = RunStore(spark, args.store)
    horizon = linear.Horizon(args.steps, args.step_seconds)
    report = linear.run_forecast(history, store, args.clock, horizon, args.min_samples)
    print(report)
    _output_results(spark, args, [report.skipped])


def monitor(spark: SparkSession, args: Arguments) -> None:
    """Archive everything pending, forecast from the archive and show each service's outlook."""
    samples = spark.read.schema(SAMPLES).parquet(args.samples)
    store = RunStore(spark, args.store)
    _output_results(
        spark,
        args,
        [run_monitoring(samples, _build_exporter(spark, args), store, args.clock)],
    )


def history_report(spark: SparkSession, args: Arguments) -> None:
    """Show an archive folder's memory and CPU reports, and compare around a load."""
    history = read_history_folder(spark, args.archive)
    results = [
        history_reports.memory_mean(history),
        history_reports.cpu_peak(history),
        history_reports.memory_over_time(history),
        history_reports.compare_before_after(history, args.load_started),
    ]
    _output_results(spark, args, results)


def forecast_report(spark: SparkSession, args: Arguments) -> None:
    """Show the range, trend and predictions of a store's latest run."""
    forecasts = RunStore(spark, args.store).read_latest()
    reports = forecast_reports.summary, forecast_reports.trends, forecast_reports.series
    _output_results(spark, args, [report(forecasts) for report in reports])


def sql(spark: SparkSession, args: Arguments) -> None:
    """Register tables over the given folders and run a SQL script."""
    tables = (READINGS_TABLE, HISTORY_TABLE, FORECAST_TABLE)
    for table, folder in zip(
        tables, (args.snapshot, args.archive, args.store), strict=True
    ):
        if folder:
            table.register(spark, folder, with_view=True)
    _output_results(
        spark,
        args,
        ScriptRunner(spark, dict(args.param)).run(args.script.read_text("utf-8")),
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in `spark` if given, and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in discover_queries().items():
            print(f"{name:30} {job.__doc__}")
        return 0

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("gridgauge").setLevel(logging.INFO)
    spark = spark or build_session(args.local, dict(args.conf))
    try:
        with cleaned_up(spark):
            return args.run(spark, args) or 0
    except _EXPECTED_ERRORS as error:
        print(f"{args.command} failed: {error}", file=sys.stderr)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gridgauge", epilog="Times are ISO 8601; no zone means UTC."
    )
    pairs = {"action": "append", "default": [], "type": _pair, "metavar": "NAME=VALUE"}
    now = datetime.now(UTC).replace(microsecond=0)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run in this process"
    )
    parser.add_argument("--conf", **pairs, help="a Spark setting")
    parser.add_argument(
        "--clock", type=to_utc, default=now, help="act as if this were the time"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the ready-made jobs.")

    def command(
        function: CommandHandler, *paths: str, **defaults: object
    ) -> argparse.ArgumentParser:
        name = function.__name__.replace("_", "-")
        summary = function.__doc__
        added = commands.add_parser(name, help=summary, description=summary)
        added.set_defaults(run=function)
        for path in paths:
            added.add_argument(path)
        for option, default in defaults.items():
            added.add_argument(
                f"--{option.replace('_', '-')}",
                type=str if default is None else type(default),
                default=default,
                help=None if default is None else "default: %(default)s",
            )
        return added

    ready_made = command(run, output=None)
    ready_made.add_argument("job", choices=discover_queries(), metavar="job")
    ready_made.add_argument("data_dir")

    command(load_zips, "zips", "root", batch=None)
    command(load_csv, "deliveries", "table", "quarantine", batch=None)
    command(import_readings, "table", "snapshot", parts=2)
    command(import_new, "table", "snapshot", parts=2)
    command(reconcile, "table", "snapshot", parts=2, output=None)
    command(
        load_database,
        "zips",
        "table",
        "quarantine",
        connections=8,
        synthetic_rows=0,
        seed=0,
    )
    command(
        augment, "table", rows=1_000_000, pool=200, seed=0, max_days=365, noise=0.15
    )

    exporting = {
        "window_seconds": WINDOW_SECONDS,
        "step_seconds": 1,
        "services": DEFAULT_SERVICES,
    }
    once = command(export, "samples", "archive", **exporting)
    what = once.add_mutually_exclusive_group()
    what.add_argument("--range", nargs=2, type=to_utc, metavar=("START", "END"))
    what.add_argument("--pending", action="store_true")
    once.add_argument(
        "--since", type=to_utc, help="with --pending, ignore earlier windows"
    )
    streaming = {
        **exporting,
        "interval_seconds": WINDOW_SECONDS,
        "grace_seconds": GRACE_SECONDS,
    }
    continuous = command(follow, "samples", "archive", "state", **streaming)
    continuous.add_argument("--until-caught-up", action="store_true")
    command(monitor, "samples", "archive", "store", **exporting, output=None)
    command(
        backfill,
        "samples",
        "archive",
        "history",
        **exporting,
        grace_seconds=GRACE_SECONDS,
    )
    command(expire, "archive", "cold").add_argument("cutoff", type=to_utc)

    horizon = {"steps": 15, "step_seconds": 60, "min_samples": linear.MIN_SAMPLES}
    command(forecast, "archive", "store", **horizon, output=None)
    command(history_report, "archive", output=None).add_argument(
        "load_started", type=to_utc
    )
    command(forecast_report, "store", output=None)
    scripts = command(sql, snapshot=None, archive=None, store=None, output=None)
    scripts.add_argument("script", type=Path)
    scripts.add_argument("--param", **pairs, help="the value of a variable")
    return parser


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_exporter(spark: SparkSession, args: Arguments) -> Exporter:
    archive = WindowArchive(spark, args.archive)
    return Exporter(archive, args.window_seconds, args.step_seconds, args.services)


def _show_result(args: Arguments, result: DataFrame) -> None:
    result.show(args.show, truncate=False)


def _output_results(
    spark: SparkSession, args: Arguments, results: Iterable[DataFrame]
) -> None:
    """Write the results whole if `--output` names a folder; else print their first rows."""
    if args.output:
        print(
            f"wrote {len(write_results(spark, results, args.output))} result(s) to {args.output}"
        )
        return
    for result in results:
        _show_result(args, result)
