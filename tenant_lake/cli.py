"""Command-line interface: ``python -m tenant_lake JOB --lake ROOT --run-date YYYY-MM-DD ...``."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenant_lake.analytics import queries as report_queries
from tenant_lake.functions.dates import today
from tenant_lake.models import queries as model_queries
from tenant_lake.plans import daily, gold, run_log, silver, silver_current, spend, state
from tenant_lake.plans.adoption import adopt_gold, adopt_silver
from tenant_lake.plans.backfill import backfill_gold
from tenant_lake.plans.compaction import compact_gold
from tenant_lake.plans.conversion import convert_files
from tenant_lake.plans.directory_and_sources import load_directory_and_sources
from tenant_lake.plans.ingest import ingest_folder
from tenant_lake.plans.rebuild import rebuild_from_folder
from tenant_lake.plans.retention import find_unused_folders
from tenant_lake.session import get_session
from tenant_lake.sources.documents import audit_folder
from tenant_lake.sources.inputs import Inputs
from tenant_lake.sources.lake import Lake
from tenant_lake.sources.live_service import LiveService
from tenant_lake.sources.services import RecordedService, Service
from tenant_lake.streaming.activities import load_extracted
from tenant_lake.streaming.files import Inbox
from tenant_lake.streaming.replay import STREAMS, replay

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (report_queries, model_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

MIGRATIONS = {"silver": adopt_silver, "gold": adopt_gold}

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    spark = get_session()
    options.run(Lake(spark, options.lake) if "lake" in options else spark, options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tenant_lake", description="Run one job of the lake."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    lake, run_date, inputs, service = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    lake.add_argument(
        "--lake", required=True, metavar="ROOT", help="the root folder of the lake"
    )
    run_date.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=today(),
        help="by default today, in UTC",
    )
    inputs.add_argument(
        "--inputs", required=True, metavar="FOLDER", help="the input tables"
    )
    service.add_argument(
        "--fetch",
        type=pkgutil.resolve_name,
        metavar="MODULE:FUNCTION",
        help="calls the remote services; without it, their recorded answers in the inputs are used",
    )
    service.add_argument(
        "--refetch-partial",
        action="store_true",
        help="fetch again the activity days that were landed before they had ended",
    )

    def add_job(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        return command

    command = add_job("daily", _daily, lake, run_date, inputs, service)
    command.add_argument("--stop-after", choices=daily.STAGES, default=daily.STAGES[-1])
    command.add_argument(
        "--again", action="store_true", help="also repeat finished stages"
    )
    command = add_job("extract", _extract, lake, run_date, inputs, service)
    command.add_argument("dataset", choices=daily.EXTRACTS)
    command = add_job("transform", _transform, lake, run_date)
    command.add_argument("--tenants", nargs="+", help="by default all")
    command.add_argument(
        "--strict", action="store_true", help="fail on a rejected scan item"
    )
    command = add_job("load", _load, lake, run_date)
    command.add_argument(
        "--since", type=date.fromisoformat, help="load all dates from this one on"
    )
    add_job("directory", _directory, lake, run_date)
    fill_gaps = argparse.ArgumentParser(add_help=False)
    fill_gaps.add_argument(
        "--fill-gaps",
        action="store_true",
        help="let a second seed add what the history lacks",
    )
    add_job("seed", _seed, lake, inputs, fill_gaps)
    command = add_job("spend", _spend, lake, run_date, fill_gaps)
    command.add_argument(
        "--keep-all", action="store_true", help="also append restated days"
    )
    add_job("restate", _restate, lake, run_date)
    command = add_job("current", _current, lake, run_date)
    command.add_argument(
        "--collections", nargs="+", default=silver_current.DEFAULT_COLLECTIONS
    )
    add_job("track", _track, lake, run_date)
    add_job("audit", _audit, lake, run_date)
    add_job("backfill", _backfill, lake, inputs)
    command = add_job("convert", _convert, lake)
    command.add_argument(
        "dataset", help="the middle part of the file names, such as workspaces"
    )
    command.add_argument("folder")
    command.add_argument(
        "--strict", action="store_true", help="fail on a malformed file"
    )
    command = add_job("ingest", _ingest, lake)
    command.add_argument(
        "folder", help="whole-document files of lists, scans and activities"
    )
    command.add_argument(
        "--run-date", type=date.fromisoformat, help="by default all dates"
    )
    command.add_argument("--tenants", nargs="+", help="by default all")
    command = add_job("rebuild", _rebuild, lake)
    command.add_argument(
        "folder", help="whole-document files of lists, scans and activities"
    )
    command.add_argument("--tenants", nargs="+", required=True)
    command = add_job("adopt", _adopt, lake)
    command.add_argument("layer", choices=MIGRATIONS)
    command.add_argument("folder", help="the earlier system's Parquet files")
    command = add_job("compact", _compact, lake)
    command.add_argument("--tables", nargs="+", help="by default all of gold")
    command = add_job("stream", _stream, lake)
    command.add_argument("name", choices=STREAMS)
    command.add_argument("inbox", help="the folder in which files of JSON lines arrive")
    add_job("follow", _follow, lake, run_date, inputs, service)
    command = add_job("replay", _replay, lake, inputs)
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "inbox", help="the folder from which the stream will go on reading"
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output", help="a new Parquet folder; by default some rows are printed"
    )
    add_job("inspect", _inspect, output).add_argument("folder")
    add_job("unused", _unused, lake, output)
    command = add_job("report", _report, run_date, inputs, output)
    command.add_argument(
        "name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS)
    )
    return parser


def _daily(lake: Lake, options: Options) -> None:
    """Run the daily ETL pipeline, resuming where a previous attempt stopped."""
    daily.run_day(
        lake,
        options.run_date,
        *_build_service_and_inputs(lake, options),
        stop_after=options.stop_after,
        resume=not options.again,
        refetch_partial=options.refetch_partial,
    )


def _extract(lake: Lake, options: Options) -> None:
    """Extract one dataset into bronze for the run date."""
    sources = _build_service_and_inputs(lake, options)
    daily.run_extract(
        options.dataset, lake, options.run_date, *sources, options.refetch_partial
    )


def _transform(lake: Lake, options: Options) -> None:
    """Build the silver tables from bronze for the run date."""
    silver.transform_day(lake, options.run_date, options.tenants, options.strict)


def _load(lake: Lake, options: Options) -> None:
    """Merge the run date's silver data into the star schema."""
    run_date = None if options.since else options.run_date
    gold.load_gold(lake, run_date, since=options.since).raise_on_failure()


def _directory(lake: Lake, options: Options) -> None:
    """Load the run date's directory users, licences and data sources into silver and gold."""
    load_directory_and_sources(lake, options.run_date).raise_on_failure()


def _seed(lake: Lake, options: Options) -> None:
    """Seed the cost history from the saved cost files in the input tables."""
    cost_files = Inputs(lake.spark, options.inputs)["cost_files"]
    spend.append_history(lake, cost_files, fill_gaps=options.fill_gaps)


def _spend(lake: Lake, options: Options) -> None:
    """Append the run date's cost files to the cost history."""
    spend.update_spend_day(lake, options.run_date, options.keep_all, options.fill_gaps)


def _restate(lake: Lake, options: Options) -> None:
    """Overwrite spend for the usage dates present in the run date's cost files."""
    spend.restate_day(lake, options.run_date)


def _current(lake: Lake, options: Options) -> None:
    """Overwrite the current-state silver tables from the run date's scans."""
    silver_current.refresh_day(lake, options.run_date, options.collections)


def _track(lake: Lake, options: Options) -> None:
    """Update workspace states and artifact history through the run date."""
    state.update_state_day(lake, options.run_date)


def _audit(lake: Lake, options: Options) -> None:
    """Load the run date's logs into the audit table and print the latest entries."""
    run_log.load_daily_audit(lake, options.run_date)
    entries = run_log.read_audit_entries(lake.on(options.run_date))
    entries.orderBy("logged_at", ascending=False).show(truncate=False)


def _backfill(lake: Lake, options: Options) -> None:
    """Backfill the star schema from the bronze history in the input tables."""
    backfill_gold(lake, Inputs(lake.spark, options.inputs))


def _convert(lake: Lake, options: Options) -> None:
    """Convert one dataset's whole-document JSON files to JSON Lines in bronze."""
    convert_files(lake, options.folder, options.dataset, options.strict)


def _ingest(lake: Lake, options: Options) -> None:
    """Ingest a folder of whole-document JSON files into bronze, silver and gold."""
    ingest_folder(lake, options.folder, options.run_date, options.tenants)


def _rebuild(lake: Lake, options: Options) -> None:
    """Rebuild silver and gold for the selected tenants from whole-document JSON files."""
    rebuild_from_folder(lake, options.folder, options.tenants).raise_on_failure()


def _adopt(lake: Lake, options: Options) -> None:
    """Migrate the silver layer or star schema from a legacy system."""
    MIGRATIONS[options.layer](lake, options.folder).raise_on_failure()


def _compact(lake: Lake, options: Options) -> None:
    """Compact gold tables into fewer, larger files."""
    compact_gold(lake, options.tables).raise_on_failure()


def _unused(lake: Lake, options: Options) -> None:
    """List folders orphaned by compactions and interrupted jobs, without deleting them."""
    _write_or_show(find_unused_folders(lake), options)


def _follow(lake: Lake, options: Options) -> None:
    """Extract missing activity days and stream all newly landed data into the activity fact."""
    sources = _build_service_and_inputs(lake, options)
    daily.run_extract(
        "activities", lake, options.run_date, *sources, options.refetch_partial
    )
    load_extracted(lake)


def _stream(lake: Lake, options: Options) -> None:
    """Run a streaming job on the files that have arrived since its last run."""
    STREAMS[options.name].run(lake, Inbox(options.inbox))


def _replay(lake: Lake, options: Options) -> None:
    """Bootstrap a streaming job's tables by replaying the history in the input tables."""
    replay(
        lake,
        Inbox(options.inbox),
        STREAMS[options.name],
        Inputs(lake.spark, options.inputs),
    )


def _report(spark: SparkSession, options: Options) -> None:
    """Compute a report or a model's predictions from the input tables."""
    report = REPORTS[options.name]
    has_run_date = "run_date" in inspect.signature(report).parameters
    df = report(
        spark,
        options.inputs,
        **({"run_date": options.run_date} if has_run_date else {}),
    )
    _write_or_show(df, options)


def _inspect(spark: SparkSession, options: Options) -> None:
    """Classify each whole-document file in a folder as valid, empty or malformed."""
    _write_or_show(audit_folder(spark, options.folder), options)


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _build_service_and_inputs(lake: Lake, options: Options) -> tuple[Service, Inputs]:
    inputs = Inputs(lake.spark, options.inputs)
    return (
        LiveService(options.fetch) if options.fetch else RecordedService(inputs)
    ), inputs
