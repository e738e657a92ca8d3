"""Command-line interface, run with ``python -m queuecast <command>`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence

from queuecast.clock import RunClock
from queuecast.plans.dimensions import publish_dimensions, with_landed_tables
from queuecast.plans.history import forecast_from_history, restate_hours
from queuecast.plans.hours_revisions import report_revisions
from queuecast.plans.inputs import Inputs
from queuecast.plans.master import run_from_landing
from queuecast.plans.nightly import STAGES, NightlyRun, import_state
from queuecast.plans.published_inputs import PublishedInputs
from queuecast.plans.refresh import refresh_facts
from queuecast.plans.series_reports import update_series_reports
from queuecast.plans.training import tune_models
from queuecast.plans.warehouse import Warehouse
from queuecast.schemas import MODEL_SCORES_SCHEMA, WAIT_ARRIVALS_SCHEMA
from queuecast.session import build_session
from queuecast.sources.exports import export_priority, export_standby
from queuecast.streaming import ingest, live
from queuecast.streaming.jobs import StreamJob, read_deliveries

_STREAM_NAMES = (
    "facts",
    "latest",
    "features",
    "scores",
    "crowds",
    "slots",
    "accuracy",
    "sellouts",
)


def _init(inputs: Inputs, warehouse: Warehouse, _options: argparse.Namespace) -> None:
    """Initialize a warehouse from the input folder's fact table, forecast log and calendar."""
    if warehouse["wait_facts"].exists():
        raise FileExistsError(f"{warehouse.path} already has a fact table")
    import_state(inputs, warehouse)
    warehouse["wait_facts"].replace(inputs.facts)


def _refresh(inputs: Inputs, warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load the landing folder's new wait files into the fact table."""
    refresh_facts(options.landing, inputs.parks, warehouse)


def _setup(inputs: Inputs, warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Log newly landed opening hours, then build and publish the dimensions."""
    publish_dimensions(inputs, options.landing, warehouse).show(truncate=False)


def _run(inputs: Inputs, warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Train, forecast, grade and report for one or all active entities; resumes an interrupted run."""
    run = NightlyRun(inputs, warehouse, options.entity).run(options.stop_after)
    if options.stop_after == STAGES[-1]:
        run.outcomes().groupBy("status").count().show()


def _master(inputs: Inputs, warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Execute refresh, setup and run in one call, then print a status summary."""
    run_from_landing(inputs, options.landing, warehouse).groupBy(
        "status"
    ).count().show()


def _restate(inputs: Inputs, warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Restate the stored history using the landing folder's opening hours."""
    restate_hours(inputs, options.landing, warehouse).groupBy(
        "old_source", "new_source"
    ).count().show()


def _revisions(
    inputs: Inputs, warehouse: Warehouse, _options: argparse.Namespace
) -> None:
    """Report park days with revised opening hours and the number of affected observations."""
    aggregations = {"park_date": "count", "n_observations": "sum"}
    report_revisions(inputs, warehouse).groupBy("park_code").agg(aggregations).orderBy(
        "park_code"
    ).show()


def _rescore(
    inputs: Inputs, warehouse: Warehouse, _options: argparse.Namespace
) -> None:
    """Train on the stored history only and re-forecast all its empty slots, including past ones."""
    forecast_from_history(warehouse["history"].read(), inputs.clock.today, warehouse)


def _report(inputs: Inputs, warehouse: Warehouse, _options: argparse.Namespace) -> None:
    """Update the descriptive and accuracy reports with newly loaded observations."""
    update_series_reports(inputs, warehouse)


def _tune(inputs: Inputs, warehouse: Warehouse, _options: argparse.Namespace) -> None:
    """Tune each series' model hyperparameters for later runs."""
    tune_models(inputs.features, warehouse)


def _export(inputs: Inputs, warehouse: Warehouse, _options: argparse.Namespace) -> None:
    """Write the forecast log as monthly CSV files for the website."""
    forecast_log = warehouse["forecast_log"].read()
    export_standby(forecast_log, inputs.profiles, warehouse.folder("site/standby"))
    export_priority(forecast_log, inputs.profiles, warehouse.folder("site/priority"))


def _stream(inputs: Inputs, warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from a folder of incoming Parquet files."""
    job = _build_stream_job(
        options.job,
        options.deliveries,
        inputs,
        warehouse,
        lambda: (options.at or _current_run_clock()).today,
    )
    job.start(options.every).awaitTermination()


def _build_stream_job(
    name: str,
    source_dir: str,
    inputs: Inputs,
    warehouse: Warehouse,
    get_run_date: Callable[[], dt.date],
) -> StreamJob:
    stream_df = read_deliveries(
        inputs.spark,
        source_dir,
        MODEL_SCORES_SCHEMA if name == "scores" else WAIT_ARRIVALS_SCHEMA,
    )
    match name:
        case "facts":
            return ingest.fact_ingest(stream_df, warehouse)
        case "latest":
            return ingest.latest_observations(stream_df, inputs.parks, warehouse)
        case "features":
            return ingest.feature_enrichment(stream_df, inputs, warehouse)
        case "scores":
            return ingest.forecast_logging(stream_df, get_run_date, warehouse)
        case "crowds":
            return live.build_daily_crowd_levels_job(
                stream_df, inputs.profiles, warehouse["crowd_calendar"].read, warehouse
            )
        case "slots":
            return live.build_slot_averages_job(stream_df, inputs.profiles, warehouse)
        case "accuracy":
            return live.build_forecast_accuracy_job(
                stream_df, inputs.profiles, warehouse["forecast_log"].read, warehouse
            )
        case _:
            return live.sellout_episodes(stream_df, inputs.profiles, warehouse)


def _compact(
    _inputs: Inputs, warehouse: Warehouse, options: argparse.Namespace
) -> None:
    """Compact a table's monthly partitions that have had multiple writes. Safe while streams are running."""
    warehouse[options.table].compact(options.min_writes)


def _current_run_clock() -> RunClock:
    return RunClock(dt.datetime.now(dt.UTC).replace(microsecond=0))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="queuecast", description="Queue wait forecasts and crowd calendars."
    )
    subparsers = parser.add_subparsers(required=True)
    landing_actions = (_refresh, _setup, _master, _restate)
    commands = {}
    nightly_actions = (_init, _refresh, _setup, _run, _master)
    for action in (
        *nightly_actions,
        _restate,
        _revisions,
        _rescore,
        _report,
        _tune,
        _export,
        _stream,
        _compact,
    ):
        command = commands[action] = subparsers.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__
        )
        command.set_defaults(action=action)
        command.add_argument("--data", required=True, help="folder of input tables")
        command.add_argument(
            "--warehouse", required=True, help="folder of published tables"
        )
        command.add_argument(
            "--at", type=RunClock.parse, help="run time with an offset; default now"
        )
        command.add_argument(
            "--landing",
            required=action in landing_actions,
            help="folder of the CSV feeds",
        )
    commands[_run].add_argument("--entity", help="one entity code, in any case")
    commands[_run].add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    commands[_stream].add_argument("job", choices=_STREAM_NAMES)
    commands[_stream].add_argument(
        "--deliveries", required=True, help="folder in which Parquet deliveries appear"
    )
    commands[_stream].add_argument(
        "--every",
        help="polling interval such as '1 minute'; default: catch up and stop",
    )
    commands[_compact].add_argument("table")
    commands[_compact].add_argument(
        "--min-writes", type=int, default=2, help="leave months with fewer writes alone"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. The warehouse's fact table and the run date's dimensions override those in the input folder."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("queuecast").setLevel(logging.INFO)
    spark = build_session()
    warehouse = Warehouse(spark, options.warehouse)
    inputs = PublishedInputs(
        spark, options.data, options.at or _current_run_clock(), warehouse=warehouse
    )
    if options.landing and options.action not in (_init, _refresh):
        inputs = with_landed_tables(inputs, options.landing, warehouse)
    options.action(inputs, warehouse, options)
