"""Run ride-booking jobs and streams, and publish their tables to a database."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Sequence

from ridemill import plans
from ridemill.plans.predictions import saved_models, stored_facts_and_times
from ridemill.plans.registry import JOBS
from ridemill.plans.relational import publish_tables
from ridemill.plans.warehouse import stored_dimensions
from ridemill.session import build_session
from ridemill.sources.store import Store
from ridemill.streaming import bookings, demand
from ridemill.streaming.runner import StreamJob, watch_files, watch_table

# Maps each stream with a Parquet file source to its (source table, job builder).
_TABLE_STREAMS = {
    "validate_bookings": ("bookings_raw", bookings.validate_bookings),
    "count_hourly_trips": ("bookings_raw", demand.count_hourly_trips),
    "drop_repeats": ("staged_bookings", bookings.drop_repeats),
    "track_zone_tails": ("staged_bookings", demand.track_zone_tails),
    "refresh_forecast": ("wh_trip", demand.refresh_forecast),
    "keep_newest_forecasts": ("forecast_batches", demand.keep_newest_forecasts),
}
_WAREHOUSE_STREAMS = ("look_up_facts", "score_bookings")
_CSV_STREAM = "ingest_csv_arrivals"


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job_fn in sorted(JOBS.items()):
        print(f"{name:34}{inspect.getdoc(job_fn).splitlines()[0]}")


def _option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    return name, json.loads(value)


def _run_job(arguments: argparse.Namespace) -> None:
    job_fn = JOBS[arguments.job]
    options = dict(arguments.options)
    _, _, *param_names = inspect.signature(job_fn).parameters
    if unknown := [
        name for name in options if name not in param_names or name == "output"
    ]:
        raise SystemExit(f"{arguments.job} has no option {', '.join(unknown)}")
    spark = build_session()
    if "output" in param_names:
        result_df = job_fn(spark, arguments.input, arguments.output, **options)
    else:
        result_df = job_fn(spark, arguments.input, **options)
        if arguments.output:
            result_df = Store(spark, arguments.output).replace(arguments.job, result_df)
    result_df.show(arguments.show, truncate=40)


def _build_stream_job(arguments: argparse.Namespace, store: Store) -> StreamJob:
    spark = store.spark
    name = arguments.stream
    input_dir = arguments.folder
    if name == _CSV_STREAM:
        return bookings.ingest_csv_arrivals(watch_files(spark, input_dir, ".csv"))
    if name in _TABLE_STREAMS:
        table, build_job = _TABLE_STREAMS[name]
        return build_job(watch_table(spark, input_dir, table))
    if arguments.warehouse is None:
        raise SystemExit(f"{name} needs --warehouse")
    if name == "look_up_facts":
        dimensions = stored_dimensions(spark, arguments.warehouse)
        return bookings.look_up_facts(
            watch_table(spark, input_dir, "staged_bookings"), dimensions
        )
    models = saved_models(*stored_facts_and_times(spark, arguments.warehouse), store)
    return bookings.score_bookings(
        watch_table(spark, input_dir, "bookings_raw"), models
    )


def _run_stream(arguments: argparse.Namespace) -> None:
    store = Store(build_session(), arguments.output)
    _build_stream_job(arguments, store).run(store, arguments.every)


def _publish(arguments: argparse.Namespace) -> None:
    publish_tables(Store(build_session(), arguments.store), arguments.tables)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ridemill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="list the jobs").set_defaults(action=_list_jobs)

    run = commands.add_parser("run", help="run a job and show its result")
    run.add_argument("job", choices=sorted(JOBS), metavar="job")
    run.add_argument(
        "input", help="a landing folder of files, or a data folder of tables"
    )
    run.add_argument(
        "--output", help="the store to write to; without it, a scratch folder"
    )
    run.add_argument("--show", type=int, default=20, help="how many rows to print")
    run.add_argument(
        "--set",
        dest="options",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="an argument of the job, such as horizon=48 or clip_quantiles=[0.05,0.95]",
    )
    run.set_defaults(action=_run_job)

    stream = commands.add_parser(
        "stream", help="process the files that land in a folder"
    )
    stream.add_argument(
        "stream", choices=[_CSV_STREAM, *_TABLE_STREAMS, *_WAREHOUSE_STREAMS]
    )
    stream.add_argument("folder", help="the folder to watch")
    stream.add_argument("--output", required=True, help="the store to write to")
    stream.add_argument(
        "--warehouse", help="the data folder that holds the stored warehouse"
    )
    stream.add_argument(
        "--every", help="keep running, with a batch every '1 minute' or the like"
    )
    stream.set_defaults(action=_run_stream)

    publish = commands.add_parser(
        "publish", help="copy tables to the configured database"
    )
    publish.add_argument("store")
    publish.add_argument("tables", nargs="+")
    publish.set_defaults(action=_publish)
    return parser


def main(command_line: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected subcommand."""
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        importlib.import_module(module.name)
    arguments = _build_parser().parse_args(command_line)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ridemill").setLevel(logging.INFO)
    arguments.action(arguments)
