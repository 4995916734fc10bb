"""Price parking from occupancy readings with Spark."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from curbrate.functions.pricing import demand_price
from curbrate.jobs import backfill, end_to_end, loading
from curbrate.jobs.clean_table import CleanReadingTable
from curbrate.jobs.daily_price_table import DailyPriceTable
from curbrate.jobs.export_releases import ExportReleases
from curbrate.jobs.running_price_table import RunningPriceTables
from curbrate.operators.neighbours import Neighbourhoods
from curbrate.operators.proximity import Proximity
from curbrate.operators.uploads import deduplicate_uploads
from curbrate.plans.catalog import QUERIES
from curbrate.rules import CompetitionRule, DemandRule, LinearRule
from curbrate.session import build_session
from curbrate.sources.csv_files import folder_records
from curbrate.sources.feature_csv import read_csv_lines
from curbrate.sources.inbox import MAX_FILES, Inbox, csv_line_stream, table_stream
from curbrate.sources.outputs import resolve_input_folder
from curbrate.sources.tables import SCHEMAS
from curbrate.sources.views import register_output_views
from curbrate.streaming import feed, idle_flush, lot_prices, monitoring, running_prices
from curbrate.streaming.backlog import process_backlog
from curbrate.streaming.clock_guard import guard_clock
from curbrate.streaming.day_book import publish_with_ledger
from curbrate.streaming.runtime import StreamJob
from curbrate.streaming.tariffs import publish_tariffs
from curbrate.workspace import short_lived_work

# How often a job that keeps running looks for new deliveries in an inbox, and for failed queries.
_POLL_INTERVAL_SECONDS = 10


def _readings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["lot_readings"]).parquet(
        resolve_input_folder(spark, path)
    )


# Each job with the reader of its input.
_BATCH_JOBS = {
    "daily-prices": (end_to_end.csv_to_daily_prices, folder_records),
    "load-csv": (loading.load_csv_records, folder_records),
    "price-csv": (loading.price_csv_records, folder_records),
    "load-feed": (loading.load_feed_lines, read_csv_lines),
    "screen": (loading.screen_readings, _readings),
    "features": (loading.write_feature_table, _readings),
    "export": (loading.export_features, _readings),
    "price-feed": (backfill.write_price_feed, _readings),
}
_FEED_JOBS = {
    "ingest": feed.ingest_feed,
    "pooled-prices": feed.publish_pooled_prices,
    "ledger": publish_with_ledger,
    "flushed-prices": idle_flush.publish_despite_outages,
    "late-lines": feed.capture_late_lines,
}
_STREAM_JOBS = _FEED_JOBS | {
    "running-prices": running_prices.publish_running_prices,
    "price-feed": running_prices.publish_price_feed,
    "lot-prices": lot_prices.publish_lot_prices,
    "competitor-prices": lot_prices.publish_competitor_prices,
    "weighted-prices": lot_prices.publish_weighted_prices,
    "tariffs": publish_tariffs,
    "live-board": lot_prices.keep_live_board,
    "dedupe": monitoring.keep_first_arrivals,
    "queue-sessions": monitoring.report_queue_sessions,
    "silent-lots": monitoring.alert_on_silence,
}
# The stream jobs whose result doesn't depend on how the files are cut into micro-batches.
_BATCH_SIZE_INDEPENDENT_JOBS = ("ingest", "live-board")
# The parameters through which a stream job takes the geometry of the lots.
_GEOMETRIES = {"neighbourhoods": Neighbourhoods, "proximity": Proximity}
_TABLES = {
    "clean-readings": CleanReadingTable,
    "daily-prices": DailyPriceTable,
    "running-prices": RunningPriceTables,
    "export-releases": ExportReleases,
}


def _bind_parameters(job: Callable, values: Mapping[str, float]) -> Callable:
    """Bind the `values` given with `--set` to the job's own parameters and to those of its rules.

    A span of time, such as `wait`, is set in hours, as `wait_hours`.
    """
    unused, bound = dict(values), {}
    for name, parameter in inspect.signature(job).parameters.items():
        kind = DemandRule if name == "formula" else parameter.annotation
        if kind in (LinearRule, DemandRule):
            if given := unused.keys() & {field.name for field in fields(kind)}:
                rule = kind(**{field: unused.pop(field) for field in given})
                bound[name] = (
                    partial(demand_price, rule=rule) if name == "formula" else rule
                )
        elif kind in (timedelta, timedelta | None) and f"{name}_hours" in unused:
            bound[name] = timedelta(hours=unused.pop(f"{name}_hours"))
        elif kind in (int, float) and name in unused:
            bound[name] = kind(unused.pop(name))
    if unused:
        raise SystemExit(f"this job has no parameter {', '.join(unused)}")
    return partial(job, **bound)


def _assignment(text: str) -> tuple[str, float]:
    name, value = text.split("=")
    return name, float(value)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = QUERIES[options.name](spark, options.input)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job, read = _BATCH_JOBS[options.name]
    if options.skip_repeats and read is not folder_records:
        raise SystemExit(
            f"{options.name} reads no uploaded files for --skip-repeats to compare"
        )
    job = _bind_parameters(job, dict(options.set))
    rows = read(spark, options.input)
    job(deduplicate_uploads(rows) if options.skip_repeats else rows, options.output)
    if options.view and not register_output_views(spark, options.output, options.view):
        raise SystemExit(
            f"{options.name} is done, but has no Parquet table for --view to name"
        )


def _update(spark: SparkSession, options: argparse.Namespace) -> None:
    table = _bind_parameters(_TABLES[options.name], dict(options.set))(
        spark, options.output
    )
    table.catch_up(_readings(spark, options.input))
    if options.view:
        table.publish_as(options.view)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    start = _STREAM_JOBS[options.name]
    values = dict(options.set)
    max_files = (
        int(values.pop("max_files", MAX_FILES))
        if options.name in _BATCH_SIZE_INDEPENDENT_JOBS
        else None
    )
    for geometry in _GEOMETRIES.keys() & inspect.signature(start).parameters:
        if not options.lots:
            raise SystemExit(f"{options.name} needs --lots")
        lots = spark.read.schema(SCHEMAS["lots"]).parquet(options.lots)
        rule = CompetitionRule(
            **{n: values.pop(n) for n in ("radius_m", "pull") if n in values}
        )
        near = _GEOMETRIES[geometry].of(lots, rule.radius_m)
        start = partial(start, pull=rule.pull, **{geometry: near})
    # Lines of the feed don't say when they arrived.
    lead_hours = (
        None if options.name in _FEED_JOBS else values.pop("max_lead_hours", None)
    )
    start = _bind_parameters(start, values)
    if lead_hours is not None:
        start = partial(guard_clock, start=start, max_lead=timedelta(hours=lead_hours))

    def await_more(job: StreamJob) -> bool:
        job.drain()
        return options.follow and not job.queries[0].awaitTermination(
            _POLL_INTERVAL_SECONDS
        )

    is_feed = options.name in _FEED_JOBS
    schema = SCHEMAS["lot_readings"]
    if options.archive:
        inbox = Inbox(spark, options.input, options.archive)
        stream = inbox.lines(max_files) if is_feed else inbox.table(schema, max_files)
        process_backlog(
            inbox, partial(start, stream, options.output), max_files or 1, 0, await_more
        )
        return
    read = csv_line_stream if is_feed else partial(table_stream, schema=schema)
    with start(read(spark, options.input, max_files=max_files), options.output) as job:
        while await_more(job):
            pass


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("curbrate", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(
        action: Callable, purpose: str, choices: Mapping
    ) -> argparse.ArgumentParser:
        summaries = [
            f"{n}\n    {inspect.getdoc(c).splitlines()[0]}" for n, c in choices.items()
        ]
        command = commands.add_parser(
            action.__name__.lstrip("_"),
            help=purpose,
            epilog="\n".join(summaries),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.add_argument(
            "name", choices=choices, metavar="name", help="one of those below"
        )
        command.add_argument("--input", required=True)
        command.add_argument("--output", required=action is not _query)
        if action is not _query:
            command.add_argument(
                "--set",
                type=_assignment,
                action="append",
                default=[],
                metavar="NAME=NUMBER",
                help="change a parameter, such as step_size, base_price, radius_m or wait_hours",
            )
        if action in (_run, _update):
            command.add_argument(
                "--view", help="a name in Spark's catalog for the current output"
            )
        command.set_defaults(action=action)
        return command

    batch_jobs = {name: job for name, (job, _) in _BATCH_JOBS.items()}
    add(_query, "show or store a query's result over a folder of input tables", QUERIES)
    run = add(_run, "run a batch job on CSV files or on Parquet readings", batch_jobs)
    run.add_argument(
        "--skip-repeats",
        action="store_true",
        help="of CSV files with the same readings, take one",
    )
    add(_update, "apply new deliveries of Parquet readings to a stored table", _TABLES)
    stream = add(
        _stream, "process the files that have arrived in an inbox", _STREAM_JOBS
    )
    stream.add_argument(
        "--follow", action="store_true", help="keep waiting for more files"
    )
    stream.add_argument(
        "--archive", help="take the deliveries singly, and then move them here"
    )
    stream.add_argument(
        "--lots", help="the register of lots, for the jobs with competition"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    with short_lived_work(spark):
        options.action(spark, options)
