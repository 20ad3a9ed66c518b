"""Command-line interface with one subcommand per job. Exits with 0 on success and 1 on failure."""

import argparse
import datetime
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lanewise.ml.experiments import compare_feature_sets, compare_models
from lanewise.ml.features import FeatureSpec
from lanewise.ml.model import ConditionModel
from lanewise.operators import csv_rows, reloads
from lanewise.plans import maintenance, retention, training
from lanewise.plans.dashboard import Filters, refresh_dashboard
from lanewise.plans.end_to_end import csv_to_dashboard
from lanewise.plans.ingest import ingest_csv
from lanewise.plans.publishing import publish_readings
from lanewise.queries.catalog import all_queries
from lanewise.schema import HEAVY_TRAFFIC, OBSERVATION_SCHEMA, SERVING_SCHEMA
from lanewise.session import create_session
from lanewise.sources.csv_files import scan_csv_lines, stream_csv_lines
from lanewise.sources.parquet_table import (
    DailyTable,
    ParquetTable,
    scan_parquet,
    write_table,
)
from lanewise.sources.serving import ServingTable, Slices, open_serving_table
from lanewise.sources.topics import Topic, open_topic
from lanewise.streaming import archive, locations, monitors, outages, scoring
from lanewise.streaming.live_table import LiveTable
from lanewise.streaming.retraining import ModelRegistry, retrain_continuously
from lanewise.streaming.runner import StreamRun

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_MAX_DISPLAY_ROWS = 50
_TOPIC_JOBS = {
    "prepare": scoring.prepare_messages,
    "archive": archive.archive_messages,
    "drop-resent": archive.drop_resent_messages,
    "hourly-conditions": monitors.hourly_conditions,
    "feed-health": monitors.feed_health,
    "latest-per-location": monitors.latest_per_location,
    "sliding-load": locations.sliding_load,
    "congestion-alerts": locations.congestion_alerts,
    "offline-alerts": outages.offline_alerts,
}


def _settings_file(path: str) -> dict[str, str]:
    """Read ``key=value`` lines. Keeping credentials in a file keeps them out of process lists."""
    try:
        lines = [
            line.strip() for line in Path(path).read_text(encoding="utf-8").splitlines()
        ]
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return dict(
        line.split("=", 1) for line in lines if line and not line.startswith("#")
    )


def _feature_set(text: str) -> FeatureSpec:
    numeric_cols, _, categorical_cols = text.partition(":")
    return FeatureSpec(
        *(
            tuple(filter(None, names.split(",")))
            for names in (numeric_cols, categorical_cols)
        ),
        as_is=(),
    )


# All subcommand options. Options without a default are required.
_OPTIONS = {
    "csv": {"help": "CSV file, or folder of CSV files"},
    "table": {"help": "Parquet table of readings"},
    "export": {"help": "Parquet export of numbered readings"},
    "rows": {"help": "Parquet folder of scored rows"},
    "model": {"help": "folder of the saved model"},
    "registry": {"help": "folder of numbered models"},
    "output": {"help": "folder to write to"},
    "quarantine": {"help": "folder for what has to be set aside"},
    "load-id": {"help": "name of this load; a load that is repeated adds nothing"},
    "topic": {"help": "kafka://host:port/name, or a folder"},
    "topic-settings": {
        "default": {},
        "type": _settings_file,
        "help": "file of connector options",
    },
    "serving": {"help": "jdbc: address of the database, or a folder"},
    "serving-name": {"default": None, "help": "name of the serving table"},
    "credentials": {
        "default": {},
        "type": _settings_file,
        "help": "file of JDBC properties",
    },
    "insert-only": {
        "default": False,
        "action": "store_true",
        "help": "the table is someone else's",
    },
    "slices": {
        "default": Slices(),
        "nargs": 3,
        "metavar": ("COLUMN", "LOWER", "UPPER"),
        "help": "ranges by which connections share a read of the database",
    },
    "features": {
        "action": "append",
        "type": _feature_set,
        "metavar": "NUMBERS:CATEGORIES",
        "help": "two comma-separated lists of columns; repeat the option for each set",
    },
    "history": {"help": "folder of the hourly history"},
    "keep-from": {"type": datetime.date.fromisoformat, "help": "the first day to keep"},
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "interval": {
        "default": None,
        "help": "keep running with a batch every, say, '10 seconds'",
    },
    "job": {"choices": sorted(_TOPIC_JOBS), "help": "what to maintain from the topic"},
    "live-table": {"help": "folder that a stream updates by key"},
    "condition": {"default": HEAVY_TRAFFIC, "help": "observed condition for the map"},
    "first-day": {
        "default": None,
        "type": datetime.date.fromisoformat,
        "help": "default: the 1st",
    },
    "last-day": {
        "default": None,
        "type": datetime.date.fromisoformat,
        "help": "default: today",
    },
    "threshold": {
        "default": None,
        "type": float,
        "help": "default: the middle of the predictions",
    },
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data": {"help": "data folder"},
    "save": {
        "default": None,
        "help": "write the whole result here instead of showing its start",
    },
}
_TOPIC_OPTIONS = ("topic", "topic-settings")
_SERVING_OPTIONS = ("serving", "serving-name", "credentials", "insert-only", "slices")
_STREAM_OPTIONS = ("checkpoint", "interval")

_COMMANDS: list[tuple[Command, tuple[str, ...]]] = []


def _command(*options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS.append((command, options))
        return command

    return register


def _topic_from_args(args: Namespace) -> Topic:
    return open_topic(args.topic, args.topic_settings)


def _serving_table_from_args(args: Namespace) -> ServingTable:
    return open_serving_table(
        args.serving,
        args.serving_name,
        args.credentials,
        args.insert_only,
        Slices(*args.slices),
    )


def _stream_run_from_args(args: Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, args.interval)


@_command("csv", "table", "quarantine")
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the daily table with readings from CSV files."""
    ingest_csv(spark, args.csv, args.table, args.quarantine)


@_command("table", "model", "save")
def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save the random forest, and report its accuracy and weighted F1."""
    return training.train_model(scan_parquet(spark, args.table), args.model)


@_command("table", *_TOPIC_OPTIONS)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish all readings in a table to the topic."""
    publish_readings(scan_parquet(spark, args.table), _topic_from_args(args))


@_command("model", *_TOPIC_OPTIONS, *_SERVING_OPTIONS, "quarantine", *_STREAM_OPTIONS)
def serve(spark: SparkSession, args: Namespace) -> None:
    """Score topic messages with a saved model and write them to the serving table."""
    model = ConditionModel.load(args.model)
    messages = _topic_from_args(args).subscribe(spark)
    scoring.score_to_serving_table(
        messages,
        model,
        _serving_table_from_args(args),
        args.quarantine,
        _stream_run_from_args(args),
    )


@_command(
    *_SERVING_OPTIONS,
    "output",
    "condition",
    "first-day",
    "last-day",
    "threshold",
    "save",
)
def dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the dashboard datasets from the serving table."""
    last_day = args.last_day or datetime.datetime.now(datetime.UTC).date()
    first_day = args.first_day or last_day.replace(day=1)
    filters = Filters(first_day, last_day, args.condition, args.threshold)
    return refresh_dashboard(
        _serving_table_from_args(args).read(spark), args.output, filters
    )


@_command("csv", "output", "save")
def run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest, train, publish, score and report, stopping at the first stage that fails."""
    return csv_to_dashboard(spark, args.csv, args.output)


@_command("csv", "save")
def profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the present, missing and unparseable values in CSV files."""
    return csv_rows.profile_fields(scan_csv_lines(spark, args.csv))


@_command("csv", "save")
def infer_types(spark: SparkSession, args: Namespace) -> DataFrame:
    """List CSV columns whose inferred type differs from the declared type."""
    lines = scan_csv_lines(spark, args.csv)
    return csv_rows.infer_types(lines, file="source_file").where("differs")


@_command("csv", "save")
def compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare the three classifiers on CSV files."""
    return compare_models(csv_rows.parse_readings(scan_csv_lines(spark, args.csv)))


@_command("table", "features", "save")
def compare_features(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare random forests trained on different sets of numeric and categorical features."""
    input_cols = [name for spec in args.features for name in spec.inputs]
    return compare_feature_sets(
        training.prepare_training_data(scan_parquet(spark, args.table), input_cols),
        args.features,
    )


@_command("table", "model", "save")
def tune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune the random forest's tree count and depth, and save the best model."""
    return training.tune_model(scan_parquet(spark, args.table), args.model)


@_command("table", "model", "output", "quarantine")
def score(spark: SparkSession, args: Namespace) -> None:
    """Score a table of readings with a saved model."""
    training.score_export(
        scan_parquet(spark, args.table), args.model, args.output, args.quarantine
    )


@_command(*_SERVING_OPTIONS, "model", "output")
def rescore(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the serving table with a saved model's predictions alongside the existing ones."""
    model = ConditionModel.load(args.model)
    training.rescore_served(
        _serving_table_from_args(args).read(spark), model, args.output
    )


@_command("table", "output", "quarantine")
def validate(spark: SparkSession, args: Namespace) -> None:
    """Validate a table's readings, writing out valid rows and quarantining the rest."""
    maintenance.validate_readings(
        scan_parquet(spark, args.table), args.output, args.quarantine
    )


@_command("table", "export", "save")
def diff(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the rows per day that an export would insert, delete and update in a table of readings with ids."""
    return reloads.summarise_changes(
        scan_parquet(spark, args.table), scan_parquet(spark, args.export)
    )


@_command("table", "export", "quarantine")
def replace_days(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the daily table's partitions for the dates in an export."""
    table = DailyTable.open(spark, args.table)
    maintenance.replace_days(table, scan_parquet(spark, args.export), args.quarantine)


@_command("table", "export", "quarantine")
def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert an export into the daily table, keyed by time and location."""
    export_df = ParquetTable(args.export, OBSERVATION_SCHEMA).read(spark)
    maintenance.merge_export(
        DailyTable.open(spark, args.table), export_df, args.quarantine
    )


@_command("table", "save")
def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact the small files that streams have appended to the daily table, and show its layout."""
    table = DailyTable.open(spark, args.table)
    maintenance.compact_days(spark, table)
    return table.layout(spark).orderBy("obs_date", ascending=False)


@_command("table", "history", "keep-from")
def retire(spark: SparkSession, args: Namespace) -> None:
    """Roll up expired partitions into an hourly history and remove them from the daily table."""
    retention.roll_up_expired_days(
        spark, DailyTable(args.table), args.history, args.keep_from
    )


@_command("rows", *_SERVING_OPTIONS, "quarantine", *_STREAM_OPTIONS)
def forward(spark: SparkSession, args: Namespace) -> None:
    """Stream scored rows from a directory and append them to the serving table."""
    scored_df = ParquetTable(args.rows, SERVING_SCHEMA).read_stream(spark)
    scoring.append_scored_rows(
        scored_df,
        _serving_table_from_args(args),
        args.quarantine,
        _stream_run_from_args(args),
    )


@_command("rows", *_SERVING_OPTIONS, "quarantine", "load-id")
def append(spark: SparkSession, args: Namespace) -> None:
    """Append scored rows to the serving table."""
    scored_df = scan_parquet(spark, args.rows)
    maintenance.append_served_rows(
        scored_df, _serving_table_from_args(args), args.quarantine, args.load_id
    )


@_command(*_SERVING_OPTIONS, "output")
def remove_copies(spark: SparkSession, args: Namespace) -> None:
    """Write a deduplicated copy of the serving table."""
    maintenance.remove_copies(_serving_table_from_args(args).read(spark), args.output)


@_command("csv", "table", "quarantine", *_STREAM_OPTIONS)
def watch(spark: SparkSession, args: Namespace) -> None:
    """Watch a directory and append new CSV files to the daily table."""
    lines = stream_csv_lines(spark, args.csv)
    archive.ingest_new_files(
        lines, args.table, args.quarantine, _stream_run_from_args(args)
    )


@_command("job", *_TOPIC_OPTIONS, "output", *_STREAM_OPTIONS)
def follow(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table from the topic."""
    _TOPIC_JOBS[args.job](
        _topic_from_args(args).subscribe(spark),
        args.output,
        _stream_run_from_args(args),
    )


@_command("rows", "output", *_STREAM_OPTIONS)
def follow_kpis(spark: SparkSession, args: Namespace) -> None:
    """Update the overview KPIs by streaming from a Parquet serving table."""
    serving_df = ParquetTable(args.rows, SERVING_SCHEMA).read_stream(spark)
    monitors.overview_kpis(serving_df, args.output, _stream_run_from_args(args))


@_command("model", *_TOPIC_OPTIONS, "output", *_STREAM_OPTIONS)
def follow_accuracy(spark: SparkSession, args: Namespace) -> None:
    """Track a saved model's daily accuracy on a stream of labelled messages."""
    model = ConditionModel.load(args.model)
    monitors.live_accuracy(
        _topic_from_args(args).subscribe(spark),
        model,
        args.output,
        _stream_run_from_args(args),
    )


@_command("table", *_TOPIC_OPTIONS, "registry", "output", *_STREAM_OPTIONS)
def retrain(spark: SparkSession, args: Namespace) -> None:
    """Retrain on labelled messages and promote each model that performs better."""
    training_df = training.prepare_training_data(scan_parquet(spark, args.table))
    messages = _topic_from_args(args).subscribe(spark)
    registry = ModelRegistry(spark, args.registry)
    retrain_continuously(
        messages, training_df, registry, args.output, _stream_run_from_args(args)
    )


@_command(*_TOPIC_OPTIONS, "registry", "output", *_STREAM_OPTIONS)
def label(spark: SparkSession, args: Namespace) -> None:
    """Predict each message's traffic condition with the latest promoted model."""
    registry = ModelRegistry(spark, args.registry)
    scoring.label_messages(
        _topic_from_args(args).subscribe(spark),
        registry.newest,
        args.output,
        _stream_run_from_args(args),
    )


@_command("live-table", "save")
def snapshot(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the current snapshot of a table that a stream updates."""
    return LiveTable.open(spark, args.live_table).read(spark)


@_command("name", "data", "save")
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a data directory."""
    return all_queries()[args.name](spark, args.data)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    parser = argparse.ArgumentParser(
        prog="lanewise", description="Road-sensor analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for option in options:
            spec = _OPTIONS[option]
            subparser.add_argument(
                f"--{option}", required="default" not in spec, **spec
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code. Creates and stops a session if ``spark`` is not given."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lanewise").setLevel(logging.INFO)
    session = spark
    try:
        session = spark or create_session(f"lanewise {args.command.__name__}")
        result = args.command(session, args)
        if result is not None and args.save:
            write_table(result, args.save)
        elif result is not None:
            result.show(_MAX_DISPLAY_ROWS, truncate=60)
        return 0
    except Exception:
        log.exception("The job failed")
        return 1
    finally:
        if session is not spark:
            session.stop()
