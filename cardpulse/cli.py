"""Analyse card payments on Spark: reports, profiles, risk models, daily deliveries and live streams."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cardpulse.config import DEFAULT_POLICY, Policy
from cardpulse.incremental.views import (
    HealthScores,
    LatestProfiles,
    MonthlyTrend,
    ProfileHistory,
)
from cardpulse.models.risk import RiskModel
from cardpulse.operators.alerts import alert_changes
from cardpulse.operators.cleaning import clean
from cardpulse.operators.features import with_stress_flag
from cardpulse.operators.portfolio import Portfolio
from cardpulse.plans import modelling
from cardpulse.plans.audit import run_audit
from cardpulse.plans.daily_report import (
    IncompleteReportError,
    read_report_metrics,
    run_daily_report,
)
from cardpulse.plans.dashboard import run_dashboard
from cardpulse.plans.dashboard_export import export_for_dashboard
from cardpulse.plans.deliveries import PaymentStore, run_backfill
from cardpulse.plans.exploration import (
    run_column_profile,
    run_estimates,
    run_exploration,
)
from cardpulse.plans.ingest import run_ingest
from cardpulse.plans.monitoring import run_monitoring
from cardpulse.schema import FEED_SEQ
from cardpulse.session import build_session, session_settings, get_shuffle_settings
from cardpulse.sources.csv_records import DEFAULT_FORMAT, NULL_MARKERS, CsvFormat
from cardpulse.sources.extracts import INPUT_FORMATS, open_extract
from cardpulse.sources.filesystem import total_bytes
from cardpulse.sources.tables import (
    TABLE_FORMATS,
    read_payments,
    write_table,
    write_tables,
)
from cardpulse.streaming.alerts import ChurnScores, LargePayments, StressAlerts
from cardpulse.streaming.cleaning import CleanFeed, QualityCounts
from cardpulse.streaming.ingest import CsvIngest
from cardpulse.streaming.jobs import StreamJob
from cardpulse.streaming.volume import CityDailyVolume

log = logging.getLogger("cardpulse")

_CLI_OPTIONS = {
    "--input": {"required": True, "help": "file, folder or glob to read"},
    "--output": {"required": True, "help": "folder to write the job's tables into"},
    "--input-format": {
        "choices": INPUT_FORMATS,
        "default": "csv",
        "help": "a Parquet extract needs a row_seq column",
    },
    "--output-format": {
        "choices": TABLE_FORMATS,
        "default": "csv",
        "help": "format of the table (default: csv)",
    },
    "--carry": {
        "nargs": "*",
        "metavar": "COLUMN",
        "help": "further CSV columns to keep (default: all)",
    },
    "--types": {
        "type": json.loads,
        "default": {},
        "help": 'types of further CSV columns: {"birth_year": "int"}',
    },
    "--infer-types": {
        "action": "store_true",
        "help": "infer the types of further CSV columns from all their values",
    },
    "--date-pattern": {
        "help": "Spark pattern of the CSV dates, such as dd/MM/yyyy (default: ISO)"
    },
    "--null-markers": {
        "nargs": "+",
        "default": NULL_MARKERS,
        "metavar": "TEXT",
        "help": "CSV fields that mean null",
    },
    "--lenient": {
        "action": "store_true",
        "help": "also accept 1.5E7, 30.0 as a whole number and any ISO timestamp",
    },
    "--multi-line": {
        "action": "store_true",
        "help": "let quoted CSV fields hold line breaks",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "wall-clock time of the run, ISO (default: now)",
    },
    "--policy": {
        "type": Path,
        "help": "JSON file that overrides bands, weights, thresholds or model settings",
    },
    "--csv-copy": {
        "metavar": "FOLDER",
        "help": "also write the twelve tables there as CSV",
    },
    "--dashboard-copy": {
        "metavar": "FOLDER",
        "help": "the same, under headers such as Total_Value",
    },
    "--feed": {
        "required": True,
        "help": "Parquet deliveries that followed the extract",
    },
    "--copy": {
        "metavar": "FOLDER",
        "help": "afterwards write the current tables there as plain Parquet",
    },
    "--report": {"required": True, "help": "output folder of a complete daily report"},
    "--model": {
        "required": True,
        "help": "folder of a saved risk model, such as <report>/model",
    },
    "--test-from": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "a day of the first month to test on",
    },
    "--inbox": {"required": True, "help": "folder in which new files land"},
    "--interval": {
        "help": "keep running, with a batch this often, such as '1 minute' (default: stop when caught up)"
    },
    "--files-per-batch": {"type": int, "help": "most files to take into one batch"},
    "--state-partitions": {
        "type": int,
        "help": "partitions of the stream's state, fixed at its first start",
    },
}
_CSV_OPTIONS = (
    "--carry",
    "--types",
    "--infer-types",
    "--date-pattern",
    "--null-markers",
    "--lenient",
    "--multi-line",
)
_EXTRACT_OPTIONS = ("--input", "--output", "--input-format", *_CSV_OPTIONS)
_STREAM_OPTIONS = (
    "--inbox",
    "--output",
    "--interval",
    "--files-per-batch",
    "--state-partitions",
    "--copy",
)


def _policy(args: Namespace) -> Policy:
    return (
        DEFAULT_POLICY.overridden(json.loads(args.policy.read_text()))
        if args.policy
        else DEFAULT_POLICY
    )


def _build_csv_format(args: Namespace) -> CsvFormat:
    return CsvFormat(
        carried=None if args.carry is None else tuple(args.carry),
        null_markers=tuple(args.null_markers),
        date_pattern=args.date_pattern,
        lenient=args.lenient,
        multi_line=args.multi_line,
        types=args.types,
        infer_types=args.infer_types,
    )


def _get_run_time(args: Namespace) -> datetime:
    return args.run_time or datetime.now()


@contextmanager
def _open_raw_payments(spark: SparkSession, args: Namespace) -> Iterator[DataFrame]:
    with open_extract(
        spark, args.input, args.input_format, _build_csv_format(args)
    ) as extract:
        yield extract.payments


@contextmanager
def _open_store(spark: SparkSession, args: Namespace) -> Iterator[PaymentStore]:
    views = {
        "client_profiles": LatestProfiles(spark, args.output, _get_run_time(args)),
        "profile_history": ProfileHistory(spark, args.output, _get_run_time(args)),
        "monthly_trend": MonthlyTrend(spark, args.output),
        "health_scores": HealthScores(spark, args.output, _policy(args)),
    }
    store = PaymentStore(spark, args.output, list(views.values()))
    yield store
    if args.copy:
        payments = store.payments()
        tables = {
            "payments": payments,
            "alert_changes": alert_changes(with_stress_flag(payments, _policy(args))),
        }
        write_tables(
            tables | {name: view.read() for name, view in views.items()}, args.copy
        )


def _get_input_bytes(spark: SparkSession, args: Namespace) -> int:
    """Return the job's input size in bytes. Store updates include the store, as views may need a full recompute."""
    options = [
        "input",
        "feed",
        "report",
        *(["output"] if args.run in (store_delivery, store_compact) else []),
    ]
    return sum(
        total_bytes(spark, getattr(args, option))
        for option in options
        if option in args
    )


def _run_stream(job: StreamJob, args: Namespace) -> None:
    job.start(
        args.inbox, args.interval, args.files_per_batch, args.state_partitions
    ).awaitTermination()
    if args.copy:
        write_table(job.read(), args.copy, "current")


def daily_report(spark: SparkSession, args: Namespace) -> None:
    """Clean, score and publish the twelve report tables. Rerun with the same run time to resume an interrupted run."""
    report = run_daily_report(
        spark,
        args.input,
        args.output,
        _get_run_time(args),
        args.input_format,
        _build_csv_format(args),
        _policy(args),
    )
    if args.csv_copy:
        write_tables(report, args.csv_copy, "csv")
    if args.dashboard_copy:
        write_table(
            export_for_dashboard(report, args.dashboard_copy),
            args.dashboard_copy,
            "Export_Account",
            "csv",
        )


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Derive the dashboard's rankings, cube and client views from a daily report."""
    run_dashboard(spark, args.report, args.output, _policy(args))


def explore(spark: SparkSession, args: Namespace) -> None:
    """Profile a raw extract: statistics, chart tables and a summary CSV."""
    run_exploration(
        spark, args.input, args.output, args.input_format, _build_csv_format(args)
    )


def profile(spark: SparkSession, args: Namespace) -> None:
    """Infer the types of a CSV extract's extra columns and profile every column."""
    run_column_profile(spark, args.input, args.output, _build_csv_format(args))


def estimate(spark: SparkSession, args: Namespace) -> None:
    """Estimate an extract's outlier threshold, city quartiles and client counts with sketches."""
    with _open_raw_payments(spark, args) as raw_df:
        run_estimates(raw_df, args.output)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load CSV extracts into a typed table and quarantine invalid records."""
    run_ingest(spark, args.input, args.output, _build_csv_format(args))


def export(spark: SparkSession, args: Namespace) -> None:
    """Export an extract's cleaned payments for downstream tools."""
    with _open_raw_payments(spark, args) as raw_df:
        write_table(clean(raw_df), args.output, "cleaned_payments", args.output_format)


def audit(spark: SparkSession, args: Namespace) -> None:
    """Report rows dropped or flagged by cleaning, duplicate and skewed ids, and inconsistent spellings."""
    with _open_raw_payments(spark, args) as raw_df:
        run_audit(raw_df, args.output, _get_run_time(args), _policy(args))


def churn(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save the risk model, and publish each client's churn risk."""
    with _open_raw_payments(spark, args) as raw_df:
        modelling.run_churn_prediction(Portfolio(raw_df, _policy(args)), args.output)


def score(spark: SparkSession, args: Namespace) -> None:
    """Clean a Parquet feed delivery and score it with a saved model."""
    model = RiskModel.load(spark, args.model)
    write_table(
        model.score(clean(read_payments(spark, args.input), [FEED_SEQ])),
        args.output,
        "scored_payments",
    )


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Evaluate a daily report's risk model on subsequent Parquet deliveries."""
    run_monitoring(
        args.report, read_payments(spark, args.input), args.output, _get_run_time(args)
    )


def cross_validate(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate the risk model on held-out clients."""
    with _open_raw_payments(spark, args) as raw_df:
        modelling.run_cross_validation(Portfolio(raw_df, _policy(args)), args.output)


def forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast which clients will be financially stressed next month, and backtest on later months."""
    with _open_raw_payments(spark, args) as raw_df:
        modelling.run_stress_forecast(
            Portfolio(raw_df, _policy(args)),
            args.output,
            _get_run_time(args),
            args.test_from,
        )


def cluster(spark: SparkSession, args: Namespace) -> None:
    """Segment clients by their financial indicators."""
    with _open_raw_payments(spark, args) as raw_df:
        modelling.run_clustering(Portfolio(raw_df, _policy(args)), args.output)


def store_extract(spark: SparkSession, args: Namespace) -> None:
    """Initialise a store of cleaned payments, profiles, monthly trend and scores from a Parquet extract."""
    with _open_store(spark, args) as store:
        store.apply_extract(read_payments(spark, args.input))


def store_delivery(spark: SparkSession, args: Namespace) -> None:
    """Merge a Parquet feed delivery into a store."""
    with _open_store(spark, args) as store:
        store.apply_delivery(read_payments(spark, args.input))


def store_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a store's delivery directories into one without changing any results."""
    with _open_store(spark, args) as store:
        store.compact()


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the metrics that a daily run would have recorded on each delivery day."""
    with _open_raw_payments(spark, args) as raw_df:
        run_backfill(
            raw_df, read_payments(spark, args.feed), args.output, _policy(args)
        )


def stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest each CSV file exactly once as it arrives. Without --carry, the eight default extra columns are kept."""
    extra_columns = DEFAULT_FORMAT.carried if args.carry is None else tuple(args.carry)
    _run_stream(
        CsvIngest(
            spark, args.output, replace(_build_csv_format(args), carried=extra_columns)
        ),
        args,
    )


def stream_clean(spark: SparkSession, args: Namespace) -> None:
    """Clean the feed as it arrives."""
    _run_stream(CleanFeed(spark, args.output), args)


def stream_quality(spark: SparkSession, args: Namespace) -> None:
    """Maintain the feed's data quality counts per delivery day."""
    _run_stream(QualityCounts(spark, args.output, _policy(args)), args)


def stream_volume(spark: SparkSession, args: Namespace) -> None:
    """Aggregate payment count, value and active clients per city and day."""
    _run_stream(CityDailyVolume(spark, args.output), args)


def stream_large(spark: SparkSession, args: Namespace) -> None:
    """Raise an alert for each payment above a daily report's outlier threshold."""
    _run_stream(
        LargePayments(
            spark, args.output, read_report_metrics(spark, args.report)["upper_fence"]
        ),
        args,
    )


def stream_stress(spark: SparkSession, args: Namespace) -> None:
    """Update financial stress alerts as payments arrive."""
    _run_stream(StressAlerts(spark, args.output, _policy(args)), args)


def stream_churn(spark: SparkSession, args: Namespace) -> None:
    """Update each client's churn risk with a saved model as payments arrive."""
    _run_stream(ChurnScores(spark, args.output, args.model), args)


_COMMANDS: dict[Callable[[SparkSession, Namespace], None], Sequence[str]] = {
    daily_report: (
        *_EXTRACT_OPTIONS,
        "--run-time",
        "--policy",
        "--csv-copy",
        "--dashboard-copy",
    ),
    dashboard: ("--report", "--output", "--policy"),
    explore: _EXTRACT_OPTIONS,
    profile: ("--input", "--output", *_CSV_OPTIONS),
    estimate: _EXTRACT_OPTIONS,
    ingest: ("--input", "--output", *_CSV_OPTIONS),
    export: (*_EXTRACT_OPTIONS, "--output-format"),
    audit: (*_EXTRACT_OPTIONS, "--run-time", "--policy"),
    churn: (*_EXTRACT_OPTIONS, "--policy"),
    score: ("--model", "--input", "--output"),
    monitor: ("--report", "--input", "--output", "--run-time"),
    cross_validate: (*_EXTRACT_OPTIONS, "--policy"),
    forecast: (*_EXTRACT_OPTIONS, "--test-from", "--run-time", "--policy"),
    cluster: (*_EXTRACT_OPTIONS, "--policy"),
    store_extract: ("--input", "--output", "--run-time", "--policy", "--copy"),
    store_delivery: ("--input", "--output", "--run-time", "--policy", "--copy"),
    store_compact: ("--output", "--run-time", "--policy", "--copy"),
    backfill: (*_EXTRACT_OPTIONS, "--feed", "--policy"),
    stream_ingest: (*_STREAM_OPTIONS, *_CSV_OPTIONS),
    stream_clean: _STREAM_OPTIONS,
    stream_quality: (*_STREAM_OPTIONS, "--policy"),
    stream_volume: _STREAM_OPTIONS,
    stream_large: (*_STREAM_OPTIONS, "--report"),
    stream_stress: (*_STREAM_OPTIONS, "--policy"),
    stream_churn: (*_STREAM_OPTIONS, "--model"),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = ArgumentParser(prog="cardpulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_CLI_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return 0 on success, or log the error and return 1 on invalid input or configuration."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    try:
        with session_settings(
            spark, get_shuffle_settings(spark, _get_input_bytes(spark, args))
        ):
            args.run(spark, args)
    except (FileNotFoundError, IncompleteReportError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0
