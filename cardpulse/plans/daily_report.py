"""Daily report job: builds twelve report tables, the risk model and an audit trail from a raw extract.

The output folder contains one Parquet table per name in ``REPORT_TABLES``, ``model/``, ``audit/``,
``status.json`` and the ``history/`` of previous runs. Each run overwrites everything except the history.
The detail table is partitioned by year.

The job has two phases. The first cleans the data, trains the model, scores the payments and writes the
detail table. The second derives the other eleven tables from the stored detail table alone, so a run that
fails in this phase resumes without reloading or retraining, and all probabilities come from the saved model.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_POLICY, Policy
from cardpulse.functions.aggregates import row_count, total
from cardpulse.functions.numeric import double_lit, percent
from cardpulse.models.examples import EmptyTrainingSetError, select_model_inputs
from cardpulse.models.risk import RiskModel, client_risk, risk_overview
from cardpulse.operators import alerts, anomalies, kpis, places, quality, segments
from cardpulse.operators.cleaning import clean, filter_positive
from cardpulse.operators.features import with_indicators
from cardpulse.operators.reshape import union_by_name
from cardpulse.plans.journal import COMPLETE, HISTORY_FOLDER, RunJournal, read_status
from cardpulse.schema import ROW_SEQ, quoted
from cardpulse.session import (
    CODEGEN_SETTINGS,
    cached,
    run_concurrently,
    session_settings,
    get_small_task_settings,
)
from cardpulse.sources.csv_records import DEFAULT_FORMAT, CsvFormat
from cardpulse.sources.extracts import Extract, fingerprint_extract, open_extract
from cardpulse.sources.filesystem import join_path, total_bytes
from cardpulse.sources.tables import write_partitioned, write_table, write_tables

log = logging.getLogger(__name__)

DETAIL_TABLE = "Transaction_Data"
ALERTS_TABLE = "At_Risk_Alerts"
CLIENT_RISK_TABLE = "Churn_Prediction"
MODEL_FOLDER = "model"

_PROBABILITY_COLUMN = "churn_probability"

# Maps each published table to its (client column, amount column); None if it has no such column.
REPORT_TABLES = {
    "KPI_Summary": (None, None),
    "City_Performance": ("unique_clients", "total_value"),
    "Income_Segments": ("clients", None),
    "Credit_Analysis": ("count", None),
    "Monthly_Trend": ("unique_clients", "total_value"),
    "Age_Group_Analysis": ("clients", None),
    "Financial_Health": ("count", None),
    "Savings_Segments": ("count", None),
    ALERTS_TABLE: ("client_id", None),
    CLIENT_RISK_TABLE: ("client_id", None),
    "KPI_Digest": (None, None),
    DETAIL_TABLE: ("client_id", "amount"),
}

# Schema of the run record fields exposed by the run history.
_RECORD_SCHEMA = """
run struct<run_time timestamp_ntz>,
figures struct<
    rows struct<loaded_rows long, clean_rows long, healthy_rows long, at_risk_rows long, large_rows long,
                stressed_rows long>,
    upper_fence double,
    model struct<accuracy_pct double>,
    client_risk struct<clients long, high_risk long, critical_risk long>>"""


class IncompleteReportError(RuntimeError):
    """Raised when a folder has no report, or its run is still in progress or was interrupted."""


def _get_summary_builders(
    detail_df: DataFrame, figures: DataFrame, as_of: datetime, policy: Policy
) -> dict[str, Callable[[], DataFrame]]:
    """Return builders for the eleven summary tables, given the scored detail and its ``compute_kpi_values`` result."""
    client_counts = segments.count_clients_per_band(detail_df, policy)
    return {
        "KPI_Summary": partial(kpis.kpi_summary, figures, as_of),
        "City_Performance": partial(segments.city_performance, detail_df),
        "Income_Segments": partial(
            segments.income_segments, detail_df, policy, client_counts
        ),
        "Credit_Analysis": partial(
            segments.credit_analysis, detail_df, policy, client_counts
        ),
        "Monthly_Trend": partial(segments.monthly_trend, detail_df),
        "Age_Group_Analysis": partial(
            segments.age_group_analysis, detail_df, policy, client_counts
        ),
        "Financial_Health": partial(
            segments.health_distribution, detail_df, policy, client_counts
        ),
        "Savings_Segments": partial(
            segments.savings_segments, detail_df, policy, client_counts
        ),
        ALERTS_TABLE: partial(alerts.at_risk_alerts, detail_df),
        CLIENT_RISK_TABLE: partial(client_risk, detail_df, policy),
        "KPI_Digest": partial(kpis.kpi_digest, figures, as_of),
    }


def run_daily_report(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    as_of: datetime,
    input_format: str = "csv",
    csv_format: CsvFormat = DEFAULT_FORMAT,
    policy: Policy = DEFAULT_POLICY,
    on_table: Callable[[str], None] = lambda name: None,
) -> dict[str, DataFrame]:
    """Publish the report for run time ``as_of``, overwriting any previous one, and return the stored tables.

    An extract with no complete training row, such as an empty one, is still published: every churn probability
    is 0, the model status is "no model", and the model from any previous run can no longer be loaded.

    ``on_table`` is called with each table's name after it is written, for example to refresh a dashboard.
    """
    run_metadata = {
        "input": input_path,
        "input_version": fingerprint_extract(spark, input_path),
        "run_time": as_of.isoformat(),
        "settings": repr((input_format, csv_format, policy)),
    }
    journal = RunJournal(spark, output_folder, run_metadata)

    def mark_table_done(name: str, figures: Mapping[str, Any]) -> None:
        journal.finish(name, figures)
        log.info("Wrote %s %s", name, figures or "")
        on_table(name)

    def publish_table(name: str, build_table: Callable[[], DataFrame]) -> DataFrame:
        if journal.is_done(name):
            return _read_report_table(spark, output_folder, name)
        written_df = write_table(build_table(), output_folder, name)
        mark_table_done(
            name,
            (
                {"client_risk": risk_overview(written_df).first().asDict()}
                if name == CLIENT_RISK_TABLE
                else {}
            ),
        )
        return written_df

    if not journal.is_done(DETAIL_TABLE):
        with (
            session_settings(
                spark,
                CODEGEN_SETTINGS
                | get_small_task_settings(spark, total_bytes(spark, input_path)),
            ),
            open_extract(spark, input_path, input_format, csv_format) as extract,
        ):
            mark_table_done(
                DETAIL_TABLE,
                _write_detail(extract, output_folder, as_of, policy, journal),
            )

    detail_df = _read_report_table(spark, output_folder, DETAIL_TABLE)
    with cached(kpis.compute_kpi_values(detail_df, policy)) as kpi_df:
        builders = _get_summary_builders(detail_df, kpi_df, as_of, policy)
        summary_dfs = run_concurrently(
            spark, *(partial(publish_table, *item) for item in builders.items())
        )
    journal.complete(f"{as_of:%Y-%m-%dT%H-%M-%S}")
    log.info("The report in %s is complete", output_folder)
    return {**dict(zip(builders, summary_dfs)), DETAIL_TABLE: detail_df}


def _write_detail(
    extract: Extract, folder: str, as_of: datetime, policy: Policy, journal: RunJournal
) -> dict[str, Any]:
    """Write the model, the audit tables and the scored detail table, and return the run metrics.

    The model, IQR fence and quality counts share one cached, deduplicated projection of a few numeric columns. For a
    Parquet extract it also includes row locations, so cleaned rows go from the scan to the detail table without a
    shuffle; otherwise they are shuffled once. The output folder is not modified until training has finished.
    """
    raw_df = extract.payments
    spark = extract.payments.sparkSession
    input_cols = select_model_inputs(raw_df, policy.model).columns
    use_row_locations = (
        extract.has_places
        and places.has_enough_row_groups(raw_df)
        and raw_df.filter(F.isnull(ROW_SEQ)).isEmpty()
    )
    source_df, keep_cols = (
        (places.with_row_location(raw_df), [*input_cols, *places.ROW_LOCATION_COLUMNS])
        if use_row_locations
        else (raw_df, input_cols)
    )
    with cached(
        quality.deduplicate_with_checks(source_df, as_of, policy, keep_cols)
    ) as deduped_df:
        inputs_df = filter_positive(deduped_df).select(*input_cols)
        has_payments, max_income = inputs_df.agg(
            row_count() > 0, F.max("yearly_income")
        ).first()

        def train_model() -> RiskModel | None:
            try:
                return RiskModel.fit(inputs_df, max_income, policy)
            except EmptyTrainingSetError as error:
                log.warning(
                    "%s. The report has no model, and every churn probability is 0.",
                    error,
                )
                return None

        def enrich_payments() -> tuple[DataFrame, dict[str, Any]]:
            upper_fence = anomalies.collect_fence(inputs_df, policy)
            scored_df = with_indicators(inputs_df, policy, double_lit(max_income))
            counts = kpis.compute_run_metrics(
                raw_df,
                anomalies.with_anomaly_label(
                    scored_df, policy, double_lit(upper_fence)
                ),
            ).first()
            metrics = {"rows": counts.asDict(), "upper_fence": upper_fence}
            filtered_df = (
                places.filter_by_row_location(raw_df, filter_positive(deduped_df))
                if use_row_locations
                else None
            )
            cleaned_df = clean(raw_df) if filtered_df is None else filtered_df
            enriched_df = anomalies.enrich(
                cleaned_df, policy, double_lit(max_income), double_lit(upper_fence)
            )
            # The write needs this sort anyway. Sorting here puts features and scoring in separate codegen stages.
            return enriched_df.sortWithinPartitions("year"), metrics

        model, (enriched_df, metrics) = run_concurrently(
            spark, train_model, enrich_payments
        )
        detail_df = (
            model.with_churn_probability(enriched_df)
            if model
            else enriched_df.withColumn(_PROBABILITY_COLUMN, double_lit(0))
        )
        journal.begin()
        quality_counts, accuracy, *_ = run_concurrently(
            spark,
            lambda: _write_audit(
                deduped_df, extract.rejects, join_path(folder, "audit")
            ),
            lambda: model and model.accuracy(inputs_df).first().asDict(),
            lambda: (model.save if model else RiskModel.withdraw)(
                spark, join_path(folder, MODEL_FOLDER)
            ),
            # An empty partitioned table would have no data files to read the schema from.
            lambda: write_partitioned(
                detail_df,
                join_path(folder, DETAIL_TABLE),
                ["year"] if has_payments else [],
            ),
        )
    return {
        "quality": quality_counts,
        **metrics,
        "model": accuracy,
        "model_status": "trained" if model else "no model",
    }


def _write_audit(
    deduped_df: DataFrame, rejects_df: DataFrame, folder: str
) -> dict[str, int]:
    """Write the quality report and rejected lines, and return the count for each check (at most eight)."""
    tables = write_tables(
        {
            "quality_report": quality.summarize_checks(deduped_df),
            "rejected_lines": rejects_df,
        },
        folder,
    )
    return {check.check_name: check.n for check in tables["quality_report"].collect()}


def _read_report_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a report table. For the detail table, restore the position of the ``year`` partition column."""
    df = spark.read.parquet(join_path(folder, name))
    if name != DETAIL_TABLE:
        return df
    columns = df.drop("year").columns
    columns.insert(columns.index("month"), "year")
    return df.withColumn("year", F.col("year").cast("int")).select(
        *map(quoted, columns)
    )


def _read_completed_status(spark: SparkSession, folder: str) -> dict[str, Any]:
    status = read_status(spark, folder)
    if status.get("status") != COMPLETE:
        raise IncompleteReportError(f"{folder} holds no complete report")
    return status


def read_report_metrics(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Return a completed run's counts, IQR fence and model accuracy, or raise ``IncompleteReportError``."""
    return _read_completed_status(spark, folder)["figures"]


def read_report_time(spark: SparkSession, folder: str) -> datetime:
    """Return a completed run's ``as_of`` timestamp, or raise ``IncompleteReportError``."""
    return datetime.fromisoformat(
        _read_completed_status(spark, folder)["run"]["run_time"]
    )


def read_report(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Return a completed run's twelve tables, or raise ``IncompleteReportError``."""
    _read_completed_status(spark, folder)
    return {name: _read_report_table(spark, folder, name) for name in REPORT_TABLES}


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per completed run, oldest first, with its metrics and the percentage change in loaded rows."""
    records_df = spark.read.json(
        join_path(folder, HISTORY_FOLDER), _RECORD_SCHEMA, multiLine=True
    )
    runs_df = records_df.select(
        "run.*",
        "figures.rows.*",
        "figures.upper_fence",
        "figures.model.*",
        "figures.client_risk.*",
    )
    prev_rows = F.lag("loaded_rows").over(Window.orderBy("run_time"))
    return runs_df.withColumn(
        "loaded_change_pct", percent(F.col("loaded_rows") - prev_rows, prev_rows)
    ).orderBy("run_time")


def compute_control_totals(report: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, client and amount totals per table, for reconciling a report with its source or a copy."""

    def compute_table_totals(name: str, df: DataFrame) -> DataFrame:
        client_col, amount_col = REPORT_TABLES[name]
        if client_col == "client_id":
            client_total = F.count_distinct(client_col)
        else:
            client_total = total(client_col) if client_col else F.lit(None)
        return df.agg(
            F.lit(name).alias("table_name"),
            row_count().alias("row_count"),
            client_total.cast("bigint").alias("client_total"),
            (total(amount_col) if amount_col else double_lit(None)).alias(
                "amount_total"
            ),
        )

    return union_by_name(compute_table_totals(name, df) for name, df in report.items())
