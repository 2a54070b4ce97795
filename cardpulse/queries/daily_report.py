"""End-to-end daily report runs. Each query returns a reconciliation summary of the tables it wrote."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardpulse.plans.daily_report import compute_control_totals, run_daily_report
from cardpulse.plans.dashboard_export import run_dashboard_export
from cardpulse.queries.csv import VALIDATED_LINES_SQL
from cardpulse.queries.inputs import REPORT_TIME, get_extract_path, restored_csv_folder
from cardpulse.queries.shared_sql import (
    FEATURED_SQL,
    PAYMENT_COLUMNS_SQL,
    sql_deduplicate,
    sql_with_features,
)
from cardpulse.sources.tables import write_tables
from cardpulse.sources.workspace import make_output_path


def _grouped_totals_sql(
    table: str, group_key: str, amount_total_sql: str = "NULL"
) -> str:
    return f"""
UNION ALL SELECT '{table}', count(DISTINCT {group_key}), count(DISTINCT ({group_key}, client_id)) FILTER (client_id IS NOT NULL),
    {amount_total_sql} FROM featured WHERE {group_key} IS NOT NULL"""


_CONTROL_TOTALS_SQL = f"""
SELECT 'Transaction_Data' AS table_name, count(*) AS row_count, count(DISTINCT client_id) AS client_total,
    coalesce(sum(amount), 0) AS amount_total FROM featured
UNION ALL SELECT 'KPI_Summary', 14, NULL, NULL
UNION ALL SELECT 'KPI_Digest', 1, NULL, NULL
UNION ALL SELECT 'Churn_Prediction', count(DISTINCT client_id), count(DISTINCT client_id), NULL FROM featured
UNION ALL SELECT 'At_Risk_Alerts', count(DISTINCT client_id), count(DISTINCT client_id), NULL
    FROM featured WHERE financial_stress_flag
{_grouped_totals_sql("City_Performance", "merchant_city", "coalesce(sum(amount), 0)")}
{_grouped_totals_sql("Monthly_Trend", "year * 12 + month", "coalesce(sum(amount), 0)")}
{_grouped_totals_sql("Income_Segments", "income_segment")}
{_grouped_totals_sql("Credit_Analysis", "credit_category")}
{_grouped_totals_sql("Age_Group_Analysis", "age_group")}
{_grouped_totals_sql("Financial_Health", "health_tier")}
{_grouped_totals_sql("Savings_Segments", "savings_segment")}"""


def daily_report_job(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Run cleaning, scoring, alerting and the risk model on the raw CSV files, and publish the twelve report tables."""
    with restored_csv_folder(spark, data_dir) as csv_dir:
        return compute_control_totals(
            run_daily_report(spark, csv_dir, make_output_path(spark, "report"), as_of)
        )


CSV_REPORT_TOTALS_SQL = f"""
WITH {VALIDATED_LINES_SQL},
accepted AS (SELECT row_seq, {PAYMENT_COLUMNS_SQL} FROM judged WHERE reason IS NULL),
cleaned AS (SELECT * FROM ({sql_deduplicate("accepted", "row_seq")}) WHERE amount > 0),
featured AS ({sql_with_features("cleaned")})
{_CONTROL_TOTALS_SQL}"""


class _SimulatedFailure(Exception):
    """Raised to abort the first attempt when testing failure recovery."""


def _simulate_failure(table: str) -> None:
    raise _SimulatedFailure(f"Stopped after {table}")


def daily_report_restart(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Test recovery by failing the extract report after its first table, then rerunning it with the same inputs."""
    run_report = partial(
        run_daily_report,
        spark,
        get_extract_path(data_dir),
        make_output_path(spark, "report"),
        as_of,
        "parquet",
    )
    with suppress(_SimulatedFailure):
        run_report(on_table=_simulate_failure)
    return compute_control_totals(run_report())


def report_sink(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Publish the extract report and export all twelve tables as CSV for spreadsheet and BI tools."""
    report = run_daily_report(
        spark,
        get_extract_path(data_dir),
        make_output_path(spark, "report"),
        as_of,
        "parquet",
    )
    return compute_control_totals(
        write_tables(report, make_output_path(spark, "export"), "csv")
    )


EXTRACT_REPORT_TOTALS_SQL = f"WITH {FEATURED_SQL} {_CONTROL_TOTALS_SQL}"


def dashboard_export(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Export the report as CSV with dashboard headers, and return a reconciliation summary per exported column."""
    return run_dashboard_export(
        spark, get_extract_path(data_dir), make_output_path(spark, "dashboard"), as_of
    )
