"""Tests that dashboard CSV exports have the expected headers and control totals that match Python's CSV reader."""

import csv
import math

from cardpulse.plans.daily_report import DETAIL_TABLE, REPORT_TABLES, read_report
from cardpulse.plans.dashboard_export import export_for_dashboard, run_dashboard_export
from cardpulse.queries.daily_report import dashboard_export
from cardpulse.queries.inputs import REPORT_TIME, get_extract_path
from tests.compare import assert_same_rows

HEADERS = {
    "KPI_Summary": "KPI Value",
    "KPI_Digest": "Digest",
    "Monthly_Trend": "year month Transactions Total_Value Avg_Value Unique_Clients",
    "Financial_Health": "health_tier Count Avg_Income Avg_Credit Avg_Debt Avg_Savings_Cap",
    "At_Risk_Alerts": (
        "client_id Age City Yearly_Income Credit_Score Total_Debt Debt_to_Income Health_Score Health_Tier"
    ),
}


def read_records(directory):
    records = []
    for path in directory.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file, strict=True)
    return records


def test_control_totals_match_csv_files_across_repeated_exports(
    spark, awkward_dir, tmp_path
):
    first_totals = run_dashboard_export(
        spark, get_extract_path(awkward_dir), str(tmp_path), REPORT_TIME
    ).collect()
    report = read_report(spark, str(tmp_path / "report"))
    second_totals_df = export_for_dashboard(report, str(tmp_path / "csv"))
    expected = []
    for name, df in report.items():
        records, dtypes = read_records(tmp_path / "csv" / name), dict(
            df.drop("churn_probability").dtypes
        )
        for position, header in enumerate(records[0], 1):
            values = [record[header] for record in records if record[header]]
            is_summed = dtypes.get(header.lower()) in ("int", "bigint", "double")
            total = (
                math.fsum(filter(math.isfinite, map(float, values)))
                if is_summed
                else None
            )
            expected.append((name, position, header, df.count(), len(values), total))
    assert_same_rows(second_totals_df.columns, first_totals, expected)
    assert_same_rows(second_totals_df.columns, second_totals_df.collect(), expected)


def test_detail_export_uses_multiple_tasks_per_core(spark, many_files, tmp_path):
    totals_df = export_for_dashboard({DETAIL_TABLE: many_files}, str(tmp_path))
    assert totals_df.collect() == [
        (DETAIL_TABLE, 1, "amount", 10_000, 10_000, sum(range(10_000)))
    ]
    assert (
        len(list((tmp_path / DETAIL_TABLE).glob("*.csv")))
        > 2 * spark.sparkContext.defaultParallelism
    )


def test_control_totals_are_materialized_and_unaffected_by_next_export(
    spark, many_files, tmp_path
):
    totals_df = export_for_dashboard({DETAIL_TABLE: many_files}, str(tmp_path))
    export_for_dashboard({DETAIL_TABLE: many_files.limit(1)}, str(tmp_path))
    assert totals_df.collect() == [
        (DETAIL_TABLE, 1, "amount", 10_000, 10_000, sum(range(10_000)))
    ]


def test_empty_tables_keep_dashboard_headers(spark, empty_dir):
    headers = {name: [] for name in REPORT_TABLES}
    for row in dashboard_export(spark, empty_dir).orderBy("position").collect():
        headers[row.table_name].append(row.header)
    assert {name: " ".join(headers[name]) for name in HEADERS} == HEADERS
    assert (len(headers[DETAIL_TABLE]), *headers[DETAIL_TABLE][::20]) == (
        41,
        "transaction_id",
        "narration",
        "churn_probability",
    )
