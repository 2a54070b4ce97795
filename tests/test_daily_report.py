"""Tests for the daily report's output tables, run metrics, failure recovery and reruns."""

import re
from contextlib import suppress
from datetime import timedelta
from functools import partial

import pytest

from cardpulse.config import DEFAULT_POLICY
from cardpulse.models.risk import RiskModel, client_risk
from cardpulse.plans import daily_report
from cardpulse.plans.daily_report import (
    CLIENT_RISK_TABLE,
    DETAIL_TABLE,
    REPORT_TABLES,
    IncompleteReportError,
    read_report,
    read_report_metrics,
    run_daily_report,
    run_history,
)
from cardpulse.queries import anomalies, cleaning, features, reports
from cardpulse.queries.inputs import REPORT_TIME, cleaned_payments, get_extract_path
from tests.compare import assert_matches_sql, assert_same_frames
from tests.samples import HEADER, make_df, make_payment, record

SMALL_FOREST_POLICY = DEFAULT_POLICY.overridden({"model": {"trees": 3}})

SQL_DEFINITIONS = {
    "KPI_Summary": reports.KPI_SUMMARY_SQL,
    "KPI_Digest": reports.KPI_DIGEST_SQL,
    "City_Performance": reports.CITY_PERFORMANCE_SQL,
    "Income_Segments": reports.INCOME_SEGMENTS_SQL,
    "Credit_Analysis": reports.CREDIT_ANALYSIS_SQL,
    "Monthly_Trend": reports.MONTHLY_TREND_SQL,
    "Age_Group_Analysis": reports.AGE_GROUP_ANALYSIS_SQL,
    "Financial_Health": reports.HEALTH_DISTRIBUTION_SQL,
    "Savings_Segments": reports.SAVINGS_SEGMENTS_SQL,
    "At_Risk_Alerts": anomalies.AT_RISK_ALERTS_SQL,
    DETAIL_TABLE: features.ENRICHED_TRANSACTIONS_SQL,
}


class SimulatedOutage(Exception):
    pass


def fail(*_):
    raise SimulatedOutage


@pytest.fixture(scope="module")
def published(spark, awkward_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("report") / "not" / "there yet")
    run_daily_report(
        spark, get_extract_path(awkward_dir), folder, REPORT_TIME, "parquet"
    )
    return folder


@pytest.fixture
def run_on_csv(spark, tmp_path):
    """Return a function that runs the report on the given CSV records, always writing to the same folder."""

    def run(records, as_of=REPORT_TIME, **options):
        (tmp_path / "extract.csv").write_text("\n".join([HEADER, *records]))
        source = str(tmp_path / "extract.csv")
        folder = str(tmp_path / "report")
        return run_daily_report(
            spark, source, folder, as_of, policy=SMALL_FOREST_POLICY, **options
        )

    return run


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_published_table_matches_sql_definition(spark, published, awkward_dir, name):
    assert_matches_sql(
        read_report(spark, published)[name].drop("churn_probability"),
        SQL_DEFINITIONS[name],
        awkward_dir,
    )


def test_churn_probabilities_match_saved_model(spark, published, awkward_dir):
    report = read_report(spark, published)
    scored_df = RiskModel.load(spark, f"{published}/model").score(
        cleaned_payments(spark, awkward_dir)
    )
    columns = ("row_seq", "churn_probability")
    assert_same_frames(
        report[DETAIL_TABLE].select(*columns), scored_df.select(*columns)
    )
    assert_same_frames(report[CLIENT_RISK_TABLE], client_risk(scored_df))


def test_run_records_quality_checks_counts_and_accuracy(spark, published, awkward_dir):
    metrics = read_report_metrics(spark, published)
    assert metrics["rows"] == reports.run_metrics(spark, awkward_dir).first().asDict()
    assert metrics["quality"] == dict(
        cleaning.quality_report(spark, awkward_dir).select("check_name", "n").collect()
    )
    assert (
        metrics["upper_fence"]
        == anomalies.iqr_fence(spark, awkward_dir).first().upper_fence
    )
    assert metrics["model"]["accuracy_pct"] >= 97
    assert (
        metrics["client_risk"]["clients"]
        == read_report(spark, published)[CLIENT_RISK_TABLE].count()
    )


def test_run_resumed_twice_matches_uninterrupted_run(
    spark, published, awkward_dir, tmp_path, monkeypatch
):
    run = partial(
        run_daily_report,
        spark,
        get_extract_path(awkward_dir),
        str(tmp_path),
        REPORT_TIME,
        "parquet",
    )
    write_table = daily_report.write_table

    def fail_during_alerts_write(df, folder, name):
        if name != daily_report.ALERTS_TABLE:
            return write_table(df, folder, name)
        write_table(df.limit(1), folder, name)
        raise SimulatedOutage

    with pytest.raises(SimulatedOutage):
        run(on_table=fail)
    monkeypatch.setattr(
        RiskModel, "fit", lambda *_: pytest.fail("The resumed run trained again")
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedOutage):
        patch.setattr(daily_report, "write_table", fail_during_alerts_write)
        run()
    with pytest.raises(IncompleteReportError):
        read_report(spark, str(tmp_path))

    written_tables = []
    run(on_table=written_tables.append)
    assert written_tables == [daily_report.ALERTS_TABLE]
    resumed_report = read_report(spark, str(tmp_path))
    expected_report = read_report(spark, published)
    for name in REPORT_TABLES:
        assert_same_frames(resumed_report[name], expected_report[name])
    assert read_report_metrics(spark, str(tmp_path)) == read_report_metrics(
        spark, published
    )


def test_interrupted_run_is_not_resumed_when_input_changes(run_on_csv):
    with suppress(SimulatedOutage):
        run_on_csv(map(record, range(10)), on_table=fail)
    assert run_on_csv(map(record, range(20)))[DETAIL_TABLE].count() == 20


def test_rerun_overwrites_report_and_failed_run_preserves_it(
    spark, run_on_csv, tmp_path, monkeypatch
):
    folder = str(tmp_path / "report")
    run_on_csv([record(seq, merchant_city="Yesterday") for seq in range(20)])
    run_on_csv([*map(record, range(10)), record(amount="Rs 480")])
    monkeypatch.setattr(RiskModel, "fit", fail)
    with pytest.raises(SimulatedOutage):
        run_on_csv([record()])
    with pytest.raises(FileNotFoundError):
        run_daily_report(spark, str(tmp_path / "nowhere"), folder, REPORT_TIME)

    report = read_report(spark, folder)
    assert [row[:2] for row in report["City_Performance"].collect()] == [("Alpha", 10)]
    assert report["At_Risk_Alerts"].isEmpty()
    rejected_df = spark.read.parquet(f"{folder}/audit/rejected_lines")
    assert rejected_df.select("line_no", "bad_column").collect() == [(12, "amount")]


@pytest.mark.parametrize("size", [0, 50], ids=["no payments", "no complete payments"])
def test_run_without_model_publishes_report_with_no_stale_outputs(
    spark, run_on_csv, tmp_path, size
):
    folder = str(tmp_path / "report")
    source = str(tmp_path / "incomplete")
    run_on_csv([*map(record, range(10)), record(amount="Rs 480")])
    make_df(
        spark,
        [make_payment(seq, num_credit_cards=None, date=None) for seq in range(size)],
    ).write.parquet(source)
    report = run_daily_report(spark, source, folder, REPORT_TIME, "parquet")

    assert (
        report[DETAIL_TABLE].select("year", "churn_probability").collect()
        == [(None, 0)] * size
    )
    assert read_report_metrics(spark, folder)["model_status"] == "no model"
    assert spark.read.parquet(f"{folder}/audit/rejected_lines").isEmpty()
    with pytest.raises(FileNotFoundError, match="No saved risk model"):
        RiskModel.load(spark, f"{folder}/model")


def test_year_filter_prunes_partitions(spark, published):
    filtered_df = read_report(spark, published)[DETAIL_TABLE].filter("year = 2025")
    assert re.search(
        r"PartitionFilters: \[.*\(year#\d+ = 2025\)",
        filtered_df._jdf.queryExecution().toString(),
    )


def test_run_history_lists_only_completed_runs(spark, run_on_csv, tmp_path):
    run_times = [REPORT_TIME + timedelta(days=offset) for offset in range(3)]
    run_on_csv(map(record, range(20)), run_times[0])
    with suppress(SimulatedOutage):
        run_on_csv(map(record, range(99)), run_times[1], on_table=fail)
    run_on_csv([], run_times[2])
    history = run_history(spark, str(tmp_path / "report"))
    assert history.select(
        "run_time", "loaded_rows", "clients", "accuracy_pct", "loaded_change_pct"
    ).collect() == [
        (run_times[0], 20, 1, 100, None),
        (run_times[2], 0, 0, None, -100),
    ]
