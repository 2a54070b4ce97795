"""End-to-end tests for every CLI job, chained as in typical workflows."""

import csv
import json
import shutil

import pytest

from cardpulse.cli import main
from cardpulse.plans.daily_report import REPORT_TABLES, read_report, read_report_metrics
from cardpulse.queries import (
    anomalies,
    cleaning,
    dashboard,
    deliveries,
    live,
    monitoring,
    profiling,
)
from cardpulse.queries.csv import FILE_RECEIPTS_SQL
from cardpulse.queries.inputs import (
    FEED_END,
    REPORT_TIME,
    get_extract_path,
    restored_csv_folder,
)
from tests.compare import assert_matches_sql, assert_same_frames
from tests.samples import HEADER, record


def run(job, **options):
    args = (
        arg
        for name, value in options.items()
        for arg in (f"--{name.replace('_', '-')}", str(value))
    )
    return main([job, *args])


@pytest.fixture(scope="module")
def policy(tmp_path_factory):
    path = tmp_path_factory.mktemp("policy") / "policy.json"
    path.write_text(json.dumps({"model": {"trees": 3}}))
    return path


@pytest.fixture(scope="module")
def extract(small_dir):
    return {"input": get_extract_path(small_dir), "input_format": "parquet"}


@pytest.fixture(scope="module")
def report(spark, extract, policy, tmp_path_factory):
    folder = tmp_path_factory.mktemp("report")
    assert (
        run(
            "daily-report",
            **extract,
            output=folder,
            run_time=REPORT_TIME,
            policy=policy,
        )
        == 0
    )
    return folder


@pytest.fixture(scope="module")
def inbox(small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("inbox")
    shutil.copyfile(
        f"{small_dir}/transaction_feed.parquet", folder / "delivery.parquet"
    )
    return folder


@pytest.fixture(scope="module")
def files(spark, small_dir):
    with restored_csv_folder(spark, small_dir) as folder:
        yield folder


@pytest.fixture
def assert_written(spark, small_dir):
    def assert_tables_match(folder, **sql_by_table):
        for table, sql in sql_by_table.items():
            assert_matches_sql(spark.read.parquet(str(folder / table)), sql, small_dir)

    return assert_tables_match


def test_report_from_csv_matches_report_from_ingested_table(
    spark, files, policy, tmp_path
):
    common = {"run_time": REPORT_TIME, "policy": policy}
    assert (
        run(
            "daily-report",
            input=files,
            output=tmp_path / "a",
            csv_copy=tmp_path / "copy",
            **common,
        )
        == 0
    )
    assert run("ingest", input=files, output=tmp_path) == 0
    parquet_input = {"input": tmp_path / "payments", "input_format": "parquet"}
    assert (
        run(
            "daily-report",
            **parquet_input,
            output=tmp_path / "b",
            dashboard_copy=tmp_path / "board",
            **common,
        )
        == 0
    )
    csv_report, parquet_report = (
        read_report(spark, str(tmp_path / name)) for name in "ab"
    )
    for name in REPORT_TABLES:
        assert_same_frames(csv_report[name], parquet_report[name])
    assert {path.parent.name for path in (tmp_path / "copy").glob("*/*.csv")} == set(
        REPORT_TABLES
    )
    assert (
        next((tmp_path / "board" / "KPI_Summary").glob("*.csv"))
        .read_text()
        .startswith("KPI,Value\n")
    )


def test_dashboard(report, tmp_path, assert_written):
    assert run("dashboard", report=report, output=tmp_path) == 0
    assert_written(
        tmp_path,
        cube=dashboard.DASHBOARD_CUBE_SQL,
        city_monthly_trend=dashboard.CITY_MONTHLY_TREND_SQL,
        city_savings_ranking=dashboard.CITY_SAVINGS_RANKING_SQL,
        city_stress_ranking=dashboard.CITY_STRESS_RANKING_SQL,
        top_savers=dashboard.TOP_SAVERS_PER_CITY_SQL,
        client_profiles=dashboard.CLIENT_PROFILES_SQL,
        client_tier_shares=dashboard.CLIENT_TIER_SHARES_SQL,
        client_monthly_savings=dashboard.CLIENT_MONTHLY_SAVINGS_SQL,
        client_amount_outliers=anomalies.CLIENT_AMOUNT_OUTLIERS_SQL,
        fence_passes=anomalies.ITERATED_IQR_FENCE_SQL,
        health_tier_migration=dashboard.HEALTH_TIER_MIGRATION_SQL,
        stress_spells=anomalies.STRESS_SPELLS_SQL,
        overspending_alerts=anomalies.OVERSPENDING_ALERTS_SQL,
        stress_scenarios=anomalies.STRESS_SCENARIOS_SQL,
        retention_cohorts=dashboard.RETENTION_COHORTS_SQL,
    )


def test_explore(extract, tmp_path, assert_written):
    assert run("explore", **extract, output=tmp_path) == 0
    assert_written(
        tmp_path,
        overview=profiling.DATASET_OVERVIEW_SQL,
        first_rows=profiling.PREVIEW_ROWS_SQL,
        column_profile=profiling.COLUMN_PROFILE_SQL,
        column_statistics=profiling.DESCRIBE_COLUMNS_SQL,
        histograms=profiling.HISTOGRAMS_SQL,
        category_shares=profiling.CATEGORY_SHARE_SQL,
        top_locations=profiling.TOP_LOCATIONS_SQL,
        monthly_volume=profiling.MONTHLY_VOLUME_SQL,
        city_means=profiling.CITY_CREDIT_INCOME_RANKING_SQL,
        card_counts=profiling.CARD_COUNT_DISTRIBUTION_SQL,
        payment_means=profiling.PAYMENT_AVG_AMOUNT_SQL,
    )
    (summary_path,) = (tmp_path / "summary").glob("*.csv")
    header, *lines = csv.reader(summary_path.read_text(encoding="utf-8").splitlines())
    assert (header, [int(line[0]) for line in lines]) == (
        ["position", "metric", "value"],
        list(range(1, 19)),
    )


def test_extra_columns_are_profiled_after_type_inference(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        f"{HEADER},birth_year\n{record(1)},1990\n{record(2)},2000"
    )
    path_args = ["--input", str(tmp_path / "in.csv"), "--output", str(tmp_path)]
    assert (
        main(["explore", *path_args, "--infer-types"])
        == main(["profile", *path_args])
        == 0
    )
    for table in ("column_statistics", "profile"):
        assert (
            spark.read.parquet(str(tmp_path / table))
            .filter("column_name = 'birth_year'")
            .first()
            .median
            == 1995
        )


def test_backfill(extract, inbox, tmp_path, assert_written):
    assert run("backfill", **extract, feed=inbox, output=tmp_path) == 0
    assert_written(tmp_path, run_history=deliveries.DAILY_RUN_METRICS_SQL)


def test_export(extract, tmp_path, assert_written):
    assert run("export", **extract, output=tmp_path, output_format="parquet") == 0
    assert_written(tmp_path, cleaned_payments=cleaning.CLEAN_TRANSACTIONS_SQL)


@pytest.mark.parametrize(
    ("job", "table"),
    [("estimate", "fence"), ("audit", "removed_rows"), ("explore", "card_counts")],
)
def test_jobs_accept_extract_with_only_required_columns(spark, tmp_path, job, table):
    (tmp_path / "in.csv").write_text(
        "\n".join([HEADER, record(1), record(1), record(2)])
    )
    assert run(job, input=tmp_path / "in.csv", output=tmp_path) == 0
    assert spark.read.parquet(str(tmp_path / table)).count() == 1


def test_audit(extract, tmp_path, assert_written):
    assert run("audit", **extract, output=tmp_path, run_time=REPORT_TIME) == 0
    assert_written(
        tmp_path,
        quality_report=cleaning.QUALITY_REPORT_SQL,
        removed_rows=cleaning.REMOVED_ROWS_SQL,
        flagged_rows=cleaning.FLAGGED_ROWS_SQL,
        duplicate_id_conflicts=cleaning.DUPLICATE_ID_CONFLICTS_SQL,
        spelling_variants=profiling.SPELLING_VARIANTS_SQL,
    )


@pytest.mark.parametrize(
    ("job", "options", "tables"),
    [
        ("churn", {}, {"clients", "accuracy", "risk_overview", "model"}),
        ("cross-validate", {}, {"scores", "fold_accuracy"}),
        ("forecast", {"test_from": "2025-07-01"}, {"forecasts", "quality"}),
        ("cluster", {}, {"clients", "centres"}),
    ],
)
def test_model_jobs(spark, extract, policy, tmp_path, job, options, tables):
    assert run(job, **extract, output=tmp_path, policy=policy, **options) == 0
    assert {path.name for path in tmp_path.iterdir()} == tables


def test_report_model_scores_batch_and_streaming_input(spark, report, inbox, tmp_path):
    assert run("score", model=report / "model", input=inbox, output=tmp_path) == 0
    assert (
        run(
            "stream-churn",
            model=report / "model",
            inbox=inbox,
            output=tmp_path / "job",
            copy=tmp_path,
        )
        == 0
    )
    payments = spark.read.parquet(str(tmp_path / "scored_payments")).dropna(
        subset="client_id"
    )
    clients = spark.read.parquet(str(tmp_path / "current")).select(
        "client_id", "row_count"
    )
    assert_same_frames(
        clients, payments.groupBy("client_id").count().toDF(*clients.columns)
    )


def test_monitor(spark, report, inbox, tmp_path, assert_written):
    assert run("monitor", report=report, input=inbox, output=tmp_path) == 0
    assert_written(tmp_path, feature_drift=monitoring.FEATURE_DRIFT_SQL)
    metrics = read_report_metrics(spark, str(report))
    bands, labels = (
        spark.read.parquet(str(tmp_path / name)).collect()
        for name in ("calibration", "backtest")
    )
    assert sum(band.row_count for band in bands) == metrics["model"]["test_rows"]
    assert sum(label.clients for label in labels) == metrics["client_risk"]["clients"]


def test_ingest_accepts_csv_format_options(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "\n".join([HEADER, record(amount="1e2", use_chip="-", gender='"N\nA"')])
    )
    options = ["--lenient", "--multi-line", "--null-markers", "", "-"]
    assert (
        main(
            [
                "ingest",
                "--input",
                str(tmp_path / "in.csv"),
                "--output",
                str(tmp_path),
                *options,
            ]
        )
        == 0
    )
    payments = spark.read.parquet(str(tmp_path / "payments"))
    assert payments.select("amount", "use_chip", "gender").collect() == [
        (100, None, "N\nA")
    ]


def test_store(small_dir, inbox, tmp_path, assert_written):
    assert (
        run(
            "store-extract",
            input=get_extract_path(small_dir),
            output=tmp_path / "store",
            run_time=FEED_END,
        )
        == 0
    )
    assert (
        run("store-delivery", input=inbox, output=tmp_path / "store", run_time=FEED_END)
        == 0
    )
    assert (
        run(
            "store-compact", output=tmp_path / "store", run_time=FEED_END, copy=tmp_path
        )
        == 0
    )
    assert_written(
        tmp_path,
        profile_history=deliveries.PROFILE_HISTORY_SQL,
        payments=deliveries.FEED_MERGE_SQL,
        alert_changes=deliveries.ALERT_CHANGES_SQL,
        client_profiles=deliveries.LATEST_PROFILES_SQL,
        monthly_trend=deliveries.REFRESHED_MONTHLY_TREND_SQL,
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        ("stream-clean", live.CLEAN_FEED_SQL),
        ("stream-quality", live.FEED_QUALITY_COUNTS_SQL),
        ("stream-volume", live.CITY_DAILY_VOLUME_SQL),
        ("stream-stress", live.FEED_STRESS_ALERTS_SQL),
    ],
    ids=["clean", "quality", "volume", "stress"],
)
def test_feed_streams(inbox, tmp_path, assert_written, job, sql):
    assert (
        run(
            job, inbox=inbox, output=tmp_path / "job", state_partitions=2, copy=tmp_path
        )
        == 0
    )
    assert_written(tmp_path, current=sql)


def test_large_payment_stream_uses_report_iqr_fence(
    report, inbox, tmp_path, assert_written
):
    assert (
        run(
            "stream-large",
            report=report,
            inbox=inbox,
            output=tmp_path / "job",
            copy=tmp_path,
        )
        == 0
    )
    assert_written(tmp_path, current=live.LARGE_FEED_PAYMENTS_SQL)


def test_csv_stream(files, tmp_path, assert_written):
    assert (
        run("stream-ingest", inbox=files, output=tmp_path / "job", copy=tmp_path) == 0
    )
    assert_written(tmp_path, current=FILE_RECEIPTS_SQL)


def test_missing_input_logs_error_and_writes_nothing(spark, tmp_path, caplog):
    assert (
        run("daily-report", input=tmp_path / "nowhere", output=tmp_path / "report") == 1
    )
    assert (
        run("dashboard", report=tmp_path / "report", output=tmp_path / "dashboard") == 1
    )
    assert (
        "Input not found" in caplog.text and "holds no complete report" in caplog.text
    )
    assert not list(tmp_path.iterdir())
