"""Tests that check the twelve-row worked example against manually calculated results."""

import math
from datetime import datetime

from cardpulse.queries import anomalies, cleaning, features, reports

AS_OF = datetime(2025, 1, 1)


def rows(df, *columns):
    return [tuple(row) for row in df.select(*columns).collect()]


def test_deduplication_runs_before_amount_validation(spark, worked_dir):
    assert sorted(
        rows(
            cleaning.removed_rows(spark, worked_dir),
            "row_seq",
            "reason",
            "first_row_seq",
        )
    ) == [
        (2, "duplicate_id", 1),
        (4, "non_positive_amount", 4),
        (5, "duplicate_id", 4),
        (10, "null_amount", 10),
    ]


def test_quality_report(spark, worked_dir):
    assert rows(cleaning.quality_report(spark, worked_dir, AS_OF), "*") == [
        ("duplicate_ids", "REMOVED", 2),
        ("non_positive_amounts", "REMOVED", 1),
        ("null_amounts", "REMOVED", 1),
        ("invalid_credit_scores", "FLAGGED", 1),
        ("future_dates", "FOUND", 1),
        ("null_cells", "NEEDS ATTENTION", 3),
        ("rows_removed", "TOTAL", 4),
        ("rows_remaining", "TOTAL", 8),
    ]


def test_features(spark, worked_dir):
    enriched_df = features.enriched_transactions(spark, worked_dir).orderBy("row_seq")
    columns = "age_group credit_category debt_to_income financial_health_score health_tier savings_capacity savings_segment"
    assert rows(enriched_df, "row_seq", *columns.split(), "financial_stress_flag") == [
        (
            1,
            "18-25",
            "Poor",
            0.5,
            56.35,
            "Needs Attention",
            21_000,
            "High (15-30K)",
            True,
        ),
        (
            3,
            "18-25",
            "Poor",
            0.5,
            56.35,
            "Needs Attention",
            20_000,
            "High (15-30K)",
            True,
        ),
        (6, None, "Good", 0, 86.67, "Healthy", 97_000, "Premium (>30K)", False),
        (7, "56-65", None, 2, 17.7, "At Risk", 0, None, True),
        (8, "65+", None, 0, 104.17, None, 98_500, "Premium (>30K)", False),
        (9, "26-35", "Fair", 0.4, 67.03, "Stable", 24_620, "High (15-30K)", False),
        (11, "36-45", "Good", None, None, None, None, None, False),
        (12, "46-55", "Fair", math.inf, 25, "At Risk", 0, None, True),
    ]


def test_iqr_fence(spark, worked_dir):
    assert tuple(anomalies.iqr_fence(spark, worked_dir).first()) == (
        8,
        1150,
        2625,
        1475,
        4837.5,
    )
    assert rows(
        anomalies.txn_anomaly(spark, worked_dir).filter("txn_anomaly <> 'Normal'"),
        "row_seq",
    ) == [(7,)]


def test_alerts_use_first_non_null_value_and_sort_by_ascending_health_score(
    spark, worked_dir
):
    assert rows(
        anomalies.at_risk_alerts(spark, worked_dir),
        "client_id",
        "city",
        "debt_to_income",
    ) == [
        ("U3", "Gamma", 2),
        ("U7", "Beta", math.inf),
        ("U1", "Alpha", 0.5),
    ]


def test_kpi_summary(spark, worked_dir):
    assert [
        row.value for row in reports.kpi_summary(spark, worked_dir, AS_OF).collect()
    ] == [
        "8",
        "Rs 62,000",
        "Rs 7,750",
        "7",
        "Rs 550,000",
        "59.0 / 100",
        "12.5%",
        "3",
        "Rs 37,303",
        "37.5%",
        "25.0%",
        "3",
        "2",
        "2025-01-01 00:00",
    ]


def test_kpi_digest_shows_na_for_missing_metrics(spark, empty_dir):
    assert reports.kpi_digest(spark, empty_dir, AS_OF).first().digest.split("\n") == [
        "- Total Clients: 0",
        "- Total Transactions: 0",
        "- Total Transaction Value: Rs 0",
        "- Average Financial Health Score: N/A",
        "- Healthy Clients: N/A",
        "- Early Warning Clients: 0",
        "- Average Monthly Savings Capacity: N/A",
        "- Digital Payment Adoption: N/A",
        "- Report Generated: 2025-01-01 00:00",
    ]
