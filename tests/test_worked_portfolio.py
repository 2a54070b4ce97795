"""Check reports against hand-calculated rows for ten synthetic payments spanning a year end, with ties and null keys."""

from datetime import date, datetime

import pytest

from cardpulse.queries import anomalies, dashboard, deliveries, profiling, reports
from tests.samples import make_feed_row, make_payment, write_data_folder

# All profiles have the maximum income, 30,000 a month. Their health scores are 100, 70 and 35,
# and only WEAK_CREDIT_PROFILE is flagged as financially stressed.
STRONG_CREDIT_PROFILE = {
    "yearly_income": 360_000.0,
    "credit_score": 900,
    "total_debt": 0.0,
}
FAIR_CREDIT_PROFILE = {
    "yearly_income": 360_000.0,
    "credit_score": 720,
    "total_debt": 180_000.0,
}
WEAK_CREDIT_PROFILE = {
    "yearly_income": 360_000.0,
    "credit_score": 480,
    "total_debt": 360_000.0,
}

FIELDS = ("client_id", "date", "merchant_city", "amount", "current_age", "use_chip")
PAYMENTS = [
    (WEAK_CREDIT_PROFILE, "A", datetime(2024, 11, 30), "Alpha", 100, 30, "Yes"),
    (WEAK_CREDIT_PROFILE, "A", datetime(2024, 12, 31), "Beta", 200, 30, "No"),
    (WEAK_CREDIT_PROFILE, "A", datetime(2025, 1, 1), "Alpha", 300, 30, "Yes"),
    (STRONG_CREDIT_PROFILE, "A", datetime(2025, 1, 1), "Beta", 400, 30, "Yes"),
    (WEAK_CREDIT_PROFILE, "A", datetime(2025, 3, 5), None, 500, 30, "Yes"),
    (FAIR_CREDIT_PROFILE, "B", datetime(2024, 12, 10), "Alpha", 3_800, 40, "Yes"),
    (FAIR_CREDIT_PROFILE, "B", datetime(2025, 1, 10), "Beta", 20_000, 40, "No"),
    (WEAK_CREDIT_PROFILE, "C", datetime(2024, 12, 20), "Beta", 600, None, "Yes"),
    (WEAK_CREDIT_PROFILE, "C", datetime(2025, 1, 20), "Beta", 700, None, "Yes"),
    (
        STRONG_CREDIT_PROFILE | {"yearly_income": None},
        None,
        None,
        "Alpha",
        1_500,
        40,
        "Yes",
    ),
]

# The second delivery contains an earlier record for transaction X, which supersedes client D's only payment.
FEED = [
    make_feed_row(1, client_id="A", **STRONG_CREDIT_PROFILE),
    make_feed_row(
        5,
        client_id="D",
        transaction_id="X",
        date=datetime(2026, 1, 3),
        amount=900.0,
        **WEAK_CREDIT_PROFILE,
    ),
    make_feed_row(
        2,
        delivery_date=date(2026, 1, 4),
        client_id="B",
        transaction_id="X",
        amount=800.0,
        **WEAK_CREDIT_PROFILE,
    ),
    make_feed_row(
        3,
        delivery_date=date(2026, 1, 4),
        client_id="C",
        transaction_id="T8",
        **WEAK_CREDIT_PROFILE,
    ),
]

EXPECTED = {
    reports.city_performance: [
        ("Alpha", 4, 5_700, 1_425, 46.67, 360_000, 645, 2),
        ("Beta", 5, 21_900, 4_380, 55, 360_000, 612, 3),
    ],
    reports.income_segments: [("Lower-Mid (3-6L)", 3, 50, 21_444.44, 2_955.56, 580)],
    reports.credit_analysis: [
        ("Excellent", 1, 360_000, 0, 29_600, 950),
        ("Good", 1, 360_000, 180_000, 14_500, 11_900),
        ("Poor", 2, 360_000, 360_000, 22_400, 400),
    ],
    reports.monthly_trend: [
        (2024, 11, 1, 100, 100, 1),
        (2024, 12, 3, 4_600, 1_533.33, 3),
        (2025, 1, 4, 21_400, 5_350, 3),
        (2025, 3, 1, 500, 500, 1),
    ],
    reports.age_group_analysis: [
        ("26-35", 1, 300, 360_000, 48, 23_940),
        ("36-45", 1, 8_433.33, 360_000, 70, 14_500),
    ],
    reports.health_distribution: [
        ("At Risk", 2, 360_000, 480, 360_000, 22_400),
        ("Healthy", 1, 360_000, 900, 0, 29_600),
        ("Stable", 1, 360_000, 720, 180_000, 14_500),
    ],
    reports.savings_segments: [
        ("High (15-30K)", 3, 360_000, 47.5, 825),
        ("Medium (5-15K)", 1, 360_000, 70, 20_000),
    ],
    dashboard.city_monthly_trend: [
        ("Alpha", 2024, 11, 1, 1, 100, 100, None, 100),
        ("Alpha", 2024, 12, 1, 1, 3_800, 3_800 / 46, 100, 3_900),
        ("Alpha", 2025, 1, 1, 1, 300, 300 / 214, 3_800, 300),
        ("Beta", 2024, 12, 2, 2, 800, 800 / 46, None, 800),
        ("Beta", 2025, 1, 3, 3, 21_100, 21_100 / 214, 800, 21_100),
    ],
    dashboard.client_profiles: [
        (
            "A",
            5,
            1_500,
            datetime(2024, 11, 30),
            datetime(2025, 3, 5),
            "Alpha",
            80,
            48,
            23_940,
            0,
            4,
        ),
        (
            "B",
            2,
            23_800,
            datetime(2024, 12, 10),
            datetime(2025, 1, 10),
            "Alpha",
            50,
            70,
            14_500,
            2,
            0,
        ),
        (
            "C",
            2,
            1_300,
            datetime(2024, 12, 20),
            datetime(2025, 1, 20),
            "Beta",
            100,
            35,
            22_150,
            0,
            2,
        ),
    ],
    dashboard.client_tier_shares: [
        ("At Risk", 6, 600 / 9, 2, 200 / 3),
        ("Healthy", 1, 100 / 9, 0, 0),
        ("Stable", 2, 200 / 9, 1, 100 / 3),
    ],
    dashboard.health_tier_migration: [
        ("2024-12", "At Risk", "At Risk", 1, 100),
        ("2025-01", "At Risk", "At Risk", 1, 50),
        ("2025-01", "At Risk", "Healthy", 1, 50),
        ("2025-01", "Stable", "Stable", 1, 100),
    ],
    dashboard.client_monthly_savings: [
        ("A", "2024-11", 1, 100, 360_000, 360_000, 22_700),
        ("A", "2024-12", 1, 200, 360_000, 360_000, 22_600),
        ("A", "2025-01", 2, 700, 360_000, 0, 29_300),
        ("A", "2025-03", 1, 500, 360_000, 360_000, 22_300),
        ("B", "2024-12", 1, 3_800, 360_000, 180_000, 22_600),
        ("B", "2025-01", 1, 20_000, 360_000, 180_000, 6_400),
        ("C", "2024-12", 1, 600, 360_000, 360_000, 22_200),
        ("C", "2025-01", 1, 700, 360_000, 360_000, 22_100),
    ],
    dashboard.top_savers_per_city: [
        ("Alpha", 1, "A", 22_600, 2),
        ("Alpha", 2, "B", 22_600, 1),
        ("Beta", 1, "A", 26_100, 2),
        ("Beta", 2, "C", 22_150, 2),
        ("Beta", 3, "B", 6_400, 1),
    ],
    anomalies.stress_spells: [
        ("A", "2024-11", "2025-01", 3, 3, 480),
        ("A", "2025-03", "2025-03", 1, 1, 480),
        ("C", "2024-12", "2025-01", 2, 2, 480),
    ],
    anomalies.iterated_iqr_fence: [
        (1, 10, 325, 1_300, 2_762.5, 2),
        (2, 8, 275, 625, 1_150, 1),
        (3, 7, 250, 550, 1_000, 0),
    ],
    deliveries.alert_changes: [
        ("A", 4, 1, 0, "recovered"),
        ("B", 0, 1, 1, "new"),
        ("C", 2, 0, 0, "silent"),
    ],
    deliveries.daily_run_backfill: [
        (date(2026, 1, 2), 12, 12, 1, 29_100, 4, 585 / 11, 2, 7, 2_212.5, 2, 7, 3),
        (date(2026, 1, 4), 14, 12, 0, 29_000, 3, 585 / 11, 2, 7, 2_025, 2, 7, 3),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    extract = [
        make_payment(seq, **profile, **dict(zip(FIELDS, values)))
        for seq, (profile, *values) in enumerate(PAYMENTS, 1)
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("portfolio"), extract[::-1], FEED, []
    )


def assert_rows(df, expected):
    assert sorted(map(tuple, df.collect())) == [
        tuple(
            pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
            for value in row
        )
        for row in expected
    ]


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_report_matches_expected_rows(spark, data_dir, query):
    assert_rows(query(spark, data_dir), EXPECTED[query])


def test_cube_excludes_nulls_only_in_grouped_dimensions(spark, data_dir):
    cube_df = dashboard.dashboard_cube(spark, data_dir).filter(
        "grouped_by IN ('none', 'year', 'merchant_city')"
    )
    assert_rows(
        cube_df.drop("income_segment", "health_tier"),
        [
            ("merchant_city", "ALL", "Alpha", 4, 5_700, 2, 1, 140 / 3, 22_600),
            ("merchant_city", "ALL", "Beta", 5, 21_900, 3, 2, 55, 20_580),
            ("none", "ALL", "ALL", 10, 28_100, 3, 2, 50, 193_000 / 9),
            ("year", "2024", "ALL", 4, 4_700, 3, 2, 43.75, 22_525),
            ("year", "2025", "ALL", 5, 21_900, 3, 2, 55, 20_580),
        ],
    )


def test_eda_summary_matches_expected_values(spark, data_dir):
    assert [row.value for row in profiling.eda_summary(spark, data_dir).collect()] == [
        *(
            "10",
            "3",
            "2",
            "1",
            "2024-11-30",
            "2025-03-05",
            "360000.00",
            "612.00",
            "2810.00",
            "252000.00",
            "2.00",
        ),
        *("80.00", "0.00", "100.00", "6", "0", "Beta", "North"),
    ]
