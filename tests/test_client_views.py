"""Tests for overspending alerts, stress scenarios, cohorts and spelling variants against hand-computed results."""

from datetime import date, datetime, timedelta

from cardpulse.operators.alerts import find_overspending_alerts
from cardpulse.operators.clients import build_retention_cohorts
from cardpulse.operators.profiling import find_spelling_variants
from cardpulse.operators.scenarios import (
    BASELINE_SCENARIO,
    Scenario,
    evaluate_stress_scenarios,
)
from tests.samples import STRESSED_PROFILE, make_df, make_payment


def payments(spark, row_overrides):
    return make_df(
        spark,
        [make_payment(seq, **overrides) for seq, overrides in enumerate(row_overrides)],
    )


def test_overspending_compares_30_day_window_with_last_known_budget(spark):
    def make_row(client, day, amount, income=120_000.0):
        ts = datetime(2024, 1, 1, 23) + timedelta(days=day)
        return {
            "client_id": client,
            "date": ts,
            "amount": amount,
            "yearly_income": income,
            "total_debt": 50_000.0,
        }

    rows = [
        *(make_row("just inside", day, 4_600.0) for day in (0, 29)),
        *(make_row("just outside", day, 4_600.0) for day in (0, 30)),
        make_row("on the budget", 0, 9_000.0),
        make_row("income known earlier", 0, 1.0),
        make_row("income known earlier", 60, 9_000.01, None),
        make_row("income known later", 0, 50_000.0, None),
        make_row("income known later", 60, 1.0),
    ]
    assert sorted(find_overspending_alerts(payments(spark, rows)).collect()) == [
        ("income known earlier", 1, date(2024, 3, 1), date(2024, 3, 1), 0.01),
        ("just inside", 1, date(2024, 1, 30), date(2024, 1, 30), 200),
    ]


def test_scenario_evaluates_each_client_once_using_latest_profile(spark):
    rows = [
        {"client_id": "stressed", **STRESSED_PROFILE},
        {
            "client_id": "recovered",
            **STRESSED_PROFILE,
            "credit_score": 700,
            "date": datetime(2025, 1, 1),
        },
        {"client_id": "recovered", **STRESSED_PROFILE},
        {"client_id": "unknown", **STRESSED_PROFILE, "total_debt": None},
    ]
    scenario = Scenario("Slip", debt_factor=2, credit_points=-31)
    assert sorted(
        evaluate_stress_scenarios(
            payments(spark, rows), [BASELINE_SCENARIO, scenario]
        ).collect()
    ) == [
        ("Slip", 2, 2, 100, 1, 800_000),
        ("Today", 2, 1, 50, 0, 200_000),
    ]


def test_retention_cohort_spans_year_boundary_and_inactive_month(spark):
    activity = [
        ("A", 2024, 12),
        ("A", 2024, 12),
        ("B", 2024, 12),
        ("A", 2025, 2),
        ("C", 2025, 2),
        (None, 2025, 1),
    ]
    rows = [
        {"client_id": client, "date": datetime(year, month, 1)}
        for client, year, month in activity
    ]
    assert sorted(build_retention_cohorts(payments(spark, rows)).collect()) == [
        ("2024-12", 0, 2, 2, 100, 300),
        ("2024-12", 2, 2, 1, 50, 100),
        ("2025-02", 0, 1, 1, 100, 100),
    ]


def test_spelling_variants_cover_case_whitespace_and_unicode_form_but_not_accents(
    spark,
):
    composed, decomposed = "Vél", "Vél"
    cities = [
        composed,
        composed,
        decomposed,
        composed.upper(),
        f" {composed} ",
        "Vel",
        None,
    ]
    variants = find_spelling_variants(
        payments(spark, [{"merchant_city": city} for city in cities])
    ).collect()
    assert {row.value for row in variants} == {
        decomposed,
        composed.upper(),
        f" {composed} ",
    }
    assert {
        (row.column_name, row.n, row.usual_value, row.usual_n) for row in variants
    } == {("merchant_city", 1, composed, 2)}
