"""Dashboard job: builds rankings, the filter cube and per-client views from a completed daily report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardpulse.config import DEFAULT_POLICY, Policy
from cardpulse.models.risk import risk_overview
from cardpulse.operators import (
    alerts,
    anomalies,
    clients,
    dashboard,
    rankings,
    scenarios,
)
from cardpulse.operators.cleaning import filter_as_of
from cardpulse.plans.daily_report import (
    CLIENT_RISK_TABLE,
    DETAIL_TABLE,
    read_report,
    read_report_time,
    run_history,
)
from cardpulse.sources.tables import write_tables


def run_dashboard(
    spark: SparkSession,
    report_folder: str,
    output_folder: str,
    policy: Policy = DEFAULT_POLICY,
) -> dict[str, DataFrame]:
    """Write the dashboard tables from the stored report tables, without repeating cleaning or scoring."""
    report = read_report(spark, report_folder)
    detail_df = report[DETAIL_TABLE]
    as_of_df = filter_as_of(detail_df, read_report_time(spark, report_folder))
    tables = {
        "cube": dashboard.build_dashboard_cube(detail_df),
        "city_monthly_trend": dashboard.compute_city_monthly_trend(detail_df),
        "city_savings_ranking": rankings.rank_cities_by_savings(detail_df),
        "city_stress_ranking": rankings.rank_cities_by_stress(detail_df),
        "top_savers": rankings.get_top_savers_per_city(detail_df),
        "churn_overview": risk_overview(report[CLIENT_RISK_TABLE]),
        "client_profiles": clients.client_profiles(detail_df),
        "client_tier_shares": clients.compute_client_tier_shares(detail_df, policy),
        "client_monthly_savings": clients.compute_client_monthly_savings(
            detail_df, policy
        ),
        "client_amount_outliers": anomalies.client_amount_outliers(detail_df, policy),
        "fence_passes": anomalies.compute_iterative_iqr_fence(detail_df, policy),
        "health_tier_migration": clients.compute_health_tier_migration(detail_df),
        "stress_spells": alerts.find_stress_periods(detail_df),
        "overspending_alerts": alerts.find_overspending_alerts(as_of_df, policy),
        "stress_scenarios": scenarios.evaluate_stress_scenarios(
            as_of_df, policy=policy
        ),
        "retention_cohorts": clients.build_retention_cohorts(as_of_df),
        "run_history": run_history(spark, report_folder),
    }
    return write_tables(tables, output_folder)
