"""Every query that has a SQL definition returns its columns, types and rows, on ordinary, awkward and empty tables."""

from functools import partial

import pytest

from cardpulse.queries import (
    anomalies,
    cleaning,
    csv,
    daily_report,
    dashboard,
    deliveries,
    estimates,
    features,
    live,
    monitoring,
    profiling,
    reports,
    risk,
)
from cardpulse.session import run_concurrently
from tests.compare import assert_matches_sql

SQL_DEFINITIONS = {
    daily_report.daily_report_job: daily_report.CSV_REPORT_TOTALS_SQL,
    daily_report.daily_report_restart: daily_report.EXTRACT_REPORT_TOTALS_SQL,
    daily_report.report_sink: daily_report.EXTRACT_REPORT_TOTALS_SQL,
    csv.csv_scan: csv.CSV_SCAN_SQL,
    csv.csv_ingest: csv.CSV_INGEST_SQL,
    csv.csv_rejects: csv.CSV_REJECTS_SQL,
    csv.csv_inferred_profile: csv.INFERRED_PROFILE_SQL,
    csv.stream_csv_ingest: csv.FILE_RECEIPTS_SQL,
    csv.csv_export: cleaning.CLEAN_TRANSACTIONS_SQL,
    csv.csv_sink: profiling.MONTHLY_VOLUME_SQL,
    cleaning.clean_transactions: cleaning.CLEAN_TRANSACTIONS_SQL,
    cleaning.dedup_keep_first: cleaning.DEDUP_KEEP_FIRST_SQL,
    cleaning.quality_report: cleaning.QUALITY_REPORT_SQL,
    cleaning.duplicate_key_count: cleaning.DUPLICATE_KEY_COUNT_SQL,
    cleaning.positive_amount_filter: cleaning.POSITIVE_AMOUNT_FILTER_SQL,
    cleaning.credit_range_check: cleaning.CREDIT_RANGE_CHECK_SQL,
    cleaning.future_date_check: cleaning.FUTURE_DATE_CHECK_SQL,
    cleaning.null_cell_check: cleaning.NULL_CELL_CHECK_SQL,
    cleaning.removed_rows: cleaning.REMOVED_ROWS_SQL,
    cleaning.flagged_rows: cleaning.FLAGGED_ROWS_SQL,
    cleaning.duplicate_id_conflicts: cleaning.DUPLICATE_ID_CONFLICTS_SQL,
    features.calendar_features: features.CALENDAR_FEATURES_SQL,
    features.segment_labels: features.SEGMENT_LABELS_SQL,
    features.age_group: features.AGE_GROUP_SQL,
    features.income_segment: features.INCOME_SEGMENT_SQL,
    features.credit_category: features.CREDIT_CATEGORY_SQL,
    features.payment_method: features.PAYMENT_METHOD_SQL,
    features.debt_to_income: features.DEBT_TO_INCOME_SQL,
    features.financial_health_score: features.FINANCIAL_HEALTH_SCORE_SQL,
    features.score_components: features.SCORE_COMPONENTS_SQL,
    features.health_tier: features.HEALTH_TIER_SQL,
    features.monthly_cashflow: features.MONTHLY_CASHFLOW_SQL,
    features.savings_capacity: features.SAVINGS_CAPACITY_SQL,
    features.savings_segment: features.SAVINGS_SEGMENT_SQL,
    features.financial_stress_flag: features.FINANCIAL_STRESS_FLAG_SQL,
    features.enriched_transactions: features.ENRICHED_TRANSACTIONS_SQL,
    anomalies.iqr_fence: anomalies.IQR_FENCE_SQL,
    anomalies.txn_anomaly: anomalies.TXN_ANOMALY_SQL,
    anomalies.client_amount_outliers: anomalies.CLIENT_AMOUNT_OUTLIERS_SQL,
    anomalies.iterated_iqr_fence: anomalies.ITERATED_IQR_FENCE_SQL,
    anomalies.at_risk_alerts: anomalies.AT_RISK_ALERTS_SQL,
    anomalies.stress_spells: anomalies.STRESS_SPELLS_SQL,
    anomalies.overspending_alerts: anomalies.OVERSPENDING_ALERTS_SQL,
    anomalies.stress_scenarios: anomalies.STRESS_SCENARIOS_SQL,
    estimates.approx_frequent_values: estimates.FREQUENT_VALUES_SQL,
    reports.kpi_values: reports.KPI_VALUES_SQL,
    reports.avg_client_income: reports.AVG_CLIENT_INCOME_SQL,
    reports.kpi_summary: reports.KPI_SUMMARY_SQL,
    reports.kpi_digest: reports.KPI_DIGEST_SQL,
    reports.run_metrics: reports.RUN_METRICS_SQL,
    reports.city_performance: reports.CITY_PERFORMANCE_SQL,
    reports.monthly_trend: reports.MONTHLY_TREND_SQL,
    reports.income_segments: reports.INCOME_SEGMENTS_SQL,
    reports.credit_analysis: reports.CREDIT_ANALYSIS_SQL,
    reports.age_group_analysis: reports.AGE_GROUP_ANALYSIS_SQL,
    reports.health_distribution: reports.HEALTH_DISTRIBUTION_SQL,
    reports.savings_segments: reports.SAVINGS_SEGMENTS_SQL,
    profiling.dataset_overview: profiling.DATASET_OVERVIEW_SQL,
    profiling.duplicate_row_count: profiling.DUPLICATE_ROW_COUNT_SQL,
    profiling.column_profile: profiling.COLUMN_PROFILE_SQL,
    profiling.preview_rows: profiling.PREVIEW_ROWS_SQL,
    profiling.describe_columns: profiling.DESCRIBE_COLUMNS_SQL,
    profiling.age_range: profiling.AGE_RANGE_SQL,
    profiling.value_counts: profiling.VALUE_COUNTS_SQL,
    profiling.category_share: profiling.CATEGORY_SHARE_SQL,
    profiling.top_locations: profiling.TOP_LOCATIONS_SQL,
    profiling.modal_location: profiling.MODAL_LOCATION_SQL,
    profiling.histograms: profiling.HISTOGRAMS_SQL,
    profiling.monthly_volume: profiling.MONTHLY_VOLUME_SQL,
    profiling.city_credit_income_ranking: profiling.CITY_CREDIT_INCOME_RANKING_SQL,
    profiling.city_credit_ranking: profiling.CITY_CREDIT_RANKING_SQL,
    profiling.city_income_ranking: profiling.CITY_INCOME_RANKING_SQL,
    profiling.card_count_distribution: profiling.CARD_COUNT_DISTRIBUTION_SQL,
    profiling.payment_avg_amount: profiling.PAYMENT_AVG_AMOUNT_SQL,
    profiling.spelling_variants: profiling.SPELLING_VARIANTS_SQL,
    profiling.eda_summary: profiling.EXTRACT_SUMMARY_SQL,
    profiling.exploration_job: profiling.EXTRACT_SUMMARY_SQL,
    dashboard.city_savings_ranking: dashboard.CITY_SAVINGS_RANKING_SQL,
    dashboard.city_stress_ranking: dashboard.CITY_STRESS_RANKING_SQL,
    dashboard.top_savers_per_city: dashboard.TOP_SAVERS_PER_CITY_SQL,
    dashboard.dashboard_cube: dashboard.DASHBOARD_CUBE_SQL,
    dashboard.city_monthly_trend: dashboard.CITY_MONTHLY_TREND_SQL,
    dashboard.client_profiles: dashboard.CLIENT_PROFILES_SQL,
    dashboard.client_tier_shares: dashboard.CLIENT_TIER_SHARES_SQL,
    dashboard.health_tier_migration: dashboard.HEALTH_TIER_MIGRATION_SQL,
    dashboard.client_monthly_savings: dashboard.CLIENT_MONTHLY_SAVINGS_SQL,
    dashboard.retention_cohorts: dashboard.RETENTION_COHORTS_SQL,
    risk.churn_training_set: risk.CHURN_TRAINING_SET_SQL,
    risk.train_test_split: risk.TRAIN_TEST_SPLIT_SQL,
    monitoring.feature_drift: monitoring.FEATURE_DRIFT_SQL,
    deliveries.feed_merge: deliveries.FEED_MERGE_SQL,
    deliveries.client_profile_upsert: deliveries.LATEST_PROFILES_SQL,
    deliveries.client_profile_history: deliveries.PROFILE_HISTORY_SQL,
    deliveries.daily_run_backfill: deliveries.DAILY_RUN_METRICS_SQL,
    deliveries.monthly_trend_refresh: deliveries.REFRESHED_MONTHLY_TREND_SQL,
    deliveries.health_rescore: deliveries.HEALTH_RESCORE_SQL,
    deliveries.alert_changes: deliveries.ALERT_CHANGES_SQL,
    live.stream_clean_transactions: live.CLEAN_FEED_SQL,
    live.stream_quality_counts: live.FEED_QUALITY_COUNTS_SQL,
    live.stream_city_daily_volume: live.CITY_DAILY_VOLUME_SQL,
    live.stream_large_payments: live.LARGE_FEED_PAYMENTS_SQL,
    live.stream_stress_alerts: live.FEED_STRESS_ALERTS_SQL,
}


@pytest.mark.parametrize("query", SQL_DEFINITIONS, ids=lambda query: query.__name__)
def test_query_matches_its_definition(spark, query, medium_dir, awkward_dir, empty_dir):
    def check(data_dir):
        try:
            assert_matches_sql(query(spark, data_dir), SQL_DEFINITIONS[query], data_dir)
        except AssertionError as error:
            raise AssertionError(f"In {data_dir}: {error}") from error

    run_concurrently(
        spark,
        *(
            partial(check, data_dir)
            for data_dir in (medium_dir, awkward_dir, empty_dir)
        ),
    )
