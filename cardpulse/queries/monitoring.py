"""Monitoring queries for the risk model: calibration, backtesting and feature drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardpulse.config import INDICATORS
from cardpulse.models import monitoring
from cardpulse.models.risk import RiskModel, with_risk_label
from cardpulse.operators.features import with_indicators, with_stress_flag
from cardpulse.queries.inputs import (
    FEED_END,
    REPORT_TIME,
    cleaned_feed,
    cleaned_payments,
    load_portfolio,
    load_raw_payments,
)
from cardpulse.queries.risk import churn_client_rollup
from cardpulse.queries.shared_sql import (
    CLEANED_FEED_SQL,
    FEATURED_SQL,
    sql_rounded,
    sql_with_features,
)


def churn_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed stress on the test set, with precision and recall at each threshold."""
    cleaned_df = cleaned_payments(spark, data_dir)
    return RiskModel.train(cleaned_df).calibration(cleaned_df)


def churn_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clients per extract risk label who were inactive or made stress-flagged payments after the report time."""
    clients_df = with_risk_label(churn_client_rollup(spark, data_dir))
    feed_df = cleaned_feed(spark, data_dir)
    extract_df = load_raw_payments(spark, data_dir)
    new_payments_df = monitoring.get_payments_since(
        feed_df, extract_df, REPORT_TIME, FEED_END
    )
    return monitoring.backtest_risk_labels(
        clients_df, with_stress_flag(new_payments_df)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift (PSI) from the extract per feature and delivery month, with a retraining recommendation."""
    portfolio = load_portfolio(spark, data_dir)
    feed_df = with_indicators(
        cleaned_feed(spark, data_dir), top_income=portfolio.top_income
    )
    return monitoring.compute_feature_drift(portfolio.scored(), feed_df)


_FEATURES_SQL = ", ".join(f"{name}::DOUBLE AS {name}" for name in INDICATORS)

FEATURE_DRIFT_SQL = f"""
WITH {FEATURED_SQL}, {CLEANED_FEED_SQL},
delivered AS ({sql_with_features("cleaned_feed", "(SELECT max(yearly_income) FROM cleaned)")}),
measured AS (
    SELECT * FROM (
        UNPIVOT (SELECT 'extract' AS month_label, {_FEATURES_SQL} FROM featured
                 UNION ALL SELECT strftime(delivery_date, '%Y-%m'), {_FEATURES_SQL} FROM delivered)
        ON COLUMNS(* EXCLUDE (month_label)) INTO NAME feature VALUE value)
    WHERE isfinite(value)),
deciles AS (
    SELECT feature, quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
    FROM measured WHERE month_label = 'extract' GROUP BY feature),
binned AS (
    SELECT feature, month_label, len([edge FOR edge IN edges IF value > {sql_rounded("edge", 6)}]) AS place
    FROM measured JOIN deciles USING (feature)),
shares AS (
    SELECT feature, month_label, bin, count(*) AS n, (count(*) FILTER (place = bin) + 5e-1) / (n + 5) AS share
    FROM (SELECT *, unnest(range(10)) AS bin FROM binned) GROUP BY feature, month_label, bin)
SELECT feature, later.month_label, later.n,
    sum((later.share - earlier.share) * ln(later.share / earlier.share)) AS psi,
    CASE WHEN psi < 0.1 THEN 'stable' WHEN psi < 0.25 THEN 'watch' ELSE 'retrain' END AS verdict
FROM shares AS later JOIN shares AS earlier USING (feature, bin)
WHERE earlier.month_label = 'extract' AND later.month_label <> 'extract'
GROUP BY feature, later.month_label, later.n"""
