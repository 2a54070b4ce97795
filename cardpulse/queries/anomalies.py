"""Queries for payment amount outliers and financially stressed clients."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cardpulse.operators import alerts, anomalies, scenarios
from cardpulse.operators.cleaning import filter_as_of
from cardpulse.operators.features import with_stress_flag
from cardpulse.queries.inputs import REPORT_TIME, cleaned_payments, load_portfolio
from cardpulse.queries.shared_sql import (
    CLEANED_SQL,
    ENRICHED_SQL,
    FEATURED_SQL,
    FENCE_SQL,
    sql_rounded,
)
from cardpulse.schema import ROW_SEQ
from cardpulse.sources.workspace import checkpointed


def iqr_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact amount quartiles and the upper IQR fence above which a payment is an outlier."""
    return anomalies.compute_iqr_fence(cleaned_payments(spark, data_dir))


IQR_FENCE_SQL = f"WITH {CLEANED_SQL}, {FENCE_SQL} SELECT * FROM fence"


def txn_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each cleaned payment as normal or unusually large."""
    payments_df = cleaned_payments(spark, data_dir).select(
        ROW_SEQ, "transaction_id", "client_id", "amount"
    )
    return anomalies.with_anomaly_label(checkpointed(payments_df))


TXN_ANOMALY_SQL = f"WITH {ENRICHED_SQL} SELECT row_seq, transaction_id, client_id, amount, txn_anomaly FROM enriched"


def client_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that exceed their client's own upper IQR fence."""
    return anomalies.client_amount_outliers(cleaned_payments(spark, data_dir))


CLIENT_AMOUNT_OUTLIERS_SQL = f"""
WITH {CLEANED_SQL},
fences AS (
    SELECT client_id, count(*) AS client_rows, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3,
           q3 + 1.5 * (q3 - q1) AS client_fence
    FROM cleaned GROUP BY client_id)
SELECT row_seq, client_id, amount, client_fence, client_rows
FROM cleaned JOIN fences USING (client_id) WHERE amount > client_fence + 1e-6"""


def iterated_iqr_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outliers and recompute the IQR fence until it converges, exposing outliers masked by larger ones."""
    return anomalies.compute_iterative_iqr_fence(cleaned_payments(spark, data_dir))


ITERATED_IQR_FENCE_SQL = f"""
WITH RECURSIVE {CLEANED_SQL},
passes AS (
    SELECT 0 AS round_no, 0::BIGINT AS rows_in, 0e0 AS q1, 0e0 AS q3, 0e0 AS upper_fence, list(amount) AS kept
    FROM cleaned HAVING count(*) > 0
    UNION ALL
    SELECT round_no + 1, len(kept), low, high, fence, list_filter(kept, lambda amount: amount <= fence + 1e-6)
    FROM (
        SELECT *, list_aggregate(kept, 'quantile_cont', 0.25) AS low,
               list_aggregate(kept, 'quantile_cont', 0.75) AS high, high + 1.5 * (high - low) AS fence
        FROM passes WHERE rows_in <> len(kept)))
SELECT round_no, rows_in, q1, q3, upper_fence, rows_in - len(kept) AS rows_removed FROM passes WHERE round_no > 0"""


def at_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per financially stressed client, ordered by ascending health score."""
    return alerts.at_risk_alerts(load_portfolio(spark, data_dir).scored())


ALERTS_SQL = f"""alerts AS (
    SELECT client_id, arg_min(current_age, row_seq) AS age, arg_min(merchant_city, row_seq) AS city,
        {sql_rounded("arg_min(yearly_income, row_seq)", 2)} AS yearly_income,
        arg_min(credit_score, row_seq) AS credit_score,
        {sql_rounded("arg_min(total_debt, row_seq)", 2)} AS total_debt,
        {sql_rounded("arg_min(debt_to_income, row_seq)", 2)} AS debt_to_income,
        {sql_rounded("avg(round(financial_health_score * 100))", 0)} / 100 AS health_score,
        arg_min(health_tier, row_seq) AS health_tier
    FROM featured WHERE financial_stress_flag AND client_id IS NOT NULL GROUP BY client_id)"""

AT_RISK_ALERTS_SQL = f"WITH {FEATURED_SQL}, {ALERTS_SQL} SELECT * FROM alerts ORDER BY health_score, client_id"


def stress_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each client's periods of consecutive stressed months, to distinguish persistent from one-off stress."""
    return alerts.find_stress_periods(
        with_stress_flag(cleaned_payments(spark, data_dir))
    )


STRESS_SPELLS_SQL = f"""
WITH {FEATURED_SQL},
stressed AS (
    SELECT *, year * 12 + month - dense_rank() OVER (PARTITION BY client_id ORDER BY year, month) AS spell
    FROM featured WHERE financial_stress_flag AND client_id IS NOT NULL AND date IS NOT NULL)
SELECT client_id, strftime(min(date), '%Y-%m') AS start_month, strftime(max(date), '%Y-%m') AS end_month,
    count(DISTINCT (year, month))::INT AS months, count(*) AS stressed_rows, min(credit_score) AS lowest_credit_score
FROM stressed GROUP BY client_id, spell"""


def overspending_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return clients whose rolling 30-day spend exceeded their monthly budget, with frequency, dates and excess."""
    return alerts.find_overspending_alerts(
        filter_as_of(cleaned_payments(spark, data_dir), as_of)
    )


_DATED_SQL = (
    f"cleaned WHERE client_id IS NOT NULL AND date <= TIMESTAMP '{REPORT_TIME}'"
)

OVERSPENDING_ALERTS_SQL = f"""
WITH {CLEANED_SQL},
dated AS (SELECT *, date::DATE AS day FROM {_DATED_SQL}),
days AS (
    SELECT DISTINCT client_id, day,
        sum(round(amount * 100)) OVER (history RANGE INTERVAL 29 DAYS PRECEDING) / 100 AS spent,
        arg_max(yearly_income, (date, row_seq)) OVER history / 12
            - arg_max(total_debt, (date, row_seq)) OVER history * 2e-2 AS budget
    FROM dated WINDOW history AS (PARTITION BY client_id ORDER BY day))
SELECT client_id, count(*) AS days_over, min(day) AS first_day, max(day) AS last_day, max(excess) AS worst_excess
FROM (SELECT *, {sql_rounded("spent - budget", 2)} AS excess FROM days) WHERE excess > 0 GROUP BY client_id"""


def stress_scenarios(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Compute stressed client counts and debt at risk under lower income, higher debt and lower credit scores."""
    return scenarios.evaluate_stress_scenarios(
        filter_as_of(cleaned_payments(spark, data_dir), as_of)
    )


STRESS_SCENARIOS_SQL = f"""
WITH {CLEANED_SQL},
profiles AS (
    SELECT client_id, arg_max(yearly_income, (date, row_seq)) AS income, arg_max(total_debt, (date, row_seq)) AS debt,
        arg_max(credit_score, (date, row_seq)) AS score,
        unnest([('Today', 1e0, 1e0, 0), ('Income down 10%', 9e-1, 1e0, 0), ('Debt up 25%', 1e0, 125e-2, 0),
                ('Credit down 50 points', 1e0, 1e0, -50), ('Downturn', 8e-1, 125e-2, -50)]) AS change
    FROM {_DATED_SQL} GROUP BY client_id),
changed AS (
    SELECT client_id, change[1] AS scenario, income * change[2] AS income, debt * change[3] AS debt,
        score::DOUBLE + change[4] AS score
    FROM profiles WHERE income + debt + score IS NOT NULL),
judged AS (
    SELECT *, score < 670 AND income < 400000
        AND if(income = 0, debt > 0, {sql_rounded("debt / income", 4)} > 4e-1) AS stressed
    FROM changed)
SELECT scenario, count(*) AS clients, count(*) FILTER (stressed) AS stressed_clients,
    100 * stressed_clients / clients AS stressed_pct,
    count(*) FILTER (stressed AND client_id NOT IN (SELECT client_id FROM judged WHERE scenario = 'Today' AND stressed))
        AS newly_stressed,
    coalesce(sum(debt) FILTER (stressed), 0) AS debt_at_risk
FROM judged GROUP BY scenario"""
