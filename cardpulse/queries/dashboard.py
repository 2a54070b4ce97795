"""Dashboard queries: rankings, a filter cube, city trends and client-level views."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cardpulse.operators import clients, dashboard, rankings
from cardpulse.operators.cleaning import filter_as_of
from cardpulse.operators.features import with_savings_capacity, with_stress_flag
from cardpulse.queries.anomalies import ALERTS_SQL
from cardpulse.queries.inputs import (
    REPORT_TIME,
    cleaned_payments,
    get_extract_path,
    load_portfolio,
)
from cardpulse.queries.shared_sql import (
    CLEANED_SQL,
    ENRICHED_SQL,
    FEATURED_SQL,
    sql_rounded,
)
from cardpulse.session import session_settings, get_small_task_settings
from cardpulse.sources.filesystem import total_bytes

_MEAN_CAPACITY_SQL = (
    "sum(round(savings_capacity * 100)) / (count(savings_capacity) * 100)"
)


def city_savings_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by savings capacity, averaged over their payments."""
    return rankings.rank_cities_by_savings(
        with_savings_capacity(cleaned_payments(spark, data_dir))
    )


CITY_SAVINGS_RANKING_SQL = f"""
WITH {FEATURED_SQL}
SELECT merchant_city, {_MEAN_CAPACITY_SQL} AS avg_savings_capacity, avg(avg_savings_capacity) OVER () AS baseline,
    (row_number() OVER (ORDER BY avg_savings_capacity DESC NULLS LAST, merchant_city))::INT AS position
FROM featured WHERE merchant_city IS NOT NULL GROUP BY merchant_city"""


def city_stress_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by their number of early-warning clients."""
    return rankings.rank_cities_by_stress(
        with_stress_flag(cleaned_payments(spark, data_dir))
    )


CITY_STRESS_RANKING_SQL = f"""
WITH {FEATURED_SQL}, {ALERTS_SQL}
SELECT city, count(*) AS stressed_clients, (row_number() OVER (ORDER BY count(*) DESC, city))::INT AS position
FROM alerts WHERE city IS NOT NULL GROUP BY city"""


def top_savers_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten clients by mean savings capacity in each city."""
    return rankings.get_top_savers_per_city(
        with_savings_capacity(cleaned_payments(spark, data_dir))
    )


TOP_SAVERS_PER_CITY_SQL = f"""
WITH {FEATURED_SQL},
savers AS (
    SELECT merchant_city, client_id, {_MEAN_CAPACITY_SQL} AS avg_savings_capacity, count(*) AS row_count FROM featured
    WHERE merchant_city IS NOT NULL AND client_id IS NOT NULL AND savings_capacity IS NOT NULL
    GROUP BY merchant_city, client_id)
SELECT merchant_city,
    (row_number() OVER (PARTITION BY merchant_city ORDER BY avg_savings_capacity DESC, client_id))::INT AS position,
    client_id, avg_savings_capacity, row_count
FROM savers QUALIFY position <= 10"""


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the dashboard metrics for every combination of the year, city, income and health filters."""
    with session_settings(
        spark,
        get_small_task_settings(spark, total_bytes(spark, get_extract_path(data_dir))),
    ):
        return dashboard.build_dashboard_cube(
            load_portfolio(spark, data_dir).featured()
        )


DASHBOARD_CUBE_SQL = f"""
WITH {FEATURED_SQL},
cells AS (
    SELECT year::VARCHAR AS y, merchant_city AS c, income_segment AS i, health_tier AS h,
        count(*) AS row_count, sum(amount) AS total_value, count(DISTINCT client_id) AS unique_clients,
        count(DISTINCT client_id) FILTER (financial_stress_flag) AS stressed_clients,
        avg(financial_health_score) AS avg_health_score, avg(savings_capacity) AS avg_savings_capacity
    FROM featured GROUP BY CUBE (y, c, i, h)
    HAVING count(*) > 0 AND (grouping(y) = 1 OR y IS NOT NULL) AND (grouping(c) = 1 OR c IS NOT NULL)
        AND (grouping(i) = 1 OR i IS NOT NULL) AND (grouping(h) = 1 OR h IS NOT NULL))
SELECT coalesce(nullif(concat_ws(',', if(y IS NULL, NULL, 'year'), if(c IS NULL, NULL, 'merchant_city'),
        if(i IS NULL, NULL, 'income_segment'), if(h IS NULL, NULL, 'health_tier')), ''), 'none') AS grouped_by,
    coalesce(y, 'ALL') AS year, coalesce(c, 'ALL') AS merchant_city, coalesce(i, 'ALL') AS income_segment,
    coalesce(h, 'ALL') AS health_tier, * EXCLUDE (y, c, i, h)
FROM cells"""


def city_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly value per city, with its share of the monthly total, prior-month value and year-to-date value."""
    return dashboard.compute_city_monthly_trend(cleaned_payments(spark, data_dir))


CITY_MONTHLY_TREND_SQL = f"""
WITH {CLEANED_SQL},
months AS (
    SELECT merchant_city, date_trunc('month', date) AS first_day, count(transaction_id) AS transactions,
        count(DISTINCT client_id) AS unique_clients, sum(amount) AS total_value
    FROM cleaned WHERE merchant_city IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
SELECT merchant_city, year(first_day)::INT AS year, month(first_day)::INT AS month,
    transactions, unique_clients, total_value,
    100 * total_value / sum(total_value) OVER (PARTITION BY first_day) AS share_pct,
    (SELECT total_value FROM months AS earlier WHERE earlier.merchant_city = months.merchant_city
        AND earlier.first_day + INTERVAL 1 MONTH = months.first_day) AS previous_value,
    sum(total_value) OVER (PARTITION BY merchant_city, year(first_day) ORDER BY first_day) AS year_to_date_value
FROM months"""


def client_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per client with activity, spending, health, savings capacity and warning counts."""
    payments_df = load_portfolio(spark, data_dir).labelled(
        "client_id", "date", "merchant_city", "use_chip"
    )
    return clients.client_profiles(payments_df)


CLIENT_PROFILES_SQL = f"""
WITH {ENRICHED_SQL},
counted AS (SELECT *, count(merchant_city) OVER (PARTITION BY client_id, merchant_city) AS city_rows FROM enriched)
SELECT client_id, count(*) AS row_count, sum(amount) AS total_value, min(date) AS first_date, max(date) AS last_date,
    first(merchant_city ORDER BY city_rows DESC, merchant_city) AS top_city,
    avg(if(use_chip = 'Yes', 100, 0)) AS digital_pct,
    avg(financial_health_score) AS avg_health_score, avg(savings_capacity) AS avg_savings_capacity,
    count(*) FILTER (txn_anomaly <> 'Normal') AS large_rows, count(*) FILTER (financial_stress_flag) AS stressed_rows
FROM counted WHERE client_id IS NOT NULL GROUP BY client_id"""


def client_tier_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each health tier's share of clients and of payments. High-volume accounts skew the payment share."""
    return clients.compute_client_tier_shares(load_portfolio(spark, data_dir).scored())


CLIENT_TIER_SHARES_SQL = f"""
WITH {FEATURED_SQL},
tiered AS (
    SELECT health_tier, row_seq = max(row_seq) OVER (PARTITION BY client_id) AS is_last
    FROM featured WHERE health_tier IS NOT NULL AND client_id IS NOT NULL)
SELECT health_tier, count(*) AS row_count, 100 * row_count / sum(row_count) OVER () AS row_pct,
    count(*) FILTER (is_last) AS clients, 100 * clients / sum(clients) OVER () AS client_pct
FROM tiered GROUP BY health_tier"""


def health_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month client transitions between health tiers."""
    return clients.compute_health_tier_migration(
        load_portfolio(spark, data_dir).scored()
    )


HEALTH_TIER_MIGRATION_SQL = f"""
WITH {FEATURED_SQL},
months AS (
    SELECT client_id, date_trunc('month', date) AS first_day, last(health_tier ORDER BY date, row_seq) AS tier
    FROM featured WHERE health_tier IS NOT NULL GROUP BY ALL),
moves AS (
    SELECT strftime(later.first_day, '%Y-%m') AS month_label, earlier.tier AS from_tier, later.tier AS to_tier,
        count(*) AS clients
    FROM months AS earlier JOIN months AS later
        ON earlier.client_id = later.client_id AND earlier.first_day + INTERVAL 1 MONTH = later.first_day
    GROUP BY ALL)
SELECT *, 100 * clients / sum(clients) OVER (PARTITION BY month_label, from_tier) AS share_pct FROM moves"""


def client_monthly_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's monthly savings capacity, net of that month's total spending."""
    return clients.compute_client_monthly_savings(cleaned_payments(spark, data_dir))


CLIENT_MONTHLY_SAVINGS_SQL = f"""
WITH {CLEANED_SQL},
months AS (
    SELECT client_id, strftime(date, '%Y-%m') AS month_label, count(*) AS row_count,
        sum(amount::DECIMAL(24, 6)) AS spent,
        arg_max(yearly_income, (date, row_seq)) AS income, arg_max(total_debt, (date, row_seq)) AS debt
    FROM cleaned WHERE client_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL),
exact AS (
    SELECT *, (100 * income::DECIMAL(24, 6) - 1200 * spent - 24 * debt::DECIMAL(24, 6))::DOUBLE / 12 AS hundredths_left
    FROM months)
SELECT client_id, month_label, row_count, {sql_rounded("(spent * 100)::DOUBLE", 0)} / 100 AS spending,
    income AS yearly_income, debt AS total_debt,
    if(hundredths_left <= 0, 0, {sql_rounded("hundredths_left", 0)} / 100) AS savings_capacity
FROM exact"""


def retention_cohorts(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Compute observed monthly retention, with clients grouped into cohorts by the month of their first payment."""
    return clients.build_retention_cohorts(
        filter_as_of(cleaned_payments(spark, data_dir), as_of)
    )


RETENTION_COHORTS_SQL = f"""
WITH {CLEANED_SQL},
dated AS (SELECT * FROM cleaned WHERE client_id IS NOT NULL AND date <= TIMESTAMP '{REPORT_TIME}'),
starts AS (
    SELECT client_id, min(date) AS first_date, strftime(min(date), '%Y-%m') AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_clients
    FROM dated GROUP BY client_id)
SELECT cohort_month, date_diff('month', first_date, date)::INT AS months_later, cohort_clients,
    count(DISTINCT client_id) AS active_clients, 100 * active_clients / cohort_clients AS retained_pct,
    sum(amount) AS total_value
FROM dated JOIN starts USING (client_id) GROUP BY cohort_month, months_later, cohort_clients"""
