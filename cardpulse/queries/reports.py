"""Queries for the report's KPIs and aggregate tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cardpulse.operators import kpis, segments
from cardpulse.operators.features import with_savings_capacity, with_segments
from cardpulse.queries.inputs import REPORT_TIME, cleaned_payments, load_portfolio
from cardpulse.queries.shared_sql import (
    CLEANED_SQL,
    ENRICHED_SQL,
    FEATURED_SQL,
    sql_rounded,
)


def kpi_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio KPIs as a single row of numeric values."""
    return kpis.compute_kpi_values(load_portfolio(spark, data_dir).featured())


_FIRST_INCOMES_SQL = """
SELECT arg_min(yearly_income, row_seq) AS income FROM cleaned WHERE client_id IS NOT NULL GROUP BY client_id"""

_KPI_CTES_SQL = f"""{FEATURED_SQL},
figures AS (
    SELECT count(*) AS total_transactions, coalesce(sum(amount), 0) AS total_value, avg(amount) AS avg_value,
        count(DISTINCT client_id) AS unique_clients,
        (SELECT avg(income) FROM ({_FIRST_INCOMES_SQL})) AS avg_client_income,
        avg(financial_health_score) AS avg_health_score,
        avg(if(health_tier = 'Healthy', 100, 0)) AS healthy_pct,
        avg(if(health_tier = 'At Risk', 100, 0)) AS at_risk_pct,
        count(DISTINCT client_id) FILTER (financial_stress_flag) AS early_warning_clients,
        avg(savings_capacity) AS avg_savings_capacity,
        avg(if(use_chip = 'Yes', 100, 0)) AS digital_pct,
        avg(if(credit_score >= 740, 100, 0)) AS high_credit_pct,
        count(DISTINCT merchant_city) AS cities, count(DISTINCT merchant_state) AS states
    FROM featured)"""

KPI_VALUES_SQL = f"WITH {_KPI_CTES_SQL} SELECT * FROM figures"


def avg_client_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean income across clients, using each client's first non-null income."""
    return kpis.compute_client_mean(
        cleaned_payments(spark, data_dir), "yearly_income"
    ).toDF("clients", "avg_client_income")


AVG_CLIENT_INCOME_SQL = f"""
WITH {CLEANED_SQL} SELECT count(income) AS clients, avg(income) AS avg_client_income FROM ({_FIRST_INCOMES_SQL})"""


def kpi_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the 14 headline KPIs as formatted strings in display order."""
    return kpis.kpi_summary(kpi_values(spark, data_dir), as_of)


def _format_integer_sql(expr: str) -> str:
    return f"format('{{:,}}', {sql_rounded(expr, 0)}::BIGINT)"


def _format_one_decimal_sql(expr: str) -> str:
    return f"printf('%.1f', {sql_rounded(expr, 1)})"


_SUMMARY_SQL = f"""{_KPI_CTES_SQL},
summary AS (
    SELECT unnest(range(1, 15))::INT AS position,
        unnest(['Total Transactions', 'Total Transaction Value (Rs)', 'Avg Transaction Value (Rs)', 'Unique Clients',
                'Avg Yearly Income (Rs)', 'Avg Financial Health Score', 'Healthy Clients %', 'Early Warning Clients',
                'Avg Monthly Savings Capacity', 'Digital Payment Adoption %', 'High Credit Score Users %',
                'Cities Covered', 'States Covered', 'Report Generated']) AS kpi,
        unnest([{_format_integer_sql("total_transactions")}, 'Rs ' || {_format_integer_sql("total_value")},
                'Rs ' || {_format_integer_sql("avg_value")}, {_format_integer_sql("unique_clients")},
                'Rs ' || {_format_integer_sql("avg_client_income")}, {_format_one_decimal_sql("avg_health_score")} || ' / 100',
                {_format_one_decimal_sql("healthy_pct")} || '%', {_format_integer_sql("early_warning_clients")},
                'Rs ' || {_format_integer_sql("avg_savings_capacity")}, {_format_one_decimal_sql("digital_pct")} || '%',
                {_format_one_decimal_sql("high_credit_pct")} || '%', cities::VARCHAR, states::VARCHAR,
                '{REPORT_TIME:%Y-%m-%d %H:%M}']) AS value
    FROM figures)"""

KPI_SUMMARY_SQL = f"WITH {_SUMMARY_SQL} SELECT * FROM summary ORDER BY position"


def kpi_digest(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Format the nine KPIs used for the executive summary as a single labelled text block."""
    return kpis.kpi_digest(kpi_values(spark, data_dir), as_of)


KPI_DIGEST_SQL = f"""
WITH {_SUMMARY_SQL}
SELECT concat_ws(chr(10),
    '- Total Clients: ' || shown[4], '- Total Transactions: ' || shown[1], '- Total Transaction Value: ' || shown[2],
    '- Average Financial Health Score: ' || shown[6], '- Healthy Clients: ' || shown[7],
    '- Early Warning Clients: ' || shown[8], '- Average Monthly Savings Capacity: ' || shown[9],
    '- Digital Payment Adoption: ' || shown[10], '- Report Generated: ' || shown[14]) AS digest
FROM (SELECT list(coalesce(value, 'N/A') ORDER BY position) AS shown FROM summary)"""


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts recorded by each daily run as a single row for monitoring."""
    portfolio = load_portfolio(spark, data_dir)
    return kpis.compute_run_metrics(portfolio.raw, portfolio.labelled())


RUN_METRICS_SQL = f"""
WITH {ENRICHED_SQL}
SELECT (SELECT count(*) FROM raw) AS loaded_rows, count(*) AS clean_rows,
    count(*) FILTER (health_tier = 'Healthy') AS healthy_rows,
    count(*) FILTER (health_tier = 'At Risk') AS at_risk_rows,
    count(*) FILTER (txn_anomaly <> 'Normal') AS large_rows, count(*) FILTER (financial_stress_flag) AS stressed_rows
FROM enriched"""


def _grouped_sql(group_by: str, measures: str, order_by: str) -> str:
    return f"""
WITH {FEATURED_SQL}
SELECT {group_by}, {measures} FROM featured WHERE coalesce({group_by}) IS NOT NULL GROUP BY {group_by} ORDER BY {order_by}"""


def _means_sql(**columns: str) -> str:
    return ", ".join(
        f"{sql_rounded(f'avg({source})', 2)} AS {alias}"
        for alias, source in columns.items()
    )


_VOLUME_SQL = f"count(transaction_id) AS transactions, {sql_rounded('sum(amount)', 2)} AS total_value"


def city_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment volume, value and client health by merchant city, sorted by total value descending."""
    return segments.city_performance(load_portfolio(spark, data_dir).featured())


CITY_PERFORMANCE_SQL = _grouped_sql(
    "merchant_city",
    f"""{_VOLUME_SQL},
    {_means_sql(avg_txn_value="amount", avg_health_score="financial_health_score")},
    {_means_sql(avg_income="yearly_income", avg_credit_score="credit_score")},
    count(DISTINCT client_id) AS unique_clients""",
    "total_value DESC, merchant_city",
)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment count, value and active clients by calendar month."""
    return segments.monthly_trend(cleaned_payments(spark, data_dir))


MONTH_MEASURES_SQL = f"{_VOLUME_SQL}, {_means_sql(avg_value='amount')}, count(DISTINCT client_id) AS unique_clients"
MONTHLY_TREND_SQL = _grouped_sql("year, month", MONTH_MEASURES_SQL, "year, month")


def income_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return client count and mean health score, savings capacity, spend and credit score per income segment."""
    return segments.income_segments(load_portfolio(spark, data_dir).featured())


INCOME_SEGMENTS_SQL = _grouped_sql(
    "income_segment",
    f"""count(DISTINCT client_id) AS clients,
    {_means_sql(avg_health_score="financial_health_score", avg_savings_cap="savings_capacity")},
    {_means_sql(avg_txn_value="amount", avg_credit_score="credit_score")}""",
    "min(yearly_income)",
)


def credit_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return client count and mean income, debt, savings capacity and spend per credit category."""
    return segments.credit_analysis(
        with_savings_capacity(with_segments(cleaned_payments(spark, data_dir)))
    )


CREDIT_ANALYSIS_SQL = _grouped_sql(
    "credit_category",
    f"""count(DISTINCT client_id) AS count,
    {_means_sql(avg_income="yearly_income", avg_debt="total_debt")},
    {_means_sql(avg_savings_cap="savings_capacity", avg_txn_value="amount")}""",
    "min(credit_score)",
)


def age_group_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return client count and mean spend, income, health score and savings capacity per age group."""
    return segments.age_group_analysis(load_portfolio(spark, data_dir).featured())


AGE_GROUP_ANALYSIS_SQL = _grouped_sql(
    "age_group",
    f"""count(DISTINCT client_id) AS clients,
    {_means_sql(avg_txn_value="amount", avg_income="yearly_income")},
    {_means_sql(avg_health_score="financial_health_score", avg_savings_cap="savings_capacity")}""",
    "min(current_age)",
)


def health_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return client count and mean income, credit score, debt and savings capacity per health tier."""
    return segments.health_distribution(load_portfolio(spark, data_dir).featured())


HEALTH_DISTRIBUTION_SQL = _grouped_sql(
    "health_tier",
    f"""count(DISTINCT client_id) AS count,
    {_means_sql(avg_income="yearly_income", avg_credit="credit_score")},
    {_means_sql(avg_debt="total_debt", avg_savings_cap="savings_capacity")}""",
    "min(financial_health_score)",
)


def savings_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return client count and mean income, health score and spend per savings segment."""
    return segments.savings_segments(load_portfolio(spark, data_dir).featured())


SAVINGS_SEGMENTS_SQL = _grouped_sql(
    "savings_segment",
    f"""count(DISTINCT client_id) AS count,
    {_means_sql(avg_income="yearly_income", avg_health="financial_health_score", avg_txn="amount")}""",
    "min(savings_capacity)",
)
