"""Early-warning alerts: financially stressed clients, stress periods and alert status changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_POLICY, Policy
from cardpulse.functions import finance
from cardpulse.functions.aggregates import (
    first_non_null,
    latest_non_null,
    row_count,
    rounded_exact_mean,
)
from cardpulse.functions.dates import month_index, month_label
from cardpulse.functions.numeric import to_hundredths, round_half_even
from cardpulse.operators.cleaning import FEED

SPENDING_WINDOW_DAYS = 30


def stressed_rows(flagged_df: DataFrame) -> DataFrame:
    """Return the payments flagged for financial stress that have a non-null client id."""
    return flagged_df.filter(
        F.col("financial_stress_flag") & F.col("client_id").isNotNull()
    )


def at_risk_alerts(features_df: DataFrame) -> DataFrame:
    """Aggregate only the stressed payments into one alert per client, sorted by ascending health score."""
    return (
        stressed_rows(features_df)
        .groupBy("client_id")
        .agg(
            first_non_null("current_age").alias("age"),
            first_non_null("merchant_city").alias("city"),
            round_half_even(first_non_null("yearly_income"), 2).alias("yearly_income"),
            first_non_null("credit_score").alias("credit_score"),
            round_half_even(first_non_null("total_debt"), 2).alias("total_debt"),
            round_half_even(first_non_null("debt_to_income"), 2).alias(
                "debt_to_income"
            ),
            rounded_exact_mean("financial_health_score").alias("health_score"),
            first_non_null("health_tier").alias("health_tier"),
        )
        .orderBy(F.asc_nulls_last("health_score"), "client_id")
    )


def find_stress_periods(flagged_df: DataFrame) -> DataFrame:
    """Find each client's periods of consecutive calendar months with a stressed payment (gaps and islands).

    Payments are pre-aggregated, so each client's window partition holds at most one row per month.
    """
    monthly_df = (
        stressed_rows(flagged_df)
        .filter(F.col("date").isNotNull())
        .groupBy("client_id", month_index(F.col("date")).alias("month_index"))
        .agg(
            row_count().alias("stressed_rows"),
            F.min("credit_score").alias("lowest_credit_score"),
        )
    )
    period_id = F.col("month_index") - F.row_number().over(
        Window.partitionBy("client_id").orderBy("month_index")
    )
    return (
        monthly_df.withColumn("spell", period_id)
        .groupBy("client_id", "spell")
        .agg(
            month_label(F.min("month_index")).alias("start_month"),
            month_label(F.max("month_index")).alias("end_month"),
            row_count().cast("int").alias("months"),
            F.sum("stressed_rows").alias("stressed_rows"),
            F.min("lowest_credit_score").alias("lowest_credit_score"),
        )
        .drop("spell")
    )


def find_overspending_alerts(
    cleaned_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find clients whose rolling 30-day spend exceeds their monthly income minus the debt repayment.

    Savings capacity compares a single payment with income, so it misses the cumulative effect of small payments.
    This check evaluates every day with a payment, using forward-filled income and debt. Payments are
    pre-aggregated, so each client's window partition holds at most one row per day.
    """
    daily_df = (
        cleaned_df.dropna(subset=["client_id", "date"])
        .groupBy("client_id", F.col("date").cast("date").alias("day"))
        .agg(
            F.sum(to_hundredths(F.col("amount"))).alias("hundredths"),
            latest_non_null("yearly_income").alias("yearly_income"),
            latest_non_null("total_debt").alias("total_debt"),
        )
        .withColumn("day_number", F.unix_date("day"))
    )
    client_window = Window.partitionBy("client_id").orderBy("day_number")
    rolling_spend = (
        F.sum("hundredths").over(
            client_window.rangeBetween(1 - SPENDING_WINDOW_DAYS, Window.currentRow)
        )
        / 100
    )
    income, debt = (
        F.last(name, ignorenulls=True).over(client_window)
        for name in ("yearly_income", "total_debt")
    )
    budget = finance.monthly_income(income) - finance.monthly_repayment(debt, policy)
    return (
        daily_df.withColumn("excess", round_half_even(rolling_spend - budget, 2))
        .filter(F.col("excess") > 0)
        .groupBy("client_id")
        .agg(
            row_count().alias("days_over"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.max("excess").alias("worst_excess"),
        )
    )


def alert_changes(flagged_df: DataFrame) -> DataFrame:
    """Compute how the feed changed each alert status. Expects ``clean_extract_and_feed`` output with the stress flag.

    A client is ``new`` if only the feed shows stress, ``ongoing`` if both sources do, ``recovered``
    if none of their feed rows do, and ``silent`` if they have no feed rows.
    """
    is_feed = F.col("origin") == FEED
    is_stressed = F.col("financial_stress_flag")
    client_counts_df = (
        flagged_df.filter(F.col("client_id").isNotNull() & (is_feed | is_stressed))
        .groupBy("client_id")
        .agg(
            F.count_if(~is_feed).alias("extract_stressed_rows"),
            F.count_if(is_feed).alias("feed_rows"),
            F.count_if(is_feed & is_stressed).alias("feed_stressed_rows"),
        )
    )
    stressed_in_extract = F.col("extract_stressed_rows") > 0
    stressed_in_feed = F.col("feed_stressed_rows") > 0
    status = (
        F.when(~stressed_in_extract, "new")
        .when(stressed_in_feed, "ongoing")
        .when(F.col("feed_rows") > 0, "recovered")
        .otherwise("silent")
    )
    return client_counts_df.filter(stressed_in_extract | stressed_in_feed).withColumn(
        "status", status
    )
