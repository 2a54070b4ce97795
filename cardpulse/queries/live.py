"""Queries that replay the stored feed through each streaming job, restarting the job between deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardpulse.queries.anomalies import iqr_fence
from cardpulse.queries.inputs import load_feed
from cardpulse.queries.risk import train_and_save_model
from cardpulse.queries.shared_sql import (
    CLEANED_FEED_SQL,
    CLEANED_SQL,
    FEED_SQL,
    FENCE_SQL,
    NULL_CELLS_SQL,
    sql_with_features,
)
from cardpulse.sources.workspace import make_output_path
from cardpulse.streaming.alerts import ChurnScores, LargePayments, StressAlerts
from cardpulse.streaming.backfill import backfill_feed
from cardpulse.streaming.cleaning import CleanFeed, QualityCounts
from cardpulse.streaming.volume import CityDailyVolume


def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the streaming feed by dropping replayed records, duplicate transaction IDs and invalid amounts."""
    return backfill_feed(
        CleanFeed(spark, make_output_path(spark, "clean-feed")),
        load_feed(spark, data_dir),
    )


CLEAN_FEED_SQL = f"WITH {CLEANED_FEED_SQL} SELECT * FROM cleaned_feed"


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality counts for the streaming feed per delivery date."""
    return backfill_feed(
        QualityCounts(spark, make_output_path(spark, "feed-quality")),
        load_feed(spark, data_dir),
    )


FEED_QUALITY_COUNTS_SQL = f"""
WITH {FEED_SQL},
classed AS (
    SELECT *,
        CASE WHEN row_number() OVER (PARTITION BY feed_seq) > 1 THEN 'replayed'
             WHEN feed_seq > min(feed_seq) OVER (PARTITION BY transaction_id) THEN 'duplicate'
             WHEN amount > 0 THEN 'kept' ELSE 'bad' END AS class
    FROM feed)
SELECT delivery_date, count(*) AS received, count(*) FILTER (class = 'replayed') AS replayed,
    count(*) FILTER (class = 'duplicate') AS duplicate_ids, count(*) FILTER (class = 'bad') AS bad_amounts,
    count(*) FILTER (class = 'kept') AS kept,
    count(*) FILTER (class = 'kept' AND credit_score NOT BETWEEN 300 AND 900) AS invalid_credit_scores,
    count(*) FILTER (class = 'kept' AND date > delivery_date + INTERVAL 8 HOUR) AS future_dates,
    sum(if(class = 'kept', {NULL_CELLS_SQL}, 0))::BIGINT AS null_cells
FROM classed GROUP BY delivery_date"""


def stream_city_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the streaming feed into payment count, total value and distinct clients per city and payment date."""
    return backfill_feed(
        CityDailyVolume(spark, make_output_path(spark, "city-volume")),
        load_feed(spark, data_dir),
    )


CITY_DAILY_VOLUME_SQL = f"""
WITH {FEED_SQL}
SELECT merchant_city, date::DATE AS payment_day, count(transaction_id) AS txn_count,
    coalesce(sum(amount), 0) AS total_value, count(DISTINCT client_id) AS unique_clients
FROM (SELECT DISTINCT * FROM feed) WHERE merchant_city IS NOT NULL AND date IS NOT NULL GROUP BY ALL"""


def stream_large_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming payment above the upper IQR fence computed from the extract."""
    job = LargePayments(
        spark,
        make_output_path(spark, "large-payments"),
        iqr_fence(spark, data_dir).first().upper_fence,
    )
    return backfill_feed(job, load_feed(spark, data_dir))


LARGE_FEED_PAYMENTS_SQL = f"""
WITH {CLEANED_SQL}, {FENCE_SQL}, {FEED_SQL}
SELECT DISTINCT feed_seq, transaction_id, client_id, date, amount, (SELECT upper_fence FROM fence) AS upper_fence
FROM feed WHERE amount > (SELECT upper_fence FROM fence)"""


def stream_stress_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the early-warning list from the streaming feed, with one row per financially stressed client."""
    return backfill_feed(
        StressAlerts(spark, make_output_path(spark, "stress-alerts")),
        load_feed(spark, data_dir),
    )


FEED_STRESS_ALERTS_SQL = f"""
WITH {CLEANED_FEED_SQL}, featured AS ({sql_with_features("cleaned_feed")})
SELECT client_id, count(*) FILTER (financial_stress_flag) AS stressed_rows,
    min(feed_seq) FILTER (financial_stress_flag) AS first_feed_seq,
    arg_min(merchant_city, feed_seq) FILTER (financial_stress_flag) AS city,
    min(credit_score) FILTER (financial_stress_flag) AS lowest_credit_score,
    arg_max(financial_stress_flag, feed_seq) AS still_stressed
FROM featured WHERE client_id IS NOT NULL GROUP BY client_id HAVING stressed_rows > 0"""


def stream_churn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each client's churn probability and label from the feed, using a saved model trained on the extract."""
    job = ChurnScores(
        spark,
        make_output_path(spark, "live-churn"),
        train_and_save_model(spark, data_dir),
    )
    return backfill_feed(job, load_feed(spark, data_dir))
