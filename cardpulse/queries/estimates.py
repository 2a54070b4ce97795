"""Sketch-based approximate queries with stated error bounds, for very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardpulse.operators import sketches
from cardpulse.queries.inputs import cleaned_payments, load_raw_payments


def approx_iqr_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the upper IQR fence (quartile rank error within 0.1%) and report the payments above it."""
    return sketches.approx_iqr_fence(cleaned_payments(spark, data_dir))


def approx_city_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of amount, income, debt and credit score per city, with rank error within 0.1%."""
    return sketches.approx_city_quartiles(load_raw_payments(spark, data_dir))


def approx_unique_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct client counts per city and month, per city, per month and overall."""
    return sketches.approx_unique_clients(cleaned_payments(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the client, transaction and merchant IDs that appear in at least 0.2% of the raw rows."""
    return sketches.find_frequent_values(load_raw_payments(spark, data_dir))


FREQUENT_VALUES_SQL = """
SELECT column_name, value, count(*) AS estimated_rows
FROM (
    UNPIVOT (SELECT client_id, transaction_id, merchant_id::VARCHAR AS merchant_id FROM card_transactions)
    ON COLUMNS(*) INTO NAME column_name VALUE value)
GROUP BY column_name, value HAVING count(*) * 500 >= (SELECT count(*) FROM card_transactions)"""
