"""Exploration jobs: profile a raw extract with exact statistics or fast approximations."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cardpulse.operators import profiling, rankings, sketches
from cardpulse.operators.cleaning import clean
from cardpulse.session import run_concurrently
from cardpulse.sources.csv_records import DEFAULT_FORMAT, CsvFormat
from cardpulse.sources.extracts import open_extract
from cardpulse.sources.tables import write_table, write_tables

SUMMARY_TABLE = "summary"


def _build_overview_tables(raw_df: DataFrame) -> dict[str, DataFrame]:
    return {
        "overview": profiling.build_overview(raw_df),
        "first_rows": profiling.preview(raw_df),
    }


def build_profile_tables(raw_df: DataFrame) -> dict[str, DataFrame]:
    """Build an extract's overview, row preview and column statistics, plus the source table for each profile chart."""
    return {
        **_build_overview_tables(raw_df),
        "column_profile": profiling.profile_columns(raw_df),
        "column_statistics": profiling.describe(raw_df),
        "histograms": profiling.compute_histograms(raw_df),
        "category_shares": profiling.compute_category_shares(raw_df),
        "top_locations": profiling.get_top_values(raw_df),
        "monthly_volume": profiling.compute_monthly_volume(raw_df),
        "city_means": rankings.rank_cities_by_mean(raw_df),
        "card_counts": profiling.compute_distribution(raw_df, "num_credit_cards"),
        "payment_means": profiling.compute_avg_amount_by_method(raw_df),
    }


def run_exploration(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    input_format: str = "csv",
    csv_format: CsvFormat = DEFAULT_FORMAT,
) -> dict[str, DataFrame]:
    """Write the profile tables as Parquet and the eighteen-row summary as CSV, and return the stored tables."""
    with open_extract(spark, input_path, input_format, csv_format) as extract:
        raw_df = extract.payments
        summary_df, tables = run_concurrently(
            spark,
            lambda: write_table(
                profiling.summarize_extract(raw_df), output_folder, SUMMARY_TABLE, "csv"
            ),
            lambda: write_tables(build_profile_tables(raw_df), output_folder),
        )
    return {**tables, SUMMARY_TABLE: summary_df}


def run_column_profile(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    csv_format: CsvFormat = DEFAULT_FORMAT,
) -> dict[str, DataFrame]:
    """Infer types for a CSV extract's extra columns and write its ``overview``, ``first_rows`` and ``profile``."""
    with open_extract(
        spark, input_path, "csv", replace(csv_format, infer_types=True)
    ) as extract:
        raw_df = extract.payments
        return write_tables(
            {
                **_build_overview_tables(raw_df),
                "profile": profiling.build_full_profile(raw_df),
            },
            output_folder,
        )


def run_estimates(raw_df: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the approximate IQR fence, city quartiles and client counts, for when exact values are too expensive."""
    cleaned_df = clean(raw_df)
    tables = {
        "fence": sketches.approx_iqr_fence(cleaned_df),
        "city_quartiles": sketches.approx_city_quartiles(raw_df),
        "unique_clients": sketches.approx_unique_clients(cleaned_df),
    }
    return write_tables(tables, folder)
