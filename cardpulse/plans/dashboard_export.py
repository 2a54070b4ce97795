"""Dashboard export job: writes the report as CSV with dashboard headers and computes per-column statistics."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cardpulse.functions.aggregates import row_count, total
from cardpulse.functions.numeric import finite_or_zero, double_lit
from cardpulse.operators.reshape import union_by_name
from cardpulse.plans.daily_report import DETAIL_TABLE, run_daily_report
from cardpulse.schema import ROW_SEQ, column
from cardpulse.session import (
    run_concurrently,
    session_settings,
    get_split_size_settings,
)
from cardpulse.sources.filesystem import join_path
from cardpulse.sources.tables import read_table, write_table
from cardpulse.sources.workspace import checkpointed

# Grouping keys per table. Like client_id and all detail table columns, they are not renamed on export.
_GROUP_KEYS = {
    "City_Performance": ("merchant_city",),
    "Income_Segments": ("income_segment",),
    "Credit_Analysis": ("credit_category",),
    "Monthly_Trend": ("year", "month"),
    "Age_Group_Analysis": ("age_group",),
    "Financial_Health": ("health_tier",),
    "Savings_Segments": ("savings_segment",),
}

# Header words that don't follow the default capitalisation.
_HEADER_CASE_OVERRIDES = {"kpi": "KPI", "to": "to"}


def format_dashboard_header(table: str, name: str) -> str:
    """Return the dashboard header for a report column, such as ``Total_Value`` for ``total_value``."""
    if table == DETAIL_TABLE or name in ("client_id", *_GROUP_KEYS.get(table, ())):
        return name
    return "_".join(
        _HEADER_CASE_OVERRIDES.get(word, word.capitalize()) for word in name.split("_")
    )


def _export_table(name: str, table: DataFrame, folder: str) -> DataFrame:
    export_df = table.drop(ROW_SEQ if name == DETAIL_TABLE else "position")
    write_table(
        export_df.toDF(
            *(format_dashboard_header(name, col_name) for col_name in export_df.columns)
        ),
        folder,
        name,
        "csv",
    )
    written_df = read_table(table.sparkSession, folder, name, None, "csv")
    # Cast in a separate projection. Inside the sum, Spark would parse each value twice: to check it and to add it.
    numeric_aliases = {
        header: f"_number_{index}"
        for index, (header, field) in enumerate(
            zip(written_df.columns, export_df.schema)
        )
        if isinstance(field.dataType, NumericType) and field.name != "churn_probability"
    }
    parsed_df = written_df.withColumns(
        {
            alias: column(header).cast("double")
            for header, alias in numeric_aliases.items()
        }
    )

    def build_column_stats(position: int, header: str) -> Column:
        return F.struct(
            F.lit(name).alias("table_name"),
            F.lit(position).alias("position"),
            F.lit(header).alias("header"),
            row_count().alias("row_count"),
            F.count_if(column(header) != "").alias("filled"),
            (
                total(finite_or_zero(F.col(numeric_aliases[header])))
                if header in numeric_aliases
                else double_lit(None)
            ).alias("total"),
        )

    column_stats = (
        build_column_stats(position, header)
        for position, header in enumerate(written_df.columns, 1)
    )
    return checkpointed(
        parsed_df.agg(F.array(*column_stats).alias("accounts")).select(
            F.inline("accounts")
        )
    )


def export_for_dashboard(report: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write each report table as CSV, overwriting any previous export, and return statistics on the written files.

    The result has one row per column, with its table name, position, header, row count, non-empty count
    and sum of finite values. Probabilities are not summed.

    Each CSV file is written by one task and aggregated by one task, so both the export and the read-back use
    small splits. The result is checkpointed, so reusing it does not rescan the files.
    """
    spark = report[DETAIL_TABLE].sparkSession
    export_jobs = (
        partial(_export_table, name, table, folder) for name, table in report.items()
    )
    with session_settings(spark, get_split_size_settings(spark)):
        return union_by_name(run_concurrently(spark, *export_jobs))


def run_dashboard_export(
    spark: SparkSession, input_path: str, output_folder: str, as_of: datetime
) -> DataFrame:
    """Publish a Parquet extract's report to ``report/``, export it to ``csv/`` and return the export statistics."""
    report = run_daily_report(
        spark, input_path, join_path(output_folder, "report"), as_of, "parquet"
    )
    return export_for_dashboard(report, join_path(output_folder, "csv"))
