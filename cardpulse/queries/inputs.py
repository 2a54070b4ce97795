"""Loaders for the input tables in a data directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cardpulse.operators.cleaning import clean
from cardpulse.operators.portfolio import Portfolio
from cardpulse.schema import FEED_SEQ
from cardpulse.sources.csv_files import restore_csv_files
from cardpulse.sources.filesystem import join_path, require_path, temporary_folder
from cardpulse.sources.tables import read_payments
from cardpulse.sources.workspace import get_shared_folder

# As-of timestamps for the extract report and for the feed after its final delivery.
REPORT_TIME = datetime(2026, 1, 1, 8)
FEED_END = datetime(2026, 4, 1, 8)


def get_extract_path(data_dir: str) -> str:
    """Return the path to the full extract."""
    return join_path(data_dir, "card_transactions.parquet")


def load_raw_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full extract, typed but not cleaned. ``row_seq`` defines the row order."""
    return read_payments(spark, get_extract_path(data_dir))


def cleaned_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the extract."""
    return clean(load_raw_payments(spark, data_dir))


def load_portfolio(spark: SparkSession, data_dir: str) -> Portfolio:
    """Load the extract as a ``Portfolio``, which exposes its scored and enriched stages."""
    return Portfolio(load_raw_payments(spark, data_dir))


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payments delivered after the extract. ``feed_seq`` defines the row order."""
    return read_payments(spark, join_path(data_dir, "transaction_feed.parquet"))


def cleaned_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the feed without deduplicating it against the extract."""
    return clean(load_feed(spark, data_dir), [FEED_SEQ])


def load_archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived CSV extracts as ``(file_name, line_no, line_text)`` rows."""
    path = join_path(data_dir, "transaction_csv_lines.parquet")
    require_path(spark, path)
    return spark.read.parquet(path).select("file_name", "line_no", "line_text")


@contextmanager
def restored_csv_folder(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Restore the archived lines as CSV files and yield their temporary directory, which is removed on exit."""
    with temporary_folder(spark, get_shared_folder(spark), "restored") as temp_dir:
        restore_csv_files(
            load_archived_lines(spark, data_dir), join_path(temp_dir, "csv-files")
        )
        yield join_path(temp_dir, "csv-files")
