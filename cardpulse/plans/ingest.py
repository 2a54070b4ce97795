"""Ingest job: loads CSV extracts into a typed table and quarantines rejected records."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cardpulse.sources.csv_files import CsvExtract, read_csv_extract
from cardpulse.sources.csv_records import DEFAULT_FORMAT, CsvFormat
from cardpulse.sources.tables import write_tables


def run_ingest(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    csv_format: CsvFormat = DEFAULT_FORMAT,
) -> CsvExtract:
    """Write ``payments`` and ``quarantine``, and return the stored tables."""
    with read_csv_extract(spark, input_path, csv_format) as extract:
        tables = write_tables(
            {"payments": extract.payments, "quarantine": extract.rejects}, output_folder
        )
    return CsvExtract(tables["payments"], tables["quarantine"])
