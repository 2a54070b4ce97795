"""A common interface for reading payment extracts from CSV files or a Parquet table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions.aggregates import row_count
from cardpulse.operators.reshape import create_literal_df
from cardpulse.schema import ROW_SEQ, to_ddl, require_columns
from cardpulse.sources import filesystem
from cardpulse.sources.csv_files import read_csv_extract
from cardpulse.sources.csv_records import DEFAULT_FORMAT, LINE_COLUMNS, CsvFormat
from cardpulse.sources.tables import read_payments

INPUT_FORMATS = ("csv", "parquet")


@dataclass(frozen=True)
class Extract:
    """Raw payments with ``row_seq``, and the rejected lines (always empty for Parquet input).

    ``has_places`` is true when the payments are read directly from Parquet files.
    """

    payments: DataFrame
    rejects: DataFrame
    has_places: bool = False


@contextmanager
def open_extract(
    spark: SparkSession,
    path: str,
    input_format: str = "csv",
    csv_format: CsvFormat = DEFAULT_FORMAT,
) -> Iterator[Extract]:
    """Open an extract that is valid until the context exits. Raises ``FileNotFoundError`` if the path is missing."""
    if input_format == "csv":
        with read_csv_extract(spark, path, csv_format) as csv_extract:
            yield Extract(
                csv_extract.payments.drop("file_name", "line_no"), csv_extract.rejects
            )
    elif input_format == "parquet":
        payments = read_payments(spark, path)
        require_columns(payments, [ROW_SEQ])
        yield Extract(
            payments.drop("file_name", "line_no"),
            create_literal_df(spark, [], to_ddl(LINE_COLUMNS)),
            has_places=True,
        )
    else:
        raise ValueError(
            f"Unknown input format {input_format!r}; choose from {', '.join(INPUT_FORMATS)}"
        )


def fingerprint_extract(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file is added, removed or rewritten. Only file metadata is read."""
    filesystem.require_path(spark, path)
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    count, digest = files.agg(
        row_count(), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count} files, digest {digest}"
