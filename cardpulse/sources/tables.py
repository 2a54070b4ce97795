"""Read and write typed tables as Parquet or standard CSV.

Writers take a directory and a table name and overwrite only that table, leaving the rest of the
directory untouched.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardpulse.schema import conform
from cardpulse.session import (
    run_concurrently,
    session_settings,
    get_split_size_settings,
)
from cardpulse.sources.filesystem import join_path, require_path

TABLE_FORMATS = ("parquet", "csv")

# RFC 4180 quoting. By default Spark escapes with backslashes and trims surrounding whitespace. Records end
# with a line feed, because any other separator makes Spark rewrite the line breaks inside values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# By default the reader treats "" as null. With a random nullValue that matches no data, only an empty field is null.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "nullValue": uuid.uuid4().hex, "mode": "FAILFAST"}


def _options(table_format: str, csv_options: Mapping[str, Any]) -> Mapping[str, Any]:
    if table_format not in TABLE_FORMATS:
        raise ValueError(
            f"Unknown table format {table_format!r}; choose from {', '.join(TABLE_FORMATS)}"
        )
    return csv_options if table_format == "csv" else {}


def read_payments(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of payments, validating the required columns and converting NaN to null."""
    require_path(spark, path)
    return conform(spark.read.parquet(path))


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType | str | None,
    table_format: str = "parquet",
) -> DataFrame:
    """Read a table written by ``write_table`` with the given schema. Without one, all CSV columns are strings."""
    return spark.read.load(
        join_path(folder, name),
        table_format,
        schema,
        **_options(table_format, _CSV_READ_OPTIONS),
    )


def write_table(
    rows: DataFrame,
    folder: str,
    name: str,
    table_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Write a table in parallel, overwriting any existing table of that name, and read it back.

    ``options`` are additional Spark writer options, such as ``compression``.
    """
    writer = rows.write.options(**_options(table_format, _CSV_OPTIONS), **options)
    writer.save(join_path(folder, name), table_format, "overwrite")
    return read_table(rows.sparkSession, folder, name, rows.schema, table_format)


def write_partitioned(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write a partitioned Parquet table, replacing all partitions regardless of the session's overwrite mode."""
    rows.write.option("partitionOverwriteMode", "static").save(
        path, "parquet", "overwrite", list(partition_by) or None
    )


def write_tables(
    tables: Mapping[str, DataFrame], folder: str, table_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Write several tables concurrently and read them back.

    Each CSV file is written and read by a single task, so stored tables are copied to CSV in small splits.
    """
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(write_table, rows, folder, name, table_format)
        for name, rows in tables.items()
    )
    with session_settings(
        spark, get_split_size_settings(spark) if table_format == "csv" else {}
    ):
        return dict(zip(tables, run_concurrently(spark, *writes)))
