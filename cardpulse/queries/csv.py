"""CSV ingestion and export queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardpulse.operators.cleaning import clean_stored
from cardpulse.operators.profiling import compute_monthly_volume
from cardpulse.plans.exploration import run_column_profile
from cardpulse.plans.ingest import run_ingest
from cardpulse.queries.inputs import (
    load_archived_lines,
    load_raw_payments,
    restored_csv_folder,
)
from cardpulse.queries.shared_sql import PAYMENT_COLUMNS_SQL
from cardpulse.schema import PASSTHROUGH_COLUMNS, REQUIRED_COLUMNS, ROW_SEQ
from cardpulse.sources.csv_records import rejected_lines
from cardpulse.sources.tables import write_table
from cardpulse.sources.workspace import make_output_path
from cardpulse.streaming.backfill import backfill_csv
from cardpulse.streaming.ingest import CsvIngest

_PAYMENT_COLUMNS = REQUIRED_COLUMNS | PASSTHROUGH_COLUMNS

_FIELD_SQL = '(?:"(?:[^"]|"")*"|[^",]*)'
_RAW_FIELDS_SQL = ", ".join(
    f"contents[list_position(names, '{name}')] AS {name}" for name in _PAYMENT_COLUMNS
)
_PARSE_TEMPLATES_SQL = {
    "timestamp_ntz": r"if(regexp_full_match({0}, '\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')"
    r" AND {0} NOT LIKE '0000%', try_cast({0} AS TIMESTAMP), NULL)",
    "double": r"if(regexp_full_match({0}, '-?\d+(\.\d+)?'), try_cast({0} AS DOUBLE), NULL)",
    "int": r"if(regexp_full_match({0}, '-?\d+'), try_cast({0} AS INT), NULL)",
}
_PARSED_VALUES_SQL = {
    name: _PARSE_TEMPLATES_SQL[data_type].format(name)
    for name, data_type in REQUIRED_COLUMNS.items()
    if data_type != "string"
}
_PARSE_ERROR_CASES_SQL = " ".join(
    f"WHEN {name} IS NOT NULL AND {value} IS NULL THEN '{name}'"
    for name, value in _PARSED_VALUES_SQL.items()
)

VALIDATED_LINES_SQL = f"""
records AS (
    SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS row_seq,
        if(regexp_full_match(line_text, '{_FIELD_SQL}(?:,{_FIELD_SQL})*'),
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '({_FIELD_SQL}),', 1)], NULL) AS fields
    FROM transaction_csv_lines),
data_lines AS (
    SELECT *, first(fields) OVER in_file AS names,
        [if(field IN ('', 'NA', 'N/A', 'n/a', '#N/A', '<NA>', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, field)
         FOR field IN fields] AS contents
    FROM records WHERE trim(line_text, ' ') <> ''
    WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no) QUALIFY row_number() OVER in_file > 1),
texts AS (SELECT *, {_RAW_FIELDS_SQL} FROM data_lines),
judged AS (
    SELECT * REPLACE ({", ".join(f"{value} AS {name}" for name, value in _PARSED_VALUES_SQL.items())}),
        CASE {_PARSE_ERROR_CASES_SQL} END AS unreadable,
        CASE WHEN list_sort([name FOR name IN names IF name IN required]) IS DISTINCT FROM list_sort(required)
                 THEN 'header'
             WHEN fields IS NULL THEN 'quoting' WHEN len(fields) > len(names) THEN 'field_count'
             WHEN unreadable IS NOT NULL THEN 'value' END AS reason
    FROM (
        SELECT *, ['transaction_id', 'client_id', 'date', 'amount', 'use_chip', 'merchant_city', 'merchant_state',
                   'current_age', 'gender', 'yearly_income', 'total_debt', 'credit_score', 'num_credit_cards'
                  ] AS required
        FROM texts))"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid CSV rows with their line number and extract-wide sequence number."""
    with restored_csv_folder(spark, data_dir) as csv_dir:
        return run_ingest(spark, csv_dir, make_output_path(spark, "ingest")).payments


CSV_SCAN_SQL = f"""
WITH {VALIDATED_LINES_SQL},
numbered AS (SELECT row_seq, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS place FROM records)
SELECT row_seq, file_name, place AS line_no, {PAYMENT_COLUMNS_SQL}
FROM judged JOIN numbered USING (row_seq) WHERE reason IS NULL"""


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files with differing headers, quoting and null markers into one typed table, and read it back."""
    return csv_scan(spark, data_dir).drop(ROW_SEQ, "line_no")


CSV_INGEST_SQL = f"WITH {VALIDATED_LINES_SQL} SELECT file_name, {PAYMENT_COLUMNS_SQL} FROM judged WHERE reason IS NULL"


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid archived lines with their source location and rejection reason, and read them back."""
    return write_table(
        rejected_lines(load_archived_lines(spark, data_dir)),
        make_output_path(spark, "audit"),
        "quarantine",
    )


CSV_REJECTS_SQL = f"""
WITH {VALIDATED_LINES_SQL}
SELECT file_name, line_no, line_text, reason, if(reason = 'value', unreadable, NULL) AS bad_column
FROM judged WHERE reason IS NOT NULL"""


def csv_inferred_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every CSV column, inferring the types of non-required columns from all of their values."""
    with restored_csv_folder(spark, data_dir) as csv_dir:
        return run_column_profile(spark, csv_dir, make_output_path(spark, "profile"))[
            "profile"
        ]


def _column_profile_sql(name: str) -> str:
    inferred_type = rf"""(SELECT CASE
        WHEN bool_or(NOT regexp_full_match({name}, '-?(0|[1-9]\d*)(\.\d+)?')) THEN 'string'
        WHEN bool_and({name} NOT LIKE '%.%' AND try_cast({name} AS BIGINT) IS NOT NULL) FILTER ({name} IS NOT NULL)
        THEN 'bigint' ELSE 'double' END FROM accepted)"""
    data_type = (
        f"'{REQUIRED_COLUMNS[name]}'" if name in REQUIRED_COLUMNS else inferred_type
    )
    numeric_expr = (
        "epoch(date)"
        if name == "date"
        else f"if({data_type} = 'string', NULL, try_cast({name} AS DOUBLE))"
    )
    return f"""
    SELECT '{name}' AS column_name, {data_type} AS data_type, count(value) AS n, count(*) - n AS null_count,
        avg(x) AS mean, if('{name}' = 'date', NULL, stddev_samp(x)) AS std, min(x) AS min_value,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT {name} AS value, {numeric_expr} AS x FROM accepted)"""


INFERRED_PROFILE_SQL = f"""
WITH {VALIDATED_LINES_SQL}, accepted AS MATERIALIZED (SELECT * FROM judged WHERE reason IS NULL)
{" UNION ALL ".join(map(_column_profile_sql, _PAYMENT_COLUMNS))}"""


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files as a stream, each exactly once, and return an ingestion summary per file."""
    return backfill_csv(
        CsvIngest(spark, make_output_path(spark, "csv-stream")),
        load_archived_lines(spark, data_dir),
    )


FILE_RECEIPTS_SQL = f"""
WITH {VALIDATED_LINES_SQL}
SELECT file_name, count(*) - count(reason) AS accepted_rows, count(reason) AS rejected_rows,
    coalesce(sum(amount) FILTER (reason IS NULL), 0) AS total_amount,
    min(date) FILTER (reason IS NULL) AS first_date, max(date) FILTER (reason IS NULL) AS last_date
FROM judged GROUP BY file_name"""


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned payments as CSV for downstream tools, and read them back."""
    return write_table(
        clean_stored(load_raw_payments(spark, data_dir)),
        make_output_path(spark, "export"),
        "payments",
        "csv",
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the monthly volume table as CSV for spreadsheets, and read it back."""
    return write_table(
        compute_monthly_volume(load_raw_payments(spark, data_dir)),
        make_output_path(spark, "export"),
        "volume",
        "csv",
    )
