"""Queries for cleaning the extract and auditing its data quality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.operators import cleaning, quality
from cardpulse.queries.inputs import REPORT_TIME, cleaned_payments, load_raw_payments
from cardpulse.queries.shared_sql import (
    CLEANED_SQL,
    NULL_CELLS_SQL,
    NULL_COLUMNS_SQL,
    PAYMENT_COLUMNS_SQL,
    RAW_SQL,
)
from cardpulse.sources.tables import write_table
from cardpulse.sources.workspace import make_output_path


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments used by all reports: the first row per transaction id, if its amount is positive."""
    return cleaned_payments(spark, data_dir)


CLEAN_TRANSACTIONS_SQL = f"WITH {CLEANED_SQL} SELECT * FROM cleaned"


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by id, keeping the first row regardless of amount, for analyses that need refunds and zeros."""
    return cleaning.deduplicate(load_raw_payments(spark, data_dir))


DEDUP_KEEP_FIRST_SQL = f"WITH {CLEANED_SQL} SELECT * FROM firsts"


def quality_report(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Build the data quality report with counts of removed rows, flagged issues and remaining rows."""
    return quality.build_quality_report(load_raw_payments(spark, data_dir), as_of)


_COUNTS_SQL = f"""{CLEANED_SQL},
counts AS (SELECT
    (SELECT count(*) FROM raw) - (SELECT count(*) FROM firsts) AS duplicate_ids,
    (SELECT count(*) FROM firsts WHERE amount <= 0) AS non_positive_amounts,
    (SELECT count(*) FROM firsts WHERE amount IS NULL) AS null_amounts,
    (SELECT count(*) FROM cleaned WHERE credit_score < 300 OR credit_score > 900) AS invalid_credit_scores,
    (SELECT count(*) FROM cleaned WHERE date > TIMESTAMP '{REPORT_TIME}') AS future_dates,
    (SELECT coalesce(sum({NULL_CELLS_SQL}), 0)::BIGINT FROM cleaned) AS null_cells,
    (SELECT count(*) FROM raw) - (SELECT count(*) FROM cleaned) AS rows_removed,
    (SELECT count(*) FROM cleaned) AS rows_remaining)"""

QUALITY_REPORT_SQL = f"""
WITH {_COUNTS_SQL}
SELECT check_name,
    CASE WHEN check_name = 'null_cells' THEN if(n = 0, 'CLEAN', 'NEEDS ATTENTION')
         WHEN check_name = 'invalid_credit_scores' THEN 'FLAGGED' WHEN check_name = 'future_dates' THEN 'FOUND'
         WHEN check_name LIKE 'rows%' THEN 'TOTAL' ELSE 'REMOVED' END AS action,
    n
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE n)
WHERE n > 0 OR check_name IN ('null_cells', 'rows_removed', 'rows_remaining')"""


def duplicate_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that duplicate an earlier transaction id."""
    return quality.count_duplicates(
        load_raw_payments(spark, data_dir), cleaning.PAYMENT_KEY
    ).toDF("duplicate_ids")


DUPLICATE_KEY_COUNT_SQL = f"WITH {_COUNTS_SQL} SELECT duplicate_ids FROM counts"


def _compute_quality_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    return quality.compute_quality_counts(load_raw_payments(spark, data_dir), as_of)


def positive_amount_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deduplicated rows removed and retained by the positive amount filter."""
    return _compute_quality_counts(spark, data_dir).select(
        "non_positive_amounts", "null_amounts", "rows_remaining"
    )


POSITIVE_AMOUNT_FILTER_SQL = f"WITH {_COUNTS_SQL} SELECT non_positive_amounts, null_amounts, rows_remaining FROM counts"


def credit_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned rows with a credit score outside the valid range."""
    return _compute_quality_counts(spark, data_dir).select(
        "invalid_credit_scores", "rows_remaining"
    )


CREDIT_RANGE_CHECK_SQL = (
    f"WITH {_COUNTS_SQL} SELECT invalid_credit_scores, rows_remaining FROM counts"
)


def future_date_check(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Count cleaned rows dated after ``as_of``."""
    return _compute_quality_counts(spark, data_dir, as_of).select(
        "future_dates", "rows_remaining"
    )


FUTURE_DATE_CHECK_SQL = (
    f"WITH {_COUNTS_SQL} SELECT future_dates, rows_remaining FROM counts"
)


def null_cell_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null values in the cleaned rows and return the count with its check status."""
    return _compute_quality_counts(spark, data_dir).select(
        "null_cells", quality.null_status(F.col("null_cells")).alias("status")
    )


NULL_CELL_CHECK_SQL = f"""
WITH {_COUNTS_SQL} SELECT null_cells, if(null_cells = 0, 'CLEAN', 'NEEDS ATTENTION') AS status FROM counts"""


def removed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows removed by cleaning to an audit table, and return the stored table."""
    removed_df = cleaning.removed_rows(load_raw_payments(spark, data_dir))
    return write_table(removed_df, make_output_path(spark, "audit"), "removed_rows")


REMOVED_ROWS_SQL = f"""
WITH {RAW_SQL},
placed AS (SELECT *, min(row_seq) OVER (PARTITION BY transaction_id) AS first_row_seq FROM raw)
SELECT row_seq, transaction_id, client_id, amount,
    CASE WHEN row_seq > first_row_seq THEN 'duplicate_id' WHEN amount IS NULL THEN 'null_amount'
         WHEN amount <= 0 THEN 'non_positive_amount' END AS reason,
    first_row_seq
FROM placed WHERE reason IS NOT NULL"""


def flagged_rows(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return rows that pass cleaning but are flagged for invalid credit scores, future dates or null values."""
    return quality.get_flagged_rows(load_raw_payments(spark, data_dir), as_of)


FLAGGED_ROWS_SQL = f"""
WITH {CLEANED_SQL}
SELECT row_seq, transaction_id,
    coalesce(credit_score < 300 OR credit_score > 900, false) AS invalid_credit_score,
    coalesce(date > TIMESTAMP '{REPORT_TIME}', false) AS future_date,
    {NULL_CELLS_SQL} AS null_cells, {NULL_COLUMNS_SQL} AS null_columns
FROM cleaned WHERE invalid_credit_score OR future_date OR null_cells > 0"""


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each duplicated id as an exact resend or a conflict, with the amount discarded by deduplication."""
    return quality.find_duplicate_id_conflicts(load_raw_payments(spark, data_dir))


DUPLICATE_ID_CONFLICTS_SQL = f"""
WITH {RAW_SQL},
placed AS (SELECT *, row_seq > min(row_seq) OVER (PARTITION BY transaction_id) AS is_repeat FROM raw)
SELECT transaction_id, count(*) AS row_count, count(DISTINCT row({PAYMENT_COLUMNS_SQL})) AS versions,
    count(DISTINCT client_id) AS unique_clients, min(row_seq) AS first_row_seq,
    coalesce(sum(amount) FILTER (is_repeat AND amount > 0), 0) AS discarded_amount,
    if(versions = 1, 'resent', 'conflicting') AS kind
FROM placed WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1"""
