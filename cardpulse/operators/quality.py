"""Data quality checks: rows removed by cleaning, rows only flagged, and conflicts among duplicate IDs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_POLICY, Policy
from cardpulse.functions.aggregates import row_count, total
from cardpulse.functions.dates import timestamp_ntz_lit
from cardpulse.functions.numeric import null_to_false
from cardpulse.operators.cleaning import (
    PAYMENT_KEY,
    deduplicate,
    filter_positive,
    removed_rows,
)
from cardpulse.operators.reshape import explode_records
from cardpulse.schema import ROW_SEQ, column, get_payment_columns

# The action reported for each check with a nonzero count.
_CHECK_ACTIONS = {
    "duplicate_ids": "REMOVED",
    "non_positive_amounts": "REMOVED",
    "null_amounts": "REMOVED",
    "invalid_credit_scores": "FLAGGED",
    "future_dates": "FOUND",
}


def null_cells(col_names: Sequence[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return sum((column(name).isNull().cast("int") for name in col_names), F.lit(0))


def null_status(null_count: Column) -> Column:
    """Return the status label for a null count."""
    return F.when(null_count == 0, "CLEAN").otherwise("NEEDS ATTENTION")


def build_quality_flags(
    df: DataFrame, as_of: Column, policy: Policy = DEFAULT_POLICY
) -> dict[str, Column]:
    """Build the three checks that flag a row without removing it. Nulls don't count as invalid or future-dated."""
    is_valid_score = F.col("credit_score").between(
        policy.lowest_credit_score, policy.highest_credit_score
    )
    return {
        "invalid_credit_score": null_to_false(~is_valid_score),
        "future_date": null_to_false(F.col("date") > as_of),
        "null_cells": null_cells(get_payment_columns(df)),
    }


def hash_payment_columns(df: DataFrame) -> Column:
    """Hash all payment columns into a 128-bit digest, so rows can be compared without shuffling them in full.

    The probability of any collision among a trillion rows is about 1 in 10 ** 15.
    Spark's hash skips nulls, so each value is followed by a null indicator.
    """
    hash_inputs = [
        expr
        for value in map(column, get_payment_columns(df))
        for expr in (value, value.isNull())
    ]
    return F.struct(
        *(F.xxhash64(F.lit(salt), *hash_inputs).alias(salt) for salt in ("high", "low"))
    ).alias("_digest")


def count_duplicates(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Return one row counting duplicates by ``keys`` (default: all payment columns), excluding first occurrences."""
    group_cols = map(column, keys) if keys else [hash_payment_columns(df)]
    key_counts = df.groupBy(*group_cols).agg(row_count().alias("_copies"))
    return key_counts.agg(total(F.col("_copies") - 1).alias("duplicates"))


def deduplicate_with_checks(
    raw: DataFrame,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per ID: its row count (``copies``) and its first row's amount, flags and ``keep`` columns.

    Other columns are pruned before the single shuffle, so the ID is the only string that has to be shuffled.
    """
    checks = build_quality_flags(raw, timestamp_ntz_lit(as_of), policy)
    first_row_aggs = (
        F.min_by(name, ROW_SEQ).alias(name)
        for name in dict.fromkeys(("amount", *checks, *keep))
    )
    grouped = raw.withColumns(checks).groupBy(
        *(F.col(name).alias(f"_{name}") for name in PAYMENT_KEY)
    )
    return grouped.agg(row_count().alias("copies"), *first_row_aggs).drop(
        *(f"_{name}" for name in PAYMENT_KEY)
    )


def compute_quality_counts(
    raw: DataFrame, as_of: datetime, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row with a count per check. Each check applies only to rows not removed by earlier checks."""
    return _aggregate_check_counts(deduplicate_with_checks(raw, as_of, policy))


def _aggregate_check_counts(deduplicated: DataFrame) -> DataFrame:
    is_positive = F.col("amount") > 0
    return deduplicated.agg(
        total(F.col("copies") - 1).alias("duplicate_ids"),
        F.count_if(~is_positive).alias("non_positive_amounts"),
        F.count_if(F.col("amount").isNull()).alias("null_amounts"),
        F.count_if(is_positive & F.col("invalid_credit_score")).alias(
            "invalid_credit_scores"
        ),
        F.count_if(is_positive & F.col("future_date")).alias("future_dates"),
        total(F.when(is_positive, F.col("null_cells"))).alias("null_cells"),
        (total("copies") - F.count_if(is_positive)).alias("rows_removed"),
        F.count_if(is_positive).alias("rows_remaining"),
    )


def build_quality_report(
    raw: DataFrame, as_of: datetime, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return ``(check_name, action, n)`` rows for checks with nonzero counts, the null check and the totals."""
    return summarize_checks(deduplicate_with_checks(raw, as_of, policy))


def summarize_checks(deduplicated: DataFrame) -> DataFrame:
    """Build the quality report from the output of ``deduplicate_with_checks``."""
    always_reported = {
        "null_cells": null_status(F.col("null_cells")),
        "rows_removed": "TOTAL",
        "rows_remaining": "TOTAL",
    }
    report = explode_records(
        _aggregate_check_counts(deduplicated),
        (
            {"check_name": name, "action": action, "n": F.col(name)}
            for name, action in (_CHECK_ACTIONS | always_reported).items()
        ),
    )
    return report.filter((F.col("n") > 0) | F.col("check_name").isin(*always_reported))


def get_flagged_rows(
    raw: DataFrame, as_of: datetime, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return rows that pass cleaning but have an invalid credit score, a future date or nulls, listing the null columns.

    As in ``deduplicate_with_checks``, flags are computed first so other columns can be pruned before the shuffle.
    """
    checks = build_quality_flags(raw, timestamp_ntz_lit(as_of), policy)
    checks["null_columns"] = F.concat_ws(
        ",", *(F.when(column(name).isNull(), name) for name in get_payment_columns(raw))
    )
    cleaned = filter_positive(deduplicate(raw.withColumns(checks))).select(
        ROW_SEQ, "transaction_id", *checks
    )
    return cleaned.filter(
        F.col("invalid_credit_score") | F.col("future_date") | (F.col("null_cells") > 0)
    )


def find_duplicate_id_conflicts(raw: DataFrame) -> DataFrame:
    """Classify each duplicate ID as resent or conflicting, and sum the amount that deduplication discards.

    Aggregation runs in stages (by row version, client, then ID), so a placeholder ID can't overload a single task.
    """
    rows_with_id = raw.filter(F.col("transaction_id").isNotNull())
    id_stats = (
        rows_with_id.groupBy("transaction_id", "client_id", hash_payment_columns(raw))
        .agg(row_count().alias("row_count"))
        .groupBy("transaction_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            row_count().alias("versions"),
            F.count_distinct("client_id").alias("unique_clients"),
        )
    )
    discarded = (
        removed_rows(rows_with_id)
        .filter(F.col("reason") == "duplicate_id")
        .groupBy("transaction_id")
        .agg(
            F.min("first_row_seq").alias("first_row_seq"),
            F.sum(F.greatest("amount", F.lit(0.0))).alias("discarded_amount"),
        )
    )
    duplicate_kind = F.when(F.col("versions") == 1, "resent").otherwise("conflicting")
    return id_stats.join(discarded, "transaction_id").withColumn("kind", duplicate_kind)
