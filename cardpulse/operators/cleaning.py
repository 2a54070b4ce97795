"""Data cleaning: deduplicate by transaction id and keep only positive amounts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.functions.dates import timestamp_ntz_lit
from cardpulse.operators.places import (
    filter_by_row_location,
    has_enough_row_groups,
    with_row_location,
)
from cardpulse.operators.skew import (
    find_hot_keys,
    join_null_safe,
    split_by_keys,
    limit_fan_in,
)
from cardpulse.schema import (
    FEED_SEQ,
    ROW_SEQ,
    conform,
    get_payment_columns,
    quoted,
    require_columns,
)

PAYMENT_KEY = ("transaction_id",)

# Sort columns for the union of an extract and its later feed deliveries: "extract" sorts before "feed".
MERGED_ORDER = ("origin", "seq")
EXTRACT = "extract"
FEED = "feed"


def deduplicate(
    df: DataFrame,
    keys: Sequence[str] = PAYMENT_KEY,
    order_by: Sequence[Column | str] = (ROW_SEQ,),
) -> DataFrame:
    """Keep the first row for each key. Null keys are treated as one group.

    Spark plans this as a window group limit on both sides of the shuffle. Each task emits one row per
    key, so a skewed key, such as a placeholder id on a third of all rows, costs no more than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def filter_positive(df: DataFrame, col_name: str = "amount") -> DataFrame:
    """Drop rows where ``col_name`` is null, zero or negative."""
    return df.filter(F.col(col_name) > 0)


def filter_as_of(df: DataFrame, as_of: datetime) -> DataFrame:
    """Drop rows with a null date and rows dated after ``as_of``, which would be mistaken for a client's latest."""
    return df.filter(F.col("date") <= timestamp_ntz_lit(as_of))


def clean(
    raw: DataFrame,
    order_by: Sequence[str] = (ROW_SEQ,),
    keys: Sequence[str] = PAYMENT_KEY,
) -> DataFrame:
    """Keep the first row for each id, then drop invalid amounts. All columns are preserved.

    Step order matters: an id whose first row has an invalid amount is dropped entirely, even if a later row is valid.
    """
    require_columns(raw, order_by)
    return filter_positive(deduplicate(conform(raw), keys, order_by))


def clean_stored(parquet_df: DataFrame) -> DataFrame:
    """Apply ``clean`` to a DataFrame read directly from Parquet, optimised for when all columns are needed.

    Only ids, amounts and row locations are sorted and shuffled, eagerly; a second scan selects the retained rows.
    Falls back to a full shuffle if the table has too few row groups to scan in parallel, or too many rows to list.
    """
    retained_df = (
        filter_by_row_location(parquet_df, clean(with_row_location(parquet_df)))
        if has_enough_row_groups(parquet_df)
        else None
    )
    return clean(parquet_df) if retained_df is None else conform(retained_df)


def get_max_after_cleaning(
    raw: DataFrame, col_name: str, num_candidates: int = 1_000
) -> float | None:
    """Return the maximum of a column over the cleaned rows, almost always without shuffling the full table.

    The top raw rows are checked for being the first occurrence of their id. If any are, the largest of those is
    the overall maximum. Otherwise the whole table is cleaned, so the result is exact in both cases.
    """
    values_df = conform(raw).select(
        ROW_SEQ, *PAYMENT_KEY, "amount", F.col(col_name).alias("value")
    )
    sorted_df = limit_fan_in(filter_positive(values_df)).orderBy(
        F.desc_nulls_last("value"), ROW_SEQ
    )
    candidates_df = deduplicate(sorted_df.limit(num_candidates))
    occurrences_df = values_df.select(*PAYMENT_KEY, F.col(ROW_SEQ).alias("rival_seq"))
    valid_candidates_df = (
        join_null_safe(occurrences_df, F.broadcast(candidates_df), PAYMENT_KEY)
        .groupBy(ROW_SEQ, "value")
        .agg(F.min("rival_seq").alias("first_seq"))
        .filter(F.col("first_seq") == F.col(ROW_SEQ))
    )
    max_value = valid_candidates_df.agg(F.max("value")).first()[0]
    return (
        filter_positive(deduplicate(values_df)).agg(F.max("value")).first()[0]
        if max_value is None
        else max_value
    )


def with_origin(df: DataFrame, origin: str) -> DataFrame:
    """Replace the source-specific sequence column of an extract or feed with ``origin`` and ``seq``."""
    seq_col = {EXTRACT: ROW_SEQ, FEED: FEED_SEQ}[origin]
    return df.select(
        F.lit(origin).alias("origin"),
        F.col(seq_col).alias("seq"),
        *map(quoted, get_payment_columns(df)),
    )


def clean_extract_and_feed(extract_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Union an extract with its later feed deliveries and clean the result."""
    return clean(
        with_origin(extract_df, EXTRACT).unionByName(with_origin(feed_df, FEED)),
        MERGED_ORDER,
    )


def removed_rows(raw: DataFrame) -> DataFrame:
    """Return the rows that ``clean`` drops, each with the reason and the sequence number of its id's first row.

    Every row needs its id's first sequence number. Hot keys use a broadcast join to avoid a shuffle;
    all other keys use a window function.
    """
    payments_df = raw.select(ROW_SEQ, "transaction_id", "client_id", "amount")
    hot_df, non_hot_df = split_by_keys(
        payments_df, find_hot_keys(payments_df, PAYMENT_KEY)
    )
    hot_first_seq_df = hot_df.groupBy(*PAYMENT_KEY).agg(
        F.min(ROW_SEQ).alias("first_row_seq")
    )
    with_first_seq_df = join_null_safe(
        hot_df, F.broadcast(hot_first_seq_df), PAYMENT_KEY
    ).unionByName(
        non_hot_df.withColumn(
            "first_row_seq", F.min(ROW_SEQ).over(Window.partitionBy(*PAYMENT_KEY))
        )
    )
    reason = (
        F.when(F.col(ROW_SEQ) != F.col("first_row_seq"), "duplicate_id")
        .when(F.col("amount").isNull(), "null_amount")
        .when(F.col("amount") <= 0, "non_positive_amount")
    )
    return with_first_seq_df.select(
        *payments_df.columns, reason.alias("reason"), "first_row_seq"
    ).filter(F.col("reason").isNotNull())
